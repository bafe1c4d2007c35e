"""Traverse a variant to any depth in a single expression.

Traversal runs within each row, so it needs neither a shuffle nor a table scan per level.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    element_at,
    flatten,
    greatest,
    lit,
    map_entries,
    regexp_replace,
    sequence,
    split,
    struct,
    to_json,
    transform,
    when,
)

from tableferry.functions.variants import get_array_elements, json_type, members

# Number of levels unrolled into nested expressions. Deeper levels fall back to a slower loop.
UNROLLED_LEVELS = 4

_NON_BRACKET_PATTERN = r'"(?:[^"\\]++|\\.)*+"|[^\[\]{}"]++'


def node(path: Column, value: Column) -> Column:
    """Build a struct of a ``value``, its ``type`` and its path (``place``, of any data type)."""
    return struct(
        path.alias("place"), json_type(value).alias("type"), value.alias("value")
    )


@dataclass(frozen=True)
class DocumentWalker:
    """A configurable traversal of nested documents.

    Attributes:
        member_place: Builds an object member's path from the parent path and the key.
        element_place: Builds an array element's path from the parent path and the index. If
            omitted, arrays are visited but their elements are not.
        emit: Returns an array of results for one node. Defaults to the node itself.
        visits: Predicate on a member's value that decides whether to visit it. Defaults to all.
    """

    member_place: Callable[[Column, Column], Column]
    element_place: Callable[[Column, Column], Column] | None = None
    emit: Callable[[Column], Column] = array
    visits: Callable[[Column], Column] | None = None

    def results(self, root: Column, unrolled_levels: int = UNROLLED_LEVELS) -> Column:
        """Return a flat array of the results emitted for a node and all its descendants."""
        if unrolled_levels:
            nested_results = transform(
                self._children(root), lambda n: self.results(n, unrolled_levels - 1)
            )
        else:
            nested_results = transform(self._descendants(root), lambda n: self.emit(n))
        root_results = self.emit(root)
        return when(
            self._enters(root), concat(root_results, flatten(nested_results))
        ).otherwise(root_results)

    def _enters(self, parent: Column) -> Column:
        return parent["type"].isin(
            ["struct", "array"] if self.element_place else ["struct"]
        )

    def _children(self, parent: Column) -> Column:
        path, value = parent["place"], parent["value"]
        entries = map_entries(members(value))
        if self.visits is not None:
            entries = F.filter(entries, lambda entry: self.visits(entry["value"]))
        member_nodes = transform(
            entries,
            lambda entry: node(self.member_place(path, entry["key"]), entry["value"]),
        )
        if self.element_place is None:
            return member_nodes
        element_nodes = transform(
            get_array_elements(value), lambda v, i: node(self.element_place(path, i), v)
        )
        return coalesce(member_nodes, element_nodes)

    def _descendants(self, parent: Column) -> Column:
        """Return all descendants of a node using breadth-first traversal."""

        def add_level(levels: Column, _: Column) -> Column:
            parents = F.filter(element_at(levels, -1), self._enters)
            return concat(levels, array(flatten(transform(parents, self._children))))

        steps = sequence(lit(1), _nesting_depth(parent["value"]))
        return flatten(aggregate(steps, array(self._children(parent)), add_level))


def _nesting_depth(value: Column) -> Column:
    """Return the maximum nesting depth of the objects and arrays in a value."""

    def update_depth(acc: Column, bracket: Column) -> Column:
        depth = acc[0] + when(bracket.isin("{", "["), 1).otherwise(-1)
        return array(depth, greatest(depth, acc[1]))

    brackets = split(regexp_replace(to_json(value), _NON_BRACKET_PATTERN, ""), "")
    return aggregate(brackets, array(lit(0), lit(0)), update_depth)[1]

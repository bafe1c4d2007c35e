"""Helpers for ``/``-delimited object keys. Keys are compared exactly and never decoded."""

from __future__ import annotations

import operator
import re
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_repeat,
    call_function,
    concat,
    instr,
    left,
    length,
    lit,
    replace,
    substr,
    substring_index,
    transform,
    when,
)

from tableferry.functions.paths import as_list
from tableferry.functions.types import regexp_full_match

# Regex equivalents of glob wildcards.
_WILDCARDS = {"**/": "(?:.*/)?", "**": ".*", "*": "[^/]*", "?": "[^/]"}


def ensure_trailing_slash(path: Column) -> Column:
    """Append ``/`` if it is missing, so the prefix ``a/b`` doesn't match ``a/bc``."""
    return when(path.endswith("/"), path).otherwise(concat(path, lit("/")))


def folder_prefix(path: str) -> str:
    """Return the key prefix for a folder. An empty path matches the entire store."""
    return path if not path or path.endswith("/") else path + "/"


def is_under(key: Column, paths: str | Iterable[str]) -> Column:
    """Return whether a key is under any of the given folders, at any depth."""
    conditions = [key.startswith(folder_prefix(path)) for path in as_list(paths)]
    return reduce(operator.or_, conditions, lit(False))


def is_visible(path: Column) -> Column:
    """Return false if any segment is empty or starts with ``_`` or ``.``, as in temporary paths."""
    return ~path.rlike(r"(?:\A|/)[/_.]")


def matches_glob(path: Column, globs: Iterable[str]) -> Column:
    """Return whether a path matches any glob. ``**`` spans segments; ``*`` and ``?`` do not."""
    patterns = [
        re.sub(
            r"\*\*/?|.",
            lambda match: _WILDCARDS.get(match[0], re.escape(match[0])),
            glob,
        )
        for glob in globs
    ]
    return (
        regexp_full_match(path, f"(?s:{'|'.join(patterns)})")
        if patterns
        else lit(False)
    )


def file_name(key: Column) -> Column:
    """Return the part of the key after the last ``/``."""
    return substring_index(key, "/", -1)


def parent_folder(key: Column) -> Column:
    """Return the key prefix up to and including the last ``/``."""
    return left(key, length(key) - length(file_name(key)))


def ancestor_folders(key: Column) -> Column:
    """Return all ancestor folders of a key, e.g. ``a/`` and ``a/b/`` for ``a/b/c``.

    Exploding the result turns a prefix match into an equi-join.
    """
    slashes = array_repeat(lit("/"), length(key) - length(replace(key, lit("/"))))
    return transform(
        slashes,
        lambda slash, i: concat(
            call_function("substring_index", key, slash, i + 1), slash
        ),
    )


def key_from_marker(uri: Column, marker: str) -> Column:
    """Return the URI suffix starting at ``marker``, or null unless it occurs exactly once."""
    if not marker:
        raise ValueError("the marker must not be empty")
    start = instr(uri, marker)
    is_repeated = substr(uri, start + 1).contains(marker)
    return when((start > 0) & ~is_repeated, substr(uri, start))

"""Helpers for dot-separated field paths. Names with special characters are backtick-quoted."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit, replace

FieldPath = tuple[str, ...]

UNQUOTED_NAME_PATTERN = "[A-Za-z0-9_]+"
_SEGMENT_PATTERN = r"`((?:[^`]|``)*)`|([^.`]+)"


def parse_path(path: str) -> FieldPath:
    """Parse a path into its field names."""
    if not re.fullmatch(rf"(?:{_SEGMENT_PATTERN})(?:\.(?:{_SEGMENT_PATTERN}))*", path):
        raise ValueError(f"not a field path: {path!r}")
    return tuple(
        unquoted or quoted.replace("``", "`")
        for quoted, unquoted in re.findall(_SEGMENT_PATTERN, path)
    )


def format_path(names: Iterable[str]) -> str:
    """Format field names as a path. This is the inverse of ``parse_path``."""
    return ".".join(
        name if re.fullmatch(UNQUOTED_NAME_PATTERN, name) else quote(name)
        for name in names
    )


def quote(name: str) -> str:
    """Quote an identifier with backticks so Spark treats it literally."""
    return "`" + name.replace("`", "``") + "`"


def quote_name_column(name: Column) -> Column:
    """Quote the identifiers stored in a column, using the same rules as ``quote``."""
    return concat(lit("`"), replace(name, lit("`"), lit("``")), lit("`"))


def column(name: str, frame_alias: str | None = None) -> Column:
    """Reference a top-level column by its literal name, even if the name contains dots."""
    return col(f"{frame_alias}.{quote(name)}" if frame_alias else quote(name))


def columns(names: Iterable[str]) -> list[Column]:
    """Reference top-level columns by their literal names."""
    return [column(name) for name in names]


def as_list(names: str | Iterable[str]) -> list[str]:
    """Normalize a single name or an iterable of names to a list."""
    return [names] if isinstance(names, str) else list(names)

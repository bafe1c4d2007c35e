"""Strict parsing of delimited text.

Spark's CSV parser tolerates stray and unclosed quotes, and truncates numbers to fit. Feeds that are
merged into a table need strict validation: any line that doesn't match the format is rejected.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    substr,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tableferry.functions.types import cast_text, regexp_full_match

DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = "[0-9]{2}:[0-9]{2}:[0-9]{2}"


@dataclass(frozen=True, kw_only=True)
class Quoting:
    """Delimiter and quoting rules for splitting a line into fields.

    A field must either be fully quoted or contain no separators or quotes. Empty fields are null,
    and whitespace is not trimmed.

    Attributes:
        escape: The escape character inside quoted fields. If unset, embedded quotes are escaped
            by doubling them.
        line_breaks: Whether fields may contain line feeds and carriage returns.
    """

    separator: str = ","
    quote: str = '"'
    escape: str | None = None
    line_breaks: bool = True

    def __post_init__(self) -> None:
        special_chars = [self.separator, self.quote] + (
            [] if self.escape is None else [self.escape]
        )
        if any(len(char) != 1 for char in special_chars) or len(
            set(special_chars)
        ) != len(special_chars):
            raise ValueError(
                "separator, quote and escape must be single, different characters"
            )

    def split(self, line: Column) -> Column:
        """Split a line into raw fields, keeping quotes. Return null if the quoting is malformed."""
        separator = _escape_regex_char(self.separator)
        quote = _escape_regex_char(self.quote)
        if self.escape is None:
            content_pattern = f"[^{quote}]++|{quote}{quote}"
        else:
            escape = _escape_regex_char(self.escape)
            content_pattern = f"[^{quote}{escape}]++|{escape}(?s:.)"
        # Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
        field_pattern = (
            f"(?:{quote}(?:{content_pattern})*+{quote}|[^{separator}{quote}]*+)"
        )
        terminated_line = concat(line, lit(self.separator))
        fields = when(~line.contains(self.quote), F.split(line, separator)).when(
            regexp_full_match(terminated_line, f"(?:{field_pattern}{separator})++"),
            regexp_extract_all(terminated_line, lit(f"({field_pattern}){separator}")),
        )
        return fields if self.line_breaks else when(~line.rlike(r"[\r\n]"), fields)

    def unquote(self, raw_field: Column) -> Column:
        """Unquote and unescape a field from ``split``. Return null if it is empty."""
        content = substr(raw_field, lit(2), length(raw_field) - 2)
        if self.escape is None:
            content = replace(content, lit(self.quote * 2), lit(self.quote))
        else:
            content = regexp_replace(
                content, f"(?s){_escape_regex_char(self.escape)}(.)", "$1"
            )
        text = when(raw_field.startswith(self.quote), content).otherwise(raw_field)
        return when(~raw_field.isin("", self.quote * 2), text)


@dataclass(frozen=True)
class DelimitedFormat(Quoting):
    """Quoting rules and schema for delimited records.

    Attributes:
        schema: The fields in order. ``NOT NULL`` fields must not be empty.
        header: Whether each file starts with a header row.
        patterns: Validation regexes by field name, overriding the default for the field's type.
    """

    schema: StructType | str
    header: bool = False
    patterns: Mapping[str, str] = field(default_factory=dict)

    def read(self, text: Column, target: StructField) -> Column:
        """Parse a field as its declared type. Return null if the text is invalid for that type."""
        pattern = self.patterns.get(target.name) or _get_default_pattern(
            target.dataType
        )
        value = cast_text(text, target.dataType)
        return when(regexp_full_match(text, pattern), value) if pattern else value


def _get_default_pattern(data_type: DataType) -> str | None:
    if isinstance(data_type, IntegralType):
        return "-?[0-9]+"
    if isinstance(data_type, DecimalType):
        integer_pattern = (
            f"-?[0-9]{{1,{max(data_type.precision - data_type.scale, 1)}}}"
        )
        return integer_pattern + (
            rf"(?:\.[0-9]{{1,{data_type.scale}}})?" if data_type.scale else ""
        )
    if isinstance(data_type, DateType):
        return DATE_PATTERN
    if isinstance(data_type, TimestampNTZType | TimestampType):
        return rf"{DATE_PATTERN}[ T]{TIME_PATTERN}(?:\.[0-9]{{1,6}})?"
    return None


def _escape_regex_char(char: str) -> str:
    return char if char.isalnum() else "\\" + char

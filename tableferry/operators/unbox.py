"""Operators that parse JSON, delimited text or Avro fields. Malformed rows are marked as errors.

The parsed value replaces the source field, or is written to the path ``into``. In error rows it is
null, and the error retains the rejected input.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    col,
    concat,
    get,
    is_valid_utf8,
    left,
    length,
    lit,
    ltrim,
    make_valid_utf8,
    map_from_arrays,
    octet_length,
    raise_error,
    regexp_replace,
    replace,
    split,
    struct,
    transform,
    translate,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType, VariantType

from tableferry.functions import variants
from tableferry.functions.avro import decode_avro
from tableferry.functions.choices import from_variant
from tableferry.functions.delimited import DelimitedFormat, Quoting
from tableferry.functions.types import as_schema
from tableferry.operators.errors import Step, get_error_column, mark_errors
from tableferry.operators.fields import get_field, set_field
from tableferry.operators.layout import with_column_evaluated_once
from tableferry.operators.profile import MAX_SCHEMA_FIELDS, infer_schema

UNBOX = Step("unbox")

# Set to "mark" to treat JSON that exceeds the parser's limits as malformed rather than fail the job.
OVER_LIMIT_SETTING = "spark.tableferry.json.overLimit"

# Spark's JSON parser limits: nesting depth, and length in characters of a number, key and string.
MAX_DEPTH = 999
MAX_NUMBER = 1_000
MAX_KEY = 50_000
MAX_STRING = 20_000_000

_SHALLOW_LEVELS = 24
_NOT_ASCII = "é"
_PARSED = "_parsed"
_TEXTS = "_texts"


def unbox_json(
    frame: DataFrame,
    path: str,
    schema: StructType | str | None = None,
    *,
    into: str | None = None,
    step: Step = UNBOX,
) -> DataFrame:
    """Parse text that must be one strict JSON object without repeated keys.

    Without a schema the result is a variant, in which every value keeps its own type. With one it
    is a struct, in which a value of another type is null and no error. An object that may be valid
    but is beyond the limits of Spark's parser fails the job, lest it pass for a malformed one.
    """
    text = get_field(frame, path)
    parsed = col(_PARSED)
    data_type = VariantType() if schema is None else as_schema(schema)
    message = when(parsed.isNull(), f"{path} is not one JSON object with distinct keys")
    marked_df = mark_errors(
        _parse_json_objects(frame, path), step, message, make_valid_utf8(text)
    )
    value = variants.project(parsed, data_type)
    return set_field(marked_df, into or path, value).drop(_PARSED)


def unbox_json_inferred(
    frame: DataFrame,
    path: str,
    *,
    max_fields: int = MAX_SCHEMA_FIELDS,
    step: Step = UNBOX,
) -> DataFrame:
    """Parse JSON into typed nested columns, inferring the schema in a first pass over all rows.

    No values are coerced or left unparsed: a mixed-type field becomes a struct with one branch
    per type.
    """
    documents_df = json_objects(frame, path, into="_document")
    schema = infer_schema(documents_df, "_document", max_fields, with_branches=True)
    parsed_df = unbox_json(frame, path, step=step)
    return set_field(parsed_df, path, from_variant(get_field(parsed_df, path), schema))


def json_objects(frame: DataFrame, path: str, into: str | None = None) -> DataFrame:
    """Parse JSON objects like ``unbox_json``, but drop rejected rows instead of marking them."""
    valid_df = _parse_json_objects(frame, path).where(col(_PARSED).isNotNull())
    return set_field(valid_df, into or path, col(_PARSED)).drop(_PARSED)


def _parse_json_objects(frame: DataFrame, path: str) -> DataFrame:
    # Spark's parser ignores anything after the first value. To detect trailing content, parse
    # "[text, sentinel]", where the sentinel is the text's hash and so won't occur in it. The
    # sentinel is the second element only if the text is exactly one value.
    text = get_field(frame, path)
    sentinel = xxhash64(text).cast("string")
    wrapped = concat(lit("["), text, lit(',"'), sentinel, lit(f'{_NOT_ASCII}"]'))
    should_parse = get_error_column(frame).isNull() & is_valid_utf8(text)
    frame = with_column_evaluated_once(
        frame, _PARSED, when(should_parse, try_parse_json(wrapped))
    )

    second_element = try_variant_get(_PARSED, "$[1]", "string")
    is_object = ltrim(text, lit(" \t\r\n")).startswith("{")
    value = when(is_object, try_variant_get(_PARSED, "$[0]", "variant"))
    validated = when(second_element == concat(sentinel, lit(_NOT_ASCII)), value)
    # A JVM that corrupts the sentinel's non-ASCII suffix would silently corrupt the data as well.
    encoding_error = raise_error(
        "parsing JSON needs JVMs that run with -Dfile.encoding=UTF-8"
    )
    validated = validated.when(second_element.startswith(sentinel), encoding_error)
    if frame.sparkSession.conf.get(OVER_LIMIT_SETTING, "fail") != "mark":
        message = (
            f"{path} is beyond the JSON parser's limits; see {OVER_LIMIT_SETTING}: "
        )
        limit_error = raise_error(concat(lit(message), left(text, lit(80))))
        is_over_limit = (
            col(_PARSED).isNull()
            & is_object
            & should_parse
            & _exceeds_parser_limits(text)
        )
        validated = validated.when(is_over_limit, limit_error)
    return with_column_evaluated_once(frame, _PARSED, validated)


def _exceeds_parser_limits(text: Column) -> Column:
    """Check whether text has balanced brackets but exceeds the depth or token length limits."""
    without_strings = regexp_replace(text, variants.JSON_STRING_PATTERN, "")
    brackets = translate(
        regexp_replace(without_strings, r"[^\[\]{}]++", ""), "[]{}", "<><>"
    )
    is_balanced = length(replace(brackets, lit("<"))) * 2 == length(brackets)
    shallow_pattern = reduce(
        lambda inner, _: f"<(?:{inner})*+>", range(_SHALLOW_LEVELS - 1), "<>"
    )
    is_too_deep = length(regexp_replace(brackets, shallow_pattern, "")) > 2 * (
        MAX_DEPTH - _SHALLOW_LEVELS
    )
    has_long_number = without_strings.rlike(
        f"(?<![-+.0-9eE])[-+.0-9eE]{{{MAX_NUMBER + 1}}}"
    )
    token_pattern = (
        rf'({variants.JSON_STRING_PATTERN})\s*+:|{variants.JSON_STRING_PATTERN}|[^"]++'
    )
    keys = regexp_replace(text, token_pattern, "$1\n")
    has_long_key = keys.rlike(f"(?<![^\\n])[^\\n]{{{MAX_KEY + 3}}}")
    may_have_long_string = octet_length(text) > MAX_STRING
    is_over_limit = is_too_deep | has_long_number | has_long_key | may_have_long_string
    return (octet_length(text) > MAX_NUMBER) & is_balanced & is_over_limit


def unbox_csv(
    frame: DataFrame,
    path: str,
    csv_format: DelimitedFormat,
    *,
    skip_first_line: bool = False,
    into: str | None = None,
    step: Step = UNBOX,
) -> DataFrame:
    """Parse delimited text into a struct. The error message names the first invalid field.

    Use ``skip_first_line`` when each value includes its own header line.
    """
    schema = as_schema(csv_format.schema)
    line = get_field(frame, path)
    tokens = col(_TEXTS)
    parsed = col(_PARSED)
    body = regexp_replace(line, r"\A[^\n]*\n?", "") if skip_first_line else line
    field_count_matches = coalesce(array_size(tokens) == len(schema), lit(False))

    values = []
    message = when(tokens.isNull(), f"not {len(schema)} well-formed fields")
    for index, field in enumerate(schema.fields):
        token = get(tokens, index)
        values.append(csv_format.read(token, field).alias(field.name))
        expects_value = token.isNotNull() if field.nullable else lit(True)
        message = message.when(
            expects_value & parsed[field.name].isNull(), f"bad {field.name}"
        )

    unquoted = array(
        *(csv_format.unquote(get(tokens, index)) for index in range(len(schema)))
    )
    frame = with_column_evaluated_once(
        frame, _TEXTS, when(get_error_column(frame).isNull(), csv_format.split(body))
    )
    frame = with_column_evaluated_once(
        frame, _TEXTS, when(field_count_matches, unquoted)
    )
    frame = mark_errors(
        with_column_evaluated_once(frame, _PARSED, struct(*values)), step, message, line
    )
    value = when(message.isNull(), parsed)
    return set_field(frame, into or path, value).drop(_TEXTS, _PARSED)


def unbox_csv_by_header(
    frame: DataFrame,
    path: str,
    quoting: Quoting,
    *,
    into: str | None = None,
    step: Step = UNBOX,
) -> DataFrame:
    """Parse a header line and one record, without a schema, into a map of column name to string."""
    text = get_field(frame, path)
    parsed = col(_PARSED)
    trimmed = regexp_replace(text, r"\r?\n\z", "")
    lines = split(when(get_error_column(frame).isNull(), trimmed), r"\r?\n", 2)
    fields = transform(
        lines, lambda line: transform(quoting.split(line), quoting.unquote)
    )
    names, values = get(parsed, 0), get(parsed, 1)
    distinct_name_count = array_size(array_distinct(array_compact(names)))
    is_valid = (distinct_name_count == array_size(names)) & (
        distinct_name_count == array_size(values)
    )
    message = when(
        ~is_valid.eqNullSafe(True), "not distinct names with a well-formed field each"
    )
    marked_df = mark_errors(
        with_column_evaluated_once(frame, _PARSED, fields), step, message, text
    )
    value = when(is_valid, map_from_arrays(names, values))
    return set_field(marked_df, into or path, value).drop(_PARSED)


def unbox_avro(
    frame: DataFrame,
    path: str,
    avro_schema: str,
    *,
    into: str | None = None,
    step: Step = UNBOX,
) -> DataFrame:
    """Decode binary Avro using a schema given as JSON. Null inputs stay null and are not errors."""
    datum = get_field(frame, path)
    parsed = col(_PARSED)
    decoded = decode_avro(when(get_error_column(frame).isNull(), datum), avro_schema)
    message = when(datum.isNotNull() & parsed.isNull(), f"{path} is damaged")
    marked_df = mark_errors(
        with_column_evaluated_once(frame, _PARSED, decoded), step, message, F.hex(datum)
    )
    return set_field(marked_df, into or path, parsed).drop(_PARSED)

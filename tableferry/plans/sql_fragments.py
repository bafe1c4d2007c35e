"""DuckDB SQL fragments shared by several plans."""

from __future__ import annotations

from tableferry.plans.tables import RECORD_COLUMNS

RECORD_COLUMNS_SQL = ", ".join(RECORD_COLUMNS)


def kind(value: str) -> str:
    """Build a SQL expression for the type name of a JSON value."""
    return f"""CASE json_type({value})
        WHEN 'OBJECT' THEN 'struct' WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'long'
        WHEN 'UBIGINT' THEN if(TRY_CAST(({value})::VARCHAR AS BIGINT) IS NULL, 'double', 'long')
        ELSE lower(json_type({value})) END"""


def text(value: str) -> str:
    """Build a SQL expression that extracts a JSON string, or NULL for other types."""
    return f"CASE WHEN json_type({value}) = 'VARCHAR' THEN ({value})->>'$' END"


def long_or_null(value: str) -> str:
    """Build a SQL expression that casts a JSON long to BIGINT, or NULL for other types."""
    return f"CASE WHEN {kind(value)} = 'long' THEN TRY_CAST(({value})::VARCHAR AS BIGINT) END"


def number(value: str) -> str:
    """Build a SQL expression that casts any JSON number to DOUBLE, or NULL for other types."""
    is_number = f"json_type({value}) IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"CASE WHEN {is_number} THEN TRY_CAST(({value})::VARCHAR AS DOUBLE) END"


def strict_json_ctes(source_sql: str, json_col: str) -> str:
    """Build CTEs that parse the ``json_col`` column of ``source_sql`` as strict JSON.

    ``parsed`` holds the source rows plus ``doc_no`` and ``doc``, which is null unless the text is a
    single, strictly valid JSON object. ``nodes`` holds every value nested in those objects.
    """
    return rf"""
    docs AS MATERIALIZED (SELECT row_number() OVER () AS doc_no, * FROM ({source_sql})),
    lenient AS MATERIALIZED (
        SELECT doc_no, {json_col} AS body FROM docs
        WHERE json_valid({json_col}) AND regexp_matches({json_col}, '^\s*\{{')
          AND NOT regexp_matches(
              regexp_replace({json_col}, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}}]|nan|inf')),
    tree AS MATERIALIZED (
        SELECT doc_no, t.id, t.parent, t.key, t.value FROM lenient, json_tree(body) t),
    valid AS MATERIALIZED (
        SELECT doc_no FROM lenient
        EXCEPT SELECT doc_no FROM tree GROUP BY doc_no, parent, key HAVING count(*) > 1),
    parsed AS MATERIALIZED (
        SELECT docs.*, CASE WHEN valid.doc_no IS NOT NULL THEN {json_col} END::JSON AS doc
        FROM docs LEFT JOIN valid ON docs.doc_no = valid.doc_no),
    nodes AS MATERIALIZED (
        SELECT *, {kind("value")} AS kind FROM tree SEMI JOIN valid USING (doc_no) WHERE id > 0)"""


def split_lines_sql(files_sql: str) -> str:
    """Build a query that splits ``content_bytes`` into one row per non-blank ``line``."""
    return rf"""
        SELECT * FROM (
            SELECT * EXCLUDE (content_bytes),
                   unnest(string_split(decode(content_bytes), chr(10))) AS line
            FROM ({files_sql}))
        WHERE regexp_matches(line, '[^ \t\r]')"""


MESSAGES_CTES = strict_json_ctes("SELECT * FROM device_messages", "payload")
DISTINCT_MESSAGES_CTES = strict_json_ctes(
    "SELECT DISTINCT * FROM device_messages", "payload"
)

FOLDER = "storage_descriptor.folder || if(ends_with(storage_descriptor.folder, '/'), '', '/')"
UPDATED_BY_NIGHTLY = "params['UPDATED_BY_CRAWLER'] IS NOT DISTINCT FROM 'nightly'"

CLIP_KEY = """CASE WHEN len(string_split(video_file, 'data-collection')) = 2
    THEN 'data-collection' || string_split(video_file, 'data-collection')[2] END"""

_FIELD_PATTERN = '("(?:[^"]|"")*"|[^|"]*)'
_FIVE_FIELDS_PATTERN = r"\|".join([_FIELD_PATTERN] * 5)
PARTNER_FIELDS_CTE = f"""
    partner_fields AS (
        SELECT *, CASE WHEN regexp_full_match(line_text, '{_FIVE_FIELDS_PATTERN}') THEN [
            nullif(if(starts_with(raw, '"'), replace(raw[2:-2], '""', '"'), raw), '')
            FOR raw IN [regexp_extract(line_text, '^{_FIVE_FIELDS_PATTERN}$', 1),
                        regexp_extract(line_text, '^{_FIVE_FIELDS_PATTERN}$', 2),
                        regexp_extract(line_text, '^{_FIVE_FIELDS_PATTERN}$', 3),
                        regexp_extract(line_text, '^{_FIVE_FIELDS_PATTERN}$', 4),
                        regexp_extract(line_text, '^{_FIVE_FIELDS_PATTERN}$', 5)]] END AS f
        FROM partner_lines WHERE line_no <> 1)"""
PARTNER_ROWS_CTES = rf"""{PARTNER_FIELDS_CTE},
    partner_rows AS (
        SELECT line_id, file_name, received_at, line_text, TRY_CAST(f[1] AS BIGINT) AS record_id,
               try_strptime(f[2], '%Y-%m-%d %H:%M:%S') AS updated_at, f[3] AS case_status,
               TRY_CAST(f[4] AS DECIMAL(10, 2)) AS amount, f[5] AS note
        FROM partner_fields
        WHERE regexp_full_match(f[1], '[0-9]{{1,18}}')
          AND (f[2] IS NULL OR f[2] = strftime(updated_at, '%Y-%m-%d %H:%M:%S'))
          AND (f[4] IS NULL OR regexp_full_match(f[4], '-?[0-9]{{1,8}}(\.[0-9]{{1,2}})?')))"""

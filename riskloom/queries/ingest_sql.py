"""DuckDB reference SQL for the ingest queries."""

from riskloom.diabetes import EXPORT_COLUMNS, SCHEMAS
from riskloom.queries.common_sql import (
    format_each,
    parse_finite_decimal,
    strip_whitespace,
)

_IS_INTEGER_COLUMN = "column_name NOT IN ('bmi', 'diabetes_pedigree_function')"
_UNQUOTED = f"""regexp_replace({strip_whitespace("raw")}, '^"(.*)"$', '\\1')"""
_IS_DECLARED_COLUMN = f"column_name IN ({format_each("'{0}'", EXPORT_COLUMNS)})"
_TYPED_COLUMNS = ", ".join(
    f"{name}::{sql_type} AS {name}" for name, sql_type in EXPORT_COLUMNS.items()
)


def _line_validation_ctes(table: str) -> str:
    """Build CTEs that parse CSV lines, map cells to header columns and validate each data line."""
    return f"""
lines AS (
    SELECT *, {strip_whitespace("line_text")} = '' AS is_blank,
           if(line_no = 1, ltrim(line_text, chr(65279)), line_text) AS unmarked,
           list_transform(regexp_extract_all(unmarked || ',', '((?:"[^"]*"|[^,])*),', 1),
                          lambda raw: {strip_whitespace(_UNQUOTED)}) AS texts
    FROM {table}),
header AS (
    SELECT file_name, len(texts) AS width, unnest(texts) AS column_name,
           generate_subscripts(texts, 1) AS position
    FROM lines WHERE line_no = 1),
cells AS (
    SELECT line_id, file_name, position, column_name, len(texts) > width AS too_many,
           nullif(nullif(texts[position], ''), 'NA') AS cell, {parse_finite_decimal("cell")} AS x,
           CASE WHEN cell IS NULL OR NOT {_IS_DECLARED_COLUMN} THEN NULL
                WHEN x IS NULL THEN 'not_numeric'
                WHEN {_IS_INTEGER_COLUMN} AND (x <> floor(x) OR TRY_CAST(cell AS BIGINT) IS NULL)
                THEN 'not_whole' END AS fault
    FROM lines JOIN header USING (file_name) WHERE line_no > 1 AND NOT is_blank),
verdicts AS (
    SELECT line_id, if(too_many, 'too_many_cells', arg_min(fault, position)) AS reason,
           arg_min(column_name, position) FILTER (fault IS NOT NULL AND NOT too_many) AS bad_column,
           {format_each("max(x) FILTER (column_name = '{0}') AS {0}", EXPORT_COLUMNS)},
           coalesce(list(column_name || '=' || cell ORDER BY position)
                    FILTER (cell IS NOT NULL AND NOT {_IS_DECLARED_COLUMN}), []) AS other_values
    FROM cells GROUP BY line_id, too_many)
"""


LINE_VALIDATION_CTES = _line_validation_ctes("intake_lines")

INGESTED_TABLES = f"""
WITH {LINE_VALIDATION_CTES}
SELECT row_number() OVER (ORDER BY line_id) - 1 AS patient_id,
       TIMESTAMP '2025-01-31' - to_seconds(row_number() OVER (ORDER BY line_id DESC) - 1)
           AS event_timestamp,
       {_TYPED_COLUMNS}
FROM verdicts WHERE reason IS NULL
"""

CSV_REJECTED_LINES = f"""
WITH {LINE_VALIDATION_CTES}
SELECT file_name, line_no, reason, bad_column AS column_name, line_text
FROM verdicts JOIN intake_lines USING (line_id) WHERE reason IS NOT NULL
"""

CSV_TYPE_INFERENCE = f"""
WITH {LINE_VALIDATION_CTES}
SELECT file_name, column_name,
       CASE WHEN count(cell) = 0 THEN NULL
            WHEN count(cell) = count(TRY_CAST(cell AS BIGINT))
                 FILTER (regexp_full_match(cell, '[+-]?[0-9]+')) THEN 'bigint'
            WHEN count(cell) = count(x) THEN 'double' ELSE 'string' END AS inferred_type,
       count(cell) AS n_values, count(line_id) - count(cell) AS n_nulls
FROM header LEFT JOIN (SELECT * FROM cells WHERE NOT too_many) USING (file_name, column_name)
GROUP BY file_name, column_name
"""

FILE_CONTENT_VERSIONS = """
WITH contents AS (
    SELECT file_name, count(*) AS n_lines, min(line_id) AS first_line,
           string_agg(line_text, chr(10) ORDER BY line_no) AS content
    FROM intake_lines GROUP BY file_name)
SELECT file_name, n_lines, strlen(content) AS size_bytes, md5(content) AS content_md5,
       arg_min(file_name, first_line) OVER (PARTITION BY content) AS first_file,
       first_file <> file_name AS is_copy
FROM contents
"""

_CANONICAL_TEXT_TEMPLATES = {
    "bigint": "{0}::VARCHAR",
    "timestamp_ntz": "epoch_us({0})::VARCHAR",
    "double": "if(isnan({0}), 'NaN', printf('%.9f', {0}))",
}


def _fingerprint_sql(table: str) -> str:
    columns = [column.split() for column in SCHEMAS[table].split(",")]
    canonical_exprs = [
        f"coalesce({_CANONICAL_TEXT_TEMPLATES[sql_type].format(name)}, '')"
        for name, sql_type in columns
    ]
    return f"""
SELECT '{table}' AS table_name, count(*) AS n_rows,
       coalesce(sum(('0x' || md5(concat_ws('|', {", ".join(canonical_exprs)}))[:15])::BIGINT), 0)
           ::DECIMAL(38, 0) AS fingerprint
FROM {table}
"""


TABLE_FINGERPRINT = "UNION ALL".join(
    map(_fingerprint_sql, ["patient_features", "patient_outcomes", "training_examples"])
)

ALIGN_BY_POSITION = """
SELECT row_position, entry_id, entered_at, lookup_id, patient_id, event_timestamp
FROM (SELECT *, row_number() OVER (ORDER BY entry_id) - 1 AS row_position FROM form_entries)
FULL JOIN (SELECT *, row_number() OVER (ORDER BY lookup_id) - 1 AS row_position FROM entity_rows)
  USING (row_position)
"""

_FILE_CONTENTS_TEMPLATE = """(
    SELECT file_name, string_agg(line_text, chr(10) ORDER BY line_no) AS content
    FROM {} GROUP BY file_name)"""
_DELIVERY_CTES = f"""
earlier AS {_FILE_CONTENTS_TEMPLATE.format("intake_lines")}, later AS {_FILE_CONTENTS_TEMPLATE.format("later_intake_lines")}"""

FILE_VERSION_STATUS = f"""
WITH {_DELIVERY_CTES}
SELECT file_name,
       CASE WHEN e.content IS NULL THEN 'new' WHEN l.content IS NULL THEN 'deleted'
            WHEN e.content = l.content THEN 'unchanged' ELSE 'modified' END AS file_status,
       md5(e.content) AS old_md5, md5(l.content) AS new_md5,
       strlen(e.content) AS old_size_bytes, strlen(l.content) AS new_size_bytes,
       l.content IN (SELECT content FROM earlier) AS is_stored
FROM earlier e FULL JOIN later l USING (file_name)
"""

RESTORED_LINES = f"""
WITH {_DELIVERY_CTES}
SELECT 1::BIGINT AS data_version, file_name, line_no, line_text, 1::BIGINT AS first_version
FROM intake_lines
UNION ALL
SELECT 2, file_name, line_no, line_text, first_version
FROM later_intake_lines JOIN (
    SELECT file_name, if(content IN (SELECT content FROM earlier), 1, 2) AS first_version FROM later
) USING (file_name)
"""

ROWS_BY_HEADER = f"""
WITH {_line_validation_ctes("later_intake_lines")}
SELECT file_name, line_no, {_TYPED_COLUMNS}, other_values
FROM verdicts JOIN later_intake_lines USING (line_id)
WHERE reason IS NULL AND file_name IN (SELECT file_name FROM header WHERE column_name = 'outcome')
"""

"""DuckDB reference queries for the snapshot plans, run against the source tables."""

from orderloom.plans.common_sql import edited_accounts_sql
from orderloom.sources.tables import FOREIGN_KEYS, SCHEMAS, STORED_TABLES

_COLUMNS = {
    table: [column.split() for column in SCHEMAS[table].split(", ")]
    for table in STORED_TABLES
}


def _checksum_input_sql(column: str, kind: str) -> str:
    return {"string": f"length({column})", "timestamp_ntz": f"epoch_us({column})"}.get(
        kind, column
    )


def _literal_sql(column: str, kind: str) -> str:
    expr = f"{column}::VARCHAR"
    if kind == "timestamp_ntz":
        expr = f"chr(39) || strftime({column}, '%Y-%m-%d %H:%M:%S.%f') || chr(39)"
    elif kind == "string":
        expr = rf"""regexp_replace({column}, '[\\''"]', '\\\0', 'g')"""
        for code_point, escape_char in ((10, "n"), (13, "r"), (0, "0"), (26, "Z")):
            expr = rf"replace({expr}, chr({code_point}), '\{escape_char}')"
        expr = f"chr(39) || {expr} || chr(39)"
    return f"coalesce({expr}, 'NULL')"


SNAPSHOT_EXPORT = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, {ordinal} AS ordinal, count(*) AS row_count,
       count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count
FROM {table}"""
    for table, columns in _COLUMNS.items()
    for ordinal, (column, _) in enumerate(columns, 1)
)

SNAPSHOT_RESTORE = " UNION ALL ".join(f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
       count(*) - count({column}) AS null_count,
       ((coalesce(sum({_checksum_input_sql(column, kind)}), 0) % 1000000007 + 1000000007) % 1000000007)::BIGINT AS checksum
FROM {table}""" for table, columns in _COLUMNS.items() for column, kind in columns)

SNAPSHOT_SQL_DUMP = " UNION ALL ".join(f"""
SELECT '{table}' AS table_name,
       'INSERT INTO `{table}` VALUES (' || concat_ws(',', {", ".join(_literal_sql(*column) for column in columns)})
           || ');' AS sql_line
FROM {table}""" for table, columns in _COLUMNS.items())

SNAPSHOT_AS_OF = (
    f"""SELECT * FROM {edited_accounts_sql("changed_at <= TIMESTAMP '2025-07-08'")}"""
)

SNAPSHOT_DIFF = f"""
SELECT coalesce(o.client_id, n.client_id) AS client_id,
       CASE WHEN o.client_id IS NULL THEN 'added' WHEN n.client_id IS NULL THEN 'removed' ELSE 'changed' END
           AS difference,
       CASE WHEN difference = 'changed' THEN concat_ws(',',
           CASE WHEN o.card_name IS DISTINCT FROM n.card_name THEN 'card_name' END,
           CASE WHEN o.address IS DISTINCT FROM n.address THEN 'address' END,
           CASE WHEN o.search_text IS DISTINCT FROM n.search_text THEN 'search_text' END) END AS changed_columns
FROM client_accounts o FULL JOIN {edited_accounts_sql()} n ON n.client_id = o.client_id
WHERE changed_columns IS DISTINCT FROM ''"""

SNAPSHOT_REFERENCE_CHECK = " UNION ALL ".join(
    f"""
SELECT '{child}' AS child_table, '{key}' AS child_column, count(*) AS row_count,
       count(*) - count({key}) AS null_rows, count(orphan) AS orphan_rows, count(DISTINCT orphan) AS missing_ids
FROM (SELECT {key}, CASE WHEN {key} NOT IN (SELECT {key} FROM {parent}) THEN {key} END AS orphan FROM {child})"""
    for parent, (key, children) in FOREIGN_KEYS.items()
    for child in children
)

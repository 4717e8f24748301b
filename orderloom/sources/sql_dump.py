"""Write and load MySQL-style SQL dumps in parallel.

A dump is a directory with text files for each table, plus ``schema.sql``, which is written last and acts as the
commit marker. Its first line records the row counts and names the data folder, to distinguish it from the output
of interrupted attempts. Every INSERT statement is a single line, so the files can be loaded in any order::

    cat dump/schema.sql dump/<data folder>/*/part-* | mysql portal

Single-file dumps from other tools can also be loaded. Their INSERT statements may have a line break before any row.
"""

import json
import uuid
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import (
    DateTimeException,
    NumberFormatException,
    SparkRuntimeException,
)
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom.functions.columns import quote_identifier, range_bucket_index
from orderloom.operators.frames import (
    with_columns_evaluated_once,
    create_local_df,
    union_all,
)
from orderloom.operators.timeline import with_previous_value
from orderloom.runtime import run_concurrently, new_unique_path, create_scratch_folder
from orderloom.sources.files import Folder
from orderloom.sources.sql_outline import (
    IGNORED,
    INSERT_HEADER_PATTERN,
    DumpColumn,
    DumpOutlineParser,
)
from orderloom.sources.sql_values import (
    RAW_BYTES_ENCODING,
    LITERAL_PATTERN,
    DumpError,
    to_sql_type,
    literal,
    to_spark_type,
    parse_sql_literal,
)
from orderloom.sources.store import TableStore, Version
from orderloom.sources.tables import Tables

SCHEMA_FILE = "schema.sql"
_CONTENTS_PREFIX = "-- Contents: "

# Matches a continuation line holding more rows of an INSERT. Every string literal on it must be terminated.
_ROW_LINE_PATTERN = r"(?s)\A\s*+\((?:[^']++|'(?:[^'\\]++|\\.)*+')*+\z"


def build_create_statement(table_name: str, schema: StructType) -> str:
    column_defs = ",\n".join(
        f"  {quote_identifier(field.name)} {to_sql_type(field)}" for field in schema
    )
    return f"CREATE TABLE {quote_identifier(table_name)} (\n{column_defs}\n) DEFAULT CHARSET=utf8mb4;\n"


def build_insert_statements(
    table_name: str, df: DataFrame, rows_per_statement: int = 1
) -> DataFrame:
    """Render the rows as single-line INSERT statements (``sql_line``), each with its ``row_count``."""
    row_sql = F.concat(
        F.lit("("), F.concat_ws(",", *map(literal, df.schema)), F.lit(")")
    )
    batched_df = batch_rows(df.select(row_sql), rows_per_statement)
    statement = F.concat(
        F.lit(f"INSERT INTO {quote_identifier(table_name)} VALUES "), "rows", F.lit(";")
    )
    return batched_df.select(statement.alias("sql_line"), "row_count")


def batch_rows(df: DataFrame, batch_size: int) -> DataFrame:
    """Comma-join up to ``batch_size`` consecutive strings into ``rows``, with a ``row_count``. Does not shuffle."""
    if batch_size < 1:
        raise ValueError("A statement must hold at least one row")

    def concat_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks = pa.ListArray.from_arrays(
                [*range(0, len(batch), batch_size), len(batch)],
                batch[0].cast(pa.string()),
            )
            yield pa.record_batch(
                {
                    "rows": pc.binary_join(chunks, ","),
                    "row_count": pc.list_value_length(chunks),
                }
            )

    if batch_size == 1:
        return df.toDF("rows").withColumn("row_count", F.lit(1))
    return df.toDF("rows").mapInArrow(concat_rows, "rows string, row_count int")


def write_dump(
    spark: SparkSession, tables: Tables, path: str, rows_per_statement: int = 1
) -> None:
    """Dump the tables to ``path``. Safe to retry after an interruption; never overwrites a complete dump."""
    dump_folder = Folder(spark, path)
    data_folder_name = f"data-{uuid.uuid4().hex}"
    if any(
        not name.startswith(("data-", f"{SCHEMA_FILE}."))
        for name in dump_folder.names()
    ):
        raise FileExistsError(
            f"{dump_folder.path} holds a complete dump or other files already"
        )
    ddl = "".join(
        build_create_statement(name, df.schema) for name, df in tables.items()
    )

    def write_table(name: str) -> tuple[str, int]:
        observation = Observation()
        statements_df = build_insert_statements(name, tables[name], rows_per_statement)
        observed_df = statements_df.observe(
            observation, F.sum("row_count").alias("rows")
        )
        observed_df.select("sql_line").write.text(
            dump_folder.child(f"{data_folder_name}/{_table_folder_name(name)}")
        )
        return name, observation.get["rows"] or 0

    row_counts = dict(
        run_concurrently(spark, (partial(write_table, name) for name in tables))
    )
    manifest = json.dumps({"data_folder": data_folder_name, "row_counts": row_counts})
    dump_folder.write_text(
        SCHEMA_FILE, f"{_CONTENTS_PREFIX}{manifest}\nSET NAMES utf8mb4;\n{ddl}"
    )


def load_dump(spark: SparkSession, path: str, destination: str) -> Version:
    """Load all tables of a dump into a store, which shows none of them if any statement cannot be loaded.

    The state's ``origins`` has the schema and the name that each table had in the dump.
    """
    with create_scratch_folder(spark) as scratch_folder:
        dump = SqlDump(spark, path, scratch_folder)
        try:
            draft = TableStore(spark, destination).latest().draft().write(dump.tables())
        except (
            SparkRuntimeException,
            NumberFormatException,
            DateTimeException,
        ) as error:
            raise DumpError(error.getMessage()) from error
    for name, expected_count in dump.row_counts.items():
        if draft.tables[name].rows != expected_count:
            raise DumpError(
                f"Table {name} has {draft.tables[name].rows} rows, but the dump records {expected_count}"
            )
    return draft.publish(
        origins={
            name: [table.schema, table.name]
            for name, table in dump.outline.tables.items()
        }
    )


class SqlDump:
    """Reader for a directory written by ``write_dump``, or a single ``.sql`` file containing DDL and data.

    A single file is scanned once. Its lines are staged, partitioned by table, in ``scratch_folder`` if given
    and in the shared folder otherwise.
    """

    def __init__(
        self, spark: SparkSession, path: str, scratch_folder: Folder | None = None
    ):
        self._spark, source = spark, Folder(spark, path)
        self.row_counts: dict[str, int] = {}
        # INSERT statements, keyed by table name and then by column order.
        self._statements: dict[str, dict[tuple[str, ...], DataFrame]] = defaultdict(
            dict
        )
        if source.is_file():
            self._split_file(
                source.path,
                (
                    scratch_folder.child(uuid.uuid4().hex)
                    if scratch_folder
                    else new_unique_path(spark, "dump-lines")
                ),
            )
        elif source.exists(SCHEMA_FILE):
            self._open_folder(source)
        else:
            raise DumpError(
                f"{source.path} has no {SCHEMA_FILE}, so it is not a complete dump"
            )

    def statements(self, name: str) -> DataFrame:
        """Return a table's INSERT statements in the column ``sql_line``."""
        self._columns(name)
        return union_all(
            [
                create_local_df(self._spark, [], "sql_line string"),
                *self._statements[name].values(),
            ]
        )

    def table(self, name: str) -> DataFrame:
        """Return a table's typed rows. Evaluating the result fails on a truncated or malformed statement."""
        columns = self._columns(name)
        schema = ", ".join(
            f"{quote_identifier(column.name)} {to_spark_type(column.sql_type)}"
            for column in columns
        )
        parsed_dfs = (
            _parse_insert_rows(lines_df, name, columns, column_order)
            for column_order, lines_df in self._statements[name].items()
        )
        return union_all([create_local_df(self._spark, [], schema), *parsed_dfs])

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in self.outline.tables}

    def _columns(self, name: str) -> list[DumpColumn]:
        if name not in self.outline.tables:
            raise DumpError(f"The dump declares no table {name!r}")
        return self.outline.tables[name].columns

    def _lines(self, *paths: str) -> DataFrame:
        return self._spark.read.text(list(paths), lineSep="\n").toDF("sql_line")

    def _open_folder(self, folder: Folder) -> None:
        first_line, *ddl_lines = folder.read_text(SCHEMA_FILE).split("\n")
        manifest = json.loads(first_line.removeprefix(_CONTENTS_PREFIX))
        self.outline, self.row_counts = (
            DumpOutlineParser(enumerate(ddl_lines)),
            manifest["row_counts"],
        )
        for name, table in self.outline.tables.items():
            lines_df = self._lines(
                folder.child(f"{manifest['data_folder']}/{_table_folder_name(name)}")
            )
            self._statements[name][
                tuple(column.name for column in table.columns)
            ] = lines_df

    def _split_file(self, path: str, staging_path: str) -> None:
        line = F.col("sql_line")
        position = F.array(
            "_metadata.file_block_start", F.monotonically_increasing_id()
        )
        code_lines_df = self._lines(path).filter(
            ~line.rlike(r"\A\s*+(?:\z|#|--(?:\s|\z))") | line.contains("*/")
        )
        staged_df = _stage_lines_by_header(
            code_lines_df.select(position.alias("place"), line), f"{staging_path}/lines"
        )

        is_outline = F.col("head_id") == F.xxhash64(F.lit(""))
        if not staged_df.filter(is_outline & line.rlike(_ROW_LINE_PATTERN)).isEmpty():
            # Complete INSERTs are not restaged. Only their positions are used, as boundaries between adjacent lines.
            fragments_df = staged_df.select(
                "place", F.when(is_outline, line).otherwise("").alias("sql_line")
            )
            joined_df = _join_continuation_lines(
                fragments_df, Folder(self._spark, path).size()
            ).filter(line != "")
            staged_df = staged_df.filter(~is_outline).unionByName(
                _stage_lines_by_header(joined_df, f"{staging_path}/joined")
            )

        outline_df = (
            staged_df.filter(is_outline)
            .select("place", F.make_valid_utf8(line))
            .orderBy("place")
        )
        self.outline = DumpOutlineParser(outline_df.toLocalIterator())

        sections = self.outline.sections
        headers_by_target = defaultdict(list)
        section_starts = F.expr(
            f"array({', '.join('array({}L, {}L)'.format(*section.place) for section in sections[1:])})"
        )
        section_index = range_bucket_index(
            F.col("place"), section_starts, len(sections) - 1
        )
        inserts_df = staged_df.filter(~is_outline).withColumn("section", section_index)
        for row in (
            inserts_df.select("head_id", "head", "section").distinct().toLocalIterator()
        ):
            if sections[row.section].kind != IGNORED:
                name, column_order = self.outline.target_of(
                    row.head, sections[row.section]
                )
                headers_by_target[name, tuple(column_order)].append(row)
        for (name, column_order), rows in headers_by_target.items():
            matches_target = F.concat_ws(" ", "head_id", "section").isin(
                [f"{row.head_id} {row.section}" for row in rows]
            )
            partition_filter = F.col("head_id").isin([row.head_id for row in rows])
            self._statements[name][column_order] = inserts_df.filter(
                partition_filter & matches_target
            ).select(line)


def _stage_lines_by_header(lines_df: DataFrame, path: str) -> DataFrame:
    """Stage lines as Parquet, partitioned by a hash of ``head``: the header of a complete INSERT, else empty."""
    line = F.col("sql_line")
    header = F.when(
        line.rlike(r"\)\s*+;\s*+\z"), F.regexp_extract(line, INSERT_HEADER_PATTERN, 0)
    ).otherwise("")
    keyed_df = lines_df.withColumn("head", header).withColumn(
        "head_id", F.xxhash64("head")
    )
    keyed_df.write.partitionBy("head_id").parquet(path)
    return lines_df.sparkSession.read.schema(keyed_df.schema).parquet(path)


def _join_continuation_lines(lines_df: DataFrame, file_size: int) -> DataFrame:
    """Append each run of continuation lines to the preceding line, including across input splits.

    Each group holds one statement, so it is no larger than the same statement written on a single line.
    """
    start_marker = F.when(~F.col("sql_line").rlike(_ROW_LINE_PATTERN), F.col("place"))
    lines_df = lines_df.withColumns({"block": F.col("place")[0], "opens": start_marker})
    last_start_df = lines_df.groupBy("block").agg(F.max("opens").alias("opens"))
    previous_start_df = with_previous_value(
        last_start_df, [], "block", "opens", "inherited", file_size
    ).drop("opens")
    statement_start = F.coalesce(
        F.max("opens").over(Window.partitionBy("block").orderBy("place")),
        "inherited",
        "place",
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("place", "sql_line")))[
        "sql_line"
    ]
    grouped_lines = (
        lines_df.join(previous_start_df, "block")
        .withColumn("start", statement_start)
        .groupBy("start")
    )
    return grouped_lines.agg(F.array_join(sorted_lines, "\n")).toDF("place", "sql_line")


def _table_folder_name(table_name: str) -> str:
    return "table-" + quote(table_name, safe="").replace("%", "+")


def _parse_insert_rows(
    statements_df: DataFrame,
    table_name: str,
    columns: Sequence[DumpColumn],
    column_order: Sequence[str],
) -> DataFrame:
    row_pattern = rf"\(\s*+{LITERAL_PATTERN}(?:\s*+,\s*+{LITERAL_PATTERN}){{{len(column_order) - 1}}}+\s*+\)"
    rows_sql = F.regexp_replace(
        F.decode(F.col("sql_line").cast("binary"), RAW_BYTES_ENCODING),
        INSERT_HEADER_PATTERN,
        "",
    )
    is_well_formed = F.col("rows").rlike(
        rf"(?s)\A{row_pattern}(?:\s*+,\s*+{row_pattern})*+\s*+;\s*+\z"
    )
    parse_error = F.raise_error(
        F.lit(f"A statement of table {table_name} is cut off or malformed")
    )
    values = F.when(
        is_well_formed, F.regexp_extract_all("rows", F.lit(f"(?s){LITERAL_PATTERN}"), 0)
    ).otherwise(parse_error)
    row_offsets = F.sequence(F.lit(0), F.size("values") - 1, F.lit(len(column_order)))
    literals_by_column = {
        name: F.col("row")[index] for index, name in enumerate(column_order)
    }
    return (
        with_columns_evaluated_once(
            with_columns_evaluated_once(statements_df, rows=rows_sql), values=values
        )
        .select("values", F.explode(row_offsets).alias("start"))
        .select(
            F.explode(
                F.array(F.slice("values", F.col("start") + 1, len(column_order)))
            ).alias("row")
        )
        .select(
            *(
                parse_sql_literal(
                    literals_by_column.get(name, F.lit("NULL")), sql_type
                ).alias(name)
                for name, sql_type, _ in columns
            )
        )
    )

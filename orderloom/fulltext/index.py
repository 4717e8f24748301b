"""Full-text index lifecycle: build, alter, update incrementally, audit and rebuild.

An index has one postings table per indexed column. Files are range-partitioned by term and key, so Parquet
statistics let a search skip all but a few files, while a very common term is still spread across many.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.fulltext.postings import build_postings
from orderloom.functions.columns import as_column
from orderloom.operators.changes import CHANGE_TYPE, FEED, SEQ
from orderloom.operators.frames import create_local_df, union_all
from orderloom.runtime import run_concurrently, repartition_if_small
from orderloom.sources.files import Folder
from orderloom.sources.store import Draft, TableStore, Version
from orderloom.sources.tracked import apply_new_changes, mark_changes_applied


class FullTextIndex:
    """A persisted full-text index. Changes are published atomically, so the index is always searchable."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.store = TableStore(spark, path)
        state = self.store.latest().state
        if "key" not in state:
            raise LookupError(f"There is no complete full-text index in {path}")
        self.key: str = state["key"]

    @classmethod
    def build(
        cls,
        table: DataFrame,
        key: str,
        columns: Sequence[str],
        path: str,
        check_key: bool = True,
        covered: Sequence[DataFrame] = (),
    ) -> "FullTextIndex":
        """Build an index on text columns. Raises ``ValueError`` if the key has nulls or duplicates.

        ``check_key`` can be disabled for a table that is unique by construction and expensive to compute.
        See ``rebuild`` for ``covered``.
        """
        spark = table.sparkSession
        if not columns or len(set(columns)) < len(columns):
            raise ValueError("An index needs one or more distinct columns")
        draft = TableStore(spark, path).latest().draft()
        if draft.state:
            raise FileExistsError(f"{path} holds an index already")
        draft.state.update(key=key, columns=list(columns), clustered_by=["term", key])
        _populate_index(draft, table, columns, check_key, covered).publish()
        return cls(spark, path)

    @property
    def columns(self) -> list[str]:
        return self.store.latest().state["columns"]

    def postings(self, *columns: str) -> DataFrame:
        """Return the key, ``field``, ``term`` and ``positions`` for the given columns (default: all indexed columns)."""
        version = self.store.latest()
        _require_indexed(version, *columns)
        postings_dfs = (
            version.read(_postings_table_name(column)).withColumn(
                "field", F.lit(column)
            )
            for column in columns or version.state["columns"]
        )
        return union_all(postings_dfs).select(
            as_column(self.key), "field", "term", "positions"
        )

    def add_column(self, table: DataFrame, column: str) -> Version:
        """Index an additional column from the table's current rows, leaving the other columns unchanged."""
        version = self.store.latest()
        if column in version.state["columns"]:
            raise ValueError(f"Column {column!r} is indexed already")
        return _populate_index(version.draft(), table, [column]).publish(
            columns=[*version.state["columns"], column]
        )

    def drop_column(self, column: str) -> Version:
        """Drop a column from the index. This is a metadata-only operation."""
        version = self.store.latest()
        _require_indexed(version, column)
        remaining = [name for name in version.state["columns"] if name != column]
        if not remaining:
            raise ValueError("The last column of an index cannot be dropped")
        return (
            version.draft()
            .drop(_postings_table_name(column))
            .publish(columns=remaining)
        )

    def rebuild(self, table: DataFrame, covered: Sequence[DataFrame] = ()) -> Version:
        """Reindex all current rows using the stored key and columns.

        ``covered`` lists, per feed, the changes already reflected in the table that the index may not have applied.
        These changes, and any older changes to the same keys, are ignored if they arrive later.
        """
        version = self.store.latest()
        return _populate_index(
            version.draft(), table, version.state["columns"], covered=covered
        ).publish()

    def apply_changes(self, changes: DataFrame) -> Version:
        """Apply a change feed that includes all indexed columns. Only the changed rows are reindexed."""
        columns = self.columns
        feed_columns = [FEED] if FEED in changes.columns else []
        feed = changes.select(
            as_column(self.key),
            SEQ,
            CHANGE_TYPE,
            *feed_columns,
            *map(as_column, columns),
        )
        return apply_new_changes(
            self.store,
            self.key,
            feed,
            lambda df: _build_postings_tables(df, self.key, columns),
        )

    def optimize(self) -> Version:
        """Compact applied changes into the term-clustered files, so searches need not read them separately."""
        return self.store.compact()

    def stale_entries(self, table: DataFrame, column: str) -> DataFrame:
        """Return the postings that are out of sync with the table, labeled ``missing``, ``obsolete`` or ``moved``."""
        indexed = self.postings(column).select(
            as_column(self.key), "term", F.col("positions").alias("indexed")
        )
        current = build_postings(
            repartition_if_small(table, self.key), column, self.key
        ).withColumnRenamed("positions", "current")
        problem = (
            F.when(F.isnull("indexed"), "missing")
            .when(F.isnull("current"), "obsolete")
            .otherwise("moved")
        )
        return (
            indexed.join(current, [self.key, "term"], "full")
            .filter(~F.col("indexed").eqNullSafe(F.col("current")))
            .select(
                as_column(self.key),
                "term",
                problem.alias("problem"),
                *(
                    F.zeroifnull(F.array_size(side)).alias(f"{side}_count")
                    for side in ("indexed", "current")
                ),
            )
        )


class Catalog:
    """A folder of named indexes."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    def __contains__(self, name: str) -> bool:
        return "key" in TableStore(self.spark, self.folder.child(name)).latest().state

    def names(self) -> list[str]:
        """List the names of fully built indexes, excluding interrupted builds."""
        return [name for name in self.folder.names() if name in self]

    def create_index(
        self,
        name: str,
        table: DataFrame,
        key: str,
        columns: Sequence[str],
        check_key: bool = True,
    ) -> FullTextIndex:
        return FullTextIndex.build(
            table, key, columns, self.folder.child(name), check_key
        )

    def index(self, name: str) -> FullTextIndex:
        return FullTextIndex(self.spark, self.folder.child(name))

    def describe(self) -> DataFrame:
        """Return one row per index and column, with size metrics computed from the stored postings."""
        indexes = {name: self.index(name) for name in self.names()}
        metrics = ("indexed_rows", "terms", "postings", "occurrences")
        zero_counts = create_local_df(
            self.spark,
            [
                (name, column, index.key, 0, 0, 0, 0)
                for name, index in indexes.items()
                for column in index.columns
            ],
            "index_name string, field string, key_column string, "
            + ", ".join(f"{name} bigint" for name in metrics),
        )
        term_stats = (
            index.postings()
            .groupBy("field", "term")
            .agg(
                # Every text with any words has exactly one at position 0, so counting those avoids a distinct count.
                F.count_if(F.col("positions")[0] == 0).alias("indexed_rows"),
                F.count("*").alias("postings"),
                F.sum(F.size("positions")).alias("occurrences"),
            )
            .withColumns(
                {
                    "index_name": F.lit(name),
                    "key_column": F.lit(index.key),
                    "terms": F.lit(1),
                }
            )
            for name, index in indexes.items()
        )
        grouped = union_all([zero_counts, *term_stats]).groupBy(
            "index_name", "field", "key_column"
        )
        return grouped.agg(*(F.sum(name).alias(name) for name in metrics))


def _postings_table_name(column: str) -> str:
    return f"postings:{column}"


def _build_postings_tables(
    df: DataFrame, key: str, columns: Sequence[str]
) -> dict[str, DataFrame]:
    return {
        _postings_table_name(column): build_postings(df, column, key)
        for column in columns
    }


def _populate_index(
    draft: Draft,
    table: DataFrame,
    columns: Sequence[str],
    check_key: bool = True,
    covered: Sequence[DataFrame] = (),
) -> Draft:
    key = draft.state["key"]
    write = partial(
        draft.write,
        _build_postings_tables(repartition_if_small(table, key), key, columns),
    )
    run_concurrently(
        table.sparkSession,
        [partial(_require_unique, table, key), write] if check_key else [write],
    )
    for changes in covered:
        mark_changes_applied(draft, key, changes)
    return draft


def _require_indexed(version: Version, *columns: str) -> None:
    for column in columns:
        if column not in version.state["columns"]:
            raise ValueError(f"Column {column!r} is not indexed")


def _require_unique(table: DataFrame, key: str) -> None:
    counts = table.groupBy(as_column(key).alias("value")).count()
    if invalid_keys := counts.filter(F.isnull("value") | (F.col("count") > 1)).take(1):
        raise ValueError(
            f"The index key {key!r} must be unique and never null, unlike {invalid_keys[0].value!r}"
        )

"""Pagination of sorted results, with page and item totals on every row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F

from orderloom.functions.columns import ColumnOrName, as_column
from orderloom.operators.ordering import (
    NumberedRows,
    SortKey,
    number_rows,
    extract_partition_id,
    extract_row_offset,
    with_sort_columns,
)
from orderloom.runtime import checkpoint_df

DEFAULT_PAGE_SIZE = 16

# A top-k sends up to this many rows from every partition to one task. Deeper pages use a distributed sort.
TOP_K_ROWS = 1000


def validate_page(page: int | None, page_size: int | None) -> None:
    """Raise ``ValueError`` if the page number or page size is missing or less than 1."""
    if page is None or page_size is None or page < 1 or page_size < 1:
        raise ValueError(
            f"Page and page size must be at least 1, not {page} and {page_size}"
        )


def page_count(total: ColumnOrName, page_size: ColumnOrName) -> Column:
    """Return the number of pages needed for ``total`` rows, using integer ceiling division."""
    size = as_column(page_size).cast("bigint")
    return F.call_function("div", as_column(total) + size - 1, size)


def row_count_subquery(df: DataFrame) -> Column:
    """Return the row count of ``df`` as a scalar subquery that counts in parallel and reads no payload columns."""
    return df.agg(F.count("*")).scalar()


def paginate(
    df: DataFrame,
    sort_keys: Sequence[SortKey],
    page: int = 1,
    page_size: int = DEFAULT_PAGE_SIZE,
    skip: bool = False,
    costly: bool = False,
) -> DataFrame:
    """Return one page of the sorted rows, or all rows if ``skip`` is set. A page past the end is empty.

    The result has ``row_no``, the columns of ``df``, then ``total_pages``, ``page``, ``items_per_page`` and
    ``total_items``. ``sort_keys`` should end in a unique tiebreaker, so that no row appears on two pages.

    The rows and the totals each take one pass over ``df``, which suits a stored table. Set ``costly`` to
    compute an expensive input, such as a join of large tables, only once.
    """
    validate_page(page, page_size)
    if skip or page * page_size > TOP_K_ROWS:
        return get_page(number_rows(df, sort_keys, costly), page, page_size, skip)
    offset = (page - 1) * page_size
    keyed_df, sort_exprs = with_sort_columns(df, sort_keys)
    keyed_df, total = (
        _partition_top_k_and_count(keyed_df, sort_exprs, offset + page_size)
        if costly
        else (keyed_df, row_count_subquery(df))
    )
    # At most TOP_K_ROWS rows remain, and in a single partition monotonically_increasing_id() is consecutive from 0.
    top_df = (
        keyed_df.orderBy(*sort_exprs)
        .limit(offset + page_size)
        .coalesce(1)
        .sortWithinPartitions(*sort_exprs)
    )
    rows = top_df.select(
        (F.monotonically_increasing_id() + 1).alias("row_no"),
        *map(as_column, df.columns),
    )
    return with_page_totals(
        rows.filter(F.col("row_no") > offset), total, page, page_size
    )


def collect_top_rows_and_count(
    df: DataFrame, sort_keys: Sequence[SortKey], limit: int
) -> tuple[list[Row], int]:
    """Collect the top ``limit`` rows (at most ``TOP_K_ROWS``) and the total count in one pass, without a full sort."""
    if limit > TOP_K_ROWS:
        raise ValueError(
            f"Only the first {TOP_K_ROWS} rows can be fetched, not {limit}"
        )
    observation = Observation()
    # Spark stops reading early in a partition that it knows is sorted. The extra sort key forces a full scan.
    extended_keys = [*sort_keys, SortKey(F.spark_partition_id())]
    keyed_df, sort_exprs = with_sort_columns(
        df.observe(observation, F.count("*").alias("rows")), extended_keys
    )
    rows = keyed_df.orderBy(*sort_exprs).limit(limit).collect()
    return rows, len(rows) if len(rows) < limit else observation.get["rows"]


def get_page(
    numbered_rows: NumberedRows, page: int, page_size: int, skip: bool = False
) -> DataFrame:
    """Return a page of already numbered rows, so that multiple pages can reuse one sort."""
    validate_page(page, page_size)
    rows = numbered_rows.rows
    if not skip:
        offset, last_row_no = (
            min(num_pages * page_size, numbered_rows.total)
            for num_pages in (page - 1, page)
        )
        rows = rows.filter(F.col("row_no").between(offset + 1, last_row_no))
    return with_page_totals(rows, F.lit(numbered_rows.total), page, page_size)


def with_page_totals(
    rows: DataFrame, total: Column, page: int, page_size: int
) -> DataFrame:
    """Add ``total_pages``, ``page``, ``items_per_page`` and ``total_items``."""
    total, page, size = (
        F.lit(value).cast("bigint") for value in (total, page, page_size)
    )
    totals = {
        "total_pages": page_count(total, size),
        "page": page,
        "items_per_page": size,
        "total_items": total,
    }
    return rows.withColumns(totals)


def _partition_top_k_and_count(
    df: DataFrame, sort_exprs: Sequence[Column], limit: int
) -> tuple[DataFrame, Column]:
    """Compute each partition's top rows and the total row count in one pass. No other rows are shuffled."""
    top_row = F.when(
        extract_row_offset("_id") < limit, F.struct(*map(as_column, df.columns))
    )
    per_partition_df = checkpoint_df(
        df.sortWithinPartitions(*sort_exprs)
        .withColumn("_id", F.monotonically_increasing_id())
        .groupBy(extract_partition_id("_id"))
        .agg(F.collect_list(top_row).alias("leaders"), F.count("*").alias("rows"))
    )
    return (
        per_partition_df.select(F.inline("leaders")),
        per_partition_df.agg(F.sum("rows")).scalar(),
    )

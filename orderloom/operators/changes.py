"""Change data capture (CDC) feeds: rows with a key, a ``change_seq``, a ``change_type`` and the post-change values.

A feed may be out of order and may replay changes. For each key, the highest ``change_seq`` wins. Sequence numbers are
not comparable across feeds, so every feed except a table's tracked edits carries its name in a ``change_feed`` column.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.columns import as_column

SEQ = "change_seq"
CHANGE_TYPE = "change_type"
FEED = "change_feed"


def is_delete() -> Column:
    """Return whether a change is a delete. Every other change type is an upsert."""
    return F.col(CHANGE_TYPE) == "DELETE"


def get_latest_changes(changes: DataFrame, key: str) -> DataFrame:
    """Return the latest change for each key. Map-side partial aggregation keeps hot keys cheap."""
    non_key_struct = F.struct(
        *(as_column(name) for name in changes.columns if name != key)
    )
    latest = changes.groupBy(as_column(key)).agg(
        F.max_by(non_key_struct, SEQ).alias("_latest")
    )
    return latest.select(as_column(key), "_latest.*")


def apply_changes(
    table: DataFrame, changes: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Apply a feed's upserts and deletes to the table, adding each row's latest ``change_seq``, or null if it has none.

    ``key`` must be unique in the table. Only ``columns`` are updated; other columns keep their values.
    """
    latest = get_latest_changes(
        changes.select(as_column(key), SEQ, CHANGE_TYPE, *map(as_column, columns)), key
    )
    updates = latest.select(
        as_column(key),
        SEQ,
        CHANGE_TYPE,
        F.struct(*map(as_column, columns)).alias("_new"),
    )
    is_unchanged = F.col(SEQ).isNull()
    merged_values = {
        name: F.when(is_unchanged, as_column(name)).otherwise(F.col("_new")[name])
        for name in columns
    }
    return (
        table.join(updates, key, "full")
        .filter(is_unchanged | ~is_delete())
        .withColumns(merged_values)
        .select(*map(as_column, table.columns), SEQ)
    )


def diff_rows(
    old: DataFrame, new: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return the keys that were ``added``, ``removed`` or ``changed``, with ``changed_columns`` for changed keys.

    ``key`` must be unique on both sides. Values are compared exactly, using null-safe equality.
    """
    values = F.struct(*map(as_column, columns))
    before, after = F.col("_old"), F.col("_new")
    joined_df = old.select(as_column(key), values.alias("_old")).join(
        new.select(as_column(key), values.alias("_new")), key, "full"
    )
    changed_columns = F.concat_ws(
        ",", *(F.when(~before[name].eqNullSafe(after[name]), name) for name in columns)
    )
    diff_type = (
        F.when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("changed")
    )
    return joined_df.filter(~before.eqNullSafe(after)).select(
        as_column(key),
        diff_type.alias("difference"),
        F.when(diff_type == "changed", changed_columns).alias("changed_columns"),
    )

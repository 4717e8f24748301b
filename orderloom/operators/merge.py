"""Set-based merge, update-from-join and delete operations. Each returns the resulting rows."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.columns import ColumnOrName, as_column, quote_identifier
from orderloom.operators.frames import union_all
from orderloom.operators.joins import (
    join_aggregates,
    semi_join,
    prepare_for_skew_join,
    anti_join,
    with_join_keys,
)
from orderloom.runtime import staged

Assignments = Sequence[str] | Mapping[str, Column]
"""Target columns and their new values. A plain name takes the source column of the same name."""

OUTCOME, TOUCHED = "_outcome", "_touched"
KEPT = "kept"
UPDATED = "updated"
INSERTED = "inserted"
DELETED = "deleted"
CONFLICT = "conflict"


def source_col(name: str) -> Column:
    """Reference a source column in an assignment."""
    return F.col(f"source.{quote_identifier(name)}")


def target_col(name: str) -> Column:
    """Reference the pre-update value of a target column in an update assignment."""
    return F.col(f"target.{quote_identifier(name)}")


@dataclass(frozen=True)
class MergeResult:
    """The result of a merge.

    ``rows`` holds every target row and every inserted row, with its new values and its ``_outcome``.
    ``set_aside`` holds the rejected source rows, which were not applied.
    """

    rows: DataFrame
    set_aside: DataFrame

    def table(self, with_outcome: bool = False) -> DataFrame:
        """Return the merged table, optionally with an ``outcome`` column."""
        merged_df = self.rows.filter(F.col(OUTCOME) != DELETED)
        return (
            merged_df.withColumnRenamed(OUTCOME, "outcome")
            if with_outcome
            else merged_df.drop(OUTCOME)
        )

    def changes(self, keys: Sequence[str], value_cols: Sequence[str]) -> DataFrame:
        """Return the change log: ``merge_action``, keys and new values of each affected row.

        A matched row is logged even if its values are unchanged. A deleted row has null values.
        """
        outcome = F.col(OUTCOME)
        action = (
            F.when(outcome == UPDATED, "UPDATE")
            .when(outcome == INSERTED, "INSERT")
            .otherwise("DELETE")
        )
        return self.rows.filter(outcome.isin(UPDATED, INSERTED, DELETED)).select(
            action.alias("merge_action"),
            *map(as_column, keys),
            *(
                F.when(outcome != DELETED, as_column(name)).alias(name)
                for name in value_cols
            ),
        )


def merge(
    target: DataFrame,
    source: DataFrame,
    on: Sequence[ColumnOrName],
    update: Assignments,
    insert: Assignments,
    delete_missing: bool = False,
) -> MergeResult:
    """Merge ``source`` into ``target``.

    * A target row that matches exactly one source row is updated. One source row may update many target rows.
    * A target row that matches several is a conflict: it is left unchanged and all its matches are rejected.
    * Unmatched source rows are inserted, including duplicates. Columns not in ``insert`` are null.
    * Unmatched target rows are kept, or deleted if ``delete_missing`` is set.

    Each key is a column name or an expression, evaluated on both sides. Keys containing a null never match.
    Each side is joined only to a one-row-per-key aggregate of the other, so duplicate keys never fan out, and
    a skewed key can be split across tasks, which a full outer join would not allow.
    """
    keyed_target, keys = with_join_keys(target, on)
    keyed_source, _ = with_join_keys(source, on)
    deduped_source = _deduplicate_source(keyed_source, keys)
    match_count = F.col("_matches")
    outcome = F.when(match_count == 1, UPDATED).when(match_count > 1, CONFLICT)
    existing_df = (
        keyed_target.alias("target")
        .join(prepare_for_skew_join(deduped_source).alias("source"), keys, "left")
        .select(
            *_build_update_columns(target, update, match_count == 1),
            outcome.otherwise(DELETED if delete_missing else KEPT).alias(OUTCOME),
        )
    )
    inserts_df = build_insert_rows(
        target, anti_join(source, target, on), insert
    ).withColumn(OUTCOME, F.lit(INSERTED))
    conflicts_df = deduped_source.filter(match_count > 1).join(
        keyed_target.select(*keys).distinct(), keys, "left_semi"
    )
    rejected_df = keyed_source.join(
        prepare_for_skew_join(conflicts_df), keys, "left_semi"
    ).drop(*keys)
    return MergeResult(existing_df.unionByName(inserts_df), rejected_df)


def merge_unique(
    target: DataFrame,
    source: DataFrame,
    key: str,
    columns: Sequence[str],
    delete_missing: bool = False,
) -> MergeResult:
    """A merge after which ``key`` is still unique and never null.

    Source rows whose key is null or repeated are set aside, and a stored row with such a key stays.
    """
    counted_df = join_aggregates(source, source, [key], F.count("*").alias("_copies"))
    is_unique = F.col("_copies").eqNullSafe(1)
    existing_df = merge(target, source, [key], columns, [], delete_missing).rows.filter(
        F.col(OUTCOME) != INSERTED
    )
    inserts_df = build_insert_rows(
        target, anti_join(counted_df.filter(is_unique), target, [key]), [key, *columns]
    )
    return MergeResult(
        existing_df.unionByName(inserts_df.withColumn(OUTCOME, F.lit(INSERTED))),
        counted_df.filter(~is_unique).drop("_copies"),
    )


def merge_per_group(
    target: DataFrame,
    source: DataFrame,
    group_col: str,
    on: Sequence[ColumnOrName],
    update: Assignments,
    insert: Assignments,
    delete_missing: bool = False,
) -> tuple[MergeResult, DataFrame]:
    """Run an atomic merge for each value of ``group_col``, including null, in a single job.

    A group with a conflict is left unchanged and all its source rows are rejected. Returns the merge result
    and the failed groups, each with its number of ``conflicting_rows``.
    """
    # Wrap the key in a struct for a null-safe join, so rows with a null group form a group of their own.
    group_key = [F.struct(as_column(group_col))]
    keys = [*group_key, *on]
    conflicts_df = merge(target, source, keys, update, insert).set_aside
    failed_groups = staged(
        conflicts_df.groupBy(as_column(group_col)).agg(
            F.count("*").alias("conflicting_rows")
        )
    )
    valid_target, valid_source = (
        anti_join(df, failed_groups, group_key) for df in (target, source)
    )
    result = merge(valid_target, valid_source, keys, update, insert, delete_missing)
    unchanged_df = semi_join(target, failed_groups, group_key).withColumn(
        OUTCOME, F.lit(KEPT)
    )
    return (
        MergeResult(
            result.rows.unionByName(unchanged_df),
            semi_join(source, failed_groups, group_key),
        ),
        failed_groups,
    )


def find_conflicting_keys(
    target: DataFrame,
    source: DataFrame,
    on: Mapping[str, ColumnOrName],
    value_cols: Sequence[str],
    *target_agg_exprs: Column,
) -> DataFrame:
    """Return the keys for which multiple source rows match a target row.

    Each key has ``source_rows``, ``variants`` (the number of distinct ``value_cols`` combinations among them),
    ``target_rows`` and any additional aggregates of its target rows.
    """
    keys = [as_column(key).alias(name) for name, key in on.items()]
    duplicate_keys = (
        source.groupBy(*keys, *map(as_column, value_cols))
        .count()
        .groupBy(*map(as_column, on))
        .agg(F.sum("count").alias("source_rows"), F.count("*").alias("variants"))
        .filter(F.col("source_rows") > 1)
    )
    target_stats = target.groupBy(*keys).agg(
        F.count("*").alias("target_rows"), *target_agg_exprs
    )
    return duplicate_keys.join(target_stats, list(on))


def reconcile(
    target: DataFrame, source: DataFrame, key: str, value_cols: Sequence[str]
) -> DataFrame:
    """Classify each source row and each unmatched target row. ``key`` must be unique in the target.

    ``match_class`` is ``source_only``, ``target_only``, ``same`` or ``different``. Each compared column
    appears as ``source_<name>`` and ``target_<name>``.
    """

    def pack_values(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            as_column(key), F.struct(*map(as_column, value_cols)).alias(name)
        )

    packed_target = pack_values(target, "target")
    packed_source = pack_values(source, "source")
    joined_df = union_all(
        [
            packed_source.join(packed_target, key, "left"),
            anti_join(packed_target, packed_source, [key]),
        ]
    )
    match_class = (
        F.when(F.col("target").isNull(), "source_only")
        .when(F.col("source").isNull(), "target_only")
        .when(F.col("source") == F.col("target"), "same")
        .otherwise("different")
    )
    return joined_df.select(
        as_column(key),
        match_class.alias("match_class"),
        *(
            F.col(side)[name].alias(f"{side}_{name}")
            for name in value_cols
            for side in ("source", "target")
        ),
    )


def update_from(
    target: DataFrame,
    source: DataFrame,
    on: Sequence[ColumnOrName],
    assignments: Assignments,
    flag: str | None = None,
) -> DataFrame:
    """Update the target rows that have a match in ``source``. Fails if a target row has multiple matches.

    All assignments read the pre-update values. If ``flag`` is given, a boolean column of that name is added
    to indicate whether each row was matched.
    """
    keyed_target, keys = with_join_keys(target, on)
    deduped_source = _deduplicate_source(with_join_keys(source, on)[0], keys)
    is_matched = F.col("_matches").isNotNull()
    uniqueness_check = F.assert_true(
        ~is_matched | (F.col("_matches") == 1),
        "Several source rows match one target row",
    )
    joined_df = keyed_target.alias("target").join(
        prepare_for_skew_join(deduped_source).alias("source"), keys, "left"
    )
    flag_cols = [is_matched.alias(flag)] if flag else []
    return joined_df.filter(uniqueness_check.isNull()).select(
        *_build_update_columns(target, assignments, is_matched), *flag_cols
    )


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Remove the rows that satisfy ``condition``. Rows for which it evaluates to null are kept."""
    return df.filter(~condition.eqNullSafe(True))


def build_insert_rows(
    target: DataFrame, source: DataFrame, assignments: Assignments
) -> DataFrame:
    """Project the source rows onto the schema of ``target`` for insertion. Unassigned columns are null."""
    exprs = _normalize_assignments(target, assignments)
    return source.alias("source").select(
        *(
            exprs.get(field.name, F.lit(None)).cast(field.dataType).alias(field.name)
            for field in target.schema
        )
    )


def _deduplicate_source(keyed_source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key, with the key's original row count in ``_matches``."""
    first_values = (
        F.first(as_column(name)).alias(name)
        for name in keyed_source.columns
        if name not in keys
    )
    return keyed_source.groupBy(*keys).agg(
        F.count("*").alias("_matches"), *first_values
    )


def _build_update_columns(
    target: DataFrame, assignments: Assignments, condition: Column
) -> list[Column]:
    exprs = _normalize_assignments(target, assignments)
    columns = []
    for field in target.schema:
        value = target_col(field.name)
        if field.name in exprs:
            value = F.when(condition, exprs[field.name].cast(field.dataType)).otherwise(
                value
            )
        columns.append(value.alias(field.name))
    return columns


def _normalize_assignments(
    target: DataFrame, assignments: Assignments
) -> Mapping[str, Column]:
    if unknown_cols := sorted(set(assignments) - set(target.columns)):
        raise ValueError(f"The target has no column {', '.join(unknown_cols)}")
    return (
        assignments
        if isinstance(assignments, Mapping)
        else {name: source_col(name) for name in assignments}
    )

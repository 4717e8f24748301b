"""Client sync: atomically upsert ERP payloads into accounts, users and warehouse assignments.

The three tables share one store with the ledger of processed payloads and the error log. A single
manifest commits them all, so an interrupted run publishes nothing and reruns are idempotent.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.jobs.payloads import (
    SEQUENCE_COLUMN,
    rejection_message,
    payload_sequence,
    validate_payloads,
    with_record_keys,
)
from orderloom.jobs.sync_accounts import (
    resolve_accounts,
    upsert_accounts,
    with_audit_columns,
)
from orderloom.jobs.sync_assignments import get_latest_offers, upsert_assignments
from orderloom.jobs.sync_reach import (
    LOOKUP_KEY,
    filter_affected_accounts,
    build_lookup_entries,
    filter_affected_users,
)
from orderloom.jobs.sync_users import resolve_users, upsert_users
from orderloom.operators.frames import create_local_df, union_all
from orderloom.operators.merge import TOUCHED
from orderloom.runtime import (
    checkpoint_df,
    run_concurrently,
    create_scratch_folder,
    staged,
)
from orderloom.sources.error_log import ERROR_LOG, build_error_entries
from orderloom.sources.files import Folder
from orderloom.sources.store import PATCHES_PER_REWRITE, Draft, TableStore, Version
from orderloom.sources.tables import Tables, load_with_inferred_schema, table_path

ACCOUNTS, USERS, ASSIGNMENTS = SYNCED_TABLES = (
    "client_accounts",
    "portal_users",
    "user_warehouses",
)
LEDGER, LOOKUP = "payload_ledger", "key_lookup"
RUN_FAILED = "run_failed"

_PRIMARY_KEYS = {ACCOUNTS: "client_id", USERS: "user_id", ASSIGNMENTS: "user_id"}
_ID_COLUMNS = ("client_id", "user_id")


@dataclass(frozen=True)
class SyncResult:
    """The store ``version`` visible to readers after a run, and the ``error`` if the run failed."""

    version: Version
    error: Exception | None = None

    def or_raise(self) -> Version:
        if self.error is not None:
            raise self.error
        return self.version


def open_sync_store(
    store: TableStore, tables_dir: str, last_table: str = ASSIGNMENTS
) -> TableStore:
    """Initialize a store by linking the tables in ``tables_dir``, without copying or modifying them.

    Set ``last_table`` to include only accounts, or only accounts and users.
    """
    version = store.latest()
    if ACCOUNTS not in version:
        draft = version.draft()
        table_names = SYNCED_TABLES[: SYNCED_TABLES.index(last_table) + 1]
        for name, table in load_with_inferred_schema(
            store.spark, tables_dir, table_names
        ).items():
            schema_df = with_audit_columns(table) if name == ACCOUNTS else table
            draft.link(name, table_path(tables_dir, name), schema_df.schema)
        draft.publish()
    return store


def log_rejections(payloads: DataFrame, store: TableStore, now: datetime) -> DataFrame:
    """Validate payloads without syncing, append an error log entry for each rejection, and return the log."""
    return store.publish(
        append={ERROR_LOG: _build_rejection_entries(validate_payloads(payloads), now)}
    ).read(ERROR_LOG)


@dataclass(frozen=True)
class ClientSync:
    """Sync client payloads into one store.

    ``warehouses`` is required if the store has assignments. New ids are greater than every ``client_id`` and
    ``user_id`` in the store and in ``referring_tables``, so an orphaned foreign key never resolves to a new row.
    With ``small_batches``, a run reads and writes only the rows it can affect; otherwise it rewrites whole
    tables. ``on_step`` is called with the name of each table after it is written.
    """

    store: TableStore
    warehouses: DataFrame | None = None
    referring_tables: Sequence[DataFrame] = ()
    small_batches: bool = False
    on_step: Callable[[str], None] | None = None

    def __post_init__(self) -> None:
        version = self.store.latest()
        if ACCOUNTS not in version:
            raise LookupError(
                f"{self.store.folder.path} has not been opened for the sync"
            )
        if ASSIGNMENTS in version and self.warehouses is None:
            raise ValueError("Syncing warehouse assignments needs the warehouses")

    def run(self, payloads: DataFrame, now: datetime) -> SyncResult:
        """Apply unprocessed payloads in ``payload_id`` order, using ``now`` (UTC) as the run time.

        An optional ``turn`` column of distinct integers overrides that order.
        A late-arriving payload is applied by the first run that sees it, even if later ones are already synced.
        A failure is logged and returned, and leaves the synced tables unchanged.
        """
        try:
            with create_scratch_folder(self.store.spark) as scratch:
                return SyncResult(self._apply(payloads, now, scratch))
        except Exception as error:
            null_payload_df = create_local_df(
                self.store.spark, [(None,)], "payload_id bigint"
            )
            message = F.lit(f"{type(error).__name__}: {error}")
            entry = build_error_entries(
                null_payload_df, "payload_id", F.lit(RUN_FAILED), message, now
            )
            return SyncResult(self.store.publish(append={ERROR_LOG: entry}), error)

    def _apply(self, payloads: DataFrame, now: datetime, scratch: Folder) -> Version:
        base_version = self.store.latest()
        payloads = payloads.withColumn(SEQUENCE_COLUMN, payload_sequence(payloads))
        bounds = (
            agg_fn(name)
            for name in ("payload_id", SEQUENCE_COLUMN)
            for agg_fn in (F.min, F.max)
        )
        min_payload_id, max_payload_id, min_sequence, max_sequence = payloads.agg(
            *bounds
        ).collect()[0]
        if LEDGER in base_version:
            # The range filter lets a run over recent payloads skip nearly all of a large ledger.
            processed = base_version.read(LEDGER).filter(
                F.col("payload_id").between(min_payload_id, max_payload_id)
            )
            payloads = payloads.join(processed, "payload_id", "left_anti")
        if min_payload_id is None or (LEDGER in base_version and payloads.isEmpty()):
            return base_version
        draft = base_version.draft()
        batch = staged(_flatten_payloads(payloads), scratch)
        records = batch.filter(F.isnotnull("record_no"))
        stored = base_version.read_all(
            name for name in SYNCED_TABLES if name in base_version
        )
        affected = (
            _prune_to_affected_rows(draft, stored, records, scratch)
            if self.small_batches
            else stored
        )

        def get_max_stored_id(column: str) -> int | None:
            return (
                draft.state["highest_ids"][column]
                if self.small_batches
                else _get_max_id(column, stored.values())
            )

        sequence_span = max_sequence - min_sequence
        build_tables = partial(
            self._new_tables,
            affected,
            records,
            get_max_stored_id,
            sequence_span,
            draft.number,
            now,
        )
        tables, _ = run_concurrently(
            self.store.spark, [build_tables, partial(_log_payloads, draft, batch, now)]
        )
        written = run_concurrently(
            self.store.spark,
            (partial(self._write, draft, *entry) for entry in tables.items()),
        )
        if self.small_batches:
            _update_key_lookup(draft, dict(zip(tables, written)), is_addition=True)
        return draft.publish()

    @cached_property
    def _highest_referred(self) -> dict[str, int | None]:
        return {
            column: _get_max_id(column, self.referring_tables) for column in _ID_COLUMNS
        }

    def _new_tables(
        self,
        stored: Tables,
        records: DataFrame,
        get_max_stored_id: Callable,
        sequence_span: int,
        run_id: int,
        now: datetime,
    ) -> Tables:
        """Build the upserted tables. Steps run concurrently, as they read the record history, not each other's output."""
        accounts, users, assignments = map(stored.get, SYNCED_TABLES)

        def get_max_used_id(column: str) -> int:
            max_ids = (get_max_stored_id(column), self._highest_referred[column])
            return max((max_id for max_id in max_ids if max_id is not None), default=0)

        steps = {
            ACCOUNTS: lambda: resolve_accounts(
                accounts, records, get_max_used_id("client_id")
            ),
            USERS: lambda: resolve_users(users, records, get_max_used_id("user_id")),
            ASSIGNMENTS: lambda: get_latest_offers(
                users, accounts, self.warehouses, records, sequence_span
            ),
        }
        resolved = dict(
            zip(
                stored,
                run_concurrently(self.store.spark, (steps[name] for name in stored)),
            )
        )
        tables = {ACCOUNTS: upsert_accounts(accounts, resolved[ACCOUNTS], run_id)}
        if USERS in stored:
            tables[USERS] = upsert_users(
                users, resolved[USERS], resolved[ACCOUNTS], now
            )
        if ASSIGNMENTS in stored:
            tables[ASSIGNMENTS] = upsert_assignments(
                assignments, users, resolved[USERS], resolved[ASSIGNMENTS]
            )
        return tables

    def _write(self, draft: Draft, table_name: str, df: DataFrame) -> DataFrame:
        if self.small_batches:
            df = checkpoint_df(df.filter(TOUCHED))
            draft.patch(table_name, _PRIMARY_KEYS[table_name], df.drop(TOUCHED))
        else:
            draft.write({table_name: df.drop(TOUCHED)})
        if self.on_step:
            self.on_step(table_name)
        return df


def _get_max_id(column: str, tables: Iterable[DataFrame]) -> int | None:
    id_dfs = [table.select(column) for table in tables if column in table.columns]
    return union_all(id_dfs).agg(F.max(column)).first()[0] if id_dfs else None


def _flatten_payloads(payloads: DataFrame) -> DataFrame:
    """Return one row per accepted record, plus one with a null ``record_no`` per rejected or empty payload."""
    accepted_records = F.posexplode_outer(
        F.when(F.isnull("reason"), F.col("records"))
    ).alias("record_no", "record")
    exploded = validate_payloads(payloads).select(
        "payload_id", SEQUENCE_COLUMN, "reason", accepted_records
    )
    return with_record_keys(
        exploded.select(
            "payload_id", SEQUENCE_COLUMN, "reason", "record_no", "record.*"
        )
    )


def _prune_to_affected_rows(
    draft: Draft, stored: Tables, records: DataFrame, scratch: Folder
) -> Tables:
    """Filter the tables to accounts whose card code is in the batch, their users, and the users in the batch."""
    if draft.state.get("keys_noted_for") != _get_latest_folders(draft):
        _update_key_lookup(draft, stored, is_addition=False)
    lookup = draft.read(LOOKUP)
    pruned = {
        ACCOUNTS: filter_affected_accounts(stored[ACCOUNTS], lookup, records, scratch)
    }
    if USERS in stored:
        pruned[USERS] = filter_affected_users(
            stored[USERS], lookup, records, pruned[ACCOUNTS], scratch
        )
    return {**stored, **pruned}


def _update_key_lookup(draft: Draft, tables: Tables, is_addition: bool) -> None:
    """Rebuild or extend the lookup table and cached max ids. Both are valid until another job writes the tables."""
    entries = {LOOKUP: build_lookup_entries(tables[ACCOUNTS], tables.get(USERS))}
    draft.state["clustered_by"] = [LOOKUP_KEY]
    write = (
        partial(draft.write, append=entries)
        if is_addition
        else partial(draft.write, entries)
    )
    _, *new_max_ids = run_concurrently(
        draft.store.spark,
        [write, *(partial(_get_max_id, name, tables.values()) for name in _ID_COLUMNS)],
    )
    old_max_ids = draft.state["highest_ids"] if is_addition else {}
    max_ids = {
        name: max({new_max, old_max_ids.get(name)} - {None}, default=None)
        for name, new_max in zip(_ID_COLUMNS, new_max_ids)
    }
    draft.state.update(highest_ids=max_ids, keys_noted_for=_get_latest_folders(draft))
    if len(draft.tables[LOOKUP].folders) > PATCHES_PER_REWRITE:
        del draft.state["keys_noted_for"]


def _get_latest_folders(version: Version) -> list[str]:
    return [
        version.tables[name].folders[-1] for name in SYNCED_TABLES if name in version
    ]


def _log_payloads(draft: Draft, batch: DataFrame, now: datetime) -> None:
    payloads = batch.filter(F.zeroifnull("record_no") == 0)
    ledger = payloads.select("payload_id", F.isnull("reason").alias("applied")).hint(
        "rebalance"
    )
    draft.write(
        append={LEDGER: ledger, ERROR_LOG: _build_rejection_entries(payloads, now)}
    )


def _build_rejection_entries(validated: DataFrame, now: datetime) -> DataFrame:
    rejected = validated.filter(F.isnotnull("reason"))
    return build_error_entries(
        rejected, "payload_id", F.col("reason"), rejection_message(), now
    )

"""Plans for the client sync and payload validation."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.jobs import sync_assignments
from orderloom.jobs.call_outcomes import compute_call_outcomes
from orderloom.jobs.client_sync import (
    ACCOUNTS,
    ASSIGNMENTS,
    LEDGER,
    USERS,
    ClientSync,
    log_rejections,
    open_sync_store,
)
from orderloom.jobs.nightly import run_nightly
from orderloom.jobs.payloads import (
    RECORD_FIELDS,
    RECORDS,
    extract_accepted_records,
    extract_well_formed_records,
    stage_payloads,
)
from orderloom.jobs.sync_accounts import ACCOUNT_VALUE_COLUMNS, preview_account_changes
from orderloom.jobs.sync_users import NEW_USER_DEFAULTS
from orderloom.jobs.table_changes import publish_merge
from orderloom.operators.frames import union_all
from orderloom.plans.common import RUN_TIME, create_store, create_linked_store
from orderloom.runtime import new_unique_path, repartition_if_small
from orderloom.sources.json_records import detect_schema_drift
from orderloom.sources.store import TableStore, Version
from orderloom.sources.tables import load_table, load_tables


def client_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the full backlog and return each user with their account name and warehouse."""
    synced = _run_sync(spark, data_dir, ASSIGNMENTS)
    user_warehouses = (
        synced.read(ASSIGNMENTS)
        .groupBy("user_id")
        .agg(F.min("warehouse_id").alias("warehouse_id"))
    )
    return (
        with_old_id(synced, USERS, "user_id")
        .join(user_warehouses, "user_id", "left")
        .join(
            synced.read(ACCOUNTS).select("client_id", "card_name"), "client_id", "left"
        )
        .select("old_user_id", "username", "name", "card_name", "warehouse_id")
    )


def client_sync_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the synced accounts. ``old_client_id`` is null for newly inserted accounts."""
    accounts = with_old_id(_run_sync(spark, data_dir, ACCOUNTS), ACCOUNTS, "client_id")
    return accounts.select(
        "client_id", "old_client_id", "company_id", "card_code", *ACCOUNT_VALUE_COLUMNS
    )


def client_sync_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the synced users, each linked to an existing account by ID or to a new account by card code."""
    synced = _run_sync(spark, data_dir, USERS)
    inserted_accounts = with_old_id(synced, ACCOUNTS, "client_id").filter(
        F.isnull("old_client_id")
    )
    new_card_codes = inserted_accounts.select(
        "client_id", F.col("card_code").alias("new_card_code")
    )
    return (
        with_old_id(synced, USERS, "user_id")
        .join(new_card_codes, "client_id", "left")
        .select(
            "user_id",
            "old_user_id",
            "username",
            "name",
            "password",
            "password_validity",
            *NEW_USER_DEFAULTS,
            "company_id",
            F.when(F.isnull("new_card_code"), F.col("client_id")).alias(
                "old_client_id"
            ),
            "new_card_code",
        )
    )


def offered_warehouses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each existing user with every candidate warehouse from the well-formed payloads."""
    records = extract_well_formed_records(load_table(spark, data_dir, "sync_payloads"))
    users, accounts, warehouses = load_tables(
        spark, data_dir, [USERS, ACCOUNTS, "warehouses"]
    ).values()
    return sync_assignments.get_offered_warehouses(users, accounts, warehouses, records)


def client_sync_warehouses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all payloads into the warehouse assignments as one batch and return each row with its merge outcome."""
    store = create_linked_store(spark, data_dir, ASSIGNMENTS)
    result = sync_assignments.merge_assignments(
        store.latest().read(ASSIGNMENTS), offered_warehouses(spark, data_dir)
    )
    return publish_merge(
        result, store, ASSIGNMENTS, ["user_id"], ["warehouse_id"], with_outcome=True
    ).read(ASSIGNMENTS)


def client_sync_error_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an error log entry for each payload that the sync rejects."""
    return log_rejections(
        load_table(spark, data_dir, "sync_payloads"),
        create_store(spark, "errors"),
        RUN_TIME,
    )


def client_sync_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test recovery by counting published rows after an interrupted sync, a restart and a redundant rerun."""
    sync = create_client_sync(spark, data_dir)
    payloads = load_table(spark, data_dir, "sync_payloads")

    def fail_after_accounts(table: str) -> None:
        if table == ACCOUNTS:
            raise InterruptedError("Recovery drill: stopped after the account step")

    replace(sync, on_step=fail_after_accounts).run(payloads, RUN_TIME)
    phase_counts = [_count_published_rows(sync.store, "failed")]
    for phase in ("restarted", "repeated"):
        reopened_store = TableStore(spark, sync.store.folder.path)
        replace(sync, store=reopened_store).run(payloads, RUN_TIME).or_raise()
        phase_counts.append(_count_published_rows(reopened_store, phase))
    return union_all(phase_counts)


def client_sync_call_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate each sync call under strict merge rules and return its outcome and inserted row counts."""
    return compute_call_outcomes(
        *load_tables(spark, data_dir, ["sync_payloads", ACCOUNTS, USERS]).values()
    )


def client_sync_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the sync and return the values it would change in existing accounts."""
    records = extract_accepted_records(load_table(spark, data_dir, "sync_payloads"))
    return preview_account_changes(load_table(spark, data_dir, ACCOUNTS), records)


def payload_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all well-formed payloads and read their typed records from the staging table."""
    return stage_payloads(
        load_table(spark, data_dir, "sync_payloads"), create_store(spark, "records")
    ).read(RECORDS)


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift in the payloads: unknown, missing, nested and truncated fields."""
    return detect_schema_drift(
        repartition_if_small(
            load_table(spark, data_dir, "sync_payloads"), "payload_id"
        ),
        "body",
        RECORD_FIELDS,
    )


def nightly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly backup, sync, index update and report export, and return the size of each output."""
    return run_nightly(
        spark,
        data_dir,
        load_table(spark, data_dir, "sync_payloads"),
        new_unique_path(spark, "nightly"),
        RUN_TIME,
    )


def with_old_id(synced: Version, name: str, key: str) -> DataFrame:
    """Read a synced table and add ``old_<key>``, which is null for inserted rows (IDs above the pre-sync maximum)."""
    max_existing_id = synced.store.version(1).read(name).agg(F.max(key)).scalar()
    return synced.read(name).withColumn(
        f"old_{key}", F.when(F.col(key) <= max_existing_id, F.col(key))
    )


def create_client_sync(
    spark: SparkSession, data_dir: str, last_table: str = ASSIGNMENTS
) -> ClientSync:
    """Create a sync backed by a new store, seeded with the stored tables up to and including ``last_table``."""
    warehouses = (
        load_table(spark, data_dir, "warehouses") if last_table == ASSIGNMENTS else None
    )
    return ClientSync(
        open_sync_store(create_store(spark, "sync"), data_dir, last_table), warehouses
    )


def _run_sync(spark: SparkSession, data_dir: str, last_table: str) -> Version:
    return (
        create_client_sync(spark, data_dir, last_table)
        .run(load_table(spark, data_dir, "sync_payloads"), RUN_TIME)
        .or_raise()
    )


def _count_published_rows(store: TableStore, phase: str) -> DataFrame:
    version = store.latest()
    tables_by_metric = {
        "account_rows": version.read(ACCOUNTS),
        "user_rows": version.read(USERS),
    }
    if LEDGER in version:
        tables_by_metric["payloads_applied"] = version.read(LEDGER).filter("applied")
    tagged_df = union_all(
        table.select(F.lit(name).alias("counted"))
        for name, table in tables_by_metric.items()
    )
    metric_names = ("payloads_applied", "account_rows", "user_rows")
    return tagged_df.agg(
        F.lit(phase).alias("phase"),
        *(F.count_if(F.col("counted") == name).alias(name) for name in metric_names),
    )

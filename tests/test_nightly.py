from datetime import timedelta

import pytest

from orderloom.fulltext.index import Catalog
from orderloom.jobs import nightly
from orderloom.jobs.client_sync import ACCOUNTS, LEDGER, SYNCED_TABLES
from orderloom.jobs.order_report import ReportRequest, list_orders, read_export
from orderloom.sources.snapshot import open_snapshot
from orderloom.sources.store import TableStore
from orderloom.sources.tables import STORED_TABLES, load_table, load_tables
from tests.support import NOW, collect_multiset, make_edit, payload, table


def test_interrupted_run_resumes_and_next_run_is_incremental(
    spark, data_root, tmp_path, monkeypatch
):
    data_dir = str(data_root / "sf0.001")
    output_dir = str(tmp_path)
    tables = load_tables(spark, data_dir, STORED_TABLES)
    payloads = load_table(spark, data_dir, "sync_payloads")

    def raise_interrupt(*_):
        raise InterruptedError("stopped after the sync")

    def list_manifests():
        return set(tmp_path.rglob("manifests/*.json"))

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(nightly.FullTextIndex, "apply_changes", raise_interrupt)
        patch.setattr(nightly, "export_orders", raise_interrupt)
        nightly.run_nightly(spark, data_dir, payloads, output_dir, NOW)
    summary = collect_multiset(
        nightly.run_nightly(spark, data_dir, payloads, output_dir, NOW)
    )
    assert (2, "sync", LEDGER, payloads.count()) in summary

    manifests_before_rerun = list_manifests()
    assert (
        collect_multiset(
            nightly.run_nightly(spark, data_dir, payloads, output_dir, NOW)
        )
        == summary
    )
    assert list_manifests() == manifests_before_rerun

    synced = TableStore(spark, f"{output_dir}/synced").latest()
    backup = open_snapshot(spark, f"{output_dir}/backups/2025-06-30")
    assert collect_multiset(
        backup.read(ACCOUNTS), *tables[ACCOUNTS].columns
    ) == collect_multiset(tables[ACCOUNTS])
    report = list_orders(
        {**tables, **synced.read_all(SYNCED_TABLES)},
        NOW,
        ReportRequest(skip_pagination=True),
    )
    assert collect_multiset(
        read_export(TableStore(spark, f"{output_dir}/reports/2025-06-30").latest())
    ) == collect_multiset(report)

    # Between nightly runs, index an edit whose sequence number is far higher than that of any sync run.
    edited_account = (
        synced.read(ACCOUNTS).dropna(subset=["card_code", "company_id"]).first()
    )
    edits = table(
        "account_edits",
        [make_edit(10**6, edited_account.client_id, card_name="Hotel Today")],
    )
    Catalog(spark, f"{output_dir}/catalog").index(ACCOUNTS).apply_changes(edits)

    account_keys = [("Z1", 1), (edited_account.card_code, edited_account.company_id)]
    records = (
        dict(cardcode=code, companyId=company, cardname="Hotel Tomorrow")
        for code, company in account_keys
    )
    new_payloads = table("sync_payloads", [payload(10**9, *records)])
    nightly.run_nightly(
        spark,
        data_dir,
        payloads.union(new_payloads),
        output_dir,
        NOW + timedelta(days=1),
    )
    assert collect_multiset(
        open_snapshot(spark, f"{output_dir}/backups/2025-07-01").read(ACCOUNTS)
    ) == collect_multiset(synced.read(ACCOUNTS))
    index = Catalog(spark, f"{output_dir}/catalog").index(ACCOUNTS)
    accounts = synced.store.latest().read(ACCOUNTS)
    assert accounts.count() == synced.read(ACCOUNTS).count() + 1
    assert all(
        index.stale_entries(accounts, column).isEmpty() for column in index.columns
    )

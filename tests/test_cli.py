import pytest

from orderloom.cli import main
from tests.support import make_edit, write_tables


@pytest.fixture
def run(capsys):
    def run_cli(*args, status=0):
        assert main(["--now", "2025-07-01T02:00", *map(str, args)]) == status
        captured = capsys.readouterr()
        return captured.err if status else captured.out

    return run_cli


@pytest.fixture
def data(data_root):
    return data_root / "sf0.001"


def test_orders_are_printed_or_written_to_parquet(run, spark, data, tmp_path):
    assert (
        run("orders", data, "--page-size", 3, "--order-by", "Cliente").count(
            "?type=order"
        )
        == 3
    )
    run("--output", tmp_path / "page", "plan", "orders.order_listing", data)
    assert spark.read.parquet(str(tmp_path / "page")).count() == 16


def test_invalid_input_prints_error_and_exits_nonzero(run, data, tmp_path):
    assert "ASC or DESC" in run("orders", data, "--direction", "UP", status=1)
    assert "no manifest" in run("verify", tmp_path, status=1)
    assert "no plan" in run("plan", "orders.nothing", data, status=1)


def test_merge_reports_published_tables(run, data, tmp_path):
    input_paths = data / "client_accounts.parquet", data / "erp_extract.parquet"
    output = run(
        "merge",
        *input_paths,
        tmp_path,
        "--on",
        "client_id",
        "--update",
        "price_list",
        "--insert",
        "client_id",
    )
    assert "Rows were touched." in output and "change_log" in output


def test_index_build_stream_search_and_list(run, tmp_path):
    write_tables(
        tmp_path,
        client_accounts=[dict(client_id=1, card_code="FIRST", card_name="old")],
    )
    write_tables(
        tmp_path / "inbox" / "monday",
        account_edits=[make_edit(1, 1, card_name="Hotel Sol")],
    )
    index_path = tmp_path / "catalog" / "accounts"
    accounts_path = tmp_path / "client_accounts.parquet"
    run("index-build", index_path, accounts_path, "client_id", "card_name")
    run("stream-index", tmp_path / "inbox", index_path)
    assert "FIRST" in run("search", index_path, accounts_path, "card_name", "hotel sol")
    assert "card_name" in run("index-list", tmp_path / "catalog")


def test_backup_and_restore_directory(run, data, tmp_path):
    assert "embeddings: 500 rows" in run("backup", data, tmp_path / "snapshot")
    assert "companies: 9 rows" in run(
        "restore", tmp_path / "snapshot", tmp_path / "restored"
    )
    assert "prefix" in run("read", tmp_path / "restored", "companies")


def test_backup_and_dump_include_unknown_and_empty_tables(run, spark, tmp_path):
    source_dir = write_tables(tmp_path / "origin", companies=[])
    spark.range(3).write.parquet(f"{source_dir}/price lists.parquet")
    run("dump", source_dir, tmp_path / "dump")
    for output in (
        run("backup", source_dir, tmp_path / "all"),
        run("load", tmp_path / "dump", tmp_path / "loaded"),
    ):
        assert "price lists: 3 rows" in output and "companies: 0 rows" in output
    assert "price lists" not in run(
        "backup", source_dir, tmp_path / "some", "--tables", "companies"
    )
    assert "absent" in run(
        "backup",
        source_dir,
        tmp_path / "none",
        "--tables",
        "companies",
        "absent",
        status=1,
    )
    assert "no table" in run("backup", tmp_path / "dump", tmp_path / "none", status=1)

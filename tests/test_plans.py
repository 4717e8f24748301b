"""Check that every plan with a reference SQL query returns exactly the same result as that query."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from orderloom.plans import (
    fulltext,
    fulltext_sql,
    merges,
    merges_sql,
    orders,
    orders_sql,
    screens,
    screens_sql,
    snapshots,
    snapshots_sql,
    streams,
    streams_sql,
    sync,
    sync_sql,
)
from orderloom.sources.tables import SCHEMAS
from tests.support import assert_matches_sql

SQL_MODULES = {
    orders: orders_sql,
    screens: screens_sql,
    sync: sync_sql,
    merges: merges_sql,
    fulltext: fulltext_sql,
    snapshots: snapshots_sql,
    streams: streams_sql,
}
CASES = [
    pytest.param(plan, getattr(sql_module, name.upper()), id=name)
    for plan_module, sql_module in SQL_MODULES.items()
    for name, plan in vars(plan_module).items()
    if getattr(plan, "__module__", None) == plan_module.__name__
    and hasattr(sql_module, name.upper())
]

# Number of leading non-nullable columns per table. Unlisted tables default to 1.
REQUIRED_COLUMN_COUNTS = dict(
    erp_extract=0,
    user_warehouses=2,
    sync_payloads=2,
    payload_arrivals=2,
    account_edits=5,
)
TABLES_ALLOWING_DUPLICATES = {
    "erp_extract",
    "user_warehouses",
    "payload_arrivals",
    "account_edits",
}


def inject_nulls(row, columns):
    """Randomly null out columns, seeding on the row so that duplicates of a replayed edit stay identical."""
    rng = random.Random(repr(row))
    return row | {column: None for column in columns if rng.random() < 0.02}


@pytest.fixture(scope="module")
def data_dir(data_root, tmp_path_factory):
    """Write shuffled copies of the sample tables, adding nulls and duplicate rows where allowed."""
    rng = random.Random(2)
    output_dir = tmp_path_factory.mktemp("tables")
    for name in [*SCHEMAS, "documents"]:
        sample = pq.read_table(data_root / "sf0.01" / f"{name}.parquet")
        nullable_columns = sample.column_names[REQUIRED_COLUMN_COUNTS.get(name, 1) :]
        rows = [inject_nulls(row, nullable_columns) for row in sample.to_pylist()]
        if name in TABLES_ALLOWING_DUPLICATES:
            rows += rng.sample(rows, len(rows) // 20)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, sample.schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


@pytest.mark.parametrize("plan, sql", CASES)
def test_plan_matches_reference_sql(spark, data_dir, plan, sql):
    assert_matches_sql(plan(spark, data_dir), sql, data_dir)

"""Helpers for building small test inputs and comparing results."""

import json
import unicodedata
from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from itertools import groupby
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderloom.operators.frames import create_local_df
from orderloom.sources.tables import SCHEMAS

NOW = datetime(2025, 7, 1, 2, 0)


def make_df(ddl, *values):
    return create_local_df(SparkSession.active(), values, ddl)


def make_arrow_table(name, records):
    return pa.Table.from_pylist(
        list(records), to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def table(name, records):
    """Build a DataFrame from dicts using the named portal table's schema. Omitted columns are null."""
    return SparkSession.active().createDataFrame(
        make_arrow_table(name, records), StructType.fromDDL(SCHEMAS[name])
    )


def write_tables(folder, **tables):
    folder.mkdir(parents=True, exist_ok=True)
    for name, records in tables.items():
        pq.write_table(make_arrow_table(name, records), folder / f"{name}.parquet")
    return str(folder)


def corrupt_parquet_data(path):
    """Zero out a Parquet file's data pages but keep its footer statistics, so a scan succeeds only if it skips the file."""
    data = path.read_bytes()
    footer_offset = len(data) - 8 - int.from_bytes(data[-8:-4], "little")
    path.write_bytes(data[:4] + bytes(footer_offset - 4) + data[footer_offset:])
    path.with_name(f".{path.name}.crc").unlink(missing_ok=True)


def payload(payload_id, *records, sent_at=NOW):
    return {"payload_id": payload_id, "sent_at": sent_at, "body": json.dumps(records)}


def make_edit(change_seq, client_id, change_type="UPDATE", **fields):
    timestamps = {"changed_at": NOW, "captured_at": NOW}
    return {
        "change_seq": change_seq,
        "client_id": client_id,
        "change_type": change_type,
        **timestamps,
        **fields,
    }


def collect_multiset(df, *columns):
    """Collect the rows as a multiset of tuples."""
    return Counter(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def multiset_of(*values):
    return Counter(values)


def column(df, name):
    return [row[name] for row in df.collect()]


def reference_tokenize(text):
    runs = groupby(
        (text or "").lower(),
        lambda character: unicodedata.category(character)[0] in "LN",
    )
    return ["".join(characters) for is_word, characters in runs if is_word]


def reference_phrase_positions(text, query):
    terms = reference_tokenize(text)
    phrase = reference_tokenize(query)
    return [
        position
        for position in range(len(terms))
        if phrase and terms[position : position + len(phrase)] == phrase
    ]


def get_executed_plan(df):
    """Run the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(values):
    conf = SparkSession.active().conf
    original_values = {name: conf.get(name) for name in values}
    try:
        for name, value in values.items():
            conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            conf.set(name, value)


def assert_matches_sql(df, sql, data_dir):
    """Assert that column names, types and rows, including duplicates, match DuckDB's result on the same tables."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(path)).create_view(path.stem)
        conn.register("actual", df.toArrow())
        conn.execute(f"CREATE TABLE expected AS {sql}")
        actual = conn.table("actual")
        expected = conn.table("expected")
        assert list(zip(actual.columns, actual.types)) == list(
            zip(expected.columns, expected.types)
        )
        assert conn.sql("FROM actual EXCEPT ALL FROM expected").fetchall() == []
        assert conn.sql("FROM expected EXCEPT ALL FROM actual").fetchall() == []
        assert len(expected) > 0, "An empty result proves nothing"

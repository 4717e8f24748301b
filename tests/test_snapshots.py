"""Tests for snapshots, SQL dumps and profiling. All corrupt snapshots and truncated dumps are synthetic."""

import shutil
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from orderloom.operators.profile import (
    compute_column_checksums,
    compute_column_counts,
    count_orphaned_keys,
)
from orderloom.plans.snapshots import snapshot_whole_source
from orderloom.runtime import new_unique_path
from orderloom.sources.snapshot import (
    SnapshotError,
    export_snapshot,
    is_complete,
    open_snapshot,
    restore_snapshot,
    verify_snapshot,
)
from orderloom.sources.sql_dump import (
    SqlDump,
    build_insert_statements,
    load_dump,
    write_dump,
)
from orderloom.sources.sql_values import DumpError
from tests import support
from tests.support import (
    collect_multiset,
    multiset_of,
    column,
    get_executed_plan,
    make_df,
)

EDGE_CASE_STRINGS = [
    None,
    "",
    "NULL",
    " a ",
    "it's",
    "''",
    '"',
    "\\",
    "\\n",
    "\\'",
    "a\r\nb\x00\x1a\t",
    "),(",
    ");",
    "ñ📦\u2028",
]


@pytest.fixture(scope="module")
def tables():
    all_types_schema = "a boolean, b smallint, c bigint, d double, e decimal(6,2), f binary, g date, h timestamp_ntz"
    timestamp = datetime(2025, 3, 9, 2, 30, 0, 10)
    values = (
        True,
        -3,
        -(2**63),
        1.5e-20,
        Decimal("-1.50"),
        b"\x00'",
        date(2024, 2, 29),
        timestamp,
    )
    return {
        "texts": make_df(
            "`N° a.b` int, `odd``name` string",
            *enumerate(EDGE_CASE_STRINGS),
            (0, None),
            (99, "'\\" * 50_000),
        ),
        "every type": make_df(all_types_schema, values, (None,) * 8),
        "empty": make_df("id bigint, note string"),
    }


def collect_tables(tables):
    return {name: (df.dtypes, collect_multiset(df)) for name, df in tables.items()}


def test_snapshot_is_self_contained(spark, tables, tmp_path):
    export_snapshot(
        spark, tables, str(tmp_path / "snapshot"), as_of=datetime(2025, 7, 8)
    )
    copy_path = shutil.copytree(tmp_path / "snapshot", tmp_path / "copy")
    assert all(
        "/copy/" in file
        for file in verify_snapshot(open_snapshot(spark, str(copy_path)))
        .read("texts")
        .inputFiles()
    )
    restored = restore_snapshot(spark, str(copy_path), str(tmp_path / "restored"))
    assert collect_tables(restored.read_all()) == collect_tables(tables)
    assert restored.state["as_of"] == "2025-07-08 00:00:00"


def test_interrupted_export_is_rejected_and_can_be_retried(spark, tmp_path):
    path = str(tmp_path / "snapshot")
    df = spark.range(5)
    with pytest.raises(PySparkException, match="stopped"):
        export_snapshot(
            spark,
            {"a": df, "b": df.filter(F.raise_error("stopped").cast("boolean"))},
            path,
        )
    with pytest.raises(SnapshotError, match="no manifest"):
        restore_snapshot(spark, path, str(tmp_path / "restored"))
    assert export_snapshot(spark, {"a": df, "b": df}, path).read("a").count() == 5
    with pytest.raises(FileExistsError):
        export_snapshot(spark, {"a": df}, path)


@pytest.mark.parametrize("write", [export_snapshot, write_dump])
def test_rejects_writing_to_input_directory(spark, tmp_path, write):
    path = str(tmp_path / "numbers")
    spark.range(5).write.parquet(path)
    with pytest.raises(FileExistsError):
        write(spark, {"numbers": spark.read.parquet(path)}, path)


def test_rejects_snapshot_with_missing_file(spark, tmp_path):
    path = str(tmp_path / "snapshot")
    destination = str(tmp_path / "restored")
    export_snapshot(spark, {"a": spark.range(0, 10, 1, 2)}, path)
    next(tmp_path.glob("snapshot/tables/*/part-*")).unlink()
    with pytest.raises(SnapshotError, match="has 5 rows"):
        verify_snapshot(open_snapshot(spark, path))
    with pytest.raises(SnapshotError, match="has 5 rows"):
        restore_snapshot(spark, path, destination)
    assert not is_complete(spark, destination)


def test_full_snapshot_includes_all_tables_and_fails_on_unreadable_table(
    spark, tmp_path
):
    df = make_df(
        "text string, list array<float>, x double",
        ("📦ñ", [None, 1.0], float("nan")),
        ("", [], None),
    )
    df.union(df).write.parquet(str(tmp_path / "new.parquet"))
    make_df("id int").write.parquet(str(tmp_path / "empty.parquet"))
    assert collect_multiset(snapshot_whole_source(spark, str(tmp_path))) == multiset_of(
        ("new", "text", 1, 4, 0, 4),
        ("new", "list", 2, 4, 0, 4),
        ("new", "x", 3, 4, 2, 0),
        ("empty", "id", 1, 0, 0, 0),
    )
    (tmp_path / "broken.parquet").mkdir()
    with pytest.raises(PySparkException):
        snapshot_whole_source(spark, str(tmp_path))


def test_batches_rows_into_insert_statements_without_shuffle(spark):
    statements_df = build_insert_statements(
        "t", spark.range(0, 14, 1, 2), rows_per_statement=3
    )
    assert column(statements_df, "row_count") == [
        3,
        3,
        1,
    ] * 2 and "Exchange" not in get_executed_plan(statements_df)


def test_statements_are_single_lines_with_fixed_formats():
    timestamp = datetime(2025, 3, 9, 2, 30)
    df = make_df(
        "n int, text string, at timestamp_ntz",
        (-1, "a'\"\\\n\r\x00\x1a\t", timestamp),
        (None,) * 3,
    )
    assert column(build_insert_statements("t", df), "sql_line") == [
        r"""INSERT INTO `t` VALUES (-1,'a\'\"\\\n\r\0\Z"""
        + "\t','2025-03-09 02:30:00.000000');",
        "INSERT INTO `t` VALUES (NULL,NULL,NULL);",
    ]


@pytest.mark.parametrize("rows_per_statement", [1, 3])
def test_dump_round_trip_preserves_schema_and_rows(
    spark, tables, tmp_path, rows_per_statement
):
    path = str(tmp_path / "dump")
    write_dump(spark, tables, path, rows_per_statement)
    assert collect_tables(
        load_dump(spark, path, str(tmp_path / "loaded")).read_all()
    ) == collect_tables(tables)
    with pytest.raises(FileExistsError):
        write_dump(spark, tables, path)


@settings(max_examples=4, deadline=None, derandomize=True)
@given(st.lists(st.text("\\'\"n0Z,();X \n\r\x00\x1a\x85é"), min_size=100, max_size=200))
def test_dump_round_trip_preserves_arbitrary_text(spark, texts):
    path = new_unique_path(spark, "dump")
    df = make_df("a string, b string", *zip(texts, reversed(texts)))
    write_dump(spark, {"t": df}, path, rows_per_statement=7)
    assert collect_multiset(SqlDump(spark, path).table("t")) == collect_multiset(df)


DUMP_HEADER = """-- A dump in one file
/*!40101 SET NAMES utf8mb4 */;
DROP TABLE IF EXISTS `notes`;
CREATE TABLE `notes` (
  `id` int(11) unsigned NOT NULL AUTO_INCREMENT,
  `note` varchar(20) DEFAULT NULL,
  PRIMARY KEY (`id`)
) ENGINE=InnoDB;
LOCK TABLES `notes` WRITE;
"""


def test_loads_single_file_dump_from_external_tool(spark, tmp_path):
    path = tmp_path / "dump.sql"
    path.write_text(
        DUMP_HEADER
        + "INSERT INTO `notes` VALUES (1,'it''s'), (4000000000, 'a\\tb');\r\nUNLOCK TABLES;\n"
    )
    expected = (
        [("id", "bigint"), ("note", "string")],
        multiset_of((1, "it's"), (4_000_000_000, "a\tb")),
    )
    assert collect_tables(SqlDump(spark, str(path)).tables()) == {"notes": expected}


@pytest.mark.parametrize(
    "ending",
    [
        "(1,'a'),(2,'b')",
        "(1,'a'),(2,'b);",
        "(1,'a\\');",
        "(1,'a'),(2);",
        "(1,'a',2,'b');",
        "",
    ],
)
def test_rejects_truncated_or_malformed_statement(spark, tmp_path, ending):
    path = tmp_path / "dump.sql"
    destination = str(tmp_path / "loaded")
    path.write_text(
        DUMP_HEADER
        + ("INSERT INTO `notes` VALUES " + ending if ending else "INSERT INTO `no")
    )
    with pytest.raises(DumpError, match="cut off or malformed"):
        load_dump(spark, str(path), destination)
    assert not is_complete(spark, destination)


def test_unsupported_insert_syntax_is_rejected_not_skipped(spark, tmp_path):
    (tmp_path / "dump.sql").write_text(
        DUMP_HEADER + "INSERT IGNORE INTO `notes` VALUES (1,'a');"
    )
    with pytest.raises(DumpError, match="cut off or malformed"):
        SqlDump(spark, str(tmp_path / "dump.sql")).table("notes").collect()


MULTI_DATABASE_DUMP = b"""/*!40101 SET @OLD=@@CHARACTER_SET_CLIENT */;
CREATE SCHEMA /*!32312 IF NOT EXISTS*/ `shop`;
USE `shop`;
create table t (id int NOT NULL, on_sale bit(1), flags bit(12), photo blob, kind enum('a,b',')') COMMENT 'x;y',
  twice int GENERATED ALWAYS AS ((`id` * 2)) VIRTUAL, KEY k (id, kind));
CREATE TABLE `log` (
  `id` int
);
INSERT INTO `t` VALUES (1,_binary '\x01',_binary '\x01\\0',_binary '\xff\xc3\\'\\\\','\xc3\xb1');
INSERT INTO t VALUES (2,b'0',b'101',0x00ff,NULL);
insert into `t` (`flags`, ID) values (7,3),(NULL,4);
   INSERT INTO `t` VALUES (5,'\\0',0x0102,'','') ;
DELIMITER ;;
/*!50003 CREATE*/ /*!50017 DEFINER=`root`@`%`*/ /*!50003 TRIGGER `noted` AFTER INSERT ON `t` FOR EACH ROW BEGIN
INSERT INTO `log` VALUES (1);
END */;;
CREATE DEFINER=`root`@`%` PROCEDURE `fill`()
BEGIN
  -- It's not run by a load.
  CREATE TABLE nothing (id int);
INSERT INTO `t` VALUES (9,0,0,NULL,NULL);
  INSERT INTO nothing SELECT 1;
END ;;
CREATE TRIGGER short AFTER DELETE ON t FOR EACH ROW
INSERT INTO `log` VALUES (2);;
DELIMITER ;
/* Left out:
INSERT INTO `log` VALUES (3);
*/
use erp;
CREATE TABLE `t` (`note` text);
INSERT INTO `t` VALUES ('-- /* INSERT');
INSERT INTO shop.t (id) VALUES (6);
"""


def test_loads_multiline_insert_spanning_input_splits(spark, tmp_path):
    values_sql = ",\r\n".join(f"({i},'it\\'s ({i});')" for i in range(200))
    (tmp_path / "dump.sql").write_text(
        DUMP_HEADER
        + f"INSERT INTO `notes` VALUES\r\n{values_sql};\r\n" * 2
        + "UNLOCK TABLES;\n"
    )
    with support.settings({"spark.sql.files.maxPartitionBytes": "1000"}):
        loaded = load_dump(spark, str(tmp_path / "dump.sql"), str(tmp_path / "loaded"))
    assert collect_multiset(loaded.read("notes")) == {
        (i, f"it's ({i});"): 2 for i in range(200)
    }


@pytest.mark.parametrize("before_rows", [b" ", b"\n"])
@pytest.mark.parametrize("split_bytes", ["100", "128m"])
def test_loads_multi_database_dump_and_skips_non_data_statements(
    spark, tmp_path, split_bytes, before_rows
):
    (tmp_path / "dump.sql").write_bytes(
        MULTI_DATABASE_DUMP.replace(b"VALUES ", b"VALUES" + before_rows)
    )
    with support.settings({"spark.sql.files.maxPartitionBytes": split_bytes}):
        loaded = load_dump(spark, str(tmp_path / "dump.sql"), str(tmp_path / "loaded"))
    assert {name: collect_multiset(df) for name, df in loaded.read_all().items()} == {
        "shop.t": multiset_of(
            (1, True, 256, b"\xff\xc3'\\", "ñ"),
            (2, False, 5, b"\x00\xff", None),
            (3, None, 7, None, None),
            (4, None, None, None, None),
            (5, False, 258, b"", ""),
            (6, None, None, None, None),
        ),
        "shop.log": multiset_of(),
        "erp.t": multiset_of(("-- /* INSERT",)),
    }
    assert loaded.state["origins"]["erp.t"] == ["erp", "t"]


@pytest.mark.parametrize(
    "text, complaint",
    [
        ("SET NAMES utf8;\n", "no table"),
        (DUMP_HEADER + "INSERT INTO other VALUES (1,'a');", "undeclared table other"),
        (
            DUMP_HEADER + "USE elsewhere;\nINSERT INTO notes VALUES (1,'a');",
            "undeclared table elsewhere.notes",
        ),
        (DUMP_HEADER * 2, "notes twice"),
        (DUMP_HEADER + "INSERT INTO notes (note) VALUES ('a');", "do not fit"),
        (DUMP_HEADER + "INSERT INTO notes (id, id) VALUES (1,2);", "do not fit"),
        (DUMP_HEADER + "INSERT INTO notes VALUES\n(1,'a'),\n(2,'b')", "cut off"),
        (DUMP_HEADER + "INSERT INTO notes VALUES\n(1,'a')\n(2,'b');", "cut off"),
        (
            DUMP_HEADER
            + "INSERT INTO notes VALUES\n(1,'a'),\nINSERT INTO notes VALUES (2,'b');\n(3,'c');",
            "cut off",
        ),
        (DUMP_HEADER + "INSERT INTO notes VALUES (1,'a');\n(2,'b');", "cut off"),
        (DUMP_HEADER + "INSERT INTO notes VALUES (1,'a\n\n(b');", "cut off"),
        (DUMP_HEADER + "UNLOCK TABLES; INSERT INTO notes VALUES (1,'a');", "cut off"),
        (
            DUMP_HEADER
            + "SET x = 1\nINSERT INTO notes VALUES (1,'a');\nUNLOCK TABLES;",
            "cut off",
        ),
        (DUMP_HEADER + "/* never closed\nINSERT INTO notes VALUES (1,'a');", "cut off"),
        (
            DUMP_HEADER + "/*!40000 INSERT INTO notes VALUES (1,'a') */;",
            "cannot be loaded",
        ),
        (DUMP_HEADER + "UPDATE notes SET id = 2;", "cannot be loaded"),
        (
            DUMP_HEADER + "CREATE TABLE copy (id int) SELECT id FROM notes;",
            "cannot be loaded",
        ),
        (DUMP_HEADER + "INSERT INTO notes VALUES (1,DEFAULT);", "malformed"),
        (DUMP_HEADER + "INSERT INTO notes VALUES ('one','a');", "malformed"),
    ],
)
def test_invalid_dump_raises_instead_of_dropping_rows(spark, tmp_path, text, complaint):
    (tmp_path / "dump.sql").write_text(text)
    with pytest.raises(DumpError, match=complaint):
        load_dump(spark, str(tmp_path / "dump.sql"), str(tmp_path / "loaded"))
    assert not is_complete(spark, str(tmp_path / "loaded"))


def test_accepts_dump_with_many_table_definitions(spark, tmp_path):
    columns_ddl = ",\n".join(f"  `c{i}` int" for i in range(100))
    (tmp_path / "dump.sql").write_text(
        "".join(f"CREATE TABLE `t{n}` (\n{columns_ddl}\n);\n" for n in range(2001))
    )
    assert len(SqlDump(spark, str(tmp_path / "dump.sql")).outline.tables) == 2001


def test_rejects_dump_with_missing_file(spark, tmp_path):
    write_dump(spark, {"a": spark.range(0, 10, 1, 2)}, str(tmp_path / "dump"))
    next(tmp_path.glob("dump/*/*/part-*")).unlink()
    with pytest.raises(DumpError, match="has 5 rows"):
        load_dump(spark, str(tmp_path / "dump"), str(tmp_path / "loaded"))


def test_rejects_dump_with_missing_or_truncated_ddl(spark, tmp_path):
    with pytest.raises(DumpError, match="not a complete dump"):
        SqlDump(spark, str(tmp_path))
    (tmp_path / "dump.sql").write_text(DUMP_HEADER.partition("  PRIMARY")[0])
    with pytest.raises(DumpError, match="cut off"):
        SqlDump(spark, str(tmp_path / "dump.sql"))


def test_profiles_distinguish_nulls_from_empty_strings_and_include_empty_tables():
    rows = [
        (2**63 - 1, "", datetime(1969, 12, 31)),
        (2**63 - 1, "NULL", None),
        (-5, "📦 ", None),
        (None, None, None),
    ]
    tables = {
        "t": make_df("n bigint, text string, at timestamp_ntz", *rows),
        "empty": make_df("id int"),
    }
    assert collect_multiset(compute_column_counts(tables)) == multiset_of(
        ("t", "n", 1, 4, 1, 2),
        ("t", "text", 2, 4, 1, 3),
        ("t", "at", 3, 4, 3, 1),
        ("empty", "id", 1, 0, 0, 0),
    )
    assert collect_multiset(compute_column_checksums(tables)) == multiset_of(
        ("t", "n", 4, 1, (2**64 - 7) % 1_000_000_007),
        ("t", "text", 4, 1, 6),
        ("t", "at", 4, 3, -86_400_000_000 % 1_000_000_007),
        ("empty", "id", 0, 0, 0),
    )


def test_distinct_count_is_exact_for_negative_and_positive_integers():
    df = make_df("n smallint", *zip([*range(-130, 130), *range(-130, 130, 3), None]))
    assert collect_multiset(
        compute_column_counts({"t": df}), "null_count", "distinct_count"
    ) == multiset_of((1, 260))


def test_counts_orphaned_rows_and_distinct_orphaned_keys():
    ids_by_table = {"parent": [1], "child": [1, 2, 2, 3, None], "none": []}
    tables = {
        name: make_df("id int", *zip(values)) for name, values in ids_by_table.items()
    }
    assert collect_multiset(
        count_orphaned_keys(tables, {"parent": ("id", ["child", "none"])})
    ) == multiset_of(("child", "id", 5, 1, 3, 2), ("none", "id", 0, 0, 0, 0))

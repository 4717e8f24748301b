"""Tests for reading and writing WARC archives. All pages, forged headers and corrupt files are synthetic."""

import base64
import gzip
import hashlib
import random
import zlib
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.errors import PythonException

from orderloom.llm.warc import WarcLayout, read_warc, resolve_revisits, write_warc
from orderloom.sources.files import Folder
from tests.llm.support import LONG_TEXT, with_colliding_columns
from tests.support import collect_multiset, multiset_of, make_df

FETCHED_AT = datetime(2025, 7, 1, 2, 30)
SMALL_FILE_LAYOUT = WarcLayout(shard_bytes=60_000, max_file_bytes=20_000)


def pages(*rows):
    return make_df("page_id bigint, url string, html string", *rows)


def read_warc_files(archive_dir):
    return {
        path.name: path.read_bytes() for path in sorted(archive_dir.glob("*.warc.gz"))
    }


@pytest.fixture(scope="module")
def crawl():
    rng = random.Random(6)
    bodies = (
        "é" * 500 if page_id % 3 == 0 else rng.randbytes(rng.randrange(1500)).hex()
        for page_id in range(300)
    )
    return [
        (page_id, f"https://example.org/{page_id}", body)
        for page_id, body in enumerate(bodies)
    ]


def test_edge_case_pages_round_trip_and_large_payloads_are_deduplicated(
    spark, tmp_path
):
    large = "é" * 500
    small = "x" * 999
    forged = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    rows = [
        (1, "a", large),
        (3, "c", large),
        (3, "c", large),
        (None, "n", large),
        (4, "d", small),
        (5, "d", small),
    ]
    rows += [
        (6, None, None),
        (7, "ñ b\r\nWARC-Type: x", forged),
        (-(2**63), "", LONG_TEXT),
    ]
    archive_dir = str(tmp_path / "an archive")
    write_warc(
        with_colliding_columns(pages(*rows), "payload", "place", "shard"),
        archive_dir,
        FETCHED_AT,
        WarcLayout(5000),
    )
    records_df = resolve_revisits(read_warc(spark, archive_dir), "payload")
    assert collect_multiset(
        records_df,
        "page_id",
        "url",
        records_df.payload.cast("string"),
        "record_type",
        "refers_to",
    ) == multiset_of(
        (1, "a", large, "revisit", 3),
        (3, "c", large, "response", None),
        (3, "c", large, "revisit", 3),
        (None, "n", large, "revisit", 3),
        (4, "d", small, "response", None),
        (5, "d", small, "response", None),
        (6, None, "", "response", None),
        (7, "%C3%B1%20b%0D%0AWARC-Type:%20x", forged, "response", None),
        (-(2**63), None, LONG_TEXT, "response", None),
    )


def test_each_record_is_a_gzip_member_conforming_to_warc_spec(tmp_path):
    local_time = FETCHED_AT.replace(hour=4, tzinfo=timezone(timedelta(hours=2)))
    write_warc(
        pages((1, "https://example.org/", "<p>ñ</p>")), str(tmp_path), local_time
    )
    (data,), members = read_warc_files(tmp_path).values(), []
    while data:
        decompressor = zlib.decompressobj(wbits=31)
        members.append(decompressor.decompress(data))
        data = decompressor.unused_data
    header, _, body = members[1].partition(b"\r\n\r\n")
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    block = body.removesuffix(b"\r\n\r\n")
    assert len(members) == 2 and b"WARC-Type: warcinfo" in members[0]
    assert (version, fields["WARC-Date"]) == ("WARC/1.1", "2025-07-01T02:30:00Z")
    assert int(fields["Content-Length"]) == len(block)
    for name, content in (
        ("WARC-Block-Digest", block),
        ("WARC-Payload-Digest", "<p>ñ</p>".encode()),
    ):
        assert (
            base64.b32decode(fields[name].removeprefix("sha1:"))
            == hashlib.sha1(content).digest()
        )


def test_files_are_sorted_rolled_by_size_and_independent_of_input_order(
    spark, tmp_path, crawl
):
    manifest = (
        write_warc(pages(*crawl), str(tmp_path / "one"), FETCHED_AT, SMALL_FILE_LAYOUT)
        .orderBy("file")
        .collect()
    )
    write_warc(
        pages(*reversed(crawl)).repartition(3),
        str(tmp_path / "other"),
        FETCHED_AT,
        SMALL_FILE_LAYOUT,
    )
    files = read_warc_files(tmp_path / "one")
    assert files == read_warc_files(tmp_path / "other")
    assert [(entry.file, entry.bytes, entry.sha256) for entry in manifest] == [
        (name, len(data), hashlib.sha256(data).hexdigest())
        for name, data in files.items()
    ]
    assert manifest[-1].shard > 4 and max(entry.part for entry in manifest) > 0
    assert max(map(len, files.values())) <= SMALL_FILE_LAYOUT.max_file_bytes
    assert [
        page_id
        for entry in manifest
        for page_id in range(entry.first_page_id, entry.last_page_id + 1)
    ] == list(range(300))
    records_df = resolve_revisits(read_warc(spark, str(tmp_path / "one")), "payload")
    assert collect_multiset(
        records_df, "page_id", "url", records_df.payload.cast("string")
    ) == multiset_of(*crawl)


def test_interrupted_write_is_not_visible_and_retry_ignores_uncommitted_files(
    spark, tmp_path, crawl, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "move", raise_interrupted)
        write_warc(pages(*crawl), str(tmp_path), FETCHED_AT)
    with pytest.raises(FileNotFoundError):
        read_warc(spark, str(tmp_path))
    write_warc(pages(*crawl[:2]), str(tmp_path), FETCHED_AT)
    assert (
        len(read_warc_files(tmp_path)),
        read_warc(spark, str(tmp_path)).count(),
    ) == (2, 2)
    with pytest.raises(FileExistsError):
        write_warc(pages(*crawl), str(tmp_path), FETCHED_AT)


@pytest.mark.parametrize(
    "damage, complaint",
    [
        (lambda data: data.replace(b"second", b"sekond"), "cut off or altered"),
        (lambda data: data[:-9], "cut off or altered"),
        (lambda data: data[: data.rindex(b"WARC/1.1")], "manifest lists 2"),
    ],
)
def test_read_fails_on_corrupt_file(spark, tmp_path, damage, complaint):
    write_warc(pages((1, "a", "first"), (2, "b", "second")), str(tmp_path), FETCHED_AT)
    ((name, data),) = read_warc_files(tmp_path).items()
    (tmp_path / name).write_bytes(gzip.compress(damage(gzip.decompress(data))))
    with pytest.raises(PythonException, match=complaint):
        read_warc(spark, str(tmp_path)).collect()


def test_empty_input_writes_empty_archive(spark, tmp_path):
    assert (
        write_warc(pages(), str(tmp_path), FETCHED_AT).count()
        == read_warc(spark, str(tmp_path)).count()
        == 0
    )

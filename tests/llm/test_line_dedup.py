import random
from collections import defaultdict

import numpy as np
import pytest

from orderloom.llm import line_dedup
from orderloom.llm.line_dedup import drop_repeated_lines
from orderloom.llm.perfect_hash import PerfectHash
from tests.llm.support import (
    EDGE_CASE_ROWS,
    ascii_lower,
    assert_colliding_columns_preserved,
    documents,
    to_multiset,
    with_colliding_columns,
)
from tests.support import collect_multiset, multiset_of, get_executed_plan

RESULT_COLUMNS = ("doc_id", "text", "n_lines", "n_dropped")


@pytest.fixture(params=["in place", "at the shards"])
def probing(request, monkeypatch):
    monkeypatch.setattr(line_dedup, "KEYS_PER_SHARD", 3)
    if request.param == "at the shards":
        monkeypatch.setattr(line_dedup, "MAX_BROADCAST_KEYS", -1)
        monkeypatch.setattr(line_dedup, "PROBES_PER_TASK", 20)


def brute_force_line_dedup(rows):
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\v\f\r"))

    doc_ids_by_line = defaultdict(list)
    for doc_id, text in rows:
        for line in {normalize(line) for line in (text or "").split("\n")}:
            doc_ids_by_line[line].append(-(2**63) if doc_id is None else doc_id)
    keep_id_by_line = {
        line: max(ids)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 20 and len(ids) >= 3
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if keep_id_by_line.get(normalize(line), doc_id) == doc_id
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize("count", [0, 1, 2, 50_000])
def test_perfect_hash_is_minimal_and_uses_few_bits_per_key(count):
    keys = np.column_stack([np.arange(count) // 2, np.arange(count) % 2])
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.numbers(keys)) == list(range(count))
    assert perfect_hash.numbers(keys + 10**9).max(initial=-1) < count
    assert perfect_hash.bits.nbytes <= 8 + count / 2


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(np.array([[1, 2], [3, 4], [1, 2]]))


def test_drops_only_long_lines_shared_by_three_documents_except_in_max_id_document():
    boilerplate = "Home | News | Contact"
    short_line = "é" * 19
    two_doc_line = "a line that only two documents hold"
    rows = [
        (1, f"{boilerplate}\n{short_line}\n{two_doc_line}\n{two_doc_line}"),
        (2, f" {boilerplate.upper()}\r"),
        (3, f"{short_line}\n{two_doc_line}\n {boilerplate}\n"),
        (4, f"{boilerplate}\n{short_line}\n{boilerplate}"),
    ]
    deduped_df = drop_repeated_lines(documents(rows))
    assert collect_multiset(deduped_df) == multiset_of(
        (1, f"{short_line}\n{two_doc_line}\n{two_doc_line}", 4, 1),
        (2, "", 1, 1),
        (*rows[2], 4, 0),
        (*rows[3], 3, 0),
    )
    assert "Join" not in get_executed_plan(deduped_df)


def test_broadcast_and_sharded_lookups_match_brute_force_on_skew_and_edge_cases(
    probing,
):
    rng = random.Random(2)
    lines = [
        f"{rng.choice(['', ' ', 'É', 'é'])}{rng.choice('Ll')}ine with number {n % 90}"
        for n in range(400)
    ]
    hot_line = "the line that every third row holds"
    rows = [
        (
            doc_id,
            "\n".join(
                rng.sample(lines, rng.randrange(5)) + [hot_line] * (doc_id % 3 == 0)
            ),
        )
        for doc_id in range(10, 310)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        EDGE_CASE_ROWS[4],
        (None, hot_line),
        (7, "\n".join([hot_line, *lines] * 300)),
    ]
    deduped_df = drop_repeated_lines(
        with_colliding_columns(documents(rows), "n_lines", "shard", "hash")
    )
    assert collect_multiset(deduped_df, *RESULT_COLUMNS) == to_multiset(
        brute_force_line_dedup(rows)
    )
    assert_colliding_columns_preserved(deduped_df)


@pytest.mark.parametrize("rows", [[], [(1, "nothing in this corpus is repeated")]])
def test_empty_index_drops_no_lines(probing, rows):
    assert collect_multiset(
        drop_repeated_lines(documents(rows)), *RESULT_COLUMNS
    ) == to_multiset(brute_force_line_dedup(rows))

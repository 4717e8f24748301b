"""Tests for the predefined plans and the corpus pipeline, using the sample tables plus synthetic edge-case rows."""

import os
import re
import zlib
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from orderloom.llm import __main__ as command_line
from orderloom.llm import plans, plans_sql
from orderloom.runtime import staged
from orderloom.sources.tables import load_table
from tests.llm.support import ascii_lower
from tests.support import assert_matches_sql, collect_multiset

PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}


def write_variant(source_dir, output_dir, transform):
    for name in ("documents", "labels", "embeddings", "pages"):
        table = pq.read_table(Path(source_dir, f"{name}.parquet"))
        pq.write_table(
            pa.Table.from_pylist(transform(name, table.to_pylist()), table.schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def by_id(df):
    return {row.doc_id: row for row in df.collect()}


@pytest.fixture(scope="module")
def data_dir(data_root, tmp_path_factory):
    texts = [
        None,
        "",
        " \n",
        "Few Words",
        "few words",
        "cc by nc, CC-BY-NC; under the MIT license",
        "ÉÉ",
        "éé",
    ]
    vectors = [
        None,
        [],
        [0.5, None],
        [float("nan")],
        [float("inf")],
        [0.25] * 64,
        [0.25] * 64,
        [-0.0001] * 3,
    ]
    pages = [None, "", "é" * 500, "é" * 500, "é" * 500, "x" * 999, "x" * 999]
    extra_rows = {
        "documents": [
            {"doc_id": 10_000 + i, "text": text} for i, text in enumerate(texts)
        ],
        "labels": [{"doc_id": 10_000}, {"doc_id": 99_999, "quality": 0, "toxic": 1}],
        "embeddings": [
            {"vec_id": 10_000 + 100 * i, "embedding": vector}
            for i, vector in enumerate(vectors)
        ],
        "pages": [
            {"page_id": 10_000 + i, "html": html} for i, html in enumerate(pages)
        ],
    }
    return write_variant(
        data_root / "sf0.01",
        tmp_path_factory.mktemp("corpus"),
        lambda name, rows: rows + extra_rows[name],
    )


@pytest.mark.parametrize(
    "name",
    [
        "nearest_embeddings",
        "repeated_line_report",
        "archived_pages",
        "near_copies",
        "exact_copies",
    ],
)
def test_plan_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(
        getattr(plans, name)(spark, data_dir),
        getattr(plans_sql, name.upper()),
        data_dir,
    )


def test_license_report_matches_regex_search(spark, data_dir):
    report = by_id(plans.license_report(spark, data_dir))
    for doc in load_table(spark, data_dir, "documents").collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(doc.text))
        row = report.pop(doc.doc_id)
        padded_text = f" {' '.join(words)} "
        matches = [
            (match.start(), label)
            for label in PHRASES
            for match in re.finditer(f"(?= {PHRASES[label]} )", padded_text)
        ]
        starts = [padded_text.count(" ", 0, offset) for offset, _ in matches]
        labels = {label for _, label in matches}
        assert row[1:5] == (
            len(words),
            len(starts),
            min(starts, default=None),
            max(starts, default=None),
        )
        assert row.base_labels == ",".join(sorted(labels)) and labels <= set(
            row.labels.split(",")
        )
        assert row.score == bool(row.labels)
    assert report == {}


@pytest.mark.parametrize(
    "plan, label, threshold, accuracy",
    [
        (plans.quality_scores, "quality", 0.5, 0.99),
        (plans.toxicity_scores, "toxic", 0.7, 0.95),
    ],
)
def test_classifier_meets_holdout_accuracy_without_label_leakage(
    spark, data_dir, tmp_path, plan, label, threshold, accuracy
):
    def flip_holdout_labels(name, rows):
        if name != "labels":
            return rows
        return [
            row | {label: int(not row[label])} if is_held_out(row["doc_id"]) else row
            for row in rows
        ]

    scored = by_id(plan(spark, data_dir))
    assert scored.keys() == by_id(load_table(spark, data_dir, "documents")).keys()
    for doc_id, row in scored.items():
        assert 0 <= row.score <= 1 and (row.held_out, row.predicted) == (
            is_held_out(doc_id),
            row.score >= threshold,
        )
    label_rows = load_table(spark, data_dir, "labels").where("doc_id < 10000").collect()
    is_correct = [
        scored[row.doc_id].predicted == row[label]
        for row in label_rows
        if is_held_out(row.doc_id)
    ]
    assert sum(is_correct) >= accuracy * len(is_correct)
    assert (
        by_id(plan(spark, write_variant(data_dir, tmp_path, flip_holdout_labels)))
        == scored
    )


def test_source_mixture_approximates_target_weights(spark, data_root):
    mixture_pdf = plans.source_mixture(spark, str(data_root / "sf0.1")).toPandas()
    shares = mixture_pdf.groupby("domain").n_tokens.sum() / mixture_pdf.n_tokens.sum()
    assert dict(shares) == pytest.approx(
        {"web": 0.45, "books": 0.2, "encyclopedias": 0.2, "news": 0.15}, abs=0.01
    )
    assert (
        set(mixture_pdf.epoch) == {0, 1}
        and not mixture_pdf.duplicated(["doc_id", "epoch"]).any()
    )


def test_all_documents_round_trip_through_tokenizer(spark, data_dir):
    doc_count = load_table(spark, data_dir, "documents").count()
    assert collect_multiset(plans.encoded_documents(spark, data_dir), "round_trip") == {
        (True,): doc_count
    }


def test_cli_writes_result_and_does_not_overwrite_existing_output(
    spark, data_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    arguments = ["licenses", data_dir, str(tmp_path / "report")]
    command_line.main(arguments)
    with pytest.raises(AnalysisException, match="already exists"):
        command_line.main(arguments)
    assert collect_multiset(spark.read.parquet(arguments[-1])) == collect_multiset(
        plans.license_report(spark, data_dir)
    )


def test_each_pipeline_stage_applies_its_transformation(spark, data_dir):
    stage_dfs = [load_table(spark, data_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        colliding_columns_df = stage_dfs[-1].selectExpr(
            "*", "1 AS score", "2 AS epoch", "3 AS kept", "4 AS domain"
        )
        stage_dfs.append(staged(stage(spark, colliding_columns_df, data_dir)))
        assert stage_dfs[-1].dtypes == stage_dfs[0].dtypes
    raw, filtered, cleaned, deduplicated, mixed = map(by_id, stage_dfs)
    assert (
        raw.keys()
        > filtered.keys()
        == cleaned.keys()
        > deduplicated.keys()
        > mixed.keys()
    )
    labels = load_table(spark, data_dir, "labels").where("doc_id < 10000").collect()
    assert all((row.doc_id in filtered) == row.quality for row in labels)
    assert all(row.n_chars == len(row.text) for row in cleaned.values())
    assert sum(row.n_chars for row in cleaned.values()) < sum(
        len(row.text) for row in filtered.values()
    )

    reference = SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], plans.PIECE_MODEL_FILE)
    )
    encoded_df = corpus_pipeline.run(spark, data_dir)
    assert collect_multiset(encoded_df, "doc_id") == collect_multiset(
        stage_dfs[-1], "doc_id"
    )
    assert all(
        row.token_ids == reference.encode(cleaned[row.doc_id].text)
        for row in encoded_df.collect()
    )


def test_interrupted_pipeline_resumes_after_last_completed_stage(
    spark, data_dir, store, tmp_path, monkeypatch
):
    calls = []

    def make_filter_stage(limit):
        def stage(spark, docs_df, data_dir):
            calls.append(limit)
            if calls == [30, 20]:
                raise OSError("stopped")
            return docs_df.where(docs_df.doc_id < limit)

        return f"below {limit}", stage

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [make_filter_stage(30), make_filter_stage(20), make_filter_stage(25)],
    )
    with pytest.raises(OSError, match="stopped"):
        corpus_pipeline.run_resumable(spark, data_dir, store)
    for _ in range(2):
        completed_run = corpus_pipeline.run_resumable(spark, data_dir, store)
    assert calls == [30, 20, 20, 25]
    assert collect_multiset(completed_run.read("below 25")) == collect_multiset(
        load_table(spark, data_dir, "documents").where("doc_id < 20")
    )
    with pytest.raises(FileExistsError, match="something other"):
        corpus_pipeline.run_resumable(spark, str(tmp_path), store)


def test_pipeline_handles_empty_tables(spark, data_dir, tmp_path):
    empty_data_dir = write_variant(data_dir, tmp_path, lambda name, rows: [])
    assert (
        corpus_pipeline.run(spark, empty_data_dir).count()
        == plans.exact_copies(spark, empty_data_dir).count()
        == 0
    )

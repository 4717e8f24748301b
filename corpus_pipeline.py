"""From raw documents to a tokenised training mixture, in five stages that are each stored as Parquet."""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm.line_dedup import drop_repeated_lines
from orderloom.llm.mixing import mix_sources
from orderloom.llm.near_dedup import drop_near_duplicates
from orderloom.llm.plans import (
    MIN_QUALITY,
    RECIPE,
    mixture_levels,
    resolve_piece_model,
    load_training_labels,
    word_count,
)
from orderloom.llm.quality import score_quality, train_quality_model
from orderloom.llm.sentence_pieces import encode_texts
from orderloom.runtime import create_scratch_folder, staged
from orderloom.session import build_session
from orderloom.sources.files import Folder
from orderloom.sources.store import TableStore, Version
from orderloom.sources.tables import load_table

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the quality classifier, including those with null text or no words."""
    model = train_quality_model(docs, load_training_labels(spark, sf_dir))
    return (
        score_quality(docs, model)
        .filter(F.col("score") >= MIN_QUALITY)
        .select(*DOCUMENT_COLUMNS)
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines shared by three or more documents and recompute ``n_chars``. All rows are kept, even if empty."""
    cleaned = drop_repeated_lines(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("bigint")).select(
        *DOCUMENT_COLUMNS
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate group (similarity >= 0.8). Rows with no words or no id are kept."""
    return drop_near_duplicates(docs).select(*DOCUMENT_COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document occurrence in the mixture. A null language or source forms its own group."""
    return mix_sources(docs, mixture_levels(), word_count(), RECIPE).documents.select(
        *DOCUMENT_COLUMNS
    )


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as token ids and flag whether they decode back to its text. Null or empty text has no tokens."""
    return encode_texts(docs, resolve_piece_model()).select(
        "doc_id", "lang", "source", "token_ids", "n_tokens", "round_trip"
    )


STAGES = [
    ("quality", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_to_weights),
    ("sentencepiece", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Only the final stage's output is retained after the run."""
    docs, (*intermediate_stages, (_, final_stage)) = (
        load_table(spark, sf_dir, "documents"),
        STAGES,
    )
    with create_scratch_folder(spark) as scratch:
        for _, stage in intermediate_stages:
            docs = staged(stage(spark, docs, sf_dir), scratch)
        return staged(final_stage(spark, docs, sf_dir))


def run_resumable(spark: SparkSession, data_dir: str, store: TableStore) -> Version:
    """Like ``run``, but publish each stage's output by name so an interrupted run resumes after the last completed stage.

    The tables in ``data_dir`` must not change between attempts. Raises ``FileExistsError`` if the store holds other data.
    """
    source = Folder(spark, data_dir).path
    version = store.latest()
    if not store.is_vacant() and version.state.get("corpus") != source:
        raise FileExistsError(
            f"{store.folder.path} holds something other than a run on {source}"
        )
    docs = load_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        if name not in version:
            version = store.publish({name: stage(spark, docs, data_dir)}, corpus=source)
        docs = version.read(name)
    return version


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument(
        "output",
        help="folder for the stages' tables; name it again to resume a stopped run",
    )
    args, spark = parser.parse_args(), build_session()
    store = TableStore(spark, args.output)
    for name, table in run_resumable(spark, args.data, store).tables.items():
        print(f"{name}: {table.rows} rows in {store.folder.child(table.folders[0])}")


if __name__ == "__main__":
    main()

"""End-to-end plans that run each corpus operator over its full table, as functions of ``(spark, data_dir)``.

``data_dir`` contains the ``documents``, ``labels``, ``embeddings`` and ``pages`` tables in Parquet format.
"""

import os
from datetime import datetime
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm.columns import make_text_udf
from orderloom.llm.exact_dedup import DigestIndex, compute_text_digests
from orderloom.llm.examples import is_held_out
from orderloom.llm.license_templates import TEMPLATES
from orderloom.llm.licenses import scan_licenses
from orderloom.llm.line_dedup import drop_repeated_lines
from orderloom.llm.mixing import WILDCARD, MixtureConfig, mix_sources
from orderloom.llm.near_dedup import find_near_duplicate_groups
from orderloom.llm.quality import score_quality, train_quality_model
from orderloom.llm.sentence_pieces import PieceModel, encode_texts, load_piece_model
from orderloom.llm.similarity import Similarity
from orderloom.llm.top_k import dense_to_sparse, top_k
from orderloom.llm.toxicity import score_toxicity, train_toxicity_model
from orderloom.llm.warc import read_warc, resolve_revisits, write_warc
from orderloom.llm.words import WHITESPACE_TOKEN_TABLE, TokenizedTexts
from orderloom.runtime import (
    new_unique_path,
    create_scratch_folder,
    repartition_if_small,
    staged,
)
from orderloom.sources.tables import load_table

MIN_QUALITY = 0.5
MIN_TOXICITY = 0.7
PIECE_MODEL_FILE = "piece_bpe_32k.model"

# Pages have no timestamp, so use a fixed one to keep the archive reproducible.
CRAWL_TIME = datetime(2025, 7, 1)

# License phrases whose matches are counted and located separately in the license report.
BASE_WORDINGS = ("under the mit license", "apache license version 2", "cc by nc")

# Sources by domain. Unlisted sources default to the "web" domain.
DOMAINS = {
    "books": ("src1", "src2"),
    "encyclopedias": ("src3", "src4", "src5"),
    "news": ("src6", "src7", "src8", "src9"),
}

RECIPE = MixtureConfig(
    weights={
        ("web",): 45,
        ("books",): 20,
        ("encyclopedias",): 20,
        ("news",): 15,
        (WILDCARD, "en"): 55,
        (WILDCARD, "de"): 15,
        (WILDCARD, "es"): 15,
        (WILDCARD, "fr"): 15,
    },
    share=0.8,
    max_epochs=2,
    seed=1,
)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbors by inner product for each vector whose id is divisible by 100, excluding itself.

    Each component x is quantized to floor(1024 * x). Vectors with a null or non-finite component are excluded.
    """

    def to_fixed_point(component: Column) -> Column:
        value = component.cast("double")
        return F.when(F.abs(value) < float("inf"), F.floor(value * 1024))

    vectors = dense_to_sparse(
        load_table(spark, data_dir, "embeddings"),
        "vec_id",
        F.transform("embedding", to_fixed_point),
    )
    return top_k(
        vectors.filter(F.col("id") % 100 == 0), vectors, k=10
    ).withColumnRenamed("id", "vec_id")


def repeated_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines and report each document's total and dropped line counts and the remaining text's SHA-256."""
    deduped_df = drop_repeated_lines(
        load_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduped_df.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, read it back, and return each page's record and resolved payload metadata."""
    warc_dir = new_unique_path(spark, "warc")
    write_warc(load_table(spark, data_dir, "pages"), warc_dir, CRAWL_TIME)
    payload_stats = {
        "payload_bytes": F.length("payload").cast("bigint"),
        "payload_digest": F.sha1("payload"),
    }
    records = staged(
        read_warc(spark, warc_dir).withColumns(payload_stats).drop("payload", "url")
    )
    return resolve_revisits(records, *payload_stats).select(
        "page_id", *payload_stats, "record_type", "refers_to"
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using Jaccard similarity >= 0.85 on five-word shingles."""
    return find_near_duplicate_groups(
        load_table(spark, data_dir, "documents"), Similarity(threshold=0.85)
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document occurrence in the ``RECIPE`` mixture, using word counts as token counts."""
    docs = repartition_if_small(load_table(spark, data_dir, "documents"))
    token_counts_df = staged(
        docs.select("doc_id", *mixture_levels(), word_count().alias("n_tokens"))
    )
    return mix_sources(
        token_counts_df, ["domain", "lang", "source"], "n_tokens", RECIPE
    ).documents


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic passage count. Held-out labels are excluded from training."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    scored_df = score_toxicity(
        docs, train_toxicity_model(docs, load_training_labels(spark, data_dir))
    )
    return scored_df.select(
        *_prediction_columns(MIN_TOXICITY), F.array_size("passages").alias("n_passages")
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licenses and top score, plus the count, range and labels of ``BASE_WORDINGS`` matches."""
    scanned_df = scan_licenses(
        load_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    base_template_ids = [
        idx
        for idx, template in enumerate(TEMPLATES)
        if template.wording in BASE_WORDINGS
    ]
    base_matches = F.filter(
        "licenses", lambda match: match["template"].isin(base_template_ids)
    )

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(matches["label"])), ",")

    return scanned_df.select(
        "doc_id",
        "n_words",
        F.array_size(base_matches).cast("bigint").alias("n_base"),
        F.array_min(base_matches["first_word"]).alias("first_word"),
        F.array_max(base_matches["first_word"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(F.col("licenses")).alias("labels"),
        F.coalesce(F.array_max("licenses.score"), F.lit(0.0)).alias("score"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest id and the size of each document's exact-duplicate group, ignoring ASCII case.

    The corpus is appended to a new index in two batches, so the second is deduplicated against the first. The upper
    half of the id range is appended first because the first batch to contain a text determines which copy is kept.
    """
    index = DigestIndex(spark, new_unique_path(spark, "digests"))
    with create_scratch_folder(spark) as scratch:
        digests = staged(
            compute_text_digests(
                repartition_if_small(load_table(spark, data_dir, "documents"))
            ),
            scratch,
        )
        min_id, max_id = digests.agg(F.min("doc_id"), F.max("doc_id")).first()
        is_upper_half = F.coalesce(
            F.col("doc_id") > ((min_id or 0) + (max_id or 0)) // 2, F.lit(False)
        )
        index.append(digests.filter(is_upper_half), "upper")
        index.append(digests.filter(~is_upper_half), "lower")
        results_df = staged(index.verdicts(digests))
    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    return results_df.select(
        "doc_id",
        "keep_id",
        "group_size",
        is_kept,
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score. Held-out labels are excluded from training."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    scored_df = score_quality(
        docs, train_quality_model(docs, load_training_labels(spark, data_dir))
    )
    return scored_df.select(*_prediction_columns(MIN_QUALITY))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they decode back to the original text."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_texts(docs, resolve_piece_model()).drop("text")


def load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "labels").filter(~is_held_out())


def resolve_piece_model(model_dir: str | None = None) -> PieceModel:
    """Load the SentencePiece model from ``model_dir``, falling back to the ``TOKENIZER_DIR`` environment variable."""
    model_dir = model_dir or os.environ.get("TOKENIZER_DIR")
    if not model_dir:
        raise ValueError(
            f"Set TOKENIZER_DIR to the folder that holds {PIECE_MODEL_FILE}"
        )
    return load_piece_model(Path(model_dir, PIECE_MODEL_FILE))


def mixture_levels() -> list[Column]:
    """Return the domain, language and source columns that define the mixture hierarchy."""
    domain_cases = (
        F.when(F.col("source").isin(*sources), domain)
        for domain, sources in DOMAINS.items()
    )
    return [
        F.coalesce(*domain_cases, F.lit("web")).alias("domain"),
        F.col("lang"),
        F.col("source"),
    ]


def word_count() -> Column:
    """Count the words in the ``text`` column, splitting on ASCII whitespace."""
    return make_text_udf(
        lambda texts: pa.array(TokenizedTexts(texts, WHITESPACE_TOKEN_TABLE).counts),
        "bigint",
    )("text")


def _prediction_columns(threshold: float) -> list[Column]:
    predicted = (F.col("score") >= threshold).cast("int")
    return [
        F.col("doc_id"),
        is_held_out().alias("held_out"),
        F.col("score"),
        predicted.alias("predicted"),
    ]

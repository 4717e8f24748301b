"""Select labelled documents as training examples for a classifier."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_held_out() -> Column:
    """Return whether a row's ``doc_id`` is in the one-third holdout set used to evaluate classifiers."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def sample_labels(labels: DataFrame, label_col: str, max_examples: int) -> DataFrame:
    """Sample up to ``max_examples`` ``(doc_id, label)`` rows, independently of row order and partitioning.

    Rows with a null id or a label other than 0 or 1 are ignored, as are ids with conflicting labels.
    """
    labelled = labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
    valid = labelled.filter(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
    label_ranges = valid.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    shuffled = label_ranges.filter("label = highest").orderBy(
        F.xxhash64("doc_id"), "doc_id"
    )
    return shuffled.limit(max_examples).select("doc_id", "label")


def join_texts(sample: DataFrame, docs: DataFrame) -> DataFrame:
    """Join document texts to a sample of bounded size, broadcasting the sample to avoid shuffling the corpus."""
    return docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")

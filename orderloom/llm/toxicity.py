"""Detect toxic passages as the maximal scoring segments of a text's per-word log-odds.

In non-toxic text of n words, about K n exp(-lambda S) segments reach a score of S by chance (Karlin and Altschul,
1990). This expected count is the passage's E-value. It corrects for text length, so long texts are not flagged just
for being long, and short toxic passages are not diluted by the surrounding non-toxic text.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.arrays import to_list_array, to_struct_array, lengths_to_run_ids
from orderloom.llm.columns import BroadcastValue, make_text_udf, with_struct_fields
from orderloom.llm.examples import sample_labels, join_texts
from orderloom.llm.lexicon import NUM_FOLDS, SCORE_UNIT, Lexicon, count_terms
from orderloom.llm.segments import find_maximal_segments
from orderloom.llm.words import ALPHANUMERIC_TOKEN_TABLE, PASSAGE_FIELDS, TokenizedTexts
from orderloom.runtime import create_scratch_folder, repartition_if_small, staged

_MINHASH_SHINGLE_WORDS = 5
_SEGMENTS_SCHEMA = f"struct<n_words: bigint, passages: array<struct<{PASSAGE_FIELDS}, log_odds: double>>>"


@dataclass(frozen=True)
class NullDistribution:
    """Extreme-value distribution of segment scores in non-toxic text.

    ``rate`` is K, the number of segments per word. ``decay`` is lambda, their exponential decay rate by score.
    """

    rate: float
    decay: float

    def surprise(self, segment: Column) -> Column:
        """Return the negative log E-value of a segment, given the text length in ``n_words``."""
        return self.decay * segment["log_odds"] - F.log(self.rate * F.col("n_words"))

    def evidence(self) -> Column:
        """Return ``log1p`` of the summed negative log E-values of all ``passages`` with an E-value below 1."""
        neg_log_e_values = F.transform(
            "passages", lambda segment: F.greatest(self.surprise(segment), F.lit(0.0))
        )
        return F.log1p(
            F.aggregate(neg_log_e_values, F.lit(0.0), lambda acc, x: acc + x)
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Word scores, the null distribution, and the Platt scaling coefficients that map evidence to a probability."""

    lexicon: Lexicon
    chance: NullDistribution
    intercept: float
    slope: float


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_examples: int = 50_000,
    max_terms: int = 200_000,
    prior_count: float = 2.0,
) -> ToxicityModel:
    """Train on at most ``max_examples`` labelled documents, keeping the ``max_terms`` most significant terms.

    Terms are counted once per document, and near-duplicates count as one document; otherwise every rare word in a
    heavily duplicated text would look toxic. ``prior_count`` is the pseudocount of each term's Dirichlet prior. The
    null distribution and the Platt scaling are fitted on out-of-fold scores.

    See ``sample_labels`` for which labels are used. Unless both classes are present, no word is informative and
    every text gets the smoothed fraction of toxic examples.
    """
    docs = repartition_if_small(docs)
    with create_scratch_folder(docs.sparkSession) as scratch:
        minhash = make_text_udf(_compute_minhashes, "bigint")("text").alias("family")
        sampled = join_texts(sample_labels(labels, label, max_examples), docs).select(
            "doc_id", "label", minhash
        )
        deduplicated = sampled.groupBy("family", "label").agg(
            F.min("doc_id").alias("doc_id")
        )
        folds = deduplicated.groupBy("doc_id", "label").agg(
            F.pmod(F.min("family"), F.lit(NUM_FOLDS)).alias("fold")
        )
        examples = join_texts(staged(folds, scratch), docs)

        counts = count_terms(examples, max_terms, scratch)
        lexicon = counts.lexicon(prior_count)
        fold_lexicons = [counts.lexicon(prior_count, fold) for fold in range(NUM_FOLDS)]
        out_of_fold_df = staged(_scan_by_fold(examples, fold_lexicons), scratch)
        null_dist = _fit_null_distribution(out_of_fold_df.filter("label = 0"))
        calibration_data = out_of_fold_df.groupBy("doc_id", "label").agg(
            F.max(null_dist.evidence()).alias("evidence")
        )
        calibration_data = calibration_data.toArrow().sort_by("doc_id")
    return ToxicityModel(
        lexicon,
        null_dist,
        *_fit_platt_scaling(
            calibration_data["evidence"].to_numpy(),
            calibration_data["label"].to_numpy(),
        ),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, max_e_value: float = 0.001
) -> DataFrame:
    """Add ``n_words``, ``score`` (the probability that the whole text is toxic) and the significant ``passages``.

    Each passage has zero-based first and last word indices and code point offsets, its log-odds and its E-value.
    Scores depend only on the text. A null text or one with no words gets no passages and the lowest score. Rows are
    scored independently, so null ids and duplicate rows have no effect. An empty input gives an empty result.
    """
    lexicon = BroadcastValue(docs.sparkSession, model.lexicon)
    null_dist = model.chance
    segments_udf = make_text_udf(
        lambda texts: _find_segments(texts, lexicon.value), _SEGMENTS_SCHEMA
    )
    segmented_df = with_struct_fields(repartition_if_small(docs), segments_udf("text"))
    scored_passages = F.transform(
        "passages",
        lambda segment: segment.withField(
            "e_value", F.exp(-null_dist.surprise(segment))
        ),
    )
    log_odds = model.intercept + model.slope * null_dist.evidence()
    significant_passages = F.filter(
        scored_passages, lambda passage: passage["e_value"] <= max_e_value
    )
    return segmented_df.withColumns(
        {"score": 1 / (1 + F.exp(-log_odds)), "passages": significant_passages}
    )


def _find_segments(texts: list[bytes], lexicon: Lexicon) -> pa.Array:
    words = TokenizedTexts(texts, ALPHANUMERIC_TOKEN_TABLE)
    first_words, last_words, segment_scores = find_maximal_segments(
        lexicon.scores_of(words), words.owners
    )
    segments = to_struct_array(
        **words.passages(first_words, last_words), log_odds=segment_scores * SCORE_UNIT
    )
    segment_counts = np.bincount(words.owners[first_words], minlength=len(texts))
    return to_struct_array(
        n_words=words.counts, passages=to_list_array(segments, segment_counts)
    )


def _compute_minhashes(texts: list[bytes]) -> pa.Array:
    """Return each text's minimum shingle hash, which its near-duplicates are likely to share."""
    shingles, counts = TokenizedTexts(texts, ALPHANUMERIC_TOKEN_TABLE).shingles(
        _MINHASH_SHINGLE_WORDS
    )
    minhashes = np.full(len(texts), 2**63 - 1)
    np.minimum.at(minhashes, lengths_to_run_ids(counts), shingles.view(np.int64))
    return pa.array(minhashes)


def _scan_by_fold(examples: DataFrame, lexicons: list[Lexicon]) -> DataFrame:
    broadcast_lexicons = BroadcastValue(examples.sparkSession, lexicons)

    def scan_batch(texts: list[bytes], folds: pa.Array) -> pa.Array:
        fold_indices = [
            np.flatnonzero(folds.to_numpy() == fold) for fold in range(NUM_FOLDS)
        ]
        fold_segments = [
            _find_segments([texts[i] for i in indices], lexicon)
            for lexicon, indices in zip(broadcast_lexicons.value, fold_indices)
        ]
        return pa.concat_arrays(fold_segments).take(
            np.argsort(np.concatenate(fold_indices))
        )

    return with_struct_fields(
        examples, make_text_udf(scan_batch, _SEGMENTS_SCHEMA)("text", "fold")
    ).drop("text")


def _fit_null_distribution(non_toxic_df: DataFrame) -> NullDistribution:
    """Fit a Poisson segment rate and exponential scores by maximum likelihood.

    The estimate is smoothed with one pseudo-segment at the theoretical value lambda = 1.
    """
    log_odds = F.aggregate(
        "passages.log_odds", F.lit(0.0), lambda acc, score: acc + score
    )
    totals = non_toxic_df.agg(
        F.sum("n_words"), F.sum(F.array_size("passages")), F.sum(log_odds)
    ).first()
    num_words, num_segments, total_score = ((total or 0) + 1 for total in totals)
    return NullDistribution(num_segments / num_words, num_segments / total_score)


def _fit_platt_scaling(evidence: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a non-decreasing logistic curve and return its intercept and slope.

    Platt's smoothed targets keep the coefficients finite when the classes are perfectly separable.
    """
    num_toxic = labels.sum()
    targets = np.where(
        labels == 1,
        (num_toxic + 1) / (num_toxic + 2),
        1 / (len(labels) - num_toxic + 2),
    )
    features = np.column_stack([np.ones(len(labels)), evidence])
    coefs = np.zeros(2)
    ridge = 1e-3 * np.eye(2)
    for _ in range(50):
        probs = (1 + np.tanh(features @ coefs / 2)) / 2
        hessian = features.T * (probs * (1 - probs)) @ features + ridge
        coefs -= np.linalg.solve(
            hessian, features.T @ (probs - targets) + ridge @ coefs
        )
    return (
        (float(coefs[0]), float(coefs[1]))
        if coefs[1] >= 0
        else _fit_platt_scaling(0 * evidence, labels)
    )

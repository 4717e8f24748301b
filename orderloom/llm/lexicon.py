"""Estimate the log-odds of a word occurring in texts labelled 1 versus 0, using Dirichlet priors.

A stem's prior is centred on the class proportions, and a word's prior on its stem (cf. Monroe, Colaresi and Quinn,
2008). A rare or unseen form of a predictive word therefore inherits its score from the other forms, while a neutral
word with the same prefix is corrected by its own counts.
"""

from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.arrays import (
    to_list_array,
    find_sorted_indices,
    sorted_unique_per_run,
)
from orderloom.llm.columns import make_text_udf
from orderloom.llm.words import ALPHANUMERIC_TOKEN_TABLE, TokenizedTexts
from orderloom.runtime import staged
from orderloom.sources.files import Folder

NUM_FOLDS = 4

# Log-odds are stored as fixed-point multiples of this unit, so sums are exact regardless of a text's batch position.
SCORE_UNIT = 2**-12

# Penalty applied to every word: the log-odds of a neutral word, assuming one word in fifty is predictive.
_BASELINE_WORD_SCORE = log(1 - 1 / 50)

# With many examples even a small effect is significant, so a stem needs these log-odds before its words inherit them.
_MIN_STEM_LOG_ODDS = 0.5

# A term's high 32 bits hold the word's first four bytes. The low 32 bits hold a hash of the word, or 0 for the stem.
_STEM_MASK = -(2**32)


@dataclass(frozen=True)
class Lexicon:
    """Sorted terms and their scores. The last entry of ``scores`` is the default for out-of-vocabulary words."""

    terms: np.ndarray
    scores: np.ndarray

    def scores_of(self, words: TokenizedTexts) -> np.ndarray:
        """Return each word's score, falling back to its stem's score if the word is not in the lexicon."""
        terms = _terms(words)
        word_idx = find_sorted_indices(self.terms, terms)
        stem_idx = find_sorted_indices(self.terms, terms & _STEM_MASK)
        return self.scores[np.where(word_idx >= 0, word_idx, stem_idx)]


@dataclass(frozen=True)
class TermCounts:
    """Candidate terms with their G-test significance thresholds (``needed``) and document counts by fold and label.

    ``totals`` holds the sum of those counts over all terms, including non-candidates.
    """

    terms: np.ndarray
    needed: np.ndarray
    counts: np.ndarray
    totals: np.ndarray

    def lexicon(self, prior_count: float, held_out_fold: int | None = None) -> Lexicon:
        """Build a lexicon of significant terms and all words of significant stems, excluding ``held_out_fold``."""
        folds = [fold for fold in range(NUM_FOLDS) if fold != held_out_fold]
        counts = self.counts[folds].sum(0)
        priors = _smoothed_class_priors(self.totals[folds].sum(0))[:, None]
        doc_freq = counts.sum(0)
        is_stem = self.terms & _STEM_MASK == self.terms
        g_stat = 2 * (
            counts * np.log(counts.clip(min=1) / (priors * doc_freq.clip(min=1)))
        ).sum(0)

        def posterior(prior_mean: np.ndarray) -> np.ndarray:
            return (counts + prior_count * prior_mean) / (doc_freq + prior_count)

        def log_odds(rates: np.ndarray) -> np.ndarray:
            return np.diff(np.log(rates / priors), axis=0)[0]

        term_rates = posterior(priors)
        significant = (g_stat >= self.needed) & (
            ~is_stem | (log_odds(term_rates) >= _MIN_STEM_LOG_ODDS)
        )
        stem_idx = find_sorted_indices(self.terms, self.terms & _STEM_MASK)
        inherits = ~is_stem & (stem_idx >= 0) & significant[stem_idx]
        keep = significant | inherits
        scores = log_odds(
            posterior(np.where(inherits, term_rates[:, stem_idx], priors))
        )
        return Lexicon(
            self.terms[keep],
            np.rint(
                (np.append(scores[keep], 0) + _BASELINE_WORD_SCORE) / SCORE_UNIT
            ).astype(np.int64),
        )


def count_terms(examples: DataFrame, max_terms: int, scratch: Folder) -> TermCounts:
    """Count the terms in ``(fold, label, text)`` rows and collect up to ``max_terms`` top-ranked candidates."""
    cells = {
        f"in_{fold}_{label}": f"fold = {fold} AND label = {label}"
        for fold in range(NUM_FOLDS)
        for label in (0, 1)
    }
    terms = F.explode(make_text_udf(_distinct_terms, "array<bigint>")("text")).alias(
        "term"
    )
    count_exprs = (
        F.count_if(F.expr(condition)).alias(name) for name, condition in cells.items()
    )
    term_counts = staged(
        examples.select("fold", "label", terms).groupBy("term").agg(*count_exprs),
        scratch,
    )
    term_counts = term_counts.withColumn("stem", F.col("term").bitwiseAND(_STEM_MASK))
    is_stem = F.col("term") == F.col("stem")
    sum_exprs = (F.zeroifnull(F.sum(name)) for name in cells)
    stem_count, word_count, *totals = term_counts.agg(
        F.count_if(is_stem), F.count_if(~is_stem), *sum_exprs
    ).first()
    totals = np.reshape(totals, (NUM_FOLDS, 2))

    # Multiple-testing correction: of n terms, fewer than one is expected to reach a G statistic of 2 ln n by chance.
    threshold = F.when(is_stem, 2 * log(stem_count + 2)).otherwise(
        2 * log(word_count + 2)
    )
    observed = [
        sum(F.col(f"in_{fold}_{label}") for fold in range(NUM_FOLDS))
        for label in (0, 1)
    ]
    expected = [
        sum(observed) * float(prior) for prior in _smoothed_class_priors(totals.sum(0))
    ]
    g_stat = 2 * sum(
        obs * F.log(F.greatest(obs, F.lit(1)) / exp)
        for obs, exp in zip(observed, expected)
    )
    scored = term_counts.withColumns({"needed": threshold, "merit": g_stat / threshold})

    # Use a looser cutoff: a term below the threshold over all folds can become significant when one is held out.
    stems = scored.filter(is_stem & (F.col("merit") >= 0.5)).selectExpr(
        "stem", "merit AS stem_merit"
    )
    score = F.greatest("merit", "stem_merit")
    ranked = (
        scored.join(stems, "stem", "left")
        .filter(score >= 0.5)
        .orderBy(score.desc(), sum(observed).desc(), "term")
    )
    candidates = ranked.limit(max_terms).toArrow().sort_by("term")
    counts = np.array([candidates[name].to_numpy() for name in cells]).reshape(
        NUM_FOLDS, 2, len(candidates)
    )
    return TermCounts(
        candidates["term"].to_numpy(), candidates["needed"].to_numpy(), counts, totals
    )


def _terms(words: TokenizedTexts) -> np.ndarray:
    return (words.stems(4) << 32 | words.hashes() >> 32 | 1).view(np.int64)


def _distinct_terms(texts: list[bytes]) -> pa.Array:
    words = TokenizedTexts(texts, ALPHANUMERIC_TOKEN_TABLE)
    terms = _terms(words)
    return to_list_array(
        *sorted_unique_per_run(
            np.column_stack([terms, terms & _STEM_MASK]).ravel(), 2 * words.counts
        )
    )


def _smoothed_class_priors(totals: np.ndarray) -> np.ndarray:
    return (totals + 1) / (totals.sum() + 2)

"""Toxicity grading with cumulative-link ordinal regression (McCullagh, 1980).

A single weight vector scores a text's terms, and ordered thresholds map that score to grades:
P(grade > k) = sigmoid(score - threshold k). Grade 0 is non-toxic.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.llm.batches import (
    to_list_array,
    map_texts,
    sizes_to_offsets,
    offsets_to_segment_ids,
    to_struct_array,
    with_struct_fields,
)
from tickerloom.llm.frames import workspace
from tickerloom.llm.hashing import hash_strings, split_words
from tickerloom.llm.learning import (
    SPARSE_ROW_SCHEMA,
    SparseRows,
    sample_labelled_examples,
    minimize_adam,
    sigmoid,
)

SCORES_SCHEMA = (
    "toxic boolean, p_toxic double, severity double, grade_probabilities array<double>"
)

# A term is a whole word or its stem, a fixed-length prefix that also matches inflected forms.
# Stems hash to the upper half of the feature space.
TERM_HASH_BITS = 31
STEM_LENGTH = 4

# G-test critical value at which a term is associated with toxicity at p < 0.0001.
MIN_G_STATISTIC = 15.1

# In a large sample even common words are significant, so a term must also occur more than this
# many times as often in toxic texts as in non-toxic ones.
MIN_LIFT = 3

# A word is a toxicity marker if at least this fraction of labelled texts containing it are toxic.
MARKER_PURITY = 0.9

FIT_STEPS, FIT_RATE = 500, 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted term hashes, their weights, and one threshold for each grade above 0."""

    terms: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return a struct matching ``SCORES_SCHEMA`` for each text."""
        scores = _log_scale_counts(_count_known_terms(texts, self.terms)).times(
            self.weights
        )
        exceedance = _exceedance_probabilities(scores, self.thresholds)
        grade_probs = -np.diff(exceedance, axis=1)
        return to_struct_array(
            toxic=exceedance[:, 1] >= 0.5,
            p_toxic=exceedance[:, 1].copy(),
            severity=exceedance[:, 1:].sum(axis=1),
            grade_probabilities=to_list_array(
                np.arange(len(texts) + 1) * grade_probs.shape[1], grade_probs.ravel()
            ),
        )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    grade_col: str = "toxic",
    marker_steps: Sequence[int] = (),
    sample_rows: int = 40_000,
    max_terms: int = 4096,
    penalty: float = 0.05,
) -> ToxicityModel:
    """Train a model on the grades 0, 1, 2, ... in ``labels[grade_col]``, joined on ``doc_id``.

    Spark counts terms in at most ``sample_rows`` labelled documents and selects the ``max_terms``
    most associated with toxicity; only their counts are collected to the driver for fitting. Null
    ids and null or negative grades are ignored, and an id with several labels uses the highest.
    With no toxic examples, the model predicts every text as non-toxic.

    Args:
        marker_steps: Marker word count thresholds for deriving grades from binary labels. A toxic
            text's grade increases by one for each threshold it reaches.
        penalty: L2 regularization strength, relative to the summed log loss.
    """
    valid_labels = labels.select(
        "doc_id", F.col(grade_col).cast("int").alias("label")
    ).filter("label >= 0")
    examples = docs.select("doc_id", F.col("text").alias("example"))
    with workspace(docs.sparkSession) as materialize:
        sample = materialize(
            sample_labelled_examples(examples, valid_labels, sample_rows)
        )
        terms, is_marker = _select_toxic_terms(sample, max_terms)
        term_counts = map_texts(
            "example",
            lambda batch: _count_known_terms(batch, terms).to_arrow(),
            SPARSE_ROW_SCHEMA,
        )
        table = (
            sample.select("doc_id", "label", term_counts.alias("terms"))
            .toArrow()
            .sort_by("doc_id")
        )
    if not pc.max(table["label"]).as_py():
        return ToxicityModel(terms, np.zeros(len(terms)), np.array([np.inf]))

    counts = SparseRows.from_arrow(table["terms"].combine_chunks())
    base_grades = table["label"].to_numpy()
    increments = np.searchsorted(
        sorted(marker_steps), counts.times(is_marker), side="right"
    )
    grades = np.where(base_grades > 0, base_grades + increments, 0)
    return ToxicityModel(
        terms, *fit_ordinal(_log_scale_counts(counts), grades, len(terms), penalty)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score each full text, adding ``severity`` (the expected grade) and ``grade_probabilities``.

    ``p_toxic`` is the probability of any grade above 0, and ``toxic`` is true when it is at least
    0.5. A null or empty text gets the same score as any text with no known terms.

    Rows are processed independently, so duplicates and null ids need no special handling, and empty
    input gives empty output. Input columns pass through unless an output column has the same name.
    """
    return with_struct_fields(
        docs, map_texts("text", model.predict, SCORES_SCHEMA), SCORES_SCHEMA
    )


def fit_ordinal(
    features: SparseRows, grades: np.ndarray, num_features: int, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weights and thresholds that maximize the penalized likelihood.

    Thresholds are parameterized as the first threshold plus cumulative sums of exponentials, which
    keeps them ordered.
    """
    row_indices = np.arange(len(features))
    max_grade = grades.max()

    def to_thresholds(params: np.ndarray) -> np.ndarray:
        return np.cumsum([params[0], *np.exp(params[1:])])

    def compute_gradients(
        weights: np.ndarray, params: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        exceedance = _exceedance_probabilities(
            features.times(weights), to_thresholds(params)
        )
        p_at_least = exceedance[row_indices, grades]
        p_above = exceedance[row_indices, grades + 1]
        likelihood = (p_at_least - p_above).clip(min=1e-12)
        lower = p_at_least * (1 - p_at_least) / likelihood
        upper = p_above * (1 - p_above) / likelihood
        threshold_grad = (
            np.bincount(grades, lower)[1:] - np.bincount(grades, upper)[:-1]
        )
        params_grad = np.cumsum(threshold_grad[::-1])[::-1] * [1, *np.exp(params[1:])]
        return (
            features.transposed_times(upper - lower, num_features) + penalty * weights,
            params_grad,
        )

    weights, params = minimize_adam(
        compute_gradients,
        [np.zeros(num_features), np.zeros(max_grade)],
        FIT_STEPS,
        FIT_RATE,
    )
    return weights, to_thresholds(params)


def _exceedance_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return P(grade >= k) at ``[row, k]``, for k from 0 to one past the highest grade."""
    return sigmoid(scores[:, None] - [-np.inf, *thresholds, np.inf])


def _count_terms(texts: pa.Array) -> SparseRows:
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\pL\pM\pN ]+", " "
    )
    words, offsets = split_words(normalized)
    word_hashes = hash_strings(words.dictionary) >> 1
    stem_hashes = (
        hash_strings(pc.utf8_slice_codeunits(words.dictionary, 0, STEM_LENGTH))
        | 1 << 63
    )
    hashes = np.stack([word_hashes, stem_hashes], axis=1)[
        words.indices.to_numpy()
    ].ravel()
    return SparseRows.counting(
        offsets_to_segment_ids(2 * offsets), hashes, len(texts), TERM_HASH_BITS
    )


def _count_known_terms(texts: pa.Array, terms: np.ndarray) -> SparseRows:
    """Count occurrences of ``terms`` in each text, with columns indexed by term position."""
    counts = _count_terms(texts)
    positions = (
        pc.index_in(counts.columns, pa.array(terms, pa.int32()))
        .fill_null(-1)
        .to_numpy()
    )
    is_known = positions >= 0
    return SparseRows(
        sizes_to_offsets(is_known)[counts.offsets],
        positions[is_known],
        counts.values[is_known],
    )


def _log_scale_counts(counts: SparseRows) -> SparseRows:
    return SparseRows(counts.offsets, counts.columns, 1 + np.log(counts.values))


def _select_toxic_terms(
    sample: DataFrame, max_terms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted terms significantly more frequent in toxic texts, and a marker mask."""
    count_aggs = F.count("*").alias("texts"), F.count_if(F.col("label") > 0).alias(
        "toxic"
    )
    total, total_toxic = sample.agg(*count_aggs).first()
    n_texts, n_toxic = F.col("texts"), F.col("toxic")
    alt_loglik = _binomial_log_likelihood(n_toxic, n_texts) + _binomial_log_likelihood(
        total_toxic - n_toxic, total - n_texts
    )
    null_loglik = _binomial_log_likelihood(F.lit(total_toxic), F.lit(total))
    term_counts = map_texts(
        "example", lambda batch: _count_terms(batch).to_arrow(), SPARSE_ROW_SCHEMA
    )
    selected = (
        sample.select("label", F.explode(term_counts["columns"]).alias("term"))
        .groupBy("term")
        .agg(*count_aggs)
        .filter(
            n_toxic * (total - total_toxic)
            > MIN_LIFT * (n_texts - n_toxic) * total_toxic
        )
        .select(
            "term",
            (n_toxic / n_texts).alias("purity"),
            (2 * (alt_loglik - null_loglik)).alias("evidence"),
        )
        .filter(F.col("evidence") >= MIN_G_STATISTIC)
        .orderBy(F.desc("evidence"), "term")
        .limit(max_terms)
        .toArrow()
        .sort_by("term")
    )
    terms = selected["term"].to_numpy()
    is_word = terms < 1 << TERM_HASH_BITS - 1
    return terms, is_word & (selected["purity"].to_numpy() >= MARKER_PURITY)


def _binomial_log_likelihood(successes: Column, trials: Column) -> Column:
    """Return the log-likelihood of a binomial sample at its observed success rate."""
    return sum(
        F.when(n > 0, n * F.log(n / trials)).otherwise(0.0)
        for n in (successes, trials - successes)
    )

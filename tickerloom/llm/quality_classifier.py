"""Document quality scoring with a factorisation machine (Rendle, ICDM 2010).

A document's features are its hashed words, structural statistics and hashed metadata. Each feature
has a weight and a latent vector, and every pair of features interacts through the dot product of
their vectors. The pairwise interactions are computed in linear time, as half the difference between
the square of the sum and the sum of the squares.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tickerloom.llm.batches import (
    split_by_size,
    offsets_to_segment_ids,
    concat_ranges,
    segment_sums,
    sanitize_utf8,
)
from tickerloom.llm.hashing import RollingHasher, hash_words
from tickerloom.llm.learning import (
    SPARSE_ROW_SCHEMA,
    SparseRows,
    sample_labelled_examples,
    minimize_adam,
    sigmoid,
)

# Uppercase letters, digits, common punctuation, and all other symbols.
CHARACTER_CLASSES = (r"\p{Lu}", r"\pN", r"[.,;:]", r"[^\pL\pM\pN\s.,;:]")
PHRASE_WORDS = 3

# Feature vector layout: hashed words, then hashed metadata, then structural statistics.
WORD_HASH_BITS = 14
NUM_METADATA_FEATURES = 2**10
NUM_STATISTICS = len(CHARACTER_CLASSES) + 6
NUM_FEATURES = 2**WORD_HASH_BITS + NUM_METADATA_FEATURES + NUM_STATISTICS

FIT_STEPS, FIT_ROWS, FIT_RATE = 500, 128, 0.05


@dataclass(frozen=True)
class FactorisationMachine:
    """Model parameters: a bias, per-feature weights, and a matrix with one row per latent factor."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def projections(self, rows: SparseRows) -> np.ndarray:
        """Return the dot product of each latent factor with each row."""
        return np.array([rows.times(factor) for factor in self.factors])

    def log_odds(
        self, rows: SparseRows, projections: np.ndarray | None = None
    ) -> np.ndarray:
        """Return each row's log-odds: the sum of the bias, linear terms and pairwise interactions."""
        sums = self.projections(rows) if projections is None else projections
        sum_of_squares = _square_values(rows).times((self.factors**2).sum(axis=0))
        return (
            self.bias
            + rows.times(self.weights)
            + ((sums**2).sum(axis=0) - sum_of_squares) / 2
        )


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorisation machine and the metadata columns it uses alongside the text."""

    machine: FactorisationMachine
    metadata: Sequence[str]


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    metadata: Sequence[str] = (),
    rank: int = 4,
    sample_rows: int = 20_000,
    penalty: float = 1.0,
) -> QualityModel:
    """Train a classifier on the ``label`` column of ``labels`` (1 good, 0 bad), joined on ``doc_id``.

    Other label values and null ids are ignored, and an id with both labels counts as good. With no
    training examples, the model scores every document 0.5.

    Args:
        metadata: Columns of ``docs`` to use as features. Numbers are bucketed by order of magnitude;
            all other values, including null, are treated as categorical.
        rank: The dimension of the latent vectors.
        sample_rows: The maximum number of labelled documents collected to the driver for training.
        penalty: The L2 penalty on the hashed features, relative to the summed log loss.
    """
    doc_labels = labels.select("doc_id", F.col(label).cast("int").alias("label"))
    examples = docs.select("doc_id", _build_example(docs, metadata).alias("example"))
    features = _map_features(F.col("example"), SparseRows.to_arrow, SPARSE_ROW_SCHEMA)
    sample = sample_labelled_examples(
        examples, doc_labels.filter("label IN (0, 1)"), sample_rows
    )
    table = sample.select("doc_id", "label", features.alias("features")).toArrow()
    if not len(table):
        untrained = FactorisationMachine(
            np.zeros(1), np.zeros(NUM_FEATURES), np.zeros((rank, NUM_FEATURES))
        )
        return QualityModel(untrained, metadata)

    table = table.sort_by("doc_id")
    rows = SparseRows.from_arrow(table["features"].combine_chunks())
    penalties = np.where(
        np.arange(NUM_FEATURES) < NUM_FEATURES - NUM_STATISTICS, penalty, penalty / 100
    )
    return QualityModel(
        fit_factorisation_machine(rows, table["label"].to_numpy(), rank, penalties),
        metadata,
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column with the probability of label 1. Null text is scored as empty.

    Rows are scored independently, so duplicate rows and null ids need no special handling, and empty
    input gives empty output. Other columns pass through; an existing ``score`` is overwritten.
    """

    def predict_probabilities(rows: SparseRows) -> pa.Array:
        return pa.array(sigmoid(model.machine.log_odds(rows)))

    score = _map_features(
        _build_example(docs, model.metadata), predict_probabilities, "double"
    )
    return docs.withColumn("score", score)


def fit_factorisation_machine(
    rows: SparseRows, labels: np.ndarray, rank: int, penalties: np.ndarray
) -> FactorisationMachine:
    """Minimize the log loss with mini-batch Adam and a per-feature L2 penalty."""
    rng = np.random.default_rng(0)
    n_features = len(penalties)
    decay = penalties / len(rows)

    def compute_gradients(
        bias: np.ndarray, weights: np.ndarray, factors: np.ndarray
    ) -> list[np.ndarray]:
        machine = FactorisationMachine(bias, weights, factors)
        indices = rng.integers(len(rows), size=FIT_ROWS)
        batch = rows.take(indices)
        sums = machine.projections(batch)
        errors = (sigmoid(machine.log_odds(batch, sums)) - labels[indices]) / FIT_ROWS
        cross_terms = np.array(
            [
                batch.transposed_times(errors * factor_sum, n_features)
                for factor_sum in sums
            ]
        )
        self_terms = _square_values(batch).transposed_times(errors, n_features)
        linear_terms = batch.transposed_times(errors, n_features)
        return [
            errors.sum(),
            linear_terms + decay * weights,
            cross_terms + (decay - self_terms) * factors,
        ]

    initial_params = [
        np.zeros(1),
        np.zeros(n_features),
        rng.normal(0, 0.01, (rank, n_features)),
    ]
    return FactorisationMachine(
        *minimize_adam(compute_gradients, initial_params, FIT_STEPS, FIT_RATE)
    )


def _square_values(rows: SparseRows) -> SparseRows:
    return SparseRows(rows.offsets, rows.columns, rows.values.astype(np.float64) ** 2)


def _build_example(docs: DataFrame, metadata: Sequence[str]) -> Column:
    """Build a struct of a document's text and the hashed feature index of each metadata value."""

    def to_feature_index(name: str) -> Column:
        value = docs[name]
        if isinstance(docs.schema[name].dataType, NumericType):
            value = F.signum(value) * F.rint(F.log2(1 + F.abs(value.cast("double"))))
        return 2**WORD_HASH_BITS + F.pmod(
            F.hash(F.lit(name), value), NUM_METADATA_FEATURES
        )

    indices = F.array(*map(to_feature_index, metadata)).cast("array<int>")
    return F.struct(sanitize_utf8("text").alias("text"), indices.alias("metadata"))


def _map_features(
    example: Column, func: Callable[[SparseRows], pa.Array], return_type: str
) -> Column:
    @F.arrow_udf(return_type)
    def features_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for examples in batches:
            texts, metadata = examples.flatten()
            for chunk in split_by_size(pc.binary_length(texts).to_numpy()):
                yield func(_extract_features(texts[chunk], metadata[chunk]))

    return features_udf(example)


def _extract_features(texts: pa.Array, metadata: pa.ListArray) -> SparseRows:
    """Build sparse feature vectors from words, metadata and structural statistics.

    Words are weighted by the square root of their relative frequency, which gives unit L2 norm.
    """
    hashes, offsets = hash_words(texts)
    counts = SparseRows.counting(
        offsets_to_segment_ids(offsets), hashes, len(texts), WORD_HASH_BITS
    )
    frequencies = (
        counts.values / np.diff(offsets)[offsets_to_segment_ids(counts.offsets)]
    )
    word_features = SparseRows(
        counts.offsets, counts.columns, np.sqrt(frequencies).astype(np.float32)
    )
    metadata_indices = metadata.flatten().to_numpy().reshape(len(texts), -1)
    statistics = _extract_structural_features(texts, hashes, offsets)
    return word_features.extended(
        metadata_indices, np.ones(metadata_indices.shape)
    ).extended(np.arange(NUM_FEATURES - NUM_STATISTICS, NUM_FEATURES), statistics)


def _extract_structural_features(
    texts: pa.Array, hashes: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Compute each text's structural statistics, scaled to ranges of a few units."""
    n_words = np.diff(offsets)
    n_chars = pc.utf8_length(texts).to_numpy()
    n_lines = pc.count_substring(texts, "\n").to_numpy() + 1
    hasher = RollingHasher(hashes)

    def duplicate_ngram_ratio(size: int) -> np.ndarray:
        n_ngrams = (n_words - size + 1).clip(min=0)
        ngram_hashes = hasher.runs(concat_ranges(offsets[:-1], n_ngrams), size)
        distinct = SparseRows.counting(
            np.arange(len(n_ngrams)).repeat(n_ngrams), ngram_hashes, len(n_ngrams), 31
        )
        return (n_ngrams - np.diff(distinct.offsets)) / n_ngrams.clip(min=1)

    repeats_previous = (hashes == np.roll(hashes, 1)).astype(np.int64)
    repeats_previous[offsets[:-1][n_words > 0]] = 0
    class_counts = (
        pc.count_substring_regex(texts, pattern).to_numpy()
        for pattern in CHARACTER_CLASSES
    )
    return np.column_stack(
        [
            np.log1p(n_words) / 5,
            np.log1p(n_words / n_lines) / 5,
            np.log1p(n_chars / n_words.clip(min=1)) / 2,
            duplicate_ngram_ratio(1),
            3 * duplicate_ngram_ratio(PHRASE_WORDS),
            3 * segment_sums(repeats_previous, offsets) / n_words.clip(min=1),
            *(3 * np.sqrt(counts / n_chars.clip(min=1)) for counts in class_counts),
        ]
    )

"""Shared utilities for the text classifiers: labelled sampling, sparse matrices and Adam."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    segment_sums,
    to_struct_array,
)
from tickerloom.llm.frames import bounded_sample

SPARSE_ROW_SCHEMA = "columns array<int>, values array<float>"

# Adam's decay rates for the gradient's first and second moments (Kingma and Ba, ICLR 2015).
MEAN_DECAY, SQUARE_DECAY = 0.9, 0.999


@dataclass(frozen=True)
class SparseRows:
    """A compressed sparse row (CSR) matrix: the entries of row i start at ``offsets[i]``."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def counting(
        cls, row_indices: np.ndarray, hashes: np.ndarray, num_rows: int, hash_bits: int
    ) -> "SparseRows":
        """Count hashed features per row, using the top ``hash_bits`` bits as the column index."""
        entries = np.sort(
            row_indices << hash_bits
            | (hashes >> np.uint64(64 - hash_bits)).view(np.int64)
        )
        group_starts = np.flatnonzero(np.diff(entries, prepend=-1))
        counts = np.diff(group_starts, append=len(entries))
        entries = entries[group_starts]
        offsets = np.searchsorted(entries, np.arange(num_rows + 1) << hash_bits)
        return cls(
            offsets,
            (entries & (1 << hash_bits) - 1).astype(np.int32),
            counts.astype(np.float32),
        )

    @classmethod
    def from_arrow(cls, rows: pa.StructArray) -> "SparseRows":
        """Build a matrix from Arrow structs that match ``SPARSE_ROW_SCHEMA``."""
        columns, values = rows.flatten()
        offsets = sizes_to_offsets(pc.list_value_length(columns).to_numpy())
        return cls(offsets, columns.flatten().to_numpy(), values.flatten().to_numpy())

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def to_arrow(self) -> pa.StructArray:
        """Convert each row to an Arrow struct that matches ``SPARSE_ROW_SCHEMA``."""
        return to_struct_array(
            columns=to_list_array(self.offsets, self.columns.astype(np.int32)),
            values=to_list_array(self.offsets, self.values.astype(np.float32)),
        )

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        """Select the rows at the given indices."""
        sizes = np.diff(self.offsets)[row_indices]
        entry_indices = concat_ranges(self.offsets[row_indices], sizes)
        return SparseRows(
            sizes_to_offsets(sizes),
            self.columns[entry_indices],
            self.values[entry_indices],
        )

    def extended(self, columns: np.ndarray, values: np.ndarray) -> "SparseRows":
        """Return a copy with the same number of entries, given as matrices, added to each row."""
        entries_per_row = values.shape[1]
        insert_positions = np.repeat(self.offsets[1:], entries_per_row)
        return SparseRows(
            self.offsets + entries_per_row * np.arange(len(self.offsets)),
            np.insert(
                self.columns,
                insert_positions,
                np.broadcast_to(columns, values.shape).ravel(),
            ),
            np.insert(self.values, insert_positions, values.ravel()),
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector with one entry per column."""
        return segment_sums(self.values * weights[self.columns], self.offsets)

    def transposed_times(self, weights: np.ndarray, num_columns: int) -> np.ndarray:
        """Multiply the transposed matrix by a vector with one entry per row."""
        return np.bincount(
            self.columns,
            self.values * weights[offsets_to_segment_ids(self.offsets)],
            num_columns,
        )


def sample_labelled_examples(
    examples_df: DataFrame, labels_df: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` ``example`` and ``label`` pairs by hash, one per ``doc_id``.

    Null ids and labels are dropped. Duplicate ids keep the maximum label and the minimum example.
    The labels are sampled before the join, so only the sampled texts are shuffled.
    """
    valid_labels_df = labels_df.filter("doc_id IS NOT NULL AND label IS NOT NULL")
    sampled_labels_df = bounded_sample(
        valid_labels_df.groupBy("doc_id").agg(F.max("label").alias("label")), max_rows
    )
    joined_df = examples_df.join(F.broadcast(sampled_labels_df), "doc_id")
    return joined_df.groupBy("doc_id", "label").agg(F.min("example").alias("example"))


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def minimize_adam(
    gradient_fn: Callable[..., Sequence[np.ndarray]],
    initial_params: Sequence[np.ndarray],
    num_steps: int,
    learning_rate: float,
) -> list[np.ndarray]:
    """Optimize parameter arrays with Adam, decaying the learning rate linearly to zero."""
    params = [np.array(param, np.float64) for param in initial_params]
    first_moments = [np.zeros_like(param) for param in params]
    second_moments = [np.zeros_like(param) for param in params]
    for step in range(1, num_steps + 1):
        bias_correction = np.sqrt(1 - SQUARE_DECAY**step) / (1 - MEAN_DECAY**step)
        step_size = learning_rate * bias_correction * (1 - (step - 1) / num_steps)
        param_states = zip(
            params, gradient_fn(*params), first_moments, second_moments, strict=True
        )
        for param, gradient, first_moment, second_moment in param_states:
            first_moment += (1 - MEAN_DECAY) * (gradient - first_moment)
            second_moment += (1 - SQUARE_DECAY) * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return params

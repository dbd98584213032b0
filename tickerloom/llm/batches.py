"""Helpers for running NumPy and Arrow kernels over size-bounded batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Keep batches small: a kernel's working memory is tens of times its input size.
BATCH_BYTES = 2 * 2**20


def sanitize_utf8(column: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD so Python can decode it."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def map_texts(
    column: Column | str, kernel: Callable[[pa.Array], pa.Array], ddl: str
) -> Column:
    """Apply ``kernel`` to a text column as an Arrow UDF, splitting batches by byte size."""

    @F.arrow_udf(ddl)
    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in split_by_size(pc.binary_length(texts).to_numpy()):
                yield kernel(texts[chunk])

    return apply_kernel(sanitize_utf8(column))


def with_struct_fields(df: DataFrame, struct_col: Column, ddl: str) -> DataFrame:
    """Add each field of a struct as a top-level column."""
    return df.withColumns(
        {name: struct_col[name] for name in StructType.fromDDL(ddl).names}
    )


def split_by_size(sizes: Sequence[int], limit: int = BATCH_BYTES) -> Iterator[slice]:
    """Split items into slices of similar total size, exceeding ``limit`` by less than one item."""
    offsets = sizes_to_offsets(sizes)
    num_chunks = max(-(-offsets[-1] // limit), 1)
    boundaries = np.searchsorted(
        offsets[:-1], np.arange(num_chunks) * (offsets[-1] / num_chunks)
    )
    return (
        slice(start, stop)
        for start, stop in pairwise(np.unique([*boundaries, len(sizes)]))
    )


def sizes_to_offsets(sizes: Sequence[int]) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each segment. Empty segments sum to zero."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from segment offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def find_group_starts(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return each group's start index. The batch must be sorted by ``keys``, with no null keys."""
    key_changes = (
        pc.not_equal(batch[key][1:], batch[key][:-1]).to_numpy(False) for key in keys
    )
    return np.concatenate([[0], np.flatnonzero(np.any(list(key_changes), axis=0)) + 1])


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], min_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted input so that no group spans batches. The caller must bound group sizes."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(chunk.nbytes for chunk in buffer) >= min_bytes:
            combined = pa.concat_batches(buffer)
            last_group_start = find_group_starts(combined, keys)[-1]
            buffer = [combined[last_group_start:]]
            if last_group_start:
                yield combined[:last_group_start]
    if any(map(len, buffer)):
        yield pa.concat_batches(buffer)

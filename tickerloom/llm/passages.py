"""Detect exact duplicate passages that start or end mid-paragraph, which paragraph matching misses.

Each fixed-size word window gets a single MinHash value, its *anchor*: the minimum hash of its long
shingles. Adjacent windows usually share an anchor (winnowing; Schleimer et al., SIGMOD 2003) and
are merged into one *span*. Identical windows have identical anchors, so comparing only spans whose
anchors collide finds every repeated window, using about one row per third of a window's length.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.llm.batches import (
    to_list_array,
    map_texts,
    sizes_to_offsets,
    concat_ranges,
)
from tickerloom.llm.frames import Materializer, join_with_skew, filter_shared_keys
from tickerloom.llm.hashing import RollingHasher, hash_words

# Anchor length as a fraction of window length. Shorter anchors are sparser but have more
# false-positive collisions.
ANCHOR_SHARE = 0.4


def find_anchored_spans(
    hasher: RollingHasher, offsets: np.ndarray, window_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, size and anchor of each span, given the word ``offsets`` of the texts."""
    anchor_words = max(round(ANCHOR_SHARE * window_words), 1)
    shingles_per_window = window_words - anchor_words + 1
    has_full_window = np.diff(offsets) >= window_words
    text_starts = offsets[:-1][has_full_window]
    window_counts = np.diff(offsets)[has_full_window] - window_words + 1

    positions = concat_ranges(text_starts, window_counts + shingles_per_window - 1)
    min_hashes = _sliding_minimum(
        hasher.runs(positions, anchor_words), shingles_per_window
    )
    window_indices = concat_ranges(
        sizes_to_offsets(window_counts + shingles_per_window - 1)[:-1], window_counts
    )
    positions = positions[window_indices]
    anchors = min_hashes[window_indices]

    is_span_start = np.ones(len(positions), bool)
    is_span_start[1:] = (anchors[1:] != anchors[:-1]) | (np.diff(positions) > 1)
    sizes = (
        np.diff(np.flatnonzero(is_span_start), append=len(positions)) + window_words - 1
    )
    return positions[is_span_start], sizes, anchors[is_span_start].view(np.int64)


def classify_spans(
    spans: DataFrame, materialize: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return exact duplicates of spans in earlier documents, and candidates for window comparison.

    Candidates are first occurrences that share an anchor with one in another document.
    """
    collisions = materialize(
        filter_shared_keys(spans, ["anchor"], "rank").drop("lowest")
    )
    first_ranks = collisions.groupBy("anchor", "node").agg(
        F.min("rank").alias("holder")
    )
    joined = materialize(join_with_skew(collisions, first_ranks, ["anchor", "node"]))
    return joined.filter("rank > holder"), filter_shared_keys(
        joined.filter("rank = holder"), ["anchor"], "rank"
    )


def find_repeated_windows(
    spans: DataFrame, window_words: int, materialize: Materializer
) -> DataFrame:
    """Return the windows of each span's ``excerpt`` that also occur in an earlier document's span."""
    hash_windows = partial(_window_hashes, window_words=window_words)
    hashes = F.posexplode_outer(map_texts("excerpt", hash_windows, "array<long>"))
    windows = materialize(
        spans.select("*", hashes.alias("shift", "hash")).selectExpr(
            "rank", "digest", "first + shift AS first", "anchor", "hash"
        )
    )
    duplicates = filter_shared_keys(windows, ["anchor", "hash"], "rank").filter(
        "rank > lowest"
    )
    return duplicates.withColumn("size", F.lit(window_words))


def _window_hashes(texts: pa.Array, window_words: int) -> pa.ListArray:
    word_hashes, offsets = hash_words(texts)
    window_counts = np.diff(offsets) - window_words + 1
    hashes = RollingHasher(word_hashes).runs(
        concat_ranges(offsets[:-1], window_counts), window_words
    )
    return to_list_array(sizes_to_offsets(window_counts), hashes.view(np.int64))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values

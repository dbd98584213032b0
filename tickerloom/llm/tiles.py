"""Exact pairwise comparison within candidate buckets, tiled to handle buckets of any size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.llm.batches import find_group_starts, rebatch_by_group
from tickerloom.llm.components import find_local_roots
from tickerloom.llm.frames import join_with_skew

# Takes two blocks of rows and returns a boolean matrix marking the linked pairs.
Verifier = Callable[[pa.RecordBatch, pa.RecordBatch], np.ndarray]

# Each member is shuffled once per block, so beyond a few blocks the block size grows, up to a memory cap.
FEW_BLOCKS = 4
LARGE_BLOCK_ROWS = 1024


def find_links_in_buckets(
    members: DataFrame,
    bucket_cols: Sequence[str],
    payload: DataFrame,
    verify: Verifier,
    block_rows: int,
) -> DataFrame:
    """Verify the pairs within each bucket and return per-node link summaries instead of pairs.

    Each bucket is hash-partitioned into blocks with a target size of at least ``block_rows``. Each
    pair of blocks forms a tile that can be processed independently. No member is dropped, and a task
    holds only one tile's matrix in memory at a time.

    Args:
        members: The ``bucket_cols``, a ``node``, and a ``settled`` flag for members whose links to
            each other are already known. Settled members are compared only with unsettled ones.
        payload: One row per ``node``, with the number of ``copies`` it represents and the columns
            that ``verify`` reads.

    Returns:
        One row per tile and linked ``node``, with ``root`` (the lowest node reachable within the
        tile) and ``n_links`` (the number of copies it is linked to within the tile).
    """
    tile_cols = [*bucket_cols, "low_block", "high_block"]

    def compare_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, tile_cols):
            bounds = pairwise([*find_group_starts(batch, tile_cols), len(batch)])
            results = (
                _summarize_tile_links(batch[start:stop], verify)
                for start, stop in bounds
            )
            if summaries := [summary for summary in results if summary is not None]:
                yield pa.concat_batches(summaries)

    return (
        _replicate_to_tiles(members, bucket_cols, block_rows)
        .join(payload, "node")
        .repartition(*tile_cols)
        .sortWithinPartitions(*tile_cols, "block", "node")
        .mapInArrow(compare_tiles, "node long, root long, n_links long")
    )


def find_later_duplicates_in_buckets(
    members: DataFrame,
    bucket_cols: Sequence[str],
    payload: DataFrame,
    verify: Verifier,
    block_rows: int,
) -> DataFrame:
    """Return each unsettled ``node`` linked directly to a member with a lower ``rank``, once per tile.

    Uses the same tiling as ``find_links_in_buckets``, but ``payload`` has ``rank`` instead of ``copies``.
    """
    tile_cols = [*bucket_cols, "low_block", "high_block"]

    def compare_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, tile_cols):
            bounds = pairwise([*find_group_starts(batch, tile_cols), len(batch)])
            yield pa.concat_batches(
                [
                    _find_later_duplicates(batch[start:stop], verify)
                    for start, stop in bounds
                ]
            )

    return (
        _replicate_to_tiles(members, bucket_cols, block_rows)
        .join(payload, "node")
        .repartition(*tile_cols)
        .sortWithinPartitions(*tile_cols)
        .mapInArrow(compare_tiles, "node long")
    )


def _find_later_duplicates(tile: pa.RecordBatch, verify: Verifier) -> pa.RecordBatch:
    candidates = tile.filter(~tile["settled"].to_numpy(False))
    if len(candidates):
        is_later = np.greater.outer(
            candidates["rank"].to_numpy(), tile["rank"].to_numpy()
        )
        candidates = candidates.filter(
            (verify(candidates, tile) & is_later).any(axis=1)
        )
    return candidates.select(["node"])


def _replicate_to_tiles(
    members: DataFrame, bucket_cols: Sequence[str], block_rows: int
) -> DataFrame:
    """Replicate each member to every tile of its block. Open (unsettled) blocks are numbered first."""
    settled = F.col("settled")
    n_open = F.col("open_blocks")
    node_hash = F.xxhash64("node")
    block_size = F.expr(
        f"greatest({block_rows}, least(count(*) / {FEW_BLOCKS}, {LARGE_BLOCK_ROWS}))"
    )
    block_counts = members.groupBy(*bucket_cols).agg(
        F.count("*").alias("population"),
        F.ceil(F.count_if(~settled) / block_size).alias("open_blocks"),
        F.ceil(F.count_if(settled) / block_size).alias("settled_blocks"),
    )
    block = F.when(settled, n_open + F.pmod(node_hash, "settled_blocks")).otherwise(
        F.pmod(node_hash, n_open)
    )
    n_tiles = F.when(settled, n_open).otherwise(n_open + F.col("settled_blocks"))
    return (
        join_with_skew(
            members,
            block_counts.filter("population > 1 AND open_blocks > 0"),
            bucket_cols,
        )
        .withColumn("block", block)
        .withColumn("to", F.explode(F.sequence(F.lit(0), n_tiles - 1)))
        .select(
            *members.columns,
            "block",
            F.least("block", "to").alias("low_block"),
            F.greatest("block", "to").alias("high_block"),
        )
    )


def _summarize_tile_links(
    tile: pa.RecordBatch, verify: Verifier
) -> pa.RecordBatch | None:
    low = tile["low_block"][0].as_py()
    high = tile["high_block"][0].as_py()
    split = np.searchsorted(tile["block"].to_numpy(), high)
    left = slice(0, len(tile) if low == high else split)
    right = slice(split, len(tile))
    if left.stop == 0 or right.start == len(tile):
        return None
    adjacency = verify(tile[left], tile[right])
    if low == high:
        adjacency = np.triu(adjacency, 1)
    if not adjacency.any():
        return None
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    n_links = np.zeros(len(tile), np.int64)
    n_links[left] += adjacency @ copies[right]
    n_links[right] += copies[left] @ adjacency
    rows, columns = np.nonzero(adjacency)
    indices, roots = find_local_roots(rows, columns + split)
    return pa.record_batch(
        {"node": nodes[indices], "root": nodes[roots], "n_links": n_links[indices]}
    )

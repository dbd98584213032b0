"""Detect near-duplicate paragraphs with MinHash LSH (Broder, 1997) and exact Jaccard verification."""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.llm.batches import to_list_array, sizes_to_offsets, concat_ranges
from tickerloom.llm.components import connected_components, with_roots
from tickerloom.llm.frames import Materializer, join_with_skew
from tickerloom.llm.hashing import RollingHasher, mix64
from tickerloom.llm.tiles import Verifier, find_links_in_buckets
from tickerloom.llm.words import shingle_hashes
from tickerloom.operators.rows import union_by_name

BLOCK_ROWS = 128

# Maximum number of shingle columns in each chunk of a tile's incidence matrix.
MATRIX_COLUMNS = 2**12


@dataclass(frozen=True)
class Banding:
    """LSH banding parameters. Two sets collide if all ``rows`` MinHash values match in any band."""

    bands: int
    rows: int

    @classmethod
    def tuned(cls, threshold: float, recall: float, max_hashes: int) -> "Banding":
        """Return the most selective banding that achieves ``recall`` for pairs at ``threshold``."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError("threshold must lie in (0, 1] and recall in (0, 1)")
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).collision_chance(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach recall {recall} at {threshold}"
        )

    def collision_chance(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity share a band."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def keys(
        self,
        hasher: RollingHasher,
        starts: np.ndarray,
        sizes: np.ndarray,
        shingle_words: int,
    ) -> pa.ListArray:
        """Compute the band keys of each paragraph, given its start offset and size in words."""
        shingle_counts = sizes - shingle_words + 1
        shingles = hasher.runs(
            concat_ranges(starts, shingle_counts), shingle_words
        ).astype(np.uint32)
        shingle_offsets = sizes_to_offsets(shingle_counts)[:-1]
        seeds = mix64(np.arange(1, self.bands * self.rows + 1, dtype=np.uint64))
        keys = np.empty((len(starts), self.bands), np.uint64)
        for band, multipliers in enumerate(
            seeds.astype(np.uint32).reshape(self.bands, -1) | 1
        ):
            key = np.full(len(starts), seeds[band])
            for multiplier in multipliers:
                key = mix64(
                    key ^ np.minimum.reduceat(shingles * multiplier, shingle_offsets)
                )
            keys[:, band] = key
        return to_list_array(
            np.arange(len(starts) + 1) * self.bands, keys.view(np.int64).ravel()
        )


def find_band_collisions(paragraphs: DataFrame) -> DataFrame:
    """Return a row per ``node`` and shared band key (``bucket``), with its size (``population``)."""
    node_buckets = paragraphs.select("node", F.explode("bands").alias("bucket"))
    bucket_sizes = node_buckets.groupBy("bucket").agg(F.count("*").alias("population"))
    return join_with_skew(
        node_buckets, bucket_sizes.filter("population > 1"), ["bucket"]
    )


def build_shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Return each ``node`` with the distinct hashed ``shingles`` of its ``excerpt``."""
    hashes = shingle_hashes(F.split("excerpt", " "), shingle_words)
    return texts.select("node", F.array_distinct(hashes).alias("shingles"))


def jaccard(left_col: str, right_col: str) -> Column:
    """Compute the Jaccard similarity of two array columns with distinct elements."""
    intersection_size = F.size(F.array_intersect(left_col, right_col))
    return intersection_size / (
        F.size(left_col) + F.size(right_col) - intersection_size
    )


def make_jaccard_verifier(threshold: float) -> Verifier:
    """Create a verifier that links rows of a tile whose ``shingles`` meet the Jaccard threshold."""
    return partial(_similar_pairs, threshold=threshold)


def cluster_paragraphs(
    collisions: DataFrame,
    texts: DataFrame,
    shingle_words: int,
    threshold: float,
    materialize: Materializer,
) -> DataFrame:
    """Find connected components of colliding paragraphs with Jaccard similarity >= ``threshold``.

    Each paragraph is first verified against its bucket's pivot (the most representative member),
    which clusters a group of near-duplicates in linear time. If a bucket still spans several of
    these star clusters, members outside the largest one are then verified against all members, so
    no link is missed.

    Args:
        collisions: The output of ``find_band_collisions``.
        texts: One (``node``, ``excerpt``) row per colliding paragraph.
    """
    shingle_sets = materialize(build_shingle_sets(texts, shingle_words))
    candidates = materialize(_prune_candidates(collisions, shingle_sets, threshold))

    pivots = candidates.groupBy("bucket").agg(F.max("typicality").alias("pivot"))
    pivot_links = materialize(
        join_with_skew(candidates, pivots, ["bucket"])
        .selectExpr("node", "pivot", "pivot.node AS root")
        .filter("node != root")
        .distinct()
        .join(shingle_sets, "node")
        .join(shingle_sets.toDF("root", "theirs"), "root")
        .filter(jaccard("shingles", "theirs") >= threshold)
        .select("node", "root", "pivot")
    )
    star_roots = pivot_links.groupBy("node").agg(
        F.max_by("root", "pivot").alias("root")
    )

    remaining_links = find_links_in_buckets(
        materialize(
            _filter_multi_root_buckets(
                with_roots(candidates.select("bucket", "node"), star_roots)
            )
        ),
        ["bucket"],
        shingle_sets.withColumn("copies", F.lit(1)),
        make_jaccard_verifier(threshold),
        BLOCK_ROWS,
    )
    return connected_components(
        pivot_links.drop("pivot").union(remaining_links.drop("n_links")), materialize
    )


def _prune_candidates(
    collisions: DataFrame, shingle_sets: DataFrame, threshold: float
) -> DataFrame:
    """Keep collisions of paragraphs that could meet the threshold, and add a ``typicality`` score.

    The fraction of a paragraph's shingles that also occur elsewhere is an upper bound on its
    similarity to any other paragraph. This prunes the many paragraphs that only quote the same
    passage, without pairwise comparison.
    """
    by_shingle = shingle_sets.select(
        "node", F.explode("shingles").alias("shingle")
    ).groupBy("shingle")
    unique_shingles = by_shingle.agg(
        F.expr("if(count(*) = 1, min(node), null) AS node")
    ).dropna()
    node_stats = [
        unique_shingles.selectExpr("node", "1 AS own"),
        shingle_sets.selectExpr("node", "size(shingles) AS size"),
        collisions.select("node", "population"),
    ]
    shared_fraction = F.expr("(sum(size) - count(own)) / sum(size) AS shared")
    scored_nodes = (
        union_by_name(node_stats)
        .groupBy("node")
        .agg(
            F.struct(
                F.sum("population").alias("company"), shared_fraction, "node"
            ).alias("typicality")
        )
        .filter(F.col("typicality.shared") >= threshold)
    )
    return collisions.select("bucket", "node").join(scored_nodes, "node")


def _filter_multi_root_buckets(members: DataFrame) -> DataFrame:
    """Keep members of multi-root buckets, flagging those with the most common root as ``settled``."""
    multi_root_buckets = (
        members.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            F.count("*").alias("components"),
            F.max(F.struct("count", "root")).alias("largest"),
        )
        .filter("components > 1")
    )
    remaining = join_with_skew(members, multi_root_buckets, ["bucket"])
    return remaining.selectExpr("bucket", "node", "root = largest.root AS settled")


def _similar_pairs(
    left: pa.RecordBatch, right: pa.RecordBatch, threshold: float
) -> np.ndarray:
    """Return a mask of pairs that meet the threshold, by multiplying shingle incidence matrices."""
    shingle_sets = pa.concat_arrays([left["shingles"], right["shingles"]])
    sizes = pc.list_value_length(shingle_sets).to_numpy()
    n_left = len(left)
    rows = np.repeat(np.arange(len(shingle_sets)), sizes)
    distinct_shingles, columns = np.unique(
        shingle_sets.flatten().to_numpy(), return_inverse=True
    )
    present_by_side = np.zeros((2, len(distinct_shingles)), bool)
    present_by_side[(rows >= n_left).astype(int), columns] = True
    is_shared = present_by_side.all(axis=0)
    rows = rows[is_shared[columns]]
    columns = sizes_to_offsets(is_shared)[columns[is_shared[columns]]]

    intersection_sizes = np.zeros((n_left, len(right)))
    n_shared = int(is_shared.sum())
    for chunk in range(math.ceil(n_shared / MATRIX_COLUMNS)):
        in_chunk = columns // MATRIX_COLUMNS == chunk
        incidence = np.zeros(
            (len(shingle_sets), min(n_shared, MATRIX_COLUMNS)), np.float32
        )
        incidence[rows[in_chunk], columns[in_chunk] % MATRIX_COLUMNS] = 1
        intersection_sizes += incidence[:n_left] @ incidence[n_left:].T
    return (
        intersection_sizes
        / (np.add.outer(sizes[:n_left], sizes[n_left:]) - intersection_sizes)
        >= threshold
    )

"""Near-duplicate embedding detection using an inverted multi-index and exact cosine verification."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.llm.components import connected_components, min_value_per_component
from tickerloom.llm.frames import (
    Materializer,
    bounded_sample,
    join_with_skew,
    stored,
    workspace,
)
from tickerloom.llm.multi_index import MultiIndex, as_matrix
from tickerloom.llm.tiles import find_links_in_buckets

CELL_KEYS = ("label", "width", "cell")

# Minimum number of sampled vectors per codeword, which caps the codebook size.
ROWS_PER_CODEWORD = 40

# Lower and upper bounds on the block size, which targets four times the average cell size.
BLOCK_ROWS = (128, 1024)

# Batch size for cell assignment, which bounds the memory used by vector-to-codeword distances.
ROUTING_BATCH_ROWS = 2048


def find_embedding_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.98,
    target_recall: float = 0.995,
    sample_rows: int = 40_000,
    rows_per_cell: int = 24,
) -> DataFrame:
    """Link vectors with the same ``label`` whose cosine similarity is at least ``threshold``.

    Each vector is assigned to one index cell and probes the next nearest cells. Candidates are
    verified in double precision, so there are no false positives. A pair at the threshold is found
    with probability ``target_recall``, and recall is higher for more similar pairs.

    A vector is never linked if its label is null, or if it is null, empty, all zeros or contains a
    null or non-finite element. Vectors of different dimensions are not compared. Repeated rows
    count as additional copies. Rows with a null ``vec_id`` are linked normally, but null is never
    chosen as a component's minimum id. Empty input produces empty output.

    Args:
        embeddings: Rows of ``vec_id``, ``embedding`` and ``label``; other columns are ignored.
        sample_rows: Maximum number of vectors used to fit the codebooks. All vectors are indexed.
        rows_per_cell: Target average number of vectors per cell for the largest label.

    Returns:
        One row per input row with ``vec_id``, ``n_links`` (number of other rows linked directly),
        ``component_id`` (minimum id in its connected component, including its own) and ``kept``
        (whether ``vec_id`` equals ``component_id``).
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, not {threshold}")
    df = embeddings.select(F.col("vec_id").cast("long"), "embedding", "label")
    df = df.withColumn("content", F.when(_is_valid_embedding(), _content_hash()))

    with workspace(df.sparkSession) as materialize:
        vectors = materialize(_distinct_vectors(df))
        links = materialize(
            _find_similarity_links(
                vectors,
                threshold,
                target_recall,
                sample_rows,
                rows_per_cell,
                materialize,
            )
        )
        components = connected_components(links.select("node", "root"), materialize)
        component_ids = min_value_per_component(vectors.drop("embedding"), components)
        degrees = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        duplicate_stats = stored(
            component_ids.join(degrees, "node", "left")
            .selectExpr("content", "value", "copies - 1 + nvl(n_links, 0) AS n_links")
            .filter("n_links > 0")
        )

    return (
        df.join(duplicate_stats, "content", "left")
        .selectExpr(
            "vec_id", "nvl(n_links, 0) AS n_links", "nvl(value, vec_id) AS component_id"
        )
        .withColumn("kept", F.expr("vec_id <=> component_id"))
    )


def _is_valid_embedding() -> Column:
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    return (
        F.col("label").isNotNull() & is_finite & F.exists("embedding", lambda x: x != 0)
    )


def _content_hash() -> Column:
    """Return a 128-bit hash of the label and embedding."""
    return F.struct(
        F.xxhash64("label", "embedding").alias("high"),
        F.xxhash64(F.lit(1), "label", "embedding").alias("low"),
    )


def _distinct_vectors(df: DataFrame) -> DataFrame:
    """Collapse exact duplicates into one ``node`` each, with the minimum ``vec_id`` as ``value``."""
    return (
        df.filter("content IS NOT NULL")
        .groupBy("content")
        .agg(
            F.first("label").alias("label"),
            F.first("embedding").alias("embedding"),
            F.count("*").alias("copies"),
            F.min("vec_id").alias("value"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )


def _find_similarity_links(
    vectors: DataFrame,
    threshold: float,
    target_recall: float,
    sample_rows: int,
    rows_per_cell: int,
    materialize: Materializer,
) -> DataFrame:
    """Return rows of ``node``, a reachable ``root`` and a partial ``n_links`` count for the node."""
    sample = bounded_sample(vectors.select("embedding"), sample_rows).toArrow()[
        "embedding"
    ]
    if not len(sample):
        return vectors.selectExpr("node", "node AS root", "0L AS n_links")
    max_label_count = vectors.groupBy("label").count().agg(F.max("count")).first()[0]
    target_codewords = math.ceil(math.sqrt(max_label_count / rows_per_cell))
    num_codewords = max(min(target_codewords, len(sample) // ROWS_PER_CODEWORD), 1)
    index = MultiIndex.fit(
        sample.combine_chunks(), num_codewords, threshold, target_recall
    )
    block_rows = int(np.clip(4 * max_label_count / num_codewords**2, *BLOCK_ROWS))

    cell_members = materialize(_assign_cells(vectors, index))
    core_members = _find_dense_cores(
        materialize(
            _find_pivot_neighbors(cell_members, vectors, threshold, block_rows)
        ),
        block_rows,
    )
    verified_links = find_links_in_buckets(
        _assign_comparison_buckets(cell_members, core_members),
        [*CELL_KEYS, "with_core"],
        vectors.select("node", "copies", "embedding"),
        partial(_cosine_match_mask, threshold=threshold),
        block_rows,
    )
    return verified_links.unionByName(
        core_members.selectExpr("node", "pivot AS root", "n_links")
    )


def _assign_cells(vectors: DataFrame, index: MultiIndex) -> DataFrame:
    """Assign each vector to its nearest cell as a ``resident`` and to nearby cells as a probe.

    A vector only probes cells with a higher id than its own, so each pair is compared in at most
    one cell.
    """

    @F.arrow_udf("array<long>")
    def nearest_cells(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), ROUTING_BATCH_ROWS):
                yield index.nearest_cells(batch.slice(start, ROUTING_BATCH_ROWS))

    return (
        vectors.withColumns(
            {"width": F.size("embedding"), "cells": nearest_cells("embedding")}
        )
        .withColumn("cell", F.explode_outer("cells"))
        .filter("cell >= cells[0]")
        .selectExpr(*CELL_KEYS, "node", "cell = cells[0] AS resident")
    )


def _find_pivot_neighbors(
    cell_members: DataFrame, vectors: DataFrame, threshold: float, block_rows: int
) -> DataFrame:
    """Find members of oversized cells within half the threshold angle of a resident ``pivot``.

    By the triangle inequality, all such members of a cell match each other, so links in a large
    near-duplicate cluster can be counted without pairwise comparison.
    """
    oversized_cells = (
        cell_members.groupBy(*CELL_KEYS)
        .agg(
            F.count_if("resident").alias("population"),
            F.min_by("node", F.when(F.col("resident"), F.xxhash64("node"))).alias(
                "pivot"
            ),
        )
        .filter(F.col("population") > block_rows)
        .join(vectors.selectExpr("node AS pivot", "embedding AS centre"), "pivot")
    )
    norms = F.sqrt(_dot("embedding", "embedding") * _dot("centre", "centre"))
    cosine = F.try_divide(_dot("embedding", "centre"), norms)
    epsilon = 1e-9
    return (
        cell_members.join(oversized_cells, list(CELL_KEYS))
        .join(vectors.select("node", "copies", "embedding"), "node")
        .filter(cosine.between(math.sqrt((1 + threshold) / 2) + epsilon, 1 + epsilon))
        .select(*CELL_KEYS, "node", "pivot", "resident", "copies")
    )


def _find_dense_cores(pivot_neighbors: DataFrame, block_rows: int) -> DataFrame:
    """Keep pivot groups larger than ``block_rows`` and add each member's in-group ``n_links``.

    As in ``_cosine_match_mask``, pairs of two probes (non-residents) are not linked.
    """
    totals = pivot_neighbors.groupBy(*CELL_KEYS).agg(
        F.count("*").alias("population"),
        F.sum("copies").alias("everyone"),
        F.expr("sum(if(resident, copies, 0)) AS residents"),
    )
    core_members = join_with_skew(
        pivot_neighbors, totals.filter(F.col("population") > block_rows), CELL_KEYS
    )
    return core_members.withColumn(
        "n_links", F.expr("if(resident, everyone - copies, residents)")
    )


def _assign_comparison_buckets(
    cell_members: DataFrame, core_members: DataFrame
) -> DataFrame:
    """Assign each cell's members to up to two buckets for pairwise comparison.

    The buckets cover every pair with at least one resident and at least one non-core member. The
    main bucket compares non-core residents with all members. The ``with_core`` bucket compares
    non-core probes with core residents.
    """
    core_flags = core_members.selectExpr(*CELL_KEYS, "node", "true AS in_core")
    flagged_members = cell_members.join(
        core_flags, [*CELL_KEYS, "node"], "left"
    ).fillna(False, "in_core")
    core_bucket_members = join_with_skew(
        flagged_members.filter("in_core = resident"),
        core_members.select(*CELL_KEYS).distinct(),
        CELL_KEYS,
    )
    main_bucket = flagged_members.selectExpr(
        "*", "false AS with_core", "in_core OR NOT resident AS settled"
    )
    core_bucket = core_bucket_members.selectExpr(
        "*", "true AS with_core", "in_core AS settled"
    )
    return main_bucket.unionByName(core_bucket).drop("in_core")


def _dot(left: str, right: str) -> Column:
    products = F.zip_with(left, right, lambda x, y: x.cast("double") * y)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def _cosine_match_mask(
    left: pa.RecordBatch, right: pa.RecordBatch, threshold: float
) -> np.ndarray:
    dim = left["width"][0].as_py()
    left_matrix = as_matrix(left["embedding"], dim)
    right_matrix = as_matrix(right["embedding"], dim)
    norms = np.outer(
        np.linalg.norm(left_matrix, axis=1), np.linalg.norm(right_matrix, axis=1)
    )
    has_resident = np.logical_or.outer(
        *(side["resident"].to_numpy(False) for side in (left, right))
    )
    return has_resident & (left_matrix @ right_matrix.T / norms >= threshold)

"""Near-duplicate detection for passages of short lines, where one edit defeats per-line matching.

Runs of consecutive short lines are LSH-banded and verified like paragraphs. Because runs overlap,
connected components would chain through a whole text, so a run only counts as a duplicate if it
directly matches an earlier one.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.llm.frames import Materializer, join_with_skew
from tickerloom.llm.paragraphs import (
    BLOCK_ROWS,
    jaccard,
    make_jaccard_verifier,
    build_shingle_sets,
)
from tickerloom.llm.tiles import find_later_duplicates_in_buckets


def find_line_runs(
    line_offsets: np.ndarray, text_offsets: np.ndarray, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted starts and the sizes of short-line runs with at least ``min_words`` words.

    Includes the shortest run starting at each line, the shortest ending at each line, and each
    whole block of short lines.
    """
    line_bounds = np.unique(line_offsets)
    starts = line_bounds[:-1]
    stops = line_bounds[1:]
    is_long = np.diff(line_bounds) >= min_words
    block_bounds = np.unique(
        np.concatenate([text_offsets, starts[is_long], stops[is_long]])
    )
    starts, stops = starts[~is_long], stops[~is_long]
    block_idx = np.searchsorted(block_bounds, stops)
    block_starts = block_bounds[block_idx - 1]
    block_stops = block_bounds[block_idx]
    forward_stops = line_bounds[
        np.searchsorted(line_bounds, np.minimum(starts + min_words, block_stops))
    ]
    backward_starts = line_bounds[
        np.searchsorted(
            line_bounds, np.maximum(stops - min_words, block_starts), "right"
        )
        - 1
    ]
    runs = np.hstack(
        [[starts, forward_stops], [backward_starts, stops], [block_starts, block_stops]]
    )
    starts, stops = np.unique(runs[:, runs[1] - runs[0] >= min_words], axis=1)
    return starts, stops - starts


def find_run_collisions(runs: DataFrame) -> DataFrame:
    """Return each run's ``node`` and ``rank`` for every LSH bucket shared with another document."""
    banded_df = runs.select("node", "rank", F.explode("bands").alias("bucket"))
    bucket_stats_df = banded_df.groupBy("bucket").agg(
        F.count("*").alias("population"), F.expr("min(rank) < max(rank) AS shared")
    )
    return join_with_skew(
        banded_df, bucket_stats_df.filter("shared").drop("shared"), ["bucket"]
    )


def find_repeated_runs(
    collisions_df: DataFrame,
    texts_df: DataFrame,
    shingle_words: int,
    threshold: float,
    materialize: Materializer,
) -> DataFrame:
    """Return the ``node`` of each run with Jaccard similarity >= ``threshold`` to a lower-rank run.

    Each run is first verified against two pivots per bucket: the earliest run and the one with the
    most collisions. Runs that match neither, but could still match another, are then verified
    against all bucket members.

    Args:
        collisions_df: The output of ``find_run_collisions``.
        texts_df: One row of ``node`` and ``excerpt`` for each of those runs.
    """
    collision_counts_df = collisions_df.groupBy("node").agg(
        F.min("rank").alias("rank"), F.sum("population").alias("company")
    )
    shingle_sets_df = materialize(
        build_shingle_sets(texts_df, shingle_words).join(collision_counts_df, "node")
    )
    run_stats_df = shingle_sets_df.selectExpr(
        "node", "rank", "company", "size(shingles) AS size"
    )
    members_df = materialize(
        collisions_df.select("bucket", "node").join(run_stats_df, "node")
    )
    bucket_stats_df = members_df.groupBy("bucket").agg(
        F.expr(
            "array(min(struct(rank, node)).node, max(struct(company, node)).node) AS pivots"
        ),
        F.min("rank").alias("lowest"),
        F.min("size").alias("smallest"),
    )
    candidates_df = materialize(
        join_with_skew(members_df, bucket_stats_df, ["bucket"]).filter("rank > lowest")
    )
    pivot_matches_df = materialize(
        candidates_df.select("node", F.explode("pivots").alias("pivot"))
        .filter("node != pivot")
        .distinct()
        .join(shingle_sets_df, "node")
        .join(
            shingle_sets_df.selectExpr(
                "node AS pivot", "rank AS holder", "shingles AS theirs"
            ),
            "pivot",
        )
        .filter(F.expr("rank > holder") & (jaccard("shingles", "theirs") >= threshold))
        .select("node")
        .distinct()
    )
    unresolved_df = materialize(
        _filter_by_jaccard_bound(
            candidates_df.join(pivot_matches_df, "node", "left_anti"),
            shingle_sets_df,
            threshold,
        )
    )
    comparison_df = join_with_skew(
        members_df, unresolved_df.select("bucket").distinct(), ["bucket"]
    )
    comparison_df = comparison_df.join(
        unresolved_df.withColumn("open", F.lit(True)), ["bucket", "node"], "left"
    )
    pairwise_matches_df = find_later_duplicates_in_buckets(
        materialize(
            comparison_df.selectExpr("bucket", "node", "open IS NULL AS settled")
        ),
        ["bucket"],
        shingle_sets_df.drop("company"),
        make_jaccard_verifier(threshold),
        BLOCK_ROWS,
    )
    return pivot_matches_df.union(pairwise_matches_df)


def _filter_by_jaccard_bound(
    members_df: DataFrame, shingle_sets_df: DataFrame, threshold: float
) -> DataFrame:
    """Return the ``bucket`` and ``node`` of members that could match an earlier run in that bucket.

    The Jaccard upper bound assumes that the bucket's smallest set contains every shingle the run
    shares with any earlier run.
    """
    shingles_df = shingle_sets_df.select(
        "node", "rank", F.explode("shingles").alias("shingle")
    )
    first_seen_df = shingles_df.groupBy("shingle").agg(F.min("rank").alias("holder"))
    candidates_df = shingle_sets_df.join(members_df.select("node"), "node", "left_semi")
    candidates_df = candidates_df.select(
        "node", "rank", F.explode("shingles").alias("shingle")
    )
    shingles_by_node = join_with_skew(
        candidates_df, first_seen_df, ["shingle"]
    ).groupBy("node")
    upper_bound = F.expr("known / (size + greatest(smallest, known) - known)")
    overlap_df = members_df.join(
        shingles_by_node.agg(F.expr("count_if(rank > holder) AS known")), "node"
    )
    return overlap_df.filter(upper_bound >= threshold).select("bucket", "node")

"""Probability calibration: reliability curves and isotonic regression."""

from collections.abc import Iterable, Iterator
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.operators.joins import salted_join_by_symbol
from tickerloom.operators.ranking import (
    Slicer,
    quantile_slices,
    with_cumulative_counts,
    count_by_score_level,
)

# A block is a range of a symbol's scores beginning at ``start``, with its positive and total counts.
BLOCK_SCHEMA = "symbol string, start double, ups bigint, n bigint"


def assign_quantile_bins(
    scored: DataFrame, bins: int = 10, slicer: Slicer = quantile_slices
) -> DataFrame:
    """Assign each symbol's distinct scores to a zero-based quantile ``bin``.

    Bins are right-closed and their edges are interpolated quantiles. Tied scores share a bin, and
    duplicate edges leave bins empty. The bin is derived from the number of lower scores, so the
    edges are never computed.
    """
    n_lower = "(n_up + n_down - ups_reached - downs_reached)"
    n_total = "(n_up + n_down)"
    bin_sql = f"int(if({n_lower} = 0, 0, ({bins} * {n_lower} - 1) div ({n_total} - 1)))"
    levels = with_cumulative_counts(
        count_by_score_level(scored, ["symbol"]), ["symbol"], slicer
    )
    return levels.selectExpr("symbol", "prob_up", "ups", "downs", f"{bin_sql} AS bin")


def reliability_stats(binned: DataFrame) -> DataFrame:
    """Compute ``n``, mean probability ``avg_pred`` and positive rate ``frac_pos`` per symbol and bin."""
    return binned.groupBy("symbol", "bin").agg(
        F.expr("sum(ups + downs) AS n"),
        F.expr("sum(prob_up * (ups + downs)) / sum(ups + downs) AS avg_pred"),
        F.expr("sum(ups) / sum(ups + downs) AS frac_pos"),
    )


def calibration_curve(
    scored: DataFrame, bins: int = 10, slicer: Slicer = quantile_slices
) -> DataFrame:
    """Compute the reliability table for each symbol."""
    return reliability_stats(assign_quantile_bins(scored, bins, slicer))


def fit_calibration(scored: DataFrame) -> DataFrame:
    """Fit an isotonic regression (a monotonic step function) for each symbol with both classes.

    ``steps`` lists, in order, each step's lowest score, ``start``, and positive rate, ``share``.
    Adjacent violators can be pooled in any order, so exact scores are pooled within slices first.
    The remaining blocks have strictly increasing rates, so n rows leave only about n ** (2 / 3).
    """
    levels = quantile_slices(count_by_score_level(scored, ["symbol"]), "prob_up")
    blocks = levels.selectExpr(
        "symbol", "slice", "prob_up AS start", "ups", "ups + downs AS n"
    )
    return (
        _pool_blocks(_pool_blocks(blocks, "symbol", "slice"), "symbol")
        .groupBy("symbol")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(start, ups / n AS share))) AS steps"
            ),
            F.expr("sum(ups) BETWEEN 1 AND sum(n) - 1 AS has_both"),
        )
        .filter("has_both")
        .drop("has_both")
    )


def apply_calibration(scored: DataFrame, calibration_maps: DataFrame) -> DataFrame:
    """Add ``calibrated_prob`` to scored rows, dropping symbols without a calibration map."""
    step_index_sql = "greatest(1, size(filter(steps, step -> step.start <= prob_up)))"
    return (
        salted_join_by_symbol(scored, calibration_maps)
        .withColumn(
            "calibrated_prob", F.expr(f"element_at(steps, {step_index_sql}).share")
        )
        .select(*scored.columns, "calibrated_prob")
    )


def _pool_blocks(blocks: DataFrame, *keys: str) -> DataFrame:
    """Merge adjacent blocks in each group until the positive rate is strictly increasing."""

    def pool_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        groups = groupby(rows, lambda row: row[: len(keys)])
        pooled = (
            (key[0], *block)
            for key, group in groups
            for block in _pool_adjacent_violators(group)
        )
        for chunk in batched(pooled, 10_000):
            columns = map(pa.array, zip(*chunk, strict=True))
            yield pa.record_batch(list(columns), ["symbol", "start", "ups", "n"])

    sorted_blocks = blocks.repartition(*keys).sortWithinPartitions(*keys, "start")
    return sorted_blocks.select(*keys, "start", "ups", "n").mapInArrow(
        pool_groups, BLOCK_SCHEMA
    )


def _pool_adjacent_violators(rows: Iterable[tuple]) -> list[tuple[float, int, int]]:
    blocks: list[tuple[float, int, int]] = []
    for *_, start, ups, n in rows:
        while blocks and blocks[-1][1] * n >= ups * blocks[-1][2]:
            start, prev_ups, prev_n = blocks.pop()
            ups, n = ups + prev_ups, n + prev_n
        blocks.append((start, ups, n))
    return blocks

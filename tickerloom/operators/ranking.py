"""Exact rank statistics over groups of any size.

A cumulative sum in score order would put a whole group, perhaps a third of all rows, in one task.
To avoid this skew, rows are first aggregated into *levels* (one row per distinct score), which are
then range-bucketed into *slices*. Cumulative sums are computed within each slice, and then across
the slice totals, whose number per group is bounded.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickerloom.session import checkpoint_to_shared_dir

# Adds a ``slice`` bucket index that is monotonically non-decreasing in the named column.
Slicer = Callable[[DataFrame, str], DataFrame]

SLICES_PER_PARTITION = 2
MAX_SLICES = 2**13


def quantile_slices(levels: DataFrame, value: str) -> DataFrame:
    """Bucket levels by quantiles across all groups, so slices stay small even for skewed values.

    The levels are checkpointed and the boundaries fixed first, so task retries see the same rows.
    """
    levels = checkpoint_to_shared_dir(levels)
    n_partitions = int(levels.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_slices = min(SLICES_PER_PARTITION * n_partitions, MAX_SLICES)
    boundaries = levels.approxQuantile(
        value, [k / n_slices for k in range(1, n_slices)], 0.25 / n_slices
    ) or [0]
    boundaries_sql = (
        f"cast(split('{','.join(map(repr, boundaries))}', ',') AS array<double>)"
    )
    strides = ", ".join(
        str(1 << bit) for bit in reversed(range(len(boundaries).bit_length()))
    )
    binary_search_sql = f"""
        aggregate(array({strides}), 0, (passed, stride) ->
            if(get({boundaries_sql}, passed + stride - 1) <= {value}, passed + stride, passed))
    """
    return levels.withColumn("slice", F.expr(binary_search_sql))


def single_slice(levels: DataFrame, value: str) -> DataFrame:
    """Assign all levels to one slice. Use for small groups, such as one symbol's trading days."""
    return levels.withColumn("slice", F.lit(0))


def count_by_score_level(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the ``ups`` and ``downs`` in ``actual`` per group and distinct ``prob_up``."""
    return scored.groupBy(*keys, "prob_up").agg(
        F.expr("count_if(actual = 1) AS ups"), F.expr("count_if(actual = -1) AS downs")
    )


def with_cumulative_counts(
    levels: DataFrame, keys: Sequence[str], slicer: Slicer
) -> DataFrame:
    """Add cumulative class counts and group totals to each score level.

    ``ups_reached`` and ``downs_reached`` count the rows at or above the score; ``n_up`` and
    ``n_down`` are the group totals.
    """
    score_window = Window.partitionBy(*keys, "slice").orderBy(F.desc("prob_up"))
    running_window = score_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    sliced = slicer(levels, "prob_up").withColumns(
        {
            "own_ups": F.sum("ups").over(running_window),
            "own_downs": F.sum("downs").over(running_window),
            "next_level": F.lead("prob_up").over(score_window),
        }
    )
    slice_window = Window.partitionBy(*keys).orderBy(F.desc("slice"))
    preceding_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = sliced.filter("next_level IS NULL").select(
        *keys,
        "slice",
        F.sum("own_ups").over(preceding_window).alias("higher_ups"),
        F.sum("own_downs").over(preceding_window).alias("higher_downs"),
        F.sum("own_ups").over(full_window).alias("n_up"),
        F.sum("own_downs").over(full_window).alias("n_down"),
    )
    return sliced.join(offsets, [*keys, "slice"]).selectExpr(
        *levels.columns,
        "own_ups + nvl(higher_ups, 0) AS ups_reached",
        "own_downs + nvl(higher_downs, 0) AS downs_reached",
        "n_up",
        "n_down",
    )


def compute_roc_aucs(
    levels: DataFrame,
    keys: Sequence[str],
    value: str,
    slicer: Slicer,
    auc_columns: Mapping[str, tuple[str, str]],
) -> DataFrame:
    """Compute ROC AUCs per group as the fraction of concordant up/down pairs.

    A pair is concordant if its up row has the higher value; ties count half. Pairs are counted
    from ranks and never materialised. ``auc_columns`` maps each output column to its up and down
    count columns in ``levels``. All columns other than the keys and ``value`` are also summed.
    An AUC is null unless both classes are present.
    """
    level_window = _cumulative_window([*keys, "slice"], value)
    slice_window = _cumulative_window(keys, "slice")
    concordant_in_slice = {}
    concordant_total = {}
    auc_exprs = {}
    for auc_column, (up_column, down_column) in auc_columns.items():
        ups = F.col(up_column).cast("double")
        downs = F.col(down_column)
        # Within a slice, ups are concordant with lower-level downs and tie with same-level downs.
        concordant_in_slice[auc_column] = ups * (
            F.sum(downs).over(level_window) - downs / 2
        )
        # A slice's ups are also concordant with all downs in lower slices.
        concordant_total[auc_column] = F.col(auc_column) + ups * (
            F.sum(downs).over(slice_window) - downs
        )
        auc_exprs[auc_column] = F.try_divide(auc_column, ups * downs)

    count_columns = [name for name in levels.columns if name not in (*keys, value)]
    sum_exprs = [
        F.expr(f"sum({name}) AS {name}") for name in (*count_columns, *auc_columns)
    ]
    sliced = slicer(levels, value).withColumns(concordant_in_slice)
    slice_totals = (
        sliced.groupBy(*keys, "slice").agg(*sum_exprs).withColumns(concordant_total)
    )
    return slice_totals.groupBy(*keys).agg(*sum_exprs).withColumns(auc_exprs)


def _cumulative_window(keys: Sequence[str], order_by: str) -> WindowSpec:
    window = Window.partitionBy(*keys).orderBy(order_by)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)

"""Mix sources to target weights using only built-in DataFrame operations."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.llm.frames import row_key, select_one_per_key, stored
from tickerloom.llm.words import truncate_to_words, split_words

# Builds the weight column for a DataFrame with one (``source``, ``source_size``) row per source.
WeightsFactory = Callable[[], Column]


def named_weights(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> WeightsFactory:
    """Assign weights by source name. The ``None`` key matches the null source."""

    def build_weight_column() -> Column:
        cases = (
            F.when(F.col("source").eqNullSafe(name), weight)
            for name, weight in weights.items()
        )
        return F.coalesce(*cases, F.lit(default_weight))

    return build_weight_column


def round_robin_weights(weight_cycle: Sequence[float]) -> WeightsFactory:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""

    def build_weight_column() -> Column:
        source_index = (
            F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
        )
        return F.array(*map(F.lit, weight_cycle))[source_index % len(weight_cycle)]

    return build_weight_column


def plan_mix(
    docs: DataFrame,
    weights: WeightsFactory,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    range_digits: int = 3,
) -> DataFrame:
    """Compute how many words to sample from each document for a weighted mix of sources.

    The total budget is ``share`` times the corpus word count. Each source's target is proportional
    to its weight and capped at ``max_epochs`` times its size; any excess is redistributed to the
    other sources by weight. A source is repeated for as many full epochs as fit in its target, then
    sampled in hash order until the rounded target is met exactly. The result is deterministic for a
    given ``seed``.

    A null source is treated as a separate source, null text has zero words, and a null or
    non-positive weight gives a target of zero. Duplicate rows and null ids are treated like any
    other row. Columns other than ``doc_id``, ``source`` and ``text`` are ignored. Empty input
    produces empty output.

    Args:
        range_digits: Each source is split into 16 ** ``range_digits`` hash ranges that can be
            sorted in parallel. Does not affect the result.

    Returns:
        One row per input row, with ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``
        (words sampled, including repeats) and ``source``.
    """
    plan = _build_mix_plan(docs, weights, share, max_epochs, seed, range_digits)
    return plan.select(
        "key.doc_id", "size", "source_size", "target", "taken", "key.source"
    )


def mix_sources(
    docs: DataFrame,
    weights: WeightsFactory,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    range_digits: int = 3,
) -> DataFrame:
    """Build the mix described by ``plan_mix``, with one row per sampled document and ``epoch``.

    Epochs are zero-based. Documents with no sampled words, including empty ones, are dropped. In
    each source, the one copy that would exceed the target is truncated to meet it. Other columns
    pass through; rows with the same id, source and text all take those values from one of the rows.
    """
    sampled_counts = (
        _build_mix_plan(docs, weights, share, max_epochs, seed, range_digits)
        .filter("taken > 0")
        .groupBy("key")
        .agg(
            F.struct(F.max("size").alias("size"), F.sum("taken").alias("taken")).alias(
                "epoch"
            )
        )
    )
    size = F.col("epoch.size")
    sampled_words = F.col("epoch.taken")
    text = F.col("text")

    def build_epoch_struct(epoch: Column) -> Column:
        remaining = sampled_words - epoch * size
        return F.struct(
            epoch.alias("number"), F.when(remaining < size, remaining).alias("cut")
        )

    epochs = F.transform(
        F.sequence(F.lit(0), F.ceil(sampled_words / size) - 1), build_epoch_struct
    )
    word_limit = F.col("epoch.cut")
    return (
        select_one_per_key(docs, _mix_key(), sampled_counts)
        .withColumn("epoch", F.explode(epochs))
        .withColumn(
            "text",
            F.when(word_limit.isNull(), text).otherwise(
                truncate_to_words(text, word_limit)
            ),
        )
        .withColumn("epoch", F.col("epoch.number"))
    )


def _mix_key() -> Column:
    return row_key().withField("source", F.col("source"))


def _build_mix_plan(
    docs: DataFrame,
    weights: WeightsFactory,
    share: float,
    max_epochs: int,
    seed: int,
    range_digits: int,
) -> DataFrame:
    if share < 0 or max_epochs < 1:
        raise ValueError("share must not be negative, and max_epochs must be 1 or more")
    doc_sizes = stored(
        docs.select(
            _mix_key().alias("key"),
            F.size(split_words("text")).cast("long").alias("size"),
        )
    )
    sort_hash = F.md5(
        F.concat_ws(":", F.lit(seed), F.coalesce("key.doc_id", "key.digest"))
    )
    # Wrap the source in a struct for a null-safe join key: null struct fields compare as equal.
    hashed = doc_sizes.withColumns(
        {
            "origin": F.struct("key.source"),
            "draw": sort_hash,
            "range": F.left(sort_hash, F.lit(range_digits)),
        }
    )
    range_sizes = stored(
        hashed.groupBy("origin", "range").agg(F.sum("size").alias("size"))
    )
    targets = _compute_source_targets(range_sizes, weights, share, max_epochs)
    range_offsets = range_sizes.select(
        "origin", "range", _exclusive_running_sum(["origin"], ["range"]).alias("start")
    )

    joined = hashed.join(range_offsets.join(targets, "origin"), ["origin", "range"])
    word_offset = F.col("start") + _exclusive_running_sum(
        ["origin", "range"], ["draw", "key.digest"]
    )
    partial_epoch_words = F.least(
        F.col("size"), F.greatest(F.col("rest") - word_offset, F.lit(0))
    )
    return joined.withColumn(
        "taken", F.col("epochs") * F.col("size") + partial_epoch_words
    )


def _exclusive_running_sum(
    partition_cols: Sequence[str], order_cols: Sequence[str], value_col: str = "size"
) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(value_col).over(window) - F.col(value_col)


def _compute_source_targets(
    range_sizes: DataFrame, weights: WeightsFactory, share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's ``target``, split into full ``epochs`` and a remainder (``rest``).

    Uses water-filling: sources reach their caps in ascending order of cap / weight. Treating each
    source as the first one below its cap gives a candidate level (words per unit of weight), and
    the true level is the maximum candidate. The unpartitioned windows see only one row per source.
    """
    global_window = Window.partitionBy()
    uncapped_window = Window.orderBy(F.desc("headroom"), F.desc("origin"))
    remaining_budget = share * F.sum("source_size").over(global_window)
    remaining_budget -= _exclusive_running_sum([], ["headroom", "origin"], "cap")
    return (
        range_sizes.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source", F.col("origin.source"))
        .withColumn("weight", F.greatest(weights().cast("double"), F.lit(0.0)))
        .withColumn("cap", F.expr(f"if(weight > 0, source_size * {max_epochs}, 0)"))
        .withColumn("headroom", F.try_divide("cap", "weight"))
        .withColumn(
            "level",
            F.try_divide(remaining_budget, F.sum("weight").over(uncapped_window)),
        )
        .withColumn(
            "target",
            F.least("cap", F.col("weight") * F.max("level").over(global_window)),
        )
        .withColumn("budget", F.round(F.round("target", 3)).cast("long"))
        .selectExpr(
            "origin",
            "source_size",
            "target",
            "budget div greatest(source_size, 1) AS epochs",
            "budget % greatest(source_size, 1) AS rest",
        )
    )

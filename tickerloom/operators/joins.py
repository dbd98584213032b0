"""Join helpers for data skew and for join types that ``DataFrame.join`` does not support."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.operators.rows import union_by_name

# A join key with more rows than this is salted across several tasks.
ROWS_PER_SALT = 50_000

# Only the most frequent keys are salted, which bounds the broadcast size. Any other key accounts
# for less than 1 / HOT_KEYS of the rows.
HOT_KEYS = 10_000

# Broadcasting this many keys takes a few tens of megabytes.
MAX_BROADCAST_KEYS = 1_000_000


def broadcast_if_small(keys: DataFrame, count: int) -> DataFrame:
    """Add a broadcast hint if the row ``count`` is within the limit; otherwise the keys are shuffled."""
    return F.broadcast(keys) if count <= MAX_BROADCAST_KEYS else keys


def filter_new_rows(
    incoming: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return incoming rows with new keys. Existing keys are deduplicated before the anti join."""
    return incoming.join(existing.select(*keys).distinct(), list(keys), "left_anti")


def salted_join_by_symbol(
    df: DataFrame, lookup_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join a lookup table with one row per symbol to distinct rows that may be skewed by symbol.

    Rows of hot symbols are salted, and only those symbols' lookup rows are replicated to match.
    ``how`` is ``inner`` or ``left``.
    """
    replicated_lookup = _with_salt(
        lookup_df, df, "explode(sequence(0L, nvl(salts, 1) - 1))"
    )
    return (
        salt_skewed_symbols(df)
        .join(replicated_lookup, ["symbol", "salt"], how)
        .drop("salt")
    )


def salt_skewed_symbols(df: DataFrame) -> DataFrame:
    """Add a ``salt`` that splits each hot symbol into buckets of about ``ROWS_PER_SALT`` rows.

    The salt is a row hash rather than a random number, so task retries partition rows identically.
    """
    return _with_salt(df, df, f"pmod(xxhash64({', '.join(df.columns)}), nvl(salts, 1))")


def asof_join(
    left: DataFrame, right: DataFrame, key: str, rank_cols: Sequence[str]
) -> DataFrame:
    """Join each left row to the highest-ranked right row with the same ``key`` as of its ``date``.

    A right row is available from its ``known_from`` date onward. Its other columns, including
    ``rank_cols``, are added to the left rows and are null where there is no match yet. The right
    side is first deduplicated to one row per key and day, then merged with the left in a single
    sorted pass, so the join never fans out.
    """
    value_cols = [name for name in right.columns if name not in (key, "known_from")]
    daily_best = right.groupBy(key, F.col("known_from").alias("date")).agg(
        F.max(F.struct(*rank_cols)).alias("offer_rank"),
        F.max_by(F.struct(*value_cols), F.struct(*rank_cols)).alias("offer"),
    )
    asof_window = Window.partitionBy(key).orderBy("date")
    return (
        union_by_name([left, daily_best])
        .withColumn("offer", F.max_by("offer", "offer_rank").over(asof_window))
        .filter("offer_rank IS NULL")
        .select(*left.columns, "offer.*")
    )


def _with_salt(df: DataFrame, skewed_df: DataFrame, salt: str) -> DataFrame:
    """Add a salt from a SQL expression that may use ``salts``, a hot symbol's bucket count in ``skewed_df``."""
    hot_symbols = (
        skewed_df.groupBy("symbol")
        .agg(F.expr(f"ceil(count(*) / {ROWS_PER_SALT}) AS salts"))
        .filter("salts > 1")
        .orderBy(F.desc("salts"), "symbol")
        .limit(HOT_KEYS)
    )
    joined = df.join(F.broadcast(hot_symbols), "symbol", "left")
    return joined.withColumn("salt", F.expr(salt)).drop("salts")

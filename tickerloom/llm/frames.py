"""DataFrame utilities shared by several operators."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.session import new_scratch_dir, get_shared_dir, tuned
from tickerloom.sources import files

Materializer = Callable[[DataFrame], DataFrame]

# Upstream shuffle files are never read again once a table is written, so they can be deleted.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def stored(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize a DataFrame as Parquet in shared storage, so it survives executor loss."""
    spark = df.sparkSession
    path = f"{folder}/{uuid.uuid4().hex}" if folder else new_scratch_dir(spark)
    with tuned(spark, SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(files.literal(path))


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a materializer like ``stored`` whose tables are deleted when the context exits."""
    with files.temporary_folder(spark, get_shared_dir(spark)) as folder:
        yield partial(stored, folder=folder)


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Return a deterministic sample of at most ``max_rows`` rows, selected and ordered by hash.

    Pre-filters to about twice that many rows, so the final sort does not grow with the table.
    """
    row_hash = F.xxhash64(*df.columns)
    fraction = (2 * max_rows + 50) / max(df.count(), 1)
    return (
        df.filter(row_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(row_hash)
        .limit(max_rows)
    )


def row_key() -> Column:
    """Build a key of document id and text hash, to distinguish rows with duplicate or null ids."""
    return F.expr("struct(bigint(doc_id) AS doc_id, xxhash64(text) AS digest)")


def join_with_skew(
    df: DataFrame, summary_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a narrow summary that has one row per join key.

    AQE splits a skewed partition only if both sides come directly from a shuffle, and a fresh
    aggregate would not need one. The no-op coalesce makes Spark discard its known partitioning,
    forcing that shuffle. The shuffle hash hint avoids sorting the wider side.
    """
    return df.join(
        summary_df.coalesce(2**24).hint("shuffle_hash"), list(join_keys), how
    )


def left_join_attributes(
    df: DataFrame, key: Column, attributes_df: DataFrame
) -> DataFrame:
    """Left-join the non-key columns of ``attributes_df``, which must be unique on ``key``."""
    packed_df = df.select(key.alias("key"), F.struct("*").alias("row"))
    return _unpack_row(join_with_skew(packed_df, attributes_df, ["key"], "left"))


def select_one_per_key(
    df: DataFrame, key: Column, attributes_df: DataFrame
) -> DataFrame:
    """Deduplicate ``df`` by ``key`` and inner-join the non-key columns of ``attributes_df``.

    Ties are broken by the values of the columns other than ``text``, never by row order.
    """
    tiebreaker = F.to_json(
        F.struct(*(_quoted_col(name) for name in df.columns if name != "text"))
    )
    # Cast before aggregating: an implicit cast in the join would trigger a second shuffle.
    key = key.cast(attributes_df.schema["key"].dataType)
    packed_df = df.select(
        key.alias("key"), F.struct("*").alias("row"), tiebreaker.alias("rank")
    )
    deduped_df = packed_df.groupBy("key").agg(F.min_by("row", "rank").alias("row"))
    return _unpack_row(deduped_df.join(attributes_df, "key"))


def filter_shared_keys(
    df: DataFrame, keys: Sequence[str], member_col: str
) -> DataFrame:
    """Keep rows whose key has multiple ``member_col`` values, adding the minimum as ``lowest``."""
    bounds_df = df.groupBy(*keys).agg(
        F.min(member_col).alias("lowest"), F.max(member_col).alias("highest")
    )
    return join_with_skew(
        df, bounds_df.filter("lowest < highest").drop("highest"), keys
    )


def _quoted_col(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def _unpack_row(joined_df: DataFrame) -> DataFrame:
    """Flatten the ``row`` struct that was used to avoid column name collisions in a join."""
    added_cols = [name for name in joined_df.columns if name not in ("key", "row")]
    original_cols = [
        name
        for name in joined_df.schema["row"].dataType.names
        if name.lower() not in added_cols
    ]
    return joined_df.select(
        *(joined_df["row"][name].alias(name) for name in original_cols), *added_cols
    )

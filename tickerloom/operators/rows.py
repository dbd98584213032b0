"""Projection, filtering and partitioning helpers."""

import re
from collections.abc import Collection, Iterable, Mapping
from datetime import date, timedelta
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.dates import utc_midnight
from tickerloom.functions.numbers import is_finite_sql
from tickerloom.schemas import DAY_KEY


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every double column."""
    return df.selectExpr(
        *(
            (
                f"if({is_finite_sql(name)}, {name}, null) AS {name}"
                if dtype == "double"
                else name
            )
            for name, dtype in df.dtypes
        )
    )


def rename_feed_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns by their exact names, which may contain dots and spaces."""
    return df.toDF(*(mapping.get(name, name) for name in df.columns))


def normalize_names(df: DataFrame) -> DataFrame:
    """Lower-case column names and replace whitespace with underscores."""
    return df.toDF(*(re.sub(r"\s+", "_", name.strip()).lower() for name in df.columns))


def with_constant_columns(df: DataFrame, **constants: Any) -> DataFrame:
    """Add constant columns."""
    return df.withColumns({name: F.lit(value) for name, value in constants.items()})


def filter_symbols(df: DataFrame, symbols: Collection[str] | None) -> DataFrame:
    """Keep the rows for the given symbols; ``None`` keeps all rows."""
    return df if symbols is None else df.filter(F.col("symbol").isin(list(symbols)))


def filter_period(
    df: DataFrame, after: date | None = None, through: date | None = None
) -> DataFrame:
    """Keep the rows with ``after < date <= through``; either bound is optional."""
    if after is not None:
        df = df.filter(F.col("date") > after)
    return df if through is None else df.filter(F.col("date") <= through)


def filter_run_date(
    df: DataFrame, run_date: Column | date, lag_days: int = 0
) -> DataFrame:
    """Keep the rows dated ``lag_days`` before the run date."""
    return df.filter(F.col("date") == F.date_sub(F.lit(run_date), lag_days))


def filter_fetch_dates(
    payloads: DataFrame, start_date: date | None, end_date: date | None
) -> DataFrame:
    """Keep the payloads fetched within the inclusive UTC date range; either bound is optional."""
    if start_date is not None:
        payloads = payloads.filter(F.col("fetched_at") >= utc_midnight(start_date))
    if end_date is not None:
        payloads = payloads.filter(
            F.col("fetched_at") < utc_midnight(end_date + timedelta(days=1))
        )
    return payloads


def drop_null_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Drop the rows with a null in any of the given columns."""
    return df.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def require_non_empty(df: DataFrame, error_message: str) -> DataFrame:
    """Return ``df``, or raise ``ValueError`` if it is empty. This triggers a Spark job."""
    if df.isEmpty():
        raise ValueError(error_message)
    return df


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def sort_series(df: DataFrame) -> DataFrame:
    """Repartition daily rows by symbol and sort each partition by symbol and date."""
    return df.repartition("symbol").sortWithinPartitions(*DAY_KEY)


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores ahead of expensive per-row work.

    A scan that already has more partitions than cores is returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() <= parallelism else df
    )

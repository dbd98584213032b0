"""The one-table-per-symbol layout, for consumers that expect the loader's column names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickerloom.operators.joins import salt_skewed_symbols
from tickerloom.operators.rows import normalize_names, rename_feed_columns
from tickerloom.schemas import PRICE_VALUES
from tickerloom.session import default_settings
from tickerloom.sources import files

# The loader's names for the seventeen value columns, in schema order.
LOADER_COLUMN_NAMES = (
    "Open",
    "High",
    "Low",
    "Close",
    "Volume",
    "RSI",
    "MACD",
    "MACD Signal",
    "MACD Histogram",
    "Stochastic K",
    "Stochastic D",
    "ATR",
    "Lower_Band",
    "Middle_Band",
    "Upper_Band",
    "SMA",
    "EMA",
)
VALUE_COLUMNS = [
    f"`{name}` {'bigint' if name == 'Volume' else 'double'}"
    for name in LOADER_COLUMN_NAMES
]
SCHEMA = f"date date, {', '.join(VALUE_COLUMNS)}, table string"
LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# Table names are this prefix plus the URL-encoded symbol, so that any symbol gives a safe path.
TABLE_PREFIX = "prices_"


def append_by_symbol(prices: DataFrame, root: str) -> None:
    """Append each row to its symbol's partition under ``root``, creating partitions as needed.

    Most symbols get one file per write; skewed symbols are salted across several tasks.
    """
    rebalanced = salt_skewed_symbols(prices).hint("rebalance", "symbol", "salt")
    output_df = (
        rename_feed_columns(
            rebalanced, dict(zip(PRICE_VALUES, LOADER_COLUMN_NAMES, strict=True))
        )
        .withColumn("table", F.concat(F.lit(TABLE_PREFIX), F.url_encode("symbol")))
        .to(StructType.fromDDL(SCHEMA))
    )
    output_df.write.mode("append").partitionBy("table").parquet(root)


def read_symbol_tables(spark: SparkSession, root: str) -> DataFrame:
    """Read all symbol tables under ``root`` into one DataFrame.

    Adds a ``symbol`` column and normalizes column names. Filters on ``symbol`` prune partitions.
    """
    # By default, Spark would launch one listing task per partition directory.
    listing_parallelism = str(2 * spark.sparkContext.defaultParallelism)
    with default_settings(spark, {LISTING_PARALLELISM_CONF: listing_parallelism}):
        df = spark.read.schema(SCHEMA).parquet(files.literal(root))
    symbol = F.url_decode(F.substr("table", F.lit(len(TABLE_PREFIX) + 1)))
    return normalize_names(df).select(symbol.alias("symbol"), "date", *PRICE_VALUES)

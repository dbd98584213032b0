"""Helpers for reading tables as file streams and writing micro-batches to tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tickerloom.schemas import INPUT_SCHEMAS
from tickerloom.session import default_settings, is_local
from tickerloom.sources import files
from tickerloom.sources.table import Table
from tickerloom.sources.warehouse import Warehouse

# Without a watermark, state outgrows the heap. Keep it on disk in RocksDB and checkpoint only the
# changelog.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# By default, Spark ignores files more than a week older than the newest file it has seen.
UNLIMITED_FILE_AGE = "36500d"


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and rate limit settings for a stream.

    Attributes:
        files_per_batch: Maximum files per source in one micro-batch; the rest are deferred.
        interval: Processing-time trigger interval, such as ``"5 minutes"``. If set, the stream runs
            until stopped; otherwise it ends after processing all available files.
    """

    files_per_batch: int = 1000
    interval: str | None = None


CATCH_UP_TRIGGER = TriggerConfig()


@dataclass(frozen=True)
class StreamJob:
    """A named stream from a data directory to a warehouse, which also stores its checkpoint."""

    name: str
    data_dir: str
    warehouse: Warehouse
    pace: TriggerConfig

    def read(self, table_name: str) -> DataFrame:
        """Read an input table as a file stream with its declared schema."""
        spark = self.warehouse.spark
        table = Table(spark, f"{self.data_dir}/{table_name}")
        if table.exists():
            pattern = table.follow(
                f"{self.warehouse.root}/checkpoints/{self.name}.{table_name}"
            )
        else:
            # The braces turn the path into a glob, which Spark requires to stream a single file.
            pattern = f"{files.literal(self.data_dir)}/{{{table_name}.parquet}}"
        reader = spark.readStream.schema(INPUT_SCHEMAS[table_name])
        rate_limited_reader = reader.options(
            maxFilesPerTrigger=self.pace.files_per_batch, maxFileAge=UNLIMITED_FILE_AGE
        )
        return rate_limited_reader.parquet(pattern, recursiveFileLookup=table.exists())

    def run(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame], object]
    ) -> None:
        """Call ``process_batch`` on each micro-batch's new or changed rows until the query ends."""
        interval = self.pace.interval
        writer = (
            stream_df.writeStream.outputMode("update")
            .option(
                "checkpointLocation", f"{self.warehouse.root}/checkpoints/{self.name}"
            )
            .foreachBatch(lambda batch_df, _: process_batch(batch_df))
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
        )
        with default_settings(
            self.warehouse.spark, _stream_settings(self.warehouse.spark)
        ):
            query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()


def _stream_settings(spark: SparkSession) -> dict[str, str]:
    if not is_local(spark):
        return STATE_SETTINGS
    # Each shuffle partition opens a state store, so the default of 200 is excessive in local mode.
    num_cores = str(spark.sparkContext.defaultParallelism)
    return {**STATE_SETTINGS, "spark.sql.shuffle.partitions": num_cores}

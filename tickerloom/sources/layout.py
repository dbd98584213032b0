"""Table partitioning layouts that enable partition pruning and data skipping."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.session import tuned

PERIOD, BUCKET = "date_period", "symbol_bucket"

# A few long histories can span hundreds of partitions. The cost of opening that many files
# justifies several tasks, even for very little data.
SMALL_FILE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k"}


@dataclass(frozen=True)
class Layout:
    """Partitioning and sort order of a table. Must not change once the table is created.

    Attributes:
        period: Granularity of the ``date`` partitions, either ``month`` or ``year``.
        buckets: Number of symbol hash buckets within each period.
        order: Sort order within each file, which enables data skipping via Parquet statistics.
    """

    period: str | None = None
    buckets: int = 0
    order: Sequence[str] = ()

    def partitions(self) -> dict[str, Column]:
        """Return the expression for each partition column, keyed by column name."""
        partition_cols = {}
        if self.period:
            partition_cols[PERIOD] = F.trunc("date", self.period)
        if self.buckets:
            partition_cols[BUCKET] = F.pmod(F.hash("symbol"), self.buckets)
        return partition_cols

    def write(self, df: DataFrame, folder: str) -> None:
        """Write to a new directory, coalescing small partitions and splitting large ones."""
        partition_cols = self.partitions()
        df = df.withColumns(partition_cols)
        if partition_cols:
            df = df.hint("rebalance", *partition_cols)
        if partition_cols or self.order:
            df = df.sortWithinPartitions(*partition_cols, *self.order)
        with tuned(df.sparkSession, SMALL_FILE_SETTINGS if partition_cols else {}):
            df.write.mode("errorifexists").partitionBy(*partition_cols).parquet(folder)

    def between(self, start_date: date | None, end_date: date | None) -> Column:
        """Build a predicate for an inclusive date range; ``None`` leaves that end unbounded."""
        bound_builders = {"date": F.lit}
        if self.period:
            bound_builders[PERIOD] = lambda day: F.trunc(F.lit(day), self.period)
        predicate = F.lit(True)
        for name, build_bound in bound_builders.items():
            if start_date is not None:
                predicate &= F.col(name) >= build_bound(start_date)
            if end_date is not None:
                predicate &= F.col(name) <= build_bound(end_date)
        return predicate


UNPARTITIONED_LAYOUT = Layout()

# Use the monthly layout for tables queried by date, and the bucketed one if also queried by symbol.
MONTHLY_LAYOUT = Layout("month", order=("symbol", "date"))
YEARLY_BUCKETED_LAYOUT = Layout("year", buckets=8, order=("symbol", "date"))

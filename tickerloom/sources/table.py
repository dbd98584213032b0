"""A Parquet table with atomic writes, so an interrupted job cannot corrupt it.

Spark's overwrite mode deletes a directory before rewriting it, and its append mode can expose
partial writes. Here every write goes to a staging directory and is then renamed into place, which
requires a file system with atomic directory renames. Replacing creates a new snapshot, appending
adds a batch to the latest one, and nothing is ever deleted. Concurrent writers are not supported.

Each batch is stored in ``snapshot=S/since=new/batch=B``. Once there are too many, the latest are
compacted into ``since=A/batch=B``. Readers use it in place of batches A to B, and streams that have
already started skip it.
"""

import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickerloom.operators.joins import broadcast_if_small, filter_new_rows
from tickerloom.operators.versions import latest_per_key
from tickerloom.session import cached, tuned
from tickerloom.sources import files
from tickerloom.sources.layout import BUCKET, PERIOD, UNPARTITIONED_LAYOUT, Layout

RUN_MARKER = "_RUN-"
BATCH = "batch"
PARTITION_COLUMNS_DDL = f"since string, {BATCH} int, {PERIOD} date, {BUCKET} int"
LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# Number of active batches that triggers compaction before the next batch is written.
MAX_BATCHES = 32


class Batch(NamedTuple):
    """The directory holding writes ``first`` to ``last`` of a snapshot; ``folded`` if compacted."""

    snapshot: int
    first: int
    last: int
    folded: bool = False

    def __str__(self) -> str:
        since = self.first if self.folded else "new"
        return f"snapshot={self.snapshot}/since={since}/{BATCH}={self.last}"


@dataclass
class Table:
    """A versioned Parquet table stored at ``path``.

    Attributes:
        schema: DDL schema. Rows are cast to it, and a table not yet written reads as empty.
        keys: Primary key columns, used for upserts.
        version: Column whose highest value marks a key's current row; defaults to the batch number.
    """

    spark: SparkSession
    path: str
    schema: str | None = None
    keys: Sequence[str] = ()
    version: str = BATCH
    layout: Layout = UNPARTITIONED_LAYOUT

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.snapshot() > 0

    def snapshot(self) -> int:
        """Return the current snapshot number, or 0 if there is none."""
        return max(self._snapshots(), default=0)

    def run_id(self) -> str | None:
        """Return the run id of the latest ``replace``, if it was given one."""
        markers = files.glob_paths(
            self.spark, self.path, f"snapshot={self.snapshot()}/{RUN_MARKER}*"
        )
        return unquote(markers[0].rpartition(f"/{RUN_MARKER}")[2]) if markers else None

    def folders(self) -> list[str]:
        """Return the directories of the active batches."""
        return [f"{self.path}/{batch}" for batch in _active_batches(self._batches())]

    def superseded(self) -> list[str]:
        """Return obsolete directories, which are safe to delete once all streams have read them."""
        batches = self._batches()
        inactive_batches = sorted(set(batches) - set(_active_batches(batches)))
        old_snapshots = [
            f"snapshot={snapshot}" for snapshot in sorted(self._snapshots())[:-1]
        ]
        return [
            f"{self.path}/{folder}" for folder in (*old_snapshots, *inactive_batches)
        ]

    def ensure(self) -> None:
        """Create an empty table with the declared schema if it does not exist."""
        if not self.exists():
            self.replace(self.read())

    def read(self) -> DataFrame:
        """Return all rows stored at call time; later writes do not change the result."""
        return self.versions().drop(BATCH)

    def current(self) -> DataFrame:
        """Return the latest row for each key."""
        batches = _active_batches(self._batches())
        df = self._scan(batches)
        has_unique_keys = self.version == BATCH and len(batches) <= 1
        return df.drop(BATCH) if has_unique_keys else self.resolve(df)

    def versions(self, where: Column | None = None) -> DataFrame:
        """Return stored rows with their batch number. ``where`` may use partition columns."""
        return self._scan(_active_batches(self._batches()), where)

    def near(self, df: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
        """Return the ``versions`` that match ``df`` on ``keys``, by default the table's keys.

        The scan is pruned to the partitions present in ``df`` and to its range of the table's last
        key column, usually the date. ``df`` is evaluated twice.
        """
        keys = list(self.keys if keys is None else keys)
        if not self.exists():
            return self.versions()
        range_col = F.col(self.keys[-1])
        partitions = self.layout.partitions()
        count, min_value, max_value, *partition_values = df.agg(
            F.count("*"),
            F.min(range_col),
            F.max(range_col),
            *map(F.collect_set, partitions.values()),
        ).first()
        predicate = range_col.between(min_value, max_value)
        for name, values in zip(partitions, partition_values, strict=True):
            predicate &= F.col(name).isin(values)
        stored_df = self.versions(predicate)
        if not keys:
            return stored_df
        return stored_df.join(
            broadcast_if_small(df.select(*keys), count), keys, "left_semi"
        )

    def resolve(self, versions_df: DataFrame) -> DataFrame:
        """Deduplicate rows read from ``versions``, keeping the latest for each key."""
        return latest_per_key(versions_df, self.keys, self.version).drop(BATCH)

    def replace(self, df: DataFrame, run_id: str = "") -> DataFrame:
        """Overwrite the table with ``df`` as a new snapshot and return the written rows."""
        return self._write(df, Batch(self.snapshot() + 1, 0, 0), run_id)

    def append(self, df: DataFrame) -> DataFrame:
        """Append ``df`` atomically and return the written rows. Empty input writes nothing."""
        with cached(df):
            if df.isEmpty():
                return df.limit(0)
            return self._add_batch(df, lambda versions_df: versions_df.drop(BATCH))

    def append_if_absent(self, df: DataFrame) -> DataFrame:
        """Append only the rows with new keys, which makes loads idempotent."""
        if not self.exists():
            return self.append(df)
        with cached(df):
            return self.append(filter_new_rows(df, self.near(df, keys=()), self.keys))

    def upsert(self, df: DataFrame) -> DataFrame:
        """Write and return new row versions, one per key. Compaction drops older versions."""
        return self._add_batch(df, self.resolve)

    def compact(
        self, reduce_fn: Callable[[DataFrame], DataFrame], skip: int = 0
    ) -> DataFrame:
        """Compact the active batches after the first ``skip`` into one, applying ``reduce_fn``."""
        batches = _active_batches(self._batches())[skip:]
        compacted_batch = Batch(
            batches[0].snapshot, batches[0].first, batches[-1].last + 1, folded=True
        )
        return self._write(reduce_fn(self._scan(batches)), compacted_batch)

    def follow(self, checkpoint_dir: str) -> str:
        """Return a streaming glob of all new writes and the compacted batches active at the start.

        The first call records the stream's starting position in ``checkpoint_dir``.
        """
        if not files.glob_paths(self.spark, checkpoint_dir, "from-*"):
            latest = _active_batches(self._batches())[-1]
            files.touch(
                self.spark, f"{checkpoint_dir}/from-{latest.snapshot}-{latest.last}"
            )
        snapshot, last = map(
            int,
            files.glob_paths(self.spark, checkpoint_dir, "from-*")[0].split("-")[-2:],
        )
        initial_batches = _active_batches(
            [batch for batch in self._batches(snapshot) if batch.last <= last]
        )
        patterns = [
            f"snapshot=*/since=new/{BATCH}=*",
            *(str(batch) for batch in initial_batches if batch.folded),
        ]
        return f"{files.literal(self.path)}/{{{','.join(patterns)}}}"

    def _add_batch(
        self, df: DataFrame, reduce_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Write a new batch, compacting first if there are too many active batches.

        Compaction starts at the first batch that is no larger than all later ones combined, or
        failing that covers the last two. This limits write amplification, as a row is normally
        rewritten only into a batch at least twice the size of its previous one.
        """
        if not (active := _active_batches(self._batches())):
            return self.replace(df)
        if len(active) >= MAX_BATCHES:
            sizes = [files.size(self.spark, f"{self.path}/{batch}") for batch in active]
            start_candidates = (
                i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
            )
            self.compact(
                reduce_fn, min(next(start_candidates, len(active)), len(active) - 2)
            )
            active = _active_batches(self._batches())
        batch_number = active[-1].last + 1
        return self._write(df, Batch(active[-1].snapshot, batch_number, batch_number))

    def _write(self, df: DataFrame, batch: Batch, run_id: str = "") -> DataFrame:
        if self.schema:
            df = df.to(StructType.fromDDL(self.schema))
        staging_dir = f"{self.path}/_staging/{uuid.uuid4().hex}"
        snapshot_dir = f"snapshot={batch.snapshot}"
        target_dir = str(batch) if batch.last else snapshot_dir
        self.layout.write(df, staging_dir + str(batch).removeprefix(target_dir))
        if run_id:
            files.touch(
                self.spark, f"{staging_dir}/{RUN_MARKER}{quote(run_id, safe='')}"
            )
        files.publish(self.spark, staging_dir, f"{self.path}/{target_dir}")
        return self._open(self.spark.read.schema(df.schema), [batch]).drop(
            PERIOD, BUCKET
        )

    def _open(self, reader: DataFrameReader, batches: Sequence[Batch]) -> DataFrame:
        """Read batches, listing files with one task per core instead of one per partition."""
        with tuned(
            self.spark,
            {LISTING_PARALLELISM_CONF: str(self.spark.sparkContext.defaultParallelism)},
        ):
            return reader.parquet(
                *(files.literal(f"{self.path}/{batch}") for batch in batches)
            )

    def _scan(self, batches: Sequence[Batch], where: Column | None = None) -> DataFrame:
        if batches:
            snapshot_dir = f"{self.path}/snapshot={batches[0].snapshot}"
            reader = self.spark.read.option("basePath", snapshot_dir)
            if self.schema:
                reader = reader.schema(f"{self.schema}, {PARTITION_COLUMNS_DDL}")
            df = self._open(reader, batches)
        elif self.schema:
            null_row = F.lit(None).cast(
                f"struct<{self.schema}, {PARTITION_COLUMNS_DDL}>"
            )
            df = self.spark.range(1).select(F.inline(F.array(null_row))).limit(0)
        else:
            raise FileNotFoundError(f"no complete table at {self.path}")
        return (df if where is None else df.filter(where)).drop("since", PERIOD, BUCKET)

    def _snapshots(self) -> list[int]:
        paths = files.glob_paths(self.spark, self.path, "snapshot=*")
        return [int(path.rpartition("=")[2]) for path in paths]

    def _batches(self, snapshot: int | None = None) -> list[Batch]:
        """List all batches of a snapshot, by default the current one."""
        snapshot = snapshot or self.snapshot()
        paths = files.glob_paths(
            self.spark, f"{self.path}/snapshot={snapshot}", f"since=*/{BATCH}=*"
        )
        batch_ranges = (
            re.search(rf"since=(?:new|(\d+))/{BATCH}=(\d+)$", path).groups()
            for path in paths
        )
        return [
            Batch(snapshot, int(since or last), int(last), folded=since is not None)
            for since, last in batch_ranges
        ]


def _active_batches(batches: Sequence[Batch]) -> list[Batch]:
    """Return the batches not superseded by a compaction, in write order."""
    active: list[Batch] = []
    for batch in sorted(batches, key=lambda batch: -batch.last):
        if not active or batch.last < active[-1].first:
            active.append(batch)
    return active[::-1]

"""Access to a job's input and output tables.

A data directory holds each input as plain Parquet, ``NAME.parquet``, or as a ``Table`` written by
a job, ``NAME/``. One job's output directory can therefore be the next job's data directory.
"""

import hashlib
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickerloom.operators.rows import repartition_small_scan, union_by_name
from tickerloom.schemas import DAY_KEY, INPUT_SCHEMAS, SERIES_KEY, TICKER_KEY
from tickerloom.session import run_in_parallel, new_scratch_dir
from tickerloom.sources import files
from tickerloom.sources.layout import MONTHLY_LAYOUT, UNPARTITIONED_LAYOUT, Layout
from tickerloom.sources.table import BATCH, Table

STORE_KEYS = {
    "daily_prices": DAY_KEY,
    "news_sentiment": TICKER_KEY,
    "macro_indicators": SERIES_KEY,
}
STORE_LAYOUTS = {
    "daily_prices": MONTHLY_LAYOUT,
    "news_sentiment": Layout("month", order=TICKER_KEY),
}

# Loads set fetch_id and merges set action; copied rows have neither. Compacted price rows count
# their older versions in rows_removed, and macro rows record their series in indicator.
LINEAGE_COLUMNS_DDL = "fetch_id bigint, action string"
STORE_SCHEMAS = {
    "daily_prices": f"{INPUT_SCHEMAS['daily_prices']}, {LINEAGE_COLUMNS_DDL}, rows_removed bigint",
    "news_sentiment": f"{INPUT_SCHEMAS['news_sentiment']}, {LINEAGE_COLUMNS_DDL}",
    "macro_indicators": f"{INPUT_SCHEMAS['macro_indicators']}, {LINEAGE_COLUMNS_DDL}, indicator string",
    "direction_models": f"{INPUT_SCHEMAS['direction_models']}, {LINEAGE_COLUMNS_DDL}",
}

# Run id prefixes for migrated and copied stores, followed by the digest of the source files.
CARRIED, COPIED = "carried-", "copied-"


def scan_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all rows of an input table with its declared schema.

    If a store was migrated from plain Parquet that has since changed, both are read.
    """
    table = Table(spark, f"{data_dir}/{name}", INPUT_SCHEMAS[name])
    if not table.exists():
        return _scan_plain_parquet(spark, data_dir, name)
    warehouse = Warehouse(spark, data_dir)
    if _was_migrated(table) and warehouse.plain_mark(name) not in (
        None,
        table.run_id(),
    ):
        return warehouse.carried_over(name).select(*table.read().columns)
    return table.read()


def scan_payloads(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw payload table, repartitioned if needed so that parsing uses every core."""
    return repartition_small_scan(scan_table(spark, data_dir, name))


def input_digest(spark: SparkSession, data_dir: str, *names: str) -> str:
    """Return a digest that changes whenever the files of the given input tables change."""
    paths = []
    for name in names:
        batch_dirs = Table(spark, f"{data_dir}/{name}").folders()
        has_plain_parquet = not batch_dirs or files.glob_paths(
            spark, data_dir, f"{name}.parquet"
        )
        paths += (
            [*batch_dirs, f"{data_dir}/{name}.parquet"]
            if has_plain_parquet
            else batch_dirs
        )
    return files.digest(spark, paths)


class Warehouse:
    """The root directory of a job's output tables; defaults to a new shared scratch directory."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = root or new_scratch_dir(spark)

    def is_at(self, folder: str) -> bool:
        """Return whether ``folder`` is the warehouse root, comparing fully qualified paths."""
        return files.qualify_path(self.spark, folder) == files.qualify_path(
            self.spark, self.root
        )

    def table(
        self,
        name: str,
        schema: str | None = None,
        keys: Sequence[str] = (),
        version: str = BATCH,
        layout: Layout = UNPARTITIONED_LAYOUT,
    ) -> Table:
        """Return a table in this warehouse; see ``Table`` for the arguments."""
        return Table(self.spark, f"{self.root}/{name}", schema, keys, version, layout)

    def store(self, name: str) -> Table:
        """Return an append-only store, in which each key's row with the highest id is current.

        If the warehouse also holds that store as plain Parquet, those rows are migrated into it,
        and migrated again whenever their files change.
        """
        store = self._store(name)
        run_id = self.plain_mark(name)
        if (
            run_id
            and run_id != store.run_id()
            and (_was_migrated(store) or not store.exists())
        ):
            store.replace(self.carried_over(name), run_id)
        return store

    def working_copy(self, name: str, data_dir: str) -> Table:
        """Return a store initialized as a copy of the one in ``data_dir``, which is not modified.

        The copy is refreshed when the source changes. Rows added by loads are kept. Rows added by
        merges have ids based on the old source rows, so they are dropped and must be merged again.
        """
        if self.is_at(data_dir):
            return self.store(name)
        store = self._store(name)
        run_id = COPIED + input_digest(self.spark, data_dir, name)
        if store.run_id() != run_id:
            loaded_df = store.read().filter("fetch_id IS NOT NULL AND action IS NULL")
            store.replace(
                union_by_name([scan_table(self.spark, data_dir, name), loaded_df]),
                run_id,
            )
        return store

    def plain_mark(self, name: str) -> str | None:
        """Return the migration run id for the current plain Parquet files, or None if absent."""
        parquet_paths = files.glob_paths(self.spark, self.root, f"{name}.parquet")
        return (
            CARRIED + files.digest(self.spark, parquet_paths) if parquet_paths else None
        )

    def carried_over(self, name: str) -> DataFrame:
        """Return the union of a store's plain Parquet rows and the rows that jobs have added."""
        added_df = (
            self._store(name)
            .read()
            .filter("fetch_id IS NOT NULL OR action IS NOT NULL")
        )
        return union_by_name(
            [_scan_plain_parquet(self.spark, self.root, name), added_df]
        )

    def _store(self, name: str) -> Table:
        schema = STORE_SCHEMAS[name]
        id_column = schema.split()[0]
        keys = STORE_KEYS.get(name, [id_column])
        layout = STORE_LAYOUTS.get(name, UNPARTITIONED_LAYOUT)
        return self.table(name, schema, keys, id_column, layout)


class ResumableRun:
    """A sequence of table rebuilds that skips completed stages when the same run is restarted.

    A run is identified by its name and ``settings``, which should include its ``input_digest``.
    Each stage's run id also includes the snapshot numbers of all earlier stages, so replacing any
    of those invalidates it.
    """

    def __init__(self, warehouse: Warehouse, name: str, *settings: object) -> None:
        self.warehouse = warehouse
        self._mark = (
            f"{name}-{hashlib.sha256(repr(settings).encode()).hexdigest()[:16]}"
        )

    def stage(
        self,
        name: str,
        build: Callable[[], DataFrame],
        layout: Layout = UNPARTITIONED_LAYOUT,
    ) -> DataFrame:
        """Overwrite a table with ``build()`` unless the stage is complete, and return its rows."""
        return self.stages({name: build}, layout)[name]

    def stages(
        self,
        builders: Mapping[str, Callable[[], DataFrame]],
        layout: Layout = UNPARTITIONED_LAYOUT,
    ) -> dict[str, DataFrame]:
        """Run independent stages in parallel."""
        tables = {name: self.warehouse.table(name, layout=layout) for name in builders}

        def run_stage(name: str) -> DataFrame:
            if tables[name].run_id() == self._mark:
                return tables[name].read()
            return tables[name].replace(builders[name](), self._mark)

        results = run_in_parallel(
            self.warehouse.spark, *(partial(run_stage, name) for name in builders)
        )
        self._mark += "".join(f".{table.snapshot()}" for table in tables.values())
        return dict(zip(builders, results, strict=True))


def _scan_plain_parquet(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    path = files.literal(f"{data_dir}/{name}.parquet")
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(path)


def _was_migrated(store: Table) -> bool:
    return (store.run_id() or "").startswith(CARRIED)

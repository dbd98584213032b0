"""Tests for table storage: atomic writes, restart recovery and storage locations."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.builders import at, day, create_df, append_input_rows, stopped_while_writing
from tests.compare import rows
from tickerloom import session
from tickerloom.sources import table as table_module
from tickerloom.sources.table import Table
from tickerloom.sources.warehouse import ResumableRun, Warehouse, scan_table

SCHEMA = "name string, amount bigint"


@pytest.fixture
def table(spark, tmp_path):
    return Table(
        spark, str(tmp_path / "odd [name] {1}" / "amounts"), SCHEMA, keys=["name"]
    )


@pytest.fixture
def amounts(spark):
    return lambda **amount_by_name: create_df(spark, SCHEMA, amount_by_name.items())


def test_missing_table_reads_as_empty_and_can_be_created(table):
    assert not table.exists() and table.read().collect() == []
    table.ensure()
    assert Table(table.spark, table.path).read().dtypes == [
        ("name", "string"),
        ("amount", "bigint"),
    ]


def test_reading_missing_table_without_schema_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path / "nothing")).read()


def test_replace_preserves_snapshot_isolation(table, amounts):
    table.replace(amounts(a=1))
    old_snapshot_df = table.read()
    table.replace(amounts(b=2))
    assert (rows(old_snapshot_df), rows(table.read())) == ([("a", 1)], [("b", 2)])
    assert table.superseded() == [f"{table.path}/snapshot=1"]


@pytest.mark.parametrize("write", [Table.replace, Table.append, Table.upsert])
def test_interrupted_write_leaves_table_unchanged_and_can_be_retried(
    table, amounts, write
):
    table.replace(amounts(a=1))
    with stopped_while_writing("amounts"):
        write(table, amounts(b=2))
    assert rows(table.read()) == [("a", 1)]
    write(table, amounts(b=2))
    assert rows(table.read()).count(("b", 2)) == 1


def test_append_if_absent_inserts_only_new_keys_and_skips_empty_writes(table, amounts):
    table.append_if_absent(amounts(a=1))
    assert rows(table.append_if_absent(amounts(a=5, b=2))) == [("b", 2)]
    paths_before = sorted(Path(table.path).rglob("*"))
    assert table.append_if_absent(amounts(b=9)).isEmpty()
    assert sorted(Path(table.path).rglob("*")) == paths_before
    assert rows(table.read()) == [("a", 1), ("b", 2)]


def test_upsert_compacts_only_when_deltas_exceed_base_size(table, amounts, monkeypatch):
    monkeypatch.setattr(table_module, "MAX_BATCHES", 3)

    def upsert(n_keys, amount):
        table.upsert(
            amounts(**{f"name {n}": amount for n in range(n_keys)}).coalesce(1)
        )
        return table.read().count()

    row_counts = [
        upsert(500, 1),
        upsert(1, 2),
        upsert(1, 3),
        upsert(500, 4),
        upsert(1, 5),
    ]
    assert row_counts == [500, 501, 502, 1001, 501]
    assert rows(table.current().groupBy("amount").count()) == [(4, 499), (5, 1)]


def test_appends_keep_every_row_in_a_bounded_number_of_folders(
    table, amounts, monkeypatch
):
    monkeypatch.setattr(table_module, "MAX_BATCHES", 4)
    for amount in range(10):
        table.append(amounts(a=amount))
        assert len(table.folders()) <= 4
    assert rows(table.read()) == [("a", amount) for amount in range(10)]
    all_batch_dirs = {str(path) for path in Path(table.path).glob("*/*/batch=*")}
    assert set(table.superseded()) == all_batch_dirs - set(table.folders())


def test_version_column_takes_precedence_over_write_order(table, amounts):
    table.version = "amount"
    table.upsert(amounts(a=9))
    table.upsert(amounts(a=3))
    assert rows(table.current()) == [("a", 9)]


def test_resumed_run_rebuilds_stale_and_downstream_stages(spark, out_dir, amounts):
    warehouse = Warehouse(spark, out_dir)

    def run_stages(run_id):
        built_stages = []
        run = ResumableRun(warehouse, run_id)
        for name in ("first", "second", "third"):
            run.stage(name, lambda name=name: built_stages.append(name) or amounts(a=1))
        return built_stages

    assert run_stages("week 1") == ["first", "second", "third"]
    assert run_stages("week 1") == []
    warehouse.table("second").replace(amounts(b=2))
    assert run_stages("week 1") == ["second", "third"]
    warehouse.table("second").replace(amounts(b=2))
    with stopped_while_writing("third"):
        run_stages("week 1")
    assert run_stages("week 1") == ["third"]
    assert run_stages("week 10") == ["first", "second", "third"]


def test_plain_parquet_store_is_migrated(spark, tmp_path):
    root = append_input_rows(
        tmp_path,
        "news_sentiment",
        [(1, "A.US", day("2025-01-02"), 3, "0.5", at("2025-01-02"))],
    )
    assert Warehouse(spark, root).store("news_sentiment").exists()
    assert scan_table(spark, root, "news_sentiment").count() == 1


def test_plain_parquet_files_added_after_migration_are_read(spark, tmp_path):
    def make_row(row_id):
        return (row_id, "A.US", day("2025-01-02"), row_id, "0.5", at("2025-01-02"))

    warehouse = Warehouse(
        spark, append_input_rows(tmp_path, "news_sentiment", [make_row(1)])
    )
    store = warehouse.store("news_sentiment")
    store.append(create_df(spark, store.schema, [(*make_row(2), 2, None)]))
    append_input_rows(tmp_path, "news_sentiment", [make_row(3)])
    scanned_df = scan_table(spark, warehouse.root, "news_sentiment")
    assert rows(scanned_df) == [make_row(1), make_row(2), make_row(3)]
    assert rows(
        warehouse.store("news_sentiment").read().select(scanned_df.columns)
    ) == rows(scanned_df)


def test_warehouse_recognizes_equivalent_root_paths(spark, out_dir):
    warehouse = Warehouse(spark, out_dir)
    assert warehouse.is_at(f"file://{out_dir}/") and not warehouse.is_at(
        f"{out_dir}/other"
    )


def test_scratch_dirs_are_under_shared_checkpoint_dir():
    def make_fake_session(master, checkpoint_dir):
        context = SimpleNamespace(
            master=master, getCheckpointDir=lambda: checkpoint_dir
        )
        return SimpleNamespace(
            conf={session.CHECKPOINT_DIR_CONF: checkpoint_dir}, sparkContext=context
        )

    assert session.new_scratch_dir(
        make_fake_session("yarn", "hdfs:///shared/")
    ).startswith("hdfs:///shared/tickerloom-")
    with pytest.raises(ValueError, match=session.CHECKPOINT_DIR_CONF):
        session.new_scratch_dir(make_fake_session("yarn", None))


def test_default_settings_respect_session_config_and_reset_on_exit(spark):
    unset_key = "spark.sql.files.minPartitionNum"
    configured_key = "spark.sql.shuffle.partitions"
    with session.default_settings(spark, {unset_key: "3", configured_key: "3"}):
        assert (spark.conf.get(unset_key), spark.conf.get(configured_key)) == ("3", "8")
    assert spark.conf.get(unset_key, None) is None

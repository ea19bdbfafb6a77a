"""Tests for snapshot isolation, atomic commits and incremental rewrites in the table store."""

from __future__ import annotations

import shutil
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, raise_error

from stormgrid.operators.constraints import ConstraintError
from stormgrid.plans.delivery import public_layers
from stormgrid.plans.ingest.updates import upsert_outage_updates
from stormgrid.schemas import OUTAGES, OUTAGES_PUBLIC, PUBLIC_LAYERS, Period
from stormgrid.sources.store import ConflictError, TableStore, TableVersion, period_of
from tests.support import (
    assert_same_rows,
    time_at,
    column,
    list_data_files,
    make_df,
    collect_by_key,
    append_file,
    make_message,
    outage,
    run_statement,
    stopped_at_commit,
    write_tables,
)


@pytest.fixture
def store(warehouse) -> TableStore:
    return warehouse.tables


def append_outages(warehouse, *rows: dict) -> None:
    warehouse.tables.append(
        OUTAGES.name, make_df(warehouse.spark, OUTAGES, rows), OUTAGES.period
    )


def test_reader_keeps_its_snapshot_and_does_not_see_staged_rows(spark, store):
    snapshot_df = store.write("numbers", spark.range(3))
    staged_version = store.stage("numbers", spark.range(5))
    assert store.read("numbers").count() == 3
    store.commit({"numbers": staged_version})
    assert (snapshot_df.count(), store.read("numbers").count()) == (3, 5)


def test_reading_missing_table_raises_lookup_error(store):
    with pytest.raises(LookupError, match="no table 'numbers'"):
        store.read("numbers")


def test_new_reader_sees_latest_commit(spark, store):
    version = store.stage("numbers", spark.range(1))
    for number in range(20):
        store.commit({"numbers": version.noting(number=number)})
        assert TableStore(spark, store.root).version("numbers").notes == {
            "number": number
        }


def test_copied_store_reads_its_own_files(spark, store, tmp_path):
    store.write("numbers", spark.range(3))
    copy_dir = shutil.copytree(store.root.removeprefix("file:"), tmp_path / "copy")
    numbers_df = TableStore(spark, str(copy_dir)).read("numbers")
    assert numbers_df.count() == 3 and all(
        "/copy/" in file for file in numbers_df.inputFiles()
    )


def test_multi_table_commit_is_atomic(spark, store):
    failing_df = spark.range(1).select(
        raise_error(lit("broken")).cast("int").alias("id")
    )
    with pytest.raises(Exception, match="broken"):
        store.commit_all(
            {
                "good": lambda name: store.stage(name, spark.range(1)),
                "bad": lambda name: store.stage(name, failing_df),
            }
        )
    assert store.versions() == {}


def test_commit_after_concurrent_write_raises_conflict_error(spark, store):
    store.write("numbers", spark.range(1))
    stale_version = store.stage_append("numbers", spark.range(1, 2))
    TableStore(spark, store.root).append("numbers", spark.range(2, 3))
    with pytest.raises(ConflictError):
        store.commit({"numbers": stale_version})
    assert collect_by_key(store.read("numbers"), "id").keys() == {0, 2}


def test_stage_change_rewrites_only_affected_and_latest_partitions(spark, store):
    period = Period("at", 10)
    numbers_df = spark.range(-20, 60).selectExpr(
        "id", "timestamp_seconds(id) as at", "false as seen"
    )
    store.append("numbers", numbers_df.filter("id % 2 = 0"), period)
    store.append("numbers", numbers_df.filter("id % 2 != 0"), period)
    paths_before = store.version("numbers").paths

    def mark_seen(df):
        return df.withColumn("seen", col("id").isin(-1, 0))

    store.commit(
        {
            "numbers": store.stage_change(
                "numbers", spark.range(-1, 1), mark_seen, period
            )
        }
    )
    expected = {number: number in (-1, 0) for number in range(-20, 60)}
    assert column(store.read("numbers"), "id", "seen") == expected
    new_paths = set(store.version("numbers").paths) - set(paths_before)
    assert sorted(map(period_of, new_paths)) == [-1, 0, 5] and len(paths_before) == 16
    assert sorted(map(period_of, store.unused_folders())) == [-1, -1, 0, 0, 5, 5]


def test_modified_table_is_independent_of_its_source_directory(
    spark, tmp_path, warehouse
):
    input_dir = write_tables(tmp_path, outages=[outage("given")])
    store = warehouse.start_from(input_dir, OUTAGES).tables
    store.append("outages", make_df(spark, OUTAGES, [outage("first")]))
    copied_files = set(list_data_files(store, "outages"))
    store.append("outages", make_df(spark, OUTAGES, [outage("second")]))
    append_file(input_dir, "outages", [outage("stray")])

    assert collect_by_key(store.read("outages"), "outage_id").keys() == {
        "given",
        "first",
        "second",
    }
    assert copied_files < set(list_data_files(store, "outages"))


def test_published_files_match_public_schemas(spark, awkward, warehouse):
    public_layers.outages_public(spark, awkward, warehouse.root)
    public_layers.feeders_public(spark, awkward, warehouse.root)
    assert warehouse.public_layers.versions().keys() == {
        layer.name for layer in PUBLIC_LAYERS
    }
    for layer in PUBLIC_LAYERS:
        files = map(str, list_data_files(warehouse.public_layers, layer.name))
        assert spark.read.parquet(*files).schema == layer.schema


def test_failed_refresh_preserves_previous_public_layer(spark, tmp_path, warehouse):
    def refresh(dir_name: str, *outage_ids: str) -> None:
        input_dir = write_tables(tmp_path / dir_name, outages=map(outage, outage_ids))
        public_layers.outages_public(spark, input_dir, warehouse.root)

    refresh("good", "old")
    with pytest.raises(ConstraintError, match="repeated_key"):
        refresh("repeated", "new", "new")
    with stopped_at_commit(1):
        refresh("stopped", "new")
    assert list(
        collect_by_key(warehouse.public_layers.read(OUTAGES_PUBLIC.name), "outage_id")
    ) == ["old"]


def test_incremental_refresh_produces_updated_public_layer(spark, awkward, warehouse):
    public_layers.public_layer_changes(spark, awkward, warehouse.root)
    published_df = warehouse.public_layers.read(OUTAGES_PUBLIC.name)
    flattened_df = published_df.selectExpr(
        "* except (geom)", "geom.x as lon", "geom.y as lat"
    )
    assert_same_rows(flattened_df, run_statement(awkward, "updated_outages_public"))


def test_publish_rewrites_only_changed_partitions(spark, tmp_path, warehouse):
    def publish_and_list_files() -> set:
        public_layers.publish_views(warehouse)
        return set(list_data_files(warehouse.public_layers, OUTAGES_PUBLIC.name))

    def read_view():
        return public_layers.read_public_view(spark, warehouse.root, OUTAGES_PUBLIC)

    append_outages(warehouse, outage("quiet", started_at=time_at(days=-200)))
    initial_files = publish_and_list_files()
    append_outages(warehouse, outage("over"), outage("shrinks"))
    assert len(collect_by_key(read_view(), "outage_id")) == 3
    assert publish_and_list_files() > initial_files

    messages = [
        make_message(1, "over", status="restored"),
        make_message(2, "shrinks", customers_affected=3),
    ]
    expected = {"quiet": "over_250", "shrinks": "under_50"}
    for message in messages:
        input_dir = write_tables(
            tmp_path / message["outage_id"], outage_updates=[message]
        )
        publish_and_list_files()
        upsert_outage_updates(spark, input_dir, warehouse.root)
    assert column(read_view(), "outage_id", "customers_band") == expected
    assert publish_and_list_files() > initial_files
    assert all("/public/layers/" in file for file in read_view().inputFiles())
    assert column(read_view(), "outage_id", "customers_band") == expected
    assert read_view().schema == OUTAGES_PUBLIC.schema


def test_duplicate_id_across_partitions_fails_publish_before_writing(warehouse):
    append_outages(warehouse, outage("twice", started_at=time_at(days=-200)))
    public_layers.publish_views(warehouse)
    paths_before = set(Path(warehouse.root, "public").rglob("*"))
    append_outages(warehouse, outage("twice"))
    with pytest.raises(ConstraintError, match="repeated_key"):
        public_layers.publish_views(warehouse)
    assert set(Path(warehouse.root, "public").rglob("*")) == paths_before


def test_layer_is_rebuilt_when_source_version_has_expired(spark, warehouse):
    store = warehouse.public_layers
    expired_path = f"{warehouse.tables.root}/outages/expired"
    store.commit(
        {
            OUTAGES_PUBLIC.name: TableVersion(
                [], OUTAGES_PUBLIC.schema, {"shows": [expired_path]}
            )
        }
    )
    warehouse.tables.write("outages", make_df(spark, OUTAGES, [outage("new")]))
    public_layers.publish_views(warehouse)
    assert list(collect_by_key(store.read(OUTAGES_PUBLIC.name), "outage_id")) == ["new"]

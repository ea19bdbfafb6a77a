"""Test column serialization, packet routing and the table helpers shared by operators."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col, count, greatest, lit, spark_partition_id

from stormgrid.llm.packets import (
    PACKET_DDL,
    Routes,
    serialize_columns,
    deserialize_columns,
)
from stormgrid.llm.tables import StagedTable, with_row_key, with_group_aggregates
from tests.llm.corpus import to_multiset, edge_case_rows, documents


@pytest.mark.parametrize("length", [0, 1, 1000])
def test_column_serialization_round_trip(length):
    rng = np.random.default_rng(0)
    hashes = rng.integers(0, 2**64, length, dtype=np.uint64)
    columns = {
        "repeated_hashes": np.tile(hashes, 2),
        "sorted_hashes": np.sort(hashes),
        "sorted_signed": np.sort(hashes.view(np.int64)),
        "flags": hashes % 2 == 0,
        "shares": rng.random(length, dtype=np.float32),
    }
    deserialized = deserialize_columns(serialize_columns(columns))
    assert deserialized.keys() == columns.keys()
    for name, values in columns.items():
        np.testing.assert_array_equal(deserialized[name], values, strict=True)


@pytest.mark.parametrize("fan_out", [3, 64])
def test_routes_every_row_to_destination_regardless_of_hop_count(spark, fan_out):
    routes = Routes(20, fan_out)
    values = np.arange(1000)
    packets = routes.send(values % 20, {"value": values})
    assert len(packets) <= fan_out
    delivered = routes.deliver(spark.createDataFrame(packets, PACKET_DDL)).collect()
    actual = [
        (row.to, value)
        for row in delivered
        for value in deserialize_columns(bytes(row.packet))["value"]
    ]
    assert sorted(actual) == sorted(zip(values % 20, values))


def test_row_keys_are_unique_and_ordered_by_doc_id(spark):
    rows = (
        with_row_key(documents(spark, edge_case_rows()))
        .select("row", "doc.doc_id")
        .sort("row")
        .collect()
    )
    ids = [doc_id for doc_id, _ in edge_case_rows()]
    assert len({row.row for row in rows}) == len(ids)
    assert [row.doc_id for row in rows] == sorted(
        ids, key=lambda doc_id: (doc_id is None, doc_id)
    )


def test_group_aggregates_are_joined_to_every_row_of_hot_key(spark, like_a_cluster):
    skewed_df = spark.range(900).withColumn("key", greatest(col("id") - 600, lit(0)))
    result_df = with_group_aggregates(skewed_df, "key", "id", "n > 1", n=count("*"))
    assert to_multiset(result_df, "key", "n") == {(0, 601): 601}
    assert result_df.select(spark_partition_id()).distinct().count() > 1


def test_discard_removes_only_its_own_staging_dir(spark):
    first = StagedTable.write(spark.range(3))
    second = StagedTable.write(spark.range(4))
    first.discard()
    assert (
        not Path(first.folder.removeprefix("file:")).exists()
        and second.rows.count() == 4
    )

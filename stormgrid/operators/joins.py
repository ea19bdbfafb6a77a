"""Joins and unions shared by the jobs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)

from stormgrid.operators.hot_keys import find_hot_keys


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def skew_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` while letting adaptive query execution (AQE) split skewed partitions.

    AQE splits a skewed join partition only if no adjacent operator relies on the join's
    partitioning. An aggregation on the same keys before or after the join does, which leaves all
    rows of a hot key in one task. An extra join column derived from the keys avoids that.
    """
    key_hash = F.hash(*keys)
    hashed_rows = rows.withColumn("_route", key_hash)
    return hashed_rows.join(
        lookup.withColumn("_route", key_hash), [*keys, "_route"], how
    ).drop("_route")


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Run an inner or left join, salting hot keys in proportion to their row counts.

    AQE detects skew by compressed size and only triggers at hundreds of megabytes. That is too high
    when joined rows are expensive to process or may be duplicates. Pass ``sizes`` (key and row
    count) to skip sampling.
    """
    if sizes is None:
        hot_keys = find_hot_keys(rows.select(col(key).alias("_hot_key")))
    else:
        hot_keys = find_hot_keys(sizes.toDF("_hot_key", "_rows"), "_rows")
    if hot_keys is None:
        return rows.join(lookup, key, how)

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(hot_keys, col(key).eqNullSafe(col("_hot_key")), "left")
        return joined.select(*df.columns, salt.alias("_salt"))

    num_salts = coalesce("_ways", lit(1))
    salted_rows = with_salt(
        rows, pmod(F.hash(spark_partition_id(), *rows.columns), num_salts)
    )
    replicated_lookup = with_salt(lookup, explode(sequence(lit(0), num_salts - 1)))
    return salted_rows.join(replicated_lookup, [key, "_salt"], how).drop("_salt")


def flag_key_exists(
    rows: DataFrame, parents: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add a boolean column indicating whether the row's ``key`` exists in ``parents``."""
    parent_keys = parents.select(key, lit(True).alias(flag_col))
    return rows.join(parent_keys, key, "left").select(
        *rows.columns, col(flag_col).isNotNull().alias(flag_col)
    )


def fan_out(df: DataFrame, count: int, index_col: str = "k") -> DataFrame:
    """Replicate each row ``count`` times, numbering the copies from 1 in ``index_col``."""
    if count < 1:
        raise ValueError(f"count must be at least 1, not {count}")
    return df.withColumn(index_col, explode(sequence(lit(1), lit(count))))

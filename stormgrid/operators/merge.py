"""Changes to keyed tables, computed as the table's next state since Parquet has no updates."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from stormgrid.functions.categories import is_active
from stormgrid.operators.constraints import apply_defaults, require_valid
from stormgrid.operators.joins import union_all
from stormgrid.schemas import Table


@dataclass(frozen=True)
class MergeRule:
    """Which of a key's feed rows sets which columns. Columns not named here never change.

    ``set_once`` columns come from the row that inserts the key. ``last_wins`` columns come from
    its last row, nulls included. Each ``last_known`` column takes its last non-null value.
    Those of ``last_wins`` that are ``noted_apart`` get ledger entries as ``last_known`` ones do.
    """

    key: str
    set_once: tuple[str, ...] = ()
    last_wins: tuple[str, ...] = ()
    last_known: tuple[str, ...] = ()
    noted_apart: tuple[str, ...] = ()


OUTAGE_DETAILS = (
    "cause_category",
    "crew_notes",
    "est_restoration",
    "customers_affected",
)

OUTAGE_RULE = MergeRule(
    "outage_id",
    set_once=("feeder_id", "started_at"),
    last_wins=("status", "geom", *OUTAGE_DETAILS),
)
PARTIAL_OUTAGE_RULE = MergeRule(
    "outage_id",
    set_once=("feeder_id", "started_at"),
    last_wins=("status", "geom"),
    last_known=OUTAGE_DETAILS,
)
FEEDER_RULE = MergeRule(
    "feeder_id",
    last_wins=("last_edited", "geom"),
    last_known=("substation_id", "voltage_class", "phase", "customers_served"),
)

# The ledger field that holds the position of the feed row that inserted the key.
_FIRST = "first"


def inserted_at(table: DataFrame, ledger: str) -> Column:
    """The position at which a feed inserted each row; null for rows that were there before it."""
    return col(ledger)[_FIRST] if ledger in table.columns else lit(None)


def upsert(
    stored: DataFrame,
    feed: DataFrame,
    rule: MergeRule,
    position: Column,
    ledger: str | None = None,
    insertable: DataFrame | None = None,
) -> DataFrame:
    """Apply the feed as if row by row in order of ``position``, with one aggregate and one join.

    If only some feed rows may insert a key, ``insertable`` holds them, or at least the first of
    each key. The others only count if their key is in the table by then.

    If ``ledger`` names a column, it records the positions that each row's values came from. As
    long as it stays in the table, parts of a feed can be merged in any order and any number of
    times with the same result.
    """
    edits = _decisive_rows(feed, rule, position, insertable)
    joined = stored.withColumn("_stored", lit(True)).join(edits, rule.key, "full")
    is_new = isnull("_stored")
    groups = _column_groups(rule)
    offered = {group: col(f"_edits.{group}._at") for group in groups}
    applied = {
        group: col(f"{ledger}.{group}") if ledger in stored.columns else lit(None)
        for group in groups
    }

    wins = {_FIRST: is_new | (offered[_FIRST] < applied[_FIRST])}
    since = when(wins[_FIRST], offered[_FIRST]).otherwise(applied[_FIRST])
    for group in groups.keys() - {_FIRST}:
        outdated = (offered[group] <= applied[group]) | (offered[group] < since)
        wins[group] = offered[group].isNotNull() & ~outdated.eqNullSafe(True)

    values = {
        name: when(wins[group], col(f"_edits.{group}.{name}")).otherwise(col(name))
        for group, names in groups.items()
        for name in names
    }
    positions = [
        when(wins[group], offered[group]).otherwise(applied[group]).alias(group)
        for group in groups
    ]
    columns = {
        field.name: values.get(field.name, col(field.name)).alias(
            field.name, metadata=field.metadata
        )
        for field in stored.schema
    }
    if ledger:
        columns[ledger] = struct(*positions).alias(ledger)
    return joined.filter(~is_new | offered[_FIRST].isNotNull()).select(
        *columns.values()
    )


def _column_groups(rule: MergeRule) -> dict[str, tuple[str, ...]]:
    """The rule's columns, grouped by the feed row that decides them."""
    alone = {name: (name,) for name in (*rule.last_known, *rule.noted_apart)}
    together = tuple(name for name in rule.last_wins if name not in alone)
    return {_FIRST: rule.set_once, "last": together, **alone}


def _decisive_rows(
    feed: DataFrame, rule: MergeRule, position: Column, insertable: DataFrame | None
) -> DataFrame:
    """Per key, the row that decides each group. A hot key shrinks to them before the shuffle."""
    at = position.alias("_at")
    first = min_by(struct(at, *rule.set_once), position).alias(_FIRST)
    lasts = [max_by(struct(at, *rule.last_wins), position).alias("last")] + [
        max_by(struct(at, name), when(isnotnull(name), position)).alias(name)
        for name in rule.last_known
    ]
    if insertable is None:
        edits = feed.groupBy(rule.key).agg(first, *lasts)
    else:
        firsts = insertable.groupBy(rule.key).agg(first)
        edits = feed.groupBy(rule.key).agg(*lasts).join(firsts, rule.key, "left")
    edits = edits.withColumns(dict.fromkeys(rule.noted_apart, col("last")))
    return edits.select(rule.key, struct(*_column_groups(rule)).alias("_edits"))


def withdraw(
    stored: DataFrame,
    with_part: DataFrame,
    without_part: DataFrame,
    key: str,
    ledger: str,
) -> DataFrame:
    """Take a part of a feed back out of a table, given what the feed makes of its keys either way.

    Only values that are still as the feed left them are changed, so later writes by others stand.
    A row that the part inserted is deleted only if nothing else has changed it since.
    """
    values = stored.drop(key).columns
    joined = stored.join(pair_versions(with_part, without_part, key), key, "left")

    def of(side: str, name: str) -> Column:
        return col(side)[name] if name in with_part.columns else lit(None)

    is_owned = {name: col(name).eqNullSafe(of("old", name)) for name in values}
    is_untouched = reduce(and_, is_owned.values(), isnotnull("old"))
    restored = {name: isnotnull("new") & is_owned[name] for name in values}
    restored[ledger] = isnotnull("old")
    columns = [
        when(restored[name], of("new", name))
        .otherwise(col(name))
        .alias(name, metadata=stored.schema[name].metadata)
        for name in values
    ]
    return joined.filter(~(isnull("new") & is_untouched)).select(key, *columns)


def first_rows(rows: DataFrame, keys: list[str], position: Column) -> DataFrame:
    """The row at the least ``position`` of each key."""
    values = struct(*[name for name in rows.columns if name not in keys])
    return (
        rows.groupBy(keys)
        .agg(min_by(values, position).alias("row"))
        .select(*keys, "row.*")
    )


def insert_if_absent(
    stored: DataFrame, rows: DataFrame, key: str, position: Column
) -> DataFrame:
    """Add the first row of each new key, flagged as ``inserted``. Stored rows always win."""
    absent = first_rows(rows, [key], position).join(stored, key, "left_anti")
    new = absent.select([name for name in stored.columns if name in rows.columns])
    return union_all(
        [
            stored.withColumn("inserted", lit(False)),
            new.withColumn("inserted", lit(True)),
        ]
    )


def rows_to_append(
    stored: DataFrame, rows: DataFrame, table: Table, as_of: datetime | None = None
) -> DataFrame:
    """The rows with the table's defaults. Raises ``ConstraintError`` if they cannot be added."""
    complete = apply_defaults(rows, table, as_of)
    require_valid(union_all([stored, complete]), table)
    return complete


def restore_outages(outages: DataFrame, notices: DataFrame) -> DataFrame:
    """Close the active outages named by notices, and flag them as ``changed``.

    A notice is an ``outage_id`` and a ``restored_at``; the earliest one of an outage counts.
    """
    earliest = notices.groupBy("outage_id").agg(
        F.min("restored_at").alias("_noticed_at")
    )
    closes = is_active() & col("_noticed_at").isNotNull()
    closed = {
        "status": when(closes, "restored").otherwise(col("status")),
        "restored_at": when(closes, col("_noticed_at")).otherwise(col("restored_at")),
        "changed": closes,
    }
    return (
        outages.join(earliest, "outage_id", "left")
        .withColumns(closed)
        .drop("_noticed_at")
    )


def pair_versions(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """One row per key, with the rest of its ``old`` and ``new`` row; null where it has none."""
    values = struct(*old.drop(key).columns)
    before = old.select(key, values.alias("old"))
    after = new.select(key, values.alias("new"))
    return before.join(after, key, "full")


def table_changes(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """The rows to insert, update and delete, as ``change`` says, to turn ``old`` into ``new``."""
    before, after = col("old"), col("new")
    change = (
        when(before.isNull(), "insert")
        .when(after.isNull(), "delete")
        .otherwise("update")
    )
    return (
        pair_versions(old, new, key)
        .filter(~before.eqNullSafe(after))
        .select(key, change.alias("change"), coalesce(after, before).alias("row"))
        .select(key, "change", "row.*")
    )


def apply_changes(old: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """The table after the changes that ``table_changes`` lists."""
    untouched = old.join(changes.select(key), key, "left_anti")
    return untouched.unionByName(
        changes.filter(col("change") != "delete").drop("change")
    )

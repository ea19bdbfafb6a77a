"""Process pushed outage messages. Each holds one outage's full state, ordered by ``update_id``."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from stormgrid.functions.categories import normalize_status
from stormgrid.functions.times import whole_seconds_between
from stormgrid.operators.joins import flag_key_exists, salted_join
from stormgrid.operators.layers import make_points
from stormgrid.operators.merge import (
    OUTAGE_DETAIL_COLUMNS,
    OUTAGE_MERGE_RULE,
    MergeRule,
    first_row_per_key,
    insert_position,
    upsert,
)
from stormgrid.operators.sequences import (
    SequenceWindow,
    lead_value,
    apply_over_sequences,
    lag_value,
    running_total,
)
from stormgrid.session import scratch_table

# Lineage column of a merged table, recording which messages its values came from.
MESSAGE_LEDGER = "_messages"
UNKNOWN_FEEDER = "unknown_feeder"

_MIN_MESSAGE_POSITION = -(2**63)
_OUTAGE_FEEDER_KEY = ["outage_id", "feeder_id"]


def _validation_error() -> Column:
    """Return the reason a message can never be stored, or null if it is valid."""
    missing_position = isnull("lon") | isnull("lat")
    return when(isnull("outage_id"), "no_id").when(missing_position, "no_position")


def _to_outage_rows(messages: DataFrame) -> DataFrame:
    """Convert valid messages to outage table rows."""
    defaults = {
        "status": normalize_status(col("status")),
        "started_at": coalesce("started_at", "received_at"),
    }
    return make_points(messages.filter(_validation_error().isNull())).withColumns(
        defaults
    )


def _validate_feeder_reference(references: DataFrame, feeders: DataFrame) -> DataFrame:
    """Add ``may_insert``: a new outage's ``feeder_id`` must be null or exist in ``feeders``."""
    flagged = flag_key_exists(references, feeders, "feeder_id", "may_insert")
    return flagged.withColumn("may_insert", expr("may_insert or feeder_id is null"))


def _first_feeder_references(rows: DataFrame, feeders: DataFrame) -> DataFrame:
    """Validate each outage's first reference to each feeder. Aggregating keeps the join small."""
    references = rows.groupBy(_OUTAGE_FEEDER_KEY).agg(
        F.min("update_id").alias("update_id"),
        min_by("started_at", "update_id").alias("started_at"),
    )
    return _validate_feeder_reference(references, feeders)


def get_insertable_rows(messages: DataFrame, feeders: DataFrame) -> DataFrame:
    """Return the messages that could be the first to insert their outage, as outage table rows."""
    first_rows = first_row_per_key(
        _to_outage_rows(messages), _OUTAGE_FEEDER_KEY, col("update_id")
    )
    return _validate_feeder_reference(first_rows, feeders).filter("may_insert")


def compact_messages(
    messages: DataFrame, rule: MergeRule = OUTAGE_MERGE_RULE
) -> DataFrame:
    """Select the messages that determine a merge in one scan, and write them to a scratch table.

    For each outage and feeder, keep the first message, the last message, and the last one with a
    non-null value for each ``rule.last_known`` column. ``stands_for`` is the group's message count
    divided evenly among the retained messages.
    """
    message = struct(*messages.columns)
    update_id = col("update_id")
    orderings = [
        update_id,
        *[when(isnotnull(name), update_id) for name in rule.last_known],
    ]
    selected = array(
        min_by(message, update_id), *[max_by(message, order) for order in orderings]
    )
    grouped = messages.filter(_validation_error().isNull()).groupBy(_OUTAGE_FEEDER_KEY)
    deduplicated = array_distinct(array_compact(selected))
    compacted = grouped.agg(deduplicated.alias("few"), count("*").alias("n"))
    return scratch_table(
        compacted.select(inline("few"), expr("n / size(few) as stands_for"))
    )


def merge_messages(
    outages: DataFrame,
    messages: DataFrame,
    feeders: DataFrame,
    rule: MergeRule = OUTAGE_MERGE_RULE,
) -> DataFrame:
    """Upsert messages into ``outages``. Duplicate messages do not affect the result."""
    rows = _to_outage_rows(messages)
    insertable = _first_feeder_references(rows, feeders).filter("may_insert")
    # Every rule writes the same ledger, so that jobs with different rules can share a table.
    rule = replace(
        rule,
        noted_apart=tuple(filter(rule.last_wins.__contains__, OUTAGE_DETAIL_COLUMNS)),
    )
    return upsert(outages, rows, rule, col("update_id"), MESSAGE_LEDGER, insertable)


def find_rejected_messages(
    outages: DataFrame,
    messages: DataFrame,
    feeders: DataFrame,
    compacted: DataFrame | None = None,
) -> DataFrame:
    """Return the distinct messages that a merge into ``outages`` rejects, with the ``reason``.

    An outage's feeder never changes after insertion, so an unknown feeder in a later message is
    harmless. A valid message is therefore rejected if and only if its outage is not yet inserted.
    Passing the ``compacted`` messages reduces the scans of ``messages`` from two to one.
    """
    rows = _to_outage_rows(messages if compacted is None else compacted)
    references = _first_feeder_references(rows, feeders).selectExpr(
        "outage_id", "update_id as heard", "if(may_insert, update_id, null) as entered"
    )
    inserted_at = coalesce(
        insert_position(outages, MESSAGE_LEDGER), lit(_MIN_MESSAGE_POSITION)
    )
    delayed_outages = scratch_table(
        references.union(outages.select("outage_id", lit(None), inserted_at))
        .groupBy("outage_id")
        .agg(F.min("heard").alias("heard"), F.min("entered").alias("entered"))
        .filter("heard is not null and (entered is null or heard < entered)")
    )
    precedes_insert = expr(
        "heard is not null and (entered is null or update_id < entered)"
    )
    key_weights = (
        None if compacted is None else compacted.select("outage_id", "stands_for")
    )
    return (
        salted_join(messages, delayed_outages, "outage_id", "left", key_weights)
        .select(
            *messages.columns,
            _validation_error().when(precedes_insert, UNKNOWN_FEEDER).alias("reason"),
        )
        .filter("reason is not null")
        .dropDuplicates(["update_id"])
    )


def build_incremental_feed(messages: DataFrame, since: Column) -> DataFrame:
    """Return each outage's latest edit at or after ``since``, with the count of such ``edits``."""
    recent = messages.filter(col("outage_id").isNotNull() & (col("edited_at") >= since))
    values = struct(*recent.drop("outage_id", "received_at").columns)
    latest = recent.groupBy("outage_id").agg(
        max_by(values, struct("edited_at", "update_id")).alias("message"),
        count_distinct("update_id").alias("edits"),
    )
    return latest.select("outage_id", "message.*", "edits")


def build_state_history(messages: DataFrame) -> DataFrame:
    """Build an SCD Type 2 state history per outage, with ``version`` in upstream edit order."""
    state = struct(
        normalize_status(col("status")).alias("status"),
        "cause_category",
        "customers_affected",
        "est_restoration",
    )
    edits = messages.filter("outage_id is not null and edited_at is not null").select(
        "outage_id",
        col("edited_at").alias("valid_from"),
        "update_id",
        state.alias("state"),
    )

    def assign_versions(outage_window: SequenceWindow) -> SequenceWindow:
        return (
            outage_window.measure(state_before=lag_value("state"))
            .filter(expr("state is distinct from state_before"))
            .measure(version=running_total(lit(1)), valid_to=lead_value("valid_from"))
        )

    history = apply_over_sequences(
        edits, ["outage_id"], ["valid_from", "update_id"], assign_versions
    )
    version = col("version").cast("int")
    return history.select("outage_id", version, "valid_from", "valid_to", "state.*")


def find_stale_overwrites(messages: DataFrame) -> DataFrame:
    """Find outages whose last received message has an older edit time than an earlier message."""
    message = struct(
        "update_id", "edited_at", normalize_status(col("status")).alias("status")
    )
    return (
        messages.dropna(subset=["outage_id", "lon", "lat"])
        .groupBy("outage_id")
        .agg(
            max_by(message, "update_id").alias("applied"),
            max_by(message, struct("edited_at", "update_id")).alias("newest"),
        )
        .filter("applied.edited_at < newest.edited_at")
        .select(
            "outage_id",
            col("applied.update_id").alias("applied_update_id"),
            col("newest.update_id").alias("newest_update_id"),
            whole_seconds_between("applied.edited_at", "newest.edited_at").alias(
                "seconds_behind"
            ),
            col("applied.status").alias("applied_status"),
            col("newest.status").alias("newest_status"),
            expr(
                "applied.status = 'active' and newest.status != 'active' as wrongly_active"
            ),
        )
    )

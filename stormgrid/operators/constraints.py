"""Column defaults and not-null, unique and foreign key checks, none of which Parquet enforces."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, when

from stormgrid.schemas import Table


class ConstraintError(ValueError):
    """Raised when rows violate a table constraint."""


def apply_defaults(
    rows: DataFrame, table: Table, as_of: datetime | None = None
) -> DataFrame:
    """Select exactly the table's columns, filling missing columns with their default or null."""
    now = as_of or datetime.now(timezone.utc)

    def column_or_default(name: str) -> Column:
        if name in rows.columns:
            return col(name)
        default = now if name in table.stamped else table.defaults.get(name)
        return lit(default).cast(table.columns[name])

    return rows.select(
        *[
            column_or_default(field.name).alias(field.name, metadata=field.metadata)
            for field in table.schema
        ]
    )


def find_constraint_violations(
    rows: DataFrame, table: Table, arrival: str | None = None
) -> DataFrame:
    """Return one row per key and violated rule: ``rule_name``, the key and the count ``n_rows``.

    The rules are ``null_<column>`` for each required column and ``repeated_key``. If ``arrival``
    names a column, ``first_<arrival>`` holds its minimum among the violating rows.
    """
    rules = {f"null_{name}": (col(name).isNull(), 0) for name in table.required}
    rules["repeated_key"] = (col(table.key).isNotNull(), 1)

    def build_finding(rule: str, condition: Column, max_allowed: int) -> Column:
        fields = [lit(rule).alias("rule_name"), count_if(condition).alias("n_rows")]
        if arrival:
            fields.append(
                F.min(when(condition, col(arrival))).alias(f"first_{arrival}")
            )
        return when(count_if(condition) > max_allowed, struct(*fields))

    findings = array(
        *[build_finding(rule, *rule_args) for rule, rule_args in rules.items()]
    )
    findings_df = rows.groupBy(table.key).agg(findings.alias("findings"))
    violations_df = findings_df.select(table.key, inline("findings")).filter(
        col("rule_name").isNotNull()
    )
    return violations_df.select("rule_name", *violations_df.drop("rule_name").columns)


def require_valid(rows: DataFrame, table: Table) -> None:
    """Raise ``ConstraintError`` on duplicate keys or nulls in required columns."""
    violations_by_rule = find_constraint_violations(rows, table).groupBy("rule_name")
    summary = violations_by_rule.agg(F.sum("n_rows"), F.min(table.key)).collect()
    if summary:
        details = [
            f"{rule} in {count} rows, such as {key!r}" for rule, count, key in summary
        ]
        raise ConstraintError(f"{table.name}: {'; '.join(sorted(details))}")


def find_orphan_rows(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return child rows whose foreign key has no matching parent. Null keys are allowed."""
    return child_df.filter(col(key).isNotNull()).join(
        parent_df.select(key), key, "left_anti"
    )

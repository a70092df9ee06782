"""Data-quality operators: row expectations, quarantine and key audits.

An expectation is a named predicate. A row passes only when the predicate is
true; a NULL result is a failure. Failure counts are computed in the same
pass as the data (``observe``) or as one aggregate, never by re-reading rows
on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Expectation:
    name: str
    sql: str

    @property
    def passed(self) -> Column:
        return F.coalesce(F.expr(self.sql), F.lit(False))

    @property
    def failed(self) -> Column:
        return ~self.passed


def all_pass(rules: Sequence[Expectation]) -> Column:
    cond = F.lit(True)
    for rule in rules:
        cond = cond & rule.passed
    return cond


def expect_or_drop(
    df: DataFrame, rules: Sequence[Expectation], observation: Observation | None = None
) -> DataFrame:
    """Keep the rows passing every rule. With an ``Observation``, the rows
    checked and each rule's failures are recorded while the result is
    written (metric names ``rows_checked`` and ``failed_<i>``)."""
    if observation is not None:
        metrics = [F.count(F.lit(1)).alias("rows_checked")] + [
            F.sum(F.when(rule.failed, 1).otherwise(0)).alias(f"failed_{i}")
            for i, rule in enumerate(rules)
        ]
        df = df.observe(observation, *metrics)
    return df.filter(all_pass(rules))


def expectation_counts(df: DataFrame, rules: Sequence[Expectation], table_name: str) -> DataFrame:
    """One row per rule: (table_name, rule_name, rows_checked, rows_failed)."""
    aggs = [F.count(F.lit(1)).alias("rows_checked")] + [
        F.coalesce(F.sum(F.when(rule.failed, 1).otherwise(0)), F.lit(0)).cast("bigint").alias(f"f{i}")
        for i, rule in enumerate(rules)
    ]
    entries = F.array(
        *[
            F.struct(F.lit(rule.name).alias("rule_name"), F.col(f"f{i}").alias("rows_failed"))
            for i, rule in enumerate(rules)
        ]
    )
    return (
        df.agg(*aggs)
        .select(F.col("rows_checked"), F.inline(entries))
        .select(
            F.lit(table_name).alias("table_name"),
            "rule_name",
            F.col("rows_checked").cast("bigint").alias("rows_checked"),
            F.col("rows_failed").cast("bigint").alias("rows_failed"),
        )
    )


def quarantine(df: DataFrame, rules: Sequence[Expectation]) -> DataFrame:
    """Rows failing at least one rule, with ``failed_rules``: the names of the
    failed rules in rule order."""
    failed = F.array_compact(
        F.array(*[F.when(rule.failed, F.lit(rule.name)) for rule in rules])
    )
    return df.withColumn("failed_rules", failed).filter(F.size("failed_rules") > 0)


def primary_key_audit(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """NULL or repeated values of ``key``: (table_name, key_value, occurrences).
    The count is a combinable aggregate, so a hot key costs nothing extra."""
    return (
        df.groupBy(F.col(key).alias("k"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("k").isNull() | (F.col("occurrences") > 1))
        .select(
            F.lit(table_name).alias("table_name"),
            F.col("k").cast("string").alias("key_value"),
            F.col("occurrences").cast("bigint").alias("occurrences"),
        )
    )


def foreign_key_audit(child: DataFrame, parent: DataFrame, key: str, relation: str) -> DataFrame:
    """Non-NULL child key values without a parent row:
    (relation, key_value, child_rows). Child rows are counted per key before
    the anti join, so the join sees one row per distinct key."""
    counts = (
        child.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("child_rows"))
    )
    parents = parent.select(key).filter(F.col(key).isNotNull()).distinct()
    return counts.join(parents, key, "left_anti").select(
        F.lit(relation).alias("relation"),
        F.col(key).cast("string").alias("key_value"),
        F.col("child_rows").cast("bigint").alias("child_rows"),
    )


def parse_report(df: DataFrame, parsers: dict[str, Column]) -> DataFrame:
    """Per parsed column: (column_name, rows_total, null_inputs, unreadable).

    ``parsers`` maps a column name to its parse expression; a value is
    unreadable when it is not NULL but its parse is. Computed in one pass.
    """
    names = list(parsers)
    aggs = [F.count(F.lit(1)).alias("rows_total")]
    for i, name in enumerate(names):
        aggs.append(F.sum(F.when(F.col(name).isNull(), 1).otherwise(0)).alias(f"n{i}"))
        aggs.append(
            F.sum(F.when(F.col(name).isNotNull() & parsers[name].isNull(), 1).otherwise(0)).alias(f"u{i}")
        )
    entries = F.array(
        *[
            F.struct(
                F.lit(name).alias("column_name"),
                F.col(f"n{i}").alias("null_inputs"),
                F.col(f"u{i}").alias("unreadable"),
            )
            for i, name in enumerate(names)
        ]
    )
    return (
        df.agg(*aggs)
        .select("rows_total", F.inline(entries))
        .select(
            "column_name",
            F.col("rows_total").cast("bigint").alias("rows_total"),
            F.coalesce(F.col("null_inputs"), F.lit(0)).cast("bigint").alias("null_inputs"),
            F.coalesce(F.col("unreadable"), F.lit(0)).cast("bigint").alias("unreadable"),
        )
    )

"""Data-quality rules, reports and the all-or-nothing gate.

A report has one row per rule: ``(rule, column_name, failures, passed)``. All
row rules of a report are counted in one aggregation pass; a grouped report
(for example per poll run) counts them per group in the same pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# What the ingest gate lets pass, ends included: degrees Celsius and percent.
TEMPERATURE_RANGE, HUMIDITY_RANGE = (-50, 50), (0, 100)


@dataclass(frozen=True)
class Rule:
    rule: str
    column_name: str
    failing: Column  # true on a row that fails the rule


def not_null(column: str) -> Rule:
    return Rule("not_null", column, F.col(column).isNull())


def in_range(column: str, low: float, high: float, inclusive: bool = True) -> Rule:
    """Values outside the range fail; nulls are not failures."""
    c = F.col(column)
    inside = c.between(low, high) if inclusive else (c > low) & (c < high)
    return Rule("in_range", column, c.isNotNull() & ~inside)


def accepted_values(column: str, values: Sequence) -> Rule:
    """Values outside the accepted list fail; nulls are not failures."""
    c = F.col(column)
    return Rule("accepted_values", column, c.isNotNull() & ~c.isin(list(values)))


def ingest_rules() -> list[Rule]:
    """Rules every hourly poll run must pass before anything is written."""
    return [
        not_null("city"),
        in_range("temperature", *TEMPERATURE_RANGE),
        in_range("humidity", *HUMIDITY_RANGE),
    ]


def staging_rules() -> list[Rule]:
    """Column tests of the staging model, besides uniqueness of the city."""
    return [
        not_null("city"),
        not_null("temperature"),
        in_range("temperature", -50, 50, inclusive=False),
        not_null("humidity"),
        in_range("humidity", 0, 100),
    ]


def _stack(df: DataFrame, rules: Sequence[Rule], by: Sequence[str]) -> DataFrame:
    entries = F.array(*[
        F.struct(F.lit(r.rule).alias("rule"), F.lit(r.column_name).alias("column_name"),
                 F.col(f"_f{i}").cast("long").alias("failures"))
        for i, r in enumerate(rules)
    ])
    return (df.select(*by, F.inline(entries))
            .withColumn("passed", F.col("failures") == 0))


def quality_report(df: DataFrame, rules: Sequence[Rule], by: Sequence[str] = ()) -> DataFrame:
    """Failures per rule (and per group of ``by``), in one pass over ``df``."""
    counts = [F.count_if(r.failing).alias(f"_f{i}") for i, r in enumerate(rules)]
    agg = df.groupBy(*by).agg(*counts) if by else df.agg(*counts)
    return _stack(agg, rules, by)


def unique_report(df: DataFrame, column: str) -> DataFrame:
    """Uniqueness test: failures are the distinct non-null values seen twice or more."""
    repeated = (df.where(F.col(column).isNotNull()).groupBy(column).count()
                .where(F.col("count") > 1))
    return (repeated.agg(F.count("*").alias("failures"))
            .select(F.lit("unique").alias("rule"), F.lit(column).alias("column_name"),
                    F.col("failures").cast("long").alias("failures"))
            .withColumn("passed", F.col("failures") == 0))


def column_tests(df: DataFrame, rules: Sequence[Rule], unique: str) -> DataFrame:
    """Row rules plus a uniqueness test on ``unique``, in one pass.

    Rows are counted per value of ``unique`` (no new shuffle when ``df`` is
    already partitioned by it), then totalled; the uniqueness failures are
    the non-null values counted more than once. The uniqueness row follows
    the first rule on the same column.
    """
    per_value = df.groupBy(unique).agg(
        F.count("*").alias("_n"), *[F.count_if(r.failing).alias(f"_f{i}") for i, r in enumerate(rules)])
    totals = per_value.agg(
        *[F.coalesce(F.sum(f"_f{i}"), F.lit(0)).alias(f"_f{i}") for i in range(len(rules))],
        F.count_if(F.col(unique).isNotNull() & (F.col("_n") > 1)).alias(f"_f{len(rules)}"))
    ordered = list(rules)
    position = next((i + 1 for i, r in enumerate(rules) if r.column_name == unique), 0)
    ordered.insert(position, Rule("unique", unique, F.lit(False)))
    names = [f"_f{i}" for i in range(len(rules))]
    names.insert(position, f"_f{len(rules)}")
    entries = F.array(*[
        F.struct(F.lit(r.rule).alias("rule"), F.lit(r.column_name).alias("column_name"),
                 F.col(n).cast("long").alias("failures"))
        for r, n in zip(ordered, names)
    ])
    return totals.select(F.inline(entries)).withColumn("passed", F.col("failures") == 0)


class QualityGateError(Exception):
    """Raised when a batch fails a quality rule; nothing has been written."""

    def __init__(self, failed: list[tuple[str, str, int]]):
        self.failed = failed
        detail = ", ".join(f"{rule}:{column}={n}" for rule, column, n in failed)
        super().__init__(f"quality gate failed: {detail}")


def failed_rules(report: DataFrame) -> list[tuple[str, str, int]]:
    """The failing rows of an ungrouped report (at most one row per rule)."""
    rows = report.where(~F.col("passed")).select("rule", "column_name", "failures").collect()
    return sorted((r.rule, r.column_name, int(r.failures)) for r in rows)


def require(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Pass ``df`` through if it fails no rule, else raise :class:`QualityGateError`."""
    failed = failed_rules(quality_report(df, rules))
    if failed:
        raise QualityGateError(failed)
    return df

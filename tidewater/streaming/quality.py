"""Expectations: named row rules that warn, drop rows or fail the update."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

WARN, DROP, FAIL = "warn", "drop", "fail"


class ExpectationFailed(RuntimeError):
    """A rule with action 'fail' saw a violating row; nothing was written."""


@dataclass(frozen=True)
class Expectation:
    """A named rule; a null result counts as a violation.

    ``condition`` is SQL text or a function returning a Column, so rules can
    be declared before a session exists.
    """
    name: str
    condition: str | Callable[[], Column]
    action: str = WARN

    def column(self) -> Column:
        c = F.expr(self.condition) if isinstance(self.condition, str) else self.condition()
        return F.coalesce(c, F.lit(False))


def rule_counts(df: DataFrame, rules: Sequence[Expectation]) -> DataFrame:
    """Passed and failed rows per rule, every rule evaluated on every input row.

    One aggregate computes all rules, so the input is scanned once.
    """
    wide = df.agg(*rule_aggregates(rules))
    rows = F.explode(F.array(*[
        F.struct(F.lit(r.name).alias("rule"), F.lit(r.action).alias("action"),
                 F.col(f"p{i}").alias("passed_records"), F.col(f"f{i}").alias("failed_records"))
        for i, r in enumerate(rules)]))
    return wide.select(rows.alias("r")).select("r.*")


def rule_aggregates(rules: Sequence[Expectation]) -> list[Column]:
    """Passed and failed counts of every rule, as aggregate columns p0, f0, p1, f1, ..."""
    aggs = []
    for i, r in enumerate(rules):
        ok = r.column()
        aggs += [F.count_if(ok).alias(f"p{i}"), F.count_if(~ok).alias(f"f{i}")]
    return aggs


def counts_rows(values: dict, rules: Sequence[Expectation]) -> list[tuple]:
    """(rule, action, passed, failed) rows from the p/f aggregate values."""
    return [(r.name, r.action, int(values[f"p{i}"]), int(values[f"f{i}"]))
            for i, r in enumerate(rules)]


def keep_passing(df: DataFrame, rules: Sequence[Expectation]) -> DataFrame:
    """Rows that pass every 'drop' rule; 'warn' rules keep their rows."""
    cond = F.lit(True)
    for r in rules:
        if r.action == DROP:
            cond = cond & r.column()
    return df.where(cond)


def check_fail_rules(counts_rows: Sequence, rules: Sequence[Expectation]) -> None:
    """Raise ``ExpectationFailed`` when a 'fail' rule has violations."""
    failing = {r.name for r in rules if r.action == FAIL}
    bad = [row["rule"] for row in counts_rows if row["rule"] in failing and row["failed_records"]]
    if bad:
        raise ExpectationFailed(f"rules failed: {bad}")

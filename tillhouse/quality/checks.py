"""Evaluate quality rules in a single Spark action: one pass per dataset and one per foreign key."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.columns import create_literal_df, union_all
from tillhouse.quality.rules import NoMoneyOverflow, ForeignKey, NotEmpty, Rule
from tillhouse.storage.lake import Lake
from tillhouse.storage.layout import GATE_REPORT_COLUMNS, GATE_REPORTS

log = logging.getLogger(__name__)


class QualityError(ValueError):
    """Raised when a data quality rule fails."""


@dataclass(frozen=True)
class QualityReport:
    """Violation counts per rule, in the order the rules were given."""

    violations: Mapping[Rule, int]

    @property
    def first_broken(self) -> Rule | None:
        return next((rule for rule, count in self.violations.items() if count), None)

    def enforce(self) -> None:
        """Log every failed rule and raise `QualityError` with the first one's message."""
        for rule, count in self.violations.items():
            if count:
                log.info("%s (%d violations)", rule.message, count)
        if self.first_broken:
            raise QualityError(self.first_broken.message)

    def findings(self, spark: SparkSession) -> DataFrame:
        """Return one row per rule. Only failed rules have a message; only the first stops the run."""
        rows = [
            (
                position,
                rule.dataset,
                rule.kind,
                rule.column,
                count,
                rule.message if count else None,
                rule == self.first_broken,
            )
            for position, (rule, count) in enumerate(self.violations.items(), start=1)
        ]
        return create_literal_df(spark, rows, GATE_REPORT_COLUMNS)


def evaluate_rules(
    datasets: Mapping[str, DataFrame], rules: Sequence[Rule]
) -> QualityReport:
    """Count the violations of every rule, collecting only one count per rule to the driver."""
    count_dfs, rules_by_dataset = [], {}
    for index, rule in enumerate(rules):
        if isinstance(rule, ForeignKey):
            orphan_keys = find_orphan_keys(datasets, rule)
            count_dfs.append(
                orphan_keys.selectExpr(
                    f"{index} AS rule", "sum(row_count) AS violations"
                )
            )
        else:
            rules_by_dataset.setdefault(rule.dataset, {})[index] = rule
    count_dfs += [
        _count_in_one_pass(datasets[name], dataset_rules)
        for name, dataset_rules in rules_by_dataset.items()
    ]
    violation_counts = dict(union_all(count_dfs).collect())
    return QualityReport(
        {rule: violation_counts[index] or 0 for index, rule in enumerate(rules)}
    )


def run_quality_gate(
    lake: Lake, stage: str, datasets: Mapping[str, DataFrame], rules: Sequence[Rule]
) -> None:
    """Evaluate a stage's rules, write the report, then raise `QualityError` if any rule failed."""
    report = evaluate_rules(datasets, rules)
    lake.overwrite(GATE_REPORTS[stage], report.findings(lake.spark).coalesce(1))
    report.enforce()


@contextmanager
def enforcing(rule: NoMoneyOverflow) -> Iterator[None]:
    """Re-raise a numeric overflow in the block's Spark actions as a `QualityError` for the rule."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        if "NUMERIC_VALUE_OUT_OF_RANGE" in str(error):
            raise QualityError(rule.message) from error
        raise


def read_gate_report(lake: Lake, stage: str) -> DataFrame:
    """Read the latest quality gate report for a stage."""
    return lake.read(GATE_REPORTS[stage]).orderBy("position")


def find_orphan_keys(datasets: Mapping[str, DataFrame], rule: ForeignKey) -> DataFrame:
    """Return each foreign key value with no parent row as `missing_id`, with its `row_count`.

    Rows are aggregated before the join, so a hot or null key cannot skew it.
    """
    child_keys = (
        datasets[rule.dataset]
        .selectExpr(f"{rule.column} AS missing_id")
        .groupBy("missing_id")
    )
    parent_keys = datasets[rule.parent].selectExpr(
        f"{rule.parent_column} AS missing_id"
    )
    return child_keys.agg(F.count("*").alias("row_count")).join(
        parent_keys, "missing_id", "left_anti"
    )


def _count_in_one_pass(df: DataFrame, rules: Mapping[int, Rule]) -> DataFrame:
    if all(isinstance(rule, NotEmpty) for rule in rules.values()):
        df = df.limit(1)  # One row is enough to show that the dataset is not empty.
    map_entries = ", ".join(
        f"{index}, {_violation_count_sql(rule)}" for index, rule in rules.items()
    )
    counts_df = df.selectExpr(f"map({map_entries}) AS counts")
    return counts_df.selectExpr("explode(counts) AS (rule, violations)")


def _violation_count_sql(rule: Rule) -> str:
    if isinstance(rule, NotEmpty):
        return "CAST(count(*) = 0 AS bigint)"
    return f"count_if({rule.broken_if})"

"""Declarative data quality rules. The same rule can either fail a run or quarantine a row.

Each rule defines its dataset, column and failure message. Row-level rules also define a quarantine
reason and a SQL predicate that matches the violating rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import MONEY

# Maps each quarantine reason to a SQL predicate matching violations. Predicates never return null.
ViolationConditions = Mapping[str, str]


@dataclass(frozen=True)
class NotEmpty:
    """Require the dataset to have at least one row."""

    dataset: str
    kind: ClassVar[str] = "not_empty"
    column: ClassVar[str] = ""

    @property
    def message(self) -> str:
        return f"{self.dataset} is empty"


@dataclass(frozen=True)
class NoNulls:
    """Require the column to be non-null. Empty strings and NaN pass."""

    dataset: str
    column: str
    kind: ClassVar[str] = "no_nulls"

    @property
    def message(self) -> str:
        return f"{self.dataset}.{self.column} contains null values"

    @property
    def reason(self) -> str:
        return f"null_{self.column}"

    @property
    def broken_if(self) -> str:
        return f"{self.column} IS NULL"


@dataclass(frozen=True)
class Positive:
    """Require the column to be greater than zero. Null and NaN pass."""

    dataset: str
    column: str
    kind: ClassVar[str] = "positive"

    @property
    def message(self) -> str:
        return f"{self.dataset}.{self.column} must be positive"

    @property
    def reason(self) -> str:
        return f"nonpositive_{self.column}"

    @property
    def broken_if(self) -> str:
        return is_nonpositive(self.column)


@dataclass(frozen=True)
class ForeignKey:
    """Require every value to exist in the parent dataset's column. Nulls are violations."""

    dataset: str
    column: str
    parent: str
    parent_column: str
    kind: ClassVar[str] = "integrity"

    @property
    def message(self) -> str:
        return f"{self.dataset}.{self.column} contains values missing in parent {self.parent_column}"


@dataclass(frozen=True)
class NoMoneyOverflow:
    """Require every total in the column to fit the money type. Checked as totals are computed."""

    dataset: str
    column: str

    @property
    def message(self) -> str:
        return f"{self.dataset}.{self.column} must fit {MONEY}"


RowRule = NoNulls | Positive
Rule = NotEmpty | RowRule | ForeignKey


def no_nulls(dataset: str, *columns: str) -> list[Rule]:
    """Create a `NoNulls` rule for each column."""
    return [NoNulls(dataset, column) for column in columns]


def positive(dataset: str, *columns: str) -> list[Rule]:
    """Create a `Positive` rule for each column."""
    return [Positive(dataset, column) for column in columns]


def is_nonpositive(column: str) -> str:
    """Return a null-safe SQL predicate for `column <= 0` that is false for nulls."""
    return f"({column} IS NOT NULL AND {column} <= 0)"


def row_violations(rules: Iterable[Rule], dataset: str) -> ViolationConditions:
    """Return the violation conditions of a dataset's row-level rules, keyed by reason."""
    row_rules = (
        rule for rule in rules if isinstance(rule, RowRule) and rule.dataset == dataset
    )
    return {rule.reason: rule.broken_if for rule in row_rules}


def any_violation(conditions: ViolationConditions) -> str:
    """Return a SQL predicate matching rows with at least one violation."""
    return f"({' OR '.join(conditions.values()) or 'false'})"


def filter_valid(df: DataFrame, conditions: ViolationConditions) -> DataFrame:
    """Return the rows with no violations."""
    return df.filter(f"NOT {any_violation(conditions)}")


def filter_invalid(df: DataFrame, conditions: ViolationConditions) -> DataFrame:
    """Return the invalid rows with a comma-separated `reasons` column, in condition order."""
    return df.filter(any_violation(conditions)).withColumn(
        "reasons", _violation_reasons(conditions)
    )


def rejection_struct(raw_record: Column, conditions: ViolationConditions) -> Column:
    """Return the record struct with a `reasons` field for invalid rows, or null for valid rows."""
    return F.when(
        F.expr(any_violation(conditions)),
        raw_record.withField("reasons", _violation_reasons(conditions)),
    )


def _violation_reasons(conditions: ViolationConditions) -> Column:
    reasons_sql = ", ".join(
        f"if({condition}, '{reason}', NULL)" for reason, condition in conditions.items()
    )
    return F.expr(f"concat_ws(',', {reasons_sql})")

from __future__ import annotations

from math import nan

import pytest

from tests.compare import collect_rows
from tillhouse.functions.columns import create_literal_df
from tillhouse.quality.checks import QualityError, evaluate_rules
from tillhouse.quality.rules import ForeignKey, NoNulls, NotEmpty, Positive


@pytest.fixture
def datasets(spark):
    schema = {"id": "bigint", "name": "string", "price": "double"}
    items = [(1, "", nan), (2, "b", None), (2, "b", 0.0), (None, "c", -1.0)]
    return {
        "items": create_literal_df(spark, items, schema),
        "nothing": create_literal_df(spark, [], schema),
        "parents": create_literal_df(spark, [(1,), (1,), (None,)], {"key": "bigint"}),
    }


@pytest.mark.parametrize(
    ("rule", "violations", "message"),
    [
        (NotEmpty("nothing"), 1, "nothing is empty"),
        (NoNulls("items", "price"), 1, "items.price contains null values"),
        (Positive("items", "price"), 2, "items.price must be positive"),
        (
            ForeignKey("items", "id", "parents", "key"),
            3,
            "items.id contains values missing in parent key",
        ),
    ],
)
def test_failed_rule_reports_violation_count_and_message(
    datasets, rule, violations, message
):
    report = evaluate_rules(datasets, [rule])
    assert report.violations == {rule: violations}
    with pytest.raises(ValueError, match=f"^{message}$"):
        report.enforce()


def test_passing_rules_do_not_raise(datasets):
    rules = [NotEmpty("items"), NoNulls("items", "name"), Positive("nothing", "price")]
    evaluate_rules(
        datasets, [*rules, ForeignKey("nothing", "id", "parents", "key")]
    ).enforce()


def test_only_first_failed_rule_raises(spark, datasets):
    report = evaluate_rules(
        datasets, [NotEmpty("items"), Positive("items", "price"), NotEmpty("nothing")]
    )
    assert collect_rows(report.findings(spark)) == [
        (1, "items", "not_empty", "", 0, None, False),
        (2, "items", "positive", "price", 2, "items.price must be positive", True),
        (3, "nothing", "not_empty", "", 1, "nothing is empty", False),
    ]
    with pytest.raises(QualityError, match="must be positive"):
        report.enforce()

"""Test column expressions against Python's datetime and decimal. Malformed inputs are synthetic."""

from __future__ import annotations

import random
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal
from math import inf, nan

from pyspark.sql import functions as F

from tests.compare import collect_rows
from tillhouse.functions import dates, money, text
from tillhouse.functions.columns import create_literal_df


def apply_to_values(spark, function, sql_type: str, values) -> list:
    df = create_literal_df(spark, [(value,) for value in values], {"value": sql_type})
    return [result for (result,) in collect_rows(df.select(function("value")))]


def test_parses_only_valid_dates_in_exact_format(spark):
    valid = {
        "2024-02-29": date(2024, 2, 29),
        "0001-01-01": date.min,
        "9999-12-31": date.max,
    }
    invalid = [
        "2023-02-29",
        "2024-2-9",
        "2024-02-09 ",
        "2024-02-09\n",
        "2024",
        "0000-01-01",
        "",
    ]
    invalid += ["2024-02-09 10:00:00", "+2024-02-09", "٢٠٢٤-٠٢-٠٩", None]
    assert apply_to_values(spark, dates.real_date, "string", valid) == list(
        valid.values()
    )
    assert set(apply_to_values(spark, dates.real_date, "string", invalid)) == {None}


def test_timestamps_parse_as_utc_even_in_dst_and_calendar_gaps(spark):
    inputs = ["2024-03-10 02:30:00", "1969-12-31 23:59:59", "1582-10-10 00:00:00"]
    timestamps = [datetime.fromisoformat(value) for value in inputs]
    assert apply_to_values(spark, dates.real_time, "string", inputs) == timestamps
    utc_dates = apply_to_values(
        spark, lambda value: dates.utc_date(dates.real_time(value)), "string", inputs
    )
    assert utc_dates == [timestamp.date() for timestamp in timestamps]
    formatted = apply_to_values(
        spark,
        lambda value: dates.format_timestamp(dates.real_time(value)),
        "string",
        inputs,
    )
    assert formatted == inputs


def test_invalid_timestamps_parse_to_null(spark):
    invalid = [
        "2024-01-01 24:00:00",
        "2024-01-01 23:59:60",
        "2024-01-01T10:00:00",
        "2024-01-01",
    ]
    invalid += ["2024-01-01 10:00:00.5", "2024-01-01 10:00:00Z", "2024-02-30 10:00:00"]
    assert set(apply_to_values(spark, dates.real_time, "string", invalid)) == {None}


def test_to_cents_rounds_from_decimal_representation(spark):
    cents = apply_to_values(
        spark, money.to_cents, "double", [100.455, 1.005, -2.675, 0.0049]
    )
    assert cents == [Decimal(value) for value in ("100.46", "1.01", "-2.68", "0.00")]
    assert set(
        apply_to_values(spark, money.to_cents, "double", [nan, inf, -inf, 1e16, None])
    ) == {None}


def test_average_per_order_rounds_half_up(spark):
    totals = [(Decimal("165897.61"), 2), (Decimal("0.01"), 3), (Decimal("5.00"), 0)]
    df = create_literal_df(spark, totals, {"total": money.MONEY, "orders": "bigint"})
    averages = collect_rows(df.select(money.average_per_order("total", "orders")))
    assert averages == [(Decimal("82948.81"),), (Decimal("0.00"),), (None,)]


def test_line_amounts_are_exact_for_any_price(spark):
    rng = random.Random(1)
    decimal_context = Context(prec=700)
    lines = [
        (0.0049999999, 1),
        (1.6666666666666667e-19, 3 * 10**16),
        (1e300, 0),
        (-0.335, 3),
    ]
    lines += [(5e-324, 2**63 - 1), (1e300, 1), (19.995, -(2**63))]
    for _ in range(300):
        lines.append((rng.random() * 10 ** rng.randint(-9, 9), rng.randrange(10**6)))

    def expected_amount(price: float, quantity: int) -> Decimal | None:
        amount = decimal_context.multiply(Decimal(repr(price)), quantity)
        return (
            amount.quantize(Decimal("0.01"), ROUND_HALF_UP)
            if abs(amount) < 10**16
            else None
        )

    df = create_literal_df(
        spark, [*lines, (nan, 0), (inf, 1)], {"price": "double", "units": "bigint"}
    )
    amounts = df.select(money.line_amount(money.decimal_parts("price"), "units"))
    assert collect_rows(amounts) == [(expected_amount(*line),) for line in lines] + [
        (None,),
        (None,),
    ]


def test_normalization_changes_only_case_spaces_and_unicode_composition(spark):
    assert apply_to_values(spark, text.normal_name, "string", ["  ЁЖ   Zö\t "]) == [
        "ёж zö\t"
    ]
    assert apply_to_values(spark, text.normal_label, "string", [" DÉCOR ", ""]) == [
        "décor",
        "",
    ]


def test_month_keys(spark):
    assert apply_to_values(spark, dates.month_key, "date", [date(2023, 12, 31)]) == [
        202312
    ]
    month_diff = dates.month_index(F.lit(date(2024, 1, 1))) - dates.month_index("value")
    assert apply_to_values(
        spark, lambda _: month_diff, "date", [date(2023, 12, 31)]
    ) == [1]

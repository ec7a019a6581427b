"""Exact monetary arithmetic: amounts are cast to decimal once and stay decimal afterwards."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.columns import ColumnOrName, as_column

MONEY = "decimal(18,2)"


def to_cents(amount: ColumnOrName) -> Column:
    """Round a double's shortest decimal form half-up to cents; null on NaN or overflow."""
    return as_column(amount).try_cast(MONEY)


def money_sum(amount: ColumnOrName) -> Column:
    """Sum the amounts, returning null if there are no non-null values."""
    return F.sum(amount).cast(MONEY)


def money_or_zero(amount: ColumnOrName) -> Column:
    return F.coalesce(amount, F.lit(0)).cast(MONEY)


def money_sum_or_zero(amount: ColumnOrName) -> Column:
    """Sum the amounts, returning zero if there are no non-null values."""
    return money_or_zero(F.sum(amount))


def average_per_order(total: ColumnOrName, order_count: ColumnOrName) -> Column:
    """Divide a total by an order count, rounding half-up to cents."""
    return F.try_divide(total, order_count).cast(MONEY)


def decimal_parts(price: ColumnOrName) -> Column:
    """Split a double's shortest decimal form into integer `digits` and a base-10 `exponent`.

    No fixed-precision decimal type can represent every double, so `line_amount` multiplies this
    form instead. `digits` is null for NaN and infinity.
    """
    text = as_column(price).cast("string")
    mantissa = F.substring_index(text, "E", 1)
    exponent = F.coalesce(
        F.split_part(text, F.lit("E"), F.lit(2)).try_cast("int"), F.lit(0)
    )
    return F.struct(
        F.replace(mantissa, F.lit(".")).try_cast("decimal(18,0)").alias("digits"),
        (exponent - F.length(F.substring_index(mantissa, ".", -1))).alias("exponent"),
    )


def line_amount(price_parts: ColumnOrName, quantity: ColumnOrName) -> Column:
    """Multiply price by quantity exactly, then round half-up to cents; null on overflow."""
    price = as_column(price_parts)
    digits = price["digits"] * as_column(quantity).cast("decimal(19,0)")
    exponent = F.when(digits == 0, 0).otherwise(price["exponent"])
    return F.concat(
        digits.cast("string"), F.lit("E"), exponent.cast("string")
    ).try_cast(MONEY)

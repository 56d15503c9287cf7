"""Money expressions: exact decimal sums, form-amount rounding and rupee labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kharcha.schema import MONEY, TOTAL


def amount_from_double(col: Column) -> Column:
    """Turn a submitted double into stored money.

    The value is rounded half-up to cents from its shortest decimal text, so
    ``12.345`` becomes ``12.35`` although the binary double is slightly below
    it.  NaN, infinities and values that do not fit ``decimal(18,2)`` give NULL.
    """
    return col.try_cast("string").try_cast(MONEY)


def money_sum(col: Column) -> Column:
    """Sum of amounts with NULL counted as 0, as ``decimal(28,2)``."""
    return F.coalesce(F.sum(col).cast(TOTAL), F.lit(0).cast(TOTAL))


def zero_total() -> Column:
    return F.lit(0).cast(TOTAL)


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as double; NULL when the denominator is 0."""
    return F.when(denominator != 0, numerator.cast("double") / denominator.cast("double"))


def money_label(col: Column, decimals: int = 2) -> Column:
    """Rupee label: ``₹`` then the amount rounded half-to-even, grouped in threes."""
    return F.concat(F.lit("₹"), F.format_number(col, decimals))


def cell_label(day_of_month: Column, amount: Column) -> Column:
    """Heatmap cell text: ``'5 ₹199'`` on a day with spending, ``'6 —'`` on a
    quiet day and ``''`` for padding cells outside the month."""
    return (
        F.when(day_of_month.isNull(), F.lit(""))
        .when(amount > 0, F.concat_ws(" ", day_of_month.cast("string"), money_label(amount, 0)))
        .otherwise(F.concat_ws(" ", day_of_month.cast("string"), F.lit("—")))
    )

"""Money totals and ratios.

Monetary amounts use decimal types, and rounding is applied to decimal quotients, never to doubles. This keeps
results deterministic regardless of the order in which partitions are aggregated.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

CENT = Decimal("0.01")
MONEY_TOTAL_TYPE = "decimal(20,2)"


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def money_sum(amount: Column | str) -> Column:
    """Sum a monetary amount, returning null if there are no rows."""
    return F.sum(amount).cast(MONEY_TOTAL_TYPE)


def money_sum_or_zero(amount: Column | str) -> Column:
    return or_zero(F.sum(amount)).cast(MONEY_TOTAL_TYPE)


def or_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles without rounding, returning null if the denominator is zero."""
    return F.try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def rounded_ratio(
    numerator: Column | str, count: Column | str, places: int = 2
) -> Column:
    """Divide an amount or count by a count, round half away from zero, and return a double."""
    # These precisions give the quotient a scale of 18, enough to distinguish exact rounding ties from near ties.
    quotient = F.try_divide(
        _to_column(numerator).cast("decimal(22,2)"),
        _to_column(count).cast("decimal(15,0)"),
    )
    return F.round(quotient, places).cast("double")


def percent(part: Column | str, total: Column | str) -> Column:
    """Return `part` as a percentage of `total`, rounded to two decimal places."""
    return rounded_ratio(_to_column(part) * 100, total)


def to_exact_decimal(rounded_value: Column | str) -> Column:
    """Cast a value already rounded to two places back to decimal for further exact arithmetic."""
    return _to_column(rounded_value).cast(MONEY_TOTAL_TYPE)

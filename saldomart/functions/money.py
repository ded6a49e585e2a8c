"""Exact sums and ratios of amounts.

Amounts use the ledger sign convention: debits and costs are positive, credits and revenue negative.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"


def as_total(value: Column | str) -> Column:
    """Cast a value to ``TOTAL_TYPE``, replacing null with 0."""
    return F.coalesce(value, F.lit(0)).cast(TOTAL_TYPE)


def sum_amount(amount_col: str, condition: Column | None = None) -> Column:
    """Sum a column's non-null values over rows matching ``condition``, defaulting to 0."""
    return as_total(
        F.sum(amount_col if condition is None else F.when(condition, F.col(amount_col)))
    )


def result(condition: Column | None = None) -> Column:
    """Sum ``amount`` using the reporting sign convention: revenue positive, costs negative."""
    return -sum_amount("amount", condition)


def sum_debits() -> Column:
    """Sum the positive values of ``amount``."""
    return sum_amount("amount", F.col("amount") > 0)


def sum_credits() -> Column:
    """Sum the negative values of ``amount`` and return the total as a positive number."""
    return -sum_amount("amount", F.col("amount") < 0)


def difference(left_col: str, right_col: str) -> Column:
    """Subtract ``right_col`` from ``left_col`` and cast to ``TOTAL_TYPE``."""
    return (F.col(left_col) - F.col(right_col)).cast(TOTAL_TYPE)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio as a double, or null if ``denominator`` is 0."""
    numerator, denominator = (
        F.col(operand) if isinstance(operand, str) else operand
        for operand in (numerator, denominator)
    )
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def variance_percent(variance: Column, plan: Column) -> Column:
    """Return ``variance`` as a percentage of ``abs(plan)``, or null if ``plan`` is 0.

    Rounds half away from zero to two decimal places. High-precision decimal division keeps only
    six places, which would double-round 0.12499996 to 0.13, so the remainder is subtracted first
    to make the division exact.
    """
    divisor = F.nullif(F.abs(plan), F.lit(0)) * 2
    dividend = F.abs(variance) * 20000 + F.abs(plan)
    percent = ((dividend - dividend % divisor) / divisor / 100).cast(TOTAL_TYPE)
    return F.when(variance < 0, -percent).otherwise(percent)

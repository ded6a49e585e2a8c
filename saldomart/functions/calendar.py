"""Calendar attributes derived from a date column, so reports need no date dimension join."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# The month names shown in reports.
MONTH_NAMES = (
    "Januar",
    "Februar",
    "März",
    "April",
    "Mai",
    "Juni",
    "Juli",
    "August",
    "September",
    "Oktober",
    "November",
    "Dezember",
)


def month_id(day: Column | str) -> Column:
    """Return the month as a ``yyyyMM`` integer."""
    return F.year(day) * 100 + F.month(day)


def date_id(day: Column | str) -> Column:
    """Return the date dimension key, a ``yyyyMMdd`` integer."""
    return month_id(day) * 100 + F.dayofmonth(day)


def date_from_id(column: str) -> Column:
    """Convert a ``yyyyMMdd`` key to a date; the inverse of ``date_id``."""
    return F.expr(
        f"make_date({column} div 10000, {column} div 100 % 100, {column} % 100)"
    )


def month_start(day: Column | str) -> Column:
    """Return the first day of the month, a cheaper grouping key than a formatted string."""
    return F.trunc(day, "month")


def year_month(day: Column | str) -> Column:
    """Format the date as ``yyyy-MM``."""
    return F.date_format(day, "yyyy-MM")


def explode_month_and_year(day: Column | str) -> Column:
    """Explode a date into two period rows: its month (``yyyy-MM``) and its year (``yyyy``)."""
    return F.explode(F.array(year_month(day), F.date_format(day, "yyyy")))


def month_name(day: Column | str) -> Column:
    """Return the German month name, regardless of locale."""
    return F.get(F.lit(list(MONTH_NAMES)), F.month(day) - 1)


def explode_months(start_month: Column | str, end_month: Column | str) -> Column:
    """Generate one row per month start from ``start_month`` to ``end_month``, inclusive."""
    return F.explode(F.sequence(start_month, end_month, F.expr("interval 1 month")))


def null_if_before_start(day: str, start_date: date) -> Column:
    """Return the date, or null if it is before ``start_date``."""
    return F.when(F.col(day) >= start_date, F.col(day))


_ATTRIBUTES = {
    "year": F.year,
    "quarter": F.quarter,
    "month": F.month,
    "month_name": month_name,
    "day": F.dayofmonth,
    "year_month": year_month,
    "date_id": date_id,
}


def calendar_attributes(day: str, *names: str, prefix: str = "") -> dict[str, Column]:
    """Return the named calendar attributes (all by default) as a mapping for ``withColumns``."""
    return {prefix + name: _ATTRIBUTES[name](day) for name in names or _ATTRIBUTES}

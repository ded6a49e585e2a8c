"""Gap filling for monthly time series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saldomart.functions import calendar
from saldomart.storage.scratch import checkpoint


def fill_missing_months(
    monthly: DataFrame, group_by: Sequence[str], common_start: bool
) -> DataFrame:
    """Add zero-filled rows for missing months to a table with one row per group and ``month``.

    Every group extends to the latest month across all groups. It starts at its own first month,
    or at the earliest month across all groups if ``common_start`` is set.
    """
    monthly = checkpoint(monthly.filter("month is not null"))
    bounds = monthly.agg(F.min("month"), F.max("month")).first()
    min_month, max_month = (F.lit(month).cast("date") for month in bounds)

    window = Window.partitionBy(*group_by).orderBy("month")
    is_first = F.lag("month").over(window).isNull()
    fill_start = F.when(is_first & F.lit(common_start), min_month).otherwise(
        F.col("month")
    )
    fill_end = F.coalesce(F.add_months(F.lead("month").over(window), -1), max_month)
    intervals = monthly.withColumns({"_since": fill_start, "_until": fill_end})

    measures = [
        column for column in monthly.columns if column not in (*group_by, "month")
    ]
    return intervals.withColumn(
        "_month", calendar.explode_months("_since", "_until")
    ).selectExpr(
        *group_by,
        "_month as month",
        *(f"if(_month = month, {measure}, 0) {measure}" for measure in measures),
    )

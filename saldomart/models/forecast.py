"""Monthly forecasts per profit-and-loss group, using a linear trend and multiplicative seasonality.

Two years of data for one group is a small, noisy sample, so estimates are shrunk according to their
uncertainty: group growth toward company-wide growth, and seasonal effects toward zero. Entries are
aggregated up front to a few rows per group and month, and all windows run over those aggregates.
"""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saldomart.functions import calendar, money
from saldomart.operators.joins import lookup
from saldomart.plans.books import open_books
from saldomart.storage.scratch import checkpoint

GROUP_COLUMN = "pnl_level_1"

# An entry is an outlier if its magnitude exceeds this multiple of its group's 99th percentile.
_OUTLIER_FACTOR = 2
# Prior standard deviation of a group's annual growth around company-wide growth.
_GROWTH_STDDEV = 0.05
# Lower bound for a declining trend, as a fraction of the average.
_TREND_FLOOR = 0.1


def forecast_pnl_months(
    spark: SparkSession,
    source: str,
    first_month: date = date(2026, 1, 1),
    months: int = 3,
) -> DataFrame:
    """Forecast each group's result for ``months`` months, from the entries before ``first_month``.

    The output includes actual and prior-year results for comparison.
    """
    if first_month.day != 1 or months < 1:
        raise ValueError(
            "A forecast begins on the first of a month and covers at least one."
        )
    entries = open_books(spark, source).pnl_entries().dropna(subset=[GROUP_COLUMN])
    month_offset = F.months_between(
        calendar.month_start("posting_date"), F.lit(first_month)
    ).cast("int")
    # Bucket amounts on a log2 scale, which is precise enough for outlier detection.
    amount_bucket = F.ceil(F.log2(F.abs("amount")))
    buckets = checkpoint(
        entries.groupBy(
            GROUP_COLUMN, month_offset.alias("step"), amount_bucket.alias("band")
        ).agg(
            money.result().alias("result"),
            F.count("amount").alias("entries"),
            (-F.sum(F.signum("amount"))).alias("net_signs"),
        )
    )
    series = checkpoint(_build_monthly_series(buckets.filter("step < 0"), months))
    forecasts = _with_forecast(_with_trend(series)).filter("step >= 0")

    actuals = buckets.groupBy(GROUP_COLUMN, "step").agg(
        money.sum_amount("result").alias("actual")
    )
    prior_year = actuals.selectExpr(
        GROUP_COLUMN, "step + 12 as step", "actual as prior"
    )
    return lookup(
        lookup(forecasts, actuals, [GROUP_COLUMN, "step"]),
        prior_year,
        [GROUP_COLUMN, "step"],
    ).select(
        GROUP_COLUMN,
        calendar.year_month(F.add_months(F.lit(first_month), F.col("step"))).alias(
            "year_month"
        ),
        money.as_total("actual").alias("actual_amount"),
        money.as_total("prior").alias("prior_year_amount"),
        F.round("forecast", 2).alias("forecast_amount"),
    )


def _build_monthly_series(buckets: DataFrame, months: int) -> DataFrame:
    """Return one row per group and ``step``, with the outlier-capped result as ``observed``.

    ``step`` is the offset from the first forecast month; ``observed`` is null for ``step >= 0``.
    """
    window = Window.partitionBy(GROUP_COLUMN)
    reaches_p99 = F.sum("entries").over(window.orderBy("band")) >= 0.99 * F.sum(
        "entries"
    ).over(window)
    p99_amount = F.pow(2, F.min(F.when(F.col("covered"), F.col("band"))).over(window))
    with_limits = buckets.withColumn("covered", reaches_p99).withColumn(
        "limit", p99_amount * _OUTLIER_FACTOR
    )
    capped = with_limits.selectExpr(
        GROUP_COLUMN,
        "step",
        "if(pow(2, band) > limit, net_signs * limit, double(result)) as observed",
    )
    month_spine = (
        buckets.groupBy(GROUP_COLUMN)
        .agg(F.min("step").alias("since"))
        .selectExpr(
            GROUP_COLUMN,
            f"explode(sequence(since, {months - 1})) as step",
            "0D as observed",
        )
    )
    grouped = capped.unionByName(month_spine).groupBy(GROUP_COLUMN, "step")
    return grouped.agg(F.when(F.col("step") < 0, F.sum("observed")).alias("observed"))


def _with_trend(series: DataFrame) -> DataFrame:
    """Add a linear ``trend``, normalized to 1 at the midpoint of the group's history.

    Growth is measured year over year, which cancels out seasonality.
    """
    window = Window.partitionBy(GROUP_COLUMN)
    observed = F.col("observed")
    yoy_change = observed - F.lag(observed, 12).over(window.orderBy("step"))
    changes = series.withColumn(
        "change", F.try_divide(yoy_change, F.avg(observed).over(window))
    )
    sampling_variance = F.try_divide(
        F.variance("change").over(window), F.count("change").over(window)
    )
    with_growth = changes.withColumns(
        {
            "growth": F.avg("change").over(window),
            "weight": 1 / (sampling_variance + _GROWTH_STDDEV**2),
        }
    )
    group_growth = with_growth.filter("step = 0")
    pooled_growth = (
        group_growth.selectExpr("sum(growth * weight) / sum(weight)").first()[0] or 0
    )

    group_effect = (
        (F.col("growth") - pooled_growth) * F.col("weight") * _GROWTH_STDDEV**2
    )
    years = (F.col("step") - (F.min("step").over(window) - 1) / 2) / 12
    trend = F.greatest(
        1 + (pooled_growth + F.zeroifnull(group_effect)) * years, F.lit(_TREND_FLOOR)
    )
    return with_growth.select(GROUP_COLUMN, "step", observed, trend.alias("trend"))


def _with_forecast(series: DataFrame) -> DataFrame:
    """Add ``forecast``, computed as trend * (level + annual harmonic + month-of-year effect)."""
    group_window = Window.partitionBy(GROUP_COLUMN)
    month_window = Window.partitionBy(GROUP_COLUMN, F.pmod("step", F.lit(12)))
    detrended = F.col("observed") / F.col("trend")
    centered = series.withColumns(
        {
            "level": F.avg(detrended).over(group_window),
            "swing": detrended - F.avg(detrended).over(group_window),
            "scatter": F.variance(detrended).over(month_window),
            "known": F.count(detrended).over(group_window),
        }
    )
    angle = F.col("step") * math.tau / 12
    cosine, sine = (
        2 * F.avg(F.col("swing") * basis).over(group_window) * basis
        for basis in (F.cos(angle), F.sin(angle))
    )
    with_harmonic = centered.withColumn("wave", cosine + sine)
    components = with_harmonic.withColumn(
        "quirk", F.avg(F.col("swing") - F.col("wave")).over(month_window)
    )

    def shrink_component(component: str, num_params: int) -> Column:
        """Shrink a component toward zero by the share of its variance attributable to noise."""
        noise_variance = (
            F.avg("scatter").over(group_window) * num_params / F.col("known")
        )
        signal_fraction = 1 - F.try_divide(
            noise_variance, F.avg(F.col(component) ** 2).over(group_window)
        )
        return F.zeroifnull(component) * F.greatest(signal_fraction, F.lit(0.0))

    seasonal_level = (
        F.col("level") + shrink_component("wave", 2) + shrink_component("quirk", 9)
    )
    return components.withColumn("forecast", F.col("trend") * seasonal_level)

"""Monthly series: period-over-period change, compounding, gaps.

Every operator takes optional series keys. Windows partition by them, so
many series run in parallel; a single monthly series is one small
partition (a few hundred rows per series for decades of data).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def month_index(year_month: str = "year_month"):
    """``YYYY-MM`` text as a month number (year * 12 + month - 1)."""
    ym = F.col(year_month)
    return F.substring(ym, 1, 4).try_cast("int") * 12 + F.substring(ym, 6, 2).try_cast("int") - 1


def _pct_change(value: str, base) -> F.Column:
    return F.when(base != 0, (F.col(value) / base - 1) * 100)


def period_change(series: DataFrame, value: str = "cpi_value", order: str = "year_month",
                  partition_by: Sequence[str] = (), periods: int = 12,
                  out: str = "yoy_pct_change") -> DataFrame:
    """Percent change against the row ``periods`` rows earlier in ``order``.

    Rows, not calendar months: a missing month shifts the baseline. The
    first ``periods`` rows, and rows whose baseline is 0 or NULL, get NULL.
    """
    w = Window.partitionBy(*partition_by).orderBy(order)
    return series.withColumn(out, _pct_change(value, F.lag(value, periods).over(w)))


def period_change_calendar(series: DataFrame, value: str = "cpi_value", order: str = "year_month",
                           partition_by: Sequence[str] = (), months: int = 12,
                           out: str = "yoy_pct_change") -> DataFrame:
    """Percent change against the same month ``months`` calendar months earlier.

    NULL when that month is absent or its value is 0 or NULL; a gap never
    shifts another month's baseline. The frame is a range over the month
    number, so it holds exactly the row of the baseline month, if any.
    """
    w = (Window.partitionBy(*partition_by).orderBy(month_index(order))
         .rangeBetween(-months, -months))
    return series.withColumn(out, _pct_change(value, F.first(value).over(w)))


def growth_rates(series: DataFrame, value: str = "cpi_value", order: str = "year_month",
                 partition_by: Sequence[str] = (), out: str = "rate") -> DataFrame:
    """Rate of each row against the previous row; the first row of a series is left out, and a level of zero gives NULL."""
    w = Window.partitionBy(*partition_by).orderBy(order)
    prev = F.lag(value, 1).over(w)
    return (series.withColumn("_prev", prev)
                  .filter(F.col("_prev").isNotNull())
                  .withColumn(out, F.try_divide(F.col(value), F.col("_prev")) - 1)
                  .drop("_prev"))


def compound_index(rates: DataFrame, rate: str = "rate", order: str = "year_month",
                   partition_by: Sequence[str] = (), base: float = 100.0,
                   out: str = "index_value", places: int = 3) -> DataFrame:
    """``base * product(1 + rate)`` over each series up to and including the row.

    The running product is kept at full precision and rounded half up to
    ``places`` only on output; series never mix.
    """
    w = (Window.partitionBy(*partition_by).orderBy(order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    level = F.lit(float(base)) * F.product(1 + F.col(rate)).over(w)
    return rates.withColumn(out, F.round(level, places))


def missing_months(series: DataFrame, order: str = "year_month") -> DataFrame:
    """Calendar months strictly between a series' first and last month that have no row.

    The candidate months come from one ``sequence`` over the series' span,
    so their number is bounded by the calendar, not by the data.
    """
    present = series.select(order).filter(F.col(order).isNotNull()).distinct()
    first_of = F.concat(F.col(order), F.lit("-01")).try_cast("date")
    span = present.agg(F.min(first_of).alias("lo"), F.max(first_of).alias("hi"))
    between = F.filter(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH")),
                       lambda d: (d > F.col("lo")) & (d < F.col("hi")))
    candidates = (span.filter(F.col("lo").isNotNull())
                      .select(F.explode(between).alias("d"))
                      .select(F.date_format("d", "yyyy-MM").alias(order)))
    return candidates.join(present, order, "left_anti")

"""Price-index API responses to monthly series.

Each response row carries ``payload.observations``, an array of
``{date, value}`` where ``value`` is decimal text or ``.`` for a missing
observation. Flattening is a generator (``inline``) over the array, so it
runs per row with no shuffle; choosing the latest fetch per month is a
partial aggregate (``max_by``), which stays cheap however many responses
repeat a month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MISSING = "."


def flatten_observations(responses: DataFrame) -> DataFrame:
    """One row per observation whose value is not exactly ``.``.

    A NULL payload, NULL array or empty array gives no rows; repeated
    response rows each contribute. ``year_month`` is the first 7 characters
    of ``date``; ``cpi_value`` is the value as a number, NULL if it is not one.
    """
    obs = responses.select(
        "series_id", "fetched_at",
        F.inline(F.col("payload.observations")),
    )
    # A NULL array element is no observation.
    obs = obs.filter(F.col("date").isNotNull() | F.col("value").isNotNull())
    obs = obs.filter(~F.col("value").eqNullSafe(F.lit(MISSING)))
    return obs.select(
        "series_id",
        "fetched_at",
        F.substring("date", 1, 7).alias("year_month"),
        F.col("value").try_cast("double").alias("cpi_value"),
    )


def latest_series(responses: DataFrame, series: str) -> DataFrame:
    """Monthly staged series of one index: the latest fetch holding a value wins per month.

    Months absent from every response give no row; nothing is filled in.
    Identical repeated responses agree, so they count once.
    """
    obs = flatten_observations(responses.filter(F.col("series_id") == F.lit(series)))
    obs = obs.filter(F.col("cpi_value").isNotNull() & F.col("year_month").isNotNull())
    return (obs.groupBy("year_month")
               .agg(F.max_by("cpi_value", "fetched_at").alias("cpi_value")))


def latest_by_series(responses: DataFrame) -> DataFrame:
    """:func:`latest_series` for every series at once: ``(series_id, year_month, cpi_value)``."""
    obs = flatten_observations(responses)
    obs = obs.filter(F.col("cpi_value").isNotNull() & F.col("year_month").isNotNull())
    return (obs.groupBy("series_id", "year_month")
               .agg(F.max_by("cpi_value", "fetched_at").alias("cpi_value")))

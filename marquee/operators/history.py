"""What was known when: versions of each movie over the daily runs, and ratings up to a run's cut-off.

Both order the rows of one movie by run. A movie has at most one row per run,
so these windows stay small however large the catalogue is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.cleaning import CLEAN_COLUMNS, apply_value_rules, dedupe_by_key, require_columns

VALUES = CLEAN_COLUMNS[1:]
BEFORE_ALL = -(1 << 63)


def clean_runs(catalog: DataFrame) -> DataFrame:
    """Every run of the catalogue, cleaned by itself in one pass; rows without a run are left out."""
    kept = require_columns(dedupe_by_key(catalog.where("batch_id is not null"), ("batch_id", "movie_id")))
    return apply_value_rules(kept).select("batch_id", *CLEAN_COLUMNS)


def movie_versions(runs: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """One row per version of a movie, numbered from 1, with the runs that started and ended it.

    ``runs`` holds cleaned rows with their ``batch_id``. A movie gets a version
    when a run changes any of its values; nulls equal each other, and so do
    NaNs. With ``history``, an earlier result, later runs continue it: only
    current versions are compared, and applying the last run again changes
    nothing.
    """
    rows = runs.select("movie_id", F.lit(None).cast("int").alias("version"), *VALUES, F.col("batch_id").alias("valid_from"))
    if history is not None:
        rows = rows.unionByName(history.where("valid_to is null").drop("valid_to"))
    by_run = Window.partitionBy("movie_id").orderBy("valid_from", F.col("version").asc_nulls_last())
    values = F.struct(*VALUES)
    starts = (rows.withColumn("_first", F.row_number().over(by_run) == 1)
              .withColumn("_same", values.eqNullSafe(F.lag(values).over(by_run)))
              .withColumn("_base", F.first("version").over(by_run))
              .where("_first or not _same"))
    versions = starts.select(
        "movie_id", (F.coalesce("_base", F.lit(1)) + F.row_number().over(by_run) - 1).cast("int").alias("version"),
        *VALUES, "valid_from", F.lead("valid_from").over(by_run).alias("valid_to"))
    return versions if history is None else history.where("valid_to is not null").unionByName(versions)


def ratings_known_at_run(catalog: DataFrame, ratings: DataFrame, feed: DataFrame) -> DataFrame:
    """Each run's movies with the mean and count of the ratings that had arrived when its extract began.

    All of ``ratings`` had arrived before the first run. A rating of ``feed``
    counts from the first run whose extract began at or after ``arrived_at``.
    Movies without any known row have null in both columns; if all known ratings
    are null, the count is 0.
    """
    begun = (catalog.where("batch_id is not null").groupBy("batch_id")
             .agg(F.coalesce(F.unix_micros(F.min("extracted_at")), F.lit(BEFORE_ALL)).alias("at")))
    cutoffs = sorted({r["at"] for r in begun.collect()})  # one row per daily run
    known = F.array_min(F.filter(F.array(*map(F.lit, cutoffs)).cast("array<bigint>"), lambda at: at >= F.unix_micros("arrived_at")))
    events = (ratings.select("movie_id", "rating", F.lit(BEFORE_ALL).alias("at"))
              .unionByName(feed.select("movie_id", "rating", known.alias("at")).where("at is not null"))
              .where("movie_id is not null").groupBy("movie_id", "at")
              .agg(F.count("*").alias("n_rows"), F.count("rating").alias("n"), F.sum("rating").alias("total")))
    movies = clean_runs(catalog).select("batch_id", "movie_id").join(begun, "batch_id")
    so_far = Window.partitionBy("movie_id").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (movies.unionByName(events, allowMissingColumns=True)
            .select("batch_id", "movie_id", (F.sum("total").over(so_far) / F.nullif(F.sum("n").over(so_far), F.lit(0))).alias("avg_rating"),
                    F.sum("n").over(so_far).alias("rating_count"))
            .where("batch_id is not null"))

"""Read the raw input tables with their declared schemas.

The source folder holds one Parquet dataset per table (``<name>.parquet``).
Filters on ``batch_id`` and column selections reach the Parquet scan, so a
one-run job reads only that run's row groups and the columns it uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.schemas import RAW


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One raw table, read with its declared schema (no inference pass)."""
    return spark.read.schema(RAW[name]).parquet(table_path(source_dir, name))


def read_movies(spark: SparkSession, source_dir: str, batch: str | None = None) -> DataFrame:
    """Catalogue records, optionally only those landed by one run."""
    movies = read_table(spark, source_dir, "movies_metadata")
    if batch is not None:
        movies = movies.filter(F.col("batch_id") == F.lit(batch))
    return movies


def read_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "ratings")


def read_rating_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "rating_feed")


def read_observations(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "cpi_observations")


def read_validation_log(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "validation_log")


def batch_ids(movies: DataFrame) -> list[str]:
    """Distinct run ids of a catalogue, ascending (one value per daily run)."""
    rows = movies.select("batch_id").distinct().orderBy("batch_id").collect()
    return [r["batch_id"] for r in rows if r["batch_id"] is not None]

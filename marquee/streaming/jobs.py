"""Named streaming jobs over the raw tables folder (each table file is a landed file)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.relational import rating_summary
from marquee.plans import transform
from marquee.plans.repair import take_out
from marquee.plans.warehouse import LoadRejected, Warehouse, load_batch
from marquee.plans.workspace import new_run_dir
from marquee.schemas import MOVIES_METADATA, RATING_FEED, RATINGS
from marquee.sources import tables
from marquee.streaming import feeds


def _ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    return feeds.table_stream(spark, source_dir, "ratings", RATINGS)


def ratings_stream_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream-summary")
    feeds.rating_summary_stream(_ratings(spark, source_dir), f"{run}/sink", f"{run}/checkpoint")
    return feeds.rating_summary_table(spark, f"{run}/sink")


def ratings_stream_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream-daily")
    feeds.daily_ratings_stream(_ratings(spark, source_dir), f"{run}/sink", f"{run}/checkpoint")
    return feeds.daily_ratings_table(spark, f"{run}/sink")


def ratings_stream_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream-dedup")
    feeds.dedup_ratings_stream(_ratings(spark, source_dir), f"{run}/sink", f"{run}/checkpoint")
    return feeds.dedup_ratings_table(spark, f"{run}/sink")


def rating_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """How ratings that arrived late changed each day's figures."""
    run = new_run_dir(spark, "stream-restatements")
    feeds.restatement_stream(feeds.table_stream(spark, source_dir, "rating_feed", RATING_FEED), f"{run}/sink", f"{run}/checkpoint")
    return feeds.restatement_table(spark, f"{run}/sink", tables.read_ratings(spark, source_dir))


def daily_top_movies(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten most rated movies of each day, over the history and the feed after it."""
    run = new_run_dir(spark, "stream-charts")
    feed = feeds.table_stream(spark, source_dir, "rating_feed", RATING_FEED).drop("arrived_at")
    feeds.top_movies_stream(_ratings(spark, source_dir).unionByName(feed), run, f"{run}/checkpoint")
    return feeds.top_movies_table(spark, run)


def apply_catalog_stream(spark: SparkSession, catalog: DataFrame, ratings: DataFrame, observations: DataFrame,
                         warehouse: Warehouse, work_dir: str, checkpoint: str,
                         timeout_s: int | None = None) -> Warehouse:
    """Apply every catalogue run that has landed in ``catalog`` (a stream) to ``warehouse``, in run order.

    Each run is transformed and loaded with the warehouse rules. A run that is
    rejected leaves nothing in the warehouse, even if files of it that came
    earlier had been loaded. The warehouse keeps a mark of each run's rows, so a
    run is loaded again only if more of it has landed, also after a crash between
    the load and the stream's checkpoint.
    """
    summary = rating_summary(ratings).checkpoint()

    def apply_unit(rows: DataFrame, unit: str) -> None:
        rows = rows.checkpoint()
        n, total = rows.agg(F.count("*"), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))).first()
        mark = f"{n}:{total}"
        if warehouse.state().marks.get(unit) == mark:
            return
        staged, _ = transform.run_transform(rows, ratings, observations, new_run_dir(spark, f"staging-{unit}"),
                                            summary=summary)
        try:
            load_batch(warehouse, staged, unit, transform.load_time_of(rows), mark=mark)
        except LoadRejected:
            take_out(warehouse, unit)

    feeds.catalog_upsert_stream(catalog, apply_unit, f"{work_dir}/landed", checkpoint, timeout_s)
    return warehouse


def catalog_stream_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """The movie dimension after applying every landed catalogue run as it arrives."""
    run = new_run_dir(spark, "stream-catalog")
    warehouse = Warehouse(spark, f"{run}/warehouse")
    catalog = feeds.table_stream(spark, source_dir, "movies_metadata", MOVIES_METADATA)
    apply_catalog_stream(spark, catalog, tables.read_ratings(spark, source_dir),
                         tables.read_observations(spark, source_dir), warehouse, run, f"{run}/checkpoint")
    return warehouse.state().table("dim_movie")

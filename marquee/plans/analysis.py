"""Named jobs over several runs and beyond the warehouse: history, recommendations and estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import cleaning, estimates, history, recommend, relational, reports
from marquee.plans import refresh, repair, transform
from marquee.plans.rating_sums import BEFORE_FEED, RatingSums
from marquee.plans.warehouse import FACTS, Warehouse, WarehouseState
from marquee.plans.workspace import new_run_dir
from marquee.sources import tables

FIRST_RUN = "run_2024-03-01"


def movie_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of each movie over all runs."""
    return history.movie_versions(history.clean_runs(tables.read_movies(spark, source_dir)))


def ratings_known_at_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each run's movies with the rating figures that the run could know."""
    return history.ratings_known_at_run(tables.read_movies(spark, source_dir), tables.read_ratings(spark, source_dir),
                                        tables.read_rating_feed(spark, source_dir))


def recommend_movies(spark: SparkSession, source_dir: str, batch: str = FIRST_RUN) -> DataFrame:
    """Ten unseen movies for every user."""
    movies = cleaning.clean_catalog(tables.read_movies(spark, source_dir, batch))
    return recommend.recommend_movies(movies, tables.read_ratings(spark, source_dir))


def revenue_estimates(spark: SparkSession, source_dir: str, batch: str = FIRST_RUN, model_dir: str | None = None) -> DataFrame:
    """Every movie's estimated revenue; the model is saved for later runs."""
    summary = relational.rating_summary(tables.read_ratings(spark, source_dir))
    movies = transform.enriched_movies(tables.read_movies(spark, source_dir, batch), summary)
    model = estimates.fit_revenue(movies)
    model.save(spark, model_dir or f"{new_run_dir(spark, 'revenue')}/model")
    return estimates.revenue_estimates(movies, model)


def publish_dashboard(state: WarehouseState, folder: str) -> DataFrame:
    """Publish the reports of a warehouse in ``folder``; returns the facts they rest on, one per movie.

    Of a movie's facts the one with the greatest batch id counts. The warehouse
    keeps the others.
    """
    facts = reports.latest_facts(state.table(FACTS), ["load_batch_id"])
    dims = [state.table(n) for n in ("dim_movie", "dim_movie_genre", "dim_genre", "dim_date", "dim_cpi")]
    reports.publish_reports(facts, *dims, folder)
    return reports.dashboard_facts(facts, state.table("dim_movie"), state.table("dim_date"))


def dashboard_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load every run and publish the reports."""
    movies, run = tables.read_movies(spark, source_dir), new_run_dir(spark, "dashboard")
    state, _ = refresh.load_runs(spark, movies, tables.read_ratings(spark, source_dir), tables.read_observations(spark, source_dir),
                                 tables.batch_ids(movies), run, Warehouse(spark, f"{run}/warehouse"))
    return publish_dashboard(state, f"{run}/reports")


def _load(spark: SparkSession, source_dir: str, warehouse: Warehouse, batches: list[str], work_dir: str,
          summary: DataFrame | None = None) -> WarehouseState:
    state, _ = refresh.load_runs(spark, tables.read_movies(spark, source_dir), tables.read_ratings(spark, source_dir),
                                 tables.read_observations(spark, source_dir), batches, work_dir, warehouse, summary=summary)
    return state


def load_with_quarantine(spark: SparkSession, source_dir: str, batch: str = "run_2024-03-06") -> DataFrame:
    """Every movie of a run loaded on top of the earlier ones, with the limits it breaks and its facts."""
    movies, run = tables.read_movies(spark, source_dir), new_run_dir(spark, "quarantine")
    warehouse, ratings = Warehouse(spark, f"{run}/warehouse"), tables.read_ratings(spark, source_dir)
    summary = relational.rating_summary(ratings).checkpoint()
    _load(spark, source_dir, warehouse, [b for b in tables.batch_ids(movies) if b < batch], run, summary)
    rows = movies.where(F.col("batch_id") == batch)
    staged, _ = transform.run_transform(rows, ratings, tables.read_observations(spark, source_dir), f"{run}/staging", summary=summary)
    state, judged = repair.load_with_quarantine(warehouse, staged, batch, transform.load_time_of(rows))
    loaded = (state.facts_of(batch).join(state.table("dim_movie").select("movie_key", "movie_id"), "movie_key")
              .groupBy("movie_id").agg(F.count("*").alias("fact_rows")))
    return judged.join(loaded, "movie_id", "left").select("movie_id", "breaches", F.coalesce("fact_rows", F.lit(0)).alias("fact_rows"))


def repair_run_history(spark: SparkSession, source_dir: str, faulty: str = "run_2024-03-04", missed: str = "run_2024-03-02") -> DataFrame:
    """The movies after loading all runs but one, then that one late, and taking a faulty one out."""
    run = new_run_dir(spark, "repair")
    warehouse = Warehouse(spark, f"{run}/warehouse")
    runs = tables.batch_ids(tables.read_movies(spark, source_dir))
    _load(spark, source_dir, warehouse, [b for b in runs if b != missed], f"{run}/first")
    _load(spark, source_dir, warehouse, [missed], f"{run}/late")
    return reports.movie_overview(repair.take_out(warehouse, faulty).all_tables())


def revenue_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each run moved the revenue of each genre."""
    run = new_run_dir(spark, "restatements")
    state = _load(spark, source_dir, Warehouse(spark, f"{run}/warehouse"), tables.batch_ids(tables.read_movies(spark, source_dir)), run)
    return reports.revenue_restatements(state.table(FACTS), state.table("dim_movie"), state.delivered("delivered_movies"))


def daily_rating_sums(spark: SparkSession, source_dir: str) -> DataFrame:
    """The rating figures of every run's movies, from stored sums that each run only adds its new ratings to."""
    catalog, feed, run = tables.read_movies(spark, source_dir), tables.read_rating_feed(spark, source_dir), new_run_dir(spark, "sums")
    sums = RatingSums(spark, f"{run}/sums").add(tables.read_ratings(spark, source_dir), BEFORE_FEED)
    began = catalog.where("batch_id is not null").groupBy("batch_id").agg(F.min("extracted_at").alias("at")).orderBy("at", "batch_id").collect()
    for batch, at in began:
        movies = cleaning.clean_catalog(catalog.where(F.col("batch_id") == batch)).select(F.lit(batch).alias("batch_id"), "movie_id")
        figures = relational.attach_ratings(movies, sums.add(feed, at, "arrived_at").summary())
        figures.select("batch_id", "movie_id", "avg_rating", "rating_count").write.mode("append").parquet(f"{run}/figures")
    return spark.read.parquet(f"{run}/figures")

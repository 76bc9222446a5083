"""Named jobs: each takes a session and the folder of raw tables and returns a DataFrame.

These bind the operators to the movie warehouse with its default run
(``run_2024-03-01``), price series and load times. Jobs that write take a
fresh folder under the session's checkpoint folder (see
:mod:`marquee.plans.workspace`). Default load and check times are data
derived: a run is loaded when its extract finished, its latest
``extracted_at``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import cleaning, clustering, merge, quality, relational, reports, timeseries
from marquee.operators.keys import append_keys
from marquee.plans import refresh, transform
from marquee.plans.warehouse import (
    FACTS, LoadRejected, Staged, Warehouse, WarehouseState, cpi_members, load_batch, month_members,
    narrow, plan_load, would_be_violations,
)
from marquee.plans.workspace import new_run_dir
from marquee.schemas import (
    CPI_SERIES, DIM_CPI, DIM_DATE, DIM_GENRE, DIM_MOVIE, ETL_VALIDATION_LOG, MOVIE_FACTS, MOVIE_GENRES, STAR_TABLES,
)
from marquee.sources import tables
from marquee.sources.csv_io import read_csv_text, write_csv
from marquee.sources.observations import flatten_observations, latest_series
from marquee.sources.parquet_io import read_parquet, write_parquet

FIRST_RUN = "run_2024-03-01"
SECOND_RUN = "run_2024-03-02"
SERIES = transform.DEFAULT_SERIES


# ------------------------------------------------------------------ helpers


def _batch(spark: SparkSession, source_dir: str, batch: str) -> DataFrame:
    return tables.read_movies(spark, source_dir, batch)


def _clean(spark: SparkSession, source_dir: str, batch: str) -> DataFrame:
    return cleaning.clean_catalog(_batch(spark, source_dir, batch))


def _enriched(spark: SparkSession, source_dir: str, batch: str) -> DataFrame:
    summary = relational.rating_summary(tables.read_ratings(spark, source_dir))
    return transform.enriched_movies(_batch(spark, source_dir, batch), summary)


def _cpi(spark: SparkSession, source_dir: str, series: str = SERIES) -> DataFrame:
    return latest_series(tables.read_observations(spark, source_dir), series)


def _loaded(spark: SparkSession, source_dir: str, batch: str = FIRST_RUN,
            load_time: datetime | None = None) -> WarehouseState:
    """An empty warehouse after loading one run."""
    run = new_run_dir(spark, "load")
    rows = _batch(spark, source_dir, batch)
    staged, _ = transform.run_transform(rows, tables.read_ratings(spark, source_dir),
                                        tables.read_observations(spark, source_dir), f"{run}/staging")
    return load_batch(Warehouse(spark, f"{run}/warehouse"), staged, batch,
                      load_time or transform.load_time_of(rows))


def _all_runs(spark: SparkSession, source_dir: str, batches: list[str] | None = None) -> WarehouseState:
    """An empty warehouse after loading ``batches`` (default every run) in ascending order."""
    movies = tables.read_movies(spark, source_dir)
    run = new_run_dir(spark, "runs")
    state, _ = refresh.load_runs(spark, movies, tables.read_ratings(spark, source_dir),
                                 tables.read_observations(spark, source_dir),
                                 batches or tables.batch_ids(movies), run, Warehouse(spark, f"{run}/warehouse"))
    return state


# ------------------------------------------------------ sources and sinks


def cpi_extract(spark: SparkSession, source_dir: str, series: str = SERIES) -> DataFrame:
    """Monthly staged price series (latest fetch per month), written as CSV and Parquet."""
    run = new_run_dir(spark, "cpi")
    cpi = _cpi(spark, source_dir, series)
    write_parquet(cpi, f"{run}/cpi")
    write_csv(cpi, f"{run}/cpi_csv")
    return read_parquet(spark, f"{run}/cpi", CPI_SERIES)


def json_observations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every non-missing observation of every response."""
    return flatten_observations(tables.read_observations(spark, source_dir))


def csv_sink(spark: SparkSession, source_dir: str, series: str = SERIES) -> DataFrame:
    """The staged series written as headed CSV (replacing earlier output), read back as text."""
    target = f"{new_run_dir(spark, 'csv')}/cpi_csv"
    write_csv(_cpi(spark, source_dir, series), target)
    return read_csv_text(spark, target, ["year_month", "cpi_value"])


def parquet_round_trip(spark: SparkSession, source_dir: str, batch: str = FIRST_RUN) -> DataFrame:
    """Staged movie facts written as Parquet (replacing earlier output) and read back."""
    facts = transform.movie_facts(_batch(spark, source_dir, batch), tables.read_ratings(spark, source_dir)).movie_facts
    target = f"{new_run_dir(spark, 'parquet')}/movie_facts"
    write_parquet(facts, target)
    back = read_parquet(spark, target, MOVIE_FACTS)
    return back.select("movie_id", "title", "release_date", "avg_rating", "rating_count", "roi",
                       "year_month", "rating_cluster")


# ------------------------------------------------------------- cleaning


def dedupe_by_key(spark: SparkSession, source_dir: str, batch: str = FIRST_RUN) -> DataFrame:
    return cleaning.dedupe_by_key(_batch(spark, source_dir, batch))


def require_columns(spark: SparkSession, source_dir: str, batch: str = FIRST_RUN) -> DataFrame:
    return (cleaning.require_columns(_batch(spark, source_dir, batch))
            .select("movie_id", "title", "release_date", "batch_id", "extracted_at"))


def parse_date(spark: SparkSession, source_dir: str) -> DataFrame:
    from marquee.functions import parse_date as parse
    movies = tables.read_movies(spark, source_dir)
    return movies.select("movie_id", "batch_id", "release_date", parse("release_date").alias("parsed"))


def null_below_floor(spark: SparkSession, source_dir: str) -> DataFrame:
    from marquee.functions import keep_above
    movies = tables.read_movies(spark, source_dir)
    return movies.select("movie_id", "batch_id", "extracted_at",
                         keep_above("budget", cleaning.MONEY_FLOOR).alias("budget"),
                         keep_above("revenue", cleaning.MONEY_FLOOR).alias("revenue"))


def null_outside_range(spark: SparkSession, source_dir: str) -> DataFrame:
    from marquee.functions import keep_between
    movies = tables.read_movies(spark, source_dir)
    return movies.select("movie_id", "batch_id", "extracted_at",
                         keep_between("runtime", *cleaning.RUNTIME_RANGE).alias("runtime"))


def clean_catalog(spark: SparkSession, source_dir: str, batch: str = FIRST_RUN) -> DataFrame:
    return _clean(spark, source_dir, batch)


def rejected_catalog_rows(spark: SparkSession, source_dir: str, batch: str = FIRST_RUN) -> DataFrame:
    """Removed catalogue rows with their reason, written to a quarantine table and read back."""
    rejected = cleaning.rejected_catalog_rows(_batch(spark, source_dir, batch))
    target = f"{new_run_dir(spark, 'quarantine')}/quarantine"
    write_parquet(rejected, target)
    return (spark.read.parquet(target)
                 .select("movie_id", "title", "batch_id", "extracted_at", "reason"))


def roi(spark: SparkSession, source_dir: str, batch: str = FIRST_RUN) -> DataFrame:
    from marquee.functions import return_on_investment
    clean = _clean(spark, source_dir, batch)
    return clean.select("movie_id", "budget", "revenue", return_on_investment("revenue", "budget").alias("roi"))


def conform_schema(spark: SparkSession, source_dir: str, batch: str = FIRST_RUN) -> DataFrame:
    return cleaning.conform_movies(_clean(spark, source_dir, batch))


def movie_genres(spark: SparkSession, source_dir: str, batch: str = FIRST_RUN) -> DataFrame:
    """Genre parts of one run's cleaned movies, written as staged Parquet and read back."""
    genres = cleaning.explode_tags(_clean(spark, source_dir, batch))
    target = f"{new_run_dir(spark, 'genres')}/movie_genres"
    write_parquet(genres, target)
    return read_parquet(spark, target, MOVIE_GENRES)


# ------------------------------------------------ aggregates and joins


def rating_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return relational.rating_summary(tables.read_ratings(spark, source_dir))


def enrich_left(spark: SparkSession, source_dir: str, batch: str = FIRST_RUN) -> DataFrame:
    summary = relational.rating_summary(tables.read_ratings(spark, source_dir))
    return (relational.enrich_left(_clean(spark, source_dir, batch), summary)
            .select("movie_id", "title", "popularity", "avg_rating", "rating_count"))


def distinct_members(spark: SparkSession, source_dir: str, batch: str = FIRST_RUN) -> DataFrame:
    clean = _clean(spark, source_dir, batch)
    months = relational.add_roi_and_month(clean)
    return relational.distinct_members(months, cleaning.explode_tags(clean))


def stage_counts(spark: SparkSession, source_dir: str, batch: str = FIRST_RUN) -> DataFrame:
    """Row counts of the three staged tables the transform writes for one run."""
    run = new_run_dir(spark, "stage")
    staged, _ = transform.run_transform(_batch(spark, source_dir, batch), tables.read_ratings(spark, source_dir),
                                        tables.read_observations(spark, source_dir), f"{run}/staging")
    return transform.staged_counts(staged)


def movie_facts(spark: SparkSession, source_dir: str, batch: str = FIRST_RUN) -> DataFrame:
    """The daily transform of one run, staged as Parquet and read back."""
    run = new_run_dir(spark, "facts")
    staged, _ = transform.run_transform(_batch(spark, source_dir, batch), tables.read_ratings(spark, source_dir),
                                        tables.read_observations(spark, source_dir), f"{run}/staging")
    return staged.movie_facts


def resolve_bridge_keys(spark: SparkSession, source_dir: str, batch: str = FIRST_RUN) -> DataFrame:
    """The first load's bridge rows; they need the catalogue alone."""
    pairs = cleaning.explode_tags(_clean(spark, source_dir, batch))
    return relational.resolve_bridge_keys(pairs, dim_movie(spark, source_dir, batch), dim_genre(spark, source_dir, batch))


def resolve_fact_keys(spark: SparkSession, source_dir: str, batch: str = FIRST_RUN,
                      load_time: datetime | None = None) -> DataFrame:
    return _loaded(spark, source_dir, batch, load_time).facts_of(batch)


# ------------------------------------------------------------ time series


def period_change(spark: SparkSession, source_dir: str, series: str = SERIES) -> DataFrame:
    return timeseries.period_change(_cpi(spark, source_dir, series))


def period_change_calendar(spark: SparkSession, source_dir: str, series: str = SERIES) -> DataFrame:
    return timeseries.period_change_calendar(_cpi(spark, source_dir, series))


def cpi_missing_months(spark: SparkSession, source_dir: str, series: str = SERIES) -> DataFrame:
    return timeseries.missing_months(_cpi(spark, source_dir, series))


# ------------------------------------------------------------- clustering


def standardize(spark: SparkSession, source_dir: str, batch: str = FIRST_RUN) -> DataFrame:
    rows = clustering.feature_rows(_enriched(spark, source_dir, batch))
    return clustering.standardize(rows, clustering.fit_scaler(rows))


def kmeans_assign(spark: SparkSession, source_dir: str, batch: str = FIRST_RUN) -> DataFrame:
    z = standardize(spark, source_dir, batch)
    assigned, _ = clustering.kmeans_assign(z)
    return assigned.select("movie_id", "raw_cluster")


def rating_clusters(spark: SparkSession, source_dir: str, batch: str = FIRST_RUN) -> DataFrame:
    clusters, _ = clustering.rating_clusters(_enriched(spark, source_dir, batch))
    return clusters


def cluster_profile(spark: SparkSession, source_dir: str, batch: str = FIRST_RUN) -> DataFrame:
    facts = transform.movie_facts(_batch(spark, source_dir, batch), tables.read_ratings(spark, source_dir))
    return reports.cluster_profile(facts.movie_facts)


def cluster_score_batch(spark: SparkSession, source_dir: str, fit_batch: str = FIRST_RUN,
                        score_batch: str = SECOND_RUN) -> DataFrame:
    """Labels for a later run from a model fitted (and saved) on an earlier run, without refitting."""
    summary = relational.rating_summary(tables.read_ratings(spark, source_dir)).checkpoint()
    fitted = transform.enriched_movies(_batch(spark, source_dir, fit_batch), summary)
    _, model = clustering.rating_clusters(fitted)
    path = f"{new_run_dir(spark, 'model')}/cluster_model"
    model.save(spark, path)
    saved = clustering.ClusterModel.load(spark, path)
    return saved.assign(transform.enriched_movies(_batch(spark, source_dir, score_batch), summary))


# -------------------------------------------------------------- warehouse


def star_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Declare the empty warehouse in a new location; one row per declared column."""
    Warehouse(spark, f"{new_run_dir(spark, 'star')}/warehouse").create_empty()
    rows = [(name, i + 1, f.name, f.dataType.simpleString(), name in STAR_TABLES and f.name in spec.required,
             spec.lengths.get(f.name))
            for name, spec in STAR_TABLES.items() for i, f in enumerate(spec.schema.fields)]
    return spark.createDataFrame(
        rows, "table_name string, position int, column_name string, data_type string, required boolean, max_length int")


def dim_date(spark: SparkSession, source_dir: str, batch: str = FIRST_RUN) -> DataFrame:
    months = month_members(relational.add_roi_and_month(_clean(spark, source_dir, batch)))
    empty = spark.createDataFrame([], DIM_DATE.schema)
    return narrow(merge.insert_if_absent(empty, months, ["full_date"], "date_key"), DIM_DATE)


def dim_cpi(spark: SparkSession, source_dir: str, series: str = SERIES) -> DataFrame:
    empty = spark.createDataFrame([], DIM_CPI.schema)
    merged = merge.upsert(empty, cpi_members(_cpi(spark, source_dir, series), wide=False),
                          ["year_month"], "cpi_key", ["cpi_value", "yoy_pct_change"])
    return narrow(merged, DIM_CPI)


def dim_genre(spark: SparkSession, source_dir: str, batch: str = FIRST_RUN) -> DataFrame:
    genres = cleaning.explode_tags(_clean(spark, source_dir, batch)).select("genre_name")
    empty = spark.createDataFrame([], DIM_GENRE.schema)
    return narrow(merge.insert_if_absent(empty, genres, ["genre_name"], "genre_key"), DIM_GENRE)


def _dim_movie(spark: SparkSession, existing: DataFrame, source_dir: str, batch: str,
               load_time: datetime | None) -> DataFrame:
    rows = _batch(spark, source_dir, batch)
    when = load_time or transform.load_time_of(rows)
    incoming = cleaning.conform_movies(cleaning.clean_catalog(rows))
    from marquee.plans.warehouse import MOVIE_ATTRIBUTES
    merged = merge.upsert(existing, incoming, ["movie_id"], "movie_key", MOVIE_ATTRIBUTES,
                          created="created_at", load_time=when)
    return narrow(merged, DIM_MOVIE)


def dim_movie(spark: SparkSession, source_dir: str, batch: str = FIRST_RUN,
              load_time: datetime | None = None) -> DataFrame:
    return _dim_movie(spark, spark.createDataFrame([], DIM_MOVIE.schema), source_dir, batch, load_time)


def upsert(spark: SparkSession, source_dir: str, batch: str = SECOND_RUN,
           t1: datetime | None = None, t2: datetime | None = None) -> DataFrame:
    """The first run's movie dimension merged with a later run's records (type 1)."""
    first = dim_movie(spark, source_dir, FIRST_RUN, t1).checkpoint()
    merged = _dim_movie(spark, first, source_dir, batch, t2)
    return merged.select("movie_id", "movie_key", *[c for c in DIM_MOVIE.columns if c not in ("movie_id", "movie_key")])


def insert_if_absent(spark: SparkSession, source_dir: str) -> DataFrame:
    """The genre dimension of the first run, then every later run's new names, run by run."""
    movies = tables.read_movies(spark, source_dir)
    batches = tables.batch_ids(movies)
    genre = spark.createDataFrame([], "genre_key bigint, genre_name string, first_batch string")
    for b in [FIRST_RUN] + [x for x in batches if x > FIRST_RUN]:
        names = (cleaning.explode_tags(cleaning.clean_catalog(movies.filter(F.col("batch_id") == b)))
                 .select("genre_name", F.lit(b).alias("first_batch")))
        genre = merge.insert_if_absent(genre, names, ["genre_name"], "genre_key").checkpoint()
    return genre


def bridge_load(spark: SparkSession, source_dir: str, batch: str = SECOND_RUN) -> DataFrame:
    """Bridge links after loading the first run and then ``batch``, shown by natural keys."""
    state = _all_runs(spark, source_dir, [FIRST_RUN, batch])
    return (state.table("dim_movie_genre")
                 .join(state.table("dim_movie").select("movie_key", "movie_id"), "movie_key")
                 .join(state.table("dim_genre"), "genre_key")
                 .select("movie_id", "genre_name"))


def load_warehouse(spark: SparkSession, source_dir: str, batch: str = FIRST_RUN,
                   load_time: datetime | None = None) -> DataFrame:
    """Table sizes after loading one run into an empty warehouse."""
    return _loaded(spark, source_dir, batch, load_time).row_counts()


def batch_rerun(spark: SparkSession, source_dir: str, batch: str = FIRST_RUN, repeats: int = 3) -> DataFrame:
    """Table sizes after loading the same run ``repeats`` times into one warehouse."""
    run = new_run_dir(spark, "rerun")
    rows = _batch(spark, source_dir, batch)
    staged, _ = transform.run_transform(rows, tables.read_ratings(spark, source_dir),
                                        tables.read_observations(spark, source_dir), f"{run}/staging")
    warehouse = Warehouse(spark, f"{run}/warehouse")
    when = transform.load_time_of(rows)
    state = None
    for _ in range(repeats):
        state = load_batch(warehouse, staged, batch, when)
    return state.row_counts()


def fact_batch_replace(spark: SparkSession, source_dir: str) -> DataFrame:
    """Facts per batch after: first run, first run again, second run (step 3), empty first run (step 4)."""
    run = new_run_dir(spark, "replace")
    ratings = tables.read_ratings(spark, source_dir)
    obs = tables.read_observations(spark, source_dir)
    summary = relational.rating_summary(ratings).checkpoint()
    warehouse = Warehouse(spark, f"{run}/warehouse")
    staged = {}
    for b in (FIRST_RUN, SECOND_RUN):
        staged[b], _ = transform.run_transform(_batch(spark, source_dir, b), ratings, obs,
                                               f"{run}/staging/{b}", summary=summary)
    first_rows = _batch(spark, source_dir, FIRST_RUN)
    t1 = transform.load_time_of(first_rows)
    load_batch(warehouse, staged[FIRST_RUN], FIRST_RUN, t1)
    load_batch(warehouse, staged[FIRST_RUN], FIRST_RUN, t1)
    step3 = load_batch(warehouse, staged[SECOND_RUN], SECOND_RUN,
                       transform.load_time_of(_batch(spark, source_dir, SECOND_RUN)))
    s = staged[FIRST_RUN]
    empty = Staged(s.movie_facts.limit(0), s.movie_genres.limit(0), s.cpi)
    step4 = load_batch(warehouse, empty, FIRST_RUN, t1)

    def counts(state: WarehouseState, step: int) -> DataFrame:
        return (reports.fact_batch_inventory(state.table(FACTS))
                .select("load_batch_id", F.lit(step).alias("after_step"), "fact_rows"))
    return counts(step3, 3).unionByName(counts(step4, 4))


def constraint_violations(spark: SparkSession, source_dir: str, batch: str = "run_2024-03-06") -> DataFrame:
    """Breaches of the would-be state of loading ``batch`` on top of every earlier run, the check log included."""
    movies = tables.read_movies(spark, source_dir)
    earlier = [b for b in tables.batch_ids(movies) if b < batch]
    state = _all_runs(spark, source_dir, earlier)
    run = new_run_dir(spark, "violations")
    rows = movies.filter(F.col("batch_id") == batch)
    staged, _ = transform.run_transform(rows, tables.read_ratings(spark, source_dir),
                                        tables.read_observations(spark, source_dir), f"{run}/staging")
    would_be = plan_load(state, staged, batch, transform.load_time_of(rows))
    log = quality.table_violations(tables.read_validation_log(spark, source_dir), ETL_VALIDATION_LOG).select(*quality.VIOLATION_COLUMNS)
    return would_be_violations(would_be).unionByName(log)


def multi_batch_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The movie dimension after loading every run in order (rejected runs change nothing)."""
    return _all_runs(spark, source_dir).table("dim_movie")


def fact_batch_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.fact_batch_inventory(_all_runs(spark, source_dir).table(FACTS))


def fact_grain_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    state = _all_runs(spark, source_dir)
    return reports.fact_grain_violations(state.table(FACTS), state.table("dim_movie"))


# ---------------------------------------------------------------- checks


def _single(name: str):
    def job(spark: SparkSession, source_dir: str, batch: str = FIRST_RUN) -> DataFrame:
        state = _loaded(spark, source_dir, batch)
        return quality.single_check(name, state.table("dim_movie"), state.table(FACTS))
    job.__name__ = name
    job.__doc__ = f"The {name} check over the warehouse after loading one run."
    return job


def _catalogue_check(name: str):
    def job(spark: SparkSession, source_dir: str, batch: str = FIRST_RUN) -> DataFrame:
        return quality.single_check(name, dim_movie(spark, source_dir, batch))
    job.__name__ = name
    job.__doc__ = f"The {name} check over the movie dimension of one run; reads the catalogue alone."
    return job


row_count_min_threshold = _catalogue_check("row_count_min_threshold")
no_null_movie_titles = _catalogue_check("no_null_movie_titles")
fact_referential_integrity = _single("fact_referential_integrity")
revenue_non_negative = _single("revenue_non_negative")
rating_within_bounds = _single("rating_within_bounds")
cpi_coverage = _single("cpi_coverage")
duplicate_movie_ids = _catalogue_check("duplicate_movie_ids")


def _check_run(spark: SparkSession, source_dir: str, batch: str, run_time: datetime | None):
    run = new_run_dir(spark, "checks")
    rows = _batch(spark, source_dir, batch)
    when = transform.load_time_of(rows)
    state = _loaded(spark, source_dir, batch, when)
    log = refresh.CheckLog.starting_from(spark, f"{run}/log", tables.read_validation_log(spark, source_dir))
    checks = refresh.validation_run(state, batch, run_time or when, log, raise_on_failure=False)
    return checks, log


def validation_run(spark: SparkSession, source_dir: str, batch: str = FIRST_RUN,
                   run_time: datetime | None = None) -> DataFrame:
    """The seven checks after loading one run, appended to the check log.

    Returns the rows even when the verdict is FAILED; use
    :func:`marquee.plans.refresh.validation_run` to raise instead.
    """
    checks, _ = _check_run(spark, source_dir, batch, run_time)
    return checks.results.select("batch_id", "check_name", "status", "details")


def validation_verdict(spark: SparkSession, source_dir: str, batch: str = FIRST_RUN) -> DataFrame:
    checks, _ = _check_run(spark, source_dir, batch, None)
    return checks.verdict


def validation_log_append(spark: SparkSession, source_dir: str, batch: str = FIRST_RUN,
                          run_time: datetime | None = None) -> DataFrame:
    """The prior check history plus one new check run."""
    _, log = _check_run(spark, source_dir, batch, run_time)
    return log.read()


def daily_refresh(spark: SparkSession, source_dir: str, batch: str = FIRST_RUN,
                  run_time: datetime | None = None, warehouse_location: str | None = None,
                  log_location: str | None = None) -> DataFrame:
    """The scheduled run for one day; returns its check rows.

    Without locations, the warehouse starts empty and the log starts from
    the raw check history, both in a fresh folder. The FAILED verdict is
    reported in the rows rather than raised here.
    """
    run = new_run_dir(spark, "daily")
    warehouse = Warehouse(spark, warehouse_location or f"{run}/warehouse")
    if log_location is None:
        log = refresh.CheckLog.starting_from(spark, f"{run}/log", tables.read_validation_log(spark, source_dir))
    else:
        log = refresh.CheckLog(spark, log_location)
    result = refresh.daily_refresh(spark, tables.read_movies(spark, source_dir), tables.read_ratings(spark, source_dir),
                                   tables.read_observations(spark, source_dir), batch, f"{run}/staging",
                                   warehouse, log, run_time=run_time, raise_on_failure=False)
    return result.checks.results.select("batch_id", "check_name", "status", "details")


def check_status_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_history(tables.read_validation_log(spark, source_dir))


def latest_validation_report(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = relational.latest_batch_rows(tables.read_validation_log(spark, source_dir))
    return rows.orderBy(F.col("check_name").asc_nulls_last(), F.col("run_id").asc_nulls_last())


# --------------------------------------------------------------- reports


def genre_revenue(spark: SparkSession, source_dir: str, batch: str = FIRST_RUN) -> DataFrame:
    s = _loaded(spark, source_dir, batch)
    return reports.genre_revenue(s.table(FACTS), s.table("dim_movie_genre"), s.table("dim_genre"))


def genre_revenue_all_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _all_runs(spark, source_dir)
    return reports.genre_revenue(s.table(FACTS), s.table("dim_movie_genre"), s.table("dim_genre"))


def genre_revenue_trend(spark: SparkSession, source_dir: str, batch: str = FIRST_RUN) -> DataFrame:
    s = _loaded(spark, source_dir, batch)
    return reports.genre_revenue_trend(s.table(FACTS), s.table("dim_movie_genre"), s.table("dim_genre"),
                                       s.table("dim_date"))


def genre_rating_trend(spark: SparkSession, source_dir: str, batch: str = FIRST_RUN) -> DataFrame:
    s = _loaded(spark, source_dir, batch)
    return reports.genre_rating_trend(s.table(FACTS), s.table("dim_movie_genre"), s.table("dim_genre"),
                                      s.table("dim_date"))


def approx_genre_movie_count(spark: SparkSession, source_dir: str, batch: str = FIRST_RUN) -> DataFrame:
    s = _loaded(spark, source_dir, batch)
    return reports.approx_genre_movie_count(s.table(FACTS), s.table("dim_movie_genre"), s.table("dim_genre"))


def genre_cluster_mix(spark: SparkSession, source_dir: str, batch: str = FIRST_RUN) -> DataFrame:
    s = _loaded(spark, source_dir, batch)
    return reports.genre_cluster_mix(s.table(FACTS), s.table("dim_movie_genre"), s.table("dim_genre"))


def top_rated_clusters(spark: SparkSession, source_dir: str, batch: str = FIRST_RUN) -> DataFrame:
    s = _loaded(spark, source_dir, batch)
    return reports.top_rated_clusters(s.table(FACTS), s.table("dim_movie"))


def _monthly(state: WarehouseState) -> DataFrame:
    return reports.cpi_vs_boxoffice(state.table(FACTS), state.table("dim_date"), state.table("dim_cpi"))


def cpi_vs_boxoffice(spark: SparkSession, source_dir: str, batch: str = FIRST_RUN) -> DataFrame:
    return _monthly(_loaded(spark, source_dir, batch))


def cpi_revenue_correlation(spark: SparkSession, source_dir: str, batch: str = FIRST_RUN) -> DataFrame:
    return reports.cpi_revenue_correlation(_monthly(_loaded(spark, source_dir, batch)))


def inflation_adjusted_revenue(spark: SparkSession, source_dir: str, batch: str = FIRST_RUN) -> DataFrame:
    s = _loaded(spark, source_dir, batch)
    return reports.inflation_adjusted_revenue(_monthly(s), s.table("dim_cpi"))


def approx_distinct_raters(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.approx_distinct_raters(tables.read_ratings(spark, source_dir))


def approx_median_rating(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.approx_median_rating(tables.read_ratings(spark, source_dir))

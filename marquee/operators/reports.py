"""Dashboard reports over the star schema.

Each report is a function of warehouse tables returning a DataFrame; they
can also be registered as temporary views. Distinct movie counts per genre
are two-level aggregates (genre and movie first), so a genre holding a
large share of the movies is combined on the map side rather than in one
task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions import cluster_label
from marquee.operators.relational import by_shuffle
from marquee.sources.parquet_io import write_parquet

# log2 of the HLL sketch size: about 0.8% relative error for large counts, while small counts
# stay in the sketch's sparse (coupon list) mode and are practically exact.
HLL_LG_K = 14
QUANTILE_ACCURACY = 10_000


def approx_distinct(col: str, lg_k: int = HLL_LG_K):
    """Approximate distinct count of a column as a mergeable DataSketches HLL sketch estimate."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))


def latest_facts(facts: DataFrame, newest: Sequence[str] = ("loaded_at", "load_batch_id")) -> DataFrame:
    """Each movie's facts from its most recent load batch only (one row per movie after daily reloads).

    Reports over a warehouse that keeps several batches count a movie once
    per batch; restricting to the latest batch of each movie restores the
    one-row-per-movie grain. The latest batch per movie is a partial
    ``max`` aggregate, joined back on the movie and batch. ``newest`` names the
    columns that order batches.
    """
    latest = (facts.groupBy("movie_key")
                   .agg(F.max(F.struct(*newest)).alias("_l"))
                   .select("movie_key", F.col("_l.load_batch_id").alias("load_batch_id")))
    return facts.join(by_shuffle(latest), ["movie_key", "load_batch_id"], "left_semi")


def choose_batches(facts: DataFrame, batches: str = "latest") -> DataFrame:
    """``latest``: each movie's latest batch; ``all``: every kept batch."""
    if batches == "all":
        return facts
    if batches == "latest":
        return latest_facts(facts)
    raise ValueError(f"batches must be 'latest' or 'all', not {batches!r}")


def genre_rows(facts: DataFrame, bridge: DataFrame, dim_genre: DataFrame) -> DataFrame:
    """Facts fanned out through the bridge to their genre names (one row per fact and genre)."""
    return (facts.join(by_shuffle(bridge), "movie_key")
                 .join(dim_genre.select("genre_key", "genre_name"), "genre_key"))


def _revenue_measures():
    return [
        F.count_distinct("movie_key").alias("movie_count"),
        F.sum("revenue_usd").alias("total_revenue"),
        F.avg(F.col("revenue_usd").cast("double")).alias("avg_revenue_per_movie"),
        F.avg(F.col("avg_rating").cast("double")).alias("avg_rating"),
    ]


def genre_revenue(facts: DataFrame, bridge: DataFrame, dim_genre: DataFrame) -> DataFrame:
    """Per genre, over facts with revenue: distinct movies, total and mean revenue, mean rating.

    A movie is credited with its full revenue under each of its genres.
    """
    rows = genre_rows(facts.filter(F.col("revenue_usd").isNotNull()), bridge, dim_genre)
    return rows.groupBy("genre_name").agg(*_revenue_measures())


def genre_revenue_trend(facts: DataFrame, bridge: DataFrame, dim_genre: DataFrame,
                        dim_date: DataFrame) -> DataFrame:
    """As :func:`genre_revenue`, per genre and release year; undated facts are left out."""
    dated = facts.filter(F.col("revenue_usd").isNotNull()).join(dim_date.select("date_key", "year"), "date_key")
    rows = genre_rows(dated, bridge, dim_genre)
    return rows.groupBy("genre_name", "year").agg(*_revenue_measures())


def genre_rating_trend(facts: DataFrame, bridge: DataFrame, dim_genre: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Rated movies and their mean stored rating per genre and release year, with or without revenue.

    Every movie weighs the same, however many ratings it has; undated facts are left out.
    """
    dated = facts.filter(F.col("avg_rating").isNotNull()).join(dim_date.select("date_key", "year"), "date_key")
    return genre_rows(dated, bridge, dim_genre).groupBy("genre_name", "year").agg(
        F.count_distinct("movie_key").alias("movie_count"), F.avg(F.col("avg_rating").cast("double")).alias("avg_rating"))


def approx_genre_movie_count(facts: DataFrame, bridge: DataFrame, dim_genre: DataFrame,
                             lg_k: int = HLL_LG_K) -> DataFrame:
    """Approximate distinct movies with revenue per genre (one HLL sketch per genre, merged map-side)."""
    rows = genre_rows(facts.filter(F.col("revenue_usd").isNotNull()), bridge, dim_genre)
    return rows.groupBy("genre_name").agg(approx_distinct("movie_key", lg_k).alias("movie_count"))


def top_rated_clusters(facts: DataFrame, dim_movie: DataFrame) -> DataFrame:
    """Every fact with its movie's title and a readable cluster label (no filter, sort or limit)."""
    movies = dim_movie.select("movie_key", "movie_id", "title", "release_date")
    return facts.join(by_shuffle(movies), "movie_key").select(
        "movie_id", "title", "release_date", "avg_rating", "rating_count", "revenue_usd",
        "rating_cluster", cluster_label("rating_cluster").alias("cluster_label"))


def genre_cluster_mix(facts: DataFrame, bridge: DataFrame, dim_genre: DataFrame) -> DataFrame:
    """Distinct movies per genre and cluster label."""
    rows = genre_rows(facts, bridge, dim_genre).withColumn("cluster_label", cluster_label("rating_cluster"))
    return rows.groupBy("genre_name", "cluster_label").agg(F.count_distinct("movie_key").alias("movie_count"))


def cpi_vs_boxoffice(facts: DataFrame, dim_date: DataFrame, dim_cpi: DataFrame) -> DataFrame:
    """Monthly revenue and release count beside the index, ascending by month.

    Months without releases or without an index value are absent; revenue
    is nominal and NULL when every fact of the month lacks it.
    """
    rows = (facts.join(dim_date.select("date_key", "year_month"), "date_key")
                 .join(dim_cpi.select("cpi_key", "cpi_value", "yoy_pct_change"), "cpi_key"))
    return (rows.groupBy("year_month", "cpi_value", "yoy_pct_change")
                .agg(F.sum("revenue_usd").alias("monthly_revenue"),
                     F.count("movie_key").alias("movies_released"))
                .orderBy(F.col("year_month").asc_nulls_last()))


def cpi_revenue_correlation(monthly: DataFrame) -> DataFrame:
    """Pearson correlation of index level and monthly revenue over months having both.

    NULL for fewer than two months or a constant column; never an error
    (``corr`` itself would divide by zero).
    """
    x = F.col("cpi_value").cast("double")
    y = F.col("monthly_revenue").cast("double")
    both = monthly.filter(F.col("cpi_value").isNotNull() & F.col("monthly_revenue").isNotNull())
    stats = both.agg(F.count(F.lit(1)).alias("n_months"), F.covar_samp(x, y).alias("c"),
                     F.stddev_samp(x).alias("sx"), F.stddev_samp(y).alias("sy"))
    return stats.select("n_months", F.try_divide(F.col("c"), F.col("sx") * F.col("sy")).alias("correlation"))


def inflation_adjusted_revenue(monthly: DataFrame, dim_cpi: DataFrame) -> DataFrame:
    """Monthly revenue restated at the index level of the latest indexed month.

    The reference level is one number (the latest month's value), read once.
    """
    latest = dim_cpi.agg(F.max(F.struct("year_month", "cpi_value")).alias("_r")).first()["_r"]
    ref = F.lit(float(latest["cpi_value"])) if latest is not None else F.lit(None).cast("double")
    real = F.try_divide(F.col("monthly_revenue").cast("double") * ref, F.col("cpi_value").cast("double"))
    return monthly.select("year_month", "monthly_revenue", real.alias("real_revenue"))


def fact_batch_inventory(facts: DataFrame) -> DataFrame:
    """Fact rows and distinct movies per load batch."""
    return facts.groupBy("load_batch_id").agg(F.count(F.lit(1)).alias("fact_rows"),
                                              F.count_distinct("movie_key").alias("movies"))


def fact_grain_violations(facts: DataFrame, dim_movie: DataFrame) -> DataFrame:
    """Movies whose facts span more than one batch, with the first and last batch."""
    per_movie = (facts.groupBy("movie_key")
                      .agg(F.count_distinct("load_batch_id").alias("n_batches"),
                           F.min("load_batch_id").alias("first_batch"),
                           F.max("load_batch_id").alias("last_batch"))
                      .filter(F.col("n_batches") > 1))
    return (per_movie.join(dim_movie.select("movie_key", "movie_id"), "movie_key")
                     .select("movie_id", "n_batches", "first_batch", "last_batch"))


def approx_distinct_raters(ratings: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Approximate distinct users per movie (one HLL sketch per movie; small counts practically exact)."""
    return (ratings.filter(F.col("movie_id").isNotNull())
                   .groupBy("movie_id")
                   .agg(approx_distinct("user_id", lg_k).alias("raters")))


def approx_median_rating(ratings: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median rating per movie; the value returned is one of the movie's ratings."""
    return (ratings.filter(F.col("movie_id").isNotNull() & F.col("rating").isNotNull())
                   .groupBy("movie_id")
                   .agg(F.percentile_approx("rating", 0.5, accuracy).alias("median_rating")))


def cluster_profile(movie_facts: DataFrame) -> DataFrame:
    """Size and mean features of each cluster label (NaN and NULL skipped in the means)."""
    def mean(c):
        col = F.col(c).cast("double")
        return F.avg(F.when(~F.isnan(col), col))
    return (movie_facts.withColumn("cluster_label", cluster_label("rating_cluster"))
                       .groupBy("cluster_label")
                       .agg(F.count(F.lit(1)).alias("movie_count"),
                            mean("avg_rating").alias("mean_avg_rating"),
                            mean("rating_count").alias("mean_rating_count"),
                            mean("popularity").alias("mean_popularity")))


def register_views(facts: DataFrame, dim_movie: DataFrame, bridge: DataFrame, dim_genre: DataFrame,
                   dim_date: DataFrame, dim_cpi: DataFrame, log: DataFrame | None = None,
                   batches: str = "latest") -> list[str]:
    """Register the dashboard reports as temporary views; returns their names.

    Every movie counts once, with its latest batch, unless ``batches`` is ``all``.
    """
    from marquee.operators.relational import latest_batch_rows

    facts = choose_batches(facts, batches)
    monthly = cpi_vs_boxoffice(facts, dim_date, dim_cpi)
    views = {
        "vw_genre_revenue": genre_revenue(facts, bridge, dim_genre),
        "vw_top_rated_clusters": top_rated_clusters(facts, dim_movie),
        "vw_cpi_vs_boxoffice": monthly,
        "vw_genre_revenue_trend": genre_revenue_trend(facts, bridge, dim_genre, dim_date),
        "vw_cpi_revenue_correlation": cpi_revenue_correlation(monthly),
    }
    if log is not None:
        views["vw_latest_validation_report"] = latest_batch_rows(log).orderBy("check_name", "run_id")
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def dashboard_facts(facts: DataFrame, dim_movie: DataFrame, dim_date: DataFrame) -> DataFrame:
    """One row per movie: its fact with its month, as the dashboard counts it."""
    return (facts.join(by_shuffle(dim_movie.select("movie_key", "movie_id")), "movie_key")
            .join(dim_date.select("date_key", "year_month"), "date_key", "left")
            .select("movie_id", "load_batch_id", "year_month", "avg_rating", "rating_count", "revenue_usd", "budget_usd", "roi"))


def publish_reports(facts: DataFrame, dim_movie: DataFrame, bridge: DataFrame, dim_genre: DataFrame,
                    dim_date: DataFrame, dim_cpi: DataFrame, folder: str) -> list[str]:
    """Write the dashboard's four reports over ``facts`` as tables in ``folder``, replacing earlier ones."""
    tables = {
        "genre_revenue": genre_revenue(facts, bridge, dim_genre),
        "genre_revenue_trend": genre_revenue_trend(facts, bridge, dim_genre, dim_date),
        "top_rated_clusters": top_rated_clusters(facts, dim_movie),
        "cpi_vs_boxoffice": cpi_vs_boxoffice(facts, dim_date, dim_cpi),
    }
    for name, report in tables.items():
        write_parquet(report, f"{folder}/{name}")
    return list(tables)


MOVEMENTS = ("added", "restated", "lost")


def revenue_restatements(facts: DataFrame, dim_movie: DataFrame, delivered: DataFrame) -> DataFrame:
    """How each run moved the revenue of each genre, one row per run and genre that it moved.

    A movie counts with the revenue of its latest fact, in full for each genre it
    was linked to by then. Since a movie's revenue and links only change in runs
    that deliver it, every fact is compared with the movie's fact before, and the
    differences are added up; no run's whole report is worked out. ``delivered``
    has each run's movies with their ``genre_names``.
    """
    links = (delivered.select("movie_id", "load_batch_id", F.explode("genre_names").alias("genre_name"))
             .groupBy("movie_id", "genre_name").agg(F.min("load_batch_id").alias("since")))
    history = Window.partitionBy("movie_id").orderBy("load_batch_id")
    steps = (facts.join(dim_movie.select("movie_key", "movie_id"), "movie_key")
             .select("movie_id", "load_batch_id", F.col("revenue_usd").alias("after"), F.lag("revenue_usd").over(history).alias("earlier"))
             .join(links, "movie_id").where("since <= load_batch_id")
             .withColumn("before", F.when(F.col("since") < F.col("load_batch_id"), F.col("earlier"))))
    moved = {"added": F.col("before").isNull() & F.col("after").isNotNull(),
             "restated": F.col("before") != F.col("after"),
             "lost": F.col("before").isNotNull() & F.col("after").isNull()}
    amounts = {"added": F.col("after"), "restated": F.col("after") - F.col("before"), "lost": F.col("before")}
    sums = steps.groupBy("load_batch_id", "genre_name").agg(
        *[F.count_if(moved[m]).alias(f"movies_{m}") for m in MOVEMENTS],
        *[F.coalesce(F.sum(F.when(moved[m], amounts[m])), F.lit(0)).cast("decimal(24,2)").alias(f"revenue_{m}") for m in MOVEMENTS])
    so_far = Window.partitionBy("genre_name").orderBy("load_batch_id")
    total = F.sum(F.expr("revenue_added + revenue_restated - revenue_lost")).over(so_far).cast("decimal(24,2)")
    return (sums.where("movies_added + movies_restated + movies_lost > 0").withColumn("total_revenue", total)
            .select("load_batch_id", "genre_name", *[f"movies_{m}" for m in MOVEMENTS], *[f"revenue_{m}" for m in MOVEMENTS], "total_revenue"))


def movie_overview(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per movie of a warehouse: its attributes, genre names and the runs with a fact of it."""
    genres = (tables["dim_movie_genre"].join(tables["dim_genre"], "genre_key")
              .groupBy("movie_key").agg(F.array_sort(F.collect_list("genre_name")).alias("genre_names")))
    runs = tables["fact_movie_performance"].groupBy("movie_key").agg(F.array_sort(F.collect_set("load_batch_id")).alias("load_batch_ids"))
    none = F.array().cast("array<string>")
    return (tables["dim_movie"].join(genres, "movie_key", "left").join(runs, "movie_key", "left")
            .select("movie_id", "title", "original_language", "runtime_minutes", "release_date", "budget_usd", "revenue_usd", "popularity_score",
                    F.coalesce("genre_names", none).alias("genre_names"), F.coalesce("load_batch_ids", none).alias("load_batch_ids")))

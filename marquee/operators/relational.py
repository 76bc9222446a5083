"""Aggregates, joins and key resolution.

Ratings are reduced to one row per movie before they meet the catalogue,
so the join sees one row per movie however skewed the ratings are (the
partial aggregate combines a hot movie's rows on the map side). No join
here forces a broadcast: dimension sides are left to adaptive execution,
which broadcasts them only when their measured size is under
``spark.sql.autoBroadcastJoinThreshold``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions import fit_decimal, month_key, return_on_investment


def by_shuffle(df: DataFrame) -> DataFrame:
    """``df`` for a join that shuffles it, however small its files are.

    Before a join Spark compares the size of files with the broadcast threshold,
    but keys and repeated values take many times more room in memory than in
    Parquet. This is for tables that grow with the catalogue; months and genres are
    better sent whole.
    """
    return df.hint("merge")


def rating_summary(ratings: DataFrame, key: str = "movie_id", value: str = "rating") -> DataFrame:
    """Mean and count of non-NULL values per key (NULL keys form one group).

    Every row counts: repeats, repeat votes and out-of-range values enter unchanged.
    """
    return ratings.groupBy(key).agg(
        F.avg(value).alias("avg_rating"),
        F.count(value).alias("rating_count"),
    )


def attach_ratings(movies: DataFrame, summary: DataFrame, key: str = "movie_id") -> DataFrame:
    """Every movie with its rating aggregates as they are; movies without any rating row get NULL.

    Ratings of movies absent from ``movies`` (and of NULL ids) drop out.
    """
    return movies.join(summary.filter(F.col(key).isNotNull()), key, "left")


def enrich_left(movies: DataFrame, summary: DataFrame, key: str = "movie_id") -> DataFrame:
    """Every movie with its rating aggregates; movies without a non-NULL rating get NULL, never 0."""
    return attach_ratings(movies, summary, key).withColumn(
        "rating_count", F.when(F.col("rating_count") > 0, F.col("rating_count")))


def add_roi_and_month(enriched: DataFrame) -> DataFrame:
    """Return on investment and release month (``yyyy-MM``) of each movie."""
    return enriched.withColumns({
        "roi": return_on_investment("revenue", "budget"),
        "year_month": month_key("release_date"),
    })


def resolve_bridge_keys(pairs: DataFrame, dim_movie: DataFrame, dim_genre: DataFrame) -> DataFrame:
    """Distinct ``(movie_key, genre_key)`` for pairs whose movie id and genre name are loaded.

    Names compare exactly (case-sensitive); unmatched pairs vanish.
    """
    return (by_shuffle(pairs).join(dim_movie.select("movie_id", "movie_key"), "movie_id")
                 .join(dim_genre.select("genre_name", "genre_key"), "genre_name")
                 .select("movie_key", "genre_key")
                 .distinct())


def resolve_fact_keys(movie_facts: DataFrame, dim_movie: DataFrame, dim_date: DataFrame,
                      dim_cpi: DataFrame, batch_id: str, loaded_at, wide: bool = False) -> DataFrame:
    """Fact rows of one run, without ``fact_key``: keys resolved, warehouse types applied.

    Movies must be in the movie dimension (inner join); month and index
    keys are left joins on ``year_month``, NULL when absent. ``loaded_at``
    is the load time (a ``datetime``), stamped on every row. ``wide`` keeps
    38-digit decimals so that values too large for the warehouse types can
    be counted before the load narrows them.
    """
    p4, p14, p10 = (38, 38, 38) if wide else (4, 14, 10)
    facts = (movie_facts
             .join(dim_movie.select("movie_id", "movie_key"), "movie_id")
             .join(dim_date.select("year_month", "date_key"), "year_month", "left")
             .join(dim_cpi.select("year_month", "cpi_key"), "year_month", "left"))
    return facts.select(
        "movie_key",
        "date_key",
        "cpi_key",
        fit_decimal("avg_rating", p4, 3).alias("avg_rating"),
        "rating_count",
        fit_decimal("revenue", p14, 2).alias("revenue_usd"),
        fit_decimal("budget", p14, 2).alias("budget_usd"),
        fit_decimal("roi", p10, 4).alias("roi"),
        F.col("rating_cluster").cast("smallint").alias("rating_cluster"),
        F.lit(batch_id).alias("load_batch_id"),
        F.lit(loaded_at).cast("timestamp").alias("loaded_at"),
    )


def orphan_rows(child: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None) -> DataFrame:
    """Child rows whose ``key`` matches no parent row; a NULL key is an orphan."""
    pk = parent_key or key
    return child.join(parent.select(F.col(pk).alias(key)).distinct(), key, "left_anti").select(*child.columns)


def distinct_members(movie_facts: DataFrame, movie_genres: DataFrame) -> DataFrame:
    """Release months (kind ``month``) and genre names (kind ``genre``) that seed the dimensions."""
    months = (movie_facts.select(F.lit("month").alias("kind"), F.col("year_month").alias("member"))
              .filter(F.col("member").isNotNull()))
    genres = movie_genres.select(F.lit("genre").alias("kind"), F.col("genre_name").alias("member"))
    return months.unionByName(genres).distinct()


def stage_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each staged table, one row per table."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
               .select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def latest_batch_rows(log: DataFrame, time_col: str = "run_timestamp", batch_col: str = "batch_id") -> DataFrame:
    """All rows of the batch holding the latest timestamp (NULL times ignored; ties to the greater batch).

    The latest batch is a one-row aggregate, so the semi join broadcasts a
    table of exactly one row.
    """
    latest = (log.filter(F.col(time_col).isNotNull())
                 .agg(F.max(F.struct(F.col(time_col), F.col(batch_col))).alias("_m"))
                 .select(F.col(f"_m.{batch_col}").alias(batch_col)))
    return log.join(F.broadcast(latest), batch_col, "left_semi").select(*log.columns)


def ordered(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Ascending sort with NULLs last."""
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in columns])

from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from marquee.operators import reports


def test_genre_revenue_credits_each_genre(spark):
    facts = spark.createDataFrame([(1, Decimal("5000.00"), Decimal("3.500")), (2, None, Decimal("2.000"))],
                                  "movie_key bigint, revenue_usd decimal(14,2), avg_rating decimal(4,3)")
    bridge = spark.createDataFrame([(1, 1), (1, 2), (2, 1)], "movie_key bigint, genre_key bigint")
    genre = spark.createDataFrame([(1, "Drama"), (2, "War")], "genre_key bigint, genre_name string")
    got = {r["genre_name"]: (r["movie_count"], r["total_revenue"], r["avg_rating"])
           for r in reports.genre_revenue(facts, bridge, genre).collect()}
    assert got == {"Drama": (1, Decimal("5000.00"), 3.5), "War": (1, Decimal("5000.00"), 3.5)}


def test_correlation_is_null_for_constant_or_short(spark):
    const = spark.createDataFrame([(1.0, Decimal("5")), (1.0, Decimal("7"))], "cpi_value double, monthly_revenue decimal(24,2)")
    row = reports.cpi_revenue_correlation(const).first()
    assert (row["n_months"], row["correlation"]) == (2, None)
    line = spark.createDataFrame([(1.0, Decimal("2")), (2.0, Decimal("4")), (3.0, Decimal("6"))],
                                 "cpi_value double, monthly_revenue decimal(24,2)")
    assert abs(reports.cpi_revenue_correlation(line).first()["correlation"] - 1.0) < 1e-12


def test_inflation_adjustment_agrees_in_reference_month(spark):
    monthly = spark.createDataFrame([("2001-01", Decimal("100.00"), Decimal("100")), ("2001-02", Decimal("50.00"), Decimal("200"))],
                                    "year_month string, monthly_revenue decimal(24,2), cpi_value decimal(10,3)")
    dim_cpi = spark.createDataFrame([("2001-01", Decimal("100")), ("2001-02", Decimal("200"))],
                                    "year_month string, cpi_value decimal(10,3)")
    got = {r["year_month"]: r["real_revenue"] for r in reports.inflation_adjusted_revenue(monthly, dim_cpi).collect()}
    assert got == {"2001-01": 200.0, "2001-02": 50.0}


def test_grain_violations(spark):
    facts = spark.createDataFrame([(1, "A"), (1, "B"), (2, "A"), (2, "A")], "movie_key bigint, load_batch_id string")
    movies = spark.createDataFrame([(1, 10), (2, 20)], "movie_key bigint, movie_id bigint")
    got = [tuple(r) for r in reports.fact_grain_violations(facts, movies).collect()]
    assert got == [(10, 2, "A", "B")]


def test_views_are_registered(spark):
    row = (1, 1, 1, Decimal("5000.00"), Decimal("3.500"), 4, 0)
    facts = spark.createDataFrame([(*row, "A", datetime(2024, 3, 1)), (*row, "B", datetime(2024, 3, 2))],
                                  "movie_key bigint, date_key bigint, cpi_key bigint, revenue_usd decimal(14,2), avg_rating decimal(4,3), rating_count bigint, rating_cluster smallint, load_batch_id string, loaded_at timestamp")
    movies = spark.createDataFrame([(1, 10, "T", None)], "movie_key bigint, movie_id bigint, title string, release_date date")
    bridge = spark.createDataFrame([(1, 1)], "movie_key bigint, genre_key bigint")
    genre = spark.createDataFrame([(1, "Drama")], "genre_key bigint, genre_name string")
    dates = spark.createDataFrame([(1, "2001-03", 2001)], "date_key bigint, year_month string, year int")
    cpi = spark.createDataFrame([(1, Decimal("170.000"), None)], "cpi_key bigint, cpi_value decimal(10,3), yoy_pct_change decimal(6,3)")
    names = reports.register_views(facts, movies, bridge, genre, dates, cpi)
    assert "vw_genre_revenue" in names
    assert spark.sql("SELECT movie_count FROM vw_genre_revenue").first()[0] == 1
    # The same run loaded under two batch ids counts once.
    assert spark.sql("SELECT total_revenue FROM vw_genre_revenue").first()[0] == Decimal("5000.00")
    assert spark.sql("SELECT cluster_label FROM vw_top_rated_clusters").first()[0] == "Low-rated"


def test_latest_facts_keep_one_batch_per_movie(spark):
    facts = spark.createDataFrame([
        (1, "A", datetime(2024, 3, 1)), (1, "B", datetime(2024, 3, 2)), (2, "A", datetime(2024, 3, 1)),
        (2, "A", datetime(2024, 3, 1))], "movie_key bigint, load_batch_id string, loaded_at timestamp")
    got = sorted((r["movie_key"], r["load_batch_id"]) for r in reports.choose_batches(facts).collect())
    assert got == [(1, "B"), (2, "A"), (2, "A")]
    assert reports.choose_batches(facts, "all").count() == 4


def test_cluster_profile_skips_missing_values(spark):
    rows = spark.createDataFrame(
        [(1, 0, 2.0, 10, 1.0), (2, 0, 3.0, 30, float("nan")), (3, 2, 4.5, 7, 5.0), (4, None, None, None, None)],
        "movie_id bigint, rating_cluster int, avg_rating double, rating_count bigint, popularity double")
    got = {tuple(r)[1:] for r in reports.cluster_profile(rows).collect()}
    assert got == {(2, 2.5, 20.0, 1.0), (1, 4.5, 7.0, 5.0), (1, None, None, None)}


def test_genre_mix_and_approximate_count_take_each_movie_once(spark):
    facts = spark.createDataFrame([(1, 0, Decimal("5000")), (1, 0, Decimal("6000")), (2, 0, None), (3, None, Decimal("9"))],
                                  "movie_key bigint, rating_cluster smallint, revenue_usd decimal(14,2)")
    bridge = spark.createDataFrame([(1, 1), (1, 2), (2, 1), (3, 1)], "movie_key bigint, genre_key bigint")
    genre = spark.createDataFrame([(1, "Drama"), (2, "War")], "genre_key bigint, genre_name string")
    mix = sorted((r["genre_name"], r["movie_count"]) for r in reports.genre_cluster_mix(facts, bridge, genre).collect())
    assert mix == [("Drama", 1), ("Drama", 2), ("War", 1)]
    assert {tuple(r) for r in reports.approx_genre_movie_count(facts, bridge, genre).collect()} == {("Drama", 2), ("War", 1)}


def test_genre_rating_trend_weighs_movies_alike(spark):
    facts = spark.createDataFrame([(1, 1, Decimal("2.000")), (2, 2, Decimal("4.000")), (3, None, Decimal("5.000")), (4, 1, None)],
                                  "movie_key bigint, date_key bigint, avg_rating decimal(4,3)")
    dates = spark.createDataFrame([(1, 2001), (2, 2001)], "date_key bigint, year int")
    bridge = spark.createDataFrame([(1, 1), (1, 2), (2, 1), (3, 1), (4, 2)], "movie_key bigint, genre_key bigint")
    genre = spark.createDataFrame([(1, "Drama"), (2, "drama")], "genre_key bigint, genre_name string")
    got = {tuple(r) for r in reports.genre_rating_trend(facts, bridge, genre, dates).collect()}
    assert got == {("Drama", 2001, 2, 3.0), ("drama", 2001, 1, 2.0)}


def test_tables_that_grow_with_the_catalogue_are_not_sent_whole_to_every_task(spark, capsys):
    facts = spark.range(9).select(F.col("id").alias("movie_key"), F.lit("a").alias("load_batch_id"))
    links = spark.range(9).select(F.col("id").alias("movie_key"), (F.col("id") % 2).alias("genre_key"))
    genres = spark.range(2).select(F.col("id").alias("genre_key"), F.lit("War").alias("genre_name"))
    reports.latest_facts(facts, ["load_batch_id"]).explain()
    reports.genre_rows(facts, links, genres).explain()
    plans = capsys.readouterr().out
    assert plans.count("SortMergeJoin") == 2 and plans.count("BroadcastHashJoin") == 1  # genres are few

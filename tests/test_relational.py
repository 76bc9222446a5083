from datetime import datetime

from marquee.operators import relational


def test_summary_and_enrich_keep_unrated(spark):
    ratings = spark.createDataFrame([(1, 4.0), (1, 5.0), (1, None), (3, None), (9, 1.0), (None, 2.0)],
                                    "movie_id bigint, rating double")
    movies = spark.createDataFrame([(1,), (2,), (3,)], "movie_id bigint")
    summary = relational.rating_summary(ratings)
    got = {r["movie_id"]: (r["avg_rating"], r["rating_count"]) for r in relational.enrich_left(movies, summary).collect()}
    assert got == {1: (4.5, 2), 2: (None, None), 3: (None, None)}
    assert {r["movie_id"] for r in summary.collect()} == {1, 3, 9, None}


def test_bridge_keys_are_distinct_and_exact(spark):
    pairs = spark.createDataFrame([(1, "Drama"), (1, "Drama"), (1, "drama"), (2, "War"), (7, "War")],
                                  "movie_id bigint, genre_name string")
    dim_movie = spark.createDataFrame([(10, 1), (20, 2)], "movie_key bigint, movie_id bigint")
    dim_genre = spark.createDataFrame([(1, "Drama"), (2, "War")], "genre_key bigint, genre_name string")
    got = sorted(tuple(r) for r in relational.resolve_bridge_keys(pairs, dim_movie, dim_genre).collect())
    assert got == [(10, 1), (20, 2)]


def test_orphans_include_null_keys(spark):
    child = spark.createDataFrame([(1, 10), (2, 11), (3, None), (4, 11)], "fact_key bigint, movie_key bigint")
    parent = spark.createDataFrame([(10,)], "movie_key bigint")
    got = sorted(r["fact_key"] for r in relational.orphan_rows(child, parent, "movie_key").collect())
    assert got == [2, 3, 4]


def test_latest_batch_rows(spark):
    log = spark.createDataFrame([
        (1, "A", datetime(2024, 1, 1), "c"), (2, "B", datetime(2024, 1, 2), "c"),
        (3, "B", datetime(2024, 1, 2), "d"), (4, "C", None, "c"), (5, "B", datetime(2023, 1, 1), "c")],
        "run_id bigint, batch_id string, run_timestamp timestamp, check_name string")
    got = sorted(r["run_id"] for r in relational.latest_batch_rows(log).collect())
    assert got == [2, 3, 5]

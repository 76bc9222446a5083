from decimal import Decimal

from pyspark.sql import functions as F

from marquee.operators import quality
from marquee.schemas import FACT_MOVIE_PERFORMANCE, WAREHOUSE_TABLES


def _movies(spark, n, titles=None):
    titles = titles or ["t"] * n
    return spark.createDataFrame([(i + 1, i + 1, titles[i]) for i in range(n)],
                                 "movie_key bigint, movie_id bigint, title string")


def _facts(spark, rows):
    return spark.createDataFrame(rows, "movie_key bigint, date_key bigint, cpi_key bigint, revenue_usd decimal(14,2), avg_rating decimal(4,3)")


def _by_name(df):
    return {r["check_name"]: (r["status"], r["details"], r["value"]) for r in df.collect()}


def test_row_count_threshold(spark):
    facts = _facts(spark, [])
    assert _by_name(quality.check_suite(_movies(spark, 999), facts))["row_count_min_threshold"][0] == "FAIL"
    got = _by_name(quality.check_suite(_movies(spark, 1000), facts))["row_count_min_threshold"]
    assert got == ("PASS", "1000 movies loaded", 1000)


def test_titles_revenue_bounds_coverage_and_duplicates(spark):
    movies = _movies(spark, 3, [None, "", " "]).unionByName(
        spark.createDataFrame([(9, 3, "x"), (10, 3, "y")], "movie_key bigint, movie_id bigint, title string"))
    facts = _facts(spark, [
        (1, 1, None, Decimal("-1"), Decimal("0")), (2, None, None, Decimal("0"), Decimal("5")),
        (3, 1, 1, None, Decimal("5.001")), (77, 2, 2, None, None)])
    got = _by_name(quality.check_suite(movies, facts))
    assert got["no_null_movie_titles"] == ("FAIL", "2 rows with null/blank title", 2)
    assert got["revenue_non_negative"] == ("FAIL", "1 negative revenue rows", 1)
    assert got["rating_within_bounds"] == ("FAIL", "1 ratings outside [0,5]", 1)
    assert got["cpi_coverage"] == ("WARN", "1 fact rows missing a CPI match", 1)
    assert got["fact_referential_integrity"] == ("FAIL", "1 orphaned fact rows", 1)
    assert got["duplicate_movie_ids"] == ("FAIL", "1 duplicate movie_ids", 1)
    assert len(got) == 7


def test_verdict_warn_passes(spark):
    results = spark.createDataFrame([("a", "PASS"), ("b", "WARN")], "check_name string, status string")
    row = quality.verdict(results, "B").first()
    assert (row["batch_id"], row["overall"], row["n_pass"], row["n_warn"], row["n_fail"]) == ("B", "PASSED", 1, 1, 0)


def test_constraint_violations(spark):
    genre = spark.createDataFrame([(1, "x" * 51), (1, "ok"), (None, "z")], "genre_key bigint, genre_name string")
    facts = spark.createDataFrame([(1, 5, None, None, Decimal("10.000"), 1, None, Decimal("1001"),
                                    Decimal("1998000.9990"), 0, "b", None)],
                                  "fact_key bigint, movie_key bigint, date_key bigint, cpi_key bigint, avg_rating decimal(38,3), rating_count bigint, revenue_usd decimal(38,2), budget_usd decimal(38,2), roi decimal(38,4), rating_cluster smallint, load_batch_id string, loaded_at timestamp")
    parents = {n: spark.createDataFrame([], WAREHOUSE_TABLES[n].schema) for n in ("dim_movie", "dim_date", "dim_cpi")}
    out = quality.constraint_violations({"dim_genre": genre, FACT_MOVIE_PERFORMANCE.name: facts},
                                        WAREHOUSE_TABLES, parents)
    got = {(r["table_name"], r["column_name"], r["rule"]): r["violations"] for r in out.collect()}
    assert got == {("dim_genre", "genre_key", "not_null"): 1, ("dim_genre", "genre_name", "length"): 1,
                   ("dim_genre", "genre_key", "unique"): 2,
                   ("fact_movie_performance", "avg_rating", "precision"): 1,
                   ("fact_movie_performance", "roi", "precision"): 1,
                   ("fact_movie_performance", "movie_key", "foreign_key"): 1}


def test_check_history(spark):
    from datetime import datetime
    log = spark.createDataFrame([
        (1, "A", datetime(2024, 1, 1), "c", "PASS"), (2, "A", datetime(2024, 1, 1), "c", "FAIL"),
        (3, "B", None, "c", "WARN")], "run_id bigint, batch_id string, run_timestamp timestamp, check_name string, status string")
    r = quality.check_history(log).first()
    assert (r["runs"], r["n_pass"], r["n_warn"], r["n_fail"], r["batches"], r["last_status"]) == (3, 1, 1, 1, 2, "FAIL")

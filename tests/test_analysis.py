"""History, recommendations, revenue estimates, rating charts and the published dashboard."""

import math
from datetime import datetime, timedelta
from statistics import median

import pytest
from pyspark.sql import functions as F

from marquee.operators import estimates, history
from marquee.operators.cleaning import clean_catalog
from marquee.plans import analysis, transform
from marquee.plans import analysis_statements as sql
from marquee.plans.warehouse import Warehouse, load_batch
from marquee.schemas import RATING_FEED, RATINGS
from marquee.sources import tables
from marquee.streaming import feeds
from marquee.streaming import jobs as streams
from tests.statement_compare import as_multiset, duck_rows


@pytest.mark.parametrize("job, statement", [
    (analysis.movie_history, sql.MOVIE_HISTORY), (analysis.ratings_known_at_run, sql.RATINGS_KNOWN_AT_RUN),
    (streams.rating_restatements, sql.RATING_RESTATEMENTS), (streams.daily_top_movies, sql.DAILY_TOP_MOVIES)])
def test_job_matches_statement(spark, data_dir, job, statement):
    source = f"{data_dir}/sf0.01"
    df = job(spark, source)
    columns, expected = duck_rows(source, statement)
    assert df.columns == columns
    got, want = as_multiset(df.collect()), as_multiset(expected)
    assert got == want, f"missing {list(want - got)[:3]} extra {list(got - want)[:3]}"


def test_history_run_by_run_is_the_same_as_at_once(spark, data_dir):
    runs = history.clean_runs(tables.read_movies(spark, f"{data_dir}/sf0.001")).checkpoint()
    ids = sorted(r[0] for r in runs.select("batch_id").distinct().collect())
    kept = None
    for batch in [*ids, ids[-1]]:  # the last run comes twice
        kept = history.movie_versions(runs.where(F.col("batch_id") == batch), kept).checkpoint()
    assert as_multiset(kept.collect()) == as_multiset(history.movie_versions(runs).collect())


def test_history_of_nulls_nans_and_returning_values(spark):
    nan = float("nan")
    rows = [("r1", 1, None, nan), ("r2", 1, None, nan), ("r3", 1, "a", nan), ("r4", 1, None, nan), ("r2", 2, "b", 1.0)]
    runs = spark.createDataFrame(rows, "batch_id string, movie_id long, title string, popularity double").select(
        "*", F.lit(None).cast("date").alias("release_date"), *[F.lit(None).cast("long").alias(c) for c in ("runtime", "budget", "revenue")],
        *[F.lit(None).cast("string").alias(c) for c in ("original_language", "genres")])
    got = history.movie_versions(runs).orderBy("movie_id", "version").select("movie_id", "version", "valid_from", "valid_to")
    assert [tuple(r) for r in got.collect()] == [(1, 1, "r1", "r3"), (1, 2, "r3", "r4"), (1, 3, "r4", None), (2, 1, "r2", None)]


def test_recommended_movies_are_open_complete_and_well_rated(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    rows = analysis.recommend_movies(spark, source).collect()
    titles = dict(clean_catalog(tables.read_movies(spark, source, analysis.FIRST_RUN)).select("movie_id", "title").collect())
    ratings = tables.read_ratings(spark, source).collect()
    values, seen, users = {}, {}, set()
    for r in ratings:
        seen.setdefault(r["user_id"], set()).add(r["movie_id"])
        if r["rating"] is not None and r["movie_id"] in titles:
            values.setdefault(r["movie_id"], []).append(r["rating"])
        if None not in (r["rating"], r["movie_id"], r["user_id"]):
            users.add(r["user_id"])
    means = {m: sum(v) / len(v) for m, v in values.items()}
    got = {}
    for r in sorted(rows, key=lambda r: (r["user_id"], r["rank"])):
        got.setdefault(r["user_id"], []).append(r)
    ours, every = [], []
    for user in users:
        left = set(means) - seen[user]
        mine = got.pop(user, [])
        assert [r["rank"] for r in mine] == list(range(1, min(10, len(left)) + 1))
        assert len({r["movie_id"] for r in mine}) == len(mine) and {r["movie_id"] for r in mine} <= left
        assert all(r["title"] == titles[r["movie_id"]] and math.isfinite(r["score"]) for r in mine)
        assert all(a["score"] >= b["score"] for a, b in zip(mine, mine[1:]))
        if mine:
            ours.append(sum(means[r["movie_id"]] for r in mine) / len(mine))
            every.append(sum(means[m] for m in left) / len(left))
    assert not got and sum(ours) >= sum(every)


def test_revenue_estimates_beat_the_median_and_ignore_the_own_revenue(spark, data_dir, scratch):
    got = analysis.revenue_estimates(spark, f"{data_dir}/sf0.01", model_dir=scratch).collect()
    assert all(r["estimated_revenue"] > 0 and math.isfinite(r["estimated_revenue"]) for r in got)
    known = [r for r in got if r["revenue"]]
    middle = median(r["revenue"] for r in known)
    assert (median(abs(math.log(r["estimated_revenue"] / r["revenue"])) for r in known)
            < median(abs(math.log(middle / r["revenue"])) for r in known))

    rows = [(k, 1000 * (k + 2), 5000 * (k + 2), 90, 3.0, float("nan"), k) for k in range(200)] + [(900, None, None, None, None, None, None)]
    columns = "movie_id long, budget long, revenue long, runtime int, avg_rating double, popularity double, rating_count long"
    movies = spark.createDataFrame(rows, columns)
    changed = movies.withColumn("revenue", F.when(F.col("movie_id") == 7, 10 ** 9).otherwise(F.col("revenue")))
    a, b = ({r[0]: r[2] for r in estimates.revenue_estimates(m, estimates.fit_revenue(m)).collect()} for m in (movies, changed))
    assert a[7] == pytest.approx(b[7], rel=1e-9) and a[900] > 0
    saved = estimates.RevenueModel.load(spark, scratch)
    assert len(saved.intercepts) == estimates.FOLDS


def test_revenue_estimates_without_any_known_revenue(spark):
    movies = spark.createDataFrame([(1, None, None, None, None, None, None)], "movie_id long, budget long, revenue long, runtime int, "
                                   "avg_rating double, popularity double, rating_count long")
    assert estimates.revenue_estimates(movies, estimates.fit_revenue(movies)).first()["estimated_revenue"] == pytest.approx(1000)


def test_charts_and_restatements_survive_restarts_and_late_repeats(spark, scratch):
    t = datetime(2024, 1, 5, 12)
    first = [(1, 1, 4.0, t), (1, 2, 4.0, t), (2, 1, 3.0, t), (None, 1, 3.0, t), (3, 1, None, t)]
    late = [(2, 2, 3.0, t), (2, 3, 3.0, t), (1, 1, 4.0, t), (5, 1, 1.0, t - timedelta(days=400))]

    for k, rows in enumerate([first, late]):
        spark.createDataFrame(rows, RATINGS).coalesce(1).write.parquet(f"{scratch}/in/{k}")
        feeds.top_movies_stream(feeds.read_stream(spark, f"{scratch}/in/*", RATINGS, files_per_trigger=1), f"{scratch}/charts",
                                f"{scratch}/c1", timeout_s=300)
    got = sorted(tuple(r) for r in feeds.top_movies_table(spark, f"{scratch}/charts").collect())
    old = (t - timedelta(days=400)).date()
    assert got == [(old, 1, 5, 1), (t.date(), 1, 2, 3), (t.date(), 2, 1, 2)]

    for k, rows in enumerate([first, late]):
        arrived = [(*r, datetime(2024, 3, 1 + k)) for r in rows]
        spark.createDataFrame(arrived, RATING_FEED).coalesce(1).write.parquet(f"{scratch}/feed/{k}")
        feeds.restatement_stream(feeds.read_stream(spark, f"{scratch}/feed/*", RATING_FEED), f"{scratch}/days", f"{scratch}/c2", timeout_s=300)
    history_rows = spark.createDataFrame([(9, 9, 1.0, t)], RATINGS)
    got = {(str(r[0]), str(r[1])): tuple(r)[2:] for r in feeds.restatement_table(spark, f"{scratch}/days", history_rows).collect()}
    assert got[("2024-01-05", "2024-03-01")] == (6, 5, 3.0)
    assert got[("2024-01-05", "2024-03-02")] == (9, 8, 25 / 8)
    assert len(got) == 3


def test_dashboard_counts_each_movie_once(spark, data_dir, scratch):
    facts = analysis.dashboard_refresh(spark, f"{data_dir}/sf0.001")
    rows = facts.collect()
    assert rows and len({r["movie_id"] for r in rows}) == len(rows)


def test_loading_a_run_under_a_second_batch_id_changes_no_report(spark, data_dir, scratch):
    source = f"{data_dir}/sf0.001"
    movies = tables.read_movies(spark, source, analysis.FIRST_RUN)
    staged, _ = transform.run_transform(movies, tables.read_ratings(spark, source), tables.read_observations(spark, source), f"{scratch}/staging")
    warehouse, seen = Warehouse(spark, f"{scratch}/warehouse"), []
    for batch in ("a", "b"):
        state = load_batch(warehouse, staged, batch, transform.load_time_of(movies))
        facts = analysis.publish_dashboard(state, f"{scratch}/reports")
        assert {r["load_batch_id"] for r in facts.collect()} == {batch}
        seen.append([as_multiset(spark.read.parquet(f"{scratch}/reports/{name}").collect())
                     for name in ("genre_revenue", "genre_revenue_trend", "cpi_vs_boxoffice", "top_rated_clusters")])
    assert seen[0] == seen[1] and all(seen[0])

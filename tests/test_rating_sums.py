import io
from contextlib import redirect_stdout
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from marquee.operators.relational import rating_summary
from marquee.plans import analysis, rating_sums
from marquee.plans.rating_sums import BEFORE_FEED, RatingSums
from marquee.schemas import RATING_FEED

START = datetime(2024, 3, 1)


def feed_of(spark, n):
    """One made-up rating an hour; some have no movie or no rating."""
    rows = [(None if k % 11 == 0 else k % 5, k, None if k % 7 == 0 else 0.5 + k % 9 / 2, START, START + timedelta(hours=k)) for k in range(n)]
    return spark.createDataFrame(rows, RATING_FEED)


def figures(df):
    return sorted(map(str, df.collect()))


def test_sums_equal_a_full_aggregation_at_any_time(spark, scratch):
    feed = feed_of(spark, 60)
    sums = RatingSums(spark, f"{scratch}/sums").add(feed, BEFORE_FEED)   # the same rows once more, as a history
    for hours in (0, 5, 5, 17, 30, 31, 32, 33, 34, 35, 36, 59):
        until = START + timedelta(hours=hours)
        sums.add(feed, until, "arrived_at")
        assert figures(sums.summary()) == figures(rating_summary(feed.union(feed.where(F.col("arrived_at") <= until))))
    parts = sums._current()["parts"]
    assert len(parts) <= rating_sums.FOLD
    sums.add(feed, START, "arrived_at")    # an earlier run once more
    assert sums._current()["parts"] == parts


def test_only_new_ratings_are_read(spark, scratch):
    feed_of(spark, 50).write.parquet(f"{scratch}/feed")
    feed = spark.read.schema(RATING_FEED).parquet(f"{scratch}/feed")
    sums = RatingSums(spark, f"{scratch}/sums").add(feed, START + timedelta(hours=40), "arrived_at")
    sums.add(feed, START + timedelta(hours=44), "arrived_at")
    assert spark.read.parquet(sums._current()["parts"][-1]).agg(F.sum("n_ratings")).first()[0] == 3    # hours 41, 43 and 44
    plan = io.StringIO()
    with redirect_stdout(plan):
        feed.where(F.col("arrived_at") > F.timestamp_micros(F.lit(1))).explain("formatted")
    assert "GreaterThan(arrived_at" in plan.getvalue()


def test_runs_get_the_figures_they_could_know(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    assert figures(analysis.daily_rating_sums(spark, source)) == figures(analysis.ratings_known_at_run(spark, source))

"""Laws of the jobs on the real tables: clustering, repeated loads, streams against batch, sketches."""

import math

import pytest
from pyspark.sql import functions as F

from marquee.plans import jobs
from marquee.sources import tables
from marquee.streaming import jobs as streams


@pytest.fixture(scope="module")
def sf01(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="module")
def sf001(data_dir):
    return f"{data_dir}/sf0.001"


def test_rating_cluster_laws(spark, sf01):
    labels = jobs.rating_clusters(spark, sf01)
    raw = jobs.kmeans_assign(spark, sf01)
    enriched = jobs.enrich_left(spark, sf01)
    rows = labels.join(raw, "movie_id").join(enriched, "movie_id").collect()
    assert len(rows) == labels.count() == jobs.standardize(spark, sf01).count()
    assert {r["rating_cluster"] for r in rows} <= {0, 1, 2}
    pairs = {(r["rating_cluster"], r["raw_cluster"]) for r in rows}
    assert len(pairs) == len({p[0] for p in pairs})      # one raw cluster per label
    means = {}
    for r in rows:
        means.setdefault(r["rating_cluster"], []).append(r["avg_rating"])
    ordered = [sum(v) / len(v) for _, v in sorted(means.items())]
    assert all(a < b for a, b in zip(ordered, ordered[1:]))


def test_kmeans_assigns_nearest_mean(spark, sf01):
    z = jobs.standardize(spark, sf01)
    assigned = jobs.kmeans_assign(spark, sf01).join(z, "movie_id").collect()
    cols = ["z_avg_rating", "z_rating_count", "z_popularity"]
    centres = {}
    for r in assigned:
        centres.setdefault(r["raw_cluster"], []).append([r[c] for c in cols])
    mean = {k: [sum(x) / len(v) for x in zip(*v)] for k, v in centres.items()}
    wrong = 0
    for r in assigned:
        d = {k: sum((r[c] - m[i]) ** 2 for i, c in enumerate(cols)) for k, m in mean.items()}
        wrong += min(d, key=lambda k: (d[k], k)) != r["raw_cluster"]
    assert wrong <= len(assigned) * 0.01   # converged up to the iteration cap


def test_movie_facts_columns_are_exact(spark, sf01):
    facts = jobs.movie_facts(spark, sf01)
    enriched = jobs.enrich_left(spark, sf01)
    roi = jobs.roi(spark, sf01)
    got = facts.select("movie_id", "avg_rating", "rating_count", "roi")
    want = enriched.join(roi, "movie_id").select("movie_id", "avg_rating", "rating_count", "roi")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    undated = facts.filter(F.col("release_date").isNull() != F.col("year_month").isNull()).count()
    assert undated == 0


def test_rerun_equals_single_load(spark, sf001):
    single = {r["table_name"]: r["row_count"] for r in jobs.load_warehouse(spark, sf001).collect()}
    rerun = {r["table_name"]: r["row_count"] for r in jobs.batch_rerun(spark, sf001, repeats=2).collect()}
    assert single == rerun


def test_fact_batch_replace_sequence(spark, sf001):
    got = {(r["load_batch_id"], r["after_step"]): r["fact_rows"] for r in jobs.fact_batch_replace(spark, sf001).collect()}
    first = jobs.movie_facts(spark, sf001, jobs.FIRST_RUN).count()
    second = jobs.movie_facts(spark, sf001, jobs.SECOND_RUN).count()
    assert got == {(jobs.FIRST_RUN, 3): first, (jobs.SECOND_RUN, 3): second, (jobs.SECOND_RUN, 4): second}


def test_multi_batch_load_takes_latest_accepted_values(spark, sf001):
    dim = jobs.multi_batch_load(spark, sf001)
    inventory = {r["load_batch_id"] for r in jobs.fact_batch_inventory(spark, sf001).collect()}
    movies = tables.read_movies(spark, sf001)
    accepted = sorted(inventory)
    latest = {}
    for b in accepted:
        for r in jobs.conform_schema(spark, sf001, b).collect():
            latest[r["movie_id"]] = r
    got = {r["movie_id"]: r for r in dim.collect()}
    assert set(got) == set(latest)
    for mid, r in latest.items():
        assert got[mid]["title"] == r["title"] and got[mid]["revenue_usd"] == r["revenue_usd"]
    assert len({r["movie_key"] for r in got.values()}) == len(got)
    assert set(tables.batch_ids(movies)) >= set(accepted)


def test_catalog_stream_equals_multi_batch_load(spark, sf001):
    a = jobs.multi_batch_load(spark, sf001)
    b = streams.catalog_stream_upsert(spark, sf001)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_rating_streams_match_batch(spark, sf01):
    summary = streams.ratings_stream_summary(spark, sf01)
    batch = jobs.rating_summary(spark, sf01)
    assert summary.exceptAll(batch).count() == 0 and batch.exceptAll(summary).count() == 0
    ratings = tables.read_ratings(spark, sf01)
    assert streams.ratings_stream_dedup(spark, sf01).count() == ratings.distinct().count()
    daily = streams.ratings_stream_daily(spark, sf01)
    assert daily.agg(F.sum("n_rows")).first()[0] == ratings.count()


def test_sketches_within_bounds(spark, sf01):
    approx = {r["movie_id"]: r["raters"] for r in jobs.approx_distinct_raters(spark, sf01).collect()}
    ratings = tables.read_ratings(spark, sf01).filter(F.col("movie_id").isNotNull())
    exact = {r["movie_id"]: r["n"] for r in ratings.groupBy("movie_id").agg(F.count_distinct("user_id").alias("n")).collect()}
    assert set(approx) == set(exact)
    for k, n in exact.items():
        assert abs(approx[k] - n) <= max(0.05 * n, 1 if n >= 100 else 0)
    medians = {r["movie_id"]: r["median_rating"] for r in jobs.approx_median_rating(spark, sf01).collect()}
    values = {}
    for r in ratings.filter(F.col("rating").isNotNull()).select("movie_id", "rating").collect():
        values.setdefault(r["movie_id"], []).append(r["rating"])
    for k, vs in values.items():
        vs.sort()
        n = len(vs)
        ranks = [i + 1 for i, v in enumerate(vs) if v == medians[k]]
        assert ranks and any(abs(rank - 0.5 * n) <= max(0.01 * n, 1) for rank in range(min(ranks) - 1, max(ranks) + 1))


def test_correlation_is_a_correlation(spark, sf001):
    row = jobs.cpi_revenue_correlation(spark, sf001).first()
    assert row["correlation"] is None or -1 - 1e-9 <= row["correlation"] <= 1 + 1e-9
    assert not (row["correlation"] is not None and math.isnan(row["correlation"]))

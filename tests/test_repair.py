"""Repairs of small warehouses whose movies are made up for the tests."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from marquee.operators import reports
from marquee.plans.repair import load_with_quarantine, take_out
from marquee.plans.warehouse import FACTS, Staged, Warehouse, collect_violations, load_batch, plan_load
from marquee.schemas import CPI_SERIES, MOVIE_FACTS, MOVIE_GENRES, MOVIES_METADATA

T1 = datetime(2024, 3, 1, 2, 0)
FACT_COLUMNS = [n for n in MOVIE_FACTS.fieldNames() if n != "release_date"]


def staged(spark, movies, cpi=170.0):
    """A run of movies given as (id, revenue, genres, changed columns)."""
    plain = {"runtime": 100, "budget": 2000, "popularity": 1.5, "original_language": "en", "genres": None, "avg_rating": 3.25,
             "rating_count": 4, "roi": 1.5, "year_month": "2001-03", "rating_cluster": 0}
    rows = [{**plain, "movie_id": m, "title": f"Title {m}", "revenue": revenue, **changed} for m, revenue, _, changed in movies]
    schema = "struct<" + ",".join(f"{f.name}:{f.dataType.simpleString()}" for f in MOVIE_FACTS if f.name != "release_date") + ">"
    facts = spark.createDataFrame([tuple(r[c] for c in FACT_COLUMNS) for r in rows], schema[7:-1]).withColumn("release_date", F.lit(None).cast("date"))
    return Staged(facts.select(*MOVIE_FACTS.fieldNames()), spark.createDataFrame([(m, g) for m, _, genres, _ in movies for g in genres], MOVIE_GENRES),
                  spark.createDataFrame([("2001-03", cpi), ("2001-04", cpi + 1)], CPI_SERIES))


def contents(state):
    """All tables by natural keys, without surrogate keys and load times."""
    tables = state.all_tables()
    facts = (tables[FACTS].join(tables["dim_movie"].select("movie_key", "movie_id"), "movie_key")
             .join(tables["dim_date"].select("date_key", "year_month"), "date_key", "left")
             .select("movie_id", "load_batch_id", "revenue_usd", "year_month", F.col("cpi_key").isNotNull()))
    parts = [reports.movie_overview(tables), facts, tables["dim_genre"].select("genre_name"), tables["dim_date"].select("year_month"),
             tables["dim_cpi"].drop("cpi_key")]
    return [sorted(map(str, p.collect())) for p in parts]


@pytest.fixture()
def runs(spark):
    return {"A": staged(spark, [(1, 5000, ["War"], {}), (2, 6000, ["War", "Noir"], {})], 100.0),
            "B": staged(spark, [(2, 7000, ["Drama"], {"title": "B"}), (3, None, ["Drama"], {"year_month": "2002-01"})], 120.0),
            "C": staged(spark, [(1, 9000, ["Noir"], {}), (3, 8000, ["Opera"], {}), (4, 4000, ["Opera"], {"year_month": "2003-05"})], 130.0),
            "D": staged(spark, [(2, None, [], {"title": "D"})], 110.0)}


def load(warehouse, runs, names):
    for name in names:
        state = load_batch(warehouse, runs[name], name, T1)
    return state


def test_repairs_in_any_order_leave_the_right_history(spark, scratch, runs):
    right = contents(load(Warehouse(spark, f"{scratch}/right"), runs, "ABD"))
    first, second = Warehouse(spark, f"{scratch}/first"), Warehouse(spark, f"{scratch}/second")
    before = load(first, runs, "ACD")
    load(first, runs, "B")
    after = take_out(first, "C")
    assert contents(after) == right
    assert {b: e.path for b, e in after.fact_batches.items() if b != "B"} == {b: e.path for b, e in before.fact_batches.items() if b != "C"}
    keys = [dict(map(tuple, s.table("dim_movie").select("movie_id", "movie_key").collect())) for s in (before, after)]
    assert all(keys[0][m] == keys[1][m] for m in (1, 2, 3))
    assert take_out(first, "C").version == after.version

    load(second, runs, "ACD")
    take_out(second, "C")
    assert contents(load(second, runs, "BB")) == right


def test_last_run_taken_out_leaves_empty_tables(spark, scratch, runs):
    warehouse = Warehouse(spark, f"{scratch}/wh")
    load(warehouse, runs, "A")
    assert {r["row_count"] for r in take_out(warehouse, "A").row_counts().collect()} == {0}


def test_movies_that_break_limits_are_set_aside_whole(spark, scratch, runs):
    warehouse = Warehouse(spark, f"{scratch}/wh")
    load(warehouse, runs, "A")
    run = staged(spark, [(1, 10 ** 13, ["Folk"], {"original_language": "x" * 11, "roi": 1e9}), (2, 999, ["y" * 51, "y" * 52, "Jazz"], {}),
                         (5, 10 ** 12, [], {"avg_rating": 9.9996, "popularity": float("nan")}), (6, 10 ** 12 - 1, ["z" * 50], {"avg_rating": 9.9994})])
    state, judged = load_with_quarantine(warehouse, run, "B", T1)
    assert {r.movie_id: r.breaches for r in judged.collect()} == {
        1: ["original_language", "revenue_usd", "roi"], 2: ["genre_name"], 5: ["avg_rating", "revenue_usd"], 6: []}
    movies = {r.movie_id: int(r.revenue_usd) for r in state.table("dim_movie").collect()}
    assert movies == {1: 5000, 2: 6000, 6: 10 ** 12 - 1}
    assert {r.genre_name for r in state.table("dim_genre").collect()} == {"War", "Noir", "z" * 50}
    aside = state.delivered("quarantined_movies").collect()
    assert {r.movie_id: (r.revenue, r.load_batch_id) for r in aside} == {1: (10 ** 13, "B"), 2: (999, "B"), 5: (10 ** 12, "B")}
    assert collect_violations(plan_load(state, staged(spark, []), "C", T1)) == []


def test_revenue_restatements_match_comparing_whole_reports(spark, scratch, runs):
    warehouse, expected, before = Warehouse(spark, f"{scratch}/wh"), {}, {}
    for name in "ABCD":
        state = load_batch(warehouse, runs[name], name, T1)
        facts = reports.latest_facts(state.table(FACTS), ["load_batch_id"])
        now = {(r.genre_name, r.movie_key): r.revenue_usd for r in facts.join(state.table("dim_movie_genre"), "movie_key").join(
            state.table("dim_genre"), "genre_key").where("revenue_usd is not null").collect()}
        for genre in {g for g, _ in {**before, **now}}:
            was, has = ({m: v for (g, m), v in report.items() if g == genre} for report in (before, now))
            added, lost = has.keys() - was.keys(), was.keys() - has.keys()
            restated = {m for m in has.keys() & was.keys() if has[m] != was[m]}
            if added or lost or restated:
                expected[name, genre] = (len(added), len(restated), len(lost), sum(has[m] for m in added), sum(has[m] - was[m] for m in restated),
                                         sum(was[m] for m in lost), sum(has.values()))
        before = now
    found = reports.revenue_restatements(state.table(FACTS), state.table("dim_movie"), state.delivered("delivered_movies"))
    assert {(r[0], r[1]): tuple(r)[2:] for r in found.collect()} == expected


def test_stream_takes_out_a_run_whose_later_file_breaks_a_limit(spark, scratch):
    from marquee.schemas import CPI_OBSERVATIONS, RATINGS
    from marquee.streaming import feeds
    from marquee.streaming.jobs import apply_catalog_stream

    ratings = spark.createDataFrame([(m, u, 0.5 + m % 9 / 2, T1) for m in range(30) for u in range(3)], RATINGS)
    warehouse, versions = Warehouse(spark, f"{scratch}/wh"), []

    def apply(checkpoint):
        stream = feeds.read_stream(spark, f"{scratch}/landing/*", MOVIES_METADATA, "*.parquet")
        apply_catalog_stream(spark, stream, ratings, spark.createDataFrame([], CPI_OBSERVATIONS), warehouse, f"{scratch}/work", checkpoint, 300)
        versions.append(warehouse.state().version)

    def land(batch, ids, language="en"):
        rows = [(m, f"Title {m}", "2001-03-04", 100, 5000, 9000 + m, 1.0 + m, language, "War", batch, T1) for m in ids]
        spark.createDataFrame(rows, MOVIES_METADATA).coalesce(1).write.parquet(f"{scratch}/landing/{batch}-{ids[0]}")

    land("r1", range(10))
    land("r2", range(5, 15))
    apply(f"{scratch}/ckpt")
    assert warehouse.state().applied == ["r1", "r2"]
    apply(f"{scratch}/lost-ckpt")        # all files are seen again, as after a crash before the checkpoint
    assert versions[1] == versions[0]
    land("r2", range(20, 25), "x" * 11)
    apply(f"{scratch}/ckpt")
    state = warehouse.state()
    assert state.applied == ["r1"] and {r.movie_id for r in state.table("dim_movie").collect()} == set(range(10))

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from marquee.operators.quality import constraint_violations
from marquee.plans import warehouse
from marquee.plans.warehouse import FACTS, CommitConflict, LoadRejected, Staged, Warehouse, WarehouseState, load_batch
from marquee.schemas import CPI_SERIES, MOVIE_FACTS, MOVIE_GENRES, WAREHOUSE_TABLES

T1 = datetime(2024, 3, 1, 2, 0)
T2 = datetime(2024, 3, 2, 2, 0)


def _staged(spark, movies, genres=(), revenue=5000, language="en"):
    facts = [(m, f"Title {m}", None, 100, 2000, revenue, 1.5, language, "Drama", 3.25, 4, 1.5, "2001-03", 0)
             for m in movies]
    fdf = spark.createDataFrame(facts, MOVIE_FACTS).withColumn("release_date", F.lit(None).cast("date"))
    cpi = spark.createDataFrame([("2001-03", 170.0), ("2001-04", 171.0)], CPI_SERIES)
    return Staged(fdf.select(*MOVIE_FACTS.fieldNames()),
                  spark.createDataFrame(list(genres), MOVIE_GENRES), cpi)


def _fact_counts(state):
    return {r["load_batch_id"]: r["n"] for r in
            state.table(FACTS).groupBy("load_batch_id").agg(F.count(F.lit(1)).alias("n")).collect()}


def test_batch_replacement_sequence(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    a = _staged(spark, [1, 2, 3], [(1, "Drama")])
    b = _staged(spark, [4, 5, 6])
    assert load_batch(wh, a, "A", T1).row_count(FACTS) == 3
    assert load_batch(wh, a, "A", T1).row_count(FACTS) == 3
    s3 = load_batch(wh, b, "B", T2)
    assert _fact_counts(s3) == {"A": 3, "B": 3}
    empty = Staged(a.movie_facts.limit(0), a.movie_genres.limit(0), a.cpi)
    s4 = load_batch(wh, empty, "A", T1)
    assert _fact_counts(s4) == {"B": 3}
    assert s4.row_count("dim_movie") == 6 and s4.row_count("dim_movie_genre") == 1


def test_rerun_keeps_dimension_keys(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    a = _staged(spark, [1, 2], [(1, "Drama"), (2, "War")])
    first = {r["movie_id"]: r["movie_key"] for r in load_batch(wh, a, "A", T1).table("dim_movie").collect()}
    again = load_batch(wh, a, "A", T2)
    assert {r["movie_id"]: r["movie_key"] for r in again.table("dim_movie").collect()} == first
    assert {r["created_at"] for r in again.table("dim_movie").collect()} == {T1}
    assert again.row_counts().count() == 6


def test_rejected_load_keeps_state(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    good = load_batch(wh, _staged(spark, [1, 2]), "A", T1)
    with pytest.raises(LoadRejected) as err:
        load_batch(wh, _staged(spark, [3], language="x" * 11), "B", T2)
    assert any(v["rule"] == "length" for v in err.value.violations)
    with pytest.raises(LoadRejected):
        load_batch(wh, _staged(spark, [4], revenue=2_000_000_000_000), "C", T2)
    now = wh.state()
    assert now.version == good.version and now.row_count("dim_movie") == 2


def test_batch_ids_are_text(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    load_batch(wh, _staged(spark, [1]), "run_007", T1)
    state = load_batch(wh, _staged(spark, [2]), "run_7", T1)
    assert _fact_counts(state) == {"run_007": 1, "run_7": 1}


def test_second_of_two_writers_fails(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/two")
    assert wh.state().version == 0
    wh.commit(WarehouseState(spark, wh.location, 1, marks={"a": "1"}))
    with pytest.raises(CommitConflict):
        wh.commit(WarehouseState(spark, wh.location, 1, marks={"b": "1"}))
    wh.commit(WarehouseState(spark, wh.location, 2, marks={"a": "1", "c": "1"}))
    assert wh.state().marks == {"a": "1", "c": "1"} and wh.state().version == 2


def test_of_many_writers_one_creates_the_version(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/many")

    def write(k):
        try:
            return wh.commit(WarehouseState(spark, wh.location, 1, marks={"by": str(k)})).marks["by"]
        except CommitConflict:
            return None

    with ThreadPoolExecutor(16) as pool:
        winners = [w for w in pool.map(write, range(64)) if w is not None]
    assert winners == [wh.state().marks["by"]]


def test_loads_at_once_both_end_up_in_the_warehouse(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    start = load_batch(wh, _staged(spark, [1]), "A", T1)
    with ThreadPoolExecutor(2) as pool:
        loads = [pool.submit(load_batch, wh, _staged(spark, [m], [(m, g)]), b, T2, start) for m, g, b in ((2, "War", "B"), (3, "Noir", "C"))]
        assert sorted(f.result().version for f in loads) == [2, 3]
    now = wh.state()
    assert now.applied == ["A", "B", "C"] and _fact_counts(now) == {"A": 1, "B": 1, "C": 1}
    movies, genres = now.table("dim_movie").collect(), now.table("dim_genre").collect()
    assert {r["movie_id"] for r in movies} == {1, 2, 3} and len({r["movie_key"] for r in movies}) == 3
    assert {r["genre_name"] for r in genres} == {"War", "Noir"} and len({r["genre_key"] for r in genres}) == 2


def test_leftovers_of_a_crashed_commit_block_nothing(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    spark.range(1).write.json(f"{scratch}/wh/manifests/v00000001.json.tmp")
    spark.range(1).write.json(f"{scratch}/wh/manifests/v00000002")
    assert wh.state().version == 0
    load_batch(wh, _staged(spark, [1]), "A", T1)
    assert load_batch(wh, _staged(spark, [2]), "B", T1).version == wh.state().version == 2


def test_late_run_keeps_values_of_later_runs(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    load_batch(wh, _staged(spark, [1, 2], [(1, "War")], revenue=7000), "B", T2)
    state = load_batch(wh, _staged(spark, [2, 3], [(2, "Noir")], revenue=5000), "A", T1)
    assert {r["movie_id"]: int(r["revenue_usd"]) for r in state.table("dim_movie").collect()} == {1: 7000, 2: 7000, 3: 5000}
    assert state.row_count("dim_movie_genre") == 2


def test_load_writes_only_the_ranges_and_links_it_touches(spark, scratch, monkeypatch):
    monkeypatch.setattr(warehouse, "MOST_LINK_PARTS", 2)
    wh, width = Warehouse(spark, f"{scratch}/wh"), warehouse.IDS_PER_RANGE
    first = load_batch(wh, _staged(spark, [1, width, 5 * width], [(1, "War"), (width, "War")]), "A", T1)
    assert {ids: e.row_count for ids, e in first.tables["dim_movie"].items()} == {"0": 1, "1": 1, "5": 1}
    second = load_batch(wh, _staged(spark, [width, width + 1], [(width, "War"), (width, "Noir")], revenue=7000), "B", T2)
    changed = {ids for ids, e in second.tables["dim_movie"].items() if first.tables["dim_movie"].get(ids) != e}
    assert changed == {"1"} and second.tables["dim_movie"]["1"].row_count == 2
    assert sorted(e.row_count for e in second.tables["dim_movie_genre"].values()) == [1, 2]
    assert {r["movie_id"]: int(r["revenue_usd"]) for r in second.table("dim_movie").collect()} == {
        1: 5000, width: 7000, width + 1: 7000, 5 * width: 5000}
    third = load_batch(wh, _staged(spark, [1], [(1, "Noir")]), "C", T2)
    assert [e.row_count for e in third.tables["dim_movie_genre"].values()] == [4]
    assert len({r["movie_key"] for r in third.table("dim_movie").collect()}) == 4
    assert not constraint_violations(third.all_tables(), WAREHOUSE_TABLES).collect()


def test_sparse_ids_share_a_range_and_older_warehouses_keep_theirs(spark, scratch):
    wh, ids = Warehouse(spark, f"{scratch}/wh"), [1, 250_000, 900_000]
    first = load_batch(wh, _staged(spark, ids), "A", T1)
    assert {name: e.row_count for name, e in first.tables["dim_movie"].items()} == {"0": 3}

    old = Warehouse(spark, f"{scratch}/old")
    narrow = warehouse.WarehouseState(spark, old.location, ids_per_range=100_000)
    narrow = load_batch(old, _staged(spark, ids), "A", T1, narrow)
    manifest = json.loads(narrow.to_json())
    del manifest["ids_per_range"]  # as it was written before
    found = warehouse.WarehouseState.from_json(spark, old.location, json.dumps(manifest))
    again = load_batch(old, _staged(spark, ids, revenue=7000), "B", T2, found)
    assert {name: e.row_count for name, e in again.tables["dim_movie"].items()} == {"0": 1, "2": 1, "9": 1}


def test_check_log_refuses_a_status_that_is_too_long(spark, scratch):
    import pytest

    from marquee.plans.refresh import CheckLog, LogRejected, append_results

    log = CheckLog(spark, f"{scratch}/log")
    results = "check_name string, status string, details string"
    append_results(log, spark.createDataFrame([("a", "PASS", None)], results), "b", datetime(2024, 3, 1))
    with pytest.raises(LogRejected):
        append_results(log, spark.createDataFrame([("a", "ELEVENCHARS", None)], results), "b", datetime(2024, 3, 2))
    assert log.read().count() == 1

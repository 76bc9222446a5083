from datetime import datetime, timedelta

from pyspark.sql import functions as F

from marquee.operators.relational import rating_summary
from marquee.schemas import RATINGS
from marquee.streaming import feeds


def _land(spark, folder, chunks, first=0):
    for i, rows in enumerate(chunks, start=first):
        spark.createDataFrame(rows, RATINGS).coalesce(1).write.parquet(f"{folder}/chunk{i:03d}")


def _stream(spark, landing):
    return feeds.read_stream(spark, f"{landing}/*", RATINGS, "*.parquet", files_per_trigger=1)


def _rows(n, start, late=False):
    base = datetime(2024, 1, 1) + timedelta(days=start)
    return [(i % 5, i % 7, (i % 10 + 1) / 2.0, base - (timedelta(days=30) if late else timedelta(0)) + timedelta(hours=i))
            for i in range(n)]


def test_summary_stream_matches_batch_and_survives_restart(spark, scratch):
    landing, sink, ckpt = f"{scratch}/landing", f"{scratch}/sink", f"{scratch}/ckpt"
    chunk_a, chunk_b = _rows(40, 0), _rows(25, 10, late=True) + [(None, 1, None, datetime(2024, 1, 5))]
    _land(spark, landing, [chunk_a])
    feeds.rating_summary_stream(_stream(spark, landing), sink, ckpt, timeout_s=300)
    _land(spark, landing, [chunk_b], first=1)
    feeds.rating_summary_stream(_stream(spark, landing), sink, ckpt, timeout_s=300)  # restart from checkpoint
    feeds.rating_summary_stream(_stream(spark, landing), sink, ckpt, timeout_s=300)  # nothing new arrives
    got = {r["movie_id"]: (r["avg_rating"], r["rating_count"]) for r in feeds.rating_summary_table(spark, sink).collect()}
    want = {r["movie_id"]: (r["avg_rating"], r["rating_count"])
            for r in rating_summary(spark.createDataFrame(chunk_a + chunk_b, RATINGS)).collect()}
    assert got == want


def test_dedup_stream_drops_repeats_only(spark, scratch):
    landing = f"{scratch}/landing"
    rows = _rows(20, 0)
    repeat = rows[:5] + [(None, None, None, datetime(2024, 1, 1)), (None, None, None, datetime(2024, 1, 1))]
    _land(spark, landing, [rows, repeat])
    stream = _stream(spark, landing)
    feeds.dedup_ratings_stream(stream, f"{scratch}/sink", f"{scratch}/ckpt", timeout_s=300)
    assert feeds.dedup_ratings_table(spark, f"{scratch}/sink").count() == 21


def test_daily_stream_counts_late_rows(spark, scratch):
    landing = f"{scratch}/landing"
    on_time, late = _rows(30, 40), _rows(10, 40, late=True)
    _land(spark, landing, [on_time, late])
    stream = _stream(spark, landing)
    feeds.daily_ratings_stream(stream, f"{scratch}/sink", f"{scratch}/ckpt", timeout_s=300)
    got = {r["day"]: r["n_rows"] for r in feeds.daily_ratings_table(spark, f"{scratch}/sink").collect()}
    want = {r["d"]: r["n"] for r in spark.createDataFrame(on_time + late, RATINGS)
            .groupBy(F.to_date("rated_at").alias("d")).agg(F.count(F.lit(1)).alias("n")).collect()}
    assert got == want


def test_catalog_stream_restart_applies_each_run_once(spark, data_dir, scratch):
    from marquee.plans.warehouse import Warehouse
    from marquee.schemas import MOVIES_METADATA
    from marquee.sources import tables
    from marquee.streaming.jobs import apply_catalog_stream

    source = f"{data_dir}/sf0.001"
    movies = tables.read_movies(spark, source)
    runs = tables.batch_ids(movies)[:3]
    landing = f"{scratch}/landing"

    def land(run, i):
        movies.filter(F.col("batch_id") == run).coalesce(1).write.parquet(f"{landing}/run{i:02d}")

    def stream():
        return feeds.read_stream(spark, f"{landing}/*", MOVIES_METADATA, "*.parquet", files_per_trigger=1)

    wh = Warehouse(spark, f"{scratch}/wh")
    ratings, obs = tables.read_ratings(spark, source), tables.read_observations(spark, source)
    land(runs[0], 0)
    land(runs[1], 1)
    apply_catalog_stream(spark, stream(), ratings, obs, wh, f"{scratch}/work", f"{scratch}/ckpt", 600)
    first = wh.state()
    assert first.applied == runs[:2]
    apply_catalog_stream(spark, stream(), ratings, obs, wh, f"{scratch}/work", f"{scratch}/ckpt", 600)
    assert wh.state().version == first.version          # restart with nothing new changes nothing
    land(runs[2], 2)
    apply_catalog_stream(spark, stream(), ratings, obs, wh, f"{scratch}/work", f"{scratch}/ckpt", 600)
    final = wh.state()
    assert final.applied == runs and final.version == first.version + 1
    assert set(final.fact_batches) == set(runs)


def test_time_limit_is_an_error(spark, scratch):
    import pytest

    _land(spark, f"{scratch}/landing", [_rows(5, k) for k in range(40)])
    with pytest.raises(TimeoutError):
        feeds.rating_summary_stream(_stream(spark, f"{scratch}/landing"), f"{scratch}/sink", f"{scratch}/ckpt", timeout_s=1)


def test_table_of_several_files_is_read_whole(spark, scratch):
    from marquee.streaming.jobs import ratings_stream_summary

    rows = _rows(30, 0) + _rows(30, 5)
    spark.createDataFrame(rows, RATINGS).repartition(3).write.parquet(f"{scratch}/ratings.parquet")
    got = {r["movie_id"]: r["rating_count"] for r in ratings_stream_summary(spark, scratch).collect()}
    assert got == {k: 12 for k in range(5)}


def test_first_copies_a_year_late_are_kept(spark, scratch):
    new = [(1, 1, 4.0, datetime(2024, 3, 1))]
    late = [(1, 2, 3.0, datetime(2023, 1, 1)), (1, 3, 3.0, datetime(2023, 2, 1)), new[0]]
    _land(spark, f"{scratch}/landing", [new, late[:1], late[1:]])
    feeds.dedup_ratings_stream(_stream(spark, f"{scratch}/landing"), f"{scratch}/sink", f"{scratch}/ckpt", timeout_s=300)
    assert sorted(r["user_id"] for r in feeds.dedup_ratings_table(spark, f"{scratch}/sink").collect()) == [1, 2, 3]


def test_run_in_two_files_is_applied_whole_and_in_order(spark, scratch):
    schema, seen = "batch_id string, movie_id long", []
    for k, rows in enumerate([[("r1", 1)], [("r2", 5)], [("r1", 2)]]):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{scratch}/landing/f{k}")
        stream = feeds.read_stream(spark, f"{scratch}/landing/*", spark.createDataFrame([], schema).schema, "*.parquet")
        feeds.catalog_upsert_stream(stream, lambda df, unit: seen.append((unit, sorted(r["movie_id"] for r in df.collect()))),
                                    f"{scratch}/landed", f"{scratch}/ckpt", timeout_s=300)
    assert seen == [("r1", [1]), ("r2", [5]), ("r1", [1, 2]), ("r2", [5])]


def test_repeats_after_a_stop_and_replayed_files_add_nothing(spark, scratch):
    landing, sink = f"{scratch}/landing", f"{scratch}/sink"
    rows = [*_rows(20, 0), (None, None, None, datetime(2024, 1, 1)), (1, 1, None, None)]
    _land(spark, landing, [rows])
    feeds.dedup_ratings_stream(_stream(spark, landing), sink, f"{scratch}/ckpt", timeout_s=300)
    _land(spark, landing, [_rows(5, 40), rows], first=1)
    feeds.dedup_ratings_stream(_stream(spark, landing), sink, f"{scratch}/ckpt", timeout_s=300)
    stored = sorted(map(str, feeds.dedup_ratings_table(spark, sink).collect()))
    assert len(stored) == len(set(stored)) == 27
    # With a new checkpoint the same micro-batches are applied again, as after a crash before they were committed.
    feeds.dedup_ratings_stream(_stream(spark, landing), sink, f"{scratch}/new-ckpt", timeout_s=300)
    assert sorted(map(str, feeds.dedup_ratings_table(spark, sink).collect())) == stored

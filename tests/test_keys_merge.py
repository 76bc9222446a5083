from datetime import datetime

from marquee.operators import keys, merge

T1 = datetime(2024, 3, 1, 2, 0)
T2 = datetime(2024, 3, 2, 2, 0)


def test_append_keys_dense_in_order_across_partitions(spark):
    ids = spark.range(0, 5000).selectExpr("(id * 7919) % 100003 AS movie_id").repartition(13)
    keyed = keys.append_keys(ids, ["movie_id"], "movie_key", 40)
    rows = sorted((r["movie_id"], r["movie_key"]) for r in keyed.collect())
    assert [k for _, k in rows] == list(range(41, 5041))


def test_insert_if_absent_keeps_existing(spark):
    existing = spark.createDataFrame([(1, "Drama"), (5, "War")], "genre_key bigint, genre_name string")
    incoming = spark.createDataFrame([("War",), ("Comedy",), ("Action",), ("Comedy",), ("drama",)], "genre_name string")
    got = {r["genre_name"]: r["genre_key"] for r in merge.insert_if_absent(existing, incoming, ["genre_name"], "genre_key").collect()}
    assert got == {"Drama": 1, "War": 5, "Action": 6, "Comedy": 7, "drama": 8}


def test_upsert_incoming_null_wins_and_keys_stay(spark):
    existing = spark.createDataFrame([(1, 10, 5000, T1), (2, 11, 7000, T1)],
                                     "movie_key bigint, movie_id bigint, revenue bigint, created_at timestamp")
    incoming = spark.createDataFrame([(10, None), (12, 3000)], "movie_id bigint, revenue bigint")
    out = merge.upsert(existing, incoming, ["movie_id"], "movie_key", ["revenue"], created="created_at", load_time=T2)
    got = {r["movie_id"]: (r["movie_key"], r["revenue"], r["created_at"]) for r in out.collect()}
    assert got == {10: (1, None, T1), 11: (2, 7000, T1), 12: (3, 3000, T2)}


def test_key_members_flags_new(spark):
    existing = spark.createDataFrame([(1, 1), (3, 2)], "movie_id bigint, movie_key bigint")
    incoming = spark.createDataFrame([(3,), (2,), (2,), (9,)], "movie_id bigint")
    got = {r["movie_id"]: (r["movie_key"], r["is_new"]) for r in merge.key_members(existing, incoming, ["movie_id"], "movie_key").collect()}
    assert got == {1: (1, False), 3: (2, False), 2: (3, True), 9: (4, True)}

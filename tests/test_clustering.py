import random

from pyspark.sql import functions as F

from marquee.operators import clustering


def _blobs(spark, n=60):
    rnd = random.Random(7)
    rows = []
    for i in range(n):
        centre = i % 3
        rows.append((i, 1.5 + centre + rnd.uniform(-0.1, 0.1), 10.0 * (centre + 1) + rnd.uniform(-1, 1),
                     1.0 + centre + rnd.uniform(-0.05, 0.05)))
    return spark.createDataFrame(rows, "movie_id bigint, avg_rating double, rating_count double, popularity double")


def test_rating_clusters_recover_blobs_in_order(spark):
    df = _blobs(spark)
    labels, model = clustering.rating_clusters(df)
    got = {r["movie_id"]: r["rating_cluster"] for r in labels.collect()}
    assert len(got) == 60
    assert all(got[i] == i % 3 for i in got)
    assert len(model.centres) == 3


def test_model_assign_reproduces_labels(spark):
    df = _blobs(spark)
    labels, model = clustering.rating_clusters(df)
    again = clustering.ClusterModel.from_json(model.to_json()).assign(df)
    a = {r["movie_id"]: r["rating_cluster"] for r in labels.collect()}
    b = {r["movie_id"]: r["rating_cluster"] for r in again.collect()}
    assert a == b


def test_rank_relabel_orders_by_mean(spark):
    rows = [(1, 0, 4.2), (2, 1, 2.0), (3, 2, 3.1), (4, 3, 3.1)]
    df = spark.createDataFrame(rows, "movie_id bigint, raw_cluster int, avg_rating double")
    got = {r["raw_cluster"]: r["rating_cluster"] for r in clustering.rank_relabel(df).collect()}
    assert got == {0: 3, 1: 0, 2: 1, 3: 2}


def test_standardize_zero_deviation_gives_zero(spark):
    df = spark.createDataFrame([(1, 1.0, 5.0, 2.0), (2, 3.0, 5.0, 2.0)],
                               "movie_id bigint, avg_rating double, rating_count double, popularity double")
    z = clustering.standardize(df, clustering.fit_scaler(df))
    got = {r["movie_id"]: (round(r["z_avg_rating"], 6), r["z_rating_count"]) for r in z.collect()}
    assert got == {1: (-0.707107, 0.0), 2: (0.707107, 0.0)}


def test_empty_input_gives_no_labels(spark):
    df = _blobs(spark).filter(F.lit(False))
    labels, model = clustering.rating_clusters(df)
    assert labels.count() == 0 and model.centres == []

"""Rating clusters: standardized features, k-means, labels ordered by mean rating.

Only model statistics reach the driver: three means, three deviations and
k centres. The fit runs on MLlib's distributed k-means; assignment of later
runs is a column expression over the saved centres, so scoring needs
neither a refit nor a Python UDF.

k-means|| draws its starting points per partition, so the seed alone does
not fix the result: the features are range-partitioned and sorted on the
movie id before the fit, which makes a rerun over the same data repeat it.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.operators.cleaning import complete_cases

FEATURES = ("avg_rating", "rating_count", "popularity")
K = 3
SEED = 42
MAX_ITER = 20
TOLERANCE = 1e-4


def z_name(feature: str) -> str:
    return f"z_{feature}"


@dataclass
class Scaler:
    """Per-feature mean and sample standard deviation (divisor n - 1)."""

    features: tuple[str, ...]
    means: tuple[float, ...]
    stds: tuple[float, ...]
    rows: int = 0

    def columns(self) -> list[F.Column]:
        out = []
        for f, m, s in zip(self.features, self.means, self.stds):
            z = (F.col(f) - F.lit(m)) / F.lit(s) if s else F.lit(0.0)
            out.append(z.cast("double").alias(z_name(f)))
        return out


def fit_scaler(rows: DataFrame, features: Sequence[str] = FEATURES) -> Scaler:
    aggs = [F.count(F.lit(1)).alias("_n")]
    for f in features:
        aggs += [F.avg(f).alias(f"m_{f}"), F.stddev_samp(f).alias(f"s_{f}")]
    stats = rows.agg(*aggs).first()
    means = tuple(float(stats[f"m_{f}"] or 0.0) for f in features)
    stds = tuple(float(stats[f"s_{f}"] or 0.0) for f in features)
    return Scaler(tuple(features), means, stds, int(stats["_n"]))


def feature_rows(enriched: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Movies whose features are all present (NULL and NaN excluded)."""
    return complete_cases(enriched, features)


def standardize(rows: DataFrame, scaler: Scaler, key: str = "movie_id") -> DataFrame:
    """``key`` plus ``z_<feature> = (f - mean) / std``; a zero deviation gives 0."""
    return rows.select(key, *scaler.columns())


def _fixed_layout(df: DataFrame, key: str) -> DataFrame:
    return df.repartitionByRange(key).sortWithinPartitions(key)


def kmeans_assign(z: DataFrame, key: str = "movie_id", features: Sequence[str] | None = None,
                  k: int = K, seed: int = SEED, max_iter: int = MAX_ITER,
                  tol: float = TOLERANCE, empty: bool | None = None) -> tuple[DataFrame, list[list[float]]]:
    """Euclidean k-means over the z columns; returns ``(key, raw_cluster)`` rows and the centres.

    Empty input gives no rows and no centres (pass ``empty`` when the row
    count is already known, to skip the check).
    """
    zcols = list(features) if features else [c for c in z.columns if c != key]
    schema = T.StructType([T.StructField(key, T.LongType()), T.StructField("raw_cluster", T.IntegerType())])
    if z.isEmpty() if empty is None else empty:
        return z.sparkSession.createDataFrame([], schema), []
    # MLlib needs at least k distinct points; fewer distinct points give fewer clusters.
    distinct_points = z.select(*zcols).distinct().limit(k).count()
    layout = _fixed_layout(z, key)
    if distinct_points < 2:
        centre = [float(v) for v in z.agg(*[F.avg(c) for c in zcols]).first()]
        return layout.select(key, F.lit(0).alias("raw_cluster"), *zcols), [centre]
    vectors = VectorAssembler(inputCols=zcols, outputCol="_features").transform(layout)
    model = KMeans(k=min(k, distinct_points), seed=seed, maxIter=max_iter, tol=tol, featuresCol="_features",
                   predictionCol="raw_cluster", distanceMeasure="euclidean").fit(vectors)
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    assigned = model.transform(vectors).select(key, F.col("raw_cluster").cast("int"), *zcols)
    return assigned, centres


def rank_relabel(clustered: DataFrame, raw: str = "raw_cluster", value: str = "avg_rating",
                 out: str = "rating_cluster") -> DataFrame:
    """Adds ``out``: 0 for the raw cluster with the lowest mean ``value``, 1 for the next, ...

    Equal means are ordered by raw id. The label table has one row per raw
    cluster, so broadcasting it is bounded by the number of clusters.
    """
    means = clustered.groupBy(raw).agg(F.avg(value).alias("_mean"))
    order = Window.orderBy(F.col("_mean").asc_nulls_last(), F.col(raw).asc())
    labels = means.select(raw, (F.row_number().over(order) - 1).cast("int").alias(out))
    return clustered.join(F.broadcast(labels), raw)


@dataclass
class ClusterModel:
    """A fitted scaling plus cluster centres indexed by ordered label."""

    scaler: Scaler
    centres: list[list[float]]

    def to_json(self) -> str:
        return json.dumps({"features": list(self.scaler.features), "means": list(self.scaler.means),
                           "stds": list(self.scaler.stds), "centres": self.centres})

    @classmethod
    def from_json(cls, text: str) -> "ClusterModel":
        d = json.loads(text)
        return cls(Scaler(tuple(d["features"]), tuple(d["means"]), tuple(d["stds"])), d["centres"])

    def save(self, spark: SparkSession, path: str) -> None:
        """Store the model as a one-row JSON dataset at ``path`` (replacing earlier output)."""
        spark.createDataFrame([(self.to_json(),)], "model string").coalesce(1).write.mode("overwrite").text(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ClusterModel":
        return cls.from_json(spark.read.text(path).first()["value"])

    def assign(self, rows: DataFrame, key: str = "movie_id", out: str = "rating_cluster") -> DataFrame:
        """Label of the nearest centre (Euclidean; ties to the lower label) for complete rows."""
        z = [F.col(z_name(f)) for f in self.scaler.features]
        scaled = feature_rows(rows, self.scaler.features).select(key, *self.scaler.columns())
        if not self.centres:
            return scaled.select(key, F.lit(None).cast("int").alias(out)).limit(0)
        candidates = []
        for label, centre in enumerate(self.centres):
            dist = sum(((zc - F.lit(c)) * (zc - F.lit(c)) for zc, c in zip(z, centre)), F.lit(0.0))
            candidates.append(F.struct(dist.alias("d"), F.lit(label).alias("label")))
        nearest = F.least(*candidates) if len(candidates) > 1 else candidates[0]
        return scaled.select(key, nearest.getField("label").cast("int").alias(out))


def rating_clusters(enriched: DataFrame, key: str = "movie_id",
                    features: Sequence[str] = FEATURES) -> tuple[DataFrame, ClusterModel]:
    """Three rating clusters labelled 0 (low) to 2 (top) by ascending mean ``avg_rating``.

    Returns ``(key, rating_cluster)`` for every movie with complete features,
    and the fitted model with its centres in label order.
    """
    rows = feature_rows(enriched, features).select(key, *features)
    scaler = fit_scaler(rows, features)
    z = standardize(rows, scaler, key)
    assigned, centres = kmeans_assign(z, key, empty=scaler.rows == 0)
    if not centres:
        empty = assigned.select(key, F.col("raw_cluster").alias("rating_cluster"))
        return empty, ClusterModel(scaler, [])
    # Scaling keeps the order of means, so the scaled rating ranks the clusters.
    labelled = rank_relabel(assigned, value=z_name(features[0]))
    labels = labelled.select("raw_cluster", "rating_cluster").distinct().orderBy("rating_cluster").collect()
    return labelled.select(key, "rating_cluster"), ClusterModel(scaler, [centres[r["raw_cluster"]] for r in labels])

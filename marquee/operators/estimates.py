"""Estimates of box-office revenue for movies whose revenue is missing.

A linear model of log revenue is learned from the movies that have one. Movies
are dealt into ``FOLDS`` by id, and each fold is estimated by a model that saw
the others only. A movie's own revenue thus never enters its estimate, and
estimates of known revenues show how good the unknown ones are.
"""

from __future__ import annotations

import json
import math
from dataclasses import asdict, dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.cleaning import MONEY_FLOOR

FOLDS = 5
LEAST_ROWS = 30


def _fold() -> Column:
    return F.pmod(F.xxhash64("movie_id"), F.lit(FOLDS)).cast("int")


def _features() -> dict[str, Column]:
    """What is known of a movie besides its revenue; missing values are 0 and marked as missing."""
    def known(name: str, low: float, high: float) -> Column:
        return F.when(F.col(name).between(low, high), F.col(name).cast("double"))  # NaN lies above every bound

    budget, runtime, rating = known("budget", 1, 1e12), known("runtime", 1, 600), known("avg_rating", 0, 10)
    return {
        "budget": F.coalesce(F.ln(budget), F.lit(0.0)), "no_budget": budget.isNull().cast("double"),
        "runtime": F.coalesce(runtime, F.lit(0.0)) / 100, "no_runtime": runtime.isNull().cast("double"),
        "rating": F.coalesce(rating, F.lit(0.0)), "no_rating": rating.isNull().cast("double"),
        "ratings": F.log1p(F.coalesce(known("rating_count", 0, 1e15), F.lit(0.0))),
        "popularity": F.log1p(F.coalesce(known("popularity", 0, 1e9), F.lit(0.0))),
    }


@dataclass
class RevenueModel:
    """Per fold: intercept, coefficients, and the range of log revenue seen."""

    intercepts: list[float]
    coefficients: list[list[float]]
    lowest: list[float]
    highest: list[float]

    def save(self, spark: SparkSession, path: str) -> None:
        """Store the model as one line of JSON at ``path``, replacing an earlier one."""
        spark.createDataFrame([(json.dumps(asdict(self)),)], "model string").coalesce(1).write.mode("overwrite").text(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RevenueModel":
        return cls(**json.loads(spark.read.text(path).first()["value"]))

    def estimate(self) -> Column:
        """Estimated revenue in US dollars, within the range of the revenues seen."""
        def of_fold(values: list[float]) -> Column:
            return F.get(F.array(*map(F.lit, values)), _fold())

        logs = of_fold(self.intercepts)
        for k, feature in enumerate(_features().values()):
            logs = logs + of_fold([c[k] for c in self.coefficients]) * feature
        return F.exp(F.least(F.greatest(logs, of_fold(self.lowest)), of_fold(self.highest)))


def fit_revenue(movies: DataFrame) -> RevenueModel:
    """A model learned from the movies with known revenue.

    With fewer than ``LEAST_ROWS`` of them outside a fold, its estimate is their
    geometric mean, and without any it is the smallest plausible amount.
    """
    known = (movies.where("revenue > 0").select(_fold().alias("fold"), F.ln("revenue").alias("label"),
                                                *[c.alias(n) for n, c in _features().items()]).checkpoint())
    rows = VectorAssembler(inputCols=list(_features()), outputCol="features").transform(known)
    model, floor = RevenueModel([], [], [], []), math.log(MONEY_FLOOR)
    for fold in range(FOLDS):
        others = rows.where(F.col("fold") != fold)
        n, mean, low, high = others.agg(F.count("*"), F.avg("label"), F.min("label"), F.max("label")).first()
        start, slopes = mean, [0.0] * len(_features())
        if n >= LEAST_ROWS:
            fitted = LinearRegression(regParam=0.01).fit(others)
            start, slopes = fitted.intercept, [float(c) for c in fitted.coefficients]
        model.intercepts.append(start if n else floor)
        model.coefficients.append(slopes)
        model.lowest.append(low if n else floor)
        model.highest.append(high if n else floor)
    return model


def revenue_estimates(movies: DataFrame, model: RevenueModel) -> DataFrame:
    """(movie_id, revenue, estimated_revenue) of every movie; known revenues stay beside their estimate."""
    return movies.select("movie_id", "revenue", model.estimate().alias("estimated_revenue"))

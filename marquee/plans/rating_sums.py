"""Ratings added up per movie, so that a daily run reads only the ratings that are new.

A store holds parts: the sum and number of ratings per movie of everything that
arrived up to some time, then of what arrived after it, and so on. A movie's mean
and count come from adding up its rows, one for each part that has the movie. Every
``FOLD`` parts are added up into one, so a run reads a few rows per movie instead
of all ratings. Each change is one commit file, so a run that is repeated after a
crash adds nothing twice.
"""

from __future__ import annotations

import json
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.sources.commit_files import CommitFolder

FOLD = 8
# Given as the time of a history that had arrived before anything in the feed after it.
BEFORE_FEED = datetime(1970, 1, 1, tzinfo=timezone.utc)
SUMS = "movie_id bigint, total double, n_ratings bigint"


class RatingSums:
    """Stored sums at ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")

    def _commits(self) -> CommitFolder:
        return CommitFolder(self.spark, f"{self.location}/commits")

    def _current(self) -> dict:
        commits = self._commits()
        names = [n for n in commits.names() if n.endswith(".json") and not n.startswith(".")]
        return json.loads(commits.read(names[-1])) if names else {"version": 0, "until": None, "parts": []}

    def _read(self, parts: list[str]) -> DataFrame:
        return self.spark.read.schema(SUMS).parquet(*parts) if parts else self.spark.createDataFrame([], SUMS)

    def until(self) -> datetime | None:
        """The time up to which ratings have been added, in UTC."""
        micros = self._current()["until"]
        return None if micros is None else datetime.fromtimestamp(micros / 1e6, timezone.utc)

    def add(self, ratings: DataFrame, until: datetime, arrived: str | None = None) -> "RatingSums":
        """Add the ratings that arrived since the last call, up to and including ``until``.

        ``arrived`` names the column with a rating's time of arrival. Without it all
        of ``ratings`` is new, as for a history that was closed at ``until``. If the
        store has reached ``until`` already, nothing changes.
        """
        end = _micros(until)
        while True:
            current = self._current()
            if current["until"] is not None and end <= current["until"]:
                return self
            new = ratings
            if arrived is not None:
                # Compared as times, so that the limits reach the scan of the files.
                new = new.where(F.col(arrived) <= F.timestamp_micros(F.lit(end)))
                if current["until"] is not None:
                    new = new.where(F.col(arrived) > F.timestamp_micros(F.lit(current["until"])))
            parts, path = current["parts"], f"{self.location}/parts/{uuid.uuid4().hex}"
            sums = new.groupBy("movie_id").agg(F.sum("rating").alias("total"), F.count("rating").alias("n_ratings"))
            if len(parts) >= FOLD:
                sums, parts = _added(self._read(parts).unionByName(sums)), []
            sums.write.parquet(path)
            version = current["version"] + 1
            if self._commits().create(f"v{version:08d}.json", json.dumps({"version": version, "until": end, "parts": [*parts, path]})):
                return self

    def summary(self) -> DataFrame:
        """Mean and number of the ratings of each movie, as if all of them were read."""
        sums = _added(self._read(self._current()["parts"]))
        return sums.select("movie_id", (F.col("total") / F.nullif("n_ratings", F.lit(0))).alias("avg_rating"), F.col("n_ratings").alias("rating_count"))


def _added(sums: DataFrame) -> DataFrame:
    return sums.groupBy("movie_id").agg(F.sum("total").alias("total"), F.sum("n_ratings").alias("n_ratings"))


def _micros(time: datetime) -> int:
    """Microseconds since 1970; a time without a zone is in the driver's zone, as Spark returns them."""
    return round(time.timestamp() * 1e6)

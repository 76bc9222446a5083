"""Streaming jobs over landed Parquet files.

Sources are file streams over a landing folder (optionally one file
pattern within it), so each new file is a new micro-batch. Every job keeps
its progress in a checkpoint folder: a restart resumes after the last
committed micro-batch.

Sinks are exactly-once. Aggregates run in ``update`` mode and each
micro-batch's changed rows go to their own ``batch=<id>`` folder, written
with overwrite, so a replayed micro-batch rewrites the same folder instead
of adding rows; the current table is, per key, the row of the greatest
batch id. The deduplicated feed keeps the new rows of each micro-batch in the
same way.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from marquee.functions import utc_day
from marquee.schemas import RATINGS
from marquee.sources.parquet_io import read_or_empty

# Ratings may arrive this long after their rated_at and must still count.
RATING_LATENESS = "41 days"
DEDUP_KEYS = ("movie_id", "user_id", "rating", "rated_at")


def read_stream(spark: SparkSession, folder: str, schema: T.StructType, pattern: str | None = None,
                files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over ``folder`` (only files matching ``pattern``, if given)."""
    reader = spark.readStream.schema(schema)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def table_stream(spark: SparkSession, folder: str, name: str, schema: T.StructType) -> DataFrame:
    """A stream over the table ``name`` in ``folder``, be it one file or a folder of part files."""
    path = f"{folder}/{name}.parquet"
    files = spark.read.schema(schema).parquet(path).inputFiles()
    if any(f.endswith(f"/{name}.parquet") for f in files):
        return read_stream(spark, folder, schema, f"{name}.parquet")
    return read_stream(spark, path, schema)


def _versioned_writer(sink: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")
    return write


def latest_rows(spark: SparkSession, sink: str, keys: Sequence[str], schema: T.StructType) -> DataFrame:
    """Current table of an update-mode sink: per key, the row of the greatest micro-batch."""
    cols = [f.name for f in schema.fields if f.name not in keys]
    updates = read_or_empty(spark, sink, T.StructType([*schema.fields, T.StructField("batch", T.LongType())]))
    best = F.max_by(F.struct(*cols), F.col("batch"))
    return (updates.groupBy(*keys).agg(best.alias("_row"))
                   .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in cols]))


def _run(query: StreamingQuery, timeout_s: int | None) -> StreamingQuery:
    """Wait until all landed files are processed; a passed time limit stops the stream and is an error."""
    if timeout_s is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout_s):
        query.stop()
        raise TimeoutError(f"the stream was stopped after {timeout_s} s with files left; its checkpoint keeps what is done")
    if query.exception() is not None:
        raise query.exception()
    return query


# ------------------------------------------------------------ rating feed

SUMMARY = T.StructType([T.StructField("movie_id", T.LongType()), T.StructField("avg_rating", T.DoubleType()),
                        T.StructField("rating_count", T.LongType())])
DEDUPED = T.StructType([*RATINGS.fields, T.StructField("batch", T.LongType()), T.StructField("month", T.StringType())])
DAILY = T.StructType([T.StructField("day", T.DateType()), T.StructField("n_rows", T.LongType()),
                      T.StructField("n_rated", T.LongType()), T.StructField("avg_rating", T.DoubleType())])


def rating_summary_stream(ratings: DataFrame, sink: str, checkpoint: str,
                          timeout_s: int | None = None) -> StreamingQuery:
    """Per-movie mean and count of ratings, however late they arrive.

    There is no watermark: a late rating still updates its movie, so the
    state holds one small row per movie.
    """
    agg = ratings.groupBy("movie_id").agg(F.avg("rating").alias("avg_rating"),
                                          F.count("rating").alias("rating_count"))
    query = (agg.writeStream.outputMode("update").foreachBatch(_versioned_writer(sink))
                .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return _run(query, timeout_s)


def rating_summary_table(spark: SparkSession, sink: str) -> DataFrame:
    return latest_rows(spark, sink, ["movie_id"], SUMMARY)


def daily_ratings_stream(ratings: DataFrame, sink: str, checkpoint: str, lateness: str = RATING_LATENESS,
                         timeout_s: int | None = None) -> StreamingQuery:
    """Rating volume and mean per UTC day of ``rated_at``, accepting ratings up to ``lateness`` late.

    Days are one-day event-time windows (aligned to UTC midnight), so the
    watermark lets Spark drop a day's state once no late rating can reach it.
    """
    day = F.window("rated_at", "1 day")
    agg = (ratings.withWatermark("rated_at", lateness)
                  .groupBy(day.alias("w"))
                  .agg(F.count(F.lit(1)).alias("n_rows"), F.count("rating").alias("n_rated"),
                       F.avg("rating").alias("avg_rating"))
                  .select(utc_day(F.col("w.start")).alias("day"), "n_rows", "n_rated", "avg_rating"))
    query = (agg.writeStream.outputMode("update").foreachBatch(_versioned_writer(sink))
                .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return _run(query, timeout_s)


def daily_ratings_table(spark: SparkSession, sink: str) -> DataFrame:
    return latest_rows(spark, sink, ["day"], DAILY)


def dedup_ratings_stream(ratings: DataFrame, sink: str, checkpoint: str, timeout_s: int | None = None) -> StreamingQuery:
    """Append each distinct rating once; repeats (equal in every column, NULLs equal) are dropped.

    A repeat has the same ``rated_at`` as the first copy. Each micro-batch is
    therefore compared with the stored ratings of its own months only, and no
    repeat gets through and no first copy is dropped, however long the stream was
    stopped or a rating was on its way.
    """
    month = F.coalesce(F.date_format(utc_day(F.col("rated_at")), "yyyy-MM"), F.lit("none"))

    def each(batch: DataFrame, batch_id: int) -> None:
        touched = [r[0] for r in batch.select(month).distinct().collect()]
        stored = (read_or_empty(batch.sparkSession, sink, DEDUPED)
                  .where((F.col("batch") < batch_id) & F.col("month").isin(touched)))
        new = batch.select(*DEDUP_KEYS).subtract(stored.select(*DEDUP_KEYS)).withColumn("month", month)
        new.hint("rebalance", "month").write.mode("overwrite").partitionBy("month").parquet(f"{sink}/batch={batch_id}")

    query = (ratings.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
                    .trigger(availableNow=True).start())
    return _run(query, timeout_s)


def dedup_ratings_table(spark: SparkSession, sink: str) -> DataFrame:
    return read_or_empty(spark, sink, DEDUPED).select(*DEDUP_KEYS)


RESTATED = T.StructType([T.StructField("rated_day", T.DateType()), T.StructField("as_of", T.DateType()), T.StructField("n_rows", T.LongType()),
                         T.StructField("n", T.LongType()), T.StructField("total", T.DoubleType())])


def restatement_stream(feed: DataFrame, sink: str, checkpoint: str, timeout_s: int | None = None) -> StreamingQuery:
    """Rows, ratings and their sum per day rated and day of arrival, however late a rating is.

    The state holds one small row for each pair of days that occurs. Rows
    without either time are left out.
    """
    agg = (feed.where("rated_at is not null and arrived_at is not null")
           .groupBy(utc_day(F.col("rated_at")).alias("rated_day"), utc_day(F.col("arrived_at")).alias("as_of"))
           .agg(F.count("*").alias("n_rows"), F.count("rating").alias("n"), F.sum("rating").alias("total")))
    query = (agg.writeStream.outputMode("update").foreachBatch(_versioned_writer(sink))
                .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return _run(query, timeout_s)


def restatement_table(spark: SparkSession, sink: str, ratings: DataFrame) -> DataFrame:
    """Each rated day's figures as known at the end of each day on which more of its ratings arrived.

    ``ratings`` had all arrived before the stream began.
    """
    arrived = latest_rows(spark, sink, ["rated_day", "as_of"], RESTATED)
    before = (ratings.where("rated_at is not null").groupBy(utc_day(F.col("rated_at")).alias("rated_day"))
              .agg(F.count("*").alias("n_rows"), F.count("rating").alias("n"), F.sum("rating").alias("total")))
    so_far = Window.partitionBy("rated_day").orderBy(F.col("as_of").asc_nulls_first())
    n = F.sum("n").over(so_far)
    return (arrived.unionByName(before, allowMissingColumns=True)
            .select("rated_day", "as_of", F.sum("n_rows").over(so_far).alias("n_rows"), n.alias("n_rated"),
                    (F.sum("total").over(so_far) / F.nullif(n, F.lit(0))).alias("avg_rating"))
            .where("as_of is not null"))


CHART = T.StructType([T.StructField("day", T.DateType()), T.StructField("rank", T.IntegerType()),
                      T.StructField("movie_id", T.LongType()), T.StructField("n_ratings", T.LongType())])


def top_movies_stream(ratings: DataFrame, work: str, checkpoint: str, size: int = 10, timeout_s: int | None = None) -> StreamingQuery:
    """Keep each day's chart of most rated movies up to date, however late ratings arrive.

    Each micro-batch's ratings are kept under ``work`` by month, and the charts
    of the months it touches are made anew from all their ratings. Repeats, equal
    in all four columns, count once. A replayed micro-batch replaces what it
    wrote. Ties go to the smaller movie id.
    """
    def each(batch: DataFrame, batch_id: int) -> None:
        spark, day = batch.sparkSession, utc_day(F.col("rated_at"))
        rows = (batch.where("movie_id is not null and rating is not null and rated_at is not null").select(*DEDUP_KEYS).distinct()
                .withColumn("month", F.date_format(day, "yyyy-MM")).hint("rebalance", "month"))
        rows.write.mode("overwrite").partitionBy("month").parquet(f"{work}/ratings/batch={batch_id}")
        kept = read_or_empty(spark, f"{work}/ratings", DEDUPED)
        touched = [r["month"] for r in kept.where(F.col("batch") == batch_id).select("month").distinct().collect()]
        place = Window.partitionBy("day").orderBy(F.desc("n_ratings"), "movie_id")
        charts = (kept.where(F.col("month").isin(touched)).select(*DEDUP_KEYS).distinct()
                  .groupBy(day.alias("day"), "movie_id").agg(F.count("*").alias("n_ratings"))
                  .withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= size))
        charts.select(*CHART.fieldNames()).write.mode("overwrite").parquet(f"{work}/charts/batch={batch_id}")

    query = (ratings.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
                    .trigger(availableNow=True).start())
    return _run(query, timeout_s)


def top_movies_table(spark: SparkSession, work: str) -> DataFrame:
    """Each day's latest chart."""
    charts = read_or_empty(spark, f"{work}/charts", T.StructType([*CHART.fields, T.StructField("batch", T.LongType())]))
    return charts.join(charts.groupBy("day").agg(F.max("batch").alias("batch")), ["day", "batch"]).select(*CHART.fieldNames())


# ------------------------------------------------------- catalogue landing


def catalog_upsert_stream(catalog: DataFrame, apply_unit: Callable[[DataFrame, str], None], landed: str, checkpoint: str,
                          timeout_s: int | None = None) -> StreamingQuery:
    """Apply each landed run (one ``batch_id``) in ascending order, with all of its rows.

    Every micro-batch's rows are kept under ``landed``. If more files of a run
    arrive later, the run is applied again with all its rows so far, and so are
    the runs after it, which keeps the order. Applying a run must replace what it
    did before; then a micro-batch replayed after a crash changes nothing.
    """
    def each(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{landed}/micro_batch={batch_id}")
        first = batch.sparkSession.read.parquet(f"{landed}/micro_batch={batch_id}").agg(F.min("batch_id")).first()[0]
        if first is None:
            return
        rows = batch.sparkSession.read.parquet(landed).drop("micro_batch").where(F.col("batch_id") >= first)
        for unit in sorted(r["batch_id"] for r in rows.select("batch_id").distinct().collect()):
            apply_unit(rows.filter(F.col("batch_id") == F.lit(unit)), unit)

    query = (catalog.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
                    .trigger(availableNow=True).start())
    return _run(query, timeout_s)

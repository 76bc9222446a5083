"""Check runs, the check log, the daily refresh and multi-run loading.

The check log is append-only: each check run adds new files to the log
folder and never rewrites earlier rows. Run ids continue after the largest
id in the log. A check run fails only after its results are saved.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import quality
from marquee.operators.keys import append_keys, max_key
from marquee.operators.relational import rating_summary
from marquee.plans.rating_sums import RatingSums
from marquee.plans.transform import extract_began, load_time_of, run_transform
from marquee.plans.warehouse import LoadRejected, Staged, Warehouse, WarehouseState, load_batch
from marquee.schemas import ETL_VALIDATION_LOG, VALIDATION_LOG
from marquee.sources.parquet_io import read_or_empty


TRANSFORM_WORKERS = 4


class ValidationFailed(Exception):
    """A check run whose verdict is FAILED; raised after its results were logged."""


class CheckLog:
    """An append-only check history stored as Parquet at ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")

    def read(self) -> DataFrame:
        return read_or_empty(self.spark, self.location, VALIDATION_LOG)

    def append(self, rows: DataFrame) -> None:
        rows.select(*VALIDATION_LOG.fieldNames()).write.mode("append").parquet(self.location)

    @classmethod
    def starting_from(cls, spark: SparkSession, location: str, prior: DataFrame | None) -> "CheckLog":
        """A log at a new ``location`` whose history begins with ``prior``."""
        log = cls(spark, location)
        if prior is not None:
            log.append(prior)
        return log


def _check_order() -> F.Column:
    order = None
    for i, name in enumerate(quality.CHECK_NAMES):
        cond = F.col("check_name") == name
        order = F.when(cond, i) if order is None else order.when(cond, i)
    return order.otherwise(len(quality.CHECK_NAMES))


class LogRejected(Exception):
    """Check results that break a declared rule of the log; nothing was appended."""


def check_log_rows(rows: DataFrame) -> None:
    """Raises :class:`LogRejected` if rows break the log's required columns, unique ids or text lengths."""
    broken = quality.table_violations(rows, ETL_VALIDATION_LOG, {}).select(*quality.VIOLATION_COLUMNS).collect()
    if broken:
        raise LogRejected(", ".join(f"{r['column_name']} {r['rule']}={r['violations']}" for r in broken))


def append_results(log: CheckLog, results: DataFrame, batch_id: str, run_time: datetime) -> DataFrame:
    """Append one check run; run ids follow the log's largest id, in check order."""
    start = max_key(log.read(), "run_id")
    rows = results.select(
        F.lit(batch_id).alias("batch_id"),
        F.lit(run_time).cast("timestamp").alias("run_timestamp"),
        "check_name", "status", "details",
        _check_order().alias("_order"),
    )
    keyed = append_keys(rows, ["_order", "check_name"], "run_id", start).drop("_order")
    check_log_rows(keyed)
    log.append(keyed)
    return keyed.select(*VALIDATION_LOG.fieldNames())


@dataclass
class CheckRun:
    results: DataFrame   # batch_id, check_name, status, details, value
    overall: str
    verdict: DataFrame


def validation_run(state: WarehouseState, batch_id: str, run_time: datetime, log: CheckLog,
                   raise_on_failure: bool = True) -> CheckRun:
    """Run the seven checks on ``state``, append them to ``log``, then judge.

    The seven result rows are small and bounded, so they are gathered once
    and reused for the log, the verdict and the caller. Raises
    :class:`ValidationFailed` after logging when the verdict is FAILED and
    ``raise_on_failure`` is set.
    """
    spark = state.spark
    rows = quality.check_suite(state.table("dim_movie"), state.table("fact_movie_performance")).collect()
    results = spark.createDataFrame(
        [(batch_id, r["check_name"], r["status"], r["details"], r["value"]) for r in rows],
        "batch_id string, check_name string, status string, details string, value bigint")
    append_results(log, results, batch_id, run_time)
    verdict = quality.verdict(results, batch_id)
    overall = "FAILED" if any(r["status"] == "FAIL" for r in rows) else "PASSED"
    if overall == "FAILED" and raise_on_failure:
        raise ValidationFailed(f"check run of {batch_id} FAILED")
    return CheckRun(results, overall, verdict)


@dataclass
class RefreshResult:
    staged: Staged
    state: WarehouseState
    checks: CheckRun


def daily_refresh(spark: SparkSession, movies: DataFrame, ratings: DataFrame, observations: DataFrame,
                  batch_id: str, staging_dir: str, warehouse: Warehouse, log: CheckLog,
                  load_time: datetime | None = None, run_time: datetime | None = None,
                  raise_on_failure: bool = True, rating_sums: RatingSums | None = None) -> RefreshResult:
    """Stage the index and catalogue, transform, load, then check; each stage needs the previous one.

    With ``rating_sums``, ``ratings`` is a feed with a column ``arrived_at``, of
    which only the rows are read that arrived since the store was last brought up
    to date; a store is started by adding the history before the feed to it.
    A rejected load raises :class:`LoadRejected` before any check runs; a
    FAILED verdict raises :class:`ValidationFailed` after the log is saved.
    """
    batch_rows = movies.filter(F.col("batch_id") == F.lit(batch_id))
    load_time = load_time or load_time_of(batch_rows)
    run_time = run_time or load_time
    summary = None if rating_sums is None else rating_sums.add(ratings, extract_began(batch_rows), "arrived_at").summary()
    staged, _ = run_transform(batch_rows, ratings, observations, staging_dir, summary=summary)
    state = load_batch(warehouse, staged, batch_id, load_time)
    checks = validation_run(state, batch_id, run_time, log, raise_on_failure)
    return RefreshResult(staged, state, checks)


def load_runs(spark: SparkSession, movies: DataFrame, ratings: DataFrame, observations: DataFrame,
              batches: list[str], work_dir: str, warehouse: Warehouse,
              load_times: dict[str, datetime] | None = None,
              summary: DataFrame | None = None) -> tuple[WarehouseState, dict[str, str]]:
    """Load ``batches`` in order; a rejected run leaves the state as it was.

    The rating history is aggregated once and checkpointed for all runs, unless
    its ``summary`` is given.
    Returns the final state and each run's outcome (``loaded`` or the reason).
    """
    if summary is None:
        summary = rating_summary(ratings).checkpoint()
    outcomes: dict[str, str] = {}

    def prepare(batch: str):
        rows = movies.filter(F.col("batch_id") == F.lit(batch))
        when = (load_times or {}).get(batch) or load_time_of(rows)
        staged, _ = run_transform(rows, ratings, observations, f"{work_dir}/staging/{batch}", summary=summary)
        return when, staged

    # Transforms of different runs are independent, so their (many small) jobs run concurrently;
    # the loads that follow depend on each other and run in order.
    with ThreadPoolExecutor(max_workers=TRANSFORM_WORKERS) as pool:
        prepared = list(pool.map(prepare, batches))
    state = warehouse.state()
    for batch, (when, staged) in zip(batches, prepared):
        try:
            state = load_batch(warehouse, staged, batch, when, state)
            outcomes[batch] = "loaded"
        except LoadRejected as rejected:
            outcomes[batch] = str(rejected)
    return state, outcomes

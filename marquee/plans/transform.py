"""The daily transform: one run's catalogue and the rating history to staged tables.

``clean -> enrich with rating aggregates -> ROI and month -> rating clusters``.
The enriched movie table is checkpointed once: the clustering fit, the
label ranking and the final join all read it, and without the checkpoint
each would re-aggregate the whole rating history.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from marquee.operators.cleaning import clean_catalog, explode_tags, rejected_catalog_rows
from marquee.operators.clustering import ClusterModel, rating_clusters
from marquee.operators.relational import add_roi_and_month, attach_ratings, rating_summary, stage_counts
from marquee.plans.warehouse import Staged
from marquee.schemas import CPI_SERIES, MOVIE_FACTS, MOVIE_GENRES
from marquee.sources.csv_io import write_csv
from marquee.sources.observations import latest_series
from marquee.sources.parquet_io import read_parquet, write_parquet

DEFAULT_SERIES = "IDX_URBAN_ALL"
log = logging.getLogger(__name__)


@dataclass
class TransformResult:
    movie_facts: DataFrame
    movie_genres: DataFrame
    model: ClusterModel


def enriched_movies(batch_rows: DataFrame, summary: DataFrame) -> DataFrame:
    """Cleaned movies with rating aggregates, ROI and release month, materialized once."""
    return add_roi_and_month(attach_ratings(clean_catalog(batch_rows), summary)).checkpoint()


def movie_facts(batch_rows: DataFrame, ratings: DataFrame | None = None,
                summary: DataFrame | None = None) -> TransformResult:
    """Staged movie facts and genres of one run.

    Pass ``summary`` (the rating aggregates) when several runs share one
    rating history, so it is aggregated once.
    """
    if summary is None:
        summary = rating_summary(ratings)
    enriched = enriched_movies(batch_rows, summary)
    clusters, model = rating_clusters(enriched)
    facts = enriched.join(clusters, "movie_id", "left").select(*MOVIE_FACTS.fieldNames())
    genres = explode_tags(enriched)
    return TransformResult(facts, genres, model)


def stage(result: TransformResult, cpi: DataFrame, staging_dir: str,
          quarantine: DataFrame | None = None) -> Staged:
    """Write the staged tables (Parquet, replacing earlier output) and read them back.

    The price series is also written as headed CSV; catalogue rows that
    cleaning removed go to a quarantine table beside the staged output.
    Later stages read the written files, so the learned clusters are fixed
    once written. The row count of each staged table is taken while it is
    written, logged, and returned with the tables.
    """
    root = staging_dir.rstrip("/")
    tables = {"movie_facts": result.movie_facts, "movie_genres": result.movie_genres, "cpi": cpi}
    seen = {name: Observation(f"staged_{name}") for name in tables}
    writes = [*[(write_parquet, df.observe(seen[name], F.count(F.lit(1)).alias("n")), f"{root}/{name}") for name, df in tables.items()],
              (write_csv, cpi.orderBy("year_month"), f"{root}/cpi_csv")]
    if quarantine is not None:
        writes.append((write_parquet, quarantine, f"{root}/quarantine"))
    # The outputs are independent, so they are written as concurrent jobs.
    with ThreadPoolExecutor(max_workers=len(writes)) as pool:
        for done in [pool.submit(fn, df, path) for fn, df, path in writes]:
            done.result()
    counts = {name: int(stats.get.get("n") or 0) for name, stats in seen.items()}
    log.info("staged in %s: %s", root, ", ".join(f"{name} {n} rows" for name, n in counts.items()))
    spark = result.movie_facts.sparkSession
    return Staged(
        read_parquet(spark, f"{root}/movie_facts", MOVIE_FACTS),
        read_parquet(spark, f"{root}/movie_genres", MOVIE_GENRES),
        read_parquet(spark, f"{root}/cpi", CPI_SERIES),
        counts,
    )


def run_transform(batch_rows: DataFrame, ratings: DataFrame, observations: DataFrame, staging_dir: str,
                  series: str = DEFAULT_SERIES, summary: DataFrame | None = None) -> tuple[Staged, ClusterModel]:
    """Transform and stage one run; the cluster model is saved beside the staged tables."""
    result = movie_facts(batch_rows, ratings, summary)
    cpi = latest_series(observations, series)
    staged = stage(result, cpi, staging_dir, rejected_catalog_rows(batch_rows))
    result.model.save(batch_rows.sparkSession, f"{staging_dir.rstrip('/')}/cluster_model")
    return staged, result.model


def staged_counts(staged: Staged) -> DataFrame:
    return stage_counts({"movie_facts": staged.movie_facts, "movie_genres": staged.movie_genres,
                         "cpi": staged.cpi})


def load_time_of(batch_rows: DataFrame):
    """Default load time of a run: when its extract finished (latest ``extracted_at``)."""
    return batch_rows.agg(F.max("extracted_at").alias("t")).first()["t"]


def extract_began(batch_rows: DataFrame):
    """When a run's extract began (earliest ``extracted_at``); later ratings aren't known to the run."""
    return batch_rows.agg(F.min("extracted_at").alias("t")).first()["t"]

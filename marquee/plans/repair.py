"""Repairs of a warehouse: loading around faulty movies, taking a run out, loading one late.

Each repair is one commit, so it takes effect whole or not at all, and doing it
twice changes nothing more. They rest on what the warehouse keeps of each run's
delivery: a late run needs no special call, as
:func:`marquee.plans.warehouse.load_batch` leaves the values of later runs alone.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.quality import movie_breaches
from marquee.operators.relational import resolve_bridge_keys
from marquee.plans.warehouse import FACTS, MOVIE_ATTRIBUTES, Staged, Warehouse, WarehouseState, load_batch
from marquee.schemas import MOVIE_FACTS


def load_with_quarantine(warehouse: Warehouse, staged: Staged, batch_id: str, load_time: datetime) -> tuple[WarehouseState, DataFrame]:
    """Load a run without the movies that would break a limit; returns the state and every movie's breaches.

    Such a movie is set aside whole: the run changes nothing that earlier runs
    stored of it, and brings none of its genres or months. It is written to the
    run's ``quarantined_movies`` table, in the same commit as the load.
    """
    judged = movie_breaches(staged.movie_facts, staged.movie_genres).checkpoint()
    broken = judged.where(F.size("breaches") > 0)
    sound = Staged(*[df.join(broken, "movie_id", "left_anti").select(df.columns) for df in (staged.movie_facts, staged.movie_genres)], staged.cpi)
    set_aside = staged.movie_facts.join(broken, "movie_id").select(*MOVIE_FACTS.fieldNames(), "breaches")
    return load_batch(warehouse, sound, batch_id, load_time, set_aside=set_aside), judged


def take_out(warehouse: Warehouse, batch_id: str) -> WarehouseState:
    """Take a run out of the warehouse, as if it had never been loaded; returns the committed state.

    Movies go back to the values of the latest other run that brought them.
    Movies, genres, links and months that no other run brought are removed. The
    facts of other runs aren't touched, and everything that stays keeps its key.
    A run that isn't loaded changes nothing.
    """
    def plan(current: WarehouseState) -> WarehouseState:
        if batch_id not in current.deliveries:
            return current
        nxt = current.next()
        del nxt.deliveries[batch_id]
        nxt.fact_batches.pop(batch_id, None)
        nxt.marks.pop(batch_id, None)
        for name, rows in _as_brought(nxt).items():
            nxt.tables[name] = warehouse.write_dimension(rows, name, nxt)
        return nxt

    return warehouse.change(plan)


def _as_brought(state: WarehouseState) -> dict[str, DataFrame]:
    """The dimensions and the bridge reduced to what the state's runs brought, with the latest run's values."""
    brought, index = state.delivered("delivered_movies").checkpoint(), state.delivered("delivered_cpi")
    newest = brought.groupBy("movie_id").agg(F.max_by(F.struct(*MOVIE_ATTRIBUTES), "load_batch_id").alias("newest"))
    movies = (state.table("dim_movie").select("movie_key", "movie_id", "created_at").join(newest, "movie_id")
              .select("movie_key", "movie_id", "newest.*", "created_at").checkpoint())
    links = brought.select("movie_id", F.explode("genre_names").alias("genre_name"))
    genres = state.table("dim_genre").join(links, "genre_name", "left_semi").checkpoint()
    values = index.groupBy("year_month").agg(F.max_by(F.struct("cpi_value", "yoy_pct_change"), "load_batch_id").alias("newest"))
    # A month that a remaining fact refers to stays even if only the run taken out had its index.
    months = (state.table("dim_cpi").join(values, "year_month", "left")
              .join(state.table(FACTS).select("cpi_key", F.lit(True).alias("used")).distinct(), "cpi_key", "left")
              .where(F.col("newest").isNotNull() | F.col("used")))
    return {
        "dim_movie": movies,
        "dim_genre": genres,
        "dim_movie_genre": state.table("dim_movie_genre").join(resolve_bridge_keys(links, movies, genres), ["movie_key", "genre_key"], "left_semi"),
        "dim_date": state.table("dim_date").join(brought, "year_month", "left_semi"),
        "dim_cpi": months.select("cpi_key", "year_month", *[
            F.when(F.col("newest").isNotNull(), F.col(f"newest.{c}")).otherwise(F.col(c)).alias(c) for c in ("cpi_value", "yoy_pct_change")]),
    }

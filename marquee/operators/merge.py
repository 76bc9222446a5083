"""Dimension merges: insert-if-absent and type-1 upsert, as pure functions.

Each takes the existing table and the incoming rows and returns the next
table; nothing is updated in place (Parquet has no MERGE), and the caller
writes the result to a new location.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.keys import append_keys, max_key
from marquee.operators.relational import by_shuffle


def insert_if_absent(existing: DataFrame, incoming: DataFrame, natural: Sequence[str],
                     key: str | None = None, start: int | None = None) -> DataFrame:
    """Existing rows untouched, plus incoming rows whose natural key is new.

    Incoming duplicates collapse to one row. With ``key``, new rows get keys
    after the current maximum (or after ``start``), in natural-key order.
    """
    natural = list(natural)
    cols = [c for c in existing.columns if c != key]
    new = (incoming.select(*cols).dropDuplicates(natural)
                   .join(existing.select(*natural), natural, "left_anti"))
    if key is not None:
        first = max_key(existing, key) if start is None else start
        new = append_keys(new, natural, key, first)
    return existing.unionByName(new.select(*existing.columns))


def upsert(existing: DataFrame, incoming: DataFrame, natural: Sequence[str], key: str,
           attributes: Sequence[str], created: str | None = None, load_time=None,
           start: int | None = None) -> DataFrame:
    """Type-1 merge on ``natural``: incoming attributes win, NULLs included.

    Rows only in ``existing`` are unchanged; matched rows keep ``key`` and
    ``created``; new rows get fresh keys and ``created = load_time``. A
    presence flag decides which side wins, so an incoming NULL replaces an
    old value (``coalesce`` would keep it). ``incoming`` must be unique on
    ``natural``.
    """
    natural = list(natural)
    incoming = incoming.select(*natural, *attributes)
    e, i = existing.alias("e"), incoming.withColumn("_given", F.lit(True)).alias("i")
    kept = e.join(i, natural, "left").select(*[
        F.when(F.col("i._given"), F.col(f"i.{c}")).otherwise(F.col(f"e.{c}")).alias(c) if c in attributes
        else F.col(c if c in natural else f"e.{c}").alias(c) for c in existing.columns])
    fresh = incoming.join(by_shuffle(existing.select(*natural)), natural, "left_anti")
    if created is not None:
        fresh = fresh.withColumn(created, F.lit(load_time).cast("timestamp"))
    first = max_key(existing, key) if start is None else start
    return kept.unionByName(append_keys(fresh, natural, key, first).select(*existing.columns))


def key_members(existing: DataFrame, incoming: DataFrame, natural: Sequence[str], key: str) -> DataFrame:
    """Every member of ``existing`` or ``incoming`` with its key and whether it is new.

    Existing members keep their key; new ones follow the largest existing
    key in natural-key order; repeated incoming members get one key.
    """
    natural = list(natural)
    merged = insert_if_absent(existing.select(*natural, key), incoming.select(*natural), natural, key)
    flagged = merged.join(existing.select(*natural).withColumn("_old", F.lit(True)), natural, "left")
    return flagged.select(*natural, key, F.col("_old").isNull().alias("is_new"))

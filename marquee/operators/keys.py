"""Surrogate keys: dense, ordered, assigned in parallel.

New members get ``start + 1, start + 2, ...`` in ascending natural-key
order. A global ``row_number`` would put every new member in one task;
instead the rows are range-partitioned on the natural key and sorted
within each partition, each row takes its position inside its partition,
and each partition adds the number of rows in all partitions before it.
The per-partition counts form a table with one row per partition, so the
broadcast of the offsets is bounded by the partition count, not the data.
The numbered rows are checkpointed once so the positions cannot change
between the two uses.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_ROW_BITS = 33  # monotonically_increasing_id keeps the partition id above bit 33


def max_key(df: DataFrame, key: str) -> int:
    """Largest key in ``df``, 0 when empty."""
    value = df.agg(F.max(key).alias("m")).first()["m"]
    return int(value) if value is not None else 0


def append_keys(rows: DataFrame, order: Sequence[str], key: str, start: int) -> DataFrame:
    """``rows`` with ``key`` = ``start`` + rank in ``order`` (1-based, dense)."""
    order = list(order)
    numbered = (rows.repartitionByRange(*order)
                    .sortWithinPartitions(*order)
                    .withColumn("_part", F.spark_partition_id())
                    .withColumn("_mid", F.monotonically_increasing_id())
                    .checkpoint())
    counts = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"),
    )
    position = F.col("_mid") - F.shiftleft(F.col("_part").cast("long"), _ROW_BITS)
    return (numbered.join(F.broadcast(offsets), "_part")
                    .withColumn(key, F.lit(int(start)) + F.col("_offset") + position + 1)
                    .drop("_part", "_mid", "_offset"))

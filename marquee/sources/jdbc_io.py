"""Relational-database import and export over JDBC.

Writes go through Spark's parallel JDBC writer (one connection per task,
``batchsize`` rows per round trip) after all merging has been done in
Spark, so the database only receives finished rows. Reads split the table
into ``num_partitions`` ranges of a numeric column, one query per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.schemas import STAR_TABLES


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "overwrite",
               batchsize: int = 10_000, properties: dict[str, str] | None = None) -> None:
    """Bulk-write ``df`` into ``table``; ``mode`` is a Spark save mode."""
    props = {"batchsize": str(batchsize), **(properties or {})}
    df.write.jdbc(url=url, table=table, mode=mode, properties=props)


def write_warehouse_jdbc(tables: dict[str, DataFrame], url: str, schema_prefix: str = "",
                         batchsize: int = 10_000, properties: dict[str, str] | None = None) -> None:
    """Export warehouse tables, parents first, each replacing its earlier copy."""
    for name in STAR_TABLES:
        if name in tables:
            write_jdbc(tables[name], url, f"{schema_prefix}{name}", "overwrite", batchsize, properties)


def read_jdbc(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
              lower_bound: int | None = None, upper_bound: int | None = None,
              num_partitions: int | None = None, properties: dict[str, str] | None = None) -> DataFrame:
    """Read ``table``; with a partition column, as ``num_partitions`` parallel range queries.

    Bounds only shape the ranges; rows outside them are still read by the
    first and last range.
    """
    props = dict(properties or {})
    if partition_column is None:
        return spark.read.jdbc(url=url, table=table, properties=props)
    if lower_bound is None or upper_bound is None:
        bounds = spark.read.jdbc(
            url=url,
            table=f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}) b",
            properties=props,
        ).first()
        lower_bound = int(bounds["lo"] or 0) if lower_bound is None else lower_bound
        upper_bound = int(bounds["hi"] or 0) + 1 if upper_bound is None else upper_bound
    return spark.read.jdbc(
        url=url, table=table, column=partition_column,
        lowerBound=lower_bound, upperBound=upper_bound,
        numPartitions=num_partitions or spark.sparkContext.defaultParallelism,
        properties=props,
    )

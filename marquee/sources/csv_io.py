"""Lossless headed CSV.

Quotes inside values are doubled, as Python's ``csv`` module writes them;
Spark's defaults would instead use a backslash escape and trim nothing on
read but trim on write. The options below round-trip NULL versus empty
text, leading and trailing spaces, commas, quotes, line breaks and
non-Latin text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

NULL_MARK = "\u0000"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": "yyyy-MM-dd",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as headed UTF-8 CSV at ``path``, replacing earlier output."""
    (df.write.mode("overwrite")
       .options(**_COMMON)
       .option("ignoreLeadingWhiteSpace", "false")
       .option("ignoreTrailingWhiteSpace", "false")
       .option("nullValue", "")
       .option("emptyValue", '""')
       .csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType, multiline: bool = True) -> DataFrame:
    """Read headed CSV with a declared schema; types are never inferred.

    ``multiline`` allows quoted line breaks; it stops Spark from splitting
    one file across tasks, so writers should produce many moderate files.
    """
    return (spark.read.schema(schema)
            .options(**_COMMON)
            # An unquoted empty field is NULL and a quoted one ("") is empty text. Spark
            # turns any field equal to nullValue into NULL, so nullValue must not be "".
            .option("nullValue", NULL_MARK)
            .option("emptyValue", "")
            .option("multiLine", "true" if multiline else "false")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .option("mode", "FAILFAST")
            .csv(path))


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read headed CSV with every column as text, for checking what was written."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return read_csv(spark, path, schema)

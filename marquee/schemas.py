"""Declared schemas of the raw inputs, the staged tables and the warehouse.

Every reader in the library applies one of these schemas, so no job infers
types (inference reads the data twice and turns ``2000-01`` into a timestamp).
The warehouse specs also carry the constraints that
:func:`marquee.operators.quality.constraint_violations` enforces, because
Parquet itself enforces none.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# ---------------------------------------------------------------- raw inputs

MOVIES_METADATA = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("release_date", T.StringType()),
    T.StructField("runtime", T.IntegerType()),
    T.StructField("budget", T.LongType()),
    T.StructField("revenue", T.LongType()),
    T.StructField("popularity", T.DoubleType()),
    T.StructField("original_language", T.StringType()),
    T.StructField("genres", T.StringType()),
    T.StructField("batch_id", T.StringType()),
    T.StructField("extracted_at", T.TimestampType()),
])

RATINGS = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("rated_at", T.TimestampType()),
])

# Ratings that arrive after the history was closed, with the time of arrival.
RATING_FEED = T.StructType([*RATINGS.fields, T.StructField("arrived_at", T.TimestampType())])

OBSERVATION = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("value", T.StringType()),
])

CPI_OBSERVATIONS = T.StructType([
    T.StructField("series_id", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("units", T.StringType()),
    T.StructField("payload", T.StructType([
        T.StructField("observations", T.ArrayType(OBSERVATION)),
    ])),
])

VALIDATION_LOG = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("batch_id", T.StringType()),
    T.StructField("run_timestamp", T.TimestampType()),
    T.StructField("check_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("details", T.StringType()),
])

RAW = {
    "movies_metadata": MOVIES_METADATA,
    "ratings": RATINGS,
    "rating_feed": RATING_FEED,
    "cpi_observations": CPI_OBSERVATIONS,
    "validation_log": VALIDATION_LOG,
}

# ------------------------------------------------------------- staged tables

MOVIE_FACTS = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("release_date", T.DateType()),
    T.StructField("runtime", T.IntegerType()),
    T.StructField("budget", T.LongType()),
    T.StructField("revenue", T.LongType()),
    T.StructField("popularity", T.DoubleType()),
    T.StructField("original_language", T.StringType()),
    T.StructField("genres", T.StringType()),
    T.StructField("avg_rating", T.DoubleType()),
    T.StructField("rating_count", T.LongType()),
    T.StructField("roi", T.DoubleType()),
    T.StructField("year_month", T.StringType()),
    T.StructField("rating_cluster", T.IntegerType()),
])

MOVIE_GENRES = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("genre_name", T.StringType()),
])

CPI_SERIES = T.StructType([
    T.StructField("year_month", T.StringType()),
    T.StructField("cpi_value", T.DoubleType()),
])

STAGED = {"movie_facts": MOVIE_FACTS, "movie_genres": MOVIE_GENRES, "cpi": CPI_SERIES}

# ----------------------------------------------------------------- warehouse


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    """A warehouse table: its schema and the constraints a load must keep."""

    name: str
    schema: T.StructType
    required: tuple[str, ...]
    unique: tuple[tuple[str, ...], ...]
    foreign_keys: tuple[ForeignKey, ...] = ()
    lengths: dict[str, int] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def decimals(self) -> dict[str, T.DecimalType]:
        return {f.name: f.dataType for f in self.schema.fields
                if isinstance(f.dataType, T.DecimalType)}


def _fields(*specs: tuple[str, T.DataType, bool]) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in specs])


MONEY = T.DecimalType(14, 2)

DIM_MOVIE = TableSpec(
    "dim_movie",
    _fields(
        ("movie_key", T.LongType(), False),
        ("movie_id", T.LongType(), False),
        ("title", T.StringType(), False),
        ("original_language", T.StringType(), True),
        ("runtime_minutes", T.IntegerType(), True),
        ("release_date", T.DateType(), True),
        ("budget_usd", MONEY, True),
        ("revenue_usd", MONEY, True),
        ("popularity_score", T.DecimalType(10, 4), True),
        ("created_at", T.TimestampType(), True),
    ),
    required=("movie_key", "movie_id", "title"),
    unique=(("movie_key",), ("movie_id",)),
    lengths={"original_language": 10},
)

DIM_GENRE = TableSpec(
    "dim_genre",
    _fields(("genre_key", T.LongType(), False), ("genre_name", T.StringType(), False)),
    required=("genre_key", "genre_name"),
    unique=(("genre_key",), ("genre_name",)),
    lengths={"genre_name": 50},
)

DIM_MOVIE_GENRE = TableSpec(
    "dim_movie_genre",
    _fields(("movie_key", T.LongType(), False), ("genre_key", T.LongType(), False)),
    required=("movie_key", "genre_key"),
    unique=(("movie_key", "genre_key"),),
    foreign_keys=(ForeignKey("movie_key", "dim_movie", "movie_key"),
                  ForeignKey("genre_key", "dim_genre", "genre_key")),
)

DIM_DATE = TableSpec(
    "dim_date",
    _fields(
        ("date_key", T.LongType(), False),
        ("full_date", T.DateType(), False),
        ("year", T.IntegerType(), False),
        ("month", T.IntegerType(), False),
        ("quarter", T.IntegerType(), False),
        ("year_month", T.StringType(), False),
    ),
    required=("date_key", "full_date", "year", "month", "quarter", "year_month"),
    unique=(("date_key",), ("full_date",)),
    lengths={"year_month": 7},
)

DIM_CPI = TableSpec(
    "dim_cpi",
    _fields(
        ("cpi_key", T.LongType(), False),
        ("year_month", T.StringType(), False),
        ("cpi_value", T.DecimalType(10, 3), False),
        ("yoy_pct_change", T.DecimalType(6, 3), True),
    ),
    required=("cpi_key", "year_month", "cpi_value"),
    unique=(("cpi_key",), ("year_month",)),
    lengths={"year_month": 7},
)

FACT_MOVIE_PERFORMANCE = TableSpec(
    "fact_movie_performance",
    _fields(
        ("fact_key", T.LongType(), False),
        ("movie_key", T.LongType(), False),
        ("date_key", T.LongType(), True),
        ("cpi_key", T.LongType(), True),
        ("avg_rating", T.DecimalType(4, 3), True),
        ("rating_count", T.LongType(), True),
        ("revenue_usd", MONEY, True),
        ("budget_usd", MONEY, True),
        ("roi", T.DecimalType(10, 4), True),
        ("rating_cluster", T.ShortType(), True),
        ("load_batch_id", T.StringType(), True),
        ("loaded_at", T.TimestampType(), True),
    ),
    required=("fact_key", "movie_key"),
    unique=(("fact_key",),),
    foreign_keys=(ForeignKey("movie_key", "dim_movie", "movie_key"),
                  ForeignKey("date_key", "dim_date", "date_key"),
                  ForeignKey("cpi_key", "dim_cpi", "cpi_key")),
    lengths={"load_batch_id": 40},
)

ETL_VALIDATION_LOG = TableSpec(
    "etl_validation_log",
    _fields(
        ("run_id", T.LongType(), False),
        ("batch_id", T.StringType(), False),
        ("run_timestamp", T.TimestampType(), True),
        ("check_name", T.StringType(), False),
        ("status", T.StringType(), False),
        ("details", T.StringType(), True),
    ),
    required=("run_id", "batch_id", "check_name", "status"),
    unique=(("run_id",),),
    lengths={"batch_id": 40, "check_name": 100, "status": 10},
)

# Load order: parents before children.
WAREHOUSE_TABLES: dict[str, TableSpec] = {
    spec.name: spec
    for spec in (DIM_DATE, DIM_CPI, DIM_GENRE, DIM_MOVIE, DIM_MOVIE_GENRE, FACT_MOVIE_PERFORMANCE)
}

# What a run brought to the warehouse, kept so that runs can be loaded late or taken out.
DELIVERIES: dict[str, T.StructType] = {
    "delivered_movies": T.StructType([
        *[T.StructField(f.name, f.dataType) for f in DIM_MOVIE.schema.fields if f.name not in ("movie_key", "created_at")],
        T.StructField("year_month", T.StringType()),
        T.StructField("genre_names", T.ArrayType(T.StringType())),
    ]),
    "delivered_cpi": T.StructType([T.StructField(f.name, f.dataType) for f in DIM_CPI.schema.fields if f.name != "cpi_key"]),
    "quarantined_movies": T.StructType([*MOVIE_FACTS.fields, T.StructField("breaches", T.ArrayType(T.StringType()))]),
}

STAR_TABLES: dict[str, TableSpec] = {**WAREHOUSE_TABLES, ETL_VALIDATION_LOG.name: ETL_VALIDATION_LOG}

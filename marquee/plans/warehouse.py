"""The star-schema warehouse on Parquet: versioned states and all-or-nothing loads.

Layout under a warehouse location::

    tables/<table>/v<version>-<id>/                    small dimensions, rewritten per load, and new genre links
    tables/dim_movie/v<version>-<id>/ids=<range>/      the movies of each range of ids that a load touched
    tables/fact_movie_performance/load_batch_id=<b>/v<version>-<id>/   one folder per batch
    tables/<delivery table>/load_batch_id=<b>/v<version>-<id>/         what a run brought
    manifests/v<version>.json                          the folders of a state

A load computes the next state from the current one, writes every changed
table to new folders, and only then creates the manifest that names them. A
manifest appears whole or not at all, and each version is created once: of two
loads that started from the same state the second finds its version taken, reads
the new state and plans again. Readers use the newest manifest, so a failed or
rejected load leaves the previous state in force and nothing is ever written over
data being read.

Facts are partitioned by batch: a load writes only its own batch's folder and the
manifest keeps referring to every other batch's folder, so a daily load costs one
batch, not the whole fact history. Movies lie in ranges of their ids, of which a
load reads, checks and rewrites only those that its movies fall into, and new
links between movies and genres are added beside the earlier ones. The manifest
also records each part's row count and largest key, so new keys start without a
scan of the table.

The warehouse also keeps what each run delivered: its movies with their genres,
its price index, and the movies set aside. With that, a run that is loaded late
doesn't replace the values of later ones, and a faulty run can be taken out again
(:mod:`marquee.plans.repair`).
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, field
from datetime import datetime
from functools import reduce
from urllib.parse import quote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions import fit_decimal
from marquee.operators.cleaning import conform_movies
from marquee.operators.keys import append_keys
from marquee.operators.merge import insert_if_absent, upsert
from marquee.operators.quality import VIOLATION_COLUMNS, constraint_violations, table_violations
from marquee.operators.relational import by_shuffle, resolve_bridge_keys, resolve_fact_keys
from marquee.operators.timeseries import period_change
from marquee.schemas import DELIVERIES, DIM_MOVIE, FACT_MOVIE_PERFORMANCE, WAREHOUSE_TABLES, TableSpec
from marquee.sources.commit_files import CommitFolder

FACTS = FACT_MOVIE_PERFORMANCE.name
DIMENSIONS = [n for n in WAREHOUSE_TABLES if n != FACTS]
KEYS = {"dim_date": "date_key", "dim_cpi": "cpi_key", "dim_genre": "genre_key",
        "dim_movie": "movie_key", "dim_movie_genre": None, FACTS: "fact_key"}
# So many consecutive ids make a range of movies, which therefore has no more rows than this. Ids are
# sparse, and each range costs a folder to write and to list: narrow ones would hold a few hundred movies.
IDS_PER_RANGE = 10_000_000
# The ranges of warehouses whose manifest doesn't name a width.
FIRST_IDS_PER_RANGE = 100_000
# When more loads than this have added links, the links are written anew as one part.
MOST_LINK_PARTS = 30
MOVIE_ATTRIBUTES = ["title", "original_language", "runtime_minutes", "release_date",
                    "budget_usd", "revenue_usd", "popularity_score"]


class CommitConflict(Exception):
    """Another writer has committed the version that this one wanted; nothing was committed."""


class LoadRejected(Exception):
    """A load whose would-be state breaks a declared constraint; nothing was committed."""

    def __init__(self, batch_id: str, violations: list[dict]):
        self.batch_id = batch_id
        self.violations = violations
        summary = ", ".join(f"{v['table_name']}.{v['column_name']} {v['rule']}={v['violations']}"
                            for v in violations)
        super().__init__(f"load of {batch_id} rejected: {summary}")


@dataclass
class Staged:
    """The three staged tables one load consumes, with their row counts if they were taken."""

    movie_facts: DataFrame
    movie_genres: DataFrame
    cpi: DataFrame
    counts: dict[str, int] = field(default_factory=dict)


@dataclass
class Entry:
    """Where a part of a table lies."""

    path: str
    row_count: int = 0
    max_key: int = 0


@dataclass
class WarehouseState:
    """One committed (or empty) version of the warehouse.

    ``tables`` has the parts of each dimension and of the bridge; those of
    ``dim_movie`` are named for their range of ids. ``deliveries`` has, for each
    applied run, what it brought by table name.
    ``marks`` has the marks under which runs were loaded, if any were given.
    A warehouse keeps the width of its ranges, ``ids_per_range``.
    """

    spark: SparkSession
    location: str
    version: int = 0
    tables: dict[str, dict[str, Entry]] = field(default_factory=dict)
    fact_batches: dict[str, Entry] = field(default_factory=dict)
    deliveries: dict[str, dict[str, Entry]] = field(default_factory=dict)
    marks: dict[str, str] = field(default_factory=dict)
    ids_per_range: int = IDS_PER_RANGE

    @property
    def applied(self) -> list[str]:
        """The loaded runs in ascending order."""
        return sorted(self.deliveries)

    def next(self) -> "WarehouseState":
        """A draft of the version that follows, equal to this one so far."""
        return WarehouseState(self.spark, self.location, self.version + 1, dict(self.tables), dict(self.fact_batches),
                              dict(self.deliveries), dict(self.marks), self.ids_per_range)

    def delivered(self, table: str, batches: Iterable[str] | None = None) -> DataFrame:
        """What the runs in ``batches`` (default all) brought, with their ``load_batch_id``."""
        schema = T.StructType([*DELIVERIES[table].fields, T.StructField("load_batch_id", T.StringType())])
        parts = [self.spark.read.schema(DELIVERIES[table]).parquet(self.deliveries[b][table].path).withColumn("load_batch_id", F.lit(b))
                 for b in (self.applied if batches is None else batches) if table in self.deliveries[b]]
        return reduce(DataFrame.unionByName, parts) if parts else self.spark.createDataFrame([], schema)

    def to_json(self) -> str:
        def plain(entries: dict) -> dict:
            return {k: plain(e) if isinstance(e, dict) else asdict(e) for k, e in entries.items()}

        return json.dumps({"version": self.version, "tables": plain(self.tables), "fact_batches": plain(self.fact_batches),
                           "deliveries": plain(self.deliveries), "marks": self.marks, "ids_per_range": self.ids_per_range}, indent=1)

    @classmethod
    def from_json(cls, spark: SparkSession, location: str, text: str) -> "WarehouseState":
        found = json.loads(text)

        def entries(rows: dict) -> dict[str, Entry]:
            return {k: Entry(**e) for k, e in rows.items()}

        return cls(spark, location, found["version"], {n: entries(parts) for n, parts in found["tables"].items()}, entries(found["fact_batches"]),
                   {b: entries(rows) for b, rows in found["deliveries"].items()}, found["marks"],
                   found.get("ids_per_range", FIRST_IDS_PER_RANGE))

    def parts(self, name: str) -> dict[str, Entry]:
        """Where the table lies, by batch for facts."""
        return self.fact_batches if name == FACTS else self.tables.get(name, {})

    def table(self, name: str, parts: Iterable[str] | None = None) -> DataFrame:
        """The table, or only those of its ``parts`` that exist."""
        spec, found = WAREHOUSE_TABLES[name], self.parts(name)
        paths = [found[p].path for p in (found if parts is None else parts) if p in found]
        if not paths:
            return self.spark.createDataFrame([], spec.schema)
        return self.spark.read.schema(spec.schema).parquet(*paths)

    def facts_of(self, batch_id: str) -> DataFrame:
        return self.table(FACTS, [batch_id])

    def max_key(self, name: str) -> int:
        return max([e.max_key for e in self.parts(name).values()], default=0)

    def row_count(self, name: str) -> int:
        return sum(e.row_count for e in self.parts(name).values())

    def row_counts(self) -> DataFrame:
        """One row per warehouse table with its row count (from the manifest, no scan)."""
        rows = [(n, self.row_count(n)) for n in WAREHOUSE_TABLES]
        return self.spark.createDataFrame(rows, "table_name string, row_count bigint")

    def all_tables(self) -> dict[str, DataFrame]:
        return {n: self.table(n) for n in WAREHOUSE_TABLES}


class Warehouse:
    """A warehouse location; :meth:`state` reads the newest committed version."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")

    def _manifests(self) -> CommitFolder:
        return CommitFolder(self.spark, f"{self.location}/manifests")

    def state(self) -> WarehouseState:
        manifests = self._manifests()
        versions = [n for n in manifests.names() if n.startswith("v") and n.endswith(".json")]
        if not versions:
            return WarehouseState(self.spark, self.location)
        return WarehouseState.from_json(self.spark, self.location, manifests.read(versions[-1]))

    def _folder(self, table: str, version: int, batch: str | None = None) -> str:
        tag = f"v{version:08d}-{uuid.uuid4().hex[:8]}"
        if batch is None:
            return f"{self.location}/tables/{table}/{tag}"
        return f"{self.location}/tables/{table}/load_batch_id={quote(batch, safe='')}/{tag}"

    def write_delivery(self, df: DataFrame, table: str, version: int, batch: str) -> Entry:
        """Write what a run brought to a new folder."""
        path, stats = self._folder(table, version, batch), Observation(f"{table}_stats")
        rows = df.select(*DELIVERIES[table].fieldNames()).observe(stats, F.count(F.lit(1)).alias("n"))
        rows.write.mode("errorifexists").parquet(path)
        return Entry(path, int(stats.get.get("n") or 0))

    def write_table(self, df: DataFrame, spec: TableSpec, version: int, batch: str | None = None) -> Entry:
        """Write one table to a new folder; its row count and largest key are observed during the write."""
        path = self._folder(spec.name, version, batch)
        key = KEYS[spec.name]
        stats = Observation(f"{spec.name}_stats")
        metrics = [F.count(F.lit(1)).alias("n")]
        if key is not None:
            metrics.append(F.max(key).alias("k"))
        narrow(df, spec).observe(stats, *metrics).write.mode("errorifexists").parquet(path)
        got = stats.get
        return Entry(path, int(got.get("n") or 0), int(got.get("k") or 0) if key is not None else 0)

    def write_dimension(self, df: DataFrame, name: str, state: WarehouseState) -> dict[str, Entry]:
        """Write rows of a dimension or of the bridge to a new folder for ``state``; returns its parts."""
        if name != DIM_MOVIE.name:
            entry = self.write_table(df, WAREHOUSE_TABLES[name], state.version)
            return {entry.path.rsplit("/", 1)[-1]: entry}
        path = self._folder(name, state.version)
        narrow(df, DIM_MOVIE).withColumn("ids", id_range(state.ids_per_range)).hint("rebalance", "ids").write.mode("errorifexists").partitionBy("ids").parquet(path)
        written = self.spark.read.schema(T.StructType([*DIM_MOVIE.schema.fields, T.StructField("ids", T.StringType())])).parquet(path)
        sizes = written.groupBy("ids").agg(F.count("*"), F.max(KEYS[name])).collect()
        return {ids: Entry(f"{path}/ids={ids}", n, key) for ids, n, key in sizes}

    def commit(self, state: WarehouseState) -> WarehouseState:
        """Create the manifest of ``state``; this is the commit point.

        Raises :class:`CommitConflict` if another writer was first with this version.
        """
        if not self._manifests().create(f"v{state.version:08d}.json", state.to_json()):
            raise CommitConflict(f"version {state.version} of {self.location} was committed by another writer")
        return state

    def change(self, plan: Callable[[WarehouseState], WarehouseState], state: WarehouseState | None = None) -> WarehouseState:
        """Commit what ``plan`` makes of the current state, and plan again if another writer was first.

        A plan that returns the state it was given changes nothing. ``state`` may
        be given if it was just read.
        """
        while True:
            state = state or self.state()
            planned = plan(state)
            if planned is state:
                return state
            try:
                return self.commit(planned)
            except CommitConflict:
                state = None

    def create_empty(self) -> WarehouseState:
        """Declare the warehouse tables empty, as a new version replacing what was current."""
        current = self.state()
        nxt = WarehouseState(self.spark, self.location, current.version + 1)
        for name in DIMENSIONS:
            nxt.tables[name] = self.write_dimension(self.spark.createDataFrame([], WAREHOUSE_TABLES[name].schema), name, nxt)
        return self.commit(nxt)


def id_range(width: int) -> F.Column:
    """The name of the range of ``width`` ids that a movie's id falls into."""
    return F.expr(f"movie_id div {width}").cast("string")


def narrow(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast every column to the declared type (decimals that do not fit become NULL)."""
    cols = []
    for f in spec.schema.fields:
        c = F.col(f.name)
        cols.append((c.try_cast(f.dataType) if isinstance(f.dataType, T.DecimalType) else c.cast(f.dataType))
                    .alias(f.name))
    return df.select(*cols)


# -------------------------------------------------------------- the load


@dataclass
class WouldBe:
    """What a load writes, before it is checked (decimals still wide).

    That is all rows of the small dimensions, the movies of every range of ids
    that the load touches, the new links and the new facts.
    """

    dimensions: dict[str, DataFrame]
    new_facts: DataFrame

    # Every table is checkpointed when planned, so the checks and the writes read short plans
    # of stored rows instead of re-planning the whole merge.


def month_members(movie_facts: DataFrame) -> DataFrame:
    """One dim_date row (without key) per distinct non-NULL release month."""
    ym = movie_facts.select("year_month").filter(F.col("year_month").isNotNull()).distinct()
    full = F.concat(F.col("year_month"), F.lit("-01")).try_cast("date")
    return ym.select(
        full.alias("full_date"),
        F.year(full).alias("year"),
        F.month(full).alias("month"),
        F.quarter(full).alias("quarter"),
        "year_month",
    ).filter(F.col("full_date").isNotNull())


def cpi_members(cpi: DataFrame, wide: bool = True) -> DataFrame:
    """Index months with their level and row-based yearly change, rounded half up."""
    p_value, p_change = (38, 38) if wide else (10, 6)
    changed = period_change(cpi)
    return changed.select(
        "year_month",
        fit_decimal("cpi_value", p_value, 3).alias("cpi_value"),
        fit_decimal("yoy_pct_change", p_change, 3).alias("yoy_pct_change"),
    )


LOAD_WORKERS = 4


def plan_load(state: WarehouseState, staged: Staged, batch_id: str, load_time: datetime) -> WouldBe:
    """What loading ``staged`` as ``batch_id`` writes: months, index, genres, movies, new links, facts.

    Each table is checkpointed once computed. The four dimensions do not
    depend on each other and are built as concurrent jobs; the bridge and
    the facts, which read the new dimensions, follow. Movies and months of the
    index that a later run has brought too keep that run's values.
    """
    later = [b for b in state.applied if b > batch_id]

    def dim_date():
        return insert_if_absent(state.table("dim_date"), month_members(staged.movie_facts),
                                ["full_date"], "date_key", state.max_key("dim_date")).checkpoint()

    def unless_later(rows: DataFrame, table: str, key: str) -> DataFrame:
        return rows.join(state.delivered(table, later).select(key).distinct(), key, "left_anti") if later else rows

    def dim_cpi():
        return upsert(state.table("dim_cpi"), unless_later(cpi_members(staged.cpi), "delivered_cpi", "year_month"), ["year_month"],
                      "cpi_key", ["cpi_value", "yoy_pct_change"], start=state.max_key("dim_cpi")).checkpoint()

    def dim_genre():
        genres = staged.movie_genres.select("genre_name").distinct()
        return insert_if_absent(state.table("dim_genre"), genres, ["genre_name"], "genre_key",
                                state.max_key("dim_genre")).checkpoint()

    def dim_movie():
        movies = unless_later(conform_movies(staged.movie_facts, wide=True), "delivered_movies", "movie_id")
        ids = staged.movie_facts.select("movie_id").union(staged.movie_genres.select("movie_id"))
        touched = [r[0] for r in ids.select(id_range(state.ids_per_range)).distinct().collect()]
        return upsert(state.table("dim_movie", touched), movies, ["movie_id"], "movie_key", MOVIE_ATTRIBUTES, created="created_at",
                      load_time=load_time, start=state.max_key("dim_movie")).checkpoint()

    with ThreadPoolExecutor(max_workers=LOAD_WORKERS) as pool:
        futures = {name: pool.submit(fn) for name, fn in
                   (("dim_date", dim_date), ("dim_cpi", dim_cpi), ("dim_genre", dim_genre), ("dim_movie", dim_movie))}
        dims = {name: f.result() for name, f in futures.items()}

        def bridge():
            pairs = resolve_bridge_keys(staged.movie_genres, dims["dim_movie"], dims["dim_genre"])
            return pairs.join(by_shuffle(state.table("dim_movie_genre")), ["movie_key", "genre_key"], "left_anti").checkpoint()

        def facts():
            rows = resolve_fact_keys(staged.movie_facts, dims["dim_movie"], dims["dim_date"], dims["dim_cpi"],
                                     batch_id, load_time, wide=True)
            keyed = append_keys(rows, ["movie_key"], "fact_key", state.max_key(FACTS))
            return keyed.select(*FACT_MOVIE_PERFORMANCE.columns).checkpoint()

        bridge_f, facts_f = pool.submit(bridge), pool.submit(facts)
        dims["dim_movie_genre"] = bridge_f.result()
        new_facts = facts_f.result()
    return WouldBe(dims, new_facts)


def would_be_violations(would_be: WouldBe) -> DataFrame:
    """Constraint breaches of a would-be state.

    Only what the load writes is checked. The rest passed when it was loaded and
    can't clash with it: a movie's id occurs in its own range only, new keys are
    larger than all earlier ones, and dimensions never lose keys.
    """
    tables = {**would_be.dimensions, FACTS: would_be.new_facts}
    return constraint_violations(tables, WAREHOUSE_TABLES).select(*VIOLATION_COLUMNS)


def collect_violations(would_be: WouldBe) -> list[dict]:
    """The breaches of :func:`would_be_violations` as rows; the tables are checked as concurrent jobs."""
    tables = {**would_be.dimensions, FACTS: would_be.new_facts}

    def check(name: str) -> list[dict]:
        rows = table_violations(tables[name], WAREHOUSE_TABLES[name], tables).select(*VIOLATION_COLUMNS)
        return [r.asDict() for r in rows.collect()]

    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        return [row for part in pool.map(check, list(tables)) for row in part]


def movies_with_genres(staged: Staged) -> DataFrame:
    """The movies a run brings: warehouse attributes, release month and genre names."""
    genres = staged.movie_genres.groupBy("movie_id").agg(F.array_sort(F.collect_set("genre_name")).alias("genre_names"))
    months = staged.movie_facts.select("movie_id", "year_month")
    return (conform_movies(staged.movie_facts).join(months, "movie_id").join(genres, "movie_id", "left")
            .withColumn("genre_names", F.coalesce("genre_names", F.array().cast("array<string>"))))


def load_batch(warehouse: Warehouse, staged: Staged, batch_id: str, load_time: datetime,
               state: WarehouseState | None = None, set_aside: DataFrame | None = None, mark: str | None = None) -> WarehouseState:
    """Load one run into the warehouse, all or nothing; returns the committed state.

    Raises :class:`LoadRejected` (committing nothing) when the would-be
    state breaks a constraint. The batch's earlier facts are replaced, other
    batches are untouched, and an empty batch only removes its facts. If another
    load commits meanwhile, this one is planned again on top of it. ``set_aside``
    has movies kept out of the run, to be recorded with it, and ``mark`` is kept
    in the state's ``marks``.
    """
    def plan(current: WarehouseState) -> WarehouseState:
        would_be = plan_load(current, staged, batch_id, load_time)
        breaches = collect_violations(would_be)
        if breaches:
            raise LoadRejected(batch_id, breaches)
        nxt = current.next()
        brought = {"delivered_movies": movies_with_genres(staged), "delivered_cpi": cpi_members(staged.cpi, wide=False)}
        if set_aside is not None:
            brought["quarantined_movies"] = set_aside
        # The tables are written to new folders as concurrent jobs; the manifest commit follows them all.
        with ThreadPoolExecutor(max_workers=LOAD_WORKERS) as pool:
            written = {name: pool.submit(warehouse.write_dimension, df, name, nxt)
                       for name, df in would_be.dimensions.items()}
            facts_written = pool.submit(warehouse.write_table, would_be.new_facts, FACT_MOVIE_PERFORMANCE, nxt.version, batch_id)
            delivered = {name: pool.submit(warehouse.write_delivery, df, name, nxt.version, batch_id) for name, df in brought.items()}
            parts = {name: f.result() for name, f in written.items()}
            nxt.deliveries[batch_id] = {name: f.result() for name, f in delivered.items()}
            facts_entry = facts_written.result()
        links = {p: e for p, e in (current.parts("dim_movie_genre") | parts["dim_movie_genre"]).items() if e.row_count > 0}
        nxt.tables |= parts | {"dim_movie": current.parts("dim_movie") | parts["dim_movie"], "dim_movie_genre": links}
        if len(links) > MOST_LINK_PARTS:
            nxt.tables["dim_movie_genre"] = warehouse.write_dimension(nxt.table("dim_movie_genre"), "dim_movie_genre", nxt)
        nxt.fact_batches.pop(batch_id, None)
        if facts_entry.row_count > 0:
            nxt.fact_batches[batch_id] = facts_entry
        nxt.marks.pop(batch_id, None)
        if mark is not None:
            nxt.marks[batch_id] = mark
        return nxt

    return warehouse.change(plan, state)

"""Data-quality checks, constraint enforcement and the check-run verdict.

The seven warehouse checks are fused per table: one aggregate computes
every count a table needs, the duplicate-id and orphan checks add one
grouped count and one anti join, and the counts become seven rows through
``inline``. Nothing is collected; the caller decides when to run it.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions import overflows
from marquee.operators.relational import orphan_rows
from marquee.schemas import DIM_GENRE, DIM_MOVIE, FACT_MOVIE_PERFORMANCE, TableSpec


@dataclass(frozen=True)
class Check:
    """One named check: how its count becomes a status, and its message."""

    name: str
    message: str          # text after the count
    rule: str             # "at_least" (PASS if v >= threshold), "none" (PASS if 0) or "warn" (WARN if > 0)
    threshold: int = 0


# The seven warehouse checks, in report order, with their messages.
CHECKS = (
    Check("row_count_min_threshold", "movies loaded", "at_least", 1000),
    Check("no_null_movie_titles", "rows with null/blank title", "none"),
    Check("fact_referential_integrity", "orphaned fact rows", "none"),
    Check("revenue_non_negative", "negative revenue rows", "none"),
    Check("rating_within_bounds", "ratings outside [0,5]", "none"),
    Check("cpi_coverage", "fact rows missing a CPI match", "warn"),
    Check("duplicate_movie_ids", "duplicate movie_ids", "none"),
)
CHECK_NAMES = tuple(c.name for c in CHECKS)
RATING_BOUNDS = (0, 5)


def _status(check: Check, v: F.Column) -> F.Column:
    if check.rule == "at_least":
        return F.when(v >= check.threshold, "PASS").otherwise("FAIL")
    if check.rule == "warn":
        return F.when(v > 0, "WARN").otherwise("PASS")
    return F.when(v == 0, "PASS").otherwise("FAIL")


def _as_rows(stats: DataFrame, names: list[str]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(n).alias("check_name"), F.col(n).cast("long").alias("value"))
                      for n in names])
    return stats.select(F.inline(pairs))


def title_counts(dim_movie: DataFrame) -> DataFrame:
    stats = dim_movie.agg(
        F.count(F.lit(1)).alias("row_count_min_threshold"),
        F.count_if(F.col("title").isNull() | (F.col("title") == "")).alias("no_null_movie_titles"),
    )
    return _as_rows(stats, ["row_count_min_threshold", "no_null_movie_titles"])


def duplicate_counts(dim_movie: DataFrame) -> DataFrame:
    dups = (dim_movie.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))
                     .filter(F.col("n") > 1)
                     .agg(F.count(F.lit(1)).alias("duplicate_movie_ids")))
    return _as_rows(dups, ["duplicate_movie_ids"])


def fact_counts(facts: DataFrame) -> DataFrame:
    lo, hi = RATING_BOUNDS
    stats = facts.agg(
        F.count_if(F.col("revenue_usd") < 0).alias("revenue_non_negative"),
        F.count_if(~F.col("avg_rating").between(lo, hi)).alias("rating_within_bounds"),
        F.count_if(F.col("date_key").isNotNull() & F.col("cpi_key").isNull()).alias("cpi_coverage"),
    )
    return _as_rows(stats, ["revenue_non_negative", "rating_within_bounds", "cpi_coverage"])


def orphan_counts(facts: DataFrame, dim_movie: DataFrame) -> DataFrame:
    orphans = orphan_rows(facts.select("movie_key"), dim_movie, "movie_key").agg(
        F.count(F.lit(1)).alias("fact_referential_integrity"))
    return _as_rows(orphans, ["fact_referential_integrity"])


def judge(counts: DataFrame, checks: tuple[Check, ...] = CHECKS) -> DataFrame:
    """``(check_name, value)`` rows to ``(check_name, status, details, value)``."""
    v = F.col("value")
    status = None
    details = None
    for c in checks:
        cond = F.col("check_name") == c.name
        s = _status(c, v)
        d = F.concat(v.cast("string"), F.lit(" " + c.message))
        status = F.when(cond, s) if status is None else status.when(cond, s)
        details = F.when(cond, d) if details is None else details.when(cond, d)
    return counts.select("check_name", status.alias("status"), details.alias("details"), "value")


def check_suite(dim_movie: DataFrame, facts: DataFrame) -> DataFrame:
    """All seven checks over a warehouse state; every check runs whatever the others find."""
    counts = (title_counts(dim_movie).unionByName(duplicate_counts(dim_movie))
              .unionByName(orphan_counts(facts, dim_movie)).unionByName(fact_counts(facts)))
    return judge(counts)


def single_check(name: str, dim_movie: DataFrame, facts: DataFrame | None = None) -> DataFrame:
    """One check's row, from one pass over the tables it reads; checks of the movie dimension need no ``facts``."""
    if name == "duplicate_movie_ids":
        counts = duplicate_counts(dim_movie)
    elif name in ("row_count_min_threshold", "no_null_movie_titles"):
        counts = title_counts(dim_movie)
    elif name == "fact_referential_integrity":
        counts = orphan_counts(facts, dim_movie)
    else:
        counts = fact_counts(facts)
    return judge(counts.filter(F.col("check_name") == name))


def verdict(results: DataFrame, batch_id: str | None = None) -> DataFrame:
    """``FAILED`` if any check failed, else ``PASSED`` (warnings pass), with status counts."""
    grouped = results.agg(
        F.count_if(F.col("status") == "PASS").alias("n_pass"),
        F.count_if(F.col("status") == "WARN").alias("n_warn"),
        F.count_if(F.col("status") == "FAIL").alias("n_fail"),
    )
    out = grouped.select(
        F.when(F.col("n_fail") > 0, "FAILED").otherwise("PASSED").alias("overall"),
        "n_pass", "n_warn", "n_fail")
    if batch_id is not None:
        out = out.select(F.lit(batch_id).alias("batch_id"), "*")
    return out


def check_history(log: DataFrame) -> DataFrame:
    """Per check: runs, status counts, distinct batches and the latest status.

    The latest status is the one with the greatest timestamp (NULL times
    ignored), ties to the greater run id; it is a ``max`` over a struct, so
    the whole summary is one partial aggregate.
    """
    latest = F.max(F.when(F.col("run_timestamp").isNotNull(),
                          F.struct("run_timestamp", "run_id", "status")))
    return (log.groupBy("check_name").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("status") == "PASS").alias("n_pass"),
        F.count_if(F.col("status") == "WARN").alias("n_warn"),
        F.count_if(F.col("status") == "FAIL").alias("n_fail"),
        F.count_distinct("batch_id").alias("batches"),
        latest.alias("_latest"),
    ).select("check_name", "runs", "n_pass", "n_warn", "n_fail", "batches",
             F.col("_latest.status").alias("last_status")))


# ---------------------------------------------------------- constraints

VIOLATION_COLUMNS = ["table_name", "column_name", "rule", "violations"]


def _rule_row(table: str, column: str, rule: str, count: F.Column) -> F.Column:
    return F.struct(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                    F.lit(rule).alias("rule"), count.cast("long").alias("violations"))


def table_violations(df: DataFrame, spec: TableSpec, parents: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Breaches of one table's declared constraints, one row per (column, rule) with any.

    ``not_null``, ``length`` and ``precision`` share one aggregate. Decimal
    columns may still hold wider values (the would-be state is checked
    before it is narrowed to the declared types), so ``precision`` counts
    values that would not fit after rounding.
    """
    rules = []
    for c in spec.required:
        rules.append(_rule_row(spec.name, c, "not_null", F.count_if(F.col(c).isNull())))
    for c, n in spec.lengths.items():
        rules.append(_rule_row(spec.name, c, "length", F.count_if(F.length(F.col(c)) > n)))
    for c, t in spec.decimals().items():
        rules.append(_rule_row(spec.name, c, "precision",
                               F.count_if(overflows(c, t.precision, t.scale))))
    parts = [df.agg(F.array(*rules).alias("_r")).select(F.inline("_r"))]
    if spec.unique:
        parts.append(_unique_violations(df, spec))
    for fk in spec.foreign_keys:
        if parents is None or fk.parent not in parents:
            continue
        missing = (orphan_rows(df.select(fk.column).filter(F.col(fk.column).isNotNull()),
                               parents[fk.parent], fk.column, fk.parent_column)
                   .agg(F.count(F.lit(1)).alias("_v")))
        parts.append(missing.select(F.inline(F.array(_rule_row(spec.name, fk.column, "foreign_key", F.col("_v"))))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("violations") > 0)


def movie_breaches(movie_facts: DataFrame, movie_genres: DataFrame) -> DataFrame:
    """One row per staged movie: ``movie_id`` and ``breaches``, the warehouse columns whose limit it would break.

    The columns are in alphabetical order; a movie with several overlong genre
    names breaks ``genre_name`` once.
    """
    staged_as = {"budget_usd": "budget", "revenue_usd": "revenue", "popularity_score": "popularity"}
    limits = DIM_MOVIE.decimals() | FACT_MOVIE_PERFORMANCE.decimals()
    broken = {name: overflows(staged_as.get(name, name), t.precision, t.scale) for name, t in limits.items()}
    broken |= {name: F.length(name) > most for name, most in DIM_MOVIE.lengths.items()}
    broken |= {name: F.col(f"long_{name}") for name in DIM_GENRE.lengths}
    overlong = movie_genres.groupBy("movie_id").agg(*[F.max(F.length(name) > most).alias(f"long_{name}") for name, most in DIM_GENRE.lengths.items()])
    return (movie_facts.join(overlong, "movie_id", "left")
            .select("movie_id", F.array_compact(F.array(*[F.when(broken[name], name) for name in sorted(broken)])).alias("breaches")))


def _unique_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows sharing a value of each unique key, all keys of the table in one grouping-sets aggregate.

    ``grouping_id`` tells the key sets apart; rows with a NULL in a key
    are left to the ``not_null`` rule.
    """
    keys = [list(cols) for cols in spec.unique]
    columns = list(dict.fromkeys(c for cols in keys for c in cols))
    counted = (df.groupingSets(keys, *columns)
                 .agg(F.count(F.lit(1)).alias("_n"), F.grouping_id().alias("_gid")))
    per_key = []
    for cols in keys:
        gid = sum(1 << (len(columns) - 1 - i) for i, c in enumerate(columns) if c not in cols)
        present = F.lit(True)
        for c in cols:
            present = present & F.col(c).isNotNull()
        per_key.append((gid, present, ",".join(cols)))
    cond = F.lit(False)
    name = None
    for gid, present, label in per_key:
        mine = F.col("_gid") == gid
        cond = cond | (mine & present)
        name = F.when(mine, label) if name is None else name.when(mine, label)
    dups = (counted.filter(cond & (F.col("_n") > 1))
                   .groupBy(name.alias("column_name"))
                   .agg(F.sum("_n").cast("long").alias("violations")))
    return dups.select(F.lit(spec.name).alias("table_name"), "column_name", F.lit("unique").alias("rule"),
                       "violations")


def constraint_violations(tables: Mapping[str, DataFrame], specs: Mapping[str, TableSpec],
                          parents: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Breaches across ``tables``; foreign keys resolve against ``parents`` (default: ``tables``)."""
    parents = tables if parents is None else parents
    parts = [table_violations(df, specs[name], parents) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

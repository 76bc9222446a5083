"""Catalogue cleaning: deduplication, required columns, value rules, genre expansion.

Deduplication is a grouped ``min`` over a struct whose leading fields encode
the preference (a titled record first, then the latest extraction, then the
smallest title, then every other column). ``min`` aggregates partially on
the map side, so even a key holding a large share of the rows is reduced
before the shuffle instead of being sorted in one task, which a
``row_number`` window would do.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions import keep_above, keep_between, nan_to_null, parse_date, fit_decimal

MONEY_FLOOR = 1000
RUNTIME_RANGE = (1, 600)


def _preference(df: DataFrame, prefer_present: Sequence[str], latest: str | None,
                smallest: Sequence[str], tail: Sequence[str]):
    fields = [F.col(c).isNull().alias(f"_absent_{i}") for i, c in enumerate(prefer_present)]
    if latest is not None:
        fields.append((-F.unix_micros(F.col(latest))).alias("_newest"))
    fields += [F.col(c).alias(f"_small_{i}") for i, c in enumerate(smallest)]
    fields += [F.col(c).alias(f"_tail_{i}") for i, c in enumerate(tail)]
    return fields


def dedupe_by_key(df: DataFrame, keys: Sequence[str] = ("movie_id",),
                  prefer_present: Sequence[str] = ("title",), latest: str | None = "extracted_at",
                  smallest: Sequence[str] = ("title",)) -> DataFrame:
    """One row per key value (NULL is one value), chosen by preference.

    Among the rows of a key: one with every ``prefer_present`` column
    non-NULL if any, then the greatest ``latest``, then the smallest
    ``smallest`` values; remaining ties are exact copies or are broken by
    the other columns, so the result is deterministic.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    rank = F.struct(*_preference(df, prefer_present, latest, smallest, []),
                    F.struct(*[F.col(c) for c in rest]).alias("_row"))
    best = df.groupBy(*keys).agg(F.min(rank).alias("_best"))
    return best.select(*[F.col(c) if c in keys else F.col(f"_best._row.{c}").alias(c)
                         for c in df.columns])


def require_columns(df: DataFrame, columns: Sequence[str] = ("movie_id", "title")) -> DataFrame:
    """Rows whose ``columns`` are all non-NULL; empty or blank text is kept."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def apply_value_rules(df: DataFrame) -> DataFrame:
    """Parse the release date and blank out implausible amounts and runtimes."""
    return df.withColumns({
        "release_date": parse_date("release_date"),
        "budget": keep_above("budget", MONEY_FLOOR),
        "revenue": keep_above("revenue", MONEY_FLOOR),
        "runtime": keep_between("runtime", *RUNTIME_RANGE),
    })


CLEAN_COLUMNS = ["movie_id", "title", "release_date", "runtime", "budget", "revenue",
                 "popularity", "original_language", "genres"]


def clean_catalog(batch_rows: DataFrame) -> DataFrame:
    """One run's catalogue cleaned: dedupe, require id and title, then the value rules.

    Titles, language codes and genre text keep their case and spaces;
    popularity keeps NaN.
    """
    deduped = dedupe_by_key(batch_rows)
    return apply_value_rules(require_columns(deduped)).select(*CLEAN_COLUMNS)


def rejected_catalog_rows(batch_rows: DataFrame) -> DataFrame:
    """Rows of one run that cleaning removes, unchanged, each with its reason.

    ``duplicate`` when another row of the same movie id was kept by
    deduplication, else ``null_movie_id`` or ``null_title``. Rows get a
    unique id first (materialized once, so it is stable), and the kept id of
    each movie comes from the same preference order as :func:`dedupe_by_key`
    with that id as the last tie-break; exact copies therefore keep one row.
    """
    rows = batch_rows.withColumn("_rid", F.monotonically_increasing_id()).checkpoint()
    rest = [c for c in batch_rows.columns if c != "movie_id"]
    rank = F.struct(*_preference(rows, ["title"], "extracted_at", ["title"], rest + ["_rid"]))
    kept = (rows.groupBy("movie_id").agg(F.min(rank).alias("_best"))
                .select(F.col(f"_best._tail_{len(rest)}").alias("_rid"))
                .withColumn("_kept", F.lit(True)))
    tagged = rows.join(kept, "_rid", "left")
    reason = (F.when(F.col("_kept").isNull(), "duplicate")
               .when(F.col("movie_id").isNull(), "null_movie_id")
               .when(F.col("title").isNull(), "null_title"))
    return (tagged.withColumn("reason", reason)
                  .filter(F.col("reason").isNotNull())
                  .select(*batch_rows.columns, "reason"))


def explode_tags(df: DataFrame, key: str = "movie_id", column: str = "genres",
                 separator: str = "|", out: str = "genre_name") -> DataFrame:
    """One row per non-empty part of a delimited text column.

    Parts lose leading and trailing spaces; repeated parts stay repeated;
    NULL text gives no rows. Case and inner spaces are kept.
    """
    parts = df.select(key, F.explode(F.split(F.col(column), _regex_literal(separator))).alias(out))
    return parts.withColumn(out, F.trim(F.col(out))).filter(F.col(out) != "")


def _regex_literal(text: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch for ch in text)


def complete_cases(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows with every ``columns`` value present; NaN counts as missing."""
    cond = F.lit(True)
    types = dict(df.dtypes)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
        if types[c] in ("double", "float"):
            cond = cond & ~F.isnan(F.col(c))
    return df.filter(cond)


def conform_movies(clean: DataFrame, wide: bool = False) -> DataFrame:
    """Cleaned movies projected onto the warehouse movie columns and types.

    Amounts become ``decimal(14,2)`` and popularity is rounded half up to
    ``decimal(10,4)`` (NaN becomes NULL). A value that does not fit its type
    becomes NULL; the load instead asks for ``wide`` decimals (38 digits,
    same scale) and counts values that would not fit as precision breaches
    before anything is written, so none is lost silently.
    """
    p14, p10 = (38, 38) if wide else (14, 10)
    return clean.select(
        "movie_id",
        "title",
        "original_language",
        F.col("runtime").alias("runtime_minutes"),
        "release_date",
        fit_decimal("budget", p14, 2).alias("budget_usd"),
        fit_decimal("revenue", p14, 2).alias("revenue_usd"),
        fit_decimal(nan_to_null("popularity"), p10, 4).alias("popularity_score"),
    )

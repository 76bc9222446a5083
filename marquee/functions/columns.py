"""Scalar column functions.

Everything here returns a :class:`pyspark.sql.Column` built from built-in
functions, so it stays JVM-side and inside whole-stage code generation.
Spark runs with ANSI mode on, so conversions that can fail use ``try_*``
forms and give NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

ColumnOrName = Column | str

# Accepted release-date forms: YYYY, YYYY-M[M] and YYYY-M[M]-D[D].
DATE_FORM = r"^[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2})?)?$"

# Readable names of the ordered rating-cluster labels 0, 1 and 2.
CLUSTER_LABELS = ("Low-rated", "Mid-tier", "Top-rated")
UNCLASSIFIED = "Unclassified"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(text: ColumnOrName) -> Column:
    """Release-date text to a date; anything unparseable becomes NULL.

    Surrounding white space is ignored. ``YYYY`` means January 1 and
    ``YYYY-MM`` the first of the month; impossible dates (month 13,
    February 30) give NULL. The form check matters because Spark's own
    string-to-date cast also accepts trailing text such as ``2001-07-04 x``.
    """
    trimmed = F.regexp_replace(_col(text), r"^\s+|\s+$", "")
    return F.when(trimmed.rlike(DATE_FORM), trimmed.try_cast(T.DateType()))


def keep_above(value: ColumnOrName, floor: float) -> Column:
    """The value when strictly above ``floor``, else NULL (NULL stays NULL)."""
    c = _col(value)
    return F.when(c > F.lit(floor), c)


def keep_between(value: ColumnOrName, low: float, high: float) -> Column:
    """The value when ``low <= value <= high``, else NULL."""
    c = _col(value)
    return F.when(c.between(low, high), c)


def return_on_investment(revenue: ColumnOrName, budget: ColumnOrName) -> Column:
    """``(revenue - budget) / budget`` as a double; NULL unless both exist and budget > 0."""
    r, b = _col(revenue), _col(budget)
    return F.when(
        r.isNotNull() & b.isNotNull() & (b > 0),
        (r.cast("double") - b.cast("double")) / b.cast("double"),
    )


def month_key(date: ColumnOrName) -> Column:
    """A date as ``yyyy-MM`` text; NULL stays NULL."""
    return F.date_format(_col(date), "yyyy-MM")


def cluster_label(code: ColumnOrName) -> Column:
    """Readable name of an ordered cluster label; anything else, NULL included, is unclassified."""
    c = _col(code)
    out = F.when(c == 0, CLUSTER_LABELS[0])
    for i, name in enumerate(CLUSTER_LABELS[1:], start=1):
        out = out.when(c == i, name)
    return out.otherwise(UNCLASSIFIED)


def nan_to_null(value: ColumnOrName) -> Column:
    """NaN becomes NULL; other values pass."""
    c = _col(value)
    return F.when(~F.isnan(c), c)


def fit_decimal(value: ColumnOrName, precision: int, scale: int) -> Column:
    """Round half up to ``scale`` places and convert to ``decimal(precision, scale)``.

    A value that does not fit becomes NULL rather than failing; callers that
    must not lose values check :func:`overflows` first.
    """
    c = _col(value)
    return F.round(c, scale).try_cast(T.DecimalType(precision, scale))


def overflows(value: ColumnOrName, precision: int, scale: int) -> Column:
    """True when a non-NULL value does not fit ``decimal(precision, scale)`` after rounding.

    NaN counts as absent, as the warehouse stores it as NULL.
    """
    c = _col(value)
    present = c.isNotNull() & ~F.coalesce(F.isnan(c.try_cast("double")), F.lit(False))
    wide = F.round(c, scale).try_cast(T.DecimalType(38, scale))
    limit = F.lit(10 ** (precision - scale)).cast(T.DecimalType(38, scale))
    return present & (wide.isNull() | (F.abs(wide) >= limit))


def utc_day(ts: ColumnOrName) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))

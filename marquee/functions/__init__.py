"""Column expressions shared by the operators; all run inside Spark's codegen."""

from marquee.functions.columns import (
    cluster_label,
    fit_decimal,
    keep_above,
    keep_between,
    month_key,
    nan_to_null,
    overflows,
    parse_date,
    return_on_investment,
    utc_day,
)

__all__ = [
    "cluster_label",
    "fit_decimal",
    "keep_above",
    "keep_between",
    "month_key",
    "nan_to_null",
    "overflows",
    "parse_date",
    "return_on_investment",
    "utc_day",
]

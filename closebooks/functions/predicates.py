"""Row predicates shared by the extracts.

All of them build plain Column expressions, so they stay inside whole-stage
code generation and comparisons against literals reach the Parquet scan.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_list(csv: str | None) -> list[str]:
    """Comma list to tokens: tokens are not trimmed and empty ones are skipped."""
    if csv is None:
        return []
    return [t for t in csv.split(",") if t != ""]


def segment_value(c) -> Column:
    """A segment as rules see it: NULL counts as the text '0'."""
    return F.coalesce(_col(c), F.lit("0"))


def segment_in_range(c, lo: str | None, hi: str | None) -> Column:
    """Inclusive text comparison with open bounds where a bound is unset."""
    v = segment_value(c)
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (v >= F.lit(lo))
    if hi is not None:
        cond = cond & (v <= F.lit(hi))
    return cond


def segment_not_excluded(c, exclude: str | list[str] | None) -> Column:
    """The segment (NULL as '0') is not one of the listed values."""
    tokens = split_list(exclude) if isinstance(exclude, str) or exclude is None else list(exclude)
    if not tokens:
        return F.lit(True)
    return ~segment_value(c).isin(tokens)


def optional_eq(c, value) -> Column:
    """An unset value lifts the test; a NULL column still fails."""
    if value is None:
        return _col(c).isNotNull()
    return _col(c) == F.lit(value)


def optional_range(c, lo=None, hi=None) -> Column:
    """Inclusive range with unset bounds lifted; a NULL column always fails."""
    cond = _col(c).isNotNull()
    if lo is not None:
        cond = cond & (_col(c) >= F.lit(lo))
    if hi is not None:
        cond = cond & (_col(c) <= F.lit(hi))
    return cond


def drop_zero(df: DataFrame, *amounts: str) -> DataFrame:
    """Drop a row when any named amount is zero or NULL."""
    cond = F.lit(True)
    for a in amounts:
        cond = cond & F.col(a).isNotNull() & (F.col(a) != 0)
    return df.filter(cond)


def up_to_day(c, end) -> Column:
    """All times on or before the day ``end``: ``c < end + 1 day``.

    Written as a range on the bare column so that it reaches the scan.
    """
    end_col = F.lit(end) if isinstance(end, (date, datetime, str)) else _col(end)
    return _col(c) < F.date_add(end_col, 1).cast("timestamp_ntz")


def up_to_midnight(c, end) -> Column:
    """On or before ``end`` at 00:00, so later times on the last day miss."""
    end_col = F.lit(end) if isinstance(end, (date, datetime, str)) else _col(end)
    return _col(c) <= end_col.cast("timestamp_ntz")

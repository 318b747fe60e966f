"""Fiscal calendars: periods by name, by cutoff date and by transaction date.

A ledger's calendar is its ``period_set_name``.  The same period name means
different years in different sets, and each year's one-day adjusting period
overlaps the last month, so a date can fall in two periods.

Placing many dates (journal lines) in periods uses a month index of the
calendar: each period is listed under every month it touches, grouped into one
small array per (set, month).  Facts then equi-join that index on their month
and pick their period with array functions, so there is no range join, no
fan-out and no shuffle of the facts beyond the join itself.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebooks.functions.formats import month_name


def ends_within(first: date | None, last: date | None) -> Column:
    """Whether a period's end date lies in ``[first, last]``; an open side has no bound."""
    inside = F.lit(True)
    if first is not None:
        inside = inside & (F.col("end_date") >= F.lit(first))
    if last is not None:
        inside = inside & (F.col("end_date") <= F.lit(last))
    return inside


def calendar(periods: DataFrame) -> DataFrame:
    """One row per (period_set_name, period_name) with its single end date.

    ``found`` is false and year, number, start and end are NULL when copies of
    a name disagree on the end date.
    """
    g = periods.groupBy("period_set_name", "period_name").agg(
        F.count_distinct("end_date").alias("_ends"),
        F.min("period_year").alias("period_year"),
        F.min("period_num").alias("period_num"),
        F.min("start_date").alias("start_date"),
        F.min("end_date").alias("end_date"),
        F.max(F.col("adjustment_period_flag") == "Y").alias("is_adjusting"))
    found = F.col("_ends") == 1
    return g.select(
        "period_set_name", "period_name",
        F.when(found, F.col("period_year")).alias("period_year"),
        F.when(found, F.col("period_num")).alias("period_num"),
        F.when(found, F.col("start_date")).alias("start_date"),
        F.when(found, F.col("end_date")).alias("end_date"),
        F.coalesce(F.col("is_adjusting"), F.lit(False)).alias("is_adjusting"),
        found.alias("found"),
        F.col("period_year").alias("any_year"))


def ledger_calendar(ledgers: DataFrame, periods: DataFrame) -> DataFrame:
    """Every period name of every ledger's set, resolved as in ``calendar``."""
    return (ledgers.select("ledger_id", "period_set_name")
            .join(calendar(periods), "period_set_name"))


def period_by_name(requests: DataFrame, ledgers: DataFrame, periods: DataFrame) -> DataFrame:
    """Resolve ``(ledger_id, period_name)`` requests in each ledger's calendar."""
    cal = ledger_calendar(ledgers, periods).drop("period_set_name", "is_adjusting", "any_year")
    out = requests.select("ledger_id", "period_name").distinct().join(
        cal, ["ledger_id", "period_name"], "left")
    return out.select("ledger_id", "period_name", "period_year", "period_num", "start_date",
                      "end_date", F.coalesce(F.col("found"), F.lit(False)).alias("found"))


def month_index(periods: DataFrame) -> DataFrame:
    """``(period_set_name, month, candidates)``: periods touching each month."""
    cal = calendar(periods).filter(F.col("found"))
    months = F.explode(F.sequence(F.trunc("start_date", "MM"), F.trunc("end_date", "MM"),
                                  F.expr("INTERVAL 1 MONTH")))
    return (cal.select("period_set_name", months.alias("month"),
                       F.struct("period_name", "period_year", "period_num", "start_date",
                                "end_date", "is_adjusting").alias("p"))
            .groupBy("period_set_name", "month")
            .agg(F.collect_list("p").alias("candidates")))


def with_periods_of(df: DataFrame, date_col: str, periods: DataFrame) -> DataFrame:
    """Add ``containing``: the periods of ``df.period_set_name`` holding ``date_col``."""
    idx = month_index(periods)
    keyed = df.withColumn("month", F.trunc(F.col(date_col), "MM"))
    joined = keyed.join(idx, ["period_set_name", "month"], "left")
    d = F.col(date_col)
    containing = F.filter(F.coalesce(F.col("candidates"), F.array()),
                          lambda p: (p["start_date"] <= d) & (p["end_date"] >= d))
    return joined.withColumn("containing", containing).drop("candidates", "month")


def period_by_cutoff(ledgers: DataFrame, periods: DataFrame, today: date,
                     cutoffs=(0, 10, 40, 400)) -> DataFrame:
    """Period of each ledger holding ``today - k`` days, for each cutoff ``k``.

    Status ``OK`` with exactly one period, ``PERIOD_DETAILS_`` with none and
    ``AMBIGUOUS_PERIOD`` with several (a month end that is also an adjusting
    day).  ``name_from_date`` is the cutoff date written as a period name.
    """
    ks = F.explode(F.array(*[F.lit(int(k)) for k in cutoffs]))
    req = (ledgers.select("ledger_id", "period_set_name", ks.alias("cutoff_days"))
           .withColumn("cutoff_date", F.date_sub(F.lit(today), F.col("cutoff_days"))))
    placed = with_periods_of(req, "cutoff_date", periods)
    n = F.size("containing")
    one = n == 1
    first = F.col("containing")[0]
    return placed.select(
        "ledger_id", F.col("cutoff_days").cast("int").alias("cutoff_days"), "cutoff_date",
        month_name(F.col("cutoff_date")).alias("name_from_date"),
        F.when(one, first["period_name"]).alias("period_name"),
        F.when(one, first["period_year"]).alias("period_year"),
        F.when(one, first["period_num"]).alias("period_num"),
        F.when(one, F.lit("OK")).when(n == 0, F.lit("PERIOD_DETAILS_"))
        .otherwise(F.lit("AMBIGUOUS_PERIOD")).alias("status"))


def period_of_date(lines: DataFrame, headers: DataFrame, ledgers: DataFrame,
                   periods: DataFrame) -> DataFrame:
    """Place each journal line's effective date and compare with its journal's period.

    ``lines`` must already hold one row per (je_header_id, je_line_num).
    """
    hdr = headers.select("je_header_id", "ledger_id",
                         F.col("period_name").alias("header_period_name"))
    df = (lines.select("je_header_id", "je_line_num", "effective_date")
          .join(hdr, "je_header_id")
          .join(ledgers.select("ledger_id", "period_set_name"), "ledger_id", "left"))
    placed = with_periods_of(df, "effective_date", periods)
    regular = F.filter("containing", lambda p: ~p["is_adjusting"])
    adjusting = F.filter("containing", lambda p: p["is_adjusting"])
    date_period = F.array_min(F.transform(regular, lambda p: p["period_name"]))
    header_adj = F.exists(adjusting, lambda p: p["period_name"] == F.col("header_period_name"))
    return placed.select(
        "je_header_id", "je_line_num", "effective_date", "header_period_name",
        date_period.alias("date_period_name"),
        (F.size(adjusting) > 0).alias("in_adjusting"),
        (F.coalesce(date_period == F.col("header_period_name"), F.lit(False)) | header_adj)
        .alias("matches_header"))

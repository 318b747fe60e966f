"""Currencies and exchange rates.

* ``resolve_rates``: the extracts' conversion rate from a ledger currency to
  the global currency at a date, by three tiers: the latest ``Period End%``
  quote, else the latest quote of any type, else the inverse of the latest
  reverse quote.  Requests are a DataFrame, so one job resolves every ledger
  and period at once.
* ``latest_rates`` / ``rate_snapshot``: the rate extract, a snapshot of each
  pair's latest quotes completed with missing inverse rates.
* ``daily_asof`` / ``line_rates_as_of``: as-of rates for many fact rows, via a
  per-pair daily table that facts equi-join, so the cost grows with the facts
  and the calendar span, never with facts times quotes.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RATE_TYPE = "decimal(24,12)"
SNAPSHOT_RATE = "decimal(20,8)"
PERIOD_END_PREFIX = "Period End"


def ledger_currencies(ledgers: DataFrame, global_currency: str | None = "USD") -> DataFrame:
    """Global, local and chart settings per ledger."""
    g = F.lit(global_currency).cast("string")
    return ledgers.select(
        "ledger_id", F.col("name").alias("ledger_name"),
        F.col("currency_code").alias("local_currency"), g.alias("global_currency"),
        "chart_of_accounts_id", "period_set_name",
        F.col("account_segment_num").cast("int").alias("account_segment_num"),
        F.coalesce(F.col("currency_code") == g, F.lit(False)).alias("same_currency"))


def resolve_rates(requests: DataFrame, rates: DataFrame) -> DataFrame:
    """Rate for each distinct ``(from_currency, to_currency, as_of)`` request.

    Adds ``rate_date``, ``rate`` (``decimal(24,12)``) and ``tier`` (0 identity,
    1 period-end quote, 2 any quote, 3 inverse).  Ties on a date take the
    largest quote.  An older tier-1 quote beats a newer tier-2 one.  A NULL or
    zero result is not found: rate, date and tier are NULL.

    As-of by sorting, not by fan-out: quotes are reduced to one row per
    (pair, date) holding the three tiers' candidates, requests are unioned
    in as rows of their pair dated ``as_of`` (after that day's quotes), and a
    running ``last(..., ignorenulls)`` per pair carries each tier's latest
    candidate to the requests.  The work is linear in quotes plus requests.
    """
    req = requests.select("from_currency", "to_currency", "as_of").distinct()
    d, r = F.col("conversion_date"), F.col("conversion_rate")
    is_pe = F.col("user_conversion_type").startswith(PERIOD_END_PREFIX)
    direct = rates.select(F.col("from_currency").alias("_f"), F.col("to_currency").alias("_t"),
                          d.alias("_d"),
                          F.when(is_pe & r.isNotNull(), F.round(r, 8)).alias("_pe"),
                          r.alias("_any"), F.lit(True).alias("_is_direct"))
    reverse = rates.select(F.col("to_currency").alias("_f"), F.col("from_currency").alias("_t"),
                           d.alias("_d"), F.lit(None).cast("decimal(21,8)")
                           .alias("_pe"), r.alias("_any"), F.lit(False).alias("_is_direct"))
    per_day = direct.unionByName(reverse).groupBy("_f", "_t", "_d").agg(
        F.max("_pe").alias("_pe"),
        F.max(F.when(F.col("_is_direct"), F.col("_any"))).alias("_t2"),
        F.max(F.col("_is_direct").cast("int")).alias("_has_direct"),
        F.max(F.when(~F.col("_is_direct"), F.col("_any"))).alias("_t3"),
        F.max((~F.col("_is_direct")).cast("int")).alias("_has_reverse"))
    quotes = per_day.select(
        "_f", "_t", "_d", F.lit(1).alias("_order"),
        F.when(F.col("_pe").isNotNull(), F.struct(F.col("_d").alias("d"),
                                                   F.col("_pe").cast(RATE_TYPE).alias("r")))
        .alias("_s1"),
        F.when(F.col("_has_direct") == 1, F.struct(F.col("_d").alias("d"),
                                                    F.col("_t2").cast(RATE_TYPE).alias("r")))
        .alias("_s2"),
        F.when(F.col("_has_reverse") == 1, F.struct(F.col("_d").alias("d"),
                                                     F.col("_t3").alias("r")))
        .alias("_s3"))
    asked = req.select(F.col("from_currency").alias("_f"), F.col("to_currency").alias("_t"),
                       F.col("as_of").alias("_d"), F.lit(2).alias("_order"),
                       *[F.lit(None).cast(quotes.schema[c].dataType).alias(c)
                         for c in ("_s1", "_s2", "_s3")])
    w = (Window.partitionBy("_f", "_t").orderBy("_d", "_order")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = quotes.unionByName(asked).select(
        "_f", "_t", "_d", "_order",
        F.last("_s1", ignorenulls=True).over(w).alias("t1"),
        F.last("_s2", ignorenulls=True).over(w).alias("t2"),
        F.last("_s3", ignorenulls=True).over(w).alias("t3")).filter(F.col("_order") == 2)
    out = carried.select(F.col("_f").alias("from_currency"), F.col("_t").alias("to_currency"),
                         F.col("_d").alias("as_of"), "t1", "t2", "t3")
    inverse = F.round(F.try_divide(F.lit(1).cast("decimal(1,0)"), F.col("t3.r")), 12)
    same = F.col("from_currency") == F.col("to_currency")
    tier = (F.when(same, F.lit(0)).when(F.col("t1").isNotNull(), F.lit(1))
            .when(F.col("t2").isNotNull(), F.lit(2)).when(F.col("t3").isNotNull(), F.lit(3)))
    rate = (F.when(same, F.lit(1).cast(RATE_TYPE)).when(F.col("t1").isNotNull(), F.col("t1.r"))
            .when(F.col("t2").isNotNull(), F.col("t2.r"))
            .when(F.col("t3").isNotNull(), inverse.cast(RATE_TYPE)))
    rdate = (F.when(same, F.col("as_of")).when(F.col("t1").isNotNull(), F.col("t1.d"))
             .when(F.col("t2").isNotNull(), F.col("t2.d"))
             .when(F.col("t3").isNotNull(), F.col("t3.d")))
    ok = rate.isNotNull() & (rate != 0)
    return out.select("from_currency", "to_currency", "as_of",
                      F.when(ok, rdate).alias("rate_date"),
                      F.when(ok, rate).cast(RATE_TYPE).alias("rate"),
                      F.when(ok, tier).cast("int").alias("tier"))


def conversion_rate_lookup(ledgers: DataFrame, periods: DataFrame, rates: DataFrame,
                           to_currency: str = "USD", first: date | None = None,
                           last: date | None = None) -> DataFrame:
    """Rate from each ledger's currency to ``to_currency`` at each period end, or at
    those in ``[first, last]``."""
    from closebooks.operators.periods import ends_within, ledger_calendar

    cal = ledger_calendar(ledgers, periods).filter(
        F.col("end_date").isNotNull() & ends_within(first, last))
    req = (cal.join(ledgers.select("ledger_id", F.col("currency_code").alias("from_currency")),
                    "ledger_id")
           .select("ledger_id", "period_name", "from_currency",
                   F.lit(to_currency).alias("to_currency"), F.col("end_date").alias("as_of")))
    resolved = resolve_rates(req, rates)
    return req.join(resolved, ["from_currency", "to_currency", "as_of"], "left").select(
        "ledger_id", "period_name", "from_currency", "to_currency", "rate_date", "rate", "tier")


def three_letter_pairs(rates: DataFrame) -> DataFrame:
    return rates.filter((F.length("from_currency") == 3) & (F.length("to_currency") == 3))


def latest_rates(rates: DataFrame, as_of: date) -> DataFrame:
    """Every quote on each pair's latest quote date on or before ``as_of``.

    Rows with a NULL rate count when finding the date.  All types on that date
    are kept; nothing breaks ties.
    """
    df = three_letter_pairs(rates).filter(F.col("conversion_date") <= F.lit(as_of))
    latest = F.max("conversion_date").over(Window.partitionBy("from_currency", "to_currency"))
    return (df.withColumn("_latest", latest)
            .filter(F.col("conversion_date") == F.col("_latest"))
            .select("from_currency", "to_currency", "conversion_type", "user_conversion_type",
                    "conversion_date", "conversion_rate"))


def add_inverse_rates(snapshot: DataFrame) -> DataFrame:
    """Add the reverse of every pair that lacks one.

    ``snapshot`` has ``fromcurrency, tocurrency, exchangerate, typeid``.  Rows
    with a zero or NULL rate get no inverse.  The reverse-pair test is one
    anti-join on swapped keys.
    """
    pairs = snapshot.select(F.col("fromcurrency").alias("_f"),
                            F.col("tocurrency").alias("_t")).distinct()
    need = (snapshot.filter(F.col("exchangerate").isNotNull() & (F.col("exchangerate") != 0))
            .join(pairs, (F.col("tocurrency") == F.col("_f"))
                  & (F.col("fromcurrency") == F.col("_t")), "left_anti"))
    inv = need.select(
        F.col("tocurrency").alias("fromcurrency"), F.col("fromcurrency").alias("tocurrency"),
        F.round(F.abs(F.try_divide(F.lit(1).cast("decimal(1,0)"), F.col("exchangerate"))), 8)
        .cast(SNAPSHOT_RATE).alias("exchangerate"),
        "typeid")
    return snapshot.unionByName(inv)


def rate_snapshot(rates: DataFrame, as_of: date, rate_type: str | None = "Corporate",
                  typeid: str | None = None) -> DataFrame:
    """The rate extract: latest rate of one type per pair, with missing inverses.

    With ``rate_type`` set, rows of that display name are kept on each pair's
    latest date and ``typeid`` labels them (default: the type).  With no type,
    rows whose display name equals their code are kept and labelled with the
    code.  A pair whose latest date lacks the type is lost, as in the ERP.
    """
    latest = latest_rates(rates, as_of)
    if rate_type is not None:
        kept = latest.filter(F.col("user_conversion_type") == F.lit(rate_type))
        label = F.lit(typeid if typeid is not None else rate_type)
    else:
        kept = latest.filter(F.col("user_conversion_type") == F.col("conversion_type"))
        label = F.col("conversion_type")
    snap = kept.select(
        F.col("from_currency").alias("fromcurrency"), F.col("to_currency").alias("tocurrency"),
        F.round(F.col("conversion_rate"), 8).cast(SNAPSHOT_RATE).alias("exchangerate"),
        label.cast("string").alias("typeid"))
    return add_inverse_rates(snap).select(
        F.lit(as_of).alias("date"), "fromcurrency", "tocurrency", "exchangerate", "typeid")


def effective_date(base: date | None, mode: str | None, today: date) -> date:
    """Effective date of a rate run: ``LAST`` month end before ``base``, ``FIRST``
    day of ``base``'s month, otherwise ``base`` itself (today when unset)."""
    b = base or today
    if mode == "LAST":
        first = b.replace(day=1)
        return date.fromordinal(first.toordinal() - 1)
    if mode == "FIRST":
        return b.replace(day=1)
    return b


def missing_inverse_pairs(rates: DataFrame) -> DataFrame:
    """Pairs quoted in one direction only, with their quote count and date span."""
    all_pairs = rates.select(F.col("from_currency").alias("_f"),
                             F.col("to_currency").alias("_t")).distinct()
    stats = (three_letter_pairs(rates).groupBy("from_currency", "to_currency")
             .agg(F.count(F.lit(1)).alias("quotes"),
                  F.min("conversion_date").alias("first_date"),
                  F.max("conversion_date").alias("last_date")))
    return stats.join(all_pairs, (F.col("to_currency") == F.col("_f"))
                      & (F.col("from_currency") == F.col("_t")), "left_anti")


def daily_asof(quotes: DataFrame, keys: list[str], date_col: str, value_col: str) -> tuple:
    """Per-key daily table of the latest quote on or before each day.

    ``quotes`` holds at most one row per key and date.  Returns ``(span,
    daily)``: ``span`` has per key the first and last quote dates and the last
    quote; ``daily`` has one row per key and day between them with the
    carried quote as ``struct(d, v)``.  Its size is keys times calendar days,
    independent of how many facts look rates up.
    """
    q = (quotes.groupBy(*keys, F.col(date_col).alias("_d"))
         .agg(F.max(value_col).alias("_v")))
    span = q.groupBy(*keys).agg(F.min("_d").alias("_first"), F.max("_d").alias("_last"),
                                F.max_by(F.struct(F.col("_d").alias("d"), F.col("_v").alias("v")),
                                         "_d").alias("_last_quote"))
    days = span.select(*keys, F.explode(F.sequence("_first", "_last")).alias("_day"))
    q_day = q.select(*keys, F.col("_d").alias("_day"),
                     F.struct(F.col("_d").alias("d"), F.col("_v").alias("v")).alias("_q"))
    filled = days.join(q_day, [*keys, "_day"], "left")
    w = (Window.partitionBy(*keys).orderBy("_day")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    daily = filled.select(*keys, "_day", F.last("_q", ignorenulls=True).over(w).alias("_carried"))
    return span, daily


def attach_asof(facts: DataFrame, span: DataFrame, daily: DataFrame, keys: list[str],
                on_date: str) -> DataFrame:
    """Add ``_asof`` (``struct(d, v)``) to facts: latest quote on or before ``on_date``."""
    f = facts.join(span.select(*keys, "_first", "_last", "_last_quote"), keys, "left")
    f = f.withColumn("_day", F.when(F.col(on_date) >= F.col("_first"),
                                    F.least(F.col(on_date), F.col("_last"))))
    f = f.join(daily, [*keys, "_day"], "left")
    return f.withColumn("_asof", F.when(F.col(on_date) >= F.col("_last"), F.col("_last_quote"))
                        .otherwise(F.col("_carried"))) \
        .drop("_first", "_last", "_last_quote", "_day", "_carried")


def line_rates_as_of(lines: DataFrame, headers: DataFrame, ledgers: DataFrame,
                     rates: DataFrame, rate_type: str = "Corporate") -> DataFrame:
    """Latest direct quote of ``rate_type`` from journal to ledger currency per line.

    ``lines`` must already hold one row per (je_header_id, je_line_num).
    """
    hdr = headers.select("je_header_id", "ledger_id", F.col("currency_code").alias("from_currency"))
    led = ledgers.select("ledger_id", F.col("currency_code").alias("to_currency"))
    facts = (lines.select("je_header_id", "je_line_num", "effective_date")
             .join(hdr, "je_header_id").join(led, "ledger_id")
             .filter(F.col("from_currency") != F.col("to_currency")))
    quotes = rates.filter((F.col("conversion_type") == F.lit(rate_type))
                          & F.col("conversion_rate").isNotNull())
    keys = ["from_currency", "to_currency"]
    span, daily = daily_asof(quotes, keys, "conversion_date", "conversion_rate")
    out = attach_asof(facts, span, daily, keys, "effective_date")
    return out.select("je_header_id", "je_line_num", "from_currency", "to_currency",
                      "effective_date", F.col("_asof.d").alias("rate_date"),
                      F.col("_asof.v").cast("decimal(20,12)").alias("rate"))


# Reference SQL (DuckDB) of queries in this module, over the accounting tables.
LATEST_RATES_SQL = """
SELECT from_currency, to_currency, conversion_type, user_conversion_type, conversion_date,
       conversion_rate
FROM (SELECT *, max(conversion_date) OVER (PARTITION BY from_currency, to_currency) AS latest
      FROM gl_daily_rates
      WHERE length(from_currency) = 3 AND length(to_currency) = 3
        AND conversion_date <= DATE '2024-12-31')
WHERE conversion_date = latest
"""

MISSING_INVERSE_PAIRS_SQL = """
SELECT r.from_currency, r.to_currency, count(*) AS quotes,
       min(r.conversion_date) AS first_date, max(r.conversion_date) AS last_date
FROM gl_daily_rates r
WHERE length(r.from_currency) = 3 AND length(r.to_currency) = 3
  AND NOT EXISTS (SELECT 1 FROM gl_daily_rates b
                  WHERE b.from_currency = r.to_currency AND b.to_currency = r.from_currency)
GROUP BY r.from_currency, r.to_currency
"""

EXCHANGE_RATE_EXTRACT_SQL = """
WITH latest AS (
  SELECT * FROM (SELECT *, max(conversion_date) OVER (PARTITION BY from_currency, to_currency) AS l
                 FROM gl_daily_rates
                 WHERE length(from_currency) = 3 AND length(to_currency) = 3
                   AND conversion_date <= DATE '2024-12-31')
  WHERE conversion_date = l),
kept AS (
  SELECT from_currency AS fromcurrency, to_currency AS tocurrency,
         CAST(round(conversion_rate, 8) AS DECIMAL(20,8)) AS exchangerate,
         'Corporate' AS typeid
  FROM latest WHERE user_conversion_type = 'Corporate'),
inv AS (
  SELECT k.tocurrency AS fromcurrency, k.fromcurrency AS tocurrency,
         CAST(round(abs(CAST(1 AS DECIMAL(38,20)) / CAST(k.exchangerate AS DECIMAL(38,20))), 8)
              AS DECIMAL(20,8)) AS exchangerate, k.typeid
  FROM kept k
  WHERE k.exchangerate IS NOT NULL AND k.exchangerate <> 0
    AND NOT EXISTS (SELECT 1 FROM kept b WHERE b.fromcurrency = k.tocurrency
                                         AND b.tocurrency = k.fromcurrency))
SELECT DATE '2024-12-31' AS date, fromcurrency, tocurrency, exchangerate, typeid FROM kept
UNION ALL
SELECT DATE '2024-12-31' AS date, fromcurrency, tocurrency, exchangerate, typeid FROM inv
"""

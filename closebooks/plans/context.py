"""Run context: everything an extract resolves per request before scanning facts.

A request is one ledger and one period name.  Its context is the period's
year, number and single end date in the ledger's calendar, the local and
global currencies, the conversion rate between them at the period end, and a
status naming the first missing prerequisite.  The context is a small
DataFrame (ledgers x periods); extracts join their facts to its ``OK`` rows on
``(ledger_id, period_name)``, so requests without a rate produce no rows and
a filter on the requested period reaches the fact scan through the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebooks.operators.currency import resolve_rates
from closebooks.operators.periods import calendar
from closebooks.session import materialize

STATUSES = ("PERIOD_DETAILS_", "YEAR_", "PERIOD_END_DATE_", "GLOBAL_CURRENCY_CODE_",
            "LOCAL_CURRENCY_CODE_", "CONVERSION_RATE_NOT_FOUND", "OK")


def run_context(ledgers: DataFrame, periods: DataFrame, rates: DataFrame,
                global_currency: str | None = "USD",
                requests: DataFrame | None = None) -> DataFrame:
    """Context and status per request.

    Without ``requests`` every period of every ledger's calendar is a request.
    Columns: ledger_id, period_name, ledger_name, chart_of_accounts_id,
    period_set_name, period_year, period_num, start_date, end_date,
    is_adjusting, local_currency, global_currency, rate, rate_tier, status.
    """
    led = ledgers.select("ledger_id", F.col("name").alias("ledger_name"),
                         "chart_of_accounts_id", "period_set_name",
                         F.col("currency_code").alias("local_currency"))
    cal = calendar(periods)
    if requests is None:
        base = led.join(cal, "period_set_name")
        matched = F.lit(True)
    else:
        req = requests.select("ledger_id", "period_name").distinct()
        base = (req.join(led, "ledger_id", "left")
                .join(cal.withColumn("_matched", F.lit(True)),
                      ["period_set_name", "period_name"], "left"))
        matched = F.coalesce(F.col("_matched"), F.lit(False)) & F.col("ledger_name").isNotNull()
    g = F.lit(global_currency).cast("string")
    base = base.select(
        "ledger_id", "period_name", "ledger_name", "chart_of_accounts_id", "period_set_name",
        F.col("any_year").alias("period_year"), "period_num", "start_date", "end_date",
        F.coalesce("is_adjusting", F.lit(False)).alias("is_adjusting"),
        "local_currency", g.alias("global_currency"), matched.alias("_matched"))
    wants_rate = (F.col("_matched") & F.col("end_date").isNotNull()
                  & F.col("local_currency").isNotNull() & F.col("global_currency").isNotNull())
    req_rates = base.filter(wants_rate).select(
        F.col("local_currency").alias("from_currency"),
        F.col("global_currency").alias("to_currency"), F.col("end_date").alias("as_of"))
    resolved = resolve_rates(req_rates, rates)
    out = base.join(
        resolved,
        (base["local_currency"] == resolved["from_currency"])
        & (base["global_currency"] == resolved["to_currency"])
        & (base["end_date"] == resolved["as_of"]), "left")
    status = (F.when(~F.col("_matched"), F.lit("PERIOD_DETAILS_"))
              .when(F.col("period_year").isNull(), F.lit("YEAR_"))
              .when(F.col("end_date").isNull(), F.lit("PERIOD_END_DATE_"))
              .when(F.col("global_currency").isNull(), F.lit("GLOBAL_CURRENCY_CODE_"))
              .when(F.col("local_currency").isNull(), F.lit("LOCAL_CURRENCY_CODE_"))
              .when(F.col("rate").isNull(), F.lit("CONVERSION_RATE_NOT_FOUND"))
              .otherwise(F.lit("OK")))
    ctx = out.select(
        "ledger_id", "period_name", "ledger_name", "chart_of_accounts_id", "period_set_name",
        "period_year", "period_num", "start_date", "end_date", "is_adjusting",
        "local_currency", "global_currency",
        F.when(status == "OK", F.col("rate")).alias("rate"),
        F.when(status == "OK", F.col("tier")).alias("rate_tier"),
        status.alias("status"))
    # The context is tiny (ledgers x periods) and read by several branches of
    # an extract's plan.  It holds the rates of this run: a later run computes
    # its own, so rates that arrive in between count.
    return materialize(ctx)


def ok_context(ctx: DataFrame) -> DataFrame:
    """Requests that may run."""
    return ctx.filter(F.col("status") == "OK")


# Reference SQL (DuckDB) for the run context, as common table expressions over
# the accounting tables.  Query-level SQL in the plan modules starts with it.
# ``{G}`` is the global currency.  The reciprocal of tier 3 is computed in
# integer units so that the 12-place rounding is exact.
RUN_CONTEXT_SQL_CTES = """
cal AS (
  SELECT period_set_name, period_name,
         min(period_year) AS period_year, min(period_num) AS period_num,
         min(start_date) AS start_date,
         CASE WHEN count(DISTINCT end_date) = 1 THEN min(end_date) END AS end_date,
         bool_or(adjustment_period_flag = 'Y') AS is_adjusting
  FROM gl_periods GROUP BY period_set_name, period_name),
ctx_base AS (
  SELECT l.ledger_id, c.period_name, l.name AS ledger_name, l.chart_of_accounts_id,
         l.period_set_name, c.period_year, c.period_num, c.start_date, c.end_date,
         c.is_adjusting, l.currency_code AS local_currency, '{G}' AS global_currency
  FROM gl_ledgers l JOIN cal c ON c.period_set_name = l.period_set_name),
rq AS (
  SELECT DISTINCT local_currency AS f, global_currency AS t, end_date AS d FROM ctx_base
  WHERE end_date IS NOT NULL AND local_currency IS NOT NULL),
q1 AS (
  SELECT rq.f, rq.t, rq.d, q.conversion_date AS qd, max(round(q.conversion_rate, 8)) AS r
  FROM rq JOIN gl_daily_rates q
    ON q.from_currency = rq.f AND q.to_currency = rq.t AND q.conversion_date <= rq.d
  WHERE q.user_conversion_type LIKE 'Period End%' AND q.conversion_rate IS NOT NULL
  GROUP BY rq.f, rq.t, rq.d, q.conversion_date),
q2 AS (
  SELECT rq.f, rq.t, rq.d, q.conversion_date AS qd, max(q.conversion_rate) AS r
  FROM rq JOIN gl_daily_rates q
    ON q.from_currency = rq.f AND q.to_currency = rq.t AND q.conversion_date <= rq.d
  GROUP BY rq.f, rq.t, rq.d, q.conversion_date),
q3 AS (
  SELECT rq.f, rq.t, rq.d, q.conversion_date AS qd, max(q.conversion_rate) AS r
  FROM rq JOIN gl_daily_rates q
    ON q.from_currency = rq.t AND q.to_currency = rq.f AND q.conversion_date <= rq.d
  GROUP BY rq.f, rq.t, rq.d, q.conversion_date),
t1 AS (SELECT f, t, d, qd, r FROM (SELECT *, row_number() OVER (PARTITION BY f, t, d ORDER BY qd DESC) AS rn FROM q1) WHERE rn = 1),
t2 AS (SELECT f, t, d, qd, r FROM (SELECT *, row_number() OVER (PARTITION BY f, t, d ORDER BY qd DESC) AS rn FROM q2) WHERE rn = 1),
t3 AS (SELECT f, t, d, qd, r,
              CAST(abs(r) * 1000000000000 AS HUGEINT) AS u
       FROM (SELECT *, row_number() OVER (PARTITION BY f, t, d ORDER BY qd DESC) AS rn FROM q3) WHERE rn = 1),
t3i AS (
  SELECT f, t, d, qd, r,
         CASE WHEN u IS NULL OR u = 0 THEN NULL ELSE
           CAST((CASE WHEN r < 0 THEN '-' ELSE '' END)
                || CAST(((CAST('2000000000000000000000000' AS HUGEINT) + u) // (2 * u)) // CAST(1000000000000 AS HUGEINT) AS VARCHAR)
                || '.'
                || lpad(CAST(((CAST('2000000000000000000000000' AS HUGEINT) + u) // (2 * u)) % CAST(1000000000000 AS HUGEINT) AS VARCHAR), 12, '0')
                AS DECIMAL(24,12)) END AS inv
  FROM t3),
rr AS (
  SELECT rq.f, rq.t, rq.d,
    CASE WHEN rq.f = rq.t THEN 0 WHEN t1.qd IS NOT NULL THEN 1 WHEN t2.qd IS NOT NULL THEN 2
         WHEN t3i.qd IS NOT NULL THEN 3 END AS tier0,
    CASE WHEN rq.f = rq.t THEN CAST(1 AS DECIMAL(24,12))
         WHEN t1.qd IS NOT NULL THEN CAST(t1.r AS DECIMAL(24,12))
         WHEN t2.qd IS NOT NULL THEN CAST(t2.r AS DECIMAL(24,12))
         WHEN t3i.qd IS NOT NULL THEN t3i.inv END AS rate0,
    CASE WHEN rq.f = rq.t THEN rq.d WHEN t1.qd IS NOT NULL THEN t1.qd
         WHEN t2.qd IS NOT NULL THEN t2.qd WHEN t3i.qd IS NOT NULL THEN t3i.qd END AS date0
  FROM rq LEFT JOIN t1 ON t1.f = rq.f AND t1.t = rq.t AND t1.d = rq.d
          LEFT JOIN t2 ON t2.f = rq.f AND t2.t = rq.t AND t2.d = rq.d
          LEFT JOIN t3i ON t3i.f = rq.f AND t3i.t = rq.t AND t3i.d = rq.d),
resolved AS (
  SELECT f, t, d,
         CASE WHEN rate0 <> 0 THEN rate0 END AS rate,
         CASE WHEN rate0 <> 0 THEN tier0 END AS tier,
         CASE WHEN rate0 <> 0 THEN date0 END AS rate_date
  FROM rr),
ctx AS (
  SELECT b.*, CASE WHEN r.rate IS NOT NULL THEN r.rate END AS rate, r.tier AS rate_tier,
         CASE WHEN b.period_year IS NULL THEN 'YEAR_'
              WHEN b.end_date IS NULL THEN 'PERIOD_END_DATE_'
              WHEN b.local_currency IS NULL THEN 'LOCAL_CURRENCY_CODE_'
              WHEN r.rate IS NULL THEN 'CONVERSION_RATE_NOT_FOUND'
              ELSE 'OK' END AS status
  FROM ctx_base b LEFT JOIN resolved r
    ON r.f = b.local_currency AND r.t = b.global_currency AND r.d = b.end_date),
pos AS (
  SELECT chart_of_accounts_id, min(account_segment_num) AS segment_num
  FROM gl_ledgers GROUP BY chart_of_accounts_id),
nat AS (
  SELECT c.*, p.segment_num,
         CASE p.segment_num WHEN 1 THEN c.segment1 WHEN 2 THEN c.segment2 WHEN 3 THEN c.segment3
              WHEN 4 THEN c.segment4 WHEN 5 THEN c.segment5 WHEN 6 THEN c.segment6
              WHEN 7 THEN c.segment7 WHEN 8 THEN c.segment8 WHEN 9 THEN c.segment9 END
           AS natural_account
  FROM gl_code_combinations c JOIN pos p ON p.chart_of_accounts_id = c.chart_of_accounts_id),
vdesc AS (
  SELECT chart_of_accounts_id, segment_num, flex_value, min(nullif(description, '')) AS accountdescription
  FROM gl_segment_values WHERE language = 'US'
  GROUP BY chart_of_accounts_id, segment_num, flex_value),
acc AS (
  SELECT n.*, v.accountdescription FROM nat n LEFT JOIN vdesc v
    ON v.chart_of_accounts_id = n.chart_of_accounts_id AND v.segment_num = n.segment_num
   AND v.flex_value = n.natural_account)
"""


def context_sql(global_currency: str = "USD") -> str:
    return RUN_CONTEXT_SQL_CTES.replace("{G}", global_currency)


# Reference SQL (DuckDB) of the conversion-rate lookup: every ledger and period of
# its set ending in 2019-2024, ledger currency to USD.
CONVERSION_RATE_LOOKUP_SQL = "WITH " + context_sql("USD") + """
SELECT b.ledger_id, b.period_name, b.local_currency AS from_currency,
       b.global_currency AS to_currency, r.rate_date, r.rate, CAST(r.tier AS INTEGER) AS tier
FROM ctx_base b LEFT JOIN resolved r
  ON r.f = b.local_currency AND r.t = b.global_currency AND r.d = b.end_date
WHERE b.end_date BETWEEN DATE '2019-01-01' AND DATE '2024-12-31'
"""

"""Period-end analysis: revaluation, balance changes, overdue receivables, late
postings and balances between group companies."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebooks.functions.predicates import up_to_day
from closebooks.operators.currency import conversion_rate_lookup, resolve_rates
from closebooks.operators.journals import join_headers, signed_amount
from closebooks.operators.periods import calendar, ledger_calendar
from closebooks.plans.common import exact_product
from closebooks.plans.context import context_sql

SUM, CENTS = "decimal(30,4)", "decimal(30,2)"
AGES = {"not_due": (None, 0), "days_1_30": (1, 30), "days_31_60": (31, 60),
        "days_61_90": (61, 90), "over_90": (91, None)}


def _closing(suffix: str = "") -> Column:
    """Opening plus movement, debits positive; NULL when any term is."""
    dr, cr = (F.col(f"begin_balance_{s}{suffix}") + F.col(f"period_net_{s}{suffix}")
              for s in ("dr", "cr"))
    return (dr - cr).cast(SUM)


def _converted(amount: Column) -> Column:
    """Amount times ``rate``, exact until it is rounded to cents."""
    return F.round(exact_product(amount, F.col("rate")), 2).cast(CENTS)


def fx_revaluation(tables) -> DataFrame:
    """Foreign-currency balances of assets and liabilities at each period-end rate.

    ``gain_loss`` is the revalued balance less the book balance, in ledger
    currency.  A balance with a missing term or rate stays, with NULL results.
    """
    accounts = tables.gl_code_combinations.filter(F.col("account_type").isin("A", "L"))
    ledgers = tables.gl_ledgers.select("ledger_id", F.col("currency_code").alias("to_currency"))
    ends = ledger_calendar(tables.gl_ledgers, tables.gl_periods).select(
        "ledger_id", "period_name", F.col("end_date").alias("as_of"))
    rows = (tables.gl_balances.filter((F.col("actual_flag") == "A")
                                      & (F.col("currency_code") != "STAT"))
            .join(accounts.select("code_combination_id"), "code_combination_id", "left_semi")
            .join(ledgers, "ledger_id").filter(F.col("currency_code") != F.col("to_currency"))
            .join(ends, ["ledger_id", "period_name"])
            .select("ledger_id", "code_combination_id", "currency_code", "period_name",
                    "to_currency", "as_of", _closing().alias("entered_balance"),
                    _closing("_beq").alias("book_balance")))
    # Rates are asked for every currency and period end of a ledger that may
    # occur, a small set that does not grow with the balances.
    asked = (tables.gl_daily_rates.select(F.col("from_currency").alias("c"))
             .union(tables.gl_daily_rates.select("to_currency")).distinct()
             .join(ledgers.join(ends, "ledger_id").select("to_currency", "as_of").distinct())
             .select(F.col("c").alias("from_currency"), "to_currency", "as_of"))
    rates = resolve_rates(asked.filter("as_of is not null"), tables.gl_daily_rates).select(
        F.col("from_currency").alias("currency_code"), "to_currency", "as_of", "rate")
    revalued = rows.join(rates, ["currency_code", "to_currency", "as_of"], "left").withColumn(
        "revalued_balance", _converted(F.col("entered_balance")))
    return revalued.select(
        "ledger_id", "code_combination_id", "currency_code", "period_name", "entered_balance",
        "book_balance", "rate", "revalued_balance",
        (F.col("revalued_balance") - F.round("book_balance", 2)).cast(CENTS).alias("gain_loss"))


def balance_flux_analysis(tables, amount: int = 10_000, share: float = 0.1) -> DataFrame:
    """Closing balances against the previous period and the same one a year earlier.

    A balance of an account without a row in the earlier period is 0, one of a
    period the calendar lacks is NULL.  A change needs review when it reaches
    both ``amount`` and ``share`` of the previous balance.
    """
    regular = calendar(tables.gl_periods).filter("found and not is_adjusting")
    order = Window.partitionBy("period_set_name").orderBy("period_year", "period_num")
    year_ago = regular.select("period_set_name", (F.col("period_year") + 1).alias("period_year"),
                              "period_num", F.col("period_name").alias("year_ago"))
    periods = (regular.withColumn("prior", F.lag("period_name").over(order))
               .join(year_ago, ["period_set_name", "period_year", "period_num"], "left")
               .join(tables.gl_ledgers.select("ledger_id", "period_set_name"), "period_set_name")
               .select("ledger_id", "period_name", "prior", "year_ago"))
    balances = (tables.gl_balances.filter((F.col("actual_flag") == "A")
                                          & (F.col("currency_code") != "STAT"))
                .groupBy("ledger_id", "code_combination_id", "period_name")
                .agg(F.coalesce(F.sum(_closing("_beq")), F.lit(0)).cast(SUM).alias("balance"))
                .join(periods, ["ledger_id", "period_name"]))
    # An account's balances, one per period, are compared inside one row.
    series = balances.groupBy("ledger_id", "code_combination_id").agg(
        F.collect_list(F.struct("period_name", "balance", "prior", "year_ago")).alias("rows"))
    known = F.map_from_entries(F.transform("rows", lambda r: F.struct(r["period_name"],
                                                                     r["balance"])))

    def earlier(name: Column) -> Column:
        return F.when(name.isNotNull(), F.coalesce(F.try_element_at(F.col("known"), name),
                                                   F.lit(0).cast(SUM)))

    compared = series.withColumn("known", known).select(
        "ledger_id", "code_combination_id", F.inline(F.transform("rows", lambda r: F.struct(
            r["period_name"].alias("period_name"), r["balance"].alias("balance"),
            earlier(r["prior"]).alias("prior_balance"),
            earlier(r["year_ago"]).alias("year_ago_balance")))))
    change = F.col("balance") - F.col("prior_balance")
    return compared.select(
        "*", change.cast(SUM).alias("change"),
        (F.col("balance") - F.col("year_ago_balance")).cast(SUM).alias("year_change"),
        F.coalesce((F.abs(change) >= amount)
                   & (F.abs(change) >= F.lit(str(share)).cast("decimal(4,3)")
                      * F.abs("prior_balance").cast("decimal(28,4)")),
                   F.lit(False)).alias("needs_review"))


def receivables_ageing(schedules: DataFrame, rates: DataFrame, as_of: date,
                       to_currency: str = "USD") -> DataFrame:
    """Open receivables per customer and invoice currency by days overdue at ``as_of``.

    Schedules without a customer form a row of their own per currency.  Amounts
    keep their sign; the total is also given in ``to_currency`` where a rate exists.
    """
    late = F.coalesce(F.date_diff(F.lit(as_of), "due_date"), F.lit(0))
    rows = schedules.filter(up_to_day("gl_date", as_of) & (F.col("amount_due_remaining") != 0))

    def aged(low: int | None, high: int | None) -> Column:
        inside = (late >= low if low is not None else F.lit(True)) \
            & (late <= high if high is not None else F.lit(True))
        return F.sum(F.when(inside, F.col("amount_due_remaining")).otherwise(0)).cast(SUM)

    sums = rows.groupBy("customer_id", "invoice_currency_code").agg(
        *(aged(*days).alias(name) for name, days in AGES.items()),
        F.sum("amount_due_remaining").cast(SUM).alias("total_open"))
    asked = sums.select(F.col("invoice_currency_code").alias("from_currency"),
                        F.lit(to_currency).alias("to_currency"),
                        F.lit(as_of).alias("as_of")).distinct()
    found = resolve_rates(asked, rates).select(
        F.col("from_currency").alias("invoice_currency_code"), "rate")
    return sums.join(found, "invoice_currency_code", "left").select(
        "customer_id", "invoice_currency_code", *AGES, "total_open",
        _converted(F.col("total_open")).alias("total_" + to_currency.lower()))


def late_posting_restatements(tables, days: int = 25) -> DataFrame:
    """Accounts whose period changed after its delivery, ``days`` after the period's end.

    A line belongs to its journal's period, but counts from the moment it was
    posted.  ``delivered_amount`` is the movement as the period was delivered,
    ``restated_amount`` the movement with the late lines.  Lines are those of the
    journal extract, whether or not a conversion rate exists.
    """
    request = ["ledger_id", "period_name"]
    moments = (ledger_calendar(tables.gl_ledgers, tables.gl_periods).filter("found")
               .join(tables.gl_ledgers.select("ledger_id", "chart_of_accounts_id"), "ledger_id")
               .select(*request, "chart_of_accounts_id",
                       F.date_add("end_date", days).cast("timestamp_ntz").alias("delivered")))
    headers = (tables.gl_je_headers
               .filter("actual_flag = 'A' and je_batch_id is not null and posted_date is not null")
               .select("je_header_id", *request, "posted_date").join(moments, request))
    lines = tables.gl_je_lines.filter("status = 'P'").select(
        "je_header_id", "je_line_num", "code_combination_id", "accounted_dr", "accounted_cr")
    accounts = tables.gl_code_combinations.filter("enabled_flag = 'Y'").select(
        "code_combination_id", "chart_of_accounts_id")
    late, local = F.col("posted_date") >= F.col("delivered"), signed_amount("accounted_dr", "accounted_cr")
    return (join_headers(lines, headers)
            .join(accounts, ["code_combination_id", "chart_of_accounts_id"], "left_semi")
            .groupBy(*request, "code_combination_id").agg(
                F.sum(F.when(late, 0).otherwise(local)).cast(SUM).alias("delivered_amount"),
                F.sum(F.when(late, local).otherwise(0)).cast(SUM).alias("late_amount"),
                F.sum(local).cast(SUM).alias("restated_amount"), F.count_if(late).alias("late_lines"),
                F.max(F.when(late, F.col("posted_date"))).alias("last_posted"))
            .filter("late_lines > 0"))


def intercompany_matching(tables, chart: int = 101, company: str = "segment1",
                          partner: str = "segment5", currency: str = "USD") -> DataFrame:
    """What each pair of companies holds against each other at every period end.

    Balance-sheet balances of primary ledgers, converted at the period's end and
    added up per company and partner.  The two sides of a pair agree when they
    add up to zero; ``difference`` is what is left to eliminate.  A side without
    balances is 0; one that lacks a rate is NULL, and so is the difference.
    Accounts whose partner is missing, ``00`` or the company itself don't count.
    """
    ledgers = tables.gl_ledgers.filter((F.col("chart_of_accounts_id") == chart)
                                       & (F.col("ledger_category_code") == "PRIMARY"))
    rates = conversion_rate_lookup(ledgers, tables.gl_periods, tables.gl_daily_rates, currency).select(
        "ledger_id", "period_name", "rate")
    accounts = tables.gl_code_combinations.filter(
        (F.col("chart_of_accounts_id") == chart) & F.col("account_type").isin("A", "L", "O")
        & (F.col(partner) != "00") & (F.col(partner) != F.col(company))).select(
        "code_combination_id", F.col(company).alias("company"), F.col(partner).alias("partner"))
    sides = (tables.gl_balances.filter("actual_flag = 'A' and currency_code != 'STAT'")
             .join(ledgers.select("ledger_id"), "ledger_id", "left_semi")
             .join(accounts, "code_combination_id")
             .groupBy("ledger_id", "period_name", "company", "partner")
             .agg(F.coalesce(F.sum(_closing("_beq")), F.lit(0)).cast(SUM).alias("local"))
             .join(rates, ["ledger_id", "period_name"], "left")
             .withColumn("amount", _converted(F.col("local")))
             .groupBy("period_name", "company", "partner")
             .agg(F.when(F.count("amount") == F.count("*"), F.sum("amount")).cast(CENTS).alias("amount")))
    first = F.col("company") < F.col("partner")

    def side(condition: Column, name: str) -> Column:
        held = F.max(F.when(condition, F.struct("amount")))
        return F.when(held.isNull(), F.lit(0)).otherwise(held["amount"]).cast(CENTS).alias(name)

    return (sides.groupBy("period_name", F.least("company", "partner").alias("company_a"),
                          F.greatest("company", "partner").alias("company_b"))
            .agg(side(first, "amount_a"), side(~first, "amount_b"))
            .withColumn("difference", (F.col("amount_a") + F.col("amount_b")).cast(CENTS)))


# Reference SQL (DuckDB): accounts restated by postings 25 days or more after period end.
LATE_POSTING_RESTATEMENTS_SQL = """
WITH cal AS (
  SELECT l.ledger_id, l.chart_of_accounts_id, p.period_name, min(p.end_date) + INTERVAL 25 DAY AS delivered
  FROM gl_ledgers l JOIN gl_periods p USING (period_set_name)
  GROUP BY ALL HAVING count(DISTINCT p.end_date) = 1),
x AS (
  SELECT DISTINCT ON (h.je_header_id, l.je_line_num)
         h.ledger_id, h.period_name, l.code_combination_id, h.posted_date, h.posted_date >= c.delivered AS late,
         coalesce(l.accounted_dr, 0) - coalesce(l.accounted_cr, 0) AS local
  FROM gl_je_lines l JOIN gl_je_headers h USING (je_header_id)
  JOIN cal c ON c.ledger_id = h.ledger_id AND c.period_name = h.period_name
  JOIN gl_code_combinations a ON a.code_combination_id = l.code_combination_id
   AND a.chart_of_accounts_id = c.chart_of_accounts_id AND a.enabled_flag = 'Y'
  WHERE l.status = 'P' AND h.actual_flag = 'A' AND h.je_batch_id IS NOT NULL AND h.posted_date IS NOT NULL)
SELECT ledger_id, period_name, code_combination_id,
       coalesce(sum(local) FILTER (NOT late), 0) AS delivered_amount, sum(local) FILTER (late) AS late_amount,
       sum(local) AS restated_amount, count(*) FILTER (late) AS late_lines,
       max(posted_date) FILTER (late) AS last_posted
FROM x GROUP BY ALL HAVING late_lines > 0
"""

# Reference SQL (DuckDB): balances between the companies of chart 101, in USD.
INTERCOMPANY_MATCHING_SQL = "WITH " + context_sql("USD") + """,
b AS (
  SELECT b.ledger_id, b.period_name, a.segment1 AS company, a.segment5 AS partner,
         coalesce(sum(begin_balance_dr_beq + period_net_dr_beq
                      - begin_balance_cr_beq - period_net_cr_beq), 0) AS local
  FROM gl_balances b JOIN gl_ledgers l USING (ledger_id)
  JOIN gl_code_combinations a ON a.code_combination_id = b.code_combination_id
  WHERE l.chart_of_accounts_id = 101 AND l.ledger_category_code = 'PRIMARY'
    AND a.chart_of_accounts_id = 101 AND a.account_type IN ('A', 'L', 'O')
    AND a.segment5 <> '00' AND a.segment5 <> a.segment1
    AND b.actual_flag = 'A' AND b.currency_code <> 'STAT'
  GROUP BY ALL),
s AS (
  SELECT b.period_name, company, partner, bool_or(x.rate IS NULL) AS missing,
         sum(round(CAST(local AS DECIMAL(18,4)) * CAST(x.rate AS DECIMAL(20,12)), 2)) AS amount
  FROM b LEFT JOIN ctx x ON x.ledger_id = b.ledger_id AND x.period_name = b.period_name GROUP BY ALL),
p AS (
  SELECT period_name, least(company, partner) AS company_a, greatest(company, partner) AS company_b,
         coalesce(sum(amount) FILTER (company < partner), 0) AS a,
         coalesce(sum(amount) FILTER (company > partner), 0) AS b,
         coalesce(bool_or(missing) FILTER (company < partner), false) AS no_a,
         coalesce(bool_or(missing) FILTER (company > partner), false) AS no_b
  FROM s GROUP BY ALL)
SELECT period_name, company_a, company_b, CAST(CASE WHEN NOT no_a THEN a END AS DECIMAL(30,2)) AS amount_a,
       CAST(CASE WHEN NOT no_b THEN b END AS DECIMAL(30,2)) AS amount_b,
       CAST(CASE WHEN NOT no_a AND NOT no_b THEN a + b END AS DECIMAL(30,2)) AS difference
FROM p
"""

# Reference SQL (DuckDB): changes of closing balances, with the default limits.
BALANCE_FLUX_ANALYSIS_SQL = """
WITH p AS (
  SELECT *, lag(period_name) OVER (PARTITION BY period_set_name ORDER BY period_year, period_num) AS prior
  FROM gl_periods WHERE adjustment_period_flag <> 'Y'),
cal AS (
  SELECT l.ledger_id, p.period_name, p.prior, y.period_name AS year_ago
  FROM gl_ledgers l JOIN p USING (period_set_name)
  LEFT JOIN p y ON y.period_set_name = p.period_set_name AND y.period_num = p.period_num
               AND y.period_year = p.period_year - 1),
b AS (
  SELECT ledger_id, code_combination_id, period_name,
         coalesce(sum(begin_balance_dr_beq + period_net_dr_beq
                      - begin_balance_cr_beq - period_net_cr_beq), 0) AS balance
  FROM gl_balances JOIN cal USING (ledger_id, period_name)
  WHERE actual_flag = 'A' AND currency_code <> 'STAT' GROUP BY ALL),
r AS (
  SELECT b.*, CASE WHEN c.prior IS NOT NULL THEN coalesce(q.balance, 0) END AS prior_balance,
         CASE WHEN c.year_ago IS NOT NULL THEN coalesce(y.balance, 0) END AS year_ago_balance
  FROM b JOIN cal c USING (ledger_id, period_name)
  LEFT JOIN b q ON q.ledger_id = b.ledger_id AND q.code_combination_id = b.code_combination_id
               AND q.period_name = c.prior
  LEFT JOIN b y ON y.ledger_id = b.ledger_id AND y.code_combination_id = b.code_combination_id
               AND y.period_name = c.year_ago)
SELECT *, balance - prior_balance AS change, balance - year_ago_balance AS year_change,
       coalesce(abs(balance - prior_balance) >= 10000
                AND abs(balance - prior_balance) >= 0.1 * abs(prior_balance), false) AS needs_review
FROM r
"""

# Reference SQL (DuckDB): receivables by days overdue on 2024-12-31, without the conversion.
RECEIVABLES_AGEING_SQL = """
WITH s AS (
  SELECT *, coalesce(DATE '2024-12-31' - due_date, 0) AS late FROM ar_payment_schedules
  WHERE gl_date < TIMESTAMP '2025-01-01' AND amount_due_remaining <> 0)
SELECT customer_id, invoice_currency_code,
       coalesce(sum(amount_due_remaining) FILTER (late <= 0), 0) AS not_due,
       coalesce(sum(amount_due_remaining) FILTER (late BETWEEN 1 AND 30), 0) AS days_1_30,
       coalesce(sum(amount_due_remaining) FILTER (late BETWEEN 31 AND 60), 0) AS days_31_60,
       coalesce(sum(amount_due_remaining) FILTER (late BETWEEN 61 AND 90), 0) AS days_61_90,
       coalesce(sum(amount_due_remaining) FILTER (late > 90), 0) AS over_90,
       sum(amount_due_remaining) AS total_open
FROM s GROUP BY ALL
"""

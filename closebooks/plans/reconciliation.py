"""Reconciliations between balances, journals and the payables subledger.

Each side is aggregated on its own (partial sums on the map side absorb hot
accounts) and the two small results meet in one full outer join on the key.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebooks.operators.journals import lines_with_headers, signed_amount, tasks_for
from closebooks.operators.periods import ends_within, ledger_calendar

SUM = "decimal(30,4)"


def _zero(c: str):
    return F.coalesce(F.col(c), F.lit(0))


def posted_journal_lines(lines: DataFrame, headers: DataFrame, header_cols: list[str],
                         tasks: int | None = None) -> DataFrame:
    """Unique lines with status P whose header has a posted date."""
    cols = list(dict.fromkeys([*header_cols, "posted_date"]))
    return (lines_with_headers(lines.filter(F.col("status") == "P"), headers, cols,
                               tasks or tasks_for(lines))
            .filter(F.col("posted_date").isNotNull()))


def balance_journal_reconciliation(balances: DataFrame, headers: DataFrame,
                                   lines: DataFrame) -> DataFrame:
    """Period net movement in balances against posted actual journal lines."""
    keys = ["ledger_id", "code_combination_id", "period_name"]
    bal = (balances.filter(F.col("actual_flag") == "A").groupBy(*keys)
           .agg(F.sum(_zero("period_net_dr_beq") - _zero("period_net_cr_beq")).alias("balance_net")))
    jl = posted_journal_lines(lines, headers, ["ledger_id", "period_name", "actual_flag"]) \
        .filter(F.col("actual_flag") == "A")
    jnl = jl.groupBy(*keys).agg(
        F.sum(signed_amount("accounted_dr", "accounted_cr")).alias("journal_net"))
    out = bal.join(jnl, keys, "full")
    b = F.coalesce(F.col("balance_net"), F.lit(0)).cast(SUM)
    j = F.coalesce(F.col("journal_net"), F.lit(0)).cast(SUM)
    return out.select(*keys, b.alias("balance_net"), j.alias("journal_net"),
                      (b - j).cast(SUM).alias("difference"))


def balances_from_journals(lines: DataFrame, headers: DataFrame, ledgers: DataFrame,
                           periods: DataFrame) -> DataFrame:
    """Balance rows rebuilt from posted journal lines.

    Net movement per (ledger, account, header currency, balance type, period);
    the opening balance is the running sum of earlier periods of the key in
    the ledger's calendar order.  Lines are summed first, so the window runs
    over one row per key and period.  They are summed where they were joined, which
    absorbs hot accounts, and then once more per key in as many tasks.
    """
    key = ["ledger_id", "code_combination_id", "currency_code", "actual_flag"]
    amounts = {"net_dr": "accounted_dr", "net_cr": "accounted_cr",
               "entered_net_dr": "entered_dr", "entered_net_cr": "entered_cr"}
    tasks = tasks_for(lines)
    jl = posted_journal_lines(lines, headers,
                              ["ledger_id", "period_name", "currency_code", "actual_flag"], tasks)
    parts = jl.groupBy("task", *key, "period_name").agg(
        *[F.sum(_zero(c)).alias(name) for name, c in amounts.items()])
    net = parts.repartition(tasks, *key).groupBy(*key, "period_name").agg(
        *[F.sum(name).cast(SUM).alias(name) for name in amounts])
    cal = ledger_calendar(ledgers, periods).select("ledger_id", "period_name", "period_year",
                                                   "period_num")
    placed = net.join(cal, ["ledger_id", "period_name"], "left")
    w = (Window.partitionBy(*key).orderBy("period_year", "period_num")
         .rowsBetween(Window.unboundedPreceding, -1))
    return placed.select(
        *key, "period_name", "period_year", "period_num",
        F.coalesce(F.sum("net_dr").over(w), F.lit(0)).cast(SUM).alias("begin_dr"),
        F.coalesce(F.sum("net_cr").over(w), F.lit(0)).cast(SUM).alias("begin_cr"),
        *amounts)


def ap_subledger_gl_reconciliation(tb: DataFrame, balances: DataFrame, ledgers: DataFrame,
                                   requests: DataFrame) -> DataFrame:
    """Accumulated payables per liability account against the GL closing balance.

    ``requests`` has ``ledger_id, period_name, end_date``.  The subledger side
    sums credits minus debits of payables rows up to each period end (bucket
    sums and a running total, never rows times periods); the GL side is the
    account's closing credit balance in ledger currency.
    """
    from closebooks.operators.cumulative import cumulative_sums, cut_day

    keys = ["ledger_id", "period_name", "code_combination_id"]
    rows = tb.filter((F.col("source_application_id") == 200) & F.col("gl_date").isNotNull())
    ap = cumulative_sums(rows, cut_day(F.col("gl_date")), ["code_combination_id"],
                         {"ap_amount": _zero("acctd_rounded_cr") - _zero("acctd_rounded_dr")},
                         requests.select("ledger_id", "period_name", "end_date")
                         ).select(*keys, "ap_amount")
    led = ledgers.select("ledger_id", F.col("currency_code").alias("_ledger_ccy"))
    gl = (balances.filter(F.col("actual_flag") == "A")
          .join(led, "ledger_id")
          .filter(F.col("currency_code") == F.col("_ledger_ccy"))
          .groupBy(*keys)
          .agg(F.sum(_zero("begin_balance_cr_beq") + _zero("period_net_cr_beq")
                     - _zero("begin_balance_dr_beq") - _zero("period_net_dr_beq"))
               .alias("gl_amount")))
    out = ap.join(gl, keys, "left")
    a = F.col("ap_amount").cast(SUM)
    g = F.coalesce(F.col("gl_amount"), F.lit(0)).cast(SUM)
    return out.select(*keys, a.alias("ap_amount"), g.alias("gl_amount"),
                      (a - g).cast(SUM).alias("difference"))


def closing_requests(ledgers: DataFrame, periods: DataFrame, first: date | None = None,
                     last: date | None = None) -> DataFrame:
    """Every ledger with every non-adjusting period, or those ending in ``[first, last]``."""
    return (ledger_calendar(ledgers, periods)
            .filter(~F.col("is_adjusting") & F.col("found") & ends_within(first, last))
            .select("ledger_id", "period_name", "period_year", "period_num", "end_date"))


# Reference SQL (DuckDB): balance net movement against posted actual journal lines.
BALANCE_JOURNAL_RECONCILIATION_SQL = """
WITH bal AS (
  SELECT ledger_id, code_combination_id, period_name,
         sum(coalesce(period_net_dr_beq, 0) - coalesce(period_net_cr_beq, 0)) AS balance_net
  FROM gl_balances WHERE actual_flag = 'A' GROUP BY ALL),
lines AS (
  SELECT DISTINCT ON (je_header_id, je_line_num) * FROM gl_je_lines WHERE status = 'P'),
jnl AS (
  SELECT h.ledger_id, l.code_combination_id, h.period_name,
         sum(coalesce(l.accounted_dr, 0) - coalesce(l.accounted_cr, 0)) AS journal_net
  FROM lines l JOIN gl_je_headers h ON h.je_header_id = l.je_header_id
  WHERE h.actual_flag = 'A' AND h.posted_date IS NOT NULL GROUP BY ALL)
SELECT coalesce(b.ledger_id, j.ledger_id) AS ledger_id,
       coalesce(b.code_combination_id, j.code_combination_id) AS code_combination_id,
       coalesce(b.period_name, j.period_name) AS period_name,
       CAST(coalesce(b.balance_net, 0) AS DECIMAL(30,4)) AS balance_net,
       CAST(coalesce(j.journal_net, 0) AS DECIMAL(30,4)) AS journal_net,
       CAST(coalesce(b.balance_net, 0) - coalesce(j.journal_net, 0) AS DECIMAL(30,4)) AS difference
FROM bal b FULL OUTER JOIN jnl j
  ON b.ledger_id = j.ledger_id AND b.code_combination_id = j.code_combination_id
 AND b.period_name = j.period_name
"""

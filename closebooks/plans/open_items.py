"""Pair off the journal lines of balance-sheet accounts and show what stays open."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebooks.operators.journals import join_headers, signed_amount
from closebooks.operators.scope import BALANCE_SHEET_TYPES
from closebooks.sinks.render import number_rows

LINE = ["je_header_id", "je_line_num"]


def open_item_matching(tables, as_of: date) -> DataFrame:
    """Every line up to ``as_of`` with its partner, or the days it has been open.

    Within a ledger, account and currency, debits and credits of the same amount
    pair off: first with first, second with second, each side by date, journal and
    line number.  Both sides are numbered over all tasks and joined by their
    numbers, so one common amount on one busy account does not meet in one task.
    """
    headers = (tables.gl_je_headers
               .filter("actual_flag = 'A' and je_batch_id is not null and posted_date is not null")
               .select("je_header_id", "ledger_id", "currency_code")
               .join(tables.gl_ledgers.select("ledger_id", "chart_of_accounts_id"), "ledger_id"))
    lines = tables.gl_je_lines.filter((F.col("status") == "P") & (F.col("effective_date") <= F.lit(as_of))).select(
        *LINE, "code_combination_id", "effective_date", "entered_dr", "entered_cr")
    accounts = tables.gl_code_combinations.filter(
        (F.col("enabled_flag") == "Y") & F.col("account_type").isin(*BALANCE_SHEET_TYPES)).select(
        "code_combination_id", "chart_of_accounts_id")
    amount = signed_amount("entered_dr", "entered_cr").cast("decimal(30,4)")
    items = (join_headers(lines, headers)
             .join(accounts, ["code_combination_id", "chart_of_accounts_id"], "left_semi")
             .select(*LINE, "ledger_id", "code_combination_id", "currency_code", "effective_date",
                     amount.alias("amount"))
             .filter("amount != 0"))
    side = ["ledger_id", "code_combination_id", "currency_code", "amount"]
    numbered = number_rows(items, side, [F.col(c).asc() for c in ("effective_date", *LINE)], name="nth")
    partners = numbered.select(*side[:3], (-F.col("amount")).cast("decimal(30,4)").alias("amount"), "nth",
                               F.col(LINE[0]).alias("matched_header_id"),
                               F.col(LINE[1]).alias("matched_line_num"))
    return numbered.join(partners, [*side, "nth"], "left").select(
        *LINE, *side, "matched_header_id", "matched_line_num",
        F.when(F.col("matched_header_id").isNull(), F.date_diff(F.lit(as_of), "effective_date"))
        .alias("days_open"))


# Reference SQL (DuckDB): items matched up to 2024-12-31.
OPEN_ITEM_MATCHING_SQL = """
WITH x AS (
  SELECT DISTINCT ON (l.je_header_id, l.je_line_num)
         l.je_header_id, l.je_line_num, h.ledger_id, l.code_combination_id, h.currency_code, l.effective_date,
         coalesce(entered_dr, 0) - coalesce(entered_cr, 0) AS amount
  FROM gl_je_lines l JOIN gl_je_headers h USING (je_header_id) JOIN gl_ledgers g USING (ledger_id)
  JOIN gl_code_combinations a ON a.code_combination_id = l.code_combination_id
   AND a.chart_of_accounts_id = g.chart_of_accounts_id
  WHERE l.status = 'P' AND h.actual_flag = 'A' AND je_batch_id IS NOT NULL AND posted_date IS NOT NULL
    AND enabled_flag = 'Y' AND account_type IN ('A', 'L', 'O') AND effective_date <= DATE '2024-12-31'),
n AS (
  SELECT *, row_number() OVER (PARTITION BY ledger_id, code_combination_id, currency_code, amount
                               ORDER BY effective_date, je_header_id, je_line_num) AS nth
  FROM x WHERE amount <> 0)
SELECT n.je_header_id, n.je_line_num, n.ledger_id, n.code_combination_id, n.currency_code, n.amount,
       p.je_header_id AS matched_header_id, p.je_line_num AS matched_line_num,
       CASE WHEN p.nth IS NULL THEN DATE '2024-12-31' - n.effective_date END AS days_open
FROM n LEFT JOIN n p ON p.ledger_id = n.ledger_id AND p.code_combination_id = n.code_combination_id
  AND p.currency_code = n.currency_code AND p.amount = -n.amount AND p.nth = n.nth
"""

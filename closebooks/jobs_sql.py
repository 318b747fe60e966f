"""Reference SQL (DuckDB) for jobs in ``closebooks.jobs``, with the same defaults.

Each constant states in plain SQL what the job of the same name returns, over
views named after the accounting tables.  Tests run both and compare rows.
Accumulated balances are written here as the direct join of every period end
with every earlier row, which the Spark jobs avoid.
"""

from closebooks.plans.context import context_sql
from closebooks.plans.gl_balances import GL_BALANCE_EXTRACT_SQL

_CTX = "WITH " + context_sql("USD")

ACCOUNT_SCOPE_SQL = """
SELECT code_combination_id, chart_of_accounts_id, concatenated_segments
FROM gl_code_combinations
WHERE chart_of_accounts_id = 101 AND (
  (coalesce(segment1, '0') >= '01' AND coalesce(segment1, '0') <= '03'
   AND coalesce(segment3, '0') >= '1000' AND coalesce(segment3, '0') <= '2999'
   AND coalesce(segment3, '0') NOT IN ('2990', '2100'))
  OR coalesce(segment3, '0') <= '1000')
"""

ACCOUNT_SCOPE_BALANCE_SHEET_SQL = """
SELECT code_combination_id, chart_of_accounts_id, account_type
FROM gl_code_combinations WHERE account_type IN ('A', 'L', 'O')
"""

NATURAL_ACCOUNT_VALUES_SQL = _CTX + """
SELECT code_combination_id, chart_of_accounts_id, CAST(segment_num AS INTEGER) AS segment_num,
       natural_account
FROM nat
"""

ACCOUNT_DESCRIPTIONS_SQL = _CTX + """
SELECT code_combination_id, natural_account, accountdescription FROM acc
"""

LEDGER_CURRENCIES_SQL = """
SELECT ledger_id, name AS ledger_name, currency_code AS local_currency, 'USD' AS global_currency,
       chart_of_accounts_id, period_set_name, account_segment_num,
       coalesce(currency_code = 'USD', false) AS same_currency
FROM gl_ledgers
"""

PERIOD_BY_NAME_SQL = _CTX + """,
req AS (SELECT ledger_id, period_name FROM gl_je_headers
        UNION SELECT ledger_id, period_name FROM gl_balances)
SELECT r.ledger_id, r.period_name,
       CASE WHEN c.end_date IS NOT NULL THEN c.period_year END AS period_year,
       CASE WHEN c.end_date IS NOT NULL THEN c.period_num END AS period_num,
       CASE WHEN c.end_date IS NOT NULL THEN c.start_date END AS start_date,
       c.end_date, coalesce(c.end_date IS NOT NULL, false) AS found
FROM req r LEFT JOIN gl_ledgers l ON l.ledger_id = r.ledger_id
LEFT JOIN cal c ON c.period_set_name = l.period_set_name AND c.period_name = r.period_name
"""

PERIOD_BY_CUTOFF_SQL = _CTX + """,
req AS (SELECT l.ledger_id, l.period_set_name, k.k AS cutoff_days,
               CAST(DATE '2025-01-10' - k.k * INTERVAL 1 DAY AS DATE) AS cutoff_date
        FROM gl_ledgers l CROSS JOIN (VALUES (0), (10), (40), (400)) k(k)),
hits AS (SELECT r.ledger_id, r.cutoff_days, count(c.period_name) AS n,
                min(c.period_name) AS period_name, min(c.period_year) AS period_year,
                min(c.period_num) AS period_num
         FROM req r LEFT JOIN cal c ON c.period_set_name = r.period_set_name
           AND c.end_date IS NOT NULL AND r.cutoff_date BETWEEN c.start_date AND c.end_date
         GROUP BY r.ledger_id, r.cutoff_days)
SELECT r.ledger_id, CAST(r.cutoff_days AS INTEGER) AS cutoff_days, r.cutoff_date,
       strftime(r.cutoff_date, '%b-%y') AS name_from_date,
       CASE WHEN h.n = 1 THEN h.period_name END AS period_name,
       CASE WHEN h.n = 1 THEN h.period_year END AS period_year,
       CASE WHEN h.n = 1 THEN h.period_num END AS period_num,
       CASE WHEN h.n = 1 THEN 'OK' WHEN h.n = 0 THEN 'PERIOD_DETAILS_'
            ELSE 'AMBIGUOUS_PERIOD' END AS status
FROM req r JOIN hits h ON h.ledger_id = r.ledger_id AND h.cutoff_days = r.cutoff_days
"""

FORMAT_DATES_SQL = """
SELECT DISTINCT period_set_name, period_name,
       strftime(end_date, '%m/%d/%Y') AS mdy_slash, strftime(end_date, '%m%d%Y') AS mdy,
       strftime(end_date, '%d/%m/%Y') AS dmy_slash, strftime(end_date, '%d%m%Y') AS dmy,
       lpad(CAST(period_num AS VARCHAR), 2, '0') AS period_label
FROM gl_periods
"""

GL_TRANSACTION_EXTRACT_SQL = _CTX + """,
lines AS (SELECT DISTINCT ON (je_header_id, je_line_num) * FROM gl_je_lines WHERE status = 'P'),
rows AS (
  SELECT h.ledger_id, h.period_name, a.segment1, a.natural_account, a.accountdescription,
         x.end_date AS periodenddate, h.posted_date AS postingdate,
         l.creation_date AS documentdate, h.je_header_id AS documentnumber, l.je_line_num,
         x.global_currency AS ccy1, x.rate, x.local_currency AS ccy2, h.currency_code AS ccy3,
         coalesce(l.accounted_dr, 0) - coalesce(l.accounted_cr, 0) AS loc,
         coalesce(l.entered_dr, 0) - coalesce(l.entered_cr, 0) AS ent
  FROM lines l JOIN gl_je_headers h ON h.je_header_id = l.je_header_id
  JOIN ctx x ON x.ledger_id = h.ledger_id AND x.period_name = h.period_name AND x.status = 'OK'
  JOIN acc a ON a.code_combination_id = l.code_combination_id
            AND a.chart_of_accounts_id = x.chart_of_accounts_id
  WHERE h.actual_flag = 'A' AND h.je_batch_id IS NOT NULL AND h.posted_date IS NOT NULL
    AND a.enabled_flag = 'Y')
SELECT ledger_id, period_name, segment1, natural_account, accountdescription, periodenddate,
       postingdate, documentdate, documentnumber, je_line_num, ccy1,
       CAST(round(CAST(loc AS DECIMAL(18,4)) * CAST(rate AS DECIMAL(20,12)), 2) AS DECIMAL(20,2)) AS ccy1amt,
       ccy2, CAST(round(loc, 2) AS DECIMAL(20,2)) AS ccy2amt,
       ccy3, CAST(round(ent, 2) AS DECIMAL(20,2)) AS ccy3amt
FROM rows
"""

_PERIOD_END_REQUESTS = """,
req AS (SELECT * FROM ctx WHERE status = 'OK' AND NOT is_adjusting
          AND end_date BETWEEN DATE '2019-01-01' AND DATE '2024-12-31')"""

AP_BALANCE_EXTRACT_SQL = _CTX + _PERIOD_END_REQUESTS + """,
tb AS (SELECT t.* FROM xla_trial_balances t
       WHERE t.source_application_id = 200 AND t.gl_date IS NOT NULL),
j AS (
  SELECT r.ledger_id, r.period_name, t.code_combination_id, t.trx_currency_code,
         sum(coalesce(t.acctd_rounded_cr, 0)) - sum(coalesce(t.acctd_rounded_dr, 0)) AS loc,
         sum(coalesce(t.entered_rounded_cr, 0)) - sum(coalesce(t.entered_rounded_dr, 0)) AS ent
  FROM tb t JOIN req r ON r.ledger_id = t.ledger_id
   AND t.gl_date < CAST(r.end_date AS TIMESTAMP) + INTERVAL 1 DAY
  GROUP BY ALL)
SELECT j.ledger_id, j.period_name, j.code_combination_id, a.segment1, a.natural_account,
       a.accountdescription, r.period_year AS fiscalyear,
       lpad(CAST(r.period_num AS VARCHAR), 2, '0') AS period, r.global_currency AS ccy1,
       CAST(round(CAST(j.loc AS DECIMAL(18,4)) * CAST(r.rate AS DECIMAL(20,12)), 2) AS DECIMAL(20,2)) AS ccy1amt,
       r.local_currency AS ccy2, CAST(round(j.loc, 2) AS DECIMAL(20,2)) AS ccy2amt,
       j.trx_currency_code AS ccy3, CAST(round(j.ent, 2) AS DECIMAL(20,2)) AS ccy3amt
FROM j JOIN req r ON r.ledger_id = j.ledger_id AND r.period_name = j.period_name
JOIN acc a ON a.code_combination_id = j.code_combination_id
          AND a.chart_of_accounts_id = r.chart_of_accounts_id
WHERE j.loc <> 0 AND j.ent <> 0
"""

AR_BALANCE_EXTRACT_SQL = _CTX + _PERIOD_END_REQUESTS + """,
dist AS (SELECT * FROM ar_distributions
         WHERE account_class IN ('REV', 'TAX', 'ROUND', 'SUSPENSE', 'FREIGHT')),
pr AS (
  SELECT DISTINCT r.ledger_id, r.period_name, s.customer_trx_id, s.invoice_currency_code AS ccy3
  FROM req r JOIN ar_payment_schedules s
    ON s.customer_id IS NOT NULL AND s.gl_date >= TIMESTAMP '1950-01-01 00:00:00'
   AND s.gl_date <= CAST(r.end_date AS TIMESTAMP)),
g AS (
  SELECT r.ledger_id, r.period_name, a.segment1, a.natural_account, a.accountdescription,
         p.ccy3, sum(d.acctd_amount) AS loc, sum(d.amount) AS ent
  FROM req r JOIN dist d ON d.set_of_books_id = r.ledger_id
  JOIN acc a ON a.code_combination_id = d.code_combination_id
            AND a.chart_of_accounts_id = r.chart_of_accounts_id
  JOIN pr p ON p.ledger_id = r.ledger_id AND p.period_name = r.period_name
           AND p.customer_trx_id = d.customer_trx_id
  GROUP BY ALL)
SELECT g.ledger_id, g.period_name, g.segment1, g.natural_account, g.accountdescription,
       r.period_year AS fiscalyear, lpad(CAST(r.period_num AS VARCHAR), 2, '0') AS period,
       r.global_currency AS ccy1,
       CAST(round(CAST(g.loc AS DECIMAL(18,4)) * CAST(r.rate AS DECIMAL(20,12)), 2) AS DECIMAL(20,2)) AS ccy1amt,
       r.local_currency AS ccy2, CAST(round(g.loc, 2) AS DECIMAL(20,2)) AS ccy2amt,
       g.ccy3, CAST(round(g.ent, 2) AS DECIMAL(20,2)) AS ccy3amt
FROM g JOIN req r ON r.ledger_id = g.ledger_id AND r.period_name = g.period_name
WHERE g.loc IS NOT NULL AND g.loc <> 0
"""

FIXED_ASSET_EXTRACT_SQL = _CTX + """,
req AS (SELECT * FROM ctx WHERE status = 'OK' AND period_name = 'Dec-24'),
b AS (SELECT * FROM fa_asset_books bk
      WHERE date_ineffective IS NULL AND dist_date_ineffective IS NULL
        AND EXISTS (SELECT 1 FROM gl_code_combinations c
                    WHERE c.code_combination_id = bk.reserve_account_ccid)),
t AS (
  SELECT DISTINCT r.ledger_id, a.segment1, a.natural_account, b.asset_cost_acct AS assetclass,
         b.asset_id AS assetnumber, cd.accountdescription,
         coalesce(b.original_cost, 0) AS cost, r.global_currency, r.local_currency, r.rate
  FROM b JOIN req r ON r.ledger_id = b.set_of_books_id
   AND b.date_placed_in_service <= CAST(r.end_date AS TIMESTAMP)
  JOIN acc a ON a.code_combination_id = b.dist_code_combination_id
            AND a.chart_of_accounts_id = r.chart_of_accounts_id
  LEFT JOIN acc cd ON cd.code_combination_id = b.asset_cost_account_ccid)
SELECT ledger_id, segment1, natural_account, assetclass, assetnumber, accountdescription,
       global_currency AS ccy1,
       CAST(round(round(CAST(sum(cost) AS DECIMAL(18,4)) * CAST(rate AS DECIMAL(20,12)), 3), 2) AS DECIMAL(20,2)) AS ccy1amt,
       local_currency AS ccy2, CAST(round(sum(cost), 2) AS DECIMAL(20,2)) AS ccy2amt,
       local_currency AS ccy3, CAST(round(sum(cost), 2) AS DECIMAL(20,2)) AS ccy3amt
FROM t
GROUP BY ledger_id, segment1, natural_account, assetclass, assetnumber, accountdescription,
         global_currency, local_currency, rate
"""

BALANCES_FROM_JOURNALS_SQL = _CTX + """,
lines AS (SELECT DISTINCT ON (je_header_id, je_line_num) * FROM gl_je_lines WHERE status = 'P'),
net AS (
  SELECT h.ledger_id, l.code_combination_id, h.currency_code, h.actual_flag, h.period_name,
         sum(coalesce(l.accounted_dr, 0)) AS net_dr, sum(coalesce(l.accounted_cr, 0)) AS net_cr,
         sum(coalesce(l.entered_dr, 0)) AS entered_net_dr,
         sum(coalesce(l.entered_cr, 0)) AS entered_net_cr
  FROM lines l JOIN gl_je_headers h ON h.je_header_id = l.je_header_id
  WHERE h.posted_date IS NOT NULL GROUP BY ALL),
placed AS (
  SELECT n.*, x.period_year, x.period_num FROM net n
  LEFT JOIN ctx x ON x.ledger_id = n.ledger_id AND x.period_name = n.period_name)
SELECT ledger_id, code_combination_id, currency_code, actual_flag, period_name, period_year,
       period_num,
       CAST(coalesce(sum(net_dr) OVER w, 0) AS DECIMAL(30,4)) AS begin_dr,
       CAST(coalesce(sum(net_cr) OVER w, 0) AS DECIMAL(30,4)) AS begin_cr,
       CAST(net_dr AS DECIMAL(30,4)) AS net_dr, CAST(net_cr AS DECIMAL(30,4)) AS net_cr,
       CAST(entered_net_dr AS DECIMAL(30,4)) AS entered_net_dr,
       CAST(entered_net_cr AS DECIMAL(30,4)) AS entered_net_cr
FROM placed
WINDOW w AS (PARTITION BY ledger_id, code_combination_id, currency_code, actual_flag
             ORDER BY period_year, period_num ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

BALANCE_ROLL_FORWARD_CHECK_SQL = """
WITH s AS (
  SELECT *, row_number() OVER w AS rn,
         lag(begin_balance_dr) OVER w AS p_bdr, lag(begin_balance_cr) OVER w AS p_bcr,
         lag(period_net_dr) OVER w AS p_ndr, lag(period_net_cr) OVER w AS p_ncr
  FROM gl_balances
  WINDOW w AS (PARTITION BY ledger_id, code_combination_id, currency_code, actual_flag
               ORDER BY period_year, period_num))
SELECT ledger_id, code_combination_id, currency_code, actual_flag, period_name,
       begin_balance_dr, begin_balance_cr,
       CAST(p_bdr + p_ndr AS DECIMAL(21,4)) AS expected_dr,
       CAST(p_bcr + p_ncr AS DECIMAL(21,4)) AS expected_cr
FROM s
WHERE rn > 1 AND (begin_balance_dr IS NULL OR begin_balance_cr IS NULL OR p_bdr IS NULL
                  OR p_bcr IS NULL OR p_ndr IS NULL OR p_ncr IS NULL
                  OR begin_balance_dr <> p_bdr + p_ndr OR begin_balance_cr <> p_bcr + p_ncr)
"""

LINE_RATES_AS_OF_SQL = """
WITH lines AS (SELECT DISTINCT ON (je_header_id, je_line_num) * FROM gl_je_lines),
f AS (
  SELECT l.je_header_id, l.je_line_num, h.currency_code AS from_currency,
         g.currency_code AS to_currency, l.effective_date
  FROM lines l JOIN gl_je_headers h ON h.je_header_id = l.je_header_id
  JOIN gl_ledgers g ON g.ledger_id = h.ledger_id
  WHERE h.currency_code <> g.currency_code),
q AS (SELECT from_currency, to_currency, conversion_date, max(conversion_rate) AS conversion_rate
      FROM gl_daily_rates
      WHERE conversion_type = 'Corporate' AND conversion_rate IS NOT NULL
      GROUP BY ALL)
SELECT f.je_header_id, f.je_line_num, f.from_currency, f.to_currency, f.effective_date,
       q.conversion_date AS rate_date, q.conversion_rate AS rate
FROM f ASOF LEFT JOIN q
  ON f.from_currency = q.from_currency AND f.to_currency = q.to_currency
 AND f.effective_date >= q.conversion_date
"""

PERIOD_OF_DATE_SQL = _CTX + """,
lines AS (SELECT DISTINCT ON (je_header_id, je_line_num) * FROM gl_je_lines),
f AS (
  SELECT l.je_header_id, l.je_line_num, l.effective_date, h.period_name AS header_period_name,
         g.period_set_name
  FROM lines l JOIN gl_je_headers h ON h.je_header_id = l.je_header_id
  LEFT JOIN gl_ledgers g ON g.ledger_id = h.ledger_id),
m AS (
  SELECT f.je_header_id, f.je_line_num,
         min(CASE WHEN NOT c.is_adjusting THEN c.period_name END) AS date_period_name,
         coalesce(bool_or(c.is_adjusting), false) AS in_adjusting,
         coalesce(bool_or(c.is_adjusting AND c.period_name = f.header_period_name), false)
           AS header_adj
  FROM f LEFT JOIN cal c ON c.period_set_name = f.period_set_name AND c.end_date IS NOT NULL
   AND f.effective_date BETWEEN c.start_date AND c.end_date
  GROUP BY f.je_header_id, f.je_line_num)
SELECT f.je_header_id, f.je_line_num, f.effective_date, f.header_period_name,
       m.date_period_name, m.in_adjusting,
       coalesce(m.date_period_name = f.header_period_name, false) OR m.header_adj
         AS matches_header
FROM f JOIN m ON m.je_header_id = f.je_header_id AND m.je_line_num = f.je_line_num
"""

GL_BALANCE_EXTRACT_NON_SUMMARY_SQL = """
WITH ext AS ({ext})
SELECT * FROM ext e
WHERE EXISTS (SELECT 1 FROM gl_segment_values v JOIN gl_ledgers l
                ON l.chart_of_accounts_id = v.chart_of_accounts_id
              WHERE l.ledger_id = e.ledger_id AND v.segment_num = 1
                AND v.summary_flag = 'N' AND v.flex_value = e.segment1)
""".replace("{ext}", GL_BALANCE_EXTRACT_SQL)

"""GL balance extract: closing balance per displayed segments and currency.

Rows are actual balances of enabled, typed, in-scope accounts of the ledger's
chart.  Per row the local closing balance is
``round((begin_dr_beq + net_dr_beq) - (begin_cr_beq + net_cr_beq), 8)``; a row
with a NULL term adds nothing and a group without a complete row is NULL.  The
transaction amount uses the entered columns unless the row currency is the
ledger's.  The grain is the displayed segments, the account description and
the currency, so hidden accounts merge only when their descriptions match.

Plan: balances are filtered on flag and joined to the run context (small) and
to the scoped account dimension on ``(code_combination_id, chart)``, then one
aggregation with map-side partial sums.  Skew on a hot account is absorbed by
the partial aggregation; at scale the account join is a sort-merge join that
adaptive execution splits on skewed keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebooks.plans.common import currency_columns, extract_context, period_columns, \
    scoped_accounts
from closebooks.plans.context import context_sql
from closebooks.sources.configs import DEFAULT_SELECTION, ExtractConfig

_BEQ = ("begin_balance_dr_beq", "period_net_dr_beq", "begin_balance_cr_beq", "period_net_cr_beq")
_ENT = ("begin_balance_dr", "period_net_dr", "begin_balance_cr", "period_net_cr")


def closing_balance(bdr: str, ndr: str, bcr: str, ncr: str):
    """Opening plus movement, debits positive, NULL propagating."""
    return F.round((F.col(bdr) + F.col(ndr)) - (F.col(bcr) + F.col(ncr)), 8)


def non_summary_values(segment_values: DataFrame, dedupe: bool = True) -> DataFrame:
    """Segment-1 values of each chart with a non-summary row.

    With ``dedupe`` each (chart, value) appears once; without it, once per
    matching value-set row, which multiplies amounts as the ERP program does.
    """
    rows = (segment_values.filter((F.col("segment_num") == 1) & (F.col("summary_flag") == "N"))
            .select("chart_of_accounts_id", F.col("flex_value").alias("segment1")))
    return rows.distinct() if dedupe else rows


def gl_balances(tables, config: ExtractConfig = ExtractConfig(), *,
                non_summary: bool = False, reference_quirks: bool = False,
                requests: DataFrame | None = None, context: DataFrame | None = None) -> DataFrame:
    """Typed GL balance extract.

    Columns: ledger_id, period_name, one column per displayed segment (raw
    values; cleaning is a layout step after grouping), accountdescription,
    fiscalyear, period, periodenddate, ccy1, ccy1amt, ccy2, ccy2amt, ccy3,
    ccy3amt.  ``non_summary`` keeps accounts whose segment-1 value has a
    non-summary row in the chart; ``reference_quirks`` counts each balance once
    per such row.
    """
    ctx = extract_context(tables, config, requests, context).select(
        "ledger_id", "period_name", "chart_of_accounts_id", "period_year", "period_num",
        "end_date", "local_currency", "global_currency", "rate")
    accounts = scoped_accounts(tables, config)
    if non_summary:
        values = non_summary_values(tables.gl_segment_values, dedupe=not reference_quirks)
        how = "inner" if reference_quirks else "left_semi"
        accounts = accounts.join(values, ["chart_of_accounts_id", "segment1"], how)
    selection = [s for s in config.ordered_selection() if not s.is_constant]
    seg_cols = list(dict.fromkeys(s.source for s in selection))
    accounts = accounts.select("code_combination_id", "chart_of_accounts_id",
                               "accountdescription", *seg_cols)

    bal = tables.gl_balances.filter(F.col("actual_flag") == "A").select(
        "ledger_id", "period_name", "code_combination_id", "currency_code",
        closing_balance(*_BEQ).alias("_local"), closing_balance(*_ENT).alias("_entered"))
    joined = (bal.join(ctx, ["ledger_id", "period_name"])
              .join(accounts, ["code_combination_id", "chart_of_accounts_id"]))
    keys = ["ledger_id", "period_name", *seg_cols, "accountdescription", "currency_code"]
    carried = ["period_year", "period_num", "end_date", "local_currency", "global_currency",
               "rate"]
    agg = joined.groupBy(*keys, *carried).agg(F.sum("_local").alias("local"),
                                              F.sum("_entered").alias("entered"))
    trans = F.when(F.col("currency_code") == F.col("local_currency"), F.col("local")) \
        .otherwise(F.col("entered"))
    agg = agg.withColumn("ccy3", F.col("currency_code"))
    return agg.select("ledger_id", "period_name", *seg_cols, "accountdescription",
                      *period_columns(), *currency_columns(F.col("local"), trans, round3=True))


GL_BALANCE_COLUMNS = ["ledger_id", "period_name", "segment1", "natural_account",
                      "accountdescription", "fiscalyear", "period", "periodenddate", "ccy1",
                      "ccy1amt", "ccy2", "ccy2amt", "ccy3", "ccy3amt"]


def gl_balance_extract(tables, config: ExtractConfig = ExtractConfig(), **kw) -> DataFrame:
    """The default layout: segment 1 and the natural account."""
    cfg = config.with_(selection=DEFAULT_SELECTION)
    return gl_balances(tables, cfg, **kw).select(*GL_BALANCE_COLUMNS)


# Reference SQL (DuckDB) of the default GL balance extract: every ledger and
# period, one open scope rule, global currency USD.
GL_BALANCE_EXTRACT_SQL = "WITH " + context_sql("USD") + """,
bal AS (
  SELECT b.ledger_id, b.period_name, b.code_combination_id, b.currency_code,
         round((b.begin_balance_dr_beq + b.period_net_dr_beq)
               - (b.begin_balance_cr_beq + b.period_net_cr_beq), 8) AS loc,
         round((b.begin_balance_dr + b.period_net_dr)
               - (b.begin_balance_cr + b.period_net_cr), 8) AS ent
  FROM gl_balances b WHERE b.actual_flag = 'A'),
grp AS (
  SELECT x.ledger_id, x.period_name, a.segment1, a.natural_account, a.accountdescription,
         x.period_year, x.period_num, x.end_date, x.global_currency, x.local_currency, x.rate,
         b.currency_code, sum(b.loc) AS loc, sum(b.ent) AS ent
  FROM bal b
  JOIN ctx x ON x.ledger_id = b.ledger_id AND x.period_name = b.period_name AND x.status = 'OK'
  JOIN acc a ON a.code_combination_id = b.code_combination_id
            AND a.chart_of_accounts_id = x.chart_of_accounts_id
  WHERE a.enabled_flag = 'Y' AND a.account_type IN ('A', 'L', 'O', 'R', 'E')
  GROUP BY ALL)
SELECT ledger_id, period_name, segment1, natural_account, accountdescription,
       period_year AS fiscalyear, lpad(CAST(period_num AS VARCHAR), 2, '0') AS period,
       end_date AS periodenddate, global_currency AS ccy1,
       CAST(round(round(CAST(loc AS DECIMAL(18,4)) * CAST(rate AS DECIMAL(20,12)), 3), 2) AS DECIMAL(20,2)) AS ccy1amt,
       local_currency AS ccy2, CAST(round(loc, 2) AS DECIMAL(20,2)) AS ccy2amt,
       currency_code AS ccy3,
       CAST(round(CASE WHEN currency_code = local_currency THEN loc ELSE ent END, 2) AS DECIMAL(20,2)) AS ccy3amt
FROM grp
"""

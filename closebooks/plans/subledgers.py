"""Subledger extracts: payables, open payables, receivables and fixed assets.

Payables and receivables are balances accumulated to each period end (see
``operators.cumulative``); fixed assets are original cost of assets in service
at one period end.  All convert the local amount to the global currency with
the run context's rate and drop requests without one.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebooks.functions.predicates import optional_eq, optional_range, up_to_day, \
    up_to_midnight
from closebooks.operators.accounts import account_descriptions
from closebooks.operators.cumulative import assign_buckets, cumulative_sums, cut_day, \
    running_balances
from closebooks.plans.common import currency_columns, period_columns, scoped_accounts
from closebooks.plans.context import ok_context, run_context
from closebooks.plans.reconciliation import closing_requests
from closebooks.sources.configs import ExtractConfig
from closebooks.session import materialize

PAYABLES_APPLICATION = 200
BILLED_CLASSES = ("REV", "TAX", "ROUND", "SUSPENSE", "FREIGHT")
SUM = "decimal(30,4)"


def _z(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0))


def period_end_requests(tables, config: ExtractConfig, first: date | None = None,
                        last: date | None = None) -> DataFrame:
    """OK requests for every non-adjusting period, or those ending in ``[first, last]``."""
    ctx = ok_context(run_context(tables.gl_ledgers, tables.gl_periods, tables.gl_daily_rates,
                                 config.global_currency))
    req = closing_requests(tables.gl_ledgers, tables.gl_periods, first, last).select(
        "ledger_id", "period_name")
    out = ctx.join(req, ["ledger_id", "period_name"], "left_semi")
    if config.ledger_id is not None:
        out = out.filter(F.col("ledger_id") == F.lit(config.ledger_id))
    if config.period_name is not None:
        out = out.filter(F.col("period_name") == F.lit(config.period_name))
    # Small (ledgers x periods) and read by several branches of the plan.
    return materialize(out)


def _account_cols(tables, config: ExtractConfig, **kw) -> DataFrame:
    return scoped_accounts(tables, config, **kw).select(
        "code_combination_id", "chart_of_accounts_id", "segment1", "natural_account",
        "accountdescription")


def _in_ledger_chart(facts: DataFrame, tables, accounts: DataFrame) -> DataFrame:
    """Facts whose account is in scope and belongs to the fact ledger's chart."""
    led = tables.gl_ledgers.select("ledger_id", "chart_of_accounts_id")
    return facts.join(led, "ledger_id").join(accounts, ["code_combination_id",
                                                        "chart_of_accounts_id"])


def _payables_facts(tables, config: ExtractConfig, tb: DataFrame) -> DataFrame:
    """Payables rows with a date whose account is in scope and in the ledger's chart."""
    accounts = _account_cols(tables, config, enabled_only=False, typed_only=False)
    rows = tb.filter((F.col("source_application_id") == PAYABLES_APPLICATION)
                     & F.col("gl_date").isNotNull())
    return _in_ledger_chart(rows.select("ledger_id", "code_combination_id", "trx_currency_code",
                                        "gl_date", "acctd_rounded_dr", "acctd_rounded_cr",
                                        "entered_rounded_dr", "entered_rounded_cr"),
                            tables, accounts.select("code_combination_id",
                                                    "chart_of_accounts_id"))


PAYABLES_KEYS = ["code_combination_id", "trx_currency_code"]


def payables_bucket_sums(tables, config: ExtractConfig, tb: DataFrame,
                         requests: DataFrame) -> DataFrame:
    """Payables movements summed per account, currency and period bucket."""
    facts = _payables_facts(tables, config, tb)
    b = assign_buckets(facts, cut_day(F.col("gl_date")),
                       requests.select("ledger_id", "end_date"))
    return b.groupBy("ledger_id", *PAYABLES_KEYS, "_bucket_end").agg(
        F.sum(_z("acctd_rounded_cr") - _z("acctd_rounded_dr")).alias("local"),
        F.sum(_z("entered_rounded_cr") - _z("entered_rounded_dr")).alias("trans"))


def payables_day_sums(tables, config: ExtractConfig, tb: DataFrame) -> DataFrame:
    """Payables movements summed per account, currency and day, whatever periods exist yet."""
    return _payables_facts(tables, config, tb).groupBy(
        "ledger_id", *PAYABLES_KEYS, F.to_date("gl_date").alias("day")).agg(
        F.sum(_z("acctd_rounded_cr") - _z("acctd_rounded_dr")).alias("local"),
        F.sum(_z("entered_rounded_cr") - _z("entered_rounded_dr")).alias("trans"))


def payables_from_sums(tables, config: ExtractConfig, sums: DataFrame,
                       requests: DataFrame) -> DataFrame:
    """Balances at each period end from bucket sums (possibly from several batches)."""
    merged = sums.groupBy("ledger_id", *PAYABLES_KEYS, "_bucket_end").agg(
        F.sum("local").alias("local"), F.sum("trans").alias("trans"))
    run = running_balances(merged, PAYABLES_KEYS, ["local", "trans"],
                           requests.select("ledger_id", "period_name", "end_date"))
    accounts = _account_cols(tables, config, enabled_only=False, typed_only=False)
    return (run.join(requests, ["ledger_id", "period_name", "end_date"])
            .join(accounts.drop("chart_of_accounts_id"), "code_combination_id"))


def payables_balances(tables, config: ExtractConfig = ExtractConfig(),
                      requests: DataFrame | None = None) -> DataFrame:
    """Credits minus debits of payables rows accumulated to each period end.

    One row per ledger, period, account and transaction currency with
    ``local``, ``trans`` and the context columns; both amounts NULL-safe.
    """
    req = requests if requests is not None else period_end_requests(tables, config)
    sums = payables_bucket_sums(tables, config, tables.xla_trial_balances, req)
    return payables_from_sums(tables, config, sums, req)


AP_COLUMNS = ["ledger_id", "period_name", "code_combination_id", "segment1", "natural_account",
              "accountdescription", "fiscalyear", "period", "ccy1", "ccy1amt", "ccy2", "ccy2amt",
              "ccy3", "ccy3amt"]


def ap_balance_extract(tables, config: ExtractConfig = ExtractConfig(),
                       requests: DataFrame | None = None) -> DataFrame:
    """Payables liability per ledger, period, account and currency, credits positive.

    Rows with a zero local or transaction amount are dropped.
    """
    df = payables_balances(tables, config, requests)
    df = df.filter((F.col("local") != 0) & (F.col("trans") != 0))
    df = df.withColumn("ccy3", F.col("trx_currency_code"))
    return df.select("ledger_id", "period_name", "code_combination_id", "segment1",
                     "natural_account", "accountdescription", *period_columns(),
                     *currency_columns(F.col("local"), F.col("trans"), round3=False)
                     ).select(*AP_COLUMNS)


def ap_open_items(tb: DataFrame, as_of) -> DataFrame:
    """Open payables as of a date per ledger, invoice, account and currency.

    Remaining amount is credits minus debits of payables rows up to the day
    ``as_of``; items with both remaining amounts zero are settled and dropped.
    The hot supplier does not matter: the grouping key is the invoice.
    """
    rows = tb.filter((F.col("source_application_id") == PAYABLES_APPLICATION)
                     & up_to_day("gl_date", as_of))
    keys = ["ledger_id", "invoice_id", "code_combination_id", "trx_currency_code"]
    out = rows.groupBy(*keys).agg(
        (F.sum(_z("acctd_rounded_cr")) - F.sum(_z("acctd_rounded_dr"))).cast(SUM)
        .alias("remaining_acctd"),
        (F.sum(_z("entered_rounded_cr")) - F.sum(_z("entered_rounded_dr"))).cast(SUM)
        .alias("remaining_entered"))
    return out.filter((F.col("remaining_acctd") != 0) | (F.col("remaining_entered") != 0))


def ap_open_balance_extract(tables, config: ExtractConfig = ExtractConfig(),
                            requests: DataFrame | None = None) -> DataFrame:
    """Remaining amount of open payables at each period end, with ledger name.

    The open items at a period end are the per-invoice remaining amounts of
    ``ap_open_items``; settled items are zero in both amounts, so the sum of
    open items per account and currency equals the accumulated payables
    balance, which is computed without materialising items per period.
    """
    df = payables_balances(tables, config, requests)
    df = df.filter((F.col("local") != 0) & (F.col("trans") != 0))
    df = df.withColumn("ccy3", F.col("trx_currency_code"))
    return df.select("ledger_id", F.col("ledger_name").alias("ledgername"), "period_name",
                     "code_combination_id", "segment1", "natural_account", "accountdescription",
                     *currency_columns(F.col("local"), F.col("trans"), round3=False))


AR_COLUMNS = ["ledger_id", "period_name", "segment1", "natural_account", "accountdescription",
              "fiscalyear", "period", "ccy1", "ccy1amt", "ccy2", "ccy2amt", "ccy3", "ccy3amt"]


def ar_balance_extract(tables, config: ExtractConfig = ExtractConfig(),
                       reference_quirks: bool = False,
                       requests: DataFrame | None = None) -> DataFrame:
    """Receivables billed to each period end, in three currencies.

    Billed distribution classes of the ledger, in scope, count from the first
    qualifying payment schedule of their transaction (customer set, dated
    from 1950-01-01 up to the period end at 00:00).  By default each
    distribution counts once per (transaction, invoice currency); with
    ``reference_quirks`` it counts once per schedule row and entered and
    accounted amounts are swapped, reproducing the ERP program's amounts.
    Receipts are never subtracted: this is cumulative billing.
    """
    req = requests if requests is not None else period_end_requests(tables, config)
    accounts = _account_cols(tables, config, enabled_only=False, typed_only=False)
    dist = (tables.ar_distributions.filter(F.col("account_class").isin(*BILLED_CLASSES))
            .select(F.col("set_of_books_id").alias("ledger_id"), "customer_trx_id",
                    "code_combination_id", "amount", "acctd_amount"))
    # Accounts are resolved before accumulating, so each balance series is one
    # reported account and currency rather than one combination id.
    dist = _in_ledger_chart(dist, tables, accounts).drop("code_combination_id",
                                                         "chart_of_accounts_id")
    sched = (tables.ar_payment_schedules
             .filter(F.col("customer_id").isNotNull()
                     & (F.col("gl_date") >= F.lit("1950-01-01 00:00:00").cast("timestamp_ntz")))
             .select("customer_trx_id", F.col("invoice_currency_code").alias("ccy3"), "gl_date"))
    if reference_quirks:
        facts = dist.join(sched, "customer_trx_id")
        local, trans = F.col("amount"), F.col("acctd_amount")
    else:
        first = sched.groupBy("customer_trx_id", "ccy3").agg(F.min("gl_date").alias("gl_date"))
        facts = dist.join(first, "customer_trx_id")
        local, trans = F.col("acctd_amount"), F.col("amount")
    g = cumulative_sums(facts, cut_day(F.col("gl_date"), midnight_inclusive=True),
                        ["segment1", "natural_account", "accountdescription", "ccy3"],
                        {"local": local, "trans": trans},
                        req.select("ledger_id", "period_name", "end_date"))
    g = (g.join(req, ["ledger_id", "period_name", "end_date"])
         .filter(F.col("local").isNotNull() & (F.col("local") != 0)))
    return g.select("ledger_id", "period_name", "segment1", "natural_account",
                    "accountdescription", *period_columns(),
                    *currency_columns(F.col("local"), F.col("trans"), round3=False)
                    ).select(*AR_COLUMNS)


FA_COLUMNS = ["ledger_id", "period_name", "segment1", "natural_account", "assetclass", "assetnumber",
              "accountdescription", "ccy1", "ccy1amt", "ccy2", "ccy2amt", "ccy3", "ccy3amt"]


def fixed_asset_extract(tables, config: ExtractConfig = ExtractConfig(period_name="Dec-24"),
                        book_type_code: str | None = None, book_class: str | None = None,
                        class_range: tuple | None = None,
                        asset_range: tuple | None = None,
                        context: DataFrame | None = None) -> DataFrame:
    """Original cost of assets in service at each requested period end, per asset.

    Current book and distribution rows of the ledger, in service by the
    period end at 00:00, with a reserve account that exists and a
    distribution account in the ledger's chart and scope.  Distinct
    (segments, class, asset, description, cost) tuples are summed, so books
    agreeing on them collapse and differing accounts repeat the cost; there is
    no depreciation.  Optional filters: book, book class, numeric asset-class
    range and asset-id range (an unset filter still rejects NULL columns).
    """
    if context is None:
        context = run_context(tables.gl_ledgers, tables.gl_periods, tables.gl_daily_rates,
                              config.global_currency)
    ctx = ok_context(context)
    if config.period_name is not None:
        ctx = ctx.filter(F.col("period_name") == F.lit(config.period_name))
    if config.ledger_id is not None:
        ctx = ctx.filter(F.col("ledger_id") == F.lit(config.ledger_id))
    books = (tables.fa_asset_books
             .filter(F.col("date_ineffective").isNull() & F.col("dist_date_ineffective").isNull())
             .withColumnRenamed("set_of_books_id", "ledger_id"))
    filters = F.lit(True)
    if book_type_code is not None or book_class is not None or class_range or asset_range:
        filters = optional_eq("book_type_code", book_type_code) & optional_eq(
            "book_class", book_class)
        if class_range is not None:
            asset_class = F.expr("try_cast(asset_cost_acct AS decimal(38,4))")
            filters = filters & optional_range(asset_class, class_range[0], class_range[1])
        else:
            filters = filters & F.col("asset_cost_acct").isNotNull()
        if asset_range is not None:
            filters = filters & optional_range("asset_id", asset_range[0], asset_range[1])
        else:
            filters = filters & F.col("asset_id").isNotNull()
    books = books.filter(filters)
    reserve = tables.gl_code_combinations.select(
        F.col("code_combination_id").alias("reserve_account_ccid"))
    books = books.join(reserve, "reserve_account_ccid", "left_semi")
    books = books.join(ctx.select("ledger_id", "period_name", "end_date", "chart_of_accounts_id",
                                  "global_currency", "local_currency", "rate"), "ledger_id")
    books = books.filter(up_to_midnight("date_placed_in_service", F.col("end_date")))
    dist_acc = (scoped_accounts(tables, config, enabled_only=False, typed_only=False)
                .select(F.col("code_combination_id").alias("dist_code_combination_id"),
                        "chart_of_accounts_id", "segment1", "natural_account"))
    cost_desc = account_descriptions(tables.gl_code_combinations, tables.gl_ledgers,
                                     tables.gl_segment_values).select(
        F.col("code_combination_id").alias("asset_cost_account_ccid"), "accountdescription")
    rows = (books.join(dist_acc, ["dist_code_combination_id", "chart_of_accounts_id"])
            .join(cost_desc, "asset_cost_account_ccid", "left"))
    tuples = rows.select(
        "ledger_id", "period_name", "segment1", "natural_account", F.col("asset_cost_acct").alias("assetclass"),
        F.col("asset_id").alias("assetnumber"), "accountdescription",
        F.coalesce(F.col("original_cost"), F.lit(0)).alias("cost"),
        "global_currency", "local_currency", "rate").distinct()
    g = tuples.groupBy("ledger_id", "period_name", "segment1", "natural_account", "assetclass",
                       "assetnumber", "accountdescription", "global_currency", "local_currency", "rate") \
        .agg(F.sum("cost").alias("local")).withColumn("ccy3", F.col("local_currency"))
    return g.select("ledger_id", "period_name", "segment1", "natural_account", "assetclass",
                    "assetnumber", "accountdescription",
                    *currency_columns(F.col("local"), F.col("local"), round3=True)
                    ).select(*FA_COLUMNS)


# Reference SQL (DuckDB): open payables as of 2024-12-31.
AP_OPEN_ITEMS_SQL = """
SELECT ledger_id, invoice_id, code_combination_id, trx_currency_code,
       CAST(sum(coalesce(acctd_rounded_cr, 0)) - sum(coalesce(acctd_rounded_dr, 0)) AS DECIMAL(30,4))
         AS remaining_acctd,
       CAST(sum(coalesce(entered_rounded_cr, 0)) - sum(coalesce(entered_rounded_dr, 0)) AS DECIMAL(30,4))
         AS remaining_entered
FROM xla_trial_balances
WHERE source_application_id = 200 AND gl_date < TIMESTAMP '2025-01-01 00:00:00'
GROUP BY ALL
HAVING remaining_acctd <> 0 OR remaining_entered <> 0
"""

"""Steps shared by the account-based extracts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebooks.functions.formats import period_label
from closebooks.operators.accounts import account_dimension
from closebooks.operators.scope import ALL_ACCOUNT_TYPES, BALANCE_SHEET_TYPES, rules_predicate
from closebooks.plans.context import ok_context, run_context
from closebooks.sources.configs import ExtractConfig

AMOUNT = "decimal(20,2)"
LOCAL_SUM, RATE = "decimal(20,4)", "decimal(24,12)"


def scoped_accounts(tables, config: ExtractConfig, *, enabled_only: bool = True,
                    typed_only: bool = True, language: str = "US") -> DataFrame:
    """The account dimension of an extract: scope, flags, natural account, description."""
    acc = tables.gl_code_combinations
    acc = acc.filter(rules_predicate(config.rules))
    if enabled_only:
        acc = acc.filter(F.col("enabled_flag") == "Y")
    if typed_only:
        types = BALANCE_SHEET_TYPES if config.balance_sheet_only else ALL_ACCOUNT_TYPES
        acc = acc.filter(F.col("account_type").isin(*types))
    elif config.balance_sheet_only:
        acc = acc.filter(F.col("account_type").isin(*BALANCE_SHEET_TYPES))
    named = tables.value_tables[config.value_table] if config.value_table else None
    return account_dimension(acc, tables.gl_ledgers, tables.gl_segment_values, language, named)


def extract_context(tables, config: ExtractConfig, requests: DataFrame | None = None,
                    context: DataFrame | None = None) -> DataFrame:
    """OK requests of an extract, optionally restricted to the config's ledger and period."""
    ctx = context if context is not None else run_context(
        tables.gl_ledgers, tables.gl_periods, tables.gl_daily_rates,
        config.global_currency, requests)
    ctx = ok_context(ctx)
    if config.ledger_id is not None:
        ctx = ctx.filter(F.col("ledger_id") == F.lit(config.ledger_id))
    if config.period_name is not None:
        ctx = ctx.filter(F.col("period_name") == F.lit(config.period_name))
    return ctx


def exact_product(amount: Column, rate: Column) -> Column:
    """Amount times rate with all its sixteen decimal places, for any size of rate.

    Decimals hold 38 digits, which would cut places off; so the whole and the
    fractional part of the rate are multiplied on their own.
    """
    amount, rate = amount.cast(LOCAL_SUM), rate.cast(RATE)
    whole = F.floor(rate).cast("decimal(12,0)")
    part = (rate - whole).cast("decimal(12,12)")
    return (amount * whole).cast("decimal(37,16)") + (amount * part).cast("decimal(37,16)")


def convert(local: Column, rate: Column, round3: bool) -> Column:
    """Global amount: local times rate, rounded to 3 places first where the
    extract does so, then to cents."""
    product = exact_product(local, rate)
    if round3:
        product = F.round(product, 3)
    return F.round(product, 2).cast(AMOUNT)


def currency_columns(local: Column, trans: Column, round3: bool) -> list[Column]:
    """``ccy1..ccy3amt`` in global, local and transaction currency."""
    return [
        F.col("global_currency").alias("ccy1"),
        convert(local, F.col("rate"), round3).alias("ccy1amt"),
        F.col("local_currency").alias("ccy2"),
        F.round(local, 2).cast(AMOUNT).alias("ccy2amt"),
        F.col("ccy3").alias("ccy3"),
        F.round(trans, 2).cast(AMOUNT).alias("ccy3amt"),
    ]


def period_columns() -> list[Column]:
    return [F.col("period_year").cast("int").alias("fiscalyear"),
            period_label(F.col("period_num")).alias("period"),
            F.col("end_date").alias("periodenddate")]

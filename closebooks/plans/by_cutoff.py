"""Extracts whose period comes from a cutoff in days instead of a period name.

The GL balance extract searches each ledger's calendar for the period holding
``today - cutoff`` (failing when none or several hold it).  The transaction
extract writes that date as a ``Mon-YY`` name without a calendar search and
takes the period end from each ledger's set.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebooks.operators.periods import period_by_cutoff
from closebooks.plans.context import run_context
from closebooks.plans.gl_balances import gl_balance_extract
from closebooks.sources.configs import ExtractConfig


def gl_balances_by_cutoff(tables, today: date, cutoff_days: int,
                          config: ExtractConfig = ExtractConfig()) -> DataFrame:
    found = period_by_cutoff(tables.gl_ledgers, tables.gl_periods, today, (cutoff_days,))
    requests = found.filter(F.col("status") == "OK").select("ledger_id", "period_name")
    ctx = run_context(tables.gl_ledgers, tables.gl_periods, tables.gl_daily_rates,
                      config.global_currency, requests)
    return gl_balance_extract(tables, config, context=ctx)


def cutoff_period_name(today: date, cutoff_days: int) -> str:
    """``today - cutoff`` written as a monthly period name, e.g. ``Dec-24``."""
    return (today - timedelta(days=cutoff_days)).strftime("%b-%y")

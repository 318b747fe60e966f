"""Balance sheet of the whole group, across charts of accounts and calendars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebooks.operators.accounts import natural_account_values
from closebooks.operators.currency import resolve_rates
from closebooks.operators.periods import calendar
from closebooks.operators.scope import BALANCE_SHEET_TYPES
from closebooks.plans.common import exact_product

CENTS, SUM = "decimal(30,2)", "decimal(30,4)"


def group_accounts(tables) -> DataFrame:
    """``code_combination_id, chart_of_accounts_id, group_account`` of balance-sheet accounts."""
    mapped = tables.gl_segments.select("chart_of_accounts_id", F.inline("account_map")).groupBy(
        "chart_of_accounts_id", F.col("account_value").alias("natural_account")).agg(
        F.min("group_account").alias("group_account"))
    accounts = tables.gl_code_combinations.filter(F.col("account_type").isin(*BALANCE_SHEET_TYPES))
    return natural_account_values(accounts, tables.gl_ledgers).join(
        mapped, ["chart_of_accounts_id", "natural_account"], "left").select(
        "code_combination_id", "chart_of_accounts_id", "group_account")


def reported_periods(tables) -> DataFrame:
    """Every period of a ledger with the regular period that reports it.

    An adjusting period is reported by the regular one that ends on the same day.
    """
    found = calendar(tables.gl_periods).filter("found")
    regular = found.filter("not is_adjusting").groupBy("period_set_name", "end_date").agg(
        F.min_by(F.struct("period_name", "start_date"), "start_date").alias("r"))
    own = found.join(regular, ["period_set_name", "end_date"], "left").select(
        "period_set_name", "period_name", "end_date", "is_adjusting",
        F.when(F.col("is_adjusting"), F.col("r.period_name")).otherwise(F.col("period_name")).alias("reported"),
        F.when(F.col("is_adjusting"), F.col("r.start_date")).otherwise(F.col("start_date")).alias("first_day"))
    return own.filter("reported is not null").join(
        tables.gl_ledgers.select("ledger_id", "period_set_name"), "period_set_name").drop("period_set_name")


def group_balance_sheet(tables, currency: str = "USD") -> DataFrame:
    """Opening balance, movement, currency effect and closing balance per month.

    Balances of primary ledgers per account of the group's chart, converted to
    ``currency``: opening balances at the rate before the period, movements at the
    rate of its end.  What the opening balance gains or loses between the two is
    the currency effect.  Adjusting periods add their movement.  Accounts that are
    not mapped form a row of their own.  A missing rate leaves NULL, in totals too.
    """
    ledgers = tables.gl_ledgers.filter("ledger_category_code = 'PRIMARY'").select(
        "ledger_id", "chart_of_accounts_id", "currency_code")

    def net(part: str) -> Column:
        return F.col(f"{part}_dr_beq") - F.col(f"{part}_cr_beq")

    opening, movement = net("begin_balance"), net("period_net")
    sums = (tables.gl_balances.filter("actual_flag = 'A' and currency_code != 'STAT'").drop("currency_code")
            .filter(opening.isNotNull() & movement.isNotNull())
            .join(ledgers, "ledger_id")
            .join(group_accounts(tables), ["code_combination_id", "chart_of_accounts_id"])
            .join(reported_periods(tables), ["ledger_id", "period_name"])
            .groupBy("ledger_id", "currency_code", "reported", "first_day", "end_date", "group_account")
            .agg(F.sum(F.when(F.col("is_adjusting"), 0).otherwise(opening)).cast(SUM).alias("opening"),
                 F.sum(movement).cast(SUM).alias("movement")))
    days = reported_periods(tables).join(ledgers, "ledger_id").select(
        F.col("currency_code").alias("from_currency"), F.lit(currency).alias("to_currency"),
        F.explode(F.array(F.date_sub("first_day", 1), "end_date")).alias("as_of")).distinct()
    rates = resolve_rates(days, tables.gl_daily_rates)

    def rate(name: str, day: str) -> DataFrame:
        return rates.select(F.col("from_currency").alias("currency_code"), F.col("as_of").alias(day),
                            F.col("rate").alias(name))

    def converted(amount: str, name: str) -> Column:
        return F.round(exact_product(F.col(amount), F.col(name)), 2).cast(CENTS)

    parts = (sums.withColumn("day_before", F.date_sub("first_day", 1))
             .join(rate("before", "day_before"), ["currency_code", "day_before"], "left")
             .join(rate("after", "end_date"), ["currency_code", "end_date"], "left")
             .withColumns({"opening_usd": converted("opening", "before"),
                           "movement_usd": converted("movement", "after"),
                           "reopened": converted("opening", "after")})
             .withColumn("currency_effect", F.col("reopened") - F.col("opening_usd")))

    def total(name: str) -> Column:
        return F.when(F.count(name) == F.count("*"), F.sum(name)).cast(CENTS).alias(name)

    names = ("opening_usd", "movement_usd", "currency_effect")
    closing = F.col(names[0]) + F.col(names[1]) + F.col(names[2])
    return (parts.groupBy(F.col("reported").alias("period_name"), "group_account").agg(*map(total, names))
            .withColumn("closing_usd", closing.cast(CENTS)))

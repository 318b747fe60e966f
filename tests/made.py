"""Small accounting tables made up for a test."""

import datetime as dt
from decimal import Decimal
from types import SimpleNamespace

from closebooks.sources.tables import SCHEMAS, schema_of

LEDGER = {"ledger_id": 1, "name": "EU", "currency_code": "EUR", "chart_of_accounts_id": 101,
          "period_set_name": "CAL", "ledger_category_code": "PRIMARY", "account_segment_num": 3}
PERIODS = [
    {"period_set_name": "CAL", "period_name": name, "period_year": 2020, "period_num": number,
     "start_date": dt.date(2020, number, 1), "end_date": dt.date(2020, number, days),
     "adjustment_period_flag": "N"}
    for number, (name, days) in enumerate([("Jan-20", 31), ("Feb-20", 29), ("Mar-20", 31)], 1)]


def rate(value, currency="EUR", to="USD", day=dt.date(2020, 1, 1)):
    return {"from_currency": currency, "to_currency": to, "conversion_type": "1001",
            "user_conversion_type": "Period End", "conversion_date": day,
            "conversion_rate": Decimal(str(value))}


def account(number, *segments, kind="A", chart=101, enabled="Y"):
    """An account with the given leading segments."""
    return {"code_combination_id": number, "chart_of_accounts_id": chart, "account_type": kind,
            "enabled_flag": enabled} | {f"segment{i}": s for i, s in enumerate(segments, 1)}


def described(value, text, segment=3, chart=101, value_set=1):
    return {"chart_of_accounts_id": chart, "segment_num": segment, "flex_value_set_id": value_set,
            "flex_value": value, "language": "US", "summary_flag": "N", "enabled_flag": "Y",
            "description": text}


def balance(number, opening, movement, period="Jan-20", currency="EUR", ledger=1, entered=None):
    """A balance row; ``entered`` are its opening and movement in another currency."""
    row = {"ledger_id": ledger, "code_combination_id": number, "currency_code": currency,
           "period_name": period, "period_year": 2020, "period_num": 1, "actual_flag": "A"}
    for suffix, (first, then) in (("_beq", (opening, movement)), ("", entered or (opening, movement))):
        for name, value in (("begin_balance", first), ("period_net", then)):
            row[f"{name}_dr{suffix}"] = None if value is None else Decimal(str(max(value, 0)))
            row[f"{name}_cr{suffix}"] = None if value is None else Decimal(str(max(-value, 0)))
    return row


def header(number, posted=dt.datetime(2020, 1, 20), period="Jan-20", ledger=1, **changes):
    return {"je_header_id": number, "je_batch_id": 1, "batch_name": "b", "ledger_id": ledger,
            "name": f"journal {number}", "period_name": period, "currency_code": "EUR",
            "actual_flag": "A", "status": "P", "posted_date": posted, "je_category": "c",
            "je_source": "s", "creation_date": dt.datetime(2020, 1, 19)} | changes


def line(journal, number, account_id, debit=0, credit=None, **changes):
    debit, credit = (None if x is None else Decimal(str(x)) for x in (debit, credit))
    return {"je_header_id": journal, "je_line_num": number, "code_combination_id": account_id,
            "status": "P", "creation_date": dt.datetime(2020, 1, 19),
            "effective_date": dt.date(2020, 1, 19), "accounted_dr": debit, "accounted_cr": credit,
            "entered_dr": debit, "entered_cr": credit} | changes


def made_tables(spark, value_tables=None, **rows):
    """All accounting tables: the given rows (as dicts), else a ledger with a calendar."""
    rows = {"gl_ledgers": [LEDGER], "gl_periods": PERIODS, "gl_daily_rates": [rate("1.1")]} | rows
    return SimpleNamespace(value_tables=value_tables or {}, **{
        name: spark.createDataFrame([tuple(r.get(c) for c in schema_of(name).names)
                                     for r in rows.get(name, [])], schema_of(name))
        for name in SCHEMAS})

"""Extracts over a few made-up rows with amounts worked out by hand."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from closebooks.plans.common import convert
from closebooks.plans.gl_balances import gl_balances
from closebooks.plans.gl_transactions import gl_transaction_extract_all_types, gl_transactions
from closebooks.plans.subledgers import ap_open_items, fixed_asset_extract, payables_balances
from closebooks.sinks.render import journal_lines, numbered, segment_headings
from closebooks.sources.configs import ExtractConfig, Selection
from made import LEDGER, account, balance, described, header, line, made_tables, rate

ACCOUNTS = [account(1, "01", "000", "1000"), account(2, "01", "000", "1001"),
            account(3, "02", "000", "1000", enabled="N"), account(4, "02", "000", "4000", kind="R")]
TEXTS = [described("1000", "Cash"), described("1001", "Cash"), described("4000", "Sales")]


def test_closing_balances_in_three_currencies(spark):
    t = made_tables(spark, gl_code_combinations=ACCOUNTS, gl_segment_values=TEXTS, gl_balances=[
        balance(1, 100, 20), balance(1, 50, -80, currency="GBP", entered=(40, -60)),
        balance(2, 5, None), balance(3, 1000, 0), balance(4, -7, 0)])
    found = {(r.natural_account, r.ccy3): (r.ccy1amt, r.ccy2amt, r.ccy3amt)
             for r in gl_balances(t).collect()}
    assert found == {("1000", "EUR"): (D("132.00"), D("120.00"), D("120.00")),
                     ("1000", "GBP"): (D("-33.00"), D("-30.00"), D("-20.00")),
                     ("1001", "EUR"): (None, None, None),
                     ("4000", "EUR"): (D("-7.70"), D("-7.00"), D("-7.00"))}


def test_hidden_accounts_merge_by_description(spark):
    t = made_tables(spark, gl_code_combinations=ACCOUNTS, gl_segment_values=TEXTS,
                    gl_balances=[balance(1, 100, 0), balance(2, 11, 0), balance(4, 3, 0)])
    shown = ExtractConfig(selection=(Selection(1, "segment1", "segment1"),))
    found = {(r.segment1, r.accountdescription): r.ccy2amt for r in gl_balances(t, shown).collect()}
    assert found == {("01", "Cash"): D("111.00"), ("02", "Sales"): D("3.00")}


def test_summary_values_in_several_sets_multiply_only_on_request(spark):
    t = made_tables(spark, gl_code_combinations=ACCOUNTS, gl_balances=[balance(1, 100, 0), balance(4, 9, 0)],
                    gl_segment_values=[*TEXTS, described("01", "One", 1), described("01", "Uno", 1, value_set=2)])
    once, twice = (gl_balances(t, non_summary=True, reference_quirks=q).collect() for q in (False, True))
    assert [r.ccy2amt for r in once] == [D("100.00")] and [r.ccy2amt for r in twice] == [D("200.00")]


@pytest.mark.parametrize("local, value, dollars", [
    ("1", "291000.5", "291000.50"), ("-12345.6789", "999999999999.999999999999", "-12345678900000000.00"),
    ("0.0001", "123456789012.123456789012", "12345678.90"), ("3", "0.333333333333", "1.00"),
    ("1.5", "-0.01", "-0.02")])
def test_any_rate_converts_exactly(spark, local, value, dollars):
    row = spark.createDataFrame([(D(local), D(value))], "a decimal(20,4), r decimal(24,12)")
    assert row.select(convert(F.col("a"), F.col("r"), False)).first()[0] == D(dollars)


def test_assets_of_each_period_stay_apart(spark):
    asset = {"asset_id": 9, "book_type_code": "B", "book_class": "CORPORATE", "set_of_books_id": 1,
             "asset_cost_acct": "1000", "asset_cost_account_ccid": 1, "reserve_account_ccid": 2,
             "dist_code_combination_id": 1, "original_cost": D(500),
             "date_placed_in_service": dt.datetime(2020, 1, 31)}
    later = asset | {"asset_id": 10, "original_cost": D(40), "date_placed_in_service": dt.datetime(2020, 2, 1)}
    t = made_tables(spark, gl_code_combinations=ACCOUNTS, gl_segment_values=TEXTS,
                    fa_asset_books=[asset, later])
    found = fixed_asset_extract(t, ExtractConfig()).groupBy("period_name").agg(F.sum("ccy2amt")).collect()
    assert dict(found) == {"Jan-20": D("500.00"), "Feb-20": D("540.00"), "Mar-20": D("540.00")}


def test_open_items_add_up_to_the_balance(spark):
    def item(invoice, day, debit, credit):
        amounts = {f"{kind}_{side}": D(value) for kind in ("acctd_rounded", "entered_rounded")
                   for side, value in (("dr", debit), ("cr", credit))}
        return {"ledger_id": 1, "code_combination_id": 1, "source_application_id": 200,
                "invoice_id": invoice, "trx_currency_code": "EUR", "gl_date": day} | amounts

    day = dt.datetime
    t = made_tables(spark, gl_code_combinations=ACCOUNTS, xla_trial_balances=[
        item(1, day(2020, 1, 5), 0, 100), item(1, day(2020, 2, 5), 100, 0),
        item(2, day(2020, 1, 31, 9), 0, 30), item(2, day(2020, 3, 1), 10, 0), item(3, day(2020, 2, 2), 0, 7)])
    balances = {r.period_name: r.local for r in payables_balances(t).collect()}
    for period, end, invoices in (("Jan-20", dt.date(2020, 1, 31), {1: 100, 2: 30}),
                                  ("Feb-20", dt.date(2020, 2, 29), {2: 30, 3: 7}),
                                  ("Mar-20", dt.date(2020, 3, 31), {2: 20, 3: 7})):
        found = {r.invoice_id: r.remaining_acctd for r in ap_open_items(t.xla_trial_balances, end).collect()}
        assert found == invoices and sum(found.values()) == balances[period]


def test_all_types_keep_headers_without_a_batch_and_drop_zero_lines(spark):
    t = made_tables(spark, gl_code_combinations=ACCOUNTS,
                    gl_je_headers=[header(1), header(2, je_batch_id=None), header(3, actual_flag="B")],
                    gl_je_lines=[line(1, 1, 1, 10), line(1, 1, 1, 10), line(1, 2, 3, 20), line(1, 3, 1, 5, 5),
                                 line(2, 1, 1, None, 4), line(3, 1, 1, 9), line(4, 1, 1, 8)])

    def found(rows):
        return sorted((r.documentnumber, r.je_line_num, r.ccy2amt) for r in rows.collect())

    assert found(gl_transactions(t)) == [(1, 1, 10), (1, 3, 0)]
    assert found(gl_transaction_extract_all_types(t)) == [(1, 1, 10), (1, 2, 20), (2, 1, -4), (3, 1, 9)]


def test_journal_lines_follow_five_segments(spark):
    segments = [("01", "000", "1000", "b", "00"), ("01", "000", "1000", "a", "00"),
                ("01", "000", "0999", "z", "00"), (None, "000", "1000", "a", "00"),
                ("01", None, "1000", "a", "00"), ("01", "000", "1000", "a", None)]
    t = made_tables(
        spark, gl_code_combinations=[account(i, *s) for i, s in enumerate(segments)],
        gl_je_headers=[header(1)], gl_je_lines=[line(1, i + 1, i, i) for i in range(6)],
        gl_segments=[{"chart_of_accounts_id": 101, "segment_num": n, "segment_name": name, "account_map": []}
                     for n, name in ((1, "COMPANY"), (2, "Cost Centre"), (3, "Owner's #"), (5, "--"))])
    rows = journal_lines(gl_transactions(t, segments=5), [], "20200101", segment_headings(
        t.gl_ledgers, t.gl_segments))
    lines = [r.line.split("\t") for r in numbered(rows, ["ledger_id", "period_name"]).orderBy("line_no").collect()]
    assert lines[0][:6] == ["companycode", "costcentre", "owner's", "segment4", "segment5", "ledger"]
    assert lines[1] == ["20200101"]
    order = [2, 1, 5, 0, 4, 3]
    assert [tuple(x or None for x in fields[:5]) for fields in lines[2:]] == [segments[i] for i in order]


def test_requests_without_a_rate_have_no_rows(spark):
    t = made_tables(spark, gl_ledgers=[LEDGER, LEDGER | {"ledger_id": 2, "currency_code": "XXX"}],
                    gl_code_combinations=ACCOUNTS, gl_daily_rates=[rate("291000.5")],
                    gl_balances=[balance(1, 1, 0), balance(1, 1, 0, ledger=2)])
    assert [(r.ledger_id, r.ccy1amt) for r in gl_balances(t).collect()] == [(1, D("291000.50"))]

"""Lookups over a few made-up rows, with results worked out by hand."""

import datetime as dt
from decimal import Decimal as D

from closebooks.operators.accounts import account_descriptions, segment_catalog
from closebooks.operators.currency import ledger_currencies
from closebooks.operators.periods import period_by_name, period_of_date
from closebooks.operators.scope import account_scope
from closebooks.plans.subledgers import fixed_asset_extract
from closebooks.sources.configs import ExtractConfig
from made import LEDGER, PERIODS, account, described, header, line, made_tables

SECOND = LEDGER | {"ledger_id": 2, "name": "US", "currency_code": "USD", "chart_of_accounts_id": 102,
                   "account_segment_num": 2}


def test_segments_are_labelled_by_their_charts_names(spark):
    names = [(101, 1, "Company"), (101, 2, "Cost Centre #"), (101, 5, "Spare"), (102, 1, "Région 2")]
    t = made_tables(spark, gl_ledgers=[LEDGER, SECOND], gl_segments=[
        {"chart_of_accounts_id": c, "segment_num": n, "segment_name": name, "account_map": []}
        for c, n, name in names])
    found = {(r.ledger_id, r.segment_num): r.label for r in segment_catalog(t.gl_ledgers, t.gl_segments).collect()}
    assert found == {(1, 1): "companycode", (1, 2): "costcentre", (2, 1): "région2"}


def test_accounts_are_described_by_their_charts_segment(spark):
    t = made_tables(
        spark, gl_ledgers=[LEDGER, SECOND],
        gl_code_combinations=[account(1, "01", "7", "1000"), account(2, "01", "7", "1000", chart=102),
                              account(3, "01", "7"), account(4, "01", "7", "9"), account(5, "01", chart=103)],
        gl_segment_values=[described("1000", "Cash"), described("1000", "Bank", value_set=2),
                           described("1000", None, value_set=3), described("7", "Not this segment", 1),
                           described("1000", "Aktiva") | {"language": "D"}, described("7", "Seven", 2, 102)])
    found = {r.code_combination_id: (r.natural_account, r.accountdescription) for r in account_descriptions(
        t.gl_code_combinations, t.gl_ledgers, t.gl_segment_values).collect()}
    assert found == {1: ("1000", "Bank"), 2: ("7", "Seven"), 3: (None, None), 4: ("9", None)}


def test_balance_sheet_scope_keeps_three_account_types(spark):
    t = made_tables(spark, gl_code_combinations=[
        *(account(i, "01", kind=kind) for i, kind in enumerate("ALORE")), account(9, "01", chart=102)])
    found = account_scope(t.gl_code_combinations, chart=101, balance_sheet_only=True)
    assert sorted(r.code_combination_id for r in found.collect()) == [0, 1, 2]


def test_a_period_with_two_end_dates_is_not_found(spark):
    copies = [PERIODS[1], PERIODS[1] | {"end_date": dt.date(2020, 2, 28)}]
    t = made_tables(spark, gl_periods=[PERIODS[0], PERIODS[0], *copies])
    asked = spark.createDataFrame([(1, "Jan-20"), (1, "Feb-20"), (1, "Dec-99")], "ledger_id long, period_name string")
    found = {r.period_name: (r.found, r.period_num, r.end_date)
             for r in period_by_name(asked, t.gl_ledgers, t.gl_periods).collect()}
    assert found == {"Jan-20": (True, 1, dt.date(2020, 1, 31)), "Feb-20": (False, None, None),
                     "Dec-99": (False, None, None)}


def test_dates_are_placed_in_the_periods_that_hold_them(spark):
    adjusting = PERIODS[2] | {"period_name": "Adj-20", "period_num": 13, "start_date": dt.date(2020, 3, 31),
                              "adjustment_period_flag": "Y"}
    t = made_tables(
        spark, gl_periods=[*PERIODS, adjusting], gl_je_headers=[header(1), header(2, period="Adj-20")],
        gl_je_lines=[line(journal, number, 1, effective_date=day) for journal, number, day in (
            (1, 1, dt.date(2020, 1, 31)), (1, 2, dt.date(2020, 2, 1)), (1, 3, dt.date(2019, 12, 31)),
            (2, 1, dt.date(2020, 3, 31)), (2, 2, dt.date(2020, 3, 30)))])
    found = {(r.je_header_id, r.je_line_num): (r.date_period_name, r.in_adjusting, r.matches_header)
             for r in period_of_date(t.gl_je_lines, t.gl_je_headers, t.gl_ledgers, t.gl_periods).collect()}
    assert found == {(1, 1): ("Jan-20", False, True), (1, 2): ("Feb-20", False, False),
                     (1, 3): (None, False, False), (2, 1): ("Mar-20", True, True),
                     (2, 2): ("Mar-20", False, False)}


def test_ledgers_in_the_global_currency_are_marked(spark):
    ledgers = made_tables(spark, gl_ledgers=[LEDGER, SECOND]).gl_ledgers
    for currency, same in (("USD", {1: False, 2: True}), (None, {1: False, 2: False})):
        rows = ledger_currencies(ledgers, currency).collect()
        assert {r.ledger_id: r.same_currency for r in rows} == same
        assert {r.global_currency for r in rows} == {currency}


def test_assets_count_current_rows_and_equal_costs_once(spark):
    def asset(number, cost, **changes):
        return {"asset_id": number, "book_type_code": "B", "book_class": "CORPORATE", "set_of_books_id": 1,
                "asset_cost_acct": "1500", "asset_cost_account_ccid": 2, "reserve_account_ccid": 3,
                "dist_code_combination_id": 1, "original_cost": D(cost),
                "date_placed_in_service": dt.datetime(2020, 1, 1)} | changes

    past = dt.datetime(2020, 1, 5)
    t = made_tables(
        spark, gl_code_combinations=[account(1, "01", "0", "6000"), account(2, "01", "0", "1500"),
                                     account(3, "01", "0", "1600"), account(4, "02", "0", "6000")],
        gl_segment_values=[described("6000", "Expense"), described("1500", "Machines")],
        fa_asset_books=[
            asset(1, 100), asset(1, 100, book_type_code="TAX"), asset(1, 30), asset(1, 100, dist_code_combination_id=4),
            asset(2, 7, date_ineffective=past), asset(3, 7, dist_date_ineffective=past),
            asset(4, 7, reserve_account_ccid=99), asset(5, 7, date_placed_in_service=dt.datetime(2020, 1, 31, 1))])
    found = fixed_asset_extract(t, ExtractConfig(period_name="Jan-20")).collect()
    assert {(r.assetnumber, r.segment1, r.natural_account, r.accountdescription): r.ccy2amt for r in found} == {
        (1, "01", "6000", "Machines"): D("130.00"), (1, "02", "6000", "Machines"): D("100.00")}

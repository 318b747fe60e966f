"""The group's balance sheet and matched items over made-up rows."""

import datetime as dt
from decimal import Decimal as D

from closebooks import jobs
from closebooks.plans import open_items
from closebooks.plans.group_balance import group_balance_sheet
from made import LEDGER, PERIODS, account, balance, header, line, made_tables, rate
from oracle import assert_same


def test_group_balance_sheet_by_hand(spark):
    adjusting = PERIODS[1] | {"period_name": "Adj-20", "period_num": 13, "start_date": dt.date(2020, 2, 29),
                              "adjustment_period_flag": "Y"}
    other_chart = LEDGER | {"ledger_id": 2, "chart_of_accounts_id": 102, "account_segment_num": 1,
                            "currency_code": "USD"}
    ledgers = [LEDGER, other_chart, LEDGER | {"ledger_id": 3, "currency_code": "XXX"},
               LEDGER | {"ledger_id": 4, "ledger_category_code": "SECONDARY"}]
    maps = [{"chart_of_accounts_id": chart, "segment_num": n, "segment_name": "Account",
             "account_map": [(value, group, None)]}
            for chart, n, value, group in ((101, 3, "1000", "G1"), (102, 1, "77", "G1"))]
    t = made_tables(
        spark, gl_ledgers=ledgers, gl_periods=[*PERIODS, adjusting], gl_segments=maps,
        gl_daily_rates=[rate("1.1"), rate("1.2", day=dt.date(2020, 2, 10))],
        gl_code_combinations=[account(1, "01", "0", "1000", enabled="N"), account(2, "77", chart=102),
                              account(3, "01", "0", "1001"), account(4, "01", "0", "1000", kind="R")],
        gl_balances=[
            balance(1, 100, 10, "Feb-20"), balance(1, 999, 5, "Adj-20"), balance(1, 7, None, "Feb-20", "GBP"),
            balance(2, 50, 1, "Feb-20", "USD", ledger=2), balance(3, 1, 1, "Jan-20"), balance(4, 1, 1, "Feb-20"),
            balance(1, 1, 1, "Mar-20"), balance(1, 1, 1, "Mar-20", ledger=3), balance(1, 1, 1, "Feb-20", ledger=4)])
    found = {(r.period_name, r.group_account): tuple(r)[2:] for r in group_balance_sheet(t).collect()}
    assert found[("Feb-20", "G1")] == (D("160.00"), D("19.00"), D("10.00"), D("189.00"))
    assert found[("Mar-20", "G1")] == (None,) * 4
    assert found[("Jan-20", None)][1] == D("1.10") and found[("Jan-20", None)][0] is None
    assert len(found) == 3


def test_items_pair_off_in_order(spark):
    day = dt.date
    t = made_tables(
        spark, gl_code_combinations=[account(1, "01"), account(2, "01", kind="R")],
        gl_je_headers=[header(1), header(2), header(3, currency_code="GBP")],
        gl_je_lines=[
            line(1, 1, 1, 50, effective_date=day(2020, 1, 5)), line(1, 2, 1, 50, effective_date=day(2020, 1, 3)),
            line(1, 3, 1, 50, effective_date=day(2020, 1, 3)), line(2, 1, 1, None, 50, effective_date=day(2020, 1, 9)),
            line(2, 1, 1, None, 50, effective_date=day(2020, 1, 9)), line(2, 2, 1, None, 50, effective_date=day(2020, 1, 8)),
            line(2, 3, 1, None, 51), line(2, 4, 1, 5, 5), line(2, 5, 2, 51), line(3, 1, 1, 51),
            line(2, 6, 1, None, 50, effective_date=day(2021, 1, 1))])
    found = {(r.je_header_id, r.je_line_num): (r.matched_header_id, r.matched_line_num, r.days_open)
             for r in open_items.open_item_matching(t, day(2020, 1, 31)).collect()}
    assert found == {(1, 2): (2, 2, None), (2, 2): (1, 2, None), (1, 3): (2, 1, None), (2, 1): (1, 3, None),
                     (1, 1): (None, None, 26), (2, 3): (None, None, 12), (3, 1): (None, None, 12)}


def test_items_match_reference_sql(spark, sf001):
    assert_same(jobs.open_item_matching(spark, sf001), open_items.OPEN_ITEM_MATCHING_SQL, sf001)


def test_group_balance_sheet_adds_up(spark, sf001):
    rows = jobs.group_balance_sheet(spark, sf001).cache()
    assert rows.count() == rows.select("period_name", "group_account").distinct().count() > 0
    assert rows.filter("closing_usd != opening_usd + movement_usd + currency_effect").count() == 0

"""Late postings, balances between companies, value tables and stopped deliveries."""

import datetime as dt
import os
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from closebooks import jobs
from closebooks.plans import analysis
from closebooks.plans.gl_balances import gl_balances
from closebooks.sources.configs import ExtractConfig, Selection
from closebooks.streaming.resumable import STEPS, deliver_journals, stored_table
from made import LEDGER, account, balance, described, header, line, made_tables, rate
from oracle import assert_same

RUN = dt.datetime(2020, 4, 1, 9)


def test_late_lines_restate_their_period(spark):
    at = dt.datetime
    t = made_tables(
        spark, gl_code_combinations=[account(1, "01"), account(2, "01"), account(3, "01", enabled="N")],
        gl_daily_rates=[], gl_je_headers=[
            header(1, at(2020, 2, 24, 23, 59, 59)), header(2, at(2020, 2, 25)), header(3, at(2020, 5, 1)),
            header(4, at(2020, 5, 1), period="Dec-99"), header(5, at(2020, 5, 1), actual_flag="B")],
        gl_je_lines=[line(1, 1, 1, 100), line(2, 1, 1, None, 30), line(2, 1, 1, None, 30), line(3, 1, 1, 5),
                     line(1, 2, 2, 9), line(2, 2, 2, 4), line(3, 2, 2, None, 4), line(3, 3, 3, 1),
                     line(4, 1, 1, 1), line(5, 1, 1, 1)])
    found = {r.code_combination_id: tuple(r)[3:] for r in analysis.late_posting_restatements(t).collect()}
    assert found == {1: (100, -25, 75, 2, at(2020, 5, 1)), 2: (9, 0, 9, 2, at(2020, 5, 1))}
    later = analysis.late_posting_restatements(t, days=26)
    assert {r.code_combination_id: r.late_lines for r in later.collect()} == {1: 1, 2: 1}


def test_companies_are_matched_in_either_direction(spark):
    def between(number, company, partner, **changes):
        return account(number, company, "000", "1300", "0", partner, **changes)

    ledgers = [LEDGER, LEDGER | {"ledger_id": 2, "currency_code": "GBP"},
               LEDGER | {"ledger_id": 3, "currency_code": "XXX"},
               LEDGER | {"ledger_id": 4, "ledger_category_code": "SECONDARY"}]
    t = made_tables(
        spark, gl_ledgers=ledgers, gl_daily_rates=[rate("1.1"), rate("1.25", "GBP")],
        gl_code_combinations=[
            between(1, "01", "02"), between(2, "02", "01", kind="L"), between(3, "03", "01"), between(4, "01", "01"),
            between(5, "01", "00"), between(6, "01", None), between(7, "01", "02", kind="R"), between(8, "05", "04")],
        gl_balances=[balance(1, 100, 0), balance(1, 10, 0, ledger=2, currency="GBP"), balance(2, -80, -20),
                     balance(3, 7, None), balance(4, 1, 0), balance(5, 1, 0), balance(6, 1, 0), balance(7, 1, 0),
                     balance(8, 3, 0), balance(8, 3, 0, ledger=3), balance(1, 999, 0, ledger=4)])
    found = {(r.company_a, r.company_b): (r.amount_a, r.amount_b, r.difference)
             for r in analysis.intercompany_matching(t).collect()}
    assert found == {("01", "02"): (D("122.50"), D("-110.00"), D("12.50")), ("01", "03"): (0, 0, 0),
                     ("04", "05"): (0, None, None)}


def test_late_and_shared_match_reference_sql(spark, sf001):
    assert_same(jobs.late_posting_restatements(spark, sf001), analysis.LATE_POSTING_RESTATEMENTS_SQL, sf001)
    assert_same(jobs.intercompany_matching(spark, sf001), analysis.INTERCOMPANY_MATCHING_SQL, sf001)


def test_accounts_are_described_by_a_named_table(spark):
    lines = spark.createDataFrame([("1000", "US", "Assets"), ("1001", "US", "Assets"), ("1000", "D", "Aktiva"),
                                   ("4000", "US", None)], "value string, language string, description string")
    t = made_tables(
        spark, {"lines": lines, "values": lines.select("value")},
        gl_code_combinations=[account(i, "01", "0", v) for i, v in enumerate(["1000", "1001", "4000", "01000"])],
        gl_segment_values=[described("1000", "Cash")], gl_balances=[balance(i, 10 ** i, 0) for i in range(4)])
    config = ExtractConfig(selection=(Selection(1, "segment1", "segment1"),))

    def found(name):
        return {r.accountdescription: r.ccy2amt for r in gl_balances(t, config.with_(value_table=name)).collect()}

    assert found("lines") == {"Assets": 11, None: 1100}
    assert found("values") == {None: 1111}
    assert found(None) == {"Cash": 1, None: 1110}


class Stopped(Exception):
    pass


@pytest.mark.parametrize("stop_after", STEPS)
def test_a_stopped_delivery_is_finished_once(spark, tmp_path, stop_after):
    journals = [header(1, dt.datetime(2020, 1, 20)), header(2, dt.datetime(2020, 1, 25))]
    lines = [line(1, 1, 1, 5), line(2, 1, 1, 6)]
    names = [{"chart_of_accounts_id": 101, "segment_num": 1, "segment_name": "Company", "account_map": []}]
    config = ExtractConfig(code="J", period_name="Jan-20")

    def tables(count):
        return made_tables(spark, gl_code_combinations=[account(1, "01")], gl_segments=names,
                           gl_je_headers=journals[:count], gl_je_lines=lines[:count])

    def run(run_id, count, after_step=lambda step: None, moment=RUN):
        deliver_journals(tables(count), config, str(tmp_path), run_id, moment, "ERP1", "close", after_step)

    def stop(step):
        if step == stop_after:
            raise Stopped

    with pytest.raises(Stopped):
        run("a", 1, stop)
    # A journal posted in the meantime belongs to the next run, and the run keeps its time.
    for _ in range(2):
        run("a", 2, moment=RUN + dt.timedelta(hours=1))
    assert os.listdir(tmp_path / "files") == ["GLTRAN_ERP1_GLT1-Jan-20_20200401090000.txt"]
    run("b", 2, moment=RUN + dt.timedelta(days=1))
    manifest = {r.run_id: r.row_count for r in stored_table(spark, str(tmp_path), "manifest").collect()}
    marks = {r.run_id: r.mark for r in stored_table(spark, str(tmp_path), "marks").collect()}
    assert manifest == {"a": 1, "b": 1}
    assert marks == {"a": journals[0]["posted_date"], "b": journals[1]["posted_date"]}
    sent = [r.value.split("\t")[10] for r in spark.read.text(f"{tmp_path}/files").collect() if "\tjournal" not in r.value
            and len(r.value.split("\t")) > 10 and r.value.startswith("01")]
    assert sorted(sent) == ["1", "2"]

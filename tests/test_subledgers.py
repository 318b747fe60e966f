import datetime as dt
from decimal import Decimal
from types import SimpleNamespace

from pyspark.sql import functions as F

from closebooks.functions.predicates import up_to_day
from closebooks.plans.reconciliation import closing_requests
from closebooks.plans.subledgers import ap_balance_extract, ar_balance_extract, \
    payables_balances


def test_payables_running_balance_matches_brute_force(tables):
    # Brute force: every request joined to every row up to its period end.
    got = payables_balances(tables).select("ledger_id", "period_name", "code_combination_id",
                                           "trx_currency_code", "local", "trans")
    req = closing_requests(tables.gl_ledgers, tables.gl_periods).select(
        "ledger_id", "period_name", "end_date")
    acc = tables.gl_code_combinations.select("code_combination_id", "chart_of_accounts_id")
    led = tables.gl_ledgers.select("ledger_id", "chart_of_accounts_id")
    tb = (tables.xla_trial_balances.filter(F.col("source_application_id") == 200)
          .join(led, "ledger_id").join(acc, ["code_combination_id", "chart_of_accounts_id"]))
    z = lambda c: F.coalesce(F.col(c), F.lit(0))
    brute = (tb.join(req, "ledger_id").filter(up_to_day("gl_date", F.col("end_date")))
             .groupBy("ledger_id", "period_name", "code_combination_id", "trx_currency_code")
             .agg(F.sum(z("acctd_rounded_cr") - z("acctd_rounded_dr")).alias("local"),
                  F.sum(z("entered_rounded_cr") - z("entered_rounded_dr")).alias("trans")))
    ok = [F.col(c) for c in ("local", "trans")]
    diff1 = got.exceptAll(brute.select(got.columns)).filter(ok[0].isNotNull())
    diff2 = brute.exceptAll(got.select(brute.columns))
    assert got.count() > 0
    assert diff1.count() == 0 and diff2.count() == 0


def _small_tables(spark, tb_rows=None, dist_rows=None, sched_rows=None):
    led = spark.createDataFrame(
        [(1, "EU", "EUR", 101, "CAL", "Month", "PRIMARY", 3)],
        "ledger_id bigint, name string, currency_code string, chart_of_accounts_id bigint, "
        "period_set_name string, accounted_period_type string, ledger_category_code string, "
        "account_segment_num int")
    per = spark.createDataFrame(
        [("CAL", "Month", "Jan-20", 2020, 1, dt.date(2020, 1, 1), dt.date(2020, 1, 31), "N"),
         ("CAL", "Month", "Feb-20", 2020, 2, dt.date(2020, 2, 1), dt.date(2020, 2, 29), "N")],
        "period_set_name string, period_type string, period_name string, period_year int, "
        "period_num int, start_date date, end_date date, adjustment_period_flag string")
    seg = ", ".join(f"segment{i} string" for i in range(1, 10))
    acc = spark.createDataFrame(
        [(500, 101, "01", "000", "2100", None, None, None, None, None, None, "01-000-2100",
          "L", "Y")],
        f"code_combination_id bigint, chart_of_accounts_id bigint, {seg}, "
        "concatenated_segments string, account_type string, enabled_flag string")
    sv = spark.createDataFrame(
        [(101, 3, 1, "2100", "US", "N", "Y", "Payables")],
        "chart_of_accounts_id bigint, segment_num int, flex_value_set_id bigint, "
        "flex_value string, language string, summary_flag string, enabled_flag string, "
        "description string")
    rates = spark.createDataFrame(
        [("EUR", "USD", "1001", "Period End", dt.date(2020, 1, 1), Decimal("1.10"))],
        "from_currency string, to_currency string, conversion_type string, "
        "user_conversion_type string, conversion_date date, conversion_rate decimal(20,12)")
    money = "decimal(20,4)"
    tb = spark.createDataFrame(
        tb_rows or [],
        f"ledger_id bigint, code_combination_id bigint, source_application_id bigint, "
        f"invoice_id bigint, party_id bigint, trx_currency_code string, gl_date timestamp_ntz, "
        f"acctd_rounded_dr {money}, acctd_rounded_cr {money}, entered_rounded_dr {money}, "
        f"entered_rounded_cr {money}")
    dist = spark.createDataFrame(
        dist_rows or [],
        "cust_trx_line_gl_dist_id bigint, customer_trx_id bigint, set_of_books_id bigint, "
        f"code_combination_id bigint, account_class string, amount {money}, "
        f"acctd_amount {money}, gl_date timestamp_ntz, percent decimal(9,4)")
    sched = spark.createDataFrame(
        sched_rows or [],
        "payment_schedule_id bigint, customer_trx_id bigint, customer_id bigint, "
        "invoice_currency_code string, gl_date timestamp_ntz, due_date date, "
        f"terms_sequence_number int, class string, status string, amount_due_original {money}, "
        f"amount_due_remaining {money}")
    return SimpleNamespace(gl_ledgers=led, gl_periods=per, gl_code_combinations=acc,
                           gl_segment_values=sv, gl_daily_rates=rates, xla_trial_balances=tb,
                           ar_distributions=dist, ar_payment_schedules=sched)


def test_payables_hand_case(spark):
    ts = dt.datetime
    rows = [(1, 500, 200, 9, 7, "EUR", ts(2020, 1, 10), None, Decimal(100), None, Decimal(100)),
            (1, 500, 200, 9, 7, "EUR", ts(2020, 1, 31, 15), Decimal(30), None, Decimal(30), None),
            (1, 500, 200, 9, 7, "EUR", ts(2020, 2, 1), None, Decimal(5), None, Decimal(5)),
            (1, 500, 200, 9, 7, "EUR", None, None, Decimal(1000), None, Decimal(1000))]
    t = _small_tables(spark, tb_rows=rows)
    out = {r.period_name: r for r in ap_balance_extract(t).collect()}
    assert out["Jan-20"].ccy2amt == Decimal("70.00")
    assert out["Jan-20"].ccy1amt == Decimal("77.00")
    assert out["Feb-20"].ccy2amt == Decimal("75.00")


def test_receivables_default_and_quirks(spark):
    ts = dt.datetime
    dist = [(1, 77, 1, 500, "REV", Decimal(200), Decimal(100), ts(2020, 1, 5), None),
            (2, 77, 1, 500, "REC", Decimal(200), Decimal(100), ts(2020, 1, 5), None)]
    sched = [(1, 77, 4400001, "GBP", ts(2020, 1, 5), None, 1, "INV", "OP", Decimal(1), Decimal(1)),
             (2, 77, 4400001, "GBP", ts(2020, 1, 6), None, 2, "INV", "OP", Decimal(1), Decimal(1))]
    t = _small_tables(spark, dist_rows=dist, sched_rows=sched)
    default = {r.period_name: r for r in ar_balance_extract(t).collect()}
    quirks = {r.period_name: r for r in ar_balance_extract(t, reference_quirks=True).collect()}
    assert (default["Jan-20"].ccy2amt, default["Jan-20"].ccy3amt) == (Decimal("100.00"),
                                                                       Decimal("200.00"))
    assert (quirks["Jan-20"].ccy2amt, quirks["Jan-20"].ccy3amt) == (Decimal("400.00"),
                                                                     Decimal("200.00"))

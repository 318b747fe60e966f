from decimal import Decimal

from oracle import assert_same

from closebooks import jobs
from closebooks.operators.accounts import segment_descriptions
from closebooks.plans import analysis


def test_changes_match_reference_sql(spark, sf001):
    assert_same(jobs.balance_flux_analysis(spark, sf001), analysis.BALANCE_FLUX_ANALYSIS_SQL, sf001)


def test_ageing_matches_reference_sql(spark, sf001):
    found = jobs.receivables_ageing(spark, sf001)
    assert_same(found.drop("total_usd"), analysis.RECEIVABLES_AGEING_SQL, sf001)
    dollars = found.filter("invoice_currency_code = 'USD'").collect()
    assert dollars and all(r.total_usd == round(r.total_open, 2) for r in dollars)


def test_revaluation_of_every_foreign_balance(spark, sf001, tables):
    rows = jobs.fx_revaluation(spark, sf001).collect()
    assert rows and len({r[:4] for r in rows}) == len(rows)
    valued = [r for r in rows if r.rate is not None and r.entered_balance is not None]
    assert valued
    for r in valued[:500]:
        exact = (r.entered_balance * r.rate).quantize(Decimal("0.01"), "ROUND_HALF_UP")
        assert r.revalued_balance == exact
        if r.book_balance is not None:
            book = r.book_balance.quantize(Decimal("0.01"), "ROUND_HALF_UP")
            assert r.gain_loss == exact - book


def test_segments_of_value_tables(spark):
    accounts = spark.createDataFrame(
        [(1, 7, "01", "A")], "code_combination_id long, chart_of_accounts_id long, "
                             "segment1 string, segment2 string")
    for i in range(3, 10):
        accounts = accounts.selectExpr("*", f"cast(null as string) segment{i}")
    values = spark.createDataFrame(
        [(7, 1, "01", "US", "b"), (7, 1, "01", "US", "a"), (7, 2, "A", "US", "set")],
        "chart_of_accounts_id long, segment_num int, flex_value string, language string, "
        "description string")
    table = spark.createDataFrame([("A", "US", "table"), ("A", "D", "Tabelle")],
                                  "flex_value string, language string, description string")

    def found(tables):
        return {r.segment_num: r.description
                for r in segment_descriptions(accounts, values, tables).collect()}

    assert found({}) == {1: "a", 2: "set"}
    assert found({(7, 2): table}) == {1: "a", 2: "table"}
    assert found({(7, 2): table.select("flex_value")}) == {1: "a", 2: None}


def test_inventory_of_every_ledger_with_stock(spark, sf001):
    rows = jobs.inventory_extract(spark, sf001)
    assert rows.select("ledger_id").distinct().count() == 5
    assert rows.filter("unitcost is null and ccy2amt != 0").count() == 0

"""Each variant of an extract against the extract that it varies."""

import datetime as dt
import json
import os
import shutil
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from closebooks import jobs
from closebooks.functions.formats import run_time
from closebooks.plans.common import convert

REQUEST = ["ledger_id", "period_name"]


@pytest.fixture(scope="module")
def balances(spark, sf001):
    return jobs.gl_balance_extract(spark, sf001)


@pytest.fixture(scope="module")
def journals(spark, sf001):
    return jobs.gl_transaction_extract(spark, sf001)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_hidden_segments_keep_totals(spark, sf001, balances):
    def totals(df):
        return {tuple(r[:3]): (r.a, r.n) for r in df.groupBy(*REQUEST, "ccy3").agg(
            F.coalesce(F.sum("ccy2amt"), F.lit(0)).alias("a"), F.count("*").alias("n")).collect()}

    full, hidden = totals(balances), totals(jobs.gl_balance_hidden_segments(spark, sf001))
    assert full.keys() == hidden.keys()
    # Each row is rounded to cents on its own.
    assert all(abs(full[k][0] - hidden[k][0]) <= full[k][1] * Decimal("0.01") for k in full)
    assert all(hidden[k][1] <= full[k][1] for k in full)


def test_cutoff_gives_one_period(spark, sf001, balances):
    cut = jobs.gl_balance_extract_by_cutoff(spark, sf001)
    names = {r.period_name for r in cut.select("period_name").distinct().collect()}
    assert names == {"Dec-24"}
    assert rows(cut) == rows(balances.filter("period_name = 'Dec-24'").select(cut.columns))


def test_layout_options(spark, sf001, balances):
    laid = jobs.gl_balance_extract_layout_options(spark, sf001)
    assert laid.count() == balances.count()
    assert laid.filter("entity_tag != 'CLOSE-Q4' or segment1 like '0_%'").count() == 0


def test_quirks_only_multiply_non_summary_amounts(spark, sf001):
    keys = [*REQUEST, "segment1", "natural_account", "accountdescription", "ccy3"]
    plain = jobs.gl_balance_extract_non_summary(spark, sf001)
    quirks = jobs.gl_balance_extract_non_summary_quirks(spark, sf001)
    assert rows(plain.select(keys)) == rows(quirks.select(keys))


def test_all_types_hold_every_standard_line(spark, sf001, journals):
    key = ["documentnumber", "je_line_num"]
    every = jobs.gl_transaction_extract_all_types(spark, sf001)
    standard = journals.filter("ccy1amt != 0 and ccy2amt != 0 and ccy3amt != 0")
    assert standard.join(every, key, "left_anti").count() == 0
    assert every.count() > standard.count()


def test_extras_and_payloads_carry_the_same_lines(spark, sf001, journals):
    extras = jobs.gl_transaction_extract_extras(spark, sf001)
    assert extras.count() == journals.count()
    assert extras.filter("je_category is null").count() == 0
    payloads = jobs.gl_transaction_payloads(spark, sf001).cache()
    assert payloads.agg(F.sum("rows")).first()[0] == journals.count()
    one = json.loads(payloads.first().payload)
    assert list(one["filedata"])[:3] == ["ledger_id", "period_name", "segment1"]
    assert list(one["filedata"])[-1] == "batch_name" and one["bid"] == 20250110140509
    assert len({len(v) for v in one["filedata"].values()}) == 1


def test_filtered_assets_are_a_part_of_all(spark, sf001):
    every, some = jobs.fixed_asset_extract(spark, sf001), jobs.fixed_asset_extract_filtered(spark, sf001)
    keys = ["ledger_id", "segment1", "assetclass", "assetnumber"]
    assert some.join(every, keys, "left_anti").count() == 0
    assert some.filter("not cast(assetclass as int) between 1500 and 1599").count() == 0


def test_payables_agree_with_the_reconciliation(spark, sf001):
    payables = jobs.ap_balance_extract(spark, sf001)
    compared = jobs.ap_subledger_gl_reconciliation(spark, sf001)
    assert compared.filter("difference != ap_amount - gl_amount").count() == 0
    local = payables.groupBy(*REQUEST, "code_combination_id").agg(F.sum("ccy2amt").alias("a"))
    off = local.join(compared, [*REQUEST, "code_combination_id"]).filter("abs(a - ap_amount) > 0.05")
    assert off.count() == 0


def test_manifest_counts_every_row(spark, sf001, balances):
    manifest = jobs.run_manifest(spark, sf001)
    assert manifest.agg(F.sum("row_count")).first()[0] == balances.count()
    assert manifest.filter("(row_count = 0) != (file_name is null)").count() == 0


def test_loaded_tables_are_complete(spark, sf001):
    for r in jobs.load_accounting_tables(spark, sf001).collect():
        assert r.row_count == pq.ParquetFile(f"{sf001}/{r.table_name}.parquet").metadata.num_rows


def test_rate_outputs(spark, sf001):
    rates = jobs.exchange_rate_extract(spark, sf001)
    payload = json.loads(jobs.exchange_rate_payloads(spark, sf001).first().payload)
    assert len(payload["filedata"]["fromcurrency"]) == rates.count()
    every = jobs.exchange_rate_extract_all_types(spark, sf001)
    assert every.groupBy("fromcurrency", "tocurrency", "typeid").count().filter("count > 1").count() == 0


def test_new_rates_count_at_once(spark, sf001, tmp_path):
    for name in ("gl_ledgers", "gl_periods", "gl_code_combinations", "gl_segment_values",
                 "gl_balances", "gl_daily_rates"):
        shutil.copyfile(os.path.join(sf001, f"{name}.parquet"), tmp_path / f"{name}.parquet")

    def total():
        return jobs.gl_balance_extract_by_cutoff(spark, str(tmp_path)).filter(
            "ledger_id = 2").agg(F.sum(F.abs("ccy1amt"))).first()[0]

    before = total()
    path = tmp_path / "gl_daily_rates.parquet"
    rates = pq.read_table(path).to_pandas()
    schema = pq.read_schema(path)
    rates["conversion_rate"] = rates["conversion_rate"].map(lambda r: r and r * 2)
    pq.write_table(pa.Table.from_pandas(rates, schema=schema, preserve_index=False), path)
    spark.catalog.refreshByPath(str(path))
    # A rate found through its inverse halves.
    assert round(total() / before, 3) in (2, Decimal("0.5"))


def test_amounts_are_rounded_once(spark):
    amounts = spark.createDataFrame([(Decimal("0.7"), Decimal("0.0069999999"))],
                                    "a decimal(20,4), r decimal(24,12)")
    assert amounts.select(convert(F.col("a"), F.col("r"), False)).first()[0] == Decimal("0.00")


def test_run_times_stay_as_given(spark):
    moment = dt.datetime(2025, 1, 10, 14, 5, 9)
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert spark.range(1).select(run_time(moment)).first()[0] == moment
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)

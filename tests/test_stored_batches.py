"""Streams deliver once and read little of what they have stored."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from closebooks.operators import journals
from closebooks.plans.gl_transactions import gl_transactions
from closebooks.plans.reconciliation import balance_journal_reconciliation, balances_from_journals
from closebooks.streaming import runs
from closebooks.streaming.batches import read_merged, stored_folders, write_batch
from closebooks.sources.configs import ExtractConfig
from made import account, balance, header, line, made_tables


def landed(spark, rows, folder, name):
    """Land made-up lines as one file of a stream."""
    table = made_tables(spark, gl_je_lines=rows).gl_je_lines.coalesce(1)
    table.write.parquet(f"{folder}/tmp-{name}")
    part, = [f for f in os.listdir(f"{folder}/tmp-{name}") if f.endswith(".parquet")]
    os.makedirs(f"{folder}/in", exist_ok=True)
    pq.write_table(pq.read_table(f"{folder}/tmp-{name}/{part}"), f"{folder}/in/{name}.parquet")


def test_late_and_repeated_lines_are_delivered_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(runs, "JOURNAL_RANGE", 10)
    late = header(25, posted=dt.datetime(2021, 6, 1))
    t = made_tables(spark, gl_code_combinations=[account(1, "01")],
                    gl_je_headers=[*(header(i) for i in range(20)), late])

    def run():
        found = runs.stream_transactions(t, ExtractConfig(), f"{tmp_path}/in", "*.parquet",
                                         f"{tmp_path}/out", f"{tmp_path}/checkpoint")
        return sorted((r.documentnumber, r.je_line_num) for r in found.collect())

    first = [line(i, 1, 1, i) for i in range(12)]
    landed(spark, [*first, *first[:3]], tmp_path, "a")
    assert run() == [(i, 1) for i in range(12)]
    landed(spark, [*first[5:], line(3, 2, 1, 5), line(25, 1, 1, 7), line(99, 1, 1, 7)], tmp_path, "b")
    assert run() == run() == sorted([*((i, 1) for i in range(12)), (3, 2), (25, 1)])
    assert {p for p in os.listdir(tmp_path / "out/delivered_keys") if p[0] == "j"} == {
        "journals=0", "journals=1", "journals=2"}


def test_a_batch_that_runs_again_replaces_itself(spark, tmp_path):
    t = made_tables(spark, gl_code_combinations=[account(1, "01")], gl_je_headers=[header(1)])
    landed(spark, [line(1, 1, 1, 5), line(1, 2, 1, 5)], tmp_path, "a")
    for _ in range(2):  # a new checkpoint starts again with batch 0
        found = runs.stream_transactions(t, ExtractConfig(), f"{tmp_path}/in", "*.parquet",
                                         f"{tmp_path}/out", f"{tmp_path}/checkpoint-{_}")
        assert found.count() == 2


def test_readers_take_the_snapshot_and_newer_batches(spark, tmp_path):
    path, schema = f"{tmp_path}/sums", "k int, n bigint"

    def total(rows):
        return rows.groupBy("k").agg(F.sum("n").alias("n"))

    def batch(number, *rows):
        write_batch(spark.createDataFrame(rows, schema), path, number)

    assert read_merged(spark, path, schema, total).count() == 0
    batch(0, (1, 5), (2, 1))
    batch(1, (1, 7))
    assert dict(read_merged(spark, path, schema, total).collect()) == {1: 12, 2: 1}
    assert stored_folders(spark, path) == ([f"{path}/snapshot=1"], 1)
    batch(2, (2, 10))
    assert stored_folders(spark, path) == ([f"{path}/snapshot=1", f"{path}/batch_id=2"], 2)
    (tmp_path / "sums/snapshot=9").mkdir()  # one that was stopped halfway
    assert dict(read_merged(spark, path, schema, total).collect()) == {1: 12, 2: 11}


@pytest.mark.parametrize("stretch", [100_000, 10])
def test_large_journals_are_spread(spark, monkeypatch, stretch):
    monkeypatch.setattr(journals, "STRETCH", stretch)
    lines = [line(1, i, 1, i) for i in range(1, 301)] + [line(2, 5, 1, 3), line(2, -5, 1, 3)]
    t = made_tables(spark, gl_code_combinations=[account(1, "01")], gl_je_headers=[header(1), header(2)],
                    gl_je_lines=lines + lines[::3], gl_balances=[balance(1, 0, 45156)])
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = journals.join_headers(t.gl_je_lines, t.gl_je_headers.select("je_header_id", "ledger_id"))
        tasks = joined.filter("je_header_id = 1").select(F.spark_partition_id()).distinct().count()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert (tasks > 4) == (stretch == 10)
    found = gl_transactions(t)
    assert found.count() == 302 and found.agg(F.sum("ccy2amt")).first()[0] == 45156
    assert balance_journal_reconciliation(t.gl_balances, t.gl_je_headers, t.gl_je_lines).first().difference == 0


def test_more_lines_go_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(journals, "TASK_LINES", 20)
    lines = [line(j, i, 1, 2, 1) for j in range(1, 101) for i in range(1, 7)]
    t = made_tables(spark, gl_code_combinations=[account(1, "01")], gl_je_lines=lines + lines[:100],
                    gl_je_headers=[header(j, period="Jan-20" if j % 2 else "Feb-20") for j in range(1, 101)])
    joined = journals.join_headers(t.gl_je_lines, t.gl_je_headers.select("je_header_id", "ledger_id"))
    shares = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(shares) == 600 and max(shares) <= 60
    found = balances_from_journals(t.gl_je_lines, t.gl_je_headers, t.gl_ledgers, t.gl_periods)
    assert found.rdd.getNumPartitions() == 35
    assert {(r.period_name, r.begin_dr, r.begin_cr, r.net_dr, r.net_cr) for r in found.collect()} == {
        ("Jan-20", 0, 0, 600, 300), ("Feb-20", 600, 300, 600, 300)}

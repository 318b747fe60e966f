import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from closebooks.operators.quality import classify_journal_lines, journal_line_quarantine
from closebooks.plans.gl_transactions import gl_transaction_extract
from closebooks.sources import load_tables
from closebooks.sources.configs import ExtractConfig
from closebooks.streaming.runs import incremental_transactions, stream_transactions


def test_quarantine_accounts_for_every_row(tables):
    cls = classify_journal_lines(tables.gl_je_lines, tables.gl_je_headers,
                                 tables.gl_code_combinations)
    assert cls.count() == tables.gl_je_lines.count()
    q = journal_line_quarantine(tables.gl_je_lines, tables.gl_je_headers,
                                tables.gl_code_combinations)
    clean = cls.filter(F.col("reason").isNull()).count()
    assert clean + q.agg(F.sum("copies")).first()[0] == tables.gl_je_lines.count()
    assert q.filter(F.col("reason") == "DUPLICATE").count() > 0


def test_stream_restart_delivers_each_line_once(spark, sf001):
    # Split the landed lines into three files that arrive in two runs.
    src = tempfile.mkdtemp(prefix="lines-", dir="/tmp")
    table = pq.read_table(os.path.join(sf001, "gl_je_lines.parquet"))
    n = table.num_rows
    parts = [table.slice(0, n // 3), table.slice(n // 3, n // 3), table.slice(2 * (n // 3))]
    work = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    t = load_tables(spark, sf001)
    pq.write_table(parts[0], os.path.join(src, "lines-0.parquet"))
    stream_transactions(t, ExtractConfig(), src, "lines-*.parquet", work, f"{work}/cp")
    pq.write_table(parts[1], os.path.join(src, "lines-1.parquet"))
    pq.write_table(parts[2], os.path.join(src, "lines-2.parquet"))
    out = stream_transactions(t, ExtractConfig(), src, "lines-*.parquet", work, f"{work}/cp")
    batch = gl_transaction_extract(t)
    cols = ["documentnumber", "je_line_num", "ccy1amt", "ccy2amt", "ccy3amt"]
    assert out.count() == batch.count()
    assert out.select(cols).exceptAll(batch.select(cols)).count() == 0


def test_incremental_second_run_sends_nothing(spark, tables):
    work = tempfile.mkdtemp(prefix="incr-", dir="/tmp")
    cfg = ExtractConfig(code="T1", ledger_id=2)
    run1 = incremental_transactions(tables, cfg, f"{work}/marks", f"{work}/out",
                                    dt.datetime(2025, 1, 10, 14, 5, 9))
    full = gl_transaction_extract(tables, cfg)
    assert run1.count() == full.count()
    run2 = incremental_transactions(tables, cfg, f"{work}/marks", f"{work}/out",
                                    dt.datetime(2025, 1, 10, 15, 0, 0))
    assert run2.count() == 0


def _split_into(src_file, out_dir, prefix, parts):
    table = pq.read_table(src_file)
    n = table.num_rows
    step = n // parts
    paths = []
    for i in range(parts):
        piece = table.slice(i * step, n - i * step if i == parts - 1 else step)
        paths.append((os.path.join(out_dir, f"{prefix}-{i}.parquet"), piece))
    return paths


def test_payables_stream_equals_batch(spark, sf001):
    from closebooks.plans.subledgers import payables_balances, period_end_requests
    from closebooks.streaming.runs import stream_payables

    t = load_tables(spark, sf001)
    src = tempfile.mkdtemp(prefix="tb-", dir="/tmp")
    work = tempfile.mkdtemp(prefix="apstream-", dir="/tmp")
    pieces = _split_into(os.path.join(sf001, "xla_trial_balances.parquet"), src, "tb", 3)
    pq.write_table(pieces[0][1], pieces[0][0])
    # The first run knows no periods after 2021; their rows must wait, not go.
    early = period_end_requests(t, ExtractConfig(), last=dt.date(2021, 12, 31))
    stream_payables(t, ExtractConfig(), src, "tb-*.parquet", work, f"{work}/cp", requests=early)
    for path, piece in pieces[1:]:
        pq.write_table(piece, path)
    got = stream_payables(t, ExtractConfig(), src, "tb-*.parquet", work, f"{work}/cp")
    cols = ["ledger_id", "period_name", "code_combination_id", "trx_currency_code", "local",
            "trans"]
    want = payables_balances(t).select(cols)
    assert got.count() == want.count()
    assert got.select(cols).exceptAll(want).count() == 0


def test_rate_stream_equals_batch_snapshot(spark, sf001):
    from closebooks.operators.currency import rate_snapshot
    from closebooks.streaming.runs import stream_rate_snapshot

    src = tempfile.mkdtemp(prefix="fx-", dir="/tmp")
    work = tempfile.mkdtemp(prefix="fxstream-", dir="/tmp")
    pieces = _split_into(os.path.join(sf001, "gl_daily_rates.parquet"), src, "q", 2)
    # The later half arrives first: late quotes for earlier dates still count.
    pq.write_table(pieces[1][1], pieces[1][0])
    stream_rate_snapshot(spark, src, "q-*.parquet", work, f"{work}/cp", dt.date(2024, 12, 31))
    pq.write_table(pieces[0][1], pieces[0][0])
    got = stream_rate_snapshot(spark, src, "q-*.parquet", work, f"{work}/cp",
                               dt.date(2024, 12, 31))
    want = rate_snapshot(load_tables(spark, sf001).gl_daily_rates, dt.date(2024, 12, 31))
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).count() == 0


def test_cutoff_run_equals_period_extract(spark, sf001):
    from closebooks import jobs

    got = jobs.gl_transaction_extract_by_cutoff(spark, sf001)
    t = load_tables(spark, sf001)
    want = gl_transaction_extract(t).filter(F.col("period_name") == "Dec-24").select(got.columns)
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).count() == 0

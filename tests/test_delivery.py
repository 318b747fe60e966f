import datetime as dt
import json
import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from closebooks import jobs
from closebooks.plans.delivery import config_code, delimited_files, gl_balance_payloads
from closebooks.plans.gl_balances import gl_balance_extract
from closebooks.sinks.payloads import decrypt_filedata, encrypt_payloads, filedata_of, \
    to_payloads
from closebooks.sinks.files import read_named_files, write_named_files
from closebooks.sinks.render import REQUEST, gl_balance_lines, number_rows, numbered

RUN = dt.datetime(2025, 1, 10, 14, 5, 9)


def test_number_rows_matches_row_number(spark):
    df = spark.range(0, 5000).select((F.col("id") % 3).alias("g"), (F.col("id") * 7 % 1000)
                                     .alias("k"), F.col("id"))
    got = number_rows(df, ["g"], [F.col("k").asc(), F.col("id").asc()])
    w = Window.partitionBy("g").orderBy("k", "id")
    want = df.withColumn("line_no", F.row_number().over(w))
    assert got.exceptAll(want.select(got.columns)).count() == 0


def test_rendered_lines_and_files(spark, tables):
    ext = gl_balance_extract(tables).filter(F.col("ledger_id") == 2)
    lines = numbered(gl_balance_lines(ext), REQUEST)
    n_req = ext.select("ledger_id", "period_name").distinct().count()
    assert lines.filter(F.col("line_no") == 0).count() == n_req
    assert lines.filter(F.col("line_no") > 0).count() == ext.count()
    assert lines.filter(F.col("line").contains("\n")).count() == 0
    assert lines.filter(F.size(F.split("line", "\t")) != 13).count() == 0
    out = tempfile.mkdtemp(prefix="files-", dir="/tmp")
    back = delimited_files(ext, out, "ERP1", RUN)
    names = [n for n in os.listdir(out) if not n.startswith(".")]
    assert len(names) == n_req and all(n.startswith("GLBALS_ERP1_GLB2-") for n in names)
    assert all(n.endswith("_20250110140509.txt") for n in names)
    raw = open(os.path.join(out, sorted(names)[0]), "rb").read()
    assert raw.endswith(b"\r\n") and raw.count(b"\r\n") == raw.count(b"\n")
    assert back.count() == lines.count()


def test_payload_chunks_cover_rows_once(spark, tables):
    ext = gl_balance_extract(tables).filter(F.col("ledger_id").isin(1, 4))
    pays = gl_balance_payloads(ext, max_rows=7).collect()
    total = 0
    for p in pays:
        doc = json.loads(p.payload)
        assert list(doc) == ["aid", "type", "sid", "cid", "mode", "filedata"]
        assert doc["cid"] == f"GLB{p.ledger_id}-{p.period_name}_API"
        lengths = {len(v) for v in doc["filedata"].values()}
        assert lengths == {p.rows} and p.rows <= 7
        total += p.rows
    assert total == ext.count()


def test_json_escaping(spark):
    # Made-up rows with a quote and a NULL.
    df = spark.createDataFrame([(1, 'x"y', None), (2, "z", "1")], "n int, a string, b string")
    p = to_payloads(df.withColumn("g", F.lit(1)), ["g"], {"a": F.col("a"), "b": F.col("b")},
                    [F.col("n")], F.lit("C_API")).first().payload
    assert '"filedata":{"a":["x\\"y","z"],"b":["","1"]}' in p


def test_encryption_round_trip(spark, tables):
    ext = gl_balance_extract(tables).filter(F.col("ledger_id") == 3)
    pays = gl_balance_payloads(ext).persist()
    key = spark.createDataFrame([(bytearray(os.urandom(32)),)], "key binary")
    enc1 = encrypt_payloads(pays, key)
    first = {r.payload for r in enc1.collect()}
    second = {r.payload for r in enc1.collect()}
    back = decrypt_filedata(enc1, key).select("ledger_id", "period_name", "chunk", "filedata")
    clear = pays.select("ledger_id", "period_name", "chunk", filedata_of(F.col("payload"))
                        .alias("filedata"))
    assert back.exceptAll(clear).count() == 0 and clear.exceptAll(back).count() == 0
    assert first.isdisjoint(second)
    assert enc1.filter(F.col("payload").contains("accountdescription")).count() == 0


def test_large_files_have_several_writers(spark, tmp_path):
    lines = spark.range(20_000).select(
        F.when(F.col("id") % 50 == 0, F.concat(F.lit("small-"), F.col("id") % 7)).otherwise("large")
        .alias("file_name"), F.format_string("%05d", "id").alias("place"),
        F.concat(F.lit("né "), F.col("id").cast("string")).alias("line"))
    kept = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.shuffle.partitions")}
    results = []
    for tasks in ("1", "6"):
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        spark.conf.set("spark.sql.shuffle.partitions", tasks)
        for attempt in range(2):  # the second run replaces the files of the first
            done = write_named_files(lines, f"file:{tmp_path}/{tasks}")
        results.append({r.file_name: r.line_count for r in done.collect()})
        assert lines.orderBy("file_name", "place").select(F.spark_partition_id().alias("p"), "file_name") \
            .filter("file_name = 'large'").select("p").distinct().count() == int(tasks)
    for key, value in kept.items():
        spark.conf.set(key, value)
    names = sorted(os.listdir(tmp_path / "1"))
    assert names == sorted(os.listdir(tmp_path / "6")) == sorted(results[0]) and results[0] == results[1]
    for name in names:
        assert (tmp_path / "1" / name).read_bytes() == (tmp_path / "6" / name).read_bytes()
    whole = (tmp_path / "6" / "large").read_text(encoding="utf-8", newline="").split("\r\n")
    assert whole == [f"né {i}" for i in range(20_000) if i % 50] + [""]
    assert write_named_files(lines.limit(0), str(tmp_path / "none")).count() == 0


def test_transaction_and_rate_files(spark, tables):
    import pytest

    from closebooks.operators.currency import rate_snapshot
    from closebooks.plans.delivery import deliver_rate_snapshot, write_journal_files
    from closebooks.plans.gl_transactions import gl_transactions
    from closebooks.sources.configs import ExtractConfig

    ext = gl_transactions(tables, ExtractConfig(ledger_id=1, period_name="Dec-24"), segments=5)
    out = tempfile.mkdtemp(prefix="gltran-", dir="/tmp")
    assert write_journal_files(ext, tables, [], out, "ERP1", RUN).first().line_count == ext.count() + 2
    lines = {r.line_no: r.line for r in read_named_files(spark, out).collect()}
    assert lines[1] == "20250110140509" and lines[0].startswith("companycode\t")
    assert len(lines) == ext.count() + 2
    assert all(len(v.split("\t")) == 17 for k, v in lines.items() if k != 1)
    snap = rate_snapshot(tables.gl_daily_rates, dt.date(2024, 12, 31))
    fx_dir = tempfile.mkdtemp(prefix="fx-", dir="/tmp")
    row = deliver_rate_snapshot(snap, fx_dir, "ERP1", "FX-CORP", RUN).first()
    assert row.row_count == snap.count()
    empty_dir = tempfile.mkdtemp(prefix="fx-empty-", dir="/tmp")
    with pytest.raises(RuntimeError):
        deliver_rate_snapshot(snap.limit(0), empty_dir, "ERP1", "FX-CORP", RUN)
    written = [n for n in os.listdir(empty_dir) if not n.startswith(".")]
    assert len(written) == 1
    body = open(os.path.join(empty_dir, written[0]), "rb").read()
    assert body == b"date\tfromcurrency\ttocurrency\texchangerate\ttypeid\r\n"


def test_chunk_rows_bounds_and_covers(spark):
    from closebooks.sinks.payloads import chunk_rows

    # One hot group with most rows, one small group, and tied order keys.
    df = spark.range(0, 23000).select(
        F.when(F.col("id") < 21000, F.lit(1)).otherwise(F.lit(2)).alias("g"),
        (F.col("id") % 9000).alias("k"), F.col("id"))
    out = chunk_rows(df, ["g"], ["k", "id"], 1000)
    sizes = out.groupBy("g", "chunk").count().collect()
    assert max(r["count"] for r in sizes) <= 1000
    assert out.count() == 23000 and out.select("id").distinct().count() == 23000
    for g in (1, 2):
        chunks = sorted(r.chunk for r in sizes if r.g == g)
        assert chunks == list(range(len(chunks)))


def test_subledger_files_hold_every_extract_row(spark, sf001):
    lines = jobs.subledger_files(spark, sf001).cache()
    heads = {r.file_name: r.line for r in lines.filter("line_no = 0").collect()}
    assert {n[:6] for n in heads} == {"APBALS", "ARBALS", "FABALS", "INBALS"}
    assert heads["APBALS_ERP1_1-Dec-24_20250110140509.txt"].startswith(
        "segment1\tnatural_account\tledger\taccountdescription\tfiscalyear")
    open_items = heads["APBALS_ERP1_OPEN1-Dec-24_20250110140509.txt"].split("\t")
    assert open_items[2:4] == ["ledgerid", "ledgername"]
    rows = lines.filter("line_no > 0 and file_name like 'INBALS%'")
    assert rows.count() == jobs.inventory_extract(spark, sf001).count()
    assert rows.filter("size(split(line, '\t')) != 18").count() == 0


def test_encryption_leaves_no_clear_text(spark):
    # Made-up text with line separators that patterns stop at.
    clear = "salary\u2028list\u0085end"
    rows = spark.createDataFrame([(1, clear)], "g int, d string")
    payloads = to_payloads(rows, ["g"], {"d": F.col("d")}, [F.col("d")], F.lit("C"), bid=7)
    key = spark.createDataFrame([(bytearray(range(32)),)], "key binary")
    encrypted = encrypt_payloads(payloads, key)
    text = encrypted.first().payload
    assert "salary" not in text and "list" not in text and '"bid":7' in text
    plain = decrypt_filedata(encrypted, key).first().filedata
    assert json.loads(plain) == {"d": [clear]}


def test_file_lines_are_rendered_once(spark, tmp_path):
    rendered = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def render(number):
        rendered.add(1)
        return f"line {number:04d}"

    lines = spark.range(500).select(F.lit("one").alias("file_name"), F.lit("").alias("place"),
                                    render("id").alias("line"))
    write_named_files(lines, str(tmp_path), render_once=True)
    assert rendered.value == 500 and os.listdir(tmp_path) == ["one"]
    assert (tmp_path / "one").read_text(newline="").split("\r\n") == [f"line {i:04d}" for i in range(500)] + [""]


def test_ranges_of_lines_are_chosen_by_their_start(spark, tmp_path, monkeypatch):
    from closebooks.sinks import files

    plans, materialize = [], files.materialize

    def noted(df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return materialize(df)

    monkeypatch.setattr(files, "materialize", noted)
    # Long lines that differ only at their end.
    lines = spark.range(50).select(F.lit("one").alias("file_name"), F.lit("").alias("place"), F.concat(
        F.repeat(F.lit("é"), 5000), F.format_string("%02d", F.lit(49) - F.col("id"))).alias("line"))
    write_named_files(lines, str(tmp_path))
    assert "substring(line" in plans[0] and ", true" not in plans[0].split("Sort [")[1].split("\n")[0]
    assert (tmp_path / "one").read_text(encoding="utf-8", newline="").split("\r\n") == [
        "é" * 5000 + f"{i:02d}" for i in range(50)] + [""]


def test_journal_payloads_read_the_stored_extract(spark, sf001):
    read = jobs.gl_transaction_payloads(spark, sf001).inputFiles()
    assert read and all("/gl-transaction-payloads-" in name for name in read)


def test_slice_of_one_period_shuffles_only_its_lines(spark, tables, tmp_path):
    from closebooks.sources.configs import ExtractConfig
    from closebooks.streaming.runs import next_slice

    lines, _ = next_slice(tables, ExtractConfig(code="one", period_name="Dec-24"), str(tmp_path / "marks"))
    assert "LeftSemi" in lines._jdf.queryExecution().optimizedPlan().toString()


def test_delivered_journals_are_stored_by_column(spark, sf001):
    assert all("/rows/" in name for name in jobs.gl_transaction_extract(spark, sf001).inputFiles())
    assert jobs.gl_transaction_extract(spark, sf001).inputFiles()

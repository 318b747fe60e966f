import datetime as dt
import os
import tempfile

from closebooks.plans.close_batch import close_batch_files, close_batch_run
from closebooks.plans.gl_balances import gl_balance_extract
from closebooks.plans.gl_transactions import gl_transaction_extract
from closebooks.plans.subledgers import ap_balance_extract, ar_balance_extract, \
    fixed_asset_extract
from closebooks.sources.configs import ExtractConfig

RUN = dt.datetime(2025, 1, 10, 14, 5, 9)


def _files(folder):
    return sorted(n for n in os.listdir(folder) if not n.startswith((".", "_")))


def test_close_batch_counts_each_extract_and_reruns_in_place(spark, tables):
    out = tempfile.mkdtemp(prefix="close-", dir="/tmp")
    manifest = close_batch_run(tables, "Dec-24", RUN, out)
    got = {(r.extract_type, r.ledger_id): (r.row_count, r.status) for r in manifest.collect()}
    ledgers = {r.ledger_id for r in tables.gl_ledgers.select("ledger_id").distinct().collect()}

    cfg = ExtractConfig(period_name="Dec-24")
    singles = {"GLBALS": gl_balance_extract(tables, cfg),
               "GLTRAN": gl_transaction_extract(tables, cfg),
               "APBALS": ap_balance_extract(tables, cfg),
               "ARBALS": ar_balance_extract(tables, cfg),
               "FABALS": fixed_asset_extract(tables, cfg)}
    for etype, df in singles.items():
        want = {r.ledger_id: r["count"] for r in df.groupBy("ledger_id").count().collect()}
        rows = {led: n for (t, led), (n, _) in got.items() if t == etype}
        assert set(rows) == ledgers, etype
        assert rows == {led: want.get(led, 0) for led in ledgers}, etype
        assert sum(n.startswith(etype) for n in _files(f"{out}/files")) == sum(
            1 for n in rows.values() if n > 0), etype
    fx = [v for (t, _), v in got.items() if t == "FXRATE"]
    assert len(fx) == 1 and fx[0][0] > 0 and fx[0][1] == "OK"

    lines = close_batch_files(manifest, out)
    heads = {r.file_name[:6]: r.line for r in lines.filter("line_no = 0").collect()}
    assert heads["FABALS"].startswith("segment1\tnatural_account\tassetclass\tassetnumber\tledger")
    assert "\tpostingdate\t" in heads["GLTRAN"] and heads["FXRATE"].startswith("date\t")
    stamps = sum(n > 0 for (t, _), (n, _) in got.items() if t == "GLTRAN")
    assert lines.filter("line_no > 0").count() - stamps == sum(n for n, _ in got.values())

    before = _files(f"{out}/files")
    again = {(r.extract_type, r.ledger_id): (r.row_count, r.status)
             for r in close_batch_run(tables, "Dec-24", RUN, out).collect()}
    assert again == got
    assert _files(f"{out}/files") == before

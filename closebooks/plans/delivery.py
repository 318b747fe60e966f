"""Delivery of extracts: lines, files, payloads and outbox for one run.

These compose the typed extracts with the sinks: file names and payload ids
follow ``PREFIX_INSTANCE_CONFIG_yyyyMMddHHmmss.txt`` and
``<config>|<run>|<chunk>``, where a config code names one ledger and period
(``GLB2-Dec-24`` for GL balances of ledger 2 in Dec-24).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebooks.functions.formats import compact_timestamp, format_amount, format_date, \
    run_time
from closebooks.functions.text import fixed_description
from closebooks.sinks.files import extract_file_name, read_named_files, write_named_files
from closebooks.sinks.outbox import run_manifest
from closebooks.sinks.payloads import single_payload, to_payloads
from closebooks.sinks.render import GL_BALANCE_HEADER, REQUEST, gl_balance_fields, \
    gl_balance_lines, journal_lines, rate_lines, segment_headings
from closebooks.session import materialize, stored


def config_code(prefix: str) -> Column:
    """Per-request config code, e.g. ``GLB2-Dec-24``."""
    return F.concat(F.lit(prefix), F.col("ledger_id").cast("string"), F.lit("-"),
                    F.col("period_name"))


def gl_balance_file_name(instance: str, run_ts: datetime) -> Column:
    return extract_file_name("GLBALS", instance, config_code("GLB"), run_ts)


def write_gl_balance_files(extract: DataFrame, out_dir: str, instance: str,
                           run_ts: datetime) -> DataFrame:
    """Write one CRLF file per ledger and period that has rows; return
    ``file_name, line_count``."""
    return write_named_files(gl_balance_lines(extract).withColumn(
        "file_name", gl_balance_file_name(instance, run_ts)), out_dir, render_once=True)


def deliver(extract: DataFrame, context: DataFrame, write, file_name: Column, out_dir: str,
            run_ts: datetime, submitted_by: str) -> DataFrame:
    """Write an extract's files and its manifest; return the extract, computed once.

    ``write`` takes the extract and a folder.  The manifest has every request of
    the run context with its status, row count and, where rows exist, file name.
    """
    kept = stored(extract, f"{out_dir}/rows")
    write(kept, f"{out_dir}/files")
    (run_manifest(context, kept, file_name, run_ts, submitted_by)
     .join(context.select(*REQUEST, "status"), REQUEST)
     .write.parquet(f"{out_dir}/manifest"))
    return kept


def delimited_files(extract: DataFrame, out_dir: str, instance: str,
                    run_ts: datetime) -> DataFrame:
    """Write the files and read them back: ``(file_name, line_no, line)``."""
    write_gl_balance_files(materialize(extract), out_dir, instance, run_ts)
    return read_named_files(extract.sparkSession, out_dir, "GLBALS_*.txt")


def gl_balance_payloads(extract: DataFrame, *, aid: str = "A1", sid: str = "S1",
                        max_rows: int = 5000) -> DataFrame:
    """GL balance payloads per ledger and period, at most ``max_rows`` rows each."""
    fields = gl_balance_fields(trim=True)
    return to_payloads(extract, ["ledger_id", "period_name"],
                       {c: fields[c] for c in GL_BALANCE_HEADER},
                       [F.col("segment1"), F.col("natural_account"),
                        F.col("accountdescription"), F.col("ccy3")],
                       F.concat(config_code("GLB"), F.lit("_API")), aid=aid, sid=sid,
                       ptype="GLBALS", max_rows=max_rows)


def gl_transaction_payloads(extract: DataFrame, extras: list[str], run_ts: datetime, *,
                            aid: str = "A1", sid: str = "S1",
                            max_rows: int = 5000) -> DataFrame:
    """Journal line payloads with extra columns last and a numeric batch id."""
    def amount(c):
        return F.trim(format_amount(F.col(c), 10, 2))

    fields = {
        "ledger_id": F.col("ledger_id").cast("string"), "period_name": F.col("period_name"),
        "segment1": F.col("segment1"), "natural_account": F.col("natural_account"),
        "accountdescription": fixed_description(F.col("accountdescription")),
        "periodenddate": format_date(F.col("periodenddate"), "MM/DD/YYYY"),
        "postingdate": format_date(F.col("postingdate"), "MM/DD/YYYY"),
        "documentdate": format_date(F.col("documentdate"), "MM/DD/YYYY"),
        "documentnumber": F.col("documentnumber").cast("string"),
        "je_line_num": F.col("je_line_num").cast("string"),
        "ccy1": F.col("ccy1"), "ccy1amt": amount("ccy1amt"), "ccy2": F.col("ccy2"),
        "ccy2amt": amount("ccy2amt"), "ccy3": F.col("ccy3"), "ccy3amt": amount("ccy3amt"),
    }
    for e in extras:
        fields[e] = F.col(e)
    bid = int(run_ts.strftime("%Y%m%d%H%M%S"))
    return to_payloads(extract, ["ledger_id", "period_name"], fields,
                       [F.col("documentnumber"), F.col("je_line_num")],
                       F.concat(config_code("GLT"), F.lit("_API")), aid=aid, sid=sid,
                       ptype="GLTRAN", bid=bid, max_rows=max_rows)


def exchange_rate_payload(snapshot: DataFrame, cid: str = "FX-CORP_API", *, aid: str = "A1",
                          sid: str = "S1") -> DataFrame:
    """The rate snapshot as one payload; an empty snapshot is an error."""
    fields = {"date": format_date(F.col("date"), "DD/MM/YYYY"),
              "fromcurrency": F.col("fromcurrency"), "tocurrency": F.col("tocurrency"),
              "exchangerate": F.trim(format_amount(F.col("exchangerate"), 10, 5)),
              "typeid": F.col("typeid")}
    return single_payload(snapshot, fields,
                          [F.col("fromcurrency"), F.col("tocurrency"), F.col("typeid")], cid,
                          aid=aid, sid=sid, ptype="FXRATE")


def write_payload_files(payloads: DataFrame, out_dir: str, prefix: str, config: Column,
                        run_ts: datetime) -> None:
    """Store each payload as one text file whose name starts with ``prefix``."""
    named = payloads.select(
        F.concat(F.lit(prefix), config, F.lit("_"), F.col("chunk").cast("string"), F.lit("_"),
                 compact_timestamp(run_time(run_ts)), F.lit(".json")).alias("file_name"),
        F.lit("").alias("place"), F.col("payload").alias("line"))
    write_named_files(named, out_dir, line_sep="\n")


def gl_transaction_file_name(instance: str, run_ts: datetime) -> Column:
    return extract_file_name("GLTRAN", instance, config_code("GLT"), run_ts)


def write_journal_files(extract: DataFrame, tables, extras: list[str], out_dir: str,
                        instance: str, run_ts: datetime) -> DataFrame:
    """One CRLF file per ledger and period of a journal extract with five segments;
    returns ``file_name, line_count``."""
    lines = journal_lines(extract, extras, run_ts.strftime("%Y%m%d%H%M%S"),
                          segment_headings(tables.gl_ledgers, tables.gl_segments))
    return write_named_files(lines.withColumn(
        "file_name", gl_transaction_file_name(instance, run_ts)), out_dir, render_once=True)


class NoRates(RuntimeError):
    """A rate run found no rates; its file holds only the header."""


def deliver_rate_snapshot(snapshot: DataFrame, out_dir: str, instance: str, code: str,
                          run_ts: datetime, date_mask: str = "DD/MM/YYYY") -> DataFrame:
    """Write the rate file (header always) and return its manifest row.

    An empty snapshot still writes the header, then fails the run.
    """
    snap = materialize(snapshot)
    count = snap.count()
    name = f"FXRATE_{instance}_{code}_{run_ts.strftime('%Y%m%d%H%M%S')}.txt"
    write_named_files(rate_lines(snap, name, date_mask), out_dir)
    if count == 0:
        raise NoRates(f"exchange rate run {code} produced no rows; header written to {name}")
    spark = snapshot.sparkSession
    return spark.createDataFrame([(code, count, name, run_ts)],
                                 "config_code string, row_count bigint, file_name string, "
                                 "run_ts timestamp_ntz")

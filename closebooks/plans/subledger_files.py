"""Text files of the subledger extracts, each in its own column layout.

A file holds one ledger and period.  Payables and receivables name the period
with two digits and write the description as it is; assets and inventory use the
plain number and a cleaned description.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebooks.functions.formats import format_amount, period_label
from closebooks.functions.text import fixed_description
from closebooks.sinks.files import extract_file_name, write_named_files
from closebooks.sinks.render import HEADER, REQUEST, join_fields, place, text_field, with_heads

AMOUNTS = ("ccy1", "ccy1amt", "ccy2", "ccy2amt", "ccy3", "ccy3amt")


@dataclass(frozen=True)
class FileLayout:
    """How an extract is written: file prefix, digits of its amounts, own columns."""

    prefix: str
    digits: int
    columns: tuple[str, ...] = ()
    ledger: tuple[str, ...] = ("ledger",)
    code: str = ""
    cleaned: bool = False


LAYOUTS = {
    "payables": FileLayout("APBALS", 14),
    "open payables": FileLayout("APBALS", 14, ledger=("ledgerid", "ledgername"), code="OPEN"),
    "receivables": FileLayout("ARBALS", 10),
    "fixed assets": FileLayout("FABALS", 10, ("assetclass", "assetnumber"), cleaned=True),
    "inventory": FileLayout("INBALS", 13, ("orgid", "orgcode", "orgdescription", "costtype",
                                           "categoryset", "item"), cleaned=True),
}


def subledger_lines(extract: DataFrame, context: DataFrame, layout: FileLayout) -> DataFrame:
    """``ledger_id, period_name, place, line``: a header, then the rows.

    Rows are ordered by segment 1 (binary, NULL last) and the whole line.
    Ledgers and periods without rows have no lines.
    """
    number = F.col("period_num")
    fields = {c: text_field(F.col(c).cast("string"))
              for c in ("segment1", "natural_account", *layout.columns)}
    fields |= {c: text_field(F.col("ledgername")) if c == "ledgername"
               else F.col("ledger_id").cast("string") for c in layout.ledger}
    fields |= {"accountdescription": text_field(fixed_description(F.col("accountdescription"),
                                                                  clean=layout.cleaned)),
               "fiscalyear": F.col("period_year").cast("string"),
               "period": number.cast("string") if layout.cleaned else period_label(number)}
    fields |= {c: format_amount(F.col(c), layout.digits, 2) if c.endswith("amt")
               else text_field(c) for c in AMOUNTS}
    rows = extract.drop("fiscalyear", "period").join(
        context.select(*REQUEST, "period_year", "period_num"), REQUEST)
    body = rows.select(*REQUEST, place("segment1").alias("place"),
                       join_fields(list(fields.values())).alias("line"))
    return with_heads(body, REQUEST, {HEADER: "\t".join(fields)})


def subledger_file_name(layout: FileLayout, instance: str, run_ts: datetime) -> Column:
    """Name of the file of a row's ledger and period."""
    code = F.concat(F.lit(layout.code), F.col("ledger_id").cast("string"), F.lit("-"),
                    F.col("period_name"))
    return extract_file_name(layout.prefix, instance, code, run_ts)


def write_subledger_files(extract: DataFrame, context: DataFrame, layout: FileLayout,
                          out_dir: str, instance: str, run_ts: datetime) -> DataFrame:
    """Write one file per ledger and period; return ``file_name, row_count`` of each."""
    lines = subledger_lines(extract, context, layout).withColumn(
        "file_name", subledger_file_name(layout, instance, run_ts))
    return write_named_files(lines, out_dir).select(
        "file_name", (F.col("line_count") - 1).alias("row_count"))

"""Rendering extract rows as tab-delimited lines, with distributed line numbers.

A line joins its fields with single tabs, no quoting and no trailing tab; NULL
is an empty field; tabs, carriage returns and newlines inside values become
spaces.  Numbers use the extract masks and dates ``MM/DD/YYYY``.

A line carries its ``place``, a text that sorts the lines of a file: first its
header, then a run stamp where it has one, then the data.

Line numbers are assigned without gathering a file into one task: rows are
range-sorted by (file, order keys) across all partitions, each partition
numbers its rows locally, and a small table of per-partition counts gives the
offset of each partition within each file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebooks.functions.formats import format_amount, format_date
from closebooks.functions.text import fixed_description, one_line
from closebooks.session import checkpoint_root


def number_rows(df: DataFrame, group_cols: list[str], order_cols: list[Column],
                start: int = 1, name: str = "line_no") -> DataFrame:
    """Add consecutive numbers from ``start`` per group in ``order_cols`` order.

    Ties in the order keys are numbered in an arbitrary but consistent order.
    """
    sorted_df = df.orderBy(*[F.col(c).asc_nulls_last() for c in group_cols], *order_cols)
    tagged = sorted_df.select("*", F.spark_partition_id().alias("_pid"),
                              F.monotonically_increasing_id().alias("_mid"))
    # The numbering reads the tagged rows twice (counts and rows); a reliable
    # checkpoint pins the sort's partitioning so both reads agree, and it
    # survives the loss of an executor.
    checkpoint_root(df.sparkSession)
    tagged = tagged.checkpoint(eager=True)
    counts = tagged.groupBy(*group_cols, "_pid").agg(F.count(F.lit(1)).alias("_n"),
                                                     F.min("_mid").alias("_first"))
    w = (Window.partitionBy(*group_cols).orderBy("_pid")
         .rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select(*[F.col(c).alias(f"_g{i}") for i, c in enumerate(group_cols)],
                            F.col("_pid").alias("_opid"), "_first",
                            F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    cond = [F.col(c).eqNullSafe(F.col(f"_g{i}")) for i, c in enumerate(group_cols)]
    joined = tagged.join(offsets, [*cond, F.col("_pid") == F.col("_opid")])
    number = (F.col("_offset") + F.col("_mid") - F.col("_first") + F.lit(start)).cast("int")
    return joined.select(*df.columns, number.alias(name))


def text_field(c) -> Column:
    return F.coalesce(one_line(c), F.lit(""))


def join_fields(fields: list[Column]) -> Column:
    """Tab-joined fields; each is made non-NULL first so columns never shift."""
    return F.concat_ws("\t", *[F.coalesce(f, F.lit("")) for f in fields])


REQUEST = ["ledger_id", "period_name"]
#: Places of a file's first lines and, as a prefix, of its data lines.
HEADER, STAMP, DATA = "0", "1", "2"


def place(*keys: str) -> Column:
    """Place of a data line: binary text order of the columns ``keys``, NULL last."""
    return F.concat(F.lit(DATA), *(
        F.concat(F.coalesce(F.concat(F.lit("\x01"), F.col(k)), F.lit("\x02")), F.lit("\x00"))
        for k in keys))


def with_heads(body: DataFrame, keys: list[str], heads: dict[str, str]) -> DataFrame:
    """``body`` (``keys``, ``place``, ``line``) and, for each of its files, the first lines."""
    files = body.select(*keys).distinct()
    for where, text in heads.items():
        body = body.unionByName(files.select(*keys, F.lit(where).alias("place"),
                                             F.lit(text).alias("line")))
    return body


def numbered(lines: DataFrame, keys: list[str]) -> DataFrame:
    """Lines with their number in each file, from 0."""
    return number_rows(lines, keys, [F.col("place"), F.col("line")], start=0).select(
        *keys, "line_no", "line")


#: Header of the GL balance extract file with the ledger column shown.
GL_BALANCE_HEADER = ["segment1", "natural_account", "ledger", "accountdescription", "fiscalyear",
                     "period", "periodenddate", "ccy1", "ccy1amt", "ccy2", "ccy2amt", "ccy3",
                     "ccy3amt"]


def gl_balance_fields(trim: bool = False) -> dict[str, Column]:
    """Rendered text of each GL balance layout column."""
    def amount(c):
        v = format_amount(F.col(c), 14, 2)
        return F.trim(v) if trim else v

    desc = fixed_description(F.col("accountdescription"))
    fields = {
        "segment1": text_field("segment1"),
        "natural_account": text_field("natural_account"),
        "ledger": F.col("ledger_id").cast("string"),
        "accountdescription": text_field(F.trim(desc) if trim else desc),
        "fiscalyear": F.col("fiscalyear").cast("string"),
        "period": F.col("period"),
        "periodenddate": format_date(F.col("periodenddate"), "MM/DD/YYYY"),
        "ccy1": text_field("ccy1"), "ccy1amt": amount("ccy1amt"),
        "ccy2": text_field("ccy2"), "ccy2amt": amount("ccy2amt"),
        "ccy3": text_field("ccy3"), "ccy3amt": amount("ccy3amt"),
    }
    if trim:
        fields = {k: F.coalesce(F.trim(v), F.lit("")) for k, v in fields.items()}
    return fields


def gl_balance_lines(extract: DataFrame) -> DataFrame:
    """``(ledger_id, period_name, place, line)`` of the GL balance files.

    Data lines are ordered by segment 1 (binary, NULL last) and then by the
    whole line text.  Requests without rows get no lines at all.
    """
    fields = gl_balance_fields()
    body = extract.select(*REQUEST, place("segment1").alias("place"),
                          join_fields([fields[c] for c in GL_BALANCE_HEADER]).alias("line"))
    return with_heads(body, REQUEST, {HEADER: "\t".join(GL_BALANCE_HEADER)})


#: Segments that a journal file shows, and its columns after them.
JOURNAL_SEGMENTS = [f"segment{i}" for i in range(1, 6)]
JOURNAL_COLUMNS = ["ledger", "accountdescription", "periodenddate", "postingdate", "documentdate",
                   "documentnumber", "ccy1", "ccy1amt", "ccy2", "ccy2amt", "ccy3", "ccy3amt"]


def segment_headings(ledgers: DataFrame, segment_names: DataFrame) -> DataFrame:
    """``ledger_id, headings``: the first five segments' names in each ledger's chart,
    joined by tabs.  A segment without a name is called by its number."""
    cleaned = F.regexp_replace(F.lower("segment_name"), "[^\\p{L}\\p{Nd}']", "")
    named = segment_names.groupBy("chart_of_accounts_id").agg(*(
        F.min(F.when(F.col("segment_num") == i, F.nullif(F.when(
            cleaned == "company", "companycode").otherwise(cleaned), F.lit("")))).alias(name)
        for i, name in enumerate(JOURNAL_SEGMENTS, 1)))
    return ledgers.join(named, "chart_of_accounts_id", "left").select("ledger_id", F.concat_ws(
        "\t", *(F.coalesce(F.col(name), F.lit(name)) for name in JOURNAL_SEGMENTS)).alias("headings"))


def journal_lines(extract: DataFrame, extras: list[str], batch_stamp: str,
                  headings: DataFrame) -> DataFrame:
    """``(ledger_id, period_name, place, line)`` of the journal files.

    A file has a header with the chart's own segment names, a line with the run
    time, and a line per journal line, ordered by segments 1 to 5 (binary, NULL
    last) and then by the whole line.  Amounts use the 10.2 mask.
    """
    def field(name: str) -> Column:
        if name.endswith("amt"):
            return format_amount(F.col(name), 10, 2)
        if name.endswith("date"):
            return format_date(F.col(name), "MM/DD/YYYY")
        if name == "accountdescription":
            return fixed_description(F.col(name))
        return F.col("ledger_id" if name == "ledger" else name).cast("string")

    fields = [F.coalesce(field(c), F.lit("")) for c in [*JOURNAL_SEGMENTS, *JOURNAL_COLUMNS, *extras]]
    # Few lines hold tabs or newlines; one look at the whole line finds them.
    body = extract.select(*REQUEST, place(*JOURNAL_SEGMENTS).alias("place"), F.array(*fields).alias("fields"))
    body = body.select(*REQUEST, "place", F.when(
        F.concat_ws("", "fields").rlike("[\t\r\n]"), F.concat_ws("\t", F.transform("fields", one_line))
    ).otherwise(F.concat_ws("\t", "fields")).alias("line"))
    header = body.select(*REQUEST).distinct().join(headings, "ledger_id").select(
        *REQUEST, F.lit(HEADER).alias("place"),
        F.concat_ws("\t", "headings", F.lit("\t".join([*JOURNAL_COLUMNS, *extras]))).alias("line"))
    return with_heads(body, REQUEST, {STAMP: batch_stamp}).unionByName(header)


#: Header of the exchange-rate file.
RATE_HEADER = ["date", "fromcurrency", "tocurrency", "exchangerate", "typeid"]


def rate_lines(snapshot: DataFrame, file_name: str, date_mask: str = "DD/MM/YYYY") -> DataFrame:
    """``(file_name, place, line)`` of a rate file: always a header, then the rates."""
    fields = [format_date(F.col("date"), date_mask), text_field("fromcurrency"),
              text_field("tocurrency"), format_amount(F.col("exchangerate"), 10, 5),
              text_field("typeid")]
    name = F.lit(file_name).alias("file_name")
    body = snapshot.select(name, place("fromcurrency", "tocurrency", "typeid").alias("place"),
                           join_fields(fields).alias("line"))
    return body.unionByName(snapshot.sparkSession.range(1).select(
        name, F.lit(HEADER).alias("place"), F.lit("\t".join(RATE_HEADER)).alias("line")))

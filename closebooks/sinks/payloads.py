"""JSON payloads: an envelope with one string array per output column.

A payload is ``{aid, type, sid, cid, mode, [bid], filedata}`` where
``filedata`` maps each output column to an array of strings, one element per
row, in the same row order in every array.  Payloads are bounded: rows of a
request are cut into chunks of at most ``max_rows`` (``chunk_rows``), so each
payload is built from one bounded group.  Values are trimmed, NULL becomes '', and ``to_json`` escapes quotes,
backslashes and control characters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


MAX_ROWS = 5000


def envelope(aid: str, ptype: str, sid: str, cid: Column, mode: str = "T",
             bid: int | None = None) -> list[Column]:
    cols = [F.lit(aid).alias("aid"), F.lit(ptype).alias("type"), F.lit(sid).alias("sid"),
            cid.alias("cid"), F.lit(mode).alias("mode")]
    if bid is not None:
        cols.append(F.lit(int(bid)).cast("bigint").alias("bid"))
    return cols


def _field(name: str):
    return lambda x: x[name]


def chunk_rows(df: DataFrame, group_cols: list[str], order_cols: list[str],
               max_rows: int) -> DataFrame:
    """Add ``chunk`` (0, 1, ... per group) and ``_n`` (position in its chunk).

    No chunk holds more than ``max_rows`` rows and every row is in exactly one.
    Rows are spread over hash buckets sized from the group's row count, so no
    window ever holds a whole large group; each bucket is numbered in
    ``order_cols`` order and cut every ``max_rows`` rows, and the resulting
    (bucket, piece) pairs, a small table, are ranked into consecutive chunk
    numbers.
    """
    counts = df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_rows"))
    half = max(1, max_rows // 2)
    keyed = df.join(counts, group_cols).withColumn(
        "_b", F.pmod(F.xxhash64(*order_cols), F.greatest(F.lit(1), F.ceil(F.col("_rows") / half))))
    w = Window.partitionBy(*group_cols, "_b").orderBy(*[F.col(c).asc_nulls_last()
                                                        for c in order_cols])
    keyed = (keyed.withColumn("_rn", F.row_number().over(w) - 1)
             .withColumn("_piece", F.floor(F.col("_rn") / F.lit(max_rows))))
    pieces = keyed.select(*group_cols, "_b", "_piece").distinct()
    ranked = pieces.withColumn(
        "chunk", (F.dense_rank().over(Window.partitionBy(*group_cols).orderBy("_b", "_piece"))
                  - 1).cast("int"))
    out = keyed.join(ranked, [*group_cols, "_b", "_piece"])
    return out.withColumn("_n", F.col("_rn")).drop("_rows", "_b", "_piece", "_rn")


def to_payloads(rows: DataFrame, group_cols: list[str], fields: dict[str, Column],
                order_cols: list[Column], cid: Column, *, aid: str = "A1", sid: str = "S1",
                ptype: str = "GLBALS", mode: str = "T", bid: int | None = None,
                max_rows: int = MAX_ROWS) -> DataFrame:
    """``(group..., chunk, rows, payload)`` with at most ``max_rows`` rows per payload.

    ``fields`` maps output column names (in order) to rendered text columns;
    ``cid`` is evaluated per group.
    """
    names = list(fields)
    text = [F.coalesce(F.trim(F.regexp_replace(c, "[\t\r\n]", " ")), F.lit("")).alias(f"_f{i}")
            for i, c in enumerate(fields.values())]
    base = rows.select(*group_cols, *[c.alias(f"_o{i}") for i, c in enumerate(order_cols)],
                       cid.alias("_cid"), *text)
    chunked = chunk_rows(base, group_cols, [f"_o{i}" for i in range(len(order_cols))],
                         max_rows)
    item = F.struct(F.col("_n"), *[F.col(f"_f{i}") for i in range(len(names))])
    grouped = chunked.groupBy(*group_cols, "chunk", "_cid").agg(
        F.sort_array(F.collect_list(item)).alias("_items"))
    filedata = F.struct(*[F.transform("_items", _field(f"_f{i}")).alias(n)
                          for i, n in enumerate(names)])
    env = F.struct(*envelope(aid, ptype, sid, F.col("_cid"), mode, bid),
                   filedata.alias("filedata"))
    return grouped.select(*group_cols, "chunk", F.size("_items").cast("int").alias("rows"),
                          F.to_json(env).alias("payload"))


def single_payload(rows: DataFrame, fields: dict[str, Column], order_cols: list[Column],
                   cid: str, *, aid: str = "A1", sid: str = "S1", ptype: str = "FXRATE",
                   mode: str = "T") -> DataFrame:
    """One payload for a small, bounded result (the rate snapshot)."""
    return to_payloads(rows.withColumn("_all", F.lit(1)), ["_all"], fields, order_cols,
                       F.lit(cid), aid=aid, sid=sid, ptype=ptype, mode=mode,
                       max_rows=2 ** 31 - 1).select("rows", "payload")


def filedata_of(payload: Column) -> Column:
    """The ``filedata`` JSON text of a payload."""
    return F.get_json_object(payload, "$.filedata")


def encrypt_payloads(payloads: DataFrame, key: DataFrame) -> DataFrame:
    """Replace ``filedata`` by hex AES-256-CBC (PKCS padding, random IV first).

    ``key`` is a one-row DataFrame with a 32-byte ``key`` column supplied by the
    caller; joining it keeps the key value out of the query plan text.  The
    other envelope keys are unchanged and no clear copy of ``filedata`` is kept.
    """
    k = key.select(F.lit(1).alias("_k"), F.col("key").alias("_key"))
    df = payloads.withColumn("_k", F.lit(1)).join(F.broadcast(k), "_k")
    payload = F.col("payload")
    data = filedata_of(payload)
    cipher = F.hex(F.aes_encrypt(F.encode(data, "UTF-8"), F.col("_key"), F.lit("CBC"),
                                 F.lit("PKCS")))
    # A new envelope is built from the old one's other keys; absent ones stay out.
    head = [F.get_json_object(payload, f"$.{k}").alias(k)
            for k in ("aid", "type", "sid", "cid", "mode")]
    bid = F.get_json_object(payload, "$.bid").cast("bigint").alias("bid")
    return (df.withColumn("payload", F.to_json(F.struct(*head, bid, cipher.alias("filedata")))).withColumn("encrypted", F.lit(True))
            .drop("_k", "_key"))


def decrypt_filedata(payloads: DataFrame, key: DataFrame) -> DataFrame:
    """Add ``filedata``: the decrypted text of encrypted payloads."""
    k = key.select(F.lit(1).alias("_k"), F.col("key").alias("_key"))
    df = payloads.withColumn("_k", F.lit(1)).join(F.broadcast(k), "_k")
    hexdata = F.get_json_object(F.col("payload"), "$.filedata")
    plain = F.aes_decrypt(F.unhex(hexdata), F.col("_key"), F.lit("CBC"), F.lit("PKCS"))
    return df.drop("_k").withColumn("filedata", F.decode(plain, "UTF-8")).drop("_key")

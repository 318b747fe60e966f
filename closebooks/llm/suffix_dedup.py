"""Remove text that repeats earlier text for at least 100 bytes.

Suffixes are sorted across the cluster and neighbours in that order compared.
To keep the exchange small, only suffixes at anchors take part: the place in a
100-byte string whose next 24 bytes have the least hash.  Equal strings have
equal anchors, so every repeat is found at one.  Anchors whose 24 bytes occur
nowhere else are left out beforehand.  Tasks exchange sorted runs in which each
suffix is written without the prefix it shares with the one before, and merge
them with a loser tree that uses those prefix lengths.

Suffixes at anchors that many texts share are merged in parts, each over some of
the documents.  Every part passes on where each of its 100-byte strings starts
first, and the earliest of those few places stays.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebooks.llm.frames import as_batch, hashed_share, map_rows, map_texts, texts
from closebooks.llm.loser_tree import Record, common_prefix, merge

#: Bytes of a repeat, and of the part of it that is hashed to choose anchors.
LENGTH, GRAM = 100, 24

#: Suffixes in one sorted run.
RUN = 200_000

#: An anchor is frequent if this many of the sampled texts have it.  The sample has
#: ``SAMPLE`` texts, or a thousandth of them if that is more.  Which anchors are
#: frequent only decides how the work is spread, so it may be limited to the first
#: ``MOST``; results are the same.
OFTEN, SAMPLE, MOST = 25, 5_000, 100_000

#: Parts in which one task's documents are merged at frequent anchors.
PARTS = 16

RUNS = "bucket int, run binary"
COVERED = pa.schema([("doc_id", pa.int64()), ("first", pa.int64()), ("last", pa.int64())])
#: Strings to look up in other parts have no ``last``; ``string`` spreads the others.
PARTLY = COVERED.append(pa.field("string", pa.binary()))


def raw(text: str | None) -> bytes:
    """The text's bytes; none for null."""
    return (text or "").encode("utf-8", "surrogatepass")


def anchors(data: bytes) -> tuple[np.ndarray, ...]:
    """Each anchor's hash, place, and first and last start of the strings it stands for."""
    n = len(data) - GRAM + 1
    if len(data) < LENGTH:
        return (np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3)
    powers, inverse = _powers(1 << (len(data) + 1).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1))
              * powers[:len(data)], out=sums[1:])
    h = (sums[GRAM:] - sums[:n]) * inverse[:n]
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    least, place = h, np.arange(n)
    span, window = 1, LENGTH - GRAM + 1
    while span < window:
        step = min(span, window - span)
        right = least[step:] < least[:-step]
        place = np.where(right, place[step:], place[:-step])
        least = np.where(right, least[step:], least[:-step])
        span += step
    first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
    last = np.concatenate([first[1:], [len(place)]]) - 1
    return h[place[first]], place[first], first, last


@lru_cache(maxsize=3)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    base = 0x2545F4914F6CDD1D
    up, down = (np.full(size, b, np.uint64) for b in (base, pow(base, -1, 1 << 64)))
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def frequent_anchors(docs: DataFrame) -> np.ndarray:
    """Shortened hashes of anchors that many distinct texts have, by a sample."""
    known = texts(docs).filter("doc_id is not null")
    some = hashed_share(known, "doc_id", max(SAMPLE, known.count() // 1000)).dropDuplicates(["text"])

    def hashes(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, text in rows:
            yield from zip(np.unique(shortened(anchors(raw(text))[0])).tolist())

    times = map_texts(some, hashes, "hash long", 100_000).groupBy("hash").agg(F.count("*").alias("n"))
    most = times.filter(F.col("n") >= OFTEN).orderBy(F.desc("n"), "hash").limit(MOST)
    return np.array(sorted(r.hash for r in most.collect()), np.int64)


def shortened(hashes: np.ndarray) -> np.ndarray:
    """The upper six bytes of each hash."""
    return (hashes >> np.uint64(16)).view(np.int64)


def among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values occur in the sorted array ``known``."""
    return np.searchsorted(known, values, "right") > np.searchsorted(known, values)


def repeated_anchors(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """``doc_id, numbers``: anchors of distinct texts whose next bytes occur again.

    Six bytes of each hash are compared.  Bytes that differ may rarely seem equal;
    the sorted suffixes then tell them apart.  ``frequent`` ones are known to occur
    again, so they are not counted but dealt out evenly.
    """

    def hashes(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            data = raw(text)
            if len(data) >= LENGTH:
                short = shortened(anchors(data)[0]).view(np.uint8).reshape(-1, 8)
                yield doc_id, hashlib.md5(data).digest(), short[:, :6].tobytes()

    whole = map_texts(docs.filter("doc_id is not null"), hashes, "doc_id long, content binary, hashes binary", 1000)
    distinct = whole.groupBy("content").agg(F.min(F.struct("doc_id", "hashes")).alias("d"))

    def apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for ids, found in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                short = np.frombuffer(found, np.uint8).reshape(-1, 6)
                h = np.pad(short, ((0, 0), (0, 2))).view(np.int64).ravel()
                # Hashes have 48 bits, so negative numbers are free for frequent anchors.
                h = np.where(among(h, frequent), -1 - (h ^ ids & (1 << 48) - 1), h)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(h), ids)), pa.array(np.arange(len(h), dtype=np.int32)),
                     pa.array(h)], names=["doc_id", "number", "hash"])

    single = distinct.select("d.doc_id", "d.hashes").mapInArrow(
        apart, "doc_id long, number int, hash long")
    times = F.count("*").over(Window.partitionBy("hash"))
    return (single.withColumn("times", times).filter("times > 1 or hash < 0")
            .groupBy("doc_id").agg(F.collect_list("number").alias("numbers")))


def copied_texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` of documents whose whole text an earlier document has."""
    content = texts(docs).select("doc_id", F.md5(F.col("text").cast("binary")).alias("content"))
    least = content.groupBy("content").agg(F.min("doc_id").alias("least"), F.count("*").alias("n"))
    return (content.join(least.filter("n > 1"), "content").filter("doc_id > least")
            .select("doc_id").distinct())


def sorted_runs(docs: DataFrame, repeated: DataFrame, frequent: np.ndarray,
                buckets: int) -> DataFrame:
    """Front-coded sorted runs of the suffixes at repeated anchors, by bucket of their hash.

    Those at frequent anchors go to negative buckets, by task and document.
    """

    def runs(rows: Iterator[tuple]) -> Iterator[tuple]:
        held: dict[int, list] = {}
        size, task = 0, TaskContext.get().partitionId()
        for doc_id, text, numbers in rows:
            if numbers is None:
                continue
            data = raw(text)
            hashes, place, first, last = (a[numbers] for a in anchors(data))
            bucket_of = np.where(among(shortened(hashes), frequent),
                                 -1 - (task * PARTS + doc_id % PARTS),
                                 (hashes % np.uint64(buckets)).astype(np.int64))
            for bucket, p, q, r in zip(bucket_of.tolist(), place.tolist(), first.tolist(),
                                       last.tolist()):
                end = r + LENGTH
                held.setdefault(bucket, []).append(
                    (data[p:end] + data[q:p][::-1], doc_id, p, end - p))
            size += len(numbers)
            if size >= RUN:
                yield from ((b, encode_run(some)) for b, some in held.items())
                held, size = {}, 0
        yield from ((b, encode_run(some)) for b, some in held.items())

    # An outer join deals out the texts just as the last step does, so that Spark does it once.
    found = texts(docs).join(repeated, "doc_id", "left").select(
        "doc_id", F.when(F.col("numbers").isNotNull(), F.col("text")).alias("text"), "numbers")
    return map_rows(found, runs, RUNS, 50)


def encode_run(records: list[tuple]) -> bytes:
    """Sort (suffix, document, place, length to the right) and drop shared prefixes."""
    records.sort()
    shared, rest, before = [], [], b""
    for string, *_ in records:
        n = common_prefix(before, string)
        shared.append(n)
        rest.append(string[n:])
        before = string
    return zstandard.compress(b"".join([
        np.array([len(records)], "<i8").tobytes(),
        np.array([[r[1] for r in records], [r[2] for r in records]], "<i8").tobytes(),
        np.array([shared, [len(s) for s in rest], [r[3] for r in records]], "<u1").tobytes(),
        *rest]), 5)


def decode_run(run: bytes) -> Iterator[Record]:
    """The records of a run, one at a time."""
    run = zstandard.decompress(run)
    n = int(np.frombuffer(run, "<i8", 1)[0])
    places = np.frombuffer(run, "<i8", 2 * n, 8).reshape(2, n).T
    sizes = np.frombuffer(run, "<u1", 3 * n, 8 + 16 * n).reshape(3, n).T
    at, before = 8 + 19 * n, b""
    for first in range(0, n, 10_000):
        part = slice(first, first + 10_000)
        for (doc_id, place), (shared, length, right) in zip(places[part].tolist(),
                                                            sizes[part].tolist()):
            before = before[:shared] + run[at:at + length]
            at += length
            yield shared, before, (doc_id, place, right)


def repeats(records: Iterator[Record], firsts: bool = False) -> Iterator[tuple]:
    """(document, first start, last start) of strings that occur earlier.

    With ``firsts`` also (document, start, None, digest) of every string's first
    occurrence.

    ``records`` come in order, so suffixes with equal anchors are neighbours, and
    equal surroundings too.  Of equal ones only the earliest can hold a first
    occurrence; the strings of those few are compared one by one.
    """
    group: list[tuple] = []
    before = None
    for shared, string, (doc_id, place, right) in records:
        if shared < GRAM:
            yield from _later(group, firsts)
            group, before = [], None
        here = (doc_id, place)
        if before is not None and shared == len(string) == len(before[0]) and right == before[1]:
            kept = group[-1]
            if here < kept[2:]:
                group[-1], here = (string, right, *here), kept[2:]
            left = len(string) - right
            if here != group[-1][2:]:
                yield here[0], here[1] - left, here[1] + right - LENGTH
        else:
            group.append((string, right, *here))
        before = (string, right)
    yield from _later(group, firsts)


def _later(group: list[tuple], firsts: bool) -> Iterator[tuple]:
    if len(group) < 2 and not firsts:
        return
    earliest: dict[bytes, tuple[int, int]] = {}
    strings = []
    for string, right, doc_id, place in group:
        left = len(string) - right
        whole = string[right:][::-1] + string[:right]
        some = [whole[i:i + LENGTH] for i in range(len(whole) - LENGTH + 1)]
        strings.append((doc_id, place - left, some))
        for start, s in enumerate(some, place - left):
            known = earliest.get(s)
            if known is None or (doc_id, start) < known:
                earliest[s] = (doc_id, start)
    for doc_id, first, some in strings:
        begun = None
        for start, s in enumerate(some, first):
            if earliest[s] != (doc_id, start):
                begun = start if begun is None else begun
            elif begun is not None:
                yield doc_id, begun, start - 1
                begun = None
        if begun is not None:
            yield doc_id, begun, first + len(some) - 1
    if firsts:
        for s, (doc_id, start) in earliest.items():
            yield doc_id, start, None, hashlib.md5(s).digest()


def covered_starts(runs: DataFrame) -> DataFrame:
    """``doc_id, first, last``: starts of strings that occur earlier, from runs of suffixes."""

    def merged(group: pa.Table, parts: bool) -> Iterator[tuple]:
        if (group.column("bucket")[0].as_py() < 0) == parts:
            yield from repeats(merge([decode_run(r.as_py()) for r in group.column("run")]), parts)

    def whole(group: pa.Table) -> pa.Table:
        return _table(merged(group, False), COVERED)

    def partly(group: pa.Table) -> pa.Table:
        return _table((row if len(row) == 4 else (*row, row[0].to_bytes(8, "big", signed=True))
                       for row in merged(group, True)), PARTLY)

    groups = runs.groupBy("bucket")
    least = F.min(F.struct("doc_id", "first")).over(Window.partitionBy("string"))
    parts = (groups.applyInArrow(partly, "doc_id long, first long, last long, string binary")
             .withColumn("least", least)
             .filter(F.col("last").isNotNull() | (F.struct("doc_id", "first") != F.col("least")))
             .select("doc_id", "first", F.coalesce("last", "first").alias("last")))
    return groups.applyInArrow(whole, "doc_id long, first long, last long").union(parts)


def _table(rows: Iterator[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_batches([as_batch(some, schema) for some in batched(rows, 10_000)], schema)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept``: every text without its repeats.

    A byte goes when a 100-byte string that covers it also starts earlier, in a
    document of smaller id or further left in the same one; strings are judged
    on the input.  ``kept`` holds the remaining bytes, which may cut a character
    in two.  Null and empty texts have no bytes; texts under 100 bytes stay, and
    so do rows without ``doc_id``; rows with the same one count as one document.
    """
    buckets = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    frequent = frequent_anchors(docs)
    covered = covered_starts(sorted_runs(docs, repeated_anchors(docs, frequent), frequent, buckets))
    whole = copied_texts(docs).select("doc_id", F.lit(0).cast("long").alias("first"),
                                      F.lit((1 << 62)).alias("last"))
    spans = covered.union(whole).groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("first", "last"))).alias("spans"))

    def cut(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text, starts in rows:
            data = raw(text)
            kept, done, removed, runs = [], 0, 0, 0
            for s in starts or () if len(data) >= LENGTH else ():
                first, end = s["first"], min(s["last"] + LENGTH, len(data))
                if end > done:
                    runs += first > done or not removed
                    kept.append(data[done:max(done, first)])
                    removed += end - max(done, first)
                    done = end
            yield doc_id, len(data), removed, runs, b"".join([*kept, data[done:]])

    return map_rows(texts(docs).join(spans, "doc_id", "left").select("doc_id", "text", "spans"),
                    cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary",
                    500)

"""Draw the documents that resemble a target text collection most.

Words are hashed into buckets.  A bucket's gain is the logarithm of how much more
frequent it is in the target than in the documents.  A document's weight is the
sum of its words' gains; Gumbel noise, fixed by the document's id, makes a draw of
the highest scores a sample without replacement in proportion to the weights.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebooks.llm.decontaminate import words_of
from closebooks.llm.frames import map_rows
from closebooks.session import materialize

Key = tuple[int, int]


def features(text: str | None, longest: int) -> Counter[bytes]:
    """Runs of up to ``longest`` words, joined by a space, with their numbers."""
    words = words_of(text)
    found = Counter(words)
    for n in range(2, longest + 1):
        found.update(b" ".join(words[i:i + n]) for i in range(len(words) - n + 1))
    return found


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many features of all ``text``s fall in each bucket."""
    def counted(rows: Iterator[tuple]) -> Iterator[tuple]:
        counts = [0] * buckets
        for text, in rows:
            for feature, n in features(text, longest).items():
                counts[zlib.crc32(feature) % buckets] += n
        yield from ((bucket, n) for bucket, n in enumerate(counts) if n)

    out = np.zeros(buckets, np.int64)
    found = map_rows(texts.select(F.col("text").cast("string")), counted, "bucket int, n long")
    for r in found.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[r["bucket"]] = r["n"]
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> list[int]:
    """Thousandths of the log ratio of smoothed frequencies, rounded down."""
    total, wanted, buckets = float(source.sum()), float(target.sum()), len(source)
    return [math.floor(1000 * math.log((t + 1) * (total + buckets) / ((s + 1) * (wanted + buckets))))
            for s, t in zip(source.astype(float).tolist(), target.astype(float).tolist())]


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20,
             longest: int = 1, buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` of every document.

    Of the documents with at least ``least_words`` words, ``percent`` in a hundred
    (rounded down) are drawn: those with the highest scores, ties to the smaller
    id.  ``rank`` numbers them from 1 and is null for the others.  Null and empty
    texts have no features and weigh 0.  Documents without an id have no score and
    are never drawn.  Repeated rows take part each time.

    The gains are one short array.  Nothing else of the documents reaches the
    driver but each task's median key.
    """
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))

    def weighed(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            found = features(text, longest)
            words = found if longest == 1 else Counter(words_of(text))
            yield (doc_id, sum(found.values()), sum(words.values()) >= least_words,
                   sum(gains[zlib.crc32(f) % buckets] * n for f, n in found.items()))

    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string"))
                                      .cast("binary"), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((drawn + 0.5) / F.lit(4294967296.0))))
    scored = materialize(
        map_rows(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), weighed,
                 "doc_id long, n_features long, long_enough boolean, weight long")
        .withColumn("score", F.col("weight") + noise))

    fits = F.col("long_enough") & F.col("doc_id").isNotNull()
    keys = scored.filter(fits).select((-F.col("score")).alias("key"), "doc_id")
    wanted = keys.count() * percent // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    if not wanted:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    key, doc_id = nth_key(keys, wanted)
    wins = fits & ((-F.col("score") < key) | ((-F.col("score") == key) & (F.col("doc_id") <= doc_id)))
    rank = F.col("rank")
    return (ranked(scored.filter(wins), F.desc("score"), F.asc("doc_id"))
            .withColumn("rank", F.when(rank <= wanted, rank))  # rows equal to the last one drawn
            .select(*columns, "rank")
            .unionByName(scored.filter(~wins).select(*columns, F.lit(None).cast("long").alias("rank"))))


def nth_key(keys: DataFrame, n: int) -> Key:
    """The ``n``-th smallest row of two integer columns, by medians of medians.

    Every task reports the median of its remaining keys and their number.  The
    weighted median of these splits all keys: at least a quarter lie on either
    side, and the side without the wanted key is discarded.
    """
    first, second = map(F.col, keys.columns)
    pivot, stored = None, None
    while True:
        parts = _medians(keys, pivot).collect()
        before, equal = (sum(p["n"] for p in parts if p["side"] == side) for side in (-1, 0))
        if before < n <= before + equal:
            return pivot
        side = -1 if n <= before else 1
        if pivot:
            a, b = pivot
            keys = keys.filter((first < a) | (first == a) & (second < b) if side < 0
                               else (first > a) | (first == a) & (second > b))
        if side > 0:
            n -= before + equal
        medians = sorted((p["a"], p["b"], p["n"]) for p in parts if p["side"] == side)
        left = sum(m[2] for m in medians)
        passed = 0
        for a, b, size in medians:
            passed += size
            if 2 * passed >= left:
                pivot = a, b
                break
        if stored is None or left < stored / 8:
            if stored:  # later rounds read what is left, not all keys
                keys = materialize(keys)
            stored = left


def _medians(keys: DataFrame, pivot: Key | None) -> DataFrame:
    """``side, n, a, b``: each task's keys before, at and after the pivot, with their median."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [np.array([c.to_numpy() for c in batch.columns]) for batch in batches]
        a, b = np.concatenate([np.empty((2, 0), np.int64), *parts], axis=1)
        side = np.ones(len(a), np.int64)
        if pivot:
            side = np.sign(np.where(a == pivot[0], np.sign(b - pivot[1]), np.sign(a - pivot[0])))
        for s in np.unique(side):
            x, y = a[side == s], b[side == s]
            middle = np.lexsort((y, x))[(len(x) - 1) // 2]
            yield pa.record_batch({"side": [s], "n": [len(x)], "a": [x[middle]], "b": [y[middle]]})

    return keys.mapInArrow(run, "side long, n long, a long, b long")


def ranked(rows: DataFrame, *order) -> DataFrame:
    """Rows with their place in the order as ``rank``, numbered task by task."""
    placed = materialize(rows.orderBy(*order).select(
        "*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("rank")))
    before, bases = 0, []
    for r in placed.groupBy("part").agg(F.count("*").alias("n"), F.min("rank").alias("first")).orderBy(
            "part").collect():
        bases.append((r["part"], before + 1 - r["first"]))
        before += r["n"]
    bases = rows.sparkSession.createDataFrame(bases, "part int, base long")
    return (placed.join(F.broadcast(bases), "part")
            .withColumn("rank", F.col("rank") + F.col("base")).drop("part", "base"))

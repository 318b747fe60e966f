"""Group near-duplicate texts by weighted Jaccard similarity of word shingles.

A shingle is five neighbouring words.  Its weight is how often the text has it,
discounted when it is common in the corpus.  Improved consistent weighted
sampling draws shingles so that two texts draw alike as often as their weighted
similarity says; texts that agree on a whole band of draws become candidates.
Candidates are brought together once per component and compared exactly.
A component too large for one task is compared in blocks; texts of different
blocks then meet through the bands they agree on.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebooks.llm.components import connected
from closebooks.llm.decontaminate import words_of
from closebooks.llm.frames import map_texts, texts
from closebooks.session import materialize

BANDS, ROWS = 16, 6

#: A shingle in more than this share of texts is common; its weight falls with
#: the logarithm of that share, to LEAST_WEIGHT.
COMMON_SHARE, LEAST_WEIGHT = 0.01, 0.5

#: Texts in a partition, at least, when common shingles are looked for.
BLOCK_TEXTS = 1000

#: Shingles compared in one task; larger components are split.
GROUP_SHINGLES = 6_000_000

#: Texts of a split component that every block of it is compared with.
HUBS = 8

Common = tuple[np.ndarray, np.ndarray]


def shingles(words: list[bytes], width: int = 5) -> np.ndarray:
    """A 64-bit hash of each run of ``width`` words; shorter texts are one run."""
    if not words:
        return np.zeros(0, np.uint64)
    raw = np.frombuffer(b"".join(words), np.uint8).astype(np.uint64)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
    powers, inverse = _powers(1 << int(len(raw)).bit_length())
    sums = np.concatenate([[np.uint64(0)], np.cumsum((raw + np.uint64(1)) * powers[:len(raw)])])
    starts = np.concatenate([[0], ends[:-1]])
    word = _mixed((sums[ends] - sums[starts]) * inverse[starts])
    width = min(width, len(words))
    total = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        total = total * np.uint64(0x9E3779B97F4A7C15) + word[i:len(word) - width + 1 + i]
    return _mixed(total)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    base = 0x5851F42D4C957F2D
    up, down = (np.full(size, b, np.uint64) for b in (base, pow(base, -1, 1 << 64)))
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def common_shingles(docs: DataFrame) -> Common:
    """Hashes and weights of common shingles, from all texts.

    Tasks nominate what more than half of COMMON_SHARE of a block of their texts
    has, with the excess over that half.  The excesses of a shingle common in the
    corpus add up to more than the other half of all texts, however these are
    dealt out.  A second pass counts the nominees in every text.
    """
    total = docs.count()
    half = round(2 / COMMON_SHARE)

    def nominate(rows: Iterator[tuple]) -> Iterator[tuple]:
        held, size = [], 0
        for _, text in rows:
            held.append(np.unique(shingles(words_of(text))))
            size += len(held[-1])
            if size > 4_000_000:
                yield from _excess(held, half)
                held, size = [], 0
        yield from _excess(held, half)

    # Blocks of few texts would nominate all they have.
    blocks = docs.coalesce(max(1, total // BLOCK_TEXTS))
    nominees = np.array([r["shingle"] for r in map_texts(blocks, nominate, "shingle long, excess long")
                         .groupBy("shingle").agg(F.sum("excess").alias("excess"))
                         .filter(F.col("excess") > total).collect()], np.int64).view(np.uint64)
    nominees.sort()

    def count(rows: Iterator[tuple]) -> Iterator[tuple]:
        times = np.zeros(len(nominees), np.int64)
        for _, text in rows:
            found = shingles(words_of(text))
            at = np.minimum(np.searchsorted(nominees, found), len(nominees) - 1)
            times[np.unique(at[nominees[at] == found])] += 1
        yield from zip(nominees.view(np.int64).tolist(), times.tolist())

    counts = map_texts(docs, count, "shingle long, texts long").groupBy("shingle").agg(
        F.sum("texts").alias("texts")).collect() if len(nominees) else []
    found = sorted((r["shingle"] % (1 << 64), r["texts"]) for r in counts
                   if r["texts"] > COMMON_SHARE * total)
    share = np.array([n for _, n in found]) / max(total, 1)
    weights = np.log(1 / share) / np.log(1 / COMMON_SHARE)
    return (np.array([s for s, _ in found], np.uint64),
            np.clip(weights, LEAST_WEIGHT, 1).astype(np.float32))


def _excess(held: list[np.ndarray], half: int) -> Iterator[tuple]:
    """Shingles in more than one of ``half`` texts, with ``half`` times the surplus."""
    if held:
        found, counts = np.unique(np.concatenate(held), return_counts=True)
        excess = half * counts - len(held)
        often = excess > 0
        yield from zip(found[often].view(np.int64).tolist(), excess[often].tolist())


def weighted(text: str | None, common: Common) -> tuple[np.ndarray, np.ndarray]:
    """A text's distinct shingles in order, and their weights."""
    found, counts = np.unique(shingles(words_of(text)), return_counts=True)
    weights = counts.astype(np.float32)
    if len(common[0]) and len(found):
        at = np.minimum(np.searchsorted(common[0], found), len(common[0]) - 1)
        weights *= np.where(common[0][at] == found, common[1][at], np.float32(1))
    return found, weights


@lru_cache(maxsize=1)
def _variates() -> tuple[np.ndarray, ...]:
    """Per 16-bit hash: r, log c and beta of consistent weighted sampling, the sort
    key of a shingle of weight 1; then a multiplier for each draw."""
    rng = np.random.default_rng(17)
    r, c = (rng.gamma(2, 1, 1 << 16).astype(np.float32) for _ in range(2))
    beta = rng.random(1 << 16, np.float32)
    log_c = np.log(c)
    draws = rng.integers(0, 1 << 63, (BANDS * ROWS, 1), np.uint64) * np.uint64(2) + np.uint64(1)
    return r, log_c, beta, log_c + r * beta - r, draws


def band_keys(found: np.ndarray, weights: np.ndarray) -> list[int]:
    """One key per band; equal keys mean equal draws."""
    r, log_c, beta, plain, draws = _variates()
    least = np.full(len(draws), np.inf, np.float32)
    drawn = np.zeros(len(draws), np.uint64)
    row = np.arange(len(draws))
    for first in range(0, len(found), 4096):
        part, w = found[first:first + 4096], weights[first:first + 4096]
        at = (part * draws) >> np.uint64(48)
        key = plain[at]
        other = np.flatnonzero(w != 1)
        level = np.zeros(at.shape if len(other) else (1, 1), np.float32)
        if len(other):
            i = at[:, other]
            t = np.floor(np.log(w[other]) / r[i] + beta[i])
            key[:, other] = log_c[i] - r[i] * (t - beta[i]) - r[i]
            level[:, other] = t
        best = key.argmin(axis=1)
        lower = key[row, best] < least
        t = level[row, best] if len(other) else np.zeros(len(row))
        sample = part[best] + t.astype(np.int64).view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        drawn = np.where(lower, sample, drawn)
        least = np.where(lower, key[row, best], least)
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in drawn.reshape(BANDS, ROWS).T:
        keys = _mixed(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys.view(np.int64).tolist()


def near_duplicates(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``doc_id, class_id``: every document with the least id of its class.

    Texts are in one class when a chain of texts links them, each at least
    ``similarity`` like the next.  Texts with the same words are copies; null
    texts and texts without words are classes of their own.  Rows with the same
    ``doc_id`` get the class of the first of their texts; rows without one are
    left out.
    """
    common = common_shingles(docs)

    def sign(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            words = words_of(text)
            if words:
                found, weights = weighted(text, common)
                yield (doc_id, hashlib.md5(b" ".join(words)).digest(), len(found),
                       band_keys(found, weights))
            else:
                yield doc_id, None, 0, None

    signed = materialize(map_texts(
        docs.filter("doc_id is not null"), sign, "doc_id long, words binary, size int, keys array<long>"))
    copies = signed.filter("words is not null").groupBy("words").agg(
        F.min("doc_id").alias("first"), F.first("size").alias("size"),
        F.first("keys").alias("keys"))
    firsts = materialize(copies)
    drawn = firsts.select("first", F.posexplode("keys").alias("band", "key"))
    shared = drawn.groupBy("band", "key").agg(
        F.min("first").alias("least"), F.count("*").alias("n")).filter("n > 1")
    meeting = drawn.join(shared, ["band", "key"])
    candidates = connected(meeting.select("first", "least"))
    classes = _compare(docs, firsts, candidates, meeting, common, similarity)
    first = signed.select("doc_id", "words").join(firsts.select("words", "first"), "words", "left")
    return (first.join(classes, F.col("first") == F.col("node"), "left")
            .groupBy("doc_id").agg(F.min(F.coalesce("root", "first", "doc_id")).alias("class_id")))


def _compare(docs: DataFrame, firsts: DataFrame, candidates: DataFrame, meeting: DataFrame,
             common: Common, similarity: float) -> DataFrame:
    """``node, root`` of texts that are truly alike, from candidate components.

    ``meeting`` has the texts (``first``) that agree on a ``band`` with ``n`` texts.
    """
    members = candidates.union(candidates.select("root", "root").distinct()).join(
        firsts.select(F.col("first").alias("node"), "size"), "node")
    weight = members.groupBy("root").agg(F.sum("size").alias("total"))
    blocks = F.ceil(F.col("total") / GROUP_SHINGLES).cast("int")
    members = members.join(weight, "root").select(
        F.col("node").alias("doc_id"), "root", "size", blocks.alias("blocks"),
        F.pmod(F.xxhash64("node"), blocks).cast("int").alias("block"))
    held = materialize(texts(docs).join(members, "doc_id").groupBy("doc_id").agg(
        F.first("text").alias("text"), F.first("root").alias("root"), F.first("size").alias("size"),
        F.first("blocks").alias("blocks"), F.first("block").alias("block")))
    verify = _verifier(common, similarity)
    split = held.filter("blocks > 1")
    if not split.head(1):
        links = materialize(held.groupBy("root", "block").applyInArrow(verify, LINKS))
        return links.filter("node != root")
    meeting = meeting.withColumnRenamed("first", "doc_id")
    placed = held.select("doc_id", "text", "root", "block").union(_hubs(split, meeting))
    links = materialize(placed.groupBy("root", "block").applyInArrow(verify, LINKS))
    apart = _still_apart(split, meeting, connected(links))
    more = apart.join(split.select("doc_id", "text"), "doc_id").groupBy(
        "band", "key", "row", "column").applyInArrow(verify, LINKS)
    return connected(links.union(more))


def _hubs(split: DataFrame, meeting: DataFrame) -> DataFrame:
    """Texts of each split component that agree with most others, for all other blocks.

    Copies of one original are often more like it than like each other; where it
    is in every block, they are in one class at once.
    """
    near = meeting.groupBy("doc_id").agg(F.sum("n").alias("near"))
    hubs = (split.select("doc_id", "root").join(near, "doc_id")
            .groupBy("root", F.pmod(F.xxhash64("doc_id"), F.lit(HUBS)))
            .agg(F.max_by("doc_id", F.struct("near", "doc_id")).alias("doc_id")))
    return (split.join(hubs.select("doc_id"), "doc_id", "left_semi")
            .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
            .filter("other != block").select("doc_id", "text", "root", "other"))


def _still_apart(split: DataFrame, meeting: DataFrame, classes: DataFrame) -> DataFrame:
    """``doc_id, band, key, row, column``: groups in which texts of different classes meet.

    Texts that agree on a band but are not all in one class must be compared,
    save for those of the largest class with each other.  Each text outside it
    meets all others: the texts are dealt out over rows, those outside over
    columns, and each group holds one row and one column.
    """
    classes = classes.select(F.col("node").alias("doc_id"), F.col("root").alias("class"))
    met = materialize(meeting.select("doc_id", "band", "key").join(
        split.select("doc_id", "size").join(classes, "doc_id", "left")
        .withColumn("class", F.coalesce("class", "doc_id")), "doc_id"))
    sizes = met.groupBy("band", "key", "class").agg(
        F.sum("size").alias("size"), F.bit_xor(F.xxhash64("doc_id")).alias("texts"))
    # The same texts often agree on several bands; they need to meet once.
    several = sizes.groupBy("band", "key").agg(
        F.max_by("class", F.struct("size", "class")).alias("largest"),
        F.sum("size").alias("total"), F.max("size").alias("most"),
        F.bit_xor("texts").alias("texts")).filter("total > most").dropDuplicates(["texts", "total"])
    rows = F.ceil(F.col("total") / GROUP_SHINGLES).cast("int")
    columns = F.ceil((F.col("total") - F.col("most")) / GROUP_SHINGLES).cast("int")
    met = met.join(several.select("band", "key", "largest", rows.alias("rows"),
                                  columns.alias("columns")), ["band", "key"]).select(
        "*", F.pmod(F.xxhash64("doc_id"), "rows").cast("int").alias("row"),
        F.pmod(F.xxhash64("doc_id", F.lit(1)), "columns").cast("int").alias("column"))
    by_row = met.select("doc_id", "band", "key", "row",
                        F.explode(F.expr("sequence(0, columns - 1)")).alias("column"))
    by_column = met.filter("class != largest").select(
        "doc_id", "band", "key", F.explode(F.expr("sequence(0, rows - 1)")).alias("row"), "column")
    return by_row.union(by_column).distinct()


LINKS = "node long, root long"


def _verifier(common: Common, similarity: float):
    def verify(group: pa.Table) -> pa.Table:
        ids = group.column("doc_id").to_numpy()
        order = np.argsort(ids)
        column = group.column("text")
        found = [weighted(column[int(i)].as_py(), common) for i in order]
        ids = ids[order]
        return pa.table({"node": ids, "root": ids[alike(found, similarity)]})

    return verify


def alike(found: list[tuple[np.ndarray, np.ndarray]], similarity: float) -> np.ndarray:
    """Each text's first class member.

    A text not yet linked becomes a pivot and is compared with all that share a
    shingle; those whose shingles most texts have come first and link the most.  Two texts linked to different pivots can still be alike only if
    one is within twice the allowed distance of the other's pivot (Jaccard
    distance obeys the triangle inequality); those become pivots as well.
    """
    n = len(found)
    size = np.array([w.sum() for _, w in found])
    owner = np.repeat(np.arange(n), [len(f) for f, _ in found])
    every = np.concatenate([f for f, _ in found])
    order = np.argsort(every, kind="stable")
    every, owner = every[order], owner[order]
    weight = np.concatenate([w for _, w in found])[order]
    starts = np.flatnonzero(np.concatenate([[True], every[1:] != every[:-1]]))
    times = np.diff(np.append(starts, len(every)))
    central = np.bincount(owner, weight * np.repeat(times, times), n) / np.maximum(size, 1e-9)
    parent = np.arange(n)
    linked, pivots = np.zeros(n, bool), np.zeros(n, bool)

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    def compare(p: int) -> np.ndarray:
        mine, w = found[p]
        low, high = np.searchsorted(every, mine), np.searchsorted(every, mine, side="right")
        length = high - low
        at = np.arange(length.sum()) + np.repeat(low - np.cumsum(length) + length, length)
        both = np.bincount(owner[at], np.minimum(weight[at], np.repeat(w, length)), n)
        likeness = both / (size + size[p] - both)
        pivots[p] = True
        for q in np.flatnonzero(likeness >= similarity - 1e-6):
            linked[q] = True
            a, b = sorted((root(p), root(int(q))))
            parent[b] = a
        return np.flatnonzero((likeness >= 2 * similarity - 1 - 1e-6)
                              & (likeness < similarity - 1e-6))

    near = []
    for p in np.argsort(-central, kind="stable").tolist():
        if not linked[p]:
            close = compare(p)
            if len(close):
                near.append((p, close))
    for p, close in near:
        for q in close.tolist():
            if not pivots[q] and root(p) != root(q):
                compare(q)
    return np.array([root(i) for i in range(n)])


def keep_first(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """One document of each near-duplicate class, that of the least id, all columns kept.

    Of rows with the same ``doc_id`` one stays; rows without one all stay.
    """
    first = near_duplicates(docs, similarity).filter("doc_id = class_id").select("doc_id")
    kept = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.select(docs.columns).union(docs.filter("doc_id is null"))

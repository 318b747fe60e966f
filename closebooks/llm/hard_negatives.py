"""Hard negatives for contrastive training: unlike rows that score almost like a match.

Components become integers, so scores are exact and ties are real ties.  Their
matrices are multiplied modulo several small primes in single precision, where
every sum stays below 2**24 and is therefore exact; the Chinese remainder theorem
gives back the signed scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebooks.llm.blocks import compare_blocks, matrix
from closebooks.session import materialize

#: Anchors that a task holds, and rows at most that it compares with them.
ANCHOR_BLOCK, ROW_BLOCK = 50_000, 4_000_000
#: Scores computed at once.
AT_ONCE = 4_000_000


def small_primes(dims: int, bound: float) -> list[int]:
    """Primes whose products of ``dims`` residues stay exact in single precision, as
    many as tell all integers up to ``bound`` in size apart."""
    most = 2 * int((2 ** 24 / max(dims, 1)) ** 0.5) + 1
    chosen, product = [], 1
    for n in range(most, 2, -1):
        if product > 2 * bound + 1:
            break
        if all(n % f for f in range(2, int(n ** 0.5) + 1)):
            chosen.append(n)
            product *= n
    if product <= 2 * bound + 1 or bound >= 2 ** 55:
        raise ValueError("scores do not fit 64-bit integers")
    return chosen


def centred(values: np.ndarray, prime: int) -> np.ndarray:
    """Remainders from ``-(prime - 1) / 2`` to ``(prime - 1) / 2``."""
    return values - prime * np.rint(values / prime)


def residues(whole: np.ndarray, primes: list[int]) -> list[np.ndarray]:
    """A matrix of integers modulo each prime, in single precision."""
    return [centred(np.fmod(whole, p), p).astype(np.float32) for p in primes]


def exact_products(left: list[np.ndarray], right: list[np.ndarray],
                   primes: list[int]) -> np.ndarray:
    """Inner products of all rows of two matrices, given by their residues."""
    digits: list[np.ndarray] = []
    total, radix = np.int64(0), 1
    for prime, a, b in zip(primes, left, right):
        rest, known = (a @ b.T).astype(np.float64), 1
        for p, digit in zip(primes, digits):
            rest -= digit * centred(np.float64(known), prime)
            known = known * p % prime
        digits.append(centred(centred(rest, prime) * pow(radix, -1, prime), prime))
        total = total + digits[-1].astype(np.int64) * np.int64(radix)
        radix *= prime
    return total


def highest(scores: np.ndarray, fits: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of each row's ``k`` highest fitting scores; ties go to the left."""
    lowest = np.iinfo(np.int64).min
    scores = np.where(fits, scores, lowest)
    if scores.shape[1] <= k:
        return np.nonzero(fits)
    least = np.partition(scores, -k, axis=1)[:, -k, None]
    over = scores > least
    level = (scores == least) & (scores > lowest)
    level &= np.cumsum(level, axis=1) <= k - over.sum(axis=1, keepdims=True)
    return np.nonzero(over | level)


def best(found: np.ndarray, k: int) -> np.ndarray:
    """The first ``k`` of each query's columns (query, score, id), best first."""
    found = found[:, np.lexsort((found[2], -found[1], found[0]))]
    starts = np.searchsorted(found[0], found[0])
    return found[:, np.arange(found.shape[1]) - starts < k]


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   low: int = 50, high: int = 95, scale: int = 256) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id, embedding, label``; ``is_anchor`` is a condition on
    ``vec_id``.  A component x counts as floor(scale * x), and a score is the
    inner product with the anchor.  An anchor's positives are its highest
    scoring other rows of the same label.  For each, the highest scoring rows of
    other labels between ``low`` and ``high`` percent of its score are returned.
    Ties go to the smaller id.

    Rows with a null id, label, vector or component, with a component that is not
    finite, or with fewer components than others take no part.  Of rows that
    share an id, the one with the least label and vector counts.  An anchor
    without positives or negatives has no rows.

    All anchors meet all rows, in blocks.  A task holds one block of anchors while
    rows pass by, and hands on only the best of each anchor.
    """
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = materialize(
        vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull()
                       & F.col("embedding").isNotNull() & fine)
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(F.struct(F.col("label").cast("long").alias("label"), "embedding")).alias("r"))
        .select("vec_id", "r.label", "r.embedding",
                F.coalesce(is_anchor, F.lit(False)).alias("anchor")))
    square = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + F.pow(
        F.abs(x.cast("double") * scale) + 1, F.lit(2.0)))
    facts = rows.agg(F.count("*").alias("rows"), F.count_if("anchor").alias("anchors"),
                     F.max(F.size("embedding")).alias("dims"), F.max(square).alias("bound")).first()
    rows = rows.filter(F.size("embedding") == (facts["dims"] or 0))
    search = _Search(facts, scale, rows)

    found = search.best(rows.filter("anchor").withColumn("matches", F.array().cast("array<long>")),
                        positives)
    first = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    matches = materialize(found.withColumn("rank", F.row_number().over(first))
                          .filter(F.col("rank") <= positives)
                          .select("anchor_id", (F.col("rank") - 1).alias("match"),
                                  F.col("vec_id").alias("positive_id"),
                                  F.col("score").alias("positive_score")))
    scores = matches.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.transform(
        F.sort_array(F.collect_list(F.struct("match", "positive_score"))),
        lambda m: m["positive_score"]).alias("matches"))

    found = search.best(rows.filter("anchor").join(scores, "vec_id"), negatives, (low, high))
    first = Window.partitionBy("anchor_id", "match").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(first)).filter(F.col("rank") <= negatives)
            .join(matches, ["anchor_id", "match"])
            .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"),
                    "positive_score", F.col("score").alias("negative_score")))


class _Search:
    """Deals anchors and rows out over blocks and finds each anchor's best rows."""

    def __init__(self, facts, scale: int, rows: DataFrame):
        tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        self.rows, self.scale = rows, scale
        self.primes = small_primes(facts["dims"] or 1, facts["bound"] or 1.0)
        self.anchor_blocks = -(-facts["anchors"] // ANCHOR_BLOCK) or 1
        self.row_blocks = max(-(-facts["rows"] // ROW_BLOCK), -(-tasks // self.anchor_blocks))

    def best(self, anchors: DataFrame, k: int, share: tuple[int, int] | None = None) -> DataFrame:
        """``anchor_id, match, vec_id, score``: candidates for each anchor's ``k`` best rows.

        Without ``share`` these have the anchor's label.  With it they have another
        label, and for each of the anchor's ``matches`` a score within these percent.
        """
        columns = ["vec_id", "label", "embedding", "matches", "anchors", "others"]
        own = F.pmod(F.xxhash64("vec_id"), F.lit(self.anchor_blocks)).cast("int")
        held = anchors.withColumns({"anchors": own, "others": F.explode(F.sequence(
            F.lit(0), F.lit(self.row_blocks - 1)))}).select(columns)
        own = F.pmod(F.xxhash64("vec_id"), F.lit(self.row_blocks)).cast("int")
        passing = self.rows.withColumns({
            "others": own, "matches": F.array().cast("array<long>"),
            "anchors": F.explode(F.sequence(F.lit(0), F.lit(self.anchor_blocks - 1)))}).select(columns)
        primes, scale = self.primes, self.scale

        def coded(part: pa.Table | pa.RecordBatch) -> list[np.ndarray]:
            return residues(np.floor(matrix(part.column("embedding")) * scale), primes)

        def compare(_, held: pa.Table, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            anchors, (ids, labels) = coded(held), (held.column(c).to_numpy()
                                                   for c in ("vec_id", "label"))
            windows = [(None, None)]
            if share:
                lists = held.column("matches").to_pylist()
                scores = np.array([m + [-1] * (max(map(len, lists)) - len(m)) for m in lists])
                # A negative score has no room between its two percentages.
                windows = [(-(-share[0] * s // 100), share[1] * s // 100) for s in scores.T]
            state = np.empty((3, 0), np.int64)
            for b in batches:
                b = b.sort_by("vec_id")
                others, (other_ids, other_labels) = coded(b), (b.column(c).to_numpy()
                                                               for c in ("vec_id", "label"))
                new, step = [state], max(1, AT_ONCE // len(b))
                for start in range(0, len(ids), step):
                    some = slice(start, start + step)
                    scores = exact_products([a[some] for a in anchors], others, primes)
                    alike = labels[some, None] == other_labels
                    fits = ~alike if share else alike & (ids[some, None] != other_ids)
                    for match, (floor, ceiling) in enumerate(windows):
                        within = fits if floor is None else (
                            fits & (scores >= floor[some, None]) & (scores <= ceiling[some, None]))
                        row, column = highest(scores, within, k)
                        new.append(np.array([(start + row) * len(windows) + match,
                                             scores[row, column], other_ids[column]]))
                state = best(np.concatenate(new, axis=1), k)
            for query, score, vec_id in state.T.tolist():
                yield int(ids[query // len(windows)]), query % len(windows), vec_id, score

        both = (held.withColumn("passing", F.lit(False))
                .unionByName(passing.withColumn("passing", F.lit(True))))
        return compare_blocks(both, ["anchors", "others"], compare,
                              "anchor_id long, match int, vec_id long, score long")

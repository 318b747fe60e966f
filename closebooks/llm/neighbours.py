"""Nearest vectors by cosine through a hierarchical k-means tree.

A tree fitted on a bounded sample splits space into leaves.  Every row is filed
under its leaf.  A query walks the tree best bin first: a priority queue holds
the branches not taken, nearest centre first, and yields leaves in order.  How
many leaves a query visits is calibrated: a few queries are also answered by
brute force, and visits widen until enough true neighbours are found.  Where
those leaves hold too few rows, a query goes on to further ones.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebooks.llm.frames import as_batch, hashed_sample, map_rows
from closebooks.session import materialize

FOUND = "query_id long, vec_id long, score double"


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, in double precision."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, vector`` of rows that have a direction: no null, no null or
    non-finite component, not all zero."""
    v = F.col("embedding").cast("array<double>")
    fine = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.filter(F.col("embedding").isNotNull() & fine & F.exists(v, lambda x: x != 0))
            .select("vec_id", v.alias("vector")))


def first_copies(rows: DataFrame, ids: int) -> DataFrame:
    """The rows without copies of a vector beyond its ``ids`` smallest ``vec_id``.

    Equal vectors are equally near to everything and ties go to smaller ids, so
    ``k`` nearest rows never need more than the first ``k + 1``.  Each task drops
    its own surplus before the exchange.
    """
    copies = Window.partitionBy("vector").orderBy("vec_id")
    return (rows.withColumn("copy", F.dense_rank().over(copies)).filter(F.col("copy") <= ids)
            .drop("copy"))


class KMeansTree:
    """Centres of a tree whose every inner node has up to ``branches`` children."""

    def __init__(self, sample: np.ndarray, branches: int, leaf_size: float):
        self.children: list[tuple[np.ndarray, list[int]]] = []
        self.leaves = 0
        self.rng = np.random.default_rng(3)
        self.root = self._grow(sample, branches, max(leaf_size, 1))

    def _grow(self, points: np.ndarray, branches: int, leaf_size: float) -> int:
        """Number of the node over these points; leaves count down from -1."""
        if len(points) > leaf_size:
            centres = self._centres(points, branches)
            nearest = (points @ centres.T).argmax(axis=1)
            parts = [points[nearest == i] for i in range(len(centres))]
            if max(map(len, parts)) < len(points):
                below = [self._grow(p, branches, leaf_size) for p in parts]
                self.children.append((centres, below))
                return len(self.children) - 1
        self.leaves += 1
        return -self.leaves

    def _centres(self, points: np.ndarray, branches: int) -> np.ndarray:
        centres = points[self.rng.choice(len(points), min(branches, len(points)), False)]
        for _ in range(6):
            nearest = (points @ centres.T).argmax(axis=1)
            sums = np.zeros_like(centres)
            np.add.at(sums, nearest, points)
            lengths = np.linalg.norm(sums, axis=1, keepdims=True)
            centres = np.where(lengths > 1e-9, sums / np.maximum(lengths, 1e-9), centres)
        return np.unique(centres, axis=0)

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """The leaf each point falls into."""
        node = np.full(len(points), self.root)
        while (node >= 0).any():
            for n in np.unique(node[node >= 0]):
                at = np.flatnonzero(node == n)
                centres, below = self.children[n]
                node[at] = np.array(below)[(points[at] @ centres.T).argmax(axis=1)]
        return -node - 1

    def leaves_near(self, point: np.ndarray) -> Iterator[int]:
        """All leaves, best bin first."""
        queue = [(0.0, self.root)]
        while queue:
            _, node = heapq.heappop(queue)
            if node < 0:
                yield -node - 1
            else:
                centres, below = self.children[node]
                for distance, child in zip((-(centres @ point)).tolist(), below):
                    heapq.heappush(queue, (distance, child))


def nearest(vectors: DataFrame, is_query, k: int = 5, recall: float = 0.97,
            sample: int = 20_000, leaf_rows: int = 2000, calibration: int = 100,
            block_rows: int = 4000) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest rows to each query row.

    ``is_query`` is a condition on ``vec_id``.  Candidates are all other rows;
    equal cosines go to the smaller ``vec_id``; with fewer than ``k`` candidates
    all are returned.  Null, zero and non-finite vectors take no part; without
    queries or rows the result is empty.

    The tree sees ``sample`` rows, drawn by a hash; its leaves aim at
    ``leaf_rows`` rows each, but never less than four sample rows.  Leaves of
    more than ``block_rows`` rows are dealt out over several blocks that each
    return their best ``k``.  Of many copies of one vector only those that can be
    among the nearest are filed.
    """
    rows = usable(vectors)
    drawn = hashed_sample(rows, "vec_id", sample).collect()
    total = rows.count()
    if not drawn:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, "
                                                     "score double")
    points = unit(np.array([r["vector"] for r in drawn]))
    tree = KMeansTree(points, 8, max(4, leaf_rows * len(points) / total))

    def filed(batch: Iterator[tuple]) -> Iterator[tuple]:
        held = []
        for row in batch:
            held.append(row)
            if len(held) == 2000:
                yield from _with_leaf(held, tree)
                held = []
        if held:
            yield from _with_leaf(held, tree)

    index = materialize(map_rows(first_copies(rows, k + 1), filed,
                                 "vec_id long, leaf int, vector array<double>"))
    sizes = {r["leaf"]: r["n"] for r in index.groupBy("leaf").agg(F.count("*").alias("n")).collect()}
    queries = rows.filter(is_query)
    visits = _calibrate(queries, index, tree, set(sizes), k, recall, calibration)
    return _search(queries, index, tree, sizes, block_rows, k, visits)


def _with_leaf(rows: list[tuple], tree: KMeansTree) -> Iterator[tuple]:
    leaves = tree.leaf_of(unit(np.array([v for _, v in rows])))
    return ((i, int(leaf), v) for (i, v), leaf in zip(rows, leaves))


def _calibrate(queries: DataFrame, index: DataFrame, tree: KMeansTree, filled: set[int],
               k: int, recall: float, calibration: int) -> int:
    """Leaves to visit so that a sample of queries finds ``recall`` of its true neighbours."""
    tried = hashed_sample(queries, "vec_id", calibration, seed=1).collect()
    if not tried:
        return 1
    ids = np.array([r["vec_id"] for r in tried])
    points = unit(np.array([r["vector"] for r in tried]))

    def best(batch: Iterator[tuple]) -> Iterator[tuple]:
        kept: list[list] = [[] for _ in ids]
        held = []
        for row in batch:
            held.append(row)
            if len(held) == 4000:
                _keep_best(kept, held, ids, points, k)
                held = []
        if held:
            _keep_best(kept, held, ids, points, k)
        for query, rows in enumerate(kept):
            yield from ((query, score, vec_id, leaf) for score, vec_id, leaf in rows)

    found = map_rows(index, best, "query int, score double, vec_id long, leaf int")
    first = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    true = (found.withColumn("rank", F.row_number().over(first)).filter(F.col("rank") <= k)
            .collect())
    order = [{leaf: i for i, leaf in enumerate(x for x in tree.leaves_near(p) if x in filled)}
             for p in points]
    needed = sorted(order[r["query"]][r["leaf"]] + 1 for r in true)
    return needed[int(np.ceil(recall * len(needed))) - 1] if needed else 1


def _keep_best(kept: list[list], rows: list[tuple], ids: np.ndarray, points: np.ndarray,
               k: int) -> None:
    """Merge a block of index rows into each query's ``k`` best so far."""
    vec_ids = np.array([r[0] for r in rows])
    scores = points @ unit(np.array([r[2] for r in rows])).T
    scores[ids[:, None] == vec_ids[None, :]] = -np.inf
    for q, row in enumerate(scores):
        for i in _top(row, vec_ids, k):
            kept[q].append((float(row[i]), int(vec_ids[i]), rows[i][1]))
        kept[q] = sorted(kept[q], key=lambda r: (-r[0], r[1]))[:k]


def _top(scores: np.ndarray, vec_ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` largest finite scores, ties to smaller ids.

    Matrix products give equal vectors scores that may differ in the last bits;
    without those bits they tie.
    """
    scores = np.round(scores, 13)
    if len(scores) > k:
        least = np.partition(scores, -k)[-k]
        at = np.flatnonzero(scores >= least)
    else:
        at = np.arange(len(scores))
    at = at[np.isfinite(scores[at])]
    return at[np.lexsort((vec_ids[at], -scores[at]))][:k]


def _search(queries: DataFrame, index: DataFrame, tree: KMeansTree, sizes: dict[int, int],
            block_rows: int, k: int, visits: int) -> DataFrame:
    """Each query's best rows from at least ``visits`` leaves and ``k`` candidates."""
    blocks = {leaf: -(-n // block_rows) for leaf, n in sizes.items()}
    # Rows with the query's own id are no candidates.
    own = queries.groupBy("vec_id").agg(F.count("*").alias("own"))
    queries = queries.join(own, "vec_id").select("vec_id", "own", "vector")

    def visiting(batch: Iterator[tuple]) -> Iterator[tuple]:
        for vec_id, own, vector in batch:
            seen, rows = 0, -own
            for leaf in tree.leaves_near(unit(np.array([vector]))[0]):
                if leaf in blocks:
                    yield from ((leaf, b, vec_id, vector) for b in range(blocks[leaf]))
                    seen += 1
                    rows += sizes[leaf]
                    if seen >= visits and rows >= k:
                        break

    def dealt(batch: Iterator[tuple]) -> Iterator[tuple]:
        for vec_id, leaf, vector in batch:
            yield leaf, vec_id * 0x9E3779B1 % (1 << 32) % blocks[leaf], vec_id, vector

    filed = "leaf int, block int, vec_id long, vector array<double>"
    asked = map_rows(queries, visiting, filed).groupBy("leaf", "block")
    held = map_rows(index, dealt, filed).groupBy("leaf", "block")
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return schema.empty_table()
        ids, vec_ids = (t.column("vec_id").to_numpy() for t in (left, right))
        theirs, out = unit(_matrix(right)), []
        for first in range(0, len(ids), 500):
            some = ids[first:first + 500]
            mine = unit(_matrix(left.slice(first, 500)))
            scores = mine @ theirs.T
            scores[some[:, None] == vec_ids[None, :]] = -np.inf
            out += [(int(q), int(vec_ids[i]), float((vector * theirs[i]).sum()))
                    for q, vector, row in zip(some, mine, scores)
                    for i in _top(row, vec_ids, k)]
        return pa.Table.from_batches([as_batch(out, schema)]) if out else schema.empty_table()

    found = asked.cogroup(held).applyInArrow(compare, FOUND)
    first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(first)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _matrix(rows: pa.Table) -> np.ndarray:
    column = rows.column("vector").combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)

"""Link vectors of high cosine: an exact join by the pigeonhole principle.

Unit vectors whose cosine reaches a limit lie within a squared distance of each
other.  Rotated vectors are split into a few blocks of coordinates, and every
block gets a share of that distance in proportion to its spread.  A pair that is
close as a whole is within the share in at least one block, so joining each block
by its share alone finds every pair.  The pairs found are then compared as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebooks.llm.blocks import compare_blocks, matrix
from closebooks.llm.components import connected
from closebooks.llm.frames import hashed_sample
from closebooks.llm.neighbours import unit
from closebooks.session import materialize

#: Allows for rounding where a distance only preselects pairs.
SLACK = 1e-5
#: Distances computed at once, and pairs compared as a whole at once.
AT_ONCE, PAIRS = 4_000_000, 50_000


class Cells:
    """Boxes that split one block's coordinates at medians of a sample."""

    def __init__(self, sample: np.ndarray, most: float):
        self.splits: list[tuple[int, float, int, int]] = []
        self.count = 0
        self.root = self._grow(sample, most)

    def _grow(self, points: np.ndarray, most: float) -> int:
        """Number of the split over these points; cells count down from -1."""
        if len(points) > most:
            column = int(points.var(axis=0).argmax())
            at = float(np.median(points[:, column]))
            over = points[:, column] > at
            if over.any():
                below, above = self._grow(points[~over], most), self._grow(points[over], most)
                self.splits.append((column, at, below, above))
                return len(self.splits) - 1
        self.count += 1
        return -self.count

    def within(self, points: np.ndarray, squared: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(point, cell, whether the point lies in it) for all cells within reach."""
        found = []
        waiting = [(self.root, np.arange(len(points)), np.zeros(points.shape),
                    np.ones(len(points), bool))]
        while waiting:
            node, at, gaps, inside = waiting.pop()
            if node < 0:
                found.append((at, np.full(len(at), -node - 1), inside))
                continue
            column, split, below, above = self.splits[node]
            distance = points[at, column] - split
            for child, here in ((below, distance <= 0), (above, distance > 0)):
                moved = gaps.copy()
                moved[~here, column] = np.abs(distance[~here])
                near = (moved ** 2).sum(axis=1) <= squared
                waiting.append((child, at[near], moved[near], (inside & here)[near]))
        return tuple(np.concatenate(x) for x in zip(*found))


class Subspaces:
    """A rotation, its blocks of coordinates, and each block's share and cells."""

    def __init__(self, sample: np.ndarray, squared: float, blocks: int, most: float):
        spread, axes = np.linalg.eigh(sample.T @ sample / len(sample))
        dims = len(spread)
        blocks = min(blocks, dims)
        # Strong directions are dealt out, so that every block tells vectors apart.
        order = np.concatenate([np.arange(dims)[::-1][b::blocks] for b in range(blocks)])
        self.axes, spread = axes[:, order], spread[order].clip(0)
        self.starts = np.cumsum([0] + [len(range(b, dims, blocks)) for b in range(blocks - 1)])
        self.ends = [*self.starts[1:], dims]
        self.shares = squared * np.add.reduceat(spread, self.starts) / spread.sum()
        turned = sample @ self.axes
        self.cells = [Cells(turned[:, a:b], most) for a, b in zip(self.starts, self.ends)]

    def places(self, turned: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """(block, point, cell, whether the point lies in it) for all cells within reach."""
        for b, (start, end) in enumerate(zip(self.starts, self.ends)):
            at, cell, inside = self.cells[b].within(turned[:, start:end], self.shares[b] + SLACK)
            yield np.full(len(at), b), at, cell, inside

    def pairs(self, left: np.ndarray, right: np.ndarray, block: int,
              least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Linked rows of two matrices that no earlier block brings together."""
        part = slice(self.starts[block], self.ends[block])
        a, b = left[:, part].astype(np.float32), right[:, part].astype(np.float32)
        reach = self.shares[block] + SLACK - (b * b).sum(axis=1)
        step = max(1, AT_ONCE // max(1, len(b)))
        for start in range(0, len(a), step):
            some = a[start:start + step]
            near = (some * some).sum(axis=1)[:, None] - 2 * (some @ b.T) <= reach
            rows, columns = np.nonzero(near)
            for first in range(0, len(rows), PAIRS):
                i, j = rows[first:first + PAIRS] + start, columns[first:first + PAIRS]
                gaps = np.add.reduceat((left[i] - right[j]) ** 2, self.starts, axis=1)
                within = gaps <= self.shares
                linked = (within[:, block] & ~within[:, :block].any(axis=1)
                          & ((left[i] * right[j]).sum(axis=1) >= least))
                yield i[linked], j[linked]


def similar_vectors(vectors: DataFrame, least: float = 0.95, blocks: int = 4,
                    sample: int = 20_000, cell_rows: int = 4000) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vec_id, embedding``.

    Two vectors are linked if their cosine, in double precision, is at least
    ``least``.  ``n_links`` counts the vectors linked with this one,
    ``component_id`` is the smallest id reachable through links, and ``kept``
    marks the row that has it.  Rows without an id, and vectors that are null,
    all zero, shorter than others, or hold a null or non-finite component, link
    with nothing.  Rows that share an id are vectors of one component, which
    share their number of links.

    Equal vectors are compared once.  A ``sample`` sets the rotation and the
    cells, which aim at ``cell_rows`` rows each; larger cells are dealt out over
    several tasks.  No pair leaves a task: it passes on a count and one link per
    vector.  Where vectors are spread evenly in all directions, most cells are
    within reach and the work grows almost with the square of their number.
    """
    parts = F.col("embedding").cast("array<double>")
    size = vectors.agg(F.max(F.size("embedding"))).first()[0] or 0
    fine = F.coalesce(
        F.col("vec_id").isNotNull() & (F.size(parts) == size)
        & F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists(parts, lambda x: x != 0), F.lit(False))
    alone = vectors.filter(~fine).select(F.col("vec_id").cast("long").alias("vec_id"),
                                         F.lit(0).cast("long").alias("n_links"),
                                         F.col("vec_id").cast("long").alias("component_id"),
                                         F.lit(True).alias("kept"))

    keyed = vectors.filter(fine).select(F.col("vec_id").cast("long").alias("vec_id"), parts.alias("vector"),
                                        F.xxhash64(parts).alias("h"), F.hash(parts).alias("g"))
    copies = (keyed.groupBy("h", "g").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
              .filter("copies > 1"))
    rows = materialize(keyed.join(copies, ["h", "g"], "left").select(
        "vec_id", F.coalesce("first", "vec_id").alias("node"),
        F.coalesce("copies", F.lit(1)).alias("copies"), "vector"))
    once = rows.filter("vec_id = node")
    nodes = (once.filter("copies = 1").unionByName(once.filter("copies > 1").dropDuplicates(["node", "vector"]))
             .select("node", "copies", "vector"))
    total = nodes.count()
    drawn = hashed_sample(nodes, "node", sample).collect()
    if not drawn:
        return alone
    points = unit(np.array([r["vector"] for r in drawn]))
    spaces = Subspaces(points, 2 - 2 * least + 1e-9, blocks, max(8, cell_rows * len(points) / total))

    edges = materialize(_links(nodes, spaces, least, cell_rows))
    counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
    roots = connected(edges.filter("node != root").select("node", "root"))
    found = rows.join(counts.join(roots, "node", "full"), "node", "left")
    component = F.coalesce("root", "node")
    return found.select(
        "vec_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        component.alias("component_id"), (F.col("vec_id") == component).alias("kept")).unionByName(alone)


def _links(nodes: DataFrame, spaces: Subspaces, least: float, cell_rows: int) -> DataFrame:
    """``node, links, root``: links that a task found for a node, and a node linked to it."""
    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for b in batches:
            for start in range(0, len(b), 2000):
                part = b.slice(start, 2000)
                turned = unit(matrix(part.column("vector"))) @ spaces.axes
                for places in spaces.places(turned):
                    yield part, turned, *places

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, block, _, cell, inside in placed(batches):
            yield pa.record_batch({"block": block[inside].astype(np.int32),
                                   "cell": cell[inside].astype(np.int32)})

    held = nodes.mapInArrow(counted, "block int, cell int").groupBy("block", "cell").count().collect()
    shares = {(r["block"], r["cell"]): -(-r["count"] // cell_rows) for r in held}

    def filed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every vector in its own cell, and again where it meets rows of later cells."""
        for part, turned, block, at, cell, inside in placed(batches):
            ids = part.column("node").to_numpy()
            own = np.empty(len(part), np.int64)
            own[at[inside]] = cell[inside]
            split = np.array([shares.get(key, 0) for key in zip(block.tolist(), cell.tolist())])
            mine = (ids[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)
                    ).astype(np.int64) % np.maximum(split, 1)
            for share in range(split.max(initial=0)):
                meets = (share < split) & np.where(inside, share >= mine, cell > own[at])
                rows = at[meets]
                taken = part.take(pa.array(rows))
                yield pa.record_batch({
                    "block": block[meets].astype(np.int32), "cell": cell[meets].astype(np.int32),
                    "share": np.full(len(rows), share, np.int32),
                    "passing": ~inside[meets] | (share != mine[meets]),
                    "node": taken.column("node"), "copies": taken.column("copies"),
                    "vector": pa.ListArray.from_arrays(
                        np.arange(0, turned.shape[1] * len(rows) + 1, turned.shape[1], dtype=np.int32),
                        turned[rows].ravel())})

    everywhere = nodes.mapInArrow(filed, "block int, cell int, share int, passing boolean, "
                                         "node long, copies long, vector array<double>")

    def compare(key: tuple, held: pa.Table, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        ids, copies = (held.column(c).to_numpy() for c in ("node", "copies"))
        mine = matrix(held.column("vector"))
        links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for a, b in spaces.pairs(mine, mine, key[0], least):
            a, b = a[a < b], b[a < b]
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
            everyone = np.arange(len(ids))
            _join(root, np.concatenate([a, b, everyone]), np.concatenate([b, a, everyone]))
        for batch in batches:
            other_ids, other_copies = (batch.column(c).to_numpy() for c in ("node", "copies"))
            other_links = np.zeros(len(other_ids), np.int64)
            linked = np.zeros(len(other_ids), np.int64)
            for a, b in spaces.pairs(mine, matrix(batch.column("vector")), key[0], least):
                np.add.at(links, a, other_copies[b])
                np.add.at(other_links, b, copies[a])
                _join(root, a, b)
                linked[b] = a
            for b in np.flatnonzero(other_links).tolist():
                yield int(other_ids[b]), int(other_links[b]), int(ids[linked[b]])
        for a in np.flatnonzero(links).tolist():
            yield int(ids[a]), int(links[a]), int(ids[root[a]])

    return compare_blocks(everywhere, ["block", "cell", "share"], compare,
                          "node long, links long, root long")


def _join(root: np.ndarray, held: np.ndarray, other: np.ndarray) -> None:
    """Give held rows that are linked to one other row the same root."""
    while len(other):
        least = np.full(other.max() + 1, len(root))
        np.minimum.at(least, other, root[held])
        if (least[other] == root[held]).all():
            break
        np.minimum.at(root, root[held], least[other])
        while (root[root] != root).any():
            root[:] = root[root]

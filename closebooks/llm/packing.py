"""Pack documents into training sequences of a fixed number of tokens.

Only the histogram of piece lengths reaches the driver (at most one entry per
length up to the sequence size).  Lengths are placed longest first, each into
the packs with the most room, and equal packs are kept as one pattern with a
count.  Documents find their place by their rank among pieces of equal length.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebooks.llm.frames import map_texts
from closebooks.llm.tokens import word_encoder
from closebooks.session import materialize

END_ID = 1
PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "part int, nth long")


def cut_pieces(docs: DataFrame, size: int = 2048, end_id: int = END_ID,
               vocabulary: str | None = None) -> DataFrame:
    """Encode every document, add ``end_id``, and cut it into pieces of at most ``size``.

    ``nth`` numbers a task's pieces of equal length, ``part`` names the task.
    """
    end = np.array([end_id], "<u4").tobytes()

    def pieces(rows: Iterator[tuple]) -> Iterator[tuple]:
        encoder, part, seen = word_encoder(vocabulary), TaskContext.get().partitionId(), {}
        for doc_id, text in rows:
            ids = encoder.encode(text) + end
            total = len(ids) // 4
            for start in range(0, total, size):
                piece = ids[4 * start:4 * (start + size)]
                length = len(piece) // 4
                nth = seen[length] = seen.get(length, -1) + 1
                yield doc_id, start, length, zlib.crc32(piece), total, part, nth

    return map_texts(docs, pieces, PIECES)


def pack_patterns(histogram: dict[int, int], size: int) -> list[tuple[int, list[int]]]:
    """Patterns (count, lengths) that hold every length as often as it occurs.

    Longest first; each length goes to the packs with the most room left, and
    opens new packs when it fits in none.  A pattern is split when only some of
    its packs take a length, so there are at most two new patterns per length.
    """
    room: list[tuple[int, int, int, list[int]]] = []  # (-room, order, count, lengths)
    order = 0
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            if room and -room[0][0] >= length:
                free, _, count, lengths = heapq.heappop(room)
                used = min(count, left)
                if count > used:
                    order += 1
                    heapq.heappush(room, (free, order, count - used, lengths))
            else:
                free, used, lengths = -size, left, []
            order += 1
            heapq.heappush(room, (free + length, order, used, [*lengths, length]))
            left -= used
    return [(count, lengths) for _, _, count, lengths in sorted(room, key=lambda p: p[1])]


def places(patterns: list[tuple[int, list[int]]]) -> np.ndarray:
    """Rows (length, first rank, first sequence, offset), by length and rank."""
    ranks: dict[int, int] = {}
    out, sequence = [], 0
    for count, lengths in patterns:
        offset = 0
        for length in lengths:
            first = ranks.get(length, 0)
            out.append((length, first, sequence, offset))
            ranks[length] = first + count
            offset += length
        sequence += count
    return np.array(sorted(out), np.int64).reshape(-1, 4)


def pack(docs: DataFrame, size: int = 2048, end_id: int = END_ID,
         vocabulary: str | None = None) -> DataFrame:
    """Place each piece of every document in a sequence.

    Returns ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id,
    offset``.  Null and empty texts are one piece holding only ``end_id``;
    repeated rows are packed each time; an empty table gives no rows.
    """
    pieces = materialize(cut_pieces(docs, size, end_id, vocabulary))
    per_part = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1)
    bases = per_part.select("part", "length", "n",
                            F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    counts = {r["length"]: r["n"]
              for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    table = places(pack_patterns(counts, size))
    ranked = (pieces.join(bases.drop("n"), ["part", "length"])
              .select("doc_id", "start", "length", "ids_crc32", "doc_tokens",
                      (F.col("base") + F.col("nth")).alias("rank")))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = (table[:, 0] << 48) + table[:, 1]
        for b in batches:
            length, rank = b.column("length").to_numpy(), b.column("rank").to_numpy()
            at = np.searchsorted(keys, (length << 48) + rank, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [*b.columns[:5], pa.array(table[at, 2] + rank - table[at, 1]),
                 pa.array(table[at, 3])],
                names=["doc_id", "start", "length", "ids_crc32", "doc_tokens",
                       "sequence_id", "offset"])

    return ranked.mapInArrow(placed, "doc_id long, start long, length long, ids_crc32 long, "
                                     "doc_tokens long, sequence_id long, offset long")

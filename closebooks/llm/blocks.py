"""Compare groups of rows block by block inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from closebooks.llm.frames import as_batch

Compare = Callable[[tuple, pa.Table, Iterator[pa.RecordBatch]], Iterator[tuple]]


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Equally long lists as the rows of a matrix in double precision."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def compare_blocks(rows: DataFrame, keys: list[str], compare: Compare, schema: str) -> DataFrame:
    """``compare(key, held rows, batches of passing rows)`` for every key with held rows.

    ``keys`` are integers; the column ``passing`` tells the two kinds of rows apart.
    A task holds one key's held rows, whose number the caller bounds.
    """
    order = [*keys, "passing"]
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for b in batches:
            codes = np.array([b.column(k).to_numpy(zero_copy_only=False) for k in order])
            ends = np.flatnonzero((codes[:, 1:] != codes[:, :-1]).any(axis=0)) + 1
            for start, end in pairwise([0, *ends.tolist(), b.num_rows]):
                if end > start:
                    *key, late = codes[:, start].tolist()
                    yield tuple(key), late, b.slice(start, end - start)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for key, parts in groupby(runs(batches), key=lambda run: run[0]):
            mine, rest = [], iter(())
            for _, late, part in parts:
                if late:
                    rest = chain([part], (p for *_, p in parts))
                    break
                mine.append(part)
            if mine:
                yield from compare(key, pa.Table.from_batches(mine), rest)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for row in found(batches):
            rows.append(row)
            if len(rows) == 10_000:
                yield as_batch(rows, arrow)
                rows = []
        if rows:
            yield as_batch(rows, arrow)

    return rows.repartition(*keys).sortWithinPartitions(*order).mapInArrow(run, schema)

"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` alone, whatever else the table holds."""
    return docs.select(F.col("doc_id"), F.col("text").cast("string").alias("text"))


def map_texts(docs: DataFrame, rows: Callable[[Iterator[tuple]], Iterator[tuple]],
              schema: str | StructType, batch: int = 5000) -> DataFrame:
    """Apply ``rows`` to a partition's (doc_id, text) pairs and yield result rows.

    Texts travel in Arrow batches; results leave in batches of ``batch`` rows,
    so a task holds one input batch and one output batch at a time.
    """
    return map_rows(texts(docs), rows, schema, batch)


def map_rows(df: DataFrame, rows: Callable[[Iterator[tuple]], Iterator[tuple]],
             schema: str | StructType, batch: int = 5000) -> DataFrame:
    """Like ``map_texts`` over every column of ``df``."""
    arrow = to_arrow_schema(StructType.fromDDL(schema) if isinstance(schema, str) else schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def incoming() -> Iterator[tuple]:
            for b in batches:
                yield from zip(*(c.to_pylist() for c in b.columns))

        held: list[tuple] = []
        for row in rows(incoming()):
            held.append(row)
            if len(held) >= batch:
                yield as_batch(held, arrow)
                held = []
        if held:
            yield as_batch(held, arrow)

    return df.mapInArrow(run, schema)


def as_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Rows as one Arrow batch of the given schema."""
    return pa.RecordBatch.from_arrays(
        [pa.array(values, f.type) for values, f in zip(zip(*rows), schema)], schema=schema)


def hashed_share(df: DataFrame, key: str, size: int, seed: int = 0) -> DataFrame:
    """About ``size`` rows, or all if there are fewer, chosen by a hash of ``key``."""
    total = df.count()
    if total <= size:
        return df
    drawn = F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(total))
    return df.filter(drawn < size + 5 * size ** 0.5)


def hashed_sample(df: DataFrame, key: str, size: int, seed: int = 0) -> DataFrame:
    """Up to ``size`` rows, whatever the order of rows.

    Tasks pass on about ``size`` rows together, not each.
    """
    return (hashed_share(df, key, size, seed)
            .orderBy(F.xxhash64(key, F.lit(seed)), key).limit(size))

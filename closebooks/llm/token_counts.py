"""Exact token counts of a corpus for every context limit.

Documents are aggregated by encoded length once.  Suffix sums over that
histogram then answer, for any limit, how many documents are longer, how many
tokens the corpus holds, and how many remain when texts are cut at the limit.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebooks.llm.frames import map_texts
from closebooks.llm.tokens import word_encoder


def length_histogram(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``length``, ``documents``: how many documents encode to each number of tokens.

    Null and empty texts have length 0; repeated rows count each time.
    """

    def lengths(rows: Iterator[tuple]) -> Iterator[tuple]:
        encoder, counts = word_encoder(vocabulary), {}
        for _, text in rows:
            n = len(encoder.encode(text)) // 4
            counts[n] = counts.get(n, 0) + 1
        yield from counts.items()

    return (map_texts(docs, lengths, "length long, documents long")
            .groupBy("length").agg(F.sum("documents").alias("documents")))


def context_table(histogram: DataFrame) -> DataFrame:
    """One row per occurring length, read as a context limit.

    ``documents``, ``tokens``: of exactly this length; ``documents_over``,
    ``tokens_over``: of longer ones; ``tokens_within``: in documents that fit;
    ``tokens_truncated``: left when every document is cut at the limit;
    ``share_fitting``: share of documents that fit, so the q-quantile of length
    is the first row with a share of at least q.  An empty corpus has no rows.

    Distinct lengths number at most the square root of twice the corpus's
    tokens, so one task can order them.
    """
    after = Window.orderBy(F.col("length").desc()).rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.orderBy("length").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (histogram
            .withColumn("tokens", F.col("length") * F.col("documents"))
            .withColumn("documents_over", F.coalesce(F.sum("documents").over(after), F.lit(0)))
            .withColumn("tokens_over", F.coalesce(F.sum("tokens").over(after), F.lit(0)))
            .withColumn("tokens_within", F.sum("tokens").over(upto))
            .withColumn("tokens_truncated",
                        F.col("tokens_within") + F.col("length") * F.col("documents_over"))
            .withColumn("share_fitting", F.sum("documents").over(upto)
                        / (F.sum("documents").over(upto) + F.col("documents_over"))))


def truncated_total(table: DataFrame, limit: int) -> int:
    """Tokens left when every document is cut at ``limit``, occurring or not."""
    below = table.filter(F.col("length") <= limit).orderBy(F.col("length").desc()).first()
    if below is None:
        longer = table.agg(F.sum("documents")).first()[0] or 0
        return limit * longer
    return below["tokens_within"] + limit * below["documents_over"]


def length_quantile(table: DataFrame, share: float) -> int | None:
    """Smallest length that at least ``share`` of the documents do not exceed."""
    return table.filter(F.col("share_fitting") >= share).agg(F.min("length")).first()[0]

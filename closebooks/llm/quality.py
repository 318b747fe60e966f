"""Score text quality with supervised subword embeddings.

Words and their letter trigrams are hashed to learned vectors.  A document is
the average over its words, and a softmax layer turns that average into the
chance of a good label.  Embeddings and layer are trained together by
stochastic gradient descent in numpy.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import exp
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebooks.llm.frames import hashed_sample, map_rows, map_texts

BUCKETS = 1 << 16

#: Words whose score a process remembers.
REMEMBERED = 300_000


@dataclass(frozen=True)
class QualityModel:
    """``scores``: each bucket's part in the difference of the two logits."""

    scores: np.ndarray
    bias: float


def buckets_of(word: str) -> list[int]:
    """Hash buckets of a word and its letter trigrams, with its edges marked."""
    raw = f"<{word}>".encode("utf-8", "surrogatepass")
    return [crc32(raw) % BUCKETS,
            *(crc32(raw[i:i + 3]) % BUCKETS for i in range(len(raw) - 2))]


def _features(text: str | None) -> tuple[list[int], list[float]]:
    """Buckets of a text and their weights, which sum to 1 unless it has no word."""
    weights: dict[int, float] = {}
    words = Counter((text or "").split())
    total = sum(words.values())
    for word, n in words.items():
        found = buckets_of(word)
        for b in found:
            weights[b] = weights.get(b, 0.0) + n / total / len(found)
    return list(weights), list(weights.values())


def train(docs: DataFrame, labels: DataFrame, sample: int = 6000, dimensions: int = 8,
          epochs: int = 8, rate: float = 40.0) -> QualityModel:
    """Fit the model on up to ``sample`` labelled documents of each class.

    The sample is drawn by a hash of ``doc_id``, so it does not depend on the
    order of rows.  Labels other than 0 and 1 are ignored.  Without two classes
    the model gives every text the same score.
    """
    marked = labels.select("doc_id", F.col("quality").cast("int").alias("quality"))
    chosen = [hashed_sample(marked.filter(F.col("quality") == q), "doc_id", sample)
              for q in (0, 1)]
    examples = chosen[0].union(chosen[1]).join(
        docs.select("doc_id", F.col("text").cast("string").alias("text")), "doc_id")

    def features(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, quality, text in rows:
            found, weights = _features(text)
            yield (doc_id, quality, np.array(found, "<u2").tobytes(),
                   np.array(weights, "<f4").tobytes())

    rows = map_rows(examples.select("doc_id", "quality", "text"), features,
                    "doc_id long, quality int, buckets binary, weights binary", 500).collect()
    rows.sort(key=lambda r: (r["doc_id"], r["quality"]))
    return _descend([(r["quality"], np.frombuffer(r["buckets"], "<u2").astype(np.int64),
                      np.frombuffer(r["weights"], "<f4")) for r in rows],
                    dimensions, epochs, rate)


def _descend(examples: list[tuple], dimensions: int, epochs: int, rate: float) -> QualityModel:
    good = sum(q for q, _, _ in examples)
    if not 0 < good < len(examples):
        return QualityModel(np.zeros(BUCKETS, np.float32), 10.0 if good else 0.0)
    rng = np.random.default_rng(11)
    embeddings = rng.normal(0, 0.1, (BUCKETS, dimensions)).astype(np.float32)
    layer, bias = np.zeros((dimensions, 2), np.float32), np.zeros(2, np.float32)
    # Both classes weigh alike, however rare one is.
    weigh = (len(examples) / 2 / (len(examples) - good), len(examples) / 2 / good)
    layer[:] = rng.normal(0, 0.1, layer.shape)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(len(examples)):
            quality, found, weights = examples[i]
            average = weights @ embeddings[found]
            logits = average @ layer + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[quality] -= 1
            error *= weigh[quality]
            embeddings[found] -= step * np.outer(weights, layer @ error)
            layer -= 0.02 * np.outer(average, error)
            bias -= 0.02 * error
    return QualityModel(embeddings @ (layer[:, 1] - layer[:, 0]), float(bias[1] - bias[0]))


class _WordScores(dict):
    """Each word's part in the logit, remembered once computed."""

    def __init__(self, model: QualityModel):
        super().__init__()
        self.table, self.bias = model.scores.tolist(), model.bias

    def __missing__(self, word: str) -> float:
        found = buckets_of(word)
        score = sum([self.table[b] for b in found]) / len(found)
        if len(self) < REMEMBERED:
            self[word] = score
        return score

    def of(self, text: str | None) -> float:
        words = (text or "").split()
        logit = self.bias + (sum(map(self.__getitem__, words)) / len(words) if words else 0.0)
        return 1 / (1 + exp(-max(-60.0, min(60.0, logit))))


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, score``: the chance that a text is good, from all its words.

    The average of a document's vectors times the layer equals the average of
    its words' own products, so each word is looked up as one number.  Null and
    empty texts get the score of an average without words.
    """

    def scores(rows: Iterator[tuple]) -> Iterator[tuple]:
        known = _WordScores(model)
        for doc_id, text in rows:
            yield doc_id, known.of(text)

    return map_texts(docs, scores, "doc_id long, score double")


def keep_good(docs: DataFrame, model: QualityModel, threshold: float = 0.5) -> DataFrame:
    """Documents that score at least ``threshold``, all columns kept."""
    at = docs.columns.index("text")

    def good(rows: Iterator[tuple]) -> Iterator[tuple]:
        known = _WordScores(model)
        for row in rows:
            if known.of(row[at]) >= threshold:
                yield row

    return map_rows(docs, good, docs.schema)

"""Identify a text's language by hyperdimensional letter profiles.

Every letter has a fixed random vector of +1 and -1.  Three neighbouring
letters are bound into one vector: the first two are rotated by two and one
places and all three multiplied.  A text's profile is the sum of its trigrams'
vectors, a language's profile that of its training texts, and a text goes to
the language with the largest cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebooks.llm.frames import map_rows, map_texts

DIMENSIONS = 1024

#: Letters are told apart by 7 bits: a-z have codes of their own, others share
#: the rest; 0 stands for anything that is not a letter.
LETTERS = 128
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letter_codes() -> np.ndarray:
    codes = np.zeros(0x110000, np.int32)
    alphabetic = np.array([i for i in range(0x110000) if chr(i).isalpha()])
    codes[alphabetic] = 27 + alphabetic % (LETTERS - 27)
    codes[97:123] = np.arange(1, 27)
    return codes


@lru_cache(maxsize=2)
def _letter_vectors(dimensions: int) -> np.ndarray:
    signs = np.random.default_rng(7).integers(0, 2, (LETTERS, dimensions)) * 2 - 1
    return signs.astype(np.float32)


def bound(trigrams: np.ndarray, dimensions: int = DIMENSIONS) -> np.ndarray:
    """One vector per trigram code: permuted letter vectors, multiplied."""
    v = _letter_vectors(dimensions)
    return (np.roll(v, 2, axis=1)[trigrams >> 14] * np.roll(v, 1, axis=1)[trigrams >> 7 & 127]
            * v[trigrams & 127])


def trigrams(text: str | None) -> np.ndarray:
    """Codes of the text's letter trigrams; word edges count as one blank."""
    points = np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le", "surrogatepass"), "<u4")
    c = _letter_codes()[points]
    return (c[:-2] << 14 | c[1:-1] << 7 | c[2:])[c[1:-1] > 0]


def learn_profiles(docs: DataFrame, dimensions: int = DIMENSIONS) -> dict[str, np.ndarray]:
    """Each language's unit profile from all texts with a non-null ``lang``.

    Texts count alike, whatever their length.  Tasks send one vector per
    language, so what the driver gets does not grow with the corpus.
    """

    def bundle(rows: Iterator[tuple]) -> Iterator[tuple]:
        sums: dict[str, np.ndarray] = {}
        for lang, text in rows:
            found = trigrams(text)
            if len(found):
                total = sums.setdefault(lang, np.zeros(LETTERS ** 3))
                codes, counts = np.unique(found, return_counts=True)
                total[codes] += counts / len(found)
        for lang, total in sums.items():
            used = np.flatnonzero(total)
            vector = sum(total[part] @ bound(part, dimensions)
                         for part in np.array_split(used, len(used) // 20_000 + 1))
            yield from ((lang, i, float(x)) for i, x in enumerate(vector))

    known = docs.filter(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string"), F.col("text").cast("string"))
    parts = map_rows(known, bundle, "lang string, place int, total double")
    profiles: dict[str, np.ndarray] = {}
    for lang, place, total in parts.groupBy("lang", "place").agg(F.sum("total")).collect():
        profiles.setdefault(lang, np.zeros(dimensions))[place] = total
    return {k: v / np.linalg.norm(v) for k, v in sorted(profiles.items()) if v.any()}


def identify(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """``doc_id, lang_pred, score``: the nearest language and its cosine, at least 0.

    Texts that are null, empty or without letters are ``und`` with score 0, and
    so is every text when there are no profiles.  Equal cosines go to the
    language first in the alphabet.
    """
    names = list(profiles)
    matrix = np.array([profiles[n] for n in names], np.float32).T

    def predict(rows: Iterator[tuple]) -> Iterator[tuple]:
        held, size = [], 0
        for doc_id, text in rows:
            held.append((doc_id, trigrams(text)))
            size += len(held[-1][1])
            if len(held) >= 250 or size > 2_000_000:
                yield from _nearest(held, names, matrix)
                held, size = [], 0
        yield from _nearest(held, names, matrix)

    return map_texts(docs, predict, "doc_id long, lang_pred string, score double")


def _nearest(texts: list[tuple], names: list[str], matrix: np.ndarray) -> Iterator[tuple]:
    sizes = np.array([len(t) for _, t in texts], np.int64)
    if not names or not sizes.sum():
        yield from ((doc_id, UNKNOWN, 0.0) for doc_id, _ in texts)
        return
    found = np.concatenate([t for _, t in texts])
    present = np.zeros(LETTERS ** 3, bool)
    present[found] = True
    used = np.flatnonzero(present)
    column = np.zeros(LETTERS ** 3, np.int64)
    column[used] = np.arange(len(used))
    row = np.repeat(np.arange(len(texts)), sizes)
    profile = np.zeros((len(texts), len(matrix)), np.float32)
    cells = row * len(used) + column[found]
    counts = np.bincount(cells, minlength=len(texts) * len(used)).reshape(len(texts), -1)
    for first in range(0, len(used), 8192):
        part = slice(first, first + 8192)
        profile += counts[:, part].astype(np.float32) @ bound(used[part], len(matrix))
    cosines = profile @ matrix / np.maximum(np.linalg.norm(profile, axis=1), 1e-9)[:, None]
    for (doc_id, _), size, row in zip(texts, sizes, cosines):
        best = int(row.argmax())
        yield (doc_id, names[best], float(np.clip(row[best], 0, 1))) if size \
            else (doc_id, UNKNOWN, 0.0)

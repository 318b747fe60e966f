"""Find and remove passages of benchmark items in training texts.

All items' words form one generalised suffix automaton.  A document's words
stream through it; the automaton tracks the longest run that also occurs in
some item.  Every run of ``window`` words found there is a hit; an item shorter
than that is hit only as a whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebooks.llm.frames import map_rows, map_texts

#: Words of items held by one automaton (about 600 bytes each).  Larger sets are
#: searched block by block, so what a task holds does not grow with them.
BLOCK_WORDS = 100_000

#: A word: letters A-Z in either case, digits, and everything beyond ASCII.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122
               else 32 for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    """The text's words with A-Z in lower case; none for null."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()


class ItemAutomaton:
    """Generalised suffix automaton over the words of (item id, text) pairs."""

    def __init__(self, items: tuple[tuple[str | None, str], ...], window: int):
        self.window = window
        self.vocabulary: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        coded = []
        for name, text in items:
            codes = [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words_of(text)]
            if codes:
                coded.append((name, codes))
                last = 0
                for c in codes:
                    last = self._extend(last, c)
        #: Items by the state of each of their windows, and by the state of a
        #: shorter item's whole text.
        self.windows: dict[int, set] = {}
        self.whole: dict[int, set] = {}
        self.shortest = min([window, *(len(c) for _, c in coded)])
        for name, codes in coded:
            state = 0
            for i, c in enumerate(codes, 1):
                state = self.next[state][c]
                if i >= window:
                    self.windows.setdefault(self._cut(state), set()).add(name)
            if len(codes) < window:
                self.whole.setdefault(state, set()).add(name)

    def _extend(self, last: int, c: int) -> int:
        """State of the string at ``last`` followed by ``c``, added where missing."""
        known = self.next[last].get(c)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 \
                else self._split(last, c, known)
        new = self._state(self.length[last] + 1, {})
        while last >= 0 and c not in self.next[last]:
            self.next[last][c] = new
            last = self.link[last]
        if last < 0:
            self.link[new] = 0
        else:
            known = self.next[last][c]
            self.link[new] = known if self.length[known] == self.length[last] + 1 \
                else self._split(last, c, known)
        return new

    def _state(self, length: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.link.append(0)
        self.length.append(length)
        return len(self.length) - 1

    def _split(self, last: int, c: int, known: int) -> int:
        """Give the shorter strings of ``known`` a state of their own."""
        copy = self._state(self.length[last] + 1, dict(self.next[known]))
        self.link[copy], self.link[known] = self.link[known], copy
        while last >= 0 and self.next[last].get(c) == known:
            self.next[last][c] = copy
            last = self.link[last]
        return copy

    def _cut(self, state: int) -> int:
        """State of the last ``window`` words of a longer match."""
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def search(self, words: list[bytes], hit: np.ndarray, items: set) -> None:
        """Mark the words inside item windows and collect those items."""
        codes = np.fromiter(map(self.vocabulary.get, words, repeat(-1)), np.int64, len(words))
        gaps = np.concatenate([[-1], np.flatnonzero(codes < 0), [len(words)]])
        for g in np.flatnonzero(np.diff(gaps) > self.shortest):
            start = int(gaps[g]) + 1
            self._stream(codes[start:gaps[g + 1]].tolist(), start, hit, items)

    def _stream(self, codes: list[int], start: int, hit: np.ndarray, items: set) -> None:
        following, link, length = self.next, self.link, self.length
        state = matched = 0
        for i, c in enumerate(codes, start + 1):
            while state and c not in following[state]:
                state = link[state]
                matched = length[state]
            state = following[state].get(c, 0)
            matched = matched + 1 if state else 0
            if matched >= self.window:
                hit[i - self.window:i] = True
                items |= self.windows[self._cut(state)]
            if self.whole:
                at = state if matched >= length[state] else link[state]
                while at > 0:
                    if at in self.whole:
                        hit[i - length[at]:i] = True
                        items |= self.whole[at]
                    at = link[at]


@lru_cache(maxsize=2)
def _automaton(items: tuple, window: int) -> ItemAutomaton:
    return ItemAutomaton(items, window)


def item_blocks(items: DataFrame, block_words: int = BLOCK_WORDS) -> list[tuple]:
    """(item id, text) pairs of all items that have words, in blocks of bounded size."""
    blocks, held, size = [], [], 0
    rows = items.select(F.col("item_id").cast("string"), F.col("text").cast("string"))
    for name, text in rows.distinct().toLocalIterator():
        n = len(words_of(text))
        if n and held and size + n > block_words:
            blocks.append(tuple(held))
            held, size = [], 0
        if n:
            held.append((name, text))
            size += n
    return [*blocks, tuple(held)] if held else blocks


def _search(texts: list[str | None], blocks: list[tuple], window: int) -> list[tuple]:
    """(hit flags by word, item ids) of each text."""
    split = [words_of(t) for t in texts]
    found = [(np.zeros(len(w), bool), set()) for w in split]
    for block in blocks:
        automaton = _automaton(block, window)
        for words, (hit, items) in zip(split, found):
            automaton.search(words, hit, items)
    return found


def contamination(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """``doc_id, n_words, n_hit, items``: each document's words, those inside item
    windows, and the ids of the items found.

    Null and empty texts have no words; items without words match nothing, and
    items without an id are found but not listed; repeated rows are each reported.
    """
    blocks = item_blocks(items)

    def search(rows: Iterator[tuple]) -> Iterator[tuple]:
        for some in batched(rows, 2000):
            for (doc_id, _), (hit, names) in zip(some, _search([t for _, t in some],
                                                               blocks, window)):
                yield doc_id, len(hit), int(hit.sum()), sorted(names - {None})

    return map_texts(docs, search, "doc_id long, n_words long, n_hit long, items array<string>")


def decontaminate(docs: DataFrame, items: DataFrame, window: int = 10,
                  max_coverage: float = 0.5) -> DataFrame:
    """The documents without benchmark passages, all columns kept.

    Every hit run of words is cut out of its text, again until none is left.  A
    document of which hits cover more than ``max_coverage`` of the words is
    dropped.  Documents without hits, null and empty texts stay as they are.
    ``n_chars``, where the table has it, follows the text.
    """
    blocks, columns = item_blocks(items), docs.columns
    at = columns.index("text")
    size = columns.index("n_chars") if "n_chars" in columns else None

    def clean(rows: Iterator[tuple]) -> Iterator[tuple]:
        for some in batched(rows, 2000):
            for row, (hit, _) in zip(some, _search([r[at] for r in some], blocks, window)):
                if hit.any():
                    if hit.mean() > max_coverage:
                        continue
                    text = row[at]
                    while hit.any():
                        text = _without(text, hit)
                        [(hit, _)] = _search([text], blocks, window)
                    row = list(row)
                    row[at] = text
                    if size is not None:
                        row[size] = len(text)
                yield tuple(row)

    return map_rows(docs, clean, docs.schema)


def _without(text: str, hit: np.ndarray) -> str:
    """The text without its hit runs of words."""
    spans = [m.span() for m in WORD.finditer(text)]
    edges = np.flatnonzero(np.diff(np.concatenate([[0], hit.astype(np.int8), [0]])))
    kept, done = [], 0
    for first, end in zip(edges[::2], edges[1::2]):
        kept.append(text[done:spans[first][0]])
        done = spans[end - 1][1]
    return "".join([*kept, text[done:]])

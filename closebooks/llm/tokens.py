"""Token ids of texts under a public word-level BPE vocabulary.

The vocabulary file belongs to the ``tokenizers`` library: text is NFC
normalised and lower-cased, white space is dropped, and words, single digits
and runs of other characters are encoded apart, each ending in ``</w>``.  No
token spans white space, so a text's ids are the ids of its space-separated
chunks in order.  Chunks repeat a lot; each process keeps the ids of those it
has seen, and encodes only new ones.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from array import array
from functools import lru_cache

import numpy as np
import regex
import tiktoken

VOCABULARY = "word_bpe_49k.json"

#: What the vocabulary's own splitter takes as one unit, in order of preference.
UNITS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")

UNITS_AND_SPACES = regex.compile(UNITS.pattern + "| ")

#: In plain Latin text (no superscripts, fractions or control characters) the
#: standard library's faster patterns find the same units.
LATIN = re.compile("[ -~\u00a1-\u00b1\u00b4-\u00b8\u00ba\u00bb\u00bf-\u00ff]*")
LATIN_UNITS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\s\w]|_)+| ")

#: Chunks remembered per process (about 200 bytes each).
REMEMBERED = 300_000


class WordEncoder(dict):
    """Ids of space-separated chunks, as little-endian unsigned 32-bit bytes."""

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        letters = _byte_letters()
        ranks = {}
        for token, rank in spec["model"]["vocab"].items():
            if token not in self.special:
                # A space ends a word here: no unit contains one.
                core, end = (token[:-4], b" ") if token.endswith("</w>") else (token, b"")
                ranks[bytes(letters[c] for c in core) + end] = rank
        self.bpe = tiktoken.Encoding("words", pat_str="[^ ]+ | ", mergeable_ranks=ranks,
                                     special_tokens={})

        self.space = ranks[b" "]

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text, four bytes each; none for a null or blank text."""
        if not text:
            return b""
        chunks = text.replace("\n", " ").split(" ")
        ids = list(map(self.get, chunks))
        if None in ids:
            new = [i for i, known in enumerate(ids) if known is None]
            for i, coded in zip(new, self._encode([chunks[i] for i in new])):
                ids[i] = coded
                if len(self) < REMEMBERED:
                    self[chunks[i]] = coded
        return b"".join(ids)

    def _encode(self, chunks: list[str]) -> list[bytes]:
        """Ids of several chunks in one call; lone spaces mark where each ends."""
        text = " ".join(chunks)
        if any(name in text for name in self.special):
            return [array("I", self._with_special(c)).tobytes() for c in chunks]
        ids = self.bpe.encode_ordinary(self._units(text, UNITS_AND_SPACES))
        coded, found = array("I", ids).tobytes(), np.array(ids, np.uint32)
        marks = (4 * np.flatnonzero(found == self.space)).tolist()
        starts, ends = [0, *(m + 4 for m in marks[1::2])], [*marks[::2], len(coded)]
        return [coded[a:b] for a, b in zip(starts, ends)]

    def _with_special(self, chunk: str) -> list[int]:
        for name, number in self.special.items():
            if name in chunk:
                before, _, after = chunk.partition(name)
                return [*self._with_special(before), number, *self._with_special(after)]
        return self.bpe.encode_ordinary(self._units(chunk, UNITS))

    @staticmethod
    def _units(text: str, pattern: regex.Pattern) -> str:
        """The text's units, each followed by one space."""
        if pattern is UNITS_AND_SPACES and LATIN.fullmatch(text):
            return "".join([u + " " for u in LATIN_UNITS.findall(text.lower())])
        if not text.isascii():
            # Letters are lowered one by one, so a final sigma gets no form of its own.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return "".join([u + " " for u in pattern.findall(text.lower())])


def _byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file.

    Printable Latin-1 bytes stand for themselves, the others follow from 256 on.
    """
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def word_encoder(path: str | None = None) -> WordEncoder:
    """The process's encoder for a vocabulary file (default: in ``$TOKENIZER_DIR``)."""
    return _loaded(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


@lru_cache(maxsize=2)
def _loaded(path: str) -> WordEncoder:
    return WordEncoder(path)

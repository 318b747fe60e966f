"""Find credentials in texts.

Three fixed patterns mark assignments to password-like names, cloud access keys
and long hexadecimal strings.  Beyond those, strings in a sensitive context are
measured by their novelty: the bytes they add when compressed with a dictionary
of the surrounding text and common identifiers, against those that a random
string of the same length and characters adds.  A name is largely in the
dictionary already; a random key is not, and its own copies don't count.  Strings
without a digit may also be words, which are known by their letter triples.
"""

from __future__ import annotations

import builtins
import keyword
import random
import re
import string
from collections.abc import Iterator
from functools import lru_cache
from pydoc_data.topics import topics

import zstandard
from pyspark.sql import DataFrame

from closebooks.llm.frames import map_texts
from closebooks.llm.spans import SPANS, free_of, in_order

KINDS = ("assign", "access", "hex", "novel")
ASSIGN = re.compile(r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                    r"([A-Za-z0-9+/_.=-]+)")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

#: Whole strings of characters that keys and passwords have, with padding.  Those
#: of under 12 must mix a digit with two other kinds of characters, as passwords do.
KEY = r"A-Za-z0-9+/_!#$%&*@^~|\\?-"
STRING = re.compile(rf"(?<![{KEY}])(?:[{KEY}]{{12,}}|(?=[{KEY}]*[0-9])[{KEY}]{{6,11}}(?![{KEY}]))={{0,2}}")
LETTERS_AND_SIGNS = re.compile("[a-z]"), re.compile("[A-Z]"), re.compile("[^A-Za-z0-9]")
DIGIT = re.compile("[0-9]")
SENSITIVE = re.compile(r"""(?ai)key|token|secret|passw|pwd|credential|bearer|auth|private|"""
                       r"""[:=]\s*["']?$""")
CONTEXT = 2000
IDENTIFIERS = " ".join(sorted({*keyword.kwlist, *dir(builtins), *dir(str), *dir(dict)})).encode()


#: Characters that random strings have together: digits, hexadecimal and other letters.
ALPHABETS = (string.digits, "abcdef", string.ascii_lowercase[6:], "ABCDEF",
             string.ascii_uppercase[6:], *"+/_-=!#$%&*@^~|\\?")

#: Share of known letter triples from which a string without digits is words.
WORDLIKE = 0.6


def _added(some: str, around: str = "") -> int:
    """Bytes that the string adds to its surroundings when compressed."""
    known = zstandard.ZstdCompressionDict(IDENTIFIERS + around.encode("utf-8", "replace"),
                                          dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    packer = zstandard.ZstdCompressor(level=5, dict_data=known, write_content_size=False)
    return len(packer.compress(some.encode())) - len(packer.compress(b""))


@lru_cache(maxsize=4096)
def _random_adds(size: int, alphabet: str) -> float:
    """Bytes that random strings of this length add on average."""
    rng = random.Random(size)
    return sum(_added("".join(rng.choices(alphabet, k=size))) for _ in range(8)) / 8


def novelty(text: str, start: int, end: int) -> float:
    """Bytes that the string adds to its surroundings, as a share of what a random one adds."""
    some = text[start:end]
    alphabet = "".join(a for a in ALPHABETS if not set(a).isdisjoint(some))
    around = text[max(0, start - CONTEXT):start] + text[end:end + CONTEXT]
    if not is_words(some):  # a name may be known from its copies, a key may not
        around = around.replace(some, "")
    return _added(some, around) / _random_adds(end - start, alphabet)


def _triples(text: str) -> list[str]:
    return [w[i:i + 3] for w in re.findall("[a-z]{3,}", text.lower()) for i in range(len(w) - 2)]


@lru_cache(maxsize=1)
def _known_triples() -> frozenset[str]:
    return frozenset(_triples(" ".join([IDENTIFIERS.decode(), *topics.values()])))


def is_words(some: str) -> bool:
    """Whether a string without digits consists of words."""
    triples = _triples(some)
    return sum(t in _known_triples() for t in triples) >= WORDLIKE * max(len(triples), 1)


def secrets_in(text: str | None, min_novelty: float = 0.85) -> list[dict]:
    """Spans of one text, by start."""
    if not text:
        return []
    spans = []
    if "=" in text or ":" in text:
        spans += [("assign", m.start(), m.end(), False) for m in ASSIGN.finditer(text)
                  if len(m[1]) >= 6]
    spans += [("access", *m.span(), False) for m in ACCESS.finditer(text)]
    spans += [("hex", *m.span(), False) for m in HEX.finditer(text)]
    base = list(spans)
    for m in STRING.finditer(text):
        some = m[0].rstrip("!?")
        start, end = m.start(), m.start() + len(some)
        if len(some) < 12 and sum(bool(kind.search(some)) for kind in LETTERS_AND_SIGNS) < 2:
            continue
        if "@" in some and text[end:end + 1] == ".":
            continue  # an e-mail address
        if (SENSITIVE.search(text[max(0, start - 40):start])
                and free_of(start, end, base)
                and (DIGIT.search(some) or not is_words(some))
                and novelty(text, start, end) >= min_novelty):
            spans.append(("novel", start, end, True))
    return in_order(spans, KINDS) if spans else spans


def find_secrets(docs: DataFrame, min_novelty: float = 0.85) -> DataFrame:
    """``doc_id, spans`` for every document; null and empty texts have no spans."""

    def scan(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            yield doc_id, secrets_in(text, min_novelty)

    return map_texts(docs, scan, f"doc_id long, spans {SPANS}")

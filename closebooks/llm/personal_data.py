"""Find and redact personal data in texts.

Fixed patterns mark e-mail addresses, IPv4 addresses, card and telephone
numbers.  Beyond those, generous generators propose overlapping candidates, and
boosted trees judge each by its format and context.  The trees learn from the
corpus itself: data that a fixed pattern confirms, written in other formats that
no pattern covers, against dates, decimals, versions and order numbers.  A
candidate is added when its calibrated chance is high enough.
"""

from __future__ import annotations

import random
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebooks.llm.boosting import BoostedTrees, fit
from closebooks.llm.frames import hashed_share, map_rows, map_texts
from closebooks.llm.spans import SPANS, free_of, in_order

KINDS = ("email", "ip", "card", "phone", "other")
LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
NUMBERS = re.compile(r"[0-9]+(?:\.[0-9]+)*")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
SIGN = re.compile(r"[0-9@]|[(\[]at[)\]]")

#: What may be personal data: things around an at sign, and long numbers with
#: the separators people write.
CANDIDATES = (re.compile(r"(?<![^\s<>@]{64})[^\s<>@]{1,64}(?:@|\(at\)|\[at\])[^\s<>@]{1,64}"),
              re.compile(r"(?<![A-Za-z0-9])\+?[0-9(][0-9\x20().\-/]{5,30}[0-9](?![A-Za-z0-9])"))
DATE = re.compile(r"(?:19|20)[0-9]{2}[-/.](?:0?[1-9]|1[0-2])[-/.][0-3]?[0-9]\b|"
                  r"[0-3]?[0-9][-/.][0-3]?[0-9][-/.](?:19|20)[0-9]{2}\b|(?:19|20)[0-9]{2}-(?:19|20)[0-9]{2}$")
AT = re.compile(r"@|\(at\)|\[at\]")
CONTEXT = re.compile(r"(?ai)mail|phone|tel\b|call|fax|mobile|card|visa|account|contact|address")


def passes_luhn(digits: str) -> bool:
    """The check sum of payment card numbers."""
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses.  Each at sign is tried once, so long words stay cheap."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        found = DOMAIN.match(text, at + 1) if start < at else None
        if found:
            done = found.end()
            yield start, done
        at = text.find("@", done if found else at + 1)


def _addresses(text: str) -> Iterator[tuple[int, int]]:
    for m in NUMBERS.finditer(text):
        if m[0].count(".") >= 3:
            parts, start = m[0].split("."), m.start()
            for i in range(0, len(parts) - 3, 4):
                four = parts[i:i + 4]
                end = start + sum(map(len, four)) + 3
                if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in four):
                    yield start, end
                start = end + 1


def fixed_spans(text: str) -> list[tuple]:
    """Spans of the four fixed patterns, each leftmost and without overlaps in its kind."""
    spans = [("email", *s, False) for s in _emails(text)]
    spans += [("ip", *s, False) for s in _addresses(text)]
    for m in CARD.finditer(text):
        if 12 <= len(m[0]) and 12 <= len(digits := re.sub("[ -]", "", m[0])) <= 19 \
                and passes_luhn(digits):
            spans.append(("card", *m.span(), False))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
                spans.append(("phone", *m.span(), False))
    return spans


def candidates(text: str) -> list[tuple[int, int]]:
    """Offsets of everything that may be personal data; they may overlap."""
    return sorted({m.span() for pattern in CANDIDATES for m in pattern.finditer(text)})


def features(text: str, start: int, end: int) -> list[float]:
    """Format and context of a candidate."""
    s = text[start:end]
    digits = "".join(c for c in s if "0" <= c <= "9")
    groups = re.findall("[0-9]+", s)
    return [len(s), len(digits), sum(c.isalpha() for c in s), s.count("."), s.count("-"),
            s.count(" "), s.count("("), bool(AT.search(s)), s.startswith("+"), len(groups),
            max(map(len, groups), default=0), "." in AT.split(s)[-1],
            passes_luhn(digits), all(len(g) <= 3 and int(g) <= 255 for g in groups),
            text[max(0, start - 1):start].isalnum(), text[end:end + 1].isalnum(),
            bool(CONTEXT.search(text[max(0, start - 40):start])),
            s.count("/"), len(groups[0]) if groups else 0, len(groups[-1]) if groups else 0,
            bool(DATE.match(s)), s.startswith("0")]


def other_format(kind: str, some: str, rng: random.Random) -> str | None:
    """Confirmed data as people also write it; None where there is no other way."""
    digits = re.sub("[^0-9]", "", some)
    if kind == "email":
        name, _, host = some.partition("@")
        if rng.random() < 0.5:  # many names have no digits, whatever these texts show
            name = re.sub("[0-9]", "", name) or "ann"
        return name + rng.choice(["(at)", "[at]"]) + host
    if kind == "card":
        return rng.choice(".-/").join(re.findall("[0-9]{1,4}", digits))
    if kind == "phone":
        area, middle, last = digits[-10:-7] or "030", digits[-7:-4], digits[-4:]
        return rng.choice([f"({area}) {middle}-{last}", f"{area}-{middle}-{last}", f"{area}.{middle}.{last}",
                           f"{area} {middle} {last}", f"00{digits[:2]} {area} {middle}{last}",
                           f"(0{area}) {middle}{last}", f"0{area}/{middle}{last}"])
    return None


def plain_number(rng: random.Random) -> str:
    """A number that is no personal data: a date, decimal, version, amount or order."""
    year, month, day = rng.randint(1950, 2039), rng.randint(1, 12), rng.randint(1, 28)
    return rng.choice([
        f"{year}-{month:02}-{day:02}", f"{year}-{month:02}-{day:02} {rng.randint(0, 23):02}",
        f"{day:02}.{month:02}.{year}", f"{month:02}/{day:02}/{year}", f"{year}-{rng.randint(1950, 2039)}",
        f"{rng.randint(0, 999)}.{rng.randint(10 ** 4, 10 ** 9)}", str(rng.randint(10 ** 6, 10 ** 12)),
        f"{rng.randint(0, 30)}.{rng.randint(0, 99)}.{rng.randint(100, 99999)}",
        f"{rng.randint(1, 20)}.{rng.randint(0, 30)}.{rng.randint(0, 30)}-{rng.randint(1, 99)}",
        f"{rng.randint(1, 999)} {rng.randint(100, 999)} {rng.randint(100, 999)}",
        f"{rng.randint(1, 999)}.{rng.randint(100, 999)}.{rng.randint(100, 999)}"])


def examples_of(text: str) -> Iterator[tuple[int, bool, list[float]]]:
    """(offset, whether it is personal, features) of candidates to learn from.

    No fixed pattern covers any of them.  The text's own other candidates count
    as plain numbers, save for those that follow a word for contact data.
    """
    known = fixed_spans(text)
    for start, end in candidates(text):
        if free_of(start, end, known) and not CONTEXT.search(text[max(0, start - 40):start]):
            yield start, False, features(text, start, end)
    for kind, start, end, _ in known:
        rng = random.Random(zlib.crc32(text[start:end].encode("utf-8", "replace")))
        elsewhere = text.find(" ", rng.randrange(len(text))) + 1
        for some, at, rest, personal in (
                (other_format(kind, text[start:end], rng), start, end, True),
                (plain_number(rng), start, end, False), (plain_number(rng) + " ", elsewhere, elsewhere, False)):
            if some is None or (at == start and some.isdigit()):
                continue  # a bare number after a word for contact data may be either
            around = text[max(0, at - 60):at] + some + text[rest:rest + 60]
            at = min(at, 60)
            fixed = fixed_spans(around)
            for first, last in candidates(around):
                if first < at + len(some.strip()) and last > at and free_of(first, last, fixed):
                    yield start, personal, features(around, first, last)


@dataclass(frozen=True)
class PersonalDataModel:
    """Trees with the chance from which a candidate counts."""

    trees: BoostedTrees
    threshold: float


def learn(docs: DataFrame, sample: int = 100_000, most: int = 20_000,
          precision: float = 0.99) -> PersonalDataModel:
    """Fit trees on up to ``most`` candidates from about ``sample`` documents.

    A third of them is held back to calibrate: the threshold is the lowest
    chance, from one half, at which at least ``precision`` of those candidates
    are personal.  Without such a threshold nothing is added.
    """

    def examples(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            if text and SIGN.search(text):
                for start, personal, found in examples_of(text):
                    yield doc_id, start, personal, [float(x) for x in found]

    found = map_texts(hashed_share(docs, "doc_id", sample), examples,
                      "doc_id long, start long, personal boolean, features array<double>")
    rows = found.orderBy(F.xxhash64("doc_id", "start"), "doc_id", "start", "features") \
        .limit(most).collect()
    if not rows:
        return PersonalDataModel(BoostedTrees(0.0), 2.0)
    x = np.array([r["features"] for r in rows])
    y = np.array([r["personal"] for r in rows], float)
    held = np.arange(len(rows)) % 3 == 2
    trees = fit(x[~held], y[~held])
    chance, right = trees.chance(x[held]), y[held]
    order = np.argsort(-chance, kind="stable")
    exact = np.cumsum(right[order]) / np.arange(1, len(order) + 1)
    enough = np.flatnonzero(exact >= precision)
    lowest = float(chance[order[enough[-1]]]) if len(enough) else 2.0
    return PersonalDataModel(trees, max(0.5, lowest))


def personal_data_in(text: str | None, model: PersonalDataModel) -> list[dict]:
    """Spans of one text, by start."""
    if not text or not SIGN.search(text):
        return []
    spans = fixed_spans(text)
    rest = [c for c in candidates(text) if free_of(*c, spans)]
    if rest:
        chances = model.trees.chance(np.array([features(text, *c) for c in rest], float))
        for chance, (start, end) in sorted(zip(-chances, rest)):
            if -chance >= model.threshold and free_of(start, end, spans):
                spans.append(("other", start, end, True))
    return in_order(spans, KINDS)


def find_personal_data(docs: DataFrame, model: PersonalDataModel) -> DataFrame:
    """``doc_id, spans`` for every document; null and empty texts have no spans."""

    def scan(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            yield doc_id, personal_data_in(text, model)

    return map_texts(docs, scan, f"doc_id long, spans {SPANS}")


def redact(docs: DataFrame, model: PersonalDataModel) -> DataFrame:
    """The documents with each stretch of personal data replaced by its kind.

    Overlapping spans become one, named after the first.  All rows and columns
    stay; ``n_chars``, where the table has it, follows the text.
    """
    at = docs.columns.index("text")
    size = docs.columns.index("n_chars") if "n_chars" in docs.columns else None

    def clean(rows: Iterator[tuple]) -> Iterator[tuple]:
        for row in rows:
            spans = personal_data_in(row[at], model)
            if spans:
                text, kept, done = row[at], [], 0
                for s in spans:
                    if s["start"] >= done:
                        kept += [text[done:s["start"]], f"[{s['kind'].upper()}]"]
                    done = max(done, s["end"])
                row = list(row)
                row[at] = "".join([*kept, text[done:]])
                if size is not None:
                    row[size] = len(row[at])
            yield tuple(row)

    return map_rows(docs, clean, docs.schema)

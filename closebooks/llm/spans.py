"""Marked stretches of text: a kind with code-point offsets, the end exclusive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ``added`` tells spans found by a model from those a fixed pattern defines.
SPANS = "array<struct<kind:string,start:long,end:long,added:boolean>>"


def in_order(spans: list[tuple], kinds: Sequence[str]) -> list[dict]:
    """Spans by start, then by the order of their kinds, then by end."""
    ordered = sorted(spans, key=lambda s: (s[1], kinds.index(s[0]), s[2]))
    return [dict(zip(("kind", "start", "end", "added"), s)) for s in ordered]


def free_of(start: int, end: int, taken: list[tuple]) -> bool:
    """Whether no taken span overlaps these offsets."""
    return all(end <= s[1] or start >= s[2] for s in taken)


def count_of(kind: str) -> Column:
    """How many spans of a kind the fixed pattern gave."""
    return F.size(F.filter("spans", lambda s: (s["kind"] == kind) & ~s["added"])).cast("long")


def as_text(spans: Column) -> Column:
    """kind:start:end of each span, comma-joined."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))


def fixed(spans: Column) -> Column:
    """Only the spans that fixed patterns gave."""
    return F.filter(spans, lambda s: ~s["added"])

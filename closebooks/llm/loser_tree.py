"""Merge sorted runs of byte strings without comparing known common prefixes."""

from __future__ import annotations

from collections.abc import Iterator

#: A record: length of the prefix shared with the record before, string, payload.
Record = tuple[int, bytes, tuple]


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix, of which ``known`` bytes need no look."""
    most = min(len(a), len(b))
    step = 8
    while known < most:
        end = min(known + step, most)
        if a[known:end] == b[known:end]:
            known = end
            step *= 2
        elif step == 1 or end - known == 1:
            return known
        else:
            step = (end - known) // 2
    return known


def merge(runs: list[Iterator[Record]]) -> Iterator[Record]:
    """All records in order, each with its prefix shared with the one before.

    Every inner node keeps the loser of its last match and how much it shares
    with the winner.  A new head shares a known prefix with the last winner too,
    so the longer of the two prefixes decides; only at a tie are bytes compared,
    from that prefix on.
    """
    width = 1 << max(0, len(runs) - 1).bit_length()
    heads: list[Record | None] = [next(r, None) for r in runs] + [None] * (width - len(runs))
    losers, shared = [0] * width, [0] * width

    def play(node: int, run: int, known: int, other: int, theirs: int) -> tuple[int, int]:
        """Winner of a match and its known prefix; the loser stays at the node."""
        a, b = heads[run], heads[other]
        if a is None or b is None:
            first = b is None
        elif known != theirs:
            first = known > theirs
            known, theirs = max(known, theirs), min(known, theirs)
            if not first:
                run, other = other, run
            losers[node], shared[node] = other, theirs
            return run, known
        else:
            length = common_prefix(a[1], b[1], known)
            first = a[1][length:length + 1] <= b[1][length:length + 1]
            losers[node], shared[node] = (other if first else run), length
            return (run if first else other), known
        losers[node], shared[node] = (other, theirs) if first else (run, known)
        return (run, known) if first else (other, theirs)

    def start(node: int) -> tuple[int, int]:
        if node >= width:
            return node - width, 0
        return play(node, *start(2 * node), *start(2 * node + 1))

    run, known = start(1) if width > 1 else (0, 0)
    while heads[run] is not None:
        _, string, payload = heads[run]
        yield known, string, payload
        heads[run] = following = next(runs[run], None)
        known = following[0] if following else 0
        node = (run + width) // 2
        while node:
            run, known = play(node, run, known, losers[node], shared[node])
            node //= 2

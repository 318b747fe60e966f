"""Invented texts for tests."""

import random

WORDS = ("the of and river stone table quick brown winter garden letter music paper silver "
         "window yellow market bridge forest candle morning engine pocket ladder").split()


def prose(seed: int, words: int) -> str:
    """Random invented sentences."""
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "", ",", "."]) for _ in range(words))

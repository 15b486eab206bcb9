"""Made-up texts for the tests, drawn from a seeded generator."""

import numpy as np

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va we xi yo zu".split()


def words(n: int, seed: int) -> list[str]:
    draw = np.random.default_rng(seed)
    return ["".join(SYLLABLES[i] for i in draw.integers(0, 20, draw.integers(1, 4))) for _ in range(n)]


def prose(n: int, seed: int) -> str:
    return " ".join(words(n, seed))

"""Texts for the corpus tests: ordinary ones and odd ones.  All of them are made up."""

from __future__ import annotations

import os
import random

WORDS = "the of and to in that it was for on are with as his they at be this from have or by one had not but what all were when".split()
ODD_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "one",
    "a b c",
    "two words",
    "naïve café — déjà vu, ÀÉ Straße x y 🎵🎵 z\x1cw",
    "x " * 300,
    "same line\nsame line\n\n \nsame line \nsame line",
    "#$%& <|> *** " * 9,
    "w" * 5000,
    "1.2.3.4",
]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS).capitalize() if rng.random() < 0.1 else rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))


def near_copy(text: str, seed: int, changes: int = 1) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"changed{rng.randrange(9)}"
    return " ".join(words)


def tables(name: str) -> str:
    """Folder of one stored test data set."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)

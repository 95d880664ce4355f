"""Small tables for the text operators."""

from __future__ import annotations

import random

import pytest


@pytest.fixture(scope="session")
def words():
    rnd = random.Random(5)
    return ["".join(rnd.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(rnd.randint(2, 8))) for _ in range(3000)]


@pytest.fixture(scope="session")
def copies(words):
    """Made-up documents: near and exact copies, odd white space, empty, null and repeated rows."""
    rnd = random.Random(11)
    rows = []
    for base in range(25):
        text = rnd.choices(words, k=rnd.randint(1, 260))
        for _ in range(rnd.randint(1, 7)):
            edited = list(text)
            for _ in range(rnd.randint(0, 4)):
                edited[rnd.randrange(len(edited))] = rnd.choice(words)
            rows.append((rnd.randrange(10**6), rnd.choice([" ", "  ", "\n", "\t "]).join(edited)))
    rows += [(7, None), (8, ""), (9, " \n "), (5, "One two"), (6, "one  TWO"), (None, "one two"), (3, "x"), (3, "x")]
    rnd.shuffle(rows)
    return rows

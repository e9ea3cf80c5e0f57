"""Small tables with every kind of odd row that the text operators must bear."""

from __future__ import annotations

import random

import pytest

# The extra columns carry names that operators use for their own results.
SCHEMA = ("doc_id long, text string, source string, size string, shard string, copies string, fingerprint string, "
          "words string, kept string")


def prose(seed: int, n: int) -> str:
    """Invented sentences of n words."""
    rng = random.Random(seed)
    words = ["".join(rng.choice(["ka", "lo", "mi", "ren", "tas", "vu", "sel", "dor"]) for _ in range(rng.randint(1, 4)))
             for _ in range(n)]
    return " ".join(w.capitalize() if i % 9 == 0 else w + "." * (i % 9 == 8) for i, w in enumerate(words))


def table(spark, rows):
    """A documents table from (doc_id, text, source)."""
    return spark.createDataFrame([(*r, "x", "x", "x", "x", "x", "x") for r in rows], SCHEMA)


ODD_TEXTS = [None, "", " \n\t ", "one", "ß \u00a0 \U0001f600", "\x00", "a" * 300_000, "word " * 60_000, "= " * 5_000,
             "1.2.3.4.5.6.7.8 +1+1 @@ a@b", "😀" * 50 + " GB82 WEST 1234 5698 7654 32"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    rows = [(i, t, ["a", "b", None][i % 3]) for i, t in enumerate(ODD_TEXTS)]
    rows += [(None, "no id at all here", "a"), (None, None, None), (1, "", "b"), (1, "", "b"),
             (50, prose(1, 80), "a"), (50, prose(1, 80), "a"), (51, prose(2, 80), None)]
    return table(spark, rows).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return table(spark, [])

"""Small document tables that the corpus tests build themselves."""

from __future__ import annotations

import random

import pytest

WORDS = "ab cd ef gh ij kl mn op qr st uv wx yz".split()


@pytest.fixture(scope="session")
def texts() -> list[tuple[int, str | None]]:
    """Made-up documents with copies, near copies, shared passages, junk, and null, empty and short texts."""
    rng = random.Random(5)

    def prose(n: int) -> list[str]:
        return ["".join(rng.choices(WORDS, k=3)) for _ in range(n)]

    passage, base = prose(70), prose(120)
    rows: list[str | None] = [None, "", " \n\t", "One two", "one TWO", "lone"]
    rows += [" ".join(base), " ".join(base), " ".join(base[:-2] + ["other", "end"]), " ".join(base[:60] + prose(60))]
    rows += [" ".join(prose(20) + passage + prose(30)) for _ in range(4)]
    rows += [" ".join(prose(n)) for n in (1, 4, 5, 49, 50, 51, 300)]
    rows += ["same " * 200, "line one here\nline one here\n\n" * 3, "x" * 50_000, " ".join(prose(3000))]
    return list(enumerate(rows, 1))


@pytest.fixture(scope="session")
def documents(spark, texts):
    """The texts with repeated rows and extra columns named like the operators' own."""
    rows = [(i, t, "en", i % 3, "x") for i, t in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, size int, id string").repartition(3).cache()


@pytest.fixture(scope="session")
def nothing(documents):
    return documents.where("false")

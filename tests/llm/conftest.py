import random

import pytest

#: Columns whose names the operators use inside; they must neither clash nor change.
CLASHING = ["id", "row", "place", "bucket", "kept", "score", "n_words"]
SCHEMA = "doc_id long, text string, " + ", ".join(f"{c} string" for c in CLASHING)


def prose(seed: int, words: int, vocabulary: int = 5000) -> str:
    """Made-up text for tests: numbered words in a random order."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


def documents(spark, rows):
    """A documents table of (doc_id, text) with more columns than the operators need."""
    return spark.createDataFrame([(i, text, *[f"{c}{i}" for c in CLASHING]) for i, text in rows], SCHEMA)


@pytest.fixture(scope="session")
def odd_rows():
    """Null, empty, wordless, one-word and very long texts, a repeated row and a row without an id."""
    long = prose(1, 60_000)
    return [(1, None), (2, ""), (3, " \n\t "), (4, "word"), (5, long), (6, "x" * 300_000), (7, prose(7, 80)),
            (7, prose(7, 80)), (8, "é ½ — 漢字"), (None, prose(7, 80)), (9, long + " end")]

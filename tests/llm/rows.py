"""Small document tables for the tests; all texts are made up for them."""

import random

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars int, n_words string, "
          "shard string, fingerprint string")

WORDS = ("the river of stone and a quiet garden in winter that light was over old houses with "
         "seven boats for morning trade as it is").split()


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    words = [rng.choice(WORDS) + rng.choice(["", "", "", "s", "ing"]) for _ in range(n)]
    return " ".join(w + ("." if i % 11 == 10 else "") for i, w in enumerate(words))


def odd_documents() -> list[tuple]:
    """Nulls, empty and blank texts, copies, repeated rows, one long text, clashing column names."""
    texts = [None, "", " \n\t ", "one", "é ß 漢字 \U0001F600 x", prose(1, 60), prose(1, 60), prose(2, 60),
             prose(3, 30_000), "###*** ### $$$ " * 30, "a" * 5000, "1 " * 400, "tail\0zero " * 30]
    rows = [(i, t, "en" if i % 3 else None, None if i % 4 == 0 else f"s{i % 3}", 1, "w", "x", "f")
            for i, t in enumerate(texts)]
    return rows + [rows[5], rows[5], rows[0]]


def documents(spark, rows=None):
    return spark.createDataFrame(odd_documents() if rows is None else rows, SCHEMA)

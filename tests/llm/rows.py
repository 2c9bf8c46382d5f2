"""Small tables for the tests. All texts, keys and passwords in them are made up."""

import random


def prose(seed: int, n_words: int) -> list[str]:
    """Made-up words."""
    rng = random.Random(seed)
    return ["".join(rng.choice(["ka", "lo", "mi", "ter", "su", "ven", "do", "ri"]) for _ in range(rng.randint(1, 4))) for _ in range(n_words)]


def documents(spark, texts, **columns):
    """One row for each text, numbered from 0, with constant extra ``columns``."""
    names = ["doc_id", "text", *columns]
    kinds = ["doc_id long", "text string", *(f"{c} string" for c in columns)]
    rows = [(i, t, *columns.values()) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, ", ".join(kinds)).select(names)

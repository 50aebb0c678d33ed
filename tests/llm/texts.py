"""Texts and tables made up for the tests."""

import random

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, n: int, vocabulary: int = 5000) -> list[str]:
    """``n`` invented words."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary):x}" for _ in range(n)]


def documents(spark, rows):
    """A documents table from ``(doc_id, text)`` or ``(doc_id, text, lang, source)`` rows."""
    full = [(*r, "en", "web")[:4] if len(r) == 2 else r for r in rows]
    return spark.createDataFrame([(*r, len(r[1] or "")) for r in full], DOCS)

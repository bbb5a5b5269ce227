"""Small document tables that the corpus tests build, odd rows included."""

from __future__ import annotations

import random

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, n: int, vocabulary: int = 4000) -> str:
    """`n` invented words in sentences and lines."""
    r = random.Random(seed)
    words = [f"w{int(vocabulary * r.random() ** 2)}a" for _ in range(n)]
    return " ".join(w + ("\n" if r.random() < 0.03 else "." if r.random() < 0.1 else "") for w in words)


def documents(spark, texts: dict, sources: dict | None = None):
    """A documents table; ids may repeat as (id, copy) keys and may be None."""
    rows = []
    for key, text in texts.items():
        doc_id = key[0] if isinstance(key, tuple) else key
        rows.append((doc_id, text, "en", (sources or {}).get(key, "src0"), None if text is None else len(text)))
    return spark.createDataFrame(rows, DOCS)


def clashing(docs):
    """The same rows with extra columns named like those that operators use inside."""
    for name in ("id", "fp", "kept", "position", "rule", "size", "items", "n_words", "kept_id", "of", "words", "root"):
        docs = docs.selectExpr("*", f"'x' AS {name}")
    return docs

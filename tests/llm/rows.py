"""Small tables for the corpus tests. All texts, pages and credentials in them are made up for the tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {"xx": "ka lo mi ren tu sha bel dor fi gan".split(), "yy": "ost pru wem jix qua zol hüv nät ßik eck".split()}


def prose(rng: random.Random, words: int, lang: str = "xx") -> str:
    """Sentences of invented words."""
    made = ["".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words)]
    return " ".join(w + ("." if k % 9 == 8 else "") for k, w in enumerate(made))


def documents(spark, texts, langs=None, sources=None, first_id: int = 1):
    """A documents table with the given texts, and extra columns named like some that the operators make."""
    rows = [
        (first_id + k, t, langs[k] if langs else "xx", sources[k] if sources else "s", len(t or ""))
        for k, t in enumerate(texts)
    ]
    from pyspark.sql import functions as F

    table = spark.createDataFrame(rows, SCHEMA)
    return table.withColumns({c: F.lit("extra") for c in ("fingerprint", "score", "row", "shard", "block", "kind", "tokens", "edits", "words")})


#: Null, empty, blank, one letter, symbols only, a repeated row, and a very long text.
ODD_TEXTS = [None, "", " \n\t", "a", "!!! ### 123", "same text here", "same text here", "long " * 60_000]

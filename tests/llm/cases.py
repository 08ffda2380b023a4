"""Small document tables with odd rows, for the corpus operators."""

from __future__ import annotations

import random

DOCS = "doc_id long, text string, source string, judged string, key string, n_chars long"


def prose(seed: int, n: int = 120) -> str:
    """Made-up sentences: ``n`` words drawn from a few hundred."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("aeilnorst", k=rng.randint(2, 9))) for _ in range(n)]
    return " ".join(w + "." * (i % 12 == 11) for i, w in enumerate(words))


def odd_documents(spark, texts=()):
    """Documents with missing, empty, blank, repeated, short and very long texts.

    ``judged`` and ``key`` are extra columns whose names the operators also use.
    """
    odd = [None, "", " \n\t ", "one", prose(1), prose(1), prose(2, 60_000), "é" * 5000, prose(3) + "\n" + prose(3)]
    rows = [(i, t, ["a", "b", None][i % 3], "x", None, len(t or "")) for i, t in enumerate([*odd, *texts])]
    return spark.createDataFrame(rows, DOCS)

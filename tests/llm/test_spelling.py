"""Words one letter apart, against edit distances of all pairs."""

from __future__ import annotations

import random
import zlib

import pytest
from pyspark.sql import functions as F

from tabulon.llm import spelling
from tests.llm.cases import odd_documents


def one_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[start + (len(a) == len(b)) :] == b[start + 1 :]


def brute_forms(words: dict[str, int]) -> dict[str, tuple]:
    near = {w: [v for v in words if one_apart(w, v)] for w in words}
    best = {w: min(v, key=lambda x: (-words[x], x)) for w, v in near.items() if v}
    form = {w: v for w, v in best.items() if words[v] >= 10 * words[w]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    return {w: (form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()}


@pytest.mark.parametrize("tile", [4096, 16])
def test_forms_match_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(spelling, "TILE_WORDS", tile)
    monkeypatch.setattr(spelling, "_LANES", tile)
    rng = random.Random(8)
    words = {"aaaaaaa": 5, "aaaaaaaa": 50, "aaaaaaaaa": 5000, "é" * 3000: 3, "é" * 2999: 30, "ab": 2, "abc": 20, "ba": 2}
    for _ in range(12):
        base = "".join(rng.choices("abcdefgé", k=rng.randint(7, 12)))
        words[base] = 10 ** rng.randint(1, 5)
        for _ in range(25):
            at, letter = rng.randrange(len(base)), rng.choice("abxÿ")
            changed = rng.choice([base[:at] + base[at + 1 :], base[:at] + letter + base[at:], base[:at] + letter + base[at + 1 :]])
            words.setdefault(changed, rng.choice([2, 3, 40, 500]))
            base = rng.choice([base, changed])
    words |= {f"shared{x}{y}": 2 for x in "abcdefghij" for y in "abcdefghij"}  # one half in common
    table = spark.createDataFrame(list(words.items()), "word string, n long").withColumn("length", F.lit("clash"))
    found = {r.word: tuple(r)[1:] for r in spelling.spelling_forms(table).select("word", "form", "root", "n", "n_near", "form_n").collect()}
    assert found == brute_forms(words)


def test_runs_lose_the_stated_letter(spark):
    docs = odd_documents(spark, ["Überraschung MÜLLERSTRASSE÷x don't internationally_known " * 3, "wonderful " * 9])
    found = sorted(r.word for r in spelling.damaged_runs(docs, 2).collect())
    want = []
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for doc_id, text in docs.select("doc_id", "text").collect():
        letters = "".join(c if c.isascii() and c.isalpha() or "À" <= c <= "ÿ" else " " for c in text or "")
        for run in letters.translate(lower).split():
            mark = zlib.crc32(f"{doc_id}:{run}".encode())
            if len(run) >= 7:
                want.append(run if mark % 2 else run[: mark % len(run)] + run[mark % len(run) + 1 :])
    assert found == sorted(want)
    assert spelling.spelling_forms(spelling.counted_words(spelling.damaged_runs(docs.limit(0)))).count() == 0

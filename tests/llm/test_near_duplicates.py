"""Near-duplicate classes against brute force over shingles."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from tabulon.llm import near_duplicates as near
from tests.llm.cases import odd_documents, prose


def edited(text: str, changes: int, seed: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for i in rng.sample(range(len(words)), changes):
        words[i] = f"new{seed}x{i}"
    return " ".join(words)


def brute_classes(texts: dict[int, str | None]) -> dict[int, int]:
    bags = {}
    for i, text in texts.items():
        words = (text or "").encode().split()
        bags[i] = Counter(zip(*[words[k:] for k in range(5)])) if len(words) > 4 else Counter([tuple(words)] if words else [])
    label = {i: i for i in texts}
    for a in texts:
        for b in texts:
            both = (bags[a] | bags[b]).total()
            if a < b and both and (bags[a] & bags[b]).total() >= 0.8 * both:
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = {i: new if x == old else x for i, x in label.items()}
    return label


def test_signature_estimates_weighted_similarity():
    errors = []
    for seed in range(40):
        text = prose(seed, 300) + " " + prose(seed, 100)
        a, b = (near.shingle_cells(near.word_hashes(t)) for t in (text, edited(text, seed % 20, seed)))
        true = len(np.intersect1d(a, b)) / len(np.union1d(a, b))
        errors.append((near.dart_signature(a, 512) == near.dart_signature(b, 512)).mean() - true)
    assert abs(np.mean(errors)) < 0.01 and np.max(np.abs(errors)) < 0.1


def test_words_are_hashed_alike_in_slices(monkeypatch):
    text = prose(9, 500)
    whole = near.word_hashes(text)
    monkeypatch.setattr(near, "_SLICE", 50)
    assert len(whole) == 500 and (near.word_hashes(text) == whole).all()


def test_classes_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near, "TILE_TEXTS", 8)  # buckets of the large group span tiles
    base, other = prose(50, 300), prose(51, 150)
    texts = [edited(base, k % 8, k) for k in range(40)] + [base] * 5 + [edited(other, k, k) for k in (0, 1, 2, 30)]
    texts += [prose(60), prose(60) + "\n", "only three words", "only three  words"]
    docs = odd_documents(spark, texts)
    found = {r.doc_id: r.class_id for r in near.duplicate_classes(docs).collect()}
    assert found == brute_classes({r.doc_id: r.text for r in docs.collect()})


@pytest.mark.parametrize("tile_texts", [512, 16])
def test_pairs_just_above_the_threshold_among_many_just_below(spark, monkeypatch, tile_texts):
    monkeypatch.setattr(near, "TILE_TEXTS", tile_texts)
    monkeypatch.setattr(near, "COMPARED_TEXTS", tile_texts)
    words = prose(70, 400).split()

    def marked(*marks: int) -> str:
        return " ".join(f"new{marks[i // 40]}" if i % 40 == 20 else word for i, word in enumerate(words))

    texts = [marked(*[k] * 10) for k in range(60)]  # 0.78 from one another
    for k in range(100, 108):
        texts += [marked(k, k, *[k + 100] * 8), marked(k, k, *[k + 200] * 8)]  # 0.82 from each other
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    want = brute_classes(dict(enumerate(texts)))
    assert len(set(want.values())) == 68
    assert {r.doc_id: r.class_id for r in near.duplicate_classes(docs).collect()} == want


def test_no_documents(spark):
    assert near.duplicate_classes(odd_documents(spark).limit(0)).count() == 0
    assert near.duplicate_classes(odd_documents(spark).where("doc_id < 3")).where("doc_id = class_id").count() == 3

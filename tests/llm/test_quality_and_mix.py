"""Quality rules against held-out labels and brute-force counts; the mix against its totals."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from tabulon.llm import quality_rules as quality
from tabulon.llm import source_mixing as mixing
from tests.llm.cases import odd_documents, prose


@pytest.mark.parametrize("text", ["", "a b c a b c", "x  y\nx  y\n\nz", "A! B# É\x0bq", "a a a a", prose(5) + " " + prose(5)])
def test_counts_match_brute_force(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in (i, i + 1, i + 2)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    counts = dict(zip(quality.COUNTS, quality.count_text(text)))
    assert counts["n_words"] == len(words)
    assert counts["word_chars"] == sum(map(len, words))
    assert counts["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))
    assert counts["n_dup_lines"] == sum(line in lines[:i] for i, line in enumerate(lines))
    assert counts["n_repeat_words"] == len(repeated)


def test_rules_hold_on_documents_not_learned_from(spark):
    def text(i):  # made-up poor documents: shouting, or words followed by symbols
        good = prose(i)
        return good if i % 3 else good.upper().replace(" ", "!! ") if i % 2 else good.replace(" ", "$$$ ")

    docs = spark.createDataFrame([(i, text(i), "x") for i in range(400)], "doc_id long, text string, judged string")
    labels = docs.selectExpr("doc_id", "cast(doc_id % 3 != 0 as int) quality").where("doc_id < 200")
    rules = quality.fit_rules(docs, labels)
    unseen = quality.judge(docs, rules).where("doc_id >= 200").selectExpr("doc_id % 3 != 0 good", "judged.kept").collect()
    assert len(unseen) == 200 and all(r.good == r.kept for r in unseen)


def test_quality_of_odd_documents(spark):
    docs = odd_documents(spark)
    assert quality.fit_rules(docs, spark.createDataFrame([], "doc_id long, quality int")) == []
    labels = spark.createDataFrame([(4, 1), (4, 1), (5, None), (None, 0)], "doc_id long, quality int")
    judged = quality.judge(docs, quality.fit_rules(docs, labels), "verdict")
    assert judged.columns == [*docs.columns, "verdict"]
    kept = {r.doc_id: r.verdict.kept for r in judged.collect()}
    assert [kept[i] for i in range(9)] == [False, False, False, False, True, True, True, False, False]
    assert quality.judge(docs.limit(0), []).count() == 0


def test_flight_keeps_totals_and_chances():
    rng = np.random.default_rng(1)
    size = rng.integers(1, 500, 300).astype(float)
    sums = []
    for _ in range(200):
        prob = np.full(300, 0.3)
        mixing.cube_flight(prob, size, rng, 300)
        assert ((prob > 0) & (prob < 1)).sum() <= 2
        assert np.isclose(prob.sum(), 90) and np.isclose(prob @ size, 0.3 * size.sum())
        sums.append(prob)
    assert abs(np.mean(sums, 0) - 0.3).max() < 0.15


def test_mix_reaches_targets_over_several_levels(spark, monkeypatch):
    sized = spark.range(3000).selectExpr(
        "id doc_id", "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 3 = 0 THEN 'b' WHEN id < 9 THEN NULL ELSE 'c' END source",
        "CASE WHEN id = 5 THEN 0L ELSE 20 + id * id % 400 END size",
    )
    monkeypatch.setattr(mixing, "BLOCK_DOCS", 64)
    weights = mixing.cycled_weights(sized)
    first = mixing.mix_sources(sized, weights).toPandas()
    assert sorted(first["doc_id"]) == list(range(3000)) and first["copies"].max() <= 3
    assert (weights.orderBy(weights.source.isNull(), "source").toPandas()["weight"].tolist()) == [1, 2, 3, 1]
    total = first["size"].sum()
    for _, rows in first.groupby(first["source"].fillna("")):
        target = rows["target"].iloc[0]
        assert abs((rows["size"] * rows["copies"]).sum() - target) <= max(20, 0.01 * target)
    assert np.isclose(first.drop_duplicates("source")["target"].sum(), total)
    again = mixing.mix_sources(sized.repartition(7), weights).toPandas()
    assert dict(zip(first["doc_id"], first["copies"])) == dict(zip(again["doc_id"], again["copies"]))


def test_mix_of_odd_and_empty_tables(spark):
    docs = odd_documents(spark)
    sized = docs.select("doc_id", "source", mixing.word_count(docs.text).alias("size"))
    mixed = mixing.mix_sources(sized, mixing.cycled_weights(sized)).collect()
    assert len(mixed) == 9 and all(r.copies * r.size <= 3 * r.size for r in mixed)
    none = sized.limit(0)
    assert mixing.mix_sources(none, mixing.cycled_weights(none)).count() == 0

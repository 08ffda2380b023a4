"""Vector search against all products; token counts and packing against the tokenizers."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabulon.llm import packing, token_counts, vector_search
from tabulon.llm.token_counts import TOKENIZER, token_count, tokenizer_file
from tests.llm.cases import odd_documents, prose

SPECIAL = ["a <|endoftext|> b<|endoftext|>", "  two  spaces \n\n end ", "it's 12\u00a0345 ǅé\u0301 \x1c\x85x 中文😀"]


@pytest.mark.parametrize("scale", [1.0, 1e9])
def test_top_k_matches_all_products(spark, monkeypatch, scale):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 16)
    monkeypatch.setattr(vector_search, "MERGE_LISTS", 2)
    values = np.random.default_rng(3).integers(-9, 9, (150, 4)) * scale / 64
    rows = [(i, v.tolist()) for i, v in enumerate(values)]
    odd = [(200, None), (201, [1.0, None]), (202, [float("nan")]), (203, [float("inf"), 0.0]), (204, []), (205, [scale])]
    table = spark.createDataFrame([*rows, *odd], "id long, v array<double>")
    vectors = table.select("id", vector_search.scaled_codes(F.col("v")).alias("codes"))
    found = vector_search.top_k(vectors, F.col("id") % 10 == 0, 7).toPandas()
    codes = np.zeros((152, 4), np.int64)
    codes[:150], codes[151, 0] = np.floor(values * 64), int(64 * scale)
    ids = np.array([*range(150), 204, 205])
    assert sorted(set(found["query_id"])) == list(range(0, 150, 10))
    for query, lines in found.groupby("query_id"):
        scores = codes @ codes[query]
        best = [i for i in np.lexsort((ids, -scores)) if ids[i] != query][:7]
        lines = lines.sort_values("rank")
        assert lines["id"].tolist() == ids[best].tolist() and lines["score"].tolist() == scores[best].tolist()


def test_top_k_of_few_vectors(spark):
    few = spark.createDataFrame([(0, [1]), (1, [2])], "id long, codes array<long>")
    assert [tuple(r) for r in vector_search.top_k(few, F.col("id") == 0).collect()] == [(0, 1, 1, 2)]
    assert vector_search.top_k(few.limit(0), F.col("id") == 0).count() == 0
    assert vector_search.top_k(few.limit(1), F.lit(True)).count() == 0


def test_token_counts_match_the_tokenizer(spark):
    docs = odd_documents(spark, SPECIAL)
    path = tokenizer_file(TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    for text, n in docs.select("text", token_count(spark, F.col("text"), path)).collect():
        assert n == len(tokenizer.encode(text or "", add_special_tokens=False).ids)


def test_packing_round_trip(spark):
    docs = odd_documents(spark, [*SPECIAL, *(prose(i, 30 + 7 * i) for i in range(60))])
    path = tokenizer_file(packing.TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.pack(docs.repartition(3), path).toPandas()
    for doc_id, text in docs.select("doc_id", "text").collect():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        own = pieces[pieces["doc_id"] == doc_id].sort_values("start")
        assert own["start"].tolist() == [0, *own["length"].cumsum()[:-1]] and own["length"].sum() == len(ids)
        assert (own["doc_tokens"] == len(ids)).all()
        assert all(zlib.crc32(ids[p.start : p.start + p.length].tobytes()) == p.ids_crc32 for p in own.itertuples())
    padding = 0
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        total = sequence["length"].sum()
        assert total <= 2048 and sequence["offset"].tolist() == [0, *sequence["length"].cumsum()[:-1]]
        padding += 0 if total & (total - 1) == 0 else 2048 - total
    assert padding < 0.02 * pieces["length"].sum()
    assert packing.pack(docs.limit(0), path).count() == 0


def test_packing_of_long_blanks_and_ids_beyond_doubles(spark):
    path = tokenizer_file(packing.TOKENIZER)
    texts = {2**60 + 1: "\n" * 1_000_000, 2**60 + 3: " " * 3_000_000 + "x", None: "a b"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(1)
    pieces = packing.pack(docs, path).groupBy("doc_id").agg(F.sum("length")).collect()
    tokenizer = Tokenizer.from_file(path)
    assert dict(map(tuple, pieces)) == {i: len(tokenizer.encode(t).ids) + 1 for i, t in texts.items()}


def test_token_cache_keeps_no_long_pieces():
    with open(tokenizer_file(TOKENIZER), encoding="utf-8") as file:
        definition = file.read()
    cache: dict[str, int] = {}
    texts = ["x" * 5000 + " 山川" * 30, "x" * 5000 + " word"]
    counts = token_counts.count_tokens(texts, definition, {}, cache)
    assert counts == [len(Tokenizer.from_str(definition).encode(t, add_special_tokens=False).ids) for t in texts]
    assert cache and max(map(len, cache)) <= token_counts.CACHED_LETTERS


def test_cuts_are_the_cheapest():
    rng = np.random.default_rng(5)
    for _ in range(50):
        places = np.concatenate(([0], np.cumsum(rng.integers(1, 10, 12))))
        penalties = rng.integers(0, 6, 13)
        best = {0: 0}
        for j in range(1, 13):
            best[j] = min(best[i] + 12 - (places[j] - places[i]) + penalties[j] for i in range(j) if places[j] - places[i] <= 12)
        cuts = packing.plan_cuts(places, penalties, 12)
        cost = sum(12 - (b - a) + penalties[places.tolist().index(b)] for a, b in zip(cuts, cuts[1:]))
        assert cuts[0] == 0 and cuts[-1] == places[-1] and cost == best[12]

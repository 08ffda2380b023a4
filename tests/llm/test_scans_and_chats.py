"""Secret, licence and URL scans, chat rendering, and the pipeline, on small made-up rows."""

from __future__ import annotations

import random
import re
import time

import pytest
from pyspark.sql import functions as F

from tabulon.llm import chat_format, license_scan, secret_scan, url_filter
from tests.llm.cases import odd_documents, prose


def random_key(seed: int, alphabet: str, n: int) -> str:
    return "".join(random.Random(seed).choices(alphabet, k=n))


def test_known_secrets_match_python(spark):
    # Credentials made up for this test.
    texts = [
        "é😀 password = 'hunter22' and TOKEN: abc, token=secret=123456", "AKIA" + "Q7" * 8 + " AKIASHORT", "x" + "0a" * 12 + "g" + "f" * 23,
        'api_key":"k-1/2+3" passwd=12345', "secret: token = longvalue123",
    ]
    docs = odd_documents(spark, texts)
    found = secret_scan.with_known_secrets(docs).select("text", secret_scan.spans_text(F.col("known"))).collect()
    assign = re.compile(secret_scan.ASSIGNMENT, re.A)
    for text, spans in found:
        text, want = text or "", []
        want += [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
        want += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        want += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        assert spans == ",".join(f"{secret_scan.KINDS[k]}:{a}:{b}" for a, k, b in sorted(want))


def test_random_tokens_are_found_and_plain_ones_left(spark):
    base64 = secret_scan.ALPHABETS[-1]
    keys = [random_key(i, base64, 40) for i in range(30)]  # made up for this test
    plain = ["the-quick-brown-fox-jumps-2024", "international_organisation_1", "zzzzzzzzzzzzzzzzzzzzzzzz1", "section12section13section14"]
    docs = odd_documents(spark, [f"see {k} here" for k in [*keys, *plain]])
    spans = {r.doc_id: r.secrets for r in secret_scan.find_secrets(docs).collect()}
    found = [bool(spans[9 + i]) for i in range(34)]
    assert sum(found[:30]) >= 27 and not any(found[30:]) and not any(spans[i] for i in range(9))


def test_masking(spark):
    spans = "array<struct<from_byte:int,to_byte:int>>"
    rows = [("0123456789", [(1, 4), (2, 3), (3, 6), (8, 10)]), ("é😀x", [(2, 6)]), ("", []), ("ab", []), ("abcd", [(0, 2), (2, 4)])]
    out = spark.createDataFrame(rows, f"t string, s {spans}").select(secret_scan.mask_spans(F.col("t"), F.col("s"), "#"))
    assert [r[0] for r in out.collect()] == ["0#67#", "é#x", "", "ab", "##"]


def test_time_follows_the_number_of_matches(spark):
    # Hex strings made up for this test.
    keys = " ".join(f"é {i:032x}" for i in range(40_000))
    docs = spark.createDataFrame([(0, keys[: 35 * 2_000]), (1, keys)], "doc_id long, text string").repartition(2)
    seconds = []
    for i in (0, 1):
        own = docs.where(F.col("doc_id") == i)
        begin = time.monotonic()
        masked, n = own.select(secret_scan.masked_text(F.col("text"), 30), F.size(secret_scan.known_secrets(F.col("text")))).first()
        seconds.append(time.monotonic() - begin)
        assert n == masked.count("[SECRET]") == [2_000, 40_000][i] and masked.count("é") == n
    assert seconds[1] < 30


@pytest.mark.parametrize("alphabet, n", [("0123456789ABCDEF", 40), ("0123456789abcdef", 40), (secret_scan.ALPHABETS[-1], 40), (secret_scan.ALPHABETS[-1], 32)])
def test_most_random_keys_are_found(spark, alphabet, n):
    # Keys made up for this test, among as many plain tokens.
    keys = [random_key(i, alphabet, n) for i in range(400)]
    plain = [f"{prose(i, 3).replace(' ', '-').replace('.', '')}-international-{2000 + i}" for i in range(400)]
    docs = spark.createDataFrame([(i, f"see {k} here") for i, k in enumerate(keys + plain)], "doc_id long, text string")
    cutoff = secret_scan.discovery_cutoff(docs)
    strong = F.exists(secret_scan.tested_tokens(F.col("text")), lambda t: t["strength"] >= cutoff)
    found = {r[0] for r in docs.where(strong).select("doc_id").collect()}
    assert sum(i < 400 for i in found) >= 360 and sum(i >= 400 for i in found) <= 8


def test_licences(spark):
    texts = [
        "Used under the MIT License, under\nthe mit license.", "CC-BY-NC and Apache License, Version 2.0", "cc by ncé",
        "This is licensed under the GNU General Public License, version 3.", "the version of the license is public", "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this Software",
    ]
    found = {r.doc_id: r for r in license_scan.find_licenses(odd_documents(spark, texts)).collect()}
    assert [found[9 + i].labels for i in range(7)] == [["mit"], ["apache-2", "cc-by-nc"], [], ["gpl-3"], [], [], ["mit"]]
    assert found[9].places == [1, 5] and found[9].n_words == 9 and sorted(found[10].places) == [0, 4]
    assert found[12].phrase_labels == [] and found[12].score == 1.0
    assert [found[i].n_words for i in range(5)] == [0, 0, 0, 1, 120] and not any(found[i].labels for i in range(9))
    assert license_scan.find_licenses(odd_documents(spark).limit(0)).count() == 0


def test_licence_headers_of_source_files(spark):
    header = "it under the terms of the GNU {} Public License as published by\n * the Free Software Foundation{} version {} of the License, or"
    cases = [
        ("General", ", either", 3, ["gpl-3"]), ("General", "; either", 2, ["gpl-2"]), ("General", ";", 2, ["gpl-2"]),
        ("Affero General", ", either", 3, ["agpl-3"]), ("Lesser General", ", either", 3, ["lgpl"]),
    ]
    docs = odd_documents(spark, [header.format(*case[:3]) for case in cases])
    found = {r.doc_id: r.labels for r in license_scan.find_licenses(docs).collect()}
    assert [found[9 + i] for i in range(len(cases))] == [case[3] for case in cases]


def test_licence_places_match_brute_force(spark):
    rng = random.Random(5)
    words = "under the mit license apache version 2 cc by nc gnu general public".split()
    texts = [" ".join(rng.choices(words, k=400)) for _ in range(30)] + ["Under the MIT license; " * 5_000]
    for text in texts[:30:2]:
        at = rng.randrange(len(text))
        texts.append(f"{text[:at]} cc-by-nc apache license, version 2 {text[at:]}")
    found = {r.doc_id: r for r in license_scan.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for i, text in enumerate(texts):
        own = re.findall("[a-z0-9]+", text.lower())
        want = {p: [k for k in range(len(own)) if own[k : k + len(p.split())] == p.split()] for p in license_scan.PHRASES}
        assert found[i].places == sorted(sum(want.values(), [])) and found[i].n_words == len(own)
        assert found[i].phrase_labels == sorted(license_scan.PHRASES[p] for p in want if want[p])


def test_url_rules_and_model(spark):
    urls = [
        None, "", "no scheme/path", "HTTP://A.Example.NET/en/x?y#z", "http://a.net", "http://net/", "x://b.example.com/de/1",
        "http://casino-free-bets.example.com/en/5", "https://city-library.example.com/en/5", "http://É.org/fr/", "http://badexample.com/de/1",
    ]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("host", F.lit("clash"))
    model = url_filter.fit_url_model(url_filter.default_labels(spark))
    found = [tuple(r)[1:5] for r in url_filter.judge_urls(pages, model).orderBy("page_id").collect()]
    assert found[:3] == [("", "", None, "allow")] * 3
    assert found[3] == ("a.example.net", "/en/x", "example.net/en/", "allow")
    assert found[4][:3] == ("a.net", "", None) and found[5][2:] == ("net/", "block") and found[6][2:] == ("example.com/de/", "block")
    assert [f[3] for f in found[7:9]] == ["block", "allow"] and found[9][2:] == ("org/fr/", "allow") and found[10][2] is None


def test_url_model_on_held_out_hosts(spark):
    labelled = url_filter.default_labels(spark)
    held = F.pmod(F.xxhash64(F.regexp_extract("url", "//([^/]*)[.]example", 1)), F.lit(4)) == 0
    model = url_filter.fit_url_model(labelled.where(~held))
    pages = labelled.where(held).withColumnRenamed("label", "page_id")
    hits = url_filter.judge_urls(pages, model, []).select(((F.col("verdict") == "block") == (F.col("page_id") == 1)).cast("int"))
    assert hits.toPandas().iloc[:, 0].mean() > 0.75


def test_url_model_judges_paths(spark):
    # Addresses made up for this test.
    unwanted = ["/online-casino/free-spins", "/2024/cheap-pills-discount.html", "/en/casino/jackpot-bonus", "/blog/payday-loans-now"]
    wanted = ["/history/old-bridges", "/2024/library-opening-hours.html", "/en/science/climate", "/blog/garden-in-spring"]
    hosts = ["www.library.example.com", "city-museum.example.com", "university.example.com"]
    rows = [(int(path in unwanted), f"https://{host}{path}") for host in hosts for path in unwanted + wanted]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    judged = url_filter.judge_urls(pages, url_filter.fit_url_model(url_filter.default_labels(spark)), [])
    assert [r for r in judged.collect() if (r.verdict == "block") != (r.page_id == 1)] == []


def test_chats_keep_only_maximal_conversations(spark):
    # Chat turns made up for this test.
    a, b, c = ("user", "hi"), ("assistant", "hello"), ("user", "bye")
    chats = {1: [a], 2: [a, b], 3: [a, b, c], 4: [a, b, c], 5: [b, a], 6: [a, c], 7: [("user", None)], 8: [("user", "")]}
    rows = [(i, n * 2, *turn) for i, turns in chats.items() for n, turn in enumerate(turns)]
    rows += [rows[0], (None, 0, "user", "lost")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("last", F.lit(1))
    found = {r.conv_id: r for r in chat_format.format_chats(turns).collect()}
    assert sorted(found) == [3, 5, 6, 7, 8] and found[3].n_copies == 2 and found[3].n_turns == 3
    assert found[3].text == "<|user|>\nhi\n<|assistant|>\nhello\n<|user|>\nbye\n"
    assert chat_format.format_chats(turns.limit(0)).count() == 0


def test_pipeline_stages(spark, tmp_path):
    import corpus_pipeline

    key = random_key(1, "0123456789abcdef", 40)  # made up for this test
    docs = odd_documents(spark, [prose(i) + f" token = {key}" for i in range(100, 130)])
    docs.select("doc_id", F.lit(1).alias("quality")).write.parquet(f"{tmp_path}/labels.parquet")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        frame = stage(spark, docs, str(tmp_path))
        assert name == "packing" or frame.columns == docs.columns
        frame.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        kept[name] = {r.doc_id for r in docs.select("doc_id").collect()}
        if name == "secrets":
            assert docs.where(F.col("text").contains(key)).count() == 0
            assert docs.where("n_chars != length(text)").count() == 0
    assert kept["quality rules"] == {4, 5, 6, *range(9, 39)}
    assert kept["near duplicates"] == kept["secrets"] == {4, 6, *range(9, 39)}
    assert kept["packing"] == kept["source mix"]


def test_stages_keep_rows_that_share_an_id_and_columns_of_any_name(spark):
    import corpus_pipeline

    # A key made up for this test.
    key = random_key(2, "0123456789abcdef", 40)
    texts = [(5, prose(200)), (5, prose(201)), (3, prose(201)), (7, prose(202)), (7, prose(202)), (None, prose(203)), (None, prose(204) + f" token = {key}"), (8, None), (8, "")]
    rows = [(i, text, "a", "known", ["tokens"], 1, 2, 3, 4) for i, text in texts]
    names = "doc_id long, text string, source string, known string, tokens array<string>, secrets int, row int, doc int, copies int"
    docs = spark.createDataFrame(rows, names)
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    want = [prose(i) for i in (200, 201, 202, 203)] + [prose(204) + f" token = {key}", None, ""]
    assert kept.columns == docs.columns and sorted(map(str, (r.text for r in kept.collect()))) == sorted(map(str, want))
    masked = corpus_pipeline.mask_secrets(spark, docs, "")
    assert masked.columns == docs.columns and masked.drop("text").exceptAll(docs.drop("text")).count() == 0
    changed = masked.exceptAll(docs).collect()
    assert len(changed) == 1 and changed[0].text == prose(204) + " [SECRET]"
    assert corpus_pipeline.mix_to_targets(spark, docs, "").columns == docs.columns


def test_source_mix_draws_rows_without_or_with_repeated_ids(spark):
    import corpus_pipeline

    rows = [(None if i % 10 == 0 else i // 4, prose(i, 20 + i % 5), "abc"[i % 3]) for i in range(300)]
    mixed = corpus_pipeline.mix_to_targets(spark, spark.createDataFrame(rows, "doc_id long, text string, source string"), "").collect()
    total = sum(len(text.split()) for _, text, _ in rows)
    for source, share in zip("abc", (1 / 6, 2 / 6, 3 / 6)):
        assert abs(sum(len(r.text.split()) for r in mixed if r.source == source) - share * total) <= 25
    assert {r.text for r in mixed if r.doc_id is None and r.source == "c"} == {text for i, text, source in rows if i is None and source == "c"}

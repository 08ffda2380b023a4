"""Overlaps, as-of joins, nearby places, resampling and friend circles against brute force, hot keys included."""

from __future__ import annotations

import datetime
import os
import random
import re
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tabulon.operators import graph, listings, nearby, overlap, resample, series, temporal
from tabulon.plans import relations
from tabulon.plans.common import reference_sql
from tests.oracle import compare_job
from tests.tables import write_tables


@pytest.mark.parametrize("paired", [1000, 6, 0])
def test_similar_sets_with_members_of_a_third_of_all(spark, monkeypatch, paired):
    monkeypatch.setattr(overlap, "PAIRED_SETS", paired)
    rng = random.Random(3)
    sets = {f"s{i:03}": {f"m{int(rng.paretovariate(0.7)) % 60}" for _ in range(rng.choice([1, 1, 2, 5, 12]))} for i in range(150)}
    for i, name in enumerate(sets):
        sets[name] |= {"hot"} if i % 3 == 0 else {"warm"} if i % 5 == 0 else set()
    rows = [(s, m) for s, members in sets.items() for m in members]
    found = overlap.most_similar_sets(spark.createDataFrame([*rows, *rows[:9], (None, "hot"), ("s000", None)], "item string, member string"), 4)
    got: dict[str, list] = {}
    for r in found.orderBy("item", "rank").collect():
        got.setdefault(r.item, []).append((r.other, r.num_shared, r.similarity))
    for name, own in sets.items():
        scored = [(o, len(own & other), len(own & other) / len(own | other)) for o, other in sets.items() if o != name and own & other]
        assert got.get(name, []) == sorted(scored, key=lambda x: (-x[2], -x[1], x[0]))[:4]
    assert set(got) <= set(sets)


def test_last_tip_of_a_very_active_member(spark, monkeypatch, tmp_path):
    rng = random.Random(4)

    def time() -> str:
        return str(datetime.datetime(2020, 1, 1) + datetime.timedelta(seconds=rng.randrange(4000) * 997))

    users = ["busy"] * 6 + ["a", "b", "c"]
    tips = [{"user_id": rng.choice(users), "business_id": rng.choice("xyz"), "date": time()} for _ in range(400)]
    tips += tips[:20] + [{"user_id": "busy", "business_id": "x", "date": "soon"}]
    reviews = [{"review_id": str(i), "user_id": rng.choice([*users, "d"]), "business_id": "x", "date": time()} for i in range(400)]
    reviews += [{"review_id": f"t{i}", "user_id": t["user_id"], "business_id": "x", "date": t["date"]} for i, t in enumerate(tips[:50])]
    reviews += [{"review_id": "bad", "user_id": "busy", "business_id": "x", "date": "2020"}]
    folder = write_tables(spark, str(tmp_path), {"tips": tips, "reviews": reviews})
    monkeypatch.setattr(relations, "last_before", lambda *tables: temporal.last_before(*tables, slice_seconds=86_400))
    compare_job(spark, relations.last_tip_before_review, "", folder, reference_sql("last_tip_before_review"))


def test_places_in_dense_cells_at_the_pole_and_the_date_line(spark, monkeypatch):
    monkeypatch.setattr(nearby, "TILE_PLACES", 16)
    rng = np.random.default_rng(5)
    centres = [(40.0, -75.0, 70), (89.999, 0.0, 20), (-10.0, 180.0, 20), (51.0, 0.0, 20)]
    rows = []
    for lat, lon, n in centres:
        for dy, dx in rng.normal(scale=0.006, size=(n, 2)):
            east = (lon + dx / np.cos(np.radians(min(lat + dy, 89.99))) + 180) % 360 - 180
            tags = [str(t) for t in rng.integers(0, 4, rng.integers(0, 3))]
            rows.append((f"p{len(rows):03}", float(min(lat + dy, 90)), float(east), tags, float(rng.integers(1, 5)) if rng.random() < 0.9 else None))
    rows += [("p900", 40.0, -75.0, ["0"], 5.0), ("p901", 40.0, -75.0, ["0"], 1.0), ("p902", None, 1.0, ["0"], 1.0), ("p903", 40.0, -75.0, None, 1.0)]
    schema = "id string, latitude double, longitude double, tags array<string>, score double"
    found = {r.id: tuple(r)[1:] for r in nearby.nearby_rivals(spark.createDataFrame(rows, schema)).collect()}
    want = {}
    for own in rows:
        near = []
        for other in rows:
            if own[0] != other[0] and None not in (own[1], other[1], own[3], other[3]) and set(own[3]) & set(other[3]):
                km = float(nearby.distance_km(*map(np.float64, (*own[1:3], *other[1:3]))))
                if km <= 1:
                    near.append((km, other[0], None not in (own[4], other[4]) and other[4] > own[4]))
        if near:
            want[own[0]] = (len(near), sum(n[2] for n in near), min(near)[1], min(near)[0])
    assert found.keys() == want.keys() and sum(w[0] for w in want.values()) > 500
    assert all(found[i][:3] == want[i][:3] and abs(found[i][3] - want[i][3]) < 1e-9 for i in want)


def test_bootstrap_intervals(spark):
    rng = np.random.default_rng(6)
    rows = [("m", f"g{g:02}", float(x)) for g in range(14) for x in rng.poisson(20 + g // 7 * 0.5 + g * 0.05, 400)]
    table = spark.createDataFrame([*rows, ("m", None, 1.0), ("m", "g00", None), ("n", "one", 3.0)], "family string, name string, value double")
    found = resample.bootstrap_ranking(table, "family", "name", "value").toPandas().set_index("name")
    assert found.loc["one", ["n", "mean", "rank", "lo", "hi", "top_share"]].tolist() == [1, 3.0, 1, 3.0, 3.0, 1.0]
    groups = found[found["family"] == "m"]
    for name, own in groups.iterrows():
        values = np.array([v for _, g, v in rows if g == name])
        half = 1.96 * values.std() / 20
        assert own["n"] == 400 and np.isclose(own["mean"], values.mean())
        assert abs(own["lo"] - values.mean() + half) < 0.15 * half and abs(own["hi"] - values.mean() - half) < 0.15 * half
    assert np.isclose(groups["top_share"].sum(), 10) and sorted(groups["rank"]) == list(range(1, 15))
    assert (groups.sort_values("rank")["mean"].diff().dropna() <= 0).all()
    again = resample.bootstrap_ranking(table.repartition(5), "family", "name", "value").toPandas().set_index("name")
    assert again.loc[found.index].equals(found)


def test_interval_covers_the_true_mean():
    rng = np.random.default_rng(7)
    hits = 0
    for seed in range(300):
        values, counts = np.unique(rng.poisson(5, 60), return_counts=True)
        lo, hi = np.quantile(resample.resampled_means(values, counts, 500, seed), (0.025, 0.975))
        hits += lo <= 5 <= hi
    assert hits / 300 > 0.9


@pytest.fixture(scope="module")
def circle(spark):
    """Links of one very popular vertex and a random rest, and the neighbours of each."""
    rng = random.Random(8)
    links = {(0, i) for i in range(1, 300, 2)} | {tuple(sorted(rng.sample(range(300), 2))) for _ in range(500)} | {(400, 401)}
    near: dict[int, set[int]] = {}
    for a, b in links:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    edges = spark.createDataFrame([(b, a) if a % 2 else (a, b) for a, b in links] + [(0, 1), (5, 5)], "src long, dst long")
    return graph.undirected_links(edges), near


def test_triangles_around_a_popular_member(circle):
    links, near = circle
    found = {r.id: (r.num_links, r.num_triangles) for r in graph.triangle_counts(links).collect()}
    assert found == {v: (len(n), sum(b in near[a] for a, b in combinations(n, 2))) for v, n in near.items()}


def test_triangles_are_counted_on_numbers(circle):
    links, near = circle
    names = links.select(*[F.concat(F.lit("member "), c).alias(c) for c in ("a", "b")])
    counts = graph.triangle_counts(names)
    found = {r.id: (r.num_links, r.num_triangles) for r in counts.collect()}
    assert found == {f"member {v}": (len(n), sum(b in near[a] for a, b in combinations(n, 2))) for v, n in near.items()}
    joined = re.findall(r"\bdst#\d+(L?)", counts._jdf.queryExecution().executedPlan().toString())
    assert joined and all(joined)  # The plan marks whole numbers with an L.


def test_reach_is_within_its_error(circle):
    links, near = circle
    found = {(r.id, r.hops): r.num_reached for r in graph.reach_estimates(links, 3).collect()}
    assert len(found) == 3 * len(near)
    for v in near:
        seen = {v}
        for hop in (1, 2, 3):
            seen = seen.union(*(near[u] for u in seen))
            exact = len(seen) - 1
            assert abs(found[v, hop] - exact) <= max(2, 0.2 * exact)


def test_category_rules_match_brute_force(spark, data_root):
    folder = os.path.join(data_root, "odd")
    texts = [r[0] for r in spark.read.parquet(os.path.join(folder, "businesses.parquet")).select("categories").collect()]
    held = [s for t in texts if (s := frozenset(p.strip() for p in (t or "").split(",")) - {""})]
    counts: dict[frozenset, int] = {}
    for own in held:
        for k in range(1, len(own) + 1):
            for part in combinations(sorted(own), k):
                counts[frozenset(part)] = counts.get(frozenset(part), 0) + 1
    n, want = len(held), {}
    for items, count in counts.items():
        if len(items) > 1 and count * 200 >= n:
            for one in items:
                confidence = count / counts[items - {one}]
                want[tuple(sorted(items - {one})), one] = (count, count / n, confidence, confidence / (counts[frozenset([one])] / n))
    found = {(tuple(r.antecedent), r.consequent): tuple(r)[2:] for r in relations.category_associations(spark, folder).collect()}
    assert found.keys() == want.keys() and all(np.allclose(found[k], want[k]) for k in want)


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("tile", [256, 4])
def test_listings_of_one_place(spark, monkeypatch, tmp_path, tile):
    monkeypatch.setattr(listings, "TILE_LISTINGS", tile)
    rng, rows = random.Random(9), []
    names, streets = ["Joe's Café & Grill", "Joes Cafe Grill", "JOE'S CAFÉ GRILL!", "Blue Door Books", "Blue Door Book", "  ", "Ann"], ["12 Main St.", "12 main str", "12 Mian St", "1 2 Main St", "21 Main St", "12 Oak Avenue", ""]
    for i in range(90):
        place = rng.choice([(40.0, -75.0), (40.0, -75.008), (40.0, -75.02)])
        rows.append({
            "business_id": f"b{i:02}", "name": rng.choice(names), "address": rng.choice(streets), "latitude": place[0], "longitude": place[1],
            "review_count": rng.randrange(5), "is_open": 1,
        })
    folder = write_tables(spark, str(tmp_path), {"businesses": rows})

    def clean(text: str) -> str:
        return " ".join("".join(c if c.isalnum() else " " for c in text.lower()).split())

    def match(a: dict, b: dict) -> bool:
        pairs = [(clean(a[f]), clean(b[f])) for f in ("name", "address")]
        digits = [[c for c in t if c.isdigit()] for t in pairs[1]]
        km = float(nearby.distance_km(*[np.float64(p[f]) for p in (a, b) for f in ("latitude", "longitude")]))
        return km <= 1 and digits[0] == digits[1] and all(x and y and edits(x, y) * 5 <= max(len(x), len(y)) for x, y in pairs)

    group = {r["business_id"]: {r["business_id"]} for r in rows}
    for a, b in combinations(rows, 2):
        if match(a, b) and group[a["business_id"]] is not group[b["business_id"]]:
            joined = group[a["business_id"]] | group[b["business_id"]]
            group.update(dict.fromkeys(joined, joined))
    reviews = {r["business_id"]: r["review_count"] for r in rows}
    want = {i: (min(g, key=lambda x: (-reviews[x], x)), len(g)) for i, g in group.items() if len(g) > 1}
    found = {r[0]: tuple(r)[1:] for r in relations.duplicate_business_listings(spark, folder).collect()}
    assert found == want and len(want) > 20


def test_trends_and_spikes_of_short_series(spark):
    means = [("up", y, float(v)) for y, v in zip((2001, 2002, 2004, 2005, 2009), (1, 2, 4, 6, 9))]
    means += [("down", y, -float(y)) for y in range(2001, 2006)] + [("flat", y, 3.0) for y in range(2001, 2009)] + [("once", 2001, 1.0)]
    found = {r.name: tuple(r)[1:] for r in series.robust_trends(spark.createDataFrame(means, "name string, year int, mean double"), ["name"], "year", "mean").collect()}
    # Changes per year of "up": 1, 1, 5/4, 1, 1, 4/3, 1, 2, 1 and 3/4.
    assert found == {"up": (5, 1.0, "rising"), "down": (5, -1.0, "falling"), "flat": (8, 0.0, "none")}
    first = datetime.date(2020, 1, 1)
    values = {0: 5, 1: 5, 2: 16, 3: 5, 30: 15, 32: 5, 100: 90, 131: 5}
    daily = spark.createDataFrame([("s", first + datetime.timedelta(days=d), v) for d, v in values.items()], "site string, day date, aqi long")
    spikes = series.local_spikes(daily, ["site"], "day", "aqi").collect()
    assert [(r.day - first).days for r in spikes] == [2] and spikes[0]["median"] == 5.0 and spikes[0].mad == 0.0

"""Rating effects against a dense solution, and predictions for members of two opposite camps."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tabulon.operators import skew
from tabulon.operators.effects import rating_effects
from tabulon.plans import ratings
from tests.tables import write_tables


@pytest.mark.parametrize("task_rows", [1_000_000, 20])
def test_effects_minimise_the_penalised_squares(spark, monkeypatch, task_rows):
    monkeypatch.setattr(skew.hot_key_join, "__defaults__", ("n", "inner", skew.MAX_HOT, task_rows))
    rng = random.Random(8)
    # One item and one rater hold a third of the ratings each; one pair stands alone.
    rows = [(rng.choice(["hot", f"i{rng.randrange(15)}", "i1"]), rng.choice(["busy", f"r{rng.randrange(25)}", "r1"]), float(rng.randint(1, 5))) for _ in range(400)]
    rows += [("alone", "single", 5.0)] * 3
    found = rating_effects(spark.createDataFrame([*rows, ("hot", None, 1.0), ("hot", "r1", None)], "item string, rater string, value double"))
    names = sorted({("i", r[0]) for r in rows} | {("r", r[1]) for r in rows})
    place = {name: i for i, name in enumerate(names)}
    design = np.zeros((len(rows), len(names)))
    for line, (item, rater, _) in zip(design, rows):
        line[[place["i", item], place["r", rater]]] = 1
    values = np.array([r[2] for r in rows])
    want = np.linalg.solve(design.T @ design + np.eye(len(names)), design.T @ (values - values.mean()))
    got = {("i", r.item): r.effect for r in found.items.collect()} | {("r", r.rater): r.effect for r in found.raters.collect()}
    assert got.keys() == place.keys() and abs(found.mean - values.mean()) < 1e-12
    assert max(abs(got[name] - want[i]) for name, i in place.items()) < 2e-5


def test_shifted_stars_shift_the_fair_ratings(spark, tmp_path):
    rng = random.Random(9)
    reviews = [{"review_id": str(i), "business_id": rng.choice("abc"), "user_id": rng.choice("uvwxyz"), "stars": float(rng.randint(1, 5))} for i in range(60)]
    shifted = [r | {"stars": r["stars"] + 10} for r in reviews]
    plain, high = (
        {r.business_id: r for r in ratings.fair_business_ratings(spark, write_tables(spark, str(tmp_path / name), {"reviews": rows})).collect()}
        for name, rows in (("plain", reviews), ("high", shifted))
    )
    for name, row in plain.items():
        own = [r["stars"] for r in reviews if r["business_id"] == name]
        assert row.num_reviews == len(own) and abs(row.mean_stars - np.mean(own)) < 1e-9
        assert abs(high[name].adjusted_stars - row.adjusted_stars - 10) < 1e-4


def test_predictions_are_personal(spark, tmp_path):
    rng = random.Random(10)
    # Made-up reviews: members of one half love one half of the businesses and nothing else.
    pairs = [(u, b) for u in range(80) for b in range(60)]
    rng.shuffle(pairs)
    reviews = [
        {
            "review_id": str(i), "user_id": f"u{u}", "business_id": f"b{b}", "stars": 5.0 if u % 2 == b % 2 else 1.0,
            "date": "2020-05-01 00:00:00" if i < 2400 else "2021-05-01 00:00:00",
        }
        for i, (u, b) in enumerate(pairs[:3000])
    ]
    new = {"review_id": "new", "user_id": "nobody", "business_id": "new", "stars": 1.0, "date": "2021-01-01 00:00:00"}
    again = reviews[0] | {"review_id": "again", "date": "2021-02-01 00:00:00"}
    unread = new | {"review_id": "unread", "user_id": "u1", "date": "2021"}
    folder = write_tables(spark, str(tmp_path), {"reviews": [*reviews, new, again, unread]})
    got = {(r.user_id, r.business_id): r.predicted_stars for r in ratings.predicted_business_stars(spark, folder).collect()}
    later = {(r["user_id"], r["business_id"]): r["stars"] for r in reviews[2400:]}
    assert got.keys() == later.keys() | {("nobody", "new")}
    assert abs(got["nobody", "new"] - np.mean([r["stars"] for r in reviews[:2400]])) < 1e-6
    assert np.mean([(got[pair] - stars) ** 2 for pair, stars in later.items()]) < 0.5

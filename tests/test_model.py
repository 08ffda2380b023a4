"""The star model learns a clear text signal and rates the newer reviews by text alone."""

from __future__ import annotations

import random

from tabulon.plans import text
from tests.tables import write_tables


def test_learns_clear_signal(spark, tmp_path):
    # Made-up reviews whose rating is given away by one word among filler.
    rng = random.Random(3)
    words = {1.0: "awful", 2.0: "poor", 3.0: "okay", 4.0: "good", 5.0: "superb"}
    filler = ["the", "food", "was", "and", "we", "came", "back", "service", "place"]
    rows = []
    for i in range(600):
        stars = float(rng.randint(1, 5))
        body = rng.sample(filler, 5) + [words[stars]] + rng.sample(filler, 3)
        rows.append({"review_no": i, "user_id": "u", "business_id": "b", "stars": stars,
                     "text": " ".join(body), "date": f"{2020 + i % 5 // 4}-01-01 00:00:00"})
    odd = [{"review_no": 600 + k, "text": t, "date": d} for k, (t, d) in enumerate([(None, "x"), ("", "2020-01-01 00:00:00")])]
    d = write_tables(spark, str(tmp_path), {"rated_reviews": rows + odd})
    predicted = {r["review_no"]: r["predicted_stars"] for r in text.review_stars_from_text(spark, d).collect()}
    newer = {r["review_no"]: r["stars"] for r in rows if r["date"] > "2021"}
    assert predicted.keys() == {*newer, 600, 601} and predicted[600] == predicted[601]
    assert sum(predicted[i] == stars for i, stars in newer.items()) / len(newer) > 0.95

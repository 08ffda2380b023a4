"""Whitening against an eigendecomposition; near-duplicate embeddings against all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabulon.llm import lattice_duplicates as lattice
from tabulon.llm import vector_search, whitening

ODD = [(900, None), (901, [1.0, None, 2.0]), (902, [float("nan")] * 3), (903, [float("inf"), 0.0, 0.0])]


def whitened(spark, rows, components=4):
    table = spark.createDataFrame(rows, "id long, v array<double>").withColumn("component", F.lit("clash"))
    return whitening.whiten(table.select("*", vector_search.scaled_codes(F.col("v"), 256).alias("codes")), components).toPandas()


@pytest.mark.parametrize("offset", [0.0, 1e9])
def test_whitening_matches_an_eigendecomposition(spark, offset):
    rng = np.random.default_rng(4)
    values = rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) + offset
    rows = [(i, v.tolist()) for i, v in enumerate(values)]
    found = whitened(spark, [*rows, *[(1000 + i, rows[0][1]) for i in range(50)], *ODD])  # copies carry no weight
    codes = np.floor(values * 256)
    centred = codes - codes.mean(0)
    variance, axes = np.linalg.eigh(centred.T @ centred / 300)
    want = centred @ axes[:, ::-1][:, :4] / np.sqrt(variance[::-1][:4])
    assert len(found) == 350 * 4 and (found["n"] == 300).all() and found["identity_error"].max() < 1e-6
    for component, rows_of in found.groupby("component"):
        got = rows_of.set_index("id")["whitened"].loc[range(300)].to_numpy()
        expected = want[:, component - 1]
        assert np.abs(got * np.sign(got @ expected) - expected).max() < 1e-6
        assert rows_of.set_index("id")["whitened"].loc[1000] == got[0]
        assert np.isclose(rows_of["explained"].iloc[0], variance[-component] / variance.sum(), rtol=1e-6)
    exact, sums = codes.astype(np.int64).astype(object), codes.astype(np.int64).astype(object).sum(0)
    squares = ((300 * exact - sums) ** 2).sum(1)
    assert found[found["component"] == 1].set_index("id")["deviation"].loc[range(300)].tolist() == squares.tolist()


def test_whitening_of_few_equal_or_no_vectors(spark):
    assert whitened(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, None)]).empty
    assert whitened(spark, ODD).empty
    line = whitened(spark, [(1, [0.0, 0.0]), (2, [1.0]), (3, [2.0, 0.0])])  # one dimension varies
    assert line["component"].tolist() == [1] * 3 and np.allclose(np.abs(line["whitened"]), [1.5**0.5, 0, 1.5**0.5])


def test_deviations_beyond_64_bits_are_missing():
    codes = np.array([[0], [2**31], [2**33]])
    found = whitening._deviations(codes, 1, [0])
    assert found.tolist() == [0, 2**62, None]


def test_jacobi_rotations_of_a_singular_matrix():
    factor = np.random.default_rng(2).normal(size=(9, 5))
    values, axes = whitening.principal_components(factor @ factor.T)
    assert len(values) == 5 and np.allclose(axes.T @ axes, np.eye(5)) and np.allclose(axes * values @ axes.T, factor @ factor.T)


def test_lattice_points_are_the_nearest():
    steps = lattice.lattice_steps()
    assert len(np.unique(steps, axis=0)) == 240 and ((steps**2).sum(1) == 2).all()
    x = np.random.default_rng(3).normal(size=(2000, 8)) * 3
    points = lattice.lattice_point(x)
    away = ((x - points) ** 2).sum(1)
    assert away.max() <= 1 and all((((x - points - s) ** 2).sum(1) >= away - 1e-12).all() for s in steps)


def brute_links(rows):
    """(n_links, component_id) per row, from all pairs."""
    units = {}
    for place, (_, label, v) in enumerate(rows):
        if label is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v):
            padded = np.zeros(64)
            padded[: len(v)] = v
            units[place] = padded / np.linalg.norm(padded)
    near = {a: [b for b in units if b != a and rows[a][1] == rows[b][1] and units[a] @ units[b] >= 0.98] for a in units}
    out = []
    for place, (own, _, _) in enumerate(rows):
        seen, waiting = {place}, [place]
        while waiting:
            new = [b for b in near.get(waiting.pop(), []) if b not in seen]
            seen.update(new)
            waiting += new
        out.append((own, len(near.get(place, [])), min(rows[p][0] for p in seen)))
    return sorted(out)


@pytest.mark.parametrize("tile", [512, 8])
def test_links_match_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(lattice, "TILE_VECTORS", tile)
    rng = np.random.default_rng(6)

    def close(v, cosine):
        away = rng.normal(size=64)
        away -= away @ v * v / (v @ v)
        return cosine * v / np.linalg.norm(v) + (1 - cosine**2) ** 0.5 * away / np.linalg.norm(away)

    centres = rng.normal(size=(30, 64))
    chain = [centres[0]]
    for _ in range(15):
        chain.append(close(chain[-1], 0.985))  # each is near the next only
    vectors = [*centres, *chain, *[close(centres[1], 0.992) for _ in range(40)], *[centres[2] * 1e-100] * 5, *[close(centres[3], c) for c in (0.97, 0.979, 0.981, 0.999)]]
    rows = [(500 - i, i % 7 % 2, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(600 - i, 0, v.tolist()) for i, v in enumerate(vectors[30:90])]
    rows += [(700, None, rows[1][2]), (701, 0, None), (702, 0, [0.0] * 64), (703, 0, []), (704, 0, [1.0, None]), (705, 0, [float("inf")]), (706, 0, [2.0]), (707, 0, [1.0, 0.0])]
    table = spark.createDataFrame(rows, "id long, label int, vector array<double>").withColumn("node", F.lit(1))
    found = sorted(tuple(r) for r in lattice.linked_vectors(table.repartition(3)).collect())
    assert found == brute_links(rows)
    assert lattice.linked_vectors(table.limit(0)).count() == 0


def test_top_k_counts_repeated_ids_once(spark):
    rows = [(0, [2]), (0, [2]), (0, [1]), (1, [5]), (1, [5]), (2, [3]), (3, [4])]
    found = vector_search.top_k(spark.createDataFrame(rows, "id long, codes array<long>"), F.col("id") == 0, 2)
    assert [tuple(r) for r in found.orderBy("rank").collect()] == [(0, 1, 1, 5), (0, 2, 3, 4)]

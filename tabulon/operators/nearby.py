"""Pairs of places within a distance, by a grid in space.

Positions on the sphere become points in space, so cells are equally large
everywhere and neither the poles nor the date line are special. A place lives
in one cell and visits every other cell that its surroundings touch; each place
is compared with all others in its own cell. Dense cells are cut into tiles.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.operators.tiles import in_tiles
from tabulon.session import checkpoint_root

EARTH_KM = 6371.0
# Edge of a cell, in reaches.
CELL_REACHES = 3
# Places on each side of a tile.
TILE_PLACES = 512


def distance_km(lat: np.ndarray, lon: np.ndarray, lat2: np.ndarray, lon2: np.ndarray) -> np.ndarray:
    """Great-circle distance between positions in degrees (haversine formula)."""
    a, b, c, d = map(np.radians, (lat, lon, lat2, lon2))
    half = np.sin((c - a) / 2) ** 2 + np.cos(a) * np.cos(c) * np.sin((d - b) / 2) ** 2
    return 2 * EARTH_KM * np.arcsin(np.sqrt(np.minimum(half, 1.0)))


def _summary(own: list[dict], others: list[dict], reach_km: float, same: bool) -> pd.DataFrame:
    """What each place of ``own`` that lives in the cell finds among ``others``."""
    own = [p for p in own if p["lives"]]

    def numbers(places: list[dict], name: str) -> np.ndarray:
        return np.array([p[name] for p in places], float)

    a, b = ([numbers(p, f) for f in ("latitude", "longitude", "score")] for p in (own, others))
    km = distance_km(a[0][:, None], a[1][:, None], b[0], b[1])
    tags = {tag: i for i, tag in enumerate({t for p in own for t in p["tags"]})}
    held = [np.zeros((len(places), len(tags)), np.float32) for places in (own, others)]
    for table, places in zip(held, (own, others)):
        for row, place in enumerate(places):
            table[row, [tags[t] for t in place["tags"] if t in tags]] = 1
    near = (km <= reach_km) & (held[0] @ held[1].T > 0)
    if same:
        near &= np.array([p["id"] for p in own], object)[:, None] != np.array([p["id"] for p in others], object)
    rows = []
    for place, hits, distances, better in zip(own, near, km, near & (b[2] > a[2][:, None])):
        if hits.any():
            least = distances[hits].min()
            first = min(others[i]["id"] for i in np.flatnonzero(hits & (distances == least)))
            rows.append((place["id"], int(hits.sum()), int(better.sum()), float(least), first))
    return pd.DataFrame(rows, columns=["id", "num", "num_better", "km", "nearest"])


def with_cells(places: DataFrame, reach_km: float) -> DataFrame:
    """``places(latitude, longitude)`` once for every ``cell`` that their surroundings touch.

    ``lives`` marks the one they lie in. All places within ``reach_km`` of a
    place are found in the cell where it lives. Places without a position have none.
    """
    lat, lon, edge = F.radians("latitude"), F.radians("longitude"), CELL_REACHES * reach_km
    axes = [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]
    # A straight line is shorter than the way over the surface, so all within reach lie in this cube.
    spans = [F.sequence(F.floor((EARTH_KM * x - reach_km) / edge), F.floor((EARTH_KM * x + reach_km) / edge)) for x in axes]
    home = F.concat_ws(" ", *[F.floor(EARTH_KM * x / edge) for x in axes])
    known = places.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    entered = reduce(lambda df, i: df.withColumn(f"_{i}", F.explode(spans[i])), range(3), known)
    cell = F.concat_ws(" ", "_0", "_1", "_2")
    return entered.select(*places.columns, cell.alias("cell"), (cell == home).alias("lives"))


def nearby_rivals(places: DataFrame, reach_km: float = 1.0) -> DataFrame:
    """Neighbours of each of ``places(id, latitude, longitude, tags, score)`` that share a tag.

    Output, for places with any within ``reach_km``: ``id``, ``num`` of them,
    ``num_better`` with a higher ``score`` (never where one is missing),
    ``nearest`` (ties: the smallest id) and its distance ``km``. Ids are unique;
    places without a position or tags have no neighbours.
    """
    checkpoint_root(places.sparkSession)
    cells = with_cells(places.where(F.size("tags") > 0), reach_km)
    members = cells.select("cell", "lives", "id", "latitude", "longitude", "tags", F.col("score").cast("double").alias("score")).checkpoint()

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for tile in batch["members"]:
                sides = [[m for m in tile if m["side"] == s] for s in (0, 1)]
                if not sides[1]:
                    yield _summary(sides[0], sides[0], reach_km, True)
                else:
                    yield _summary(*sides, reach_km, False)
                    yield _summary(*sides[::-1], reach_km, False)

    tiles = in_tiles(members, "cell", "id", TILE_PLACES).groupBy("cell", "tile").agg(
        F.collect_list(F.struct("id", "lives", "latitude", "longitude", "tags", "score", "side")).alias("members")
    )
    found = tiles.where(F.exists("members", lambda m: m["lives"])).select("members").mapInPandas(
        compare, "id string, num long, num_better long, km double, nearest string"
    )
    best = F.min(F.struct("km", "nearest")).alias("best")
    return found.groupBy("id").agg(F.sum("num").alias("num"), F.sum("num_better").alias("num_better"), best).select(
        "id", "num", "num_better", "best.nearest", "best.km"
    )

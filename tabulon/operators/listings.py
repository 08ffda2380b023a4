"""Listings of one place under slightly different names and addresses.

Two listings can only match if the digits of their addresses agree and they lie
close to each other, so only listings of one cell of a grid with the same
digits are compared. Large groups are cut into tiles, and a tile passes on its
matches alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulon.operators.graph import connected_components
from tabulon.operators.nearby import EARTH_KM, with_cells
from tabulon.operators.tiles import in_tiles
from tabulon.session import checkpoint_root

# Edits allowed for so many characters of the longer text.
CHARACTERS_PER_EDIT = 5
# Listings on each side of a tile.
TILE_LISTINGS = 256


def cleaned(text: str) -> Column:
    """Lower case, with one space for every run of characters other than letters and digits."""
    return F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{Nd}]+", " "))


def alike(a: Column, b: Column) -> Column:
    """Whether few enough single-character edits turn one text into the other."""
    return F.levenshtein(a, b) * CHARACTERS_PER_EDIT <= F.greatest(F.length(a), F.length(b))


def distance(a: Column, b: Column) -> Column:
    """Great-circle distance in km between two structs with ``latitude`` and ``longitude``."""
    lat, lat2 = F.radians(a["latitude"]), F.radians(b["latitude"])
    across = F.pow(F.sin(F.radians(b["longitude"] - a["longitude"]) / 2), F.lit(2.0))
    half = F.pow(F.sin((lat2 - lat) / 2), F.lit(2.0)) + F.cos(lat) * F.cos(lat2) * across
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def listing_groups(listings: DataFrame, reach_km: float = 1.0) -> DataFrame:
    """``(id, component_id, component_size)`` for ``listings(id, name, address, latitude, longitude)`` with a match.

    Listings match if their names are alike, their addresses are alike with the
    same digits in order, and they are ``reach_km`` apart at most. Chains of
    matches form one group. Case and punctuation don't count; an empty name or
    address matches nothing. Ids are unique.
    """
    checkpoint_root(listings.sparkSession)
    texts = listings.select("id", cleaned("name").alias("name"), cleaned("address").alias("address"), "latitude", "longitude")
    texts = texts.where((F.col("name") != "") & (F.col("address") != ""))
    digits = F.regexp_replace("address", r"\P{Nd}+", "")
    members = with_cells(texts, reach_km).withColumn("key", F.concat_ws("/", "cell", digits)).drop("cell").checkpoint()
    fields = ("id", "name", "address", "latitude", "longitude")
    side = {s: F.collect_list(F.when(F.col("side") == s, F.struct(*fields))).alias(f"side_{s}") for s in (0, 1)}
    tiles = in_tiles(members, "key", "id", TILE_LISTINGS).groupBy("key", "tile").agg(*side.values())
    # Within a tile of one block, every pair is looked at from its smaller id.
    within = F.size("side_1") == 0
    pairs = tiles.select(F.explode("side_0").alias("a"), F.when(within, F.col("side_0")).otherwise(F.col("side_1")).alias("others"), within.alias("within"))

    def matches(b: Column) -> Column:
        a = F.col("a")
        near = (~F.col("within") | (a["id"] < b["id"])) & (distance(a, b) <= reach_km)
        return near & alike(a["name"], b["name"]) & alike(a["address"], b["address"])

    found = pairs.select(F.col("a.id").alias("src"), F.explode(F.filter("others", matches)["id"]).alias("dst")).distinct().checkpoint()
    ends = found.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    return connected_components(ends, found)

"""Spatial links between sites and connected components of a link graph."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtrail.functions.geo import great_circle_km, unit_vector_km
from airtrail.schema import EARTH_RADIUS_KM
from airtrail.sources.store import checkpoint_base


def neighbour_links(points: DataFrame, max_km: float, key: str = "site",
                    lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """All ordered pairs (a, b), a != b, within `max_km` great-circle distance.

    Points are bucketed into cubes of a 3-D grid whose side is the chord of
    `max_km`; two points within that distance lie in the same or adjacent
    cubes, so each point is matched only against the 27 cubes around it and
    the exact distance decides.  No cross join: work grows with the number of
    true near neighbours, and there is no cap on them.
    """
    chord = 2 * EARTH_RADIUS_KM * math.sin(min(max_km, math.pi * EARTH_RADIUS_KM)
                                           / (2 * EARTH_RADIUS_KM))
    side = max(chord, 1e-9) * (1 + 1e-9)
    x, y, z = unit_vector_km(F.col(lat), F.col(lon))
    cells = points.where(F.col(lat).isNotNull() & F.col(lon).isNotNull()).select(
        key, lat, lon,
        F.floor(x / side).alias("cx"), F.floor(y / side).alias("cy"), F.floor(z / side).alias("cz"))
    around = [(dx, dy, dz) for dx in (-1, 0, 1) for dy in (-1, 0, 1) for dz in (-1, 0, 1)]
    probes = cells.select(
        F.col(key).alias("a"), F.col(lat).alias("lat_a"), F.col(lon).alias("lon_a"),
        F.inline(F.array(*[F.struct(
            (F.col("cx") + o[0]).alias("cx"), (F.col("cy") + o[1]).alias("cy"),
            (F.col("cz") + o[2]).alias("cz"))
            for o in around])))
    targets = cells.select(F.col(key).alias("b"), F.col(lat).alias("lat_b"),
                           F.col(lon).alias("lon_b"), "cx", "cy", "cz")
    pairs = probes.join(targets, ["cx", "cy", "cz"]).where(F.col("a") != F.col("b"))
    dist = great_circle_km(F.col("lat_a"), F.col("lon_a"), F.col("lat_b"), F.col("lon_b"))
    return pairs.select("a", "b", dist.alias("km")).where(F.col("km") <= F.lit(max_km))


def connected_components(vertices: DataFrame, edges: DataFrame, key: str = "site") -> DataFrame:
    """Label every vertex with the smallest vertex of its connected component.

    Minimum-label propagation: each round, every vertex takes the smallest
    label among itself and its neighbours, until no label changes.  Rounds
    are bounded by the graph diameter; each round's labels are checkpointed
    so the plan does not grow.  Labels compare as strings in byte order.
    """
    checkpoint_base(edges.sparkSession)
    both = edges.select(F.col("a").alias("src"), F.col("b").alias("dst")).unionByName(
        edges.select(F.col("b").alias("src"), F.col("a").alias("dst"))).distinct().checkpoint()
    labels = vertices.select(F.col(key).alias("v")).distinct().withColumn("label", F.col("v"))
    labels = labels.checkpoint()
    while True:
        offered = both.join(labels, both.src == labels.v).select(F.col("dst").alias("v"), "label")
        new = labels.unionByName(offered).groupBy("v").agg(F.min("label").alias("label")).checkpoint()
        changed = new.alias("n").join(labels.alias("o"), "v").where(
            F.col("n.label") != F.col("o.label"))
        labels = new
        if changed.isEmpty():
            break
    return labels.select(F.col("v").alias(key), F.col("label").alias("component"))

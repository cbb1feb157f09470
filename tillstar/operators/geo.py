"""Distance join for points on a sphere, without comparing every pair.

Each point is placed in a cube of a 3-D grid over its position on the sphere,
with cube edge equal to the distance threshold. The straight-line (chord)
distance never exceeds the great-circle distance, so two points within the
threshold lie in the same or adjacent cubes. Each point is matched only against
the 27 cubes around it by an equi-join on the cube key, then filtered by the
exact haversine distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

EARTH_RADIUS_KM = 6371.0088


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                 radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km between two (latitude, longitude) points in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = p2 - p1, F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * radius_km) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def _cube(lat: Column, lon: Column, edge_km: float, radius_km: float) -> list[Column]:
    phi, lam = F.radians(lat), F.radians(lon)
    x = F.lit(radius_km) * F.cos(phi) * F.cos(lam)
    y = F.lit(radius_km) * F.cos(phi) * F.sin(lam)
    z = F.lit(radius_km) * F.sin(phi)
    return [F.floor(c / F.lit(edge_km)).cast("long") for c in (x, y, z)]


def pairs_within(points: DataFrame, id_col: str, lat: str, lon: str, threshold_km: float,
                 radius_km: float = EARTH_RADIUS_KM) -> DataFrame:
    """Pairs of distinct ids (``id_a < id_b``) at most ``threshold_km`` apart.

    Returns ``id_a, id_b, distance_km`` plus every other input column suffixed
    ``_a`` and ``_b``.
    """
    edge = max(threshold_km, 1e-6)
    cx, cy, cz = _cube(F.col(lat), F.col(lon), edge, radius_km)
    base = points.withColumn("cx", cx).withColumn("cy", cy).withColumn("cz", cz)
    others = [c for c in points.columns]
    a = base.select(*[F.col(c).alias(f"{c}_a") for c in others], "cx", "cy", "cz")
    offsets = F.array(*[F.lit(d) for d in (-1, 0, 1)])
    b = (base.select(*[F.col(c).alias(f"{c}_b") for c in others],
                     F.explode(offsets).alias("dx"), "cx", "cy", "cz")
         .withColumn("dy", F.explode(offsets)).withColumn("dz", F.explode(offsets))
         .select(*[f"{c}_b" for c in others],
                 (F.col("cx") + F.col("dx")).alias("cx"), (F.col("cy") + F.col("dy")).alias("cy"),
                 (F.col("cz") + F.col("dz")).alias("cz")))
    joined = a.join(b, ["cx", "cy", "cz"]).filter(F.col(f"{id_col}_a") < F.col(f"{id_col}_b"))
    dist = haversine_km(F.col(f"{lat}_a"), F.col(f"{lon}_a"), F.col(f"{lat}_b"),
                        F.col(f"{lon}_b"), radius_km)
    return (joined.withColumn("distance_km", dist)
            .filter(F.col("distance_km") <= F.lit(threshold_km))
            .drop("cx", "cy", "cz"))


__all__ = ["EARTH_RADIUS_KM", "haversine_km", "pairs_within"]

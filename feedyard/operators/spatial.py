"""Distance joins on the sphere without cross joins.

Positions are mapped to points on a sphere of the Earth's mean radius and,
for pair searches, bucketed into cubes of side ``radius_m``.  Two positions within
``radius_m`` metres along the surface are closer than that in a straight
line, so they fall in the same or an adjacent cube: an equi-join on the cube
key against the 27 neighbouring cubes of the other side finds every
candidate, and an exact haversine filter keeps the true pairs.  Work grows
with the number of positions near each other, not with the square of the
table.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedyard.functions.points import EARTH_RADIUS_M, haversine_m
from feedyard.session import reliable_checkpoint

NEIGHBOURS = list(itertools.product((-1, 0, 1), repeat=3))


def with_cube(df: DataFrame, lon: str, lat: str, radius_m: float) -> DataFrame:
    """Add integer cube coordinates ``_cx, _cy, _cz`` of side ``radius_m``."""
    phi, lmb = F.radians(F.col(lat)), F.radians(F.col(lon))
    r = F.lit(EARTH_RADIUS_M / radius_m)
    return (
        df.withColumn("_cx", F.floor(r * F.cos(phi) * F.cos(lmb)))
        .withColumn("_cy", F.floor(r * F.cos(phi) * F.sin(lmb)))
        .withColumn("_cz", F.floor(r * F.sin(phi)))
    )


def pairs_within(points: DataFrame, key: str, lon: str, lat: str, radius_m: float) -> DataFrame:
    """All pairs ``key_a < key_b`` within ``radius_m`` metres, with ``distance_m``.

    ``points`` must hold one row per key; other columns are carried with
    ``_a``/``_b`` suffixes.  Each point probes its own cube and 13 of its 26
    neighbours (one of each opposite pair), so every pair of cubes is joined
    once; pairs found across cubes are put in key order afterwards.
    """
    cols = [c for c in points.columns if c not in (key, lon, lat)]
    base = with_cube(points, lon, lat, radius_m)
    home = base.select(
        F.col(key).alias("h_key"), F.col(lon).alias("h_lon"), F.col(lat).alias("h_lat"),
        *[F.col(c).alias(f"h_{c}") for c in cols], "_cx", "_cy", "_cz",
    )
    half = [o for o in NEIGHBOURS if o >= (0, 0, 0)]
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"), F.lit(dz).alias("dz")) for dx, dy, dz in half])
    probe = base.select(
        F.col(key).alias("p_key"), F.col(lon).alias("p_lon"), F.col(lat).alias("p_lat"),
        *[F.col(c).alias(f"p_{c}") for c in cols], "_cx", "_cy", "_cz", F.explode(offsets).alias("o"),
    ).select(
        "*",
        (F.col("_cx") + F.col("o.dx")).alias("_px"),
        (F.col("_cy") + F.col("o.dy")).alias("_py"),
        (F.col("_cz") + F.col("o.dz")).alias("_pz"),
        ((F.col("o.dx") == 0) & (F.col("o.dy") == 0) & (F.col("o.dz") == 0)).alias("_same"),
    ).drop("_cx", "_cy", "_cz", "o")
    j = home.join(
        probe,
        (home["_cx"] == probe["_px"]) & (home["_cy"] == probe["_py"]) & (home["_cz"] == probe["_pz"])
        & (~probe["_same"] | (home["h_key"] < probe["p_key"])),
    )
    j = j.where(F.col("h_key") != F.col("p_key"))
    first = F.col("h_key") < F.col("p_key")

    def pick(a: str, b: str):
        return F.when(first, F.col(a)).otherwise(F.col(b))

    out = j.select(
        pick("h_key", "p_key").alias("key_a"),
        pick("p_key", "h_key").alias("key_b"),
        pick("h_lon", "p_lon").alias("lon_a"),
        pick("h_lat", "p_lat").alias("lat_a"),
        pick("p_lon", "h_lon").alias("lon_b"),
        pick("p_lat", "h_lat").alias("lat_b"),
        *[pick(f"h_{c}", f"p_{c}").alias(f"{c}_a") for c in cols],
        *[pick(f"p_{c}", f"h_{c}").alias(f"{c}_b") for c in cols],
    )
    d = haversine_m("lon_a", "lat_a", "lon_b", "lat_b")
    return out.withColumn("distance_m", d).where(F.col("distance_m") <= radius_m)


def chord_limit(radius_m: float) -> float:
    """Straight-line distance on the sphere matching ``radius_m`` along the surface."""
    return 2 * EARTH_RADIUS_M * math.sin(radius_m / (2 * EARTH_RADIUS_M))


def _xyz(lon: str, lat: str):
    phi, lmb = F.radians(F.col(lat)), F.radians(F.col(lon))
    r = F.lit(EARTH_RADIUS_M)
    return r * F.cos(phi) * F.cos(lmb), r * F.cos(phi) * F.sin(lmb), r * F.sin(phi)


def cell_links(points: DataFrame, key: str, lon: str, lat: str, radius_m: float) -> tuple[DataFrame, DataFrame]:
    """Links that connect every pair of points within ``radius_m``, without comparing all pairs.

    Points go into cubes small enough that any two points of a cube are
    within ``radius_m``, so a cube is one connected group: ``members`` maps
    each point to its cube's least key.  Neighbouring cubes are compared by
    the bounding boxes of their points: when even the farthest points are
    within reach the cubes are linked, when even the nearest are out of reach
    they are not, and only the remaining pairs of cubes compare their points
    with the exact haversine distance.  A hot spot with many points in a few
    cubes therefore costs work linear in its points.  Returns ``(members,
    links)`` with ``members(key, cube_key)`` and ``links(u, v)`` between cube
    keys.
    """
    limit = chord_limit(radius_m)
    margin = 1e-6
    side = (limit - 2 * margin) / math.sqrt(3.0)
    reach = math.ceil(limit / side)
    x, y, z = _xyz(lon, lat)
    p = points.select(key, lon, lat, x.alias("_x"), y.alias("_y"), z.alias("_z"))
    p = p.select(
        "*",
        F.floor(F.col("_x") / side).alias("_cx"),
        F.floor(F.col("_y") / side).alias("_cy"),
        F.floor(F.col("_z") / side).alias("_cz"),
    )
    cube = ["_cx", "_cy", "_cz"]
    cubes = p.groupBy(*cube).agg(
        F.min(key).alias("cube_key"),
        *[F.min(c).alias(f"{c}_lo") for c in ("_x", "_y", "_z")],
        *[F.max(c).alias(f"{c}_hi") for c in ("_x", "_y", "_z")],
    )
    members = reliable_checkpoint(
        p.join(cubes.select(*cube, "cube_key").hint("merge"), cube).select(key, "cube_key", lon, lat, *cube)
    )

    offsets = [
        (dx, dy, dz)
        for dx in range(-reach, reach + 1)
        for dy in range(-reach, reach + 1)
        for dz in range(-reach, reach + 1)
        if (dx, dy, dz) > (0, 0, 0)
    ]
    shift = F.explode(F.array(*[F.struct(F.lit(a).alias("dx"), F.lit(b).alias("dy"), F.lit(c).alias("dz")) for a, b, c in offsets]))
    a = cubes.select(*[F.col(c).alias(f"a{c}") for c in cubes.columns])
    b = cubes.select(*[F.col(c).alias(f"b{c}") for c in cubes.columns])
    probe = a.select("*", shift.alias("o")).select(
        "*",
        (F.col("a_cx") + F.col("o.dx")).alias("_tx"),
        (F.col("a_cy") + F.col("o.dy")).alias("_ty"),
        (F.col("a_cz") + F.col("o.dz")).alias("_tz"),
    )
    pairs = probe.join(b.hint("merge"), (F.col("_tx") == F.col("b_cx")) & (F.col("_ty") == F.col("b_cy")) & (F.col("_tz") == F.col("b_cz")))

    def axis(c: str):
        far = F.greatest(F.abs(F.col(f"a{c}_hi") - F.col(f"b{c}_lo")), F.abs(F.col(f"b{c}_hi") - F.col(f"a{c}_lo")))
        near = F.greatest(F.lit(0.0), F.col(f"b{c}_lo") - F.col(f"a{c}_hi"), F.col(f"a{c}_lo") - F.col(f"b{c}_hi"))
        return far, near

    parts = [axis(c) for c in ("_x", "_y", "_z")]
    farthest = F.sqrt(sum(f * f for f, _ in parts))
    nearest = F.sqrt(sum(n * n for _, n in parts))
    classified = pairs.select(
        F.col("acube_key").alias("u"),
        F.col("bcube_key").alias("v"),
        F.when(farthest <= limit - margin, "link").when(nearest > limit + margin, "none").otherwise("check").alias("kind"),
    )
    sure = classified.where(F.col("kind") == "link").select("u", "v")
    unsure = classified.where(F.col("kind") == "check").select("u", "v")
    ma = members.select(F.col("cube_key").alias("u"), F.col(lon).alias("lon_a"), F.col(lat).alias("lat_a"))
    mb = members.select(F.col("cube_key").alias("v"), F.col(lon).alias("lon_b"), F.col(lat).alias("lat_b"))
    checked = (
        unsure.join(ma.hint("merge"), "u")
        .join(mb.hint("merge"), "v")
        .where(haversine_m("lon_a", "lat_a", "lon_b", "lat_b") <= radius_m)
        .select("u", "v")
        .distinct()
    )
    return members.select(key, "cube_key"), sure.unionByName(checked)

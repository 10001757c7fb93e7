"""Spatial reports over current disruption positions."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.functions import position, wall_clock
from feedyard.functions.times import MICROS_PER_HOUR, duration_micros
from feedyard.operators.components import connected_components
from feedyard.operators.spatial import cell_links, pairs_within
from feedyard.session import read_table

LINK_M = 25.0


def positions(silver: DataFrame) -> DataFrame:
    pos = position("point")
    return silver.select("id", pos.alias("p"), *[c for c in silver.columns if c != "id"]).where(
        F.col("p").isNotNull()
    ).withColumn("lon", F.col("p.lon")).withColumn("lat", F.col("p.lat")).drop("p")


def disruption_clusters(silver: DataFrame, link_m: float = LINK_M) -> DataFrame:
    """Clusters of positions chained within ``link_m`` metres; id, cluster_id, cluster_size.

    Positions are grouped into small cubes whose points are all within
    ``link_m`` of each other; neighbouring cubes are linked from their
    bounding boxes, comparing points only where the boxes leave it open
    (see :func:`~feedyard.operators.spatial.cell_links`).  Components of the
    cube graph come from the star-contraction algorithm.  ``cluster_id`` is
    the least id of the cluster.
    """
    p = positions(silver).select("id", "lon", "lat")
    members, links = cell_links(p, "id", "lon", "lat", link_m)
    comp = connected_components(members.select(F.col("cube_key").alias("node")).distinct(), links)
    member = members.join(comp.hint("merge"), members["cube_key"] == comp["node"]).select("id", F.col("root").alias("cluster_id"))
    sizes = member.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return member.join(sizes.hint("merge"), "cluster_id").select("id", "cluster_id", "cluster_size")


def run_disruption_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return disruption_clusters(read_table(spark, tables_dir, "disruptions_current"))


def overlapping_nearby_pairs(silver: DataFrame, link_m: float = LINK_M) -> DataFrame:
    """Pairs within ``link_m`` metres whose time intervals overlap."""
    p = positions(silver).select(
        "id", "lon", "lat", wall_clock("startDateTime").alias("s"), wall_clock("endDateTime").alias("e")
    ).where(F.col("s").isNotNull() & F.col("e").isNotNull())
    pairs = pairs_within(p, "id", "lon", "lat", link_m)
    hit = pairs.where((F.col("s_a") < F.col("e_b")) & (F.col("s_b") < F.col("e_a")))
    overlap = duration_micros(F.greatest("s_a", "s_b"), F.least("e_a", "e_b")) / F.lit(float(MICROS_PER_HOUR))
    return hit.select(
        F.col("key_a").alias("id_a"), F.col("key_b").alias("id_b"), "distance_m", overlap.alias("overlap_hours")
    )


def run_overlapping_nearby_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return overlapping_nearby_pairs(read_table(spark, tables_dir, "disruptions_current"))


# Weights of severities for hotspot centres: more serious disruptions pull harder.
SEVERITY_WEIGHTS = {"Minimal": 1.0, "Moderate": 2.0, "Serious": 3.0, "Severe": 4.0}


def hotspot_kmeans(silver: DataFrame, k: int = 8, seed: int = 42, max_iter: int = 100) -> DataFrame:
    """``k`` weighted k-means centres of current disruption positions.

    Positions are projected to a local plane in kilometres (longitude scaled
    by the cosine of the mean latitude) so that distances are isotropic;
    Spark ML's distributed k-means (k-means|| initialisation) fits the
    centres with the severity weight as instance weight.  Output: one row per
    centre with its position, the disruptions nearest to it and their total
    weight.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    p = positions(silver).select("id", "lon", "lat", "severity")
    weight = F.coalesce(
        F.element_at(F.create_map(*[x for kv in SEVERITY_WEIGHTS.items() for x in (F.lit(kv[0]), F.lit(kv[1]))]), F.col("severity")),
        F.lit(1.0),
    )
    mean_lat = p.agg(F.avg("lat")).first()[0]
    if mean_lat is None:
        return silver.sparkSession.createDataFrame([], "centre int, longitude double, latitude double, disruptions bigint, weight double")
    kx = 111.195 * math.cos(math.radians(mean_lat))
    ky = 111.195
    pts = p.withColumn("x", F.col("lon") * kx).withColumn("y", F.col("lat") * ky).withColumn("w", weight)
    feats = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(pts)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=1e-9, weightCol="w", featuresCol="features").fit(feats)
    assigned = model.transform(feats)
    centres = silver.sparkSession.createDataFrame(
        [(i, float(c[0]) / kx, float(c[1]) / ky) for i, c in enumerate(model.clusterCenters())],
        "centre int, longitude double, latitude double",
    )
    stats = assigned.groupBy(F.col("prediction").alias("centre")).agg(
        F.count(F.lit(1)).alias("disruptions"), F.sum("w").alias("weight")
    )
    return centres.join(stats, "centre", "left").select(
        "centre", "longitude", "latitude", F.coalesce("disruptions", F.lit(0)).alias("disruptions"),
        F.coalesce("weight", F.lit(0.0)).alias("weight"),
    )


def run_hotspot_kmeans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hotspot_kmeans(read_table(spark, tables_dir, "disruptions_current"))


OVERLAPPING_NEARBY_PAIRS_SQL = """
WITH d AS (SELECT id, string_split(trim(point, '[]'), ',') AS p,
                  CASE WHEN regexp_matches(startDateTime, '^(\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d+)?)(Z|[+-]\\d{2}:\\d{2})$')
                       THEN try_cast(regexp_extract(startDateTime, '^(\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d+)?)(Z|[+-]\\d{2}:\\d{2})$', 1) AS TIMESTAMP) END AS s,
                  CASE WHEN regexp_matches(endDateTime, '^(\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d+)?)(Z|[+-]\\d{2}:\\d{2})$')
                       THEN try_cast(regexp_extract(endDateTime, '^(\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d+)?)(Z|[+-]\\d{2}:\\d{2})$', 1) AS TIMESTAMP) END AS e
           FROM disruptions_current),
v AS (SELECT id, try_cast(trim(p[1]) AS DOUBLE) AS lon, try_cast(trim(p[2]) AS DOUBLE) AS lat, s, e FROM d
      WHERE len(p) = 2 AND regexp_matches(p[1], '^\\s*[+-]?(\\d+(\\.\\d*)?|\\.\\d+)\\s*$')
        AND regexp_matches(p[2], '^\\s*[+-]?(\\d+(\\.\\d*)?|\\.\\d+)\\s*$')
        AND abs(try_cast(trim(p[1]) AS DOUBLE)) <= 180 AND abs(try_cast(trim(p[2]) AS DOUBLE)) <= 90
        AND s IS NOT NULL AND e IS NOT NULL),
pr AS (SELECT a.id AS id_a, b.id AS id_b,
              2 * 6371008.8 * asin(least(1, sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
                 + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS distance_m,
              (epoch_us(least(a.e, b.e)) - epoch_us(greatest(a.s, b.s))) / 3600000000.0 AS overlap_hours,
              a.s AS sa, a.e AS ea, b.s AS sb, b.e AS eb
       FROM v a JOIN v b ON a.id < b.id AND abs(a.lat - b.lat) < 0.001)
SELECT id_a, id_b, distance_m, overlap_hours FROM pr WHERE distance_m <= 25 AND sa < eb AND sb < ea
"""

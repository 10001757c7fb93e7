"""Spatial reports: clusters against a brute-force union-find, pairs against
DuckDB SQL, k-means centres against their defining property."""

import math
import re

import pytest

from feedyard.plans import spatial
from tests.compare import assert_same

NUM = re.compile(r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*$")


def _pos(point):
    if point is None:
        return None
    parts = point.strip("[]").split(",")
    if len(parts) != 2 or not all(NUM.match(p) for p in parts):
        return None
    lon, lat = float(parts[0]), float(parts[1])
    if abs(lon) > 180 or abs(lat) > 90:
        return None
    return lon, lat


def _hav(a, b):
    p1, p2 = math.radians(a[1]), math.radians(b[1])
    dp, dl = p2 - p1, math.radians(b[0] - a[0])
    h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * 6371008.8 * math.asin(min(1.0, math.sqrt(h)))


@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_clusters_match_brute_force(spark, request, where):
    tables = request.getfixturevalue(where)
    rows = spark.read.parquet(f"{tables}/disruptions_current.parquet").select("id", "point").collect()
    pts = [(r["id"], _pos(r["point"])) for r in rows if _pos(r["point"]) is not None]
    parent = {i: i for i, _ in pts}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i in range(len(pts)):
        for j in range(i + 1, len(pts)):
            if _hav(pts[i][1], pts[j][1]) <= 25:
                a, b = find(pts[i][0]), find(pts[j][0])
                if a != b:
                    parent[max(a, b)] = min(a, b)
    groups = {}
    for i, _ in pts:
        groups.setdefault(find(i), []).append(i)
    want = sorted((i, min(g), len(g)) for g in groups.values() for i in g)
    got = sorted(tuple(r) for r in spatial.run_disruption_clusters(spark, tables).collect())
    assert got == want


def test_chains_link_through_intermediate_points(spark):
    # Invented positions: a chain of points 20 m apart, and one far away.
    step = 20 / 111195.0
    rows = [(f"C{i:02d}", f"[0.0,{51.5 + i * step:.7f}]") for i in range(12)] + [("Z", "[1.0,51.0]")]
    df = spark.createDataFrame(rows, "id string, point string")
    got = {r["id"]: (r["cluster_id"], r["cluster_size"]) for r in spatial.disruption_clusters(df).collect()}
    assert all(got[f"C{i:02d}"] == ("C00", 12) for i in range(12))
    assert got["Z"] == ("Z", 1)


@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_pairs_match_sql(spark, request, where):
    tables = request.getfixturevalue(where)
    assert_same(spatial.run_overlapping_nearby_pairs(spark, tables), tables, spatial.OVERLAPPING_NEARBY_PAIRS_SQL)


def test_kmeans_centres_are_weighted_means_of_their_points(spark, sf001):
    silver = spark.read.parquet(f"{sf001}/disruptions_current.parquet")
    centres = spatial.run_hotspot_kmeans(spark, sf001).collect()
    assert len(centres) == 8
    total = spatial.positions(silver).count()
    assert sum(c["disruptions"] for c in centres) == total
    pts = [(p[0], p[1], spatial.SEVERITY_WEIGHTS.get(p[2], 1.0)) for p in
           spatial.positions(silver).select("lon", "lat", "severity").collect()]
    mean_lat = sum(p[1] for p in pts) / len(pts)
    kx = 111.195 * math.cos(math.radians(mean_lat))
    cs = [(c["longitude"] * kx, c["latitude"] * 111.195) for c in centres]
    sums = {}
    for lon, lat, w in pts:
        x, y = lon * kx, lat * 111.195
        k = min(range(len(cs)), key=lambda i: (x - cs[i][0]) ** 2 + (y - cs[i][1]) ** 2)
        s = sums.setdefault(k, [0.0, 0.0, 0.0])
        s[0] += w * x
        s[1] += w * y
        s[2] += w
    for k, (sx, sy, sw) in sums.items():
        assert abs(sx / sw - cs[k][0]) < 1e-3 and abs(sy / sw - cs[k][1]) < 1e-3


def test_clusters_at_a_hot_spot_and_across_cube_borders(spark):
    # Invented positions: a dense spot of 300 points within a few metres,
    # one point 20 m away from its edge, one 40 m away.
    rows = []
    for i in range(300):
        rows.append((f"H{i:03d}", f"[{0.0 + (i % 17) * 1e-6:.6f},{51.5 + (i // 17) * 1e-6:.6f}]"))
    rows.append(("N", f"[0.0,{51.5 + 16e-6 + 20 / 111195.0:.7f}]"))
    rows.append(("F", f"[0.0,{51.5 - 40 / 111195.0:.7f}]"))
    df = spark.createDataFrame(rows, "id string, point string")
    got = {r["id"]: (r["cluster_id"], r["cluster_size"]) for r in spatial.disruption_clusters(df).collect()}
    assert got["N"] == ("H000", 301) and got["H299"] == ("H000", 301)
    assert got["F"] == ("F", 1)


def test_pairs_match_brute_force_on_dense_invented_points(spark):
    import random

    rng = random.Random(7)
    # Invented disruptions: 250 points within about 120 m, random day-long windows.
    rows = []
    for i in range(250):
        lon = -0.1 + rng.uniform(0, 0.0017)
        lat = 51.5 + rng.uniform(0, 0.0011)
        start = rng.randrange(0, 240)
        length = rng.randrange(1, 48)
        s = f"2030-01-{1 + start // 24:02d}T{start % 24:02d}:00:00Z"
        e_h = start + length
        e = f"2030-01-{1 + e_h // 24:02d}T{e_h % 24:02d}:00:00Z"
        rows.append((f"P{i:03d}", f"[{lon:.6f},{lat:.6f}]", s, e))
    rows.append(("DUP", rows[0][1], rows[0][2], rows[0][3]))
    df = spark.createDataFrame(rows, "id string, point string, startDateTime string, endDateTime string")
    got = {(r["id_a"], r["id_b"]): (r["distance_m"], r["overlap_hours"]) for r in spatial.overlapping_nearby_pairs(df).collect()}

    import datetime as dt

    def t(x):
        return dt.datetime.strptime(x, "%Y-%m-%dT%H:%M:%SZ")

    want = {}
    for a in rows:
        for b in rows:
            if a[0] >= b[0]:
                continue
            d = _hav(_pos(a[1]), _pos(b[1]))
            sa, ea, sb, eb = t(a[2]), t(a[3]), t(b[2]), t(b[3])
            if d <= 25 and sa < eb and sb < ea:
                want[(a[0], b[0])] = (d, (min(ea, eb) - max(sa, sb)).total_seconds() / 3600)
    assert len(want) > 100
    assert set(got) == set(want)
    for k, (d, h) in want.items():
        assert abs(got[k][0] - d) < 1e-6 and abs(got[k][1] - h) < 1e-9


def test_clusters_match_brute_force_on_dense_invented_points(spark):
    import random

    rng = random.Random(11)
    # Invented positions: 300 points scattered over about 400 m, so some chain and some stay alone.
    pts = [(f"Q{i:03d}", (-0.1 + rng.uniform(0, 0.006), 51.5 + rng.uniform(0, 0.0036))) for i in range(300)]
    df = spark.createDataFrame([(i, f"[{p[0]:.6f},{p[1]:.6f}]") for i, p in pts], "id string, point string")
    parsed = [(i, _pos(f"[{p[0]:.6f},{p[1]:.6f}]")) for i, p in pts]
    parent = {i: i for i, _ in parsed}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a in range(len(parsed)):
        for b in range(a + 1, len(parsed)):
            if _hav(parsed[a][1], parsed[b][1]) <= 25:
                ra, rb = find(parsed[a][0]), find(parsed[b][0])
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for i, _ in parsed:
        groups.setdefault(find(i), []).append(i)
    want = sorted((i, min(g), len(g)) for g in groups.values() for i in g)
    assert 1 < len(groups) < len(parsed)
    got = sorted(tuple(r) for r in spatial.disruption_clusters(df).collect())
    assert got == want

"""Nearest city, 25 km clusters and name conflicts against plain-Python brute force."""

import math
import unicodedata

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stratus.operators import locations as loc
from stratus.operators import proximity

R = 6371.0


def hav(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    dp, dl = p2 - p1, math.radians(lon2) - math.radians(lon1)
    h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * R * math.asin(math.sqrt(min(1.0, h)))


def valid(rows):
    out = set()
    for name, lat, lon in rows:
        if name is None or lat is None or lon is None:
            continue
        if not (math.isfinite(lat) and math.isfinite(lon)) or abs(lat) > 90 or abs(lon) > 180:
            continue
        out.add((name, lat, lon))
    return sorted(out)


def brute_nearest(rows):
    locs = valid(rows)
    res = {}
    for a in locs:
        best = None
        for b in locs:
            if (a[1], a[2]) == (b[1], b[2]):
                continue
            k = (hav(a[1], a[2], b[1], b[2]), b[0], b[1], b[2])
            if best is None or k < best:
                best = k
        if best is not None:
            res[a] = best
    return res


def brute_clusters(rows, km=25.0):
    locs = valid(rows)
    parent = list(range(len(locs)))

    def find(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i
    for i, a in enumerate(locs):
        for j in range(i + 1, len(locs)):
            b = locs[j]
            if hav(a[1], a[2], b[1], b[2]) <= km:
                parent[find(i)] = find(j)
    groups = {}
    for i, a in enumerate(locs):
        groups.setdefault(find(i), []).append(a)
    out = {}
    for members in groups.values():
        first = min(members, key=lambda m: (m[1], m[2], m[0]))
        for m in members:
            out[m] = (first[1], first[2], len(members))
    return out


def read_rows(folder):
    t = pq.read_table(f"{folder}/target_cities.parquet").to_pylist()
    return [(r["Name"], r["Latitude"], r["Longitude"]) for r in t]


# Made-up cities for the test: a 20 km chain, exact ties, one point under several names, poles and
# the antimeridian, and unusable rows.
EDGE = [
    ("A", 0.0, 0.0), ("B", 0.0, 0.17), ("C", 0.0, 0.34), ("D", 0.0, 0.51),  # ~19 km hops
    ("Tie2", 10.0, 10.1), ("Tie1", 10.0, 9.9), ("Mid", 10.0, 10.0),
    ("same", 20.0, 20.0), ("Same ", 20.0, 20.0), ("other", 20.0, 20.0001),
    ("north", 90.0, 0.0), ("north2", 89.9, 120.0),
    ("east", 5.0, 179.99), ("west", 5.0, -179.99),
    ("alone", -45.0, -100.0),
    (None, 1.0, 1.0), ("nan", float("nan"), 3.0), ("far", 95.0, 3.0), ("inf", 3.0, float("inf")),
    ("dup", 30.0, 30.0), ("dup", 30.0, 30.0),
]


def frame(spark, rows):
    return spark.createDataFrame(rows, "Name string, Latitude double, Longitude double")


@pytest.mark.parametrize("source", ["sf01", "odd", "edge"])
def test_nearest_city_matches_brute_force(spark, request, source):
    rows = EDGE if source == "edge" else read_rows(request.getfixturevalue(source))
    got = {(r.Name, r.Latitude, r.Longitude): (r.distance_km, r.nearest_name, r.nearest_latitude, r.nearest_longitude)
           for r in proximity.nearest_city(frame(spark, rows)).collect()}
    want = brute_nearest(rows)
    assert got.keys() == want.keys()
    for k, w in want.items():
        g = got[k]
        assert g[1:] == w[1:], (k, g, w)
        assert math.isclose(g[0], w[0], rel_tol=1e-9, abs_tol=1e-9)


@pytest.mark.parametrize("source", ["sf01", "odd", "edge"])
def test_location_clusters_match_union_find(spark, request, source):
    rows = EDGE if source == "edge" else read_rows(request.getfixturevalue(source))
    got = {(r.Name, r.Latitude, r.Longitude): (r.cluster_latitude, r.cluster_longitude, r.cluster_size)
           for r in proximity.location_clusters(frame(spark, rows)).collect()}
    assert got == brute_clusters(rows)


def test_chain_is_one_cluster(spark):
    got = {r.Name: r.cluster_size for r in proximity.location_clusters(frame(spark, EDGE)).collect()}
    assert got["A"] == got["D"] == 4


def test_connected_labels_long_chain(spark):
    edges = spark.range(0, 300).selectExpr("id as a", "id + 1 as b")
    labels = proximity.connected_labels(edges)
    assert labels.filter("label != 0").count() == 0
    assert labels.count() == 301


def brute_conflicts(rows):
    groups = {}
    for name, lat, lon in rows:
        if name is None or lat is None or lon is None or not (math.isfinite(lat) and math.isfinite(lon)):
            continue
        if abs(lat) > 90 or abs(lon) > 180:
            continue
        norm = unicodedata.normalize("NFC", " ".join(unicodedata.normalize("NFC", name).split()).casefold())
        g = groups.setdefault(norm, (set(), set()))
        g[0].add(name)
        g[1].add((round_half_away(lat), round_half_away(lon)))
    return {k: (len(s), len(p)) for k, (s, p) in groups.items() if len(p) >= 2}


def round_half_away(v, n=4):
    from decimal import ROUND_HALF_UP, Decimal
    return float(Decimal(repr(v)).quantize(Decimal(1).scaleb(-n), rounding=ROUND_HALF_UP))


CONFLICTS = [
    ("Café Town", 1.0, 1.0), ("café  town", 1.00004, 1.0), ("CAFÉ TOWN", 2.0, 2.0),
    ("Kleine Straße", 6.0, 6.0), ("KLEINE STRASSE", 7.0, 7.0), ("Solo", 3.0, 3.0), (" solo ", 3.00001, 3.0), ("Twin", 4.0, 4.0), ("twin", 5.0, 5.0),
]


@pytest.mark.parametrize("source", ["sf01", "odd", "conflicts"])
def test_location_name_conflicts_match_brute_force(spark, request, source):
    rows = CONFLICTS if source == "conflicts" else read_rows(request.getfixturevalue(source))
    got = {r.norm_name: (r.spellings, r.points) for r in loc.location_name_conflicts(frame(spark, rows)).collect()}
    assert got == brute_conflicts(rows)
    if source == "conflicts":
        assert got == {"café town": (3, 2), "kleine strasse": (2, 2), "twin": (2, 2)}


@pytest.mark.parametrize("source", ["sf01", "odd", "conflicts"])
def test_clean_city_list_has_each_city_once(spark, request, source):
    rows = CONFLICTS * 2 + [("solo", 3.0, 3.0), (" ", 8.0, 8.0), (None, 8.0, 8.0)] if source == "conflicts" else read_rows(request.getfixturevalue(source))
    cities = {}
    for name, lat, lon in rows:
        if name and name.strip() and lat is not None and lon is not None and abs(lat) <= 90 and abs(lon) <= 180:
            tidy = " ".join(unicodedata.normalize("NFC", name).split())
            key = (round_half_away(lat), round_half_away(lon), unicodedata.normalize("NFC", tidy.casefold()))
            cities.setdefault(key, []).append(tidy)
    want = {(min(set(names), key=lambda n: (-names.count(n), n)), lat, lon, len(names)) for (lat, lon, _), names in cities.items()}
    clean = loc.clean_city_list(frame(spark, rows))
    assert {tuple(r) for r in clean.collect()} == want
    again = loc.clean_city_list(clean.select("Name", "Latitude", "Longitude")).collect()
    assert {tuple(r) for r in again} == {(*c[:3], 1) for c in want}


def test_nearest_city_in_a_dense_cluster(spark):
    # Made-up points for the test: 300 distinct locations within about a metre, plus a few far off.
    rows = [(f"p{i}", 10.0 + (i % 20) * 4e-7, 20.0 + (i // 20) * 4e-7) for i in range(300)]
    rows += [("far1", -10.0, 40.0), ("far2", -10.5, 40.5), ("edge", 10.01, 20.01)]
    df = frame(spark, rows)
    got = {(r.Name, r.Latitude, r.Longitude): (r.distance_km, r.nearest_name, r.nearest_latitude, r.nearest_longitude)
           for r in proximity.nearest_city(df).collect()}
    want = brute_nearest(rows)
    assert got.keys() == want.keys()
    for k, w in want.items():
        assert got[k][1:] == w[1:], (k, got[k], w)
        assert math.isclose(got[k][0], w[0], rel_tol=1e-9, abs_tol=1e-12)


def test_candidates_grow_with_the_points_of_a_dense_cluster(spark):
    # Made-up points for the test: a fine grid, where comparing all with all would take 2000 pairs a point.
    rows = [(f"p{i}", 10.0 + (i % 50) * 4e-7, 20.0 + (i // 50) * 4e-7) for i in range(2000)]
    points = frame(spark, rows).select("*", *proximity._unit_vector(F.col("Latitude"), F.col("Longitude")))
    assert proximity._candidates(points).count() < 200 * len(rows)

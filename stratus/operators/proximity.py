"""Distances between target cities without comparing every city with every other.

Cities are placed on the unit sphere as 3-D vectors and bucketed into cubic grid cells.  Two
points whose straight-line (chord) distance is at most the cell side lie in neighbouring cells,
so candidate pairs come from an equi-join on cell keys, never from a cross join.

* ``nearest_city`` gives every point a cell size of its own.  It counts the points of all cells at
  sides that halve from level to level, and takes the finest cell that a point shares with another.
  Its nearest point can't be farther than that cell's diagonal, so it lies in the neighbourhood
  at twice the side, and one join finds it.  A point is alone in its cell one level finer, so only a
  bounded number of points search any one neighbourhood, however many others it holds.
* ``location_clusters`` uses cells small enough that all points of one cell are within the link
  distance of each other.  A cell is then one node of the link graph; only pairs in different,
  nearby cells are measured, and the connected components of the cell graph are found by
  min-label propagation with pointer jumping, a few distributed rounds.

Great-circle distances in results use the haversine formula; chord distances only prune.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.functions import geo
from stratus.session import checkpoint_root

FINEST_LEVEL = 45  # level 0 has cells of side 2, this one of 2**-44: under a millimetre on the Earth


def valid_location_rows(cities: DataFrame) -> DataFrame:
    """Distinct (Name, Latitude, Longitude) rows with a name and usable coordinates."""
    return (cities.filter(F.col("Name").isNotNull() & geo.valid_coordinates("Latitude", "Longitude"))
            .select("Name", "Latitude", "Longitude").distinct())


def _unit_vector(lat: Column, lon: Column) -> list[Column]:
    p, l = F.radians(lat), F.radians(lon)
    return [(F.cos(p) * F.cos(l)).alias("x"), (F.cos(p) * F.sin(l)).alias("y"), F.sin(p).alias("z")]


def _cell(side: float, prefix: str = "c") -> list[Column]:
    return [F.floor(F.col(a) / F.lit(side)).alias(f"{prefix}{a}") for a in "xyz"]


def _neighbour_offsets(reach: int) -> Column:
    offsets = list(itertools.product(range(-reach, reach + 1), repeat=3))
    return F.explode(F.array(*[F.struct(F.lit(a).alias("dx"), F.lit(b).alias("dy"), F.lit(c).alias("dz"))
                               for a, b, c in offsets]))


def _cells_of_all_sizes(points: DataFrame) -> DataFrame:
    """``points`` once per level, with the cell of side ``2**(1 - level)`` that holds them."""
    scale = F.pow(F.lit(2.0), F.col("level") - 1)
    return (points.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(FINEST_LEVEL))))
            .select("*", *[F.floor(F.col(a) * scale).alias(f"c{a}") for a in "xyz"]))


def _candidates(points: DataFrame) -> DataFrame:
    """Pairs of a point ``(lat, lon)`` and another that may be its nearest, which is always among them."""
    key = ["level", "cx", "cy", "cz"]
    cells = _cells_of_all_sizes(points)
    shared = cells.groupBy(*key).count().filter("count > 1").select(*key)
    # a point alone in its eighth of the sphere searches all of it, at level 0
    finest = cells.join(shared.withColumn("other", F.lit(True)), key, "left").groupBy("Latitude", "Longitude", "x", "y", "z").agg(
        F.max(F.when(F.col("other"), F.col("level"))).alias("finest"))
    probes = finest.withColumn("level", F.greatest(F.col("finest") - 1, F.lit(0)))
    scale = F.pow(F.lit(2.0), F.col("level") - 1)
    probes = probes.select("*", _neighbour_offsets(1).alias("o")).select(
        F.col("Latitude").alias("lat"), F.col("Longitude").alias("lon"), "level",
        *[(F.floor(F.col(a) * scale) + F.col(f"o.d{a}")).alias(f"c{a}") for a in "xyz"])
    return probes.join(cells, key).filter((F.col("lat") != F.col("Latitude")) | (F.col("lon") != F.col("Longitude")))


def nearest_city(cities: DataFrame) -> DataFrame:
    """For each valid location, the nearest location at another point and the distance in km.

    Ties go to the smaller distance, then Name in code-point order, then Latitude, Longitude.
    Locations sharing a point share its answer, so the search runs once per distinct point; each
    point competes as a candidate under its smallest name.
    """
    locations = valid_location_rows(cities)
    points = (locations.groupBy("Latitude", "Longitude").agg(F.min("Name").alias("Name"))
              .select("Latitude", "Longitude", "Name", *_unit_vector(F.col("Latitude"), F.col("Longitude"))))
    dist = geo.haversine_km(F.col("lat"), F.col("lon"), F.col("Latitude"), F.col("Longitude"))
    best = _candidates(points).groupBy("lat", "lon").agg(F.min(F.struct(
        dist.alias("distance_km"), F.col("Name").alias("nearest_name"),
        F.col("Latitude").alias("nearest_latitude"), F.col("Longitude").alias("nearest_longitude"),
    )).alias("b"))
    return locations.join(
        best.select(F.col("lat").alias("Latitude"), F.col("lon").alias("Longitude"), "b.*"), ["Latitude", "Longitude"],
    ).select("Name", "Latitude", "Longitude", "nearest_name", "nearest_latitude", "nearest_longitude",
             "distance_km")


def connected_labels(edges: DataFrame) -> DataFrame:
    """Connected components of an undirected graph: (node, label) with label the smallest node.

    ``edges`` has columns ``a`` and ``b`` of one orderable type.  Each round takes, for every
    node, the smallest label among itself, its neighbours and its label's label (pointer
    jumping), so long chains collapse in logarithmically many rounds.  Labels only decrease and
    stay inside the component, so the fixed point gives each component its smallest node.
    """
    checkpoint_root(edges.sparkSession)
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = both.distinct().checkpoint()
    labels = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("label")).withColumnRenamed(
        "a", "node").checkpoint()
    while True:
        via_edge = (both.join(labels.withColumnRenamed("node", "b"), "b")
                    .groupBy("a").agg(F.min("label").alias("l1")).withColumnRenamed("a", "node"))
        jump = labels.alias("n").join(labels.alias("m"), F.col("n.label") == F.col("m.node")).select(
            F.col("n.node").alias("node"), F.col("m.label").alias("l2"))
        new = (labels.join(via_edge, "node", "left").join(jump, "node", "left")
               .select("node", F.least("label", "l1", "l2").alias("label"),
                       F.col("label").alias("old")).checkpoint())
        changed = not new.filter(F.col("label") != F.col("old")).isEmpty()
        labels = new.select("node", "label")
        if not changed:
            return labels


def location_clusters(cities: DataFrame, link_km: float = 25.0) -> DataFrame:
    """Each valid location with its cluster: locations linked by chains of hops of at most
    ``link_km``.  The cluster is named by its member first by Latitude, Longitude, Name."""
    locations = valid_location_rows(cities)
    link_chord = 2.0 * math.sin(link_km / (2 * geo.EARTH_RADIUS_KM))
    side = link_chord / math.sqrt(3.0) * (1 - 1e-6)  # a cell's diagonal stays inside the link distance
    reach = math.ceil(link_chord / side)
    cell = F.struct("cx", "cy", "cz")
    placed = (locations.select("*", *_unit_vector(F.col("Latitude"), F.col("Longitude")))
              .select("*", *_cell(side)).withColumn("cell", cell).checkpoint())
    points = placed.select("Latitude", "Longitude", "cx", "cy", "cz", "cell").distinct()
    probes = points.select(F.col("Latitude").alias("lat1"), F.col("Longitude").alias("lon1"),
                           F.col("cell").alias("cell1"), "cx", "cy", "cz",
                           _neighbour_offsets(reach).alias("o")).select(
        "lat1", "lon1", "cell1", (F.col("cx") + F.col("o.dx")).alias("cx"),
        (F.col("cy") + F.col("o.dy")).alias("cy"), (F.col("cz") + F.col("o.dz")).alias("cz"))
    pairs = probes.join(points, ["cx", "cy", "cz"]).filter(F.col("cell1") < F.col("cell"))
    linked = pairs.filter(geo.haversine_km(F.col("lat1"), F.col("lon1"), F.col("Latitude"),
                                           F.col("Longitude")) <= F.lit(link_km))
    edges = linked.select(F.col("cell1").alias("a"), F.col("cell").alias("b")).distinct()
    cells = points.select(F.col("cell").alias("node")).distinct()
    labels = connected_labels(edges)
    cell_label = cells.join(labels, "node", "left").select(
        "node", F.coalesce(F.col("label"), F.col("node")).alias("label"))
    members = placed.join(cell_label.withColumnRenamed("node", "cell"), "cell")
    clusters = members.groupBy("label").agg(
        F.min(F.struct("Latitude", "Longitude", "Name")).alias("first"),
        F.count(F.lit(1)).alias("cluster_size"))
    return members.join(clusters, "label").select(
        "Name", "Latitude", "Longitude", F.col("first.Latitude").alias("cluster_latitude"),
        F.col("first.Longitude").alias("cluster_longitude"), "cluster_size")

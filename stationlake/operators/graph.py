"""Link graphs between landed stations, counties and offices.

Both jobs iterate joins until nothing changes, however many rounds that takes; each
round's result is written to the shared folder so the lineage stays one round deep.
The closure takes as many rounds as the longest chain of links. Components contract
the graph instead, so their rounds grow with the logarithm of its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.functions.urls import API_HOST, last_segment, url_suffix
from stationlake.session import materialize


def link_edges(station_landing: DataFrame, county_landing: DataFrame, office_landing: DataFrame,
               host: str = API_HOST) -> DataFrame:
    """Directed URL links: station -> its county URL, county -> its office URL, office -> its parent."""
    station = station_landing.select(F.concat(F.lit(host + "stations/"), "stationIdentifier").alias("src"),
                                     F.col("county").alias("dst"))
    county = county_landing.select(F.concat(F.lit(host + "zones/county/"), "id").alias("src"),
                                   F.col("forecastOffice").alias("dst"))
    office = office_landing.select(F.concat(F.lit(host + "offices/"), "id").alias("src"),
                                   F.col("parentOrganization").alias("dst"))
    return (station.unionByName(county).unionByName(office)
            .where(F.col("src").isNotNull() & F.col("dst").isNotNull()).distinct())


def landed_urls(station_landing: DataFrame, county_landing: DataFrame, office_landing: DataFrame,
                host: str = API_HOST) -> DataFrame:
    """URLs of entities present in their landing."""
    return (station_landing.select(F.concat(F.lit(host + "stations/"), "stationIdentifier").alias("url"))
            .unionByName(county_landing.select(F.concat(F.lit(host + "zones/county/"), "id").alias("url")))
            .unionByName(office_landing.select(F.concat(F.lit(host + "offices/"), "id").alias("url")))
            .where(F.col("url").isNotNull()).distinct())


def link_closure(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """Breadth-first closure: every URL reachable from ``seeds`` with its fewest-link depth."""
    edges = materialize(edges.select("src", "dst"))
    frontier = visited = materialize(seeds.select("url").distinct().withColumn("depth", F.lit(0)))
    depth = 0
    while not frontier.isEmpty():
        depth += 1
        reached = (frontier.join(edges, frontier["url"] == edges["src"])
                   .select(F.col("dst").alias("url")).distinct())
        frontier = materialize(reached.join(visited, "url", "left_anti").withColumn("depth", F.lit(depth)))
        visited = visited.unionByName(frontier)
    return visited


def component_edges(station_landing: DataFrame, county_landing: DataFrame, office_landing: DataFrame) -> DataFrame:
    """Undirected node links; nodes are ``station:``/``county:``/``office:`` + id."""
    def node(kind, c):
        return F.when(c.isNotNull() & (c != ""), F.concat(F.lit(kind + ":"), c))

    station = station_landing.select(node("station", F.col("stationIdentifier")).alias("a"),
                                     node("county", last_segment("county")).alias("b"))
    county = county_landing.select(node("county", F.col("id")).alias("a"),
                                   node("office", url_suffix("forecastOffice", 3)).alias("b"))
    office = office_landing.select(node("office", F.col("id")).alias("a"),
                                   node("office", last_segment("parentOrganization")).alias("b"))
    return station.unionByName(county).unionByName(office).distinct()


def connected(edges: DataFrame) -> DataFrame:
    """Connected components of undirected ``edges`` (a, b): one row (node, component) per linked node.

    The component is its smallest node. Each round every node joins the neighbour that
    comes first in a random order, drawn anew for the round, and the graph shrinks to the
    nodes that were joined. Its edges fall by a constant factor a round, whatever the
    graph's shape, and a node with very many links is only ever aggregated or looked up.
    Rows with a null end, loops and repeated edges have no effect.
    """
    left = materialize(edges.where(F.col("a") != F.col("b")).select("a", "b").distinct())
    rounds = []
    while not left.isEmpty():
        seed = len(rounds)

        def place(node):
            return F.struct(F.xxhash64(node, F.lit(seed)).alias("place"), F.col(node).alias("node"))

        both = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        joined = materialize(both.groupBy("a").agg(F.min(place("b")).alias("first"))
                             .select(F.col("a").alias("node"), F.least(place("a"), "first")["node"].alias("root")))
        rounds.append(joined)
        left = materialize(left.join(joined.select(F.col("node").alias("a"), F.col("root").alias("_a")), "a")
                           .join(joined.select(F.col("node").alias("b"), F.col("root").alias("_b")), "b")
                           .where("_a != _b").select(F.col("_a").alias("a"), F.col("_b").alias("b")).distinct())
    if not rounds:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = rounds.pop()
    while rounds:
        later = roots.select(F.col("node").alias("root"), F.col("root").alias("_later"))
        roots = (rounds.pop().join(later, "root", "left")
                 .select("node", F.coalesce("_later", "root").alias("root")))
    roots = materialize(roots)
    smallest = roots.groupBy("root").agg(F.min("node").alias("component"))
    return roots.join(smallest, "root").select("node", "component")


def components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Component of every node, linked or not; the label is the smallest node of the component."""
    return (nodes.select("node").distinct().join(connected(edges), "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))

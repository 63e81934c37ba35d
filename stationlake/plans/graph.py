"""Jobs over the links between landed entities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.functions.urls import API_HOST
from stationlake.operators import graph
from stationlake.plans.common import tables


def crawl_link_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every API URL reachable from the landed stations by following links, with its depth."""
    st, co, of = tables(spark, data_dir, "station_landing", "county_landing", "office_landing")
    seeds = (st.where(F.col("stationIdentifier").isNotNull())
             .select(F.concat(F.lit(API_HOST + "stations/"), "stationIdentifier").alias("url")))
    reached = graph.link_closure(seeds, graph.link_edges(st, co, of))
    landed = graph.landed_urls(st, co, of).withColumn("landed", F.lit(True))
    return (reached.join(landed, "url", "left")
            .select("url", "depth", F.coalesce("landed", F.lit(False)).alias("landed")))


def link_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected groups of stations, counties and offices joined by their links."""
    st, co, of = tables(spark, data_dir, "station_landing", "county_landing", "office_landing")
    edges = graph.component_edges(st, co, of)

    def node(kind, c):
        return F.when(c.isNotNull() & (c != ""), F.concat(F.lit(kind + ":"), c))

    present = (st.select(node("station", F.col("stationIdentifier")).alias("node"))
               .unionByName(co.select(node("county", F.col("id")).alias("node")))
               .unionByName(of.select(node("office", F.col("id")).alias("node"))))
    named = edges.select(F.col("a").alias("node")).unionByName(edges.select(F.col("b").alias("node")))
    nodes = present.unionByName(named).where(F.col("node").isNotNull()).distinct()
    return graph.components(nodes, edges)


# Reference SQL (DuckDB) stating what the link-graph jobs return.
_EDGES_SQL = f"""
SELECT DISTINCT src, dst FROM (
  SELECT '{API_HOST}stations/' || stationIdentifier AS src, county AS dst FROM station_landing
  UNION ALL SELECT '{API_HOST}zones/county/' || id, forecastOffice FROM county_landing
  UNION ALL SELECT '{API_HOST}offices/' || id, parentOrganization FROM office_landing)
WHERE src IS NOT NULL AND dst IS NOT NULL"""

_LANDED_SQL = f"""
SELECT '{API_HOST}stations/' || stationIdentifier AS url FROM station_landing WHERE stationIdentifier IS NOT NULL
UNION SELECT '{API_HOST}zones/county/' || id FROM county_landing WHERE id IS NOT NULL
UNION SELECT '{API_HOST}offices/' || id FROM office_landing WHERE id IS NOT NULL"""

CRAWL_LINK_CLOSURE_SQL = f"""
WITH RECURSIVE edges AS ({_EDGES_SQL}),
walk(url, depth) AS (
  SELECT DISTINCT '{API_HOST}stations/' || stationIdentifier, 0 FROM station_landing WHERE stationIdentifier IS NOT NULL
  UNION
  SELECT e.dst, w.depth + 1 FROM walk w JOIN edges e ON e.src = w.url WHERE w.depth < 64)
SELECT url, CAST(min(depth) AS INT) AS depth, url IN (SELECT url FROM ({_LANDED_SQL})) AS landed
FROM walk GROUP BY url"""

_NODE = "CASE WHEN {c} IS NOT NULL AND {c} <> '' THEN '{kind}:' || {c} END"

LINK_GRAPH_COMPONENTS_SQL = f"""
WITH RECURSIVE e0 AS (
  SELECT {_NODE.format(c='stationIdentifier', kind='station')} AS a,
         {_NODE.format(c="nullif(regexp_extract(county, '[^/]*$'), '')", kind='county')} AS b FROM station_landing
  UNION ALL SELECT {_NODE.format(c='id', kind='county')}, {_NODE.format(c='right(forecastOffice, 3)', kind='office')}
  FROM county_landing
  UNION ALL SELECT {_NODE.format(c='id', kind='office')},
                   {_NODE.format(c="nullif(regexp_extract(parentOrganization, '[^/]*$'), '')", kind='office')}
  FROM office_landing),
e AS (SELECT a, b FROM e0 WHERE a IS NOT NULL AND b IS NOT NULL
      UNION SELECT b, a FROM e0 WHERE a IS NOT NULL AND b IS NOT NULL),
nodes AS (SELECT a AS node FROM e0 WHERE a IS NOT NULL UNION SELECT b FROM e0 WHERE b IS NOT NULL),
reach(node, other) AS (
  SELECT node, node FROM nodes
  UNION
  SELECT r.node, e.b FROM reach r JOIN e ON e.a = r.other)
SELECT node, min(other) AS component FROM reach GROUP BY node"""

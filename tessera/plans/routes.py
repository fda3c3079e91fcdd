"""Route graph of the flights: airports with departures are vertices, distinct
(origin, dest, distance) triples are edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import graph as G
from tessera.sources.tables import load


def route_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (src, dst, distance) over all flight rows, cancelled included."""
    f = load(spark, folder, "flights")
    return f.select(F.col("origin").alias("src"), F.col("dest").alias("dst"), "distance").distinct()


def route_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Airports that have departures; an airport seen only as a destination is not a vertex."""
    return load(spark, folder, "flights").select(F.col("origin").alias("id")).distinct()


def route_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (src, dst) pairs, distance ignored."""
    return load(spark, folder, "flights").select(F.col("origin").alias("src"), F.col("dest").alias("dst")).distinct()


def airport_graph_build(spark: SparkSession, folder: str) -> DataFrame:
    """Edges of the route graph, each flagged by whether its destination is a vertex."""
    e = route_edges(spark, folder)
    v = route_vertices(spark, folder).select(F.col("id").alias("dst"), F.lit(True).alias("_v"))
    return e.join(v, "dst", "left").select(
        "src", "dst", "distance", F.coalesce(F.col("_v"), F.lit(False)).alias("dst_is_vertex")
    )


AIRPORT_GRAPH_BUILD_SQL = """
WITH e AS (SELECT DISTINCT origin AS src, dest AS dst, distance FROM flights)
SELECT src, dst, distance, dst IN (SELECT origin FROM flights) AS dst_is_vertex FROM e
"""


def airport_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Routes into, out of and in total per airport, busiest first."""
    d = G.degrees(route_edges(spark, folder), id_name="airport")
    return d.orderBy(F.desc("degree"))


AIRPORT_DEGREES_SQL = """
WITH e AS (SELECT DISTINCT origin AS src, dest AS dst, distance FROM flights),
a AS (SELECT src AS airport FROM e UNION SELECT dst FROM e)
SELECT airport,
  (SELECT count(*) FROM e WHERE dst = airport) AS in_degree,
  (SELECT count(*) FROM e WHERE src = airport) AS out_degree,
  (SELECT count(*) FROM e WHERE dst = airport) + (SELECT count(*) FROM e WHERE src = airport) AS degree
FROM a
"""


def airport_pagerank(spark: SparkSession, folder: str, reset: float = 0.15, iterations: int = 10) -> DataFrame:
    """PageRank of airports on the route graph (parallel edges count separately)."""
    pr = G.pagerank(route_vertices(spark, folder), route_edges(spark, folder), reset, iterations)
    return pr.select(F.col("id").alias("airport"), "pagerank")


def airport_pagerank_sql(reset: float = 0.15, iterations: int = 10) -> str:
    """Reference SQL unrolled into one CTE per round."""
    parts = [
        "v AS (SELECT DISTINCT origin AS id FROM flights)",
        "e AS (SELECT DISTINCT origin AS src, dest AS dst, distance FROM flights WHERE dest IN (SELECT id FROM v))",
        "od AS (SELECT src, count(*) AS n FROM e GROUP BY src)",
        "r0 AS (SELECT id, 1.0::DOUBLE AS rank FROM v)",
    ]
    for i in range(1, iterations + 1):
        parts.append(
            f"r{i} AS (SELECT v.id, {reset} + {1 - reset} * coalesce(s.t, 0) AS rank FROM v LEFT JOIN "
            f"(SELECT e.dst, sum(r.rank / od.n) AS t FROM e JOIN r{i-1} r ON r.id = e.src JOIN od ON od.src = e.src "
            f"GROUP BY e.dst) s ON s.dst = v.id)"
        )
    last = f"r{iterations}"
    return (
        "WITH " + ",\n".join(parts)
        + f"\nSELECT id AS airport, rank * (SELECT count(*) FROM {last}) / (SELECT sum(rank) FROM {last}) AS pagerank FROM {last}"
    )


def airport_components(spark: SparkSession, folder: str) -> DataFrame:
    """Weakly connected components of all airports, labelled by their smallest code."""
    pairs = route_pairs(spark, folder)
    nodes = pairs.select(F.col("src").alias("id")).unionByName(pairs.select(F.col("dst").alias("id"))).distinct()
    cc = G.connected_components(nodes, pairs)
    return cc.select(F.col("id").alias("airport"), "component")


AIRPORT_COMPONENTS_SQL = """
WITH RECURSIVE l AS (SELECT DISTINCT origin AS x, dest AS y FROM flights UNION SELECT dest, origin FROM flights),
n AS (SELECT x AS id FROM l UNION SELECT y FROM l),
reach(a, b) AS (SELECT id, id FROM n UNION SELECT reach.a, l.y FROM reach JOIN l ON l.x = reach.b)
SELECT a AS airport, min(b) AS component FROM reach GROUP BY a
"""


def two_hop_without_direct(spark: SparkSession, folder: str) -> DataFrame:
    """Airport triples a -> b -> c with no direct route a -> c (c != a)."""
    return G.two_hop_without_direct(route_pairs(spark, folder))


TWO_HOP_WITHOUT_DIRECT_SQL = """
WITH r AS (SELECT DISTINCT origin AS s, dest AS d FROM flights)
SELECT DISTINCT r1.s AS a, r1.d AS b, r2.d AS c FROM r r1 JOIN r r2 ON r2.s = r1.d
WHERE r2.d <> r1.s AND NOT EXISTS (SELECT 1 FROM r r3 WHERE r3.s = r1.s AND r3.d = r2.d)
"""


def _busiest_origin(spark: SparkSession, folder: str) -> str:
    f = load(spark, folder, "flights")
    return f.groupBy("origin").count().orderBy(F.desc("count"), F.asc("origin")).take(1)[0]["origin"]


def default_path_ends(spark: SparkSession, folder: str, max_hops: int = 10) -> tuple[str, str, DataFrame]:
    """Default ends for :func:`shortest_hop_paths`: the busiest origin and the airport
    farthest from it in hops (smallest code on ties), with the hop distances found."""
    start = _busiest_origin(spark, folder)
    dist = G.hop_distances(route_pairs(spark, folder), start, max_hops)
    goal = dist.orderBy(F.desc("hops"), F.asc("id")).take(1)[0]["id"]
    return start, goal, dist


def shortest_hop_paths(
    spark: SparkSession,
    folder: str,
    start: str | None = None,
    goal: str | None = None,
    max_hops: int = 10,
) -> DataFrame:
    """All shortest routes in hops between two airports, up to ``max_hops``."""
    dist = None
    if start is None or goal is None:
        d_start, d_goal, d_dist = default_path_ends(spark, folder, max_hops)
        if start is None or start == d_start:
            dist = d_dist
        start = start or d_start
        goal = goal or d_goal
    return G.all_shortest_paths(route_pairs(spark, folder), start, goal, max_hops, distances=dist)

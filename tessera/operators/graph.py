"""Graph operators on two DataFrames: vertices (``id``) and edges (``src``, ``dst``).

Iterative algorithms are loops of joins and aggregates.  Every few rounds the
working frame is checkpointed to the session's reliable checkpoint folder so
the lineage (and the plan) stays short and a lost executor recomputes from the
last checkpoint, not from the first round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.relational import materialize_small
from tessera.session import cut_lineage

# Rounds between checkpoints in iterative algorithms.
CHECKPOINT_EVERY = 4


def degrees(edges: DataFrame, id_name: str = "id") -> DataFrame:
    """In-, out- and total degree of every endpoint (missing direction counts 0)."""
    out_d = edges.groupBy(F.col("src").alias(id_name)).agg(F.count(F.lit(1)).alias("out_degree"))
    in_d = edges.groupBy(F.col("dst").alias(id_name)).agg(F.count(F.lit(1)).alias("in_degree"))
    both = out_d.join(in_d, id_name, "full_outer").fillna(0, subset=["in_degree", "out_degree"])
    return both.select(
        id_name, "in_degree", "out_degree", (F.col("in_degree") + F.col("out_degree")).alias("degree")
    )


def pagerank(vertices: DataFrame, edges: DataFrame, reset: float = 0.15, iterations: int = 10) -> DataFrame:
    """Static PageRank: rank(v) = reset + (1 - reset) * sum rank(u) / outdeg(u), start 1.0.

    Edges to non-vertices are dropped; parallel edges count separately.  After the
    last round ranks are rescaled to sum to the number of vertices.  Returns
    (id, pagerank).
    """
    ids = vertices.select("id").distinct()
    kept = edges.join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi")
    kept = kept.join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
    outdeg = kept.groupBy("src").agg(F.count(F.lit(1)).alias("_od"))
    weighted = materialize_small(
        kept.join(outdeg, "src").select("src", "dst", (F.lit(1.0) / F.col("_od")).alias("_w"))
    )
    ids = materialize_small(ids)
    ranks = ids.select("id", F.lit(1.0).alias("rank"))
    for i in range(1, iterations + 1):
        contrib = (
            weighted.join(ranks.withColumnRenamed("id", "src"), "src")
            .groupBy(F.col("dst").alias("id"))
            .agg(F.sum(F.col("rank") * F.col("_w")).alias("_s"))
        )
        ranks = ids.join(contrib, "id", "left").select(
            "id", (F.lit(reset) + F.lit(1.0 - reset) * F.coalesce(F.col("_s"), F.lit(0.0))).alias("rank")
        )
        if i % CHECKPOINT_EVERY == 0 and i < iterations:
            ranks = cut_lineage(ranks)
    total = ranks.agg(F.sum("rank").alias("t"), F.count(F.lit(1)).alias("n")).first()
    scale = (total["n"] / total["t"]) if total["t"] else 1.0
    return ranks.select("id", (F.col("rank") * F.lit(scale)).alias("pagerank"))


def _star_step(edges: DataFrame, large: bool) -> DataFrame:
    """One large-star or small-star step on undirected edges stored as (a < b).

    For every node u let m(u) be the smallest of u and the neighbours considered
    (all neighbours for large-star, the smaller ones for small-star).  Large-star
    links every larger neighbour of u to m(u); small-star links u and its smaller
    neighbours to m(u).  The per-node minimum is a grouped aggregate (combined
    map-side, so a hub's many edges do not meet in one task) joined back to the
    edges.
    """
    if large:
        arcs = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
            edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
        )
    else:
        arcs = edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    low = arcs.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    joined = arcs.join(low, "u")
    if large:
        out = joined.where(F.col("v") > F.col("u")).select("v", "m")
    else:
        out = joined.select("v", "m").unionByName(joined.select(F.col("u").alias("v"), "m"))
    return (
        out.where(F.col("v") != F.col("m"))
        .select(F.least("v", "m").alias("a"), F.greatest("v", "m").alias("b"))
        .distinct()
    )


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Weakly connected components by alternating large-star and small-star steps.

    The published large-star / small-star method (Kiveris et al., 2014) rewires
    the edge set until every component is a star around its smallest vertex; it
    needs O(log^2 n) rounds however long the paths are, where plain label
    propagation needs as many rounds as the longest path.  The edge set never
    grows beyond the input's size order.  Each round ends in a checkpoint, and
    the loop stops when a round leaves the edge set unchanged.  Components are
    named by their smallest vertex id.  Returns (id, component).
    """
    ids = vertices.select("id").distinct()
    e = (
        edges.where(F.col("src") != F.col("dst"))
        .select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
        .distinct()
    )
    # Each step reads its input twice, so a plan kept across rounds would double
    # in size every step: every round is checkpointed, which also bounds the
    # recomputation after a lost executor to one round.
    e = cut_lineage(e)
    n_old = e.count()
    while True:
        nxt = cut_lineage(_star_step(_star_step(e, large=True), large=False))
        n_new = nxt.count()
        # Both are sets of edges: equal sizes and no new edge mean no change.
        same = n_new == n_old and nxt.join(e, ["a", "b"], "left_anti").limit(1).count() == 0
        e, n_old = nxt, n_new
        if same:
            break
    centre = e.select(F.col("b").alias("id"), F.col("a").alias("component"))
    centre = centre.groupBy("id").agg(F.min("component").alias("component"))
    return ids.join(centre, "id", "left").select(
        "id", F.least(F.col("id"), F.coalesce(F.col("component"), F.col("id"))).alias("component")
    )


def two_hop_without_direct(routes: DataFrame) -> DataFrame:
    """Triples (a, b, c) with routes a->b and b->c, no route a->c, and c != a.

    The route table is joined to itself on the middle airport; it is broadcast when
    its checked size allows, so a hub's many pairs are spread over the tasks of
    the probe side instead of landing in one task of a sort-merge join.
    """
    r = routes.select("src", "dst").distinct()
    small = materialize_small(r)
    first = small.select(F.col("src").alias("a"), F.col("dst").alias("b"))
    second = small.select(F.col("src").alias("b"), F.col("dst").alias("c"))
    direct = small.select(F.col("src").alias("a"), F.col("dst").alias("c"))
    return (
        first.join(second, "b")
        .where(F.col("a") != F.col("c"))
        .join(direct, ["a", "c"], "left_anti")
        .select("a", "b", "c")
    )


def hop_distances(routes: DataFrame, start: str, max_hops: int, goal: str | None = None) -> DataFrame:
    """Breadth-first hop distance from ``start`` to every node within ``max_hops``.

    Each round joins the frontier with the routes and keeps nodes not seen before.
    With ``goal`` the search stops after the round that reaches it, since no
    shortest path to it uses a farther node.  Returns (id, hops).
    """
    spark = routes.sparkSession
    r = materialize_small(routes.select("src", "dst").distinct())
    seen = spark.createDataFrame([(start, 0)], "id string, hops int")
    frontier = seen.select("id")
    for k in range(1, max_hops + 1):
        nxt = (
            frontier.withColumnRenamed("id", "src").join(r, "src").select(F.col("dst").alias("id")).distinct()
            .join(seen, "id", "left_anti")
        )
        nxt = cut_lineage(nxt)
        if nxt.limit(1).count() == 0:
            break
        seen = seen.unionByName(nxt.select("id", F.lit(k).alias("hops")))
        seen = cut_lineage(seen) if k % CHECKPOINT_EVERY == 0 else cut_lineage(seen)
        frontier = nxt
        if goal is not None and nxt.where(F.col("id") == goal).limit(1).count() > 0:
            break
    return seen


def all_shortest_paths(
    routes: DataFrame, start: str, goal: str, max_hops: int = 10, distances: DataFrame | None = None
) -> DataFrame:
    """Every shortest path in hops from ``start`` to ``goal`` (at most ``max_hops``).

    Distances come from a breadth-first search over nodes; paths are then grown
    only along edges that step from distance k to k+1 into nodes that still reach
    ``goal`` on a shortest path, so no partial path is ever discarded and the
    work is proportional to the output.  ``distances`` may hold hop distances
    from ``start`` computed before (id, hops), saving the search.  Returns
    (path array<string>, hops int).
    """
    spark = routes.sparkSession
    if start == goal:
        return spark.createDataFrame([([start], 0)], "path array<string>, hops int")
    dist = materialize_small(distances if distances is not None else hop_distances(routes, start, max_hops, goal))
    found = dist.where(F.col("id") == goal).select("hops").take(1)
    if not found:
        return spark.createDataFrame([], "path array<string>, hops int")
    total = found[0]["hops"]
    r = routes.select("src", "dst").distinct()
    du = dist.select(F.col("id").alias("src"), F.col("hops").alias("du"))
    dv = dist.select(F.col("id").alias("dst"), F.col("hops").alias("dv"))
    layered = r.join(du, "src").join(dv, "dst").where((F.col("dv") == F.col("du") + 1) & (F.col("dv") <= total))
    layered = materialize_small(layered.select("src", "dst", "du", "dv"))
    # nodes on some shortest path: walk back from the goal layer by layer
    useful = spark.createDataFrame([(goal,)], "id string")
    keep = useful
    for k in range(total, 0, -1):
        useful = layered.where(F.col("dv") == k).join(useful.withColumnRenamed("id", "dst"), "dst", "left_semi").select(
            F.col("src").alias("id")
        ).distinct()
        keep = keep.unionByName(useful)
    keep = materialize_small(keep.distinct())
    steps = materialize_small(
        layered.join(keep.withColumnRenamed("id", "dst"), "dst", "left_semi")
        .join(keep.withColumnRenamed("id", "src"), "src", "left_semi")
    )
    paths = spark.createDataFrame([([start], start)], "path array<string>, last string")
    for k in range(1, total + 1):
        paths = (
            paths.join(steps.where(F.col("du") == k - 1).select(F.col("src").alias("last"), "dst"), "last")
            .select(F.concat("path", F.array("dst")).alias("path"), F.col("dst").alias("last"))
        )
        if k % CHECKPOINT_EVERY == 0 and k < total:
            paths = cut_lineage(paths)
    return paths.where(F.col("last") == goal).select("path", F.lit(total).alias("hops"))

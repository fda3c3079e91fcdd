"""Queries without SQL checked against direct Python computations over the same tables."""

import collections
import os
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from tessera.plans import airports, cases, routes


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def _rows(folder, sql):
    con = duckdb.connect()
    for name in ("flights", "tweets", "sentiment_lexicon", "cases"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con.execute(sql).fetchall()


def test_shortest_paths_equal_breadth_first_enumeration(spark, folder):
    got = routes.shortest_hop_paths(spark, folder).collect()
    start, goal = got[0]["path"][0], got[0]["path"][-1]
    adj = collections.defaultdict(set)
    for a, b in _rows(folder, "SELECT DISTINCT origin, dest FROM flights"):
        adj[a].add(b)
    dist, frontier = {start: 0}, [start]
    while frontier:
        nxt = []
        for u in frontier:
            for v in adj[u]:
                if v not in dist:
                    dist[v] = dist[u] + 1
                    nxt.append(v)
        frontier = nxt

    def paths(node):
        if node == start:
            return [[start]]
        return [p + [node] for u in adj if node in adj[u] and dist.get(u) == dist[node] - 1 for p in paths(u)]

    want = sorted(paths(goal))
    assert sorted(r["path"] for r in got) == want
    assert {r["hops"] for r in got} == {dist[goal]}


EMOJI = re.compile("[\U0001F300-\U0001FAFF☀-➿\U0001F1E6-\U0001F1FF]")


def test_pca_shares_add_up(spark, folder):
    pca = airports.airport_pca(spark, folder).orderBy("component").collect()
    assert sum(r["eigenvalue"] for r in pca) == pytest.approx(len(pca))
    assert pca[-1]["cumulative"] == pytest.approx(1.0)
    first_needed = min(r["component"] for r in pca if r["cumulative"] >= 0.95)
    assert [r["needed"] for r in pca] == [r["component"] == first_needed for r in pca]


def test_audited_update_logs_old_and_new_value(spark, folder, tmp_path):
    audit = cases.raise_diverted_with_audit(spark, folder, target=str(tmp_path)).collect()
    first = min(r[0] for r in _rows(folder, "SELECT case_id FROM cases"))
    old = _rows(folder, f"SELECT millions_diverted FROM cases WHERE case_id = {first}")[0][0]
    assert [(r["case_id"], r["old_value"], r["new_value"]) for r in audit] == [
        (first, old, None if old is None else old + 3000)
    ]
    written = spark.read.parquet(str(tmp_path / "cases")).where(F.col("case_id") == first).first()
    assert written["millions_diverted"] == audit[0]["new_value"]

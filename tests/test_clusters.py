"""Single linkage against Kruskal's algorithm on the collected profiles; bisecting clusters cover every airport."""

import itertools
import math
import os
import random

import pytest
from tessera.plans import airports as A
from tessera.plans import reviewers
from tessera.plans.reviews import unique_reviews


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def _partition(pairs):
    groups = {}
    for item, label in pairs:
        groups.setdefault(label, set()).add(item)
    return sorted(sorted(g) for g in groups.values())


def test_single_link_matches_kruskal(spark, folder):
    k = 4
    prof = A.complete_profiles(spark, folder).select("origin", *A.PROFILE_COLUMNS).collect()
    pts = {r["origin"]: [r[c] for c in A.PROFILE_COLUMNS] for r in prof}
    edges = sorted((math.dist(pts[a], pts[b]), a, b) for a, b in itertools.combinations(sorted(pts), 2))
    parent = {p: p for p in pts}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    tree = []
    for d, a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[ra] = rb
            tree.append((d, a, b))
    cut = sorted(d for d, _, _ in tree)[len(pts) - k - 1]
    parent = {p: p for p in pts}
    for d, a, b in tree:
        if d <= cut:
            parent[find(a)] = find(b)
    want = _partition((p, find(p)) for p in pts)
    got = _partition((r["airport"], r["cluster"]) for r in A.airport_single_link_clusters(spark, folder, k).collect())
    assert got == want


def test_bisecting_clusters_cover_every_profile(spark, folder):
    got = A.airport_bisecting_clusters(spark, folder, k=4).collect()
    n = A.complete_profiles(spark, folder).count()
    assert len(got) == n == len({r["airport"] for r in got})
    assert {r["cluster"] for r in got} == {0, 1, 2, 3}


def test_reviewer_segments_cover_all_reviewers(spark, folder, tmp_path):
    found = reviewers.reviewer_segments(spark, folder, str(tmp_path)).toPandas()
    profiles = reviewers.reviewer_profiles(unique_reviews(spark, folder)).toPandas()
    assert len(found) == len(profiles) == found["reviewer_id"].nunique()
    numbers = spark.read.parquet(f"{tmp_path}/numbers_of_segments").toPandas().set_index("k")
    used = sorted(found["segment"].unique())
    assert used == list(range(len(used))) and len(used) == numbers["silhouette"].idxmax()
    assert found["silhouette"].mean() == pytest.approx(numbers["silhouette"].max())
    assert spark.read.parquet(f"{tmp_path}/segments").agg({"n": "sum"}).first()[0] == len(found)

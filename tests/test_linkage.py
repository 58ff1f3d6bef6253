"""Connected components and record linkage against a brute-force union-find."""

import random

from sheetfold.operators.graph import connected_components
from sheetfold.session import work_dir
from tests.helpers import corpus


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_components_match_union_find(spark):
    rng = random.Random(7)
    for trial in range(3):
        nodes = [f"n{i:03d}" for i in range(60)]
        # A long chain, a star around one hub and random edges.
        edges = [(nodes[i], nodes[i + 1]) for i in range(20, 35)]
        edges += [("n000", nodes[i]) for i in range(40, 50)]
        edges += [(rng.choice(nodes), rng.choice(nodes)) for _ in range(10 + trial * 5)]
        n_df = spark.createDataFrame([(n,) for n in nodes], "node string")
        e_df = spark.createDataFrame(edges, "src string, dst string")
        got = {r.node: r.component for r in connected_components(n_df, e_df, work_dir(spark, "t_cc")).collect()}
        assert got == _union_find(nodes, edges)


def test_nodes_without_an_edge_stay_out_of_the_rounds(spark):
    out = work_dir(spark, "t_cc")
    nodes, edges = spark.range(10).withColumnRenamed("id", "node"), spark.createDataFrame([(3, 7), (7, 5)], "src bigint, dst bigint")
    found = {r.node: r.component for r in connected_components(nodes, edges, out).collect()}
    assert found == {**{i: i for i in range(10)}, 5: 3, 7: 3}
    assert spark.read.parquet(f"{out}/round-000").count() == 3

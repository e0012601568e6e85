"""Connected components against plain union-find."""

import random

from lotwise.functions import graph


def _labels(edges):
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return {x: root(x) for x in list(parent)}


def _found(spark, edges, kind="long"):
    rows = spark.createDataFrame(edges, f"src {kind}, dst {kind}")
    return {r["node"]: r["label"] for r in graph.connected_components(rows).collect()}


def test_random_graphs_hubs_and_loops(spark):
    draw = random.Random(3)
    edges = [(draw.randrange(300), draw.randrange(300)) for _ in range(180)] + [(7, 7), (900, 900), (5, 901), (5, 901)]
    edges += [(1000 + i, 2000) for i in range(500)]
    assert _found(spark, edges + [(None, 3), (4, None)]) == _labels(edges)
    words = [(f"n{a}", f"n{b}") for a, b in edges]
    assert _found(spark, words, "string") == _labels(words)


def test_no_edges(spark):
    assert _found(spark, []) == {}


def test_a_long_chain_takes_few_rounds(spark, monkeypatch):
    order = list(range(10_000))
    random.Random(4).shuffle(order)
    rounds, mark = [], graph._mark
    monkeypatch.setattr(graph, "_mark", lambda edges: rounds.append(1) or mark(edges))
    assert set(_found(spark, list(zip(order, order[1:]))).values()) == {0}
    assert len(rounds) < 30
    rounds.clear()
    assert set(_found(spark, [(i, i + 1) for i in range(10_000)]).values()) == {0}
    assert len(rounds) < 30

import random

from hotfeed.operators.components import connected_components


def components(edges):
    parent = {v: v for e in edges for v in e}

    def root(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for a, b in edges:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {v: root(v) for v in parent}


def test_long_chain_hub_and_random_graph(spark):
    random.seed(2)
    chain = list(range(400))
    random.shuffle(chain)
    edges = list(zip(chain, chain[1:])) + [(1000, 1000 + i) for i in range(1, 300)]
    edges += [(random.randint(2000, 2600), random.randint(2000, 2600)) for _ in range(350)]
    edges = [e for e in edges if e[0] != e[1]]
    odd = [(None, 5), (7777, 7777), edges[0]]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges + odd, "x long, y long")).collect()}
    assert got == components(edges)


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "x string, y string")).collect() == []

"""Route network algorithms against brute-force versions."""

from __future__ import annotations

import collections
import os

import numpy as np
import pytest

from tripstar import jobs
from tripstar.plans.network import busiest_origin, route_edges
from tripstar.sources.tables import read_table


@pytest.fixture(scope="module")
def edges(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    bookings = read_table(spark, source, "flight_bookings")
    return source, bookings, route_edges(bookings).toPandas()


def test_hops_match_breadth_first_search(spark, edges):
    source, bookings, e = edges
    origin = busiest_origin(bookings)
    out = collections.defaultdict(set)
    for s, d in zip(e.src, e.dst):
        out[s].add(d)
    hops, queue = {origin: 0}, collections.deque([origin])
    while queue:
        node = queue.popleft()
        for nxt in out[node]:
            if nxt not in hops:
                hops[nxt] = hops[node] + 1
                queue.append(nxt)
    got = jobs.airport_hops_from_hub(spark, source).toPandas()
    assert dict(zip(got.airport_id, got.hops)) == hops


def test_components_match_union_find(spark, edges):
    source, _, e = edges
    airports = read_table(spark, source, "airports").toPandas()
    known = set(airports.airport_id)
    parent = {a: a for a in known}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, d in zip(e.src, e.dst):
        if s in known and d in known:
            a, b = find(s), find(d)
            parent[max(a, b)] = min(a, b)
    groups = collections.defaultdict(list)
    for a in known:
        groups[find(a)].append(a)
    expected = {a: (min(g), len(g)) for g in groups.values() for a in g}
    got = jobs.route_network_components(spark, source).toPandas()
    assert {r.airport_id: (r.component_id, r.component_size)
            for r in got.itertuples(index=False)} == expected


def test_pagerank_matches_linear_solve(spark, edges):
    source, _, e = edges
    nodes = sorted(set(e.src) | set(e.dst))
    index = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    weights = np.zeros((n, n))
    for s, d, w in zip(e.src, e.dst, e.weight):
        weights[index[s], index[d]] += w
    out = weights.sum(axis=1)
    transition = np.where(out[:, None] > 0, weights / np.maximum(out, 1)[:, None], 1.0 / n)
    google = 0.85 * transition + 0.15 / n
    system = np.eye(n) - google.T
    system[-1, :] = 1.0
    rhs = np.zeros(n)
    rhs[-1] = 1.0
    exact = np.linalg.solve(system, rhs)
    got = jobs.airport_pagerank(spark, source).toPandas()
    assert len(got) == n
    assert abs(got["rank"].sum() - 1.0) < 1e-9
    relative = [abs(r - exact[index[a]]) / exact[index[a]]
                for a, r in zip(got.airport_id, got["rank"])]
    assert max(relative) < 1e-4


def test_unfinished_iterations_raise_and_empty_graphs_give_no_rows(spark):
    from tripstar.operators import graph
    path = spark.createDataFrame([(i, i + 1, 1.0) for i in range(6)], "src long, dst long, weight double")
    nodes = spark.range(7).withColumnRenamed("id", "node")
    for unfinished in (lambda: graph.shortest_hops(path, 0, max_rounds=2),
                       lambda: graph.pagerank(path, max_rounds=1),
                       lambda: graph.connected_components(nodes, path, max_rounds=2)):
        with pytest.raises(RuntimeError):
            unfinished()
    assert graph.pagerank(path.limit(0)).count() == 0

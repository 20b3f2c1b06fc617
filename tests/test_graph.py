"""Iterative graph jobs against brute-force Python versions on small graphs with cycles."""

from __future__ import annotations

from collections import deque

from ledgerlens.operators.graph import connected_components, reachability

EDGES = [("p1", "a", "b"), ("p1", "b", "c"), ("p1", "c", "a"), ("p1", "c", "d"), ("p1", "x", "x"),
         ("p1", "a", "d"), ("p2", "a", "z"), ("p2", "z", "y"), ("p2", "y", "y")]


def _bfs(edges):
    out = {}
    groups = {g for g, _, _ in edges}
    for g in groups:
        adj = {}
        for gg, s, d in edges:
            if gg == g and s != d:
                adj.setdefault(s, set()).add(d)
        for start in adj:
            seen, queue = {}, deque([(start, 0)])
            while queue:
                node, depth = queue.popleft()
                for nxt in adj.get(node, ()):
                    if nxt != start and nxt not in seen:
                        seen[nxt] = depth + 1
                        queue.append((nxt, depth + 1))
            for anc, depth in seen.items():
                out[(g, start, anc)] = depth
    return out


def test_reachability_matches_bfs(spark):
    df = spark.createDataFrame(EDGES, "grp string, src string, dst string")
    got = {(r.grp, r.node, r.anc): r.depth for r in reachability(df).collect()}
    assert got == _bfs(EDGES)


def test_components_match_union_find(spark):
    pairs = [("a", "b"), ("b", "c"), ("d", "e"), ("f", "f"), ("e", "g"), ("c", "a"), ("h", "b")]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in pairs:
        if a != b:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for a, b in pairs if a != b for n in (a, b)}
    want = {}
    for n in nodes:
        members = [m for m in nodes if find(m) == find(n)]
        want[n] = min(members)
    got = {r.node: r.component for r in connected_components(
        spark.createDataFrame(pairs, "a string, b string")).collect()}
    assert got == want


def test_long_chains_are_one_component(spark):
    chain = [(f"{i:04}", f"{i + 1:04}") for i in range(400)]
    got = connected_components(spark.createDataFrame([*chain, ("x", "y")], "a string, b string"))
    assert {tuple(r) for r in got.collect()} == {(f"{i:04}", "0000") for i in range(401)} | {("x", "x"), ("y", "x")}

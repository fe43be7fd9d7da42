"""Small brute-force references used by the tests."""

from __future__ import annotations

import collections
import itertools


def parse_line(line: str):
    """The edge-line rules, one line at a time: ``None`` for a loop, KeyError-like
    ``ValueError`` for a line without a comma."""
    s = line.strip()
    parts = s.split(",")
    if len(parts) < 2:
        raise ValueError("no comma")
    src, dst = parts[0].strip('"'), parts[1].strip('"')
    return src, dst


def simple(edges):
    out = set()
    for s, d in edges:
        if s is None or d is None or s == d:
            continue
        out.add((min(s, d), max(s, d)))
    return out


def adjacency(edges):
    adj = collections.defaultdict(set)
    for u, v in edges:
        adj[u].add(v)
        adj[v].add(u)
    return adj


def triangles(edges):
    adj = adjacency(edges)
    return {
        tuple(sorted((u, v, w)))
        for u, v in edges
        for w in adj[u] & adj[v]
    }


def wedges(edges):
    fwd = collections.defaultdict(set)
    for u, v in edges:
        fwd[u].add(v)
    return {(a, b, c) for a, ns in fwd.items() for b, c in itertools.combinations(sorted(ns), 2)}


def truss(edges):
    cur, res, k = set(edges), {}, 3
    while cur:
        while True:
            adj = adjacency(cur)
            weak = {e for e in cur if len(adj[e[0]] & adj[e[1]]) < k - 2}
            if not weak:
                break
            for e in weak:
                res[e] = k - 1
            cur -= weak
        k += 1
    return res

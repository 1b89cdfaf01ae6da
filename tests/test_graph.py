"""Reachability and connected groups of the transfer graph against plain-Python searches."""

from __future__ import annotations

from collections import deque

import pytest

import ledger_model as M
from ledgerflow.plans import jobs


def _edges(base_dir):
    t = M.load(base_dir)[1]
    return {(s, r) for s, r in zip(t["sender"], t["receiver"]) if not M._isnull(s) and not M._isnull(r)}


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_provenance_is_breadth_first_search(spark, request, folder):
    base_dir = request.getfixturevalue(folder)
    out: dict = {}
    adj: dict = {}
    for s, r in _edges(base_dir):
        adj.setdefault(s, set()).add(r)
    for origin in adj:
        seen = {origin: 0}
        q = deque([origin])
        while q:
            u = q.popleft()
            for v in adj.get(u, ()):
                if v not in seen:
                    seen[v] = seen[u] + 1
                    q.append(v)
        for v, d in seen.items():
            if v != origin:
                out[(origin, v)] = d
    got = {(r.origin, r.holder): r.hops for r in jobs.share_provenance(spark, base_dir).collect()}
    assert got == out


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_components_are_union_find(spark, request, folder):
    base_dir = request.getfixturevalue(folder)
    parent: dict = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, r in _edges(base_dir):
        a, b = find(s), find(r)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups: dict = {}
    for v in list(parent):
        groups.setdefault(find(v), []).append(v)
    want = {}
    for members in groups.values():
        label = min(members)
        for v in members:
            want[v] = (label, len(members))
    got = {r.holder: (r.component, r.size) for r in jobs.transfer_components(spark, base_dir).collect()}
    assert got == want

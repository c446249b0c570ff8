"""Plain-Python graph answers on small edge lists, to check the distributed versions."""

from __future__ import annotations

from collections import defaultdict, deque


def adjacency(edges):
    out = defaultdict(set)
    for s, t in edges:
        out[s].add(t)
    return out


def nodes(edges):
    return {n for e in edges for n in e}


def bfs(edges, start):
    """Fewest edges (>= 1) from start to every node it reaches."""
    out = adjacency(edges)
    dist, queue = {}, deque([(start, 0)])
    seen_start = False
    while queue:
        n, d = queue.popleft()
        for m in out[n]:
            if m == start and not seen_start:
                dist[m] = d + 1
                seen_start = True
            if m not in dist and m != start:
                dist[m] = d + 1
                queue.append((m, d + 1))
    return dist


def closure(edges):
    return {(t, a, d) for a in nodes(edges) for t, d in bfs(edges, a).items()}


def pagerank(edges, damping=0.85, rounds=2000):
    ns = sorted(nodes(edges))
    n = len(ns)
    out = adjacency(edges)
    rank = {v: 1.0 / n for v in ns}
    for _ in range(rounds):
        dangling = sum(rank[v] for v in ns if not out[v])
        new = {v: (1 - damping) / n + damping * dangling / n for v in ns}
        for u in ns:
            for v in out[u]:
                new[v] += damping * rank[u] / len(out[u])
        rank = new
    return rank


def components(edges):
    und = defaultdict(set)
    for s, t in edges:
        und[s].add(t)
        und[t].add(s)
    label = {}
    for v in sorted(nodes(edges)):
        if v in label:
            continue
        comp, queue = {v}, [v]
        while queue:
            x = queue.pop()
            for y in und[x]:
                if y not in comp:
                    comp.add(y)
                    queue.append(y)
        for x in comp:
            label[x] = (min(comp), len(comp))
    return label


def sccs_with_cycle(edges):
    reach = {a: set(bfs(edges, a)) for a in nodes(edges)}
    out = {}
    for v in nodes(edges):
        if v not in reach[v]:
            continue
        comp = {u for u in nodes(edges) if u in reach[v] and v in reach[u]} | {v}
        out[v] = (min(comp), len(comp))
    return out

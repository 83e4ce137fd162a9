"""Plain-Python PageRank following the round rule, used to check the Spark job."""

from __future__ import annotations

import math


def parse_links(lines):
    pages = {}
    for line in set(lines):
        f = line.split("\t")
        pages.setdefault(f[0], []).extend(x for x in f[1:] if x != "")
    vertices = set(pages)
    for links in pages.values():
        vertices.update(links)
    return sorted(vertices), pages


def one_round(ranks, vertices, pages, damping=0.85):
    n = len(vertices)
    outdeg = {v: len(pages.get(v, [])) for v in vertices}
    dangling = sum(ranks[v] for v in vertices if outdeg[v] == 0)
    inc = {v: 0.0 for v in vertices}
    for u, links in pages.items():
        for v in links:
            inc[v] += ranks[u] / outdeg[u]
    return {v: (1 - damping) / n + damping * (inc[v] + dangling / n) for v in vertices}


def run(lines, init=1.0, tol=0.001, criterion="truncated", max_rounds=100):
    vertices, pages = parse_links(lines)
    n = len(vertices)
    ranks = {v: (1.0 / n if init == "uniform" else init) for v in vertices}
    for rnd in range(1, max_rounds + 1):
        new = one_round(ranks, vertices, pages)
        total = sum(math.floor(1000 * abs(new[v] - ranks[v])) for v in vertices)
        l1 = sum(abs(new[v] - ranks[v]) for v in vertices)
        ranks = new
        if (total / (1000 * n) < tol) if criterion == "truncated" else (l1 < tol):
            return rnd, ranks
    return max_rounds, ranks

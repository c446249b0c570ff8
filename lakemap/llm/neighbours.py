"""Approximate nearest neighbours by cosine, over a pruned directed graph per shard.

Each shard links its vectors in a graph.  A greedy search from the shard's
central vector proposes neighbours for each vector; pruning walks them from the
nearest on and drops one if a kept neighbour is clearly nearer to it than the
vector itself (``slack`` relaxes "clearly"), so the few edges point in different
directions.  A query walks the graph of every shard with a beam of the best
vectors so far.

Equal vectors share one node, which carries the smallest ``k + 1`` of their ids:
no answer of ``k`` can need more.  Searches and pruning run for many vectors at
once in numpy.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakemap.llm.vectors import best_per_query, search_shards, with_shard
from lakemap.session import materialize

_FAR = np.float32(9.0)  # beyond any squared distance of unit vectors


class Graph:
    """A directed graph over unit vectors; ``edges`` holds -1 where a node has fewer neighbours."""

    def __init__(self, units: np.ndarray, edges: np.ndarray):
        self.units, self.edges = units, edges
        self.centre = int(np.argmax(units @ units.mean(axis=0))) if len(units) else 0

    def search(self, queries: np.ndarray, beam: int, expand: int = 4) -> tuple[np.ndarray, np.ndarray]:
        """(nodes, squared distances) of the best ``beam`` nodes met by each query, nearest first."""
        m, n = len(queries), len(self.units)
        rows = np.arange(m)[:, None]
        nodes = np.full((m, beam), -1, dtype=np.int64)
        far = np.full((m, beam), _FAR, dtype=np.float32)
        walked = np.ones((m, beam), dtype=bool)
        nodes[:, 0], far[:, 0], walked[:, 0] = self.centre, 2 - 2 * queries @ self.units[self.centre], False
        met = np.zeros((m, n + 1), dtype=bool)  # the last column stands for "no neighbour"
        met[:, self.centre] = met[:, n] = True
        while not walked.all():
            waiting = np.where(walked, _FAR, far)
            pick = np.argpartition(waiting, min(expand, beam - 1), axis=1)[:, :expand]
            idle = walked[rows, pick]
            walked[rows, pick] = True
            new = np.where(idle[:, :, None], -1, self.edges[nodes[rows, pick]]).reshape(m, -1)
            new.sort(axis=1)
            new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
            new[met[rows, new]] = -1
            met[rows, new] = True
            distance = 2 - 2 * np.einsum("qcd,qd->qc", self.units[new], queries)
            distance[new < 0] = _FAR
            all_far = np.concatenate([far, distance], axis=1)
            best = np.argpartition(all_far, beam - 1, axis=1)[:, :beam]
            far = all_far[rows, best]
            nodes = np.concatenate([nodes, new], axis=1)[rows, best]
            walked = np.concatenate([walked, new < 0], axis=1)[rows, best]
        order = np.argsort(far, axis=1, kind="stable")
        return nodes[rows, order], far[rows, order]


def prune(units: np.ndarray, of: np.ndarray, choices: np.ndarray, degree: int, slack: float) -> np.ndarray:
    """Up to ``degree`` diverse neighbours of each node in ``of`` among its row of ``choices`` (-1: none)."""
    choices = np.sort(choices, axis=1)
    choices[:, 1:][choices[:, 1:] == choices[:, :-1]] = -1
    choices[choices == of[:, None]] = -1
    vectors = units[choices]
    distance = 2 - 2 * np.einsum("ncd,nd->nc", vectors, units[of])
    distance[choices < 0] = _FAR
    between = 2 - 2 * np.matmul(vectors, vectors.transpose(0, 2, 1))
    kept = np.full((len(of), degree), -1, dtype=np.int64)
    rows, left = np.arange(len(of)), distance.copy()
    for place in range(degree):
        nearest = np.argmin(left, axis=1)
        some = left[rows, nearest] < _FAR
        if not some.any():
            break
        kept[some, place] = choices[rows, nearest][some]
        left[slack * between[rows, nearest] <= distance] = _FAR
        left[rows, nearest] = _FAR
    return kept


def build_graph(units: np.ndarray, degree: int = 24, beam: int = 32, slack: float = 1.4, batch: int = 1024) -> Graph:
    """Link unit vectors, starting from random edges, in two passes: strict pruning, then relaxed."""
    n = len(units)
    dice = np.random.default_rng(n)
    graph = Graph(units, dice.integers(0, max(n, 1), (n, degree)))
    for relaxed in (1.0, slack):
        shuffled = dice.permutation(n)
        for start in range(0, n, batch):
            nodes = shuffled[start : start + batch]
            proposed, _ = graph.search(units[nodes], beam)
            graph.edges[nodes] = prune(units, nodes, np.hstack([proposed, graph.edges[nodes]]), degree, relaxed)
            _link_back(graph, nodes, degree, relaxed)
    return graph


def _link_back(graph: Graph, nodes: np.ndarray, degree: int, slack: float) -> None:
    """Offer each new edge's target the way back; the nearest ``degree`` offers of a target compete."""
    source = np.repeat(nodes, degree)
    target = graph.edges[nodes].ravel()
    source, target = source[target >= 0], target[target >= 0]
    nearness = np.einsum("ed,ed->e", graph.units[source], graph.units[target])
    order = np.lexsort((-nearness, target))
    source, target = source[order], target[order]
    ends, first, which = np.unique(target, return_index=True, return_inverse=True)
    place = np.arange(len(target)) - first[which]
    offers = np.full((len(ends), degree), -1, dtype=np.int64)
    offers[which[place < degree], place[place < degree]] = source[place < degree]
    for start in range(0, len(ends), 1024):
        some = slice(start, start + 1024)
        choices = np.hstack([graph.edges[ends[some]], offers[some]])
        graph.edges[ends[some]] = prune(graph.units, ends[some], choices, degree, slack)


def _units(vectors: pd.Series) -> np.ndarray:
    stacked = np.stack(vectors.to_numpy()).astype(np.float64)
    return (stacked / np.linalg.norm(stacked, axis=1, keepdims=True)).astype(np.float32)


def index_vectors(vectors: DataFrame, k: int, per_shard: int = 8192) -> tuple[DataFrame, int]:
    """The stored graph, one row per distinct vector: shard, node, ids, vector, edges; and the number of shards.

    ``vectors`` holds id and vector (doubles, not all zero, one length).  Every
    row is indexed; of more than ``k + 1`` equal vectors the smallest ids stay.
    """
    first = Window.partitionBy("vector").orderBy("id")
    merged = (
        vectors.select("id", "vector")
        .distinct()
        .withColumn("place", F.row_number().over(first))
        .where(F.col("place") <= k + 1)
        .groupBy("vector")
        .agg(F.array_sort(F.collect_list("id")).alias("ids"))
        .withColumn("id", F.col("ids")[0])
    )
    sharded, shards = with_shard(materialize(merged), per_shard)

    def link(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values("id", ignore_index=True)
        edges = build_graph(_units(shard["vector"])).edges
        return shard.assign(node=np.arange(len(shard)), edges=list(edges.astype(np.int32)))[
            ["shard", "node", "ids", "vector", "edges"]
        ]

    schema = "shard int, node int, ids array<long>, vector array<double>, edges array<int>"
    return materialize(sharded.groupBy("shard").applyInPandas(link, schema)), shards


def nearest(queries: DataFrame, vectors: DataFrame, k: int = 5, beam: int = 128, per_shard: int = 8192) -> DataFrame:
    """About the ``k`` rows of ``vectors`` with the largest cosine to each query, never the query's own id.

    Both inputs hold ``id`` (long) and ``vector`` (finite doubles of one
    length, not all zero).  Returns query_id, rank (from 1), id and score, the
    cosine in double precision.  Fewer candidates give fewer rows, ties go to
    the smaller id, a repeated row counts once.  Extra columns are not read.
    """
    index, shards = index_vectors(vectors, k, per_shard)

    def search(asked: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or shard.empty:
            return pd.DataFrame({"query_id": [], "id": [], "score": []})
        shard = shard.sort_values("node", ignore_index=True)
        graph = Graph(_units(shard["vector"]), np.stack(shard["edges"].to_numpy()).astype(np.int64))
        exact = np.stack(shard["vector"].to_numpy())
        lengths = np.sqrt((exact * exact).sum(axis=1))
        out = []
        for start in range(0, len(asked), 512):
            some = asked.iloc[start : start + 512]
            found, _ = graph.search(_units(some["vector"]), beam)
            for query_id, query, nodes in zip(some["id"], some["vector"], found[:, : 2 * k + 2]):
                nodes = nodes[nodes >= 0]
                scores = (exact[nodes] * query).sum(axis=1) / (lengths[nodes] * np.sqrt((query * query).sum()))
                out += [(query_id, i, s) for ids, s in zip(shard["ids"][nodes], scores) for i in ids if i != query_id]
        return pd.DataFrame(out, columns=["query_id", "id", "score"])

    asked = queries.select("id", "vector").distinct()
    found = search_shards(asked, index, shards, search, "query_id long, id long, score double")
    return best_per_query(found, k).select("query_id", "rank", "id", "score")

"""Exact top-k inner products by reading sorted lists, without random access until the end.

Every component has a list of the vectors sorted by it.  A query reads all lists
from their best end, in step.  What it has read of a vector gives the vector a
lower bound (unread components at their worst) and an upper bound (unread
components no better than where their list stands).  Reading stops once the
vectors whose upper bound reaches the k-th best lower bound are few; only those
get their full score.  The answer is exact: no vector outside can qualify.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from lakemap.llm.vectors import best_per_query, search_shards, with_shard


class SortedLists:
    """One sorted list per component over integer vectors (rows of ``vectors``)."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids = ids
        self.vectors = vectors.astype(np.float64)
        columns = np.ascontiguousarray(self.vectors.T)
        self.order = np.argsort(columns, axis=1, kind="stable")
        self.values = np.take_along_axis(columns, self.order, axis=1)

    def candidates(self, query: np.ndarray, k: int) -> np.ndarray:
        """Rows that may be among the ``k`` best of ``query``; holds all rows tied with the k-th."""
        n, width = self.vectors.shape
        if n <= 4 * k:
            return np.arange(n)
        down = query > 0
        worst = np.where(down, self.values[:, 0], self.values[:, -1]) * query
        read = np.zeros((width, n))
        known = np.zeros(n)
        depth = 0
        while True:
            until = min(n, depth + max(k, (n - depth) // 2))
            for d in np.flatnonzero(query):
                at = slice(n - until, n - depth) if down[d] else slice(depth, until)
                rows = self.order[d, at]
                known[rows] += query[d] * self.values[d, at]
                read[d, rows] = 1
            depth = until
            if depth == n:
                return np.flatnonzero(known >= np.partition(known, n - k)[n - k])
            stand = np.where(down, self.values[:, n - depth], self.values[:, depth - 1]) * query
            lower = known + worst.sum() - worst @ read
            upper = known + stand.sum() - stand @ read
            open_rows = np.flatnonzero(upper >= np.partition(lower, n - k)[n - k])
            if len(open_rows) <= max(4 * k, n // 16):
                return open_rows

    def top(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(ids, scores) of the ``k`` best other rows, ties to the smaller id."""
        rows = self.candidates(query, k + int((self.ids == query_id).sum()))
        rows = rows[self.ids[rows] != query_id]
        scores = (self.vectors[rows] @ query).astype(np.int64)
        best = np.lexsort((self.ids[rows], -scores))[:k]
        return self.ids[rows][best], scores[best]


def exact_top_k(queries: DataFrame, vectors: DataFrame, k: int = 10, per_shard: int = 8192) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product with each query.

    Both inputs hold ``id`` (long) and ``vector`` (an array of whole numbers).
    Returns query_id, rank (from 1), id, score; a row with the query's own id
    is no candidate.  Fewer candidates give fewer rows; ties go to the smaller
    id; a repeated row is a candidate each time, but asks once; a vector only meets vectors of
    its own length.  Extra columns are not read.
    """
    sharded, shards = with_shard(vectors.select("id", "vector"), per_shard)

    def search(asked: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        out = []
        asked, shard = asked.assign(width=asked["vector"].map(len)), shard.assign(width=shard["vector"].map(len))
        for width, group in asked.groupby("width"):
            rows = shard[shard["width"] == width]
            if rows.empty:
                continue
            lists = SortedLists(rows["id"].to_numpy(np.int64), np.stack(rows["vector"].to_numpy()))
            for query_id, query in zip(group["id"], group["vector"]):
                ids, scores = lists.top(query_id, np.asarray(query, dtype=np.float64), k)
                out.append(pd.DataFrame({"query_id": query_id, "id": ids, "score": scores}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "id": [], "score": []}, dtype=np.int64)

    found = search_shards(
        queries.select("id", "vector").distinct(), sharded, shards, search, "query_id long, id long, score long"
    )
    return best_per_query(found, k).select("query_id", "rank", "id", "score")

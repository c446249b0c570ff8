"""Vector search and web archives, against brute force on made-up rows."""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import functions as F

from lakemap.llm.neighbours import nearest
from lakemap.llm.topk import exact_top_k
from lakemap.llm.vectors import usable_vectors
from lakemap.llm.warc import LoserTree, merge_index, read_captures, write_archives


def test_top_k_is_exact_with_ties_and_repeats(spark):
    dice = np.random.default_rng(1)
    vectors = dice.integers(-6, 7, (900, 8))
    vectors[100:160] = vectors[7]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    frame = spark.createDataFrame([*rows, (5000, [1, 2])], "id long, vector array<long>")
    got = exact_top_k(frame.where("id % 30 = 0 or id = 5000"), frame, k=12, per_shard=300)
    found = {}
    for row in got.orderBy("query_id", "rank").collect():
        found.setdefault(row["query_id"], []).append((-row["score"], row["id"]))
    want = {q: sorted((-int(vectors[q] @ vectors[i]), i) for i in range(900) if i != q)[:12] for q in range(0, 900, 30)}
    assert found == want


def test_neighbours_are_found_among_copies(spark):
    dice = np.random.default_rng(2)
    vectors = dice.normal(size=(1500, 16))
    vectors[200:400] = vectors[3]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    frame = spark.createDataFrame(rows, "id long, vector array<double>")
    got = nearest(frame.where("id % 15 = 0"), frame, k=5, per_shard=700).collect()
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 1500, 15):
        scores = np.round(units @ units[query], 12)
        best = [i for i in np.lexsort((np.arange(1500), -scores)) if i != query][:5]
        hits += len(set(best) & {r["id"] for r in got if r["query_id"] == query})
    assert hits >= 0.9 * 500
    assert all(abs(r["score"] - units[r["query_id"]] @ units[r["id"]]) < 1e-12 for r in got)


def test_unusable_vectors_take_no_part(spark):
    rows = [(1, [1.0, 2.0]), (2, None), (3, [1.0, None]), (4, [float("nan"), 1.0]), (5, [float("inf"), 1.0]), (6, []), (None, [1.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    kept = usable_vectors(frame, "vec_id", "embedding")
    assert [r["id"] for r in kept.collect()] == [1]
    assert nearest(kept.limit(0), kept.limit(0)).count() == 0
    assert exact_top_k(kept, kept).count() == 0


def test_loser_tree_merges_any_number_of_runs():
    for runs in ([], [[]], [[(3,)], [], [(1,), (4,)]], [[(i % 7, i) for i in range(k, 50, 5)] for k in range(5)]):
        ordered = [sorted(run) for run in runs]
        assert list(LoserTree([iter(run) for run in ordered])) == sorted(item for run in runs for item in run)


def test_archives_read_back_whole_and_in_order(spark, scratch):
    big = "<p>é\r\n\r\nWARC/1.1\r\n" + "x" * 1000
    rows = [(i, f"http://www.b{i % 3}.example.org/{i}", f"page {i}") for i in range(40)]
    rows += [(100, "https://a.example.org/", big), (101, "http://u@a.example.org:80/\r\nx", big), (99, None, big)]
    rows += [(200, "x", None), (201, "", ""), (None, "x", "no id"), (202, "x", "page 1")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("digest", F.lit(1))
    write_archives(pages, f"{scratch}/archives", captured_at=F.timestamp_seconds("page_id"), records_per_file=7)
    index = merge_index(read_captures(spark, f"{scratch}/archives"), per_range=15).orderBy("position").collect()
    assert [(r["url_key"], r["date"]) for r in index] == sorted((r["url_key"], r["date"]) for r in index)
    found = {r["page"] and int(r["page"]): r for r in index}
    assert len(index) == len(rows)
    for key, _, html in rows:
        payload = (html or "").encode()
        row = found[key]
        assert (row["payload_bytes"], row["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (row["record_type"], row["refers_to"]) == (("revisit", "101") if key in (99, 100) else ("response", None))

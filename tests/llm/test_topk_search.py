"""Exact search against the full matrix of inner products."""

from __future__ import annotations

import numpy as np

from storepulse.llm import topk_search
from storepulse.llm.topk_search import top_k, whole_vectors


def test_matches_all_inner_products(spark, monkeypatch):
    monkeypatch.setattr(topk_search, "SHARD_ROWS", 400)
    monkeypatch.setattr(topk_search, "QUERY_ROWS", 60)
    monkeypatch.setattr(topk_search, "LEAF", 50)
    vectors = np.random.default_rng(2).normal(size=(1500, 6)).round(1)
    vectors[700:900] = vectors[3]  # many ties
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(2000, None), (2001, [None] * 6), (2002, [float("nan")] * 6), (2003, [float("inf")] * 6)]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>")
    found = top_k(whole_vectors(table), "vec_id % 7 = 0", 20).collect()
    whole = np.floor(vectors * 64).astype(np.int64)
    want = set()
    for q in range(0, 1500, 7):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(1500), -scores)).tolist() if i != q][:20]
        want |= {(q, rank + 1, i, int(scores[i])) for rank, i in enumerate(best)}
    assert {tuple(r) for r in found} == want and len(found) == len(want)


def test_few_rows_and_none(spark):
    table = spark.createDataFrame([(0, [1.0, 0.5]), (1, [0.0, -1.0])], "vec_id bigint, embedding array<float>")
    vectors = whole_vectors(table)
    assert [tuple(r) for r in top_k(vectors, "vec_id = 0").collect()] == [(0, 1, 1, -2048)]
    assert top_k(vectors.limit(0), "vec_id = 0").count() == 0


def test_lengths_are_searched_apart_across_shards(spark, monkeypatch):
    monkeypatch.setattr(topk_search, "SHARD_ROWS", 30)
    monkeypatch.setattr(topk_search, "LEAF", 4)
    rng = np.random.default_rng(5)
    rows = {k: rng.integers(-3, 4, 2 + k % 3).tolist() for k in range(200)}
    rows |= {300: [2**40] * 7, 301: [2**15 + 1] * 7}  # too large for exact doubles, and few of a kind
    table = spark.createDataFrame(list(rows.items()), "vec_id bigint, v array<bigint>")
    found = {}
    for r in top_k(table, "vec_id % 5 = 0 or vec_id > 299", 6).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    want = {}
    for q in [*range(0, 200, 5), 300, 301]:
        scores = {
            k: sum(a * b for a, b in zip(v, rows[q], strict=True))
            for k, v in rows.items()
            if k != q and len(v) == len(rows[q])
        }
        want[q] = sorted(scores.items(), key=lambda x: (-x[1], x[0]))[:6]
    assert found == want

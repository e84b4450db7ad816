"""Archives and vector searches against brute force, on small made-up rows."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from casecurve.llm import embedding_duplicates
from casecurve.llm.archives import LoserTree, capture_history, write_archives
from casecurve.llm.embedding_duplicates import linked_vectors
from casecurve.llm.storage import new_folder
from casecurve.llm.top_k import highest_products

ODD = [(901, None), (902, [0.1, None]), (903, [float("nan"), 1.0]), (904, []), (905, [0.0, 0.0]), (950, [0.3, 0.1])]


def _vectors():
    draw = np.random.default_rng(5)
    rows = [(i, draw.normal(size=8).round(3).tolist()) for i in range(300)]
    rows += [(400 + i, rows[0][1]) for i in range(5)]
    rows += [(500 + i, (np.array(rows[7][1]) + draw.normal(size=8) * 0.05).tolist()) for i in range(40)]
    return rows + ODD


def _usable(rows):
    return [(i, np.array([*v, *[0.0] * (8 - len(v))])) for i, v in rows if v is not None and all(x is not None and np.isfinite(x) for x in v)]


def test_highest_products_match_brute_force(spark):
    rows = _vectors()
    found = highest_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "id % 50 = 0").collect()
    whole = {i: np.floor(256 * v).astype(int) for i, v in _usable(rows)}
    want = set()
    for q in (i for i in whole if i % 50 == 0):
        best = sorted((-int(v @ whole[q]), i) for i, v in whole.items() if i != q)[:5]
        want |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(best)}
    assert {tuple(r) for r in found} == want


def test_highest_products_send_no_copies_of_queries_through_the_driver(spark):
    found = highest_products(spark.createDataFrame(_vectors(), "vec_id long, embedding array<double>"), "id % 50 = 0")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" in plan and "Broadcast" not in plan


def test_searches_in_a_shard_take_some_vectors_at_a_time(monkeypatch):
    vectors = np.random.default_rng(3).normal(size=(300, 4))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    lists = embedding_duplicates.pruned_neighbours(vectors, np.random.default_rng(1))
    pairs = lambda parts: sorted((int(a), int(b)) for part in parts for a, b in part.T)
    whole = list(embedding_duplicates.within_range(vectors, lists, 0.9))
    monkeypatch.setattr(embedding_duplicates, "AT_ONCE", 3000)
    parts = list(embedding_duplicates.within_range(vectors, lists, 0.9))
    assert len(whole) == 1 and pairs(parts) == pairs(whole)
    assert len(parts) > 20 and max(len(set(part[0])) for part in parts) <= 11


def test_linked_vectors_match_brute_force(spark):
    rows = _vectors()
    found = linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), shard_size=100).collect()
    unit = {i: v / np.linalg.norm(v) for i, v in _usable(rows) if v.any()}
    links = {i: {j for j in unit if j != i and unit[i] @ unit[j] >= 0.9} if i in unit else set() for i, _ in rows}
    group = {i: i for i in links}
    for _ in range(10):
        for i, others in links.items():
            group[i] = min([group[i], *(group[j] for j in others)])
    assert {r.id: r.component_id for r in found} == group
    total = sum(map(len, links.values()))
    assert 0.95 * total <= sum(r.n_links for r in found) <= total


def test_pairs_are_found_beside_a_large_group(spark):
    draw = np.random.default_rng(8)
    unit = lambda m: m / np.linalg.norm(m, axis=-1, keepdims=True)
    first, large = unit(draw.normal(size=(1500, 64))), unit(draw.normal(size=64))
    second = unit(first + unit(draw.normal(size=first.shape)) * 0.45)
    rows = [(i, v.tolist()) for i, v in enumerate(np.stack((first, second), axis=1).reshape(-1, 64))]
    rows += [(5000 + i, (large + draw.normal(size=64) * 0.01).tolist()) for i in range(300)]
    found = linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), shard_size=30).where("id < 3000")
    true = int((np.einsum("ij,ij->i", first, second) >= 0.9).sum())
    assert true > 500 and found.where("NOT kept").count() >= 0.95 * true


def test_loser_tree_merges_runs():
    draw = random.Random(6)
    for k in range(9):
        runs = [sorted((draw.randrange(50),) for _ in range(draw.randrange(20))) for _ in range(k)]
        assert list(LoserTree(runs)) == sorted(x for r in runs for x in r)


def test_archives_give_back_every_page(spark):
    # The page that looks like a record is made up to try the reader.
    tricky = "é\r\n\r\nWARC/1.1\r\n" * 200
    rows = [(1, "http://b.org/", "short"), (2, None, None), (5, "http://www.a.org/x?y", tricky), (7, "http://a.org/", tricky), (-3, "odd\r\nurl", tricky), (9, "http://b.org/", "short")]
    path = new_folder(spark, "archives")
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path, records=2)
    found = sorted(capture_history(spark, path).collect(), key=lambda r: r.history)
    want = {}
    for page, _, html in rows:
        data = (html or "").encode()
        revisit = len(data) >= 1000 and page != 7
        want[page] = (len(data), hashlib.sha1(data).hexdigest(), "revisit" if revisit else "response", 7 if revisit else None)
    assert {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in found} == want
    keys = [r.key for r in found if r.key is not None]
    assert keys == sorted(keys)
    assert [r.page_id for r in found if r.key == "org,b)/"] == [1, 9]

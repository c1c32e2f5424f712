"""Near-duplicates, components, packing and vector search against plain versions.

All texts and vectors here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from arrearspark.llm import components
from arrearspark.llm.neardup import near_duplicates
from arrearspark.llm.packing import balanced_windows, pack_documents
from arrearspark.llm import search
from arrearspark.llm.search import top_k_inner_products


def _components(nodes, links):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {n: root(n) for n in nodes}


@pytest.mark.parametrize("edges_per_task", [500_000, 20])
def test_components_match_union_find(spark, monkeypatch, edges_per_task):
    monkeypatch.setattr(components, "EDGES_PER_TASK", edges_per_task)
    draw = random.Random(1)
    links = [(draw.randrange(120), draw.randrange(120)) for _ in range(80)] + [(i, i + 1) for i in range(200, 230)]
    found = {r.id: r.component for r in components.connected_components(
        spark.createDataFrame(links, "a long, b long").repartition(7)).collect()}
    expected = _components({n for link in links for n in link}, links)
    assert found == {n: c for n, c in expected.items() if n != c}


def test_near_duplicates_match_brute_force(documents):
    draw = random.Random(2)
    vocabulary = [f"w{i}" for i in range(300)]
    texts: list[str | None] = [None, "", "  \n", "one", "One", "one two", "a b c d e"]
    for _ in range(12):
        base = draw.choices(vocabulary, k=draw.randrange(20, 120))
        for _ in range(12):  # copies with more and more words changed, so that links form chains
            texts.append(" ".join(base))
            base[draw.randrange(len(base))] = draw.choice(vocabulary)
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + 2]) for i in range(max(1, len(words) - 1))} if words else set())
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i])
             if a and b and 100 * len(a & b) >= 80 * len(a | b)]
    expected = _components(range(len(texts)), links)
    rows = near_duplicates(documents(texts), shingle_words=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        i: (len(s), expected[i], expected[i] == i) for i, s in enumerate(sets)}


def test_near_duplicates_of_an_empty_table(documents):
    assert near_duplicates(documents(["x"]).limit(0)).count() == 0


def test_windows_hold_all_items_within_capacity():
    draw = random.Random(3)
    for size, longest in ((0, 1), (1, 100), (2, 100), (50, 100), (50, 40), (400, 40)):
        lengths = [draw.randrange(1, longest + 1) for _ in range(size)]
        windows = balanced_windows(lengths, 100)
        assert sorted(i for w in windows for i in w) == list(range(size))
        assert all(sum(lengths[i] for i in w) <= 100 for w in windows)
        if longest <= 40:  # longer items can leave gaps that nothing fills
            assert len(windows) * 100 <= 1.05 * sum(lengths) + 200


def test_packing_keeps_every_token_once(documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = [None, "", "Plain words, and more.", "Ünï ½ it's İ. ΟΔΟΣ, 가 x <|endoftext|> a<|endoftext|>b 12.5%",
             "word " * 500, "word " * 500]
    rows = pack_documents(documents(texts), path, capacity=64).collect()
    for doc, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        pieces = sorted((r for r in rows if r.doc_id == doc), key=lambda r: r.start)
        data = b"".join(bytes(r.ids) for r in pieces)
        assert np.frombuffer(data, "<u4").tolist() == ids
        assert all(r.ids_crc32 == zlib.crc32(bytes(r.ids)) and r.doc_tokens == len(ids) for r in pieces)
    for sequence in {r.sequence_id for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 64


def test_search_matches_brute_force(spark):
    draw = np.random.default_rng(4)
    points = draw.integers(-3, 4, (700, 6)).astype(float)  # few values, so that scores tie
    rows = [(i, [float(x) for x in p]) for i, p in enumerate(points)]
    odd = [(1000, None), (1001, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (1002, [float("nan")] * 6),
           (1003, [float("inf")] * 6), (None, [9.0] * 6), (1004, [1.0, 2.0])]
    twice = rows[:120] * 2 + [(3, [9.0] * 6)]  # an id counts once, with its least vector
    found = top_k_inner_products(spark.createDataFrame(rows + odd + twice, "vec_id long, vector array<double>"),
                                 F.col("vec_id") % 50 == 0, 5).collect()
    for query in range(0, 700, 50):
        scores = points @ points[query]
        order = [i for i in np.lexsort((np.arange(700), -scores)) if i != query][:5]
        assert [(r.vec_id, r.score) for r in sorted(
            (r for r in found if r.query_id == query), key=lambda r: r.rank)] == [
                (i, scores[i]) for i in order]
    assert {r.query_id for r in found} == set(range(0, 700, 50))


def test_search_leaves_out_cells_of_clustered_vectors(spark, monkeypatch):
    monkeypatch.setattr(search, "DATA_BLOCK", 100)
    draw = np.random.default_rng(7)
    centers = np.eye(20) * 100
    points = np.round(centers[draw.integers(0, 20, 3000)] + draw.normal(0, 3, (3000, 20)))
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, vector array<double>")
    found = top_k_inner_products(table, F.col("vec_id") % 50 == 0, 5).orderBy("query_id", "rank").collect()
    expected = []
    for query in range(0, 3000, 50):
        scores = points @ points[query]
        best = [i for i in np.lexsort((np.arange(3000), -scores)) if i != query][:5]
        expected += [(query, at + 1, i, scores[i]) for at, i in enumerate(best)]
    assert [tuple(r) for r in found] == expected
    placed, cells = search.into_cells(table, 3000)
    kth = {r.query_id: r.score for r in found if r["rank"] == 5}
    queries = placed.where("vec_id % 50 = 0").select("vec_id", "vector", "width", "cell").join(
        spark.createDataFrame(list(kth.items()), "vec_id long, least double"), "vec_id")
    rows = {c: n for c, n in enumerate(cells[20].rows)}
    visited = sum(rows[r.cell] for r in search.cells_to_visit(queries, cells).collect())
    assert visited < 0.3 * 60 * 3000  # most pairs are never scored


def test_short_texts_with_one_shingle_more_are_always_linked(spark):
    texts = []
    for pair in range(1500):
        words = [f"w{pair}x{i}" for i in range(6)]
        texts += [" ".join(words[:5]), " ".join(words)]  # 4 and 5 pairs of words: 80 % alike
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = near_duplicates(docs, shingle_words=2).collect()
    assert all(r.component_id == r.doc_id - r.doc_id % 2 for r in found)

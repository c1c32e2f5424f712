"""Periodic runs, hard negatives and token counts against brute-force versions.

All texts and vectors here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from arrearspark.llm import negatives, repetition, tokencounts
from arrearspark.llm.negatives import mine_hard_negatives
from arrearspark.llm.queries import periodic_run_summary
from arrearspark.llm.repetition import find_periodic_runs
from arrearspark.llm.tokencounts import count_tokens

ODD_TEXTS = [None, "", " \n\t", "a", "a a a a a a", "a a a a a", "A a A a A a A a", "same text", "same text"]


def _runs_by_hand(words: list[str]) -> list[tuple[int, int, int]]:
    """(start, period, length) of all runs, by trying every period at every place."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            run = words[start:start + length]
            if length >= max(6, 4 * period) and all(run[p:] != run[:-p] for p in range(1, period)):
                found.append((start, period, length))
            start = end + 1
    return sorted(found)


def _repeating_texts(draw: random.Random, count: int) -> list[str]:
    texts = []
    for _ in range(count):
        words = [draw.choice("abcde"[:draw.choice([1, 2, 3, 5])]) for _ in range(draw.randrange(80))]
        start = draw.randrange(len(words) // 2 + 1)
        period = 1 + draw.randrange((len(words) - start) // 3 + 1)
        for place in range(start + period, draw.randrange(start, len(words) + 1)):
            words[place] = words[place - period]
        texts.append(draw.choice([" ", "\n", " \t "]).join(words))
    return texts


@pytest.mark.parametrize("reach", [8, 64])
def test_runs_equal_brute_force_however_small_the_tiles(spark, documents, monkeypatch, reach):
    monkeypatch.setattr(repetition, "REACH", reach)
    texts = ODD_TEXTS + _repeating_texts(random.Random(reach), 300)
    rows = find_periodic_runs(documents(texts)).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for row in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[row.doc_id] or "")
        expected = _runs_by_hand(words)
        assert [tuple(run) for run in row.runs] == expected
        kept = [w for i, w in enumerate(words) if not any(s + p <= i < s + n for s, p, n in expected)]
        assert row.collapsed == " ".join(kept)
        assert row.collapsed_sha256 == hashlib.sha256(row.collapsed.encode()).hexdigest()


def test_run_summary_names_the_longest_run(spark, documents):
    text = "x y " * 4 + "end " + "z " * 8 + "stop"
    row, none = periodic_run_summary(documents([text, "no run here"])).orderBy("doc_id").collect()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (2, 0, 8, 2, 4000)
    assert row.runs_sha256 == hashlib.sha256(b"0,8,2\n9,8,1\n").hexdigest()
    assert row.collapsed_sha256 == hashlib.sha256(b"x y end z stop").hexdigest()
    assert (none.n_runs, none.start, none.exponent_milli) == (0, None, None)
    assert none.runs_sha256 == hashlib.sha256(b"").hexdigest()


def test_runs_of_repeated_rows_and_shared_ids(spark):
    rows = [(1, "a " * 9), (1, "a " * 9), (1, "b"), (None, "c " * 6), (None, None)]
    found = find_periodic_runs(spark.createDataFrame(rows, "doc_id long, text string"), with_texts=False)
    assert sorted((r.doc_id or 0, len(r.runs)) for r in found.collect()) == [(0, 0), (0, 1), (1, 0), (1, 1), (1, 1)]
    assert found.where("collapsed is not null").count() == 0
    assert find_periodic_runs(found.selectExpr("doc_id", "collapsed text").limit(0)).count() == 0


def _negatives_by_hand(rows: list[tuple], anchors: set[int]) -> list[tuple]:
    usable = {i: (label, v) for i, label, v in rows if label is not None and v and None not in v}
    result = []
    for anchor in sorted(anchors & usable.keys()):
        own, vector = usable[anchor]
        scores = sorted((-sum(map(int.__mul__, map(int, v), map(int, vector))), i, label)
                        for i, (label, v) in usable.items() if i != anchor)
        for positive, pid in [(-s, i) for s, i, label in scores if label == own][:5]:
            fit = [(i, -s) for s, i, label in scores if label != own and 30 * positive <= -100 * s <= 90 * positive]
            result += [(anchor, pid, at + 1, i, positive, s) for at, (i, s) in enumerate(fit[:10])]
    return sorted(result)


def test_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(negatives, "DATA_BLOCK", 90)
    monkeypatch.setattr(negatives, "ANCHOR_BLOCK", 7)
    draw = random.Random(4)
    rows = [(i, draw.randrange(3), [float(draw.randrange(-9, 30)) for _ in range(11)]) for i in range(400)]
    rows += [(400, None, rows[0][2]), (401, 1, None), (402, 1, [None] * 11), (405, 2, rows[5][2])]
    table = spark.createDataFrame(rows, "vec_id long, label int, vector array<double>")
    expected = _negatives_by_hand(rows, set(range(0, 410, 15)))
    columns = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    for given in (table, table.union(table).withColumn("rank", F.lit("x"))):  # repeated rows count once
        found = mine_hard_negatives(given, F.col("vec_id") % 15 == 0).select(columns)
        assert sorted(map(tuple, found.collect())) == expected
    assert len(expected) > 500
    assert mine_hard_negatives(table.limit(0), F.lit(True)).count() == 0
    assert mine_hard_negatives(table.where("vec_id < 1"), F.lit(True)).count() == 0


def test_token_counts_equal_the_library(spark, documents, monkeypatch):
    monkeypatch.setattr(tokencounts, "PART_LENGTH", 50)
    monkeypatch.setattr(tokencounts, "WORDS_AT_ONCE", 100)
    draw = random.Random(9)
    parts = ["a", "the", "ing", " ", "   ", "\n", "\t", "▁", "é", "中", "\x00", "<s>", "<0x0A>", "12", ".", "🙂"]
    texts = ODD_TEXTS + ["".join(draw.choice(parts) for _ in range(draw.randrange(120))) for _ in range(2000)]
    texts += ["word " * 5000, "x" * 5000]
    library = SentencePieceProcessor(model_file=os.environ["TOKENIZER_DIR"] + "/piece_bpe_32k.model")
    found = count_tokens(documents(texts).withColumn("n_tokens", F.lit("x"))).orderBy("doc_id").collect()
    for row, text in zip(found, texts, strict=True):
        tokens = len(library.encode(text or ""))
        assert (row.n_bytes, row.n_tokens) == (len((text or "").encode()), tokens)
        assert row.over_limit == (tokens > 4096)
    assert any(row.over_limit for row in found)
    assert count_tokens(documents(texts).limit(0)).count() == 0

"""Classifiers, passages, language-model scores, page texts and archives.

All texts, labels and pages here are made up for the tests.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import math
import random
import re
import time
from collections import Counter
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from arrearspark.llm import language
from arrearspark.llm.boilerplate import (
    extract_main_text, fit_block_evidence, main_text, minimum_cut, train_block_evidence)
from arrearspark.llm.decontamination import find_benchmark_passages
from arrearspark.llm.language import identify_language, train_language_model
from arrearspark.llm.languagemodel import score_texts
from arrearspark.llm.languagemodel import train_language_model as train_bigrams
from arrearspark.llm.neardup import near_duplicates
from arrearspark.llm.packing import pack_documents
from arrearspark.llm.queries import archive_records
from arrearspark.llm.quality import score_quality, train_quality_model
from arrearspark.llm.search import top_k_inner_products
from arrearspark.llm.toxicity import score_toxicity, train_toxicity_model
from arrearspark.llm.warc import mark_revisits, register_warc
from corpus_pipeline import documents_in_a_language

ODD_TEXTS = [None, "", " \n\t", "\n\n\n", "7 7 7", "word " * 50_000, "same text", "same text"]
PROSE = "the river ran past old mills while people walked home and talked about their long day".split()


def _prose(draw: random.Random, words: int) -> str:
    return " ".join(draw.choice(PROSE) for _ in range(words)).capitalize() + "."


def _labels(spark, marks: list[int], column: str):
    other = "toxic" if column == "quality" else "quality"
    return spark.createDataFrame(list(enumerate(marks)), f"doc_id long, {column} int").withColumn(
        other, F.lit(None).cast("int"))


def test_quality_separates_unseen_documents(spark, documents):
    draw = random.Random(1)

    def text(good: int) -> str:
        junk = "$$$ >>> CLICK 000 | 111 | 222 ###"
        return "\n".join(_prose(draw, 14) if good else junk[draw.randrange(9):] for _ in range(6))

    marks = [i % 2 for i in range(120)]
    model = train_quality_model(documents([text(m) for m in marks]), _labels(spark, marks, "quality"))
    unseen = {r.doc_id: r for r in score_quality(documents([text(m) for m in marks[:40]]), model).collect()}
    assert [unseen[i].quality_good for i in range(40)] == marks[:40]
    odd = score_quality(documents(ODD_TEXTS), model).collect()
    assert len(odd) == len(ODD_TEXTS) and all(0 <= r.quality_score <= 1 for r in odd)
    assert score_quality(documents(ODD_TEXTS).limit(0), model).count() == 0


def test_toxicity_finds_documents_and_their_sentences(spark, documents):
    draw = random.Random(2)
    insult = "You worthless gribbleface."

    def text(toxic: int) -> str:
        sentences = [_prose(draw, 8) for _ in range(5)]
        if toxic:
            sentences[draw.randrange(5)] = insult
        return " ".join(sentences)

    marks = [i % 2 for i in range(200)]
    model = train_toxicity_model(documents([text(m) for m in marks]), _labels(spark, marks, "toxic"))
    texts = [text(m) for m in marks[:40]]
    found = {r.doc_id: r for r in score_toxicity(documents(texts), model).collect()}
    assert [found[i].toxic for i in range(40)] == marks[:40]
    for i in range(1, 40, 2):
        assert any(texts[i].index(insult) == s[0] for s in found[i].toxic_sentences)
    odd = {r.doc_id: r.toxic_score for r in score_toxicity(documents(ODD_TEXTS), model).collect()}
    assert odd[0] == odd[1] == odd[2] == 0 and odd[6] == odd[7]


def test_language_of_unseen_and_letterless_texts(spark, documents):
    draw = random.Random(3)
    words = {"en": "the house with this thing which they have".split(),
             "de": "das schöne Haus und nicht über große Straßen".split()}

    def text(lang: str) -> str:
        return " ".join(draw.choice(words[lang]) for _ in range(12))

    rows = [(text(lang), lang) for lang in words for _ in range(40)] + [(None, "en"), ("x", None)]
    model = train_language_model(spark.createDataFrame(rows, "text string, lang string"))
    found = {r.doc_id: r for r in identify_language(
        documents([text("en"), text("de"), *ODD_TEXTS[:5]]), model).collect()}
    assert [found[i].lang_pred for i in range(7)] == ["en", "de"] + ["und"] * 5
    assert found[0].n_words == "x"  # other columns stay


def test_documents_without_any_stated_language_are_kept(spark, documents):
    docs = documents(["Some words", "7 7 7", None, "", "слово", "1 語"]).withColumn("lang", F.lit(None).cast("string"))
    kept = documents_in_a_language(spark, docs, "")
    assert kept.columns == docs.columns
    assert {(r.doc_id, r.lang) for r in kept.collect()} == {(0, None), (4, None), (5, None)}


def test_benchmark_words_match_brute_force(spark, documents):
    draw = random.Random(4)
    items = [(str(i), " ".join(f"w{draw.randrange(12)}" for _ in range(n))) for i, n in enumerate([3, 12, 15, 10])]
    items += [("none", None), ("empty", " ; ")]
    texts = [" ".join(f"W{draw.randrange(12)}" for _ in range(40)) + ", " + items[i % 4][1].upper().replace(" ", "--")[i % 3:]
             for i in range(30)] + ODD_TEXTS

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    def expected(text):
        found, hit, ids = words(text), set(), set()
        for item, passage in items:
            target = words(passage)
            size = min(10, len(target))
            windows = {tuple(target[i:i + size]) for i in range(len(target) - size + 1)} if size else set()
            for i in range(len(found) - size + 1 if size else 0):
                if tuple(found[i:i + size]) in windows:
                    hit |= set(range(i, i + size))
                    ids.add(item)
        return len(found), len(hit), sorted(ids)

    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = {r.doc_id: r for r in find_benchmark_passages(documents(texts), benchmark, 10).collect()}
    for i, text in enumerate(texts):
        assert (found[i].n_words, found[i].n_hit, found[i]["items"]) == expected(text), i
    for most_bytes in (1, 60):  # an automaton for each item, and for some together
        parts = find_benchmark_passages(documents(texts), benchmark, 10, most_bytes).collect()
        assert sorted(parts) == sorted(found.values())
    clean = find_benchmark_passages(documents(texts), benchmark.limit(0), 10)
    assert clean.where("n_hit > 0").count() == 0


def test_benchmark_of_any_size_is_searched(spark, documents):
    long = " ".join(f"w{i}" for i in range(300_000))  # over two million characters in one item
    benchmark = spark.createDataFrame([("long", long), ("short", "w9 w10 w11 end")], "item_id string, text string")
    texts = [" ".join(f"w{i}" for i in range(at, at + 12)) + " end" for at in (50, 9_995, 150_000, 299_988)]
    found = find_benchmark_passages(documents([*texts, "w9 w10 w11 end", "w1 w2"]), benchmark).collect()
    assert [(r.n_hit, r["items"]) for r in sorted(found, key=lambda r: r.doc_id)] == [
        (12, ["long"])] * 4 + [(4, ["short"]), (0, [])]


def test_base_scores_are_exact_and_bigrams_help(documents):
    draw = random.Random(5)
    cycle = [f"t{i}" for i in range(50)]

    def text() -> str:
        start = draw.randrange(50)
        return " ".join((cycle + cycle)[start:start + 30])

    training = [text() for _ in range(200)] + [None, ""]
    model = train_bigrams(documents(training))
    counts = Counter(t for doc in training for t in [*(doc or "").lower().split(), None])
    total, distinct = sum(counts.values()), len(counts)
    texts = [text(), "T1 unseen", None, "", " ".join(reversed(cycle))]
    found = {r.doc_id: r for r in score_texts(documents(texts), model).collect()}
    assert model.tokens == total
    for i, doc in enumerate(texts):
        tokens = [*(doc or "").lower().split(), None]
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (distinct + 1))) for t in tokens)
        assert found[i].n_tokens == len(tokens)
        assert found[i].n_known == sum(counts[t] > 0 for t in tokens)
        assert found[i].base_score == pytest.approx(base)
    assert found[0].lm_score > found[0].base_score + 10
    assert found[0].lm_score / found[0].n_tokens > found[4].lm_score / found[4].n_tokens


@pytest.mark.parametrize("filter_bytes", [0, 600])
def test_ngrams_beyond_the_filter_count_as_seen(documents, filter_bytes):
    draw = random.Random(7)
    training = [" ".join(f"t{int(draw.expovariate(0.1))}" for _ in range(12)) for _ in range(20)] + [None]
    texts = [*training[:5], "t1 t1 t1 unseen t1 unseen t1", "", None]
    model = train_bigrams(documents(training), filter_bytes)
    assert model.left_out.count() > 0

    def pairs(doc):
        tokens = [None, *(doc or "").split(), None]
        return list(zip(tokens, tokens[1:], strict=False))

    def near(count):  # counts are kept on a scale that is exact up to nine
        scale = sorted({math.ceil(1.2 ** i) for i in range(60)})
        return next(((a + b - 1) / 2 for a, b in zip(scale, scale[1:], strict=False) if a <= count < b), 0)

    both = Counter(p for doc in training for p in pairs(doc))
    single = Counter(t for doc in training for _, t in pairs(doc))
    total = sum(single.values()) + 0.1 * (len(single) + 1)
    found = {r.doc_id: r.lm_score for r in score_texts(documents(texts), model).collect()}
    for i, doc in enumerate(texts):
        expected = sum(math.log10(min(1, (near(both[a, b]) + 1000 * (near(single[b]) + 0.1) / total)
                                      / (near(single[a]) + 1000))) for a, b in pairs(doc))
        assert found[i] == pytest.approx(expected, rel=1e-9 if not filter_bytes else 1e-2), i


def test_language_model_keeps_every_pair_and_sends_nothing_to_all_tasks(spark, documents):
    draw = random.Random(11)
    texts = [" ".join(f"w{draw.randrange(10 ** 6)}" for _ in range(400)) for _ in range(50)]
    model = train_bigrams(documents(texts))
    assert model.left_out.count() == 0
    # Stored by segment: no task or driver needs the whole filter, and no row is made for each occurrence.
    assert model.segments.count() == model.segment_count
    seen, unseen = score_texts(documents([texts[0], " ".join(reversed(texts[0].split()))]), model).sort("doc_id").collect()
    assert seen.base_score == pytest.approx(unseen.base_score) and seen.n_known == unseen.n_known == 401
    assert seen.lm_score > unseen.lm_score + 0.1


def test_main_text_leaves_what_surrounds_the_article(spark):
    draw = random.Random(6)

    def page(article: list[str]) -> str:
        return ("<html><head><title>t</title><style>p{}</style></head><body><nav><a href='/'>Home</a> "
                "<a href='/a'>About</a></nav><article>" + "".join(f"<p>{p}</p>" for p in article)
                + "</article><footer>Copyright notice</footer><script>var a = '<p>no</p>'</script></body></html>")

    articles = [[_prose(draw, 25) for _ in range(4)] for _ in range(20)]
    articles[0][0] = "Salt &amp; pepper  on\n the table " + articles[0][0]
    rows = [(i, page(a)) for i, a in enumerate(articles)] + [(20, None), (21, ""), (22, "<<<>")]
    pages = spark.createDataFrame(rows, "page_id long, html string")
    found = {r.page_id: r for r in extract_main_text(pages, train_block_evidence(pages)).collect()}
    articles[0][0] = articles[0][0].replace("&amp;", "&").replace("  on\n the", " on the")
    assert [found[i].text for i in range(20)] == [" ".join(a) for a in articles]
    assert found[20].text == found[21].text == "" and found[0].n_chars == len(found[0].text)


@pytest.mark.parametrize("wrapper", ["<div class='has-sidebar'>", "<form action='/'>"])
@pytest.mark.parametrize("inner", ["article", "main", "div"])
def test_main_text_inside_a_marked_wrapper(wrapper, inner):
    draw = random.Random(8)

    def page(opening: str, tag: str, text: str) -> str:
        return (f"<body>{opening}<nav><a href='/'>Home</a></nav><{tag}>{text}</{tag}>"
                "<div class='comments'><article><p>" + _prose(draw, 25) + "</p></article></div>"
                "<div class='menu'><a href='/a'>About</a></div><footer>Imprint</footer></body>")

    articles = [[_prose(draw, 25) for _ in range(4)] for _ in range(20)]
    bodies = ["".join(f"<p>{p}</p>" for p in a) for a in articles]
    evidence = fit_block_evidence(page("", "article", b) for b in bodies)
    assert [main_text(page(wrapper, inner, b), evidence) for b in bodies] == [" ".join(a) for a in articles]


def _page_of(*parts: str) -> str:
    return "<body><nav><a href='/'>Home</a></nav>" + "".join(parts) + "<footer>Imprint</footer></body>"


@pytest.fixture(scope="module")
def block_evidence():
    draw = random.Random(12)
    return fit_block_evidence(_page_of("<article>", *(f"<p>{_prose(draw, 25)}</p>" for _ in range(4)), "</article>")
                              for _ in range(20))


@pytest.mark.parametrize("notice", [
    "<div class='ad'>", "<div class='newsletter'>", "<section id='cookie-notice'>", "<div class='sidebar'>", "<form>"])
def test_surroundings_go_whatever_they_hold(block_evidence, notice):
    draw = random.Random(3)
    text = [_prose(draw, 25) for _ in range(4)]
    extra = f"{notice}<p>{_prose(draw, 12)}</p><p>{_prose(draw, 30)}</p>{notice.split()[0].replace('<', '</').rstrip('>')}>"
    body = [f"<p>{t}</p>" for t in text]
    for tag in ("article", "main", "div"):
        inside = _page_of(f"<{tag}>", *body[:2], extra, *body[2:], f"</{tag}>")
        behind = _page_of(extra, f"<{tag}>", *body, f"</{tag}>", extra)
        assert main_text(inside, block_evidence) == main_text(behind, block_evidence) == " ".join(text)


def test_the_cut_decides_where_names_are_wrong(block_evidence):
    draw = random.Random(5)
    text = [_prose(draw, 25) for _ in range(3)]
    links = "".join(f"<li><a href='/{i}'>Topic {i}</a></li>" for i in range(5))
    page = _page_of("<article>", f"<p>{text[0]}</p><div class='widget'><p>{text[1]}</p></div><p>{text[2]}</p>",
                    f"</article><ul>{links}</ul><div class='widget'><ul>{links}</ul></div>")
    assert main_text(page, block_evidence) == " ".join(text)


def test_minimum_cut_equals_the_cheapest_of_all_labellings():
    draw = random.Random(2)
    for _ in range(500):
        size = draw.randrange(1, 8)
        evidence = [draw.choice([-3, -1, 0, 0.5, 2, 3]) for _ in range(size)]
        edges = {pair: draw.choice([0.5, 1, 2]) for pair in combinations(range(size), 2) if draw.random() < 0.5}

        def cost(labels) -> float:
            return (sum(abs(e) for e, kept in zip(evidence, labels, strict=True) if (e > 0) != kept)
                    + sum(w for (a, b), w in edges.items() if labels[a] != labels[b]))

        cheapest = min(cost(labels) for labels in product([False, True], repeat=size))
        assert cost(minimum_cut(evidence, edges)) == pytest.approx(cheapest)


@pytest.mark.parametrize("part", ['<a "', "<div>x</span>", "<!", "<head>", "<b>x</p>", '<a x="', "<p><a>y</a>"])
def test_broken_pages_take_time_in_proportion(block_evidence, part):
    begun = time.process_time()
    main_text(part * (1_000_000 // len(part)), block_evidence)
    assert time.process_time() - begun < 30


def test_more_languages_than_one_part_of_the_matrix(spark, documents, monkeypatch):
    # Made-up languages: each has two syllables of its own.
    monkeypatch.setattr(language, "LANGUAGES_AT_ONCE", 250)
    texts = [f"{chr(97 + i % 26)}{chr(97 + i // 26)}q {chr(97 + i // 26)}{chr(97 + i % 26)}z " * 20 for i in range(600)]
    model = train_language_model(spark.createDataFrame(
        [(text, f"language {i:03}") for i, text in enumerate(texts)], "text string, lang string"))
    found = identify_language(documents(texts + [None, "7"]), model).orderBy("doc_id").collect()
    assert len(model.languages) == 600 and [r.lang_pred for r in found[600:]] == ["und"] * 2
    assert sum(r.lang_pred == f"language {r.doc_id:03}" for r in found[:600]) > 550
    assert all(0.3 < r.lang_score <= 1 for r in found[:600])


def test_every_operator_takes_an_empty_table(spark, documents, scratch_dir, block_evidence):
    none = documents([]).withColumn("lang", F.lit("x"))
    languages = train_language_model(none)
    assert languages.languages == [] and identify_language(none, languages).count() == 0
    assert score_texts(none, train_bigrams(none)).count() == 0
    assert pack_documents(none).count() == 0
    assert near_duplicates(none).count() == 0
    assert score_toxicity(none, train_toxicity_model(none, _labels(spark, [], "toxic"))).count() == 0
    assert find_benchmark_passages(none, none.selectExpr("n_words item_id", "text")).count() == 0
    assert extract_main_text(spark.createDataFrame([], "html string"), block_evidence).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, vector array<double>")
    assert top_k_inner_products(vectors, F.lit(True)).count() == 0


def test_archives_return_every_payload_once(spark, scratch_dir):
    payloads = [b"one", b"two\r\n\r\nWARC/1.0\r\n", b"one", None, b"", b"x" * 300_000, b"one"]
    pages = spark.createDataFrame(list(enumerate(payloads)), "page_id long, payload binary")
    marked = mark_revisits(pages)
    assert {r.page_id: r.original_id for r in marked.collect()} == {0: 6, 1: None, 2: 6, 3: 4, 4: None, 5: None, 6: None}
    register_warc(spark)
    marked.select(F.concat(F.lit("urn:page:"), "page_id").alias("record_id"), F.lit("http://a.example/").alias("target_uri"),
                  "payload", F.concat(F.lit("urn:page:"), "original_id").alias("refers_to")
                  ).write.format("warc").mode("append").save(f"{scratch_dir}/archives")
    read = spark.read.format("warc").load(f"{scratch_dir}/archives")
    found = {int(re.search(r"\d+", r.record_id)[0]): r for r in read.collect()}
    assert len(found) == len(payloads)
    for i, payload in enumerate(payloads):
        digest = base64.b32encode(hashlib.sha1(payload or b"").digest()).decode()
        assert found[i].payload_digest.endswith(digest) and found[i].payload_bytes == len(payload or b"")
        assert found[i].record_type == ("revisit" if i in (0, 2, 3) else "response")
        if i not in (0, 2, 3):
            assert bytes(found[i].payload) == payload
    assert read.where("record_type = 'revisit'").count() == 3


def test_archive_records_are_listed_by_their_payloads(spark, tmp_path):
    def digest(payload: bytes) -> str:
        return base64.b32encode(hashlib.sha1(payload).digest()).decode()

    def record(kind: str, number: int, stated: bytes, payload: bytes) -> bytes:
        http = b"HTTP/1.1 200 OK\r\nContent-Length: %d\r\n\r\n" % len(stated) + payload
        return gzip.compress((
            f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:page:{number}>\r\n"
            f"WARC-Payload-Digest: sha1:{digest(stated)}\r\nContent-Type: application/http\r\n"
            f"Content-Length: {len(http)}\r\n\r\n").encode() + http + b"\r\n\r\n")

    # Made up for the test: the first payload was damaged after its headers were written.
    (tmp_path / "a.warc.gz").write_bytes(
        record("response", 1, b"whole page", b"whole p") + record("revisit", 2, b"other", b""))
    found = {r.page_id: (r.payload_bytes, r.payload_digest) for r in archive_records(spark, str(tmp_path)).collect()}
    assert found == {1: (7, digest(b"whole p")), 2: (5, digest(b"other"))}

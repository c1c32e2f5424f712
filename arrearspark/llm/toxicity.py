"""Toxicity by multiple-instance learning over sentences.

Only documents carry labels. A document is toxic if at least one of its sentences is,
so sentence probabilities are combined by noisy-or and their word weights are learned
from the document labels; the trained weights then point at the offending sentences.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from arrearspark.llm.samples import labelled_sample
from arrearspark.llm.textblocks import extended, sums_by_text, span_hashes, text_slices, word_spans, LOWER

FIT_DOCUMENTS = 12_000
FIT_CHARACTERS = 20_000
FIT_STEPS = 300
LEAST_DOCUMENTS = 5
LEAST_DEVIATIONS = 4.0
BUCKET_BITS = 20
STEM_BYTES = 4

_BETWEEN_WORDS = np.ones(256, dtype=bool)
_BETWEEN_WORDS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
_SENTENCE_ENDS = np.zeros(256, dtype=bool)
_SENTENCE_ENDS[[ord(c) for c in ".!?\n"]] = True


@dataclass(frozen=True)
class ToxicityModel:
    """A weight for each bucket of words and stems and the log odds of a sentence without known words."""

    weights: np.ndarray
    bias: float


@dataclass(frozen=True)
class Sentences:
    """Sentences of some texts: their distinct words and stems, byte positions, and where texts begin."""

    buckets: np.ndarray
    first_word: np.ndarray  # of each sentence among the buckets, and their number
    first_sentence: np.ndarray  # of each text among the sentences, and their number
    begins: np.ndarray
    ends: np.ndarray


def split_sentences(data: np.ndarray, offsets: np.ndarray) -> Sentences:
    """Cut texts at sentence marks and line feeds; sentences without a word are left out."""
    lower = LOWER[data]
    begins, ends = word_spans(lower, offsets, _BETWEEN_WORDS)
    hashes = np.stack([span_hashes(lower, begins, ends),  # and the stem, for inflected words
                       ~span_hashes(lower, begins, np.minimum(begins + STEM_BYTES, ends))])
    buckets = (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    marks = np.cumsum(_SENTENCE_ENDS[data])
    text = np.searchsorted(offsets, begins, "right") - 1
    new = np.ones(len(begins), dtype=bool)
    new[1:] = (np.diff(marks[begins]) > 0) | (np.diff(text) > 0)
    first, last = np.flatnonzero(new), np.flatnonzero(np.append(new[1:], True)[:len(new)])
    distinct = np.unique((np.cumsum(new) - 1) << BUCKET_BITS | buckets)  # of both rows
    first_word = np.searchsorted(distinct >> BUCKET_BITS, np.arange(len(first) + 1))
    return Sentences(distinct & (1 << BUCKET_BITS) - 1, first_word,
                     np.searchsorted(begins[first], offsets), begins[first], ends[last])


def _log_odds(found: Sentences, weights: np.ndarray, bias: float) -> np.ndarray:
    return np.clip(sums_by_text(weights[found.buckets], found.first_word) + bias, -30, 30)


def fit_toxicity_model(texts: list[str], labels: np.ndarray, steps: int = FIT_STEPS) -> ToxicityModel:
    """Maximise the noisy-or likelihood of the document labels by gradient steps."""
    weights, bias = np.zeros(1 << BUCKET_BITS, dtype=np.float32), -6.0
    parts = [split_sentences(data, offsets) for _, data, offsets in text_slices(pa.array(texts, "string"))]
    if not parts:
        return ToxicityModel(weights, 0.0)
    words_in = np.concatenate([np.diff(p.first_word) for p in parts])
    sentences_in = np.concatenate([np.diff(p.first_sentence) for p in parts])
    buckets = np.concatenate([p.buckets for p in parts])
    sentence = np.repeat(np.arange(len(words_in)), words_in)
    text = np.repeat(np.arange(len(sentences_in)), sentences_in)
    # Learn only words that clearly more toxic documents have than their number suggests.
    toxic = labels.astype(bool)
    among, among_toxic = np.zeros((2, 1 << BUCKET_BITS), dtype=np.int64)
    at = 0
    for part in parts:  # no text lies in two parts
        texts_in = len(part.first_sentence) - 1
        owner = np.repeat(np.repeat(np.arange(at, at + texts_in), np.diff(part.first_sentence)),
                          np.diff(part.first_word))
        pairs = np.unique(part.buckets << 32 | owner)
        among += np.bincount(pairs >> 32, minlength=1 << BUCKET_BITS)
        among_toxic += np.bincount(pairs[toxic[pairs & 0xFFFFFFFF]] >> 32, minlength=1 << BUCKET_BITS)
        at += texts_in
    expected = among * toxic.mean()
    spread = np.sqrt(expected * (1 - toxic.mean()) * (1 - among / len(toxic))) + 1e-9
    known = (among >= LEAST_DOCUMENTS) & (among_toxic - expected > LEAST_DEVIATIONS * spread)
    keep = known[buckets]
    columns = np.flatnonzero(known)
    place = np.zeros(1 << BUCKET_BITS, dtype=np.int64)
    place[columns] = np.arange(len(columns))
    # Sentences without such a word all have the same odds, so each text needs only their number.
    telling, sentence = np.unique(sentence[keep], return_inverse=True)
    words, text, plain = place[buckets[keep]], text[telling], sentences_in - np.bincount(
        text[telling], minlength=len(labels))

    own = np.zeros(len(columns) + 1)
    own[-1] = bias
    mean, square = np.zeros_like(own), np.zeros_like(own)
    for step in range(1, steps + 1):
        odds = np.clip(np.bincount(sentence, own[words], minlength=len(telling)) + own[-1], -30, 30)
        unlikely = np.bincount(text, np.logaddexp(0, odds), minlength=len(labels))
        clean = np.exp(-unlikely - plain * np.logaddexp(0, own[-1]))
        pull = np.where(toxic, -clean / np.maximum(1 - clean, 1e-9), 1.0) / len(labels)
        slope = pull[text] / (1 + np.exp(-odds))
        gradient = np.append(np.bincount(words, slope[sentence], minlength=len(columns)),
                             slope.sum() + (pull * plain).sum() / (1 + np.exp(-own[-1])))
        gradient[:-1] += 1e-5 * own[:-1]
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient ** 2
        own -= 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)
    weights[columns] = own[:-1]
    return ToxicityModel(weights, float(own[-1]))


def train_toxicity_model(docs: DataFrame, labels: DataFrame, documents: int = FIT_DOCUMENTS,
                         characters: int = FIT_CHARACTERS) -> ToxicityModel:
    """Fit the model to a bounded sample of the documents that ``labels`` marks 0 or 1.

    ``documents`` and ``characters`` bound the sample: the number of its rows (about, and never
    over twice as many) and the longest text used. Without labelled rows no word has a weight.
    """
    rows = labelled_sample(docs, labels, "toxic", documents, characters).collect()
    rows.sort(key=lambda row: (row.text, row.label))
    return fit_toxicity_model([row.text for row in rows], np.array([row.label for row in rows]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """Add toxic_score (0 to 1), toxic (1 from ``threshold`` on) and toxic_sentences.

    toxic_sentences lists the sentences that are likelier toxic than not: where their first word
    begins and their last one ends, in characters, and their probability. Texts are read whole;
    one without words, NULL included, scores 0. Existing columns of these names are replaced.
    """
    docs = docs.drop("toxic_score", "toxic", "toxic_sentences")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = [*docs.columns, "toxic_score", "toxic", "toxic_sentences"]
    span = pa.struct([("begin", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, counts, spans = np.zeros(len(batch)), np.zeros(len(batch), dtype=np.int32), []
            for rows, data, offsets in text_slices(batch.column("text")):
                found = split_sentences(data, offsets)
                odds = _log_odds(found, shared.value.weights, shared.value.bias)
                scores[rows] = -np.expm1(-sums_by_text(np.logaddexp(0, odds), found.first_sentence))
                worst = np.flatnonzero(odds > 0)
                counts[rows] = np.diff(np.searchsorted(worst, found.first_sentence))
                characters = np.append(0, np.cumsum((data & 0xC0) != 0x80))
                text = np.searchsorted(found.first_sentence, worst, "right") - 1
                origin = characters[offsets[text]]
                spans.append((characters[found.begins[worst]] - origin,
                              characters[found.ends[worst]] - origin,
                              1 / (1 + np.exp(-odds[worst]))))
            columns = [np.concatenate(x) for x in zip(*spans, strict=True)] or [np.zeros(0)] * 3
            listed = pa.ListArray.from_arrays(
                pa.array(np.append(0, np.cumsum(counts)), pa.int32()),
                pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, span, strict=True)],
                                           fields=list(span)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(scores), pa.array((scores >= threshold).astype(np.int32)), listed],
                names=names)

    return docs.mapInArrow(score, extended(
        docs, "toxic_score double, toxic int, "
              "toxic_sentences array<struct<begin: long, end: long, score: double>>"))

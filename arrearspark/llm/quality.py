"""Document quality from a linear-chain conditional random field over lines.

Each line is labelled good or bad from its own characters and those of the lines
beside it. Forward-backward gives the marginal probability of every line, and the
length-weighted mean of the marginals is the document's quality.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from arrearspark.llm.samples import labelled_sample
from arrearspark.llm.textblocks import (
    SPACES,
    extended,
    span_hashes,
    sums_by_text,
    text_slices,
    word_spans,
)

FIT_DOCUMENTS = 5_000
FIT_CHARACTERS = 30_000
FIT_STEPS = 250

# Character kinds: other, upper case, lower case, digit, blank, sentence mark, beyond ASCII.
_KINDS = np.zeros(256, dtype=np.int64)
_KINDS[65:91], _KINDS[97:123], _KINDS[48:58], _KINDS[128:] = 1, 2, 3, 6
_KINDS[[9, 13, 32]] = 4
_KINDS[[ord(c) for c in ".,;:?'\"-()"]] = 5


@dataclass(frozen=True)
class LineModel:
    """Weights of the line features and the log potentials of good and bad neighbours."""

    center: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray  # [from, to], 1 for good


def line_features(data: np.ndarray, offsets: np.ndarray
                  ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line, the lines' lengths in bytes, and where each text's lines begin.

    A text without a line feed, also an empty one, is one line.
    """
    feeds = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate([offsets[:-1], feeds + 1]), kind="stable")
    owner = np.searchsorted(offsets[1:], feeds, "right")
    counts = 1 + np.bincount(owner, minlength=len(offsets) - 1)
    bounds = np.concatenate([[0], np.cumsum(counts)])
    stops = np.append(starts[1:], len(data))
    inner = np.ones(len(starts), dtype=bool)
    inner[bounds[1:] - 1] = False
    stops = stops - inner  # without the line feed
    lengths = stops - starts

    sizes = np.diff(np.append(starts, len(data)))
    lines = np.repeat(np.arange(len(starts)), sizes)
    kinds = np.bincount(lines * 7 + _KINDS[data], minlength=7 * len(starts)).reshape(-1, 7)
    shares = kinds / np.maximum(lengths, 1)[:, None]
    text = np.repeat(np.arange(len(counts)), counts).astype(np.uint64)
    hashes = span_hashes(data, starts, stops) ^ text * np.uint64(0x9E3779B97F4A7C15)
    _, back, times = np.unique(hashes, return_inverse=True, return_counts=True)
    begins, ends = word_spans(data, offsets, SPACES)
    words = span_hashes(data, begins, ends)
    again = np.bincount(lines[begins[1:][words[1:] == words[:-1]]], minlength=len(starts))
    own = np.column_stack([
        again / (1 + kinds[:, 4]),
        shares, np.log1p(lengths), np.log1p(kinds[:, 4]),
        lengths / (1 + kinds[:, 4]) > 12, np.log(times[back]), lengths == 0])

    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[bounds[:-1]] = own[bounds[:-1]]  # a line without a neighbour stands in for it
    after[bounds[1:] - 1] = own[bounds[1:] - 1]
    return np.column_stack([own, before, after]), lengths, bounds


def _messages(scores: np.ndarray, bounds: np.ndarray, transitions: np.ndarray
              ) -> tuple[np.ndarray, np.ndarray]:
    """Log odds that reach each line from the lines before it and from those after it."""
    counts = np.diff(bounds)
    order = np.argsort(-counts, kind="stable")
    first, last, counts = bounds[:-1][order], bounds[1:][order] - 1, counts[order]
    forward, backward = np.zeros_like(scores), np.zeros_like(scores)
    a = transitions
    for step in range(1, int(counts[0]) if len(counts) else 0):
        active = int(np.searchsorted(-counts, -step, "left"))
        here = first[:active] + step
        odds = forward[here - 1] + scores[here - 1]
        forward[here] = np.logaddexp(a[0, 1], odds + a[1, 1]) - np.logaddexp(a[0, 0], odds + a[1, 0])
        here = last[:active] - step
        odds = backward[here + 1] + scores[here + 1]
        backward[here] = np.logaddexp(a[1, 0], odds + a[1, 1]) - np.logaddexp(a[0, 0], odds + a[0, 1])
    return forward, backward


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def good_marginals(features: np.ndarray, bounds: np.ndarray, model: LineModel) -> np.ndarray:
    """Probability that each line is good, given all lines of its text."""
    scores = (features - model.center) / model.scale @ model.weights[1:] + model.weights[0]
    forward, backward = _messages(scores, bounds, model.transitions)
    return _sigmoid(scores + forward + backward)


def fit_line_model(texts: list[str], labels: np.ndarray, steps: int = FIT_STEPS) -> LineModel:
    """Maximise the likelihood of the lines' labels, where each line has its document's label."""
    parts = [line_features(data, offsets) for _, data, offsets in text_slices(pa.array(texts, "string"))]
    if not parts:
        return LineModel(np.zeros(1), np.ones(1), np.zeros(2), np.zeros((2, 2)))
    features = np.vstack([p[0] for p in parts])
    counts = np.concatenate([np.diff(p[2]) for p in parts])
    bounds = np.concatenate([[0], np.cumsum(counts)])
    good = np.repeat(labels, counts).astype(float)
    center, scale = features.mean(axis=0), features.std(axis=0) + 1e-3
    x = np.column_stack([np.ones(len(features)), (features - center) / scale])
    # Every document weighs the same, whatever its number of lines.
    weight = np.repeat(1 / counts, counts) / len(counts)
    pairs = np.setdiff1d(np.arange(len(x) - 1), bounds[1:] - 1)
    seen = np.zeros((2, 2))
    np.add.at(seen, (good[pairs].astype(int), good[pairs + 1].astype(int)), weight[pairs])

    parameters = np.zeros(x.shape[1] + 4)
    mean, square = np.zeros_like(parameters), np.zeros_like(parameters)
    for step in range(1, steps + 1):
        transitions = parameters[-4:].reshape(2, 2)
        scores = x @ parameters[:-4]
        forward, backward = _messages(scores, bounds, transitions)
        marginal = _sigmoid(scores + forward + backward)
        left = (scores + forward)[pairs]
        right = (scores + backward)[pairs + 1]
        joint = np.stack([np.zeros_like(left) + transitions[0, 0], right + transitions[0, 1],
                          left + transitions[1, 0], left + right + transitions[1, 1]])
        joint = np.exp(joint - joint.max(axis=0))
        joint = (joint / joint.sum(axis=0) * weight[pairs]).sum(axis=1)
        gradient = np.append(x.T @ ((marginal - good) * weight), joint - seen.ravel())
        gradient += 1e-3 * parameters
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient ** 2
        parameters -= 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return LineModel(center, scale, parameters[:-4], parameters[-4:].reshape(2, 2))


def train_quality_model(docs: DataFrame, labels: DataFrame, documents: int = FIT_DOCUMENTS,
                        characters: int = FIT_CHARACTERS) -> LineModel:
    """Fit the field to a bounded sample of the documents that ``labels`` marks 0 or 1.

    ``documents`` and ``characters`` bound the sample: the number of its rows (about, and never
    over twice as many) and the longest text used. Without labelled rows every score is 0.5.
    """
    rows = labelled_sample(docs, labels, "quality", documents, characters).collect()
    rows.sort(key=lambda row: (row.text, row.label))
    return fit_line_model([row.text for row in rows], np.array([row.label for row in rows]))


def score_quality(docs: DataFrame, model: LineModel, threshold: float = 0.3) -> DataFrame:
    """Add quality_score (0 to 1), quality_good (1 from ``threshold`` on) and bad_lines.

    bad_lines counts lines that are likelier bad than good. Texts are read whole; NULL counts as
    empty, and an empty text as one empty line. Existing columns of these names are replaced.
    """
    docs = docs.drop("quality_score", "quality_good", "bad_lines")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = [*docs.columns, "quality_score", "quality_good", "bad_lines"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, bad = np.zeros(len(batch)), np.zeros(len(batch), dtype=np.int64)
            for rows, data, offsets in text_slices(batch.column("text")):
                features, lengths, bounds = line_features(data, offsets)
                marginals = good_marginals(features, bounds, shared.value)
                weights = lengths + 1
                scores[rows] = sums_by_text(marginals * weights, bounds) / sums_by_text(weights, bounds)
                bad[rows] = sums_by_text(marginals < 0.5, bounds)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(scores), pa.array((scores >= threshold).astype(np.int32)),
                 pa.array(bad)], names=names)

    return docs.mapInArrow(score, extended(docs, "quality_score double, quality_good int, bad_lines long"))

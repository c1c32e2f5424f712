"""Periodic runs: stretches of words that repeat themselves at least four times.

Periods are searched octave by octave. For periods from P to 2P - 1, documents are exploded into
overlapping tiles around boundaries 2P words apart, so that every run of the octave has a boundary
with two whole periods behind it. Each tile is solved by itself: the Z-functions of its boundary say
how far the words ahead of it, and those before it, agree with the words one period on. Tiles clip
long runs; their fragments are shuffled by document and period, and stitched where they overlap.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrearspark.llm.textblocks import SPACES, mix, span_hashes, text_slices, word_spans

LEAST_WORDS = 6
LEAST_EXPONENT = 4
REACH = 64  # half the length of a tile, in the octave's shortest periods
_BASE = np.uint64(0x9E3779B97F4A7C15)
_CELLS = 1 << 20  # pairs of boundary and period that are compared at once


@lru_cache(maxsize=1)
def _powers(size: int) -> np.ndarray:
    powers = np.full(size, _BASE)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


@lru_cache(maxsize=1)
def _least_factors(size: int) -> np.ndarray:
    """The smallest prime factor of each number below ``size``."""
    factors = np.arange(size)
    for prime in range(2, int(size ** 0.5) + 1):
        if factors[prime] == prime:
            multiples = factors[prime * prime::prime]
            multiples[multiples == np.arange(prime * prime, size, prime)] = prime
    return factors


def _squares(sums: np.ndarray, powers: np.ndarray, octave: int) -> tuple[np.ndarray, np.ndarray]:
    """Boundaries and periods with two equal periods of words behind the boundary.

    ``sums`` are running polynomial hashes of the words, with padding behind them.
    """
    step = 2 * octave
    count = (len(sums) - 1) // step - 1
    at_once = max(1, _CELLS // octave)
    boundaries, periods = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for first in range(0, count, at_once):
        rows = min(at_once, count - first)
        tiles = sums[first * step:(first + rows) * step].reshape(rows, step)
        once = tiles[:, octave:]
        twice = sums[(first + 1) * step:(first + 1 + rows) * step:2].reshape(rows, octave)
        boundary, period = np.nonzero((once - tiles[:, :1]) * powers[octave:step] == twice - once)
        boundaries.append((boundary + first) * step)
        periods.append(period + octave)
    return np.concatenate(boundaries), np.concatenate(periods)


def _patterns(sums: np.ndarray, powers: np.ndarray, starts: np.ndarray, periods: np.ndarray) -> np.ndarray:
    """Whether the words of one period are no smaller pattern written several times."""
    single = np.ones(len(starts), dtype=bool)
    factors = _least_factors(1 << int(periods.max(initial=1)).bit_length())
    rest = periods.copy()
    while (rest > 1).any():
        prime = factors[rest]
        part = periods // prime
        ends = starts + periods
        single &= (rest == 1) | ((sums[ends - part] - sums[starts]) * powers[part]
                                 != sums[ends] - sums[starts + part])
        rest = np.where(rest > 1, rest // prime, 1)
    return single


def _agreement(one: np.ndarray, other: np.ndarray) -> int:
    """How many words from the start on are the same in both."""
    at, width = 0, 64
    while at < len(one):
        differ = one[at:at + width] != other[at:at + width]
        if differ.any():
            return at + int(differ.argmax())
        at, width = at + width, 4 * width
    return len(one)


def run_fragments(words: np.ndarray, longest: int | None = None) -> list[tuple[int, int, int]]:
    """(period, start, end) of the runs among word codes, as far as each tile shows them.

    Only a run's smallest period is reported. The fragments of one run overlap by a period or
    more, those of different runs do not. ``longest`` bounds the length of a run, if known.
    """
    size = len(words)
    powers = _powers(1 << max(20, size.bit_length() + 1))
    sums = np.zeros(size + 1, dtype=np.uint64)
    np.cumsum(words * powers[:size], out=sums[1:])
    found = []
    octave = 1
    while LEAST_EXPONENT * octave <= min(size, longest or size):
        padded = np.append(sums, np.zeros(4 * octave, dtype=np.uint64))
        boundaries, periods = _squares(padded, powers, octave)
        inside = boundaries + 2 * periods <= size
        boundaries, periods = boundaries[inside], periods[inside]
        single = _patterns(sums, powers, boundaries, periods)
        solved: dict[int, int] = {}
        for boundary, period in zip(boundaries[single].tolist(), periods[single].tolist(), strict=True):
            if boundary + 2 * period <= solved.get(period, 0):
                continue
            low, high = max(0, boundary - REACH * octave), min(size, boundary + REACH * octave)
            ahead = _agreement(words[boundary:high - period], words[boundary + period:high])
            back = _agreement(words[low:boundary][::-1], words[low + period:boundary + period][::-1])
            start, end = boundary - back, boundary + ahead + period
            # Where the tile clips the run, its last boundary that the run covers has to be solved too.
            solved[period] = end if end < high else end - 2 * octave
            if end - start >= max(LEAST_WORDS, LEAST_EXPONENT * period):
                found.append((period, start, end))
        octave *= 2
    return found


def _digest(words: bytes) -> str:
    return hashlib.sha256(words).hexdigest()


def _slice_fragments(data: np.ndarray, offsets: np.ndarray) -> list[list[tuple[int, int, int]]]:
    """The fragments of each text of a slice, in the text's own word numbers."""
    starts, ends = word_spans(data, offsets, SPACES)
    bounds = np.searchsorted(starts, offsets)
    # A code of its own behind each text: no run reaches from one text into the next.
    marks = mix(np.arange(1, len(offsets), dtype=np.uint64) << np.uint64(32))
    words = np.insert(span_hashes(data, starts, ends), bounds[1:], marks)
    firsts = bounds[:-1] + np.arange(len(bounds) - 1)
    found: list[list[tuple[int, int, int]]] = [[] for _ in firsts]
    fragments = run_fragments(words, int(np.diff(bounds).max(initial=0)))
    places = np.searchsorted(firsts, [start for _, start, _ in fragments], "right") - 1
    for place, (period, start, end) in zip(places.tolist(), fragments, strict=True):
        found[place].append((period, start - int(firsts[place]), end - int(firsts[place])))
    return found


def find_periodic_runs(docs: DataFrame, with_texts: bool = True) -> DataFrame:
    """Find all periodic runs of whole texts (doc_id, text), and the texts without the repeats.

    Words are separated by ASCII white space and compared as they are. A run is a stretch of at
    least 6 words that repeats its first ``period`` words 4 times or more, and that no neighbouring
    word continues. Returns per row: doc_id, runs (start, period, length in words; sorted),
    collapsed_sha256 and collapsed: the words joined by single spaces, without those that any run
    repeats. ``collapsed`` is NULL unless ``with_texts``; then texts without runs are not shuffled.

    NULL and empty texts have no runs and an empty collapsed text. Repeated rows give a row each,
    rows that share an id are told apart by their texts, and other columns are left out.
    """
    key = docs.schema["doc_id"].dataType.simpleString()

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch.column("text")):
                part = batch.slice(rows.start, rows.stop - rows.start)
                place, spans, texts, digests = [], [], [], []
                for at, fragments in enumerate(_slice_fragments(data, offsets)):
                    words = b" ".join(data[offsets[at]:offsets[at + 1]].tobytes().split())
                    place += [at] * (1 + len(fragments))
                    spans += [(0, 0, 0), *fragments]  # period 0 stands for the text itself
                    texts += [words if fragments or with_texts else None, *[None] * len(fragments)]
                    digests += [None if fragments else _digest(words), *[None] * len(fragments)]
                place = pa.array(place, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(place), part.column("text_key").take(place),
                     *(pa.array(values, pa.int64()) for values in zip(*spans, strict=True)),
                     pa.array(texts, pa.binary()), pa.array(digests, pa.string())],
                    names=["doc_id", "text_key", "period", "start", "end", "words", "digest"])

    fragments = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        solve, f"doc_id {key}, text_key long, period long, start long, end long, words binary, digest string")
    by_period = Window.partitionBy("doc_id", "text_key", "period").orderBy("start", "end")
    reached = F.max("end").over(by_period.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("start") > reached - F.col("period"), F.lit(True))
    stitched = (fragments.withColumn("begins", begins.cast("int"))
                .withColumn("run", F.sum("begins").over(by_period))
                .groupBy("doc_id", "text_key", "period", "run")
                .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.count("*").alias("rows"),
                     F.max("words").alias("words"), F.max("digest").alias("digest")))
    is_run = F.col("period") > 0
    run = F.struct("start", "period", (F.col("end") - F.col("start")).alias("length"))
    gathered = stitched.groupBy("doc_id", "text_key").agg(
        F.sort_array(F.collect_list(F.when(is_run, run))).alias("runs"),
        F.max(F.when(~is_run, F.col("rows"))).alias("copies"),
        F.max("words").alias("words"), F.max("digest").alias("digest"))

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, digests = [], []
            for runs, words, digest in zip(*(batch.column(c) for c in ("runs", "words", "digest")), strict=True):
                words, digest = words.as_py(), digest.as_py()
                if digest is None:
                    words = words.split(b" ")
                    kept = np.ones(len(words), dtype=bool)
                    for found in runs.as_py():
                        kept[found["start"] + found["period"]:found["start"] + found["length"]] = False
                    words = b" ".join(compress(words, kept))
                    digest = _digest(words)
                texts.append(words if with_texts else None)
                digests.append(digest)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("runs"), pa.array(digests, pa.string()),
                 pa.array(texts, pa.binary()).cast(pa.string())],
                names=["doc_id", "runs", "collapsed_sha256", "collapsed"])

    once_each = gathered.withColumn("copy", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int"))))
    return once_each.select("doc_id", "runs", "words", "digest").mapInArrow(
        collapse, f"doc_id {key}, runs array<struct<start: long, period: long, length: long>>, "
                  "collapsed_sha256 string, collapsed string")

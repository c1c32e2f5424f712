"""A bigram language model in a log-frequency Bloom filter.

Counts are quantised on a logarithmic scale. A pair of tokens of level q is put into the filter q
times, once with each number up to q, so that repeated membership probes find its level.
The filter is a table of segments by hash. It grows with the corpus and is never held in one place:
the distinct tokens and pairs of each group of texts are sent to their segments, and the counts back.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrearspark.llm.textblocks import extended, mix, sums_by_text, text_slices, words
from arrearspark.session import checkpoint_dir, shuffle_partitions

PROBES = 6
BITS_PER_ENTRY = 10
SMOOTHING = 0.1
PRIOR_WEIGHT = 1000.0
COUNTED_TOGETHER = 4_000_000
SCORED_TOGETHER = 6_000_000  # bytes of text

END = np.uint64(0x7E5D3A9B1C2F4E61)
_PAIR_BITS = np.uint64(0xFFFFFFFFFFFF0000)  # 48 bits tell pairs apart, and take less room than 64
_SCALE = np.unique(np.ceil(1.2 ** np.arange(0, 230)).clip(max=2.0 ** 60)).astype(np.int64)
_VALUES = np.append(0.0, (_SCALE + np.append(_SCALE[1:] - 1, _SCALE[-1])) / 2)  # of each level
_MARKS = mix(np.arange(1, len(_VALUES) + 1, dtype=np.uint64))  # tell a pair's levels apart


@dataclass
class LanguageModel:
    """The filter's segments with the exact counts of their tokens, and the counts of all."""

    segments: DataFrame  # segment, bits, least, left_pairs, left_levels, tokens, counts
    segment_count: int
    left_out: DataFrame  # pair, level: what a bounded filter has no room for
    tokens: int
    distinct: int


def _segments(hashes: np.ndarray, count: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)).astype(np.int64)


def _split(hashes: np.ndarray, count: int) -> list[slice]:
    """Where each segment's part of the sorted hashes lies."""
    bounds = np.searchsorted(_segments(hashes, count), np.arange(count + 1))
    return [slice(a, b) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


def _packed(hashes: np.ndarray) -> bytes:
    """Sorted hashes as their differences, all first bytes first, which compresses well."""
    return np.diff(hashes, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    steps = np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T)
    return np.cumsum(steps.view(np.uint64).ravel(), dtype=np.uint64)


def _levels_of(counts: np.ndarray) -> np.ndarray:
    return np.searchsorted(_SCALE, counts, "right")


def _places(pairs: np.ndarray, level: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First bit of the 512 that hold a pair's level, so one memory access does, and its probes."""
    own = mix(pairs + _MARKS[level])
    line = ((own >> np.uint64(32)) * np.uint64(size >> 9) >> np.uint64(32)).astype(np.int64) << 9
    return line, own * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(10)


def _ngrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens (words, then one end per text), their pairs with the token before, and the texts' lengths."""
    found, bounds = words(data, offsets)
    tokens = np.insert(found, bounds[1:], END)
    before = np.roll(tokens, 1)  # an end comes before each text
    return tokens, mix(before * np.uint64(0x9FB21C651E98DF25) + tokens) & _PAIR_BITS, np.diff(bounds) + 1


def _least_level(levels: np.ndarray, most_bits: int) -> int:
    """The lowest level from which on a segment's pairs fit into ``most_bits``."""
    needed = np.bincount(levels, levels, len(_VALUES) + 1)[::-1].cumsum()[::-1] * BITS_PER_ENTRY
    return max(1, int(np.argmax(needed <= most_bits)))


def _segment_bits(pairs: np.ndarray, levels: np.ndarray) -> bytes:
    flags = np.zeros(512 * (1 + int(levels.sum()) * BITS_PER_ENTRY // 512), dtype=bool)
    for level in range(1, int(levels.max(initial=0)) + 1):
        pairs, levels = pairs[levels >= level], levels[levels >= level]
        line, bits = _places(pairs, level, len(flags))
        for probe in range(PROBES):
            flags[line + (bits >> np.uint64(9 * probe) & np.uint64(511)).astype(np.int64)] = True
    return np.packbits(flags, bitorder="little").tobytes()


def _levels_in(segment: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Level of each pair by a segment's bits, 0 if it is not there; a stored one is never missed."""
    levels = np.zeros(len(pairs), dtype=np.uint8)
    going = np.arange(len(pairs))
    for level in range(1, len(_VALUES)):
        line, bits = _places(pairs[going], level, 8 * len(segment))
        for probe in range(PROBES):
            at = line + (bits >> np.uint64(9 * probe) & np.uint64(511)).astype(np.int64)
            found = segment[at >> 3] >> (at & 7).astype(np.uint8) & 1 == 1
            going, line, bits = going[found], line[found], bits[found]
        if not len(going):
            break
        levels[going] = level
    return levels


def _found(keys: np.ndarray, values: np.ndarray, asked: np.ndarray) -> np.ndarray:
    """The value of each asked key, 0 for those that are not among the sorted keys."""
    if not len(keys):
        return np.zeros(len(asked), dtype=values.dtype)
    place = np.minimum(np.searchsorted(keys, asked), len(keys) - 1)
    return np.where(keys[place] == asked, values[place], 0)


def train_language_model(docs: DataFrame, filter_bytes: int | None = None) -> LanguageModel:
    """Count all tokens and pairs of tokens of ``docs`` (text) and build the filter.

    Every text is counted whole. ``filter_bytes`` bounds the filter: where the pairs need more, the
    rarest are kept one by one beside it, and scores take them from there.
    NULL counts as an empty text, which has an end token only.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    segments = 4 * shuffle_partitions(spark)
    most_bits = 1 << 62 if filter_bytes is None else filter_bytes * 8 // segments

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def counted() -> Iterator[pa.RecordBatch]:
            for order, parts in enumerate(zip(*held, strict=True), 1):
                ngrams, counts = np.unique(np.concatenate(parts), return_counts=True)
                spans = _split(ngrams, segments)
                yield pa.RecordBatch.from_pydict({
                    "segment": pa.array(range(segments), pa.int32()),
                    "ngram_words": pa.array([order] * segments, pa.int32()),
                    "ngrams": pa.array([_packed(ngrams[span]) for span in spans], pa.binary()),
                    "counts": pa.array([counts[span].astype(np.uint32).tobytes() for span in spans],
                                       pa.binary())})
            held.clear()

        for batch in batches:
            for _, data, offsets in text_slices(batch.column("text")):
                held.append(_ngrams(data, offsets)[:2])
                if sum(len(h[0]) for h in held) > COUNTED_TOGETHER:
                    yield from counted()
        yield from counted()

    def merge(group: pa.Table) -> pa.Table:
        merged = []
        for order in (1, 2):
            rows = [r for r in group.to_pylist() if r["ngram_words"] == order]
            ngrams = np.concatenate([_unpacked(r["ngrams"]) for r in rows])
            counts = np.frombuffer(b"".join(r["counts"] for r in rows), np.uint32)
            distinct, back = np.unique(ngrams, return_inverse=True)
            merged.append((distinct, np.bincount(back, counts, len(distinct)).astype(np.int64)))
        (tokens, token_counts), (pairs, pair_counts) = merged
        levels = _levels_of(pair_counts)
        least = _least_level(levels, most_bits)
        inside = levels >= least
        return pa.table({
            "segment": group.column("segment")[:1],
            "bits": pa.array([_segment_bits(pairs[inside], levels[inside])], pa.binary()),
            "least": pa.array([least], pa.int32()),
            "left_pairs": pa.array([pairs[~inside].view(np.int64)], pa.list_(pa.int64())),
            "left_levels": pa.array([levels[~inside].astype(np.int32)], pa.list_(pa.int32())),
            "tokens": pa.array([tokens.view(np.int64)], pa.list_(pa.int64())),
            "counts": pa.array([token_counts], pa.list_(pa.int64()))})

    merged = (docs.select("text")
              .mapInArrow(count, "segment int, ngram_words int, ngrams binary, counts binary")
              .groupBy("segment").applyInArrow(
                  merge, "segment int, bits binary, least int, left_pairs array<long>, "
                         "left_levels array<int>, tokens array<long>, counts array<long>")
              .checkpoint())
    total, distinct = merged.agg(
        F.coalesce(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b)), F.lit(0)),
        F.coalesce(F.sum(F.size("tokens")), F.lit(0))).first()
    left_out = merged.select(F.explode(F.arrays_zip("left_pairs", "left_levels")).alias("x")).select(
        F.col("x.left_pairs").alias("pair"), F.col("x.left_levels").alias("level"))
    return LanguageModel(merged, segments, left_out, total, distinct)


def _ngrams_of(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens, pairs and lengths of all texts of a group."""
    found = [_ngrams(data, offsets) for _, data, offsets in text_slices(texts)]
    tokens, pairs, lengths = (np.concatenate(parts) for parts in zip(*found, strict=True))
    return tokens, pairs, lengths


def _counts_by_group(grouped: DataFrame, model: LanguageModel) -> DataFrame:
    """For each group of texts and segment, the training counts of its distinct tokens and pairs.

    Both are in the order of their hashes, so that the hashes need not be sent back.
    """
    segments = model.segment_count

    def ask(group: pa.Table) -> pa.Table:
        tokens, pairs, _ = _ngrams_of(group.column("text"))
        tokens, pairs = np.unique(tokens), np.unique(pairs)
        return pa.table({
            "segment": pa.array(range(segments), pa.int32()),
            "_group": pa.array([group.column("_group")[0].as_py()] * segments, pa.int64()),
            "tokens": pa.array([_packed(tokens[span]) for span in _split(tokens, segments)], pa.binary()),
            "pairs": pa.array([_packed(pairs[span]) for span in _split(pairs, segments)], pa.binary())})

    def answer(asked: pa.Table, stored: pa.Table) -> pa.Table:
        def column(name: str, kind: type) -> np.ndarray:
            return stored.column(name).combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(kind)

        keys, counts = column("tokens", np.int64).view(np.uint64), column("counts", np.int64)
        left, left_levels = column("left_pairs", np.int64).view(np.uint64), column("left_levels", np.uint8)
        bits = np.frombuffer(stored.column("bits")[0].as_py() if len(stored) else bytes(64), np.uint8)
        least = stored.column("least")[0].as_py() if len(stored) else 1
        def looked_up(name: str, look_up: Callable[[np.ndarray], np.ndarray]) -> pa.Array:
            parts = [_unpacked(part) for part in asked.column(name).to_pylist()]
            if not parts:
                return pa.array([], pa.binary())
            distinct, back = np.unique(np.concatenate(parts), return_inverse=True)
            bounds = np.cumsum([len(part) for part in parts])[:-1]
            return pa.array([x.tobytes() for x in np.split(look_up(distinct)[back], bounds)], pa.binary())

        def levels(pairs: np.ndarray) -> np.ndarray:
            found = _levels_in(bits, pairs)
            return np.where(found < least, _found(left, left_levels, pairs), found)

        return pa.table({"_group": asked.column("_group"), "segment": asked.column("segment"),
                         "token_counts": looked_up("tokens", lambda tokens: _found(keys, counts, tokens)),
                         "pair_levels": looked_up("pairs", levels)})

    asked = grouped.groupBy("_group").applyInArrow(
        ask, "segment int, _group long, tokens binary, pairs binary")
    return asked.groupBy("segment").cogroup(model.segments.groupBy("segment")).applyInArrow(
        answer, "_group long, segment int, token_counts binary, pair_levels binary")


def score_texts(docs: DataFrame, model: LanguageModel, prior_weight: float = PRIOR_WEIGHT) -> DataFrame:
    """Add n_tokens, n_known, base_score and lm_score to every document (text).

    lm_score is the text's log10 probability under the filter's bigrams, each smoothed with
    ``prior_weight`` pseudo-counts of the single token. base_score uses exact counts of single
    tokens only; n_known counts the tokens seen in training. Texts are read whole, and NULL
    counts as empty. Existing columns of the four names, and one named _group, are replaced.
    """
    docs = docs.drop("n_tokens", "n_known", "base_score", "lm_score", "_group")
    keep = [c for c in docs.columns if c != "text"]
    outside = model.tokens + SMOOTHING * (model.distinct + 1)

    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        for batch in batches:
            for rows, _, offsets in text_slices(batch.column("text"), SCORED_TOGETHER):
                part = batch.slice(rows.start, rows.stop - rows.start)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array([number] * len(part), pa.int64())],
                    names=[*part.schema.names, "_group"])
                number += 1

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        tokens, pairs, lengths = _ngrams_of(texts.column("text"))
        bounds = np.append(0, np.cumsum(lengths))
        answers = answers.sort_by("segment")
        counts = np.frombuffer(b"".join(answers.column("token_counts").to_pylist()), np.int64)
        levels = np.frombuffer(b"".join(answers.column("pair_levels").to_pylist()), np.uint8)
        counts = counts[np.unique(tokens, return_inverse=True)[1]]
        together = _VALUES[levels[np.unique(pairs, return_inverse=True)[1]]]
        near = _VALUES[_levels_of(counts)]
        chance = (together + prior_weight * (near + SMOOTHING) / outside) / (np.roll(near, 1) + prior_weight)
        added = {"n_tokens": lengths, "n_known": sums_by_text(counts > 0, bounds).astype(np.int64),
                 "base_score": sums_by_text(np.log10((counts + SMOOTHING) / outside), bounds),
                 "lm_score": sums_by_text(np.log10(np.minimum(chance, 1)), bounds)}
        return pa.table([*(texts.column(name) for name in keep), *map(pa.array, added.values())],
                        names=[*keep, *added])

    grouped = docs.mapInArrow(group, extended(docs, "_group long"))
    answers = _counts_by_group(grouped, model)
    return grouped.groupBy("_group").cogroup(answers.groupBy("_group")).applyInArrow(score, extended(
        docs.select(keep), "n_tokens long, n_known long, base_score double, lm_score double"))

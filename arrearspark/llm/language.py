"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts the character bigrams and trigrams of every labelled text, hashed
into a fixed number of buckets. The log-probability matrix (buckets x languages) is
broadcast, and batches of texts are scored by sparse lookups into it. Where a corpus states very
many languages, the matrix is broadcast in parts, each scored in a pass of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrearspark.llm.textblocks import sums_by_text, text_slices
from arrearspark.session import checkpoint_dir

BUCKETS = 1 << 15
BLOCK = 1 << 12
LANGUAGES_AT_ONCE = 256  # a part of the matrix has 128 KB for each language
UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Learned languages with their log priors, and the stored counts of their n-grams."""

    languages: list[str]
    log_priors: np.ndarray
    counts: DataFrame  # lang, block of buckets, texts, counts
    smoothing: float

    def log_probabilities(self, first: int) -> np.ndarray:
        """N-gram log probabilities (languages x BUCKETS) of one part of the languages."""
        names = self.languages[first:first + LANGUAGES_AT_ONCE]
        counts = np.full((len(names), BUCKETS // BLOCK, BLOCK), self.smoothing)
        places = {name: at for at, name in enumerate(names)}
        for row in self.counts.where(F.col("lang").between(names[0], names[-1])).toLocalIterator():
            counts[places[row.lang], row.block] += row.counts
        counts = counts.reshape(-1, BUCKETS)
        return np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or a space if it is not a letter."""
    table = np.full(0x110000, 32, dtype=np.uint32)
    for code in range(0x110000):
        if (char := chr(code)).isalpha():
            lower = char.lower()
            table[code] = ord(lower) if len(lower) == 1 else code
    return table


def ngram_buckets(data: np.ndarray, offsets: np.ndarray
                  ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all n-grams that begin with a letter, each text's bounds, and its letter count.

    Bigrams and trigrams alternate: position i gives both, side by side.
    """
    chars = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    chars = _letters()[chars]
    first = np.zeros(len(data) + 1, dtype=np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=first[1:])
    bounds = first[offsets]
    padded = np.append(chars, np.array([32, 32], dtype=np.uint32))
    second, third = padded[1:-1].copy(), padded[2:].copy()
    last = bounds[1:][bounds[1:] > bounds[:-1]] - 1
    second[last] = third[last] = 32
    third[np.maximum(last - 1, 0)] = 32
    begins = np.flatnonzero(chars != 32)
    pair = chars[begins] * np.uint32(0x9E3779B1) ^ second[begins] * np.uint32(0x85EBCA77)
    triple = pair * np.uint32(5) ^ third[begins] * np.uint32(0xC2B2AE3D)
    buckets = np.empty((len(begins), 2), dtype=np.uint32)
    for at, value in enumerate((pair, triple)):
        value ^= value >> np.uint32(15)
        value *= np.uint32(0x2C1B3C6D)
        buckets[:, at] = value >> np.uint32(17)
    texts = np.searchsorted(begins, bounds)
    return buckets.ravel(), 2 * texts, np.diff(texts)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    texts: dict[str, int] = {}
    for batch in batches:
        names = np.array(batch.column("lang").to_pylist(), dtype=object)
        for rows, data, offsets in text_slices(batch.column("text")):
            buckets, bounds, _ = ngram_buckets(data, offsets)
            own = names[rows]
            for lang in set(own):
                mask = np.repeat(own == lang, np.diff(bounds))
                counts.setdefault(lang, np.zeros(BUCKETS, np.int64))[:] += np.bincount(
                    buckets[mask], minlength=BUCKETS)
                texts[lang] = texts.get(lang, 0) + int((own == lang).sum())
    for lang, values in counts.items():
        blocks = values.reshape(-1, BLOCK)
        yield pa.RecordBatch.from_pydict({
            "lang": [lang] * len(blocks), "block": pa.array(range(len(blocks)), pa.int32()),
            "texts": pa.array([texts[lang]] * len(blocks), pa.int64()),
            "counts": pa.array(list(blocks), pa.list_(pa.int64()))})


def _add(group: pa.Table) -> pa.Table:
    counts = group.column("counts").combine_chunks().flatten().to_numpy().reshape(-1, BLOCK)
    texts = sum(group.column("texts").to_pylist())
    return pa.table({"lang": group.column("lang")[:1], "block": group.column("block")[:1],
                     "texts": pa.array([texts], pa.int64()),
                     "counts": pa.array([counts.sum(axis=0)], pa.list_(pa.int64()))})


def train_language_model(labelled: DataFrame, smoothing: float = 0.5) -> LanguageModel:
    """Fit the model to ``labelled`` (text, lang); rows without a lang are left out.

    Every text is counted whole. Each task adds up its own texts, and the sums are stored in the
    checkpoint folder: BUCKETS numbers for each language, whatever the input size. No labelled
    row gives a model without languages.
    """
    schema = "lang string, block int, texts long, counts array<long>"
    checkpoint_dir(labelled.sparkSession)
    counts = (labelled.where(F.col("lang").isNotNull()).select("text", "lang")
              .mapInArrow(_count, schema).groupBy("lang", "block").applyInArrow(_add, schema).checkpoint())
    rows = counts.where("block = 0").select("lang", "texts").orderBy("lang").collect()
    texts = np.array([row.texts for row in rows], dtype=float)
    return LanguageModel([row.lang for row in rows], np.log(texts / max(texts.sum(), 1)), counts, smoothing)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` (the posterior of that language) to every row.

    Texts are read whole. NULL, empty and letterless texts are ``und`` with score 0, and so is
    every text if the model has no languages. Ties go to the alphabetically first language, and
    repeated rows get the same answer. Existing columns with the two names are replaced.
    """
    names = [c for c in docs.columns if c not in ("lang_pred", "lang_score")]
    # Of the languages so far: the best, its log likelihood, and all likelihoods in units of that one.
    found = docs.select(*names, F.lit(UNDETERMINED).alias("lang_pred"), F.struct(
        F.lit(-np.inf).alias("best"), F.lit(0.0).alias("total")).alias("lang_score"))
    for first in range(0, len(model.languages), LANGUAGES_AT_ONCE):
        found = _compare(found, model, first)
    return found.select(*names, "lang_pred", F.when(F.col("lang_score.total") > 0, 1 / F.col("lang_score.total"))
                        .otherwise(0.0).alias("lang_score"))


def _compare(found: DataFrame, model: LanguageModel, first: int) -> DataFrame:
    """Let one part of the languages compete with the best of the parts before it."""
    part = slice(first, first + LANGUAGES_AT_ONCE)
    shared = found.sparkSession.sparkContext.broadcast(
        (np.array(model.languages[part], dtype=object), model.log_priors[part], model.log_probabilities(first)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, log_priors, log_probabilities = shared.value
        for batch in batches:
            best = batch.column("lang_pred").to_numpy(zero_copy_only=False).copy()
            top, total = (values.to_numpy().copy() for values in batch.column("lang_score").flatten())
            for rows, data, offsets in text_slices(batch.column("text")):
                buckets, bounds, letters = ngram_buckets(data, offsets)
                logs = np.stack([sums_by_text(of[buckets], bounds) for of in log_probabilities], axis=1)
                logs += log_priors
                highest = np.maximum(logs.max(axis=1), top[rows])
                sums = np.exp(logs - highest[:, None]).sum(axis=1) + total[rows] * np.exp(top[rows] - highest)
                lettered = letters > 0
                best[rows] = np.where(lettered & (highest > top[rows]), languages[logs.argmax(axis=1)], best[rows])
                total[rows], top[rows] = np.where(lettered, sums, 0.0), np.where(lettered, highest, top[rows])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-2], pa.array(best, pa.string()),
                 pa.StructArray.from_arrays([pa.array(top), pa.array(total)], ["best", "total"])],
                names=batch.schema.names)

    return found.mapInArrow(score, found.schema)

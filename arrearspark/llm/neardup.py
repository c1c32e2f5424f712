"""Near-duplicate documents by SuperMinHash signatures, banding and verification.

Documents are sets of word shingles. SuperMinHash gives every shingle one rank in each slot
of the signature, all different, which lowers the variance against independent hashes, and it
stops as soon as higher ranks cannot change a slot. Signatures that agree in a whole band
become candidates; candidates are confirmed on the full sets, and links form components.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrearspark.llm.components import connected_components
from arrearspark.llm.textblocks import mix, text_slices, words
from arrearspark.session import checkpoint_dir

SHINGLE_WORDS = 5
PERCENT = 80
BANDS = 40
BAND_ROWS = 6  # at 80 % similarity, all bands miss a pair 5 times in a million
# Sets with fewer shingles than this in common are 80 % alike only if one has a single shingle more.
SMALL_SET = 10
_SLOTS = BANDS * BAND_ROWS
_STEPS = np.array([s for s in range(1, _SLOTS) if np.gcd(s, _SLOTS) == 1], dtype=np.int64)


def shingle_sets(column: pa.Array, size: int) -> Iterator[list[np.ndarray]]:
    """Sorted hashes of each text's distinct shingles of ``size`` words, by runs of texts.

    A text with fewer words is one shingle, and one without words has none.
    """
    factors = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    for _, data, offsets in text_slices(column):
        found, bounds = words(data, offsets)
        joined = np.zeros(max(0, len(found) - size + 1), dtype=np.uint64)
        for at, factor in enumerate(factors):
            joined += found[at:at + len(joined)] * factor
        joined = mix(joined)
        sets = []
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            if 0 < b - a < size:
                sets.append(mix((found[a:b] * factors[:b - a]).sum(keepdims=True) + np.uint64(b - a)))
            else:
                sets.append(np.unique(joined[a:max(a, b - size + 1)]))
        yield sets


def superminhash(sets: list[np.ndarray]) -> np.ndarray:
    """A signature of each set: in every slot the least rank and hash that a member has there."""
    members = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    place = mix(members ^ np.uint64(0x5851F42D4C957F2D))
    slot = (place % np.uint64(_SLOTS)).astype(np.int64)
    step = _STEPS[(place >> np.uint64(32)) % np.uint64(len(_STEPS))]
    signature = np.full(len(sets) * _SLOTS, np.iinfo(np.int64).max)
    for rank in range(_SLOTS):
        value = mix(members + np.uint64(rank * 0x9E3779B97F4A7C15 % 2 ** 64)) >> np.uint64(32)
        np.minimum.at(signature, owner * _SLOTS + slot, value.astype(np.int64) | rank << 32)
        if rank % 2 and rank < 16 or rank % 16 == 0:  # drop the members of settled sets
            settled = signature.reshape(-1, _SLOTS).max(axis=1) < (rank + 1) << 32
            going = ~settled[owner]
            members, owner, slot, step = members[going], owner[going], slot[going], step[going]
        if not len(members):
            break
        slot = (slot + step) % _SLOTS
    return signature.reshape(-1, _SLOTS)


def _bands(signature: np.ndarray) -> np.ndarray:
    parts = signature.reshape(-1, BANDS, BAND_ROWS).astype(np.uint64)
    factors = mix(np.arange(1, BAND_ROWS + 1, dtype=np.uint64)) | np.uint64(1)
    return mix((parts * factors).sum(axis=2) + np.arange(BANDS, dtype=np.uint64)).astype(np.int64)


def _small_set_keys(shingles: np.ndarray) -> np.ndarray:
    """Keys of a small set and of all sets that lack one of its shingles.

    Signatures of few shingles can miss a pair. These keys meet wherever one set has a shingle more.
    """
    if not 0 < len(shingles) < SMALL_SET:
        return np.zeros(0, np.int64)
    each = mix(shingles ^ np.uint64(0xD6E8FEB86659FD93))
    return mix(np.append(each.sum() - each, each.sum())).view(np.int64)


def _signatures(docs: DataFrame, size: int) -> DataFrame:
    """(doc_id, n_shingles, digest of the set, bands) of every document."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for sets in shingle_sets(batch.column("text"), size):
                bands = [np.concatenate([b, _small_set_keys(s)])
                         for b, s in zip(_bands(superminhash(sets)), sets, strict=True)]
                digests = [hashlib.blake2b(s, digest_size=16).digest() for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[at:at + len(sets)],
                     pa.array([len(s) for s in sets], pa.int64()), pa.array(digests, pa.binary()),
                     pa.array(bands, pa.list_(pa.int64()))],
                    names=["doc_id", "n_shingles", "digest", "bands"])
                at += len(sets)

    return docs.mapInArrow(sign, "doc_id long, n_shingles long, digest binary, bands array<long>")


def _sets(docs: DataFrame, size: int) -> DataFrame:
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for sets in shingle_sets(batch.column("text"), size):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[at:at + len(sets)],
                     pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))],
                    names=["id", "shingles"])
                at += len(sets)

    return docs.mapInArrow(build, "id long, shingles array<long>")


def _alike(one: Column, other: Column, percent: int) -> Column:
    """Whether two set sizes allow the similarity at all."""
    return F.least(one, other) * 100 >= F.greatest(one, other) * percent


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    left, right = sets.toDF("a", "left"), sets.toDF("b", "right")
    common = F.size(F.array_intersect("left", "right"))
    return (pairs.join(right, "b").join(left, "a")
            .withColumn("common", common)
            .where(F.col("common") * 100 >= (F.size("left") + F.size("right") - F.col("common")) * percent)
            .select("a", "b").checkpoint())


def _across_components(rows: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of ``rows`` (id, component) in different components that may be similar enough.

    With all shingles in one order, the rarest first, the first one that two sets share bounds what
    they can have in common: itself and what follows it in the shorter rest. Similar sets therefore
    meet early in that order, at shingles that few sets have.
    """
    shingles = sets.join(rows, "id").select(
        "id", "component", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    common = shingles.groupBy("shingle").agg(
        F.count("*").alias("times"), F.min("component").alias("x"), F.max("component").alias("y"))
    order = Window.partitionBy("id").orderBy("times", "shingle")
    early = (shingles.join(common, "shingle").withColumn("rest", F.col("n") - F.row_number().over(order) + 1)
             .where((F.col("rest") * 100 >= F.col("n") * percent) & (F.col("x") < F.col("y"))))
    one, other = (early.select("shingle", *(F.col(c).alias(f"{c}_{side}") for c in ("component", "n", "rest")),
                               F.col("id").alias(side)) for side in "ab")
    most = F.least("rest_a", "rest_b")
    return one.join(other, "shingle").where("component_a < component_b").where(
        most * 100 >= (F.expr("n_a + n_b") - most) * percent)


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    percent: int = PERCENT) -> DataFrame:
    """Group documents (doc_id, text) whose shingle sets are linked by ``percent`` similarity.

    Returns doc_id, n_shingles, component_id (the smallest doc_id reachable) and kept (whether
    that is the document itself) for every row. Words are what white space separates, A-Z in
    lower case. Documents without words and those with a NULL id are linked with nothing.
    Of an id given twice both rows are returned, each linked by its own text.

    Equal sets are grouped by digest, and one of each goes on. In each band bucket all members
    are compared with the first and the last one, not with each other. Where that leaves a bucket
    in several components, its members are compared across them by their rarest shingles. No
    bucket is capped.
    """
    checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    signed = _signatures(docs, shingle_words).checkpoint()
    linkable = signed.where("n_shingles > 0 and doc_id is not null")
    classes = linkable.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    firsts = (linkable.join(classes, "digest").where("doc_id = first_id")
              .select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("n"), "bands"))
    members = firsts.select("id", "n", F.explode("bands").alias("band"))
    buckets = (members.groupBy("band").agg(F.min("id").alias("low"), F.max("id").alias("high"))
               .where("low < high"))
    met = members.join(buckets, "band").checkpoint()
    sizes = met.select("id", "n").distinct()
    sets = _sets(docs.join(sizes.select(F.col("id").alias("doc_id")).distinct(), "doc_id"),
                 shingle_words).checkpoint()

    links = groups = None
    for center in ("low", "high", None):
        now = met if groups is None else met.join(groups, "id", "left").withColumn(
            "component", F.coalesce("component", "id"))
        if center:
            pairs = now.select(F.col(center).alias("a"), F.col("id").alias("b"), "n",
                               *([] if groups is None else ["component"])).where("a <> b").distinct()
            pairs = pairs.join(sizes.toDF("a", "size"), "a").where(_alike(F.col("n"), F.col("size"), percent))
            if groups is not None:
                pairs = (pairs.join(groups.toDF("a", "other"), "a", "left")
                         .where("component <> coalesce(other, a)"))
        else:
            mixed = now.groupBy("band").agg(F.min("component").alias("x"), F.max("component").alias("y"))
            left = now.join(mixed.where("x < y"), "band").select("id", "component").distinct().checkpoint()
            pairs = _across_components(left, sets, percent)
        found = _confirmed(pairs.select("a", "b").distinct(), sets, percent)
        links = found if links is None else links.union(found)
        groups = connected_components(links)

    joined = signed.join(classes, "digest", "left").join(
        groups.withColumnRenamed("id", "first_id"), "first_id", "left")
    linked = (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    component = F.when(linked, F.coalesce("component", "first_id")).otherwise(F.col("doc_id"))
    return joined.select("doc_id", "n_shingles", component.alias("component_id"),
                         F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))

"""Hard negatives for contrastive training, from exact inner products by table lookups.

Scores follow the method of the Four Russians. For every eight dimensions, an anchor's table holds
the sums of all 256 subsets of its components. A candidate is packed into bit planes: one byte says
which of eight components have a bit set, and picks the subset's sum. Doubling the total from plane
to plane and adding the lookups gives the full inner product.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DATA_BLOCK = 8192
ANCHOR_BLOCK = 256
_ROWS = 256  # candidates scored at once, so that sums stay in the processor's cache


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """Tables (groups of eight dimensions x 256 subsets x anchors) of whole-number vectors."""
    count, width = anchors.shape
    groups = -(-width // 8)
    parts = np.zeros((groups * 8, count), dtype=anchors.dtype)
    parts[:width] = anchors.T
    tables = np.zeros((groups, 256, count), dtype=anchors.dtype)
    for bit, part in enumerate(parts.reshape(groups, 8, count).swapaxes(0, 1)):
        tables[:, 1 << bit:2 << bit] = tables[:, :1 << bit] + part[:, None]
    return tables


def bit_planes(vectors: np.ndarray) -> np.ndarray:
    """Packed two's complement bits (planes x groups x vectors), the sign's plane first."""
    bits = int(np.abs(vectors).max(initial=0)).bit_length() + 1
    return np.stack([np.packbits((vectors >> bit & 1).astype(bool), axis=1, bitorder="little").T
                     for bit in reversed(range(bits))])


def inner_products(tables: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Inner products (vectors x anchors), from nothing but table lookups, doublings and sums."""
    scores = np.empty((planes.shape[2], tables.shape[2]), dtype=tables.dtype)
    for at in range(0, len(scores), _ROWS):
        total = scores[at:at + _ROWS]
        total[:] = 0
        for order, plane in enumerate(planes[:, :, at:at + _ROWS]):
            total += total
            for table, subsets in zip(tables, plane, strict=True):
                total += table.take(subsets, axis=0)
            if order == 0:  # the sign's plane counts negatively
                np.negative(total, out=total)
    return scores


def _first(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places (anchor, candidate) of each anchor's k highest allowed scores, ties to earlier candidates.

    Both arrays have a row per anchor.
    """
    count = scores.shape[1]
    keys = np.where(allowed, scores.astype(np.int64) * count - np.arange(count), np.iinfo(np.int64).min)
    if count > k:
        best = np.argpartition(keys, count - k, axis=1)[:, count - k:]
    else:
        best = np.broadcast_to(np.arange(count), keys.shape)
    anchor, place = np.nonzero(np.take_along_axis(allowed, best, 1))
    return anchor, best[anchor, place]


def _unpack(rows: pa.ListScalar) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.StructArray]:
    """Ids, labels and vectors of a block, by id, each id once; and the block's other columns."""
    rows = rows.values
    ids = rows.field("vec_id").to_numpy()
    _, once = np.unique(ids, return_index=True)
    vectors = rows.field("vector").flatten().to_numpy().astype(np.int64).reshape(len(ids), -1)
    return ids[once], rows.field("label").to_numpy()[once], vectors[once], rows.take(pa.array(once))


def _blocks(rows: DataFrame, count: int, name: str) -> DataFrame:
    """Deal rows to ``count`` blocks by id. Of rows that share an id the least comes first."""
    block = F.pmod(F.xxhash64("vec_id"), F.lit(count)).alias(name)
    return rows.groupBy(F.size("vector").alias("width"), block).agg(
        F.sort_array(F.collect_list(F.struct(*rows.columns))).alias(f"{name}_rows"))


def _scored(anchors: DataFrame, data: DataFrame, counts: tuple[int, int], schema: str,
            choose: Callable[..., Iterator[dict]]) -> DataFrame:
    """What ``choose`` takes from the scores of each block of anchors against each block of data."""
    anchor_blocks, data_blocks = counts
    everywhere = _blocks(anchors, anchor_blocks, "anchors").withColumn(
        "data", F.explode(F.sequence(F.lit(0), F.lit(data_blocks - 1)).cast("array<long>")))
    pairs = data.join(everywhere, ["width", "data"]).select("data_rows", "anchors_rows")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, asked in zip(batch.column("data_rows"), batch.column("anchors_rows"), strict=True):
                ids, labels, vectors, _ = _unpack(block)
                anchor_ids, anchor_labels, questions, more = _unpack(asked)
                most = np.abs(questions).sum(axis=1).max() * max(1, np.abs(vectors).max(initial=0))
                tables = subset_sums(questions.astype(np.int32 if 4 * most < 1 << 31 else np.int64))
                scores = np.ascontiguousarray(inner_products(tables, bit_planes(vectors)).T)
                same = anchor_labels[:, None] == labels
                other = anchor_ids[:, None] != ids
                for found in choose(anchor_ids, ids, scores, same, other, more):
                    yield pa.RecordBatch.from_pydict(found)

    return pairs.mapInArrow(score, schema)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                        least: int = 30, most: int = 90) -> DataFrame:
    """Find negatives that score nearly as high as an anchor's positives, but not too high.

    ``vectors`` has vec_id, label and vector (an array of whole numbers as doubles, below 2**31).
    An anchor's positives are the ``positives`` other rows of its label with the highest inner
    products. For each of them, its negatives are the ``negatives`` highest rows of other labels
    whose scores are ``least`` to ``most`` percent of the positive's. Ties go to smaller ids.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score.
    Rows take no part if their id, label or vector is NULL or a component is NULL or not finite.
    Rows that share a vec_id count once, with the least label and vector. Only vectors of one length
    are compared, and other columns are left out. Anchors without positives or negatives give no rows.
    """
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    usable = vectors.where("vec_id is not null and label is not null").where(
        F.col("vector").isNotNull() & (F.size("vector") > 0) & sound).select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<double>"),
        is_anchor.alias("is_anchor"))
    rows, asked = usable.agg(F.count("*"), F.count_if("is_anchor")).first()
    counts = max(1, math.ceil(asked / ANCHOR_BLOCK)), max(1, math.ceil(rows / DATA_BLOCK))
    data = _blocks(usable.drop("is_anchor"), counts[1], "data")
    anchors = usable.where("is_anchor").drop("is_anchor")

    def likest(anchor_ids, ids, scores, same, other, _):
        anchor, place = _first(scores, same & other, positives)
        yield {"anchor_id": anchor_ids[anchor], "positive_id": ids[place],
               "positive_score": scores[anchor, place].astype(np.int64)}

    def in_range(anchor_ids, ids, scores, same, other, more):
        wanted = more.field("wanted")
        lengths = np.diff(wanted.offsets.to_numpy())
        places = np.arange(len(lengths))
        wanted = wanted.flatten()
        positive_ids, positive_scores = (wanted.field(c).to_numpy() for c in ("positive_id", "positive_score"))
        firsts = np.cumsum(lengths) - lengths
        hundred = scores.astype(np.int64) * 100
        for turn in range(lengths.max(initial=0)):
            asking = places[lengths > turn]
            at = firsts[asking] + turn
            bound = positive_scores[at][:, None]
            allowed = ~same[asking] & (hundred[asking] >= least * bound) & (hundred[asking] <= most * bound)
            anchor, place = _first(scores[asking], allowed, negatives)
            yield {"anchor_id": anchor_ids[asking][anchor], "positive_id": positive_ids[at][anchor],
                   "negative_id": ids[place], "positive_score": positive_scores[at][anchor],
                   "negative_score": scores[asking][anchor, place].astype(np.int64)}

    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    found = (_scored(anchors, data, counts, "anchor_id long, positive_id long, positive_score long", likest)
             .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= positives)
             .groupBy(F.col("anchor_id").alias("vec_id"))
             .agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("wanted")))
    hardest = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (_scored(anchors.join(found, "vec_id"), data, counts,
                    "anchor_id long, positive_id long, negative_id long, positive_score long, "
                    "negative_score long", in_range)
            .withColumn("rank", F.row_number().over(hardest)).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))

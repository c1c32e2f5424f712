"""Bounded samples of labelled rows, on which the driver fits a small model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SHARES = 1_000_000


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int,
                    characters: int) -> DataFrame:
    """About ``rows`` documents (text, label) that ``labels`` marks 0 or 1, at most twice as many.

    The choice depends on the hash of doc_id alone, so a rerun takes the same rows. Texts over
    ``characters`` are not used for fitting, which bounds the sample in bytes as well.
    """
    marked = (labels.where(F.col(label).isin(0, 1))
              .select("doc_id", F.col(label).cast("int").alias("label")))
    share = _SHARES * rows / max(marked.count(), 1)
    chosen = marked.where(F.pmod(F.xxhash64("doc_id"), F.lit(_SHARES)) < share).limit(2 * rows)
    texts = docs.where(F.coalesce(F.length("text"), F.lit(0)) <= characters)
    return texts.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        F.coalesce("text", F.lit("")).alias("text"), "label").limit(2 * rows)

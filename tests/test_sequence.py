"""The chunked per-group sequence equals the plain per-group window, whatever the chunking."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from arrearspark.operators.sequence import sequence_within_group
from compare import assert_same_rows


def rows_with_hot_key(n: int = 900, seed: int = 7):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        # A third of the rows belong to one account; some keys are NULL; some rows repeat.
        key = 1 if i % 3 == 0 else (None if i % 50 == 1 else rnd.randint(2, 40))
        out.append((key, rnd.randint(1, 12), float(rnd.choice([0, 0, 0, 3, 10, 45]))))
        if i % 97 == 0:
            out.append(out[-1])
    return out


@pytest.mark.parametrize("chunk_rows", [5, 11, 12, 13, 64, 100_000])
def test_chunked_sequence_matches_window(spark, chunk_rows):
    df = spark.createDataFrame(rows_with_hot_key(), "g long, k long, v double").repartition(5)
    order = [F.col("k").asc_nulls_first(), F.col("v").asc_nulls_first()]
    ours = sequence_within_group(df, "g", order, "v", windows=(3, 6, 12),
                                 chunk_rows=chunk_rows).select(
        "g", "k", "v", "seq", "reverse_seq", "rolling_3", "rolling_6", "rolling_12")
    w = Window.partitionBy("g").orderBy(*order)
    plain = df.select("*", F.row_number().over(w).alias("seq"),
                      F.count(F.lit(1)).over(Window.partitionBy("g")).alias("n"))
    wf = Window.partitionBy("g").orderBy("seq")
    plain = plain.select(
        "g", "k", "v", F.col("seq").cast("int").alias("seq"),
        (F.col("n") - F.col("seq") + 1).cast("int").alias("reverse_seq"),
        *[F.avg("v").over(wf.rowsBetween(-(n - 1), 0)).alias(f"rolling_{n}") for n in (3, 6, 12)])
    assert_same_rows(ours.toPandas(), plain.toPandas(), label=f"chunk={chunk_rows}")


def test_hot_group_spreads_over_chunks(spark):
    df = spark.createDataFrame([(1, i, float(i % 4)) for i in range(300)], "g long, k long, v double")
    out = sequence_within_group(df, "g", [F.col("k").asc()], "v", chunk_rows=50)
    seqs = sorted(r["seq"] for r in out.select("seq").collect())
    assert seqs == list(range(1, 301))

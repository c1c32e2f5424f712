"""Exact train/test splits: stratified random and time-ordered.

``sampleBy`` and ``randomSplit`` only approximate the requested sizes. Here
the rows are given a global order (a seeded hash for the random split, time
for the time split) with the distributed rank, and the cut is placed at the
exact row counts. Only one row per class reaches the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ranking import stored, with_row_index

SEED = 42
TEST_FRACTION = 0.2
TIME_COLUMNS = ["snapshot_month", "snapshot_date", "as_of_date", "as_of_month", "month_index"]


def class_test_quotas(class_rows: dict[int, int], test_fraction: float = TEST_FRACTION
                      ) -> dict[int, int]:
    """Test rows per class: proportional shares of ceil(f n), largest remainder first."""
    n = sum(class_rows.values())
    t = math.ceil(test_fraction * n)
    exact = {c: t * k / n for c, k in class_rows.items()}
    quotas = {c: math.floor(v) for c, v in exact.items()}
    left = t - sum(quotas.values())
    for c in sorted(exact, key=lambda c: (-(exact[c] - quotas[c]), c))[:left]:
        quotas[c] += 1
    return quotas


def _row_hash(df: DataFrame, seed: int, id_column: str) -> F.Column:
    """A seeded hash of each row's id, or of the whole row where there is none.

    Features are sums and means whose last digits depend on the order of addition, so a hash of
    them would move rows from side to side between runs.
    """
    columns = [id_column] if id_column in df.columns else df.columns
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in columns])


def stratified_split(df: DataFrame, label: str = "label", seed: int = SEED,
                     test_fraction: float = TEST_FRACTION,
                     id_column: str = "sk_id_curr") -> DataFrame:
    """Add ``side``: a seeded uniform choice of test rows in each class.

    Class c gets its proportional share of ``ceil(test_fraction * n)`` test
    rows (largest remainder). When a class has fewer than two rows, the test
    rows are chosen from all rows regardless of label.
    """
    # Rows of the same id are told apart by a hash of all they hold, and copies of a row by their place.
    keys = {"_split_key": _row_hash(df, seed, id_column), "_split_rest": F.xxhash64(*df.columns),
            "_split_place": F.monotonically_increasing_id()}
    keyed = stored(df.withColumns(keys))
    counts = {r[label]: r["n"] for r in keyed.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(counts.values())
    if n == 0:
        return df.withColumn("side", F.lit(None).cast("string"))
    stratify = len(counts) > 1 and min(counts.values()) >= 2
    # Only the keys are sorted. The last test row of each class, or of all rows, marks the cut.
    if stratify:
        quotas = class_test_quotas(counts, test_fraction)
        last, before = {}, 0
        for c in sorted(counts, key=lambda v: (v is not None, v)):
            if quotas[c]:
                last[before + quotas[c]] = F.col(label) == c
            before += counts[c]
        order = [F.col(label).asc_nulls_first()]
    else:
        last, order = {math.ceil(test_fraction * n): F.lit(True)}, []
    ranked = with_row_index(keyed.select(label, *keys), [*order, *[F.col(k).asc() for k in keys]], "_split_rank")
    in_test = F.lit(False)
    for row in ranked.where(F.col("_split_rank").isin(list(last))).collect():
        cut = F.struct(*[F.lit(row[k]).cast("long").alias(k) for k in keys])
        in_test = in_test | (last[row["_split_rank"]] & (F.struct(*keys) <= cut))
    return keyed.withColumn("side", F.when(in_test, F.lit("test")).otherwise(F.lit("train"))).drop(*keys)


def time_column(df: DataFrame) -> str | None:
    return next((c for c in TIME_COLUMNS if c in df.columns), None)


def time_split(df: DataFrame, time_col: str, label: str = "label",
               id_column: str = "sk_id_curr", train_fraction: float = 0.8) -> DataFrame:
    """Add ``side``: the earliest ``max(1, floor(0.8 n))`` rows train, the rest test.

    If either side holds a single label value the split is not usable and
    every row gets ``side`` NULL.
    """
    order = [F.col(time_col).asc_nulls_first(), F.col(id_column).asc_nulls_first()] + [
        F.col(c).asc_nulls_first() for c in df.columns if c not in (time_col, id_column)]
    ranked = with_row_index(df, order, "_time_rank", total_col="_time_rows")
    cut = F.greatest(F.lit(1), F.floor(F.col("_time_rows") * train_fraction))
    sided = ranked.withColumn("side", F.when(F.col("_time_rank") <= cut, F.lit("train"))
                              .otherwise(F.lit("test")))
    # Distinct labels per side: two rows reach the driver.
    kinds = {r["side"]: r["k"] for r in sided.groupBy("side").agg(
        F.count_distinct(label).alias("k")).collect()}
    usable = kinds.get("train", 0) >= 2 and kinds.get("test", 0) >= 2
    out = sided.withColumn("side", F.col("side") if usable else F.lit(None).cast("string"))
    return out.drop("_time_rank", "_time_rows")

"""Per-feature imputation and standardisation statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# percentile_approx accuracy: rank error at most 1/accuracy of the rows.
MEDIAN_ACCURACY = 10_000


def feature_statistics(df: DataFrame, features: list[str]) -> DataFrame:
    """One row per feature: 1-based position, median, mean and population deviation.

    A single aggregation computes all of them (sketch-based medians, exact
    moments) and the one result row is turned into one row per feature.
    """
    aggs = []
    for i, c in enumerate(features):
        aggs += [F.percentile_approx(F.col(c), 0.5, MEDIAN_ACCURACY).alias(f"m{i}"),
                 F.avg(c).alias(f"a{i}"), F.stddev_pop(c).alias(f"s{i}")]
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("feature"), F.lit(i + 1).alias("position"),
                              F.col(f"m{i}").cast("double").alias("median"),
                              F.col(f"a{i}").cast("double").alias("mean"),
                              F.col(f"s{i}").cast("double").alias("std"))
                     for i, c in enumerate(features)])
    return wide.select(F.explode(rows).alias("r")).select("r.*")

"""Are the accounts to be scored like those that the model learned from?"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.ranking import STRETCHES, running_sums
from ..session import checkpoint_dir


def _present(name: str) -> Column:
    """The value as double; NaN and infinities are missing, like NULL."""
    value = F.col(name).cast("double")
    return F.when(F.abs(value) < float("inf"), value)


def _value_counts(rows: DataFrame, features: Sequence[str], side: str) -> DataFrame:
    values = rows.select([_present(name).alias(name) for name in features])
    return (values.unpivot([], list(features), "feature", "value")
            .select("feature", "value", *[F.lit(int(side == each)).alias(each) for each in ("decided", "open")]))


def feature_drift(decided: DataFrame, waiting: DataFrame, features: Sequence[str],
                  stretches: int = STRETCHES) -> DataFrame:
    """One row per feature: share of missing values and mean on both sides, and the largest shift.

    The shift is the largest difference between the two cumulative distributions (the two-sample
    Kolmogorov-Smirnov statistic), from exact counts of every value. Figures that need a side
    without values are NULL.
    """
    spark = decided.sparkSession
    checkpoint_dir(spark)
    sides = ("decided", "open")
    counts = (_value_counts(decided, features, "decided").unionByName(_value_counts(waiting, features, "open"))
              .groupBy("feature", "value").agg(*[F.sum(side).alias(side) for side in sides]).checkpoint())
    present = F.col("value").isNotNull()
    summary = counts.groupBy("feature").agg(
        *[F.try_divide(F.sum(F.when(present, 0).otherwise(F.col(side))), F.sum(side)).alias(f"{side}_missing_share")
          for side in sides],
        *[F.try_divide(F.sum(F.col("value") * F.col(side)), F.sum(F.when(present, F.col(side)))).alias(f"{side}_mean")
          for side in sides],
        *[F.sum(F.when(present, F.col(side))).alias(f"{side}_values") for side in sides])
    reached = (running_sums(counts.where(present), "value", sides, "feature", stretches)
               .join(F.broadcast(summary), "feature"))
    share = {side: F.try_divide(f"{side}_so_far", f"{side}_values") for side in sides}
    shifts = reached.groupBy("feature").agg(F.max(F.abs(share["decided"] - share["open"])).alias("shift"))
    names = spark.createDataFrame([(name,) for name in features], "feature string")
    return names.join(summary, "feature", "left").join(shifts, "feature", "left").select(
        "feature", "decided_missing_share", "open_missing_share", "decided_mean", "open_mean", "shift")

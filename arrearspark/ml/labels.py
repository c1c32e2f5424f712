"""Fallback label from the rule-based propensity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ranking import with_row_index


def exact_median(df: DataFrame, column: str) -> float | None:
    """Exact median of a column (NULLs skipped), via the distributed rank.

    The values are ranked once, with a hash of the row behind them so that a frequent value is
    spread over tasks; only the one or two middle rows reach the driver.
    """
    values = df.select(
        F.col(column).cast("double").alias("_v"), F.xxhash64(*df.columns).alias("_h")).filter(F.col("_v").isNotNull())
    ranked = with_row_index(values, [F.col("_v").asc(), F.col("_h").asc()], "_r", total_col="_n")
    n_expr = F.col("_n")
    lo = F.floor((n_expr + 1) / 2)
    hi = F.floor(n_expr / 2) + 1
    mid = ranked.filter((F.col("_r") == lo) | (F.col("_r") == hi)).agg(F.avg("_v")).first()
    return None if mid is None else mid[0]


def at_or_above(column: str, median: float | None) -> F.Column:
    """1 where ``column`` is at or above ``median``, else 0 (NULL gives 0)."""
    cond = F.col(column) >= F.lit(median) if median is not None else F.lit(False)
    return F.when(cond, F.lit(1)).otherwise(F.lit(0)).cast("int")


def median_label(df: DataFrame, column: str = "recovery_propensity",
                 id_column: str = "sk_id_curr") -> DataFrame:
    """``label`` = 1 where ``column`` is at or above its exact median, else 0 (NULL gives 0)."""
    return df.select(id_column, column, at_or_above(column, exact_median(df, column)).alias("label"))

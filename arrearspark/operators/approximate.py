"""Sketch-based summaries of collection events.

Distinct accounts use HyperLogLog++ and delay quantiles use the
Greenwald-Khanna sketch behind ``percentile_approx``; both merge partial
sketches across partitions, so no group's rows are gathered in one place.
The heaviest late payers are counted exactly with a map-side combined
aggregation and a top-k that keeps k rows per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most 1/accuracy of the group's rows.
QUANTILE_ACCURACY = 10_000


def approx_distinct_accounts_by_bucket(events: DataFrame) -> DataFrame:
    """Estimated distinct non-NULL accounts per lateness bucket."""
    return events.groupBy("collection_age_bucket").agg(
        F.approx_count_distinct("sk_id_curr", DISTINCT_RSD).cast("double").alias("approx_accounts"))


def approx_delay_quantiles(events: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of days late per bucket of late rows."""
    late = events.filter(F.col("late_days") > 0)
    q = F.percentile_approx("late_days", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = late.groupBy("collection_age_bucket").agg(
        F.count(F.lit(1)).alias("rows"), q.alias("_q"))
    return agg.select("collection_age_bucket", "rows",
                      F.col("_q")[0].cast("double").alias("p50"),
                      F.col("_q")[1].cast("double").alias("p90"),
                      F.col("_q")[2].cast("double").alias("p99"))


def approx_top_late_accounts(events: DataFrame, k: int = 20) -> DataFrame:
    """The k accounts with the most late payment rows, ranked."""
    late = events.filter((F.col("collection_event_flag") == 1) & F.col("sk_id_curr").isNotNull())
    counts = late.groupBy("sk_id_curr").agg(F.count(F.lit(1)).cast("double").alias("approx_late_rows"))
    order = [F.col("approx_late_rows").desc(), F.col("sk_id_curr").asc()]
    head = counts.orderBy(*order).limit(k)
    # At most k rows remain, so numbering them in one task is bounded.
    return head.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                       "sk_id_curr", "approx_late_rows").orderBy("rank")

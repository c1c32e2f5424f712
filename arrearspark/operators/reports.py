"""Queue KPIs, cohort and channel summaries, queue heads and score distributions.

Each summary is one grouped aggregation over the queue; the groups are a
handful of band combinations, so the partial aggregation leaves almost
nothing to shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _recoverable() -> F.Column:
    return F.col("proxy_recovery_label") == 1


def vw_kpi_summary(contact_priority: DataFrame) -> DataFrame:
    """Queue KPIs by risk band, aging bucket, queue band and channel."""
    ev = F.col("expected_recovery_value_proxy")
    return contact_priority.groupBy(
        "risk_band", "aging_bucket", "queue_band", "channel_recommendation").agg(
        F.count(F.lit(1)).alias("account_count"),
        F.sum(ev).alias("expected_recovery_value"),
        F.avg("recovery_propensity_baseline").alias("avg_recovery_propensity"),
        F.avg("priority_score_baseline").alias("avg_priority_score"),
        F.count_if(_recoverable()).alias("recoverable_account_count"),
        F.coalesce(F.sum(F.when(_recoverable(), ev)), F.lit(0.0)).alias("recoverable_value"),
    )


def vw_recovery_cohort_summary(contact_priority: DataFrame) -> DataFrame:
    """Queue outcomes by age band, income band, contract type, risk band and aging bucket."""
    return contact_priority.groupBy(
        "customer_age_band", "customer_income_band", "loan_contract_type", "risk_band",
        "aging_bucket").agg(
        F.count(F.lit(1)).alias("account_count"),
        F.avg("recovery_propensity_baseline").alias("avg_recovery_propensity"),
        F.avg("priority_score_baseline").alias("avg_priority_score"),
        F.sum("expected_recovery_value_proxy").alias("expected_recovery_value"),
        F.count_if(_recoverable()).alias("recovered_accounts"),
    )


def vw_channel_summary(contact_priority: DataFrame) -> DataFrame:
    """Queue load per recommended channel and queue band."""
    return contact_priority.groupBy("channel_recommendation", "queue_band").agg(
        F.count(F.lit(1)).alias("account_count"),
        F.sum("expected_recovery_value_proxy").alias("expected_recovery_value"),
        F.avg("recovery_propensity_baseline").alias("avg_recovery_propensity"),
        F.avg("priority_score_baseline").alias("avg_priority_score"),
    )


def top_decile_queue(scored_accounts: DataFrame) -> DataFrame:
    """All accounts in the first decile of the model-based queue."""
    return scored_accounts.filter(F.col("priority_decile") == 1).orderBy("priority_rank")


def aging_distribution(delinquency_aging: DataFrame) -> DataFrame:
    """Accounts, balances and mean propensity per aging bucket, with each bucket's share."""
    per_bucket = delinquency_aging.groupBy("aging_bucket_rank", "aging_bucket_label").agg(
        F.count(F.lit(1)).alias("account_count"),
        F.sum("outstanding_balance_proxy").alias("outstanding_balance"),
        F.avg("recovery_propensity_baseline").alias("avg_recovery_propensity"),
    )
    # At most five buckets: the whole-table total runs over a handful of rows.
    total = F.sum("account_count").over(Window.partitionBy())
    return per_bucket.select(
        "aging_bucket_rank", "aging_bucket_label", "account_count", "outstanding_balance",
        "avg_recovery_propensity",
        (F.col("account_count").cast("double") / total).alias("share"),
    )


def _bins(spark: SparkSession, bins: int) -> DataFrame:
    rows = [(b, (b - 1) / bins, b / bins) for b in range(1, bins + 1)]
    schema = T.StructType([T.StructField("score_bin", T.IntegerType()),
                           T.StructField("bin_low", T.DoubleType()),
                           T.StructField("bin_high", T.DoubleType())])
    return spark.createDataFrame(rows, schema)


def score_distribution(scored_with_labels: DataFrame, bins: int = 10) -> DataFrame:
    """Histogram of model scores in equal-width bins over [0, 1], with positive counts.

    Rows are counted per bin with a grouped aggregation; the fixed list of
    bins is then joined so empty bins show with a count of 0.
    """
    score = F.col("model_score")
    b = F.least(F.floor(score * bins) + 1, F.lit(bins)).cast("int")
    counts = scored_with_labels.groupBy(b.alias("score_bin")).agg(
        F.count(F.lit(1)).alias("account_count"),
        F.count_if(F.col("proxy_recovery_label") == 1).alias("positive_count"),
        F.avg(score).alias("avg_model_score"),
    )
    grid = _bins(scored_with_labels.sparkSession, bins)
    out = grid.join(F.broadcast(counts), "score_bin", "left")
    return out.select(
        "score_bin", "bin_low", "bin_high",
        F.coalesce(F.col("account_count"), F.lit(0)).cast("long").alias("account_count"),
        F.coalesce(F.col("positive_count"), F.lit(0)).cast("long").alias("positive_count"),
        "avg_model_score",
    )


def pair_by_rank(left: DataFrame, right: DataFrame, key: str = "sk_id_curr") -> DataFrame:
    """Join two per-account tables; repeated accounts pair up in rank order.

    Each side numbers its copies of an account by ``priority_rank``; the join
    is on (account, copy number), so repeats never multiply.
    """
    w = Window.partitionBy(key).orderBy("priority_rank")
    lhs = left.withColumn("_copy", F.row_number().over(w))
    rhs = right.withColumn("_copy", F.row_number().over(w))
    return lhs.join(rhs, [key, "_copy"], "inner").drop("_copy")


def compare_scores(contact_priority: DataFrame, scored_accounts: DataFrame) -> DataFrame:
    """Rule-based against model-based queue per baseline risk band."""
    base = contact_priority.select(
        "sk_id_curr", "priority_rank", "risk_band", "recovery_propensity_baseline",
        (F.col("priority_decile") == 1).alias("_base_top"))
    model = scored_accounts.select(
        "sk_id_curr", "priority_rank", "model_score",
        (F.col("priority_decile") == 1).alias("_model_top"))
    paired = pair_by_rank(base, model)
    return paired.groupBy("risk_band").agg(
        F.count(F.lit(1)).alias("account_count"),
        F.avg("recovery_propensity_baseline").alias("avg_baseline_propensity"),
        F.avg("model_score").alias("avg_model_score"),
        F.count_if(F.col("_base_top")).alias("baseline_top_decile"),
        F.count_if(F.col("_model_top")).alias("model_top_decile"),
        F.count_if(F.col("_base_top") & F.col("_model_top")).alias("both_top_decile"),
    )


# Column of the work queue -> its name in a comparison, where the run's name goes before it.
_COMPARED = {"proxy_recovery_label": "label", "monthly_recent_3_stress_rate": "stress_rate",
             "recovery_propensity_baseline": "propensity", "priority_score_baseline": "score",
             "priority_rank": "rank", "priority_decile": "decile"}


def compare_queues(default: DataFrame, option: DataFrame) -> DataFrame:
    """Two work queues over the same accounts side by side, and how far each row moves.

    An application sent twice has several rows in each queue; they pair in rank order.
    """
    def renamed(queue: DataFrame, run: str) -> DataFrame:
        return queue.select("sk_id_curr", "priority_rank",
                            *[F.col(c).alias(f"{run}_{name}") for c, name in _COMPARED.items()])

    both = pair_by_rank(renamed(default, "default"), renamed(option, "option"))
    return both.select("sk_id_curr", *[f"{run}_{name}" for name in _COMPARED.values() for run in ("default", "option")],
                       (F.col("default_rank") - F.col("option_rank")).alias("rank_change"))


__all__ = [
    "vw_kpi_summary", "vw_recovery_cohort_summary", "vw_channel_summary", "top_decile_queue",
    "aging_distribution", "score_distribution", "compare_scores",
    "compare_queues",
]

"""Rule-based recovery propensity, segmentation and the ranked work queue."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import first_match, zero_if_null
from ..functions.ranking import ntile_decile, with_row_index


@dataclass(frozen=True)
class Policy:
    """Thresholds and values of the collection rules. Defaults are the house rules."""

    # Proxy recovery label: two ways to count as recovered.
    label_late_share_1: float = 0.10
    label_max_delay_1: float = 30.0
    label_recent_delay_1: float = 5.0
    label_late_share_2: float = 0.25
    label_max_delay_2: float = 60.0
    label_recent_delay_2: float = 10.0
    # Baseline propensity per rule, first match wins.
    propensity_never_late: float = 0.84
    propensity_light: float = 0.76
    propensity_short: float = 0.62
    propensity_medium: float = 0.42
    propensity_other: float = 0.18
    # Priority boost: delay days per unit of boost.
    delay_scale_days: float = 90.0


DEFAULT_POLICY = Policy()


def _inputs() -> dict[str, Column]:
    return {
        "late": F.col("installment_late_count"),
        "lr": F.col("installment_late_ratio"),
        "mx": F.col("installment_max_delay_days"),
        "br": zero_if_null("bureau_overdue_ratio"),
        "st": zero_if_null("monthly_recent_3_stress_rate"),
    }


def baseline_propensity_column(policy: Policy = DEFAULT_POLICY) -> Column:
    """Rule-based probability of recovery from lateness, bureau overdue share and stress."""
    v = _inputs()
    late, lr, mx, br, st = v["late"], v["lr"], v["mx"], v["br"], v["st"]
    return first_match([
        (late == 0, policy.propensity_never_late),
        ((lr <= 0.10) & (br <= 0.10) & (st <= 0.25), policy.propensity_light),
        ((mx <= 30) & (st <= 0.40), policy.propensity_short),
        ((mx <= 60) | (br <= 0.25), policy.propensity_medium),
    ], policy.propensity_other).cast("double")


def outstanding_balance_column() -> Column:
    """Instalment gap total when positive, else the loan amount, else 0."""
    gap = zero_if_null("installment_outstanding_balance_proxy")
    return F.when(gap > 0, F.col("installment_outstanding_balance_proxy")).otherwise(
        zero_if_null("loan_amount")).cast("double")


def segment_columns(policy: Policy = DEFAULT_POLICY) -> dict[str, Column]:
    """Aging bucket, risk band, channel, queue band and severity band rules."""
    v = _inputs()
    late, lr, mx, br = v["late"], v["lr"], v["mx"], v["br"]
    return {
        "aging_bucket": first_match([(mx == 0, "0_current"), (mx <= 30, "1_0_30"),
                                     (mx <= 60, "2_31_60"), (mx <= 90, "3_61_90")], "4_90_plus"),
        "risk_band": first_match([(late == 0, "low risk"),
                                  ((lr <= 0.10) & (br <= 0.10), "watchlist"),
                                  ((mx <= 60) | (br <= 0.25), "high risk")], "critical risk"),
        "channel_recommendation": first_match([(late == 0, "email"), (lr <= 0.10, "sms"),
                                               (mx <= 60, "call"), (mx <= 90, "field_visit")],
                                              "legal"),
        "queue_band": first_match([(late == 0, "monitor"), (mx <= 30, "frontline"),
                                   (mx <= 60, "priority"), (mx <= 90, "urgent")], "critical"),
        "severity_band": first_match([(late == 0, "green"), (mx <= 30, "amber"),
                                      (mx <= 60, "orange")], "red"),
    }


def baseline_propensity(features: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per featured account: rule-based propensity and the balance used to value it."""
    return features.select(
        "sk_id_curr",
        baseline_propensity_column(policy).alias("recovery_propensity_baseline"),
        outstanding_balance_column().alias("outstanding_balance_proxy"),
    )


def segment_accounts(features: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per featured account: aging bucket, risk band, channel, queue band, severity band."""
    seg = segment_columns(policy)
    return features.select("sk_id_curr", *[seg[k].alias(k) for k in (
        "aging_bucket", "risk_band", "channel_recommendation", "queue_band", "severity_band")])


def mart_delinquency_aging(features: DataFrame) -> DataFrame:
    """Per featured account: aging label and rank with delay, lateness, balance, propensity."""
    late = F.col("installment_late_count")
    mx = F.col("installment_max_delay_days")
    label = first_match([(late == 0, "current"), (mx <= 30, "0_30"), (mx <= 60, "31_60"),
                         (mx <= 90, "61_90")], "90_plus")
    rank = first_match([(late == 0, 1), (mx <= 30, 2), (mx <= 60, 3), (mx <= 90, 4)], 5)
    return features.select(
        "sk_id_curr", "installment_max_delay_days", "installment_late_count",
        "installment_late_ratio", "aging_bucket", "severity_band", "outstanding_balance_proxy",
        "recovery_propensity_baseline", label.alias("aging_bucket_label"),
        rank.cast("int").alias("aging_bucket_rank"),
    )


def expected_value_column(value: Column | str = "outstanding_balance_proxy",
                          propensity: Column | str = "recovery_propensity_baseline") -> Column:
    v = F.col(value) if isinstance(value, str) else value
    p = F.col(propensity) if isinstance(propensity, str) else propensity
    return (v * p).cast("double")


def priority_score_column(expected_value: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """Expected value boosted by delay and by recent monthly stress, left to right."""
    mx = zero_if_null("installment_max_delay_days")
    st = zero_if_null("monthly_recent_3_stress_rate")
    return expected_value * (F.lit(1.0) + mx / F.lit(policy.delay_scale_days)) * (F.lit(1.0) + st)


def mart_recovery_score(features: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per featured account: expected recovery value and baseline priority score."""
    ev = expected_value_column()
    return features.select(
        "sk_id_curr",
        F.col("recovery_propensity_baseline").alias("recovery_propensity"),
        ev.alias("expected_recovery_value_proxy"),
        priority_score_column(ev, policy).alias("priority_score_baseline"),
        "risk_band", "aging_bucket", "queue_band", "channel_recommendation",
    )


NEXT_BEST_ACTION = [
    ("critical risk", "legal_escalation"),
    ("high risk", "field_visit"),
    ("watchlist", "sms_follow_up"),
]
DEFAULT_ACTION = "call_follow_up"

CONTACT_PRIORITY_COLUMNS = [
    "sk_id_curr", "priority_rank", "priority_decile", "proxy_recovery_label",
    "recovery_propensity_baseline", "expected_recovery_value_proxy", "priority_score_baseline",
    "risk_band", "queue_band", "channel_recommendation", "aging_bucket", "severity_band",
    "installment_max_delay_days", "installment_late_count",
    "installment_outstanding_balance_proxy", "monthly_recent_3_stress_rate",
    "monthly_recent_6_stress_rate", "monthly_recent_12_stress_rate", "monthly_stress_trend",
    "bureau_overdue_ratio", "previous_approval_ratio", "customer_age_band",
    "customer_income_band", "loan_contract_type", "loan_amount", "loan_annuity_amount",
    "next_best_action",
]


# After the scores and the account id, these columns make the queue order total,
# so an account whose application was sent twice ranks the same way every run.
QUEUE_TIE_BREAKERS = [
    "proxy_recovery_label", "recovery_propensity_baseline", "risk_band", "queue_band",
    "channel_recommendation", "aging_bucket", "severity_band", "installment_late_count",
    "installment_outstanding_balance_proxy", "monthly_recent_3_stress_rate",
    "monthly_recent_6_stress_rate", "monthly_recent_12_stress_rate", "monthly_stress_trend",
    "bureau_overdue_ratio", "previous_approval_ratio", "customer_age_band",
    "customer_income_band", "loan_contract_type", "loan_amount", "loan_annuity_amount",
]


def rank_queue(df: DataFrame, keys: list[Column], rank_col: str = "priority_rank",
               total_col: str = "_queue_rows",
               tie_breakers: list[str] | None = None) -> DataFrame:
    """Global 1..n rank by ``keys`` (descending scores), ties broken by account id.

    ``tie_breakers`` are further ascending columns that make the order total.
    """
    extra = [F.col(c).asc_nulls_first() for c in (tie_breakers or []) if c in df.columns]
    order = [*keys, F.col("sk_id_curr").asc_nulls_first(), *extra]
    return with_row_index(df, order, rank_col, total_col=total_col)


def contact_values(features: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Features plus expected value, baseline priority and next best action, unranked.

    The queue summaries read this directly: they need no rank, so they skip
    the global sort.
    """
    ev = expected_value_column()
    action = first_match([(F.col("risk_band") == band, act) for band, act in NEXT_BEST_ACTION],
                         DEFAULT_ACTION)
    return features.select(
        *features.columns,
        ev.alias("expected_recovery_value_proxy"),
        priority_score_column(ev, policy).alias("priority_score_baseline"),
        action.alias("next_best_action"),
    )


def _unranked_queue(features: DataFrame, policy: Policy) -> DataFrame:
    """The queue's columns but its rank and decile, so that no others are sorted with them."""
    keep = [c for c in CONTACT_PRIORITY_COLUMNS if c not in ("priority_rank", "priority_decile")]
    return contact_values(features, policy).select(*keep)


def _queue_order() -> list[Column]:
    return [F.col("priority_score_baseline").desc_nulls_last(),
            F.col("expected_recovery_value_proxy").desc_nulls_last(),
            F.col("installment_max_delay_days").desc_nulls_last()]


def mart_contact_priority(features: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The ranked work queue: global priority rank, NTILE decile, values, bands, next action."""
    ranked = rank_queue(_unranked_queue(features, policy), _queue_order(),
                        tie_breakers=QUEUE_TIE_BREAKERS)
    ranked = ranked.withColumn("priority_decile",
                               ntile_decile(F.col("priority_rank"), F.col("_queue_rows")))
    return ranked.select(*CONTACT_PRIORITY_COLUMNS)


def top_queue(features: DataFrame, k: int = 20, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The first ``k`` rows of the ranked work queue, in rank order.

    Each task keeps its own first k rows, so the queue is neither sorted nor stored; the decile
    takes a count of the featured accounts.
    """
    order = [*_queue_order(), F.col("sk_id_curr").asc_nulls_first(),
             *(F.col(c).asc_nulls_first() for c in QUEUE_TIE_BREAKERS)]
    head = _unranked_queue(features, policy).orderBy(*order).limit(k)
    # At most k rows: numbering them in one task is bounded by k.
    ranked = head.withColumn("priority_rank", F.row_number().over(Window.orderBy(*order)).cast("long"))
    return ranked.withColumn(
        "priority_decile", ntile_decile(F.col("priority_rank"), F.lit(features.count()))
    ).select(*CONTACT_PRIORITY_COLUMNS).orderBy("priority_rank")


def contact_first_slice(installment_behavior: DataFrame, recovery_labels: DataFrame,
                        loan: DataFrame, k: int = 20, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The ``k`` highest-priority late accounts from payments and applications alone.

    Bureau and monthly features are absent, so their ratios count as 0 in the
    rules. ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by
    a merge of at most k rows per partition, so no full sort is needed.
    """
    labelled = installment_behavior.join(
        recovery_labels.select("sk_id_curr", "proxy_recovery_label"), "sk_id_curr", "inner")
    feats = labelled.join(loan.select("sk_id_curr", "loan_amount"), "sk_id_curr", "inner").filter(
        F.col("proxy_recovery_label").isNotNull())
    feats = feats.withColumn("bureau_overdue_ratio", F.lit(None).cast("double")).withColumn(
        "monthly_recent_3_stress_rate", F.lit(None).cast("double"))
    feats = feats.select(
        "sk_id_curr", "installment_max_delay_days", "installment_late_count",
        "installment_late_ratio", "installment_outstanding_balance_proxy", "loan_amount",
        "bureau_overdue_ratio", "monthly_recent_3_stress_rate",
        baseline_propensity_column(policy).alias("recovery_propensity_baseline"),
        outstanding_balance_column().alias("outstanding_balance_proxy"))
    ev = expected_value_column()
    valued = feats.select("*", ev.alias("expected_recovery_value_proxy"),
                          priority_score_column(ev, policy).alias("priority_score_baseline"))
    order = [F.col("priority_score_baseline").desc_nulls_last(),
             F.col("expected_recovery_value_proxy").desc_nulls_last(),
             F.col("installment_max_delay_days").desc_nulls_last(),
             F.col("sk_id_curr").asc_nulls_first()]
    head = valued.orderBy(*order).limit(k)
    # At most k rows: numbering them in one task is bounded by k.
    ranked = head.withColumn("priority_rank", F.row_number().over(Window.orderBy(*order)).cast("long"))
    return ranked.select("priority_rank", "sk_id_curr", "recovery_propensity_baseline",
                         "expected_recovery_value_proxy", "priority_score_baseline",
                         "installment_max_delay_days").orderBy("priority_rank")

"""Per-account feature marts, recovery labels and the model feature table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import first_match, flag
from .facts import installment_order, payment_measures
from .rules import (
    DEFAULT_POLICY, Policy, baseline_propensity_column, outstanding_balance_column,
    segment_columns)


def _share(part: Column, whole: Column) -> Column:
    return (part.cast("double") / whole.cast("double"))


RECENT_ROWS = 12


def _latest_payments(measures: DataFrame, chronological: bool) -> DataFrame:
    """Per account, the latest row's values and the mean delays of its last 3, 6 and 12 rows.

    Spark keeps each task's last rows of an account before the shuffle, so a large account
    sends few rows.
    """
    newest = Window.partitionBy("sk_id_curr").orderBy(
        *[key.desc_nulls_last() for key in installment_order(chronological)])
    back = F.col("_back")
    last = measures.withColumn("_back", F.row_number().over(newest)).filter(back <= RECENT_ROWS)
    return last.groupBy("sk_id_curr").agg(
        F.max(F.when(back == 1, F.col("payment_ratio"))).alias("_latest_payment_ratio"),
        F.max(F.when(back == 1, F.col("late_days"))).alias("_latest_late_days"),
        *[F.avg(F.when(back <= n, F.col("late_days"))).alias(f"_recent_{n}_delay") for n in (3, 6, 12)])


def mart_installment_behavior(installments_payments: DataFrame, chronological: bool = False) -> DataFrame:
    """Per account: lateness counts and shares, delays, payment totals, latest-row values.

    Counts and sums are a plain aggregation of the payment rows; only the last rows of each
    account are ordered, by instalment number or, if ``chronological``, by due day.
    """
    f = payment_measures(installments_payments)
    totals = f.groupBy("sk_id_curr").agg(
        F.count(F.lit(1)).alias("installment_count"),
        F.count_if(F.col("late_days") > 0).alias("installment_late_count"),
        F.count_if(F.col("late_days") == 0).alias("installment_on_time_count"),
        F.max("late_days").alias("installment_max_delay_days"),
        F.avg("late_days").alias("installment_avg_delay_days"),
        F.avg("payment_ratio").alias("installment_avg_payment_ratio"),
        F.sum("payment_ratio").alias("installment_sum_payment_ratio"),
        F.sum("amt_instalment").alias("installment_total_instalment_amount"),
        F.sum("amt_payment").alias("installment_total_payment_amount"),
        F.sum("payment_gap").alias("installment_payment_gap_total"),
    )
    # One row of totals and one of latest values per account, NULL accounts included: grouping them
    # once more pairs them where a join would lose the NULLs.
    both = totals.unionByName(_latest_payments(f, chronological), allowMissingColumns=True)
    agg = both.groupBy("sk_id_curr").agg(*[F.max(c).alias(c) for c in both.columns if c != "sk_id_curr"])
    n = F.col("installment_count")
    return agg.select(
        "sk_id_curr", "installment_count", "installment_late_count",
        _share(F.col("installment_late_count"), n).alias("installment_late_ratio"),
        "installment_max_delay_days", "installment_avg_delay_days",
        "installment_on_time_count",
        _share(F.col("installment_on_time_count"), n).alias("installment_on_time_ratio"),
        "installment_avg_payment_ratio", "installment_sum_payment_ratio",
        "installment_total_instalment_amount", "installment_total_payment_amount",
        "installment_payment_gap_total",
        F.col("installment_payment_gap_total").alias("installment_outstanding_balance_proxy"),
        F.col("_latest_payment_ratio").alias("installment_latest_payment_ratio"),
        F.col("_latest_late_days").alias("installment_latest_late_days"),
        F.col("_recent_3_delay").alias("installment_recent_3_delay_avg"),
        F.col("_recent_6_delay").alias("installment_recent_6_delay_avg"),
        F.col("_recent_12_delay").alias("installment_recent_12_delay_avg"),
        (F.col("_recent_3_delay") - F.col("_recent_12_delay")
         ).alias("installment_delay_trend"),
        (F.col("_latest_payment_ratio") - F.col("installment_avg_payment_ratio")
         ).alias("installment_payment_ratio_trend"),
    )


def mart_bureau_history(fact_bureau_snapshot_df: DataFrame) -> DataFrame:
    """Per account: bureau exposure, overdue share and days, sums, debt ratio, stress."""
    b = fact_bureau_snapshot_df
    agg = b.groupBy("sk_id_curr").agg(
        F.count(F.lit(1)).alias("bureau_account_count"),
        F.count_if(F.col("credit_active") == "Active").alias("bureau_active_count"),
        F.count_if(F.col("credit_active") == "Closed").alias("bureau_closed_count"),
        F.sum("bureau_overdue_flag").cast("long").alias("bureau_overdue_count"),
        F.max("credit_day_overdue").alias("bureau_max_overdue_days"),
        F.avg("credit_day_overdue").alias("bureau_avg_overdue_days"),
        F.sum("amt_credit_sum").alias("bureau_total_credit_sum"),
        F.sum("amt_credit_sum_debt").alias("bureau_total_debt_sum"),
        F.sum("amt_credit_sum_overdue").alias("bureau_total_overdue_sum"),
        F.sum("amt_credit_sum_limit").alias("bureau_total_limit_sum"),
        F.avg("debt_to_credit_ratio").alias("bureau_avg_debt_to_credit_ratio"),
        F.sum("bureau_balance_month_count").cast("long").alias("bureau_balance_month_count"),
        F.sum("bureau_balance_stress_months").cast("long").alias("bureau_balance_stress_months"),
        F.max("latest_bureau_month").alias("bureau_latest_month_index"),
        # Credit types are a small domain: a per-account set needs one shuffle,
        # where a distinct count would add a second one keyed by type.
        F.size(F.collect_set("credit_type")).alias("bureau_type_count"),
    )
    months = F.col("bureau_balance_month_count")
    return agg.select(
        "sk_id_curr", "bureau_account_count", "bureau_active_count", "bureau_closed_count",
        "bureau_overdue_count",
        _share(F.col("bureau_overdue_count"), F.col("bureau_account_count")
               ).alias("bureau_overdue_ratio"),
        "bureau_max_overdue_days", "bureau_avg_overdue_days", "bureau_total_credit_sum",
        "bureau_total_debt_sum", "bureau_total_overdue_sum", "bureau_total_limit_sum",
        "bureau_avg_debt_to_credit_ratio", "bureau_balance_month_count",
        "bureau_balance_stress_months",
        F.when(months > 0, _share(F.col("bureau_balance_stress_months"), months))
         .otherwise(F.lit(0.0)).alias("bureau_balance_stress_ratio"),
        F.col("bureau_latest_month_index").cast("long").alias("bureau_latest_month_index"),
        F.col("bureau_type_count").cast("long").alias("bureau_type_count"),
    )


def mart_previous_application_summary(fact_previous_loan_df: DataFrame) -> DataFrame:
    """Per account: earlier applications, approval and refusal shares, ratios, recency, diversity.

    The three distinct counts use ``size(collect_set(...))``; each set is a
    small domain of category labels, and a single aggregation avoids the
    row expansion that several ``count(DISTINCT ...)`` would cause.
    """
    p = fact_previous_loan_df
    agg = p.groupBy("sk_id_curr").agg(
        F.count(F.lit(1)).alias("previous_application_count"),
        F.sum("approved_flag").cast("long").alias("previous_approved_count"),
        F.sum("refused_flag").cast("long").alias("previous_refused_count"),
        F.avg("credit_to_application_ratio").alias("previous_avg_credit_to_application_ratio"),
        F.avg("annuity_to_credit_ratio").alias("previous_avg_annuity_to_credit_ratio"),
        F.avg("down_payment_to_application_ratio").alias("previous_avg_down_payment_ratio"),
        F.min("decision_recency_days").alias("previous_recent_decision_days"),
        F.avg("decision_recency_days").alias("previous_avg_decision_days"),
        F.max("decision_recency_days").alias("_max_recency"),
        F.size(F.collect_set("name_cash_loan_purpose")).alias("previous_purpose_count"),
        F.size(F.collect_set("name_contract_type")).alias("previous_contract_type_count"),
        F.size(F.collect_set("name_client_type")).alias("previous_client_type_count"),
    )
    n = F.col("previous_application_count")
    return agg.select(
        "sk_id_curr", "previous_application_count", "previous_approved_count",
        "previous_refused_count",
        _share(F.col("previous_approved_count"), n).alias("previous_approval_ratio"),
        _share(F.col("previous_refused_count"), n).alias("previous_refusal_ratio"),
        "previous_avg_credit_to_application_ratio", "previous_avg_annuity_to_credit_ratio",
        "previous_avg_down_payment_ratio", "previous_recent_decision_days",
        "previous_avg_decision_days",
        (F.col("_max_recency") - F.col("previous_recent_decision_days")
         ).alias("previous_decision_spread_days"),
        *[F.col(c).cast("long").alias(c) for c in (
            "previous_purpose_count", "previous_contract_type_count",
            "previous_client_type_count")],
    )


def _rated_months(monthly_snapshot: DataFrame, newest_first: bool, tasks: int | None) -> DataFrame:
    """Monthly rows with the trailing stressed-month shares over 3, 6 and 12 rows.

    By default the months are sorted by index ascending (index = months ago);
    ``newest_first`` sorts them descending. An account has one row per month
    present, so its window holds at most a few hundred rows. The accounts are dealt among
    ``tasks`` tasks.
    """
    if tasks:
        monthly_snapshot = monthly_snapshot.repartition(tasks, "sk_id_curr")
    stressed = F.when(F.col("stress_flag_count") > 0, 1.0).otherwise(0.0)
    idx = F.col("snapshot_month_index")
    w = Window.partitionBy("sk_id_curr").orderBy(idx.desc() if newest_first else idx.asc())
    return monthly_snapshot.select(
        "*", *[F.avg(stressed).over(w.rowsBetween(-(n - 1), 0)).alias(f"_rate_{n}")
               for n in (3, 6, 12)])


def _rate_columns(newest_first: bool) -> list[Column]:
    """Rates read at the window's last row: the largest index, or the smallest when newest."""
    # One row per month index, so the row at the end index is unique; scalar
    # min_by/max_by keep the aggregation hash-based.
    pick = F.min_by if newest_first else F.max_by
    return [pick(f"_rate_{n}", "snapshot_month_index").alias(f"_r{n}") for n in (3, 6, 12)]


def _rates_out() -> list[Column]:
    return [F.col("_r3").alias("monthly_recent_3_stress_rate"),
            F.col("_r6").alias("monthly_recent_6_stress_rate"),
            F.col("_r12").alias("monthly_recent_12_stress_rate"),
            (F.col("_r3") - F.col("_r12")).alias("monthly_stress_trend")]


def monthly_stress_rates(monthly_snapshot: DataFrame, newest_first: bool = False,
                         tasks: int | None = None) -> DataFrame:
    """Per account: the rolling stressed-month shares read at one end of its months.

    By default the rate is read at the largest index, the account's oldest
    months; ``newest_first=True`` reads it at the smallest index instead,
    covering that month and the next older ones.
    """
    rated = _rated_months(monthly_snapshot, newest_first, tasks)
    rates = rated.groupBy("sk_id_curr").agg(*_rate_columns(newest_first))
    return rates.select("sk_id_curr", *_rates_out())


def mart_monthly_behavior(monthly_snapshot: DataFrame, newest_first: bool = False,
                          tasks: int | None = None) -> DataFrame:
    """Per account: month count, stress and overdue events, balances, payments, rates.

    Totals and rates come from one aggregation over the windowed rows, so the
    monthly snapshot is read once and shuffled once (the grouping reuses the
    window's partitioning).
    """
    rated = _rated_months(monthly_snapshot, newest_first, tasks)
    agg = rated.groupBy("sk_id_curr").agg(
        F.count(F.lit(1)).alias("monthly_snapshot_count"),
        F.sum("stress_flag_count").cast("long").alias("monthly_stress_events"),
        F.sum("overdue_flag_count").cast("long").alias("monthly_overdue_events"),
        F.avg("balance_amount_avg").alias("monthly_avg_balance"),
        F.sum("payment_amount_sum").alias("monthly_total_payment"),
        F.sum("future_installment_count_sum").alias("monthly_total_future_installment_count"),
        F.max("snapshot_month_index").alias("monthly_latest_snapshot_month_index"),
        F.max("source_diversity_count").alias("monthly_source_diversity_max"),
        *_rate_columns(newest_first),
    )
    return agg.select(
        "sk_id_curr", "monthly_snapshot_count", "monthly_stress_events",
        "monthly_overdue_events", "monthly_avg_balance", "monthly_total_payment",
        "monthly_total_future_installment_count", "monthly_latest_snapshot_month_index",
        "monthly_source_diversity_max", *_rates_out(),
        _share(F.col("monthly_overdue_events"), F.col("monthly_snapshot_count")
               ).alias("monthly_overdue_ratio"),
    )


def label_columns(policy: Policy = DEFAULT_POLICY) -> list[Column]:
    """Collections scope, proxy recovery label, delinquency bucket and reason of an account's payments."""
    late = F.col("installment_late_count")
    lr = F.col("installment_late_ratio")
    mx = F.col("installment_max_delay_days")
    r3 = F.coalesce(F.col("installment_recent_3_delay_avg"), F.lit(0.0))
    r6 = F.coalesce(F.col("installment_recent_6_delay_avg"), F.lit(0.0))
    pol = policy
    label = (F.when(late == 0, F.lit(None).cast("int"))
             .when((lr <= pol.label_late_share_1) & (mx <= pol.label_max_delay_1)
                   & (r3 <= pol.label_recent_delay_1), F.lit(1))
             .when((lr <= pol.label_late_share_2) & (mx <= pol.label_max_delay_2)
                   & (r6 <= pol.label_recent_delay_2), F.lit(1))
             .otherwise(F.lit(0)))
    return [
        flag(late > 0).alias("collections_scope_flag"),
        label.cast("int").alias("proxy_recovery_label"),
        first_match([(late == 0, "not_in_collections_scope"), (mx <= 30, "short_delinquency"),
                      (mx <= 60, "medium_delinquency"), (mx <= 90, "severe_delinquency")],
                     "critical_delinquency").alias("delinquency_age_bucket"),
        first_match([(late == 0, "good_standing"),
                     ((lr <= pol.label_late_share_1) & (mx <= pol.label_max_delay_1),
                      "likely_recovered"),
                     ((lr <= pol.label_late_share_2) & (mx <= pol.label_max_delay_2),
                      "partially_recovered")], "not_recovered").alias("recovery_label_reason"),
    ]


def mart_recovery_labels(installment_behavior: DataFrame,
                         policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per account: collections scope, proxy recovery label, delinquency bucket and reason."""
    return installment_behavior.select("sk_id_curr", *label_columns(policy))


CUSTOMER_FEATURES = [
    "customer_age_years", "customer_age_band", "customer_income_total", "customer_income_band",
    "customer_employment_years", "customer_employment_band", "customer_gender_band",
    "customer_children_count", "customer_family_members_count", "customer_education_type",
    "customer_family_status", "customer_housing_type", "customer_own_car_flag",
    "customer_own_realty_flag", "customer_region_rating_client", "customer_income_type",
]
LOAN_FEATURES = [
    "loan_contract_type", "loan_amount", "loan_annuity_amount", "loan_goods_price",
    "loan_credit_to_income_ratio", "loan_annuity_to_income_ratio", "loan_goods_to_credit_ratio",
    "loan_name_type_suite", "loan_income_type", "loan_education_type", "loan_family_status",
    "loan_housing_type", "loan_organization_type", "loan_weekday_appr_process_start",
    "loan_hour_appr_process_start", "loan_occupation_type", "loan_children_count",
    "loan_family_members_count", "loan_region_rating_client",
]


def mart_model_features(customer: DataFrame, loan: DataFrame, installment: DataFrame,
                        bureau: DataFrame, previous: DataFrame, monthly: DataFrame,
                        labels: DataFrame | None = None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The account feature table: dimensions joined to every mart, labelled accounts only.

    Customer rows join loan rows of the same account (an application sent
    twice yields every pairing), then each per-account mart joins on the
    account. All joins share one key, so each input is shuffled once and the
    joins run in one stage. Rule scores and segments are added at the end.
    Without ``labels``, they are taken from the rows of ``installment``, which are then computed once.
    """
    if labels is None:
        labels = mart_recovery_labels(installment, policy)
        marts = [installment.select("*", *label_columns(policy)), bureau, previous, monthly]
    else:
        marts = [installment, bureau, previous, monthly, labels]
    out = customer.join(loan, "sk_id_curr", "inner")
    for m in marts:
        out = out.join(m, "sk_id_curr", "left")
    out = out.filter(F.col("proxy_recovery_label").isNotNull())
    mart_cols = [c for m in (installment, bureau, previous, monthly, labels) for c in m.columns
                 if c != "sk_id_curr"]
    seg = segment_columns(policy)
    return out.select(
        "sk_id_curr", *CUSTOMER_FEATURES, *LOAN_FEATURES, *mart_cols,
        baseline_propensity_column(policy).alias("recovery_propensity_baseline"),
        seg["aging_bucket"].alias("aging_bucket"),
        seg["risk_band"].alias("risk_band"),
        seg["channel_recommendation"].alias("channel_recommendation"),
        seg["queue_band"].alias("queue_band"),
        outstanding_balance_column().alias("outstanding_balance_proxy"),
        seg["severity_band"].alias("severity_band"),
    )

"""Fact tables: payments, collection events, earlier loans, bureau and monthly feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import first_match, flag, ratio
from .sequence import sequence_within_group

INSTALLMENT_COLUMNS = [
    "sk_id_curr", "sk_id_prev", "num_instalment_version", "num_instalment_number",
    "days_instalment", "days_entry_payment", "amt_instalment", "amt_payment",
]

# Bureau monthly statuses: delay bands count as stress, closed/unknown/no delay as stable.
STRESS_STATUSES = ["1", "2", "3", "4", "5"]
STABLE_STATUSES = ["C", "X", "0"]


def _paid_day() -> Column:
    return F.coalesce(F.col("days_entry_payment"), F.col("days_instalment"))


def installment_order(chronological: bool) -> list[Column]:
    """The sort keys of an account's payment rows, all ascending with NULLs first."""
    paid = _paid_day()
    if chronological:
        keys = [F.col("days_instalment"), paid, F.col("num_instalment_number")]
    else:
        keys = [F.col("num_instalment_number"), F.col("days_instalment"), paid]
    keys += [F.col(c) for c in ("sk_id_prev", "num_instalment_version", "amt_instalment",
                                "amt_payment", "days_entry_payment")]
    return keys


def payment_measures(installments_payments: DataFrame) -> DataFrame:
    """Payment rows with their days late, paid ratio and shortfall."""
    late = _paid_day() - F.col("days_instalment")
    gap = F.col("amt_instalment") - F.col("amt_payment")
    return installments_payments.select(
        *INSTALLMENT_COLUMNS,
        F.when(late > 0, late).otherwise(F.lit(0.0)).cast("double").alias("late_days"),
        ratio("amt_payment", "amt_instalment").alias("payment_ratio"),
        F.when(gap > 0, gap).otherwise(F.lit(0.0)).cast("double").alias("payment_gap"),
    )


def fact_installment(installments_payments: DataFrame, chronological: bool = False) -> DataFrame:
    """One row per payment row: sequence in its account, lateness, ratio, gap, rolling delays.

    By default an account's rows are sequenced by instalment number, then due
    day and paid day, across all of its loans. ``chronological=True`` orders
    by due day first instead.
    """
    order = [key.asc_nulls_first() for key in installment_order(chronological)]
    seq = sequence_within_group(
        payment_measures(installments_payments), "sk_id_curr", order, "late_days",
        windows=(3, 6, 12), seq_col="installment_seq", reverse_col="reverse_installment_seq",
        mean_cols=["rolling_3_delay", "rolling_6_delay", "rolling_12_delay"])
    return seq.select(*INSTALLMENT_COLUMNS, "installment_seq", "late_days", "payment_ratio",
                      "payment_gap", "rolling_3_delay", "rolling_6_delay", "rolling_12_delay",
                      "reverse_installment_seq")


def _lateness() -> list[Column]:
    late = F.col("late_days")
    return [
        flag(late > 0).alias("collection_event_flag"),
        first_match([(late == 0, "current"), (late <= 30, "0_30"), (late <= 60, "31_60"),
                     (late <= 90, "61_90")], "90_plus").alias("collection_age_bucket"),
    ]


def payment_lateness(installments_payments: DataFrame) -> DataFrame:
    """Account, days late, late flag and bucket per payment row, for summaries that need no order."""
    return payment_measures(installments_payments).select("sk_id_curr", "late_days", *_lateness())


def fact_collection_event(fact_installment_df: DataFrame) -> DataFrame:
    """Per payment row, a late flag and a lateness bucket; on-time rows stay."""
    return fact_installment_df.select(
        "sk_id_curr", "sk_id_prev",
        F.col("installment_seq").alias("event_sequence"),
        "late_days", "payment_ratio", "payment_gap", *_lateness(),
    )


PREVIOUS_COLUMNS = [
    "sk_id_curr", "sk_id_prev", "name_contract_type", "name_contract_status",
    "name_cash_loan_purpose", "name_payment_type", "name_client_type", "name_portfolio",
    "name_product_type", "name_goods_category", "name_yield_group", "product_combination",
    "amt_application", "amt_credit", "amt_down_payment", "amt_annuity", "cnt_payment",
    "days_decision", "days_first_drawing", "days_first_due", "days_last_due_1st_version",
    "days_last_due", "days_termination",
]


def fact_previous_loan(previous_application: DataFrame) -> DataFrame:
    """Per earlier application: approval and refusal flags, three ratios, recency."""
    status = F.col("name_contract_status")
    return previous_application.select(
        *PREVIOUS_COLUMNS,
        flag(status == "Approved").alias("approved_flag"),
        flag(status == "Refused").alias("refused_flag"),
        ratio("amt_credit", "amt_application").alias("credit_to_application_ratio"),
        ratio("amt_annuity", "amt_credit").alias("annuity_to_credit_ratio"),
        ratio("amt_down_payment", "amt_application").alias("down_payment_to_application_ratio"),
        F.abs(F.col("days_decision")).cast("long").alias("decision_recency_days"),
    )


BUREAU_COLUMNS = [
    "sk_id_curr", "sk_id_bureau", "credit_active", "credit_currency", "credit_type",
    "days_credit", "credit_day_overdue", "days_credit_enddate", "days_enddate_fact",
    "days_credit_update", "amt_credit_max_overdue", "cnt_credit_prolong", "amt_credit_sum",
    "amt_credit_sum_debt", "amt_credit_sum_limit", "amt_credit_sum_overdue", "amt_annuity",
]


def bureau_month_history(bureau_balance: DataFrame) -> DataFrame:
    """Per bureau record: month count, stress and stable months, latest and earliest month."""
    status = F.col("status")
    return (bureau_balance
            .filter(F.col("sk_id_bureau").isNotNull())
            .groupBy("sk_id_bureau")
            .agg(F.count(F.lit(1)).alias("bureau_balance_month_count"),
                 F.count_if(status.isin(STRESS_STATUSES)).alias("bureau_balance_stress_months"),
                 F.count_if(status.isin(STABLE_STATUSES)).alias("bureau_balance_stable_months"),
                 F.max("months_balance").alias("latest_bureau_month"),
                 F.min("months_balance").alias("earliest_bureau_month")))


def fact_bureau_snapshot(bureau: DataFrame, bureau_balance: DataFrame) -> DataFrame:
    """Per bureau record: its monthly history summarised, debt ratio and overdue flag.

    The history is aggregated before the join, so the join is one-to-one per record.
    """
    history = bureau_month_history(bureau_balance)
    joined = bureau.select(*BUREAU_COLUMNS).join(history, "sk_id_bureau", "left")
    zero = F.lit(0).cast("long")
    return joined.select(
        *BUREAU_COLUMNS,
        *[F.coalesce(F.col(c).cast("long"), zero).alias(c) for c in (
            "bureau_balance_month_count", "bureau_balance_stress_months",
            "bureau_balance_stable_months", "latest_bureau_month", "earliest_bureau_month")],
        ratio("amt_credit_sum_debt", "amt_credit_sum").alias("debt_to_credit_ratio"),
        flag(F.col("credit_day_overdue") > 0).alias("bureau_overdue_flag"),
    )


def monthly_feed_rows(bureau: DataFrame, bureau_balance: DataFrame,
                      previous_application: DataFrame, pos_cash_balance: DataFrame,
                      credit_card_balance: DataFrame, tasks: int | None = None) -> DataFrame:
    """The three monthly feeds conformed to one shape, one row per feed row and parent.

    Each feed takes its account from its parent table, so orphan rows drop out
    and a repeated parent repeats the row. Both sides of a join are dealt among ``tasks`` tasks:
    joined in parts of equal bytes, well compressed rows would fill the memory of a task.
    """
    zero = F.lit(0.0)

    def dealt(table: DataFrame, key: str) -> DataFrame:
        return table.repartition(tasks, key) if tasks else table

    bureau_parent = dealt(bureau.select("sk_id_bureau", F.col("sk_id_curr").alias("_acct")), "sk_id_bureau")
    loan_parent = dealt(previous_application.select("sk_id_prev", F.col("sk_id_curr").alias("_acct")), "sk_id_prev")

    def dpd_stress() -> Column:
        return (F.coalesce(F.col("sk_dpd"), F.lit(0)) > 0) | (
            F.coalesce(F.col("sk_dpd_def"), F.lit(0)) > 0)

    def dpd_sum() -> Column:
        return (F.coalesce(F.col("sk_dpd").cast("double"), zero)
                + F.coalesce(F.col("sk_dpd_def").cast("double"), zero))

    bureau_feed = dealt(bureau_balance, "sk_id_bureau").join(bureau_parent, "sk_id_bureau", "inner").select(
        F.col("_acct").alias("sk_id_curr"), F.col("months_balance"), F.lit(1).alias("feed"),
        F.col("status").isin(STRESS_STATUSES).alias("stress"),
        zero.alias("balance"), zero.alias("payment"), zero.alias("future"), zero.alias("dpd"))
    pos_feed = dealt(pos_cash_balance.drop("sk_id_curr"), "sk_id_prev").join(loan_parent, "sk_id_prev", "inner").select(
        F.col("_acct").alias("sk_id_curr"), F.col("months_balance"), F.lit(2).alias("feed"),
        dpd_stress().alias("stress"),
        F.coalesce(F.col("cnt_instalment_future"), zero).alias("balance"), zero.alias("payment"),
        F.coalesce(F.col("cnt_instalment_future"), zero).alias("future"), dpd_sum().alias("dpd"))
    card_feed = dealt(credit_card_balance.drop("sk_id_curr"), "sk_id_prev").join(loan_parent, "sk_id_prev", "inner").select(
        F.col("_acct").alias("sk_id_curr"), F.col("months_balance"), F.lit(3).alias("feed"),
        dpd_stress().alias("stress"),
        F.coalesce(F.col("amt_balance"), zero).alias("balance"),
        F.coalesce(F.col("amt_payment_total_current"), zero).alias("payment"),
        F.coalesce(F.col("cnt_instalment_mature_cum"), zero).alias("future"),
        dpd_sum().alias("dpd"))
    return bureau_feed.unionByName(pos_feed).unionByName(card_feed)


def fact_account_monthly_snapshot(bureau: DataFrame, bureau_balance: DataFrame,
                                  previous_application: DataFrame, pos_cash_balance: DataFrame,
                                  credit_card_balance: DataFrame, tasks: int | None = None) -> DataFrame:
    """Per account and month index: events, feed diversity, stress, balances, payments, dpd.

    Nearly every row is a group of its own, so the rows are dealt among ``tasks`` tasks before they are
    grouped: grouping each file split first would hold all its rows.
    """
    feeds = monthly_feed_rows(bureau, bureau_balance, previous_application, pos_cash_balance,
                              credit_card_balance, tasks)
    feeds = feeds.withColumn("snapshot_month_index", F.abs(F.col("months_balance")).cast("long")).drop("months_balance")
    if tasks:
        feeds = feeds.repartition(tasks, "sk_id_curr", "snapshot_month_index")
    stressed = F.count_if(F.col("stress"))
    # Distinct feeds as a sum of per-feed presence flags: no distinct aggregation needed.
    diversity = sum(F.max(F.when(F.col("feed") == k, 1).otherwise(0)) for k in (1, 2, 3))
    return (feeds.groupBy("sk_id_curr", "snapshot_month_index")
            .agg(F.count(F.lit(1)).alias("snapshot_event_count"),
                 diversity.cast("long").alias("source_diversity_count"),
                 stressed.alias("stress_flag_count"),
                 stressed.alias("overdue_flag_count"),
                 F.sum("balance").alias("balance_amount_sum"),
                 F.avg("balance").alias("balance_amount_avg"),
                 F.sum("payment").alias("payment_amount_sum"),
                 F.avg("payment").alias("payment_amount_avg"),
                 F.sum("future").alias("future_installment_count_sum"),
                 F.avg("dpd").alias("dpd_amount_avg"),
                 F.max("dpd").alias("dpd_amount_max")))

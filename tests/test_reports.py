"""Summaries and queue reports over a few made-up rows, computed by hand; and limits of the dimensions."""

from __future__ import annotations

import pytest

from arrearspark.operators import reports, rules
from arrearspark.plans.relations import RelationGraph
from builders import application, staging

QUEUE = ("sk_id_curr long, priority_rank long, priority_decile int, proxy_recovery_label int, "
         "recovery_propensity_baseline double, expected_recovery_value_proxy double, priority_score_baseline double, "
         "monthly_recent_3_stress_rate double, risk_band string, queue_band string, channel_recommendation string, "
         "aging_bucket string, customer_age_band string, customer_income_band string, loan_contract_type string")


@pytest.fixture(scope="module")
def queue(spark):
    bands = ("high risk", "urgent", "call", "3", "30_39", "low", "Cash")
    return spark.createDataFrame([
        (1, 1, 1, 1, 0.4, 100.0, 200.0, 0.5, *bands),
        (1, 3, 5, 0, 0.2, 50.0, 60.0, 0.5, *bands),
        (2, 2, 1, 0, 0.8, 80.0, 90.0, None, "watchlist", "urgent", "sms", "1", None, "low", "Cash")], QUEUE)


def test_summaries(queue):
    kpi = {r.risk_band: r for r in reports.vw_kpi_summary(queue).collect()}
    high = kpi["high risk"]
    assert (high.account_count, high.expected_recovery_value, high.recoverable_value) == (2, 150, 100)
    assert (high.avg_recovery_propensity, high.avg_priority_score) == (pytest.approx(0.3), 130)
    assert (kpi["watchlist"].recoverable_account_count, kpi["watchlist"].recoverable_value) == (0, 0)
    cohorts = {r.customer_age_band: r for r in reports.vw_recovery_cohort_summary(queue).collect()}
    assert (cohorts["30_39"].account_count, cohorts["30_39"].recovered_accounts) == (2, 1)
    assert cohorts[None].expected_recovery_value == 80
    channels = {(r.channel_recommendation, r.queue_band): r for r in reports.vw_channel_summary(queue).collect()}
    assert channels["call", "urgent"].account_count == 2 and channels["sms", "urgent"].avg_priority_score == 90


def test_queue_comparisons(spark, queue):
    model = spark.createDataFrame([(1, 3, 5, 0.1), (1, 2, 1, 0.3), (2, 1, 1, 0.9)],
                                  "sk_id_curr long, priority_rank long, priority_decile int, model_score double")
    bands = {r.risk_band: r for r in reports.compare_scores(queue, model).collect()}
    assert (bands["high risk"].account_count, bands["high risk"].avg_model_score) == (2, pytest.approx(0.2))
    assert (bands["high risk"].baseline_top_decile, bands["high risk"].both_top_decile) == (1, 1)
    assert [r.priority_rank for r in reports.top_decile_queue(model).collect()] == [1, 2]
    option = queue.replace({1: 2, 2: 1}, subset=["priority_rank"])
    moved = {r.default_rank: (r.sk_id_curr, r.option_rank, r.rank_change)
             for r in reports.compare_queues(queue, option).collect()}
    assert moved == {1: (1, 2, -1), 2: (2, 1, 1), 3: (1, 3, 0)}


def test_aging_distribution_and_recovery_score(spark):
    aged = spark.createDataFrame([(2, "0_30", 10.0, 0.5), (2, "0_30", None, 0.7), (5, "90_plus", 1.0, 0.1)],
                                 "aging_bucket_rank int, aging_bucket_label string, outstanding_balance_proxy double, "
                                 "recovery_propensity_baseline double")
    buckets = {r.aging_bucket_rank: r for r in reports.aging_distribution(aged).collect()}
    assert (buckets[2].account_count, buckets[2].outstanding_balance) == (2, 10)
    assert (buckets[2].avg_recovery_propensity, buckets[5].share) == (pytest.approx(0.6), pytest.approx(1 / 3))
    featured = spark.createDataFrame(
        [(1, 0.5, 100.0, 45.0, 0.2, "a", "b", "c", "d")],
        "sk_id_curr long, recovery_propensity_baseline double, outstanding_balance_proxy double, "
        "installment_max_delay_days double, monthly_recent_3_stress_rate double, risk_band string, "
        "aging_bucket string, queue_band string, channel_recommendation string")
    score = rules.mart_recovery_score(featured).first()
    assert (score.expected_recovery_value_proxy, score.priority_score_baseline) == (50, pytest.approx(90))


def test_bands_at_their_limits(spark):
    # (days_birth, income, days_employed) -> age, income and employment bands
    cases = {(-10958, 149999.0, -365): ("30_39", "income_low", "under_1"),
             (-10957, 150000.0, -366): ("under_30", "income_mid", "1_3"),
             (-14610, 249999.0, -1095): ("40_49", "income_mid", "1_3"),
             (-18262, 250000.0, -1096): ("40_49", "income_upper_mid", "3_7"),
             (-21914, 499999.0, -2556): ("50_59", "income_upper_mid", "3_7"),
             (-21915, 500000.0, -2557): ("60_plus", "income_high", "7_plus"),
             (-21915, 1.0, 365243): ("60_plus", "income_low", "missing")}
    rows = [application(i, days_birth=b, amt_income_total=a, days_employed=e, code_gender="FMX"[i % 3])
            for i, (b, a, e) in enumerate(cases)]
    graph = RelationGraph(spark, staging(spark, application_train=rows))
    for row, expected in zip(graph.dim_customer.orderBy("sk_id_curr").collect(), cases.values(), strict=True):
        assert (row.customer_age_band, row.customer_income_band, row.customer_employment_band) == expected
        assert row.customer_gender_band == ("female", "male", "unknown")[row.sk_id_curr % 3]
    assert graph.dim_customer.where("customer_employment_years is null").count() == 1


def test_month_bands_at_their_limits(spark):
    months = [{"sk_id_bureau": 1, "months_balance": -m, "status": "0"} for m in (0, 1, 3, 4, 6, 7, 12, 13)]
    graph = RelationGraph(spark, staging(spark, bureau=[{"sk_id_bureau": 1, "sk_id_curr": 1}], bureau_balance=months))
    found = {r.time_snapshot_month_index: (r.time_month_band, r.time_is_recent_flag, r.time_is_within_year_flag)
             for r in graph.dim_time.collect()}
    assert found == {0: ("current", 1, 1), 1: ("recent_1_3", 1, 1), 3: ("recent_1_3", 1, 1), 4: ("recent_4_6", 0, 1),
                     6: ("recent_4_6", 0, 1), 7: ("recent_7_12", 0, 1), 12: ("recent_7_12", 0, 1),
                     13: ("historical_13_plus", 0, 0)}

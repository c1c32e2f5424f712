"""Hand-computed cases for thresholds, NULL paths and the documented quirks."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from arrearspark.functions.ranking import ntile_decile, proportional_decile, with_row_index
from arrearspark.operators import dimensions, rules
from arrearspark.plans.relations import RelationGraph
from arrearspark.sources.staging import normalize_table_name
from builders import application, late_pattern, payment, staging


def graph_of(spark, **tables):
    return RelationGraph(spark, staging(spark, **tables))


def only(df):
    rows = df.collect()
    assert len(rows) == 1, rows
    return rows[0]


def test_one_account_end_to_end(spark):
    pays = [payment(1, 1, -120, -125, 100, 100), payment(1, 2, -90, -80, 100, 60),
            payment(1, 3, -60, None, 100, None), payment(1, 4, -30, -25, 100, 120)]
    g = graph_of(spark, application_train=[application(1)], installments_payments=pays)
    fact = {r["installment_seq"]: r for r in g.fact_installment.collect()}
    assert [fact[i]["late_days"] for i in (1, 2, 3, 4)] == [0, 10, 0, 5]
    assert fact[3]["payment_ratio"] is None and fact[3]["payment_gap"] == 0
    assert fact[3]["rolling_3_delay"] == pytest.approx(10 / 3)
    assert [fact[i]["reverse_installment_seq"] for i in (1, 2, 3, 4)] == [4, 3, 2, 1]
    queue = only(g.mart_contact_priority)
    feats = only(g.mart_model_features)
    assert feats["installment_late_ratio"] == 0.5
    assert feats["installment_max_delay_days"] == 10
    assert feats["installment_delay_trend"] == pytest.approx(1.25)
    assert feats["proxy_recovery_label"] == 0
    assert feats["recovery_propensity_baseline"] == 0.62
    assert (queue["risk_band"], queue["channel_recommendation"], queue["queue_band"],
            queue["severity_band"]) == ("high risk", "call", "frontline", "amber")
    assert feats["outstanding_balance_proxy"] == 40
    assert queue["expected_recovery_value_proxy"] == pytest.approx(24.8)
    assert queue["priority_score_baseline"] == pytest.approx(27.5556, abs=1e-4)
    assert queue["next_best_action"] == "field_visit"
    assert (queue["priority_rank"], queue["priority_decile"]) == (1, 1)


def test_head_of_the_queue_equals_its_first_ranks(spark):
    pays = [p for a in range(1, 14) for p in late_pattern(a, [0, a % 5 * 20, 3])]
    g = graph_of(spark, application_train=[application(a) for a in (*range(1, 14), 3)],
                 installments_payments=pays)
    for k in (5, 50):
        first = g.mart_contact_priority.where(F.col("priority_rank") <= k).orderBy("priority_rank")
        assert rules.top_queue(g.mart_model_features, k).collect() == first.collect()


def test_month_direction_reads_the_oldest_months(spark):
    months = [{"sk_id_bureau": 10, "months_balance": m, "status": "1" if m == 0 else "0"}
              for m in (0, -1, -2, -3)]
    g = graph_of(spark, bureau=[{"sk_id_curr": 1, "sk_id_bureau": 10, "credit_active": "Active",
                                  "credit_day_overdue": 0, "days_credit": -100}],
                 bureau_balance=months)
    m = only(g.mart_monthly_behavior)
    assert m["monthly_recent_3_stress_rate"] == 0
    assert m["monthly_recent_6_stress_rate"] == 0.25
    assert m["monthly_stress_trend"] == -0.25
    assert m["monthly_latest_snapshot_month_index"] == 3
    newest = only(g.monthly_behavior_newest_months)
    assert newest["monthly_recent_3_stress_rate"] == pytest.approx(1 / 3)
    assert newest["monthly_recent_6_stress_rate"] == 0.25


@pytest.mark.parametrize("delays,label,reason", [
    ([30] + [0] * 9, 1, "likely_recovered"),
    ([31] + [0] * 9, 1, "partially_recovered"),
    ([61] + [0] * 9, 0, "not_recovered"),
    ([0] * 19 + [30], 1, "likely_recovered"),
    ([0] * 27 + [30, 30, 30], 0, "likely_recovered"),
])
def test_label_boundaries(spark, delays, label, reason):
    g = graph_of(spark, installments_payments=late_pattern(1, delays))
    r = only(g.mart_recovery_labels)
    assert (r["proxy_recovery_label"], r["recovery_label_reason"]) == (label, reason)


def test_never_late_has_no_label_and_no_features(spark):
    g = graph_of(spark, application_train=[application(1)],
                 installments_payments=late_pattern(1, [0, -3, 0]))
    r = only(g.mart_recovery_labels)
    assert r["proxy_recovery_label"] is None
    assert r["recovery_label_reason"] == "good_standing"
    assert g.mart_model_features.count() == 0


def test_age_boundary_and_null_demographics(spark):
    apps = [application(1, days_birth=-10957),
            application(2, days_birth=None, amt_income_total=None, days_employed=None)]
    g = graph_of(spark, application_train=apps)
    rows = {r["sk_id_curr"]: r for r in g.dim_customer.collect()}
    assert rows[1]["customer_age_years"] == 30.0
    assert rows[1]["customer_age_band"] == "under_30"
    assert (rows[2]["customer_age_band"], rows[2]["customer_income_band"],
            rows[2]["customer_employment_band"]) == ("60_plus", "income_high", "7_plus")
    assert rows[2]["customer_employment_years"] is None


def test_rules_on_never_late_accounts(spark):
    # The feature mart drops never-late accounts, so these branches are checked directly.
    row = spark.createDataFrame(
        [(1, 0, 0.0, 0.0, 0.0, None, None, 500.0)],
        "sk_id_curr long, installment_late_count long, installment_late_ratio double, "
        "installment_max_delay_days double, installment_outstanding_balance_proxy double, "
        "bureau_overdue_ratio double, monthly_recent_3_stress_rate double, loan_amount double")
    p = only(rules.baseline_propensity(row))
    assert (p["recovery_propensity_baseline"], p["outstanding_balance_proxy"]) == (0.84, 500.0)
    s = only(rules.segment_accounts(row))
    assert (s["aging_bucket"], s["risk_band"], s["channel_recommendation"], s["queue_band"],
            s["severity_band"]) == ("0_current", "low risk", "email", "monitor", "green")


def test_deciles_for_twelve_rows(spark):
    df = spark.range(1, 13).select(F.col("id").alias("r"), F.lit(12).alias("n"))
    out = df.select(ntile_decile(F.col("r"), F.col("n")).alias("nt"),
                    proportional_decile(F.col("r"), F.col("n")).alias("pd")).collect()
    assert [r["nt"] for r in out] == [1, 1, 2, 2, 3, 4, 5, 6, 7, 8, 9, 10]
    assert [r["pd"] for r in out] == [1, 1, 2, 3, 4, 5, 6, 6, 7, 8, 9, 10]


def test_ntile_matches_sql_ntile_for_many_sizes(spark):
    for n in list(range(1, 40)) + [99, 101, 204]:
        df = spark.range(1, n + 1).select(F.col("id").alias("r"))
        ours = df.select(ntile_decile(F.col("r"), F.lit(n)).alias("d")).collect()
        theirs = spark.sql(f"SELECT ntile(10) OVER (ORDER BY id) AS d FROM range(1, {n + 1})").collect()
        assert [r["d"] for r in ours] == [r["d"] for r in theirs], n


def test_quality_counts_and_empty_table(spark):
    ids = [1, 1, 1, None, None]
    g = graph_of(spark, bureau=[{"sk_id_bureau": i, "sk_id_curr": 7} for i in ids])
    dup = {r["table_name"]: r["duplicate_groups"] for r in g.dq_duplicate_keys.collect()}
    nul = {(r["table_name"], r["key_name"]): r["null_rows"] for r in g.dq_null_key_rows.collect()}
    assert dup["bureau"] == 2
    assert nul[("bureau", "SK_ID_BUREAU")] == 2
    summary = {(r["check_group"], r["table_name"], r["key_name"]): r
               for r in g.vw_data_quality_summary.collect()}
    assert len(summary) == 32
    empty_rows = summary[("row_counts", "bureau_balance", None)]
    assert (empty_rows["failed_rows"], empty_rows["status"]) == (0, "fail")
    assert summary[("duplicate_keys", "bureau_balance", "SK_ID_BUREAU+MONTHS_BALANCE")]["status"] == "pass"
    assert summary[("null_key_rows", "bureau_balance", "SK_ID_BUREAU")]["failed_rows"] is None
    assert summary[("null_key_rows", "bureau_balance", "SK_ID_BUREAU")]["status"] == "fail"
    assert summary[("orphan_keys", "bureau_balance", "SK_ID_BUREAU")]["failed_rows"] is None
    assert summary[("orphan_keys", "bureau_balance", "SK_ID_BUREAU")]["details"] == "orphan keys detected"


def test_table_names():
    assert normalize_table_name("POS_CASH_balance.csv") == "pos_cash_balance"
    assert normalize_table_name("My - File (2).csv") == "my_file_2"
    assert normalize_table_name("application_{train|test}.csv") == "application_train_test"
    for raw in ["POS_CASH_balance.csv", "My - File (2).csv", "__x__.y.csv"]:
        once = normalize_table_name(raw)
        assert normalize_table_name(once) == once


def test_global_rank_is_one_to_n_under_any_partitioning(spark):
    base = spark.range(0, 500).select((F.col("id") % 7).alias("k"), F.col("id"))
    for parts in (1, 3, 16):
        ranked = with_row_index(base.repartition(parts), [F.col("k").desc(), F.col("id").asc()],
                                "r", num_partitions=parts)
        rows = ranked.orderBy("r").collect()
        assert [r["r"] for r in rows] == list(range(1, 501))
        keys = [(-r["k"], r["id"]) for r in rows]
        assert keys == sorted(keys)


def test_lookup_dimensions(spark):
    bands = dimensions.dim_risk_band(spark).collect()
    assert [b["risk_band"] for b in bands] == ["low risk", "watchlist", "high risk", "critical risk"]
    assert math.isclose(bands[1]["max_score"], 0.7499)
    assert dimensions.dim_channel(spark).count() == 5


@pytest.mark.parametrize("delay,label,rank", [
    (30, "0_30", 2), (31, "31_60", 3), (60, "31_60", 3), (61, "61_90", 4),
    (90, "61_90", 4), (91, "90_plus", 5)])
def test_aging_labels_at_their_limits(spark, delay, label, rank):
    g = graph_of(spark, application_train=[application(1)],
                 installments_payments=late_pattern(1, [delay, 0]))
    r = only(g.mart_delinquency_aging)
    assert (r["aging_bucket_label"], r["aging_bucket_rank"]) == (label, rank)

"""Laws for results without reference SQL: sketches against exact counts, model laws."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from arrearspark.ml.frame import training_frame
from arrearspark.ml.models import (
    BoostedTreeSettings, WEIGHT, boosted_pipeline, logistic_pipeline, with_class_weights)
from arrearspark.ml.splits import stratified_split
from arrearspark.operators import approximate, reports
from arrearspark.plans.relations import RelationGraph
from arrearspark.streaming.payments import payment_checks
from arrearspark.operators.quality import KeyProfiles


@pytest.fixture(scope="module")
def graph(spark, sample_medium):
    return RelationGraph.from_folder(spark, sample_medium)


@pytest.fixture(scope="module")
def events(graph):
    return graph.fact_collection_event.persist()


def test_distinct_accounts_within_five_percent(events):
    approx = {r["collection_age_bucket"]: r["approx_accounts"]
              for r in approximate.approx_distinct_accounts_by_bucket(events).collect()}
    exact = {r["collection_age_bucket"]: r["n"] for r in events.groupBy("collection_age_bucket")
             .agg(F.count_distinct("sk_id_curr").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for bucket, n in exact.items():
        assert abs(approx[bucket] - n) <= 0.05 * n, bucket


def test_delay_quantiles_within_one_percent_of_rank(events):
    out = approximate.approx_delay_quantiles(events).collect()
    late = events.filter(F.col("late_days") > 0)
    values = {}
    for r in late.select("collection_age_bucket", "late_days").collect():
        values.setdefault(r[0], []).append(r[1])
    assert {r["collection_age_bucket"] for r in out} == set(values)
    for r in out:
        vals = sorted(values[r["collection_age_bucket"]])
        n = len(vals)
        assert r["rows"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target = math.ceil(q * n)
            lo, hi = max(1, target - math.ceil(0.01 * n)), min(n, target + math.ceil(0.01 * n))
            assert vals[lo - 1] <= got <= vals[hi - 1], (r["collection_age_bucket"], q)


def test_top_late_accounts_are_the_exact_heavy_hitters(events):
    out = approximate.approx_top_late_accounts(events).collect()
    exact = (events.filter((F.col("collection_event_flag") == 1) & F.col("sk_id_curr").isNotNull())
             .groupBy("sk_id_curr").count().orderBy(F.col("count").desc(), "sk_id_curr").limit(20)
             .collect())
    assert [r["rank"] for r in out] == list(range(1, len(out) + 1))
    assert [(r["sk_id_curr"], r["approx_late_rows"]) for r in out] == [
        (r["sk_id_curr"], float(r["count"])) for r in exact]


@pytest.fixture(scope="module")
def train_side(graph):
    frame = training_frame(graph.mart_model_features)
    train = with_class_weights(stratified_split(frame.df).filter(F.col("side") == "train"))
    return frame, train.persist()


def weighted_log_loss(rows, probs):
    w = np.array([r[WEIGHT] for r in rows])
    y = np.array([r["label"] for r in rows], dtype=float)
    p = np.clip(np.array(probs), 1e-15, 1 - 1e-15)
    return float(np.sum(w * -(y * np.log(p) + (1 - y) * np.log(1 - p))) / np.sum(w))


def test_logistic_loss_beats_all_zero_coefficients(train_side):
    frame, train = train_side
    n = train.count()
    model = logistic_pipeline(frame.features, n).fit(train)
    scored = model.transform(train).select(
        "label", WEIGHT, vector_to_array("probability")[1].alias("p")).collect()
    coefs = model.stages[-1].coefficients.toArray()
    penalty = 0.5 * (1.0 / n) * float(np.dot(coefs, coefs))
    fitted = weighted_log_loss(scored, [r["p"] for r in scored]) + penalty
    zero = weighted_log_loss(scored, [0.5] * len(scored))
    assert fitted <= zero


def test_tree_importances_sum_to_one(train_side):
    frame, train = train_side
    model = boosted_pipeline(frame.features, BoostedTreeSettings(rounds=5)).fit(train)
    imp = model.stages[-1].featureImportances.toArray()
    assert len(imp) == len(frame.features)
    assert all(v >= 0 for v in imp)
    assert sum(imp) == pytest.approx(1.0) or sum(imp) == 0.0


def test_score_histogram_counts_add_up(spark):
    rows = [(i, i % 2, s) for i, s in enumerate([0.0, 0.05, 0.1, 0.55, 0.99, 1.0, 1.0])]
    df = spark.createDataFrame(rows, "sk_id_curr long, proxy_recovery_label int, model_score double")
    hist = {r["score_bin"]: r for r in reports.score_distribution(df).collect()}
    assert sorted(hist) == list(range(1, 11))
    assert sum(r["account_count"] for r in hist.values()) == len(rows)
    assert hist[1]["account_count"] == 2 and hist[2]["account_count"] == 1
    assert hist[10]["account_count"] == 3 and hist[10]["positive_count"] == 1
    assert hist[3]["avg_model_score"] is None


def test_streamed_quality_counts_equal_the_batch_views(graph, sample_medium, spark):
    pays = graph.staging["installments_payments"]
    profile = KeyProfiles({"installments_payments": pays}).profile("installments_payments")
    checks = {(r["check_group"], r["key_name"]): r["value"] for r in payment_checks(
        profile, graph.staging["application_train"], graph.staging["previous_application"]).collect()}
    summary = {(r["check_group"], r["key_name"]): r["failed_rows"] for r in
               graph.vw_data_quality_summary.filter(
                   F.col("table_name") == "installments_payments").collect()}
    assert checks[("row_counts", None)] == summary[("row_counts", None)]
    for key in [("duplicate_keys", "SK_ID_CURR+SK_ID_PREV+NUM_INSTALMENT_NUMBER"),
                ("null_key_rows", "SK_ID_CURR"), ("null_key_rows", "SK_ID_PREV"),
                ("orphan_keys", "SK_ID_CURR"), ("orphan_keys", "SK_ID_PREV")]:
        assert checks[key] == summary[key], key

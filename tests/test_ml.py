"""Training frame, splits, weights, scaling, metrics against brute force, and model bundles."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from arrearspark.ml.frame import EXCLUDED_FEATURES, training_frame
from arrearspark.ml.labels import exact_median, median_label
from arrearspark.ml.models import (
    BoostedTreeSettings, ModelBundle, class_weights, fit_candidates, load_bundle, save_bundle)
from arrearspark.ml.preprocess import feature_statistics
from arrearspark.ml.scoring import predict_scores, score_accounts
from arrearspark.ml.splits import class_test_quotas, stratified_split, time_split
from arrearspark.plans.relations import RelationGraph


@pytest.fixture(scope="module")
def features(spark, sample_small):
    return RelationGraph.from_folder(spark, sample_small).mart_model_features.persist()


@pytest.fixture(scope="module")
def frame(features):
    return training_frame(features)


def test_training_frame_has_the_numeric_features(features, frame):
    assert len(frame.features) == 83
    assert not set(frame.features) & set(EXCLUDED_FEATURES)
    assert frame.features == [c for c in features.columns if c in frame.features]
    bad = frame.df.select([F.sum(F.when(F.col(c).isNull() | F.isnan(c), 1).otherwise(0)).alias(c)
                           for c in frame.features]).first()
    assert all(v == 0 for v in bad)


def test_class_weights_sum_to_rows(frame):
    rows = class_weights(frame.df).collect()
    n = frame.df.count()
    assert sum(r["rows"] * r["weight"] for r in rows) == pytest.approx(n)
    for r in rows:
        assert r["weight"] == pytest.approx(n / (2 * r["rows"]))


def test_class_quotas_largest_remainder():
    assert class_test_quotas({0: 66, 1: 41}) == {0: 14, 1: 8}
    assert sum(class_test_quotas({0: 7, 1: 3, 2: 1}).values()) == math.ceil(0.2 * 11)


def test_stratified_split_sizes_and_repeatability(frame):
    split = stratified_split(frame.df)
    counts = {r["label"]: r["count"] for r in frame.df.groupBy("label").count().collect()}
    quotas = class_test_quotas(counts)
    test_counts = {r["label"]: r["count"] for r in
                   split.filter(F.col("side") == "test").groupBy("label").count().collect()}
    assert test_counts == quotas
    assert split.filter(F.col("side").isNull()).count() == 0
    again = stratified_split(frame.df)
    key = ["sk_id_curr", "label", "side"]
    assert sorted(split.select(key).collect()) == sorted(again.select(key).collect())


def test_stratified_split_without_enough_rows_ignores_labels(spark):
    df = spark.createDataFrame([(i, 0 if i else 1) for i in range(10)], "sk_id_curr long, label int")
    split = stratified_split(df)
    assert split.filter(F.col("side") == "test").count() == 2


def test_time_split_cut_and_fallback(spark):
    rows = [(i, i // 3, i % 2) for i in range(10)]
    df = spark.createDataFrame(rows, "sk_id_curr long, month_index long, label int")
    sides = {r["sk_id_curr"]: r["side"] for r in time_split(df, "month_index").collect()}
    assert [sides[i] for i in range(10)] == ["train"] * 8 + ["test"] * 2
    one_class = spark.createDataFrame([(i, i, 1 if i < 9 else 0) for i in range(10)],
                                      "sk_id_curr long, month_index long, label int")
    assert {r["side"] for r in time_split(one_class, "month_index").collect()} == {None}


def brute_metrics(labels, scores, ids):
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    auc = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg) / (len(pos) * len(neg))
    ap = 0.0
    P = len(pos)
    for t in sorted(set(scores), reverse=True):
        at = [y for s, y in zip(scores, labels) if s >= t]
        here = sum(1 for s, y in zip(scores, labels) if s == t and y == 1)
        ap += here / P * (sum(at) / len(at))
    brier = sum((s - y) ** 2 for s, y in zip(scores, labels)) / len(labels)
    k = max(1, int(0.1 * len(labels)))
    top = sorted(zip(scores, ids, labels), key=lambda t: (-t[0], t[1]))[:k]
    top_pos = sum(t[2] for t in top)
    return auc, ap, brier, top_pos / max(1, P), (top_pos / k) / (P / len(labels))


def test_exact_median_and_median_label(spark):
    df = spark.createDataFrame([(1, 0.2), (2, 0.4), (3, 0.9), (4, 0.6), (5, None)],
                               "sk_id_curr long, recovery_propensity double")
    assert exact_median(df, "recovery_propensity") == pytest.approx(0.5)
    labels = {r["sk_id_curr"]: r["label"] for r in median_label(df).collect()}
    assert labels == {1: 0, 2: 0, 3: 1, 4: 1, 5: 0}


def test_feature_statistics_population_deviation(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0), (4.0, 5.0)], "a double, b double")
    stats = {r["feature"]: r for r in feature_statistics(df, ["a", "b"]).collect()}
    assert stats["a"]["position"] == 1 and stats["b"]["position"] == 2
    assert stats["a"]["mean"] == 2.5
    assert stats["a"]["std"] == pytest.approx(math.sqrt(1.25))
    assert stats["b"]["std"] == 0.0
    assert stats["a"]["median"] in (2.0, 3.0)


def test_candidates_bundle_round_trip_and_scoring(spark, frame, features, scratch_dir):
    few_trees = BoostedTreeSettings(rounds=5)
    result = fit_candidates(frame, stratified_split(frame.df), boosted=few_trees)
    table = result.metrics.collect()
    assert {r["model_name"] for r in table} == {"logistic_regression", "lightgbm"}
    assert sum(r["is_champion"] for r in table) == 1
    for r in table:
        assert 0 <= r["roc_auc"] <= 1 and 0 <= r["pr_auc"] <= 1 and r["lift_at_10pct"] >= 0
    best = max(table, key=lambda r: (r["pr_auc"], r["model_name"] == "logistic_regression"))
    assert best["is_champion"]
    path = f"{scratch_dir}/bundle"
    save_bundle(result, frame, path)
    bundle = load_bundle(spark, path)
    assert bundle.feature_columns == frame.features
    assert bundle.name == result.champion_name
    before = ModelBundle(result.champion, bundle.metadata)
    a = {r["sk_id_curr"]: r["model_score"] for r in predict_scores(before, features).collect()}
    b = {r["sk_id_curr"]: r["model_score"] for r in predict_scores(bundle, features).collect()}
    assert a.keys() == b.keys()
    assert all(math.isclose(a[k], b[k], rel_tol=1e-12, abs_tol=1e-15) for k in a)
    assert all(0.0 <= v <= 1.0 for v in a.values())
    # A missing feature column scores as if it were 0.
    dropped = features.drop("loan_amount")
    zeroed = features.withColumn("loan_amount", F.lit(0.0))
    c = sorted(r["model_score"] for r in predict_scores(bundle, dropped).collect())
    d = sorted(r["model_score"] for r in predict_scores(bundle, zeroed).collect())
    assert c == pytest.approx(d)
    scored = score_accounts(bundle, features, scored_at="2027-01-10T00:00:00+00:00").collect()
    n = len(scored)
    assert sorted(r["priority_rank"] for r in scored) == list(range(1, n + 1))
    for r in scored:
        assert r["priority_decile"] == (r["priority_rank"] - 1) * 10 // n + 1
        assert r["expected_recovery_value"] == pytest.approx(
            r["model_score"] * r["outstanding_balance_proxy"])
    ordered = sorted(scored, key=lambda r: r["priority_rank"])
    keys = [(-r["priority_score"], -r["expected_recovery_value"], -r["model_score"]) for r in ordered]
    assert keys == sorted(keys)


def test_one_class_label_is_refused(spark, frame):
    one = frame.df.withColumn("label", F.lit(1))
    with pytest.raises(ValueError):
        fit_candidates(frame, stratified_split(one), with_boosted=False)

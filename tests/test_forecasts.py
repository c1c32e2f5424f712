"""Backtests, open applications and training per relation, on made-up accounts."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from arrearspark.ml.applications import application_features, rank_by_risk
from arrearspark.ml.backtest import TEST_CUTOFF, TRAIN_CUTOFF, backtest_recovery_model, samples_at
from arrearspark.ml.models import load_bundle
from arrearspark.ml.training import train_and_save, train_from_each
from arrearspark.operators.marts import mart_installment_behavior
from builders import application, payment, table


def _recorded(account: int, when: datetime, delays: list[int]) -> list[dict]:
    return [payment(account, n, -900, -900 + late, 100, 100) | {"recorded_at": when + timedelta(days=n)}
            for n, late in enumerate(delays)]


@pytest.fixture(scope="module")
def history(spark):
    """Accounts with even ids recover each year, those with odd ids stay late."""
    rows = []
    for account in range(40):
        for cutoff in (TRAIN_CUTOFF, TEST_CUTOFF):
            rows += _recorded(account, cutoff - timedelta(days=60), [5, 0, 0] if account % 2 == 0 else [80, 90, 70])
            rows += _recorded(account, cutoff + timedelta(days=60), [0] * 3 if account % 2 == 0 else [95] * 3)
    rows += _recorded(90, TRAIN_CUTOFF - timedelta(days=60), [0, 0]) + _recorded(91, TRAIN_CUTOFF, [9])
    return (table(spark, "application_train", [application(a) for a in [*range(40), 3, 90, 91]]),
            table(spark, "installments_payments", rows))


def test_samples_need_a_late_past_and_an_outcome(history):
    samples = samples_at(*history, TRAIN_CUTOFF)
    labels = {r.sk_id_curr: r.label for r in samples.collect()}
    assert labels == {a: 1 - a % 2 for a in range(40)} and samples.count() == 40


def test_backtest_ignores_outcomes_when_it_scores(history):
    applications, payments = history
    report = {r.score_name: r for r in backtest_recovery_model(applications, payments).collect()}
    assert {(r.train_rows, r.test_rows, r.positive_rows) for r in report.values()} == {(40, 40, 20)}
    assert report["logistic_regression"].roc_auc == 1.0
    later = F.col("recorded_at") >= F.lit(TEST_CUTOFF.isoformat()).cast("timestamp")
    changed = payments.withColumn("days_entry_payment", F.when(later, F.col("days_instalment") + 95)
                                  .otherwise(F.col("days_entry_payment")))
    before, after = (samples_at(applications, p, TEST_CUTOFF).drop("label") for p in (payments, changed))
    assert before.exceptAll(after).count() == 0 and after.exceptAll(before).count() == 0
    assert samples_at(applications, changed, TEST_CUTOFF).where("label = 1").count() == 0


def test_backtest_refuses_one_class(history):
    applications, payments = history
    with pytest.raises(ValueError, match="single class"):
        backtest_recovery_model(applications.where("sk_id_curr % 2 = 0"), payments)


def test_open_applications_are_scored_without_history(spark, history, scratch_dir):
    _, payments = history
    behavior = [mart_installment_behavior(payments)]
    decided = table(spark, "application_train", [application(a, target=a % 2) for a in range(40)])
    frame = application_features(decided, behavior)
    train_and_save(frame, f"{scratch_dir}/model", with_boosted=False, relation_name="application_train")
    waiting = table(spark, "application_test", [application(a) for a in (500, 501, 499)])
    bundle = load_bundle(spark, f"{scratch_dir}/model")
    ranked = rank_by_risk(bundle, application_features(waiting, behavior).df).orderBy("risk_rank").collect()
    assert [(r.sk_id_curr, r.risk_rank) for r in ranked] == [(499, 1), (500, 2), (501, 3)]
    assert len({r.default_probability for r in ranked}) == 1 and 0 <= ranked[0].default_probability <= 1
    assert bundle.metadata["relation_name"] == "application_train"


def test_training_per_relation_reports_a_one_class_label(spark):
    applications = table(spark, "application_train", [application(a, target=a % 3 // 2, cnt_children=a % 3)
                                                      for a in range(60)])
    scores = spark.range(60).selectExpr("id sk_id_curr", "id % 7 / 10 recovery_propensity", "'x' risk_band")
    found = {r.relation_name: r for r in train_from_each(
        {"application_train": applications, "scores": scores, "one_class": applications.withColumn("target", F.lit(0))},
        with_boosted=False).collect()}
    first, fallback, one = found["application_train"], found["scores"], found["one_class"]
    assert (first.target_column, first.row_count, first.positive_rows, first.test_rows) == ("target", 60, 20, 12)
    assert first.roc_auc == 1.0 and first.champion_model == "logistic_regression"
    assert (fallback.target_column, fallback.feature_count, fallback.trained) == ("proxy_recovery_label", 1, True)
    assert (one.trained, one.train_rows, one.roc_auc) == (False, None, None)

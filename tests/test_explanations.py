"""Recovery forecasts, score reasons and feature drift, on made-up accounts."""

from __future__ import annotations

import math
import random
from bisect import bisect_right

import pytest
from pyspark.sql import functions as F

from arrearspark.ml.drift import feature_drift
from arrearspark.ml.explain import explain_scores
from arrearspark.ml.models import logistic_pipeline, predict, with_class_weights
from arrearspark.ml.recoveries import forecast_errors, forecast_recoveries, overdue_accounts, past_accounts
from builders import payment, table


@pytest.fixture(scope="module")
def payments(spark):
    """Accounts with even ids pay 60 days late, the others pay half and never the rest."""
    rows = []
    for account in range(30):
        for number, due in enumerate(range(-700, 0, 30)):
            paid = due + 60 if account % 2 == 0 else due
            rows.append(payment(account, number, due, paid if paid <= 0 else None, 100,
                                100 if account % 2 == 0 else 50, loan=account))
    return table(spark, "installments_payments", rows)


def test_overdue_accounts_know_only_their_past(payments):
    day = F.lit(-180)
    later = payments.withColumn("amt_payment", F.when(F.col("days_entry_payment") > day, 0.0)
                                .otherwise(F.col("amt_payment")))
    before, after = (overdue_accounts(p, [-180]).drop("recovered") for p in (payments, later))
    assert before.count() == 30 and before.exceptAll(after).count() == after.exceptAll(before).count() == 0
    found = {r.sk_id_curr: (r.overdue_amount, r.recovered) for r in overdue_accounts(payments, [-180]).collect()}
    # Due on days -220 (paid on -160) and -190 (paid on -130); or 18 halves since day -700.
    assert found[0] == (200, 200) and found[1] == (900, 0)


def test_forecasts_tell_late_payers_from_those_who_never_pay(payments):
    past = past_accounts(payments.union(payments))
    errors = {r.forecast: r for r in forecast_errors(past).collect()}
    assert errors["model"].account_count == errors["constant_share"].account_count == 30
    assert errors["model"].mean_absolute_error < errors["constant_share"].mean_absolute_error / 2
    ranked = forecast_recoveries(payments, past).orderBy("recovery_rank").collect()
    assert [r.recovery_rank for r in ranked] == list(range(1, 31))
    assert ranked == sorted(ranked, key=lambda r: (-r.expected_recovery, r.sk_id_curr))
    assert all(0 <= r.expected_recovery <= r.overdue_amount for r in ranked)
    assert {r.sk_id_curr % 2 for r in ranked[:15]} == {0}


def test_forecasts_without_a_past_expect_nothing(spark):
    new = table(spark, "installments_payments", [payment(1, 1, -5, None, 80, None)])
    row = forecast_recoveries(new, past_accounts(new)).first()
    assert (row.sk_id_curr, row.overdue_amount, row.expected_recovery, row.recovery_rank) == (1, 80, 0, 1)
    empty = table(spark, "installments_payments")
    assert forecast_recoveries(empty, past_accounts(empty)).count() == 0


def test_reasons_add_up_to_the_models_score(spark):
    draw = random.Random(5)
    names = [f"f{at}" for at in range(7)] + ["fixed"]
    rows = [(at, int(draw.random() < 0.5), *[draw.gauss(at % 2, 1 + place) for place in range(7)], 3.0)
            for at in range(80)]
    frame = spark.createDataFrame(rows, "sk_id_curr long, label int, " + ", ".join(f"{n} double" for n in names))
    model = logistic_pipeline(names, 80).fit(with_class_weights(frame))
    scores = {r.sk_id_curr: r.model_score for r in predict(model, frame, ["sk_id_curr"]).collect()}
    reasons = explain_scores(model, names, frame).collect()
    assert len(reasons) == 5 * 80
    for account, score in scores.items():
        own = sorted((r for r in reasons if r.sk_id_curr == account), key=lambda r: r.reason_rank)
        assert [r.reason_rank for r in own] == [1, 2, 3, 4, 5]
        assert own == sorted(own, key=lambda r: (-abs(r.contribution), r.feature))
        odds = own[0].other_contributions + sum(r.contribution for r in own)
        assert math.isclose(score, 1 / (1 + math.exp(-odds)), rel_tol=1e-9)
        assert all(math.isclose(r.recovery_score, score, rel_tol=1e-9) for r in own)


@pytest.mark.parametrize("stretches", [2, 64])
def test_drift_equals_the_largest_gap_of_plain_distributions(spark, stretches):
    draw = random.Random(6)
    sides = [[(draw.choice([None, math.nan, math.inf, 0.0, *range(9)]), draw.gauss(mean, 1), None)
              for _ in range(rows)] for rows, mean in ((300, 0), (90, 0.7))]
    schema = "few double, many double, none double"
    frames = [spark.createDataFrame([tuple(None if v is None else float(v) for v in row) for row in side], schema)
              for side in sides]
    found = {r.feature: r for r in feature_drift(*frames, ["few", "many", "none"], stretches).collect()}
    for at, name in enumerate(["few", "many"]):
        values = [sorted(row[at] for row in side if row[at] is not None and math.isfinite(row[at])) for side in sides]
        gap = max(abs(bisect_right(values[0], x) / len(values[0]) - bisect_right(values[1], x) / len(values[1]))
                  for x in values[0] + values[1])
        row = found[name]
        assert math.isclose(row["shift"], gap)
        assert math.isclose(row.decided_missing_share, 1 - len(values[0]) / 300)
        assert math.isclose(row.open_mean, sum(values[1]) / len(values[1]))
    assert tuple(found["none"]) == ("none", 1, 1, None, None, None)


def test_drift_without_open_rows_has_no_shift(spark):
    decided = spark.createDataFrame([(1.0,), (2.0,)], "x double")
    assert tuple(feature_drift(decided, decided.limit(0), ["x"]).first()) == ("x", 0, None, 1.5, None, None)
    assert feature_drift(decided, decided, ["x"]).first()["shift"] == 0

"""Does past payment behaviour predict later recovery? Train on one year, test on the next.

Every row counts by the time at which it was recorded, so nothing that became known after a cutoff
reaches a feature, and nothing known before it reaches a label.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.marts import mart_installment_behavior, mart_recovery_labels
from ..operators.rules import DEFAULT_POLICY, Policy, baseline_propensity_column
from ..session import checkpoint_dir
from .frame import clean_number, numeric_feature_columns
from .metrics import METRIC_COLUMNS, evaluate_scores
from .models import LOGISTIC, logistic_pipeline, predict, require_two_classes, sized_for_training, with_class_weights

TRAIN_CUTOFF = datetime(2025, 1, 1, tzinfo=timezone.utc)
TEST_CUTOFF = datetime(2026, 1, 1, tzinfo=timezone.utc)
OUTCOME_DAYS = 365


def samples_at(applications: DataFrame, payments: DataFrame, cutoff: datetime,
               policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One row per applicant who was late before ``cutoff`` and has payments recorded after it.

    ``label`` is 0 if the payments of the following year leave the account unrecovered, else 1.
    The features and the rules' ``propensity`` come from the payments recorded before the cutoff.
    """
    at, end = (F.lit(t.isoformat()).cast("timestamp") for t in (cutoff, cutoff + timedelta(days=OUTCOME_DAYS)))
    recorded = F.col("recorded_at")
    known = mart_installment_behavior(payments.where(recorded < at)).where("installment_late_count > 0")
    later = mart_installment_behavior(payments.where((recorded >= at) & (recorded < end)))
    outcome = mart_recovery_labels(later, policy).select(
        "sk_id_curr", F.when(F.col("proxy_recovery_label") == 0, 0).otherwise(1).alias("label"))
    unknown = {c: F.lit(None).cast("double") for c in ("bureau_overdue_ratio", "monthly_recent_3_stress_rate")}
    features = numeric_feature_columns(known, "label", "sk_id_curr")
    return (known.join(outcome, "sk_id_curr").join(applications.select("sk_id_curr"), "sk_id_curr", "left_semi")
            .withColumns(unknown)
            .select("sk_id_curr", "label", baseline_propensity_column(policy).alias("propensity"),
                    *[clean_number(c).alias(c) for c in features]))


def backtest_recovery_model(applications: DataFrame, payments: DataFrame, train_cutoff: datetime = TRAIN_CUTOFF,
                            test_cutoff: datetime = TEST_CUTOFF) -> DataFrame:
    """The metrics of the rules and of a logistic regression on accounts of a later year.

    The model learns from all samples of the earlier cutoff; a label of one class is refused.
    """
    checkpoint_dir(applications.sparkSession)
    train, test = (samples_at(applications, payments, cutoff).checkpoint() for cutoff in (train_cutoff, test_cutoff))
    require_two_classes(train)
    features = [c for c in train.columns if c not in ("sk_id_curr", "label", "propensity")]
    train_rows, test_rows = train.count(), test.count()
    weighted = sized_for_training(with_class_weights(train))
    try:
        model = logistic_pipeline(features, train_rows).fit(weighted)
    finally:
        weighted.unpersist()
    scores = {"rules": test.select("sk_id_curr", "label", F.col("propensity").alias("model_score")),
              LOGISTIC: predict(model, test, ["sk_id_curr", "label"])}
    positive = F.lit(test.where("label = 1").count()).alias("positive_rows")
    reports = [evaluate_scores(scored, "label", "model_score").select(
        F.lit(name).alias("score_name"), F.lit(train_rows).cast("long").alias("train_rows"),
        F.lit(test_rows).cast("long").alias("test_rows"), positive.cast("long"), *METRIC_COLUMNS)
        for name, scored in scores.items()]
    return reports[0].unionByName(reports[1])

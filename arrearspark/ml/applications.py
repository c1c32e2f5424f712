"""Default risk of open applications, learned from decided ones.

Labelled and open applications go through one feature builder, so a model trained on the first can
score the second.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ranking import with_row_index
from ..operators.dimensions import customer_columns, loan_columns
from .frame import TrainingFrame, clean_number, numeric_feature_columns
from .models import ModelBundle
from .scoring import predict_scores

LABEL = "target"


def application_rows(applications: DataFrame, history: Sequence[DataFrame]) -> tuple[DataFrame, list[str]]:
    """Every application row with its label, where decided, and the names of its numeric features.

    ``history`` holds relations with one row per account. An application without history keeps its
    row, with NULL for what is missing.
    """
    label = F.col(LABEL).cast("int") if LABEL in applications.columns else F.lit(None).cast("int")
    rows = applications.select("sk_id_curr", label.alias("label"), *customer_columns(), *loan_columns())
    for relation in history:
        rows = rows.join(relation, "sk_id_curr", "left")
    return rows, numeric_feature_columns(rows, "label", "sk_id_curr")


def application_features(applications: DataFrame, history: Sequence[DataFrame]) -> TrainingFrame:
    """The numeric features of every application row, ready for a model; what is missing counts as 0."""
    rows, features = application_rows(applications, history)
    cleaned = rows.select("sk_id_curr", "label", *[clean_number(c).alias(c) for c in features])
    return TrainingFrame(cleaned, features, target_column=LABEL)


def rank_by_risk(bundle: ModelBundle, features: DataFrame) -> DataFrame:
    """Every application with its probability of default, the riskiest first, ties by account."""
    scored = predict_scores(bundle, features).withColumnRenamed("model_score", "default_probability")
    order = [F.desc("default_probability"), F.asc("sk_id_curr")]
    return with_row_index(scored, order, "risk_rank").select("sk_id_curr", "default_probability", "risk_rank")

"""The training frame: numeric features, the label and the account id."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .labels import at_or_above, exact_median

ID_COLUMN = "sk_id_curr"
LABEL_COLUMNS = ["proxy_recovery_label", "recovery_label", "target"]
# Scores that stand in for a label, split at their median.
FALLBACK_SCORES = ["recovery_propensity", "recovery_propensity_baseline"]
# The relations a model can be trained on, the most informative first.
TRAINING_RELATIONS = ["mart_model_features", "mart_contact_priority", "mart_recovery_score", "application_train"]
# Columns derived from the label or from the rule scores; never used as features.
EXCLUDED_FEATURES = [
    "proxy_recovery_label", "collections_scope_flag", "recovery_propensity_baseline",
    "priority_score_baseline", "expected_recovery_value_proxy",
]
_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
            T.DecimalType, T.BooleanType)


@dataclass(frozen=True)
class TrainingFrame:
    """Rows with ``id``, ``label`` and the feature columns, in table order."""

    df: DataFrame
    features: list[str]
    label: str = "label"
    id_column: str = ID_COLUMN
    target_column: str = "proxy_recovery_label"


def numeric_feature_columns(df: DataFrame, target: str, id_column: str,
                            excluded: list[str] | None = None) -> list[str]:
    skip = {id_column, target, *(excluded if excluded is not None else EXCLUDED_FEATURES)}
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, _NUMERIC) and f.name not in skip]


def clean_number(c: str) -> F.Column:
    """The value as double, with NULL, NaN and infinities as 0."""
    v = F.col(c).cast("double")
    bad = v.isNull() | F.isnan(v) | (F.abs(v) == F.lit(float("inf")))
    return F.when(bad, F.lit(0.0)).otherwise(v)


def training_frame(features: DataFrame, excluded: list[str] | None = None) -> TrainingFrame:
    """Label, id and cleaned numeric features of a relation with a row per account.

    The label is the first of the known label columns present. A relation without one gets a
    fallback label: whether the rule-based propensity is at or above its median. Text columns
    are left out rather than encoded.
    """
    target = next((c for c in LABEL_COLUMNS if c in features.columns), None)
    if target is None:
        score = next((c for c in FALLBACK_SCORES if c in features.columns), None)
        if score is None:
            raise ValueError("no column to learn from among " + ", ".join([*LABEL_COLUMNS, *FALLBACK_SCORES]))
        target = LABEL_COLUMNS[0]
        features = features.withColumn(target, at_or_above(score, exact_median(features, score)))
    id_column = ID_COLUMN if ID_COLUMN in features.columns else features.columns[0]
    cols = numeric_feature_columns(features, target, id_column, excluded)
    df = features.select(
        F.col(id_column),
        F.col(target).cast("int").alias("label"),
        *[clean_number(c).alias(c) for c in cols],
    )
    return TrainingFrame(df, cols, "label", id_column, target)

"""Scoring featured accounts with a saved champion and ranking the model-based queue."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import zero_if_null
from ..functions.ranking import proportional_decile, with_row_index
from .frame import clean_number
from .models import ModelBundle, predict

SCORED_COLUMNS = ["sk_id_curr", "model_score", "expected_recovery_value", "priority_score",
                  "priority_rank", "priority_decile", "model_name", "scored_at_utc"]
_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
            T.DecimalType, T.BooleanType)


def aligned_feature(types: dict[str, T.DataType], c: str) -> F.Column:
    """One saved feature taken by name: missing, non-numeric or NULL values as 0."""
    if c not in types:
        return F.lit(0.0)
    if isinstance(types[c], _NUMERIC):
        return clean_number(c)
    parsed = F.col(c).cast("string").try_cast("double")
    return F.when(parsed.isNull() | F.isnan(parsed) | (F.abs(parsed) == float("inf")),
                  F.lit(0.0)).otherwise(parsed)


def predict_scores(bundle: ModelBundle, features_df: DataFrame,
                   keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns (default the account id), unchanged, plus ``model_score``.

    The model reads its saved feature list by name from a cleaned copy of
    each column; kept columns keep their original values.
    """
    keep = keep or ["sk_id_curr"]
    feats = bundle.feature_columns
    types = {f.name: f.dataType for f in features_df.schema.fields}
    stash = {c: f"_kept_{i}" for i, c in enumerate(keep) if c in feats}
    staged = features_df.select(*[F.col(c).alias(stash.get(c, c)) for c in keep],
                                *[aligned_feature(types, c).alias(c) for c in feats])
    out = predict(bundle.model, staged, [stash.get(c, c) for c in keep])
    return out.select(*[F.col(stash.get(c, c)).alias(c) for c in keep], "model_score")


def run_timestamp(now: datetime | None = None) -> str:
    """The run's UTC time as ISO-8601 text."""
    return (now or datetime.now(timezone.utc)).isoformat()


def score_accounts(bundle: ModelBundle, features_df: DataFrame, scored_at: str | None = None
                   ) -> DataFrame:
    """All feature columns plus model score, value, priority, rank, decile, name and time.

    Expected value is the score times the first value column present
    (``expected_recovery_value_proxy``, then ``outstanding_balance_proxy``).
    The rank orders by priority, value and score, all descending, then the
    account id; the decile is ``(rank - 1) * 10 div n + 1``.
    """
    cols = features_df.columns
    scored = predict_scores(bundle, features_df, keep=cols)
    base = next((c for c in ("expected_recovery_value_proxy", "outstanding_balance_proxy")
                 if c in cols), None)
    value = zero_if_null(base) if base else F.lit(0.0)
    ev = (F.col("model_score") * value).cast("double")
    mx = zero_if_null("installment_max_delay_days") if "installment_max_delay_days" in cols else F.lit(0.0)
    st = (zero_if_null("monthly_recent_3_stress_rate")
          if "monthly_recent_3_stress_rate" in cols else F.lit(0.0))
    scored = scored.withColumn("expected_recovery_value", ev).withColumn(
        "priority_score", F.col("expected_recovery_value") * (F.lit(1.0) + mx / F.lit(90.0))
        * (F.lit(1.0) + st))
    order = [F.col("priority_score").desc_nulls_last(),
             F.col("expected_recovery_value").desc_nulls_last(),
             F.col("model_score").desc_nulls_last(), F.col("sk_id_curr").asc_nulls_first(),
             F.xxhash64(*[F.col(c) for c in cols]).asc()]
    ranked = with_row_index(scored, order, "priority_rank", total_col="_scored_rows")
    return (ranked
            .withColumn("priority_decile",
                        proportional_decile(F.col("priority_rank"), F.col("_scored_rows")))
            .withColumn("model_name", F.lit(bundle.name))
            .withColumn("scored_at_utc", F.lit(scored_at or run_timestamp()))
            .drop("_scored_rows"))

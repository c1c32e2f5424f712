"""Why an account scores as it does: the features that push its score most."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frame import ID_COLUMN, clean_number
from .models import standard_coefficients

REASONS = 5


def linear_terms(model: PipelineModel) -> tuple[list[float], list[float], float]:
    """What a fitted logistic pipeline adds up: a slope and a centre per raw feature, and the intercept.

    A feature adds slope * (value - centre) to the log-odds of label 1.
    """
    _, _, scaler, population, *_, regression = model.stages
    scale = [factor / deviation if deviation else 0.0
             for factor, deviation in zip(population.getScalingVec(), scaler.std)]
    slopes = [float(coefficient * each) for coefficient, each in zip(standard_coefficients(model), scale)]
    return slopes, [float(mean) for mean in scaler.mean], float(regression.intercept)


def explain_scores(model: PipelineModel, features: list[str], rows: DataFrame, k: int = REASONS) -> DataFrame:
    """The ``k`` largest contributions to the log-odds of each row's score, with all others as one sum.

    ``features`` are in the order in which the model learned them. Missing values count as 0, as in
    training. Each row is explained by itself, so repeated rows repeat their reasons.
    """
    slopes, centres, intercept = linear_terms(model)
    terms = F.array(*[
        F.struct((-F.abs(F.lit(slope) * (clean_number(name) - centre))).alias("order"), F.lit(name).alias("feature"),
                 clean_number(name).alias("feature_value"),
                 (F.lit(slope) * (clean_number(name) - centre)).alias("contribution"))
        for name, slope, centre in zip(features, slopes, centres)])
    ordered = rows.select(ID_COLUMN, F.sort_array(terms).alias("terms"))
    total = F.aggregate(F.slice("terms", k + 1, len(features)), F.lit(intercept),
                        lambda added, term: added + term["contribution"])
    top = F.slice("terms", 1, k)
    odds = F.aggregate(top, F.col("other_contributions"), lambda added, term: added + term["contribution"])
    return (ordered.withColumn("other_contributions", total).withColumn("recovery_score", 1 / (1 + F.exp(-odds)))
            .select(ID_COLUMN, "other_contributions", "recovery_score", F.posexplode(top).alias("place", "term"))
            .select(ID_COLUMN, (F.col("place") + 1).alias("reason_rank"), "term.feature", "term.feature_value",
                    "term.contribution", "other_contributions", "recovery_score"))

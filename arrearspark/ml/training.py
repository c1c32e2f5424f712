"""Champion training and the save/reload check."""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frame import TrainingFrame, training_frame
from .models import ModelBundle, fit_candidates, load_bundle, save_bundle, save_model
from .scoring import predict_scores
from .splits import stratified_split, time_column, time_split


def split_frame(frame: TrainingFrame) -> DataFrame:
    """Time-ordered split when the frame has a time column and both sides keep two
    classes; otherwise the seeded stratified split."""
    tcol = time_column(frame.df)
    if tcol is not None:
        sided = time_split(frame.df, tcol, "label", frame.id_column)
        if sided.filter(F.col("side").isNotNull()).limit(1).count() > 0:
            return sided
    return stratified_split(frame.df)


def train_and_save(frame: TrainingFrame, path: str, with_boosted: bool = True,
                   relation_name: str = "mart_model_features") -> DataFrame:
    """Fit the candidates, save the champion bundle at ``path``, return the metrics table."""
    result = fit_candidates(frame, split_frame(frame), with_boosted=with_boosted)
    save_bundle(result, frame, path, relation_name)
    return result.metrics


def train_from_each(relations: Mapping[str, DataFrame], with_boosted: bool = True) -> DataFrame:
    """Train on each relation by itself and report what its label and features are good for.

    One row per relation, with the champion's held-out metrics. Where the label has one class,
    nothing is trained and the row says so.
    """
    def train(name: str) -> tuple:
        frame = training_frame(relations[name])
        rows, positive, kinds = frame.df.agg(
            F.count("*"), F.count_if(F.col("label") == 1), F.count_distinct("label")).first()
        trained = (None,) * 5
        if kinds > 1:
            result = fit_candidates(frame, split_frame(frame), with_boosted=with_boosted)
            best = result.evaluation[result.champion_name]
            trained = (result.train_rows, result.test_rows, result.champion_name, best["roc_auc"], best["pr_auc"])
        return name, frame.target_column, len(frame.features), rows, positive, kinds > 1, *trained

    # Each learner runs many short jobs one after another, so the relations share the cluster.
    with ThreadPoolExecutor(max_workers=len(relations)) as pool:
        report = list(pool.map(train, relations))
    return next(iter(relations.values())).sparkSession.createDataFrame(
        report, "relation_name string, target_column string, feature_count int, row_count long, "
                "positive_rows long, trained boolean, train_rows long, test_rows long, champion_model string, "
                "roc_auc double, pr_auc double")


def reload_and_rescore(bundle: ModelBundle, features: DataFrame, path: str) -> DataFrame:
    """Score with ``bundle``, save it at ``path``, reload it in a new session, score again.

    The result holds both scores per row; they must agree to rounding.
    """
    save_model(bundle, path)
    fresh = features.sparkSession.newSession()
    reloaded = load_bundle(fresh, path)
    first = predict_scores(bundle, features, keep=features.columns).withColumnRenamed(
        "model_score", "model_score_saved")
    second = predict_scores(ModelBundle(reloaded.model, reloaded.metadata), first,
                            keep=first.columns).withColumnRenamed(
        "model_score", "model_score_reloaded")
    return second.select("sk_id_curr", "model_score_saved", "model_score_reloaded")

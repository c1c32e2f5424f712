"""How the work is dealt out: no task's share grows with the input, and nothing is computed twice."""

from __future__ import annotations

import random
import re
import threading

import pytest
from builders import staging
from pyspark.ml import Pipeline

from arrearspark import jobs, session
from arrearspark.ml import models, splits
from arrearspark.ml.frame import TrainingFrame
from arrearspark.ml.models import sized_for_training
from arrearspark.plans.relations import RelationGraph


def _months(spark):
    loans = [{"sk_id_prev": loan, "sk_id_curr": loan % 40, "name_contract_type": "Cash loans",
              "name_contract_status": "Approved", "days_decision": -100} for loan in range(80)]
    months = [{"sk_id_prev": loan, "months_balance": -month, "cnt_instalment_future": 1.0, "sk_dpd": loan % 3,
               "sk_dpd_def": 0} for loan in range(80) for month in range(12)]
    return staging(spark, previous_application=loans, pos_cash_balance=months)


def test_monthly_rows_are_dealt_among_more_tasks_as_they_grow(spark, monkeypatch):
    tables = _months(spark)
    names = ["fact_account_monthly_snapshot", "mart_monthly_behavior", "monthly_behavior_newest_months"]
    usual = {name: sorted(RelationGraph(spark, tables).relation(name).collect()) for name in names}
    monkeypatch.setattr(session, "ROWS_PER_TASK", 10)
    graph = RelationGraph(spark, tables)
    for name in names:
        assert graph.relation(name).rdd.getNumPartitions() == 96, name
        assert sorted(graph.relation(name).collect()) == usual[name]


def test_monthly_feeds_meet_their_loans_in_as_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 10)
    snapshot = RelationGraph(spark, _months(spark)).fact_account_monthly_snapshot
    plan = snapshot._jdf.queryExecution().executedPlan().toString()
    assert set(re.findall(r"hashpartitioning\(sk_id_prev#\w+, (\d+)\)", plan)) == {"96"}


def test_training_rows_fill_all_cores_evenly(spark):
    cores = spark.sparkContext.defaultParallelism
    train = sized_for_training(spark.range(10_001 * cores))
    sizes = train.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()
    train.unpersist()
    assert len(sizes) == cores and max(sizes) < 1.1 * min(sizes)


def test_features_and_labels_read_the_payments_once(spark, sample_small):
    features = RelationGraph.from_folder(spark, sample_small).mart_model_features
    plan = features._jdf.queryExecution().optimizedPlan().toString()
    # Once for the totals of each account, and once for its last rows.
    assert sum("num_instalment_version#" in line for line in plan.splitlines() if "Relation [" in line) == 2


def test_features_are_stored_before_a_model_is_trained_on_them(spark, sample_small, scratch_dir):
    graph = jobs._graph_to_score(spark, sample_small, f"{scratch_dir}/no_model")
    files = graph.mart_model_features.inputFiles()
    assert files and all("training_features" in file for file in files)


def test_candidates_are_fitted_at_the_same_time(spark, monkeypatch):
    both = threading.Barrier(2, timeout=60)

    class Waiting:
        def __init__(self, pipeline):
            self.pipeline = pipeline

        def fit(self, rows):
            both.wait()  # fails unless the other candidate is being fitted too
            return self.pipeline.fit(rows)

    for name in ("logistic_pipeline", "boosted_pipeline"):
        build = getattr(models, name)
        monkeypatch.setattr(models, name, lambda *args, build=build: Waiting(build(*args)))
    rows = [(i, i % 2, float(i % 7 + 3 * (i % 2)), "test" if i % 5 == 0 else "train") for i in range(60)]
    sided = spark.createDataFrame(rows, "sk_id_curr long, label int, x double, side string")
    result = models.fit_candidates(TrainingFrame(sided, ["x"]), sided, boosted=models.BoostedTreeSettings(rounds=2))
    assert [r.model_name for r in result.metrics.collect()] == [models.LOGISTIC, models.BOOSTED]
    assert (result.train_rows, result.test_rows) == (48, 12)


def test_features_that_repeat_each_other_need_few_passes(spark):
    draw = random.Random(7)
    rows = []
    for _ in range(600):
        base = [draw.gauss(0, 1) for _ in range(4)]
        near = [value + draw.gauss(0, 0.01) for value in base for _ in range(3)]
        rows.append((int(sum(near) + 20 * (near[0] - near[1]) + draw.gauss(0, 2) > 0), 1.0, *base, base[0], *near))
    names = [f"f{at}" for at in range(17)]
    frame = spark.createDataFrame(
        rows, f"label int, {models.WEIGHT} double, " + ", ".join(f"{n} double" for n in names)).coalesce(1).persist()
    # The light penalty of a large table, under which features that repeat each other slow the fit down.
    turned = models.logistic_pipeline(names, 1_000_000).fit(frame)
    *steps, axes, regression = models.logistic_pipeline(names, 1_000_000).getStages()
    plain = Pipeline(stages=[*steps, regression.copy().setFeaturesCol("_standard")]).fit(frame)
    frame.unpersist()
    assert 2 * turned.stages[-1].summary.totalIterations < plain.stages[-1].summary.totalIterations
    assert turned.stages[-1].summary.objectiveHistory[-1] == pytest.approx(
        plain.stages[-1].summary.objectiveHistory[-1], rel=1e-4)
    assert len(models.standard_coefficients(turned)) == len(names)


def test_a_split_sorts_keys_only_and_counts_copies(spark, monkeypatch):
    sorted_columns = []

    def ranked(df, *args, rank=splits.with_row_index, **options):
        sorted_columns.extend(df.columns)
        return rank(df, *args, **options)

    monkeypatch.setattr(splits, "with_row_index", ranked)
    rows = spark.createDataFrame([(1, at % 2, 0.5) for at in range(50)], "sk_id_curr long, label int, x double")
    sides = splits.stratified_split(rows).groupBy("label", "side").count().collect()
    assert sorted(map(tuple, sides)) == [(0, "test", 5), (0, "train", 20), (1, "test", 5), (1, "train", 20)]
    assert "x" not in sorted_columns

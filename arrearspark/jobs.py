"""Runnable jobs: each takes a session and the folder of staging sources.

Every job reads the staging tables from ``data_dir`` (one
``{table}.parquet`` per table), builds what it needs through the relation
graph and returns a DataFrame; none collects rows. Jobs that write (builds,
models, exports) put their output under the session's workspace, in a folder
derived from ``data_dir`` so a rerun replaces the earlier output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import __version__
from .ml import applications as ml_applications
from .ml import backtest as ml_backtest
from .ml import drift as ml_drift
from .ml import explain as ml_explain
from .ml import frame as ml_frame
from .ml import labels as ml_labels
from .ml import metrics as ml_metrics
from .ml import models as ml_models
from .ml import preprocess as ml_preprocess
from .ml import recoveries as ml_recoveries
from .ml import scoring as ml_scoring
from .ml import splits as ml_splits
from .ml import training as ml_training
from .operators import approximate, arrears, facts, portfolio, quality, reports, rules
from .plans import build as plan_build
from .plans import cleaning
from .plans import custom_sql
from .plans import refresh as plan_refresh
from .plans.relations import RelationGraph
from .schemas import STAGING_SCHEMAS
from .session import input_fingerprint, workspace_for
from .sources import csv_io, loader, staging
from .sources.warehouse import Warehouse


# What a caller needs from the work queue: who comes when, why, and what to do.
QUEUE_SUMMARY = [
    "sk_id_curr", "priority_rank", "priority_decile", "proxy_recovery_label", "recovery_propensity_baseline",
    "expected_recovery_value_proxy", "priority_score_baseline", "risk_band", "next_best_action",
]


def _graph(spark: SparkSession, data_dir: str) -> RelationGraph:
    return RelationGraph.from_folder(spark, data_dir)


# Dimensions and facts
def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer bands and flags per application row."""
    return _graph(spark, data_dir).dim_customer


def dim_loan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan attributes and affordability ratios per application row."""
    return _graph(spark, data_dir).dim_loan


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct month indexes of the monthly snapshot with band and flags."""
    return _graph(spark, data_dir).dim_time


def fact_installment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment rows sequenced per account with lateness and rolling delays."""
    return _graph(spark, data_dir).fact_installment


def fact_installment_chronological(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment rows sequenced per account by due date instead of instalment number."""
    return _graph(spark, data_dir).fact_installment_chronological


def fact_collection_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment rows with a late flag and lateness bucket."""
    return _graph(spark, data_dir).fact_collection_event


def fact_previous_loan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earlier applications with flags, ratios and decision recency."""
    return _graph(spark, data_dir).fact_previous_loan


def fact_bureau_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bureau records with their monthly history summarised."""
    return _graph(spark, data_dir).fact_bureau_snapshot


def fact_account_monthly_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three monthly feeds per account and month index."""
    return _graph(spark, data_dir).fact_account_monthly_snapshot


# Marts
def mart_installment_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-account payment behaviour."""
    return _graph(spark, data_dir).mart_installment_behavior


def mart_bureau_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-account bureau exposure."""
    return _graph(spark, data_dir).mart_bureau_history


def mart_previous_application_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-account summary of earlier applications."""
    return _graph(spark, data_dir).mart_previous_application_summary


def mart_monthly_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-account monthly stress rates and totals."""
    return _graph(spark, data_dir).mart_monthly_behavior


def monthly_behavior_newest_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-account stress rates over the newest months."""
    return _graph(spark, data_dir).monthly_behavior_newest_months


def mart_recovery_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-account scope flag, proxy label, delinquency bucket and reason."""
    return _graph(spark, data_dir).mart_recovery_labels


def mart_model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled account feature table."""
    return _graph(spark, data_dir).mart_model_features


# Rules, queue and reports
def baseline_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-based propensity and valuation balance per featured account."""
    return _graph(spark, data_dir).baseline_propensity


def segment_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments per featured account."""
    return _graph(spark, data_dir).segment_accounts


def mart_delinquency_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aging label and rank per featured account."""
    return _graph(spark, data_dir).mart_delinquency_aging


def mart_recovery_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected recovery value and baseline priority per featured account."""
    return _graph(spark, data_dir).mart_recovery_score


def mart_contact_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ranked collections work queue."""
    return _graph(spark, data_dir).mart_contact_priority


def vw_kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue KPIs by band combination."""
    return _graph(spark, data_dir).vw_kpi_summary


def vw_recovery_cohort_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue outcomes by customer cohort."""
    return _graph(spark, data_dir).vw_recovery_cohort_summary


def vw_channel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue load per channel and queue band."""
    return _graph(spark, data_dir).vw_channel_summary


def top_queue(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The first k accounts of the baseline queue."""
    return rules.top_queue(_graph(spark, data_dir).mart_model_features, k)


def aging_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Featured accounts per aging bucket with balances and shares."""
    return reports.aging_distribution(_graph(spark, data_dir).mart_delinquency_aging)


def contact_first_slice(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Who to contact first, from payments and applications alone."""
    g = _graph(spark, data_dir)
    return rules.contact_first_slice(g.mart_installment_behavior, g.mart_recovery_labels,
                                     g.dim_loan, k)


def delinquency_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How loans move between days-past-due buckets from one month to the next."""
    staged = _graph(spark, data_dir).staging
    return portfolio.delinquency_roll_rates(staged["pos_cash_balance"], staged["credit_card_balance"])


def loan_vintage_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of loans ever more than 30 days late, per year of approval and loan age."""
    staged = _graph(spark, data_dir).staging
    return portfolio.loan_vintage_curves(staged["previous_application"], staged["installments_payments"])


def account_overdue_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The periods in which each account was behind, and whether it is overdue today."""
    return arrears.account_overdue_spells(_graph(spark, data_dir).staging["installments_payments"])


def overdue_recovery_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much overdue money comes in later, and how fast, per year in which it fell due."""
    return arrears.overdue_recovery_curves(_graph(spark, data_dir).staging["installments_payments"])


def monthly_behavior_chronological_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default queue beside one with newest-month stress rates and payments in due-day order."""
    option = RelationGraph(spark, _graph(spark, data_dir).staging, chronological=True, newest_months=True)
    return reports.compare_queues(_graph(spark, data_dir).mart_contact_priority, option.mart_contact_priority)


# Quality checks
def clean_staging_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write clean copies of the staging tables and report what became of the rows of each."""
    return cleaning.clean_staging_tables(spark, _graph(spark, data_dir).staging,
                                         Warehouse(spark, workspace_for(spark, data_dir, "clean")))


def dq_table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count per staging table."""
    return quality.dq_table_row_counts(_graph(spark, data_dir).staging)


def dq_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate key groups per staging table."""
    return _graph(spark, data_dir).dq_duplicate_keys


def dq_null_key_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL key rows per check."""
    return quality.dq_null_key_rows(_graph(spark, data_dir).staging)


def dq_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orphan child rows per link."""
    return _graph(spark, data_dir).dq_orphan_keys


def vw_data_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """All staging quality checks with status and message."""
    return _graph(spark, data_dir).vw_data_quality_summary


# Learning: training frame, splits, weights, scaling, models, metrics, scoring
def _training(spark: SparkSession, data_dir: str) -> ml_frame.TrainingFrame:
    return ml_frame.training_frame(_graph(spark, data_dir).mart_model_features)


def model_location(spark: SparkSession, data_dir: str) -> str:
    """Where the champion bundle for ``data_dir`` is saved."""
    return workspace_for(spark, data_dir, "models") + "/champion"


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced class weights over all training rows."""
    return ml_models.class_weights(_training(spark, data_dir).df)


def impute_and_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, mean and population deviation of every feature over all training rows."""
    frame = _training(spark, data_dir)
    return ml_preprocess.feature_statistics(frame.df, frame.features)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 80/20 split stratified by label."""
    frame = _training(spark, data_dir)
    return ml_splits.stratified_split(frame.df).select(frame.id_column, "label", "side")


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """80/20 split in time order of each account's latest month index."""
    frame = _training(spark, data_dir)
    timed = frame.df.withColumn(
        "month_index", F.col("monthly_latest_snapshot_month_index").cast("long"))
    return ml_splits.time_split(timed, "month_index").select(
        frame.id_column, "month_index", "label", "side")


def _train_side(spark: SparkSession, data_dir: str):
    frame = _training(spark, data_dir)
    sided = ml_splits.stratified_split(frame.df)
    train = ml_models.with_class_weights(sided.filter(F.col("side") == "train"))
    return frame, ml_models.sized_for_training(train)


def fit_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the weighted L2 logistic regression fitted on the train side."""
    frame, train = _train_side(spark, data_dir)
    try:
        model = ml_models.logistic_pipeline(frame.features, train.count()).fit(train)
        return ml_models.logistic_coefficients(spark, model, frame.features)
    finally:
        train.unpersist()


def fit_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature importances of the balanced boosted trees fitted on the train side."""
    frame, train = _train_side(spark, data_dir)
    try:
        model = ml_models.boosted_pipeline(frame.features).fit(train)
        return ml_models.tree_importances(spark, model, frame.features)
    finally:
        train.unpersist()


def evaluate_baseline_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five metrics of the rule-based propensity against the proxy label."""
    feats = _graph(spark, data_dir).mart_model_features
    return ml_metrics.evaluate_scores(feats, "proxy_recovery_label",
                                      "recovery_propensity_baseline")


def median_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fallback label: propensity at or above its exact median."""
    return ml_labels.median_label(_graph(spark, data_dir).mart_recovery_score,
                                  "recovery_propensity")


def train_recovery_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train both candidates, evaluate on held-out rows, save the champion bundle."""
    return ml_training.train_and_save(_training(spark, data_dir),
                                      model_location(spark, data_dir))


def _graph_to_score(spark: SparkSession, data_dir: str, model_path: str) -> RelationGraph:
    """The relations, with the feature table stored if a model is yet to be trained on it.

    Training and scoring then read the same rows instead of computing them twice."""
    graph = _graph(spark, data_dir)
    if not ml_models.bundle_exists(spark, model_path):
        wh = _warehouse(spark, data_dir)
        wh.write_relation(graph.mart_model_features, "training_features")
        graph.__dict__["mart_model_features"] = wh.read_relation("training_features")
    return graph


def _bundle(spark: SparkSession, data_dir: str, features: DataFrame) -> ml_models.ModelBundle:
    """The saved champion for ``data_dir``, trained on ``features`` first when none is saved."""
    path = model_location(spark, data_dir)
    if not ml_models.bundle_exists(spark, path):
        ml_training.train_and_save(ml_frame.training_frame(features), path)
    return ml_models.load_bundle(spark, path)


def train_from_each_relation(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each relation that a model can be trained on yields, with its own or the fallback label."""
    graph = _graph(spark, data_dir)
    relations = {name: graph.staging[name] if name in STAGING_SCHEMAS else graph.relation(name)
                 for name in ml_frame.TRAINING_RELATIONS}
    return ml_training.train_from_each(relations)


def backtest_recovery_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the rules and a model of one year predict the recoveries of the next."""
    staged = _graph(spark, data_dir).staging
    return ml_backtest.backtest_recovery_model(staged["application_train"], staged["installments_payments"])


def _account_history(graph: RelationGraph) -> list[DataFrame]:
    """What is known of an account before its application is decided."""
    return [graph.mart_installment_behavior, graph.mart_bureau_history,
            graph.mart_previous_application_summary, graph.mart_monthly_behavior]


def score_open_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default probability and risk rank of every open application.

    The model is trained on the decided applications once, and saved with its held-out metrics."""
    graph = _graph(spark, data_dir)
    history = _account_history(graph)
    path = workspace_for(spark, data_dir, "models") + "/open_applications"
    if not ml_models.bundle_exists(spark, path):
        decided = ml_applications.application_features(graph.staging["application_train"], history)
        ml_training.train_and_save(decided, path, relation_name="application_train")
    waiting = ml_applications.application_features(graph.staging["application_test"], history)
    return ml_applications.rank_by_risk(ml_models.load_bundle(spark, path), waiting.df)


def check_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each feature of the open applications differs from that of the decided ones."""
    graph = _graph(spark, data_dir)
    history = _account_history(graph)
    decided, features = ml_applications.application_rows(graph.staging["application_train"], history)
    waiting, _ = ml_applications.application_rows(graph.staging["application_test"], history)
    return ml_drift.feature_drift(decided, waiting, features)


def forecast_recoveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts ranked by the overdue money expected within 90 days.

    The errors of a trial forecast are stored as the relation ``recovery_forecast_errors``."""
    payments = _graph(spark, data_dir).staging["installments_payments"]
    past = ml_recoveries.past_accounts(payments)
    _warehouse(spark, data_dir).write_relation(ml_recoveries.forecast_errors(past), "recovery_forecast_errors")
    return ml_recoveries.forecast_recoveries(payments, past)


def explain_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The features that push each account's recovery score most, by the logistic regression."""
    path = model_location(spark, data_dir)
    if not ml_models.bundle_exists(spark, path):
        # The same fit without the slower candidate, which explains nothing.
        path = workspace_for(spark, data_dir, "models") + "/logistic"
    features = _graph_to_score(spark, data_dir, path).mart_model_features
    if not ml_models.bundle_exists(spark, path):
        ml_training.train_and_save(ml_frame.training_frame(features), path, with_boosted=False)
    bundle = ml_models.load_bundle(spark, path)
    model = ml_models.load_candidate(spark, path, ml_models.LOGISTIC)
    return ml_explain.explain_scores(model, bundle.feature_columns, features)


def predict_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved champion's probability of recovery per featured account."""
    features = _graph_to_score(spark, data_dir, model_location(spark, data_dir)).mart_model_features
    return ml_scoring.predict_scores(_bundle(spark, data_dir, features), features)


def scored_accounts_table(spark: SparkSession, data_dir: str, graph: RelationGraph | None = None) -> DataFrame:
    """Score the features with the champion and replace the stored scored-accounts table."""
    graph = graph or _graph_to_score(spark, data_dir, model_location(spark, data_dir))
    features = graph.mart_model_features
    return _store_scores(_bundle(spark, data_dir, features), _warehouse(spark, data_dir), features)


def _store_scores(bundle: ml_models.ModelBundle, wh: Warehouse, features: DataFrame) -> DataFrame:
    """Replace the stored scores, and note the model that they are of."""
    wh.write_relation(ml_scoring.score_accounts(bundle, features), "mart_scored_accounts")
    wh.write_relation(wh.spark.createDataFrame([(bundle.model_id,)], "model_id string"), "scored_by")
    return wh.read_relation("mart_scored_accounts")


def score_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model-based work queue: score, value, priority, rank and decile per account."""
    return scored_accounts_table(spark, data_dir).select(*ml_scoring.SCORED_COLUMNS)


def _last_scores(spark: SparkSession, data_dir: str, graph: RelationGraph | None = None) -> DataFrame:
    """The stored scores of the present source files and model; scored first if there are none."""
    wh, path = _warehouse(spark, data_dir), model_location(spark, data_dir)
    if (wh.has_relation("scored_by") and ml_models.bundle_exists(spark, path)
            and wh.read_relation("scored_by").first()[0] == ml_models.load_bundle(spark, path).model_id):
        return wh.read_relation("mart_scored_accounts")
    return scored_accounts_table(spark, data_dir, graph)


def top_decile_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """First decile of the model-based queue."""
    return reports.top_decile_queue(
        _last_scores(spark, data_dir).select(*ml_scoring.SCORED_COLUMNS))


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of model scores with positive counts per bin."""
    return reports.score_distribution(_last_scores(spark, data_dir))


def compare_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-based against model-based queue per risk band."""
    graph = _graph_to_score(spark, data_dir, model_location(spark, data_dir))
    scores = _last_scores(spark, data_dir, graph)
    return reports.compare_scores(graph.mart_contact_priority, scores)


def model_reload_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores from the champion next to scores from a saved copy reloaded in a new session."""
    path = workspace_for(spark, data_dir, "models") + "/reload_check"
    features = _graph_to_score(spark, data_dir, model_location(spark, data_dir)).mart_model_features
    return ml_training.reload_and_rescore(_bundle(spark, data_dir, features), features, path)


# Loading, building, gating, exporting and the full refresh
def _warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    return Warehouse(spark, workspace_for(spark, data_dir, "warehouse"))


def load_staging_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the nine raw sources into replaced staging tables; rows loaded per table."""
    return loader.load_staging_tables(spark, loader.sources_in(spark, data_dir),
                                      _warehouse(spark, data_dir))


def normalize_table_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging table name of every raw file name in the data dictionary."""
    return staging.normalize_table_names(
        staging.read_parquet_table(spark, data_dir, "column_descriptions"))


def build_warehouse(spark: SparkSession, data_dir: str, sql_files: Sequence[str] = ()) -> DataFrame:
    """Load staging, rebuild every table and view, and report each relation's rows.

    ``sql_files`` are run in order over the new build."""
    load_staging_tables(spark, data_dir)
    return plan_build.build_warehouse(spark, _warehouse(spark, data_dir), sql_files=sql_files)


def refresh_queue(spark: SparkSession, data_dir: str, sql_files: Sequence[str] = ()) -> DataFrame:
    """Load a folder of raw CSV or Parquet files, rebuild the warehouse and return the work queue."""
    build_warehouse(spark, data_dir, sql_files)
    return _warehouse(spark, data_dir).table("mart_contact_priority").select(*QUEUE_SUMMARY)


def _built(spark: SparkSession, data_dir: str) -> Warehouse:
    """The warehouse with a finished build of the present source files."""
    wh = _warehouse(spark, data_dir)
    if wh.current_build() is None:
        load_staging_tables(spark, data_dir)
        plan_build.build_warehouse(spark, wh)
    return wh


def _built_and_scored(spark: SparkSession, data_dir: str) -> Warehouse:
    """The warehouse with a finished build, a champion model and the scored table."""
    wh = _built(spark, data_dir)
    features = plan_build.BuiltRelations(spark, wh).get("mart_model_features")
    _store_scores(_bundle(spark, data_dir, features), wh, features)
    return wh


def validate_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gate the finished build: relations, quality checks, outputs, scores and model.

    It only checks; what is missing fails the gate."""
    return plan_build.validate_warehouse(spark, _warehouse(spark, data_dir),
                                         model_location(spark, data_dir), require_scored=True)


def build_and_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, train and score where that is still to be done, then gate the result."""
    _built_and_scored(spark, data_dir)
    return validate_warehouse(spark, data_dir)


def export_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the dashboard relations as header CSV files; one row per file written."""
    wh = _built_and_scored(spark, data_dir)
    return plan_build.export_dashboard(spark, wh, workspace_for(spark, data_dir, "exports"))


def run_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, build, train, score, validate and export as one resumable run.

    Changed source files start a new run."""
    return plan_refresh.run_full_refresh(
        spark, loader.sources_in(spark, data_dir), workspace_for(spark, data_dir, "refresh"),
        run_id=f"v{__version__}-{input_fingerprint(spark, data_dir)}")


def write_read_relation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace-write the payments table as a named relation and read it back."""
    wh = _warehouse(spark, data_dir)
    wh.write_relation(staging.read_parquet_table(spark, data_dir, "installments_payments"),
                      "installments_payments")
    return wh.read_relation("installments_payments")


def csv_roundtrip_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications written as header CSV and read back with the declared schema."""
    apps = staging.read_parquet_table(spark, data_dir, "application_train")
    return csv_io.csv_roundtrip(apps, workspace_for(spark, data_dir, "csv") + "/application_train",
                                STAGING_SCHEMAS["application_train"])


def run_custom_sql_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the example SQL scripts over the built relations; the last statement's result."""
    plan_build.register_views(spark, _built(spark, data_dir))
    return custom_sql.run_scripts(spark, custom_sql.example_scripts())


# Sketch-based summaries
def _payment_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.payment_lateness(
        staging.read_parquet_table(spark, data_dir, "installments_payments"))


def approx_distinct_accounts_by_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct accounts per lateness bucket."""
    return approximate.approx_distinct_accounts_by_bucket(
        _payment_lateness(spark, data_dir))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate delay quantiles per lateness bucket."""
    return approximate.approx_delay_quantiles(_payment_lateness(spark, data_dir))


def approx_top_late_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 accounts with the most late payment rows."""
    return approximate.approx_top_late_accounts(_payment_lateness(spark, data_dir))

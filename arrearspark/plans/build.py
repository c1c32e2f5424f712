"""Warehouse build, validation gate and dashboard export.

The build writes every table in dependency order and reads it back before
the relations that depend on it are planned, so each table is computed once
and later plans start from files, not from a long lineage. Views are
registered over the finished build. The build is published only after its
last table is written.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.rules import DEFAULT_POLICY, Policy
from ..schemas import QUALITY_TABLES
from ..sources.csv_io import write_csv
from ..session import path_exists
from ..sources.warehouse import Warehouse
from .custom_sql import run_sql_files
from .relations import WAREHOUSE_TABLES, WAREHOUSE_VIEWS, RelationGraph


class StagingVersions:
    """Fixed versions of staging tables, read lazily by name."""

    def __init__(self, spark: SparkSession, paths: dict[str, str]):
        self.spark = spark
        self.paths = paths
        self._cache: dict[str, DataFrame] = {}

    def __contains__(self, name: str) -> bool:
        return name in self.paths

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = self.spark.read.parquet(self.paths[name])
        return self._cache[name]


# The tables grouped by dependency: each level reads only staging and earlier levels.
BUILD_LEVELS = [
    ["dim_customer", "dim_loan", "dim_risk_band", "dim_channel", "fact_installment",
     "fact_previous_loan", "fact_bureau_snapshot", "fact_account_monthly_snapshot",
     "mart_installment_behavior"],
    ["fact_collection_event", "dim_time", "mart_bureau_history",
     "mart_previous_application_summary", "mart_monthly_behavior"],
    ["mart_recovery_labels"],
    ["mart_model_features"],
    ["mart_delinquency_aging", "mart_recovery_score", "mart_contact_priority"],
]
# Tables of one level written at the same time.
CONCURRENT_WRITES = 4


def build_warehouse(spark: SparkSession, warehouse: Warehouse,
                    policy: Policy = DEFAULT_POLICY, sql_files: Sequence[str] = (),
                    prepared: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Rebuild the 19 tables and 8 views from staging; one row per relation with its count.

    Levels run in dependency order; the tables of one level are independent
    and are written concurrently. Every table is read back from its files
    before the next level is planned. ``sql_files`` run last, over the new build.
    Relations given in ``prepared`` are written as they are; the others are derived from them.
    """
    staging = warehouse.staging_paths()
    graph = RelationGraph(spark, StagingVersions(spark, staging), policy)
    graph.__dict__.update(prepared or {})
    build_id = warehouse.new_version_id()
    counts: dict[str, int] = {}

    def write(name: str) -> tuple[str, DataFrame]:
        path = warehouse.build_path(build_id, name)
        df = graph.relation(name)
        if name == "mart_contact_priority":
            df = df.sortWithinPartitions("priority_rank")
        df.write.mode("overwrite").parquet(path)
        stored = spark.read.parquet(path)
        counts[name] = stored.count()
        return name, stored

    with ThreadPoolExecutor(max_workers=CONCURRENT_WRITES) as pool:
        for level in BUILD_LEVELS:
            for name, stored in pool.map(write, level):
                graph.__dict__[name] = stored
        views = list(pool.map(lambda v: (v, graph.relation(v).count()), WAREHOUSE_VIEWS))
    entries = [{"relation_name": t, "kind": "table", "row_count": counts[t]}
               for t in WAREHOUSE_TABLES]
    entries += [{"relation_name": v, "kind": "view", "row_count": n} for v, n in views]
    warehouse.publish(build_id, entries, staging)
    register_views(spark, warehouse)
    run_sql_files(spark, sql_files)
    return spark.createDataFrame([(e["relation_name"], e["kind"], e["row_count"]) for e in entries],
                                 "relation_name string, kind string, row_count bigint")


class BuiltRelations:
    """Any relation of the current build by name: tables, views and the scored queue."""

    def __init__(self, spark: SparkSession, warehouse: Warehouse):
        self.spark = spark
        self.warehouse = warehouse
        self.build = warehouse.current_build()
        self.tables = set() if self.build is None else {
            r["relation_name"] for r in self.build["relations"] if r["kind"] == "table"}
        self.views = set() if self.build is None else {
            r["relation_name"] for r in self.build["relations"] if r["kind"] == "view"}
        self.staging = StagingVersions(
            spark, self.build["staging"] if self.build else warehouse.staging_paths())
        self.graph = RelationGraph(spark, self.staging)
        for t in self.tables:
            self.graph.__dict__[t] = spark.read.parquet(
                warehouse.build_path(self.build["build_id"], t))

    def exists(self, name: str) -> bool:
        if name in self.tables or name in self.views:
            return True
        if name == "mart_scored_accounts":
            return self.warehouse.has_relation(name)
        return name in QUALITY_TABLES and name in self.staging

    def get(self, name: str) -> DataFrame:
        if name == "mart_scored_accounts":
            return self.warehouse.read_relation(name)
        if not self.exists(name):
            raise LookupError(f"relation {name} does not exist")
        if name in QUALITY_TABLES:
            return self.staging[name]
        return self.graph.relation(name)


def register_views(spark: SparkSession, warehouse: Warehouse) -> list[str]:
    """Register the current build's tables, views, staging and scored accounts as temp views."""
    built = BuiltRelations(spark, warehouse)
    names = [*sorted(built.tables | built.views),
             *(n for n in (*QUALITY_TABLES, "mart_scored_accounts") if built.exists(n))]
    for name in names:
        built.get(name).createOrReplaceTempView(name)
    return names


REQUIRED_RELATIONS = [
    "application_train", "installments_payments", "fact_installment", "mart_model_features",
    "mart_contact_priority", "vw_kpi_summary", "vw_data_quality_summary",
]


@dataclass
class GateCheck:
    check_name: str
    observed: int
    passed: bool


def model_loads(path: str | None) -> bool:
    spark = SparkSession.getActiveSession()
    if not path or spark is None or not path_exists(spark, f"{path}/model/metadata"):
        return False
    try:
        PipelineModel.load(f"{path}/model")
        return True
    except Exception:
        return False


def validate_warehouse(spark: SparkSession, warehouse: Warehouse, model_path: str | None,
                       require_scored: bool = True) -> DataFrame:
    """Gate a finished build; one row per check in order, the last one the overall gate."""
    built = BuiltRelations(spark, warehouse)
    checks: list[GateCheck] = []
    present = sum(1 for r in REQUIRED_RELATIONS if built.exists(r))
    checks.append(GateCheck("required_relations", present, present == len(REQUIRED_RELATIONS)))
    if built.exists("vw_data_quality_summary"):
        failed = built.get("vw_data_quality_summary").filter(F.col("status") == "fail").count()
        checks.append(GateCheck("quality_checks", failed, failed == 0))
    else:
        checks.append(GateCheck("quality_checks", 0, False))
    for check, rel in (("model_features_rows", "mart_model_features"),
                       ("contact_priority_rows", "mart_contact_priority")):
        rows = built.get(rel).count() if built.exists(rel) else 0
        checks.append(GateCheck(check, rows, rows > 0))
    scored = built.get("mart_scored_accounts").count() if built.exists("mart_scored_accounts") else 0
    checks.append(GateCheck("scored_accounts_rows", scored, scored > 0 or not require_scored))
    loads = model_loads(model_path)
    checks.append(GateCheck("model_loads", int(loads), loads))
    failed_checks = sum(1 for c in checks if not c.passed)
    checks.append(GateCheck("gate", failed_checks, failed_checks == 0))
    return spark.createDataFrame([(c.check_name, c.observed, c.passed) for c in checks],
                                 "check_name string, observed bigint, passed boolean")


EXPORT_RELATIONS = [
    "mart_scored_accounts", "mart_contact_priority", "mart_delinquency_aging", "vw_kpi_summary",
    "vw_recovery_cohort_summary", "vw_channel_summary", "vw_data_quality_summary",
    "dim_risk_band", "dim_channel",
]

# Exports with one row per account.
ACCOUNT_EXPORTS = {"mart_scored_accounts", "mart_contact_priority", "mart_delinquency_aging"}

# Row order of each exported file: ranks first, else the relation's key.
EXPORT_ORDER = {
    "mart_scored_accounts": ["priority_rank"],
    "mart_contact_priority": ["priority_rank"],
    "mart_delinquency_aging": ["aging_bucket_rank", "sk_id_curr"],
    "vw_kpi_summary": ["risk_band", "aging_bucket", "queue_band", "channel_recommendation"],
    "vw_recovery_cohort_summary": ["customer_age_band", "customer_income_band",
                                   "loan_contract_type", "risk_band", "aging_bucket"],
    "vw_channel_summary": ["channel_recommendation", "queue_band"],
    "vw_data_quality_summary": ["check_group", "table_name", "key_name"],
    "dim_risk_band": ["risk_band_rank"],
    "dim_channel": ["channel_rank"],
}


def export_dashboard(spark: SparkSession, warehouse: Warehouse, out_dir: str,
                     relations: list[str] | None = None) -> DataFrame:
    """One header CSV (UTF-8 with byte-order mark) per existing relation; missing ones skipped.

    Summaries and lookup tables are one file each. Relations with a row per account are a
    folder of part files, each with the header, in the order of their names.
    """
    built = BuiltRelations(spark, warehouse)
    report = []
    for name in relations or EXPORT_RELATIONS:
        if not built.exists(name):
            continue
        df = built.get(name)
        if name in EXPORT_ORDER:
            df = df.orderBy(*EXPORT_ORDER[name])
        rows = df.count()
        write_csv(df, f"{out_dir.rstrip('/')}/{name}", byte_order_mark=True,
                  single_file=name not in ACCOUNT_EXPORTS)
        report.append((name, rows))
    return spark.createDataFrame(report, "relation_name string, row_count bigint")

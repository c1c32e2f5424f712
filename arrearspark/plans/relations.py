"""The warehouse's relations as one lazily built graph of DataFrames.

Each attribute is a relation defined from staging tables or from other
relations, built on first use and then shared, so a job that needs several
relations plans each of them once. Before an action, only the rows of the monthly feeds are counted.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ..operators import dimensions, facts, marts, quality, reports, rules
from ..operators.rules import DEFAULT_POLICY, Policy
from ..session import tasks_for
from ..sources.staging import StagingTables


class RelationGraph:
    """Dimension, fact, mart, queue, report and quality relations over staging tables.

    ``staging`` maps a staging table name to its DataFrame (for example
    :class:`~arrearspark.sources.staging.StagingTables`). ``chronological`` reads each account's
    latest payments by due day, and ``newest_months`` its stress rates over the newest months.
    """

    def __init__(self, spark: SparkSession, staging: Mapping[str, DataFrame] | StagingTables,
                 policy: Policy = DEFAULT_POLICY, chronological: bool = False,
                 newest_months: bool = False):
        self.chronological = chronological
        self.newest_months = newest_months
        self.spark = spark
        self.staging = staging
        self.policy = policy
        self.profiles = quality.KeyProfiles(staging)

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str,
                    policy: Policy = DEFAULT_POLICY) -> RelationGraph:
        return cls(spark, StagingTables(spark, data_dir), policy)

    def _s(self, name: str) -> DataFrame:
        return self.staging[name]

    # Dimensions
    @cached_property
    def dim_customer(self) -> DataFrame:
        return dimensions.dim_customer(self._s("application_train"))

    @cached_property
    def dim_loan(self) -> DataFrame:
        return dimensions.dim_loan(self._s("application_train"))

    @cached_property
    def dim_risk_band(self) -> DataFrame:
        return dimensions.dim_risk_band(self.spark)

    @cached_property
    def dim_channel(self) -> DataFrame:
        return dimensions.dim_channel(self.spark)

    @cached_property
    def dim_time(self) -> DataFrame:
        return dimensions.dim_time(self.fact_account_monthly_snapshot)

    # Facts
    @cached_property
    def fact_installment(self) -> DataFrame:
        return facts.fact_installment(self._s("installments_payments"))

    @cached_property
    def fact_installment_chronological(self) -> DataFrame:
        return facts.fact_installment(self._s("installments_payments"), chronological=True)

    @cached_property
    def fact_collection_event(self) -> DataFrame:
        return facts.fact_collection_event(self.fact_installment)

    @cached_property
    def fact_previous_loan(self) -> DataFrame:
        return facts.fact_previous_loan(self._s("previous_application"))

    @cached_property
    def fact_bureau_snapshot(self) -> DataFrame:
        return facts.fact_bureau_snapshot(self._s("bureau"), self._s("bureau_balance"))

    @cached_property
    def fact_account_monthly_snapshot(self) -> DataFrame:
        return facts.fact_account_monthly_snapshot(
            self._s("bureau"), self._s("bureau_balance"), self._s("previous_application"),
            self._s("pos_cash_balance"), self._s("credit_card_balance"), self._monthly_tasks)

    @cached_property
    def _monthly_tasks(self) -> int:
        """Tasks for the monthly rows of all feeds; the monthly snapshot has no more rows than they."""
        return tasks_for(self.spark, sum(
            self._s(feed).count() for feed in ("bureau_balance", "pos_cash_balance", "credit_card_balance")))

    # Marts
    @cached_property
    def mart_installment_behavior(self) -> DataFrame:
        return marts.mart_installment_behavior(self._s("installments_payments"), self.chronological)

    @cached_property
    def mart_bureau_history(self) -> DataFrame:
        return marts.mart_bureau_history(self.fact_bureau_snapshot)

    @cached_property
    def mart_previous_application_summary(self) -> DataFrame:
        return marts.mart_previous_application_summary(self.fact_previous_loan)

    @cached_property
    def mart_monthly_behavior(self) -> DataFrame:
        return marts.mart_monthly_behavior(self.fact_account_monthly_snapshot, self.newest_months, self._monthly_tasks)

    @cached_property
    def monthly_behavior_newest_months(self) -> DataFrame:
        return marts.monthly_stress_rates(self.fact_account_monthly_snapshot, newest_first=True,
                                          tasks=self._monthly_tasks)

    @cached_property
    def mart_recovery_labels(self) -> DataFrame:
        return marts.mart_recovery_labels(self.mart_installment_behavior, self.policy)

    @cached_property
    def mart_model_features(self) -> DataFrame:
        return marts.mart_model_features(
            self.dim_customer, self.dim_loan, self.mart_installment_behavior,
            self.mart_bureau_history, self.mart_previous_application_summary,
            self.mart_monthly_behavior, self.__dict__.get("mart_recovery_labels"), self.policy)

    # Rules and queue
    @cached_property
    def baseline_propensity(self) -> DataFrame:
        return rules.baseline_propensity(self.mart_model_features, self.policy)

    @cached_property
    def segment_accounts(self) -> DataFrame:
        return rules.segment_accounts(self.mart_model_features, self.policy)

    @cached_property
    def mart_delinquency_aging(self) -> DataFrame:
        return rules.mart_delinquency_aging(self.mart_model_features)

    @cached_property
    def mart_recovery_score(self) -> DataFrame:
        return rules.mart_recovery_score(self.mart_model_features, self.policy)

    @cached_property
    def mart_contact_priority(self) -> DataFrame:
        return rules.mart_contact_priority(self.mart_model_features, self.policy)

    @cached_property
    def contact_values(self) -> DataFrame:
        """The queue's rows and values before ranking; the summaries need no rank."""
        if "mart_contact_priority" in self.__dict__:
            return self.mart_contact_priority
        return rules.contact_values(self.mart_model_features, self.policy)

    # Views
    @cached_property
    def vw_kpi_summary(self) -> DataFrame:
        return reports.vw_kpi_summary(self.contact_values)

    @cached_property
    def vw_recovery_cohort_summary(self) -> DataFrame:
        return reports.vw_recovery_cohort_summary(self.contact_values)

    @cached_property
    def vw_channel_summary(self) -> DataFrame:
        return reports.vw_channel_summary(self.contact_values)

    @cached_property
    def dq_table_row_counts(self) -> DataFrame:
        return quality.dq_table_row_counts(self.staging, self.profiles)

    @cached_property
    def dq_duplicate_keys(self) -> DataFrame:
        return quality.dq_duplicate_keys(self.staging, self.profiles)

    @cached_property
    def dq_null_key_rows(self) -> DataFrame:
        return quality.dq_null_key_rows(self.staging, self.profiles)

    @cached_property
    def dq_orphan_keys(self) -> DataFrame:
        return quality.dq_orphan_keys(self.staging, self.profiles)

    @cached_property
    def vw_data_quality_summary(self) -> DataFrame:
        return quality.vw_data_quality_summary(
            self.dq_table_row_counts, self.dq_duplicate_keys, self.dq_null_key_rows,
            self.dq_orphan_keys)

    def relation(self, name: str) -> DataFrame:
        return getattr(self, name)


# The warehouse tables in build order, then its views.
WAREHOUSE_TABLES = [
    "dim_customer", "dim_loan", "dim_risk_band", "dim_channel", "fact_installment",
    "fact_collection_event", "fact_previous_loan", "fact_bureau_snapshot",
    "fact_account_monthly_snapshot", "dim_time", "mart_installment_behavior",
    "mart_bureau_history", "mart_previous_application_summary", "mart_monthly_behavior",
    "mart_recovery_labels", "mart_model_features", "mart_delinquency_aging",
    "mart_recovery_score", "mart_contact_priority",
]
WAREHOUSE_VIEWS = [
    "vw_kpi_summary", "vw_recovery_cohort_summary", "vw_channel_summary",
    "dq_table_row_counts", "dq_duplicate_keys", "dq_null_key_rows", "dq_orphan_keys",
    "vw_data_quality_summary",
]

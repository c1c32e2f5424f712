"""Bring a finished build up to date by renewing only the accounts whose source rows changed.

A build remembers the staging versions it was made from. Tables with a newer version are compared
with the old one by account; the relations that hold a row or more per account keep the rows of all
other accounts as they are. What depends on all accounts, such as ranks, is built anew from these.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.rules import DEFAULT_POLICY, Policy
from ..session import checkpoint_dir
from ..sources.warehouse import Warehouse
from .build import BuiltRelations, StagingVersions, build_warehouse
from .relations import RelationGraph

ACCOUNT = "sk_id_curr"
ACCOUNT_TABLES = ["application_train", "previous_application", "installments_payments", "bureau"]
# Tables whose rows belong to the accounts of their parent: table -> (key, parent).
CHILD_TABLES = {
    "bureau_balance": ("sk_id_bureau", "bureau"),
    "pos_cash_balance": ("sk_id_prev", "previous_application"),
    "credit_card_balance": ("sk_id_prev", "previous_application"),
}
# Relations in which every row belongs to one account and depends on that account's rows alone.
ACCOUNT_RELATIONS = [
    "dim_customer", "dim_loan", "fact_installment", "fact_previous_loan", "fact_bureau_snapshot",
    "fact_account_monthly_snapshot", "mart_installment_behavior", "mart_bureau_history",
    "mart_previous_application_summary", "mart_monthly_behavior", "mart_model_features",
]


def changed_keys(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """The values of ``key``, NULL included, whose rows differ between two versions of a table.

    Repeated rows count: one copy more is a change, another order of the rows is none.
    """
    columns = sorted(set(before.columns) | set(after.columns))
    # Exact sums of row hashes, the old rows counted negatively, cancel out where nothing changed.
    row_hash = F.xxhash64(*columns).cast("decimal(20,0)")
    signed = (after.withColumn("_sign", F.lit(1))
              .unionByName(before.withColumn("_sign", F.lit(-1)), allowMissingColumns=True)
              .select(key, "_sign", (row_hash * F.col("_sign")).alias("_hash")))
    return (signed.groupBy(key).agg(F.sum("_sign").alias("_rows"), F.sum("_hash").alias("_hash"))
            .where("_rows <> 0 or _hash <> 0").select(key))


def changed_accounts(before: StagingVersions, after: StagingVersions) -> DataFrame | None:
    """The accounts with other source rows than before, or None if no table has a new version."""
    newer = {t for t in after.paths if after.paths[t] != before.paths.get(t)}
    found = [changed_keys(before[t], after[t], ACCOUNT) for t in ACCOUNT_TABLES if t in newer]
    for table, (key, parent) in CHILD_TABLES.items():
        if table in newer:
            keys = changed_keys(before[table], after[table], key)
            found += [version[parent].join(keys, key, "left_semi").select(ACCOUNT) for version in (before, after)]
    return reduce(DataFrame.unionByName, found).distinct() if found else None


def _of(df: DataFrame, accounts: DataFrame, how: str) -> DataFrame:
    """The rows of ``accounts`` (left_semi) or all others (left_anti); NULL is an account like others."""
    chosen = accounts.select(F.col(ACCOUNT).alias("_account"))
    return df.join(chosen, df[ACCOUNT].eqNullSafe(chosen["_account"]), how)


def staging_of_accounts(staging: Mapping[str, DataFrame], accounts: DataFrame) -> dict[str, DataFrame]:
    """The staging rows that the relations of some accounts are made from."""
    tables = {t: _of(staging[t], accounts, "left_semi") for t in ACCOUNT_TABLES}
    for table, (key, parent) in CHILD_TABLES.items():
        tables[table] = staging[table].join(tables[parent].select(key), key, "left_semi")
    return tables


def refresh_changed_accounts(spark: SparkSession, warehouse: Warehouse,
                             policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Publish a build of the newest staging versions, made from the current one; the renewed accounts.

    The result equals a full rebuild. Without new rows, the current build stays as it is.
    """
    built = BuiltRelations(spark, warehouse)
    if built.build is None:
        raise LookupError("no finished warehouse build to refresh")
    checkpoint_dir(spark)
    staging = StagingVersions(spark, warehouse.staging_paths())
    accounts = changed_accounts(built.staging, staging)
    if accounts is None or (accounts := accounts.checkpoint()).isEmpty():
        return built.get("dim_customer").select(ACCOUNT).limit(0)
    renewed = RelationGraph(spark, staging_of_accounts(staging, accounts), policy)
    merged = {name: _of(built.get(name), accounts, "left_anti").unionByName(renewed.relation(name))
              for name in ACCOUNT_RELATIONS}
    build_warehouse(spark, warehouse, policy, prepared=merged)
    return accounts


def queue_movement(earlier: DataFrame, current: DataFrame, renewed: DataFrame) -> DataFrame:
    """Each account's best rank and its score in two work queues, and whether it was renewed."""
    def best(queue: DataFrame, when: str) -> DataFrame:
        first = F.min(F.struct("priority_rank", "priority_score_baseline")).alias("first")
        return queue.groupBy(ACCOUNT).agg(first).select(
            ACCOUNT, F.col("first.priority_rank").alias(f"{when}_rank"),
            F.col("first.priority_score_baseline").alias(f"{when}_score"))

    both = best(earlier, "earlier").join(best(current, "current"), ACCOUNT, "full")
    return both.join(renewed.withColumn("_renewed", F.lit(True)), ACCOUNT, "left").select(
        ACCOUNT, "earlier_rank", "current_rank", "earlier_score", "current_score",
        F.coalesce("_renewed", F.lit(False)).alias("renewed"))

"""Staging data-quality checks: row counts, duplicate keys, NULL keys and orphans.

Each table is profiled once by its expected key: ``groupBy(key).count()``.
Row counts, duplicate key groups, NULL key rows and most orphan checks are
then small aggregations of that profile, so a table is shuffled once no
matter how many checks read it, and a hot key collapses to one row in the
map-side partial aggregation before any shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schemas import QUALITY_TABLES

# Expected unique key of each staging table (lower-case column names).
EXPECTED_KEYS: dict[str, list[str]] = {
    "application_train": ["sk_id_curr"],
    "application_test": ["sk_id_curr"],
    "previous_application": ["sk_id_prev"],
    "bureau": ["sk_id_bureau"],
    "bureau_balance": ["sk_id_bureau", "months_balance"],
    "installments_payments": ["sk_id_curr", "sk_id_prev", "num_instalment_number"],
    "pos_cash_balance": ["sk_id_prev", "months_balance"],
    "credit_card_balance": ["sk_id_prev", "months_balance"],
}

# NULL-key checks: the first key column of each table, plus the loan id of payments.
NULL_KEY_CHECKS: list[tuple[str, str]] = [
    ("application_train", "sk_id_curr"),
    ("application_test", "sk_id_curr"),
    ("previous_application", "sk_id_prev"),
    ("bureau", "sk_id_bureau"),
    ("bureau_balance", "sk_id_bureau"),
    ("installments_payments", "sk_id_curr"),
    ("installments_payments", "sk_id_prev"),
    ("pos_cash_balance", "sk_id_prev"),
    ("credit_card_balance", "sk_id_prev"),
]

# Child-to-parent links: (child table, key column, parent table).
ORPHAN_CHECKS: list[tuple[str, str, str]] = [
    ("installments_payments", "sk_id_curr", "application_train"),
    ("installments_payments", "sk_id_prev", "previous_application"),
    ("bureau", "sk_id_curr", "application_train"),
    ("bureau_balance", "sk_id_bureau", "bureau"),
    ("previous_application", "sk_id_curr", "application_train"),
    ("pos_cash_balance", "sk_id_prev", "previous_application"),
    ("credit_card_balance", "sk_id_prev", "previous_application"),
]

# Fixed messages per check group: (on pass, on fail).
CHECK_MESSAGES = {
    "row_counts": ("table loaded", "table is empty"),
    "duplicate_keys": ("keys are unique", "duplicate key groups found"),
    "null_key_rows": ("no null keys detected", "null key rows found"),
    "orphan_keys": ("all foreign keys resolved", "orphan keys detected"),
}


def key_name(columns: list[str]) -> str:
    return "+".join(c.upper() for c in columns)


class KeyProfiles:
    """Per-table ``groupBy(expected key).count()``, built once and shared by the checks."""

    def __init__(self, staging: Mapping[str, DataFrame],
                 precomputed: Mapping[str, DataFrame] | None = None):
        self.staging = staging
        self._profiles: dict[str, DataFrame] = dict(precomputed or {})

    def profile(self, table: str) -> DataFrame:
        if table not in self._profiles:
            keys = EXPECTED_KEYS[table]
            self._profiles[table] = self.staging[table].groupBy(*keys).agg(
                F.count(F.lit(1)).alias("_rows"))
        return self._profiles[table]

    def counts_by(self, table: str, column: str) -> DataFrame:
        """Rows per value of ``column``, from the profile when the column is in its key."""
        if column in EXPECTED_KEYS[table]:
            return self.profile(table).groupBy(column).agg(F.sum("_rows").alias("_rows"))
        return self.staging[table].groupBy(column).agg(F.count(F.lit(1)).alias("_rows"))

    def parent_keys(self, table: str, column: str) -> DataFrame:
        return self.counts_by(table, column).filter(F.col(column).isNotNull()).select(column)


def _keyed_rows(staging: Mapping[str, DataFrame], profiles: KeyProfiles | None, table: str) -> DataFrame:
    """Keys with their numbers of rows: the shared profile, or the rows themselves in one scan."""
    if profiles:
        return profiles.profile(table)
    return staging[table].select(*EXPECTED_KEYS[table], F.lit(1).alias("_rows"))


def _labelled(df: DataFrame, table: str, key: str | None) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"),
                     *([F.lit(key).alias("key_name")] if key is not None else []), "*")


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def dq_table_row_counts(staging: Mapping[str, DataFrame],
                        profiles: KeyProfiles | None = None) -> DataFrame:
    """Row count of each staging table, repeated rows and NULL keys included."""
    return _union([
        _labelled(_keyed_rows(staging, profiles, t).agg(
            F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("row_count")), t, None)
        for t in QUALITY_TABLES])


def dq_duplicate_keys(staging: Mapping[str, DataFrame],
                      profiles: KeyProfiles | None = None) -> DataFrame:
    """Per table, the number of key values (NULL counting as a value) held by 2+ rows."""
    profiles = profiles or KeyProfiles(staging)
    return _union([
        _labelled(profiles.profile(t).agg(
            F.count_if(F.col("_rows") > 1).cast("long").alias("duplicate_groups")),
            t, key_name(EXPECTED_KEYS[t]))
        for t in QUALITY_TABLES])


def dq_null_key_rows(staging: Mapping[str, DataFrame],
                     profiles: KeyProfiles | None = None) -> DataFrame:
    """Per check, rows whose key column is NULL; NULL for an empty table."""
    return _union([
        _labelled(_keyed_rows(staging, profiles, t).agg(
            F.sum(F.when(F.col(c).isNull(), F.col("_rows")).otherwise(F.lit(0)))
             .cast("long").alias("null_rows")), t, c.upper())
        for t, c in NULL_KEY_CHECKS])


def _orphans(profiles: KeyProfiles, child: str, column: str, parent: str) -> DataFrame:
    counts = profiles.counts_by(child, column)
    parents = profiles.parent_keys(parent, column).withColumn("_found", F.lit(True))
    joined = counts.join(parents, column, "left")
    missing: Column = F.when(F.col("_found").isNull(), F.col("_rows")).otherwise(F.lit(0))
    return joined.agg(F.sum(missing).cast("long").alias("orphan_rows"))


def dq_orphan_keys(staging: Mapping[str, DataFrame],
                   profiles: KeyProfiles | None = None) -> DataFrame:
    """Per link, child rows whose key matches no parent (a NULL key is an orphan)."""
    profiles = profiles or KeyProfiles(staging)
    return _union([_labelled(_orphans(profiles, child, column, parent), child, column.upper())
                   for child, column, parent in ORPHAN_CHECKS])


def vw_data_quality_summary(row_counts: DataFrame, duplicate_keys: DataFrame,
                            null_key_rows: DataFrame, orphan_keys: DataFrame) -> DataFrame:
    """All checks in one table with failed counts, pass/fail status and a fixed message."""
    def shaped(df: DataFrame, group: str, value: str, passes: Column) -> DataFrame:
        ok, bad = CHECK_MESSAGES[group]
        key = F.col("key_name") if "key_name" in df.columns else F.lit(None).cast("string")
        status = F.when(passes, F.lit("pass")).otherwise(F.lit("fail"))
        return df.select(
            F.lit(group).alias("check_group"), "table_name", key.alias("key_name"),
            F.col(value).alias("failed_rows"), status.alias("status"),
            F.when(passes, F.lit(ok)).otherwise(F.lit(bad)).alias("details"))

    def zero(c: str) -> Column:
        return F.coalesce(F.col(c) == 0, F.lit(False))

    return _union([
        shaped(row_counts, "row_counts", "row_count",
               F.coalesce(F.col("row_count") > 0, F.lit(False))),
        shaped(duplicate_keys, "duplicate_keys", "duplicate_groups", zero("duplicate_groups")),
        shaped(null_key_rows, "null_key_rows", "null_rows", zero("null_rows")),
        shaped(orphan_keys, "orphan_keys", "orphan_rows", zero("orphan_rows")),
    ])

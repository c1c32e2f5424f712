"""Referential cleaning of staging tables, so that the quality gate finds nothing to object to.

Tables are cleaned parents first: a row whose parent was dropped is an orphan too. Every dropped
row keeps its reason in a quarantine table, except copies and the parts of a merged payment. The
sources stay as they are; the clean tables form the staging of a warehouse of their own.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.quality import EXPECTED_KEYS, ORPHAN_CHECKS
from ..sources.warehouse import Warehouse

# Tables by level: each level's parents are in the levels before it.
CLEANING_LEVELS = [
    ["application_train", "application_test"],
    ["previous_application", "bureau"],
    ["installments_payments", "bureau_balance", "pos_cash_balance", "credit_card_balance"],
]
# An instalment paid in parts has a row for each part; their amounts belong together.
PART_PAYMENTS, PART_AMOUNT, PART_DAY = "installments_payments", "amt_payment", "days_entry_payment"
CONCURRENT_TABLES = 4

_COPIES, _REASON, _PLACE = "_copies", "_reason", "_place"


def parents_of(table: str) -> list[tuple[str, str]]:
    """The (key column, parent table) links of a table."""
    return [(column, parent) for child, column, parent in ORPHAN_CHECKS if child == table]


def judge_rows(df: DataFrame, keys: list[str], parents: list[tuple[str, DataFrame]],
               merges: bool = False) -> DataFrame:
    """The distinct rows of a table with their number of copies and the reason to drop them.

    The reason is null_key, orphan, surplus or, for rows that stay, NULL. ``parents`` pairs each key
    column with the parent's clean table. Rows that share a key are no surplus if they are to be
    merged. Which of them stays is decided by a hash of the whole row, so a rerun decides alike.
    """
    columns = df.columns
    rows = df.groupBy(*columns).agg(F.count("*").alias(_COPIES))
    missing = F.lit(False)
    for place, (column, parent) in enumerate(parents):
        known = parent.select(F.col(column)).distinct().withColumn(f"_known{place}", F.lit(True))
        rows = rows.join(known, column, "left")
        missing = missing | F.col(f"_known{place}").isNull()
    empty = F.lit(False)
    for column in {*keys, *(column for column, _ in parents)}:
        empty = empty | F.col(column).isNull()
    reason = F.when(empty, "null_key").when(missing, "orphan")
    rows = rows.select(*columns, _COPIES, reason.alias(_REASON))
    if merges:
        return rows
    row_hash = F.xxhash64(*columns)
    # Dropped rows are spread by their hash: many may share a NULL key.
    same_key = Window.partitionBy(*keys, F.when(F.col(_REASON).isNotNull(), row_hash)).orderBy(row_hash, *columns)
    surplus = F.col(_REASON).isNull() & (F.col(_PLACE) > 1)
    return (rows.withColumn(_PLACE, F.row_number().over(same_key))
            .withColumn(_REASON, F.when(surplus, "surplus").otherwise(F.col(_REASON))).drop(_PLACE))


def merge_parts(df: DataFrame, keys: list[str], amount: str, day: str) -> DataFrame:
    """One row per key: the amounts added up, all else from the part that was paid last."""
    others = [c for c in df.columns if c not in (*keys, amount, day)]
    last = F.max(F.struct(day, *others))
    merged = df.groupBy(*keys).agg(last.alias("_last"), F.sum(amount).alias(amount))
    return merged.select(*[F.col(c) if c in (*keys, amount) else F.col(f"_last.{c}").alias(c) for c in df.columns])


def clean_staging_tables(spark: SparkSession, staging: Mapping[str, DataFrame], clean: Warehouse) -> DataFrame:
    """Write the clean tables to the staging of ``clean``; one row per table with what became of its rows.

    Each row of a table counts once, for the first that applies: a repeated row, a NULL key, an
    orphan, a surplus row of a key already kept, or kept. Dropped rows are stored as the relations
    ``quarantine_{table}``, with the table's name and the reason.
    """
    def write(table: str) -> tuple:
        keys, merges = EXPECTED_KEYS[table], table == PART_PAYMENTS
        parents = [(column, clean.staging(parent)) for column, parent in parents_of(table)]
        clean.write_relation(judge_rows(staging[table], keys, parents, merges), f"judged_{table}")
        judged = clean.read_relation(f"judged_{table}")
        kept = judged.where(F.col(_REASON).isNull()).drop(_COPIES, _REASON)
        clean.write_staging(merge_parts(kept, keys, PART_AMOUNT, PART_DAY) if merges else kept, table)
        dropped = judged.where(F.col(_REASON).isNotNull()).drop(_COPIES)
        clean.write_relation(dropped.select(F.lit(table).alias("table_name"), F.col(_REASON).alias("reason"),
                                            *staging[table].columns), f"quarantine_{table}")
        found = judged.agg(F.coalesce(F.sum(_COPIES), F.lit(0)), F.count("*"),
                           *[F.count_if(F.col(_REASON) == r) for r in ("null_key", "orphan")]).first()
        rows, distinct, null_keys, orphans = found
        left = clean.staging(table).count()
        return table, rows, rows - distinct, null_keys, orphans, distinct - null_keys - orphans - left, left

    with ThreadPoolExecutor(max_workers=CONCURRENT_TABLES) as pool:
        report = [row for level in CLEANING_LEVELS for row in pool.map(write, level)]
    return spark.createDataFrame(
        report, "table_name string, rows_read long, repeated_rows long, null_key_rows long, orphan_rows long, "
                "surplus_rows long, kept_rows long")

"""Structured Streaming jobs over arriving payment rows.

The payment source is a folder that receives Parquet files as rows arrive;
the stream reads it with the declared schema, oldest files first. Every job
keeps its progress in a checkpoint folder, so a stopped job restarts where it
left off, and runs with ``availableNow`` so each run processes what has
arrived and stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.quality import KeyProfiles, key_name
from ..schemas import STAGING_SCHEMAS
from .tables import KeyedTable, VersionedTable

PAYMENTS = "installments_payments"
PAYMENT_KEY = ["sk_id_curr", "sk_id_prev", "num_instalment_number"]
# Day 0 of the day offsets, as UTC seconds since the epoch (2027-01-01T00:00Z).
DAY_ZERO_EPOCH_SECONDS = 1798761600
LATENESS_ALLOWANCE_DAYS = 3


def read_payment_stream(spark: SparkSession, source_dir: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(STAGING_SCHEMAS[PAYMENTS]).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def _late_days() -> F.Column:
    late = F.coalesce(F.col("days_entry_payment"), F.col("days_instalment")) - F.col("days_instalment")
    return F.when(late > 0, late).otherwise(F.lit(0.0)).cast("double")


def _payment_gap() -> F.Column:
    gap = F.col("amt_instalment") - F.col("amt_payment")
    return F.when(gap > 0, gap).otherwise(F.lit(0.0)).cast("double")


def _run(writer) -> None:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_payments(spark: SparkSession, source_dir: str, staging_path: str, checkpoint: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Append arriving payment rows, unchanged, to the staging table; exactly once.

    The Parquet file sink records committed files in its own log, and the
    checkpoint records consumed source files, so a restart neither loses
    nor repeats rows. Returns the staging table.
    """
    stream = read_payment_stream(spark, source_dir, max_files_per_trigger)
    _run(stream.writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", checkpoint).option("path", staging_path))
    return spark.read.parquet(staging_path)


def daily_windows(payments: DataFrame) -> DataFrame:
    """Per UTC day of event time: payments, late and unpaid rows and amount paid.

    Event time is day 0 plus the paid day (or the due day when unpaid). A row
    is too late, and dropped, when it was recorded more than three days after
    its window closed.
    """
    day = F.coalesce(F.col("days_entry_payment"), F.col("days_instalment"))
    event_time = F.timestamp_seconds(F.lit(DAY_ZERO_EPOCH_SECONDS) + day * 86400)
    win = F.window(event_time, "1 day")
    kept = payments.select(win.alias("w"), "recorded_at", "amt_payment",
                           _late_days().alias("late_days"))
    deadline = F.col("w.end") + F.expr(f"INTERVAL {LATENESS_ALLOWANCE_DAYS} DAYS")
    kept = kept.filter(F.col("recorded_at") <= deadline)
    return kept.groupBy(F.col("w.start").alias("window_start")).agg(
        F.count(F.lit(1)).alias("payment_rows"),
        F.count_if(F.col("late_days") > 0).alias("late_rows"),
        F.count_if(F.col("amt_payment").isNull()).alias("unpaid_rows"),
        F.coalesce(F.sum("amt_payment"), F.lit(0.0)).alias("amount_paid"),
    )


def stream_daily_windows(spark: SparkSession, source_dir: str, result_path: str,
                         checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the daily window table current from the payment stream.

    The aggregation state (one row per day) lives in the checkpoint; each
    micro-batch rewrites the result table as a new version.
    """
    table = VersionedTable(spark, result_path)
    windows = daily_windows(read_payment_stream(spark, source_dir, max_files_per_trigger))
    _run(windows.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
         .foreachBatch(lambda df, batch_id: table.write(df, batch_id)))
    return table.read()


def account_late_updates(payments: DataFrame) -> DataFrame:
    """Per account: rows, late rows, max delay, gap total and latest arrival."""
    return payments.filter(F.col("sk_id_curr").isNotNull()).select(
        "sk_id_curr", "recorded_at", _late_days().alias("late_days"),
        _payment_gap().alias("payment_gap")).groupBy("sk_id_curr").agg(
        F.count(F.lit(1)).alias("payment_rows"),
        F.count_if(F.col("late_days") > 0).alias("late_rows"),
        F.max("late_days").alias("max_late_days"),
        F.sum("payment_gap").alias("gap_total"),
        F.max("recorded_at").alias("last_recorded_at"),
    )


def stream_account_late_state(spark: SparkSession, source_dir: str, state_path: str,
                              checkpoint: str, max_files_per_trigger: int | None = None
                              ) -> DataFrame:
    """Upsert each touched account's running totals into the state table per batch.

    The streaming aggregation emits, in update mode, the full running totals
    of the accounts a batch touched; merging them replaces those accounts'
    rows, so replaying a batch gives the same table.
    """
    table = KeyedTable(spark, state_path, ["sk_id_curr"])
    updates = account_late_updates(read_payment_stream(spark, source_dir, max_files_per_trigger))
    _run(updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
         .foreachBatch(lambda df, batch_id: table.upsert(df, batch_id)))
    return table.read()


def payment_checks(profile: DataFrame, applications: DataFrame, previous: DataFrame
                   ) -> DataFrame:
    """Quality counts of the payment table from its key profile (rows per key)."""
    staging = {"application_train": applications, "previous_application": previous}
    profiles = KeyProfiles(staging, precomputed={PAYMENTS: profile})
    rows = profile.agg(F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("value"))
    dups = profile.agg(F.count_if(F.col("_rows") > 1).cast("long").alias("value"))

    def nulls(c: str) -> DataFrame:
        return profile.agg(F.sum(F.when(F.col(c).isNull(), F.col("_rows")).otherwise(0))
                           .cast("long").alias("value"))

    def orphans(c: str, parent: str) -> DataFrame:
        counts = profiles.counts_by(PAYMENTS, c)
        keys = profiles.parent_keys(parent, c).withColumn("_found", F.lit(True))
        return counts.join(keys, c, "left").agg(
            F.sum(F.when(F.col("_found").isNull(), F.col("_rows")).otherwise(0))
            .cast("long").alias("value"))

    parts = [
        ("row_counts", None, rows), ("duplicate_keys", key_name(PAYMENT_KEY), dups),
        ("null_key_rows", "SK_ID_CURR", nulls("sk_id_curr")),
        ("null_key_rows", "SK_ID_PREV", nulls("sk_id_prev")),
        ("orphan_keys", "SK_ID_CURR", orphans("sk_id_curr", "application_train")),
        ("orphan_keys", "SK_ID_PREV", orphans("sk_id_prev", "previous_application")),
    ]
    out = None
    for group, key, df in parts:
        part = df.select(F.lit(group).alias("check_group"),
                         F.lit(key).cast("string").alias("key_name"), "value")
        out = part if out is None else out.unionByName(part)
    return out


def stream_payment_quality(spark: SparkSession, source_dir: str, applications: DataFrame,
                           previous: DataFrame, work_path: str, checkpoint: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the payment table's quality counts current as rows arrive.

    A streaming aggregation keeps rows per payment key; each batch merges
    the touched keys into the key profile and recomputes the six counts
    from it against the static parent tables.
    """
    profile_table = KeyedTable(spark, f"{work_path}/profile", PAYMENT_KEY)
    checks_table = VersionedTable(spark, f"{work_path}/checks")
    stream = read_payment_stream(spark, source_dir, max_files_per_trigger)
    counts = stream.groupBy(*PAYMENT_KEY).agg(F.count(F.lit(1)).alias("_rows"))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        profile_table.upsert(batch, batch_id)
        checks_table.write(payment_checks(profile_table.read(), applications, previous), batch_id)

    _run(counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
         .foreachBatch(on_batch))
    return checks_table.read()

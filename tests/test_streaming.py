"""Streaming jobs: exactly-once ingest across restarts, and results equal to batch aggregates."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from arrearspark.streaming.tables import KeyedTable
from arrearspark.operators.quality import KeyProfiles
from arrearspark.streaming.payments import (
    account_late_updates, daily_windows, ingest_payments, payment_checks,
    stream_account_late_state, stream_daily_windows, stream_payment_quality)
from compare import assert_same_rows

BATCHES = 4


@pytest.fixture(scope="module")
def payments(spark, sample_small):
    return spark.read.parquet(f"{sample_small}/installments_payments.parquet")


def land(payments, landing: str, first: int, last: int) -> None:
    """Append arrival batches [first, last) to the landing folder, oldest first."""
    bounds = payments.agg(F.min("recorded_at").cast("double"),
                          F.max("recorded_at").cast("double")).first()
    lo, hi = bounds[0], bounds[1]
    width = (hi - lo) / BATCHES
    batch = F.least(F.floor((F.col("recorded_at").cast("double") - lo) / width), F.lit(BATCHES - 1))
    tagged = payments.withColumn("_b", batch)
    for b in range(first, last):
        tagged.filter(F.col("_b") == b).drop("_b").coalesce(1).write.mode("append").parquet(landing)


def test_ingest_survives_a_restart_without_loss_or_duplicates(spark, payments, scratch_dir):
    landing, out, ckpt = f"{scratch_dir}/landing", f"{scratch_dir}/staging", f"{scratch_dir}/ckpt"
    land(payments, landing, 0, 2)
    first = ingest_payments(spark, landing, out, ckpt, max_files_per_trigger=1)
    partial = first.count()
    land(payments, landing, 2, BATCHES)
    # Running again over the same files adds nothing; new files are picked up once.
    ingest_payments(spark, landing, out, ckpt, max_files_per_trigger=1)
    final = ingest_payments(spark, landing, out, ckpt, max_files_per_trigger=1)
    assert 0 < partial < payments.count()
    assert final.count() == payments.count()
    assert final.exceptAll(payments).count() == 0 and payments.exceptAll(final).count() == 0


def test_daily_windows_equal_the_batch_rule(spark, payments, scratch_dir):
    landing = f"{scratch_dir}/landing"
    land(payments, landing, 0, BATCHES)
    streamed = stream_daily_windows(spark, landing, f"{scratch_dir}/w", f"{scratch_dir}/ck",
                                    max_files_per_trigger=1)
    batch = daily_windows(payments)
    assert_same_rows(streamed.toPandas(), batch.toPandas(), label="windows")
    # Brute force: every kept row falls in its day and arrived within three days of its end.
    day = F.coalesce("days_entry_payment", "days_instalment")
    start = F.timestamp_seconds(F.lit(1798761600) + F.floor(day) * 86400)
    kept = payments.filter(F.col("recorded_at") <= start + F.expr("INTERVAL 4 DAYS"))
    assert streamed.agg(F.sum("payment_rows")).first()[0] == kept.count()
    assert kept.count() < payments.count()


def test_account_state_equals_whole_table_aggregates(spark, payments, scratch_dir):
    landing = f"{scratch_dir}/landing"
    land(payments, landing, 0, BATCHES)
    state = stream_account_late_state(spark, landing, f"{scratch_dir}/s", f"{scratch_dir}/ck",
                                      max_files_per_trigger=1)
    assert_same_rows(state.toPandas(), account_late_updates(payments).toPandas(), label="state")


def test_quality_monitor_equals_batch_checks(spark, payments, scratch_dir, sample_small):
    landing = f"{scratch_dir}/landing"
    land(payments, landing, 0, BATCHES)
    apps = spark.read.parquet(f"{sample_small}/application_train.parquet")
    prev = spark.read.parquet(f"{sample_small}/previous_application.parquet")
    streamed = stream_payment_quality(spark, landing, apps, prev, f"{scratch_dir}/q",
                                      f"{scratch_dir}/ck", max_files_per_trigger=1)
    profile = KeyProfiles({"installments_payments": payments}).profile("installments_payments")
    batch = payment_checks(profile, apps, prev)
    assert_same_rows(streamed.toPandas(), batch.toPandas(), label="quality")
    values = {(r["check_group"], r["key_name"]): r["value"] for r in streamed.collect()}
    assert values[("row_counts", None)] == payments.count()


def test_a_batch_run_again_merges_below_its_own_version(spark, scratch_dir):
    table = KeyedTable(spark, scratch_dir + "/state", ["k"])
    for batch, rows in enumerate([[(1, "a"), (2, "b"), (None, "n")], [(2, "c"), (None, "m")], [(2, "c")]]):
        table.upsert(spark.createDataFrame(rows, "k long, v string"), min(batch, 1))
    # The second batch ran again without its NULL key, so the row of the first is back.
    assert set(map(tuple, table.read().collect())) == {(1, "a"), (2, "c"), (None, "n")}


def test_a_small_batch_rewrites_only_its_buckets(spark, scratch_dir):
    table = KeyedTable(spark, scratch_dir + "/state", ["k"])
    table.upsert(spark.range(200).selectExpr("id k", "0 v"), 0)
    before = set(table.read().inputFiles())
    table.upsert(spark.createDataFrame([(7, 1)], "k long, v int"), 1)
    table.upsert(spark.createDataFrame([], "k long, v int"), 2)
    after = set(table.read().inputFiles())
    assert len(before) > 1 and len(before - after) == len(after - before) == 1
    assert {r.k: r.v for r in table.read().collect()} == {k: int(k == 7) for k in range(200)}


def test_a_keyed_table_without_rows_keeps_its_columns(spark, scratch_dir):
    table = KeyedTable(spark, scratch_dir + "/state", ["k"])
    assert table.read() is None
    table.upsert(spark.createDataFrame([], "k long, v int"), 0)
    assert table.read().columns == ["k", "v"] and table.read().count() == 0

"""Loading, round trips, build publishing, the gate, exports and custom SQL."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from arrearspark.plans.build import (
    BuiltRelations, build_warehouse, export_dashboard, validate_warehouse)
from arrearspark.plans.refresh import run_full_refresh
from arrearspark.schemas import STAGING_SCHEMAS
from arrearspark.sources.warehouse import Warehouse
from builders import application, late_pattern, table


def write_text(path: str, text: str) -> None:
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_named_relation_replace_and_read(spark, scratch_dir, sample_small):
    wh = Warehouse(spark, f"{scratch_dir}/wh")
    src = spark.read.parquet(f"{sample_small}/installments_payments.parquet")
    assert not wh.has_relation("installments_payments")
    wh.write_relation(src, "installments_payments")
    wh.write_relation(src, "installments_payments")
    back = wh.read_relation("installments_payments")
    assert back.schema == src.schema
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0
    with pytest.raises(LookupError):
        wh.read_relation("missing")


def clean_staging_rows():
    apps = [application(a) for a in (1, 2, 3)]
    prev = [{"sk_id_prev": 10 + a, "sk_id_curr": a, "name_contract_type": "Cash loans",
             "name_contract_status": "Approved", "days_decision": -30} for a in (1, 2, 3)]
    pays = []
    for a, delays in ((1, [0, 12, 0, 40]), (2, [3, 0, 0, 0, 0, 0, 0, 0, 0, 0]), (3, [95, 0, 5])):
        for p in late_pattern(a, delays):
            p["sk_id_prev"] = 10 + a
            pays.append(p)
    return {"application_train": apps, "application_test": [application(9)],
            "previous_application": prev, "installments_payments": pays,
            "bureau": [{"sk_id_curr": 1, "sk_id_bureau": 100, "credit_active": "Active",
                        "credit_day_overdue": 0, "days_credit": -10}],
            "bureau_balance": [{"sk_id_bureau": 100, "months_balance": 0, "status": "0"}],
            "pos_cash_balance": [{"sk_id_prev": 11, "sk_id_curr": 1, "months_balance": -1,
                                  "sk_dpd": 0, "sk_dpd_def": 0}],
            "credit_card_balance": [{"sk_id_prev": 12, "sk_id_curr": 2, "months_balance": -1,
                                     "sk_dpd": 0, "sk_dpd_def": 0, "amt_balance": 5.0}]}


def load_rows(spark, wh, rows):
    for name in STAGING_SCHEMAS:
        wh.write_staging(table(spark, name, rows.get(name)), name)


def test_build_publishes_only_finished_builds(spark, scratch_dir):
    wh = Warehouse(spark, f"{scratch_dir}/wh")
    load_rows(spark, wh, clean_staging_rows())
    assert wh.current_build() is None
    report = {r["relation_name"]: (r["kind"], r["row_count"]) for r in build_warehouse(spark, wh).collect()}
    assert len(report) == 27
    assert sum(1 for k, _ in report.values() if k == "table") == 19
    assert report["mart_contact_priority"] == ("table", 3)
    assert report["dim_risk_band"] == ("table", 4)
    first = wh.current_build()["build_id"]
    # An unfinished build (tables without a manifest) stays invisible.
    spark.range(1).write.parquet(wh.build_path("99999999T999999999999Z-zzzz", "dim_customer"))
    assert wh.current_build()["build_id"] == first
    assert spark.table("vw_kpi_summary").agg(F.sum("account_count")).first()[0] == 3


def test_gate_passes_on_clean_data_and_fails_on_dirty(spark, scratch_dir):
    wh = Warehouse(spark, f"{scratch_dir}/wh")
    rows = clean_staging_rows()
    load_rows(spark, wh, rows)
    build_warehouse(spark, wh)
    built = BuiltRelations(spark, wh)
    failing = built.get("vw_data_quality_summary").filter(F.col("status") == "fail").collect()
    assert failing == []
    gate = {r["check_name"]: (r["observed"], r["passed"])
            for r in validate_warehouse(spark, wh, None, require_scored=False).collect()}
    assert gate["quality_checks"] == (0, True)
    assert gate["model_loads"] == (0, False)
    assert gate["gate"] == (1, False)
    rows["installments_payments"].append(dict(rows["installments_payments"][0]))
    load_rows(spark, wh, rows)
    # Until the next build is published, readers see the quality of the rows it was built from.
    quality = BuiltRelations(spark, wh).get("vw_data_quality_summary")
    assert quality.filter(F.col("status") == "fail").count() == 0
    build_warehouse(spark, wh)
    gate = {r["check_name"]: (r["observed"], r["passed"])
            for r in validate_warehouse(spark, wh, None, require_scored=False).collect()}
    assert gate["quality_checks"] == (1, False)


def test_export_writes_header_csv_with_byte_order_mark(spark, scratch_dir):
    wh = Warehouse(spark, f"{scratch_dir}/wh")
    load_rows(spark, wh, clean_staging_rows())
    build_warehouse(spark, wh)
    out = f"{scratch_dir}/exports"
    report = {r["relation_name"]: r["row_count"] for r in export_dashboard(spark, wh, out).collect()}
    assert "mart_scored_accounts" not in report
    assert report["mart_contact_priority"] == 3 and report["dim_channel"] == 5
    files = glob.glob(f"{out}/dim_risk_band/part-*.csv")
    assert len(files) == 1
    raw = open(files[0], "rb").read()
    assert raw.startswith(b"\xef\xbb\xbfrisk_band_rank,risk_band,min_score")
    assert raw.decode("utf-8-sig").splitlines()[1] == "1,low risk,0.75,1.0,call"
    export_dashboard(spark, wh, out)
    assert len(glob.glob(f"{out}/dim_risk_band/part-*.csv")) == 1


def test_gate_fails_without_a_build(spark, scratch_dir):
    checks = validate_warehouse(spark, Warehouse(spark, f"{scratch_dir}/wh"), None).collect()
    assert not any(c["passed"] for c in checks)


def test_build_runs_caller_sql_over_its_tables(spark, scratch_dir):
    wh = Warehouse(spark, f"{scratch_dir}/wh")
    load_rows(spark, wh, clean_staging_rows())
    write_text(f"{scratch_dir}/own.sql", "CREATE OR REPLACE TEMP VIEW own_queue AS\n"
               "SELECT count(*) AS n FROM mart_contact_priority; -- the whole queue;\n")
    build_warehouse(spark, wh, sql_files=[f"{scratch_dir}/own.sql"])
    assert spark.table("own_queue").first()["n"] == 3

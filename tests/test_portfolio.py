"""Roll rates, vintage curves and cleaning against plain versions over made-up rows."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta

from arrearspark.operators.portfolio import delinquency_roll_rates, loan_vintage_curves
from arrearspark.operators.quality import dq_duplicate_keys, dq_null_key_rows, dq_orphan_keys
from arrearspark.plans.cleaning import clean_staging_tables
from arrearspark.plans.build import StagingVersions
from arrearspark.schemas import QUALITY_TABLES
from arrearspark.sources.staging import StagingTables
from arrearspark.sources.warehouse import Warehouse
from builders import application, payment, staging, table


def _bucket(days: int) -> str:
    return ["current", "0_30", "31_60", "61_90", "90_plus"][(days > 0) + (days > 30) + (days > 60) + (days > 90)]


def test_roll_rates_pair_exactly_consecutive_months(spark):
    draw = random.Random(1)
    rows = [{"sk_id_prev": draw.randrange(30), "months_balance": -draw.randrange(8),
             "sk_dpd": draw.choice([0, 1, 30, 31, 60, 61, 90, 91])} for _ in range(250)]
    states: dict[tuple[int, int], int] = defaultdict(int)
    for row in rows:
        key = row["sk_id_prev"], row["months_balance"]
        states[key] = max(states[key], row["sk_dpd"])
    latest = max(month for _, month in states)
    pairs = Counter((month, _bucket(days), _bucket(states[loan, month + 1]) if (loan, month + 1) in list(states)
                     else "no_snapshot") for (loan, month), days in list(states.items()) if month < latest)
    starts = Counter()
    for (month, bucket, _), loans in pairs.items():
        starts[month, bucket] += loans
    found = delinquency_roll_rates(table(spark, "pos_cash_balance", rows[:120] * 2),
                                   table(spark, "credit_card_balance", rows[120:])).collect()
    assert {(r.months_balance, r.from_bucket, r.to_bucket): r.loan_count for r in found} == pairs
    assert all(math.isclose(r.roll_rate, r.loan_count / starts[r.months_balance, r.from_bucket]) for r in found)


def test_vintages_count_loans_only_for_ages_they_reached(spark):
    draw = random.Random(2)
    loans, payments = [], []
    for loan in range(120):
        for _ in range(draw.randrange(3)):
            loans.append({"sk_id_prev": loan, "days_decision": -draw.choice([179, 180, 181, 359, 360, 900, 1500]),
                          "name_contract_status": draw.choice(["Approved", "Approved", "Refused", "approved"])})
        for number in range(draw.randrange(4)):
            due = -draw.randrange(1500)
            paid = draw.choice([None, due, due + 30, due + 31, due + 200])
            payments.append(payment(1, number, due, paid, 10, 10, loan=loan))
    curves: dict[tuple[int, int], list[int]] = defaultdict(lambda: [0, 0])
    for loan in {p["sk_id_prev"] for p in payments}:
        days = [row["days_decision"] for row in loans
                if row["sk_id_prev"] == loan and row["name_contract_status"] == "Approved"]
        if not days:
            continue
        bad = [p["days_instalment"] + 31 for p in payments if p["sk_id_prev"] == loan
               and p["days_entry_payment"] is not None and p["days_entry_payment"] - p["days_instalment"] > 30]
        months = 6
        while min(days) + 30 * months <= 0:
            point = curves[(date(2027, 1, 1) + timedelta(min(days))).year, months]
            point[0] += 1
            point[1] += min(bad, default=math.inf) <= min(days) + 30 * months
            months += 6
    found = loan_vintage_curves(table(spark, "previous_application", loans * 2),
                                table(spark, "installments_payments", payments * 2)).collect()
    assert {(r.vintage_year, r.months_on_book): [r.observed_loans, r.bad_loans] for r in found} == curves
    assert all(math.isclose(r.bad_share, r.bad_loans / r.observed_loans) for r in found)


def _defects(tables) -> int:
    checks = ((dq_duplicate_keys, "duplicate_groups"), (dq_null_key_rows, "null_rows"), (dq_orphan_keys, "orphan_rows"))
    return sum(row[column] or 0 for check, column in checks for row in check(tables).collect())


def test_cleaning_cascades_and_merges_part_payments(spark, scratch_dir):
    loans = [{"sk_id_prev": 10, "sk_id_curr": 1}, {"sk_id_prev": 20, "sk_id_curr": 2}, {"sk_id_prev": 30},
             {"sk_id_prev": 10, "sk_id_curr": 1, "amt_credit": 5.0}]
    parts = [payment(1, 1, -9, -9, 100, 60, loan=10), payment(1, 1, -9, -5, 100, 40, loan=10),
             payment(1, 2, -9, -9, 100, None, loan=10), payment(2, 1, -9, -9, 100, 60, loan=20)]
    source = staging(spark, application_train=[application(1), application(1)], application_test=[application(2)],
                     previous_application=loans, installments_payments=[*parts, parts[2]],
                     pos_cash_balance=[{"sk_id_prev": 20, "months_balance": 0}, {"months_balance": 0}])
    clean = Warehouse(spark, f"{scratch_dir}/clean")
    report = {r[0]: tuple(r)[1:] for r in clean_staging_tables(spark, source, clean).collect()}
    assert report["application_train"] == (2, 1, 0, 0, 0, 1)
    assert report["previous_application"] == (4, 0, 1, 1, 1, 1)  # an open application's loan is an orphan
    assert report["installments_payments"] == (5, 1, 0, 1, 1, 2)
    assert report["pos_cash_balance"] == (2, 0, 1, 1, 0, 0)
    merged = clean.staging("installments_payments").where("num_instalment_number = 1").first()
    assert (merged.amt_payment, merged.days_entry_payment) == (100, -5)
    assert clean.staging("installments_payments").where("num_instalment_number = 2").first().amt_payment is None
    dropped = clean.read_relation("quarantine_previous_application").collect()
    assert Counter(r.reason for r in dropped) == {"null_key": 1, "orphan": 1, "surplus": 1}
    assert clean.read_relation("quarantine_installments_payments").count() == 1


def test_clean_tables_pass_the_quality_checks_and_stay_the_same(spark, sample_odd, scratch_dir):
    source = StagingTables(spark, sample_odd)
    assert _defects(source) > 0
    once, twice = (Warehouse(spark, f"{scratch_dir}/{name}") for name in ("once", "twice"))
    report = clean_staging_tables(spark, source, once).collect()
    assert [r.table_name for r in report] and all(r.rows_read == sum(tuple(r)[2:]) for r in report)
    cleaned = StagingVersions(spark, once.staging_paths())
    assert _defects(cleaned) == 0
    again = clean_staging_tables(spark, cleaned, twice).collect()
    assert all(r.rows_read == r.kept_rows for r in again)
    for name in QUALITY_TABLES:
        assert once.staging(name).exceptAll(twice.staging(name)).count() == 0

"""A refresh of changed accounts equals a full rebuild, on made-up rows."""

from __future__ import annotations

import pytest

from arrearspark.plans.build import BuiltRelations, build_warehouse
from arrearspark.plans.incremental import ACCOUNT_RELATIONS, changed_keys, queue_movement, refresh_changed_accounts
from arrearspark.sources.warehouse import Warehouse
from builders import application, late_pattern, payment, staging, table


def test_changed_keys_count_repeated_rows(spark):
    before = spark.createDataFrame([(1, 5), (1, 6), (2, 5), (2, 5), (3, 1), (None, 1), (6, 7), (6, 7)], "k long, v int")
    after = spark.createDataFrame([(1, 6), (1, 5), (2, 5), (4, 1), (None, 2), (6, 8), (6, 8)], "k long, v int")
    assert {r.k for r in changed_keys(before, after, "k").collect()} == {2, 3, 4, None, 6}
    assert changed_keys(before, before.repartition(3), "k").count() == 0


def test_refresh_equals_a_rebuild_and_then_changes_nothing(spark, scratch_dir):
    pays = [p for a in range(1, 9) for p in late_pattern(a, [0, a * 9, 3])]
    loans = [{"sk_id_prev": 100 + a, "sk_id_curr": a, "name_contract_status": "Approved", "days_decision": -50}
             for a in range(1, 9)]
    months = [{"sk_id_prev": 100 + a, "months_balance": -m, "sk_dpd": a % 2} for a in range(1, 9) for m in range(3)]
    earlier = staging(spark, application_train=[application(a) for a in range(1, 9)], installments_payments=pays,
                      previous_application=loans, pos_cash_balance=months)
    # Account 1 gets a payment, 2 loses all, 3 has a new state in one month, and one row has no account.
    payments = [p for p in pays if p["sk_id_curr"] != 2] + [payment(1, 9, -5, 40, 100, 100)]
    payments += [payment(None, 1, -5, 3, 10, 10)]
    later = {"installments_payments": payments,
             "pos_cash_balance": [m | {"sk_dpd": 9} if m["sk_id_prev"] == 103 else m for m in months]}
    refreshed, rebuilt = (Warehouse(spark, f"{scratch_dir}/{name}") for name in ("refreshed", "rebuilt"))
    with pytest.raises(LookupError):
        refresh_changed_accounts(spark, refreshed)
    for name, df in earlier.items():
        refreshed.write_staging(df, name)
        rebuilt.write_staging(table(spark, name, later[name]) if name in later else df, name)
    build_warehouse(spark, refreshed)
    before = refreshed.table("mart_contact_priority")
    for name, rows in later.items():
        refreshed.write_staging(table(spark, name, rows), name)
    accounts = refresh_changed_accounts(spark, refreshed)
    assert {r.sk_id_curr for r in accounts.collect()} == {1, 2, 3, None}
    build_warehouse(spark, rebuilt)
    one, other = BuiltRelations(spark, refreshed), BuiltRelations(spark, rebuilt)
    for name in [*ACCOUNT_RELATIONS, "mart_contact_priority", "dim_time", "vw_kpi_summary"]:
        assert sorted(map(str, one.get(name).collect())) == sorted(map(str, other.get(name).collect())), name
    moved = {r.sk_id_curr: r for r in queue_movement(before, one.get("mart_contact_priority"), accounts).collect()}
    assert moved[2].current_rank is None and moved[2].renewed
    assert all(r.earlier_score == r.current_score for r in moved.values() if not r.renewed)
    build = refreshed.current_build()["build_id"]
    assert refresh_changed_accounts(spark, refreshed).count() == 0 and refreshed.current_build()["build_id"] == build

"""Overdue spells and recovery curves against plain day-by-day versions over made-up payments."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from datetime import date, timedelta

import pytest

from arrearspark.operators.arrears import RECOVERY_DAYS, account_overdue_spells, overdue_recovery_curves
from builders import payment, table


def _payments(seed: int, rows: int = 300) -> list[dict]:
    draw = random.Random(seed)
    made = []
    for _ in range(rows):
        due = -draw.randrange(900)
        paid = draw.choice([None, due - 3, due, due + 1, due + 5, due + 30, due + 31, due + 95, due + 400])
        made.append(payment(draw.choice([None, *range(12)]), draw.choice([None, 1, 2, 3, 4]), due,
                            None if paid is None else min(paid, 0), draw.choice([0, 50, 100]),
                            draw.choice([None, 20, 50, 100]), loan=draw.choice([None, *range(40)])))
    return made


def _spells(rows: list[dict]) -> set[tuple]:
    """Mark every overdue day of an account, then cut the marks where a day is free."""
    found = set()
    for account in {row["sk_id_curr"] for row in rows} - {None}:
        marks = defaultdict(list)
        for row in rows:
            end = 0 if row["days_entry_payment"] is None else row["days_entry_payment"]
            if row["sk_id_curr"] == account:
                for day in range(row["days_instalment"] + 1, end + 1):
                    marks[day].append(row)
        number = 0
        for first in sorted(day for day in marks if day - 1 not in marks):
            last, number = first, number + 1
            while last + 1 in marks:
                last += 1
            among = [row for day in range(first, last + 1) for row in marks[day]]
            found.add((account, number, first - 1, last, last - first + 1,
                       len({(row["sk_id_prev"], row["num_instalment_number"]) for row in among}),
                       any(row["days_entry_payment"] is None for row in among)))
    return found


@pytest.mark.parametrize("rows", [60, 300])
def test_spells_equal_runs_of_marked_days(spark, rows):
    payments = _payments(rows, rows)
    found = account_overdue_spells(table(spark, "installments_payments", payments + payments[:20])).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == _spells(payments)


def test_a_payment_due_when_another_is_paid_continues_the_spell(spark):
    rows = [payment(1, 1, -90, -60, 10, 10), payment(1, 2, -60, -40, 10, 10), payment(1, 3, -39, None, 10, None),
            payment(2, 1, -30, -30, 10, 10)]
    found = account_overdue_spells(table(spark, "installments_payments", rows)).orderBy("spell_number").collect()
    assert [tuple(r) for r in found] == [(1, 1, -90, -40, 50, 2, False), (1, 2, -39, 0, 39, 1, True)]


def _curves(rows: list[dict]) -> dict[tuple[int, int], list[float]]:
    parts = defaultdict(list)
    for row in {tuple(row.items()) for row in rows}:
        row = dict(row)
        if row["sk_id_prev"] is not None:
            parts[row["sk_id_prev"], row["num_instalment_number"]].append(row)
    curves = defaultdict(lambda: [0, 0, 0, 0])
    for part in parts.values():
        due, amount = min(r["days_instalment"] for r in part), max(r["amt_instalment"] for r in part)

        def paid(day: int) -> float:
            return min(amount, sum(r["amt_payment"] or 0 for r in part
                                   if r["days_entry_payment"] is not None and r["days_entry_payment"] <= day))

        for days in RECOVERY_DAYS:
            if due + days <= 0:
                point = curves[(date(2027, 1, 1) + timedelta(due)).year, days]
                for at, value in enumerate([1, amount, amount - paid(due), paid(due + days) - paid(due)]):
                    point[at] += value
    return curves


def test_recovery_curves_equal_sums_per_instalment(spark):
    payments = _payments(7, 400)
    found = overdue_recovery_curves(table(spark, "installments_payments", payments + payments[:50])).collect()
    assert {(r.due_year, r.days_after_due): list(r)[2:6] for r in found} == _curves(payments)
    assert all(r.recovery_rate is None if r.overdue_amount == 0 else
               math.isclose(r.recovery_rate, r.recovered_amount / r.overdue_amount) for r in found)


def test_no_payments_give_no_rows(spark):
    empty = table(spark, "installments_payments")
    assert account_overdue_spells(empty).count() == overdue_recovery_curves(empty).count() == 0

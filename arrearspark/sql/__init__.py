"""Reference SQL for the deterministic relations, written for DuckDB.

Each file defines one relation over the staging tables or over other
relations by name. :func:`oracle_query` assembles a relation's SQL together
with the relations it reads as common table expressions, so the result runs
over the staging tables alone. The test suite compares every Spark relation
with it.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_HERE = Path(__file__).parent

# Relations each SQL file reads besides the staging tables.
DEPENDS_ON: dict[str, list[str]] = {
    "fact_collection_event": ["fact_installment"],
    "mart_installment_behavior": ["fact_installment"],
    "mart_bureau_history": ["fact_bureau_snapshot"],
    "mart_previous_application_summary": ["fact_previous_loan"],
    "monthly_behavior_newest_months": ["fact_account_monthly_snapshot"],
    "mart_recovery_labels": ["mart_installment_behavior"],
    "contact_first_slice": ["mart_installment_behavior", "mart_recovery_labels", "dim_loan"],
    "approx_top_late_accounts": ["fact_collection_event"],
}


@cache
def relation_sql(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text().strip().rstrip(";")


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def _ordered_dependencies(name: str, seen: list[str]) -> list[str]:
    for dep in DEPENDS_ON.get(name, []):
        if dep not in seen:
            _ordered_dependencies(dep, seen)
            seen.append(dep)
    return seen


def oracle_query(name: str) -> str:
    """The relation's SQL with every relation it reads defined in a WITH clause."""
    deps = _ordered_dependencies(name, [])
    body = relation_sql(name)
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{relation_sql(d)}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"

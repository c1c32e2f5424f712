"""Small staging tables built row by row for hand-computed cases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from arrearspark.schemas import STAGING_SCHEMAS


def table(spark: SparkSession, name: str, rows: list[dict] | None = None) -> DataFrame:
    schema = STAGING_SCHEMAS[name]

    def typed(field: T.StructField, value):
        if value is not None and isinstance(field.dataType, T.DoubleType):
            return float(value)
        return value

    data = [tuple(typed(f, r.get(f.name)) for f in schema.fields) for r in (rows or [])]
    return spark.createDataFrame(data, schema)


def staging(spark: SparkSession, **tables: list[dict]) -> dict[str, DataFrame]:
    """All staging tables; those not given are empty."""
    return {name: table(spark, name, tables.get(name)) for name in STAGING_SCHEMAS}


def application(acct: int, **extra) -> dict:
    row = {"sk_id_curr": acct, "target": 0, "name_contract_type": "Cash loans",
           "code_gender": "F", "flag_own_car": "N", "flag_own_realty": "Y", "cnt_children": 0,
           "amt_income_total": 100000.0, "amt_credit": 1000.0, "amt_annuity": 50.0,
           "amt_goods_price": 900.0, "days_birth": -12000, "days_employed": -1000,
           "cnt_fam_members": 1.0, "region_rating_client": 2, "hour_appr_process_start": 10}
    row.update(extra)
    return row


def payment(acct: int, number: int, due: float, paid: float | None, amount_due: float,
            amount_paid: float | None, loan: int = 1, version: float = 1.0) -> dict:
    return {"sk_id_curr": acct, "sk_id_prev": loan, "num_instalment_version": version,
            "num_instalment_number": number, "days_instalment": due,
            "days_entry_payment": paid, "amt_instalment": amount_due, "amt_payment": amount_paid}


def late_pattern(acct: int, delays: list[float]) -> list[dict]:
    """One instalment per delay, 30 days apart, each paid in full."""
    return [payment(acct, i + 1, -30.0 * (len(delays) - i), -30.0 * (len(delays) - i) + d,
                    100.0, 100.0) for i, d in enumerate(delays)]

"""Declared schemas of the staging tables.

Every column is nullable so that the quality checks can see NULL keys. Names
are lower case. Sources may carry extra columns; they are kept after these.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, D, S, TS = T.LongType(), T.DoubleType(), T.StringType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


APPLICATION_COLUMNS = [
    ("sk_id_curr", L), ("target", L), ("name_contract_type", S), ("code_gender", S),
    ("flag_own_car", S), ("flag_own_realty", S), ("cnt_children", L),
    ("amt_income_total", D), ("amt_credit", D), ("amt_annuity", D), ("amt_goods_price", D),
    ("name_type_suite", S), ("name_income_type", S), ("name_education_type", S),
    ("name_family_status", S), ("name_housing_type", S), ("days_birth", L),
    ("days_employed", L), ("occupation_type", S), ("cnt_fam_members", D),
    ("region_rating_client", L), ("weekday_appr_process_start", S),
    ("hour_appr_process_start", L), ("organization_type", S),
]

STAGING_SCHEMAS: dict[str, T.StructType] = {
    "application_train": _schema(*APPLICATION_COLUMNS),
    "application_test": _schema(*[c for c in APPLICATION_COLUMNS if c[0] != "target"]),
    "previous_application": _schema(
        ("sk_id_prev", L), ("sk_id_curr", L), ("name_contract_type", S), ("amt_annuity", D),
        ("amt_application", D), ("amt_credit", D), ("amt_down_payment", D),
        ("name_cash_loan_purpose", S), ("name_contract_status", S), ("days_decision", L),
        ("name_payment_type", S), ("name_client_type", S), ("name_goods_category", S),
        ("name_portfolio", S), ("name_product_type", S), ("cnt_payment", D),
        ("name_yield_group", S), ("product_combination", S), ("days_first_drawing", D),
        ("days_first_due", D), ("days_last_due_1st_version", D), ("days_last_due", D),
        ("days_termination", D),
    ),
    "installments_payments": _schema(
        ("sk_id_prev", L), ("sk_id_curr", L), ("num_instalment_version", D),
        ("num_instalment_number", L), ("days_instalment", D), ("days_entry_payment", D),
        ("amt_instalment", D), ("amt_payment", D), ("recorded_at", TS),
    ),
    "bureau": _schema(
        ("sk_id_curr", L), ("sk_id_bureau", L), ("credit_active", S), ("credit_currency", S),
        ("days_credit", L), ("credit_day_overdue", L), ("days_credit_enddate", D),
        ("days_enddate_fact", D), ("amt_credit_max_overdue", D), ("cnt_credit_prolong", L),
        ("amt_credit_sum", D), ("amt_credit_sum_debt", D), ("amt_credit_sum_limit", D),
        ("amt_credit_sum_overdue", D), ("credit_type", S), ("days_credit_update", L),
        ("amt_annuity", D),
    ),
    "bureau_balance": _schema(("sk_id_bureau", L), ("months_balance", L), ("status", S)),
    "pos_cash_balance": _schema(
        ("sk_id_prev", L), ("sk_id_curr", L), ("months_balance", L), ("cnt_instalment", D),
        ("cnt_instalment_future", D), ("name_contract_status", S), ("sk_dpd", L),
        ("sk_dpd_def", L),
    ),
    "credit_card_balance": _schema(
        ("sk_id_prev", L), ("sk_id_curr", L), ("months_balance", L), ("amt_balance", D),
        ("amt_credit_limit_actual", D), ("amt_payment_total_current", D),
        ("cnt_instalment_mature_cum", D), ("name_contract_status", S), ("sk_dpd", L),
        ("sk_dpd_def", L),
    ),
    "column_descriptions": _schema(
        ("entry_id", L), ("table_name", S), ("row_name", S), ("description", S), ("special", S),
    ),
}

# The eight credit tables the quality checks cover, in report order.
QUALITY_TABLES = [
    "application_train", "application_test", "previous_application", "bureau",
    "bureau_balance", "installments_payments", "pos_cash_balance", "credit_card_balance",
]

# Load order: the known sources first, then any other source by name.
KNOWN_SOURCES = [
    "application_train", "application_test", "previous_application", "installments_payments",
    "bureau", "bureau_balance", "pos_cash_balance", "credit_card_balance", "column_descriptions",
]

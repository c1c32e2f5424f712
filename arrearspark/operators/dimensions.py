"""Customer, loan, time and lookup dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import first_match, flag, ratio, years_from_days

# Sentinel in days_* columns that means "not applicable".
DAYS_NOT_APPLICABLE = 365243


def customer_columns() -> list[Column]:
    """The customer's age, income, tenure and gender bands and flags, from an application row."""
    age = years_from_days("days_birth")
    income = F.col("amt_income_total")
    employed_missing = F.col("days_employed") == DAYS_NOT_APPLICABLE
    tenure = years_from_days("days_employed")
    return [
        F.round(age, 1).alias("customer_age_years"),
        first_match([(age < 30, "under_30"), (age < 40, "30_39"), (age < 50, "40_49"),
                     (age < 60, "50_59")], "60_plus").alias("customer_age_band"),
        income.alias("customer_income_total"),
        first_match([(income < 150000, "income_low"), (income < 250000, "income_mid"),
                     (income < 500000, "income_upper_mid")], "income_high"
                    ).alias("customer_income_band"),
        F.when(employed_missing, F.lit(None).cast("double"))
         .otherwise(F.round(tenure, 1)).alias("customer_employment_years"),
        first_match([(employed_missing, "missing"), (tenure < 1, "under_1"),
                     (tenure < 3, "1_3"), (tenure < 7, "3_7")], "7_plus"
                    ).alias("customer_employment_band"),
        first_match([(F.col("code_gender") == "M", "male"),
                     (F.col("code_gender") == "F", "female")], "unknown"
                    ).alias("customer_gender_band"),
        F.col("cnt_children").alias("customer_children_count"),
        F.col("cnt_fam_members").alias("customer_family_members_count"),
        F.col("name_education_type").alias("customer_education_type"),
        F.col("name_family_status").alias("customer_family_status"),
        F.col("name_housing_type").alias("customer_housing_type"),
        flag(F.col("flag_own_car") == "Y").alias("customer_own_car_flag"),
        flag(F.col("flag_own_realty") == "Y").alias("customer_own_realty_flag"),
        F.col("region_rating_client").alias("customer_region_rating_client"),
        F.col("name_income_type").alias("customer_income_type"),
    ]


def dim_customer(applications: DataFrame) -> DataFrame:
    """One row per application row: age, income, tenure and gender bands, flags."""
    return applications.select("sk_id_curr", *customer_columns())


def loan_columns() -> list[Column]:
    """The loan's attributes and affordability ratios, from an application row."""
    return [
        F.col("name_contract_type").alias("loan_contract_type"),
        F.col("amt_credit").alias("loan_amount"),
        F.col("amt_annuity").alias("loan_annuity_amount"),
        F.col("amt_goods_price").alias("loan_goods_price"),
        ratio("amt_credit", "amt_income_total").alias("loan_credit_to_income_ratio"),
        ratio("amt_annuity", "amt_income_total").alias("loan_annuity_to_income_ratio"),
        ratio("amt_goods_price", "amt_credit").alias("loan_goods_to_credit_ratio"),
        F.col("name_type_suite").alias("loan_name_type_suite"),
        F.col("name_income_type").alias("loan_income_type"),
        F.col("name_education_type").alias("loan_education_type"),
        F.col("name_family_status").alias("loan_family_status"),
        F.col("name_housing_type").alias("loan_housing_type"),
        F.col("organization_type").alias("loan_organization_type"),
        F.col("weekday_appr_process_start").alias("loan_weekday_appr_process_start"),
        F.col("hour_appr_process_start").alias("loan_hour_appr_process_start"),
        F.col("occupation_type").alias("loan_occupation_type"),
        F.col("cnt_children").alias("loan_children_count"),
        F.col("cnt_fam_members").alias("loan_family_members_count"),
        F.col("region_rating_client").alias("loan_region_rating_client"),
    ]


def dim_loan(applications: DataFrame) -> DataFrame:
    """One row per application row: loan attributes and affordability ratios."""
    return applications.select("sk_id_curr", *loan_columns())


# Risk bands: rank, name, score range and default action.
RISK_BANDS = [
    (1, "low risk", 0.75, 1.00, "call"),
    (2, "watchlist", 0.55, 0.7499, "sms"),
    (3, "high risk", 0.35, 0.5499, "field_visit"),
    (4, "critical risk", 0.00, 0.3499, "legal"),
]

# Contact channels: rank, name and default action.
CHANNELS = [
    (1, "call", "call_now"),
    (2, "sms", "short_text_follow_up"),
    (3, "email", "email_nudge"),
    (4, "field_visit", "field_collection_visit"),
    (5, "legal", "legal_escalation"),
]


def dim_risk_band(spark: SparkSession) -> DataFrame:
    """Constant lookup of risk bands, exported for dashboards."""
    schema = T.StructType([
        T.StructField("risk_band_rank", T.IntegerType()),
        T.StructField("risk_band", T.StringType()),
        T.StructField("min_score", T.DoubleType()),
        T.StructField("max_score", T.DoubleType()),
        T.StructField("recommended_action", T.StringType()),
    ])
    return spark.createDataFrame(RISK_BANDS, schema)


def dim_channel(spark: SparkSession) -> DataFrame:
    """Constant lookup of contact channels, exported for dashboards."""
    schema = T.StructType([
        T.StructField("channel_rank", T.IntegerType()),
        T.StructField("channel_name", T.StringType()),
        T.StructField("channel_default_action", T.StringType()),
    ])
    return spark.createDataFrame(CHANNELS, schema)


def dim_time(monthly_snapshot: DataFrame) -> DataFrame:
    """Distinct month indexes of the monthly snapshot with recency band and flags."""
    idx = F.col("time_snapshot_month_index")
    months = monthly_snapshot.select(
        F.col("snapshot_month_index").alias("time_snapshot_month_index")).distinct()
    return months.select(
        idx,
        first_match([(idx == 0, "current"), (idx.between(1, 3), "recent_1_3"),
                     (idx.between(4, 6), "recent_4_6"), (idx.between(7, 12), "recent_7_12")],
                    "historical_13_plus").alias("time_month_band"),
        flag(idx <= 3).alias("time_is_recent_flag"),
        flag(idx <= 12).alias("time_is_within_year_flag"),
    )

"""How the loan book develops: month-to-month roll rates and curves per year of approval."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import first_match
from .facts import payment_measures

# Day offsets count from this day.
REFERENCE_DAY = "2027-01-01"
# Ages at which a vintage is read: every 6 months of 30 days.
MONTHS_PER_STEP = 6
DAYS_PER_STEP = 30 * MONTHS_PER_STEP
# A loan counts as bad once a payment is more than this many days late.
BAD_AFTER_DAYS = 30


def days_past_due_bucket(days: Column) -> Column:
    """The bucket of a number of days past due; NULL counts as none."""
    due = F.coalesce(days, F.lit(0))
    return first_match([(due <= 0, "current"), (due <= 30, "0_30"), (due <= 60, "31_60"), (due <= 90, "61_90")],
                       "90_plus")


def delinquency_roll_rates(pos_cash_balance: DataFrame, credit_card_balance: DataFrame) -> DataFrame:
    """Per month and bucket, the loans that are in each bucket one month later, and their share.

    A loan's state in a month is the bucket of its highest days past due. Only the very next month
    counts: a loan without a row there goes to ``no_snapshot``. The last month of all starts no pair.
    """
    columns = ["sk_id_prev", "months_balance", "sk_dpd"]
    rows = pos_cash_balance.select(columns).unionByName(credit_card_balance.select(columns))
    # Dealt by loan once, which serves both the monthly states and the look ahead.
    states = (rows.repartition("sk_id_prev").groupBy("sk_id_prev", "months_balance")
              .agg(F.max("sk_dpd").alias("days"))
              .withColumn("from_bucket", days_past_due_bucket(F.col("days"))))
    ahead = Window.partitionBy("sk_id_prev").orderBy("months_balance")
    follows = F.lead("months_balance").over(ahead) == F.col("months_balance") + 1
    pairs = states.withColumn(
        "to_bucket", F.when(follows, F.lead("from_bucket").over(ahead)).otherwise("no_snapshot"))
    counts = pairs.groupBy("months_balance", "from_bucket", "to_bucket").agg(F.count("*").alias("loan_count"))
    # What is left has a few rows for each month, so the windows below are small.
    same_start = Window.partitionBy("months_balance", "from_bucket")
    return (counts.withColumn("latest", F.max("months_balance").over(Window.partitionBy(F.lit(0))))
            .where("months_balance < latest")
            .select("months_balance", "from_bucket", "to_bucket", "loan_count",
                    (F.col("loan_count") / F.sum("loan_count").over(same_start)).alias("roll_rate")))


def loan_vintage_curves(previous_application: DataFrame, installments_payments: DataFrame) -> DataFrame:
    """Per year of approval and loan age, the share of loans ever more than 30 days late.

    A loan is observed at an age only if it had reached it by day 0, so young loans do not thin out
    the later ages. Loans without any payment row take no part.
    """
    approved = (previous_application.where(F.col("name_contract_status") == "Approved")
                .groupBy("sk_id_prev").agg(F.min("days_decision").alias("approved_on")))
    late = payment_measures(installments_payments).groupBy("sk_id_prev").agg(
        F.min(F.when(F.col("late_days") > BAD_AFTER_DAYS, F.col("days_instalment") + BAD_AFTER_DAYS + 1))
        .alias("bad_on"))
    oldest = F.floor(-F.col("approved_on") / DAYS_PER_STEP)
    turned_bad = F.ceil((F.col("bad_on") - F.col("approved_on")) / DAYS_PER_STEP)
    # Loans alike in year, last age reached and age turned bad are counted first; only these counts
    # are spread over the ages.
    alike = (approved.join(late, "sk_id_prev")
             .groupBy(F.year(F.date_add(F.lit(REFERENCE_DAY).cast("date"), F.col("approved_on").cast("int")))
                      .alias("vintage_year"), oldest.alias("oldest"), turned_bad.alias("turned_bad"))
             .agg(F.count("*").alias("loans")).where("oldest >= 1"))
    step = F.explode(F.sequence(F.lit(1).cast("long"), F.col("oldest")))
    ages = alike.select("*", step.alias("step")).groupBy("vintage_year", "step").agg(
        F.sum("loans").alias("observed_loans"),
        F.sum(F.when(F.col("turned_bad") <= F.col("step"), F.col("loans")).otherwise(0)).alias("bad_loans"))
    return ages.select(
        "vintage_year", (F.col("step") * MONTHS_PER_STEP).cast("int").alias("months_on_book"),
        "observed_loans", "bad_loans", (F.col("bad_loans") / F.col("observed_loans")).alias("bad_share"))

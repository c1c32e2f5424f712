"""How payments fall behind and how the missing money comes in later."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .portfolio import REFERENCE_DAY

# An instalment may be paid in parts, each with a row of its own.
INSTALMENT = ["sk_id_prev", "num_instalment_number"]
# Days after the due day at which recoveries are read.
RECOVERY_DAYS = (30, 60, 90, 180, 360)


def account_overdue_spells(installments_payments: DataFrame) -> DataFrame:
    """One row per account and unbroken run of days on which it was behind with some payment.

    A row is overdue from the day after it was due until the day it was paid; an unpaid one is
    overdue until day 0, today. All loans of an account count together, and a row that falls due on
    the day another is paid continues the spell. Accounts never behind have no row.
    """
    unpaid = F.col("days_entry_payment").isNull()
    rows = installments_payments.select(
        "sk_id_curr", *INSTALMENT, F.col("days_instalment").alias("due_day"),
        F.coalesce("days_entry_payment", F.lit(0.0)).alias("end_day"), unpaid.alias("is_open"),
    ).where("sk_id_curr IS NOT NULL AND end_day > due_day")
    # However many payments an account has, the window below sees one row for each day one was due.
    due_days = rows.groupBy("sk_id_curr", "due_day").agg(F.max("end_day").alias("end_day"))
    in_order = Window.partitionBy("sk_id_curr").orderBy("due_day")
    paid_up = F.max("end_day").over(in_order.rowsBetween(Window.unboundedPreceding, -1)) < F.col("due_day")
    spells = (due_days.withColumn("starts", F.coalesce(paid_up, F.lit(True)).cast("int"))
              .select("sk_id_curr", "due_day", F.sum("starts").over(in_order).cast("int").alias("spell_number")))
    spell = ["sk_id_curr", "spell_number"]
    measures = [F.min("due_day").alias("due_day"), F.max("end_day").alias("end_day"),
                F.bool_or("is_open").alias("is_open")]
    # Instalments first, so that a spell counts each once without holding a set of them.
    return (rows.join(spells, ["sk_id_curr", "due_day"]).groupBy(*spell, *INSTALMENT).agg(*measures)
            .groupBy(*spell).agg(*measures, F.count("*").alias("instalment_count"))
            .select(*spell, "due_day", "end_day", (F.col("end_day") - F.col("due_day")).alias("spell_days"),
                    "instalment_count", "is_open"))


def instalment_balances(installments_payments: DataFrame, paid_by: Mapping[str, Column]) -> DataFrame:
    """One row per instalment: its account, due day and amount, and what had been paid by some days.

    ``paid_by`` names a column for each day, which may depend on ``due_day``. Repeated rows count
    once, payments without a day never, and no instalment is paid more than its amount. Rows without
    a loan are left out.
    """
    # One row per instalment and day of payment, so that the window stays small for any instalment.
    by_day = (installments_payments.where("sk_id_prev IS NOT NULL").distinct()
              .groupBy(*INSTALMENT, "days_entry_payment")
              .agg(F.min("sk_id_curr").alias("sk_id_curr"), F.min("days_instalment").alias("due_day"),
                   F.max("amt_instalment").alias("amount"), F.sum("amt_payment").alias("paid")))
    dated = by_day.withColumn("due_day", F.min("due_day").over(Window.partitionBy(*INSTALMENT)))
    paid = {name: F.sum(F.when(F.col("days_entry_payment") <= day, F.col("paid"))) for name, day in paid_by.items()}
    balances = dated.groupBy(*INSTALMENT, "due_day").agg(
        F.min("sk_id_curr").alias("sk_id_curr"), F.max("amount").alias("amount"),
        *[total.alias(name) for name, total in paid.items()])
    return balances.withColumns(
        {name: F.least(F.coalesce(name, F.lit(0.0)), "amount") for name in paid_by})


def overdue_recovery_curves(installments_payments: DataFrame) -> DataFrame:
    """Per year in which money fell due: how much of what was missing then came in within some days.

    An instalment counts for a number of days only if they had passed by day 0, so the newest
    instalments do not lower the later points of a curve.
    """
    due = F.col("due_day")
    balances = instalment_balances(
        installments_payments, {"on_time": due, **{f"within_{days}": due + days for days in RECOVERY_DAYS}})
    year = F.year(F.date_add(F.lit(REFERENCE_DAY).cast("date"), due.cast("int"))).alias("due_year")

    def point(days: int) -> Column:
        def total(value: Column) -> Column:
            return F.sum(F.when(due + days <= 0, value))

        return F.struct(
            F.lit(days).alias("days_after_due"), F.count_if(due + days <= 0).alias("instalment_count"),
            total(F.col("amount")).alias("due_amount"),
            total(F.col("amount") - F.col("on_time")).alias("overdue_amount"),
            total(F.col(f"within_{days}") - F.col("on_time")).alias("recovered_amount"))

    # All points of a year come from one aggregation; only its few rows are spread over the days.
    years = balances.groupBy(year).agg(F.array(*[point(days) for days in RECOVERY_DAYS]).alias("points"))
    return (years.select("due_year", F.inline("points")).where("instalment_count > 0")
            .withColumn("recovery_rate", F.try_divide("recovered_amount", "overdue_amount")))

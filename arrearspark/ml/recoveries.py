"""How much of each account's overdue money will come in within 90 days.

Earlier days serve as examples: what was overdue on such a day, how old it was and what came in
during the 90 days after it. A day's features come only from what was due and paid by that day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.ranking import with_row_index
from ..operators.arrears import instalment_balances
from ..session import checkpoint_dir
from .models import WEIGHT, logistic_pipeline, predict, sized_for_training

HORIZON = 90
TODAY = 0
# Days whose following 90 days are known.
PAST_DAYS = (-360, -270, -180, -90)
# Accounts that owe less than this are left alone.
SMALLEST_AMOUNT = 1.0
# Overdue money is told apart by the days since it was due, up to each of these.
AGES = (30, 90, 180, 360)


def _age_bands() -> dict[str, Column]:
    lower = (0, *AGES)
    bands = {f"aged_{low}_{high}": F.col("age").between(low + 1, high) for low, high in zip(lower, AGES)}
    return bands | {f"aged_over_{AGES[-1]}": F.col("age") > AGES[-1]}


def overdue_accounts(installments_payments: DataFrame, days: Sequence[int]) -> DataFrame:
    """One row per account and day on which it owed something: the amount, features and recovery.

    ``recovered`` is what came in of that amount within the next 90 days. All features are shares, so
    that an account with very many payments is on the same scale as the others. An instalment
    belongs to the smallest account id among its rows.
    """
    wanted = sorted({day + step for day in days for step in (-HORIZON, 0, HORIZON)})
    paid = {day: f"paid_{at}" for at, day in enumerate(wanted)}
    balances = instalment_balances(installments_payments, {name: F.lit(day) for day, name in paid.items()})
    views = F.array(*[F.struct(F.lit(day).alias("day"), F.col(paid[day - HORIZON]).alias("paid_before"),
                               F.col(paid[day]).alias("paid"), F.col(paid[day + HORIZON]).alias("paid_after"))
                      for day in days])
    age, left = F.col("day") - F.col("due_day"), F.col("amount") - F.col("paid")
    # Most instalments are paid in time and drop out here, before the shuffle.
    seen = (balances.where("sk_id_curr IS NOT NULL")
            .select("sk_id_curr", "due_day", "amount", F.inline(views))
            .withColumns({"age": age, "left": left,
                          "left_before": F.when(age > HORIZON, F.col("amount") - F.col("paid_before")).otherwise(0.0)})
            .where("age > 0 AND (left > 0 OR left_before > 0)"))
    touched = F.col("paid") > 0
    # What is left of a payment made in part tends to stay open; what was not paid at all may be late.
    parts = {f"{name}_{kind}": band & state for name, band in _age_bands().items()
             for kind, state in (("part_paid", touched), ("unpaid", ~touched))}
    owed = F.sum("left")
    accounts = seen.groupBy("sk_id_curr", "day").agg(
        owed.alias("overdue_amount"), F.sum(F.col("paid_after") - F.col("paid")).alias("recovered"),
        F.coalesce(F.try_divide(F.sum(F.when(F.col("left_before") > 0, F.col("paid") - F.col("paid_before"))),
                                F.sum("left_before")), F.lit(0.0)).alias("earlier_recovery_rate"),
        *[F.coalesce(F.try_divide(F.sum(F.when(part, F.col("left"))), owed), F.lit(0.0)).alias(name)
          for name, part in parts.items()])
    return accounts.where(F.col("overdue_amount") >= SMALLEST_AMOUNT)


def feature_names(accounts: DataFrame) -> list[str]:
    return [c for c in accounts.columns if c not in ("sk_id_curr", "day", "overdue_amount", "recovered")]


def recovered_share(accounts: DataFrame) -> float:
    """The share of all overdue money that came in; 0 if nothing was overdue."""
    share = F.try_divide(F.sum("recovered"), F.sum("overdue_amount"))
    return accounts.agg(F.coalesce(share, F.lit(0.0))).first()[0]


def fit_recoveries(accounts: DataFrame) -> PipelineModel | None:
    """A logistic regression of the share of overdue money that comes in.

    Each account teaches both outcomes, weighted by the shares that came in and stayed out. Where
    all or nothing came in there is no difference to learn, and the result is None.
    """
    if not 0 < recovered_share(accounts) < 1:
        return None
    share = F.col("recovered") / F.col("overdue_amount")
    outcomes = F.array(F.struct(F.lit(1).alias("label"), share.alias(WEIGHT)),
                       F.struct(F.lit(0).alias("label"), (1 - share).alias(WEIGHT)))
    features = feature_names(accounts)
    train = sized_for_training(accounts.select(*features, F.inline(outcomes)).where(F.col(WEIGHT) > 0))
    try:
        return logistic_pipeline(features, train.count()).fit(train)
    finally:
        train.unpersist()


def expected_recoveries(accounts: DataFrame, learned_from: DataFrame) -> DataFrame:
    """``accounts`` with ``expected_recovery``, between 0 and the overdue amount."""
    model = fit_recoveries(learned_from)
    if model is None:
        return accounts.withColumn("expected_recovery", F.col("overdue_amount") * recovered_share(learned_from))
    return (predict(model, accounts, accounts.columns)
            .withColumn("expected_recovery", F.col("overdue_amount") * F.col("model_score")).drop("model_score"))


def past_accounts(installments_payments: DataFrame) -> DataFrame:
    """The overdue accounts of the past days, stored once for all that learn from them."""
    checkpoint_dir(installments_payments.sparkSession)
    return overdue_accounts(installments_payments, PAST_DAYS).checkpoint()


def forecast_errors(past: DataFrame) -> DataFrame:
    """How far forecasts of the newest known day are off, learned from the earlier days only.

    One row for the model and one for the same share for every account: the mean absolute error per
    account, and the root of the mean square.
    """
    newest = F.col("day") == max(PAST_DAYS)
    earlier = past.where(~newest)
    tested = expected_recoveries(past.where(newest), earlier).select(
        "overdue_amount", "recovered", F.inline(F.array(
            F.struct(F.lit("model").alias("forecast"), F.col("expected_recovery").alias("expected")),
            F.struct(F.lit("constant_share").alias("forecast"),
                     (F.col("overdue_amount") * recovered_share(earlier)).alias("expected")))))
    miss = F.col("expected") - F.col("recovered")
    return tested.groupBy("forecast").agg(
        F.count("*").alias("account_count"), F.avg(F.abs(miss)).alias("mean_absolute_error"),
        F.sqrt(F.avg(miss * miss)).alias("root_mean_square_error"))


def forecast_recoveries(installments_payments: DataFrame, past: DataFrame) -> DataFrame:
    """Accounts overdue today, ranked by what is expected to come in within 90 days."""
    today = expected_recoveries(overdue_accounts(installments_payments, [TODAY]), past)
    order = [F.desc("expected_recovery"), F.asc("sk_id_curr")]
    return with_row_index(today.select("sk_id_curr", "overdue_amount", "expected_recovery"), order, "recovery_rank")

"""Column expressions shared by the jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """``numerator / denominator`` when the denominator is positive, else NULL."""
    num, den = col(numerator).cast("double"), col(denominator).cast("double")
    return F.when(den > 0, num / den)


def zero_if_null(c: ColumnLike) -> Column:
    return F.coalesce(col(c).cast("double"), F.lit(0.0))


def first_match(rules: Sequence[tuple[Column, object]], default: object) -> Column:
    """A searched CASE: the first rule whose condition holds gives the value.

    A condition that evaluates to NULL does not hold, so NULL inputs fall
    through to the default.
    """
    (cond, value), *rest = rules
    expr = F.when(cond, F.lit(value))
    for cond, value in rest:
        expr = expr.when(cond, F.lit(value))
    return expr.otherwise(F.lit(default))


def flag(condition: Column) -> Column:
    """1 when the condition holds, else 0 (NULL counts as not holding)."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0)).cast("int")


def years_from_days(days: ColumnLike) -> Column:
    """Unrounded years from a signed day offset."""
    return F.abs(col(days).cast("double")) / F.lit(365.25)

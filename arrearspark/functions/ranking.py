"""Exact global ranking without a single-partition window.

A whole-table ``row_number() OVER (ORDER BY ...)`` runs in one task. Instead
the rows are range-partitioned on the full sort key and sorted inside each
partition; each row's partition id and position in its partition are stored
with it in a table under the session's checkpoint folder. Range bounds come
from sampling and could differ if the sort were recomputed, so storing the
pair fixes the order once, and later passes read files instead of
recomputing the input. Row counts per partition, one row per partition,
give each partition's offset; a row's global index is its partition's offset
plus its position. Only that per-partition table reaches the driver.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import checkpoint_dir, shuffle_partitions

_PID, _POS, _OFFSET = "_rank_pid", "_rank_pos", "_rank_offset"


@dataclass(frozen=True)
class Indexed:
    """Rows with a 1-based global index column, and the number of rows."""

    df: DataFrame
    total: int


def _scratch_table(df: DataFrame) -> str:
    root = checkpoint_dir(df.sparkSession).rstrip("/")
    return f"{root}/ranked-{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """``df`` read back from files under the checkpoint folder, so that it is computed once."""
    path = _scratch_table(df)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def index_rows(df: DataFrame, order: Sequence[Column], index_col: str = "row_index",
               num_partitions: int | None = None) -> Indexed:
    """Add a 1-based index following ``order`` (a total order is the caller's job)."""
    spark = df.sparkSession
    n = num_partitions or shuffle_partitions(spark)
    pid = F.spark_partition_id()
    ranged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .select("*", pid.alias(_PID),
                      (F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33))
                      .alias(_POS)))
    kept = stored(ranged)
    counts = sorted((r[_PID], r["n"]) for r in
                    kept.groupBy(_PID).agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, acc = [], 0
    for p, c in counts:
        offsets.append((p, acc))
        acc += c
    schema = T.StructType([T.StructField(_PID, T.IntegerType()),
                           T.StructField(_OFFSET, T.LongType())])
    table = spark.createDataFrame(offsets, schema)
    out = kept.join(F.broadcast(table), _PID, "inner").withColumn(
        index_col, (F.col(_OFFSET) + F.col(_POS) + 1).cast("long"))
    return Indexed(out.drop(_PID, _POS, _OFFSET), acc)


def with_row_index(df: DataFrame, order: Sequence[Column], index_col: str = "row_index",
                   total_col: str | None = None, num_partitions: int | None = None
                   ) -> DataFrame:
    """``df`` with a 1-based index following ``order``; ``total_col`` adds the row count."""
    indexed = index_rows(df, order, index_col, num_partitions)
    out = indexed.df
    if total_col:
        out = out.withColumn(total_col, F.lit(indexed.total).cast("long"))
    return out


# Values are added up in this many stretches, so that no task holds them all.
STRETCHES = 64


def running_sums(counts: DataFrame, value: str, sums: Sequence[str], group: str,
                 stretches: int = STRETCHES) -> DataFrame:
    """``counts`` with ``{column}_so_far``: the sum of each column up to and including ``value``.

    ``counts`` has one row per group and value, none NULL, and is read several times, so it should be
    stored. Approximate quantiles cut each group into stretches; the sums themselves are exact. The
    number of groups must be bounded, since a row for each is broadcast.
    """
    cuts = counts.groupBy(group).agg(
        F.percentile_approx(value, [at / stretches for at in range(1, stretches)]).alias("_cuts"))
    placed = counts.join(F.broadcast(cuts), group).withColumn(
        "_stretch", F.size(F.filter("_cuts", lambda cut: cut < F.col(value)))).drop("_cuts")
    earlier = Window.partitionBy(group).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    before = placed.groupBy(group, "_stretch").agg(*[F.sum(c).alias(c) for c in sums]).select(
        group, "_stretch", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_{c}_before") for c in sums])
    within = Window.partitionBy(group, "_stretch").orderBy(value)
    reached = placed.withColumns({f"{c}_so_far": F.sum(c).over(within) for c in sums})
    return (reached.join(F.broadcast(before), [group, "_stretch"])
            .withColumns({f"{c}_so_far": F.col(f"{c}_so_far") + F.col(f"_{c}_before") for c in sums})
            .drop("_stretch", *[f"_{c}_before" for c in sums]))


def ntile_decile(rank: Column, total: Column, tiles: int = 10) -> Column:
    """SQL ``NTILE(tiles)`` from a 1-based rank and the row count.

    The first ``total mod tiles`` groups hold one row more than the rest.
    """
    q = F.floor(total / tiles)
    m = total - q * tiles
    big = m * (q + 1)
    value = F.when(rank <= big, F.floor((rank - 1) / (q + 1)) + 1).otherwise(
        m + F.floor((rank - 1 - big) / F.when(q > 0, q)) + 1)
    return value.cast("int")


def proportional_decile(rank: Column, total: Column, tiles: int = 10) -> Column:
    """``(rank - 1) * tiles div total + 1``: the scored queue's decile."""
    return (F.floor((rank - 1) * tiles / total) + 1).cast("int")

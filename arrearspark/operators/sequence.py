"""Per-group sequence numbers and trailing means that stay balanced under skew.

``row_number() OVER (PARTITION BY account ORDER BY ...)`` puts each account in
one task, so an account that owns a large share of the rows becomes one huge
task. Here the rows are first given an exact global index in the order
(group, keys) by range partitioning. The index is then cut into equal chunks,
and windows run per (chunk, group). Each chunk also receives the last
``max(windows) - 1`` rows of the chunk before it, so trailing frames that
cross a chunk boundary still see their rows. A group's first and last index
come from the window when the group lies inside one chunk; groups that reach
across a chunk boundary (at most one per chunk) get theirs from a table with
one row per chunk, which is broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ranking import index_rows
from ..session import shuffle_partitions

MIN_CHUNK_ROWS = 50_000


def sequence_within_group(df: DataFrame, group: str, order: Sequence[Column], value: str,
                          windows: Sequence[int] = (3, 6, 12), seq_col: str = "seq",
                          reverse_col: str = "reverse_seq",
                          mean_cols: Sequence[str] | None = None,
                          chunk_rows: int | None = None) -> DataFrame:
    """Number each group's rows 1..n by ``order`` and add trailing means of ``value``.

    ``order`` lists ascending sort columns after the group; NULL groups form
    one group. ``mean_cols[i]`` is the mean of ``value`` over the current row
    and up to ``windows[i] - 1`` rows before it in the same group.

    Every group is spread over chunks of ``chunk_rows`` rows, by default a quarter of an even
    task's share, so no task holds more than a chunk however large a group is.
    """
    mean_cols = list(mean_cols or [f"rolling_{w}" for w in windows])
    spark = df.sparkSession
    full_order = [F.col(group).asc_nulls_first(), *order]
    ranked = index_rows(df, full_order, "_seq_g")
    indexed, total = ranked.df, ranked.total

    if chunk_rows is None:
        target_chunks = 4 * shuffle_partitions(spark)
        chunk_rows = max(MIN_CHUNK_ROWS, math.ceil(total / max(1, target_chunks)))
    halo = max(windows) - 1
    # A chunk must hold at least the halo, so one previous chunk supplies it.
    chunk_rows = max(chunk_rows, halo, 1)
    g = F.col("_seq_g")
    indexed = indexed.withColumn("_seq_chunk", F.floor((g - 1) / chunk_rows).cast("long"))

    # Groups holding the first row of some chunk: the only ones that can reach
    # across a boundary. One row per chunk at most.
    firsts = indexed.filter(((g - 1) % chunk_rows) == 0).select(
        F.col(group).alias("_seq_key")).distinct()
    crossing = (indexed.join(F.broadcast(firsts), F.col(group).eqNullSafe(F.col("_seq_key")),
                             "left_semi")
                .groupBy(group)
                .agg(F.min(g).alias("_seq_start_b"), F.max(g).alias("_seq_end_b"))
                .withColumnRenamed(group, "_seq_key"))

    rows = indexed.withColumn("_seq_halo", F.lit(False))
    carried = (indexed.filter(((g - 1) % chunk_rows) >= chunk_rows - halo)
               .select(group, "_seq_g", value,
                       (F.col("_seq_chunk") + 1).alias("_seq_chunk"))
               .withColumn("_seq_halo", F.lit(True))) if halo > 0 else None
    both = rows.unionByName(carried, allowMissingColumns=True) if carried is not None else rows

    part = Window.partitionBy("_seq_chunk", group)
    ordered = part.orderBy("_seq_g")
    own = F.when(~F.col("_seq_halo"), g)
    both = both.select(
        "*",
        *[F.avg(value).over(ordered.rowsBetween(-(w - 1), 0)).alias(name)
          for w, name in zip(windows, mean_cols)],
        F.min(own).over(part).alias("_seq_start_c"),
        F.max(own).over(part).alias("_seq_end_c"),
    ).filter(~F.col("_seq_halo"))

    out = both.join(F.broadcast(crossing), F.col(group).eqNullSafe(F.col("_seq_key")), "left")
    start = F.coalesce(F.col("_seq_start_b"), F.col("_seq_start_c"))
    end = F.coalesce(F.col("_seq_end_b"), F.col("_seq_end_c"))
    out = out.withColumn(seq_col, (g - start + 1).cast("int")).withColumn(
        reverse_col, (end - g + 1).cast("int"))
    return out.drop("_seq_key", "_seq_start_b", "_seq_end_b", "_seq_start_c", "_seq_end_c",
                    "_seq_halo", "_seq_chunk", "_seq_g")

"""Versioned result tables for streaming micro-batches.

``foreachBatch`` may run a batch again after a failure. Each batch writes a
new version folder named by its batch id, so a replay overwrites the same
version instead of adding to it; readers take the newest finished version.
"""

from __future__ import annotations

import json
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import list_subfolders, path_exists, shuffle_partitions


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _version_path(self, batch_id: int) -> str:
        return f"{self.root}/v={batch_id:012d}"

    def latest_version(self, below: int | None = None) -> str | None:
        """The newest finished version, or the newest one of an earlier batch than ``below``."""
        end = "w" if below is None else f"v={below:012d}"
        done = [v for v in list_subfolders(self.spark, self.root)
                if v.startswith("v=") and v < end and path_exists(self.spark, f"{self.root}/{v}/_SUCCESS")]
        return f"{self.root}/{done[-1]}" if done else None

    def read(self, below: int | None = None) -> DataFrame | None:
        latest = self.latest_version(below)
        return None if latest is None else self.spark.read.parquet(latest)

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(self._version_path(batch_id))


class KeyedTable:
    """A table with one row per key, kept in buckets by the hash of the key.

    A batch rewrites only the buckets that its keys fall into and leaves the files of the others
    alone. A small index written last says which batch wrote each bucket, so readers see finished
    batches only. Keys compare NULL-safely: a NULL key is one key like any other.
    """

    def __init__(self, spark: SparkSession, root: str, keys: list[str]):
        self.spark = spark
        self.keys = keys
        self.rows_path = f"{root.rstrip('/')}/rows"
        self.index = VersionedTable(spark, f"{root.rstrip('/')}/index")

    def _bucket_path(self, bucket: int, batch_id: int) -> str:
        return f"{self.rows_path}/v={batch_id:012d}/bucket={bucket}"

    def _rows(self, schema: T.StructType, places: dict[int, int]) -> DataFrame:
        if not places:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[self._bucket_path(*place) for place in places.items()])

    def read(self) -> DataFrame | None:
        index = self.index.read()
        if index is None:
            return None
        state = index.first()
        return self._rows(T.StructType.fromJson(json.loads(state["schema"])), state["places"])

    def upsert(self, updates: DataFrame, batch_id: int) -> None:
        """Replace the rows of the updated keys and add those of new ones.

        A batch that runs again after a stop merges into what the batches below it left, never into
        what its first run left.
        """
        before = self.index.read(below=batch_id)
        state = before.first() if before is not None else None
        # As many as the session shuffles into when the table starts; fixed from then on.
        buckets = state["buckets"] if state else shuffle_partitions(self.spark)
        places = dict(state["places"]) if state else {}
        placed = updates.withColumn("bucket", F.pmod(F.xxhash64(*self.keys), F.lit(buckets)).cast("int")).persist()
        try:
            touched = {row["bucket"] for row in placed.select("bucket").distinct().collect()}
            current = self._rows(updates.schema, {b: at for b, at in places.items() if b in touched})
            same = reduce(and_, [current[key].eqNullSafe(placed[key]) for key in self.keys])
            kept = current.join(placed, same, "left_anti").withColumn(
                "bucket", F.pmod(F.xxhash64(*self.keys), F.lit(buckets)).cast("int"))
            if touched:
                (kept.unionByName(placed).repartition(buckets, "bucket").write.mode("overwrite")
                 .partitionBy("bucket").parquet(f"{self.rows_path}/v={batch_id:012d}"))
        finally:
            placed.unpersist()
        places |= {bucket: batch_id for bucket in touched}
        self.index.write(self.spark.createDataFrame(
            [(updates.schema.json(), buckets, places)], "schema string, buckets int, places map<int, bigint>"), batch_id)

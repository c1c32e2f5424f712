"""A folder-based warehouse: staging tables, published builds and named relations.

Layout under one root folder (local path or any Hadoop-compatible URI):

``staging/{table}/{version}``  staging tables, a new version on every load
``builds/{build_id}/{name}``   the tables of one warehouse build
``builds/{build_id}/_manifest`` written last; a build without it is unfinished
``relations/{name}/{version}`` named relations written on request

A build becomes visible only when its manifest exists, and readers always
take the newest finished build with the staging versions it was built from,
so they never see a mix of old and new tables. Nothing is removed: older
versions and builds can be deleted once no job reads them. Everything is read
and written through Spark, so the same code runs against shared cluster storage.
"""

from __future__ import annotations

import json
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import list_subfolders, path_exists


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether a finished dataset is at ``path`` (Spark writes ``_SUCCESS`` last)."""
    return path_exists(spark, f"{path}/_SUCCESS")


class Warehouse:
    """Staging tables, builds and named relations under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _newest(self, folder: str) -> str | None:
        """Path of the newest finished version in a folder, or None."""
        versions = (f"{folder}/{v}" for v in reversed(list_subfolders(self.spark, folder)))
        return next((v for v in versions if _exists(self.spark, v)), None)

    # Staging
    def write_staging(self, df: DataFrame, table: str) -> None:
        """Replace a staging table: readers take the new version once it is whole."""
        df.write.parquet(f"{self.root}/staging/{table}/{self.new_version_id()}")

    def staging_paths(self) -> dict[str, str]:
        """Path of the newest finished version of each staging table."""
        folder = f"{self.root}/staging"
        newest = {t: self._newest(f"{folder}/{t}") for t in list_subfolders(self.spark, folder)}
        return {table: path for table, path in newest.items() if path}

    def staging(self, table: str) -> DataFrame:
        path = self._newest(f"{self.root}/staging/{table}")
        if path is None:
            raise LookupError(f"staging table {table} does not exist")
        return self.spark.read.parquet(path)

    # Named relations
    def write_relation(self, df: DataFrame, name: str) -> None:
        """Replace the relation ``name`` with ``df``, which may read the relation itself."""
        df.write.parquet(f"{self.root}/relations/{name}/{self.new_version_id()}")

    def has_relation(self, name: str) -> bool:
        return self._newest(f"{self.root}/relations/{name}") is not None

    def read_relation(self, name: str) -> DataFrame:
        path = self._newest(f"{self.root}/relations/{name}")
        if path is None:
            raise LookupError(f"relation {name} does not exist")
        return self.spark.read.parquet(path)

    # Builds
    def new_version_id(self) -> str:
        """A name that sorts after those of earlier versions and builds."""
        stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
        return f"{stamp}-{uuid.uuid4().hex[:8]}"

    def build_path(self, build_id: str, name: str | None = None) -> str:
        base = f"{self.root}/builds/{build_id}"
        return base if name is None else f"{base}/{name}"

    def publish(self, build_id: str, entries: list[dict], staging: dict[str, str]) -> None:
        """Write the manifest last: from now on this build is the current one.

        It names the staging versions that were built from, so later loads leave the build as it is.
        """
        manifest = {"build_id": build_id, "relations": entries, "staging": staging}
        self.spark.createDataFrame([(json.dumps(manifest),)], "value string").coalesce(1) \
            .write.mode("overwrite").text(self.build_path(build_id, "_manifest"))

    def current_build(self) -> dict | None:
        """The newest build that has a manifest, or None."""
        if not path_exists(self.spark, f"{self.root}/builds"):
            return None
        try:
            manifests = self.spark.read.text(f"{self.root}/builds/*/_manifest")
        except Exception:
            return None
        latest = manifests.select(F.get_json_object("value", "$.build_id").alias("id"),
                                  "value").orderBy(F.col("id").desc()).limit(1).collect()
        return json.loads(latest[0]["value"]) if latest else None

    def table(self, name: str) -> DataFrame:
        """A table of the current build."""
        build = self.current_build()
        if build is None:
            raise LookupError("no finished warehouse build")
        return self.spark.read.parquet(self.build_path(build["build_id"], name))

    def table_names(self) -> list[str]:
        build = self.current_build()
        return [] if build is None else [r["relation_name"] for r in build["relations"]
                                         if r["kind"] == "table"]

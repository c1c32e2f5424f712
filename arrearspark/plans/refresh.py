"""One application from raw sources to dashboard exports, resumable after a stop.

Stages run in order: load, build, train, score, validate, export. When a
stage finishes, a small marker with its row figure is written under the
run's folder; a restart of the same run skips every stage that has a
marker and continues from the first unfinished one. A failed stage stops
the run and the later stages are reported as skipped.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..ml.frame import training_frame
from ..ml.models import load_bundle
from ..ml.scoring import score_accounts
from ..ml.training import train_and_save
from ..session import path_exists
from ..sources.loader import Source, load_staging_tables
from ..sources.warehouse import Warehouse
from .build import BuiltRelations, build_warehouse, export_dashboard, validate_warehouse

log = logging.getLogger(__name__)

STAGES = ["load", "build", "train", "score", "validate", "export"]


class StageFailed(Exception):
    def __init__(self, rows: int | None, reason: str):
        super().__init__(reason)
        self.rows = rows


class FullRefresh:
    """Stages of one run over one warehouse root."""

    def __init__(self, spark: SparkSession, sources: list[Source], root: str, run_id: str,
                 with_boosted: bool = True):
        self.spark = spark
        self.sources = sources
        self.warehouse = Warehouse(spark, root)
        self.root = root.rstrip("/")
        self.run_id = run_id
        self.with_boosted = with_boosted

    @property
    def model_path(self) -> str:
        return f"{self.root}/models/{self.run_id}"

    @property
    def export_path(self) -> str:
        return f"{self.root}/exports/{self.run_id}"

    def marker(self, stage: str) -> str:
        return f"{self.root}/runs/{self.run_id}/{stage}"

    def finished_rows(self, stage: str) -> int | None:
        """The stage's recorded row figure, or None when it has not finished."""
        if not path_exists(self.spark, f"{self.marker(stage)}/_SUCCESS"):
            return None
        row = self.spark.read.json(self.marker(stage)).first()
        return None if row is None else row["rows"]

    def mark(self, stage: str, rows: int) -> None:
        self.spark.createDataFrame([(stage, rows)], "stage string, rows bigint").coalesce(1) \
            .write.mode("overwrite").json(self.marker(stage))

    # Stages
    def load(self) -> int:
        report = load_staging_tables(self.spark, self.sources, self.warehouse)
        return int(report.agg(F.coalesce(F.sum("row_count"), F.lit(0))).first()[0])

    def build(self) -> int:
        report = build_warehouse(self.spark, self.warehouse)
        return int(report.filter(F.col("relation_name") == "mart_contact_priority")
                   .first()["row_count"])

    def train(self) -> int:
        features = BuiltRelations(self.spark, self.warehouse).get("mart_model_features")
        frame = training_frame(features)
        train_and_save(frame, self.model_path, with_boosted=self.with_boosted)
        return features.count()

    def score(self) -> int:
        features = BuiltRelations(self.spark, self.warehouse).get("mart_model_features")
        scored = score_accounts(load_bundle(self.spark, self.model_path), features)
        self.warehouse.write_relation(scored, "mart_scored_accounts")
        return self.warehouse.read_relation("mart_scored_accounts").count()

    def validate(self) -> int:
        report = validate_warehouse(self.spark, self.warehouse, self.model_path, True)
        gate = report.filter(F.col("check_name") == "gate").first()
        if not gate["passed"]:
            raise StageFailed(int(gate["observed"]), "validation gate failed")
        return int(gate["observed"])

    def export(self) -> int:
        return export_dashboard(self.spark, self.warehouse, self.export_path).count()

    def run(self) -> DataFrame:
        steps: dict[str, Callable[[], int]] = {
            "load": self.load, "build": self.build, "train": self.train,
            "score": self.score, "validate": self.validate, "export": self.export}
        rows: list[tuple[str, str, int | None]] = []
        stopped = False
        for stage in STAGES:
            if stopped:
                rows.append((stage, "skipped", None))
                continue
            done = self.finished_rows(stage)
            if done is not None:
                rows.append((stage, "done", done))
                continue
            try:
                figure = steps[stage]()
            except StageFailed as failure:
                rows.append((stage, "failed", failure.rows))
                stopped = True
                continue
            except Exception:
                log.exception("stage %s failed", stage)
                rows.append((stage, "failed", None))
                stopped = True
                continue
            self.mark(stage, figure)
            rows.append((stage, "done", figure))
        return self.spark.createDataFrame(rows, "stage string, status string, rows bigint")


def run_full_refresh(spark: SparkSession, sources: list[Source], root: str, run_id: str,
                     with_boosted: bool = True) -> DataFrame:
    """Run (or resume) the full refresh ``run_id``; one row per stage."""
    return FullRefresh(spark, sources, root, run_id, with_boosted).run()

"""The full refresh pipeline, from the nine CSV inputs to the six dashboard exports."""

from __future__ import annotations

import hashlib
import json
import logging

from pyspark.sql import DataFrame, SparkSession

from freightlens.plans import audit, export, load, publish
from freightlens.runtime import run_concurrently
from freightlens.sources.csv_files import find_source_files
from freightlens.sources.storage import HadoopStorage
from freightlens.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def full_refresh(
    spark: SparkSession, input_dir: str, output_dir: str, namespace: str | None = None
) -> DataFrame:
    """Load, audit, publish, forecast, flag anomalies and export; return the export control totals.

    Tables, audit findings and marts are written to ``<output_dir>/warehouse`` and CSV files to
    ``<output_dir>/exports``. Nothing is written if an input is missing.

    Every step fully overwrites its own output. An interrupted run resumes at the first incomplete
    stage if the input is unchanged. If the input changed or the last run completed, all stages run.
    """
    checkpoint = _RefreshCheckpoint(
        spark, f"{output_dir}/progress.json", _fingerprint_input_files(spark, input_dir)
    )
    warehouse = Warehouse(spark, f"{output_dir}/warehouse", namespace)
    export_dir = f"{output_dir}/exports"
    # Steps within a stage are independent and run concurrently.
    stages = {
        "load": [lambda: load.load_files(input_dir, warehouse)],
        "audit and marts": [
            lambda: audit.run_audit(warehouse.tables, warehouse),
            lambda: publish.publish_marts(warehouse.tables, warehouse),
        ],
        "models and exports": [lambda: export.export_all(warehouse, export_dir)],
    }
    checkpoint.save()
    for stage, steps in stages.items():
        if stage in checkpoint.finished:
            log.info("Keeping the finished stage: %s", stage)
            continue
        log.info("Starting the stage: %s", stage)
        run_concurrently(spark, lambda step: step(), steps)
        checkpoint.finished.append(stage)
        checkpoint.save()
    checkpoint.finished.clear()
    checkpoint.save()
    return export.compute_control_totals(spark, export_dir)


def _fingerprint_input_files(spark: SparkSession, input_dir: str) -> str:
    """Hash the paths, modification times and sizes of a complete set of input files."""
    storage = HadoopStorage(spark)
    file_metadata = [
        (entry.path, entry.modified, storage.size(entry.path))
        for entries in find_source_files(spark, input_dir).values()
        for entry in entries
    ]
    return hashlib.sha256(json.dumps(file_metadata).encode()).hexdigest()


class _RefreshCheckpoint:
    """Tracks the completed stages of an unfinished run, keyed by input fingerprint."""

    def __init__(self, spark: SparkSession, path: str, fingerprint: str) -> None:
        self._storage = HadoopStorage(spark)
        self._path = path
        self._delivery = fingerprint
        self.finished: list[str] = self._load().get(fingerprint, [])

    def _load(self) -> dict[str, list[str]]:
        if not self._storage.exists(self._path):
            return {}
        try:
            return json.loads(self._storage.read_text(self._path))
        except json.JSONDecodeError:
            log.warning("The progress file was cut off; starting over")
            return {}

    def save(self) -> None:
        self._storage.write_text(
            self._path, json.dumps({self._delivery: self.finished})
        )

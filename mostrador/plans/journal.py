"""Persistent progress tracking for loads, used to resume interrupted runs and query run history."""

import json
import re
import uuid
from dataclasses import asdict
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mostrador.plans.request import LoadRequest
from mostrador.plans.warehouse import Warehouse
from mostrador.sources.folders import SharedPath

_RUNS_FOLDER = "runs"
_ENTRY_SCHEMA = (
    "run_id string, mode string, load_date date, window_months int, run_time timestamp,"
    " step string, done_at timestamp"
)


class RunJournal:
    """Records a run's parameters, start time and per-table completion markers in its own warehouse directory."""

    def __init__(
        self, warehouse: Warehouse, request: LoadRequest, run_id: str | None = None
    ):
        now = datetime.now(UTC)
        self.run_id = run_id or f"{now:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        if not re.fullmatch(r"\w[\w.-]*", self.run_id, re.ASCII):
            raise ValueError(
                f"run id {run_id!r} may hold only letters, digits, '_', '.' and '-'"
            )
        self._spark = warehouse.spark
        self._folder = f"{warehouse.root}/{_RUNS_FOLDER}/run-{self.run_id}"

        request_params = asdict(request) | {"load_date": request.load_date.isoformat()}
        metadata_path = self._entry("run.json")
        run_metadata = json.loads(
            metadata_path.exists() and metadata_path.read_text() or "null"
        )
        self.is_resumed = run_metadata is not None
        if not self.is_resumed:
            run_metadata = request_params | {
                "run_id": self.run_id,
                "run_time": now.isoformat(),
            }
            metadata_path.write_text(json.dumps(run_metadata))
        if not request_params.items() <= run_metadata.items():
            raise ValueError(
                f"run {run_id} was started as {run_metadata}, not as {request_params}"
            )
        self.run_time = datetime.fromisoformat(run_metadata["run_time"])

    def _entry(self, file_name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self._folder}/{file_name}")

    def is_done(self, step: str) -> bool:
        return self._entry(f"{step}.done").exists()

    def mark_done(self, step: str) -> None:
        completion_record = {
            "run_id": self.run_id,
            "step": step,
            "done_at": datetime.now(UTC).isoformat(),
        }
        self._entry(f"{step}.done").write_text(json.dumps(completion_record))


def get_run_history(warehouse: Warehouse) -> DataFrame:
    """Return one row per run, latest first, with its parameters, tables written and completion status.

    A run is finished once it has written the fact table.
    """
    runs_dir = SharedPath(warehouse.spark, f"{warehouse.root}/{_RUNS_FOLDER}")
    runs_dir.make_folder()
    return (
        warehouse.spark.read.json(
            runs_dir.uri(), _ENTRY_SCHEMA, recursiveFileLookup=True
        )
        .groupBy("run_id")
        .agg(
            *(
                F.max(c).alias(c)
                for c in ("mode", "load_date", "window_months", "run_time")
            ),
            F.max("done_at").alias("last_write"),
            F.array_sort(F.collect_set("step")).alias("tables"),
        )
        .withColumn(
            "is_finished", F.array_contains("tables", warehouse.fact.short_name)
        )
        .orderBy(F.desc("run_time"))
    )

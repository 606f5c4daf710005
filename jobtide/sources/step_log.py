"""A log of finished steps, so that a job that was stopped goes on where it was.

Each step's result is stored in a folder of its own and then named in the log. A
step that broke off left no entry; it runs again and its half-written folder is
never read.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ENTRIES = "step string, folder string, columns string, n_rows bigint"


class StepLog:
    """The finished steps of one run of a job, kept in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def finished(self) -> dict[str, T.Row]:
        """Log entries by step; a step has one."""
        try:
            return {r.step: r for r in self.spark.read.schema(ENTRIES).parquet(f"{self.folder}/steps").collect()}
        except AnalysisException:
            return {}

    def _enter(self, step: str, folder: str | None = None, columns: str | None = None, n_rows: int | None = None) -> None:
        entry = self.spark.createDataFrame([(step, folder, columns, n_rows)], ENTRIES)
        entry.coalesce(1).write.mode("append").parquet(f"{self.folder}/steps")

    def rows(self, step: str, make: Callable[[], DataFrame]) -> DataFrame:
        """The rows of ``make()`` as the first run that finished this step stored them."""
        entry = self.finished().get(step)
        if entry is None:
            result, folder = make(), f"{self.folder}/{step.replace(' ', '-')}-{uuid.uuid4().hex[:12]}"
            result.write.parquet(folder)
            stored = self.spark.read.schema(result.schema).parquet(folder)
            self._enter(step, folder, result.schema.json(), stored.count())
            return stored
        return self.spark.read.schema(T.StructType.fromJson(json.loads(entry.columns))).parquet(entry.folder)

    def done(self, step: str, action: Callable[[], object]) -> None:
        """Run ``action`` unless this step is finished; it must bear being run again."""
        if step not in self.finished():
            action()
            self._enter(step)

"""Finished steps of a loop, from which a new driver goes on after a stop.

With a :class:`StepLedger` ranking and training write their state as a table in
every step and note that table and the figures of the step, so that a run which is started again with the same folder takes up the last
finished step instead of the first.
"""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import SparkSession

from rankfactor.session import StoredTable, stored_again
from rankfactor.streaming.common import read_epochs

_RECORD = "job string, step long, path string, bucket_by string, buckets int, figures string"


class StepLedger:
    """Steps noted in ``folder``, which belongs to one run on one input."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def last(self, job: str) -> tuple[StoredTable, Any] | None:
        """State and figures of the last finished step; none before the first.

        ``job`` names the loop and its settings; a ledger of another job is refused.
        """
        rows = read_epochs(self.spark, self.folder, _RECORD).collect()  # one row for each step
        if not rows:
            return None
        if {r["job"] for r in rows} != {job}:
            raise ValueError(f"{self.folder} holds steps of another job: {rows[0]['job']}")
        row = max(rows, key=lambda r: r["step"])
        return stored_again(self.spark, row["path"], row["bucket_by"], row["buckets"]), json.loads(row["figures"])

    def finish(self, job: str, step: int, state: StoredTable, figures: Any) -> None:
        """Note a finished step; only then may the state of the step before be dropped."""
        row = (job, step, state.path, state.bucket_by, state.buckets, json.dumps(figures))
        self.spark.createDataFrame([row], _RECORD).coalesce(1).write.mode("append").parquet(self.folder)

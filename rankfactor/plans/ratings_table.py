"""Tables merged batch by batch, each source exactly once, such as the current ratings.

Every merge writes a snapshot to a folder of its own and then commits it with
one file of ledger rows, which name the sources (files, stream batches) it
took in.  A merge that stops in between leaves the table as it was and can be
repeated; a source the ledger knows is never merged again, however sources are
put together in later runs.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankfactor.operators import rating_log as L
from rankfactor.streaming.common import read_epochs

LEDGER = "batch_id string, content string, version long, snapshot string"


def _merge_ratings(current: DataFrame | None, rows: DataFrame) -> DataFrame:
    return L.merge_current_ratings(current, rows) if current else L.current_ratings(rows)


def merge_sources(
    spark: SparkSession,
    table_path: str,
    names: list[str],
    read: Callable[[list[str]], DataFrame],
    content: str | None = None,
    merge: Callable[[DataFrame | None, DataFrame], DataFrame] = _merge_ratings,
) -> DataFrame:
    """Upsert the rows of those of ``names`` that were not merged yet; returns the current table.

    ``read`` gets the new names and returns their rows; ``merge`` puts them into the
    current table, which is None at first.  With ``content``, a digest
    of the rows, rows that were merged under another name change nothing either.
    """
    ledger = read_epochs(spark, f"{table_path}/ledger", LEDGER)
    entries = ledger.select("batch_id", "content", "version", "snapshot").collect()  # one row for each merged source
    known = {e.batch_id for e in entries}
    new = [name for name in names if name not in known]
    last = max(((e.version, e.snapshot) for e in entries), default=None)
    if last and (not new or content is not None and content in {e.content for e in entries}):
        return spark.read.parquet(f"{table_path}/{last[1]}")
    rows = read(new)
    merged = merge(spark.read.parquet(f"{table_path}/{last[1]}") if last else None, rows)
    snapshot = f"snapshot-{uuid.uuid4().hex}"
    merged.write.parquet(f"{table_path}/{snapshot}")
    added = [(name, content, last[0] + 1 if last else 1, snapshot) for name in new]
    spark.createDataFrame(added, LEDGER).coalesce(1).write.mode("append").parquet(f"{table_path}/ledger")
    return spark.read.parquet(f"{table_path}/{snapshot}")


def merge_rating_files(spark: SparkSession, table_path: str, log: DataFrame) -> DataFrame:
    """Upsert a rating log read from Parquet files; files that were merged before are left out."""
    def read(files: list[str]) -> DataFrame:
        return spark.read.schema(log.schema).parquet(*map(unquote, files))

    return merge_sources(spark, table_path, sorted(log.inputFiles()), read)

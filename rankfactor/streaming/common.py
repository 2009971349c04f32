"""Shared pieces of the streaming jobs.

Each streaming job reads a table folder as a file stream and handles every
micro-batch with ``foreachBatch``.  A batch writes *mergeable partial
results* (counts, sums, minima, maxima) to its own folder ``epoch=<id>``,
replacing whatever an earlier attempt of the same batch wrote.  Together
with the offsets kept in the checkpoint location this gives exactly-once
results: a restarted query resumes after the last committed batch, and a
batch that is replayed overwrites its own output instead of adding to it.

Readers merge all partial results with one grouped aggregation, so the
result over the whole input does not depend on how it was split into
batches.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def table_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` in ``folder`` (``<name>.parquet``), a single file or a folder of part files."""
    schema = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet").schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A file stream lists folders; as a pattern, the exact name may also be one file.
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parque[t]")


def write_epoch(df: DataFrame, root: str, epoch_id: int) -> None:
    """Write one batch's partial result, replacing an earlier attempt of the same batch."""
    df.write.mode("overwrite").parquet(f"{root.rstrip('/')}/epoch={epoch_id}")


def read_epochs(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """All partial results written under ``root`` (empty when no batch wrote any)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(root)


def run_batches(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    until_done: bool = True,
    trigger_seconds: int | None = None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query; with ``until_done`` process what is there and stop."""
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if until_done:
        writer = writer.trigger(availableNow=True)
    elif trigger_seconds:
        writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
    query = writer.start()
    if until_done:
        query.awaitTermination()
    return query

"""Session-level helpers: where intermediate state lives and how loops cut lineage.

Iterative jobs (PageRank, matrix factorization) rebuild their state table on
every step.  Left alone, the plan and the RDD lineage grow with each step,
planning slows down, and a lost executor forces a recompute from the very
first step.  Each step therefore ends with :func:`cut_lineage`, a *reliable*
checkpoint written to the shared folder the cluster names in
``spark.checkpoint.dir``: the state survives the loss of any executor and the
next step starts from a short plan.

The checkpoint folder is read from the session.  When it is not set, a folder
in the session's warehouse is used, which all executors share as well.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The folder reliable checkpoints go to, configuring the context if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint root for job-owned files."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame, storage: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> DataFrame:
    """Materialize ``df`` once, write it as a reliable checkpoint, return the cut table.

    The frame is persisted before checkpointing so the rows are computed
    once (the checkpoint writer then reads the cached blocks).  The returned
    frame reads the checkpoint files, keeps the input's partitioning, and is
    itself persisted so later uses in the same step hit memory.  Callers
    release it with ``unpersist()`` once its successor exists.
    """
    checkpoint_root(df.sparkSession)
    staged = df.persist(storage)
    cut = staged.checkpoint(eager=True)
    cut = cut.persist(storage)
    staged.unpersist()
    return cut


def release(*frames: DataFrame | None) -> None:
    """Drop cached blocks of frames that are no longer needed."""
    for frame in frames:
        if frame is not None:
            frame.unpersist()


def default_partitions(spark: SparkSession) -> int:
    """The shuffle width the session is configured with."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


class StoredTable:
    """A table this library wrote under the checkpoint root, registered in the catalog.

    Reading it back gives a plan that starts at the files, so lineage is cut
    and the data survives the loss of any executor.  When written with
    ``bucket_by``, Spark knows the table is hash-partitioned (and sorted) by
    that key, so joins and aggregations on the key need no shuffle of it.
    """

    def __init__(self, spark: SparkSession, name: str, path: str, bucket_by: str | None = None, buckets: int | None = None):
        self.spark = spark
        self.name = name
        self.path = path
        self.bucket_by = bucket_by
        self.buckets = buckets
        self.keep_files = False  # set where another run made the files or will need them

    @property
    def df(self) -> DataFrame:
        return self.spark.table(self.name)

    def drop(self) -> None:
        """Forget the table and delete the folder this run created for it, unless its files are to stay."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
        if self.keep_files:
            return
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def store(df: DataFrame, name: str, bucket_by: str | None = None, buckets: int | None = None) -> StoredTable:
    """Write ``df`` as a Parquet table in a new folder under the checkpoint root.

    With ``bucket_by``, rows are written into ``buckets`` hash buckets sorted
    by the key.  Callers that pass a frame already hash-partitioned by the
    key with the same width get one file per bucket without any extra
    shuffle.
    """
    spark = df.sparkSession
    label = f"{name}_{uuid.uuid4().hex[:12]}"
    path = scratch_path(spark, label)
    table_name = f"rankfactor_{label}"
    writer = df.write.format("parquet").option("path", path)
    if bucket_by is not None:
        buckets = buckets or default_partitions(spark)
        writer = writer.bucketBy(buckets, bucket_by).sortBy(bucket_by)
    writer.saveAsTable(table_name)
    return StoredTable(spark, table_name, path, bucket_by, buckets)


def stored_again(spark: SparkSession, path: str, bucket_by: str, buckets: int) -> StoredTable:
    """A bucketed table that :func:`store` wrote in an earlier run; its files are never deleted."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(path).schema)
    name = f"rankfactor_again_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY ({bucket_by}) SORTED BY ({bucket_by}) INTO {buckets} BUCKETS LOCATION '{path}'")
    table = StoredTable(spark, name, path, bucket_by, buckets)
    table.keep_files = True
    return table

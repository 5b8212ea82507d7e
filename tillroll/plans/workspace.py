"""Where multi-step jobs write their intermediate tables.

Jobs write each step as Parquet under the shared folder the cluster names in
``spark.checkpoint.dir`` and read it back. Writing cuts the lineage, so a lost
executor costs a re-read of the step, not a recomputation of everything before it,
and the steps stay available to other jobs. Each run gets its own folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or the folder set with ``setCheckpointDir``). Only a
    local-mode session without one gets a fresh folder of its own, which is then set as
    the session's checkpoint folder; a cluster session without one is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="tillroll-checkpoints-")
        spark.sparkContext.setCheckpointDir(root)
        return root
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


#: Bytes that a task gathers before it writes them out. Steps are read back soon and in
#: full, so small groups cost little and leave the task's memory to the work itself.
ROW_GROUP_BYTES = 16 << 20


class Workspace:
    """A per-run folder for the written steps of one job."""

    def __init__(self, spark: SparkSession, job: str, path: str | None = None):
        self.spark = spark
        self.path = path or f"{checkpoint_root(spark)}/tillroll/{job}/{uuid.uuid4().hex}"

    def table_path(self, name: str) -> str:
        return f"{self.path}/{name}"

    def save(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Write a step as Parquet and return it read back from storage."""
        writer = df.write.mode("overwrite").option("parquet.block.size", ROW_GROUP_BYTES)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.table_path(name))
        return self.spark.read.parquet(self.table_path(name))

    def load(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.table_path(name))

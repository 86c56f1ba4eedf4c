"""Session helpers: defaults for local runs and the shared checkpoint folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "basketflow") -> SparkSession:
    """A local session with adaptive execution on and the web UI off."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    On a cluster ``spark.checkpoint.dir`` names a folder that every executor
    can reach, and it is used as is. Where it is unset, a folder below the
    warehouse serves, which executors share too.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Queries that run inside remove their shuffle files as soon as they end, not when the driver collects garbage."""
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


class StoredTable:
    """A copy of ``df`` in the shared checkpoint folder; ``table`` reads it (which cuts the lineage)."""

    def __init__(self, df: DataFrame) -> None:
        self._path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/table-{uuid.uuid4().hex}"
        with brief_shuffles(df.sparkSession):  # nothing reads them once the copy is written
            df.write.parquet(self._path, compression="zstd")  # ids are long texts of hex digits
        self.table = df.sparkSession.read.schema(df.schema).parquet(self._path)

    def remove(self) -> None:
        """Deletes the copy; tables that still read it fail."""
        context = self.table.sparkSession.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(self._path)
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from the written copy (cuts the lineage)."""
    return StoredTable(df).table

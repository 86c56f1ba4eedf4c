"""Intermediate tables and archive files in the folder that the whole cluster shares."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.session import checkpoint_dir

#: Up to so many rows of a few numbers each, a side of a join is sent to every executor.
BROADCAST_ROWS = 1_000_000


def new_folder(spark: SparkSession, name: str) -> str:
    """The path of a folder that does not exist yet, below the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str = "table") -> DataFrame:
    """Writes ``df`` to the shared folder and reads it again.

    This cuts the lineage and computes ``df`` once, however often it is used.
    The files survive the loss of executors.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_or_shuffled(side: DataFrame) -> DataFrame:
    """``side`` with a broadcast hint if its rows are counted as few; otherwise the join shuffles it.

    ``side`` must be cheap to count: a stored table or a few columns of one.
    """
    return F.broadcast(side) if side.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else side

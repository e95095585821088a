"""Loading the service's tables and joining a small table onto a large one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Row limit up to which the small side of a join is broadcast. Beyond it the join
# shuffles both sides, and adaptive execution splits any skewed partition.
BROADCAST_ROW_LIMIT = 2_000_000


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join ``small`` onto ``big``, broadcasting ``small`` only when its row count is
    proven to be at most ``row_limit`` (one cheap count of the small side).

    A broadcast join never moves the large side, so one hot key cannot overload a task.
    """
    if small.count() <= row_limit:
        small = F.broadcast(small)
    return big.join(small, on, how)

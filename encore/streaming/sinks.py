"""Exactly-once micro-batch sinks built on ``foreachBatch``.

Each micro-batch is written to its own folder ``<root>/batch_id=<id>`` with
overwrite.  Spark replays a batch after a failure with the same id and the same
data, so a replay replaces its own folder and never adds rows; together with the
query checkpoint this makes the sink exactly-once without a transactional store.

* An *append log* keeps every batch's rows (the event log, rejects, scores).
* A *partials log* keeps each batch's partial totals; the current totals are
  their sums per key (see :mod:`encore.streaming.stats`).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, types as T
from pyspark.errors import AnalysisException

BATCH_COLUMN = "batch_id"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch to its own folder, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(f"{root}/{BATCH_COLUMN}={batch_id}")


def batch_writer(root: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each micro-batch to its own folder."""
    def write(df: DataFrame, batch_id: int) -> None:
        write_batch(df, root, batch_id)
    return write


def read_log(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All rows of an append log (without the batch column); empty before the first batch."""
    try:
        return spark.read.parquet(root).select(*schema.fieldNames())
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)

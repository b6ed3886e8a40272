"""Tables that a stream appends to, one Parquet partition for each batch.

A batch writes only what it changed or counted, never the whole table. What a
key is worth is worked out on reading, with one aggregation over its rows. A
batch that is repeated after a failure replaces its own partition, so nothing
counts twice. A folder belongs to one checkpoint: a stream that starts anew
needs a new folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def create_changes(spark: SparkSession, folder: str, schema: str | T.StructType) -> None:
    """Make an empty table, so that it can be read before its first batch."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{folder}/batch=-1")


def append_changes(rows: DataFrame, folder: str, batch_id: int) -> None:
    """Store the rows of a batch."""
    rows.write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")


def read_changes(spark: SparkSession, folder: str, schema: str | T.StructType) -> DataFrame:
    """All rows so far, with their ``batch``."""
    return spark.read.schema(schema).parquet(folder)

"""Intermediate tables on the storage that all executors share."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from shopsignals.plans.settings import passing_folder, scratch_folder

#: Lets Spark drop a query's shuffle files when the query ends.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def staged(frame: DataFrame, purpose: str, **options: int) -> DataFrame:
    """Write ``frame`` as Parquet under ``spark.checkpoint.dir`` and read it back.

    Cuts lineage: later stages survive lost executors without redoing the
    work, and Spark knows the table's true size when it picks a join. The
    shuffle files behind the table go as soon as it is written. ``options``
    are those of the Parquet writer.
    """
    return _stored(frame, scratch_folder(frame.sparkSession, purpose), **options)


@contextmanager
def passing(frame: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """``staged`` for a large table that only the block reads: its files go when the block ends."""
    with passing_folder(frame.sparkSession, purpose) as folder:
        yield _stored(frame, folder)


def _stored(frame: DataFrame, folder: str, **options: int) -> DataFrame:
    spark = frame.sparkSession
    before = spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        frame.write.options(**options).parquet(folder)
    finally:
        spark.conf.set(_CLEANUP, before)
    return spark.read.schema(frame.schema).parquet(folder)

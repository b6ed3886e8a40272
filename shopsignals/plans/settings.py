"""Run settings shared by the report runners and jobs.

Reports are as of the ISO date in the Spark conf key ``shopsignals.as_of``, or
else in the environment variable ``SHOPSIGNALS_AS_OF``; with neither, as of today.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from shopsignals.functions.dates import as_of_date

AS_OF_CONF, AS_OF_VARIABLE = "shopsignals.as_of", "SHOPSIGNALS_AS_OF"


def report_date(spark: SparkSession) -> dt.date:
    """Reporting date of the session, else of the environment, else today in UTC."""
    return as_of_date(spark.conf.get(AS_OF_CONF, None) or os.environ.get(AS_OF_VARIABLE) or None)


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs keep checkpoints and scratch tables there so any executor
    can read them after another is lost. On a local master with no such
    setting a fresh temporary folder is created and set as the checkpoint
    directory; a cluster without the setting is an error.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder when running on a cluster"
        )
    root = tempfile.mkdtemp(prefix="shopsignals-")
    sc.setCheckpointDir(root)
    return root


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared root for one run."""
    return f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


@contextmanager
def passing_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """A new scratch folder that is gone when the block ends, also after a failure."""
    folder = scratch_folder(spark, purpose)
    try:
        yield folder
    finally:
        made = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        made.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(made, True)


@contextmanager
def scratch_table(frame: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """``frame`` written once to a new scratch folder, which is gone when the block ends, and read from there."""
    with passing_folder(frame.sparkSession, purpose) as folder:
        frame.write.parquet(folder)
        yield frame.sparkSession.read.parquet(folder)

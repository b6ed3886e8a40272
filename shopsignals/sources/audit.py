"""Append-only audit log of job runs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession
from pyspark.sql import types as T

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("job_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("record_count", T.LongType()),
        T.StructField("start_time", T.TimestampType()),
        T.StructField("end_time", T.TimestampType()),
        T.StructField("log_ts", T.TimestampType()),
    ]
)


def audit_path(target_path: str) -> str:
    """Folder of the audit log that belongs to a target path."""
    return f"{target_path.rstrip('/')}/audit_log"


def append_audit(
    spark: SparkSession,
    job_name: str,
    path: str,
    status: str,
    record_count: int,
    start_time: dt.datetime,
    end_time: dt.datetime,
) -> None:
    """Append one run record to ``<path>/audit_log``; earlier rows are never touched."""
    row = (
        job_name,
        status,
        int(record_count),
        start_time,
        end_time,
        dt.datetime.now(dt.timezone.utc),
    )
    (
        spark.createDataFrame([row], AUDIT_SCHEMA)
        .coalesce(1)
        .write.mode("append")
        .parquet(audit_path(path))
    )

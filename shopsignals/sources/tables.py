"""Reading and publishing tables.

Every sink writes its input exactly once. Row counts are gathered while the
data is written (``DataFrame.observe``), so publishing a table never runs its
plan a second time just to count it.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

CSV_DEFAULTS = {"header": "true"}


def read_table(spark: SparkSession, db: str, name: str) -> DataFrame:
    """Scan catalog table ``db.name``; names resolve regardless of case.

    A missing table raises Spark's ``AnalysisException``, which names it.
    """
    return spark.read.table(f"`{db}`.`{name}`")


def read_parquet_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan the Parquet data of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def load_folder_tables(
    spark: SparkSession, folder: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Scan several ``<folder>/<name>.parquet`` tables at once."""
    return {n: read_parquet_table(spark, folder, n) for n in names}


def read_files(
    spark: SparkSession,
    path: str,
    format: str = "csv",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Scan files of any Spark format.

    CSV defaults to a header line and no type inference, so every column is a
    string. Caller options are merged over the defaults rather than replacing
    them, so passing e.g. a delimiter keeps the header setting.
    """
    merged: dict[str, str] = dict(CSV_DEFAULTS) if format == "csv" else {}
    for key, value in (options or {}).items():
        merged[key] = str(value).lower() if isinstance(value, bool) else str(value)
    return spark.read.format(format).options(**merged).load(path)


def _observed(df: DataFrame, label: str) -> tuple[DataFrame, Observation]:
    obs = Observation(label)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def write_files(
    df: DataFrame, path: str, format: str = "parquet", mode: str = "overwrite"
) -> int:
    """Write ``df`` to ``path`` once and return the number of rows written."""
    observed, obs = _observed(df, "write_files")
    observed.write.mode(mode).format(format).save(path)
    return int(obs.get["rows"])


def register_external_table(
    spark: SparkSession, db: str, name: str, path: str, format: str = "parquet"
) -> None:
    """Register (or re-point) ``db.name`` as an external table over ``path``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`")
    spark.sql(f"DROP TABLE IF EXISTS `{db}`.`{name}`")
    spark.catalog.createTable(f"{db}.{name}", path=path, source=format)


def write_table(
    df: DataFrame,
    path: str,
    db: str,
    name: str,
    format: str = "parquet",
    mode: str = "overwrite",
) -> int:
    """Write ``df`` under ``path`` once and register it as external table ``db.name``.

    ``overwrite`` replaces the files and the registration; ``append`` adds
    files to the same folder. Dropping the table later leaves the files.
    Returns the number of rows written by this call.
    """
    spark = df.sparkSession
    rows = write_files(df, path, format=format, mode=mode)
    register_external_table(spark, db, name, path, format=format)
    return rows

"""Data-quality gates: required columns, non-empty tables, non-NULL keys."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Key column checked for each raw table: the first column of each table.
QUALITY_KEYS = {
    "customers": "customer_id",
    "shop_orders": "order_id",
    "order_items": "order_id",
    "products": "product_id",
    "historical_customer_sales": "order_id",
    "loginhistory": "customer_id",
    "enterprisecampaigns": "CustomerID",
    "customersupport": "CustomerID",
    "usage_history": "customer_id",
}


class MissingColumnsError(ValueError):
    """An input table lacks columns that an operator needs."""


class DataQualityError(ValueError):
    """A table failed its quality gate."""


def require_columns(df: DataFrame, columns: Iterable[str], table: str) -> DataFrame:
    """Fail early, naming every missing column (case-insensitive, nested ok)."""
    present = {c.lower() for c in df.columns}
    missing = [c for c in columns if c.split(".")[0].lower() not in present]
    if missing:
        raise MissingColumnsError(
            f"table {table!r} lacks required column(s): {', '.join(missing)}"
        )
    return df


def _counts(df: DataFrame, key_column: str | None) -> DataFrame:
    null_keys = (
        F.count_if(F.col(key_column).isNull()) if key_column else F.lit(0).cast("long")
    )
    return df.agg(
        F.count(F.lit(1)).alias("record_count"), null_keys.alias("null_keys")
    )


def check_quality(df: DataFrame, table_name: str, key_column: str | None = None) -> int:
    """Gate one table: it must hold rows and its key must have no NULL.

    Runs one aggregate over the table. Returns the record count when the
    table passes; otherwise raises ``DataQualityError`` naming the table.
    """
    row = _counts(df, key_column).first()
    records, nulls = int(row["record_count"]), int(row["null_keys"] or 0)
    if records == 0:
        raise DataQualityError(f"table {table_name!r} has 0 records")
    if nulls > 0:
        raise DataQualityError(
            f"table {table_name!r} has {nulls} NULL value(s) in key column {key_column!r}"
        )
    return records


def quality_report(tables: Mapping[str, DataFrame], keys: Mapping[str, str] | None = None) -> DataFrame:
    """One row per table: table_name, record_count, null_keys, passed.

    All tables are checked in one Spark job (a union of per-table aggregates);
    the report itself never raises.
    """
    keys = dict(QUALITY_KEYS if keys is None else keys)
    parts = [
        _counts(df, keys.get(name)).select(
            F.lit(name).alias("table_name"),
            F.col("record_count").cast("long").alias("record_count"),
            F.col("null_keys").cast("long").alias("null_keys"),
        )
        for name, df in tables.items()
    ]
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report.withColumn(
        "passed", (F.col("record_count") > 0) & (F.col("null_keys") == 0)
    )


# Reference SQL (DuckDB) for the quality report of the raw tables.
QUALITY_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS record_count, COUNT(*) - COUNT({k}) AS null_keys, "
    f"COUNT(*) > 0 AND COUNT(*) - COUNT({k}) = 0 AS passed FROM {t}"
    for t, k in QUALITY_KEYS.items()
)

"""Runners for the batch jobs and table sinks over a folder of raw tables.

Each runner registers the needed raw Parquet files as external tables of a
fresh database, runs the job into a fresh output database whose files live
in a new folder under the shared checkpoint root, and returns what the job
published, read back. Signature: ``(spark, tables_dir)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopsignals.operators.orders import ORDER_COLUMNS, latest_orders
from shopsignals.plans import jobs
from shopsignals.plans.settings import report_date, scratch_folder
from shopsignals.sources.changes import append_changes, read_changes
from shopsignals.sources.tables import read_parquet_table, read_table, write_files, write_table


def churn_job_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the churn list from a raw layer over ``tables_dir``."""
    raw, out, target = jobs.stage_databases(spark, "churn-job")
    jobs.register_raw_layer(spark, tables_dir, raw, ["shop_orders"])
    return jobs.churn_job(spark, raw, out, target, "churn", report_date(spark))


def fraud_job_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish fraud suspects from a raw layer over ``tables_dir``."""
    raw, out, target = jobs.stage_databases(spark, "fraud-job")
    jobs.register_raw_layer(spark, tables_dir, raw, ["shop_orders", "loginhistory"])
    return jobs.fraud_job(spark, raw, out, target, "fraud", report_date(spark))


def top_spenders_job_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the top-spenders report from a raw layer over ``tables_dir``."""
    raw, out, target = jobs.stage_databases(spark, "top-spenders-job")
    jobs.register_raw_layer(spark, tables_dir, raw, ["customers", "shop_orders"])
    return jobs.top_spenders_job(spark, raw, out, target, "top_spenders", report_date(spark))


def engagement_job_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the chained engagement scorecard from a raw layer."""
    raw, out, target = jobs.stage_databases(spark, "engagement-job")
    jobs.register_raw_layer(spark, tables_dir, raw, ["enterprisecampaigns", "customersupport", "shop_orders"])
    return jobs.engagement_job(spark, raw, out, target, "engagement", report_date(spark))


def sales_trends_job_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the six sales-trend tables from a raw layer."""
    raw, out, target = jobs.stage_databases(spark, "sales-trends-job")
    jobs.register_raw_layer(
        spark, tables_dir, raw, ["shop_orders", "order_items", "products", "historical_customer_sales"]
    )
    return jobs.sales_trends_job(spark, raw, out, target, "sales_trends")


def clean_layer_job_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the nine clean-layer tables from a raw layer."""
    raw, out, target = jobs.stage_databases(spark, "clean-layer-job")
    jobs.register_raw_layer(spark, tables_dir, raw)
    return jobs.clean_layer_job(spark, raw, out, target, "clean_layer", report_date(spark))


def promote_tables_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy the seven tables that need no cleaning into a clean layer."""
    raw, out, target = jobs.stage_databases(spark, "promote-tables")
    jobs.register_raw_layer(spark, tables_dir, raw, jobs.COPIED_TABLES)
    return jobs.promote_tables(spark, jobs.COPIED_TABLES, raw, out, target)


def clean_then_top_spenders_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the clean layer, then the top-spenders report read from it."""
    raw, clean, target = jobs.stage_databases(spark, "clean-then-top")
    reports_db = f"{clean}_reports"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{reports_db}` LOCATION '{target}/{reports_db}.db'")
    jobs.register_raw_layer(spark, tables_dir, raw)
    as_of = report_date(spark)
    jobs.clean_layer_job(spark, raw, clean, target, "clean_layer", as_of)
    return jobs.top_spenders_job(spark, clean, reports_db, target, "top_spenders", as_of)


def nightly_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the clean layer and every report from a raw layer over ``tables_dir``."""
    raw, clean, target = jobs.stage_databases(spark, "nightly-run")
    reports_db = f"{clean}_reports"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{reports_db}` LOCATION '{target}/{reports_db}.db'")
    jobs.register_raw_layer(spark, tables_dir, raw)
    return jobs.nightly_run(spark, raw, clean, reports_db, target, report_date(spark))


def layer_differences_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the clean layer and compare each of its tables with the raw one."""
    raw, clean, target = jobs.stage_databases(spark, "layer-differences")
    jobs.register_raw_layer(spark, tables_dir, raw)
    jobs.clean_layer_job(spark, raw, clean, target, "clean_layer", report_date(spark), quarantine=False)
    return jobs.layer_differences(spark, raw, clean, target)


def read_table_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the order table back from a catalog database by name."""
    raw, _, _ = jobs.stage_databases(spark, "read-table")
    jobs.register_raw_layer(spark, tables_dir, raw, ["shop_orders"])
    return read_table(spark, raw.upper(), "SHOP_ORDERS")


def write_files_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the login table as Parquet files and read the folder back."""
    folder = scratch_folder(spark, "write-files")
    write_files(read_parquet_table(spark, tables_dir, "loginhistory"), folder)
    return spark.read.parquet(folder)


def write_table_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write order lines as an external table and read it back by name."""
    _, out, target = jobs.stage_databases(spark, "write-table")
    write_table(read_parquet_table(spark, tables_dir, "order_items"), f"{target}/order_items", out, "order_items")
    return read_table(spark, out, "order_items")


def orders_upsert_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add the order feed to a stored table and read the latest version of each order."""
    base = scratch_folder(spark, "orders-latest")
    feed = read_parquet_table(spark, tables_dir, "shop_orders").select(*ORDER_COLUMNS)
    append_changes(latest_orders(feed), base, 0)
    return latest_orders(read_changes(spark, base, feed.schema))

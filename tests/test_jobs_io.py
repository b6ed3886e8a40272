"""Batch jobs, table sinks, quality gates, audit log and upsert laws, run in
a temporary warehouse over the smallest sample tables."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from shopsignals.operators import churn, cleaning, orders
from shopsignals.plans import jobs, reports
from shopsignals.plans.settings import shared_root
from shopsignals.sources.audit import audit_path
from shopsignals.sources.changes import append_changes, create_changes, read_changes
from shopsignals.sources.quality import DataQualityError, MissingColumnsError, check_quality, quality_report
from shopsignals.sources.tables import read_files, read_table, write_files, write_table

AS_OF = "2026-12-31"


@pytest.fixture()
def warehouse(spark, tmp_path):
    tag = uuid.uuid4().hex[:8]
    raw, out = f"raw_{tag}", f"out_{tag}"
    for db in (raw, out):
        spark.sql(f"CREATE DATABASE `{db}` LOCATION '{tmp_path}/{db}.db'")
    return raw, out, str(tmp_path / "target")


def test_churn_job_publishes_reruns_and_audits(spark, sf0001, warehouse):
    raw, out, target = warehouse
    jobs.register_raw_layer(spark, sf0001, raw, ["shop_orders"])
    expected = churn.churn_risk(spark.read.parquet(f"{sf0001}/shop_orders.parquet"), AS_OF).count()
    first = jobs.churn_job(spark, raw, out, target, "churn", AS_OF).count()
    second = jobs.churn_job(spark, raw, out, target, "churn", AS_OF).count()
    assert first == second == expected
    spark.sql(f"DROP TABLE `{raw}`.`shop_orders`")
    with pytest.raises(Exception):
        jobs.churn_job(spark, raw, out, target, "churn", AS_OF)
    audit = spark.read.parquet(audit_path(target)).collect()
    assert sorted((r.status, r.record_count) for r in audit) == [
        ("FAILURE", 0), ("SUCCESS", expected), ("SUCCESS", expected)]
    assert all(r.start_time <= r.end_time <= r.log_ts for r in audit)


def test_command_line_runs_a_job(spark, sf0001, warehouse):
    from shopsignals.plans import cli

    raw, out, target = warehouse
    jobs.register_raw_layer(spark, sf0001, raw, ["shop_orders", "loginhistory"])
    published = cli.run(spark, ["fraud_job", "--input-db", raw, "--output-db", out,
                                "--target-path", target, "--as-of", AS_OF])
    assert published.columns == ["customer_id"]
    assert os.path.isdir(os.path.join(target, "fraud"))


def test_clean_layer_rejects_same_database(spark, sf0001, warehouse):
    raw, _, target = warehouse
    jobs.register_raw_layer(spark, sf0001, raw)
    with pytest.raises(ValueError):
        jobs.clean_layer_job(spark, raw, raw.upper(), target, "clean", AS_OF)
    assert not os.path.exists(os.path.join(target, "clean"))


def test_missing_column_is_named_before_any_write(spark, sf0001, warehouse, tmp_path):
    raw, out, target = warehouse
    jobs.register_raw_layer(spark, sf0001, raw)
    slim = str(tmp_path / "customers_slim")
    spark.read.parquet(f"{sf0001}/customers.parquet").drop("email").write.parquet(slim)
    spark.sql(f"DROP TABLE `{raw}`.`customers`")
    spark.catalog.createTable(f"{raw}.customers", path=slim, source="parquet")
    with pytest.raises(MissingColumnsError, match="email"):
        jobs.clean_layer_job(spark, raw, out, target, "clean", AS_OF)
    assert not os.path.exists(os.path.join(target, "clean"))


def test_clean_layer_job_counts_and_rerun(spark, sf0001, warehouse):
    raw, out, target = warehouse
    jobs.register_raw_layer(spark, sf0001, raw)
    first = {r.table_name: r.row_count for r in jobs.clean_layer_job(spark, raw, out, target, "clean", AS_OF).collect()}
    second = {r.table_name: r.row_count for r in jobs.clean_layer_job(spark, raw, out, target, "clean", AS_OF).collect()}
    assert first == second and len(first) == 9
    customers = spark.read.parquet(f"{sf0001}/customers.parquet")
    assert first["customers"] == cleaning.clean_customers(customers).count()
    assert first["usage_history"] == spark.read.parquet(f"{sf0001}/usage_history.parquet").count()
    assert os.path.isdir(os.path.join(target, "clean", "product_clean"))
    copied = read_table(spark, out, "enterprisecampaigns")
    assert copied.schema == spark.read.parquet(f"{sf0001}/enterprisecampaigns.parquet").schema


def test_sales_trends_job_counts(spark, sf0001, warehouse):
    raw, out, target = warehouse
    jobs.register_raw_layer(spark, sf0001, raw, ["shop_orders", "order_items", "products", "historical_customer_sales"])
    counts = {r.table_name: r.row_count for r in jobs.sales_trends_job(spark, raw, out, target, "trends").collect()}
    assert counts["trends_peak_sales_months"] == reports.peak_sales_months_report(spark, sf0001).count()
    assert counts["trends_yoy_comparison"] == reports.top_customer_yoy_report(spark, sf0001).count()
    assert len(counts) == 6
    with_segments = jobs.sales_trends_job(spark, raw, out, target, "trends2", with_segments=True)
    segs = {r.table_name: r.row_count for r in with_segments.collect()}
    assert segs["trends2_customer_segmented"] == reports.customer_segments_report(spark, sf0001).count()
    shared = os.listdir(shared_root(spark).removeprefix("file:"))
    assert not [name for name in shared if name.startswith(("trends-fact", "trends2-fact"))]


def test_promote_tables_copies_bags(spark, sf0001, warehouse):
    raw, out, target = warehouse
    names = ["products", "customersupport"]
    jobs.register_raw_layer(spark, sf0001, raw, names)
    counts = {r.table_name: r.row_count for r in jobs.promote_tables(spark, names, raw, out, target).collect()}
    assert counts == {n: spark.read.parquet(f"{sf0001}/{n}.parquet").count() for n in names}
    assert os.path.isdir(os.path.join(target, "product_clean"))
    src = spark.read.parquet(f"{sf0001}/customersupport.parquet")
    assert read_table(spark, out, "customersupport").exceptAll(src).count() == 0


def test_write_table_append_overwrite_and_drop(spark, sf0001, warehouse, tmp_path):
    _, out, _ = warehouse
    items = spark.read.parquet(f"{sf0001}/order_items.parquet")
    n = items.count()
    path = str(tmp_path / "items")
    assert write_table(items, path, out, "items") == n
    assert write_table(items, path, out, "items", mode="append") == n
    assert read_table(spark, out, "items").count() == 2 * n
    write_table(items, path, out, "items")
    back = read_table(spark, out, "ITEMS")
    assert back.count() == n and back.schema == items.schema
    spark.sql(f"DROP TABLE `{out}`.`items`")
    assert spark.read.parquet(path).count() == n


def test_write_files_reports_count_and_replaces(spark, sf0001, tmp_path):
    logins = spark.read.parquet(f"{sf0001}/loginhistory.parquet")
    folder = str(tmp_path / "logins")
    assert write_files(logins, folder) == logins.count()
    write_files(logins, folder)
    assert spark.read.parquet(folder).count() == logins.count()
    assert write_files(logins, folder, mode="append") == logins.count()
    back = spark.read.parquet(folder)
    assert back.count() == 2 * logins.count() and back.schema == logins.schema


def test_read_files_keeps_header_default(spark, tmp_path):
    folder = str(tmp_path / "csv")
    spark.createDataFrame([(1, "a"), (2, None)], "x int, y string").write.option("header", "true").csv(folder)
    plain = read_files(spark, folder)
    with_opts = read_files(spark, folder, options={"sep": ","})
    assert plain.columns == with_opts.columns == ["x", "y"]
    assert sorted((r.x, r.y) for r in plain.collect()) == [("1", "a"), ("2", None)]


def test_quality_gate_and_report(spark):
    ok = spark.createDataFrame([(1,), (2,)], "k long")
    empty = spark.createDataFrame([], "k long")
    nulls = spark.createDataFrame([(1,), (None,)], "k long")
    assert check_quality(ok, "ok", "k") == 2
    with pytest.raises(DataQualityError, match="0 records"):
        check_quality(empty, "empty", "k")
    with pytest.raises(DataQualityError, match="1 NULL"):
        check_quality(nulls, "nulls", "k")
    report = {r.table_name: (r.record_count, r.null_keys, r.passed)
              for r in quality_report({"ok": ok, "empty": empty, "nulls": nulls}, {"ok": "k", "empty": "k", "nulls": "k"}).collect()}
    assert report == {"ok": (2, 0, True), "empty": (0, 0, False), "nulls": (2, 1, False)}


def test_upsert_laws(spark, sf001, tmp_path):
    feed = spark.read.parquet(f"{sf001}/shop_orders.parquet").select(*orders.ORDER_COLUMNS)
    expected = sorted(tuple(r) for r in orders.latest_orders(feed).collect())
    base = str(tmp_path / "latest")
    cut1, cut2 = "2025-01-01", "2026-01-01"
    parts = [feed.where(F.col("ingested_at") < cut1),
             feed.where((F.col("ingested_at") >= cut1) & (F.col("ingested_at") < cut2)),
             feed.where(F.col("ingested_at") >= cut2)]
    create_changes(spark, base, feed.schema)
    assert read_changes(spark, base, feed.schema).isEmpty()
    for batch in (0, 1, 2, 1):  # a batch is repeated
        append_changes(parts[batch], base, batch)
    stored = read_changes(spark, base, feed.schema)
    assert stored.count() == feed.count()
    assert sorted(tuple(r) for r in orders.latest_orders(stored).collect()) == expected


def test_read_table_resolves_case_and_names_missing(spark, sf0001, warehouse):
    raw, _, _ = warehouse
    jobs.register_raw_layer(spark, sf0001, raw, ["shop_orders"])
    stored = spark.read.parquet(f"{sf0001}/shop_orders.parquet")
    back = read_table(spark, raw.upper(), "SHOP_ORDERS")
    assert back.schema == stored.schema and back.count() == stored.count()
    with pytest.raises(Exception, match="no_such_table"):
        read_table(spark, raw, "no_such_table")

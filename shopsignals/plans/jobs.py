"""End-to-end batch jobs: raw layer -> clean layer -> published reports.

Each job reads catalog tables, checks their required columns before any
write, computes its report with the operators, publishes every output table
exactly once (Parquet files plus an external catalog table), appends one
audit row, and returns what it published read back. On failure it appends a
FAILURE audit row with count 0 and re-raises. Outputs are written in
overwrite mode, so a rerun after a partial failure replaces every table and
leaves nothing from the stopped run.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignals.functions.dates import as_of_date
from shopsignals.operators import churn, cleaning, engagement, fraud, sales, spending
from shopsignals.plans.settings import scratch_folder, scratch_table
from shopsignals.sources.audit import append_audit
from shopsignals.sources.differences import compare_rows, store_differences
from shopsignals.sources.quality import require_columns
from shopsignals.sources.tables import read_table, register_external_table, write_table

# Columns each job needs from its inputs.
REQUIRED_COLUMNS = {
    "customers": ["customer_id", "first_name", "last_name", "email", "phone", "address", "city",
                  "state", "zip_code", "country", "created_at"],
    "shop_orders": ["order_id", "customer_id", "order_date", "status", "total_amount"],
    "order_items": ["order_id", "product_id", "quantity", "unit_price"],
    "products": ["product_id", "name", "category"],
    "historical_customer_sales": ["order_id", "customer_id", "order_date", "product_id", "quantity",
                                  "unit_price", "sales_amount", "order_year", "order_month"],
    "loginhistory": ["customer_id", "login_date", "ip_address"],
    "enterprisecampaigns": ["CustomerID", "CampaignID", "Engagement", "Interactions"],
    "customersupport": ["CustomerID", "TicketID", "Timestamp", "Issue"],
    "usage_history": [],
}

RAW_TABLES = list(REQUIRED_COLUMNS)
COPIED_TABLES = [
    "order_items",
    "products",
    "historical_customer_sales",
    "loginhistory",
    "enterprisecampaigns",
    "customersupport",
    "usage_history",
]

SALES_REPORTS = [
    "peak_sales_months",
    "top_customers",
    "customer_purchase_trend",
    "retention_rate_pct",
    "month_over_month_growth_pct",
    "yoy_comparison",
]


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def _join(*parts: str) -> str:
    return "/".join(p.strip("/") if i else p.rstrip("/") for i, p in enumerate(parts))


def _inputs(spark: SparkSession, db: str, names: list[str]) -> dict[str, DataFrame]:
    tables = {}
    for name in names:
        df = read_table(spark, db, name)
        tables[name] = require_columns(df, REQUIRED_COLUMNS.get(name, []), f"{db}.{name}")
    return tables


def audited(spark: SparkSession, job_name: str, target_path: str, body: Callable[[], int]) -> int:
    """Run ``body`` (which returns the published row count) with one audit row."""
    start = _now()
    try:
        rows = body()
    except Exception:
        append_audit(spark, job_name, target_path, "FAILURE", 0, start, _now())
        raise
    append_audit(spark, job_name, target_path, "SUCCESS", rows, start, _now())
    return rows


def _published_counts(spark: SparkSession, db: str, names: dict[str, str]) -> DataFrame:
    """(table_name, row_count) read back from published tables, in one job."""
    parts = [
        read_table(spark, db, table).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(label).alias("table_name"), "row_count"
        )
        for label, table in names.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _single_report_job(
    spark: SparkSession,
    input_db: str,
    output_db: str,
    target_path: str,
    job_name: str,
    inputs: list[str],
    build: Callable[[dict[str, DataFrame]], DataFrame],
) -> DataFrame:
    def body() -> int:
        tables = _inputs(spark, input_db, inputs)
        return write_table(build(tables), _join(target_path, job_name), output_db, job_name)

    audited(spark, job_name, target_path, body)
    return read_table(spark, output_db, job_name)


def churn_job(spark, input_db, output_db, target_path, job_name="churn", as_of=None) -> DataFrame:
    """Publish the churn-risk list as table ``<job_name>``."""
    day = as_of_date(as_of)
    return _single_report_job(
        spark, input_db, output_db, target_path, job_name, ["shop_orders"],
        lambda t: churn.churn_risk(t["shop_orders"], day),
    )


def fraud_job(spark, input_db, output_db, target_path, job_name="fraud", as_of=None) -> DataFrame:
    """Publish customers with suspicious logins and high-risk orders."""
    day = as_of_date(as_of)
    return _single_report_job(
        spark, input_db, output_db, target_path, job_name, ["shop_orders", "loginhistory"],
        lambda t: fraud.fraud_suspects(t["shop_orders"], t["loginhistory"], day),
    )


def top_spenders_job(spark, input_db, output_db, target_path, job_name="top_spenders", as_of=None) -> DataFrame:
    """Publish each country's top ten spenders of the last year.

    Works on the raw or the clean layer; clean amounts (decimal) are summed
    exactly, ranked, and reported as double.
    """
    day = as_of_date(as_of)

    def build(t):
        report = spending.top_spenders(t["shop_orders"], t["customers"], day)
        return report.withColumn("total_spent", F.col("total_spent").cast("double"))

    return _single_report_job(
        spark, input_db, output_db, target_path, job_name, ["customers", "shop_orders"], build
    )


def engagement_job(spark, input_db, output_db, target_path, job_name="engagement", as_of=None) -> DataFrame:
    """Flatten campaigns and tickets, publish the 90-day chained scorecard."""
    day = as_of_date(as_of)

    def build(t):
        interactions = engagement.flatten_interactions(t["enterprisecampaigns"])
        tickets = engagement.flatten_tickets(t["customersupport"])
        return engagement.engagement_scorecard_chained(t["shop_orders"], interactions, tickets, day)

    return _single_report_job(
        spark, input_db, output_db, target_path, job_name,
        ["enterprisecampaigns", "customersupport", "shop_orders"], build,
    )


def sales_trends_job(spark, input_db, output_db, target_path, job_name="sales_trends",
                     with_segments: bool = False) -> DataFrame:
    """Build the sales fact once and publish six trend reports.

    The combined fact is written once to the shared checkpoint folder and
    every report scans that copy, so joins run once, each report reads only
    the columns it needs, and a lost executor never forces the joins again.
    The copy is removed at the end.
    With ``with_segments`` the customer segments of current sales are also
    published, as ``<job_name>_customer_segmented``.
    """
    published: dict[str, str] = {}

    def body() -> int:
        t = _inputs(spark, input_db, ["shop_orders", "order_items", "products", "historical_customer_sales"])
        lines = sales.sales_lines(t["shop_orders"], t["order_items"], t["products"])
        fact = sales.sales_history(lines, sales.conform_history(t["historical_customer_sales"]))
        products = t["products"]
        with scratch_table(fact, f"{job_name}-fact") as fact:
            reports = {
                "peak_sales_months": sales.peak_sales_months(fact),
                "top_customers": sales.top_customer_products(fact, products),
                "customer_purchase_trend": sales.customer_purchase_trend(fact),
                "retention_rate_pct": sales.yearly_retention(fact),
                "month_over_month_growth_pct": sales.product_mom_growth(fact, products),
                "yoy_comparison": sales.top_customer_yoy(fact, products),
            }
            if with_segments:
                reports["customer_segmented"] = sales.customer_segments(lines)
            total = 0
            for name, report in reports.items():
                table = f"{job_name}_{name}"
                total += write_table(report, _join(target_path, job_name, name), output_db, table)
                published[table] = table
            return total

    audited(spark, job_name, target_path, body)
    return _published_counts(spark, output_db, published)


def nightly_run(spark, raw_db, clean_db, reports_db, target_path, as_of=None) -> DataFrame:
    """Publish the clean layer, then all report jobs on it.

    Returns ``layer`` (clean or reports), ``table_name`` and ``row_count`` of
    each published table. A job that fails ends the run; a rerun replaces all
    tables.
    """
    day = as_of_date(as_of)
    published = clean_layer_job(spark, raw_db, clean_db, target_path, as_of=day).select(F.lit("clean").alias("layer"), "table_name", "row_count")
    names = {"top_spenders": top_spenders_job, "churn": churn_job, "fraud": fraud_job, "engagement": engagement_job}
    for name, job in names.items():
        job(spark, clean_db, reports_db, target_path, name, day)
    trends = sales_trends_job(spark, clean_db, reports_db, target_path)
    reports = _published_counts(spark, reports_db, {name: name for name in names}).unionByName(trends)
    return published.unionByName(reports.select(F.lit("reports").alias("layer"), "table_name", "row_count"))


def layer_differences(spark, raw_db, clean_db, target_path, job_name="layer_differences") -> DataFrame:
    """Compare each raw table with its clean version, repeated rows included.

    The rows that differ are written to ``<target_path>/<job_name>`` with their
    ``table_name``, ``side`` (raw or clean), ``row_count`` (how many more that
    side has) and the ``row`` as JSON. Returns one row per table: ``raw_rows``,
    ``clean_rows``, ``in_both``, ``only_raw`` and ``only_clean``.
    """
    folder, counts = _join(target_path, job_name), []

    def body() -> int:
        for name in RAW_TABLES:
            compared = compare_rows(read_table(spark, raw_db, name), read_table(spark, clean_db, name))
            counts.append((name, *store_differences(compared, f"{folder}/table_name={name}")))
        return len(counts)

    audited(spark, job_name, target_path, body)
    columns = "table_name string, raw_rows long, clean_rows long, in_both long"
    return spark.createDataFrame(counts, columns).withColumns(
        {"only_raw": F.col("raw_rows") - F.col("in_both"), "only_clean": F.col("clean_rows") - F.col("in_both")}
    )


def _clean_path(target_path: str, job_name: str, name: str) -> str:
    folder = "product_clean" if name == "products" else f"{name}_clean"
    return _join(target_path, job_name, folder)


def promote_tables(spark: SparkSession, names: list[str], src_db: str, dst_db: str, path: str) -> DataFrame:
    """Copy catalog tables unchanged (bag, schema, nesting) into the clean layer.

    Each of ``names`` is read from ``src_db``, written once to
    ``<path>/<name>_clean`` (``product_clean`` for products) and registered
    in ``dst_db`` under its own name. Returns table_name and the row count
    read back.
    """
    if src_db.lower() == dst_db.lower():
        raise ValueError("tables must be promoted to a different database than they are read from")
    for name in names:
        folder = "product_clean" if name == "products" else f"{name}_clean"
        write_table(read_table(spark, src_db, name), _join(path, folder), dst_db, name)
    return _published_counts(spark, dst_db, {n: n for n in names})


def clean_layer_job(spark, input_db, output_db, target_path, job_name="clean_layer", as_of=None,
                    quarantine: bool = True) -> DataFrame:
    """Clean customers and orders, copy the seven other tables, publish all nine.

    Fails before writing anything when the input and output databases are
    the same or an input lacks a required column. Cleaned orders are checked
    against the published clean customers, so customer cleaning runs once.
    With ``quarantine`` the rejected raw rows, with their reason, are written
    next to the clean tables under ``<job_name>/rejects``.
    """
    if input_db.lower() == output_db.lower():
        raise ValueError("the clean layer must be published to a different database than it reads")
    day = as_of_date(as_of)

    def body() -> int:
        t = _inputs(spark, input_db, RAW_TABLES)
        total = write_table(
            cleaning.clean_customers(t["customers"]),
            _clean_path(target_path, job_name, "customers"), output_db, "customers",
        )
        clean_cust = read_table(spark, output_db, "customers")
        total += write_table(
            cleaning.clean_orders(t["shop_orders"], clean_cust, day),
            _clean_path(target_path, job_name, "shop_orders"), output_db, "shop_orders",
        )
        if quarantine:
            cust_rej, order_rej = cleaning.rejected_rows(t["customers"], t["shop_orders"], day)
            cust_rej.write.mode("overwrite").parquet(_join(target_path, job_name, "rejects", "customers"))
            order_rej.write.mode("overwrite").parquet(_join(target_path, job_name, "rejects", "shop_orders"))
        for name in COPIED_TABLES:
            total += write_table(t[name], _clean_path(target_path, job_name, name), output_db, name)
        return total

    audited(spark, job_name, target_path, body)
    return _published_counts(spark, output_db, {n: n for n in RAW_TABLES})


def register_raw_layer(spark: SparkSession, tables_dir: str, db: str, names: list[str] = RAW_TABLES) -> None:
    """Register ``<tables_dir>/<name>.parquet`` files as external tables of ``db``.

    Nothing is copied; the catalog entries point at the existing files.
    """
    for name in names:
        register_external_table(spark, db, name, f"{tables_dir.rstrip('/')}/{name}.parquet")


def stage_databases(spark: SparkSession, purpose: str) -> tuple[str, str, str]:
    """Fresh (raw database, output database, target path) for one run."""
    folder = scratch_folder(spark, purpose)
    suffix = folder.rsplit("-", 1)[-1]
    raw_db, out_db = f"raw_{suffix}", f"out_{suffix}"
    for db in (raw_db, out_db):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{folder}/{db}.db'")
    return raw_db, out_db, folder


# Reference SQL (DuckDB) for what the jobs publish; {as_of} is an ISO date.
def _count_rows_sql(parts: dict[str, str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{label}' AS table_name, COUNT(*) AS row_count FROM ({sql}) t" for label, sql in parts.items()
    )


PROMOTE_TABLES_SQL = _count_rows_sql({n: f"SELECT * FROM {n}" for n in COPIED_TABLES})

CLEAN_LAYER_JOB_SQL = _count_rows_sql(
    {"customers": cleaning.CLEAN_CUSTOMERS_SQL, "shop_orders": cleaning.CLEAN_ORDERS_SQL}
    | {n: f"SELECT * FROM {n}" for n in COPIED_TABLES}
)

SALES_TRENDS_JOB_SQL = _count_rows_sql(
    {
        "sales_trends_peak_sales_months": sales.PEAK_SALES_MONTHS_SQL,
        "sales_trends_top_customers": sales.TOP_CUSTOMER_PRODUCTS_SQL,
        "sales_trends_customer_purchase_trend": f"SELECT DISTINCT customer_id, order_year, order_month FROM ({sales.SALES_HISTORY_SQL}) h",
        "sales_trends_retention_rate_pct": sales.YEARLY_RETENTION_SQL,
        "sales_trends_month_over_month_growth_pct": (
            "SELECT h.order_year FROM (SELECT DISTINCT product_id, order_year, order_month "
            f"FROM ({sales.SALES_HISTORY_SQL}) s) h JOIN products p ON p.product_id = h.product_id"
        ),
        "sales_trends_yoy_comparison": sales.TOP_CUSTOMER_YOY_SQL,
    }
)

TOP_SPENDERS_ON_CLEAN_SQL = (
    "WITH cc AS (" + cleaning.CLEAN_CUSTOMERS_SQL + "), co AS (" + cleaning.CLEAN_ORDERS_SQL + "), "
    "spending AS (SELECT customer_id, CAST(SUM(total_amount) AS DOUBLE) AS total_spent, "
    "COUNT(order_id) AS total_orders, MAX(order_date) AS last_purchase_date FROM co "
    "WHERE order_date >= ((DATE '{as_of}' - 365)::TIMESTAMP AT TIME ZONE 'UTC') GROUP BY customer_id), "
    "ranked AS (SELECT c.country, s.customer_id, c.first_name || ' ' || c.last_name AS full_name, c.email, "
    "s.total_spent, s.total_orders, s.last_purchase_date, CAST(RANK() OVER (PARTITION BY c.country "
    "ORDER BY s.total_spent DESC NULLS LAST) AS INTEGER) AS spending_rank "
    "FROM spending s JOIN cc c ON s.customer_id = c.customer_id) "
    "SELECT * FROM ranked WHERE spending_rank <= 10"
)

"""Streaming jobs. Each ``start_*`` function returns a started StreamingQuery;
each ``read_*`` function returns the job's current result table.

Every micro-batch is summed up by key and appended to a table of changes
(:mod:`shopsignals.sources.changes`); reading it adds the batches up. A batch
costs what has arrived, whatever the table holds by then, and a batch replayed
after a restart gives the same table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopsignals.functions.dates import as_of_date, utc_day
from shopsignals.operators.attribution import attributed_orders, campaign_clicks
from shopsignals.operators.cleaning import CLEAN_ORDER_COLUMNS
from shopsignals.operators.engagement import flatten_interactions
from shopsignals.operators.orders import ORDER_COLUMNS, latest_orders
from shopsignals.plans.settings import shared_root
from shopsignals.sources.changes import append_changes, create_changes, read_changes
from shopsignals.streaming.feeds import CAMPAIGNS_FEED, LOGINS_FEED, ORDERS_FEED, TICKETS_FEED, read_feed

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000
#: Rows that one task sums up by key.
_TASK_ROWS = 1 << 18


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _append(
    rows: DataFrame, summed: Callable[[DataFrame], DataFrame], folder: str, schema: str, checkpoint: str, available_now: bool
) -> StreamingQuery:
    """Append what ``summed`` makes of each batch to the changes in ``folder``."""
    create_changes(rows.sparkSession, folder, schema)
    sink = lambda batch, batch_id: append_changes(summed(batch), folder, batch_id)
    return _start(rows.writeStream.foreachBatch(sink), checkpoint, available_now)


def _tasks(rows: DataFrame) -> int:
    """Tasks among which ``rows`` are dealt before they are summed by key.

    Left alone, Spark sizes tasks by compressed bytes. Keys and counts shrink
    so much that the sums of one task would take gigabytes.
    """
    return rows.count() // _TASK_ROWS + 1


def _day_micros(day: Column) -> Column:
    return F.unix_date(day).cast("long") * F.lit(_MICROS_PER_DAY)


# Clean orders ---------------------------------------------------------------

def start_clean_orders(
    spark: SparkSession,
    feed: str,
    customers_clean: DataFrame,
    output_path: str,
    checkpoint: str,
    as_of: str | dt.date | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Clean arriving orders and append new clean rows to ``output_path``.

    The rules are those of batch cleaning; the valid customer ids are
    computed once, checkpointed to the shared folder, and joined to each
    micro-batch as a static table. A cleaned row equal to one already
    written is dropped however late it arrives: the set of written rows is
    kept in the state store. The Parquet sink commits each batch once via
    its metadata log, so a restart neither loses nor repeats rows.
    """
    day = as_of_date(as_of)
    orders = read_feed(spark, feed, ORDERS_FEED, max_files_per_trigger)
    midnight = F.lit(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc))
    shared_root(spark)
    ids = customers_clean.select("customer_id").where(F.col("customer_id").isNotNull()).distinct().checkpoint()
    cleaned = (
        orders.where(
            F.col("order_id").isNotNull()
            & F.col("customer_id").isNotNull()
            & (F.col("total_amount") > 0)
            & (F.col("order_date") <= midnight)
        )
        .join(ids, "customer_id", "left_semi")
        .select(
            "order_id",
            "customer_id",
            "order_date",
            "status",
            F.expr("try_cast(total_amount AS DECIMAL(10,2))").alias("total_amount"),
        )
        .dropDuplicates(CLEAN_ORDER_COLUMNS)
    )
    writer = cleaned.writeStream.format("parquet").outputMode("append").option("path", output_path)
    return _start(writer, checkpoint, available_now)


def read_clean_orders(spark: SparkSession, output_path: str) -> DataFrame:
    return spark.read.parquet(output_path).select(*CLEAN_ORDER_COLUMNS)


# Latest order versions ------------------------------------------------------

LATEST_ORDERS_SCHEMA = ORDERS_FEED


def start_orders_latest(
    spark: SparkSession,
    feed: str,
    table_base: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the latest version of each order: each batch adds the latest of its own."""
    orders = read_feed(spark, feed, ORDERS_FEED, max_files_per_trigger).select(*ORDER_COLUMNS)
    return _append(orders, latest_orders, table_base, LATEST_ORDERS_SCHEMA, checkpoint, available_now)


def read_orders_latest(spark: SparkSession, table_base: str) -> DataFrame:
    return latest_orders(read_changes(spark, table_base, LATEST_ORDERS_SCHEMA))


# Daily revenue ----------------------------------------------------------------

_DAILY_PARTS = "order_day date, orders long, revenue double, latest timestamp"
DAILY_REVENUE_SCHEMA = "order_day date, orders long, revenue double"


def start_daily_revenue(
    spark: SparkSession,
    feed: str,
    table_base: str,
    checkpoint: str,
    late_days: int = 7,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Publish the orders and revenue of each day once, when it can no longer change.

    A row counts if it arrives before the end of the ``late_days``-th day after
    its order day. The feed is read in order of arrival; so a day is closed as
    soon as some row has arrived after its deadline, and the batch that brings
    it publishes the day.
    """
    orders = read_feed(spark, feed, ORDERS_FEED, max_files_per_trigger)
    parts, closed = f"{table_base}/parts", f"{table_base}/closed"
    create_changes(spark, parts, _DAILY_PARTS)
    create_changes(spark, closed, DAILY_REVENUE_SCHEMA)
    deadline = _day_micros(F.col("order_day")) + F.lit((late_days + 1) * _MICROS_PER_DAY)
    timely = F.unix_micros("ingested_at") < deadline

    def sink(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        summed = (
            batch.withColumn("order_day", utc_day(batch, "order_date"))
            .groupBy("order_day")
            .agg(
                F.count(F.when(timely, F.col("order_id"))).alias("orders"),
                F.sum(F.when(timely, F.col("total_amount"))).alias("revenue"),
                F.max("ingested_at").alias("latest"),
                F.count_if(timely).alias("_timely"),
            )
        )
        # A row without a day carries the arrival time of rows that came too late.
        day = F.when(F.col("_timely") > 0, F.col("order_day")).alias("order_day")
        append_changes(summed.select(day, "orders", "revenue", "latest"), parts, batch_id)
        so_far = read_changes(session, parts, _DAILY_PARTS).where(F.col("batch") <= batch_id)
        clock = lambda rows: rows.agg(F.max(F.unix_micros("latest"))).first()[0]
        now, before = clock(so_far), clock(so_far.where(F.col("batch") < batch_id))
        newly = deadline <= F.lit(now)
        if before is not None:
            newly &= deadline > F.lit(before)
        append_changes(_days(so_far.where(newly)), closed, batch_id)

    return _start(orders.writeStream.foreachBatch(sink), checkpoint, available_now)


def _days(parts: DataFrame) -> DataFrame:
    rows = parts.where(F.col("order_day").isNotNull())
    return rows.groupBy("order_day").agg(F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"))


def read_daily_revenue(spark: SparkSession, table_base: str, open_days: bool = False) -> DataFrame:
    """The published days; with ``open_days`` also those that can still change, as they stand."""
    closed = read_changes(spark, f"{table_base}/closed", DAILY_REVENUE_SCHEMA).drop("batch")
    if not open_days:
        return closed
    parts = _days(read_changes(spark, f"{table_base}/parts", _DAILY_PARTS))
    return closed.unionByName(parts.join(closed.select("order_day"), "order_day", "left_anti"))


# Login alerts -------------------------------------------------------------------

_LOGIN_PARTS = "customer_id long, login_date date, ip_address string, logins long"


def start_login_daily_alerts(
    spark: SparkSession,
    feed: str,
    table_base: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Count arriving logins per customer, day and address, for alerts on busy days.

    A day with any number of addresses spreads over many rows.
    """
    logins = read_feed(spark, feed, LOGINS_FEED, max_files_per_trigger)
    keys = ["customer_id", "login_date", "ip_address"]
    summed = lambda rows: rows.repartition(_tasks(rows), *keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("logins"))
    return _append(logins, summed, table_base, _LOGIN_PARTS, checkpoint, available_now)


def read_login_daily_alerts(spark: SparkSession, table_base: str, max_ips: int = 3, max_attempts: int = 10) -> DataFrame:
    """Customers and days with more addresses or logins than the limits."""
    parts = read_changes(spark, table_base, _LOGIN_PARTS)
    daily = (
        parts.repartition(_tasks(parts), "customer_id", "login_date")
        .groupBy("customer_id", "login_date", "ip_address")
        .agg(F.sum("logins").alias("logins"))
        .groupBy("customer_id", "login_date")
        .agg(F.sum("logins").alias("logins"), F.count("ip_address").alias("unique_ips"))
    )
    return daily.where((F.col("unique_ips") > max_ips) | (F.col("logins") > max_attempts))


# Attributed orders --------------------------------------------------------------

_CLICK_PARTS = "customer_id long, clicked_at timestamp, CampaignID string"


def start_attributed_orders(
    spark: SparkSession,
    orders_feed: str,
    campaigns_feed: str,
    table_base: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Collect order versions and campaign clicks, each feed at its own pace.

    Orders are credited on reading, so a click or an order update that arrives
    late corrects what was credited before, however late it is.
    """
    latest = start_orders_latest(spark, orders_feed, f"{table_base}/orders", f"{checkpoint}/orders", max_files_per_trigger, available_now)
    campaigns = read_feed(spark, campaigns_feed, CAMPAIGNS_FEED, max_files_per_trigger)
    summed = lambda batch: campaign_clicks(flatten_interactions(batch))
    return [latest, _append(campaigns, summed, f"{table_base}/clicks", _CLICK_PARTS, f"{checkpoint}/clicks", available_now)]


def read_attributed_orders(spark: SparkSession, table_base: str, days: int = 30) -> DataFrame:
    """Each paid order with the campaign its customer last clicked in the ``days`` before."""
    clicks = read_changes(spark, f"{table_base}/clicks", _CLICK_PARTS).groupBy("customer_id", "clicked_at").agg(F.min("CampaignID").alias("CampaignID"))
    return attributed_orders(read_orders_latest(spark, f"{table_base}/orders"), clicks, days)


# Interaction counts ---------------------------------------------------------------

_INTERACTION_PARTS = "window_start timestamp, Channel string, Action string, interactions long"


def start_interaction_counts(
    spark: SparkSession,
    feed: str,
    table_base: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Hourly distinct interactions per channel and action.

    Campaign records are flattened inside the stream; a redelivered
    interaction (same id in the same hour, channel and action) is dropped by
    the deduplication state before counting.
    """
    campaigns = read_feed(spark, feed, CAMPAIGNS_FEED, max_files_per_trigger)
    micros = F.unix_micros("Timestamp")
    distinct = (
        flatten_interactions(campaigns)
        .where(F.col("InteractionID").isNotNull() & F.col("Timestamp").isNotNull())
        .withColumn("window_start", F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR))))
        .dropDuplicates(["window_start", "Channel", "Action", "InteractionID"])
    )
    summed = lambda rows: rows.groupBy("window_start", "Channel", "Action").agg(F.count(F.lit(1)).alias("interactions"))
    return _append(distinct, summed, table_base, _INTERACTION_PARTS, checkpoint, available_now)


def read_interaction_counts(spark: SparkSession, table_base: str) -> DataFrame:
    parts = read_changes(spark, table_base, _INTERACTION_PARTS)
    return parts.groupBy("window_start", "Channel", "Action").agg(F.sum("interactions").alias("interactions"))


# Ticket status ---------------------------------------------------------------------

_TICKET_PARTS = "TicketID string, CustomerID long, status string, last_update timestamp, log_rows long"


def _ticket_state(rows: DataFrame, weight: Column) -> DataFrame:
    current = F.when(
        F.col("last_update").isNotNull(),
        F.struct(F.col("last_update").alias("t"), F.col("status").alias("s"), F.col("CustomerID").alias("c")),
    )
    return (
        rows.groupBy("TicketID")
        .agg(F.max(current).alias("_cur"), F.sum(weight).cast("long").alias("log_rows"))
        .select(
            "TicketID",
            F.col("_cur.c").alias("CustomerID"),
            F.col("_cur.s").alias("status"),
            F.col("_cur.t").alias("last_update"),
            "log_rows",
        )
    )


def start_latest_ticket_status(
    spark: SparkSession,
    feed: str,
    table_base: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the current status of each ticket from its status feed.

    A row becomes current when its time is later, or equal with a greater
    status; every row of a ticket counts in ``log_rows``.
    """
    tickets = read_feed(spark, feed, TICKETS_FEED, max_files_per_trigger)

    def summed(batch: DataFrame) -> DataFrame:
        rows = batch.where(F.col("TicketID").isNotNull()).select(
            "TicketID",
            "CustomerID",
            F.col("Issue.Status").alias("status"),
            F.col("Timestamp").alias("last_update"),
        )
        return _ticket_state(rows, F.lit(1))

    return _append(tickets, summed, table_base, _TICKET_PARTS, checkpoint, available_now)


def read_latest_ticket_status(spark: SparkSession, table_base: str) -> DataFrame:
    tickets = _ticket_state(read_changes(spark, table_base, _TICKET_PARTS), F.col("log_rows"))
    return tickets.where(F.col("last_update").isNotNull())


# Sliding spend windows -----------------------------------------------------------------

_SPEND_PARTS = "customer_id long, day date, orders long, spent double"


def _trailing(
    daily: DataFrame, tasks: int, span: int, over_limit: Column, sums: dict[str, Column], running: dict[str, Column] | None = None
) -> DataFrame:
    """The days on which a customer's last ``span`` days are over a limit, as ``window_end``.

    ``sums`` cover the window, ``running`` sums everything up to its end.
    ``daily`` has one value at most for each customer, day and column. What a window holds
    changes only when a day enters it or leaves it. So there are two rows for
    each active day; only the days in between that are over the limit are
    written out.
    """
    columns = [name for name in daily.columns if name not in ("customer_id", "day")]
    leaving = daily.select("customer_id", F.date_add("day", span).alias("day"))
    changes = daily.unionByName(leaving, allowMissingColumns=True).repartition(tasks, "customer_id")
    changes = changes.groupBy("customer_id", "day").agg(*(F.max(c).alias(c) for c in columns))
    by_day = Window.partitionBy("customer_id").orderBy(F.unix_date("day"))
    last, so_far = by_day.rangeBetween(1 - span, 0), by_day.rangeBetween(Window.unboundedPreceding, 0)
    found = changes.select(
        "customer_id",
        "day",
        F.lead(F.date_sub("day", 1)).over(by_day).alias("_until"),
        *(F.coalesce(value.over(so_far), F.lit(0)).alias(name) for name, value in (running or {}).items()),
        *(value.over(last).alias(name) for name, value in sums.items()),
    )
    # The last change of a customer leaves an empty window.
    return found.where(F.col("_until").isNotNull() & over_limit).select(
        "customer_id", F.explode(F.sequence("day", "_until")).alias("window_end"), *(running or {}), *sums
    )


def start_high_spend_windows(
    spark: SparkSession,
    feed: str,
    table_base: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Sum arriving orders per customer and UTC day. No row is dropped for lateness."""
    orders = read_feed(spark, feed, ORDERS_FEED, max_files_per_trigger)

    def summed(batch: DataFrame) -> DataFrame:
        rows = batch.withColumn("day", utc_day(batch, "order_date")).where("customer_id IS NOT NULL AND day IS NOT NULL")
        rows = rows.repartition(_tasks(batch), "customer_id", "day")
        return rows.groupBy("customer_id", "day").agg(F.count("order_id").alias("orders"), F.sum("total_amount").alias("spent"))

    return _append(orders, summed, table_base, _SPEND_PARTS, checkpoint, available_now)


def read_high_spend_windows(
    spark: SparkSession, table_base: str, max_spent: float = 5000, max_orders: int = 5, days: int = 30
) -> DataFrame:
    """Sliding windows of ``days`` days per customer, by end day, over either limit."""
    parts = read_changes(spark, table_base, _SPEND_PARTS)
    tasks = _tasks(parts)
    daily = (
        parts.repartition(tasks, "customer_id", "day")
        .groupBy("customer_id", "day")
        .agg(F.sum("orders").alias("orders"), F.sum("spent").alias("spent"))
    )
    over = (F.col("total_spent") > max_spent) | (F.col("order_count") > max_orders)
    return _trailing(daily, tasks, days, over, {"order_count": F.sum("orders"), "total_spent": F.sum("spent")})


# Fraud suspects over both feeds -------------------------------------------------------------

_ACTIVITY_PARTS = "customer_id long, day date, ip_address string, attempts long, orders long, spent double"


def start_fraud_suspects(
    spark: SparkSession,
    orders_feed: str,
    logins_feed: str,
    table_base: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Sum both feeds per customer, UTC day and address (orders have none)."""
    orders = read_feed(spark, orders_feed, ORDERS_FEED, max_files_per_trigger)
    orders = orders.select(
        "customer_id",
        utc_day(orders, "order_date").alias("day"),
        "order_id",
        "total_amount",
        F.lit(None).cast("string").alias("ip_address"),
        F.lit(0).alias("is_login"),
    )
    logins = read_feed(spark, logins_feed, LOGINS_FEED, max_files_per_trigger).select(
        "customer_id",
        F.col("login_date").alias("day"),
        F.lit(None).cast("long").alias("order_id"),
        F.lit(None).cast("double").alias("total_amount"),
        "ip_address",
        F.lit(1).alias("is_login"),
    )
    activity = orders.unionByName(logins).where(F.col("customer_id").isNotNull() & F.col("day").isNotNull())
    keys = ["customer_id", "day", "ip_address"]
    summed = lambda rows: rows.repartition(_tasks(rows), *keys).groupBy(*keys).agg(
        F.sum("is_login").cast("long").alias("attempts"),
        F.count("order_id").alias("orders"),
        F.sum("total_amount").alias("spent"),
    )
    return _append(activity, summed, table_base, _ACTIVITY_PARTS, checkpoint, available_now)


def read_fraud_suspects(
    spark: SparkSession,
    table_base: str,
    days: int = 30,
    max_ips: int = 3,
    max_attempts: int = 10,
    max_spent: float = 5000,
    max_orders: int = 5,
) -> DataFrame:
    """Customers whose logins and orders both cross the fraud limits, by end day of the window.

    A window has ``days + 1`` calendar days, as a report that looks back
    ``days`` days from its own. An address counts from its first day in a row
    of close days until ``days`` days after the last, so each stay adds one row
    where it begins and one where it ends.
    """
    span = days + 1
    activity = read_changes(spark, table_base, _ACTIVITY_PARTS)
    tasks = _tasks(activity)
    daily = activity.repartition(tasks, "customer_id", "day").groupBy("customer_id", "day").agg(
        F.sum("attempts").alias("attempts"), F.sum("orders").alias("orders"), F.sum("spent").alias("spent")
    )
    seen = activity.where(F.col("ip_address").isNotNull()).select("customer_id", "ip_address", "day")
    seen = seen.repartition(tasks, "customer_id", "ip_address").distinct()
    order = Window.partitionBy("customer_id", "ip_address").orderBy("day")
    stays = seen.select(
        "customer_id",
        "day",
        (F.coalesce(F.date_diff("day", F.lag("day").over(order)), F.lit(span + 1)) > span).alias("_begins"),
        (F.coalesce(F.date_diff(F.lead("day").over(order), "day"), F.lit(span + 1)) > span).alias("_ends"),
    )
    begins = stays.where("_begins").select("customer_id", "day", F.lit(1).alias("_step"))
    ends = stays.where("_ends").select("customer_id", F.date_add("day", span).alias("day"), F.lit(-1).alias("_step"))
    steps = begins.unionByName(ends).repartition(tasks, "customer_id", "day").groupBy("customer_id", "day").agg(F.sum("_step").alias("addresses"))
    over = ((F.col("unique_ips") > max_ips) | (F.col("total_attempts") > max_attempts)) & (
        (F.col("total_spent") > max_spent) | (F.col("order_count") > max_orders)
    )
    sums = {"total_attempts": F.sum("attempts"), "order_count": F.sum("orders"), "total_spent": F.sum("spent")}
    return _trailing(daily.unionByName(steps, allowMissingColumns=True), tasks, span, over, sums, {"unique_ips": F.sum("addresses")})


# Reference SQL (DuckDB) for the final results of the streams above.
DAILY_REVENUE_SQL = """
SELECT (order_date AT TIME ZONE 'UTC')::DATE AS order_day, COUNT(order_id) AS orders,
       SUM(total_amount) AS revenue
FROM shop_orders
WHERE ingested_at < ((((order_date AT TIME ZONE 'UTC')::DATE) + 8)::TIMESTAMP AT TIME ZONE 'UTC')
GROUP BY 1
"""

LOGIN_DAILY_ALERTS_SQL = """
SELECT customer_id, login_date, COUNT(*) AS logins, COUNT(DISTINCT ip_address) AS unique_ips
FROM loginhistory GROUP BY 1, 2
HAVING COUNT(DISTINCT ip_address) > 3 OR COUNT(*) > 10
"""

INTERACTION_COUNTS_SQL = """
WITH f AS (SELECT UNNEST(Interactions) AS it FROM enterprisecampaigns)
SELECT (date_trunc('hour', it."Timestamp" AT TIME ZONE 'UTC') AT TIME ZONE 'UTC') AS window_start,
       it.Channel AS Channel, it.Action AS Action, COUNT(DISTINCT it.InteractionID) AS interactions
FROM f WHERE it.InteractionID IS NOT NULL AND it."Timestamp" IS NOT NULL
GROUP BY 1, 2, 3
"""

HIGH_SPEND_WINDOWS_SQL = """
WITH o AS (
  SELECT customer_id, order_id, total_amount, (order_date AT TIME ZONE 'UTC')::DATE AS d
  FROM shop_orders WHERE customer_id IS NOT NULL
), w AS (
  SELECT customer_id, CAST(d + CAST(g.i AS INTEGER) AS DATE) AS window_end, order_id, total_amount
  FROM o CROSS JOIN range(0, 30) AS g(i)
)
SELECT customer_id, window_end, COUNT(order_id) AS order_count, SUM(total_amount) AS total_spent
FROM w GROUP BY 1, 2
HAVING SUM(total_amount) > 5000 OR COUNT(order_id) > 5
"""

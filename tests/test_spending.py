"""Spending and top-spender reports against their reference SQL and hand-made rows."""

from __future__ import annotations

import datetime as dt

from compare import check_against_sql

from shopsignals.operators import spending
from shopsignals.plans import reports

AS_OF = "2026-12-31"


def test_customer_spending_matches_sql(spark, sf001):
    df = reports.customer_spending_report(spark, sf001)
    n = check_against_sql(df, spending.CUSTOMER_SPENDING_SQL.format(as_of=AS_OF), sf001, "spending")
    assert n > 0


def test_top_spenders_matches_sql(spark, sf001):
    df = reports.top_spenders_report(spark, sf001)
    assert df.columns == [
        "country", "customer_id", "full_name", "email", "total_spent",
        "total_orders", "last_purchase_date", "spending_rank",
    ]
    n = check_against_sql(df, spending.TOP_SPENDERS_SQL.format(as_of=AS_OF), sf001, "top")
    assert n > 0


def test_top_spenders_matching_matches_sql(spark, sf001):
    df = reports.top_spenders_matching_report(spark, sf001)
    check_against_sql(df, spending.TOP_SPENDERS_MATCHING_SQL.format(as_of=AS_OF), sf001, "match")


def test_rank_follows_spend_within_each_country(spark):
    # Made-up buyers: two orders beat one larger order; a buyer without a customer row is left out.
    orders = spark.createDataFrame(
        [("no-7", "2026-02-10", 35.5, "A"), ("no-7", "2026-04-02", 40.0, "B"), ("no-9", "2026-03-03", 70.0, "C"),
         ("cl-2", "2026-01-20", 12.0, "D"), ("gone", "2026-01-21", 999.0, "E")],
        "customer_id string, order_date string, total_amount double, order_id string",
    )
    customers = spark.createDataFrame(
        [("no-7", "Ylva", "Berg", "ylva@shop.test", "Norway"), ("no-9", "Odd", "Lie", "odd@shop.test", "Norway"),
         ("cl-2", "Inti", "Rojas", "inti@shop.test", "Chile")],
        "customer_id string, first_name string, last_name string, email string, country string",
    )
    rows = spending.top_spenders(orders, customers, as_of="2026-05-01").collect()
    assert sorted((r.country, r.spending_rank, r.full_name, r.total_spent) for r in rows) == [
        ("Chile", 1, "Inti Rojas", 12.0), ("Norway", 1, "Ylva Berg", 75.5), ("Norway", 2, "Odd Lie", 70.0)]


def test_ties_null_names_and_window_edges(spark):
    # Eleven customers with equal spend tie at rank 1; the NULL last name
    # gives a NULL full name; the 365-day-old order is in, 366 is out.
    as_of = dt.date(2026, 12, 31)
    day = lambda n: dt.datetime.combine(as_of - dt.timedelta(days=n), dt.time(), dt.timezone.utc)
    orders = [(i, i, day(1), 10.0) for i in range(11)]
    orders += [(100, 50, day(365), 5.0), (101, 51, day(366), 5.0), (102, 52, day(-30), 1.0)]
    o = spark.createDataFrame(orders, "order_id long, customer_id long, order_date timestamp, total_amount double")
    people = [(i, f"F{i}", None if i == 3 else f"L{i}", f"e{i}@x.test", "Canada") for i in range(11)]
    people += [(50, "A", "B", "a@x.test", "Peru"), (51, "C", "D", "c@x.test", "Peru"), (52, "E", "F", "e@x.test", "Peru")]
    c = spark.createDataFrame(people, "customer_id long, first_name string, last_name string, email string, country string")
    rows = spending.top_spenders(o, c, as_of=as_of).collect()
    canada = [r for r in rows if r.country == "Canada"]
    assert len(canada) == 11 and {r.spending_rank for r in canada} == {1}
    assert [r.full_name for r in canada if r.customer_id == 3] == [None]
    assert sorted(r.customer_id for r in rows if r.country == "Peru") == [50, 52]

"""Hand-made scenarios: the classic churn, fraud and cleaning cases plus
boundary, NULL and tie cases. All names, e-mails and addresses are made up
for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shopsignals.operators import churn, cleaning, fraud

UTC = dt.timezone.utc


def ts(y, m, d, h=0):
    return dt.datetime(y, m, d, h, tzinfo=UTC)


def test_churn_of_weekly_and_yearly_buyers(spark):
    # Made-up rhythm: the weekly buyer is late after 40 days, the half-yearly one isn't; one order says nothing.
    days = {"weekly": ["2025-09-01", "2025-09-08", "2025-09-15", "2025-09-22"], "halfyear": ["2025-01-10", "2025-07-10"], "once": ["2023-05-05"]}
    rows = [(who, f"{who}-{k}", day) for who, dates in days.items() for k, day in enumerate(dates)]
    text = spark.createDataFrame(rows, "customer_id string, order_id string, order_date string")
    for orders in (text, text.withColumn("order_date", F.to_date("order_date"))):
        found = churn.churn_risk(orders, as_of="2025-11-01").collect()
        assert [(r.customer_id, r.days_since_last_purchase, r.avg_order_gap) for r in found] == [("weekly", 40, 7.0)]
    gaps = {(r.order_id, r.prev_order_date) for r in churn.order_gaps(text).collect()}
    assert ("weekly-2", "2025-09-08") in gaps and ("halfyear-0", None) in gaps and ("once-0", None) in gaps


def test_churn_boundary_and_same_day(spark):
    orders = spark.createDataFrame(
        [(1, 1, ts(2024, 1, 1)), (1, 2, ts(2024, 2, 1)), (1, 3, ts(2024, 3, 1)),
         (2, 4, ts(2024, 4, 29, 8)), (2, 5, ts(2024, 4, 29, 9))],
        "customer_id long, order_id long, order_date timestamp",
    )
    on_60 = {r.customer_id for r in churn.churn_risk(orders, as_of="2024-04-30").collect()}
    on_61 = {r.customer_id for r in churn.churn_risk(orders, as_of="2024-05-01").collect()}
    assert 1 not in on_60 and 1 in on_61
    assert 2 in on_60


def test_order_gaps_buckets_match_plain_lag(spark):
    # A hot customer with many orders over several days, ties on time and id.
    rows = [(7, i % 5, ts(2024, 1, 1 + i // 7, i % 3)) for i in range(60)]
    rows += [(8, 1, ts(2024, 1, 1)), (None, 2, ts(2024, 1, 2)), (None, None, ts(2024, 1, 2))]
    df = spark.createDataFrame(rows, "customer_id long, order_id long, order_date timestamp")
    got = [tuple(r) for r in churn.order_gaps(df).collect()]
    from pyspark.sql import Window

    w = Window.partitionBy("customer_id").orderBy(F.col("order_date"), F.col("order_id").asc_nulls_first())
    expected = [
        tuple(r) for r in df.select("customer_id", "order_id", "order_date",
                                    F.lag("order_date").over(w).alias("p")).collect()
    ]
    floor = dt.datetime.min.replace(tzinfo=None)

    def key(r):
        prev = r[3].replace(tzinfo=None) if r[3] else floor
        return (r[0] is None, r[0] or 0, r[2].replace(tzinfo=None), r[1] is None, r[1] or 0, prev)

    assert sorted(got, key=key) == sorted(expected, key=key)


def test_fraud_needs_both_flags(spark):
    # Made-up activity: only "both" logs in from many addresses and spends a lot.
    day, as_of = dt.date(2026, 3, 14), dt.date(2026, 3, 20)
    spent = {"both": [2600.0, 2700.0], "spender": [7100.0], "roamer": [15.0]}
    orders = spark.createDataFrame(
        [(who, f"{who}{k}", ts(2026, 3, 14), v) for who, amounts in spent.items() for k, v in enumerate(amounts)],
        "customer_id string, order_id string, order_date timestamp, total_amount double",
    )
    visits = {"both": 6, "roamer": 9, "spender": 2}
    logins = spark.createDataFrame(
        [(who, day, f"10.1.{k}.7") for who, n in visits.items() for k in range(n)],
        "customer_id string, login_date date, ip_address string",
    )
    assert [r.customer_id for r in fraud.fraud_suspects(orders, logins, as_of).collect()] == ["both"]


def test_fraud_thresholds_are_strict(spark):
    as_of = dt.date(2026, 6, 10)
    day = dt.date(2026, 6, 1)
    logins = spark.createDataFrame(
        [(1, day, f"198.51.100.{i % 3}") for i in range(10)] + [(2, day, f"198.51.100.{i}") for i in range(4)]
        + [(3, day, None)] * 11,
        "customer_id long, login_date date, ip_address string",
    )
    flagged = {r.customer_id: (r.unique_ips, r.total_attempts)
               for r in fraud.suspicious_logins(logins, as_of).collect()}
    assert flagged == {2: (4, 4), 3: (0, 11)}
    orders = spark.createDataFrame(
        [(1, i, ts(2026, 6, 1), 1000.0) for i in range(5)] + [(2, 9, ts(2026, 6, 1), 5000.01)]
        + [(3, i, ts(2026, 6, 1), None) for i in range(6)],
        "customer_id long, order_id long, order_date timestamp, total_amount double",
    )
    risky = {r.customer_id for r in fraud.high_risk_orders(orders, as_of).collect()}
    assert risky == {2, 3}


def _customers(spark, rows):
    return spark.createDataFrame(
        rows,
        "customer_id long, first_name string, last_name string, email string, phone string, address string, "
        "city string, state string, zip_code int, country string, created_at timestamp",
    )


def test_clean_customers_rules(spark):
    t = ts(2024, 1, 1)
    c = _customers(spark, [
        (1, " Ana ", "Ruiz", "a@bcd", "(555) 010-0001", " 1 Main St ", "X", None, 501, "Peru", t),
        (2, "Bo", "Li", "a@b@c", "555.010.0002", "2 Main", "X", None, 502, "Peru", t),
        (3, "Cy", "Do", "abc", "1", "3", "X", None, 503, "Peru", t),
        (4, "Di", "Ek", "a@bc", "1", "4", "X", None, 504, "Peru", t),
        (5, "Ed", "Fo", None, "1", "5", "X", None, 505, "Peru", t),
        (None, "Fi", "Go", "f@host.test", "1", "6", "X", None, 506, "Peru", t),
        (7, "Gu", "Ha", "  G@Host.TEST ", "1", "7", "X", None, 507, "Peru", t),
        (7, "Gu", "Ha", "g@host.test", "1", "7", "X", None, 507, "Peru", t),
        (7, "Gu", "Ha", "g@host.test", "1", "7", "Y", None, 507, "Peru", t),
        (8, "\tHo", "In", "h@host.test", "1", "8", "X", None, 508, "Peru", t),
    ])
    got = {(r.customer_id, r.city): r for r in cleaning.clean_customers(c).collect()}
    assert set(got) == {(1, "X"), (2, "X"), (7, "X"), (7, "Y"), (8, "X")}
    assert got[(1, "X")].first_name == "Ana" and got[(1, "X")].address == "1 Main St"
    assert got[(1, "X")].phone == "5550100001" and got[(1, "X")].zip_code == "501"
    assert got[(8, "X")].first_name == "\tHo"
    strict = {r.customer_id for r in cleaning.clean_customers(c, strict_email=True).collect()}
    assert strict == {7, 8}


def test_clean_orders_rules(spark):
    t = ts(2024, 1, 1)
    c = _customers(spark, [(1, "A", "B", "a@host.test", "1", "1", "X", None, 1, "Peru", t),
                           (2, "C", "D", "bad", "1", "1", "X", None, 1, "Peru", t)])
    o = spark.createDataFrame(
        [(10, 1, ts(2026, 12, 1), "paid", 0.0), (11, 1, ts(2026, 12, 1), "paid", -1.0),
         (12, 1, ts(2026, 12, 1), "paid", 0.004), (13, 1, ts(2026, 12, 1), "paid", 123456789.0),
         (14, 1, ts(2026, 12, 31, 0), "paid", 5.0), (15, 1, ts(2026, 12, 31, 10), "paid", 5.0),
         (16, 2, ts(2026, 12, 1), "paid", 5.0), (17, 1, ts(2026, 12, 1), "paid", 5.0),
         (17, 1, ts(2026, 12, 1), "paid", 5.0), (17, 1, ts(2026, 12, 1), "shipped", 5.0)],
        "order_id long, customer_id long, order_date timestamp, status string, total_amount double",
    )
    clean = cleaning.clean_orders(o, cleaning.clean_customers(c), "2026-12-31")
    got = sorted((r.order_id, r.status, r.total_amount) for r in clean.collect())
    assert got == [(12, "paid", Decimal("0.00")), (13, "paid", None), (14, "paid", Decimal("5.00")),
                   (17, "paid", Decimal("5.00")), (17, "shipped", Decimal("5.00"))]
    rejects = {(r.source_table, r.reason): r.rejected_rows
               for r in cleaning.cleaning_rejects(c, o, "2026-12-31").collect()}
    assert rejects == {("customers", "bad_email"): 1, ("shop_orders", "bad_amount"): 2,
                       ("shop_orders", "future_date"): 1, ("shop_orders", "unknown_customer"): 1}


def _fact(spark, rows):
    return spark.createDataFrame(
        [(o, c, ts(y, m, 1), p, 1, Decimal(a), Decimal(a), y, m) for (o, c, y, m, p, a) in rows],
        "order_id long, customer_id long, order_date timestamp, product_id long, quantity int, "
        "unit_price decimal(10,2), sales_amount decimal(21,2), order_year int, order_month int",
    )


def test_matching_keeps_only_united_countries(spark):
    from shopsignals.operators import spending

    orders = spark.createDataFrame(
        [(i, i, ts(2026, 12, 1), 10.0 * i) for i in (1, 2, 3, 4)],
        "order_id long, customer_id long, order_date timestamp, total_amount double",
    )
    c = _customers(spark, [
        (1, "A", "B", "a@host.test", "1", "1", "X", None, 1, "United States", ts(2024, 1, 1)),
        (2, "C", "D", "c@host.test", "1", "1", "X", None, 1, "Canada", ts(2024, 1, 1)),
        (3, "E", "F", "e@host.test", "1", "1", "X", None, 1, "united states", ts(2024, 1, 1)),
        (4, "G", "H", "g@host.test", "1", "1", "X", None, 1, "United Kingdom", ts(2024, 1, 1)),
    ])
    everyone = {r.country for r in spending.top_spenders(orders, c, "2026-12-31").collect()}
    assert everyone == {"United States", "Canada", "united states", "United Kingdom"}
    matching = spending.top_spenders_matching(orders, c, as_of="2026-12-31").collect()
    assert sorted(r.country for r in matching) == ["United Kingdom", "United States"]
    assert "full_name" not in matching[0].asDict() and matching[0].zip_code == 1

"""Reports against plain loops over small random rows. All rows are made up."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations

import pytest

from shopsignals.operators import baskets, churn, orders, recommendations
from shopsignals.sources.differences import compare_rows, store_differences

UTC = dt.timezone.utc
START = dt.datetime(2026, 1, 1, tzinfo=UTC)
FACT = (
    "order_id long, customer_id long, order_date timestamp, product_id long, quantity int, unit_price decimal(10,2), "
    "sales_amount decimal(21,2), order_year int, order_month int"
)
ORDERS = "order_id long, customer_id long, order_date timestamp, status string, total_amount double, ingested_at timestamp"
INTERACTIONS = "CustomerID long, CampaignID string, InteractionID string, Timestamp timestamp, Channel string, Action string"


def bag(frame):
    return Counter(map(tuple, frame.collect()))


def after(**time):
    return START + dt.timedelta(**time)


def fact(spark, lines):
    return spark.createDataFrame(
        [(o, c, dt.datetime(y, m, 1, tzinfo=UTC), p, q, Decimal(1), a if a is None else Decimal(a), y, m) for o, c, y, m, p, q, a in lines], FACT
    )


def test_pairs_of_products(spark):
    pick = random.Random(1)
    lines = [(o, 1, 2026, 1, p, 0, "1") for o, held in enumerate([{1, 2}, {1, 2, 3}, {3}, {3}]) for p in held]
    found = {r[:2]: (*r[2:5], round(r.lift, 4)) for r in baskets.products_bought_together(fact(spark, lines)).collect()}
    assert found == {(1, 2): (2, 2, 2, 2.0), (1, 3): (1, 2, 3, 0.6667), (2, 3): (1, 2, 3, 0.6667)}

    held = {o: {pick.randrange(60) for _ in range(pick.randrange(12))} for o in range(300)} | {999: set(range(60))}
    lines = [(o, 1, 2026, 1, p, 1, "1") for o, products in held.items() for p in products] * 2
    both = Counter(pair for products in held.values() for pair in combinations(sorted(products), 2))
    single = Counter(p for products in held.values() for p in products)
    found = baskets.products_bought_together(fact(spark, lines), block=7).collect()
    assert {r[:2]: r[2:5] for r in found} == {(a, b): (n, single[a], single[b]) for (a, b), n in both.items()}


def test_an_order_of_2000_products(spark):
    sold = spark.range(2000).selectExpr("1L AS order_id", "id AS product_id")
    assert baskets.products_bought_together(sold).where("orders_both = 1 AND lift = 1").count() == 2000 * 1999 // 2


def made_up_clicks_and_orders(pick):
    clicks = [
        (pick.choice([1, 2, 3, None]), pick.choice("abc"), f"i{k}", pick.choice([None, *[after(hours=pick.randrange(2400))] * 9]), "Web", pick.choice(["Clicked", "Clicked", "clicked", "Opened"]))
        for k in range(120)
    ]
    bought = [
        (k, pick.choice([1, 2, 3, 4, None]), after(hours=pick.randrange(-50, 3200)), "paid", pick.choice([5.25, 0.0, -1.0, 1e9, None, 7.0]), START)
        for k in range(400)
    ]
    moment = clicks[0][3] or START
    clicks += [(1, "b", "x", moment, "SMS", "Clicked"), (1, "a", "y", moment, "SMS", "Clicked"), clicks[5]]
    return clicks, [*bought, (900, 1, moment, "paid", 1.0, START), (901, 1, moment + dt.timedelta(days=30), "paid", 1.0, START)]


@pytest.mark.parametrize("as_of", ["2026-12-31", "2026-07-30"])
def test_churn_rule_at_every_month_end(spark, as_of):
    pick = random.Random(4)
    rows = []
    for customer in [*range(60), None]:
        day = pick.randrange(200)
        for _ in range(pick.randrange(1, 9)):
            rows.append((len(rows), customer, after(days=day, hours=3), "x", 1.0, START))
            day += pick.choice([0, 3, 10, 30, 100])
    rows = [r for r in rows if r[2].month != 5]  # a month without orders gives no row
    frame = spark.createDataFrame(rows, ORDERS)
    ends = [dt.date(2026, m, 1) - dt.timedelta(days=1) for m in range(2, 13)]
    expected = {}
    for end in ends:
        known = {r[1] for r in rows if r[1] is not None and r[2].date() <= end}
        if end + dt.timedelta(days=90) > dt.date.fromisoformat(as_of) or not any(r[2].month == end.month and r[1] is not None for r in rows):
            continue
        before = frame.where(frame.order_date < dt.datetime.combine(end, dt.time(), UTC) + dt.timedelta(days=1))
        flagged = {r.customer_id for r in churn.churn_risk(before, end).collect()} - {None}
        again = {r[1] for r in rows if end < r[2].date() <= end + dt.timedelta(days=90)}
        expected[end] = (len(flagged), len(flagged & again), len(known - flagged), len((known - flagged) & again))
    found = churn.churn_rule_backtest(frame, as_of).collect()
    assert {r[0]: r[1:] for r in found} == expected and len(expected) >= 3


def test_status_history_has_no_gaps(spark):
    pick = random.Random(6)
    rows = [(pick.choice([None, *range(8)]), 1, START, pick.choice(["new", "New", "paid", None]), float(pick.randrange(3)), after(hours=pick.randrange(12))) for _ in range(90)]
    frame = spark.createDataFrame(rows + rows[:9], ORDERS)
    expected = []
    for order in range(8):
        own = sorted({r[5] for r in rows if r[0] == order})
        rank = lambda r: (r[3] is not None, r[3] or "", r[4])
        runs = []
        for at in own:
            status = max((r for r in rows if r[0] == order and r[5] == at), key=rank)[3]
            if not runs or runs[-1][1] != status:
                runs.append((at, status))
        ends = [at.timestamp() for at, _ in runs[1:]] + [None]
        expected += [(order, status, at.timestamp(), end) for (at, status), end in zip(runs, ends, strict=True)]
    found = orders.order_status_history(frame).collect()
    assert Counter((r[0], r[1], r[2].timestamp(), r[3] and r[3].timestamp()) for r in found) == Counter(expected)


def test_compared_rows_count_repeats(spark, tmp_path):
    schema = "id long, amount double, parts array<struct<a:int,b:string>>, extra int"
    rows = [(1, 2.005, [(1, "x")], 1), (1, 2.005, [(1, "x")], 2), (2, None, None, 3), (None, 1e12, [], 4), (3, 1.0, [(None, None)], 5)]
    before = spark.createDataFrame(rows, schema)
    after_cleaning = before.selectExpr("id", "try_cast(amount AS DECIMAL(10,2)) AS amount", "parts")
    folder = str(tmp_path / "same")
    assert store_differences(compare_rows(before, after_cleaning), folder) == (5, 5, 5)
    assert spark.read.parquet(folder).count() == 0
    changed = after_cleaning.where("id = 1").limit(1).unionByName(after_cleaning.where("id <> 1 OR id IS NULL")).unionByName(after_cleaning.where("id = 3"))
    assert store_differences(compare_rows(before, changed), folder) == (5, 5, 4)
    assert bag(spark.read.parquet(folder)) == {
        ("raw", 1, '{"id":1,"amount":2.01,"parts":[{"a":1,"b":"x"}]}'): 1,
        ("clean", 1, '{"id":3,"amount":1.00,"parts":[{"a":null,"b":null}]}'): 1,
    }
    assert store_differences(compare_rows(before.limit(0), changed.limit(0)), folder) == (0, 0, 0)


def test_recommendations_beat_the_best_sellers(spark):
    # Customers buy from one of three shelves; on each shelf some products sell better.
    pick = random.Random(10)
    shelf = lambda c: [p for p in range(60) if p % 3 == c % 3]
    bought = {c: set(pick.choices(shelf(c), [1 / (1 + p) ** 0.5 for p in shelf(c)], k=6)) for c in range(1, 400)} | {1000: set(range(58))}
    kept = {c: {p for p in products if c == 1000 or pick.random() < 0.7} or products for c, products in bought.items()}
    lines = [(1, c, 2026, 1, p, 1, "1") for c, products in kept.items() for p in products] + [(1, None, 2026, 1, 3, 1, "1"), (1, 5, 2026, 1, 777, 1, "1"), (1, 5, 2027, 1, 59, 1, "1")]
    catalogue = spark.range(70).selectExpr("id AS product_id")
    found = defaultdict(list)
    for r in recommendations.product_recommendations(fact(spark, lines), catalogue, "2026-12-31").orderBy("customer_id", "rank").collect():
        found[r.customer_id].append(r.product_id)
        assert r.rank == len(found[r.customer_id])
    sold = Counter(p for products in kept.values() for p in products)
    assert found.keys() == kept.keys()
    hits = best = 0
    for c, products in found.items():
        left = [p for p, _ in sold.most_common() if p not in kept[c]]
        assert len(set(products)) == len(products) == min(10, len(left)) and not kept[c] & set(products)
        hits, best = hits + len(bought[c] & set(products)), best + len(bought[c] & set(left[:10]))
    assert hits >= 1.2 * best
    assert recommendations.product_recommendations(fact(spark, lines).limit(0), catalogue, "2026-12-31").count() == 0

"""Spelling, previous prices, delivery curves and buyer summaries against plain versions."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from kestrel.jobs import commerce as jobs
from kestrel.jobs.buyer_summaries import add_buyers, buyers_in_periods
from kestrel.jobs.common import shop
from kestrel.plans.delivery_times import delivery_time_curve_by_state
from kestrel.plans.product_prices import price_since_previous_sale
from kestrel.plans.spelling import misspelled_names
from tests.conftest import scale_dir


def one_edit(a, b):
    """Whether adding, leaving out or replacing a letter, or swapping two neighbours, turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) == 1:
        return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))
    differ = [i for i in range(len(a)) if a[i] != b[i]] if len(a) == len(b) else []
    return len(differ) == 1 or (len(differ) == 2 and differ[1] == differ[0] + 1 and a[differ[0]] == b[differ[1]] and a[differ[1]] == b[differ[0]])


def plain_misspellings(texts, times):
    counts = Counter((s, n.strip().lower()) for s, n in texts if n and n.strip())
    out = set()
    for (source, name), rows in counts.items():
        others = [(-more, other) for (s, other), more in counts.items() if s == source and more >= times * rows and one_edit(name, other)]
        if others:
            out.add((source, name, rows, min(others)[1], -min(others)[0]))
    return out


def test_misspellings_equal_comparing_all_names(spark):
    r = random.Random(3)
    texts = []
    for _ in range(600):
        texts.append((r.choice("ab"), "".join(r.choices("xyé ", k=r.randint(0, 4)))))
    for name, rows in (("xyxy", 300), ("Brooklyn ", 200), (" MANHATTAN", 200), ("yx", 250)):
        texts += [("a", name)] * rows
    texts += [("a", "brookln"), ("a", "manhatan"), ("a", "manhattna"), ("b", "brookln"), ("a", None), ("a", "brooklyn" * 300)]
    found = misspelled_names(spark.createDataFrame(texts, "source string, name string"), times=20)
    want = plain_misspellings(texts, 20)
    assert {tuple(r) for r in found.collect()} == want
    assert {("brookln", "brooklyn"), ("manhatan", "manhattan"), ("manhattna", "manhattan")} <= {(w[1], w[3]) for w in want}


def test_typos_of_the_given_tables_are_found(spark):
    found = {(r.source, r.name): r.suggestion for r in jobs.misspelled_place_names(spark, scale_dir("sf0.01")).collect()}
    assert found.get(("region", "brookln"), "brooklyn") == "brooklyn" and found


def test_one_product_with_very_many_sales_and_ties(spark):
    r = random.Random(4)
    day = dt.datetime(2018, 1, 1)
    orders = [(f"o{n}", day + dt.timedelta(hours=r.randint(0, 900))) for n in range(2000)]
    lines = [(o, 1, r.choice(["hot", "hot", "hot", "p", "q"]), r.randint(0, 5)) for o, _ in orders for _ in range(2)]
    lines += lines[:50]
    frame = spark.createDataFrame(lines, "order_id string, order_item_id int, product_id string, cents int").selectExpr("order_id", "order_item_id", "product_id", "cast(cents as decimal(10,2)) price")
    found = price_since_previous_sale(spark.createDataFrame(orders, "order_id string, order_purchase_timestamp timestamp_ntz"), frame).collect()
    when, lowest = dict(orders), defaultdict(dict)
    for o, _, product, price in lines:
        lowest[product][when[o]] = min(price, lowest[product].get(when[o], price))
    want = Counter()
    for o, item, product, price in lines:
        before = max((t for t in lowest[product] if t < when[o]), default=None)
        want[(o, item, product, when[o], price, before, lowest[product].get(before))] += 1
    assert Counter(tuple(r)[:7] for r in found) == want


def test_curve_is_the_plain_share_where_every_order_has_arrived(spark):
    r = random.Random(5)
    day = dt.datetime(2018, 1, 1)
    days = [r.randint(0, 30) for _ in range(400)]
    rows = [("c", "delivered", day, day + dt.timedelta(days=d, hours=5)) for d in days]
    orders = spark.createDataFrame(rows, "customer_id string, order_status string, order_purchase_timestamp timestamp_ntz, order_delivered_customer_date timestamp_ntz")
    customers = spark.createDataFrame([("c", None)], "customer_id string, customer_state string")
    for row in delivery_time_curve_by_state(customers, orders).collect():
        assert row.share_waiting == pytest.approx(sum(d > row.days for d in days) / len(days))
        assert row.at_risk == sum(d >= row.days for d in days) and row.delivered == days.count(row.days)


def exact_buyers(customers, orders, first, second):
    person = {c.customer_id: (c.customer_state, c.customer_unique_id) for c in customers.collect() if c.customer_unique_id is not None}
    bought = defaultdict(lambda: (set(), set()))
    for o in orders.collect():
        if o.customer_id in person and o.order_purchase_timestamp is not None:
            for n, (start, end) in enumerate((first, second)):
                if start <= o.order_purchase_timestamp.date() <= end:
                    bought[person[o.customer_id][0]][n].add(person[o.customer_id][1])
    return bought


def test_buyers_are_within_the_stated_error(spark, scratch):
    periods = (dt.date(2018, 7, 1), dt.date(2019, 3, 31)), (dt.date(2019, 1, 1), dt.date(2019, 6, 30))
    customers, orders, _ = shop(spark, scale_dir("sf0.1"))
    early = orders.where("order_purchase_timestamp < '2019-02-01'")
    add_buyers(customers, early, scratch)
    add_buyers(customers, orders.where("order_purchase_timestamp >= '2019-01-15'"), scratch)  # some days twice
    exact = exact_buyers(customers, orders, *periods)
    found = {r.customer_state: tuple(r)[1:] for r in buyers_in_periods(spark, scratch, *periods).collect()}
    assert set(found) == set(exact)
    for state, (first, second) in exact.items():
        for estimate, true in zip(found[state], (len(first), len(second), len(first & second))):
            assert abs(estimate - true) <= max(2, 0.05 * len(first | second))

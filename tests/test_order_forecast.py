"""Orders expected per state and day."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.jobs.common import shop
from kestrel.plans.order_forecast import forecast_orders_by_state
from tests.conftest import scale_dir

ORDERS = "customer_id string, order_purchase_timestamp timestamp"
START = dt.date(2020, 3, 2)


def made_up(spark, per_day):
    """Customers and orders with ``per_day[state](x)`` orders on day ``x`` before ``START``."""
    orders = [
        (state, dt.datetime.combine(START, dt.time(13)) + dt.timedelta(days=x))
        for state, count in per_day.items()
        for x in range(-364, 100)
        for _ in range(count(x))
    ]
    orders += [("A", None), (None, dt.datetime(2020, 1, 1)), ("unknown", dt.datetime(2020, 1, 1))]
    customers = [(s, s) for s in per_day] + [("nowhere", None)]
    return spark.createDataFrame(customers, "customer_id string, customer_state string"), spark.createDataFrame(orders, ORDERS)


def test_forecast_equals_a_fitted_line_times_the_weekly_pattern(spark):
    per_day = {
        "A": lambda x: 6 + x // 90 + 3 * (x % 7 == 5),
        "B": lambda x: 2 if x >= -50 else 0,  # too new for a trend
        "C": lambda x: int(x > -300 and x % 11 == 0),
        "D": lambda x: max(0, -x // 100),  # dying out, but never below nothing
    }
    customers, orders = made_up(spark, per_day)
    found = {(r.customer_state, (r.day - START).days): r.expected_orders for r in forecast_orders_by_state(customers, orders, START, 80).collect()}
    assert set(found) == {(s, x) for s in per_day for x in range(80)}
    total = np.array([sum(count(x) for count in per_day.values()) for x in range(-364, 0)], float)
    for state, count in per_day.items():
        first = min(x for x in range(-364, 0) if count(x))
        days = np.arange(first, 0)
        slope, level = np.polyfit(days, [count(x) for x in days], 1) if first <= -182 else (0, np.mean([count(x) for x in days]))
        for x in range(80):
            pattern = total[x % 7 :: 7].mean() / total.mean()
            assert found[state, x] == pytest.approx(max(level + slope * x, 0) * pattern), (state, x)
    assert min(found.values()) >= 0


def test_old_states_stay_and_later_orders_change_nothing(spark):
    customers, orders = made_up(spark, {"A": lambda x: 1, "old": lambda x: 0, "new": lambda x: int(x >= 0)})
    orders = orders.union(spark.createDataFrame([("old", dt.datetime(2001, 1, 1))], ORDERS))
    found = forecast_orders_by_state(customers, orders, START, 7)
    before = forecast_orders_by_state(customers, orders.where(F.col("order_purchase_timestamp") < F.lit(START)), START, 7)
    assert sorted(found.collect()) == sorted(before.collect())
    assert {(r.customer_state, r.expected_orders) for r in found.collect()} == {("A", 1.0), ("old", 0.0)}
    assert forecast_orders_by_state(customers, orders.limit(0), START).count() == 0


@pytest.mark.parametrize("start", [dt.date(2018, 7, 1), dt.date(2019, 1, 1), dt.date(2019, 4, 1)])
def test_forecasts_of_past_quarters_beat_the_last_quarters_mean(spark, start):
    customers, orders, _ = shop(spark, scale_dir("sf0.1"))
    forecast = forecast_orders_by_state(customers, orders, start, 90)
    placed = orders.join(customers, "customer_id").groupBy("customer_state", F.to_date("order_purchase_timestamp").alias("day")).agg(F.count("*").alias("n"))
    lately = placed.where(F.col("day").between(start - dt.timedelta(91), start - dt.timedelta(1))).groupBy("customer_state").agg((F.sum("n") / 91).alias("mean"))
    joined = forecast.join(placed, ["customer_state", "day"], "left").join(lately, "customer_state", "left").fillna(0, ["n", "mean"])
    squared = lambda c: F.sum((F.col(c) - F.col("n")) ** 2).alias(c)
    sums = joined.agg(squared("expected_orders"), squared("mean"), F.sum("expected_orders").alias("forecast"), F.sum("n").alias("actual")).first()
    assert sums.expected_orders < sums["mean"]
    assert sums.forecast == pytest.approx(sums.actual, rel=0.05)

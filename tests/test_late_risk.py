"""Risk of late delivery: accuracy on later orders, and what may not change it."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kestrel import schemas
from kestrel.jobs.common import read_source
from kestrel.plans.late_risk import late_delivery_risk
from tests.conftest import scale_dir

START = dt.datetime(2019, 1, 1)


def share_ranked(scores, late):
    """Share of pairs of a late and a punctual order in which the late one has the higher score; ties count half."""
    ones, zeros = [s for s, y in zip(scores, late) if y], [s for s, y in zip(scores, late) if not y]
    return sum((a > b) + (a == b) / 2 for a in ones for b in zeros) / (len(ones) * len(zeros))


def test_ranks_later_orders_and_meets_their_share(spark):
    orders = read_source(spark, scale_dir("sf0.01"), "shop_orders")
    risks = {r.order_id: r.late_risk for r in late_delivery_risk(orders).collect()}
    rows = orders.filter(F.col("order_purchase_timestamp") >= F.lit("2019-01-01").cast("timestamp_ntz")).collect()
    assert set(risks) == {r.order_id for r in rows} and all(0 <= v <= 1 for v in risks.values())
    rows = [r for r in rows if r.order_status == "delivered" and r.order_delivered_customer_date and r.order_estimated_delivery_date]
    late = [r.order_delivered_customer_date > r.order_estimated_delivery_date for r in rows]
    soonest = [(r.order_purchase_timestamp - r.order_estimated_delivery_date).total_seconds() for r in rows]
    found = [risks[r.order_id] for r in rows]
    assert share_ranked(found, late) >= share_ranked(soonest, late) - 0.02
    assert abs(sum(found) / len(found) - sum(late) / len(late)) < 0.05


def test_later_stamps_and_status_change_no_risk(spark):
    orders = read_source(spark, scale_dir("sf0.001"), "shop_orders")
    new = F.col("order_purchase_timestamp") >= F.lit("2019-01-01").cast("timestamp_ntz")
    changed = orders.withColumn("order_status", F.when(new, "created").otherwise(F.col("order_status"))).withColumn(
        "order_delivered_customer_date", F.when(~new, F.col("order_delivered_customer_date"))
    )
    assert sorted(late_delivery_risk(orders).collect()) == sorted(late_delivery_risk(changed).collect())


@pytest.mark.parametrize("earlier", [0, 3])
def test_without_late_orders_all_risks_are_the_smoothed_share(spark, earlier):
    def order(key, bought, delivered, promised):
        return (key, "c", "delivered", bought, None, None, delivered, promised)

    day = dt.timedelta(days=1)
    rows = [order(f"old{i}", START - 30 * day, START - 20 * day, START - 10 * day) for i in range(earlier)]
    rows += [order("new", START, None, START + 9 * day), order("unpromised", START, None, None), order("untimed", None, None, None)]
    found = dict(map(tuple, late_delivery_risk(spark.createDataFrame(rows, schemas.SHOP_ORDERS)).collect()))
    assert found == dict.fromkeys(["new", "unpromised"], 1 / (earlier + 2))

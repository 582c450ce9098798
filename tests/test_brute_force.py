"""Queries without reference SQL, checked against brute-force results."""

from collections import Counter

from pyspark.sql import functions as F

from kestrel.jobs import listings as lj
from kestrel.jobs import streams as sj
from tests.conftest import scale_dir


def test_preview_rows_come_from_the_table(spark):
    data = scale_dir("odd")
    got = Counter(tuple(r) for r in lj.preview_raw_listings(spark, data).collect())
    raw = spark.read.parquet(f"{data}/raw_listings.parquet")
    source = Counter(tuple(r) for r in raw.select("id", "price", "service_fee").collect())
    assert sum(got.values()) == min(100, raw.count())
    assert not (got - source)


def test_published_views_read_by_name(spark):
    data = scale_dir("odd")
    counts = {r.view_name: r.row_count for r in lj.publish_bi_views(spark, data).collect()}
    assert set(counts) == {"quality_report", "region_stats", "yearly_trend", "period_loss"}
    assert counts["quality_report"] == 5
    assert counts["region_stats"] == lj.region_stats(spark, data).count()
    assert counts["yearly_trend"] == lj.yearly_trend(spark, data).count()
    assert counts["period_loss"] == lj.period_loss(spark, data).count()
    assert spark.table("region_stats").count() == counts["region_stats"]
    lj.publish_bi_views(spark, data)  # publishing again replaces the views


def test_daily_orders_single_batch_equals_group_by(spark):
    data = scale_dir("odd")
    got = Counter(tuple(r) for r in sj.stream_daily_orders_late_data(spark, data).collect())
    orders = spark.read.parquet(f"{data}/shop_orders.parquet").filter("order_purchase_timestamp IS NOT NULL")
    want = Counter(
        tuple(r)
        for r in orders.groupBy(F.to_date("order_purchase_timestamp").alias("day"), "order_status")
        .agg(F.count(F.lit(1)).alias("n"))
        .collect()
    )
    assert got == want


def test_price_outliers_against_brute_force(spark):
    import math
    from decimal import Decimal as D

    from kestrel.plans import listings as lp

    # made-up listings: two regions with a few extreme prices, one with ties
    prices = {"A": [10, 11, 12, 12, 13, 14, 15, 16, 17, 18, 19, 20, 100, -50], "B": [5, 5, 5, 5, 6, 400], "C": [7]}
    rows = [(i, D(p), D(1), None, r) for i, (r, p) in enumerate((r, p) for r, ps in prices.items() for p in ps)]
    df = spark.createDataFrame(rows, "id bigint, price decimal(10,2), service_fee decimal(10,2), last_review date, neighbourhood_group string")
    want = set()
    for r, ps in prices.items():
        s = sorted(ps)
        n = len(s)
        q1, q3 = s[math.ceil(n / 4) - 1], s[math.ceil(3 * n / 4) - 1]
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        want |= {(i, "low" if D(p) < D(str(lo)) else "high") for i, (rr, p) in enumerate((rr, p) for rr, pp in prices.items() for p in pp) if rr == r and (p < lo or p > hi)}
    got = {(r.id, r.side) for r in lp.listing_price_outliers(df).collect()}
    assert got == want and any(s == "low" for _, s in got) and any(s == "high" for _, s in got)

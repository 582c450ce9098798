"""Results stay exact when one key holds about a third of all rows.

The tables are the odd test tables plus invented hot rows: one listing id repeated (mostly
identical copies, some with other prices) and one order with a large share of the lines,
sold by one seller. Broadcasts are turned off and adaptive skew splitting is made eager, so
the shuffled and split plans are the ones checked.
"""

import tempfile

import pytest
from pyspark.sql import functions as F

from kestrel.jobs import commerce as cj
from kestrel.jobs import listings as lj
from kestrel.plans import commerce as cp
from kestrel.plans import listings as lp
from tests.compare import assert_same_rows, duck
from tests.conftest import TABLES, scale_dir

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
}


@pytest.fixture(scope="module")
def skewed_dir(spark):
    src = scale_dir("odd")
    out = tempfile.mkdtemp(prefix="kestrel-skewed-")
    tables = {t: spark.read.parquet(f"{src}/{t}.parquet") for t in TABLES}
    raw = tables["raw_listings"]
    n = raw.count()
    hot = raw.filter(F.col("price").isNotNull() & F.col("neighbourhood_group").isNotNull()).limit(1).withColumn("id", F.lit("424242"))
    hot_rows = (
        spark.range(n // 2)
        .withColumn("price", F.when(F.col("id") % 5 == 0, F.concat(F.lit("$"), (F.col("id") % 97 + 20).cast("string"))))
        .select(F.col("id").alias("k"), "price")
    )
    base = hot.drop("price").first().asDict()
    hot_raw = hot_rows.select(
        *[
            (F.coalesce(F.col("price"), F.lit(hot.first()["price"])) if c == "price" else F.lit(base[c]).cast("string")).alias(c)
            for c in raw.columns
        ]
    )
    tables["raw_listings"] = raw.unionByName(hot_raw)

    items = tables["shop_items"]
    m = items.count()
    order = tables["shop_orders"].filter("order_status = 'delivered' AND customer_id IS NOT NULL").first()
    template = items.first().asDict()
    hot_items = spark.range(m // 2).select(
        F.lit(order["order_id"]).alias("order_id"),
        (F.col("id") % 7 + 1).cast("int").alias("order_item_id"),
        F.lit(template["product_id"]).alias("product_id"),
        F.lit("hot-seller").alias("seller_id"),
        F.lit(template["shipping_limit_date"]).cast("timestamp_ntz").alias("shipping_limit_date"),
        (F.col("id") % 50 + 1).cast("decimal(10,2)").alias("price"),
        F.lit(1).cast("decimal(10,2)").alias("freight_value"),
    )
    tables["shop_items"] = items.unionByName(hot_items)
    for t, df in tables.items():
        df.repartition(6).write.parquet(f"{out}/{t}.parquet")
    return out


@pytest.fixture
def skew_conf(spark):
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    yield
    for k in SKEW_CONF:
        spark.conf.unset(k)


CASES = [
    (lj.clean_listings, lp.CLEAN_LISTINGS_SQL),
    (lj.quality_report, lp.QUALITY_REPORT_SQL),
    (lj.listing_rejects, lp.LISTING_REJECTS_SQL),
    (lj.listing_row_numbers, lp.LISTING_ROW_NUMBERS_SQL),
    (lj.dedup_listings_by_id, lp.DEDUP_LISTINGS_BY_ID_SQL),
    (lj.median_price_by_region, lp.MEDIAN_PRICE_BY_REGION_SQL),
    (cj.revenue_by_state_year, cp.REVENUE_BY_STATE_YEAR_SQL),
    (cj.order_lines, cp.ORDER_LINES_SQL),
    (cj.seller_revenue_by_year, cp.SELLER_REVENUE_BY_YEAR_SQL),
    (cj.top_sellers_by_year, cp.TOP_SELLERS_BY_YEAR_SQL),
    (cj.duplicate_item_lines, cp.DUPLICATE_ITEM_LINES_SQL),
    (cj.items_per_order_histogram, cp.ITEMS_PER_ORDER_HISTOGRAM_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_exact_under_skew(spark, skewed_dir, skew_conf, job, sql):
    assert_same_rows(job(spark, skewed_dir), duck(skewed_dir), sql)

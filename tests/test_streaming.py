"""Streams: results equal the batch jobs, and a restart neither loses nor repeats rows."""

import os

from pyspark.sql import functions as F

from kestrel import schemas
from kestrel.plans import commerce as cp
from kestrel.plans import listings as lp
from kestrel.sources.tables import read_table
from kestrel.streaming import commerce as sc
from kestrel.streaming import listings as sl
from kestrel.streaming.sources import file_stream
from tests.compare import rows
from tests.conftest import scale_dir


def split_into_files(df, folder, parts):
    """Write ``df`` as ``parts`` files, in row order, to be fed to a stream one after another."""
    indexed = df.withColumn("__n", F.monotonically_increasing_id())
    bounds = indexed.agg(F.min("__n"), F.max("__n")).first()
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // parts + 1
    paths = []
    for k in range(parts):
        piece = indexed.filter((F.col("__n") >= lo + k * step) & (F.col("__n") < lo + (k + 1) * step)).drop("__n")
        path = os.path.join(folder, f"part{k}")
        piece.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def feed(paths, folder, upto):
    """Move the first ``upto`` written parts into the stream folder (as new files arriving)."""
    os.makedirs(folder, exist_ok=True)
    for k, path in enumerate(paths[:upto]):
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                target = os.path.join(folder, f"{k:03d}-{name}")
                if not os.path.exists(target):
                    os.link(os.path.join(path, name), target)


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_revenue_and_lines_streams_resume(spark, scratch):
    data = scale_dir("sf0.01")
    customers = spark.read.parquet(f"{data}/shop_customers.parquet")
    orders = spark.read.parquet(f"{data}/shop_orders.parquet")
    items = spark.read.parquet(f"{data}/shop_items.parquet")
    parts = split_into_files(items, f"{scratch}/parts", 3)
    inbox = f"{scratch}/inbox"
    state_orders = sc.prepare_static(sc.state_orders(customers, orders), f"{scratch}/static_so")
    order_customers = sc.prepare_static(sc.order_customers(customers, orders), f"{scratch}/static_oc")
    for upto in (1, 3):
        feed(parts, inbox, upto)
        lines = file_stream(spark, inbox, schemas.SHOP_ITEMS)
        run(sc.start_revenue_by_state_year(lines, state_orders, f"{scratch}/revenue", f"{scratch}/ckpt_rev"))
        lines = file_stream(spark, inbox, schemas.SHOP_ITEMS)
        run(sc.start_order_lines(lines, order_customers, f"{scratch}/lines", f"{scratch}/ckpt_lines"))
    want = cp.revenue_by_state_year(customers, orders, items)
    assert rows(read_table(spark, f"{scratch}/revenue").collect()) == rows(want.collect())
    got_lines = spark.read.parquet(f"{scratch}/lines")
    assert rows(got_lines.collect()) == rows(cp.order_lines(customers, orders, items).collect())


def test_listings_stream_resumes_and_matches_batch(spark, scratch):
    raw = spark.read.parquet(f"{scale_dir('odd')}/raw_listings.parquet")
    parts = split_into_files(raw, f"{scratch}/parts", 4)
    inbox = f"{scratch}/inbox"
    for upto in (2, 4):
        feed(parts, inbox, upto)
        stream = file_stream(spark, inbox, schemas.RAW_LISTINGS, max_files_per_trigger=1)
        run(sl.start_clean_listings(stream, f"{scratch}/out", f"{scratch}/ckpt"))
        run(sl.start_record_log(stream, f"{scratch}/out", f"{scratch}/ckpt_log"))
    # rerunning with nothing new changes nothing
    run(sl.start_clean_listings(file_stream(spark, inbox, schemas.RAW_LISTINGS), f"{scratch}/out", f"{scratch}/ckpt"))
    cleaning = lp.ListingsCleaning(raw)
    assert rows(sl.current_listings(spark, f"{scratch}/out").collect()) == rows(cleaning.listings().collect())
    assert rows(sl.current_quality_report(spark, f"{scratch}/out").collect()) == rows(cleaning.quality_report().collect())
    assert rows(sl.rejected_records(spark, f"{scratch}/out").collect()) == rows(cleaning.rejects().collect())


def test_listings_stream_runs_no_python(spark, scratch):
    raw = spark.read.schema(schemas.RAW_LISTINGS).parquet(f"{scale_dir('odd')}/raw_listings.parquet")
    assert "Python" not in sl.outcomes_by_id(raw)._jdf.queryExecution().toString()


def test_daily_orders_drop_rows_behind_the_watermark(spark, scratch):
    # made-up orders: two on day 1, then one 40 days later, then a late one for day 1
    t = "timestamp_ntz"
    early = spark.sql(f"SELECT 'a' AS order_id, 'c' AS customer_id, 'delivered' AS order_status, CAST('2018-01-01 10:00:00' AS {t}) AS order_purchase_timestamp UNION ALL SELECT 'b', 'c', 'delivered', CAST('2018-01-01 11:00:00' AS {t})")
    later = spark.sql(f"SELECT 'c' AS order_id, 'c' AS customer_id, 'delivered' AS order_status, CAST('2018-02-10 10:00:00' AS {t}) AS order_purchase_timestamp")
    late = spark.sql(f"SELECT 'd' AS order_id, 'c' AS customer_id, 'delivered' AS order_status, CAST('2018-01-01 12:00:00' AS {t}) AS order_purchase_timestamp")
    cols = [f.name for f in schemas.SHOP_ORDERS.fields]
    inbox = f"{scratch}/inbox"
    for k, df in enumerate((early, later, late)):
        full = df.select(*[F.col(c) if c in df.columns else F.lit(None).cast(schemas.SHOP_ORDERS[c].dataType).alias(c) for c in cols])
        full.coalesce(1).write.parquet(f"{scratch}/p{k}")
        feed([f"{scratch}/p{k}"], f"{inbox}/{k}", 1)
        stream = file_stream(spark, f"{inbox}/*", schemas.SHOP_ORDERS)
        run(sc.start_daily_orders(stream, f"{scratch}/daily", f"{scratch}/ckpt", lateness="7 days"))
    got = {(str(r.day), r.order_count) for r in sc.current_daily_orders(spark, f"{scratch}/daily").collect()}
    assert got == {("2018-01-01", 2), ("2018-02-10", 1)}


def test_listings_stream_logs_every_rejected_record(spark, scratch):
    raw = spark.read.parquet(f"{scale_dir('odd')}/raw_listings.parquet")
    parts = split_into_files(raw, f"{scratch}/parts", 3)
    feed(parts, f"{scratch}/inbox", 3)
    stream = file_stream(spark, f"{scratch}/inbox", schemas.RAW_LISTINGS, max_files_per_trigger=1)
    run(sl.start_clean_listings(stream, f"{scratch}/out", f"{scratch}/ckpt"))
    run(sl.start_record_log(stream, f"{scratch}/out", f"{scratch}/ckpt_log"))
    logged = sl.rejected_records(spark, f"{scratch}/out")
    batch = lp.ListingsCleaning(raw)
    assert rows(logged.collect()) == rows(batch.rejects().collect())
    report = {r.metric: r.value for r in batch.quality_report().collect()}
    assert logged.count() + sl.current_listings(spark, f"{scratch}/out").count() == raw.count() == sum(report.values())

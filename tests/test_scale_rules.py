"""Jobs give the same results however their input is split, stored or run."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from kestrel.functions.dates import parse_date
from kestrel.functions.money import parse_money
from kestrel.functions.text import normalise_city
from kestrel.jobs import layouts, listings, streams
from kestrel.plans import commerce as plan
from kestrel.sources.layout import read_date_layout, write_date_layout, write_key_layout
from tests.compare import rows
from tests.conftest import TABLES, scale_dir


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """The smallest tables, each as a folder of several part files."""
    out = str(tmp_path_factory.mktemp("parts"))
    for t in TABLES:
        spark.read.parquet(f"{scale_dir('sf0.001')}/{t}.parquet").repartition(3).write.parquet(f"{out}/{t}.parquet")
    return out


@pytest.mark.parametrize("job", ["stream_revenue_by_state_year", "stream_order_lines", "stream_clean_listings", "stream_quality_report", "stream_daily_orders_late_data"])
def test_streams_read_folders_like_files(spark, folders, job):
    from_folder = rows(map(tuple, getattr(streams, job)(spark, folders).collect()))
    assert from_folder and from_folder == rows(map(tuple, getattr(streams, job)(spark, scale_dir("sf0.001")).collect()))


def test_rejects_do_not_depend_on_how_input_is_split(spark, folders, monkeypatch):
    from kestrel.plans.listings import ListingsCleaning

    raw = spark.read.parquet(f"{folders}/raw_listings.parquet")
    want = rows(map(tuple, listings.listing_rejects(spark, folders).collect()))
    write = ListingsCleaning.materialize_survivors

    def resplit_then_write(self, path):
        spark.conf.set("spark.sql.files.maxPartitionBytes", "20k")
        return write(self, path)

    monkeypatch.setattr(ListingsCleaning, "materialize_survivors", resplit_then_write)
    try:
        got = rows(map(tuple, listings.listing_rejects(spark, folders).collect()))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == want and sum(got.values()) < raw.count()


def test_values_end_with_the_text(spark):
    df = spark.createDataFrame([("$12\n", "5/21/2022\n", "　São Paulo ")], "money string, day string, city string")
    assert tuple(df.select(parse_money("money"), parse_date("day"), normalise_city("city")).first()) == (None, None, "são paulo")


def test_empty_and_null_keys_are_found_in_the_date_layout(spark, scratch):
    orders = spark.read.parquet(f"{scale_dir('sf0.001')}/shop_orders.parquet")
    status = F.when(F.crc32("order_id") % 5 == 0, "").when(F.crc32("order_id") % 5 > 1, F.col("order_status"))
    orders = orders.withColumn("order_status", status)
    write_date_layout(orders, f"{scratch}/orders")
    for key in ("", None, "delivered"):
        want = orders.where(F.col("order_status").eqNullSafe(F.lit(key))).count()
        assert read_date_layout(spark, f"{scratch}/orders", equals={"order_status": key}).count() == want > 0


def test_key_layout_keeps_keyless_rows_and_bounds_buckets(spark, scratch):
    lines = spark.range(1000).select(F.when(F.col("id") % 3 > 0, F.col("id").cast("string")).alias("k"), "id")
    limit = spark.conf.get("spark.sql.sources.bucketing.maxBuckets")
    spark.conf.set("spark.sql.sources.bucketing.maxBuckets", "5")
    try:
        write_key_layout(lines, "bounded_lines", f"{scratch}/lines", "k", ["k", "id"])
    finally:
        spark.conf.set("spark.sql.sources.bucketing.maxBuckets", limit)
    assert rows(map(tuple, spark.table("bounded_lines").collect())) == rows(map(tuple, lines.collect()))


def test_key_layout_spreads_a_frequent_key_over_files_of_its_bucket(spark, scratch):
    key = F.when(F.col("id") % 3 > 0, "hot").when(F.col("id") % 3 == 0, F.col("id").cast("string"))
    lines = spark.range(0, 60_000, 1, 8).select(key.alias("k"), "id")
    setting = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    usual = spark.conf.get(setting)
    spark.conf.set(setting, "32k")
    try:
        write_key_layout(lines, "spread_lines", f"{scratch}/lines", "k", ["k", "id"], buckets=4)
    finally:
        spark.conf.set(setting, usual)
    table = spark.table("spread_lines")
    files = table.where("k = 'hot'").groupBy(F.col("_metadata.file_name").alias("file")).count().collect()
    assert len(files) > 1 and max(f["count"] for f in files) < 30_000
    assert len({f.file.split("_")[1] for f in files}) == 1  # the bucket's number
    assert rows(map(tuple, table.collect())) == rows(map(tuple, lines.collect()))


def test_key_layout_keeps_the_old_version_if_a_write_fails(spark, scratch):
    write_key_layout(spark.range(10), "kept_lines", f"{scratch}/lines", "id", ["id"])
    broken = spark.range(10).select(F.when(F.col("id") < 9, F.col("id")).otherwise(F.raise_error(F.lit("made up for the test"))).alias("id"))
    with pytest.raises(Exception, match="made up for the test"):
        write_key_layout(broken, "kept_lines", f"{scratch}/lines", "id", ["id"])
    assert spark.table("kept_lines").count() == 10
    write_key_layout(spark.range(20), "kept_lines", f"{scratch}/lines", "id", ["id"])
    assert spark.table("kept_lines").count() == 20


def test_quality_report_reads_the_raw_table_once(spark):
    from kestrel.jobs.listings import quality_report

    plan_text = quality_report(spark, scale_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan_text.count("Relation [") == 1


def test_layout_report_runs_twice_at_once(spark):
    folder = scale_dir("sf0.001")
    with ThreadPoolExecutor(2) as pool:
        one, two = pool.map(lambda _: layouts.revenue_for_period_on_layouts(spark, folder).collect(), range(2))
    assert one == two and one


def test_no_aggregate_is_squeezed_into_one_task(spark):
    folder = scale_dir("sf0.001")
    read = lambda t: spark.read.parquet(f"{folder}/{t}.parquet")
    report = plan.revenue_by_state_year(read("shop_customers"), read("shop_orders"), read("shop_items"))
    assert "Coalesce 1" not in report._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan.duplicate_item_lines(read("shop_items"))._jdf.queryExecution().executedPlan().toString()

"""Loads, appends and CSV round trips: keys enforced, failures leave earlier output untouched."""

import os
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from kestrel import schemas
from kestrel.jobs.loading import append_batch, land_raw, load_commerce
from kestrel.operators.constraints import ConstraintViolation, assert_no_rows
from kestrel.sources import tables
from kestrel.sources.csv import read_csv, write_csv
from kestrel.sources.tables import read_table
from tests.fixtures import raw_listings, shop_tables


def write_shop_csv(spark, folder, customers, orders, items):
    paths = {}
    for name, df in (("shop_customers", customers), ("shop_orders", orders), ("shop_items", items)):
        paths[name] = os.path.join(folder, "csv", name)
        write_csv(df, paths[name])
    return paths


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_load_round_trip(spark, scratch):
    customers, orders, items = shop_tables(spark)
    paths = write_shop_csv(spark, scratch, customers, orders, items)
    counts = {r.table_name: r.row_count for r in load_commerce(spark, paths, f"{scratch}/typed").collect()}
    assert counts == {"shop_customers": 3, "shop_orders": 8, "shop_items": 9}
    for name, df in (("shop_customers", customers), ("shop_orders", orders), ("shop_items", items)):
        loaded = read_table(spark, f"{scratch}/typed/{name}", schemas.COMMERCE_TABLES[name].schema)
        assert rows(loaded) == rows(df)


def test_planted_violations_fail_and_keep_earlier_output(spark, scratch):
    customers, orders, items = shop_tables(spark)
    good = write_shop_csv(spark, f"{scratch}/good", customers, orders, items)
    load_commerce(spark, good, f"{scratch}/typed")
    before = rows(read_table(spark, f"{scratch}/typed/shop_orders"))

    repeated_pk = write_shop_csv(spark, f"{scratch}/pk", customers.unionAll(customers.limit(1)), orders, items)
    with pytest.raises(ConstraintViolation):
        load_commerce(spark, repeated_pk, f"{scratch}/typed")
    orphan = orders.withColumn("customer_id", F.when(F.col("order_id") == "o1", F.lit("c404")).otherwise(F.col("customer_id")))
    missing_fk = write_shop_csv(spark, f"{scratch}/fk", customers, orphan, items)
    with pytest.raises(ConstraintViolation):
        load_commerce(spark, missing_fk, f"{scratch}/typed")
    assert rows(read_table(spark, f"{scratch}/typed/shop_orders")) == before


def test_key_checks_share_what_they_read_and_keep_nothing(spark, scratch, monkeypatch):
    from kestrel.jobs import loading

    customers, orders, items = shop_tables(spark)
    orders = orders.withColumn("customer_id", F.when(F.col("order_id") != "o1", F.col("customer_id")))
    read = []

    def check(df, message):
        leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
        read.extend(leaves.apply(i).nodeName() for i in range(leaves.size()))
        assert_no_rows(df, message)

    monkeypatch.setattr(loading, "assert_no_rows", check)
    load_commerce(spark, write_shop_csv(spark, f"{scratch}/good", customers, orders, items), f"{scratch}/typed")
    # beside the kept keys, files are read for the order ids of lines and for the text lengths of three tables
    assert len([name for name in read if "InMemory" not in name]) == 4
    no_key = orders.withColumn("order_id", F.when(F.col("order_id") != "o1", F.col("order_id")))
    with pytest.raises(ConstraintViolation):
        load_commerce(spark, write_shop_csv(spark, f"{scratch}/bad", customers, no_key, items), f"{scratch}/typed")
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_unparseable_field_fails(spark, scratch):
    # a made-up extract with a non-integer line number
    path = os.path.join(scratch, "items.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("order_id,order_item_id,product_id,seller_id,shipping_limit_date,price,freight_value\n")
        fh.write('o1,zz,p1,s1,2018-01-01 00:00:00,"1,0",2.00\n')
    with pytest.raises(Exception):
        read_csv(spark, path, schemas.SHOP_ITEMS).collect()


def test_csv_quotes_empty_and_null(spark, scratch):
    path = os.path.join(scratch, "q.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('customer_id,customer_unique_id,customer_zip_code_prefix,customer_city,customer_state\n')
        fh.write('"c1","u, with comma",,"",SP\n')
    r = read_csv(spark, path, schemas.SHOP_CUSTOMERS).first()
    assert r.customer_unique_id == "u, with comma"
    assert r.customer_zip_code_prefix is None
    assert r.customer_city == ""


def test_raw_landing_keeps_text_verbatim(spark, scratch):
    # made-up raw values: spaces, commas, quotes, non-ASCII, empty text and NULL
    raw = raw_listings(spark).withColumn(
        "house_rules",
        F.when(F.col("id") == "1", F.lit(' quiet, "please" ')).when(F.col("id") == "2", F.lit("")).when(F.col("id") == "3", F.lit("é" * 5000)),
    ).withColumn("neighbourhood", F.when(F.col("id") == "4", F.lit("Brooklyn ")))
    write_csv(raw, f"{scratch}/raw_csv")
    landed = read_table(spark, land_raw(spark, f"{scratch}/raw_csv", f"{scratch}/landed"), schemas.RAW_LISTINGS)
    assert rows(landed) == rows(raw)


def test_append_rejects_bad_batches_whole(spark, scratch):
    table = f"{scratch}/listings"
    batch = spark.createDataFrame([(1, D("1.00")), (3, D("3.00"))], "id bigint, price decimal(10,2)")
    append_batch(batch, table, "id")
    append_batch(spark.createDataFrame([(2, D("2.00"))], "id bigint, price decimal(10,2)"), table, "id")
    before = rows(read_table(spark, table))
    for bad in (
        spark.createDataFrame([(4, D("4.00")), (3, D("3.30"))], "id bigint, price decimal(10,2)"),
        spark.createDataFrame([(5, D("5.00")), (5, D("5.50"))], "id bigint, price decimal(10,2)"),
        spark.createDataFrame([(None, D("6.00"))], "id bigint, price decimal(10,2)"),
    ):
        with pytest.raises(ConstraintViolation):
            append_batch(bad, table, "id")
    assert rows(read_table(spark, table)) == before == [(1, D("1.00")), (2, D("2.00")), (3, D("3.00"))]


def test_load_table_maps_casts_and_checks(spark, scratch):
    from kestrel.jobs.loading import load_table

    src = spark.createDataFrame([("1", "10.5", "2020-01-02", "Queens"), ("2", "3", None, "Bronx")], "lid string, p string, d string, g string")
    mapping = {"id": "lid", "price": "p", "service_fee": "p", "last_review": "d", "neighbourhood_group": "g"}
    assert load_table(src, schemas.LISTINGS_SPEC, f"{scratch}/t", mapping=mapping) == 2
    got = rows(read_table(spark, f"{scratch}/t", schemas.LISTINGS))
    assert got[0][0] == 1 and got[0][1] == D("10.50")
    dup = src.unionAll(src.limit(1))
    with pytest.raises(ConstraintViolation):
        load_table(dup, schemas.LISTINGS_SPEC, f"{scratch}/t", mapping=mapping)
    assert len(rows(read_table(spark, f"{scratch}/t"))) == 2


def test_compact_keeps_rows_and_batch_tags(spark, scratch):
    from kestrel.sources.tables import committed_tags, compact, latest_commit
    from kestrel.streaming.batches import append_once

    table = f"{scratch}/log"
    for b in range(3):
        append_once(spark.createDataFrame([(b, b * 10)], "b int, v int"), table, b)
    append_once(spark.createDataFrame([(1, 10)], "b int, v int"), table, 1)  # a replayed batch is skipped
    before = rows(read_table(spark, table))
    assert before == [(0, 0), (1, 10), (2, 20)]
    assert compact(spark, table, files=1) == 3
    assert rows(read_table(spark, table)) == before
    assert len(latest_commit(spark, table)["folders"]) == 1
    assert committed_tags(spark, table) == {"batch-0", "batch-1", "batch-2"}


def test_append_table_checks_foreign_keys(spark, scratch):
    from kestrel.jobs.loading import append_table

    customers, orders, _ = shop_tables(spark)
    spec = schemas.COMMERCE_TABLES["shop_orders"]
    assert append_table(orders.limit(2), spec, f"{scratch}/orders", {"shop_customers": customers}) == 2
    orphan = orders.filter("order_id = 'o3'").withColumn("customer_id", F.lit("c404"))
    with pytest.raises(ConstraintViolation):
        append_table(orphan, spec, f"{scratch}/orders", {"shop_customers": customers})
    with pytest.raises(ConstraintViolation):
        append_table(orders.limit(1), spec, f"{scratch}/orders", {"shop_customers": customers})
    assert read_table(spark, f"{scratch}/orders").count() == 2


def test_raw_landing_with_line_breaks(spark, scratch):
    # made-up house rules spanning several lines
    raw = raw_listings(spark).withColumn("house_rules", F.when(F.col("id") == "1", F.lit("line one\nline two, with comma\r\nthree")))
    write_csv(raw, f"{scratch}/raw_csv")
    landed = read_table(spark, land_raw(spark, f"{scratch}/raw_csv", f"{scratch}/landed", multi_line=True), schemas.RAW_LISTINGS)
    assert rows(landed) == rows(raw)


def test_load_table_refuses_unconvertible_values(spark, scratch):
    from kestrel.jobs.loading import load_table

    src = spark.createDataFrame([("1", "10.5", None, "Queens"), ("x2", "3", None, "Bronx")], "lid string, p string, d string, g string")
    mapping = {"id": "lid", "price": "p", "service_fee": "p", "last_review": "d", "neighbourhood_group": "g"}
    with pytest.raises(ConstraintViolation):
        load_table(src, schemas.LISTINGS_SPEC, f"{scratch}/t", mapping=mapping)


def test_quotes_can_be_data(spark, scratch):
    path = os.path.join(scratch, "nq.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("customer_id,customer_unique_id,customer_zip_code_prefix,customer_city,customer_state\n")
        fh.write('c1,"u1",01151,city,SP\n')
    quoted = read_csv(spark, path, schemas.SHOP_CUSTOMERS).first()
    literal = read_csv(spark, path, schemas.SHOP_CUSTOMERS, quote="").first()
    assert quoted.customer_unique_id == "u1" and literal.customer_unique_id == '"u1"'


def test_text_longer_than_declared_refuses_the_load(spark, scratch):
    customers, orders, items = shop_tables(spark)
    load_commerce(spark, write_shop_csv(spark, f"{scratch}/good", customers, orders, items), f"{scratch}/typed")
    long_city = customers.withColumn("customer_city", F.repeat(F.lit("x"), 101))  # made up for the test
    with pytest.raises(ConstraintViolation):
        load_commerce(spark, write_shop_csv(spark, f"{scratch}/long", long_city, orders, items), f"{scratch}/typed")
    assert rows(read_table(spark, f"{scratch}/typed/shop_customers")) == rows(customers)


def test_a_stop_between_tables_leaves_the_old_set(spark, scratch, monkeypatch):
    customers, orders, items = shop_tables(spark)
    load_commerce(spark, write_shop_csv(spark, f"{scratch}/old", customers, orders, items), f"{scratch}/typed")
    before = {name: rows(read_table(spark, f"{scratch}/typed/{name}")) for name in schemas.COMMERCE_TABLES}
    fewer = write_shop_csv(spark, f"{scratch}/new", customers, orders, items.limit(2))
    write, written = tables._write_record, []

    def stop_at_third(spark, where, content):
        written.append(where)
        if len(written) == 3:
            raise KeyboardInterrupt
        write(spark, where, content)

    monkeypatch.setattr(tables, "_write_record", stop_at_third)
    with pytest.raises(KeyboardInterrupt):
        load_commerce(spark, fewer, f"{scratch}/typed")
    monkeypatch.undo()
    assert {name: rows(read_table(spark, f"{scratch}/typed/{name}")) for name in schemas.COMMERCE_TABLES} == before
    load_commerce(spark, fewer, f"{scratch}/typed")
    assert read_table(spark, f"{scratch}/typed/shop_items").count() == 2

"""Balanced row numbering equals the window form, also when one key holds most rows."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from kestrel.operators.numbering import number_rows_balanced


def window_numbers(df, key, order):
    w = Window.partitionBy(key).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    return df.withColumn("row_num", F.row_number().over(w))


def as_counter(df):
    from collections import Counter

    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_hot_key_spread_over_partitions(spark, partitions):
    rnd = random.Random(7)
    rows = [("hot", rnd.randint(0, 50)) for _ in range(3000)]  # one key holds most rows, with ties
    rows += [(f"k{i % 40}", rnd.randint(0, 5)) for i in range(900)]
    rows += [(None, rnd.randint(0, 3)) for _ in range(50)] + [("k1", None)] * 5
    df = spark.createDataFrame(rows, "k string, v int").repartition(5)
    got = number_rows_balanced(df, "k", ["v"], partitions=partitions)
    assert as_counter(got) == as_counter(window_numbers(df, "k", ["v"]))


def test_every_row_one_key(spark):
    df = spark.createDataFrame([("a", i % 3) for i in range(500)], "k string, v int")
    got = number_rows_balanced(df, "k", ["v"], partitions=6)
    assert sorted(r.row_num for r in got.collect()) == list(range(1, 501))
    assert as_counter(got) == as_counter(window_numbers(df, "k", ["v"]))


def test_empty_and_single_row(spark):
    empty = spark.createDataFrame([], "k string, v int")
    assert number_rows_balanced(empty, "k", ["v"]).count() == 0
    one = spark.createDataFrame([("a", 1)], "k string, v int")
    assert [tuple(r) for r in number_rows_balanced(one, "k", ["v"]).collect()] == [("a", 1, 1)]


def test_runs_cross_arrow_batches(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice(["a", "b", None]), rnd.randint(0, 4)) for _ in range(400)]
    df = spark.createDataFrame(rows, "k string, v int")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        got = as_counter(number_rows_balanced(df, "k", ["v"], partitions=4))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == as_counter(window_numbers(df, "k", ["v"]))


def test_window_and_balanced_forms_agree(spark):
    from kestrel.operators.cleaning import number_rows

    rows = [(f"k{i % 7}", i % 5, None if i % 11 == 0 else i % 3) for i in range(300)]
    df = spark.createDataFrame(rows, "k string, a int, b int")
    windowed = number_rows(df, ["k"], ["a", "b"])
    balanced = number_rows_balanced(df, "k", ["a", "b"], partitions=5)
    assert as_counter(windowed) == as_counter(balanced)


def test_weighted_running_count_matches_window(spark):
    from kestrel.operators.numbering import running_count_balanced

    rnd = random.Random(11)
    rows = [("hot", i, rnd.randint(0, 9)) for i in range(700)] + [(f"k{i % 9}", i, rnd.randint(1, 3)) for i in range(200)]
    df = spark.createDataFrame(rows, "k string, v int, w int")
    got = running_count_balanced(df, "k", ["v"], "upto", weight="w", partitions=6)
    w = Window.partitionBy("k").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("upto", F.sum("w").over(w))
    assert as_counter(got) == as_counter(want)

"""Profiling operators on small hand-made tables."""

from pyspark.sql import functions as F

from kestrel.operators.constraints import fk_violation_counts, pk_violations
from kestrel.operators.profiling import duplicate_keys, labelled_counts, pivot_count, preview, value_counts


def test_value_counts_keeps_null_and_sorts(spark):
    df = spark.createDataFrame([("b",), (None,), ("a",), ("b",), (None,)], "g string")
    assert [tuple(r) for r in value_counts(df, "g").collect()] == [(None, 2), ("a", 1), ("b", 2)]


def test_pivot_fills_zero_and_ignores_other_values(spark):
    df = spark.createDataFrame([("x", 2019), ("x", 2019), ("y", 2020), ("z", 2021), (None, 2020)], "k string, y int")
    got = {tuple(r) for r in pivot_count(df, ["k"], "y", [2019, 2020], ["c19", "c20"]).collect()}
    assert got == {("x", 2, 0), ("y", 0, 1), (None, 0, 1)}


def test_duplicate_and_pk_violations(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "k string")
    assert {tuple(r) for r in duplicate_keys(df, ["k"]).collect()} == {("a", 2)}
    assert {tuple(r) for r in pk_violations(df, ["k"]).collect()} == {("a", 2), (None, 1)}


def test_fk_violation_counts_skip_null_keys(spark):
    parent = spark.createDataFrame([("p1",)], "k string")
    child = spark.createDataFrame([("p1",), ("p2",), ("p2",), (None,)], "k string")
    assert {tuple(r) for r in fk_violation_counts(child, parent, "k").collect()} == {("p2", 2)}


def test_labelled_counts_and_preview(spark):
    a = spark.range(3)
    b = spark.range(0)
    assert [tuple(r) for r in labelled_counts([("a", a), ("b", b), ("a2", a)]).collect()] == [("a", 3), ("b", 0), ("a2", 3)]
    shown = preview(spark.range(10).withColumn("x", F.col("id") * 2), 4, ["x"], order_by=F.col("x").desc()).collect()
    assert [r.x for r in shown] == [18, 16, 14, 12]

"""Order lines laid out for filters on any one column: nothing is lost, and each filter needs few files."""

from collections import Counter

from pyspark.sql import functions as F

from kestrel.jobs.common import shop
from kestrel.jobs.layouts import LINE_FILTERS, write_lines_for_any_filter
from kestrel.sources.curve import read_curve_layout, write_curve_layout
from kestrel.sources.tables import read_table
from tests.conftest import scale_dir


def test_each_filter_needs_few_files(spark, scratch):
    _, orders, items = shop(spark, scale_dir("sf0.01"))
    index = write_lines_for_any_filter(items, orders, scratch).collect()
    rows = read_table(spark, f"{scratch}/rows").collect()
    times = {o.order_id: o.order_purchase_timestamp for o in orders.collect()}
    assert Counter(map(tuple, rows)) == Counter((*i, times.get(i.order_id)) for i in items.collect())
    assert sum(f.line_count for f in index) == len(rows) and 32 <= len(index) <= 64
    assert max(f.line_count for f in index) <= 3 * len(rows) / len(index)
    for name, column in LINE_FILTERS.items():
        values = Counter(r[column] for r in rows if r[column] is not None)
        needs = lambda v: sum(f[f"min_{name}"] is not None and f[f"min_{name}"] <= v <= f[f"max_{name}"] for f in index) / len(index)
        usual = {v: n for v, n in values.items() if n <= len(rows) / 5}
        assert sum(needs(v) * n for v, n in usual.items()) / sum(usual.values()) <= 0.5
        value = values.most_common(3)[-1][0]
        found = read_curve_layout(spark, scratch, LINE_FILTERS, name, value)
        assert found.count() == values[value] and len(found.inputFiles()) == round(needs(value) * len(index))


def test_equal_rows_fill_several_files(spark, scratch):
    rows = spark.range(4000).select(F.when(F.col("id") % 3 > 0, F.lit("same")).otherwise(F.col("id").cast("string")).alias("a"), F.lit(None).cast("int").alias("b"))
    rows.write.parquet(f"{scratch}/input")
    columns = {"a": "a", "b": "b"}
    index = write_curve_layout(spark.read.parquet(f"{scratch}/input"), f"{scratch}/out", columns, files=10).collect()
    assert sum(f.line_count for f in index) == 4000 and max(f.line_count for f in index) <= 1200
    assert all(f.min_b is None for f in index)
    assert read_curve_layout(spark, f"{scratch}/out", columns, "a", "same").count() == 2666
    assert read_curve_layout(spark, f"{scratch}/out", columns, "b", 1).count() == 0


def test_no_rows(spark, scratch):
    assert write_curve_layout(spark.createDataFrame([], "a string, b int"), scratch, {"a": "a", "b": "b"}).collect() == []

"""Expression-level cases: money and date parsing, exact rounding, keys and time shifts."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from kestrel.functions import (
    date_format_class,
    div_half_up,
    in_period,
    money_mean,
    money_outcome,
    normalise_city,
    parse_date,
    parse_money,
    percent_loss,
    shift_days,
    suffix_key,
)
from kestrel.operators.cleaning import recode_expr


def one_col(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


@pytest.mark.parametrize(
    "text,expected",
    [
        ("$1,060 ", Decimal("1060.00")),
        ("-$5", Decimal("-5.00")),
        (".5", Decimal("0.50")),
        ("5.", Decimal("5.00")),
        ("1.005", Decimal("1.01")),
        ("-1.005", Decimal("-1.01")),
        ("1.234,56", Decimal("1.23")),
        ("  $12 ", Decimal("12.00")),
        ("0", Decimal("0.00")),
        ("", None),
        ("$", None),
        ("N/A", None),
        ("1e2", None),
        ("99999999.995", None),
        ("1.2.3", None),
        ("+", None),
        (None, None),
    ],
)
def test_parse_money(spark, text, expected):
    got = one_col(spark, [text]).select(parse_money("v").alias("m")).first().m
    assert got == expected


def test_money_outcome(spark):
    rows = one_col(spark, [None, "$10", "N/A", ""]).select(money_outcome("v").alias("o")).collect()
    assert [r.o for r in rows] == ["null", "parsed", "junk", "junk"]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("5/21/2022", dt.date(2022, 5, 21)),
        ("2022-05-21", dt.date(2022, 5, 21)),
        ("05/01/2022", dt.date(2022, 5, 1)),
        (" 1/1/2020 ", dt.date(2020, 1, 1)),
        ("2/29/2020", dt.date(2020, 2, 29)),
        ("", None),
        ("2/30/2022", None),
        ("2/29/2021", None),
        ("13/45/2019", None),
        ("2022", None),
        ("5/21/22", None),
        ("not a date", None),
        ("2022-5-21", None),
        (None, None),
    ],
)
def test_parse_date(spark, text, expected):
    assert one_col(spark, [text]).select(parse_date("v").alias("d")).first().d == expected


def test_date_format_class(spark):
    values = [None, "  ", "5/21/2019", "2019-05-21", "2/30/2020", "2020-02-30", "5/21/19", "junk"]
    got = [r.c for r in one_col(spark, values).select(date_format_class("v").alias("c")).collect()]
    assert got == ["null", "empty", "month_first", "iso", "invalid_day", "invalid_day", "other", "other"]


def test_div_half_up_rounds_away_from_zero(spark):
    df = spark.createDataFrame(
        [(Decimal("1.00"), 8), (Decimal("-1.00"), 8), (Decimal("2.00"), 3), (Decimal("5.00"), 0), (None, 2)],
        "n decimal(10,2), d bigint",
    )
    got = [r.q for r in df.select(div_half_up("n", "d", 2, 10).alias("q")).collect()]
    assert got == [Decimal("0.13"), Decimal("-0.13"), Decimal("0.67"), None, None]


def test_money_mean_is_not_avg(spark):
    # 10,000 rows of 1.01 and 10,001 rows of 1.00: the true mean 1.00499975 rounds to 1.00,
    # while avg() first rounds to six places (1.005000) and then to 1.01.
    rows = [(Decimal("1.01"),)] * 10_000 + [(Decimal("1.00"),)] * 10_001
    df = spark.createDataFrame(rows, "p decimal(10,2)")
    got = df.agg(money_mean("p").alias("m"), F.avg("p").cast("decimal(10,2)").alias("a")).first()
    assert got.m == Decimal("1.00")
    assert got.a == Decimal("1.01")


def test_percent_loss(spark):
    df = spark.createDataFrame([(2, 1), (1, 0), (0, 1), (369, 383)], "a bigint, b bigint")
    got = [r.p for r in df.select(percent_loss("a", "b").alias("p")).collect()]
    assert got == [Decimal("50.00"), Decimal("100.00"), None, Decimal("-3.79")]


def test_recode_exact_and_ignore_case(spark):
    df = one_col(spark, ["brookln", "BROOKLN ", "Brooklyn", None])
    mapping = {"brookln": "Brooklyn"}
    exact = [r.r for r in df.select(recode_expr("v", mapping).alias("r")).collect()]
    loose = [r.r for r in df.select(recode_expr("v", mapping, ignore_case=True).alias("r")).collect()]
    assert exact == ["Brooklyn", "BROOKLN ", "Brooklyn", None]
    assert loose[:2] == ["Brooklyn", "Brooklyn"] and loose[3] is None


def test_suffix_key_and_shift_days(spark):
    df = spark.createDataFrame(
        [("a", dt.datetime(2017, 12, 31, 23, 59, 59)), (None, None)], "k string, t timestamp_ntz"
    )
    got = df.select(suffix_key("k", 3).alias("k"), shift_days("t", 15).alias("t")).collect()
    assert got[0].k == "a-3" and got[0].t == dt.datetime(2018, 1, 15, 23, 59, 59)
    assert got[1].k is None and got[1].t is None


def test_in_period_is_half_open(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2018, 1, 1),), (dt.datetime(2018, 12, 31, 23, 59, 59),), (dt.datetime(2019, 1, 1),), (None,)],
        "t timestamp_ntz",
    )
    got = [r.k for r in df.select(in_period("t", "2018-01-01", "2019-01-01").alias("k")).collect()]
    assert got == [True, True, False, False]


def test_normalise_city(spark):
    values = [" São Paulo ", "SÃO PAULO", "sao paulo", "   ", "rio ", None]
    got = [r.c for r in one_col(spark, values).select(normalise_city("v").alias("c")).collect()]
    assert got == ["são paulo", "são paulo", "sao paulo", None, "rio", None]


def test_drop_null_rows_and_delete_where(spark):
    from kestrel.operators.cleaning import delete_where, drop_null_rows

    df = spark.createDataFrame([(1, 2020), (None, 2025), (3, None), (4, 2024)], "a int, y int")
    assert sorted(r.a for r in drop_null_rows(df, ["a"]).collect()) == [1, 3, 4]
    kept = delete_where(df, F.col("y") >= 2024).collect()
    assert sorted((r.a or 0, r.y or 0) for r in kept) == [(1, 2020), (3, 0)]


def test_sizing_conf_scales_with_input():
    from kestrel.session import sizing_conf

    small = sizing_conf(10 * 1024**2)
    big = sizing_conf(100 * 1024**4)
    assert small["spark.sql.shuffle.partitions"] == "200"
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024**4 // (128 * 1024**2)


def test_period_bounds_ignore_time_zones(spark):
    df = spark.createDataFrame([(dt.datetime(2018, 1, 1, 0, 0),), (dt.datetime(2017, 12, 31, 23, 30),)], "t timestamp_ntz")
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        got = [r.k for r in df.select(in_period("t", dt.datetime(2018, 1, 1), dt.date(2019, 1, 1)).alias("k")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == [True, False]


def test_parse_date_with_other_formats(spark):
    days = [one_col(spark, [t]).select(parse_date("v", ["d.M.yyyy", "yyyyMMdd"]).alias("d")).first().d for t in ("3.12.2020", "20201203", "12/3/2020")]
    assert days == [dt.date(2020, 12, 3), dt.date(2020, 12, 3), None]
    with pytest.raises(ValueError):
        parse_date(F.lit("x"), ["MMM yyyy"])

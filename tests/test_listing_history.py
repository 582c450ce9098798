"""Versions of listings over made-up scrapes, against a plain history kept in a dictionary."""

import datetime as dt
import random

import pytest

from kestrel import schemas
from kestrel.jobs.listing_history import listings_on, read_history, record_scrape
from kestrel.operators.constraints import ConstraintViolation
from kestrel.sources.tables import compact

DAYS = [dt.date(2024, month, 1) for month in range(1, 6)]


def scrape(seed):
    r = random.Random(seed)
    money = lambda: r.choice([None, 10, 20])
    return {i: (money(), money(), r.choice([None, DAYS[0]]), r.choice([None, "Queens"])) for i in range(60) if r.random() < 0.7}


def table(spark, listings):
    return spark.createDataFrame([(i, *v) for i, v in listings.items()], "id long, price int, fee int, day date, region string").selectExpr(
        "id", "cast(price as decimal(10,2)) price", "cast(fee as decimal(10,2)) service_fee", "day last_review", "region neighbourhood_group"
    )


def found(spark, path):
    return sorted((str(tuple(r)) for r in read_history(spark, path).collect()))


def plain(scrapes):
    history, current = [], {}
    for day, listings in scrapes:
        for i in [i for i, (values, _) in current.items() if listings.get(i) != values]:
            values, since = current.pop(i)
            history.append((i, values, since, day))
        for i, values in listings.items():
            current.setdefault(i, (values, day))
    return history + [(i, values, since, None) for i, (values, since) in current.items()]


def test_history_equals_the_plain_one(spark, scratch):
    path = f"{scratch}/history"
    scrapes = [(day, scrape(n)) for n, day in enumerate(DAYS)]
    for n, (day, listings) in enumerate(scrapes):
        record_scrape(table(spark, listings), day, path)
        if n == 2:
            compact(spark, path)
    want = plain(scrapes)
    rows = [(r.id, (r.price, r.service_fee, r.last_review, r.neighbourhood_group), r.valid_from, r.valid_to) for r in read_history(spark, path).collect()]
    assert len(rows) == len(want)
    assert {(i, v, a, b) for i, v, a, b in rows} == set(want)
    for day, listings in scrapes:
        known = listings_on(spark, path, day).collect()
        assert {r.id: tuple(r)[1:] for r in known} == listings

    before = found(spark, path)
    record_scrape(table(spark, scrapes[-1][1]), DAYS[-1], path)
    assert found(spark, path) == before
    record_scrape(table(spark, scrape(99)), DAYS[-1], path)  # a corrected scrape of the same day
    assert len(read_history(spark, path).where("valid_from = valid_to").collect()) == 0
    record_scrape(table(spark, scrapes[-1][1]), DAYS[-1], path)
    assert found(spark, path) == before
    with pytest.raises(ValueError, match="too late"):
        record_scrape(table(spark, scrapes[0][1]), DAYS[0], path)


def test_a_refused_scrape_changes_nothing(spark, scratch):
    path = f"{scratch}/history"
    record_scrape(table(spark, scrape(1)), DAYS[0], path)
    before = found(spark, path)
    twice = table(spark, scrape(2))
    with pytest.raises(ConstraintViolation):
        record_scrape(twice.unionAll(twice), DAYS[1], path)
    assert found(spark, path) == before
    record_scrape(spark.createDataFrame([], schemas.LISTINGS), DAYS[1], path)
    assert read_history(spark, path).where("valid_to IS NULL").count() == 0

"""The listings cleaning and BI reports on a hand-made table with known answers."""

from collections import Counter
from decimal import Decimal as D

from kestrel.plans import listings as plan
from tests.fixtures import LISTING_ROWS, raw_listings


def test_every_row_gets_its_outcome(spark):
    cleaning = plan.ListingsCleaning(raw_listings(spark))
    expected = Counter(r[5] for r in LISTING_ROWS)
    report = {r.metric: r.value for r in cleaning.quality_report().collect()}
    assert report == {m: expected.get(m, 0) for m in plan.QUALITY_METRICS}
    assert sum(report.values()) == len(LISTING_ROWS)
    rejects = Counter((r.id, r.outcome) for r in cleaning.rejects().collect())
    assert rejects == Counter((r[0], r[5]) for r in LISTING_ROWS if r[5] != "loaded")


def test_quality_report_values(spark):
    report = {r.metric: r.value for r in plan.quality_report(raw_listings(spark)).collect()}
    assert report == {"duplicate": 2, "null_location": 1, "null_amount": 3, "future_date": 2, "loaded": 9}


def test_clean_listings_rows(spark):
    rows = {r.id: r for r in plan.clean_listings(raw_listings(spark)).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5, 6, 7, 12, 13]
    assert rows[2].neighbourhood_group == "Brooklyn" and rows[4].neighbourhood_group == "Manhattan"
    assert rows[5].last_review is None and rows[6].last_review is None
    assert rows[13].price == D("95.00")


def test_region_stats(spark):
    listings = plan.clean_listings(raw_listings(spark))
    got = [tuple(r) for r in plan.region_stats(listings).collect()]
    assert got == [
        ("Brooklyn", 3, D("403.34"), D("50.01"), D("1060.00"), D("1210.01")),
        ("Manhattan", 2, D("250.00"), D("200.00"), D("300.00"), D("500.00")),
        ("Bronx", 2, D("90.00"), D("85.00"), D("95.00"), D("180.00")),
        ("Queens", 2, D("85.00"), D("80.00"), D("90.00"), D("170.00")),
    ]


def test_yearly_trend(spark):
    listings = plan.clean_listings(raw_listings(spark))
    got = [tuple(r) for r in plan.yearly_trend(listings).collect()]
    assert sorted(got) == sorted(
        [
            ("Bronx", 2023, 1, D("85.00")),
            ("Bronx", 2021, 1, D("95.00")),
            ("Brooklyn", 2020, 1, D("50.01")),
            ("Queens", 2020, 1, D("90.00")),
            ("Brooklyn", 2019, 2, D("580.00")),
            ("Manhattan", 2019, 1, D("200.00")),
        ]
    )
    years = [r[1] for r in got]
    assert years == sorted(years, reverse=True)


def test_period_loss(spark):
    listings = plan.clean_listings(raw_listings(spark))
    got = [tuple(r) for r in plan.period_loss(listings).collect()]
    assert got == [("Manhattan", 1, 0, D("100.00")), ("Brooklyn", 2, 1, D("50.00")), ("Queens", 0, 1, None)]


def test_dedup_is_idempotent_and_partition_independent(spark):
    parsed = plan.parse_listing_values(raw_listings(spark))
    once = plan.dedup_listings_by_id(parsed)
    twice = plan.dedup_listings_by_id(once)
    spread = plan.dedup_listings_by_id(parsed.repartition(7))
    assert sorted(once.collect()) == sorted(twice.collect()) == sorted(spread.collect())
    assert once.count() == parsed.select("id").distinct().count()


def test_row_numbers_run_without_gaps(spark):
    numbered = plan.listing_row_numbers(plan.parse_listing_values(raw_listings(spark))).collect()
    per_id = {}
    for r in numbered:
        per_id.setdefault(r.id, []).append(r.row_num)
    assert all(sorted(v) == list(range(1, len(v) + 1)) for v in per_id.values())
    first_14 = [r for r in numbered if r.id == "14" and r.row_num == 1][0]
    assert first_14.price == D("40.00")


def test_quality_by_region_sums_to_report(spark):
    cleaning = plan.ListingsCleaning(raw_listings(spark))
    by_region = Counter()
    for r in cleaning.quality_report_by_region().collect():
        by_region[r.metric] += r.value
    report = {r.metric: r.value for r in cleaning.quality_report().collect() if r.value}
    assert dict(by_region) == report


def test_empty_input(spark):
    cleaning = plan.ListingsCleaning(raw_listings(spark, []))
    assert cleaning.listings().count() == 0
    assert {r.metric: r.value for r in cleaning.quality_report().collect()} == dict.fromkeys(plan.QUALITY_METRICS, 0)

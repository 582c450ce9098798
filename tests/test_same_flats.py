"""Flats under several ids: equal to comparing every row with every other, also at the edges of the map."""

import math
import random

import pytest

from kestrel.jobs import listings as job
from kestrel.plans import same_flats
from kestrel.plans.same_flats import FLATS_UNDER_SEVERAL_IDS_SQL, _in_cells, flats_under_several_ids
from tests.compare import assert_same_rows, duck
from tests.conftest import scale_dir

COLUMNS = "id string, lat string, long string, name string"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_equals_comparing_all_rows(spark, scale):
    folder = scale_dir(scale)
    assert_same_rows(job.flats_under_several_ids(spark, folder), duck(folder), FLATS_UNDER_SEVERAL_IDS_SQL)


@pytest.mark.parametrize("frequent", [same_flats.FREQUENT_WORDS, 3])
def test_crowded_places_equal_comparing_all_rows(spark, monkeypatch, frequent):
    monkeypatch.setattr(same_flats, "FREQUENT_WORDS", frequent)
    # made-up flats: half of them in one street, all named from a few words
    r = random.Random(4)
    words = ["Sunny", "ROOM", "near", "Park", "loft", "écru", "2", "quiet"]
    place = lambda: (40.7, -74.0) if r.random() < 0.5 else (40.7 + r.uniform(0, 0.02), -74.0 + r.uniform(0, 0.02))
    rows = [(str(i % 350), *(f"{x:.5f}" for x in place()), " ".join(r.sample(words, r.randint(1, 6)))) for i in range(400)]
    df = spark.createDataFrame(rows + rows[:50], COLUMNS)
    import duckdb

    con = duckdb.connect()
    con.register("raw_listings", df.toPandas())
    assert_same_rows(flats_under_several_ids(df), con, FLATS_UNDER_SEVERAL_IDS_SQL)


def test_odd_positions_and_names(spark):
    rows = [
        ("date line a", "10", "179.9999", "Blue House!"), ("date line b", " +10.0 ", "-179.9999", "blue, house"),
        ("pole a", "90", "0", "Igloo"), ("pole b", "89.9999", "180", "IGLOO"),
        ("far a", "1", "1", "Hut"), ("far b", "1.0028", "1", "Hut"),
        ("bad a", "1e1", "5", "Tent"), ("bad b", "1e1", "5", "Tent"), ("bad c", "91", "5", "Tent"), ("bad d", None, "5", "Tent"),
        ("no words a", "7", "7", "!!"), ("no words b", "7", "7", None), ("no words c", "7", "7", ""),
    ]
    found = {(r.id_a, r.id_b): r for r in flats_under_several_ids(spark.createDataFrame(rows, COLUMNS)).collect()}
    assert set(found) == {("date line a", "date line b"), ("pole a", "pole b")}
    assert found["date line a", "date line b"].word_share == 1.0
    assert flats_under_several_ids(spark.createDataFrame([], COLUMNS)).collect() == []


def test_distance_is_that_of_rows_with_enough_words_in_common(spark):
    rows = [("a", "5", "5", "Red Hut"), ("a", "5.001", "5", "Old Barn"), ("b", "5.001", "5", "red hut"), ("b", "5.002", "5", "Red Hut by Lake")]
    (found,) = flats_under_several_ids(spark.createDataFrame(rows, COLUMNS)).collect()
    assert (found.id_a, found.id_b, found.word_share) == ("a", "b", 1.0)
    assert found.distance_m == pytest.approx(111.19, abs=0.01)


def test_flats_are_sent_to_about_two_cells(spark):
    r = random.Random(5)
    flats = spark.createDataFrame([(40.5 + r.random() / 2, -74.0 + r.random() / 2, ["loft"]) for _ in range(2000)], "lat double, long double, keys array<string>")
    assert 2000 <= _in_cells(flats, 300.0).count() < 1.85 * 2000


def test_flats_nearly_300_metres_apart_are_found_all_over_the_earth(spark):
    r = random.Random(6)
    rows, step = [], math.degrees(299.9 / same_flats.EARTH_RADIUS_M)
    for i in range(600):
        # many lie on or near an axis, where the ground is level with a side of the cells
        lat, long, way = r.choice([0.0, 45.0, 89.0, r.uniform(-89, 89)]), r.choice([0.0, 90.0, -179.5, r.uniform(-179, 179)]), r.uniform(0, 2 * math.pi)
        there = (lat + step * math.cos(way), long + step * math.sin(way) / math.cos(math.radians(abs(lat) + step)))
        rows += [(f"{i} a", f"{lat:.9f}", f"{long:.9f}", f"hut{i}"), (f"{i} b", f"{there[0]:.9f}", f"{there[1]:.9f}", f"hut{i}")]
    close = [i for i in range(600) if _metres(rows[2 * i], rows[2 * i + 1]) < 299.99]
    found = {r.id_a for r in flats_under_several_ids(spark.createDataFrame(rows, COLUMNS)).collect()}
    assert len(close) > 400 and {f"{i} a" for i in close} <= found


def _metres(one, other):
    (a, b), (c, d) = ([math.radians(float(x)) for x in row[1:3]] for row in (one, other))
    half = math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2
    return 2 * same_flats.EARTH_RADIUS_M * math.asin(math.sqrt(half))


def test_placed_rows_are_not_sent_whole_to_every_executor(spark):
    df = spark.createDataFrame([("a", "5", "5", "Red Hut"), ("b", "5", "5", "Red Hut")], COLUMNS)
    plan = flats_under_several_ids(df)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [cell" in plan


def test_flats_are_not_moved_to_rank_their_words_however_many_there_are(spark):
    df = spark.createDataFrame([("a", "5", "5", "Red Hut"), ("b", "5", "5", "Red Hut")], COLUMNS)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the words were too many to be broadcast
    try:
        plan = flats_under_several_ids(df)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin [word" not in plan

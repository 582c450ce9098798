"""The history of cleaned listings over several scrapes.

Each row is one version of a listing: its values, the day of the scrape that brought them
(``valid_from``) and the day of the scrape that no longer had them (``valid_to``, NULL while
current). A new scrape is compared with the current versions only. Versions that have ended lie
in data folders of their own, which later scrapes keep as they are, so the work of a scrape
follows the size of the market and not the length of its history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel import schemas
from kestrel.operators.constraints import assert_no_rows, pk_violations
from kestrel.session import run_concurrently
from kestrel.sources.tables import latest_commit, publish_folders, read_table, stage

HISTORY = T.StructType([*schemas.LISTINGS.fields, T.StructField("valid_from", T.DateType()), T.StructField("valid_to", T.DateType())])
VALUES = [f.name for f in schemas.LISTINGS.fields if f.name != "id"]


def _unchanged() -> Column:
    """Whether the current version ``old`` and the scraped listing ``new`` have the same values; NULL equals NULL."""
    same = F.col("old.id").isNotNull() & F.col("new.id").isNotNull()
    for name in VALUES:
        same = same & F.col(f"old.{name}").eqNullSafe(F.col(f"new.{name}"))
    return same


def record_scrape(listings: DataFrame, day: dt.date, table_dir: str) -> None:
    """Bring the history at ``table_dir`` up to date with the cleaned listings of one scrape.

    A listing with new values, or none, ends its current version on ``day``; new values begin
    one. Scrapes are recorded in order of their days. The latest one may be loaded again, after a
    stop or a correction: it is then compared with the history from before it, so the same rows
    change nothing. The history changes all at once, as the last step.
    """
    spark, tag = listings.sparkSession, day.isoformat()
    assert_no_rows(pk_violations(listings.select("id"), ["id"]), "listing ids must be non-NULL integers held by one row each")
    last = latest_commit(spark, table_dir)
    if last and max(last["tags"]) > tag:
        raise ValueError(f"the scrape of {max(last['tags'])} is already recorded, so that of {tag} comes too late")
    before = latest_commit(spark, table_dir, without_tag=tag)
    kept = before["folders"] if before else []
    current = spark.createDataFrame([], HISTORY)
    if kept:
        current = spark.read.schema(HISTORY).parquet(f"{table_dir}/data/{kept[-1]}")

    old, new = current.where("valid_to IS NULL").alias("old"), listings.alias("new")
    on, since = F.col("old.id") == F.col("new.id"), F.lit(day).cast("date")
    now = new.join(old, on, "left").select(
        "new.id", *(f"new.{c}" for c in VALUES), F.when(_unchanged(), F.col("old.valid_from")).otherwise(since).alias("valid_from"), F.lit(None).cast("date").alias("valid_to")
    )
    ended = old.join(new, on, "left").where(~_unchanged()).select("old.id", *(f"old.{c}" for c in VALUES), "old.valid_from", since.alias("valid_to"))
    # none unless the table was rewritten as one folder
    ended = ended.unionByName(current.where("valid_to IS NOT NULL"))
    closed, opened = run_concurrently(lambda: stage(ended, table_dir), lambda: stage(now, table_dir))
    publish_folders(spark, table_dir, [*kept[:-1], *([closed.version] if closed.rows else []), opened.version], closed.rows + opened.rows, tag)


def read_history(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every version of every listing."""
    return read_table(spark, table_dir, HISTORY)


def listings_on(spark: SparkSession, table_dir: str, day: dt.date) -> DataFrame:
    """The listings as they were known on ``day``."""
    at = F.lit(day).cast("date")
    history = read_history(spark, table_dir)
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select("id", *VALUES)

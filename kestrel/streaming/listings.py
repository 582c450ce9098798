"""Listings cleaned continuously as scraped records arrive.

Each record is parsed with the batch rules (money, date, region correction). Two streams over
the same records, each with its own checkpoint, then keep everything current:

* ``start_clean_listings`` keeps, for each id, the least record in the survivor order and how
  many records had which outcome: one grouped aggregation with a small state per id. Every id
  that a micro-batch touches is written to an append-only log of changes. An id's newest change
  gives its row of the **listings table** and its share of the **quality report**.
* ``start_record_log`` appends every parsed record to a log. The **rejected records** are settled
  from it when asked for, since a later record can turn an earlier survivor into a duplicate.

A survivor dated 2024 or later is ``future_date`` and absent from the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kestrel.operators.cleaning import dedup_by_key
from kestrel.plans.listings import CUTOFF_YEAR, PARSED_COLUMNS, ROW_ID, ListingsCleaning, outcome_totals, outcomes_by_id, parsed_rows, survivor_outcome
from kestrel.sources.tables import read_table, write_table
from kestrel.streaming.batches import append_once


def start_clean_listings(raw_stream: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep each id's survivor and outcome counts current in a log of changes under ``out_dir``."""

    def write(changes: DataFrame, batch_id: int) -> None:
        append_once(changes.withColumn("batch_id", F.lit(batch_id).cast("bigint")), f"{out_dir}/survivor_changes", batch_id)

    writer = outcomes_by_id(raw_stream).writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def start_record_log(raw_stream: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append every parsed record, numbered within its micro-batch, to a log under ``out_dir``."""

    def write(records: DataFrame, batch_id: int) -> None:
        numbered = parsed_rows(records).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        append_once(numbered, f"{out_dir}/records", batch_id)

    writer = raw_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def _newest_changes(spark: SparkSession, out_dir: str) -> DataFrame:
    return dedup_by_key(read_table(spark, f"{out_dir}/survivor_changes"), ["id"], [-F.col("batch_id")])


def current_listings(spark: SparkSession, out_dir: str, cutoff_year: int = CUTOFF_YEAR) -> DataFrame:
    """The production listings table: each id's newest survivor, when it is loaded."""
    loaded = _newest_changes(spark, out_dir).filter(survivor_outcome(cutoff_year) == "loaded")
    return loaded.select(F.col("id").try_cast("bigint").alias("id"), *PARSED_COLUMNS[1:])


def current_quality_report(spark: SparkSession, out_dir: str, cutoff_year: int = CUTOFF_YEAR) -> DataFrame:
    """Five (metric, value) rows: the records per outcome after every batch so far."""
    return outcome_totals(_newest_changes(spark, out_dir), cutoff_year)


def rejected_records(spark: SparkSession, out_dir: str, cutoff_year: int = CUTOFF_YEAR) -> DataFrame:
    """Every logged record that is not loaded, as raw text, with its outcome: the batch quarantine of the same records."""
    records = read_table(spark, f"{out_dir}/records").withColumn(ROW_ID, F.struct("batch_id", ROW_ID))
    return ListingsCleaning(records, cutoff_year=cutoff_year).rejects()


def publish_listings(spark: SparkSession, out_dir: str) -> DataFrame:
    """Write the current listings and rejected records as new versions of the tables ``listings`` and
    ``listing_rejects`` under ``out_dir``, so readers get plain tables; returns the listings."""
    write_table(rejected_records(spark, out_dir), f"{out_dir}/listing_rejects")
    write_table(current_listings(spark, out_dir), f"{out_dir}/listings")
    return read_table(spark, f"{out_dir}/listings")

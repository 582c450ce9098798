"""Writing micro-batch results so that a replayed batch is never counted twice."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kestrel.sources.tables import committed_tags, publish, stage


def append_once(batch: DataFrame, table_dir: str, batch_id: int) -> None:
    """Append a micro-batch's rows to a table unless that batch id is already committed.

    After a restart Spark may replay the last batch; its id is then found among the
    table's committed tags and the rows are not written again.
    """
    spark = batch.sparkSession
    tag = f"batch-{batch_id}"
    if tag in committed_tags(spark, table_dir):
        return
    publish(spark, stage(batch, table_dir), append=True, tag=tag)


def replace_with(batch: DataFrame, table_dir: str, batch_id: int) -> None:
    """Publish a micro-batch's rows as the whole table (for complete-mode results)."""
    publish(batch.sparkSession, stage(batch.repartition(1), table_dir), tag=f"batch-{batch_id}")

"""Parquet tables that can be replaced or appended atomically.

Plain Parquet folders have no transaction log, yet jobs must (a) replace earlier output only
when they succeed, (b) reject a bad append without a partial write and (c) never delete data
they did not create in the same run. A table folder therefore holds immutable data folders
plus small commit records:

    <table>/data/<version>/part-*.parquet      written first, never modified
    <table>/_commits/<version>.json            which data folders form the table

A commit is written only after its data folder is complete, so readers, which take the
newest commit, never see a half-written version. Tables in one folder can be replaced together:
their commits then count only once a record of the whole set exists beside the tables:

    <folder>/_commits/<set version>.json

Old versions stay until an operator removes them.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _fs(spark: SparkSession, path: str):
    """Hadoop FileSystem and Path for ``path``: the same file system Spark writes data to."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def new_version() -> str:
    """A version id that sorts by creation time and is unique across writers."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def latest_commit(spark: SparkSession, table_dir: str, without_tag: str | None = None) -> dict | None:
    """The newest complete commit record of a table, or None when the table has none.

    With ``without_tag``, the newest one that doesn't carry this tag.
    """
    fs, commits = _fs(spark, f"{table_dir}/_commits")
    if not fs.exists(commits):
        return None
    names = sorted((st.getPath().getName() for st in fs.listStatus(commits)), reverse=True)
    for name in names:
        if not name.endswith(".json"):
            continue
        stream = fs.open(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(commits, name))
        try:
            text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        try:
            record = json.loads(text)
        except ValueError:
            continue  # a record cut short by a stopped writer is not a commit
        if without_tag is not None and without_tag in record.get("tags", []):
            continue
        together = record.get("together")
        if together is None or fs.exists(_set_record(spark, table_dir, together)):
            return record
    return None


def _set_record(spark: SparkSession, table_dir: str, version: str):
    """Where the record of tables replaced together lies: beside them."""
    return _fs(spark, f"{_fs(spark, table_dir)[1].getParent().toString()}/_commits/{version}.json")[1]


def table_exists(spark: SparkSession, table_dir: str) -> bool:
    return latest_commit(spark, table_dir) is not None


def read_table(spark: SparkSession, table_dir: str, schema: T.StructType | None = None) -> DataFrame:
    """Read the current version of a table written by ``write_table`` or ``publish``."""
    commit = latest_commit(spark, table_dir)
    if commit is None:
        raise FileNotFoundError(f"no committed table at {table_dir}")
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(*[f"{table_dir}/data/{v}" for v in commit["folders"]])


def _commit(
    spark: SparkSession,
    table_dir: str,
    version: str,
    folders: list[str],
    rows: int,
    op: str,
    tags: list[str] | None = None,
    together: str | None = None,
) -> None:
    record = {"version": version, "folders": folders, "rows_written": rows, "operation": op, "tags": tags or []}
    if together is not None:
        record["together"] = together
    _write_record(spark, f"{table_dir}/_commits/{version}.json", record)


def _write_record(spark: SparkSession, where: str, content: dict) -> None:
    record = json.dumps(content)
    fs, path = _fs(spark, where)
    out = fs.create(path, False)
    try:
        out.write(bytearray(record.encode("utf-8")))
    finally:
        out.close()


@dataclass(frozen=True)
class Staged:
    """A data folder written for a table but not yet part of it."""

    table_dir: str
    version: str
    rows: int

    @property
    def path(self) -> str:
        return f"{self.table_dir}/data/{self.version}"


def stage(df: DataFrame, table_dir: str, partition_by: list[str] | None = None) -> Staged:
    """Write ``df`` into a new data folder of the table without publishing it.

    The row count is observed during the write, so staging is a single pass over ``df``.
    """
    version = new_version()
    path = f"{table_dir}/data/{version}"
    obs = Observation(f"rows-{version}")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = observed.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return Staged(table_dir, version, int(obs.get.get("rows", 0)))


def read_staged(spark: SparkSession, staged: Staged, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(staged.path)


def publish(spark: SparkSession, staged: Staged, append: bool = False, tag: str | None = None) -> None:
    """Make a staged folder the table's contents (replace), or add it to them (append).

    ``tag`` names what the folder holds (for example a stream batch id); appends carry the
    tags of earlier commits forward, so ``committed_tags`` tells a rerun what is already in.
    """
    folders = [staged.version]
    tags = [tag] if tag is not None else []
    if append:
        current = latest_commit(spark, staged.table_dir)
        folders = (current["folders"] if current else []) + folders
        tags = (current.get("tags", []) if current else []) + tags
    _commit(spark, staged.table_dir, new_version(), folders, staged.rows, "append" if append else "overwrite", tags)


def publish_together(spark: SparkSession, staged: list[Staged], append: Sequence[Staged] = (), tag: str | None = None) -> None:
    """Make staged folders the contents of their tables, all at once or, if the run stops, none.

    Those in ``append`` are added to what their tables hold. The tables must lie in one folder.
    Readers keep the earlier tables until the last step, which writes the record of the set. With
    ``tag``, every table keeps its earlier tags and gets this one, as with ``publish``.
    """
    every = [*staged, *append]
    parents = {_fs(spark, s.table_dir)[1].getParent().toString() for s in every}
    if len(parents) != 1:
        raise ValueError(f"tables published together must lie in one folder, not {sorted(parents)}")
    version = new_version()
    for s in every:
        current = latest_commit(spark, s.table_dir) if tag is not None or s in append else None
        folders = current["folders"] if current and s in append else []
        tags = (current["tags"] if current else []) + ([tag] if tag is not None else [])
        operation = "append" if s in append else "overwrite"
        _commit(spark, s.table_dir, new_version(), [*folders, s.version], s.rows, operation, tags, together=version)
    _write_record(spark, f"{parents.pop()}/_commits/{version}.json", {"tables": {s.table_dir.rstrip("/").rsplit("/", 1)[-1]: s.version for s in every}})


def publish_folders(spark: SparkSession, table_dir: str, folders: list[str], rows: int, tag: str) -> None:
    """Make exactly these data folders, kept and newly staged ones, the table's contents."""
    _commit(spark, table_dir, new_version(), folders, rows, "overwrite", [tag])


def committed_tags(spark: SparkSession, table_dir: str) -> set[str]:
    current = latest_commit(spark, table_dir)
    return set(current.get("tags", [])) if current else set()


def write_table(df: DataFrame, table_dir: str, partition_by: list[str] | None = None) -> int:
    """Write ``df`` as a new version that replaces the table's contents; returns rows written."""
    staged = stage(df, table_dir, partition_by)
    publish(df.sparkSession, staged)
    return staged.rows


def compact(spark: SparkSession, table_dir: str, files: int | None = None) -> int:
    """Rewrite a table's current contents as one new version, keeping its commit tags.

    Tables appended to once per stream batch gather many small folders; compaction turns
    them into ``files`` files (default: Spark's choice) without changing a row. Earlier
    versions stay in place. Returns the rows written.
    """
    current = latest_commit(spark, table_dir)
    if current is None:
        raise FileNotFoundError(f"no committed table at {table_dir}")
    df = read_table(spark, table_dir)
    staged = stage(df.coalesce(files) if files else df, table_dir)
    _commit(spark, table_dir, new_version(), [staged.version], staged.rows, "compact", current.get("tags", []))
    return staged.rows

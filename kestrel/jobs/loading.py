"""Loading extracts into typed tables with their keys enforced.

``load_commerce`` reads the three shop CSVs under their declared schemas (``FAILFAST``:
a field that does not parse fails the job), validates both primary keys and both foreign
keys before writing anything, stages all three tables and publishes them only when every
step has passed. Until then earlier output is untouched, and a rerun after a stop stages
and publishes the same tables again.

``append_listings_batch`` adds a batch to a keyed table: the batch is refused as a whole
when a key is NULL, repeats inside the batch, or already exists in the table.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel import schemas
from kestrel.operators.constraints import assert_no_rows, fk_violations, pk_violations
from kestrel.session import run_concurrently
from kestrel.sources.csv import read_csv, read_raw
from kestrel.sources.tables import Staged, publish, publish_together, read_staged, read_table, stage, table_exists

COMMERCE_ORDER = ["shop_customers", "shop_orders", "shop_items"]


def conform(df: DataFrame, spec: schemas.TableSpec, mapping: Mapping[str, str] | None = None) -> DataFrame:
    """Select the table's columns in declared order, renamed by ``mapping`` (target -> source)
    and converted to their declared types; a value that does not convert becomes NULL here
    and is caught by ``unconvertible``."""
    mapping = mapping or {}
    return df.select(*[F.col(mapping.get(f.name, f.name)).try_cast(f.dataType).alias(f.name) for f in spec.schema.fields])


def unconvertible(df: DataFrame, spec: schemas.TableSpec, mapping: Mapping[str, str] | None = None) -> DataFrame:
    """Source rows with a non-NULL value that does not convert to its declared type, or text longer than declared."""
    mapping = mapping or {}
    bad = F.lit(False)
    for f in spec.schema.fields:
        src = F.col(mapping.get(f.name, f.name))
        bad = bad | (src.isNotNull() & src.try_cast(f.dataType).isNull())
        if f.name in spec.lengths:
            bad = bad | F.coalesce(F.char_length(src.cast("string")) > spec.lengths[f.name], F.lit(False))
    return df.filter(bad)


def check_keys(spec: schemas.TableSpec, df: DataFrame, parents: Mapping[str, DataFrame]) -> None:
    """Raise ``ConstraintViolation`` unless the primary key and every foreign key of ``spec`` hold."""
    if spec.primary_key:
        assert_no_rows(pk_violations(df.select(*spec.primary_key), list(spec.primary_key)), f"{spec.name}: primary key {spec.primary_key} violated")
    for fk in spec.foreign_keys:
        bad = fk_violations(df.select(fk.column), parents[fk.parent], fk.column, fk.parent_column)
        assert_no_rows(bad, f"{spec.name}.{fk.column}: values missing from {fk.parent}.{fk.parent_column}")


def load_table(
    df: DataFrame,
    spec: schemas.TableSpec,
    table_dir: str,
    parents: Mapping[str, DataFrame] | None = None,
    mapping: Mapping[str, str] | None = None,
) -> int:
    """Full refresh of one typed table: conform, check keys, stage, publish.

    ``parents`` supplies the tables its foreign keys point to. Returns rows written. On any
    failure the table keeps its earlier contents.
    """
    spark = df.sparkSession
    assert_no_rows(unconvertible(df, spec, mapping), f"{spec.name}: values that do not convert to the declared types")
    typed = conform(df, spec, mapping)
    check_keys(spec, typed, parents or {})
    staged = stage(typed, table_dir)
    publish(spark, staged)
    return staged.rows


def load_commerce(spark: SparkSession, csv_paths: Mapping[str, str], out_dir: str, multi_line: bool = False) -> DataFrame:
    """Load the shop CSVs into typed tables under ``out_dir``; returns (table_name, row_count).

    Both primary keys and both foreign keys are checked on the parsed extracts before
    anything is written (the checks read only key columns). The three tables are then
    staged -- a field that does not parse or is longer than declared fails here -- and only
    then published, all in one commit. ``multi_line`` allows line breaks inside quoted fields.
    """
    sources = {n: read_csv(spark, csv_paths[n], schemas.COMMERCE_TABLES[n].schema, multi_line=multi_line) for n in COMMERCE_ORDER}
    # several checks read the keys of a table with a primary key: parsed once, and kept on disk because they grow with the table
    keys = {
        name: sources[name].select(*spec.primary_key, *(fk.column for fk in spec.foreign_keys)).persist(StorageLevel.DISK_ONLY)
        for name, spec in schemas.COMMERCE_TABLES.items()
        if spec.primary_key
    }
    try:
        for name in COMMERCE_ORDER:
            check_keys(schemas.COMMERCE_TABLES[name], keys.get(name, sources[name]), keys)
    finally:
        for kept in keys.values():
            kept.unpersist()

    def stage_one(name: str):
        return lambda: stage(sources[name], f"{out_dir}/{name}")

    staged: dict[str, Staged] = dict(zip(COMMERCE_ORDER, run_concurrently(*[stage_one(n) for n in COMMERCE_ORDER])))
    for name in COMMERCE_ORDER:
        spec = schemas.COMMERCE_TABLES[name]
        assert_no_rows(unconvertible(read_staged(spark, staged[name], spec.schema), spec), f"{name}: text longer than declared")
    publish_together(spark, list(staged.values()))
    rows = [(name, staged[name].rows) for name in COMMERCE_ORDER]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def land_raw(
    spark: SparkSession, csv_path: str, out_dir: str, columns: list[str] | None = None, multi_line: bool = False
) -> str:
    """Land a CSV untouched as an all-text staging table; returns the table folder.

    Set ``multi_line`` when quoted values may hold line breaks (each file is then read by
    one task).
    """
    table_dir = f"{out_dir}/raw_listings"
    raw = read_raw(spark, csv_path, columns or schemas.RAW_LISTING_COLUMNS, multi_line=multi_line)
    publish(spark, stage(raw, table_dir))
    return table_dir


def append_batch(batch: DataFrame, table_dir: str, key: str) -> int:
    """Append ``batch`` to the keyed table at ``table_dir``; refuse it whole on any key problem.

    The collision check is a semi-join of the batch keys against the stored keys, so only
    keys move, never whole stored rows. Returns the number of rows appended.
    """
    spark = batch.sparkSession
    assert_no_rows(pk_violations(batch.select(key), [key]), f"batch keys on {key} are NULL or repeated")
    if table_exists(spark, table_dir):
        stored = read_table(spark, table_dir).select(key)
        assert_no_rows(batch.select(key).join(stored, key, "left_semi"), f"batch keys on {key} already stored")
    staged = stage(batch, table_dir)
    publish(spark, staged, append=True)
    return staged.rows


def append_table(
    df: DataFrame,
    spec: schemas.TableSpec,
    table_dir: str,
    parents: Mapping[str, DataFrame] | None = None,
    mapping: Mapping[str, str] | None = None,
) -> int:
    """Append a batch to a typed table with its keys in force.

    The batch is conformed to ``spec``, its foreign keys checked against ``parents``, and
    its primary key checked within the batch and against the stored keys; any violation
    refuses the whole batch and leaves the table as it was. Returns rows appended.
    """
    assert_no_rows(unconvertible(df, spec, mapping), f"{spec.name}: values that do not convert to the declared types")
    batch = conform(df, spec, mapping)
    for fk in spec.foreign_keys:
        bad = fk_violations(batch.select(fk.column), (parents or {})[fk.parent], fk.column, fk.parent_column)
        assert_no_rows(bad, f"{spec.name}.{fk.column}: values missing from {fk.parent}.{fk.parent_column}")
    if not spec.primary_key:
        staged = stage(batch, table_dir)
        publish(batch.sparkSession, staged, append=True)
        return staged.rows
    if len(spec.primary_key) != 1:
        raise ValueError("append_table supports single-column primary keys")
    return append_batch(batch, table_dir, spec.primary_key[0])


def split_by_parity(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """(even keys, odd keys) of an integral key column."""
    even = F.col(key) % 2 == 0
    return df.filter(even), df.filter(~even)

"""Loading shop extracts in which some rows are bad.

Every sound row is loaded and every other one is kept as it was read, with the reason, so that
it can be mended and loaded later. A row is bad if a field doesn't fit its column, if its key is
missing or taken by an earlier row, or if the row that it refers to isn't loaded: a bad
customer thus takes its orders with it, and those their lines.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel import schemas
from kestrel.jobs.loading import COMMERCE_ORDER, conform
from kestrel.session import new_work_dir
from kestrel.sources.csv import UNREADABLE, read_tolerant
from kestrel.sources.tables import Staged, publish_together, read_staged, stage

ROW = "row_uid"


def _fault(spec: schemas.TableSpec) -> Column:
    """What is wrong with a row by itself, or NULL."""
    unreadable, too_long = F.col(UNREADABLE).isNotNull(), F.lit(False)
    for f in spec.schema.fields:
        unreadable = unreadable | (F.col(f.name).isNotNull() & F.col(f.name).try_cast(f.dataType).isNull())
        if f.name in spec.lengths:
            too_long = too_long | F.coalesce(F.char_length(f.name) > spec.lengths[f.name], F.lit(False))
    no_key = F.lit(False)
    for k in spec.primary_key:
        no_key = no_key | F.col(k).isNull()
    return F.when(unreadable, "unreadable").when(too_long, "too_long").when(no_key, "bad_key")


def rejected_rows(landed: DataFrame, spec: schemas.TableSpec, parents: Mapping[str, DataFrame]) -> DataFrame:
    """``landed`` rows that can't be loaded, with their ``outcome``; landed rows have that of ``_fault`` in it.

    Of several rows with one key the first is taken. Rows meet these by number and not by key, so a
    key that many rows share is no burden to one task. ``parents`` holds the loaded rows of the
    tables that ``spec`` refers to, in which no key comes twice.
    """
    judged, found = landed, F.lit(True).alias("found")
    for fk in spec.foreign_keys:
        parent = parents[fk.parent].select(F.col(fk.parent_column).alias(fk.column), found)
        orphan = F.col("outcome").isNull() & F.col(fk.column).isNotNull() & F.col("found").isNull()
        judged = judged.join(parent, fk.column, "left").withColumn("outcome", F.when(orphan, "missing_parent").otherwise(F.col("outcome"))).drop("found")
    if spec.primary_key:
        first = landed.where("outcome IS NULL").groupBy(*spec.primary_key).agg(F.min(ROW).alias(ROW)).select(ROW, found)
        later = (F.col("outcome").isNull() | (F.col("outcome") == "missing_parent")) & F.col("found").isNull()
        # every key has a first row: these are never sent whole to every executor
        judged = judged.join(first.hint("merge"), ROW, "left").withColumn("outcome", F.when(later, "bad_key").otherwise(F.col("outcome")))
    return judged.where("outcome IS NOT NULL").select(ROW, *(c for c in landed.columns if c not in (ROW, "outcome")), "outcome")


def load_sound_rows(spark: SparkSession, csv_paths: Mapping[str, str], out_dir: str, multi_line: bool = False) -> DataFrame:
    """Load the sound rows of the shop CSVs, keep the others, and return ``(table_name, key_value, outcome)`` for those.

    Written under ``out_dir``: the three typed tables, and beside each one ``<table>_rejects`` with the rejected
    rows' text and outcome. All six replace earlier ones together, once as many rows are loaded
    or rejected as were read; until then earlier tables stay, and a rerun writes the same.
    ``multi_line`` allows line breaks inside quoted fields.
    """
    work = new_work_dir(spark, "landed")
    loaded: dict[str, DataFrame] = {}
    staged: list[Staged] = []
    reports = []
    for name in COMMERCE_ORDER:
        spec = schemas.COMMERCE_TABLES[name]
        # written once, so that row numbers stay with their rows
        raw = read_tolerant(spark, csv_paths[name], spec.schema.fieldNames(), multi_line=multi_line)
        read = stage(raw.withColumns({ROW: F.monotonically_increasing_id(), "outcome": _fault(spec)}), f"{work}/{name}")
        landed = read_staged(spark, read)
        rejects = stage(rejected_rows(landed, spec, loaded), f"{out_dir}/{name}_rejects")
        rejected = read_staged(spark, rejects)
        sound = stage(conform(landed.where("outcome IS NULL").join(rejected.select(ROW), ROW, "left_anti"), spec), f"{out_dir}/{name}")
        if sound.rows + rejects.rows != read.rows:
            raise RuntimeError(f"{name}: {read.rows} rows read, but {sound.rows} loaded and {rejects.rows} rejected")
        loaded[name] = read_staged(spark, sound, spec.schema)
        staged += [sound, rejects]
        key = spec.primary_key[0] if name == "shop_customers" else "order_id"
        reports.append(rejected.select(F.lit(name).alias("table_name"), F.col(key).alias("key_value"), "outcome"))
    publish_together(spark, staged)
    return reports[0].unionByName(reports[1]).unionByName(reports[2])

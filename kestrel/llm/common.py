"""Reading text tables, passing columns through Python in small slices, and staged tables."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kestrel.session import new_work_dir

#: rows turned into Python objects at a time; bounds memory when texts are long
SLICE_ROWS = 256
#: ideographs, kana and Hangul syllables, of which one says about as much as three letters
WIDE = re.compile(r"[\u2e80-\ud7ff]")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def staged(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared work folder and read it back.

    This cuts lineage: later steps, and retries after a lost executor, start from the files.
    """
    spark = df.sparkSession
    path = f"{new_work_dir(spark, job)}/table"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def map_slices(df: DataFrame, make: Callable[[], Callable[..., Iterable]], schema: StructType) -> DataFrame:
    """Apply a function of column lists to every partition, ``SLICE_ROWS`` rows at a time.

    ``make`` is called once per task and returns the function, which gets one Python list per
    input column and returns one list per output column (any number of rows).
    """

    def run(batches):
        arrow = to_arrow_schema(schema)
        apply = make()
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                columns = apply(*(c.to_pylist() for c in part.columns))
                yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(columns, arrow.types)], schema=arrow)

    return df.mapInArrow(run, schema)


def lower_ascii(text):
    """``text`` (a column) with A-Z in lower case and every other character as it was."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

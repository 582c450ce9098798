"""CSV extracts in and out.

Typed loads read with an explicit schema and ``FAILFAST``: the first field that does not
parse as its declared type fails the job instead of silently becoming NULL. Raw landings
read every column as text. Quotes follow RFC 4180 (a quote inside a quoted field is
doubled); an empty unquoted field is NULL and a quoted empty field ``""`` is the empty
string, so the two stay distinguishable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

_COMMON = {"header": "true", "sep": ",", "quote": '"', "escape": '"', "encoding": "UTF-8"}

# The parser reports an empty unquoted field as the null marker and a quoted "" as the empty
# string; with the default marker (also the empty string) both would become NULL. A NUL
# character never occurs in these extracts, so it keeps the two apart.
_READ_NULL_MARKER = "\u0000"

#: column of ``read_tolerant`` with the text of rows that don't have the right number of fields
UNREADABLE = "unreadable"


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: T.StructType,
    sep: str = ",",
    encoding: str = "UTF-8",
    header: bool = True,
    timestamp_format: str = TIMESTAMP_FORMAT,
    multi_line: bool = False,
    quote: str = '"',
) -> DataFrame:
    """Typed read of a CSV: columns by position under ``schema``, failing on bad fields.

    ``multi_line`` allows line breaks inside quoted fields; it stops Spark from splitting a
    file across tasks, so it is off unless the data needs it. ``quote=""`` treats quote
    characters as data.
    """
    quoting = {"quote": quote, "escape": quote} if quote else {"quote": "\u0000", "escape": "\u0000"}
    return (
        spark.read.options(**{**_COMMON, **quoting, "sep": sep, "encoding": encoding, "header": str(header).lower()})
        .option("mode", "FAILFAST")
        .option("nullValue", _READ_NULL_MARKER)
        .option("enforceSchema", "true")
        .option("timestampNTZFormat", timestamp_format)
        .option("timestampFormat", timestamp_format)
        .option("multiLine", str(multi_line).lower())
        .option("lineSep", "\n")
        .schema(schema)
        .csv(path)
    )


def read_raw(
    spark: SparkSession,
    path: str | list[str],
    columns: list[str] | None = None,
    sep: str = ",",
    encoding: str = "UTF-8",
    multi_line: bool = False,
) -> DataFrame:
    """Land a CSV untouched: every column as text, no type inference, values kept verbatim.

    Column names come from ``columns`` when given (in file order), else from the header.
    """
    reader = (
        spark.read.options(**{**_COMMON, "sep": sep, "encoding": encoding})
        .option("inferSchema", "false")
        .option("nullValue", _READ_NULL_MARKER)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("multiLine", str(multi_line).lower())
        .option("mode", "FAILFAST")
    )
    if columns is not None:
        reader = reader.schema(T.StructType([T.StructField(c, T.StringType()) for c in columns]))
    return reader.csv(path)


def read_tolerant(
    spark: SparkSession, path: str | list[str], columns: list[str], sep: str = ",", encoding: str = "UTF-8", multi_line: bool = False
) -> DataFrame:
    """Every row of a CSV as text, those with too few or too many fields included.

    The line of such a row is kept in a further column, ``unreadable``, which is NULL for all others.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in [*columns, UNREADABLE]])
    return (
        spark.read.options(**{**_COMMON, "sep": sep, "encoding": encoding})
        .option("nullValue", _READ_NULL_MARKER)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("enforceSchema", "true")
        .option("multiLine", str(multi_line).lower())
        .option("lineSep", "\n")
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", UNREADABLE)
        .schema(schema)
        .csv(path)
    )


def write_csv(df: DataFrame, path: str, timestamp_format: str = TIMESTAMP_FORMAT) -> None:
    """Write a header CSV that ``read_csv`` / ``read_raw`` read back value for value."""
    (
        df.write.options(**_COMMON)
        .option("quoteAll", "false")
        .option("escapeQuotes", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("timestampNTZFormat", timestamp_format)
        .option("timestampFormat", timestamp_format)
        .option("lineSep", "\n")
        .mode("errorifexists")
        .csv(path)
    )

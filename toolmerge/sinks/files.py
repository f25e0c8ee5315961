"""Parquet and CSV output with exact round trips.

Writes fail when the target exists unless the caller asks otherwise.  CSV is
header-less; its options are chosen so that NULL, ``""``, surrounding spaces,
commas, quotes, newlines and timestamps survive a write and a read with the
same options.  NULL is written as ``\\N``; a text that reads so itself gets one
more backslash, which reading takes off again.  Nested columns are made
CSV-safe first: a picture is written as its origin, other structs, arrays and
maps as JSON text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: CSV options shared by the writer and the reader.
CSV_OPTIONS = {
    "header": "false",
    "nullValue": "\\N",
    "quote": '"',
    "escape": '"',
    "quoteAll": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "multiLine": "true",
    "lineSep": "\n",
    "encoding": "UTF-8",
}


def write_parquet(df: DataFrame, uri: str, mode: str = "errorifexists", by_producer: bool = False) -> None:
    """Store ``df`` as Parquet at ``uri`` (any Hadoop URI).

    ``by_producer`` writes one subfolder per ``producer`` value, so readers
    filtering on the producer skip the other folders.
    """
    writer = df.write.mode(mode)
    if by_producer:
        writer = writer.partitionBy("producer")
    writer.parquet(uri)


def read_parquet(spark: SparkSession, uri: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a Parquet folder written by :func:`write_parquet`."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(uri)
    return df.select(*schema.fieldNames()) if schema is not None else df


def csv_safe(df: DataFrame) -> DataFrame:
    """Columns CSV can hold: a picture struct becomes its origin, other nested values JSON."""
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.StructType) and "origin" in field.dataType.fieldNames():
            c = c.getField("origin")
        elif isinstance(field.dataType, (T.StructType, T.ArrayType, T.MapType)):
            c = F.to_json(c)
        elif isinstance(field.dataType, T.BinaryType):
            c = F.base64(c)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def csv_schema(schema: T.StructType) -> T.StructType:
    """The schema :func:`csv_safe` produces from ``schema``."""
    fields = []
    for f in schema.fields:
        if isinstance(f.dataType, (T.StructType, T.ArrayType, T.MapType, T.BinaryType)):
            fields.append(T.StructField(f.name, T.StringType()))
        else:
            fields.append(f)
    return T.StructType(fields)


def _texts(df: DataFrame, pattern: str, replacement: str) -> DataFrame:
    """Apply one replacement to every text column."""
    texts = {
        f.name: F.regexp_replace(F.col(f.name), pattern, replacement)
        for f in df.schema.fields
        if isinstance(f.dataType, T.StringType)
    }
    return df.select(*[texts[c].alias(c) if c in texts else F.col(c) for c in df.columns])


def write_csv(df: DataFrame, uri: str, mode: str = "errorifexists") -> None:
    """Write header-less CSV part files at ``uri``; fails if it exists by default."""
    _texts(csv_safe(df), r"\A(\\+N)\z", r"\\$1").write.mode(mode).options(**CSV_OPTIONS).csv(uri)


def read_csv(spark: SparkSession, uri: str, schema: T.StructType) -> DataFrame:
    """Read CSV written by :func:`write_csv` with the given (CSV-safe) schema."""
    written = spark.read.schema(schema).options(**CSV_OPTIONS).option("mode", "FAILFAST").csv(uri)
    return _texts(written, r"\A\\(\\+N)\z", "$1")

"""Readers for the retail CSV files as they land in an upload folder.

A landing folder holds, per batch folder, ``stores_data_set.csv`` (Store,
Type, Size), ``Features_data_set.csv`` (Store, Date, nine measures,
IsHoliday) and ``sales_data_set_NNN.csv`` (Store, Dept, Date, Weekly_Sales,
IsHoliday). Each file has a header line; missing values are written ``NA``,
booleans ``TRUE``/``FALSE`` and dates day first.

The declared readers take lines from Spark's CSV source, which splits large
files and skips each file's header, and cut them at every separator. Fields bind
to the declared columns by position and are parsed by the rules of
:mod:`storepulse.functions.fields`: a damaged field becomes NULL without
dropping its row. Streams read landed files the same way.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storepulse.functions.fields import parse_field

NULL_TOKEN = "NA"

# File-name patterns of the three kinds of landed file.
STORES_FILES = "*stores_data_set.csv"
FEATURES_FILES = "*Features_data_set.csv"
SALES_FILES = "*sales_data_set_*.csv"

# Declared column order and types of each kind, as written in the file headers.
STORES_COLUMNS = [("Store", "int"), ("Type", "string"), ("Size", "int")]
FEATURES_COLUMNS = [
    ("Store", "int"),
    ("Date", "date"),
    ("Temperature", "double"),
    ("Fuel_Price", "double"),
    ("MarkDown1", "double"),
    ("MarkDown2", "double"),
    ("MarkDown3", "double"),
    ("MarkDown4", "double"),
    ("MarkDown5", "double"),
    ("CPI", "double"),
    ("Unemployment", "double"),
    ("IsHoliday", "boolean"),
]
SALES_COLUMNS = [
    ("Store", "int"),
    ("Dept", "int"),
    ("Date", "date"),
    ("Weekly_Sales", "double"),
    ("IsHoliday", "boolean"),
]

KINDS = {
    "stores": (STORES_FILES, STORES_COLUMNS),
    "features": (FEATURES_FILES, FEATURES_COLUMNS),
    "sales": (SALES_FILES, SALES_COLUMNS),
}

# No landed file holds this character, so a line read with it as separator is one field.
WHOLE_LINE = "\u0001"


def _reader(spark: SparkSession, pattern: str, header: bool = True, sep: str = ","):
    return (
        spark.read.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", pattern)
        .option("header", str(header).lower())
        .option("sep", sep)
        .option("quote", "")  # fields are split at every separator
    )


def typed_fields(fields: Column, columns: list[tuple[str, str]], null_value: str | None = NULL_TOKEN) -> list[Column]:
    """The declared ``columns`` of a line cut into ``fields``."""
    return [parse_field(F.get(fields, F.lit(i)), type_name, null_value).alias(name) for i, (name, type_name) in enumerate(columns)]


def read_csv_declared(
    spark: SparkSession,
    path: str,
    columns: list[tuple[str, str]],
    pattern: str = "*.csv",
    null_value: str | None = NULL_TOKEN,
    header: bool = True,
    sep: str = ",",
) -> DataFrame:
    """Read CSV files under ``path`` whose names match ``pattern`` with a
    declared schema bound by position, whatever the header says.

    Blank lines give no row; missing trailing fields are NULL and extra
    fields are ignored; a field that is empty, the null token, or does not
    parse as its type is NULL and the row is kept. Date columns are parsed
    day first (``dd/MM/yyyy``), NULL otherwise.
    """
    lines = _reader(spark, pattern, header, WHOLE_LINE).schema("line string").csv(path)
    fields = F.split("line", re.escape(sep), -1)
    return lines.select(*typed_fields(fields, columns, null_value))


def read_csv_inferred(
    spark: SparkSession, path: str, pattern: str = "*.csv", header: bool = True, sep: str = ","
) -> DataFrame:
    """Read CSV files with their header and Spark-inferred column types, as a
    first look at an unknown file. Inference scans the data once."""
    return _reader(spark, pattern, header, sep).option("inferSchema", "true").csv(path)


def load_stores(spark: SparkSession, path: str) -> DataFrame:
    """Every landed stores file with inferred types, keeping every column.

    A column is INT when every non-empty field of it, across all files, is a
    32-bit integer, and text otherwise; no null token is set, so ``NA`` is
    text. Spark's inference settles the types; a column it would read as any
    other type is re-read as text so its values stay exactly as written.
    """
    inferred = read_csv_inferred(spark, path, STORES_FILES)
    names = [f.name.lstrip("﻿") for f in inferred.schema.fields]
    types = [
        T.IntegerType() if isinstance(f.dataType, T.IntegerType) else T.StringType()
        for f in inferred.schema.fields
    ]
    schema = T.StructType([T.StructField(n, t, True) for n, t in zip(names, types)])
    return _reader(spark, STORES_FILES).option("mode", "PERMISSIVE").schema(schema).csv(path)


def load_stores_declared(spark: SparkSession, path: str) -> DataFrame:
    """Every landed stores file with the declared schema Store int, Type
    string, Size int; ``NA`` and unparsable fields are NULL."""
    return read_csv_declared(spark, path, STORES_COLUMNS, STORES_FILES)


def load_features(spark: SparkSession, path: str) -> DataFrame:
    """Every landed Features file with its declared 12-column schema."""
    return read_csv_declared(spark, path, FEATURES_COLUMNS, FEATURES_FILES)


def load_sales(spark: SparkSession, path: str) -> DataFrame:
    """Every landed sales file with its declared five-column schema."""
    return read_csv_declared(spark, path, SALES_COLUMNS, SALES_FILES)


def read_landed_lines(spark: SparkSession, path: str, pattern: str = "*.csv") -> DataFrame:
    """The physical lines of landed files as (file_name, line_no, line).

    Each file is read whole and split into numbered lines on the executors;
    a landed file is bounded in size, so a file is a natural unit of work.
    The newline is removed; a carriage return before it is kept, as it is
    part of the line's text.
    """
    files = (
        spark.read.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", pattern)
        .text(path, wholetext=True)
        .select(F.col("_metadata.file_path").alias("file_name"), F.col("value"))
    )
    # A final newline ends the last line rather than starting an empty one.
    body = F.regexp_replace(F.col("value"), r"\n$", "")
    return files.select("file_name", F.posexplode(F.split(body, "\n")).alias("pos", "line")).select(
        "file_name", (F.col("pos") + 1).cast("long").alias("line_no"), "line"
    )

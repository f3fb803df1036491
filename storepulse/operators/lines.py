"""Line-level checks of landed CSV files.

These operators take the physical lines of landed files as a frame of
(file_name, line_no, line) and judge each data line against its file's
declared schema, entirely with built-in column expressions: split on commas,
then check each field with a pattern or a safe cast.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions.fields import parses_as
from storepulse.sources.landed import FEATURES_COLUMNS, NULL_TOKEN, SALES_COLUMNS, STORES_COLUMNS, typed_fields

KIND_COLUMNS = {
    "stores": STORES_COLUMNS,
    "features": FEATURES_COLUMNS,
    "sales": SALES_COLUMNS,
}


def file_kind(file_name: Column) -> Column:
    """'stores', 'features' or 'sales' from a landed file's name; NULL for
    any other file."""
    base = F.regexp_extract(file_name, r"([^/]*)$", 1)
    return (
        F.when(base.endswith("stores_data_set.csv"), F.lit("stores"))
        .when(base.endswith("Features_data_set.csv"), F.lit("features"))
        .when(base.contains("sales_data_set_"), F.lit("sales"))
    )


def data_lines(lines: DataFrame) -> DataFrame:
    """Data lines of the known kinds: all but line 1 of each file, with the
    trailing carriage return removed and the file kind attached."""
    return (
        lines.where(F.col("line_no") > 1)
        .withColumn("kind", file_kind(F.col("file_name")))
        .where(F.col("kind").isNotNull())
        .withColumn("text", F.regexp_replace(F.col("line"), "\r$", ""))
    )


def _field(i: int) -> Column:
    return F.get(F.col("fields"), i)


def _kind_checks(kind: str) -> tuple[int, Column]:
    cols = KIND_COLUMNS[kind]
    bad = [
        _field(i).isNotNull() & (_field(i) != F.lit(NULL_TOKEN)) & ~F.coalesce(parses_as(_field(i), t), F.lit(False))
        for i, (_, t) in enumerate(cols)
        if t != "string"
    ]
    return len(cols), reduce(lambda a, b: a | b, bad)


def damage(kind: str) -> Column:
    """Why a line with columns ``text`` and ``fields`` cannot be loaded cleanly as
    ``kind``, NULL if it can: 'blank' (empty line), 'field_count' (comma-split
    field count differs from the declared schema) or 'bad_value' (a field other
    than NA that does not parse as its declared type)."""
    width, bad = _kind_checks(kind)
    return F.when(F.col("text") == "", F.lit("blank")).when(F.size("fields") != width, F.lit("field_count")).when(bad, F.lit("bad_value"))


def judged_lines(lines: DataFrame) -> DataFrame:
    """Every data line with its ``fields`` and the ``reason`` why it cannot be
    loaded cleanly (see :func:`damage`), NULL if it can."""
    d = data_lines(lines).withColumn("fields", F.split(F.col("text"), ",", -1))
    reason: Column = F.lit(None).cast("string")
    for kind in KIND_COLUMNS:
        reason = F.when(F.col("kind") == kind, damage(kind)).otherwise(reason)
    return d.withColumn("reason", reason)


def line_quarantine(lines: DataFrame) -> DataFrame:
    """One row per data line that cannot be loaded cleanly, with the reason; see
    :func:`judged_lines`."""
    return judged_lines(lines).select("file_name", "line_no", "reason").where(F.col("reason").isNotNull())


def typed_rows(judged: DataFrame, kind: str) -> DataFrame:
    """The clean lines of one kind of file under its declared columns, with their
    file_name and line_no. NA and empty text are NULL."""
    clean = judged.where((F.col("kind") == kind) & F.col("reason").isNull())
    return clean.select("file_name", "line_no", *typed_fields(F.col("fields"), KIND_COLUMNS[kind]))


def type_audit(lines: DataFrame) -> DataFrame:
    """Per file kind and declared column: data lines of that kind (blank
    lines excluded), fields that are missing, empty or NA, and other fields
    that do not parse as the declared type (text never fails).

    All counts come from one aggregation over the lines, so the lines are
    read once whatever the number of kinds and columns.
    """
    d = data_lines(lines).where(F.col("text") != "").withColumn("fields", F.split(F.col("text"), ",", -1))
    aggs: list[Column] = []
    rows: list[Column] = []
    for kind, cols in KIND_COLUMNS.items():
        is_kind = F.col("kind") == kind
        aggs.append(F.count_if(is_kind).alias(f"{kind}__rows"))
        for i, (name, type_name) in enumerate(cols):
            f = _field(i)
            missing = f.isNull() | (f == "") | (f == F.lit(NULL_TOKEN))
            bad = ~missing & ~F.coalesce(parses_as(f, type_name), F.lit(False))
            aggs.append(F.count_if(is_kind & missing).alias(f"{kind}__{name}__null"))
            aggs.append(F.count_if(is_kind & bad).alias(f"{kind}__{name}__bad"))
            rows.append(
                F.struct(
                    F.lit(kind).alias("file_kind"),
                    F.lit(name).alias("column_name"),
                    F.col(f"{kind}__rows").alias("n_rows"),
                    F.col(f"{kind}__{name}__null").alias("n_null"),
                    F.col(f"{kind}__{name}__bad").alias("n_unparsable"),
                )
            )
    return d.agg(*aggs).select(F.inline(F.array(*rows)))


INTENDED_NAMES = {"int": "integer"}


def _intended_type(column: Column) -> Column:
    """The declared type of a column of any landed file, by its name."""
    declared = {name: INTENDED_NAMES.get(t, t) for columns in KIND_COLUMNS.values() for name, t in columns}
    names = F.create_map(*[F.lit(x) for pair in declared.items() for x in pair])
    return F.coalesce(F.try_element_at(names, column), F.lit("double"))


def inferred_types(lines: DataFrame) -> DataFrame:
    """Per file and column the narrowest type that every field fits, beside the
    declared one: file_name, column_name, inferred_type, intended_type, matches.

    A file's first line names its columns; the fields of its other lines bind to
    them by position. Each field says which types it fits, and one aggregation
    keeps what all fields have in common, so files of any size and lines in any
    order give the same answer. ``NA`` is text, as it is to a reader without a
    null token.
    """
    is_header = F.col("line_no") == 1
    text = F.regexp_replace("line", "\r+$", "")
    text = F.when(is_header, F.regexp_replace(text, "^﻿", "")).otherwise(text)
    fields = lines.select("file_name", is_header.alias("is_header"), F.posexplode(F.split(text, ",", -1)).alias("at", "field"))
    is_value = ~F.col("is_header") & (F.col("field") != "")

    def all_fit(type_name: str) -> Column:
        return F.coalesce(F.bool_and(F.when(is_value, F.coalesce(parses_as(F.col("field"), type_name), F.lit(False)))), F.lit(False))

    columns = fields.groupBy("file_name", "at").agg(
        F.max(F.when(F.col("is_header"), F.col("field"))).alias("column_name"),
        F.when(all_fit("int"), "integer").when(all_fit("double"), "double").when(all_fit("boolean"), "boolean").otherwise("string").alias("inferred_type"),
    )
    named = columns.where(F.col("column_name").isNotNull()).withColumn("intended_type", _intended_type(F.col("column_name")))
    return named.select("file_name", "column_name", "inferred_type", "intended_type", (F.col("inferred_type") == F.col("intended_type")).alias("matches"))

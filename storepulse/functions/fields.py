"""Fields of landed text files: what parses as which type.

Readers, streams, audits and quarantines all judge a field by these rules, so a
value that one of them refuses is refused by all.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from storepulse.functions.dates import parse_day_first

INT_SHAPE = r"^[+-]?[0-9]+$"
DOUBLE_SHAPE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parses_as(field: Column, type_name: str) -> Column:
    """True when a present field parses as ``type_name``: integers within 32
    bits, plain decimal or NaN doubles, TRUE/FALSE in any case, strict day-first
    dates; text always parses."""
    if type_name == "int":
        return field.rlike(INT_SHAPE) & field.try_cast("int").isNotNull()
    if type_name == "double":
        return field.rlike(DOUBLE_SHAPE) | (field == F.lit("NaN"))
    if type_name == "boolean":
        return F.lower(field).isin("true", "false")
    if type_name == "date":
        return parse_day_first(field).isNotNull()
    return F.lit(True)


def parse_field(field: Column, type_name: str, null_value: str | None) -> Column:
    """The field as ``type_name``; NULL if it is missing, empty, ``null_value``
    or does not parse."""
    present = field if null_value is None else F.nullif(field, F.lit(null_value))
    present = F.nullif(present, F.lit(""))
    if type_name == "string":
        return present
    if type_name == "date":
        return parse_day_first(present)
    return F.when(parses_as(present, type_name), present.try_cast(type_name))

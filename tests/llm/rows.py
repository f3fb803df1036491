"""Small document tables for the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, score string, found string, leaks string"


def docs_of(spark: SparkSession, texts: dict[int | None, str | None] | list[tuple]) -> DataFrame:
    """Documents with extra columns, some named like those the operators add."""
    pairs = texts.items() if isinstance(texts, dict) else texts
    return spark.createDataFrame([(i, t, None, "s", "f", "l") for i, t in pairs], SCHEMA)


ODD = [(1, None), (2, ""), (3, "  \n\t "), (4, "One, two; three."), (4, "One, two; three."), (None, "no id here"), (5, "x" * 50_000), (6, "a b c d e f g\n" * 3000)]

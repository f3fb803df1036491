"""Exact duplicates by progressive refinement.

Texts are grouped by length, then by a hash of their first characters, then by
a hash of the whole text; each step looks only at texts whose group of the step
before held more than one. Groups travel between steps as bit tables of fixed
size, so no text is ever shuffled, and a group's size never matters: counts are
summed before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.llm.shared import free_name, hash_filter, in_filter, lower_ascii

ADDED = ("keep_id", "group_size", "kept")


def _shared(keys: DataFrame) -> Column:
    """Bit table of the keys that occur more than once."""
    return hash_filter(keys.where(F.col("key").isNotNull()).groupBy("key").count().where("count > 1").select("key"))


def exact_duplicates(docs: DataFrame, prefix_chars: int = 64) -> DataFrame:
    """Every row of ``docs`` without its text, with ``keep_id`` (the largest
    doc_id among equal texts), ``group_size`` and ``kept``.

    Texts are equal when identical after lower-casing A-Z; a null text counts
    as empty. Rows that repeat a doc_id count one by one and share its fate; a
    null doc_id stays only if no equal text has an id. Other columns pass
    through, except those named like the three added ones.
    """
    text = lower_ascii(F.coalesce(F.col("text"), F.lit("")))
    length = F.xxhash64(F.octet_length(F.coalesce(F.col("text"), F.lit(""))))
    start = F.xxhash64(length, lower_ascii(F.substring(F.coalesce(F.col("text"), F.lit("")), 1, prefix_chars)))
    same_length = in_filter(_shared(docs.select(length.alias("key"))), length)
    same_start = in_filter(_shared(docs.select(F.when(same_length, start).alias("key"))), start)
    # A text that is alone so far gets a key of its own, which also keeps such rows apart in the join.
    alone = F.concat(F.lit("alone-"), F.monotonically_increasing_id().cast("string"))
    key = free_name(docs, "key")
    rest = [c for c in docs.columns if c.lower() not in {"text", *ADDED}]
    keyed = docs.select(*rest, F.when(same_length & same_start, F.sha2(text, 256)).otherwise(alone).alias(key))
    groups = (
        keyed.where(~F.col(key).startswith("alone-"))
        .groupBy(key)
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    )
    return keyed.join(groups, key, "left").select(
        *rest,
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce("keep_id", "doc_id").eqNullSafe(F.col("doc_id")).alias("kept"),
    )

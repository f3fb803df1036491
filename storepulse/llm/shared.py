"""Small helpers shared by the text operators."""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.storage import shared_root

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def lower_ascii(text: Column) -> Column:
    """The text with A-Z lower-cased and every other character as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def new_folder(spark: SparkSession, name: str) -> str:
    """The path of a fresh folder under the shared checkpoint folder."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex}"


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or the next longer one that is no column of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def id_sample(df: DataFrame, n: int) -> DataFrame:
    """At most ``n`` rows: those whose doc_id hashes are smallest. Only hashes
    are sorted, never texts."""
    h = F.xxhash64("doc_id")
    last = df.select(h.alias("h")).orderBy("h").limit(n).agg(F.max("h")).first()[0]
    return df.where(h <= last).limit(n) if last is not None else df.limit(0)


def cut_lineage(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """The frame written to the shared folder and read back, so that later
    jobs, and tasks of lost executors, start from the files. Shuffle files of
    the write are removed when it ends, since nothing reads them again."""
    spark, path = df.sparkSession, new_folder(df.sparkSession, name)
    before = spark.conf.get(FREE_SHUFFLES)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path, compression=compression)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def hash_filter(hashes: DataFrame, log2_bits: int = 22) -> Column:
    """A set of 64-bit hashes as a bit table of fixed size, for ``in_filter``.

    ``hashes`` has one bigint column. The table is a one-row subquery of
    2**(log2_bits - 6) longs whatever the input's size: lookups never miss a
    hash that was put in, and may report one that was not.
    """
    spark, words = hashes.sparkSession, 1 << (log2_bits - 6)
    h = F.col(hashes.columns[0])
    bits = hashes.where(h.isNotNull()).select(
        F.shiftrightunsigned(h, 64 - log2_bits + 6).alias("word"),
        F.expr(f"shiftleft(1L, cast(shiftrightunsigned({hashes.columns[0]}, {64 - log2_bits}) & 63 as int))").alias("bit"),
    )
    empty = spark.range(0, words, 1, 1).select(F.col("id").alias("word"), F.lit(0).cast("long").alias("bit"))
    rows = bits.unionByName(empty).groupBy("word").agg(F.bit_or("bit").alias("bits"))
    ordered = F.sort_array(F.collect_list(F.struct("word", "bits")))
    return rows.agg(F.transform(ordered, lambda x: x["bits"]).alias("table")).scalar()


def in_filter(table: Column, h: Column, log2_bits: int = 22) -> Column:
    """Whether ``hash_filter``'s table may hold the hash ``h``."""
    word = F.get(table, F.shiftrightunsigned(h, 64 - log2_bits + 6).cast("int"))
    place = F.shiftrightunsigned(h, 64 - log2_bits).bitwiseAND(63).cast("int")
    return F.call_function("getbit", word, place) == 1


def hash_levels(hashes: DataFrame, log2_buckets: int = 21) -> Column:
    """How often 64-bit hashes occur, as a table of fixed size for ``level_of``.

    Hashes share buckets, so a count is never too low: level 0 means once at
    most, and four levels more mean twice as often.
    """
    spark, words = hashes.sparkSession, 1 << (log2_buckets - 3)
    bucket = F.shiftrightunsigned(hashes.columns[0], 64 - log2_buckets)
    counts = hashes.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n"))
    level = F.least(F.ceil(F.log2("n") * 4), F.lit(127)).cast("long")
    place = F.get(F.array(*[F.lit(1 << 8 * i) for i in range(8)]), F.col("bucket").bitwiseAND(7).cast("int"))
    packed = counts.select(F.shiftrightunsigned("bucket", 3).alias("word"), (level * place).alias("levels"))
    empty = spark.range(0, words, 1, 1).select(F.col("id").alias("word"), F.lit(0).cast("long").alias("levels"))
    rows = packed.unionByName(empty).groupBy("word").agg(F.sum("levels").alias("levels"))
    ordered = F.sort_array(F.collect_list(F.struct("word", "levels")))
    # One byte for each bucket, so that a lookup is a single step.
    levels = F.transform(ordered, lambda x: F.array(*[F.shiftrightunsigned(x["levels"], 8 * i).bitwiseAND(127).cast("tinyint") for i in range(8)]))
    return rows.agg(F.flatten(levels).alias("table")).scalar()


def level_of(table: Column, h: Column, log2_buckets: int = 21) -> Column:
    """The level of the hash ``h`` in ``hash_levels``'s table, as a bigint."""
    return F.get(table, F.shiftrightunsigned(h, 64 - log2_buckets).cast("int")).cast("long")

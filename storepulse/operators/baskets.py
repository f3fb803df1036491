"""Items that are bought together more often than by chance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.storage import materialize

BLOCK = 500  # items of one basket that meet in one place
PAIRS_AT_ONCE = 1_000_000  # pairs that a task forms, which bounds the counts it holds


def _pairs(items: DataFrame) -> DataFrame:
    """``item_a`` < ``item_b`` for all pairs of each basket, from distinct
    ``basket``, ``item``.

    A basket of k items has k * k / 2 pairs. Its items are dealt into blocks, and
    each two blocks meet under a key of their own, so that even one huge basket is
    spread over many tasks and each holds a bounded part of it. There are as many
    tasks as the pairs need.
    """
    spark = items.sparkSession
    sizes = items.groupBy("basket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    block = F.pmod(F.xxhash64("item"), F.col("blocks")).cast("int")
    sized = items.join(sizes, "basket").withColumn("blocks", blocks)
    dealt = materialize(spark, sized.select("basket", "item", "size", "blocks", block.alias("block")))
    n_pairs = dealt.agg(F.sum(F.col("size") - 1)).first()[0] or 0
    tasks = max(spark.sparkContext.defaultParallelism, n_pairs // 2 // PAIRS_AT_ONCE + 1)

    def meeting(first: Column, last: Column) -> Column:
        return F.explode(F.sequence(first, last))

    left = dealt.select("basket", F.col("item").alias("left"), F.col("block").alias("one"), meeting(F.col("block"), F.col("blocks") - 1).alias("two"))
    right = dealt.select("basket", F.col("item").alias("right"), F.col("block").alias("two"), meeting(F.lit(0), F.col("block")).alias("one"))
    key = ["basket", "one", "two"]
    once = (F.col("one") < F.col("two")) | (F.col("left") < F.col("right"))
    met = left.repartition(tasks, *key).join(right.repartition(tasks, *key).hint("merge"), key).where(once)
    return met.select(F.least("left", "right").alias("item_a"), F.greatest("left", "right").alias("item_b"))


def frequent_pairs(rows: DataFrame, basket: str, item: str, min_baskets: int = 2) -> DataFrame:
    """Pairs of items that share at least ``min_baskets`` baskets: ``item_a`` <
    ``item_b``, ``n_baskets`` with both, ``confidence_ab`` and ``confidence_ba``,
    the share of one item's baskets that hold the other, and ``lift``, how many
    times more baskets hold both than if the items had nothing to do with each other.

    An item counts once per basket; rows without a basket or an item don't count.
    Items in fewer baskets are dropped before any pair is formed, since a pair is
    never more frequent than its items.
    """
    items = materialize(rows.sparkSession, rows.select(F.col(basket).alias("basket"), F.col(item).alias("item")).dropna().distinct())
    support = materialize(rows.sparkSession, items.groupBy("item").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_baskets))
    baskets = items.agg(F.count_distinct("basket")).scalar()
    counts = _pairs(items.join(support.select("item"), "item")).groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("n_baskets"))
    of_a, of_b = (support.select(F.col("item").alias(f"item_{x}"), F.col("n").alias(f"n_{x}")) for x in "ab")
    return (
        counts.where(F.col("n_baskets") >= min_baskets).join(of_a, "item_a").join(of_b, "item_b")
        .select(
            "item_a", "item_b", "n_baskets",
            (F.col("n_baskets") / F.col("n_a")).alias("confidence_ab"),
            (F.col("n_baskets") / F.col("n_b")).alias("confidence_ba"),
            (F.col("n_baskets").cast("double") * baskets / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift"),
        )
    )

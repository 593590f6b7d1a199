"""Which items occur together in baskets, however large single baskets are."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.skew import splittable

# Most items that one row pairs with each other; larger baskets are dealt into blocks.
BLOCK_ITEMS = 256


def basket_blocks(baskets: DataFrame, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """Rows ``(left, right, same)``: arrays of items of one basket that are to be paired.

    ``baskets`` holds distinct rows ``(basket, item)``, where ``item`` may be a
    struct. A basket of up to ``block_items`` items is one row whose ``left``
    is paired with itself (``same``). The items of a larger one are dealt into
    blocks by their hash, and each two blocks become a row of their own, so
    that its pairs are made by many tasks.
    """
    sizes = baskets.groupBy("basket").agg(F.ceil(F.count(F.lit(1)) / block_items).alias("blocks"))
    large = splittable(sizes.where("blocks > 1"), "basket")
    dealt = (baskets.join(large, "basket", "left")
             .select("basket", "item", F.coalesce("blocks", F.lit(1)).alias("blocks"))
             .withColumn("block", F.pmod(F.xxhash64("item"), "blocks"))
             .select("basket", "item", "block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("other")))
    sides = dealt.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    side = lambda block: F.collect_list(F.when(F.col("block") == F.col(block), F.col("item")))
    return (sides.groupBy("basket", "low", "high").agg(side("low").alias("left"), side("high").alias("right"))
            .select("left", "right", (F.col("low") == F.col("high")).alias("same")))


def co_occurrences(baskets: DataFrame, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """``(a, b, together)`` for items a < b: the number of baskets that hold both.

    Pairs are counted partially in the tasks that make them, so only one row
    per pair and task is shuffled.
    """
    blocks = basket_blocks(baskets, block_items)
    pairs = (blocks.select(F.explode("left").alias("x"), "right", "same")
             .select("x", F.explode("right").alias("y"), "same")
             .where(~F.col("same") | (F.col("x") < F.col("y"))))
    return (pairs.groupBy(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
            .agg(F.count(F.lit(1)).alias("together")))


def similar_items(baskets: DataFrame, k: int, least_together: int = 2) -> DataFrame:
    """Per item the ``k`` others that share most baskets with it, by Jaccard similarity.

    ``baskets`` holds distinct rows ``(basket, item)``. Returns item, rank,
    similar, together and similarity; ties go to the smaller item. Items in
    fewer than ``least_together`` baskets cannot reach that many common ones,
    so they go before any pair is made. Each item carries its number of baskets
    through the pairing, which saves looking it up for every pair.
    """
    sizes = (baskets.groupBy("item").agg(F.count(F.lit(1)).alias("baskets"))
             .where(F.col("baskets") >= least_together))
    known = baskets.join(splittable(sizes, "item"), "item").select("basket", F.struct("item", "baskets").alias("item"))
    pairs = co_occurrences(known).where(F.col("together") >= least_together)
    similarity = F.col("together") / (F.col("a.baskets") + F.col("b.baskets") - F.col("together"))
    scored = pairs.select(F.col("a.item").alias("a"), F.col("b.item").alias("b"), "together",
                          similarity.alias("similarity"))
    both = scored.select(F.explode(F.array(F.struct(F.col("a").alias("item"), F.col("b").alias("similar")),
                                           F.struct(F.col("b").alias("item"), F.col("a").alias("similar"))))
                         .alias("pair"), "together", "similarity")
    order = Window.partitionBy("item").orderBy(F.desc("similarity"), "similar")
    return (both.select("pair.item", "pair.similar", "together", "similarity")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("item", "rank", "similar", "together", "similarity"))

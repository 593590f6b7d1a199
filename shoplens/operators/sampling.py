"""Drawing an exact share of each group at random, without ordering whole groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLOTS = 1 << 16


def sample_per_group(rows: DataFrame, group: str, key: str, one_in: int, seed: int = 1) -> DataFrame:
    """Of each group's n rows exactly n / ``one_in``, rounded up, each row equally likely.

    Every row gets a random number from a hash of its unique ``key`` and the
    seed; the rows with the smallest ones are drawn. Numbers are counted in
    slots, which tells the slot that holds a group's last drawn row. All rows
    of lower slots are drawn, and only this one's are put in order, so a group
    of any size is spread over all tasks. The same seed draws the same rows.
    """
    number = F.xxhash64(F.lit(seed), F.col(key))
    numbered = rows.withColumn("_number", number).withColumn("_slot", F.pmod("_number", F.lit(SLOTS)))
    slots = numbered.groupBy(group, "_slot").agg(F.count(F.lit(1)).alias("_rows"))
    whole = Window.partitionBy(group)
    counted = slots.select(group, "_slot", "_rows", F.sum("_rows").over(whole).alias("_all"),
                           F.sum("_rows").over(whole.orderBy("_slot")).alias("_upto"))
    # How many rows of each slot are still to be drawn when all lower slots are taken.
    left = F.ceil(F.col("_all") / one_in) - (F.col("_upto") - F.col("_rows"))
    wanted = counted.select(group, "_slot", "_rows", left.alias("_left")).where("_left > 0")
    joined = numbered.join(wanted, [group, "_slot"])
    taken = joined.where("_left >= _rows").select(*rows.columns)
    order = Window.partitionBy(group, "_slot").orderBy("_number", key)
    last = joined.where("_left < _rows").withColumn("_place", F.row_number().over(order))
    return taken.unionByName(last.where("_place <= _left").select(*rows.columns))

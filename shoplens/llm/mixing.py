"""A training mix that draws each source to a target weight.

The words of each source are laid end to end and packed into blocks of fixed
length. The mix is a row of slots: how many each source gets in an output shard
is a multinomial draw, made without replacement, so that the counts of all
shards add up to the targets. The slots of a source are mapped to its blocks by
a pseudorandom permutation of block numbers, once around before any block is
used again, and the blocks are joined by number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from shoplens.llm.landing import keyed_rows, landed, row_id

WORD = r"[^\x20\x09-\x0D]+"
BUCKETS = 4096
SWAPS = 24
SLOT_RUN = 1 << 16


def permuted(number: Column, count: Column, *seed: Column) -> Column:
    """The image of ``number`` under a pseudorandom permutation of 0 to ``count`` - 1.

    Each round pairs all numbers by reflection and swaps a pseudorandom half of the pairs.
    """
    def swap(at: Column, turn: Column) -> Column:
        other = F.pmod(F.xxhash64(*seed, turn) % count - at, count)
        return F.when(F.xxhash64(*seed, turn, F.greatest(at, other)) % 2 == 0, other).otherwise(at)
    return F.aggregate(F.sequence(F.lit(1), F.lit(SWAPS)), number.cast("long"), swap)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """Columns source, number, source_size and target from rows of source and size.

    Sources in code point order, null last, take ``weights`` in turn and share
    the total size by them. None gets over ``most`` times its own size; what
    is over goes to the others by weight.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("number", F.row_number().over(by_name) - 1)
               .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), F.col("number") % len(weights) + 1)))
    # From the first source to reach its limit on: the share of one unit of weight if all before are full.
    order = Window.orderBy(F.col("source_size") / F.col("weight"), "number")
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = F.coalesce(F.sum("source_size").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) * most
    unit = ((F.sum("source_size").over(everything) - before)
            / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)))
    return (sources.withColumn("unit", unit).withColumn("unit", F.max("unit").over(everything))
            .select("source", "number", "source_size",
                    F.least(F.col("source_size") * float(most), F.col("unit") * F.col("weight")).alias("target")))


def placed(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """Each document's size in words and its start among the words of its source, with the source's target."""
    sized = landed(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "source",
                               F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
                   .withColumn("bucket", F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(BUCKETS))), "sizes")
    sources = landed(source_targets(sized, weights, most), "sources")
    earlier = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    buckets = sized.groupBy("source", "bucket").agg(F.sum("size").alias("held"))
    offset = F.sum("held").over(earlier(Window.partitionBy("source").orderBy("bucket")))
    buckets = (buckets.withColumn("offset", F.coalesce(offset, F.lit(0))).alias("b")
               .join(sources.alias("s"), F.col("b.source").eqNullSafe(F.col("s.source")))
               .select("s.*", "b.bucket", "b.offset"))
    within = earlier(Window.partitionBy("source", "bucket").orderBy("doc_id", "text_hash"))
    sized = sized.withColumn("within", F.coalesce(F.sum("size").over(within), F.lit(0)))
    return landed(sized.alias("d").join(buckets.alias("b"), F.col("d.source").eqNullSafe(F.col("b.source"))
                                        & (F.col("d.bucket") == F.col("b.bucket")))
                  .select("d.doc_id", "d.text_hash", "d.source", "d.size", "b.number", "b.source_size", "b.target",
                          (F.col("d.within") + F.col("b.offset")).alias("start")), "places")


def mix(places: DataFrame, block_words: int = 128, shard_blocks: int = 4096) -> DataFrame:
    """The mix, one row per stretch of a document in a block.

    Columns: shard and slot (where the block goes), number (of the source),
    block, copy (how often the block was used before), and the stretch:
    start (of its document in the source), first_word and words.
    """
    size, target = F.col("source_size"), F.col("target")
    sources = (places.where("size > 0").groupBy("number").agg(F.max("source_size").alias("source_size"), F.max("target").alias("target"))
               .withColumn("blocks", F.ceil(size / block_words))
               .withColumn("slots", F.round(target / size * F.col("blocks")).cast("long")))
    order = Window.orderBy("number")
    sources = (sources.withColumn("before", F.coalesce(F.sum("slots").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
               .withColumn("all", F.sum("slots").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))))
    # A fixed number of partitions: these few rows become many, so they must not be gathered in one task.
    tasks = int(places.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    runs = sources.where("slots > 0").withColumn("run", F.explode(F.expr(f"sequence(0, (slots - 1) div {SLOT_RUN})"))).repartition(tasks, "number", "run")
    slots = runs.withColumn("k", F.explode(F.expr(f"sequence(run * {SLOT_RUN}, least(slots, (run + 1) * {SLOT_RUN}) - 1)")))
    at = permuted(F.col("before") + F.col("k"), F.col("all"), F.lit("slots"))
    slots = slots.select("number", permuted(F.col("k") % F.col("blocks"), F.col("blocks"), F.col("number")).alias("block"),
                         F.expr("k div blocks").alias("copy"), at.alias("at")).select(
        "number", "block", "copy", F.expr(f"at div {shard_blocks}").alias("shard"), (F.col("at") % shard_blocks).alias("slot"))
    low = F.greatest("start", F.col("block") * block_words)
    stretches = (places.where("size > 0")
                 .withColumn("block", F.explode(F.expr(f"sequence(start div {block_words}, (start + size - 1) div {block_words})")))
                 .select("number", "block", "start", (low - F.col("start")).alias("first_word"),
                         (F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * block_words) - low).alias("words")))
    # Slots come out of a few short rows, which would pass for a table small enough to broadcast.
    return slots.hint("merge").join(stretches, ["number", "block"])


def taken(places: DataFrame, **how) -> DataFrame:
    """``places`` with the number of words that the mix takes from each document, repeats counted."""
    words = mix(places, **how).groupBy("number", "start").agg(F.sum("words").alias("taken"))
    return (places.alias("p").join(words.alias("w"), (F.col("p.number") == F.col("w.number")) & (F.col("p.start") == F.col("w.start"))
                                   & (F.col("p.size") > 0), "left")
            .select("p.*", F.coalesce("w.taken", F.lit(0).cast("long")).alias("taken")))


def mixed_documents(docs: DataFrame, **how) -> DataFrame:
    """The mix as documents: each row of ``docs`` as often as it is drawn, cut to the words drawn that time.

    Words that do not stand together in a document come out as rows of their
    own, so no text joins separate passages. Texts without words are drawn
    once. The columns are those of ``docs``.
    """
    places = placed(docs)
    in_order = Window.partitionBy("number", "start", "copy").orderBy("block")
    drawn = (mix(places, **how).withColumn("run", F.col("block") - F.row_number().over(in_order))
             .groupBy("number", "start", "copy", "run").agg(F.sum("words").alias("words"), F.min("first_word").alias("first_word"))
             .groupBy("number", "start", "copy")
             .agg(F.sum("words").alias("words"), F.collect_list(F.struct("first_word", "words")).alias("parts")))
    rows = (places.alias("p").join(drawn.alias("w"), (F.col("p.number") == F.col("w.number")) & (F.col("p.start") == F.col("w.start"))
                                   & (F.col("p.size") > 0), "left")
            .where("p.size = 0 OR w.words IS NOT NULL")
            .select(row_id("p.doc_id").alias("row_id"), "p.text_hash", (F.coalesce("w.words", F.lit(0)) == F.col("p.size")).alias("whole"), "w.parts"))
    words = F.regexp_extract_all("row.text", F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0))
    passage = lambda found, x: F.ltrim(F.array_join(F.slice(found, x["first_word"].cast("int") + 1, x["words"].cast("int")), ""))
    # The words are an argument of the outer function, so they are found once and not for each passage.
    cut = F.flatten(F.transform(F.array(words), lambda found: F.transform("parts", lambda x: passage(found, x))))
    texts = F.when(F.col("whole"), F.array("row.text")).otherwise(cut)
    return (keyed_rows(docs).dropDuplicates(["row_id", "text_hash"]).join(rows, ["row_id", "text_hash"])
            .select("row", F.explode(texts).alias("passage"))
            .select(*(F.col("passage").alias("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns)))

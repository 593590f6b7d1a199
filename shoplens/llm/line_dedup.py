"""Removal of lines that stand elsewhere in the corpus already, word for word or nearly.

Segment-partition join: of two lines within ``edits`` edits, at least one of
``edits + 1`` equal segments of the shorter stands unchanged in the longer, at
a place that its length and number limit. So lines only meet if they share such
a segment, and meeting pairs are verified by banded edit distance. Where many
lines share one, it is cut out and the rest divided again: lines that still
agree differ in ever less text, so no large group is ever compared pairwise.

A changed word is many edits, so long lines are joined by words as well, with
each word as one letter. How many words may differ grows with their number.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from shoplens.llm.components import component_roots
from shoplens.llm.landing import landed
from shoplens.operators.skew import splittable

PIECES = 8  # of a text that are looked for in another before the two are compared
HALVINGS = 3  # of two texts, at most, before their edit distance is taken
CROWD = 1024  # lines that are compared in pairs; more are divided first
STEP = 4  # to multiples of which sizes are rounded; no fewer than the edits looked for
COPIES = 4  # that dividing may make of a line, by sharing segments with many in ever other orders
# In scripts that put no blanks between words each character counts as one.
UNSPACED = r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u9FFF]"
WORD_EDITS = {12: 1, 48: 2, 192: 3}  # from so many words on, so many may differ


def _places(edits: int, words: bool = False, allowed: int = 0, step: int = STEP) -> Column:
    """Which segments of a text to look for in texts within ``edits`` edits of it.

    Of two such texts one segment of the shorter is whole in the other, moved by
    no more edits than there are segments between it and the nearer end. Those
    that may have moved are cut at each such place. ``lower``: as in texts of
    the next smaller rounded size.
    """
    found = [(words, edits, allowed, edits + 1, part, min(part, edits - part), moved, part > edits - part, lower, step)
             for lower in (False, True) for part in range(edits + 1) for moved in range(min(part, edits - part) + 1)]
    names = ("by_word", "edits", "allowed", "parts", "part", "inner", "moved", "at_end", "lower", "step")
    return F.array(*(F.struct(*(F.lit(x).alias(name) for name, x in zip(names, place))) for place in found))


def _segments(rows: DataFrame, places: Column, size: Column) -> DataFrame:
    """A row for each place, with columns cut, start and chars (characters, or words) besides those of ``rows``.

    Sizes are rounded down to a multiple of ``step``, so that most texts of
    nearly one size are cut at the same places.
    """
    placed = rows.select("*", F.inline(places)).withColumn("size", size)
    placed = placed.where("NOT lower OR size % step < edits").withColumn(
        "cut", F.col("size") - F.col("size") % F.col("step") - F.when(F.col("lower"), F.col("step")).otherwise(0))
    width = F.floor(F.col("cut") / F.col("parts")).cast("int")
    before = width * F.col("inner") + F.col("moved")
    placed = placed.withColumns({"chars": width - F.col("inner"), "before": before}).where("chars > 0")
    start = F.when(F.col("at_end"), F.col("size") - F.col("before") - F.col("chars")).otherwise(F.col("before"))
    return placed.withColumn("start", start).drop("edits", "parts", "inner", "moved", "at_end", "lower", "step", "before", "size")


def _too_short(edits: int) -> int:
    """Below so many characters a text may be near one that is too short for all segments; such texts are all compared."""
    least = (edits + 1) * (edits // 2 + 1)
    return -(-least // STEP) * STEP + edits


def _divided(rows: DataFrame, edits: int) -> DataFrame:
    """A row for each segment of ``rest``, with the key under which its text meets others of its ``group``.

    ``start`` and ``chars`` tell where the segment stands; texts that are too short have a key without ``chars``.
    """
    segment = F.substring(F.col("rest"), F.col("start") + 1, F.col("chars"))
    cut = _segments(rows, _places(edits), F.length("rest")).withColumn("key", F.xxhash64("group", "cut", "part", segment))
    columns = ["line_hash", "text", "rest", "key", "start", "chars"]
    short = rows.where(F.length("rest") < _too_short(edits)).withColumns(
        {"key": F.xxhash64("group"), "start": F.lit(0), "chars": F.lit(0)})
    return cut.select(columns).unionAll(short.select(columns))


def _spaced(text: str) -> Column:
    """The text with one blank between words."""
    # Most lines have single blanks only; looking for others is several times faster than a pattern.
    odd = reduce(lambda x, y: x | y, (F.contains(F.col(text), F.lit(blank)) for blank in ("  ", "\t", "\r", "\f", "\x0B")))
    return (F.when((F.octet_length(text) > F.length(text)) & F.col(text).rlike(UNSPACED), F.regexp_replace(text, rf"\s+|(?<={UNSPACED})", " "))
            .when(odd, F.regexp_replace(text, r"\s+", " ")).otherwise(F.col(text)))


def _line_keys(lines: DataFrame, edits: int, min_chars: int) -> DataFrame:
    """Rows (line_hash, key): lines that may be alike share a key.

    An edit changes one word, makes two of one or one of two. So lines that all
    have the words for ``WORD_EDITS`` only need segments of whole words.
    """
    lines = lines.withColumn("spaced", _spaced("text")).withColumn(
        "words", F.octet_length("spaced") - F.octet_length(F.replace("spaced", F.lit(" "), F.lit(""))) + 1)
    none = F.slice(_places(edits), 1, 0)
    short = F.col("words") < min(WORD_EDITS) + edits
    places = [F.when(short, _places(edits)).otherwise(none)]
    for allowed, least, end in _word_bands():
        most = max(allowed, edits)
        band = (F.col("words") >= least) & (F.lit(True) if end is None else F.col("words") < end + most)
        places.append(F.when(band, _places(most, True, allowed, STEP * most)).otherwise(none))
    cut = _segments(lines, F.concat(*places), F.when(F.col("by_word"), F.col("words")).otherwise(F.length("text")))
    upto = lambda text, n: F.call_function("substring_index", text, F.lit(" "), n)
    segment = F.when(F.col("by_word"), upto(upto(F.col("spaced"), F.col("start") + F.col("chars")), -F.col("chars"))).otherwise(
        F.substring(F.col("text"), F.col("start") + 1, F.col("chars")))
    keys = cut.select("line_hash", F.xxhash64("allowed", "cut", "part", segment).alias("key"))
    if min_chars >= _too_short(edits):
        return keys
    return keys.unionAll(lines.where(F.length("text") < _too_short(edits)).select("line_hash", F.lit(0).cast("long").alias("key")))


def _word_bands() -> list[tuple[int, int, int | None]]:
    """Each number of words that may differ, and the sizes of the shorter line that it is for."""
    return [(edits, least, end) for (least, edits), end in zip(WORD_EDITS.items(), [*list(WORD_EDITS)[1:], None])]


def _as_letters(words: str) -> Column:
    """A string with one character for each word, out of a million."""
    letter = lambda word: F.lpad(F.hex(F.xxhash64(word).bitwiseAND(F.lit(0xFFFFF)) + 0x10000), 8, "0")
    return F.decode(F.unhex(F.array_join(F.transform(words, letter), "")), "UTF-32")


def _lines(docs: DataFrame) -> DataFrame:
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"),
                        F.posexplode(F.split("text", "\n", -1)).alias("line", "text"))
            .where(F.length(F.trim("text")) > 0).withColumn("line_hash", F.xxhash64("text")))


def _possible(a: str, b: str, edits: int) -> Column:
    """False if more pieces of one text are missing in the other than ``edits`` edits can break."""
    width = F.ceil(F.length(a) / PIECES).cast("int")
    missing = ((~F.contains(F.col(b), F.substring(a, width * i + 1, width))).cast("int") for i in range(PIECES))
    return reduce(lambda x, y: x + y, missing) <= edits


def _within(rows: DataFrame, a: str, b: str, edits: int) -> DataFrame:
    """``rows`` with a column ``near``: whether the texts ``a`` and ``b`` are within ``edits`` edits.

    The edit distance takes time in the square of the length, so halves that
    both texts begin or end with are left out first. Don't filter by ``near``
    directly: the filter would repeat all steps many times.
    """
    rows = rows.withColumn("left", F.when(_possible(a, b, edits), F.col(a))).withColumn("right", F.col(b))
    for _ in range(HALVINGS):
        first, second = F.substring("left", F.lit(1), F.col("half")), F.substring("left", F.col("half") + 1, F.length("left"))
        rest = F.length("left") - F.col("half")
        rows = (rows.withColumn("half", F.floor(F.length("left") / 2).cast("int"))
                .withColumn("same", F.when(F.startswith("right", first), 1).when(F.endswith("right", second), 2).otherwise(0))
                .withColumns({
                    "left": F.when(F.col("same") == 1, second).when(F.col("same") == 2, first).otherwise(F.col("left")),
                    "right": F.when(F.col("same") == 1, F.substring("right", F.col("half") + 1, F.length("right")))
                    .when(F.col("same") == 2, F.substring("right", F.lit(1), F.length("right") - rest)).otherwise(F.col("right"))}))
    return (rows.withColumn("near", F.coalesce(F.levenshtein("left", "right", edits) >= 0, F.lit(False)))
            .drop("left", "right", "half", "same"))


def _pairs(rows: DataFrame, edits: int) -> DataFrame:
    """Links among the rows (key, line_hash, text, near, n) of each key, but for two that are both ``near`` a third.

    The rows of a crowded key are dealt into blocks, and each two blocks are compared by themselves.
    """
    blocks = F.ceil(F.col("n") / CROWD)
    sides = (rows.select("key", "line_hash", "text", "near", F.pmod("line_hash", blocks).alias("block"),
                         F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("other"))
             .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}))
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # few bytes, but long to compare
    dealt = sides.repartition(tasks, "key", "low", "high")
    a, b = dealt.alias("a"), dealt.alias("b")
    same = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("key", "low", "high")]
    met = (a.join(b, same[0] & same[1] & same[2] & (F.col("a.line_hash") > F.col("b.line_hash")) & ~(F.col("a.near") & F.col("b.near"))
                  & ((F.col("a.low") == F.col("a.high")) | (F.col("a.block") != F.col("b.block"))))
           .select(F.col("a.line_hash").alias("node"), F.col("b.line_hash").alias("root"), F.col("a.text").alias("text"),
                   F.col("b.text").alias("other")))
    likely = _within(met.where(_possible("text", "other", edits)), "text", "other", edits)
    return likely.groupBy("node", "root").agg(F.bool_or("near").alias("near")).where("near").select("node", "root")


def _compared_with_one(rows: DataFrame, edits: int) -> DataFrame:
    """``rows`` of keys that several texts have, with ``lead`` (one of the key's), ``near`` it or not, and n."""
    leads = (rows.groupBy("key").agg(F.count("*").alias("n"), F.min(F.struct("line_hash", "text")).alias("one")).where("n > 1")
             .select("key", "n", F.col("one.line_hash").alias("lead"), F.col("one.text").alias("lead_text")))
    return _within(rows.join(splittable(leads, "key"), "key"), "text", "lead_text", edits).drop("lead_text")


def _links(texts: DataFrame, edits: int) -> DataFrame:
    """Pairs (node, root) of line hashes that connect all texts linked by steps of at most ``edits`` edits."""
    rows = texts.select("line_hash", "text", F.col("text").alias("rest"), F.lit(0).cast("long").alias("group"))
    found, level = [], 0

    while True:
        keyed = _divided(rows, edits)
        compared = landed(_compared_with_one(keyed, edits).select("key", "line_hash", "lead", "near"), "line-segments")
        found.append(compared.where("near AND line_hash != lead").select(F.col("line_hash").alias("node"), F.col("lead").alias("root")))
        # Texts are only written for keys that need more than one comparison; those are few.
        mixed = landed(compared.where("NOT near").select("key").distinct(), "mixed-keys")
        left = landed(_compared_with_one(keyed.join(mixed, "key"), edits), "mixed-segments")
        level += 1
        few = F.lit(True) if (edits + 1) ** level >= COPIES else (F.col("n") <= CROWD) | (F.col("chars") == 0)
        found.append(landed(_pairs(left.where(few), edits), "line-pairs"))
        rest = F.concat(F.expr("substring(rest, 1, start)"), F.expr("substring(rest, start + chars + 1)"))
        rows = left.where(~few).select("line_hash", "text", rest.alias("rest"), F.col("key").alias("group"))
        if rows.isEmpty():
            return reduce(DataFrame.unionAll, found)


def line_classes(docs: DataFrame, edits: int = 1, min_chars: int = 20) -> DataFrame:
    """One row per line that is not blank: doc_id, text_hash, line (from 0), first_doc_id, first_line, repeated.

    Lines are alike if equal or, from ``min_chars`` characters on, if linked by
    steps of at most ``edits`` edits or, in long lines, of as many changed,
    added or missing words as ``WORD_EDITS`` allows the shorter one. The first of a class has the smallest
    doc_id and line; all others are ``repeated``. Repeated rows of one document
    count as one. ``text_hash`` tells texts with the same doc_id apart.
    """
    lines = _lines(docs)
    known = landed(lines.select("doc_id", "text_hash", "line", "line_hash"), "lines")
    long = lines.where(F.length("text") >= min_chars).select("line_hash", "text")
    keyed = landed(_line_keys(long, edits, min_chars), "line-keys")
    shared = keyed.groupBy("key").agg(F.min("line_hash").alias("a"), F.max("line_hash").alias("b")).where("a < b").select("key")
    meeting = landed(keyed.join(shared.hint("merge"), "key").select("line_hash").distinct(), "meeting-lines")
    texts = long.join(meeting.hint("merge"), "line_hash").groupBy("line_hash").agg(F.min("text").alias("text"))
    texts = landed(texts.withColumn("words", F.split(_spaced("text"), " ")), "line-texts")
    # Two words for each edit allow all that edits of characters do.
    enough = min((least for allowed, least, _ in _word_bands() if allowed >= 2 * edits), default=None)
    links = _links(texts if enough is None else texts.where(F.size("words") < enough + edits), edits)
    for n, least, end in _word_bands():
        band = (F.size("words") >= least) & (F.lit(True) if end is None else F.size("words") < end + n)
        links = links.unionAll(_links(landed(texts.where(band).select("line_hash", _as_letters("words").alias("text")), "line-words"), n))
    roots = component_roots(links)
    member = (known.join(roots.withColumnRenamed("node", "line_hash"), "line_hash", "left")
              .select("doc_id", "text_hash", "line", F.coalesce("root", "line_hash").alias("class")))
    member = landed(member, "line-classes")
    first = member.groupBy("class").agg(F.min(F.struct("doc_id", "text_hash", "line")).alias("first"))
    return member.join(splittable(first, "class"), "class").select(
        "doc_id", "text_hash", "line", F.col("first.doc_id").alias("first_doc_id"), F.col("first.line").alias("first_line"),
        (F.struct("doc_id", "text_hash", "line") != F.col("first")).alias("repeated"))


def without_repeated_lines(docs: DataFrame, edits: int = 1, min_chars: int = 20) -> DataFrame:
    """``docs`` with each repeated line cut out of its text; other columns stay.

    Documents of which nothing but blanks is left go; those without any text
    before stay as they were.
    """
    cut = (line_classes(docs, edits, min_chars).where("repeated").groupBy("doc_id", "text_hash")
           .agg(F.collect_set("line").alias("cut")))
    kept = F.array_join(F.filter(F.split("d.text", "\n", -1), lambda _, i: ~F.array_contains("c.cut", i)), "\n")
    text = F.when(F.col("c.cut").isNull(), F.col("d.text")).otherwise(kept)
    joined = docs.alias("d").join(cut.alias("c"), F.col("d.doc_id").eqNullSafe(F.col("c.doc_id"))
                                  & (F.xxhash64("d.text") == F.col("c.text_hash")), "left")
    return (joined.where(F.col("c.cut").isNull() | (F.length(F.trim(F.regexp_replace(text, "\\s+", " "))) > 0))
            .select(*(text.alias("text") if c == "text" else F.col(f"d.`{c}`") for c in docs.columns)))

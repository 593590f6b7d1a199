"""URL rules applied through Bloom filter cascades: exact membership without a join.

A rule is a host, which covers its subdomains, and the start of a path. The
keys that a URL could match by (each parent of its host with each path start of
a length that some rule has) are known for the whole corpus. The first filter
holds the listed keys, the second those unlisted keys that the first lets
through, the third the listed keys that the second lets through, and so on
until none is wrong. Every key of the corpus is then judged exactly by the
filters alone, whose size follows the list and not the corpus.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, functions as F

from shoplens.llm.landing import landed

BUCKET_BITS = 32768
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z in lower case, and path; both are empty for a null or a URL without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    return (F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), CAPITALS, CAPITALS.lower()),
            F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1))


def candidate_keys(host: Column, path: Column, path_lengths: list[int]) -> Column:
    """All rules that would fit a URL, the longest first."""
    labels = F.split(host, r"\.", -1)
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.filter(F.array(*(F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in sorted(path_lengths, reverse=True))),
                      lambda x: x.isNotNull())
    keys = F.flatten(F.transform(parents, lambda parent: F.transform(starts, lambda start: F.concat(parent, start))))
    return F.array_sort(keys, lambda a, b: F.length(b) - F.length(a))


def _places(key: Column, level: int, bits: int, hashes: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(level), F.lit(i)), F.lit(bits)) for i in range(hashes)]


class Cascade:
    """Bloom filters of alternating sides; ``contains`` is exact for every key of the universe it was built for."""

    def __init__(self, listed: DataFrame, universe: DataFrame, bits_per_key: float | None = None, most_bytes: int = 256 << 20):
        """``listed`` and ``universe`` have one column, key. Filters over ``most_bytes`` are refused."""
        self.levels: list[tuple[bytes, int, int]] = []
        inside = listed.where("key IS NOT NULL").distinct()
        outside = universe.where("key IS NOT NULL").join(inside, "key", "left_anti")
        count, others = inside.count(), outside.count()
        while count:
            # The first filter lets about as many wrong keys through as there are listed ones; later ones half.
            wanted = bits_per_key or (1.44 * math.log2(2 + others / count) if not self.levels else 1.44)
            bits = max(1, math.ceil(count * wanted / BUCKET_BITS)) * BUCKET_BITS
            if bits // 8 > most_bytes:
                raise ValueError(f"{count} keys need a filter of {bits // 8} bytes; the limit is {most_bytes}")
            hashes = min(12, max(1, round(bits / count * math.log(2))))
            self.levels.append((self._filter(inside, bits, hashes), bits, hashes))
            wrong = landed(outside.where(self._passes(F.col("key"), len(self.levels) - 1)), "filter-errors")
            inside, outside, others = wrong, inside, count
            count = wrong.count()

    def _filter(self, keys: DataFrame, bits: int, hashes: int) -> bytes:
        at = F.explode(F.array(*(place + 1 for place in _places(F.col("key"), len(self.levels), bits, hashes))))
        parts = (keys.select(at.alias("at")).groupBy(F.bitmap_bucket_number("at").alias("bucket"))
                 .agg(F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bits")))
        found = {row["bucket"]: bytes(row["bits"]) for row in parts.collect()}
        return b"".join(found.get(i + 1, bytes(BUCKET_BITS // 8)) for i in range(bits // BUCKET_BITS))

    def _passes(self, key: Column, level: int) -> Column:
        held, bits, hashes = self.levels[level]
        passes = F.lit(True)
        for at in _places(key, level, bits, hashes):
            byte = F.conv(F.hex(F.substring(F.lit(held), (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
            passes = passes & (F.getbit(byte, (at % 8).cast("int")) == 1)
        return passes

    def contains(self, key: Column) -> Column:
        """Whether the key is listed: the first filter that stops it tells the side."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for level in range(len(self.levels) - 1, -1, -1):
            answer = F.when(self._passes(key, level), answer).otherwise(F.lit(level % 2 == 1))
        return answer


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", **how) -> DataFrame:
    """``pages`` with host, path, rule and verdict for the column url.

    ``rules`` has columns rule (host and path start, like ``example.org/en/``)
    and verdict. The longest fitting rule decides; without one the rule is null
    and the verdict is ``default``, since no list holds any key of the URL.
    """
    lengths = [row[0] for row in rules.select(F.length("rule") - F.length(F.substring_index("rule", "/", 1))).distinct().collect()]
    host, path = host_and_path(F.col("url"))
    parts = pages.select(*(F.col(f"`{c}`") for c in pages.columns if c not in ("host", "path", "rule", "verdict")),
                         host.alias("host"), path.alias("path"))
    keys = candidate_keys(F.col("host"), F.col("path"), lengths)
    universe = landed(parts.select(F.explode(keys).alias("key")).distinct(), "url-keys")
    verdicts = sorted(row[0] for row in rules.select("verdict").distinct().collect())
    lists = {v: Cascade(rules.where(F.col("verdict") == v).select(F.col("rule").alias("key")), universe, **how) for v in verdicts}
    found = F.filter(F.transform(keys, lambda key: F.struct(key.alias("rule"), F.coalesce(
        *(F.when(cascade.contains(key), F.lit(v)) for v, cascade in lists.items()), F.lit(None).cast("string")).alias("verdict"))),
        lambda x: x["verdict"].isNotNull())
    return (parts.withColumn("found", F.try_element_at(found, F.lit(1)))
            .select(*parts.columns, F.col("found.rule").alias("rule"), F.coalesce("found.verdict", F.lit(default)).alias("verdict")))

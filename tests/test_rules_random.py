"""Column rules checked against plain-Python statements of the same rules on
a few hundred generated strings (spaces, tabs, punctuation, '=' and '|' mixes)."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from shoplens.functions.records import unpack_long, update_field
from shoplens.functions.times import hour_bucket_text
from shoplens.functions.tokens import line_tokens

ALPHABET = ["a", "b", " ", " ", "  ", "\t", ",", "!", "é", "="]


def java_split(text: str, sep: str) -> list[str]:
    """Split at every separator, then drop trailing empty pieces ('' stays [''])."""
    if text == "":
        return [""]
    parts = text.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def expected_unpack(record, key):
    if record is None or record == "":
        return None
    for piece in java_split(record, "|"):
        parts = java_split(piece, "=") if piece else []
        if len(parts) == 2 and parts[0] == key:
            return int(parts[1]) if re.fullmatch(r"[+-]?[0-9]+", parts[1]) else None
    return None


def expected_update(record, key, value):
    if record is None:
        return None
    pieces = java_split(record, "|") if record != "" else []
    for i, piece in enumerate(pieces):
        if piece.split("=", 1)[0] == key:
            pieces[i] = f"{key}={value}"
            break
    return "|".join(pieces)


def random_text(rng: random.Random, alphabet, longest: int) -> str:
    return "".join(rng.choice(alphabet) for _ in range(rng.randint(0, longest)))


def collect(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_line_tokens_match_the_split_rule(spark):
    rng = random.Random(7)
    values = [random_text(rng, ALPHABET, 12) for _ in range(400)] + ["", " ", "a  ", "  a"]
    got = collect(spark, values, line_tokens)
    assert got == [java_split(v, " ") if v.strip(" ") or v == "" else [] for v in values]


def test_hour_bucket_matches_the_cut_rule(spark):
    rng = random.Random(11)
    values = [random_text(rng, ["2017-10-15", "09:08:07", " ", ":", "x"], 5) for _ in range(300)]

    def rule(v):
        pieces = java_split(v, " ") if v.strip(" ") or v == "" else []
        return "" if len(pieces) < 2 else pieces[0] + "_" + pieces[1].split(":", 1)[0]
    assert collect(spark, values, hour_bucket_text) == [rule(v) for v in values]


def test_packed_records_match_the_piece_rules(spark):
    rng = random.Random(3)
    parts = ["orderCount", "clickCount", "=", "|", "1", "22", "x", "", " "]
    values = [random_text(rng, parts, 8) for _ in range(400)] + [None, "", "orderCount=5|orderCount=6|"]
    got = collect(spark, values, lambda c: unpack_long(c, "orderCount"))
    assert got == [expected_unpack(v, "orderCount") for v in values]
    got = collect(spark, values, lambda c: update_field(c, "orderCount", "0"))
    assert got == [expected_update(v, "orderCount", "0") for v in values]


def test_id_lists_match_the_token_rule(spark):
    from shoplens.functions.ids import id_list, ids_valid
    rng = random.Random(5)
    pieces = ["1", "23", "0", "+4", "", " ", " 7 ", "-2"]
    values = [",".join(rng.choice(pieces) for _ in range(rng.randint(0, 5))) for _ in range(400)] + [None]

    def tokens(v):
        return [] if v is None else [t.strip(" ") for t in v.split(",") if t.strip(" ")]
    assert collect(spark, values, id_list) == [[int(t) for t in tokens(v)] for v in values]
    odd = [random_text(rng, ["1", ",", " ", "x", "\t"], 6) for _ in range(300)]

    def valid(v):
        return all(re.fullmatch(r"[+-]?[0-9]+", t) for t in tokens(v))
    assert collect(spark, odd, ids_valid) == [valid(v) for v in odd]


def test_order_messages_match_the_validity_rule(spark):
    import decimal
    import json

    from shoplens.operators.orders import with_order
    rng = random.Random(13)
    ids = ['"a1"', "7", "null", '"x"', "true"]
    provinces = ["3", "-1", '"3"', "3.5", "null", "2147483648", "false"]
    prices = ["100.5", "12", "0.25", '"9.5"', "null", "1e2", "[1]"]
    values = []
    for _ in range(400):
        fields = [f'"orderId": {rng.choice(ids)}', f'"provinceId": {rng.choice(provinces)}',
                  f'"price": {rng.choice(prices)}', '"extra": {"k": 1}']
        rng.shuffle(fields)
        kept = [f for f in fields if rng.random() > 0.15]
        text = "{" + ", ".join(kept) + "}"
        values.append(rng.choice([text, text, text, text[:-3], "[" + text + "]", "", "ping"]))

    def rule(v):
        try:
            body = json.loads(v)
        except ValueError:
            return (False, None, None, None)
        if not isinstance(body, dict):
            return (False, None, None, None)
        oid, pid, price = body.get("orderId"), body.get("provinceId"), body.get("price")
        ok = (isinstance(oid, str) and isinstance(pid, int) and not isinstance(pid, bool)
              and -2**31 <= pid < 2**31 and isinstance(price, (int, float)) and not isinstance(price, bool))
        if not ok:
            return (False, None, None, None)
        return (True, oid, pid, decimal.Decimal(str(price)).quantize(decimal.Decimal("0.01")))
    df = spark.createDataFrame([(v.encode(),) for v in values], "value binary")
    got = [(r.order.valid,) + ((r.order.order_id, r.order.province_id, r.order.price) if r.order.valid
                               else (None, None, None)) for r in with_order(df).collect()]
    assert got == [rule(v) for v in values]


def test_normalized_words_match_the_forgiving_rule(spark):
    import string
    import unicodedata

    from shoplens.functions.tokens import normalized_words
    rng = random.Random(17)
    # "e" followed by a combining acute accent is the decomposed form of "é".
    letters = ["a", "B", "é", "é", " ", "\t", "  ", ",", "!", "=", "~", "-", "　"]
    values = [random_text(rng, letters, 10) for _ in range(400)]
    punctuation = set(string.punctuation)

    def is_punct(ch):
        return ch in punctuation or unicodedata.category(ch).startswith("P")

    def rule(v):
        words = []
        for piece in unicodedata.normalize("NFC", v).lower().split():
            start, end = 0, len(piece)
            while start < end and is_punct(piece[start]):
                start += 1
            while end > start and is_punct(piece[end - 1]):
                end -= 1
            if piece[start:end]:
                words.append(piece[start:end])
        return words
    assert collect(spark, values, normalized_words) == [rule(v) for v in values]

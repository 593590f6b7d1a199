"""Column rules on small hand-made inputs, odd values included."""

from __future__ import annotations

import datetime
import decimal

import pytest
from pyspark.sql import functions as F

from shoplens.functions.ids import id_list, ids_valid
from shoplens.functions.orders import decoded_order, encode_order
from shoplens.functions.records import pack_fields, unpack_long, update_field
from shoplens.functions.text import (format_amount, is_empty, is_not_empty, normalized_keyword,
                                     pad_code, trim_list_commas)
from shoplens.functions.times import hour_bucket_text, parse_time, seconds_between
from shoplens.functions.tokens import line_tokens, normalized_words


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_line_tokens_follow_single_space_rule(spark):
    got = one_col(spark, ["a b a !", "hi, a", "b  c ?", "", "   ", " x y  ", "a\tb", None], line_tokens)
    assert got == [["a", "b", "a", "!"], ["hi,", "a"], ["b", "", "c", "?"], [""], [], ["", "x", "y"],
                   ["a\tb"], None]


def test_normalized_words_ignore_case_form_padding_and_edge_punctuation(spark):
    # "e" + combining acute (decomposed) and the composed form must agree.
    got = one_col(spark, ["  Café,  CAFÉ\tcafé!! ", "...", "a-b -x-"], normalized_words)
    assert got == [["café", "café", "café"], [], ["a-b", "x"]]


def test_normalized_keyword(spark):
    got = one_col(spark, ["  Big   Shoe ", "NULL", None, "Café"], normalized_keyword)
    assert got == ["big shoe", "null", None, "café"]


def test_id_list_skips_empties_and_spaces_and_keeps_repeats(spark):
    got = one_col(spark, ["7,8,8", "9,", ",1,,2", "1, 2", "", None, "0", " , ", "+3, -4 ,"], id_list)
    assert got == [[7, 8, 8], [9], [1, 2], [1, 2], [], [], [0], [], [3, -4]]


def test_id_list_fails_on_non_integer(spark):
    df = spark.createDataFrame([("1,x",)], "v string")
    with pytest.raises(Exception):
        df.select(id_list(F.col("v"))).collect()


def test_ids_valid(spark):
    got = one_col(spark, ["1, 2,", "1,x", None, "", "1 2", "1,\t2", ",,", "x"], ids_valid)
    assert got == [True, False, True, True, False, False, True, False]


def test_parse_time_is_strict(spark):
    values = ["2017-10-15 09:08:07", "2017-02-30 00:00:00", "junk", " 2017-10-15 09:08:07",
              "2017-10-15T09:08:07", "2017-10-15 09:08", "2017-10-15", "", None]
    got = one_col(spark, values, parse_time)
    assert got[0] == datetime.datetime(2017, 10, 15, 9, 8, 7)
    assert got[1:] == [None] * 8


def test_seconds_between_is_signed(spark):
    df = spark.createDataFrame([("2017-10-15 00:00:00", "2017-10-15 00:01:00")], "a string, b string")
    got = df.select(seconds_between(parse_time(F.col("a")), parse_time(F.col("b")))).first()[0]
    assert got == -60


def test_hour_bucket_cuts_text(spark):
    values = ["2017-10-15 09:08:07", "2017-10-15", "a b", " 2017-10-15 09:08:07", "", "   ", None]
    assert one_col(spark, values, hour_bucket_text) == ["2017-10-15_09", "", "a_b", "_2017-10-15", "", "", None]


def test_unpack_first_well_formed_piece(spark):
    values = ["a=1|a=2", "a=|a=2", "a=1=2", "a=1=", "b=1", "a=x|a=2", "", None, "a = 1|a=3"]
    assert one_col(spark, values, lambda c: unpack_long(c, "a")) == [1, 2, None, 1, None, None, None, None, 3]


def test_unpack_with_other_delimiter(spark):
    assert one_col(spark, ["a=1;b=2"], lambda c: unpack_long(c, "b", ";")) == [2]


def test_update_field(spark):
    values = ["a=1;b=2;a=3", "b=2;", "a;b=1"]
    got = one_col(spark, values, lambda c: update_field(c, "a", "9", ";"))
    assert got == ["a=9|b=2|a=3", "b=2", "a=9|b=1"]
    got = one_col(spark, ["x=1|orderCount=5|orderCount=6|", "", None, "x=1"],
                  lambda c: update_field(c, "orderCount", "0"))
    assert got == ["x=1|orderCount=0|orderCount=6", "", None, "x=1"]


def test_pack_fields(spark):
    df = spark.createDataFrame([(39, 32, 8, 9)], "c long, k long, o long, p long")
    rec = pack_fields([("categoryid", F.col("c")), ("clickCount", F.col("k")),
                       ("orderCount", F.col("o")), ("payCount", F.col("p"))])
    assert df.select(rec).first()[0] == "categoryid=39|clickCount=32|orderCount=8|payCount=9"


def test_blank_flags(spark):
    assert one_col(spark, [None, "", "null", "x", " "], is_empty) == [True, True, False, False, False]
    assert one_col(spark, [None, "", "null", "x", " "], is_not_empty) == [False, False, False, True, True]


def test_trim_list_commas_removes_one_each_side(spark):
    assert one_col(spark, [",,a,,", ",1,2,", "1,2", ",", None], trim_list_commas) == [",a,", "1,2", "1,2", "", None]


def test_pad_code(spark):
    assert one_col(spark, ["7", "12", "123", ""], pad_code) == ["07", "12", "0123", "0"]


def test_format_amount_half_even_no_trailing_zeros(spark):
    got = one_col(spark, [decimal.Decimal("1234567.50"), decimal.Decimal("201.00"),
                          decimal.Decimal("0.0625"), decimal.Decimal("1234.5")],
                  format_amount, "decimal(28,4)")
    assert got == ["1,234,567.5", "201", "0.062", "1,234.5"]


def test_decode_order_checks_json_types(spark):
    values = [
        '{"orderId":"a","provinceId":1,"price":100.5}',
        '{"price": 2, "provinceId": 3, "orderId": "b", "extra": [1]}',
        '{"orderId":1,"provinceId":1,"price":1.5}',
        '{"orderId":"a","provinceId":"1","price":1.5}',
        '{"orderId":"a","provinceId":1.5,"price":1.5}',
        '{"orderId":"a","provinceId":1,"price":"1.5"}',
        '{"orderId":"a","provinceId":1,"price":null}',
        '{"orderId":null,"provinceId":1,"price":1}',
        '{"orderId":"a","provinceId":1}',
        '{"orderId":"a","provinceId":1,"pri',
        '[1,2]', 'ping', '', None,
        '{"orderId":"a","provinceId":99999999999,"price":1}',
    ]
    df = spark.createDataFrame([(None if v is None else v.encode(),) for v in values], "v binary")
    got = [tuple(r[0]) for r in df.select(decoded_order(F.col("v"))).collect()]
    assert got[0] == (True, "a", 1, decimal.Decimal("100.50"))
    assert got[1] == (True, "b", 3, decimal.Decimal("2.00"))
    assert [g[0] for g in got[2:]] == [False] * (len(values) - 2)


def test_encode_order_round_trips(spark):
    df = spark.createDataFrame([("a", 1, decimal.Decimal("100.50"))], "o string, p int, x decimal(18,2)")
    text = df.select(encode_order(F.col("o"), F.col("p"), F.col("x"))).first()[0]
    back = spark.createDataFrame([(text.encode(),)], "v binary").select(decoded_order(F.col("v"))).first()[0]
    assert tuple(back) == (True, "a", 1, decimal.Decimal("100.50"))


def test_parse_time_ignores_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:30 on this day does not exist in New York (clocks jump forward).
        got = one_col(spark, ["2017-03-12 02:30:00"], parse_time)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [datetime.datetime(2017, 3, 12, 2, 30, 0)]


def test_valid_orders_can_fail_on_bad_messages(spark):
    from shoplens.operators.orders import valid_orders
    good = '{"orderId":"a","provinceId":1,"price":1}'.encode()
    df = spark.createDataFrame([(good, 0), (b"ping", 1)], "value binary, offset long")
    assert valid_orders(df, keep=["offset"]).count() == 1
    with pytest.raises(Exception):
        valid_orders(df, keep=["offset"], on_bad="fail").collect()


def test_between_times_is_strict_on_both_ends(spark):
    from shoplens.plans.columns import between_times
    df = spark.createDataFrame([(v,) for v in ["2017-10-15 00:00:00", "2017-10-15 00:00:01",
                                              "2017-10-15 23:59:59", "2017-10-16 00:00:00", "junk", None]],
                               "t string")
    got = [r.t for r in between_times(df, "t", "2017-10-15 00:00:00", "2017-10-16 00:00:00").collect()]
    assert got == ["2017-10-15 00:00:01", "2017-10-15 23:59:59"]
    assert between_times(df, "t", None, None).count() == 4

"""Order messages: JSON decoding with type checks, and encoding.

A message value is valid when it is UTF-8 JSON for an object whose ``orderId``
is a non-null string, ``provinceId`` a non-null integer that fits an INT and
``price`` a non-null number. Extra fields, field order and white space do not
matter. The JSON is parsed once into a VARIANT so that the JSON type of each
field can be checked, which a plain ``from_json`` cast would hide.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

ORDER_SCHEMA = T.StructType([
    T.StructField("orderId", T.StringType()),
    T.StructField("provinceId", T.IntegerType()),
    T.StructField("price", T.DecimalType(18, 2)),
])

PRICE_TYPE = "decimal(18,2)"
TURNOVER_TYPE = T.DecimalType(28, 2)

# JSON text that parses and starts with '{' (after white space) is an object.
OBJECT_START = r"^[ \t\r\n]*\{"

# Stands behind a message while it is parsed: the parser stops after the first
# value, so anything between the message and this mark would go unnoticed.
END_MARK = "end of message"


def parse_message(text: Column) -> Column:
    """VARIANT array of the message and the end mark; NULL if that is not valid JSON."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{END_MARK}"]')))


def _json_type(parsed: Column, path: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(parsed, path, "variant"))


def order_fields(text: Column, parsed: Column) -> Column:
    """Struct ``(valid, order_id, province_id, price)`` from message text and its VARIANT.

    ``parsed`` must be a single evaluation of ``parse_message(text)`` (for
    example a lambda variable), since every field reads it.
    """
    price_type = _json_type(parsed, "$[0].price")
    is_number = ((price_type == "BIGINT") | price_type.startswith("DECIMAL")
                 | (price_type == "DOUBLE") | (price_type == "FLOAT"))
    order_id = F.try_variant_get(parsed, "$[0].orderId", "string")
    province_id = F.try_variant_get(parsed, "$[0].provinceId", "int")
    price = F.try_variant_get(parsed, "$[0].price", PRICE_TYPE)
    alone = ((F.try_variant_get(parsed, "$[1]", "string") == END_MARK)
             & F.try_variant_get(parsed, "$[2]", "variant").isNull())
    valid = (parsed.isNotNull() & text.rlike(OBJECT_START) & alone
             & (_json_type(parsed, "$[0].orderId") == "STRING") & order_id.isNotNull()
             & (_json_type(parsed, "$[0].provinceId") == "BIGINT") & province_id.isNotNull()
             & is_number & price.isNotNull())
    return F.struct(F.coalesce(valid, F.lit(False)).alias("valid"), order_id.alias("order_id"),
                    province_id.alias("province_id"), price.alias("price"))


def decoded_order(value: Column) -> Column:
    """``order_fields`` of a message value, parsing the JSON exactly once.

    The parse is bound to a lambda variable, so the several field checks
    reuse one VARIANT rather than each re-parsing the text.
    """
    text = value.cast("string")
    return F.get(F.transform(F.array(F.struct(text.alias("t"), parse_message(text).alias("j"))),
                             lambda s: order_fields(s["t"], s["j"])), 0)


def encode_order(order_id: Column, province_id: Column, price: Column) -> Column:
    """JSON text ``{"orderId":..,"provinceId":..,"price":..}`` of an order."""
    return F.to_json(F.struct(order_id.alias("orderId"), province_id.alias("provinceId"),
                              price.cast(PRICE_TYPE).alias("price")))

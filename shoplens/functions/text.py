"""Cleaning rules for text columns: blanks, list commas, code padding, amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplens.functions.tokens import WHITE_SPACE_RUN, normalized_text

# Grouped thousands, up to three decimals rounded half-even, no trailing zeros.
AMOUNT_PATTERN = "#,##0.###"


def is_empty(text: Column) -> Column:
    """NULL or ''; never NULL itself."""
    return text.isNull() | (text == "")


def is_not_empty(text: Column) -> Column:
    """Neither NULL, '' nor the text 'null'; never NULL itself."""
    return text.isNotNull() & ~text.isin("", "null")


def trim_list_commas(text: Column) -> Column:
    """Remove one leading and one trailing comma (',,a,,' -> ',a,')."""
    return F.regexp_replace(text, r"^,|,\z", "")


def pad_code(code: Column) -> Column:
    """Prefix '0' unless the text is exactly two characters long."""
    text = code.cast("string")
    return F.when(F.length(text) == 2, text).otherwise(F.concat(F.lit("0"), text))


def format_amount(amount: Column) -> Column:
    """'1,234.5' style text of a number: grouped, at most three decimals, half-even."""
    return F.call_function("format_number", amount, F.lit(AMOUNT_PATTERN))


def normalized_keyword(text: Column) -> Column:
    """NFC, lower case, outer white space removed and inner runs made one space."""
    return F.trim(F.regexp_replace(normalized_text(text), WHITE_SPACE_RUN, " "))

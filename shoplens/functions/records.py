"""Packed ``key=value|key=value`` records, the export format of category metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def pack_fields(fields: list[tuple[str, Column]], delimiter: str = "|") -> Column:
    """Concatenate ``name=value`` pieces with ``delimiter``."""
    return F.concat_ws(delimiter, *[F.concat(F.lit(f"{name}="), value.cast("string"))
                                    for name, value in fields])


def _pieces(record: Column, delimiter_regex: str) -> Column:
    """Pieces of a record split by a regex, trailing empty pieces dropped."""
    return F.split(F.regexp_replace(record, f"({delimiter_regex})+\\z", ""), delimiter_regex)


def unpack_field(record: Column, key: str, delimiter_regex: str = r"\|") -> Column:
    """Text value of the first well-formed piece named ``key``; NULL if none.

    A piece is well formed when splitting it at '=' (trailing empty parts
    dropped) gives exactly a name and a value, so 'a=' and 'a=1=2' are skipped
    and 'a=1=' gives '1'. Keys match exactly, with no trimming.
    """
    parts = F.transform(_pieces(record, delimiter_regex),
                        lambda p: F.split(F.regexp_replace(p, r"=+\z", ""), "="))
    matching = F.filter(parts, lambda a: (F.size(a) == 2) & (F.get(a, 0) == F.lit(key)))
    return F.get(F.get(matching, 0), 1)


def unpack_long(record: Column, key: str, delimiter_regex: str = r"\|") -> Column:
    """``unpack_field`` as BIGINT; a value that is not an integer gives NULL."""
    text = unpack_field(record, key, delimiter_regex)
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def update_field(record: Column, key: str, value: str, delimiter_regex: str = r"\|") -> Column:
    """Set the first piece named ``key`` to ``key=value``; output joined with '|'.

    A piece's name is its text before the first '='. Later pieces with the
    same name stay, and nothing is added when no piece matches.
    """
    pieces = _pieces(record, delimiter_regex)
    position = F.array_position(F.transform(pieces, lambda p: F.substring_index(p, "=", 1)), key)
    updated = F.transform(pieces, lambda p, i: F.when(i + 1 == position, F.lit(f"{key}={value}"))
                          .otherwise(p))
    return F.array_join(updated, "|")

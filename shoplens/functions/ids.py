"""Comma-separated id lists, as the action log stores ordered and paid ids.

A list is well formed when every comma-separated token, with surrounding
spaces trimmed, is empty or an integer that fits a BIGINT ('1,2,', ',1, 2', '' and NULL are well
formed; '1,x' is not). Tokens are checked one by one, so lists of any length do.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def ids_valid(ids: Column) -> Column:
    """True if every token of the list is empty or an integer after trimming (NULL is valid)."""
    return F.forall(id_tokens(ids), lambda token: token.rlike(INTEGER_TEXT) & token.try_cast("bigint").isNotNull())


def id_tokens(ids: Column) -> Column:
    """Trimmed, non-empty comma-separated tokens; NULL or '' gives []."""
    tokens = F.transform(F.split(ids, ","), lambda t: F.trim(t))
    return F.coalesce(F.filter(tokens, lambda t: t != ""), F.array().cast("array<string>"))


def integer_id(token: Column) -> Column:
    """A trimmed token as BIGINT; one that is not an integer fails the job rather than losing an id."""
    return F.when(token.rlike(INTEGER_TEXT), token.cast("bigint")).otherwise(
        F.raise_error(F.concat(F.lit("not an integer id: "), token)).cast("bigint"))


def id_list(ids: Column) -> Column:
    """The ids of a list as ``array<bigint>``, in order, repeats kept; NULL or '' gives [].

    A token that is not an integer fails the job rather than losing ids.
    """
    return F.transform(id_tokens(ids), integer_id)

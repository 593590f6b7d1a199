"""Selecting the actions of a user cohort: date range, age band, profile join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_date_range(actions: DataFrame, start: str, end: str, column: str = "date") -> DataFrame:
    """Actions whose log date text lies in ``[start, end]``; pushed into the scan."""
    return actions.where(F.col(column).between(F.lit(start), F.lit(end)))


def in_age_band(users: DataFrame, min_age: int, max_age: int) -> DataFrame:
    """Profiles with ``min_age <= age <= max_age`` (NULL age is outside every band)."""
    return users.where(F.col("age").between(min_age, max_age))


def profile_multiplicity(users: DataFrame, min_age: int | None = None,
                         max_age: int | None = None) -> DataFrame:
    """``(user_id, profiles)``: how many profile rows (in the band) each user has.

    A user with two matching profiles counts each action twice; collapsing the
    profile side to one row per user turns the later join into a many-to-one
    join whose right side is unique, with the multiplicity as a weight.
    """
    if min_age is not None:
        users = in_age_band(users, min_age, max_age)
    return (users.where(F.col("user_id").isNotNull())
            .groupBy("user_id").agg(F.count(F.lit(1)).alias("profiles")))


def cohort_actions(actions: DataFrame, users: DataFrame, start: str, end: str,
                   min_age: int = 20, max_age: int = 40) -> DataFrame:
    """Action rows of users in the age band on ``[start, end]``, one per matching profile.

    This is an inner join, not a semi join: an action whose user has two
    matching profiles appears twice, and actions with a NULL user or no
    matching profile are dropped. Only the action columns are returned.
    """
    columns = actions.columns
    kept = in_date_range(actions, start, end).where(F.col("user_id").isNotNull())
    band = in_age_band(users, min_age, max_age).select("user_id")
    return kept.join(band, "user_id", "inner").select(*columns)


def session_details(actions: DataFrame) -> DataFrame:
    """Each action keyed by its session id (the session id first, then the action's columns)."""
    return actions.select("session_id", *[c for c in actions.columns if c != "session_id"])

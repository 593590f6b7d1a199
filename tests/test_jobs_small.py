"""Batch jobs on small hand-made tables, worked out by hand from the rules."""

from __future__ import annotations

import pytest

from shoplens.operators.cohort import cohort_actions, profile_multiplicity
from shoplens.operators.events import cohort_item_counts
from shoplens.operators.ranking import top_k
from shoplens.plans.categories import cohort_category_counts
from shoplens.sources.tables import USER_PROFILES, VISIT_ACTIONS


def action(date, user, click=None, orders=None, pays=None):
    return (date, user, f"s{user}", 1, f"{date} 10:00:00", None, click, None, orders, None, pays, None, 1)


@pytest.fixture()
def cohort_tables(spark):
    users = spark.createDataFrame(
        [(u, f"u{u}", None, age, None, None, None) for u, age in
         [(1, 20), (2, 40), (3, 19), (4, 41), (5, 30), (5, 30), (6, None)]], USER_PROFILES)
    actions = spark.createDataFrame([
        action("2017-10-15", 1, 7),                        # lower date and age bounds
        action("2017-10-18", 2, 7, "", ""),                # upper bounds, empty lists
        action("2017-10-16", 1, 0, "7,8,8"),               # click 0 ignored, repeated id counts twice
        action("2017-10-16", 2, None, "9,", "8"),          # trailing comma
        action("2017-10-17", 5, 6),                        # duplicate profile doubles the action
        action("2017-10-17", 1, None, None, "0"),          # 0 is a real id inside a list
        action("2017-10-14", 1, 7),                        # too early
        action("2017-10-19", 2, 7),                        # too late
        action("2017-10-16", 3, 7),                        # too young
        action("2017-10-16", 4, 7),                        # too old
        action("2017-10-16", 9, 7),                        # no profile
        action("2017-10-16", None, 7),                     # no user
        action("2017-10-16", 6, 7),                        # no age
    ], VISIT_ACTIONS)
    return actions, users


def test_top_categories_by_hand(spark, cohort_tables):
    actions, users = cohort_tables
    counts = cohort_category_counts(actions, users, "2017-10-15", "2017-10-18", 20, 40)
    got = [tuple(r) for r in top_k(counts, 10, "category_id").collect()]
    assert got == [(1, 7, 2, 1, 0), (2, 6, 2, 0, 0), (3, 8, 0, 2, 1), (4, 9, 0, 1, 0), (5, 0, 0, 0, 1)]


def test_top_k_cuts_at_k(spark, cohort_tables):
    actions, users = cohort_tables
    counts = cohort_category_counts(actions, users, "2017-10-15", "2017-10-18", 20, 40)
    assert [r.category_id for r in top_k(counts, 2, "category_id").collect()] == [7, 6]


def test_cohort_actions_is_an_inner_join_not_a_semi_join(spark, cohort_tables):
    actions, users = cohort_tables
    rows = cohort_actions(actions, users, "2017-10-15", "2017-10-18")
    assert rows.columns == actions.columns
    assert sorted(r.user_id for r in rows.collect()) == [1, 1, 1, 2, 2, 5, 5]


def test_per_group_counts_keep_groups_apart(spark, cohort_tables):
    actions, users = cohort_tables
    per_day = cohort_item_counts(actions, profile_multiplicity(users, 20, 40), keys=["date"])
    got = {(r.date, r.category_id): r.click_count for r in per_day.collect() if r.click_count}
    assert got == {("2017-10-15", 7): 1, ("2017-10-18", 7): 1, ("2017-10-17", 6): 2,
                   ("2017-10-14", 7): 1, ("2017-10-19", 7): 1}


def test_non_integer_list_token_fails_the_job(spark):
    from shoplens.operators.events import action_events
    bad = spark.createDataFrame([action("2017-10-16", 1, None, "1,x")], VISIT_ACTIONS)
    with pytest.raises(Exception):
        action_events(bad, ["user_id"]).collect()


def test_events_trim_skip_empties_and_keep_repeats(spark):
    from shoplens.operators.events import action_events
    rows = spark.createDataFrame([action("2017-10-16", 1, 0, " 1, ,1,", ",2 ")], VISIT_ACTIONS)
    got = sorted((r.item_id, r.kind) for r in action_events(rows, []).collect())
    assert got == [(1, 1), (1, 1), (2, 2)]


def test_consecutive_pairs_stitch_across_chunks(spark):
    import datetime
    from shoplens.operators.sessions import consecutive_pairs
    base = datetime.datetime(2017, 10, 15, 0, 0, 0)
    # One long session cut into chunks of about two rows (some slices empty), a short one, ties on time.
    rows = ([("s1", base + datetime.timedelta(seconds=s), p) for s, p in
             [(0, 1), (0, 2), (1, 3), (5, 4), (5, 4), (9, 1), (30, 7)]]
            + [("s2", base, 9)])
    df = spark.createDataFrame(rows, "session string, t timestamp_ntz, page long")
    got = sorted(tuple(r) for r in consecutive_pairs(df, "session", "t", "page", "page",
                                                      max_rows=2).collect())
    ordered = sorted(r for r in rows if r[0] == "s1")
    expected = sorted(("s1", a[2], b[2]) for a, b in zip(ordered, ordered[1:]))
    assert got == expected


def test_kind_counts_and_touched_items(spark, cohort_tables):
    from shoplens.operators.events import CLICK, ORDER, PAY, kind_counts, touched_items
    actions, _ = cohort_tables
    kept = actions.where("date between '2017-10-15' and '2017-10-18' and user_id in (1, 2)")
    assert {(r.category_id, r["count"]) for r in kind_counts(kept, CLICK).collect()} == {(7, 2)}
    assert {(r.category_id, r["count"]) for r in kind_counts(kept, ORDER).collect()} == {(7, 1), (8, 2), (9, 1)}
    assert {(r.category_id, r["count"]) for r in kind_counts(kept, PAY).collect()} == {(8, 1), (0, 1)}
    assert {r.category_id for r in touched_items(kept).collect()} == {0, 7, 8, 9}


def test_default_stop_list(spark):
    from shoplens.operators.words import stop_list_from_words
    assert [r.word for r in stop_list_from_words(spark).collect()] == list(".?@#$!,=*%")


def test_time_chunks_cut_only_large_groups(spark):
    import collections
    import datetime
    from shoplens.operators.sessions import with_time_chunks
    base = datetime.datetime(2017, 10, 15)
    rows = ([("big", base + datetime.timedelta(seconds=s)) for s in range(12)]
            + [("small", base), ("small", base + datetime.timedelta(hours=5)), ("big", None)])
    df = spark.createDataFrame(rows, "g string, t timestamp_ntz")
    got = with_time_chunks(df, "g", "t", max_rows=3).collect()
    big = collections.Counter(r._chunk for r in got if r.g == "big" and r.t is not None)
    assert len(big) == 4 and max(big.values()) <= 3
    assert {r._chunk for r in got if r.g == "small"} == {0}
    assert [r._chunk for r in got if r.t is None] == [None]


def test_session_details_and_clicks(spark, cohort_tables):
    from shoplens.operators.cohort import session_details
    from shoplens.operators.events import clicks
    actions, _ = cohort_tables
    keyed = session_details(actions)
    assert keyed.columns[0] == "session_id" and sorted(keyed.columns) == sorted(actions.columns)
    assert clicks(actions).count() == 10


def test_running_sum_is_exact(spark):
    import decimal
    from shoplens.streaming.aggregates import running_count, running_sum
    df = spark.createDataFrame([(1, decimal.Decimal("0.10"))] * 3 + [(2, decimal.Decimal("1.25"))],
                               "k int, v decimal(18,2)")
    assert {r.k: r.total for r in running_sum(df, "k", "v").collect()} == \
        {1: decimal.Decimal("0.30"), 2: decimal.Decimal("1.25")}
    assert {r.k: r["count"] for r in running_count(df, "k").collect()} == {1: 3, 2: 1}


def test_only_bad_ids_of_the_cohort_fail_its_counts(spark, cohort_tables):
    actions, users = cohort_tables
    expected = {tuple(r) for r in cohort_category_counts(actions, users, "2017-10-15", "2017-10-18", 20, 40).collect()}
    outside = spark.createDataFrame([action("2017-10-16", 3, None, "7,x"), action("2017-10-16", 9, None, "9" * 30)], VISIT_ACTIONS)
    more = actions.unionAll(outside)
    assert {tuple(r) for r in cohort_category_counts(more, users, "2017-10-15", "2017-10-18", 20, 40).collect()} == expected
    for bad in ("7,x", "9" * 30):
        inside = actions.unionAll(spark.createDataFrame([action("2017-10-16", 1, None, bad)], VISIT_ACTIONS))
        with pytest.raises(Exception, match="not an integer id|CAST_INVALID_INPUT"):
            cohort_category_counts(inside, users, "2017-10-15", "2017-10-18", 20, 40).collect()


def test_rows_that_cannot_be_typed_go_to_quarantine(spark):
    from shoplens.plans.columns import clean_actions
    rows = [action("2017-10-15", 1, 7, "1, 2,"), action("2017-10-15", 1, 7, "9" * 30), action("2017-10-15", 1, 7, "x")]
    rows.append(("no date", *rows[0][1:]))
    clean, bad = clean_actions(spark.createDataFrame(rows, VISIT_ACTIONS))
    assert [r.order_category_ids for r in clean.collect()] == [[1, 2]]
    assert sorted(map(str, bad.collect())) == sorted(map(str, spark.createDataFrame(rows[1:], VISIT_ACTIONS).collect()))

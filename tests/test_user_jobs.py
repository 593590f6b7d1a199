"""Recommendation, sampling and user jobs against brute force and against the bounds their results must keep."""

from __future__ import annotations

import itertools
import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.operators.baskets import basket_blocks, co_occurrences, similar_items
from shoplens.operators.clusters import clustered
from shoplens.operators.profile import column_profile
from shoplens.operators.sampling import sample_per_group
from shoplens.plans import recommendations, sessions, users
from shoplens.sources.tables import SCHEMAS, VISIT_ACTIONS
from tests.conftest import data_dir


def write_actions(spark, folder: str, rows: list[dict]) -> str:
    """An action log holding ``rows``; columns they leave out are NULL."""
    data = [tuple(row.get(f.name) for f in VISIT_ACTIONS.fields) for row in rows]
    spark.createDataFrame(data, VISIT_ACTIONS).write.parquet(os.path.join(folder, "visit_actions.parquet"))
    return folder


@pytest.fixture(scope="module")
def baskets():
    """Made-up baskets, one of which holds nearly all items."""
    chance = random.Random(4)
    found = {b: set(chance.sample(range(60), chance.randint(1, 6))) for b in range(80)}
    return found | {999: set(range(55))}


def pair_counts(baskets) -> Counter:
    return Counter(pair for items in baskets.values() for pair in itertools.combinations(sorted(items), 2))


@pytest.mark.parametrize("block_items", [1, 7, 256])
def test_co_occurrences_match_brute_force_for_any_block_size(spark, baskets, block_items):
    df = spark.createDataFrame([(b, i) for b, items in baskets.items() for i in items], "basket long, item long")
    got = {(r.a, r.b): r.together for r in co_occurrences(df, block_items).collect()}
    assert got == pair_counts(baskets)


def test_large_baskets_are_paired_in_many_rows(spark):
    df = spark.range(4_000).select(F.lit(1).cast("long").alias("basket"), F.col("id").alias("item"))
    rows = basket_blocks(df).select(F.size("left").alias("l"), F.size("right").alias("r")).collect()
    assert len(rows) == 16 * 17 // 2 and max(max(r.l, r.r) for r in rows) < 400


def test_similar_items_match_brute_force(spark, baskets):
    df = spark.createDataFrame([(b, i) for b, items in baskets.items() for i in items], "basket long, item long")
    size = Counter(i for items in baskets.values() for i in items)
    expected = defaultdict(list)
    for (a, b), n in pair_counts(baskets).items():
        if n >= 2:
            expected[a].append((-n / (size[a] + size[b] - n), b, n))
            expected[b].append((-n / (size[a] + size[b] - n), a, n))
    wanted = [(i, rank, b, n, -s) for i, found in expected.items() for rank, (s, b, n) in enumerate(sorted(found)[:3], 1)]
    assert sorted(map(tuple, similar_items(df, 3).collect())) == sorted(wanted)


def test_sample_draws_the_exact_share_of_each_group(spark):
    sizes = {"a": 1, "b": 100, "c": 101, "d": 20_000}
    rows = [(f"{g}{i}", g) for g, n in sizes.items() for i in range(n)]
    df = spark.createDataFrame(rows, "key string, grp string").repartition(5)
    drawn = {seed: sample_per_group(df, "grp", "key", 100, seed).collect() for seed in (1, 2)}
    for found in drawn.values():
        assert Counter(r.grp for r in found) == {g: -(-n // 100) for g, n in sizes.items()}
        assert len({r.key for r in found}) == len(found)
    assert set(drawn[1]) != set(drawn[2]) and set(drawn[1]) == set(sample_per_group(df, "grp", "key", 100, 1).collect())


def test_sample_is_fair(spark):
    """Over many groups, the keys at each position are drawn about equally often."""
    df = spark.createDataFrame([(f"{g}-{i}", g) for g in range(400) for i in range(20)], "key string, grp int")
    seen = Counter(r.key.split("-")[1] for r in sample_per_group(df, "grp", "key", 4).collect())
    assert sum(seen.values()) == 2000 and len(seen) == 20 and 65 <= min(seen.values()) and max(seen.values()) <= 135


def test_sampled_sessions_write_all_their_actions(spark, scratch):
    time = lambda i: f"2017-10-01 {i % 3:02}:00:{i % 60:02}"
    rows = [{"date": "2017-10-01", "session_id": f"s{i % 400}", "page_id": i, "action_time": time(i % 400)} for i in range(1200)]
    rows += [{"date": "2017-10-01", "session_id": s, "page_id": 7, "action_time": "not a time"} for s in ("s1", "never")] * 2
    found = sessions.sampled_sessions(spark, write_actions(spark, f"{scratch}/in", rows), output=f"{scratch}/out").collect()
    assert Counter(r.hour for r in found) == {f"2017-10-01_0{h}": 2 for h in range(3)}
    written = spark.read.parquet(f"{scratch}/out/actions")
    assert written.schema == SCHEMAS["visit_actions"]
    drawn = {r.session_id for r in found}
    expected = Counter(tuple(r.get(f) for f in written.columns) for r in rows if r["session_id"] in drawn)
    assert Counter(map(tuple, written.collect())) == expected
    assert {r.session_id: r.actions for r in found} == Counter(r["session_id"] for r in rows if r["session_id"] in drawn)


def segment_figures(points: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Share of points no farther from their own centre than from any other, and the summed squared distance."""
    centres = np.array([points[labels == s].mean(axis=0) for s in np.unique(labels)])
    distance = ((points[:, None] - centres[None]) ** 2).sum(axis=2)
    own = distance[np.arange(len(points)), np.searchsorted(np.unique(labels), labels)]
    return float((own <= distance.min(axis=1) + 1e-12).mean()), float(own.sum())


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_user_segments_are_tight(spark, tables):
    root = data_dir(tables)
    segment = {r.user_id: r.segment for r in users.user_segments(spark, root).collect()}
    activity = users.user_activity(users._known_users(spark, root)).collect()
    assert {r.user_id for r in activity} == set(segment) and set(segment.values()) == set(range(5))
    counts = np.array([(r.sessions, r.clicks, r.orders, r.pays) for r in activity])
    points, labels = np.log1p(counts), np.array([segment[r.user_id] for r in activity])
    assert len({(*c, s) for c, s in zip(map(tuple, counts), labels)}) == len(set(map(tuple, counts)))
    near, spread = segment_figures(points, labels)
    chance, best = np.random.default_rng(1), math.inf
    for _ in range(30):  # plain k-means from random points
        centres = points[chance.choice(len(points), 5, replace=False)]
        for _ in range(50):
            own = ((points[:, None] - centres[None]) ** 2).sum(axis=2).argmin(axis=1)
            centres = np.array([points[own == s].mean(axis=0) if (own == s).any() else centres[s] for s in range(5)])
        best = min(best, segment_figures(points, own)[1])
    assert near >= 0.98 and spread <= 1.05 * best


@pytest.mark.parametrize("different, clusters", [(0, 0), (1, 1), (3, 3), (5, 5), (6, 5)])
def test_few_points_fill_as_many_clusters_as_they_can(spark, different, clusters):
    rows = [(float(i % different), 0.0) for i in range(40 if different else 0)]
    found = clustered(spark.createDataFrame(rows, "x double, y double"), ["x", "y"], 5).collect()
    assert len(found) == len(rows) and len({r.cluster for r in found}) == clusters
    assert len({(r.x, r.cluster) for r in found}) == different


def test_few_points_are_one_task_in_each_round_of_clustering(spark):
    context = spark.sparkContext
    context.setJobGroup("few-points", "clustering")
    clustered(spark.range(2000).selectExpr("double(id % 97) AS x", "double(id % 31) AS y"), ["x", "y"], 5)
    context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup("few-points") for s in tracker.getJobInfo(job).stageIds]
    rounds = [s.numTasks for s in stages if s and "KMeans" in s.name]
    assert len(rounds) > 10 and set(rounds) == {1}


def test_likely_buyers_rank_as_well_as_sessions_do(spark):
    root = data_dir("sf0.1")
    chance = {r.user_id: r.chance for r in users.likely_buyers(spark, root).collect()}
    log = users._known_users(spark, root)
    buyers = {r.user_id for r in log.where("date > '2017-10-21' AND date <= '2017-10-28' AND order_category_ids <> ''").collect()}
    count = {r.user_id: r.n for r in log.where("date <= '2017-10-21'").groupBy("user_id")
             .agg(F.count_distinct("session_id").alias("n")).collect()}
    assert set(chance) == set(count) and all(0 <= c <= 1 for c in chance.values())

    def ranking(score: dict) -> float:
        """The chance that a buyer has a higher score than another user."""
        good, bad = (np.array([s for u, s in score.items() if (u in buyers) == b]) for b in (True, False))
        bad.sort()
        return float((np.searchsorted(bad, good) + np.searchsorted(bad, good, "right")).mean() / 2 / len(bad))
    assert ranking(chance) >= ranking(count) - 0.02
    assert abs(np.mean(list(chance.values())) - len(buyers & set(chance)) / len(chance)) < 0.1


def test_recommendations_are_new_popular_products(spark, scratch):
    orders = {1: "1,2,3", 2: "1, 2", 3: "1", 4: "4,5,6,7,8,9,10,11,12,13,14", 5: ""}
    rows = [{"date": "2017-10-20", "session_id": "s", "user_id": u, "order_product_ids": o} for u, o in orders.items()]
    rows.append({"date": "2017-10-22", "session_id": "s", "user_id": 3, "order_product_ids": "2,99"})
    got = recommendations.product_recommendations(spark, write_actions(spark, scratch, rows)).collect()
    per_user = defaultdict(dict)
    for r in got:
        per_user[r.user_id][r.rank] = r.product_id
    everything = [1, 2, *range(3, 15)]
    for user, order in list(orders.items())[:4]:
        own = {int(x) for x in order.split(",")}
        expected = [p for p in everything if p not in own][:10]
        assert [per_user[user][rank] for rank in range(1, len(expected) + 1)] == expected
    assert set(per_user) == {1, 2, 3, 4}


def test_jobs_return_nothing_for_an_empty_log(spark, scratch):
    root = write_actions(spark, scratch, [])
    for job in (recommendations.similar_products, recommendations.product_recommendations, recommendations.unpaid_orders,
                sessions.sampled_sessions, sessions.search_conversions, sessions.peak_concurrent_sessions,
                users.user_retention, users.user_segments, users.likely_buyers):
        assert job(spark, root).collect() == []


def test_profile_compares_numbers_by_value_and_text_by_code_point(spark):
    df = spark.createDataFrame([(9, "b"), (10, " "), (None, ""), (-3, "B"), (10, None)], "n long, `odd name` string")
    assert {r.column_name: tuple(r)[1:] for r in column_profile(df).collect()} == {
        "n": (5, 1, 0, 3, "-3", "10"), "odd name": (5, 1, 2, 4, "", "b")}

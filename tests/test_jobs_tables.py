"""Jobs without result SQL, checked against brute-force results, exact round
trips or their stated error bounds on the sf0.01 and odd tables."""

from __future__ import annotations

import collections
import decimal
import json
import os

import pytest
from pyspark.sql import functions as F

from shoplens.plans import activity, categories, columns, orders, words
from shoplens.sources.tables import read_table
from shoplens.streaming import turnover
from tests.conftest import data_dir
from tests.helpers import bag, duck

TABLES = ["sf0.01", "odd"]


def java_split(v):
    if v is None:
        return []
    if v == "":
        return [""]
    parts = v.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def all_tokens(spark, root):
    values = [r.value for r in read_table(spark, root, "text_lines").select("value").collect()]
    return [t for v in values for t in java_split(v)]


@pytest.mark.parametrize("tables", TABLES)
def test_distinct_words_within_three_percent(spark, tables):
    root = data_dir(tables)
    exact = len(set(all_tokens(spark, root)))
    est = words.distinct_words_approx(spark, root).first()[0]
    assert abs(est - exact) <= 0.03 * exact


@pytest.mark.parametrize("tables", TABLES)
def test_frequent_words_bounds(spark, tables):
    root = data_dir(tables)
    toks = all_tokens(spark, root)
    n, true = len(toks), collections.Counter(toks)
    got = {r.word: r["count"] for r in words.frequent_words_approx(spark, root).collect()}
    for w, c in true.items():
        if c >= 0.002 * n:
            assert w in got
    for w, c in got.items():
        assert true[w] >= 0.001 * n
        assert abs(c - true[w]) <= 0.001 * n


@pytest.mark.parametrize("tables", TABLES)
def test_unique_users_within_five_percent(spark, tables):
    root = data_dir(tables)
    con = duck(root)
    exact = dict(con.execute("SELECT date, count(DISTINCT user_id) FROM visit_actions GROUP BY 1").fetchall())
    for r in activity.daily_unique_users_approx(spark, root).collect():
        assert abs(r.users - exact[r.date]) <= 0.05 * exact[r.date]
    exact = dict(con.execute("SELECT click_category_id, count(DISTINCT user_id) FROM visit_actions "
                             "WHERE user_id IS NOT NULL AND click_category_id <> 0 GROUP BY 1").fetchall())
    got = activity.category_unique_users_approx(spark, root).collect()
    assert {r.category_id for r in got} == set(exact)
    for r in got:
        assert abs(r.users - exact[r.category_id]) <= 0.05 * exact[r.category_id]


@pytest.mark.parametrize("tables", TABLES)
def test_price_quantiles_rank_error(spark, tables):
    root = data_dir(tables)
    decoded = orders.decoded_orders(spark, root).select("province_id", "price").collect()
    prices = collections.defaultdict(list)
    for r in decoded:
        prices[r.province_id].append(r.price)
    for r in orders.order_price_quantiles_approx(spark, root).collect():
        ps = sorted(prices[r.province_id])
        n = len(ps)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, p in enumerate(ps) if p == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("tables", TABLES)
def test_turnover_hash_and_report_format_totals(spark, tables):
    root = data_dir(tables)
    totals = {r.province_id: r.turnover for r in orders.batch_province_turnover(spark, root).collect()}

    def fmt(d: decimal.Decimal) -> str:
        q = d.quantize(decimal.Decimal("0.001"), rounding=decimal.ROUND_HALF_EVEN)
        return f"{q:,.3f}".rstrip("0").rstrip(".")
    served = {r.field: r.value for r in turnover.turnover_hash(spark, root).collect()}
    assert served == {str(p): fmt(t) for p, t in totals.items()}
    lines = {r.province_id: r.line for r in orders.turnover_report(spark, root, "2017-10-29 00:00:00").collect()}
    assert lines == {p: f"{p}--->{fmt(t)}" for p, t in totals.items()}


@pytest.mark.parametrize("tables", TABLES)
def test_publish_orders_round_trips(spark, tables):
    root = data_dir(tables)
    published = orders.publish_orders(spark, root).collect()
    decoded = orders.decoded_orders(spark, root).collect()
    got = collections.Counter()
    for r in published:
        body = json.loads(r.value, parse_float=decimal.Decimal)
        assert set(body) == {"orderId", "provinceId", "price"} and r.key == body["orderId"]
        got[(body["orderId"], body["provinceId"], decimal.Decimal(body["price"]))] += 1
    assert got == collections.Counter((r.order_id, r.province_id, r.price) for r in decoded)


@pytest.mark.parametrize("tables", TABLES)
def test_cleaned_actions_split_is_whole(spark, tables):
    root = data_dir(tables)
    raw = read_table(spark, root, "visit_actions")
    clean, bad = columns.clean_actions(raw)
    assert clean.count() + bad.count() == raw.count()
    written = columns.cleaned_visit_actions(spark, root)
    assert written.count() == clean.count()
    assert written.where(F.col("action_time").isNull() | F.col("user_id").isNull()).count() == 0
    assert dict(written.dtypes)["order_category_ids"] == "array<bigint>"


def test_table_preview_rows_come_from_the_table(spark):
    root = data_dir("odd")
    got = bag(categories.table_preview(spark, root).collect())
    table = bag(read_table(spark, root, "visit_actions").collect())
    assert sum(got.values()) == 20 and not (got - table)


def test_run_date_stamp(spark):
    got = columns.run_date_stamp(spark, data_dir("odd"))
    assert {r.run_date for r in got.collect()} == {"2017-10-29"}


@pytest.mark.parametrize("tables", TABLES)
def test_streamed_deduplicated_turnover_equals_batch(spark, tables):
    from shoplens.sources.streams import read_table_stream
    from shoplens.streaming.runner import StreamRun, await_all
    root = data_dir(tables)
    run = StreamRun.fresh(spark, "dedup-test")
    await_all([turnover.start_deduplicated_turnover(read_table_stream(spark, root, "order_messages"), run,
                                                    interval=None)])
    got = bag(turnover.deduplicated_turnover(spark, run).collect())
    assert got == bag(orders.province_turnover_deduplicated(spark, root).collect())


def test_stream_results_do_not_depend_on_batching(spark, tmp_path):
    from shoplens.operators.events import action_events, count_events
    from shoplens.operators.words import tokens, word_count
    from shoplens.sources.streams import read_files_stream
    from shoplens.sources.tables import TEXT_LINES, VISIT_ACTIONS
    from shoplens.streaming.category_counts import current_category_counts, start_category_counts
    from shoplens.streaming.runner import StreamRun, await_all
    from shoplens.streaming.word_counts import current_counts, start_running_word_count
    root = data_dir("odd")
    actions, lines = read_table(spark, root, "visit_actions"), read_table(spark, root, "text_lines")
    # The odd tables re-laid as five landed files each, consumed one file per batch.
    actions.repartition(5).write.parquet(str(tmp_path / "actions"))
    lines.repartition(5).write.parquet(str(tmp_path / "lines"))
    run_a, run_w = StreamRun(str(tmp_path / "run_a")), StreamRun(str(tmp_path / "run_w"))
    await_all([
        start_category_counts(read_files_stream(spark, str(tmp_path / "actions"), VISIT_ACTIONS, 1), run_a,
                              interval=None),
        start_running_word_count(read_files_stream(spark, str(tmp_path / "lines"), TEXT_LINES, 1)
                                 .select("value"), run_w, interval=None, show=0)])
    commits = os.listdir(os.path.join(run_a.checkpoint("counts"), "commits"))
    assert len([name for name in commits if name.isdigit()]) == 5
    batch_counts = count_events(action_events(actions, []), [], id_name="category_id")
    assert bag(current_category_counts(spark, run_a).collect()) == bag(batch_counts.collect())
    assert bag(current_counts(spark, run_w).collect()) == bag(word_count(tokens(lines)).collect())

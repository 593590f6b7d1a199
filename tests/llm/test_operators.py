"""Corpus operators against brute force on small made-up texts, odd rows included."""

from __future__ import annotations

import itertools
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.llm import line_dedup, repeated_text
from shoplens.llm.components import component_roots
from shoplens.llm.exact_search import exact_top_k
from shoplens.llm.line_dedup import line_classes, without_repeated_lines
from shoplens.llm.mixing import mixed_documents, placed, taken
from shoplens.llm.multi_index import nearest
from shoplens.llm.ngram_join import ngram_classes, one_of_each
from shoplens.llm.packing import pack, token_pieces
from shoplens.llm.quality import QualityModel, quality_scores
from shoplens.llm.repeated_text import remove_repeats
from shoplens.llm.suffix_sort import suffix_array
from shoplens.llm.toxicity import toxicity_scores
from shoplens.llm.url_filter import Cascade, judge_urls

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, row string"


def prose(chance: random.Random, words: int) -> list[str]:
    return ["".join(chance.choices("abcdefgh", k=chance.randint(2, 7))) for _ in range(words)]


def texts() -> list[str | None]:
    """Made-up texts: copies, near copies, a shared passage, a repetitive, a long, an empty and a null one."""
    chance = random.Random(3)
    base = prose(chance, 300)
    passage = " ".join(prose(chance, 90))
    near = [*base[:150], "changed", *base[151:]]
    out = [" ".join(base), " ".join(base), " ".join(near), "", None, " \n\t ", "one two", "one two", "é" * 700, "ab " * 500,
           " ".join(prose(chance, 6000))]
    out += [f"{' '.join(prose(chance, 50))}\nA line that several documents share, number 1{i % 3}\n{passage}" for i in range(6)]
    return out + [" ".join(prose(chance, chance.randint(1, 80))) for _ in range(20)]


@pytest.fixture(scope="module")
def rows():
    found = [(i, t, "en", None if i % 7 == 0 else f"s{i % 4}", 1, "clash", "clash") for i, t in enumerate(texts())]
    return [*found, found[0], (None, "a row without an id but with words", "en", "s1", 1, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def shingles(text: str | None) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_all_pairs(docs, rows):
    sets = [shingles(r[1]) for r in rows]
    links = Counter()
    for i, a in enumerate(sets):
        near = sum(1 for j, b in enumerate(sets) if i != j and a and b and len(a & b) >= 0.8 * len(a | b))
        links[rows[i][0], near] += 1
    found = ngram_classes(docs).collect()
    assert Counter((r.doc_id, r.links) for r in found) == links
    assert {r.doc_id for r in found if r.class_id == 0} == {0, 1, 2}
    kept = one_of_each(docs)
    assert kept.columns == docs.columns
    assert {0, 3, 4, 6, None} <= {r.doc_id for r in kept.collect()} and kept.where("doc_id in (0, 1, 2, 7)").count() == 1


def test_crowded_buckets_find_the_same_links(docs):
    few = {(r.doc_id, r.links) for r in ngram_classes(docs, bucket_rows=2, recall=0.9999).collect()}
    assert few == {(r.doc_id, r.links) for r in ngram_classes(docs).collect()}


def test_repeated_strings_are_removed_wherever_they_stand(docs, rows):
    data = [(r[1] or "").encode() for r in rows]
    seen = Counter(t[i:i + 400] for t in data for i in range(len(t) - 399))
    expected = Counter()
    for row, text in zip(rows, data):
        gone = bytearray(len(text))
        for i in range(len(text) - 399):
            if seen[text[i:i + 400]] > 1:
                gone[i:i + 400] = b"\1" * 400
        expected[row[0], bytes(b for b, x in zip(text, gone) if not x)] += 1
    assert Counter((r.doc_id, bytes(r.kept)) for r in remove_repeats(docs).collect()) == expected


def test_no_task_sorts_more_of_an_anchor_than_a_shard_takes(spark, monkeypatch):
    chance = random.Random(5)
    letters = lambda n: "".join(chance.choices("abcdefgh", k=n))
    passage, most = letters(900), 5000
    texts = [letters(300) + passage + letters(300) for _ in range(40)]
    sort_shards = repeated_text._sort_shards

    def watched(length):
        def run(frames):
            def small(frame):
                assert frame["bytes"].str.len().groupby(frame["anchor"]).sum().le(most).all()
                return frame
            return sort_shards(length)(map(small, frames))
        return run
    monkeypatch.setattr(repeated_text, "SHARD_BYTES", most)
    monkeypatch.setattr(repeated_text, "_sort_shards", watched)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    places = Counter(x[i:i + 400] for x in texts for i in range(len(x) - 399))
    for r in remove_repeats(docs).collect():
        text = texts[r.doc_id]
        gone = {k for i in range(len(text) - 399) if places[text[i:i + 400]] > 1 for k in range(i, i + 400)}
        assert bytes(r.kept).decode() == "".join(c for k, c in enumerate(text) if k not in gone)


@pytest.mark.parametrize("letters", [1, 2, 4, 255])
def test_suffix_array_orders_all_suffixes(letters):
    text = np.random.default_rng(letters).integers(0, letters + 1, 600).astype(np.uint8)
    assert suffix_array(text, 600).tolist() == sorted(range(600), key=lambda i: text[i:].tobytes())


def test_pieces_are_the_tokenizers_ids_and_sequences_are_full(docs, rows):
    from tokenizers import Tokenizer
    ids = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = Counter()
    for row in rows:
        own = np.array([*ids.encode(row[1] or "", add_special_tokens=False).ids, 0], "<u4")
        first = (len(own) - 1) % 2048 + 1
        for end in range(first, len(own) + 1, 2048):
            start = max(0, end - 2048) if end > first else 0
            expected[row[0], start, end - start, zlib.crc32(own[start:end].tobytes())] += 1
    packed = pack(token_pieces(docs)).toPandas()
    got = Counter((None if np.isnan(r.doc_id) else int(r.doc_id), r.start, r.length, r.ids_crc32) for r in packed.itertuples())
    assert got == expected
    laid = packed.sort_values(["sequence_id", "offset"])
    assert (laid.groupby("sequence_id")["length"].cumsum() - laid["length"] == laid["offset"]).all()
    assert packed["sequence_id"].nunique() == -(-packed["length"].sum() // 2048)


def test_the_mix_meets_its_targets(docs, rows):
    places = placed(docs)
    found = taken(places, block_words=8).toPandas()
    assert len(found) == len(rows) and (found["taken"] <= 3 * found["size"]).all()
    by_source = found.groupby(found["source"].fillna("null")).agg(size=("size", "sum"), target=("target", "max"), taken=("taken", "sum"))
    assert by_source["target"].sum() == pytest.approx(by_source["size"].sum())
    assert (by_source["target"] <= 3 * by_source["size"] + 1e-6).all()
    assert (abs(by_source["taken"] - by_source["target"]) <= 16 + 0.02 * by_source["target"]).all()
    mixed = mixed_documents(docs, block_words=8)
    assert mixed.columns == docs.columns
    words = mixed.select(F.sum(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")))).first()[0]
    assert words == found["taken"].sum()


def test_the_mix_never_joins_separate_passages(spark):
    texts = {i: " ".join(f"{i}-{k}" for k in range(200)) for i in range(12)}
    docs = spark.createDataFrame([(i, x, "abc"[i % 3]) for i, x in texts.items()], "doc_id long, text string, source string")
    mixed = mixed_documents(docs, block_words=8).collect()
    assert any(r.text != texts[r.doc_id] for r in mixed)
    assert all(f" {r.text} " in f" {texts[r.doc_id]} " for r in mixed)


def test_lines_within_one_edit_are_one_class(spark):
    lines = ["The same line in two documents.", "The same line in two documents!", "The same line in two documents",
             "Another line that stands alone here", "short", "shorn"]
    docs = spark.createDataFrame([(1, "\n".join(lines)), (2, lines[1] + "\n\n" + "short"), (3, None), (4, ""), (5, lines[0])],
                                 "doc_id long, text string")
    firsts = {(r.doc_id, r.line): (r.first_doc_id, r.first_line) for r in line_classes(docs).collect()}
    assert firsts == {(1, 0): (1, 0), (1, 1): (1, 0), (1, 2): (1, 0), (1, 3): (1, 3), (1, 4): (1, 4), (1, 5): (1, 5),
                      (2, 0): (1, 0), (2, 2): (1, 4), (5, 0): (1, 0)}
    kept = {r.doc_id: r.text for r in without_repeated_lines(docs).collect()}
    assert kept == {1: "\n".join([lines[0], *lines[3:]]), 3: None, 4: ""}


def test_long_lines_may_differ_in_words(spark):
    words = [f"word{i}" for i in range(60)]
    def line(size, *changed):
        return " ".join("replacement" if i in changed else x for i, x in enumerate(words[:size]))
    other = "这是为测试编写的一个没有空格的很长的句子它只在两个字上有所不同因此应当被视为同一行文字而不是两行不同的文字对吧"
    # The sentence in other is made up for this test.
    lines = [line(12), line(12, 5), line(11), line(30, 3), line(30, 3, 9, 20), line(60), line(60, 0, 31), line(60, 7, 8, 40, 50, 51),
             " ".join(words[:20] + words[21:30] + ["end"]), other, other.replace("测", "考").replace("同一", "同样"), line(10, 2), line(10, 6)]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    firsts = {r.doc_id: r.first_doc_id for r in line_classes(docs).collect()}
    assert firsts == {0: 0, 1: 0, 2: 2, 3: 3, 4: 4, 5: 5, 6: 5, 7: 7, 8: 8, 9: 9, 10: 9, 11: 11, 12: 12}


def test_few_keys_find_lines_that_differ_in_a_blank(spark, monkeypatch):
    sizes = {}

    def counted(df, purpose, land=line_dedup.landed):
        found = land(df, purpose)
        sizes.setdefault(purpose, found.count())
        return found
    monkeypatch.setattr(line_dedup, "landed", counted)
    lines = []
    for size in range(12, 47):
        words = [f"word{size}x{i}" for i in range(size)]
        at = size * 7 % (size - 1) + 1
        lines += [" ".join(words), " ".join(words[:at]) + " ".join(words[at:])]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    assert {r.doc_id: r.first_doc_id for r in line_classes(docs).collect()} == {i: i - i % 2 for i in range(len(lines))}
    assert sizes["line-keys"] <= 3 * len(lines)


def test_many_lines_that_share_a_half_are_divided_again(spark):
    numbered = [f"All of these lines begin alike and end in {i:04d}" for i in range(0, 3000, 20)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*numbered, numbered[7][:-1] + "5"])], "doc_id long, text string")
    near = lambda a, b: sum(x != y for x, y in zip(a, b)) <= 1
    group = list(range(len(numbered) + 1))
    all_lines = [r.text for r in docs.orderBy("doc_id").collect()]
    for i, a in enumerate(all_lines):
        for j in range(i):
            if near(a, all_lines[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert {r.doc_id: r.first_doc_id for r in line_classes(docs).collect()} == dict(enumerate(group))


def test_cascade_is_exact_for_its_universe(spark):
    keys = spark.range(60_000).select(F.concat(F.lit("k"), "id").alias("key"))
    cascade = Cascade(keys.where("key LIKE '%7'"), keys, bits_per_key=2.0)
    assert len(cascade.levels) > 1
    assert keys.where(cascade.contains(F.col("key")) != F.col("key").like("%7")).count() == 0


def test_the_longest_rule_decides(spark):
    urls = ["http://A.Example.NET/en/x", "http://example.net/de", "http://example.net", "https://x.org?/fr/", None, "no scheme", "http://net/?q"]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    rules = spark.createDataFrame([("net/", "block"), ("example.net/en/", "allow")], "rule string, verdict string")
    found = [(r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules).orderBy("page_id").collect()]
    assert found == [("a.example.net", "/en/x", "example.net/en/", "allow"), ("example.net", "/de", "net/", "block"),
                     ("example.net", "", None, "allow"), ("x.org", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
                     ("net", "/", "net/", "block")]


def test_vector_searches(spark):
    chance = np.random.default_rng(1)
    whole = chance.integers(-9, 9, (700, 6)).astype(float)
    odd = [(9001, None), (9002, [1.0, None] * 3), (9003, [float("nan")] * 6), (9004, [1.0]), (3, whole[3].tolist())]
    items = spark.createDataFrame([*((i, v.tolist()) for i, v in enumerate(whole)), *odd], "id long, vector array<double>")
    queries = items.where("id % 20 = 0")
    ids, vectors = np.append(np.arange(700), 3), np.vstack([whole, whole[3]])

    def best(i: int) -> list[tuple[int, float]]:
        order = sorted((-(vectors[j] @ whole[i]), ids[j]) for j in range(701) if ids[j] != i)
        return [(int(j), -s) for s, j in order[:20]]

    found: dict[int, list] = {}
    for r in exact_top_k(items, queries, block_rows=100).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.id, r.score))
    assert found == {i: best(i) for i in range(0, 700, 20)}
    near = {(r.query_id, r.id) for r in nearest(items, queries, centres=8, share=0.9).collect()}
    wanted = {(i, j) for i in found for j, _ in best(i)}
    assert len(near & wanted) >= 0.9 * len(wanted)


@pytest.mark.parametrize("score, column, limit", [(quality_scores, "quality", 0.3), (toxicity_scores, "toxic", 0.5)])
def test_models_on_documents_they_did_not_learn_from(spark, score, column, limit):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    docs = docs.join(labels.select("doc_id"), "doc_id", "left_semi")
    odd = spark.createDataFrame([(-1, None, "en", "s", 0), (-2, "", "en", "s", 0)], docs.schema)
    found = score(docs.unionAll(odd), labels).join(labels, "doc_id", "left").toPandas()
    assert found["score"].between(0, 1).all() and len(found[found["doc_id"] < 0]) == 2
    test = found[found["held_out"] & found[column].notna()]
    assert ((test["score"] >= limit) == (test[column] == 1)).mean() > 0.97


def test_quality_is_learnt_in_a_task(spark, monkeypatch):
    def fit(*sample):
        raise AssertionError("fitted in the calling process")
    monkeypatch.setattr(QualityModel, "fit", fit)
    docs = spark.createDataFrame([(i, "some plain words here" if i % 2 else "!! 77 @@ ## 1234") for i in range(40)], "doc_id long, text string")
    found = quality_scores(docs, docs.selectExpr("doc_id", "int(doc_id % 2) AS quality")).collect()
    assert len(found) == 40 and all((r.score > 0.5) == bool(r.doc_id % 2) for r in found)


@pytest.mark.parametrize("score, without", [(quality_scores, 0.5), (toxicity_scores, 0.0)])
def test_scores_without_labels_or_documents(spark, docs, score, without):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert {r.score for r in score(docs, labels).collect()} == {without}
    known = spark.createDataFrame([(i, 1, 1) for i in range(9)], labels.schema)
    assert score(docs.limit(0), known).collect() == []


def test_empty_tables_give_empty_results(docs):
    none = docs.limit(0)
    for result in (ngram_classes(none), one_of_each(none), remove_repeats(none), pack(token_pieces(none)), taken(placed(none)),
                   mixed_documents(none), line_classes(none), without_repeated_lines(none)):
        assert result.count() == 0
    vectors = none.select(F.col("doc_id").alias("id"), F.array(F.lit(1.0)).alias("vector"))
    assert exact_top_k(vectors, vectors).count() == 0 and nearest(vectors, vectors).count() == 0


def test_crowded_templates_need_few_links(spark):
    """Lines of one template are linked to one of them, not to each other."""
    words = [f"word{i}" for i in range(30)]
    one = [" ".join([*words[:7], f"number{n}", *words[8:]]) for n in range(400)]
    both = [" ".join([*words[:20], f"left{n % 20}", *words[21:29], f"right{n // 20}"]) for n in range(400)]
    texts = spark.createDataFrame([(i, t) for i, t in enumerate(one + both)], "line_hash long, text string")
    letters = texts.select("line_hash", line_dedup._as_letters(F.split("text", " ")).alias("text"))
    links = line_dedup._links(letters, 1)
    assert links.count() < 20 * 800
    classes = component_roots(links)
    assert {r.root for r in classes.collect()} == {0, 400} and classes.count() == 798


def test_line_links_connect_what_all_pairs_connect(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "CROWD", 3)
    chance = random.Random(11)
    for edits, letters in ((1, "ab"), (2, "abc"), (3, "abcdefgh")):
        texts = sorted({"".join(chance.choices(letters, k=chance.randint(4 + 2 * edits, 7 + 2 * edits))) for _ in range(60)})

        def distance(a, b):
            row = list(range(len(b) + 1))
            for i, x in enumerate(a, 1):
                row, last = [i], row
                for j, y in enumerate(b, 1):
                    row.append(min(row[-1] + 1, last[j] + 1, last[j - 1] + (x != y)))
            return row[-1]
        group = list(range(len(texts)))
        for i, j in itertools.combinations(range(len(texts)), 2):
            if group[i] != group[j] and distance(texts[i], texts[j]) <= edits:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
        df = spark.createDataFrame(list(enumerate(texts)), "line_hash long, text string")
        roots = {r.node: r.root for r in component_roots(line_dedup._links(df, edits)).collect()}
        assert [roots.get(i, i) for i in range(len(texts))] == group

"""Exact duplicates against grouping in plain Python, with texts frequent enough for both paths."""

from __future__ import annotations

from collections import Counter
from hashlib import sha256

import pytest

from shoplens.llm import exact_dedup
from shoplens.llm.exact_dedup import distinct_texts, exact_copies

SCHEMA = "doc_id long, text string, digest string, row string, stays string"


@pytest.fixture(params=[1000, 4], ids=["rare texts only", "frequent texts too"])
def share(request, monkeypatch):
    monkeypatch.setattr(exact_dedup, "FREQUENT", request.param)


def rows():
    texts = ["often"] * 40 + [None, "", "", " ", "é", "é", "Often", "often "] + ["twice"] * 2 + ["x" * 100_000] * 2
    found = [(i * 7 % 101, t, "clash", None, "clash") for i, t in enumerate(texts)]
    return [*found, found[0], found[-1], (None, "twice", None, None, None), (None, "alone", None, None, None),
            (None, "alone", None, None, None)]


def test_copies_match_plain_grouping(spark, share):
    data = rows()
    sizes = Counter(t or "" for _, t, *_ in data)
    keep = {}
    for i, t, *_ in data:
        keep[t or ""] = max((x for x in (keep.get(t or ""), i) if x is not None), default=None)
    got = exact_copies(spark.createDataFrame(data, SCHEMA).repartition(4)).collect()
    expected = Counter((i, keep[t or ""], sizes[t or ""], sha256((t or "").encode()).hexdigest()) for i, t, *_ in data)
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == expected
    kept = [r for r in got if r.kept]
    assert len(kept) == len(sizes) and all(r.doc_id == r.keep_id for r in kept)


def test_distinct_texts_keep_all_columns_of_one_row_each(spark, share):
    data = rows()
    docs = spark.createDataFrame(data, SCHEMA).repartition(4)
    got = distinct_texts(docs)
    assert got.columns == docs.columns
    found = got.collect()
    assert Counter(r.text or "" for r in found) == Counter({t or "": 1 for _, t, *_ in data})
    judged = {(r.keep_id, r.text_sha256) for r in exact_copies(docs).collect()}
    assert {(r.doc_id, sha256((r.text or "").encode()).hexdigest()) for r in found} == judged
    assert set(map(tuple, found)) <= set(data)


def test_normalised_texts_and_empty_table(spark):
    from pyspark.sql import functions as F
    docs = spark.createDataFrame([(1, "A b"), (2, "a B"), (3, None)], "doc_id long, text string")
    assert {(r.doc_id, r.keep_id) for r in exact_copies(docs, F.lower("text")).collect()} == {(1, 2), (2, 2), (3, 3)}
    assert exact_copies(docs.limit(0)).collect() == [] and distinct_texts(docs.limit(0)).collect() == []

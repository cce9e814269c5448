"""Mixes of small sources made up for the tests."""

from __future__ import annotations

from collections import defaultdict

import pytest

from hosiery.llm import mixing
from hosiery.llm.mixing import mix_documents

SHAPE = "doc_id long, text string, source string, size long, target int, quality double"


def mixed(frame, **options):
    rows = mix_documents(frame, **options).collect()
    by_source = defaultdict(list)
    for row in rows:
        assert row.taken == row.size * row.copies and 0 <= row.copies <= 3
        by_source[round(row.target, 6), row.source_size].append(row)
    return rows, by_source


@pytest.fixture(scope="module")
def documents(spark):
    texts = [(i, "w " * (1 + i * i % 97), "abc"[i % 3], None, 1, (i % 5) / 2) for i in range(900)]
    odd = [(9000, None, None, None, None, None), (9001, "", "a", 1, 1, None), (9002, "one word 　", None, 1, 1, 1.0), (None, "w w", "b", 1, 1, 1.0)]
    return spark.createDataFrame(texts + odd, SHAPE).repartition(5)


@pytest.mark.parametrize("ranked", [10_000, 3])
def test_sources_reach_their_targets(documents, monkeypatch, ranked):
    monkeypatch.setattr(mixing, "RANKED_ROWS", ranked)
    rows, by_source = mixed(documents)
    assert len(rows) == 904 and len(by_source) == 4
    for (target, _), own in by_source.items():
        assert abs(sum(row.taken for row in own) - target) <= 1
    again, _ = mixed(documents.repartition(2))
    assert sorted(rows, key=str) == sorted(again, key=str)


def test_full_sources_pass_on_their_share(spark):
    # 5 : 2 : 1 of 1000 words would be 625, 250 and 125; the first source stops at 300, the third at 30.
    texts = [(i, "w " * 10, source, 0, 0, None) for source, many in (("a", 10), ("b", 89), ("c", 1)) for i in range(many)]
    _, by_source = mixed(spark.createDataFrame(texts, SHAPE))
    assert {key: sum(row.taken for row in own) for key, own in by_source.items()} == {(300, 100): 300, (670, 890): 670, (30, 10): 30}


def test_preferred_documents_are_taken_more_often(documents):
    rows, by_source = mixed(documents.where("source is not null and doc_id < 900"), prior_column="quality")
    for (target, _), own in by_source.items():
        assert abs(sum(row.taken for row in own) - target) <= 1
        share = [sum(row.taken for row in own if row.doc_id % 5 == k) / sum(row.size for row in own if row.doc_id % 5 == k) for k in range(5)]
        assert share == sorted(share) and share[0] < 0.2 < share[4]


def test_tables_without_words(documents):
    assert mix_documents(documents.limit(0)).count() == 0
    assert [row.taken for row in mix_documents(documents.where("doc_id in (9000, 9001)")).collect()] == [0, 0]

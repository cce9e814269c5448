"""Spelling variants against a plain comparison of all words, on words made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from hosiery.llm import spelling
from hosiery.llm.spelling import document_words, spelling_variants


def one_letter_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def expected(occurrences: list, letters: int = 5, times: int = 3) -> set:
    n = {word: count for word, count in Counter(occurrences).items() if word is not None and len(word) >= letters and count >= times}
    near = {word: [other for other in n if one_letter_apart(word, other)] for word in n}
    best = {word: min(near[word], key=lambda other: (-n[other], other)) for word in n if near[word]}
    form = {word: other for word, other in best.items() if n[other] >= 2 * n[word]}

    def root(word):
        return root(form[word]) if word in form else word
    return {(word, form.get(word), root(word), n[word], len(near[word]), n.get(form.get(word))) for word in n}


def found(frame) -> set:
    rows = [tuple(row) for row in frame.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("tile", [1 << 14, 7])
def test_equals_comparing_all_words(spark, monkeypatch, tile):
    monkeypatch.setattr(spelling, "TILE_WORDS", tile)
    draw = random.Random(5)
    occurrences = [None, "", "aaaaaa", "aaaaa", "tinyy"] * 4
    for _ in range(250):
        word = "".join(draw.choices("abé", k=draw.randint(4, 8)))
        occurrences += [word] * draw.choice([1, 3, 3, 4, 6, 13, 30])
    occurrences += ["long" * 3000, "long" * 3000 + "x"] * 3 + ["long" * 3000] * 5
    words = spark.createDataFrame([(word, 1, "x") for word in occurrences], "word string, n long, near string")
    assert found(spelling_variants(words)) == expected(occurrences)
    assert found(spelling_variants(words, 1, 1)) == expected([word for word in occurrences if word], 1, 1)


def test_forms_lead_to_a_root(spark):
    occurrences = ["colour"] * 40 + ["colours"] * 20 + ["colourss"] * 10 + ["coloursss"] * 5
    rows = {row.word: row for row in spelling_variants(spark.createDataFrame([(w,) for w in occurrences], "word string")).collect()}
    assert {word: row.root for word, row in rows.items()} == dict.fromkeys(["colour", "colours", "colourss", "coloursss"], "colour")
    assert rows["colour"].form is None and rows["coloursss"].form == "colourss"


def test_words_of_documents(spark):
    documents = spark.createDataFrame([(1, "Don't ÀÉ-x 12 abÿ"), (2, None), (3, " 7 "), (None, "Z")], "doc_id long, text string")
    assert [tuple(row) for row in document_words(documents).collect()] == [
        (1, "don"), (1, "t"), (1, "ÀÉ"), (1, "x"), (1, "abÿ"), (None, "z")]
    assert spelling_variants(document_words(documents.limit(0))).count() == 0

"""Spelling variants against a search of all single edits; all words are made up for the tests."""

import random

import pytest

from runnel.llm import spelling


def near(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced code point tells the words apart."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    start = next((k for k in range(len(a)) if a[k] != b[k]), len(a))
    return a[start + (len(a) == len(b)):] == b[start + 1:]


def test_variants_equal_a_search_of_all_pairs(spark):
    draw = random.Random(3)
    words = {"".join(draw.choices("abé", k=draw.randint(1, 6))): 10 ** draw.randint(0, 5) for _ in range(300)}
    words |= {"aaaa": 7, "aaa": 7, "😀ab": 50, "ab": 500}
    found = {row.word: row for row in spelling.spelling_variants(
        spark.createDataFrame([(word, n, "z") for word, n in words.items()], "word string, n long, form string")).collect()}
    assert found.keys() == words.keys()
    forms = {}
    for word, n in words.items():
        others = [other for other in words if near(word, other)]
        best = min(others, key=lambda other: (-words[other], other), default=None)
        forms[word] = best if best is not None and words[best] >= 10 * n else None
        assert (found[word].n, found[word].n_near, found[word].form) == (n, len(others), forms[word])
        assert found[word].form_n == words.get(forms[word])
    for word in words:
        root = word
        while forms[root] is not None:
            root = forms[root]
        assert found[word].root == root
    assert any(forms[row.form] for row in found.values() if row.form)


def test_words_of_texts(spark):
    rows = [(1, "Straßen, STRAßEN ÉCOLIERS x"), (1, None), (None, "straßenĀstraßen"), (2, ""), (3, "a" * 100_000)]
    words = spelling.word_runs(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(row.word for row in words.collect()) == sorted(["straßen"] * 4 + ["École".upper()[0] + "coliers", "a" * 100_000])
    assert [tuple(row) for row in spelling.count_words(words).collect()] == [("straßen", 4)]


def test_odd_words_and_empty_table(spark):
    counts = spark.createDataFrame([(None, 5), ("", 5), ("a", 100), ("a\0", 2), ("\0a", 2)], "word string, n long")
    found = {row.word: (row.form, row.root, row.n_near) for row in spelling.spelling_variants(counts).collect()}
    assert found == {None: (None, None, 0), "": (None, "", 0), "a": (None, "a", 0), "a\0": (None, "a\0", 0), "\0a": (None, "\0a", 0)}
    assert spelling.spelling_variants(counts.limit(0)).count() == 0
    with pytest.raises(ValueError):
        spelling.spelling_variants(counts, ratio=1)

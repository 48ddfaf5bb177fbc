"""Spelling variants of words, found by sorting the rotations of each word (a permuterm index)."""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runnel.llm.common import written

END = "\0"
# What takes part in a comparison: a whole word, or a word without one letter.
# In "aab" leaving out either a gives "ab"; the second is REPEATED.  A whole
# word isn't compared with REPEATED ones, so that no pair is counted twice.
WHOLE, SHORTENED, REPEATED = 0, 1, 3


def word_runs(docs: DataFrame, min_length: int = 7) -> DataFrame:
    """``doc_id, word``: every run of at least ``min_length`` Latin letters (to U+00FF), ``A-Z`` in lower case.

    Repeats stay; a null text has no words.
    """
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit("[A-Za-zÀ-ÿ]+"), F.lit(0))).alias("word"))
    long = runs.where(F.char_length("word") >= min_length)
    ascii_only = F.octet_length("word") == F.char_length("word")
    return long.select("doc_id", F.when(ascii_only, F.lower("word")).otherwise(
        F.translate("word", string.ascii_uppercase, string.ascii_lowercase)).alias("word"))


def count_words(words: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """``word, n`` of every word with at least ``min_length`` code points and ``min_count`` occurrences."""
    return words.where(F.char_length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n")).where(
        F.col("n") >= min_count)


def _rotations(word: Column) -> Column:
    """Rotations of the word with its end marked, once whole and once without each single letter."""
    def around(k: Column, skipped: int) -> Column:
        return F.concat(F.substring(word, k + 1 + skipped, F.char_length(word)), F.lit(END), F.substring(word, F.lit(1), k))

    def letter(k: Column) -> Column:
        return F.substring(word, k, F.lit(1))

    whole = F.transform(F.sequence(F.lit(0), F.char_length(word)),
                        lambda k: F.struct(around(k, 0).alias("prefix"), F.lit(WHOLE).alias("kind")))
    shortened = F.transform(F.sequence(F.lit(0), F.char_length(word) - 1), lambda k: F.struct(
        around(k, 1).alias("prefix"),
        F.when((k > 0) & (letter(k) == letter(k + 1)), REPEATED).otherwise(SHORTENED).alias("kind")))
    return F.concat(whole, shortened)


def nearest_words(counts: DataFrame) -> DataFrame:
    """``word, n_near, best``: for every word with near words, their number and the most frequent one.

    Words are near if one inserted, deleted or replaced code point tells them
    apart.  Rotated so that the edited letter comes last, such words agree in
    all before it.  The rotations are sorted by that prefix, and each group is
    scanned.  A group holds at most one word for each letter of the alphabet
    and one without it.  ``best`` is ``(-n, word)``; ties go to the word that
    sorts first.
    """
    rotated = counts.where(~F.contains("word", F.lit(END)) & (F.col("word") != "")).select(
        "word", "n", F.explode(_rotations(F.col("word"))).alias("at")).select("word", "n", "at.*")
    groups = rotated.groupBy("prefix").agg(F.array_sort(F.collect_list(
        F.struct((-F.col("n")).alias("rank"), "word", "kind"))).alias("members")).where(F.size("members") > 1)
    found = groups.select("members", F.explode("members").alias("one")).select(
        F.col("one.word").alias("word"),
        F.filter("members", lambda other: (other["word"] != F.col("one.word"))
                 & (other["kind"] + F.col("one.kind") != WHOLE + REPEATED)).alias("near")).where(F.size("near") > 0)
    best = F.col("near")[0]
    return found.groupBy("word").agg(F.sum(F.size("near")).alias("n_near"),
                                     F.min(F.struct(best["rank"].alias("rank"), best["word"].alias("word"))).alias("best"))


def spelling_variants(counts: DataFrame, ratio: int = 10) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every row of ``counts`` (``word, n``; distinct words).

    A word's ``form`` is its most frequent near word, if that is at least
    ``ratio`` times as frequent, else null; ``root`` is the last word reached by
    going from form to form.  A word that is null, empty or holds a NUL
    character is near no other.  An empty table gives an empty result.
    """
    if ratio < 2:
        raise ValueError("a form must be at least twice as frequent as its variant")
    counts = written(counts.select("word", "n"), "word_counts")
    near = nearest_words(counts)
    is_form = -F.col("best.rank") >= ratio * F.col("n")
    words = written(counts.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("best.word")).alias("form"), F.when(is_form, -F.col("best.rank")).alias("form_n")), "forms")
    roots = words.where("form is not null").select("word", F.col("form").alias("root"))
    # Every step multiplies the count by the ratio, which bounds the way to a
    # root; each pass doubles the steps taken.
    steps = math.log(max(counts.agg(F.max("n")).first()[0] or 1, 1), ratio)
    for _ in range(math.ceil(math.log2(max(steps, 1)))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = written(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return words.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

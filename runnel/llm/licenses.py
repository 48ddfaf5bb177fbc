"""Licence statements in texts, found through a positional index of the phrases' rarest words.

Everything here is built-in column functions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    """A licence notice: its label, its words, and the phrase that must stand in the text word for word."""

    label: str
    text: str
    phrase: str


# The phrases whose places are counted; each is its own template.
BASE = (
    Template("mit", "under the mit license", "under the mit license"),
    Template("apache-2", "apache license version 2", "apache license version 2"),
    Template("cc-by-nc", "cc by nc", "cc by nc"),
)

# Notices of other common licences, as their publishers word them.
NOTICES = (
    Template("gpl-3", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    Template("gpl-2", "licensed under the gnu general public license version 2", "gnu general public license version 2"),
    *(Template(f"gpl-{n}", "under the terms of the gnu general public license as published by the free software "
               f"foundation either version {n} of the license",
               f"gnu general public license as published by the free software foundation either version {n} of the license")
      for n in (2, 3)),
    Template("lgpl", "under the terms of the gnu lesser general public license", "gnu lesser general public license"),
    Template("agpl", "under the terms of the gnu affero general public license", "gnu affero general public license"),
    Template("mpl-2", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
             "redistribution and use in source and binary forms"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
             "permission is hereby granted free of charge"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose",
             "permission to use copy modify and or distribute"),
)

SHARE_OF_NOTICE = 0.6


def words(text: Column) -> Column:
    """The words of a text: ASCII letters in lower case, digits and all characters beyond ASCII; null has none."""
    return F.filter(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), NOT_WORD), lambda w: w != "")


def rarity_of(docs: DataFrame, vocabulary: list[str]) -> dict[str, float]:
    """Inverse document frequency of each vocabulary word as a lower-case fragment of the texts, over all rows.

    Fragments are what the lookup below searches, so this ranks words by how
    few texts they let through.  One counted row returns.
    """
    row = docs.agg(F.count("*").alias("rows"), *(
        F.count_if(F.contains("text", F.lit(w))).alias(f"w{i}") for i, w in enumerate(vocabulary))).first()
    return {w: math.log((row["rows"] + 1) / (row[f"w{i}"] + 1)) for i, w in enumerate(vocabulary)}


def find_licenses(docs: DataFrame) -> DataFrame:
    """Licence statements of every document, found in one pass after the words' rarity is known.

    Only texts that contain one of the index's words are split.  The index lists each template under the rarest word of its mandatory phrase,
    with the word's position in it.  A text's places of those few words are
    looked up; each gives the start that a template would have, where the
    phrase must stand word for word.  Notices longer than their phrase also need 60%
    of their words at their relative positions.  Repeats and
    overlaps each count.  Returns ``doc_id, n_words, n_base, first_word, last_word,
    base_labels, labels, score``; ``score`` is the share of the best notice found,
    0 without one.  Null and empty texts have no words; repeated rows stay.
    """
    templates = [*BASE, *NOTICES]
    rarity = rarity_of(docs, sorted({w for t in templates for w in t.phrase.split()}))
    anchors = {t: max(t.phrase.split(), key=lambda w: (rarity[w], w)) for t in templates}
    possible = F.rlike("text", F.lit("(?i)" + "|".join(sorted(set(anchors.values())))))
    parts = F.split("text", BETWEEN_WORDS)
    tokens = docs.select(
        "doc_id", "text", F.when(F.length("text") > 0, F.transform(F.array(parts), lambda p: (
            F.size(p) - F.when(F.get(p, F.lit(0)) == "", 1).otherwise(0)
            - F.when(F.element_at(p, -1) == "", 1).otherwise(0)))[0]).otherwise(0).cast("long").alias("n_words"),
        F.when(possible, words(F.col("text"))).otherwise(F.array().cast("array<string>")).alias("words"))
    held = F.transform("words", lambda w, i: F.when(w.isin(sorted(set(anchors.values()))), i))
    postings = tokens.withColumn("places", F.filter(held, lambda i: i.isNotNull()))

    def starts(template: Template) -> Column:
        phrase = template.phrase.split()
        before = phrase.index(anchors[template])
        begins = F.transform(F.filter("places", lambda i: F.get("words", i) == anchors[template]),
                             lambda i: i - F.lit(before))
        return F.filter(begins, lambda s: (s >= 0) & (
            F.slice("words", F.greatest(s, F.lit(0)) + 1, len(phrase)) == F.array(*map(F.lit, phrase))))

    def share(template: Template, found: Column) -> Column:
        notice, phrase = template.text.split(), template.phrase.split()
        shift = next(i for i in range(len(notice)) if notice[i:i + len(phrase)] == phrase)
        aligned = F.transform(found, lambda s: sum(
            (F.when(F.when(s + (i - shift) >= 0, F.get("words", s + (i - shift))) == w, 1.0).otherwise(0.0)
             for i, w in enumerate(notice)), F.lit(0.0)) / len(notice))
        return F.coalesce(F.array_max(aligned), F.lit(0.0))

    placed = postings.select("doc_id", "n_words", "words", *(
        F.when(F.size("places") == 0, F.array().cast("array<int>")).otherwise(starts(t)).alias(f"at{i}")
        for i, t in enumerate(templates)))
    base = F.flatten(F.array(*(f"at{i}" for i in range(len(BASE)))))
    scored = placed.select("doc_id", "n_words", base.alias("base"), *(
        (F.when(F.size(f"at{i}") > 0, F.lit(1.0)) if i < len(BASE) else
         F.when(F.size(f"at{i}") > 0, share(t, F.col(f"at{i}")))).alias(f"share{i}") for i, t in enumerate(templates)))

    def labels(numbers: range, least: float) -> Column:
        found = F.array(*(F.when(F.col(f"share{i}") >= least, templates[i].label) for i in numbers))
        return F.array_join(F.array_sort(F.array_distinct(F.array_compact(found))), ",")

    best = F.greatest(*(F.coalesce(f"share{i}", F.lit(0.0)) for i in range(len(templates))))
    return scored.select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min("base").cast("long").alias("first_word"), F.array_max("base").cast("long").alias("last_word"),
        labels(range(len(BASE)), 0.0).alias("base_labels"),
        labels(range(len(templates)), SHARE_OF_NOTICE).alias("labels"),
        F.least(F.lit(1.0), F.when(best >= SHARE_OF_NOTICE, best).otherwise(0.0)).alias("score"))

"""Training documents that contain benchmark items, found with a BM25 index and block-max WAND."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runnel.llm.common import parts_for

SHINGLE = 5
SIMILARITY = 0.8
PART_SIMILARITY = 0.5
ITEMS_PER_SHARD = 5_000
ITEMS_PER_BLOCK = 16
MAXIMA_AT_ONCE = 4_000_000
K1, B = 1.2, 0.75
WORD = re.compile(r"\w+")
SENTENCE = re.compile(r"(?<=[.?!])\s+|\n+")


def _words(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def question_and_answer(text: str | None) -> tuple[list[str], list[str]]:
    """Words of an item without its last sentence, and of that sentence; a single sentence is all question."""
    parts = [w for w in map(_words, SENTENCE.split(text or "")) if w]
    return ([w for p in parts[:-1] for w in p], parts[-1]) if len(parts) > 1 else (parts[0] if parts else [], [])


class ItemIndex:
    """Inverted index of benchmark items with the largest impact of each word in each block of items.

    Impacts are those of BM25 with every item word weighed once.  An item's
    threshold is the least score that a passage with 80% of its shingles can
    have, so skipping passages below it loses none.
    """

    def __init__(self, items: list[tuple[int, list[str], list[str]]]):
        self.ids = [i for i, _, _ in items]
        self.question, self.answer = [q for _, q, _ in items], [a for _, _, a in items]
        words = [q + a for _, q, a in items]
        self.size = max(map(len, words), default=0)
        self.terms: dict[str, int] = {}
        owners: list[set[int]] = []
        for item, own in enumerate(words):
            for w in own:
                term = self.terms.setdefault(w, len(self.terms))
                if term == len(owners):
                    owners.append(set())
                owners[term].add(item)
        n, mean = len(items), sum(map(len, words)) / max(1, len(words))
        order = sorted(range(n), key=lambda i: len(words[i]))
        self.blocks = [order[at:at + ITEMS_PER_BLOCK] for at in range(0, n, ITEMS_PER_BLOCK)]
        block_of = {i: b for b, items in enumerate(self.blocks) for i in items}
        self.impact: list[dict[int, float]] = [{} for _ in range(n)]
        self.block_max = np.zeros((len(self.terms), len(self.blocks)), np.float32)
        for term, own in enumerate(owners):
            idf = math.log(1 + (n - len(own) + 0.5) / (len(own) + 0.5))
            for item in own:
                weight = idf * (K1 + 1) / (1 + K1 * (1 - B + B * len(words[item]) / mean))
                self.impact[item][term] = weight
                self.block_max[term, block_of[item]] = max(self.block_max[term, block_of[item]], weight)
        self.threshold = []
        for item, own in enumerate(words):
            # The small addition keeps whole numbers whole: 1 - 0.8 is a little below 0.2.
            lost = math.floor((1 - SIMILARITY) * max(1, len(own) - SHINGLE + 1) + 1e-9)
            kept = sorted(self.impact[item].values())[:max(1, len(self.impact[item]) - lost)]
            self.threshold.append(0.999 * sum(kept))
        self.block_least = np.array([min(self.threshold[i] for i in b) for b in self.blocks], np.float32)

    def _promising(self, term: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int]]:
        """Passages and blocks whose largest impacts add up to a threshold of the block, some passages at a time."""
        at = 0
        while at < len(first):
            to = max(at + 1, int(np.searchsorted(first, first[at] + MAXIMA_AT_ONCE // len(self.blocks))))
            end = first[to] if to < len(first) else len(term)
            ceiling = np.add.reduceat(self.block_max[term[first[at]:end]], first[at:to] - first[at], axis=0)
            for row, block in np.argwhere(ceiling >= self.block_least):
                yield at + int(row), int(block)
            at = to

    def matches(self, words: list[str]) -> Iterator[tuple[int, float, float, float, float]]:
        """``item_id``, score, and overlaps of all shingles, question words and answer words for each item in a text."""
        if not self.ids:
            return
        known = np.fromiter((self.terms.get(w, -1) for w in words), np.int64, len(words))
        at = np.flatnonzero(known >= 0)
        stride = max(self.size, SHINGLE)
        found: dict[int, tuple] = {}
        if not len(at):
            return
        # Passages are two strides long and overlap by one, so an item lies whole in at least one.
        places = np.concatenate([at // stride, at // stride - 1])
        pairs = np.unique(places * len(self.terms) + np.tile(known[at], 2))
        passage, term = np.divmod(pairs, len(self.terms))
        first = np.flatnonzero(np.diff(passage, prepend=passage[0] - 1))
        for row, block in self._promising(term, first):
            begin = int(passage[first[row]]) * stride
            here = words[max(0, begin):begin + 2 * stride]
            terms = set(term[first[row]:first[row + 1] if row + 1 < len(first) else None].tolist())
            shingles = None
            for item in self.blocks[block]:
                score = sum(w for t, w in self.impact[item].items() if t in terms)
                if score < self.threshold[item]:
                    continue
                if shingles is None:
                    shingles = _shingles(here)
                whole = _overlap(self.question[item] + self.answer[item], here, shingles)
                question, answer = _shared_words(self.question[item], here), _shared_words(self.answer[item], here)
                if whole >= SIMILARITY and min(question, answer) >= PART_SIMILARITY:
                    found[item] = max(found.get(item, ()), (score, whole, question, answer))
        for item, values in sorted(found.items()):
            yield self.ids[item], *values


def _shingles(words: list[str]) -> set[tuple[str, ...]]:
    return set(zip(*(words[i:] for i in range(SHINGLE)), strict=False))


def _overlap(item: list[str], words: list[str], shingles: set) -> float:
    """Share of an item's shingles in a passage; of its words where it is too short for one."""
    if len(item) >= SHINGLE:
        own = _shingles(item)
        return len(own & shingles) / len(own)
    return _shared_words(item, words)


def _shared_words(part: list[str], words: list[str]) -> float:
    """Share of a part's different words in a passage; 1 for no words.

    One changed word can take every shingle of a short answer, but only one of its words.
    """
    return len(set(part) & set(words)) / len(set(part)) if part else 1.0


def _indexes(benchmark: DataFrame) -> Iterator[Broadcast]:
    """Broadcast indexes of about 5,000 items each, dealt by a hash, whatever their ids."""
    items = benchmark.select("item_id", "text").where("item_id is not null and text is not null").distinct()
    shards = parts_for(items.count(), ITEMS_PER_SHARD)
    for shard in range(shards):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(shards)) == shard).orderBy("item_id", "text")
        yield benchmark.sparkSession.sparkContext.broadcast(ItemIndex(
            [(r["item_id"], *parts) for r in rows.toLocalIterator() if any(parts := question_and_answer(r["text"]))]))


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items found in documents: ``doc_id, item_id, score, overlap, question_overlap, answer_overlap``.

    Every passage of every document is a query on the index; an item counts
    when the passage holds at least 80% of its five-word shingles and half of
    the words of its question and of its answer.  The last sentence of an item is taken as its
    answer.  Items are indexed in shards of about 5,000, each searched by all
    documents, so memory stays bounded for any benchmark.  Items without id or words match nothing;
    shorter ones are compared by words.  Equal items are each reported; null texts match nothing.
    An empty table on either side gives an empty result.
    """
    schema = ("doc_id long, item_id long, score double, overlap double, question_overlap double, "
              "answer_overlap double")

    def searched(index: Broadcast) -> DataFrame:
        def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                rows = [(doc_id, *match) for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True)
                        for match in index.value.matches(_words(text))]
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "score", "overlap", "question_overlap",
                                                  "answer_overlap"])

        return docs.select("doc_id", "text").where("text is not null").mapInPandas(search, schema)

    return reduce(DataFrame.unionByName, map(searched, _indexes(benchmark)))


def without_benchmark_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text holds no item by the rules of :func:`contaminated`.

    Every row is judged by its own text, so null and repeated ids don't matter
    and no text is moved.
    """
    def clean(index: Broadcast) -> Column:
        @F.pandas_udf("boolean")
        def judged(texts: pd.Series) -> pd.Series:
            return pd.Series([next(index.value.matches(_words(text)), None) is None for text in texts], dtype=bool)

        return judged("text")

    return reduce(DataFrame.where, map(clean, _indexes(benchmark)), docs)

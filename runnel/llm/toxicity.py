"""Toxic documents by gradient-boosted trees over dense text features, with isotonic calibration.

The lexicon is learned from labelled documents, so it follows the languages
and the vocabulary of the corpus.
"""

from __future__ import annotations

import math
import re
import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE_ROWS = 6_000
CACHED_CHUNKS = 400_000
TEXTS_AT_ONCE = 500
PREFIXES = (4, 5, 6)
NEAR = 4
SECOND_PERSON = frozenset(
    "you your yours yourself u ur tu te toi ton ta tes vous votre vos du dich dir dein deine ihr euch sie ti tus usted"
    " ustedes vosotros".split())
EDGES = string.punctuation + "¡¿«»“”„‘’…–—"
INSIDE = re.compile(r"[^\W\d_][\d*@$!#_.-]+[^\W\d_]")
PLAIN = str.maketrans("013457@$!", "oleastasi")


def _terms(word: str) -> list[str]:
    """A word and its beginnings: invented or inflected insults share a stem."""
    return [word, *(f"{word[:n]}-" for n in PREFIXES if len(word) > n)]


def learn_lexicon(texts: list[str], toxic: np.ndarray) -> dict[str, float]:
    """Log odds of terms that stand in toxic documents far more often than in others."""
    chunks, counts = (Counter(), Counter()), (Counter(), Counter())
    for text, label in zip(texts, toxic.tolist(), strict=True):
        chunks[label].update(set(text.lower().split()))
    for label in (0, 1):
        for chunk, documents in chunks[label].items():
            for term in _terms(chunk.strip(EDGES)):
                counts[label][term] += documents
    counts[1].pop("", None)
    n = np.bincount(toxic, minlength=2)
    lexicon = {}
    for term, bad in counts[1].items():
        odds = math.log((bad + 0.1) / (n[1] + 1)) - math.log((counts[0][term] + 0.5) / (n[0] + 1))
        if bad >= 3 and odds > 2:
            lexicon[term] = odds
    return lexicon


class Features:
    """Dense features of texts.  What a chunk between spaces adds is worked out once and kept."""

    NAMES = ("weight_density", "weight_sum", "weight_max", "hit_share", "hits", "near_second_person",
             "second_person_share", "capital_share", "punctuation_share", "exclamation_share", "obfuscated_share",
             "log_words")

    def __init__(self, lexicon: dict[str, float]):
        self.lexicon = lexicon
        self._clear()

    def _clear(self) -> None:
        self.codes: dict[str, int] = {}
        self.rows: list[tuple] = []
        self.table = np.empty((0, 7), np.float32)

    def _weight(self, word: str) -> float:
        return max((self.lexicon.get(t, 0.0) for t in _terms(word)), default=0.0)

    def _chunk(self, chunk: str) -> tuple:
        if chunk.isalpha() and (chunk.islower() or chunk[1:].islower()):
            word = chunk.lower()
            return (self._weight(word), word in SECOND_PERSON, chunk[0].isupper(), 0, 0, False, len(chunk))
        word = chunk.lower().strip(EDGES)
        hidden = bool(INSIDE.search(chunk)) and "@" not in chunk[-12:]
        weight = self._weight(word)
        if hidden and not weight:
            weight = max(self._weight(word.translate(PLAIN)), self._weight(re.sub(r"[\W\d_]", "", word)))
        return (weight, word in SECOND_PERSON, sum(c.isupper() for c in chunk),
                sum(not c.isalnum() for c in chunk), chunk.count("!"), hidden, len(chunk))

    def of(self, texts: list[str]) -> np.ndarray:
        out = np.zeros((len(texts), len(self.NAMES)), np.float64)
        if len(self.codes) > CACHED_CHUNKS:
            self._clear()
        coded = []
        for text in texts:
            chunks = text.split()
            for chunk in set(chunks):
                if chunk not in self.codes:
                    self.codes[chunk] = len(self.rows)
                    self.rows.append(self._chunk(chunk))
            coded.append(np.fromiter(map(self.codes.__getitem__, chunks), np.int64, len(chunks)))
        if len(self.table) < len(self.rows):
            new = np.array(self.rows[len(self.table):], np.float32)
            self.table = np.concatenate([self.table, new])
        for row, codes in enumerate(coded):
            if not len(codes):
                continue
            values = self.table[codes]
            total, n = values.sum(axis=0, dtype=np.float64), len(codes)
            hits = np.flatnonzero(values[:, 0])
            near = 0.0
            if len(hits) and total[1]:
                people = np.flatnonzero(values[:, 1])
                at = np.searchsorted(people, hits)
                gap = np.minimum(np.abs(people[np.minimum(at, len(people) - 1)] - hits),
                                 np.abs(people[np.maximum(at - 1, 0)] - hits))
                near = float((gap <= NEAR).mean())
            out[row] = (total[0] / n, total[0], values[:, 0].max(), len(hits) / n, len(hits), near, total[1] / n,
                        total[2] / total[6], total[3] / total[6], total[4] / total[6], total[5] / n, math.log1p(n))
        return out


class BoostedTrees:
    """Gradient-boosted regression trees for a binary label, grown on binned features."""

    def __init__(self, trees: int = 60, depth: int = 3, rate: float = 0.2, bins: int = 64, least: float = 5.0):
        self.n_trees, self.depth, self.rate, self.bins, self.least = trees, depth, rate, bins, least

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        self.cuts = [np.unique(np.quantile(c, np.linspace(0, 1, self.bins + 1)[1:-1])) for c in x.T]
        binned = self._binned(x)
        self.start = math.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5))
        margin, self.trees = np.full(len(y), self.start), []
        for _ in range(self.n_trees):
            p = 1 / (1 + np.exp(-margin))
            gradient, weight = y - p, p * (1 - p)
            node, splits = np.zeros(len(y), np.int64), []
            for level in range(self.depth):
                feature, cut = np.zeros(2 ** level, np.int64), np.full(2 ** level, self.bins)
                best = np.full(2 ** level, 1e-6)
                for f in range(x.shape[1]):
                    key = node * (self.bins + 1) + binned[:, f]
                    shape = (2 ** level, self.bins + 1)
                    g = np.bincount(key, gradient, shape[0] * shape[1]).reshape(shape).cumsum(axis=1)
                    h = np.bincount(key, weight, shape[0] * shape[1]).reshape(shape).cumsum(axis=1)
                    rest_g, rest_h = g[:, -1:] - g, h[:, -1:] - h
                    gain = g ** 2 / (h + 1) + rest_g ** 2 / (rest_h + 1) - g[:, -1:] ** 2 / (h[:, -1:] + 1)
                    gain[(h < self.least / 10) | (rest_h < self.least / 10)] = 0
                    at = gain.argmax(axis=1)
                    better = gain[np.arange(len(at)), at] > best
                    feature[better], cut[better] = f, at[better]
                    best = np.maximum(best, gain.max(axis=1))
                splits.append((feature, cut))
                node = node * 2 + (binned[np.arange(len(y)), feature[node]] > cut[node])
            n = 2 ** self.depth
            leaf = self.rate * np.bincount(node, gradient, n) / (np.bincount(node, weight, n) + 1)
            self.trees.append((splits, leaf))
            margin += leaf[node]
        return self

    def _binned(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(c, x[:, f], side="left") for f, c in enumerate(self.cuts)], axis=1)

    def margin(self, x: np.ndarray) -> np.ndarray:
        binned, rows = self._binned(x), np.arange(len(x))
        total = np.full(len(x), self.start)
        for splits, leaf in self.trees:
            node = np.zeros(len(x), np.int64)
            for feature, cut in splits:
                node = node * 2 + (binned[rows, feature[node]] > cut[node])
            total += leaf[node]
        return total


def isotonic(margin: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rising steps of the label's share by margin: pooled adjacent violators, as points to interpolate."""
    order = np.argsort(margin, kind="stable")
    pools: list[list[float]] = []
    for m, label in zip(margin[order].tolist(), y[order].tolist(), strict=True):
        pools.append([label, 1.0, m, m])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            s, n, _, high = pools.pop()
            pools[-1] = [pools[-1][0] + s, pools[-1][1] + n, pools[-1][2], high]
    points = [(m, s / n) for s, n, low, high in pools for m in ((low, high) if high > low else (low,))]
    return np.array([p[0] for p in points]), np.array([p[1] for p in points])


@dataclass
class ToxicityModel:
    """Scores texts from 0 to 1; ``prior`` is the score of all where the labels held only one class."""

    lexicon: dict[str, float]
    trees: BoostedTrees | None
    steps: tuple[np.ndarray, np.ndarray] | None
    prior: float = 0.0

    def scorer(self):
        features = Features(self.lexicon)

        def score(texts: list[str]) -> np.ndarray:
            if self.trees is None or not texts:
                return np.full(len(texts), self.prior)
            return np.interp(self.trees.margin(features.of(texts)), *self.steps)
        return score


def fit(texts: list[str], labels: np.ndarray) -> ToxicityModel:
    """Fit on labelled texts.

    Each half's features come from a lexicon learned on the other half, so the
    trees see it as it will do on new texts; a fifth of the rows is kept for the
    calibration.
    """
    labels = np.asarray(labels, np.int64)
    if len(set(labels.tolist())) < 2 or np.bincount(labels).min() < 10:
        return ToxicityModel({}, None, None, float(labels.mean()) if len(labels) else 0.0)
    half = np.arange(len(texts)) % 2
    x = np.zeros((len(texts), len(Features.NAMES)))
    for part in (0, 1):
        own, other = np.flatnonzero(half == part), np.flatnonzero(half != part)
        x[own] = Features(learn_lexicon([texts[i] for i in other], labels[other])).of([texts[i] for i in own])
    kept = np.arange(len(texts)) // 2 % 5 == 0
    trees = BoostedTrees().fit(x[~kept], labels[~kept])
    return ToxicityModel(learn_lexicon(texts, labels), trees, isotonic(trees.margin(x[kept]), labels[kept]))


def fit_on_sample(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fit on about ``sample_rows`` labelled documents, picked by a hash of ``doc_id``.

    ``labels`` holds ``doc_id, toxic``; rows where either is null do not count.
    """
    usable = labels.where("doc_id is not null and toxic is not null").select("doc_id", "toxic")
    share = sample_rows / max(1, usable.count())
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000) + 1)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy("doc_id").toPandas()
    return fit(rows["text"].fillna("").tolist(), (rows["toxic"].to_numpy() > 0).astype(np.int64))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) for every whole text.

    Columns of these names are replaced, others kept; null texts are scored as empty.
    """
    columns = [c for c in docs.columns if c not in ("score", "predicted")]
    schema = docs.select(*columns).withColumns({"score": F.lit(0.0), "predicted": F.lit(0)}).schema
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        score = shared.value.scorer()
        for batch in batches:
            texts = ["" if t is None else t for t in batch["_text"]]
            batch["score"] = np.concatenate([score(texts[at:at + TEXTS_AT_ONCE])
                                             for at in range(0, max(1, len(texts)), TEXTS_AT_ONCE)])
            batch["predicted"] = (batch["score"] >= 0.5).astype(int)
            yield batch.drop(columns="_text")

    return docs.select(*columns, F.col("text").alias("_text")).mapInPandas(scored, schema)

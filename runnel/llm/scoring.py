"""Log probabilities of texts under a context-tree weighting model of the corpus's bytes."""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runnel.llm.common import parts_for, written

DEPTH = 7  # bytes of context; with the byte that follows they fill a 64-bit key
SHARED = 3  # contexts of fewer bytes are weighed together, longer ones with those that share their nearest three
CHUNK_BYTES = 12_000_000
BYTES_PER_PART = 1 << 26
LEAST_PARTS = 64
PRIOR = 0.1
SMALL = 1 << 16


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series after shifting the argument by eight."""
    y = x + 8
    shift = np.log(x * (x + 1) * (x + 2) * (x + 3)) + np.log((x + 4) * (x + 5) * (x + 6) * (x + 7))
    return (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y ** 3) - shift


HALVES, WHOLES = _log_gamma(np.arange(SMALL) + 0.5), _log_gamma(np.arange(SMALL) + 1.0)


def _log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the Krichevsky-Trofimov estimator gives to so many zeros and ones."""
    both = zeros + ones
    found = (HALVES[np.minimum(zeros, SMALL - 1)] + HALVES[np.minimum(ones, SMALL - 1)]
             - WHOLES[np.minimum(both, SMALL - 1)])
    large = np.flatnonzero(both >= SMALL)
    found[large] = _log_gamma(zeros[large] + 0.5) + _log_gamma(ones[large] + 0.5) - _log_gamma(both[large] + 1.0)
    return found - math.log(math.pi)


class ContextTree:
    """Weights and estimates of the contexts of ``top`` to ``deepest`` bytes before each byte.

    A gram is a context with the byte that follows: the nearest context byte is
    the highest, the byte that follows the lowest.  That byte is coded as eight
    binary decisions, each with a node in every context.  ``grams`` are
    different and sorted; those counted 0 times are only scored.  ``below``
    gives the deepest nodes' weighted log probabilities where they are known
    from a tree that goes on from there.
    """

    def __init__(self, grams: np.ndarray, times: np.ndarray, deepest: int, top: int, below: np.ndarray | None = None):
        self.below = below
        self.levels = [(grams, times, np.arange(0))]
        for _ in range(deepest - top):
            longer, counted, _ = self.levels[-1]
            shorter, up = np.unique(shortened(longer), return_inverse=True)
            self.levels[-1] = longer, counted, up
            self.levels.append((shorter, np.bincount(up, counted, len(shorter)).astype(np.int64), np.arange(0)))

    def _weigh(self, bit: int) -> tuple[list[tuple[np.ndarray, np.ndarray, np.ndarray]], np.ndarray]:
        """For each level from the deepest up, each gram's estimate, its node's share and whether that was seen.

        Also the top nodes' weighted log probabilities, each at its first gram.
        """
        found, carried, up = [], None, None
        for grams, times, above in self.levels:
            if carried is None and self.below is not None:
                carried, up = self.below[bit], above
                continue
            node = grams >> np.uint64(8 - bit)
            first = np.flatnonzero(np.concatenate([[True], node[1:] != node[:-1]]))
            node = np.repeat(np.arange(len(first)), np.diff(first, append=len(grams)))
            value = (grams >> np.uint64(7 - bit) & np.uint64(1)).astype(bool)
            both, ones = np.add.reduceat(times, first), np.add.reduceat(times * value, first)
            mixed, share = _log_estimate(both - ones, ones), np.ones(len(first))
            if carried is not None:
                own = mixed - math.log(2)
                mixed = np.logaddexp(own, np.bincount(node[up], carried, len(first)) - math.log(2))
                share = np.exp(np.minimum(0, own - mixed))
            same = np.where(value, ones[node], (both - ones)[node])
            found.append(((same + 0.5) / (both[node] + 1), share[node], both[node] > 0))
            carried, up = np.zeros(len(grams)), above
            carried[first] = mixed
        return found, carried

    def weighted(self) -> np.ndarray:
        """For each decision, the top nodes' weighted log probabilities, each at its node's first gram."""
        return np.stack([self._weigh(bit)[1] for bit in range(8)])

    def paths(self, bit: int, before: np.ndarray | None = None) -> np.ndarray:
        """Three rows for each of the deepest weighed grams: what its contexts add up to, what share is left to
        longer ones, and the probability if no longer one was seen.

        ``before`` has the same for the contexts above the top, by the top's grams.  A context never seen leaves
        the decision to the shorter ones.
        """
        weighed = self._weigh(bit)[0]
        levels = self.levels[len(self.levels) - len(weighed):]
        for (grams, _, up), (estimate, share, seen) in zip(reversed(levels), reversed(weighed), strict=True):
            if before is None:
                before = np.repeat([[0.0], [1.0], [0.5]], len(grams), axis=1)
            elif grams is not levels[-1][0]:
                before = before[:, up]
            fixed, rest, alone = before
            before = np.stack([fixed + rest * share * estimate, rest * (1 - share),
                               np.where(seen, fixed + rest * estimate, alone)])
        return before


def shortened(grams: np.ndarray) -> np.ndarray:
    """Grams without their farthest context byte."""
    return grams >> np.uint64(16) << np.uint64(8) | grams & np.uint64(255)


def grams_of(text: bytes, lengths: np.ndarray) -> np.ndarray:
    """Each byte of the texts with the seven before it; a text's first bytes follow line ends."""
    data = np.frombuffer(b"\n" * DEPTH + text.replace(b"\n ", b"\n" * (DEPTH + 1)), np.uint8)
    windows = np.lib.stride_tricks.sliding_window_view(data, DEPTH + 1)
    grams = np.empty(windows.shape, np.uint8)
    grams[:, 0], grams[:, 1:] = windows[:, DEPTH], windows[:, :DEPTH]
    sizes = np.stack([lengths, np.full(len(lengths), DEPTH)], axis=1).reshape(-1)[:-1]
    return grams.view("<u8").reshape(-1)[np.repeat(np.arange(len(sizes)) % 2 == 0, sizes)]


def _distinct(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different grams in order, and each gram's place among them."""
    coded = pa.array(grams).dictionary_encode()
    different = coded.dictionary.to_numpy()
    order = np.argsort(different)
    place = np.empty(len(order), np.int32)
    place[order] = np.arange(len(order), dtype=np.int32)
    return different[order], place[coded.indices.to_numpy()]


def _dealt(keys: np.ndarray, parts: int) -> Iterator[tuple[int, np.ndarray]]:
    """Numbers of the parts that keys are dealt to by a hash, each with the places of its keys in order."""
    mixed = (keys ^ keys >> np.uint64(32)) * np.uint64(0xFF51AFD7ED558CCD)
    part = ((mixed ^ mixed >> np.uint64(29)) * np.uint64(0xC4CEB9FE1A85EC53) >> np.uint64(33)) % np.uint64(parts)
    order = np.argsort(part, kind="stable")
    for places in np.split(order, np.flatnonzero(np.diff(part[order])) + 1):
        if len(places):
            yield int(part[places[0]]), places


def _squeezed(data: bytes) -> bytes:
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def _full(data: bytes) -> bytes:
    size = int.from_bytes(data[:8], "little")
    return pa.decompress(data[8:], size, "zstd", asbytes=True) if size else b""


def _packed(values: np.ndarray) -> bytes:
    """Numbers of eight bytes, all their first bytes first, which compresses well."""
    return _squeezed(values.view(np.uint8).reshape(-1, 8).T.tobytes())


def _unpacked(data: bytes, kind: str = "<u8") -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(_full(data), np.uint8).reshape(8, -1).T).view(kind).reshape(-1)


def _times(part: pd.DataFrame) -> np.ndarray:
    return np.concatenate([_unpacked(t, "<i8") for t in part["times"]])


def _merged(part: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The different grams of all rows with their summed counts."""
    grams, place = np.unique(np.concatenate([_unpacked(g) for g in part["grams"]]), return_inverse=True)
    return grams, np.bincount(place, _times(part), len(grams)).astype(np.int64)


def _chunks(docs: DataFrame, training: Column) -> DataFrame:
    """Documents in chunks of about 12 MB: words in lower case, a space after each, and a line end for each text."""
    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, part in batch.groupby(batch["text"].map(len).cumsum() // CHUNK_BYTES):
                words = [[*text.lower().split(), b"\n"] for text in part["text"]]
                texts = [b" ".join(w) for w in words]
                yield pd.DataFrame({
                    "chunk": [uuid.uuid4().int >> 65], "doc_ids": [part["doc_id"].astype("Int64").tolist()],
                    "training": [part["training"].tolist()], "tokens": [list(map(len, words))],
                    "lengths": [list(map(len, texts))], "text": [_squeezed(b" ".join(texts))]})

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"),
                       F.coalesce(training, F.lit(False)).alias("training"))
    return written(rows.mapInPandas(gather, "chunk long, doc_ids array<long>, training array<boolean>, "
                                            "tokens array<long>, lengths array<long>, text binary"), "text-chunks")


def _different_words(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A chunk's different words, their hashes, and each word's place among them."""
    coded = pa.array(text.split(b" "), pa.binary()).dictionary_encode()
    words = coded.dictionary.to_numpy(zero_copy_only=False)
    return words, pd.util.hash_array(words, categorize=False), coded.indices.to_numpy()


def _known_words(chunks: DataFrame, parts: int) -> DataFrame:
    """How often training texts have each chunk's different words, as ``chunk, part, known``.

    One row of each part also has its number of training words and of different ones.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                words, hashes, place = _different_words(_full(row.text))
                times = np.bincount(place, np.repeat(row.training, row.tokens), len(words)).astype("<i8")
                yield pd.DataFrame([(part, row.chunk, _squeezed(b" ".join(words[at])), _packed(times[at]))
                                    for part, at in _dealt(hashes, parts)], columns=["part", "chunk", "words", "times"])

    def add(part: pd.DataFrame) -> pd.DataFrame:
        words = [_full(w).split(b" ") for w in part["words"]]
        place = pa.array([w for own in words for w in own], pa.binary()).dictionary_encode().indices.to_numpy()
        known = np.bincount(place, _times(part)).astype("<i8")
        each = np.split(known[place], np.cumsum(list(map(len, words)))[:-1])
        rest = [0] * (len(part) - 1)
        return pd.DataFrame({"chunk": part["chunk"], "part": part["part"], "known": list(map(_packed, each)),
                             "tokens": [known.sum(), *rest], "distinct": [np.count_nonzero(known), *rest]})

    words = chunks.select("chunk", "training", "tokens", "text").mapInPandas(
        count, "part int, chunk long, words binary, times binary")
    return written(words.groupBy("part").applyInPandas(
        add, "chunk long, part int, known binary, tokens long, distinct long"), "known-words")


def _gram_scores(chunks: DataFrame, parts: int) -> DataFrame:
    """Log10 probability of each chunk's different grams, as ``chunk, part, scores``."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                grams, place = _distinct(grams_of(_full(row.text), row.lengths))
                times = np.bincount(place, np.repeat(row.training, row.lengths), len(grams)).astype("<i8")
                yield pd.DataFrame([(part, row.chunk, _packed(grams[at]), _packed(times[at]))
                                    for part, at in _dealt(grams, parts)], columns=["part", "chunk", "grams", "times"])

    def merge(part: pd.DataFrame) -> pd.DataFrame:
        grams, times = _merged(part)
        return pd.DataFrame([(home, _packed(grams[at]), _packed(times[at])) for home, at in _dealt(
            grams >> np.uint64(64 - 8 * SHARED), parts)], columns=["home", "grams", "times"])

    def gather(part: pd.DataFrame) -> pd.DataFrame:
        grams, times = _merged(part)
        return pd.DataFrame({"grams": [_packed(grams)], "times": [_packed(times)]})

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                tree = ContextTree(_unpacked(row.grams), _unpacked(row.times, "<i8"), DEPTH, SHARED)
                grams, times, _ = tree.levels[-1]
                yield pd.DataFrame({"grams": [_packed(grams)], "times": [_packed(times)],
                                    "below": [tree.weighted().tobytes()]})

    found = written(chunks.select("chunk", "training", "lengths", "text").mapInPandas(
        count, "part int, chunk long, grams binary, times binary"), "chunk-grams")
    pieces = found.groupBy("part").applyInPandas(merge, "home int, grams binary, times binary")
    trees = written(pieces.groupBy("home").applyInPandas(gather, "grams binary, times binary"), "context-trees")
    tops = list(trees.mapInPandas(weigh, "grams binary, times binary, below binary").toLocalIterator())
    shared = chunks.sparkSession.sparkContext.broadcast(shared_contexts(
        [(_unpacked(r["grams"]), _unpacked(r["times"], "<i8"), np.frombuffer(r["below"]).reshape(8, -1))
         for r in tops]))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                grams = _unpacked(row.grams)
                scores = score_grams(grams, _unpacked(row.times, "<i8"), *shared.value).astype("<f4")
                yield pd.DataFrame([(part, _packed(grams[at]), _squeezed(scores[at].tobytes()))
                                    for part, at in _dealt(grams, parts)], columns=["part", "grams", "scores"])

    def look_up(wanted: pd.DataFrame, scored: pd.DataFrame) -> pd.DataFrame:
        grams = np.concatenate([_unpacked(g) for g in scored["grams"]])
        order = np.argsort(grams)
        grams, scores = grams[order], np.frombuffer(b"".join(map(_full, scored["scores"])), "<f4")[order]
        return pd.DataFrame({"chunk": wanted["chunk"], "part": wanted["part"], "scores": [
            _squeezed(scores[np.searchsorted(grams, _unpacked(g))].tobytes()) for g in wanted["grams"]]})

    scored = trees.mapInPandas(score, "part int, grams binary, scores binary")
    return found.select("part", "chunk", "grams").groupBy("part").cogroup(scored.groupBy("part")).applyInPandas(
        look_up, "chunk long, part int, scores binary")


def shared_contexts(tops: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Grams of the longest contexts that all trees share, and their paths for each decision."""
    if not tops:
        return np.empty(0, np.uint64), np.empty((8, 3, 0))
    grams, times, below = (np.concatenate(x, axis=-1) for x in zip(*tops, strict=True))
    order = np.argsort(grams)
    tree = ContextTree(grams[order], times[order], SHARED, 0, below[:, order])
    return tree.levels[1][0], np.stack([tree.paths(bit) for bit in range(8)])


def score_grams(grams: np.ndarray, times: np.ndarray, shared: np.ndarray, paths: np.ndarray) -> np.ndarray:
    """Log10 probability of each gram's last byte after its context, for all grams that share their nearest bytes."""
    tree = ContextTree(grams, times, DEPTH, SHARED)
    above = np.searchsorted(shared, shortened(tree.levels[-1][0]))
    return sum(np.log10(tree.paths(bit, paths[bit][:, above])[2]) for bit in range(8))


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Log10 probability of every whole text, under the context tree and under smoothed word frequencies.

    Both learn from the rows where ``training`` holds.  A text is its words in
    ASCII lower case and one end; null texts have only the end.  Returns
    ``doc_id, n_tokens, n_known, train_tokens, base_score, score``.

    The tree has every context of 0 to 7 bytes that the training texts have,
    across words, each with its own exact counts.  A byte's probability depends on
    it and the seven bytes before it only, so chunks of documents send their
    different grams of eight bytes, which are counted, weighed and scored in
    parts, and get back a score for each.
    """
    chunks = _chunks(docs, training)
    size = chunks.agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n))).first()[0] or 0
    parts = max(LEAST_PARTS, parts_for(size, BYTES_PER_PART))
    words = _known_words(chunks, parts)
    tokens, distinct = words.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("distinct"), F.lit(0))).first()
    scores = _gram_scores(chunks, parts)
    smooth = tokens + PRIOR * (distinct + 1)

    def add_up(part: pd.DataFrame) -> pd.DataFrame:
        head = part[part["text"].notna()].iloc[0]
        n, text = len(head["doc_ids"]), _full(head["text"])
        words, hashes, word = _different_words(text)
        times, got = np.empty(len(words)), part[part["known"].notna()].set_index("part")["known"]
        for number, at in _dealt(hashes, parts):
            times[at] = _unpacked(got[number], "<i8")
        known, owner = times[word], np.repeat(np.arange(n), head["tokens"])
        grams, place = _distinct(grams_of(text, head["lengths"]))
        score, got = np.empty(len(grams), np.float32), part[part["scores"].notna()].set_index("part")["scores"]
        for number, at in _dealt(grams, parts):
            score[at] = np.frombuffer(_full(got[number]), "<f4")
        return pd.DataFrame({
            "doc_id": pd.array(head["doc_ids"], "Int64"), "n_tokens": head["tokens"],
            "n_known": np.bincount(owner, known > 0, n).astype(np.int64), "train_tokens": tokens,
            "base_score": np.bincount(owner, np.log10((known + PRIOR) / smooth), n),
            "score": np.bincount(np.repeat(np.arange(n), head["lengths"]), score[place], n)})

    together = chunks.drop("training").unionByName(
        words.select("chunk", "part", "known"), allowMissingColumns=True).unionByName(scores, allowMissingColumns=True)
    return together.groupBy("chunk").applyInPandas(
        add_up, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")

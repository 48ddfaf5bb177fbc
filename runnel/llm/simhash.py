"""Near-duplicate documents by SimHash fingerprints, linked through BK-trees."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runnel.llm.common import connected_components, parts_for, written

SHARD_ROWS = 100_000
PAIRS_AT_ONCE = 2_000_000


def fingerprint(text: bytes, shingle: int = 4) -> int:
    """64-bit SimHash of a text's word shingles (ASCII lower case, split at ASCII white space).

    A text with fewer words is one shingle; one without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter([digest(joined[a:b], 42) for a, b in
                          zip(starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist(), strict=True)],
                         np.uint64)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65_535):
        bits = np.unpackbits(hashes[at:at + 65_535].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1,
                             bitorder="little")
        counts += bits.sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id, fingerprint`` (as a signed long) of every text; a null text counts as empty."""
    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = np.fromiter((fingerprint(t, shingle) for t in batch["text"]), np.uint64, len(batch))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fingerprint": found.view(np.int64)})

    return docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text")).mapInPandas(
        hashed, "doc_id long, fingerprint long")


class BKTrees:
    """BK-trees over 64-bit values, one for each shard, built and searched level by level in arrays.

    A child hangs under its parent by their Hamming distance, and no two
    children of a node have the same one.
    """

    def __init__(self, values: np.ndarray, shard: np.ndarray):
        """``values`` are distinct within a shard."""
        n = len(values)
        self.values = values
        self.parent, self.edge = np.full(n, -1), np.full(n, -1)
        _, first, inverse = np.unique(shard, return_index=True, return_inverse=True)
        self.root = first[inverse]
        rest = np.flatnonzero(self.root != np.arange(n))
        node = self.root[rest]
        while len(rest):
            edge = np.bitwise_count(values[rest] ^ values[node]).astype(np.int64)
            _, first, inverse = np.unique(node * 65 + edge, return_index=True, return_inverse=True)
            new = rest[first]
            self.parent[new], self.edge[new] = node[first], edge[first]
            below = new[inverse]
            stays = below != rest
            rest, node = rest[stays], below[stays]
        self.order = np.argsort(self.parent * 65 + self.edge, kind="stable")
        self.keys = (self.parent * 65 + self.edge)[self.order]

    def within(self, queries: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (query, other entry of its shard) at most ``radius`` bits apart, in pieces."""
        work = [(queries, self.root[queries])]
        while work:
            query, node = work.pop()
            if len(query) > PAIRS_AT_ONCE:
                half = len(query) // 2
                work += [(query[half:], node[half:]), (query[:half], node[:half])]
                continue
            distance = np.bitwise_count(self.values[query] ^ self.values[node]).astype(np.int64)
            near = (distance <= radius) & (query != node)
            if near.any():
                yield query[near], node[near]
            low = np.searchsorted(self.keys, node * 65 + np.maximum(distance - radius, 0), side="left")
            high = np.searchsorted(self.keys, node * 65 + np.minimum(distance + radius, 64), side="right")
            count = high - low
            if count.any():
                ends = np.cumsum(count)
                child = self.order[np.repeat(low - ends + count, count) + np.arange(ends[-1])]
                work.append((np.repeat(query, count), child))


def _linked(values: np.ndarray, shard: np.ndarray, radius: int) -> np.ndarray:
    """For each value the index of one member of its linked group within the shard."""
    trees = BKTrees(values, shard)
    group = np.arange(len(values))
    step = 20_000
    for at in range(0, len(values), step):
        for query, other in trees.within(np.arange(at, min(at + step, len(values))), radius):
            pairs = np.unique(np.stack([group[query], group[other]], axis=1), axis=0)
            pairs = pairs[pairs[:, 0] != pairs[:, 1]]
            if not len(pairs):
                continue
            root = dict.fromkeys(pairs.ravel().tolist())

            def find(x: int) -> int:
                while root[x] is not None:
                    x = root[x]
                return x

            for a, b in pairs.tolist():
                a, b = find(a), find(b)
                if a != b:
                    root[max(a, b)] = min(a, b)
            moved = np.arange(len(values))
            for x in root:
                moved[x] = find(x)
            group = moved[group]
    return group


def near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """``doc_id, fingerprint, component_id``: groups of documents chained by nearly equal fingerprints.

    Fingerprints link at ``radius`` or fewer differing bits; ``component_id`` is
    the smallest ``doc_id`` reachable.  Equal fingerprints are one entry from
    the start, so thousands of copies cost one.  The 64 bits are cut into
    ``radius + 2`` blocks; two linked fingerprints agree in at least two of
    them, so every pair of blocks deals the entries into shards, and each shard
    is searched with a BK-tree of its own.  A shard returns one link for each
    member of a group, never all pairs.  Documents without words share
    fingerprint 0.  Rows with a null ``doc_id`` take part and keep it.
    """
    prints = written(fingerprints(docs, shingle), "fingerprints")
    entries = written(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "entries")
    cuts = [round(64 * i / (radius + 2)) for i in range(radius + 3)]
    blocks = [F.shiftrightunsigned("fingerprint", a).bitwiseAND(F.lit((1 << b - a) - 1))
              for a, b in zip(cuts, cuts[1:], strict=False)]
    keys = [F.xxhash64(F.lit(k), blocks[a], blocks[b]) for k, (a, b) in enumerate(combinations(range(len(blocks)), 2))]
    parts = parts_for(entries.count() * len(keys), SHARD_ROWS)

    def links(part: pd.DataFrame) -> pd.DataFrame:
        part = part[part["shard"].duplicated(keep=False)]
        values = part["fingerprint"].to_numpy(np.int64)
        group = _linked(values.view(np.uint64), part["shard"].to_numpy(), radius) if len(values) else values
        joined = group != np.arange(len(values))
        return pd.DataFrame({"a": values[joined], "b": values[group[joined]]})

    dealt = entries.select("fingerprint", F.explode(F.array(*keys)).alias("shard"))
    edges = dealt.groupBy(F.pmod("shard", F.lit(parts)).alias("part")).applyInPandas(links, "a long, b long")
    groups = connected_components(edges)
    named = entries.join(groups, entries["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component"))
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    labels = named.join(least, "component").select(F.col("fingerprint").alias("print"), "component_id")
    return prints.join(labels, prints["fingerprint"] == labels["print"]).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")

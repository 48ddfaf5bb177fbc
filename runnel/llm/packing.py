"""Best-fit packing of tokenized documents into training sequences by a grouping genetic algorithm."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runnel.llm.common import parts_for, written
from runnel.llm.encoding import encoder

ISLAND_PIECES = 20_000
TEXTS_AT_ONCE = 500


def token_pieces(docs: DataFrame, tokenizer_path: str, max_length: int, end_id: int) -> DataFrame:
    """The documents' token ids, cut into pieces that fit a sequence.

    Returns ``doc_id, piece, start, length, token_ids`` (little-endian unsigned
    32-bit ids).  Every text is followed by ``end_id``; a null text counts as
    empty.  Only documents above ``max_length`` are cut, into pieces of that
    length of which the first takes the remainder.  Repeated rows give repeated
    pieces; other columns are not read.
    """
    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(tokenizer_path).encode
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                part, rows = batch.iloc[at:at + TEXTS_AT_ONCE], []
                for doc_id, ids in zip(part["doc_id"], encode(part["text"].tolist()), strict=True):
                    data = np.append(ids, np.uint32(end_id)).astype("<u4")
                    first = (len(data) - 1) % max_length + 1
                    for piece, end in enumerate(range(first, len(data) + 1, max_length)):
                        start = 0 if piece == 0 else end - max_length
                        rows.append((doc_id, piece, start, end - start, data[start:end].tobytes()))
                yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "token_ids"])

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(
        pieces, "doc_id long, piece int, start long, length long, token_ids binary")


def _best_fit(sizes: np.ndarray, items: np.ndarray, bin_of: np.ndarray, room: list[int], capacity: int) -> None:
    """Put ``items``, in their order, each into the fullest bin that takes it; ``room`` is the bins' free space."""
    by_room: dict[int, list[int]] = {}
    free = 0
    for number, left in enumerate(room):
        if left:
            by_room.setdefault(left, []).append(number)
            free |= 1 << left
    for item, size in zip(items.tolist(), sizes[items].tolist(), strict=True):
        fits = free >> size
        if fits:
            left = size + (fits & -fits).bit_length() - 1
            number = by_room[left].pop()
            if not by_room[left]:
                free ^= 1 << left
        else:
            left, number = capacity, len(room)
            room.append(capacity)
        left -= size
        room[number], bin_of[item] = left, number
        if left:
            by_room.setdefault(left, []).append(number)
            free |= 1 << left


def _fitness(bin_of: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[int, float]:
    fill = np.bincount(bin_of, sizes)
    fill = fill[fill > 0]
    return -len(fill), float(np.square(fill / capacity).sum())


def pack_genetic(sizes: np.ndarray, capacity: int, seed: int = 0, population: int = 6,
                 generations: int = 30) -> np.ndarray:
    """A bin number for each size, in few bins of ``capacity``.

    Grouping genetic algorithm: a child takes whole well-filled bins of one
    parent into the other's packing, drops the bins that now hold duplicates
    and best-fits the displaced items, largest first.  Starts from best-fit
    decreasing, so it is never worse than that; stops when the bins reach the
    lower bound that the total size sets.
    """
    rng = np.random.default_rng(seed)
    bound = -(-int(sizes.sum()) // capacity)

    def scored(bin_of: np.ndarray) -> tuple[tuple[int, float], np.ndarray]:
        return _fitness(bin_of, sizes, capacity), bin_of

    people = []
    for k in range(population):
        bin_of = np.zeros(len(sizes), np.int64)
        _best_fit(sizes, np.argsort(-(sizes * (1 + 0.1 * (k > 0) * rng.random(len(sizes)))), kind="stable"),
                  bin_of, [], capacity)
        people.append(scored(bin_of))
    for _ in range(generations):
        people.sort(key=lambda p: p[0], reverse=True)
        if -people[0][0][0] <= bound:
            break
        receiver, giver = (people[i][1] for i in rng.permutation(max(2, population // 2))[:2])
        fill = np.bincount(giver, sizes)
        order = np.argsort(-fill + rng.random(len(fill)))
        chosen = np.zeros(len(fill), bool)
        chosen[order[:max(1, int(len(order) * rng.uniform(0.2, 0.6)))]] = True
        injected = chosen[giver]
        broken = np.zeros(int(receiver.max()) + 1, bool)
        broken[receiver[injected]] = True
        displaced = np.flatnonzero(broken[receiver] & ~injected)
        child = np.where(injected, giver + len(broken), receiver)
        child[displaced] = -1
        placed = child >= 0
        names, child[placed] = np.unique(child[placed], return_inverse=True)
        room = (capacity - np.bincount(child[placed], sizes[placed], len(names))).astype(np.int64).tolist()
        _best_fit(sizes, displaced[np.argsort(-sizes[displaced], kind="stable")], child, room, capacity)
        people[-1] = scored(child)
    return max(people, key=lambda p: p[0])[1]


def pack(pieces: DataFrame, capacity: int, n_pieces: int, epochs: int = 2) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: their places in sequences of at most ``capacity``.

    ``pieces`` needs a ``length`` between 1 and ``capacity``; its other columns
    are carried, an old ``sequence_id`` or ``offset`` is replaced.  Islands of
    about 20,000 pieces each evolve a packing of their own.  After an epoch
    their elite, the bins without waste, is settled, and the other pieces
    migrate to new islands that mix what several old ones could not place.
    Memory is bounded by one island at any number of pieces.  No piece is
    dropped; an empty input gives an empty result.
    """
    pieces = pieces.drop("sequence_id", "offset")
    columns = pieces.columns
    islands = parts_for(n_pieces, ISLAND_PIECES)

    def evolve(epoch: int, last: bool):
        def run(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
            island = key[0]
            part = part.sort_values([c for c in ("length", "doc_id", "piece") if c in part], ignore_index=True)
            todo = np.flatnonzero(part["sequence_id"].isna())
            if not len(todo):
                return part
            sizes = part["length"].to_numpy(np.int64)[todo]
            bins = pack_genetic(sizes, capacity, seed=island * 31 + epoch)
            order = np.argsort(bins, kind="stable")
            ends = np.cumsum(sizes[order])
            first = np.searchsorted(bins[order], bins[order], side="left")
            offset = np.empty(len(todo), np.int64)
            offset[order] = ends - sizes[order] - (ends - sizes[order])[first]
            keep = np.ones(len(todo), bool) if last else np.bincount(bins, sizes)[bins] == capacity
            number, place = part["sequence_id"].to_numpy(object), part["offset"].to_numpy(object)
            number[todo[keep]] = ((epoch * islands + island) << 20) + bins[keep]
            place[todo[keep]] = offset[keep]
            part["sequence_id"], part["offset"] = pd.array(number, "Int64"), pd.array(place, "Int64")
            return part
        return run

    out = pieces.withColumns({"sequence_id": F.lit(None).cast("long"), "offset": F.lit(None).cast("long")})
    for epoch in range(epochs):
        out = out.groupBy(F.pmod(F.xxhash64(*(F.col(c) for c in ("doc_id", "piece") if c in columns), F.lit(epoch)),
                                 F.lit(islands)).cast("int").alias("_island")).applyInPandas(
            evolve(epoch, epoch == epochs - 1), out.schema)
    return out


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int) -> DataFrame:
    """All documents as packed training sequences: each piece's token ids, their checksum, and their place.

    A sequence is the ``token_ids`` of its ``sequence_id``, in ``offset`` order.
    Tokenizes once: the pieces are written, the packing moves only their sizes,
    and their places are joined back by a row number, as ids may repeat or be null.
    """
    pieces = token_pieces(docs, tokenizer_path, capacity, end_id)
    pieces = written(pieces.select(F.monotonically_increasing_id().alias("row"), "doc_id", "piece", "start", "length",
                                   F.crc32("token_ids").alias("ids_crc32"), "token_ids"), "pieces")
    places = pack(pieces.select("row", "doc_id", "piece", "length"), capacity, pieces.count())
    return pieces.join(places.select("row", "sequence_id", "offset").hint("merge"), "row").drop("row")

"""Exact duplicates by composable polynomial fingerprints, each confirmed by comparing the texts chunk by chunk."""

from __future__ import annotations

import random
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runnel.llm.common import written

PRIME = (1 << 31) - 1
CHUNK_BYTES = 1 << 16
BYTES_AT_ONCE = 1 << 18


def evaluation_point(k: int) -> int:
    """The ``k``-th number at which texts are evaluated as polynomials."""
    return random.Random(k).randrange(1 << 20, PRIME)


def shift(point: int, n_bytes: np.ndarray) -> np.ndarray:
    """``point ** n_bytes`` modulo the prime: moves a hash in front of ``n_bytes`` further bytes."""
    power, square, left = np.ones(len(n_bytes), np.uint64), np.uint64(point), n_bytes.astype(np.uint64)
    while left.any():
        power = np.where(left & np.uint64(1), power * square % PRIME, power)
        square, left = square * square % np.uint64(PRIME), left >> np.uint64(1)
    return power


def combine(point: int, left: int, right: int, right_bytes: int) -> int:
    """The hash of two joined texts from the hash of each and the length of the second."""
    return int((left * int(shift(point, np.array([right_bytes]))[0]) + right) % PRIME)


def _chunk_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, points: Sequence[int]) -> np.ndarray:
    """Hashes of every chunk ``data[start:end]``, one column for each point; the chunks follow each other without gaps."""
    powers = [shift(point, np.arange(max(ends - starts))) for point in points]
    found = np.empty((len(starts), len(points)), np.uint64)
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + BYTES_AT_ONCE, side="right")))
        low, high = starts[at], ends[to - 1]
        behind = np.repeat(ends[at:to], ends[at:to] - starts[at:to]) - np.arange(low, high) - 1
        coefficients = data[low:high].astype(np.uint64)
        for column, power in enumerate(powers):
            found[at:to, column] = np.add.reduceat(power[behind] * coefficients, starts[at:to] - low) % PRIME
        at = to
    return found


def text_hashes(texts: pa.Array, points: Sequence[int]) -> np.ndarray:
    """One column for each point: the texts' bytes as coefficients of a polynomial, evaluated there.

    All texts are cut into chunks, the chunks are hashed side by side, and a
    text's hash is the sum of its chunks' hashes, each shifted by the bytes
    that follow it.  An empty text has hash 0.
    """
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    hashes = np.zeros((len(texts), len(points)), np.uint64)
    sizes = np.diff(offsets)
    filled = np.flatnonzero(sizes)
    if not len(filled):
        return hashes
    data = np.frombuffer(texts.buffers()[2], np.uint8)
    chunks = -(-sizes[filled] // CHUNK_BYTES)
    first = np.cumsum(chunks) - chunks
    number = np.arange(chunks.sum()) - np.repeat(first, chunks)
    starts = np.repeat(offsets[filled], chunks) + number * CHUNK_BYTES
    text_ends = np.repeat(offsets[filled + 1], chunks)
    ends = np.minimum(starts + CHUNK_BYTES, text_ends)
    parts = _chunk_hashes(data, starts, ends, points)
    for column, point in enumerate(points):
        shifted = parts[:, column] * shift(point, text_ends - ends) % PRIME
        hashes[filled, column] = np.add.reduceat(shifted, first) % PRIME
    return hashes


def fingerprint(text: Column, points: int) -> Column:
    """Fingerprint of a binary column: its hashes at the first ``points`` evaluation points, four bytes each."""
    numbers = [evaluation_point(k) for k in range(points)]

    @F.arrow_udf("binary")
    def hashed(texts: pa.Array) -> pa.Array:
        packed = text_hashes(texts, numbers).astype("<u4").tobytes()
        width = 4 * len(numbers)
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * width
        return pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(packed)])

    return hashed(text)


def _hide_collisions(texts: DataFrame, points: int) -> bool:
    """Whether two different texts share a fingerprint and a length.

    Every text is cut into chunks, and equal chunks with the same fingerprint,
    length and place fold into one: first inside each task, then across tasks.
    So thousands of copies never travel or meet, and a fingerprint with more
    chunks than its length allows covers different texts.
    """
    last = F.floor((F.col("n_bytes") - 1) / CHUNK_BYTES).cast("int")
    cut = F.transform(F.sequence(F.lit(0), last), lambda k: F.substring("text", k * CHUNK_BYTES + 1, F.lit(CHUNK_BYTES)))
    chunks = texts.where("n_bytes > 0").select(
        fingerprint(F.col("text"), points).alias("fingerprint"), "n_bytes", F.posexplode(cut).alias("place", "chunk"))
    different = chunks.distinct().groupBy("fingerprint", "n_bytes").count()
    return not different.where(F.col("count") > F.ceil(F.col("n_bytes") / CHUNK_BYTES)).isEmpty()


def mark_exact_copies(docs: DataFrame, carry: Sequence[str] = (), points: int = 3) -> DataFrame:
    """``doc_id, keep_id, group_size, kept`` and the columns ``carry`` for every row of ``docs``.

    Rows with the same ``text`` form a group, and its row with the largest
    ``doc_id`` is kept.  A null text counts as empty.  A null id is smaller than
    all others; of rows that share text and id, one is kept.  An empty table
    gives an empty result.

    Texts are grouped by length and fingerprint, so only short rows are
    shuffled for the groups.  Then the texts behind each fingerprint are
    compared.  Should two differ, all texts are evaluated at more points, until
    no fingerprint covers two texts.
    """
    texts = docs.select(F.coalesce("text", F.lit("")).cast("binary").alias("text")).withColumn(
        "n_bytes", F.octet_length("text"))
    while _hide_collisions(texts, points):
        points += 1
    binary = F.coalesce(docs["text"], F.lit("")).cast("binary")
    prints = written(docs.select(
        docs["doc_id"], F.struct(F.lit(0), *[docs[c] for c in carry]).alias("carried"), F.octet_length(binary).alias("n_bytes"),
        fingerprint(binary, points).alias("fingerprint"), F.monotonically_increasing_id().alias("row")), "fingerprints")
    groups = written(prints.groupBy("n_bytes", "fingerprint").agg(
        F.max(F.struct("doc_id", "row")).alias("keep"), F.count("*").alias("group_size")).where("group_size > 1"), "copies")
    kept = F.coalesce(F.col("keep.row") == F.col("row"), F.lit(True))
    return prints.join(groups, ["n_bytes", "fingerprint"], "left").select(
        "doc_id", F.when(kept, F.col("doc_id")).otherwise(F.col("keep.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"), kept.alias("kept"),
        *[F.col("carried")[c].alias(c) for c in carry])

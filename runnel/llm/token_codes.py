"""Token ids in a compressed binary form that gives any token without decoding what stands before it.

Directly addressable codes: an id is split into bytes.  Level 0 holds every
id's lowest byte, level 1 the next byte of those ids that have one, and so on.
A bitmap beside each level says which entries go on, and a rank directory
counts the set bits before every 512th entry, so the place of an id's next byte
is one addition and a short count away.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType

from runnel.llm.common import written
from runnel.llm.encoding import encoder

RANK_STEP = 512
SEGMENT_TOKENS = 1_000_000
TEXTS_AT_ONCE = 500

SEGMENT = StructType([
    StructField("part", IntegerType()), StructField("start_in_part", LongType()),
    StructField("n_tokens", LongType()), StructField("doc_ids", ArrayType(LongType())),
    StructField("doc_starts", ArrayType(LongType())), StructField("levels", ArrayType(BinaryType())),
    StructField("bitmaps", ArrayType(BinaryType())), StructField("ranks", ArrayType(BinaryType()))])


def encode_levels(ids: np.ndarray) -> tuple[list[bytes], list[bytes], list[bytes]]:
    """Levels, continuation bitmaps and rank directories of an array of unsigned ids."""
    levels, bitmaps, ranks = [], [], []
    rest = ids.astype(np.uint32)
    while True:
        levels.append((rest & 255).astype(np.uint8).tobytes())
        more = rest > 255
        bitmaps.append(np.packbits(more, bitorder="little").tobytes())
        counts = np.add.reduceat(more, np.arange(0, len(more), RANK_STEP), dtype=np.int64) if len(more) else more
        ranks.append((np.cumsum(counts) - counts).astype("<u4").tobytes())
        if not more.any():
            return levels, bitmaps, ranks
        rest = rest[more] >> 8


class Codes:
    """Random access to the ids of one segment."""

    def __init__(self, levels: list[bytes], bitmaps: list[bytes], ranks: list[bytes]):
        self.levels = [np.frombuffer(x, np.uint8) for x in levels]
        self.bitmaps = [np.frombuffer(x, np.uint8) for x in bitmaps]
        self.ranks = [np.frombuffer(x, "<u4") for x in ranks]

    def _rank(self, level: int, at: int) -> int:
        """Entries of ``level`` before ``at`` that go on."""
        if at == 0:
            return 0
        block = (at - 1) // RANK_STEP
        bits = np.unpackbits(self.bitmaps[level][block * RANK_STEP // 8:(at + 7) // 8], bitorder="little")
        return int(self.ranks[level][block]) + int(bits[:at - block * RANK_STEP].sum())

    def slice(self, start: int, end: int, level: int = 0) -> np.ndarray:
        """Ids ``start`` to ``end`` (exclusive); reads only their own entries on each level."""
        ids = self.levels[level][start:end].astype(np.uint32)
        low = start // 8
        more = np.unpackbits(self.bitmaps[level][low:(end + 7) // 8], bitorder="little")[start - low * 8:end - low * 8]
        if more.any():
            first = self._rank(level, start)
            ids[more.astype(bool)] |= self.slice(first, first + int(more.sum()), level + 1) << 8
        return ids

    def __getitem__(self, at: int) -> int:
        return int(self.slice(at, at + 1)[0])


def write_token_segments(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Write the ids of all texts in ascending ``doc_id`` order and return the table of written segments.

    Ranges of ``doc_id`` go to one part each; a part is written as segments of
    about a million ids that hold whole documents.  Null texts count as empty, so every row
    has at least its ``end_id``; rows with equal ``doc_id`` stand side by side and a
    null ``doc_id`` comes first.
    """
    def segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(tokenizer_path).encode
        names, arrays, held, start, part = [], [], 0, 0, 0

        def segment() -> pd.DataFrame:
            starts = np.cumsum([0, *map(len, arrays)])[:-1]
            return pd.DataFrame([(part, start, held, names, starts, *encode_levels(np.concatenate(arrays)))],
                                columns=SEGMENT.names)

        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                some = batch.iloc[at:at + TEXTS_AT_ONCE]
                part = int(some["part"].iloc[0])
                for doc_id, ids in zip(some["doc_id"], encode(some["text"].tolist()), strict=True):
                    names.append(None if pd.isna(doc_id) else int(doc_id))
                    arrays.append(np.append(ids, np.uint32(end_id)))
                    held += len(arrays[-1])
                    if held >= SEGMENT_TOKENS:
                        yield segment()
                        names, arrays, held, start = [], [], 0, start + held
        if arrays:
            yield segment()

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).repartitionByRange("doc_id")
    return written(rows.sortWithinPartitions("doc_id").withColumn("part", F.spark_partition_id()).mapInPandas(
        segments, SEGMENT), "token-segments")


def read_documents(segments: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, token_ids`` of every document in the segments; ``start`` counts all ids before it."""
    from pyspark.sql import Window

    before = segments.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                codes = Codes(row.levels, row.bitmaps, row.ranks)
                starts = np.asarray(row.doc_starts, np.int64)
                ends = np.append(starts[1:], row.n_tokens)
                ids = [codes.slice(a, b).astype("<u4").tobytes() for a, b in zip(starts, ends, strict=True)]
                yield pd.DataFrame({"doc_id": pd.array(row.doc_ids, "Int64"),
                                    "start": starts + row.start_in_part + row.before,
                                    "n_tokens": ends - starts, "token_ids": ids})

    return segments.join(F.broadcast(before), "part").mapInPandas(
        documents, "doc_id long, start long, n_tokens long, token_ids binary")

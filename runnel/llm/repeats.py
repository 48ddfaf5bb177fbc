"""Long repeated passages, found through run-length indexes over the phrases that texts share.

A text is cut into phrases: runs of 100-byte windows that have the same smallest
32-byte hash, their anchor.  Equal windows have equal anchors wherever they stand,
so only phrases with one anchor need to meet.  Whole copies of a phrase are settled
by their hash; phrases that share an anchor but differ go into a run-length index.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from runnel.llm.common import parts_for, written

LENGTH = 100  # bytes of a repeated string
GRAM = 32  # bytes that an anchor hashes
GRAMS = LENGTH - GRAM + 1  # anchors to choose from in a window
WINDOWS_AT_ONCE = 1 << 16
PHRASE_BYTES = 35  # text per phrase, about
PHRASES_PER_PART = 500_000
INDEXED_PER_PART = 10_000
SINGLE_WINDOWS_AT_ONCE = 100_000
HOT_ANCHOR = 2_000  # different phrases of an anchor above which its windows are dealt out one by one

# A phrase's place in one long: hash of the text (18 bits), first window (36), number of windows (7), 1 if it may
# repeat within itself.  The complement of a place, below zero, says that its windows all start earlier too.
SALT_SHIFT, START_SHIFT, COUNT_SHIFT = 44, 8, 1


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    out = (a ^ (a >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    out += (b ^ (b >> np.uint64(29))) * np.uint64(0xC2B2AE3D27D4EB4F)
    return out ^ (out >> np.uint64(31))


def cut_phrases(data: bytes, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchor, content hash, first window, number of windows and self-repeat flag of the phrases of joined texts.

    ``ends`` are the texts' ends in ``data``; no window crosses them.
    """
    eight = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)).copy()
    sixteen = _mixed(eight[:-8], eight[8:])
    grams = _mixed(sixteen[:-16], sixteen[16:])
    least, width = grams, 1
    while 2 * width <= GRAMS:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    least = np.minimum(least[:len(grams) - GRAMS + 1], least[GRAMS - width:])
    opens = np.concatenate([[True], least[1:] != least[:-1]])
    opens[ends[ends < len(least)]] = True
    starts = np.flatnonzero(opens)
    stops = np.minimum(np.append(starts[1:], len(least)), ends[np.searchsorted(ends, starts, side="right")] - LENGTH + 1)
    starts, stops = starts[stops > starts], stops[stops > starts]
    pieces = -(-(stops - starts) // GRAMS)
    nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    starts = np.repeat(starts, pieces) + nth * GRAMS
    counts = np.minimum(GRAMS, np.repeat(stops, pieces) - starts)
    anchors, width = least[starts], counts + LENGTH - 1

    def block(i: np.ndarray) -> np.ndarray:
        return _mixed(grams[i], grams[i + 32])

    content = _mixed(_mixed(block(starts), block(starts + np.minimum(52, width - 64))),
                     block(starts + width - 64) + width.astype(np.uint64))
    spread = counts + GRAMS - 1
    first = np.cumsum(spread) - spread
    inside = np.repeat(starts - first, spread) + np.arange(spread.sum())
    periodic = np.add.reduceat(grams[inside] == np.repeat(anchors, spread), first, dtype=np.int64) > 1
    return anchors.view(np.int64), content.view(np.int64), starts, counts, periodic


def _pieces(texts: Iterator[tuple[int, int, bytes]]) -> Iterator[list[tuple[int, int, int, bytes]]]:
    """Groups of (doc, salt, first byte, bytes) of about equal size; pieces of a long text overlap by a window less one."""
    group, held = [], 0
    for doc, salt, text in texts:
        for at in range(0, len(text) - LENGTH + 1, WINDOWS_AT_ONCE):
            group.append((doc, salt, at, text[at:at + WINDOWS_AT_ONCE + LENGTH - 1]))
            held += len(group[-1][-1])
            if held >= WINDOWS_AT_ONCE:
                yield group
                group, held = [], 0
    if group:
        yield group


def _copies(anchor: np.ndarray, content: np.ndarray, doc: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, ...]:
    """Rows in order of anchor, content and place in the corpus, which start a content, and which are later copies."""
    order = np.lexsort((place, doc, content, anchor))
    anchor, content, doc, place = anchor[order], content[order], doc[order], place[order]
    first = np.ones(len(order), bool)
    first[1:] = (anchor[1:] != anchor[:-1]) | (content[1:] != content[:-1])
    source = np.maximum.accumulate(np.where(first, np.arange(len(order)), 0))
    return order, first, (doc != doc[source]) | (place != place[source])


def _phrases(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """All phrases of the texts; of equal ones in a batch all but the earliest are settled at once."""
    for batch in batches:
        found = []
        for group in _pieces(zip(batch["doc"], batch["salt"], batch["text"], strict=True)):
            doc, salt, at, texts = zip(*group, strict=True)
            ends = np.cumsum([len(t) for t in texts])
            anchor, content, start, count, periodic = cut_phrases(b"".join(texts), ends)
            text = np.searchsorted(ends, start, side="right")
            start = start - np.concatenate([[0], ends])[text] + np.array(at)[text]
            found.append((anchor, content, np.array(doc)[text], (np.array(salt)[text] << SALT_SHIFT)
                          | (start << START_SHIFT) | (count << COUNT_SHIFT) | periodic))
        if found:
            anchor, content, doc, place = map(np.concatenate, zip(*found, strict=True))
            order, first, copy = _copies(anchor, content, doc, place)
            place[order[copy]] = ~place[order[copy]]
            keep = order[first | copy]
            yield pd.DataFrame({"anchor": anchor[keep], "content": content[keep], "doc": doc[keep],
                                "place": place[keep]})


def _settle(part: pd.DataFrame, hot_anchor: int) -> pd.DataFrame:
    """Later copies of whole phrases, and the first copies that must be compared with others of their anchor.

    Anchor 0 marks phrases of an anchor that has too many for one task.
    """
    known = part["place"].to_numpy() < 0
    anchor, content, doc, place = (part[c].to_numpy()[~known] for c in ("anchor", "content", "doc", "place"))
    order, first, copy = _copies(anchor, content, doc, place)
    anchor, doc, place = anchor[order], doc[order], place[order]
    group = np.cumsum(np.concatenate([[False], anchor[1:] != anchor[:-1]])[:len(anchor)])
    different = np.bincount(group, first)[group] if len(group) else place
    anchor = np.where(different > hot_anchor, 0, anchor)
    compared = first & ((different > 1) | (place & 1 == 1))
    keep = compared | copy
    settled = pd.DataFrame({"anchor": anchor[keep], "doc": doc[keep], "place": np.where(copy, ~place, place)[keep]})
    return pd.concat([part.loc[known, ["anchor", "doc", "place"]], settled])


def _order(key: np.ndarray) -> np.ndarray:
    """Places of ``key`` in ascending order; sorts key and place as one number where both fit, which is far faster."""
    bits = len(key).bit_length()
    if int(key.max()).bit_length() + bits > 63:
        return np.argsort(key)
    return np.sort(key << bits | np.arange(len(key))) & (1 << bits) - 1


class RunLengthIndex:
    """Burrows-Wheeler transform of a text as runs, with the text places at the start of each run.

    ``heads`` are places whose suffix opens a run, ``before`` the places of the
    suffixes one rank lower and ``lengths`` how far the two agree.  Between two
    heads of the text the neighbour moves along and the agreement shrinks by one a byte.
    """

    def __init__(self, text: np.ndarray):
        n = len(text)
        padded = np.concatenate([text, np.zeros(5, np.uint8)]).astype(np.int64)
        key = sum(padded[i:n + i] << 8 * (4 - i) for i in range(5))
        depth, ranks = 5, []
        while True:
            suffixes = _order(key)
            ordered = key[suffixes]
            rank = np.empty(n, np.int64)
            rank[suffixes] = np.cumsum(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
            ranks.append((depth, rank))
            if rank[suffixes[-1]] == n:
                break
            later = np.zeros(n, np.int64)
            later[:max(0, n - depth)] = rank[depth:]
            key, depth = rank * (n + 1) + later, 2 * depth
        last = text[suffixes - 1]
        opens = np.flatnonzero(np.concatenate([[True], last[1:] != last[:-1]]))
        self.runs = last[opens]
        self.heads, self.before = suffixes[opens], suffixes[opens - 1]
        self.lengths = np.zeros(len(opens), np.int64)
        for depth, rank in [*ranks[::-1], *((0, None),) * 4]:
            a, b = self.heads + self.lengths, self.before + self.lengths
            inside = np.maximum(a, b) < n
            a, b = np.minimum(a, n - 1), np.minimum(b, n - 1)
            same = text[a] == text[b] if rank is None else rank[a] == rank[b]
            self.lengths += np.where(inside & same, depth or 1, 0)
        self.lengths[0] = 0
        order = np.argsort(self.heads)
        self.heads, self.before, self.lengths = self.heads[order], self.before[order], self.lengths[order]

    def matches(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """For each of the text's ``n`` places a neighbour and the length of their match."""
        run = np.searchsorted(self.heads, np.arange(n), side="right") - 1
        on = np.arange(n) - self.heads[run]
        return self.before[run] + on, self.lengths[run] - on


def repeated_windows(contents: list[bytes]) -> np.ndarray:
    """For each place of the joined, 0xFF-ended contents: does its window start earlier too?"""
    text = np.frombuffer(b"\xff".join(contents) + b"\xff\x00", np.uint8)
    n = len(text)
    near, length = RunLengthIndex(text).matches(n)
    sizes = np.fromiter(map(len, contents), np.int64, len(contents)) + 1
    room = np.repeat(np.cumsum(sizes), sizes) - 1 - np.arange(n - 1)
    whole = np.append(room >= LENGTH, False)
    group = np.where(whole & (length >= LENGTH), near, np.arange(n))
    while (further := group[group]).tobytes() != group.tobytes():
        group = further
    least = np.full(n, n)
    np.minimum.at(least, group[whole], np.flatnonzero(whole))
    return whole & (least[group] < np.arange(n))


def _indexed(part: pd.DataFrame) -> pd.DataFrame:
    """Windows of a part's phrases that start earlier too, as complements of their places."""
    settled = part.loc[part["content"].isna(), ["doc", "place"]]
    part = part[part["content"].notna()].drop_duplicates(["doc", "place"]).sort_values(["doc", "place"])
    again = (part["content"].str.len() == LENGTH) & part.duplicated(["anchor", "content"])
    settled = pd.concat([settled, part.loc[again, ["doc", "place"]]])
    part = part[~again]
    # A window that has its anchor to itself has nothing to be compared with.
    part = part[(part["content"].str.len() > LENGTH) | part.duplicated("anchor", keep=False)]
    if part.empty:
        return settled.assign(place=~settled["place"])
    contents = part["content"].tolist()
    sizes = np.fromiter(map(len, contents), np.int64, len(contents)) + 1
    marked = np.concatenate([[False], repeated_windows(contents), [False]]).astype(np.int8)
    starts, ends = np.flatnonzero(np.diff(marked) == 1), np.flatnonzero(np.diff(marked) == -1)
    row = np.searchsorted(np.cumsum(sizes), starts, side="right")
    place = part["place"].to_numpy()[row]
    start = (place >> START_SHIFT & (1 << SALT_SHIFT - START_SHIFT) - 1) + starts - (np.cumsum(sizes) - sizes)[row]
    found = pd.DataFrame({"doc": part["doc"].to_numpy()[row], "place":
                          place >> SALT_SHIFT << SALT_SHIFT | start << START_SHIFT | (ends - starts) << COUNT_SHIFT})
    found = pd.concat([settled, found])
    return found.assign(place=~found["place"])


def _contents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The bytes of the phrases to be compared.

    Phrases under anchor 0 come as single windows, each under its own hash.  Of
    equal windows in a batch all but the earliest are settled and carry no bytes.
    """
    names = ["anchor", "doc", "place", "content"]

    def dealt(windows: list[tuple]) -> pd.DataFrame:
        single = pd.DataFrame(windows, columns=names[1:]).drop_duplicates(["doc", "place"]).sort_values(["doc", "place"])
        again = single["content"].duplicated()
        hashes = np.fromiter(map(xxh64_intdigest, single["content"]), np.uint64, len(single))
        single["anchor"] = np.where(again, single["place"], hashes.view(np.int64))
        return single.assign(content=single["content"].mask(again, None))[names]

    for batch in batches:
        rows, windows = [], []
        for doc, text, phrases in zip(batch["doc"], batch["text"], batch["phrases"], strict=True):
            anchors, places = np.asarray(phrases, np.int64).reshape(-1, 2).T
            starts = places >> START_SHIFT & (1 << SALT_SHIFT - START_SHIFT) - 1
            counts = places >> COUNT_SHIFT & 127
            for anchor, place, start, count in zip(*(x.tolist() for x in (anchors, places, starts, counts)), strict=True):
                if anchor:
                    rows.append((anchor, doc, place, text[start:start + count + LENGTH - 1]))
                    continue
                first = (place >> START_SHIFT << START_SHIFT) | 1 << COUNT_SHIFT
                windows += [(doc, first + (i << START_SHIFT), text[start + i:start + i + LENGTH]) for i in range(count)]
                if len(windows) >= SINGLE_WINDOWS_AT_ONCE:
                    yield dealt(windows)
                    windows = []
        yield pd.DataFrame(rows, columns=names)
        if windows:
            yield dealt(windows)


def _kept(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The texts without their repeated bytes."""
    for batch in batches:
        rows = []
        for doc_id, text, places in zip(batch["doc_id"], batch["text"], batch["places"], strict=True):
            removed = spans = 0
            kept = text
            if places is not None:
                places = ~np.asarray(places, np.int64)
                starts = places >> START_SHIFT & (1 << SALT_SHIFT - START_SHIFT) - 1
                ends = starts + (places >> COUNT_SHIFT & 127) + LENGTH - 1
                change = np.bincount(starts, minlength=len(text) + 1) - np.bincount(ends, minlength=len(text) + 1)
                gone = np.cumsum(change[:-1]) > 0
                removed, spans = int(gone.sum()), int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
            rows.append((doc_id, len(text), removed, spans, kept))
        out = pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])
        yield out.assign(doc_id=pd.array(out["doc_id"], "Int64"))


def remove_repeats(docs: DataFrame, hot_anchor: int = HOT_ANCHOR) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept``: every text's bytes without repeated passages.

    A byte goes if a 100-byte string over it also starts earlier: in a text with a
    smaller ``doc_id`` or further up in its own.  Strings are judged on the input
    and never cross texts.  A null text counts as empty, a null ``doc_id`` comes
    before all others; texts without one are told apart and ordered by their hash.  Rows that repeat both id and text count as one text and
    get the same result; texts that only share an id are ordered by a hash.
    ``hot_anchor`` changes how the work is dealt out, never the result.
    """
    text = F.coalesce("text", F.lit(""))
    without_id = F.lit(-(1 << 63)) + F.xxhash64(text).bitwiseAND(F.lit((1 << 46) - 1))
    docs = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), without_id).alias("doc"),
                       F.shiftrightunsigned(F.xxhash64(text), 46).alias("salt"), text.cast("binary").alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def part(parts: int) -> F.Column:
        return F.pmod(F.xxhash64("anchor"), F.lit(parts)).alias("part")

    def by_text(rows: DataFrame, value: F.Column) -> DataFrame:
        return rows.groupBy("doc", F.shiftright(F.when(F.col("place") < 0, F.bitwise_not("place")).otherwise(
            F.col("place")), SALT_SHIFT).alias("salt")).agg(value)

    phrases = docs.where(F.octet_length("text") >= LENGTH).select("doc", "salt", "text").mapInPandas(
        _phrases, "anchor long, content long, doc long, place long")
    settled = written(phrases.groupBy(part(parts_for(size, PHRASE_BYTES * PHRASES_PER_PART))).applyInPandas(
        lambda part: _settle(part, hot_anchor), "anchor long, doc long, place long"), "phrases")
    compared = settled.where("place >= 0")
    contents = docs.join(by_text(compared, F.flatten(F.collect_list(F.array("anchor", "place"))).alias("phrases")),
                         ["doc", "salt"]).select("doc", "text", "phrases").mapInPandas(
        _contents, "anchor long, doc long, place long, content binary")
    windows = F.shiftright("place", COUNT_SHIFT).bitwiseAND(F.lit(127))
    rows = compared.agg(F.sum(F.when(F.col("anchor") == 0, windows).otherwise(1))).first()[0] or 0
    matched = contents.groupBy(part(parts_for(rows, INDEXED_PER_PART))).applyInPandas(
        _indexed, "doc long, place long")
    repeats = by_text(settled.where("place < 0").select("doc", "place").unionByName(matched),
                      F.collect_list("place").alias("places"))
    return docs.join(repeats, ["doc", "salt"], "left").select("doc_id", "text", "places").mapInPandas(
        _kept, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")

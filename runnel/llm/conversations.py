"""Repair of damaged conversations: the cheapest edits after which roles alternate as they should."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runnel.llm.common import written

WHITE_SPACE = " \t\n\x0b\f\r"
SEGMENT_BITS = 8
KEEP, REROLE, DELETE, INSERT = 0, 2, 3, 2

# What has been written of ``(s?(ua)+)?`` so far: nothing, only the system turn,
# or turns up to a user's or an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
AFTER = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
NEXT = {START: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
ENDING = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
ROLES = {"u": "user", "a": "assistant"}

# A turn's code is its role's initial (``o`` for any other role): a small letter
# if the turn is fine, a capital if it is truncated, a digit if it must go.
INITIALS, TRUNCATED, DOOMED = "suao", "SUAO", "1234"
INITIAL_OF = str.maketrans(TRUNCATED + DOOMED, INITIALS * 2)
LEGAL = ("su", "ua", "au")

MOVE = "array<struct<start: int, end: int, cost: long, edits: string>>"
PIECE = "array<struct<segment: long, start: int, edits: string>>"
MOVE_ARROW = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()), ("edits", pa.string())]))
PIECE_ARROW = pa.list_(pa.struct([("segment", pa.int64()), ("start", pa.int32()), ("edits", pa.string())]))


def _incumbent(codes: str, expected: str) -> int:
    """Cost of a plain alignment: every turn that may stay takes the next role of the alternation."""
    cost = 0
    for code in codes:
        if code in DOOMED:
            cost += DELETE
            continue
        cost += (code in TRUNCATED) + (KEEP if code.lower() == expected else REROLE)
        expected = "a" if expected == "u" else "u"
    return cost


def _aligned(codes: str, first: str, limit: int) -> dict[int, tuple[int, str]]:
    """Wagner-Fischer alignment of turns with the alternation that begins with ``first``.

    Returns the cheapest ``(cost, edits)`` for every length of the target that
    costs at most ``limit``.  Targets of all lengths are prefixes of one string,
    so one table holds them; cells above the limit are left out, which keeps the
    table to a band around its diagonal.  No edits end with an insertion.
    """
    def wanted(place: int) -> str:
        if first == "s":
            return "au"[place % 2] if place else first
        return ("ua" if first == "u" else "au")[place % 2]

    def with_insertions(row: dict[int, tuple[int, str]]) -> dict[int, tuple[int, str]]:
        place, last = min(row, default=0), max(row, default=-1)
        while place <= last:
            if place in row and wanted(place) != "s" and row[place][0] + INSERT <= limit:
                cost, edits = row[place]
                row[place + 1] = min(row.get(place + 1, (limit + 1, "")), (cost + INSERT, edits + "I"))
                last = max(last, place + 1)
            place += 1
        return row

    row = {0: (0, "")}
    for code in codes:
        below: dict[int, tuple[int, str]] = {}
        for place, (cost, edits) in with_insertions(row).items():
            options = [(place, cost + DELETE, "D")]
            if code not in DOOMED:
                role, extra = wanted(place), int(code in TRUNCATED)
                if code.lower() == role:
                    options.append((place + 1, cost + KEEP + extra, "K"))
                elif role != "s":
                    options.append((place + 1, cost + REROLE + extra, "R"))
            for to, total, edit in options:
                if total <= limit:
                    below[to] = min(below.get(to, (limit + 1, "")), (total, edits + edit))
        row = below
    return row


@lru_cache(100_000)
def segment_moves(codes: str) -> list[dict]:
    """For every state before a run of turns and every state after it, the cheapest edits of the run.

    Ties go to the edits that sort first.  Edits of the same turns that don't
    end with an insertion are never a prefix of each other, so their order
    stays the same whatever follows.  From any state a few edits lead to what
    another state offers, at a cost of 5 at most; so edits above the incumbent
    by more than that are of no use.
    """
    moves = []
    for start, firsts in ((START, "us"), (SYSTEM, "u"), (USER, "a"), (ASSISTANT, "u")):
        best: dict[int, tuple[int, str]] = {}
        limit = _incumbent(codes, NEXT[start]) + 5
        for first in firsts:
            for length, found in _aligned(codes, first, limit).items():
                if length == 0:
                    end = start
                elif first == "s":
                    end = SYSTEM if length == 1 else (ASSISTANT if length % 2 else USER)
                else:
                    end = AFTER[first] if length % 2 else USER + ASSISTANT - AFTER[first]
                best[end] = min(best.get(end, found), found)
        moves += [{"start": start, "end": end, "cost": cost, "edits": edits} for end, (cost, edits) in best.items()]
    return moves


def cheapest_path(segments: list[dict]) -> tuple[int, list[dict]]:
    """Total cost, and the start and edits of every segment, for the cheapest way through all of them.

    ``segments`` hold a ``segment`` number and its ``moves``.  Only the rank of
    the edits so far is kept for each state, so the work grows with the number
    of segments.
    """
    reached, steps = {START: (0, 0)}, []
    for segment in segments:
        best: dict[int, tuple] = {}
        for move in segment["moves"]:
            if move["start"] in reached:
                cost, rank = reached[move["start"]]
                option = (cost + move["cost"], rank, move["edits"], move["start"])
                best[move["end"]] = min(best.get(move["end"], option), option)
        order = {option[1:3]: rank for rank, option in enumerate(sorted(best.values(), key=lambda o: o[1:3]))}
        reached = {end: (option[0], order[option[1:3]]) for end, option in best.items()}
        steps.append(best)
    cost, _, state = min((cost + INSERT * len(ENDING[end]), rank, end) for end, (cost, rank) in reached.items())
    pieces, ending = [], ENDING[state]
    for segment, best in zip(reversed(segments), reversed(steps), strict=True):
        _, _, edits, start = best[state]
        pieces.append({"segment": segment["segment"], "start": start, "edits": edits + ending})
        state, ending = start, ""
    return cost, pieces[::-1]


@lru_cache(10_000)
def planned_turns(codes: str, start: int, edits: str) -> list[list[tuple[str, str | None]]]:
    """For every turn of a segment, the turns that take its place: ``(edit, new role)``, null for its own role."""
    plan: list[list[tuple[str, str | None]]] = []
    waiting: list[tuple[str, str | None]] = []
    state, turns = start, iter(codes)
    for edit in edits:
        if edit == "I":
            waiting.append((edit, ROLES[NEXT[state]]))
            state = AFTER[NEXT[state]]
            continue
        code = next(turns)
        if edit == "K":
            waiting.append((edit, None))
            state = AFTER[code.lower()]
        elif edit == "R":
            waiting.append((edit, ROLES[NEXT[state]]))
            state = AFTER[NEXT[state]]
        plan.append(waiting)
        waiting = []
    plan[-1] += waiting
    return plan


def order_turns(turns: DataFrame) -> DataFrame:
    """The turns of all conversations, written in order, each with its fault.

    Rows follow each other by conversation, turn (nulls first), role and text;
    ``at`` numbers them.  The order deals rows to tasks in ranges, so a long
    conversation spreads over several.  ``segment`` joins up to 256 neighbours
    of one conversation.  ``fault`` is the first that applies of ``blank``,
    ``duplicate`` (an earlier row has the same role and text) and ``truncated``
    (the text doesn't end with a full stop, question or exclamation mark).
    """
    rows = turns.select(F.struct("conv_id").alias("conversation"), F.col("turn").cast("long").alias("turn"),
                        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    rows = rows.withColumn("digest", F.sha2("text", 256))
    order = ["conversation", "turn", "role", "digest"]
    rows = written(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        "at", F.monotonically_increasing_id()), "ordered_turns")
    first = rows.groupBy("conversation", "role", "digest").agg(F.min("at").alias("first"), F.count("*").alias("n")).where("n > 1")
    said = F.rtrim("text", F.lit(WHITE_SPACE))
    fault = (F.when(said == "", "blank").when(F.col("at") > F.col("first"), "duplicate")
             .when(~F.substring(said, -1, 1).isin(".", "!", "?"), "truncated"))
    return rows.join(written(first.drop("n"), "repeated_turns"), ["conversation", "role", "digest"], "left").select(
        "conversation", F.shiftright("at", SEGMENT_BITS).alias("segment"), "at", "turn", "role", "text", fault.alias("fault"))


def _code() -> Column:
    initial = F.substring("role", 1, 1)
    place = F.when(initial.isin(*INITIALS[:3]), F.instr(F.lit(INITIALS), initial)).otherwise(len(INITIALS))
    kind = F.when(F.col("fault").isNull(), INITIALS).when(F.col("fault") == "truncated", TRUNCATED).otherwise(DOOMED)
    return F.substring(kind, place, F.lit(1))


def audit_conversations(ordered: DataFrame) -> DataFrame:
    """One row for every conversation of ``ordered`` (from :func:`order_turns`), with its faults and cheapest repair.

    Returns ``conversation, gaps, blank, duplicate, truncated, illegal, cost,
    audit, pieces``.  ``gaps`` counts turn numbers missing between the first and
    last; ``illegal`` counts neighbours whose roles may not follow each other.
    ``audit`` lists the edits in order: Keep (0), Rerole to user or assistant
    (2), Delete (3; blank and duplicate turns must go) and Insert an empty user
    or assistant turn (2); a truncated turn that stays adds 1.  Afterwards the
    roles are a system turn or none and then pairs of user and assistant, or
    nothing at all.  ``pieces`` are the edits by segment.

    Segments are aligned on their own, for every state they may begin and end
    in, and a conversation only joins these results.  An empty table gives an
    empty result.
    """
    @F.arrow_udf(MOVE)
    def moves(codes: pa.Array) -> pa.Array:
        return pa.array([segment_moves(c) for c in codes.to_pylist()], MOVE_ARROW)

    @F.arrow_udf("long")
    def illegal(codes: pa.Array) -> pa.Array:
        initials = [c.translate(INITIAL_OF) for c in codes.to_pylist()]
        return pa.array([sum(c[k:k + 2] not in LEGAL for k in range(len(c) - 1)) for c in initials], pa.int64())

    path_type = pa.struct([("cost", pa.int64()), ("pieces", PIECE_ARROW), ("illegal", pa.int64())])

    @F.arrow_udf(f"struct<cost: long, pieces: {PIECE}, illegal: long>")
    def path(segments: pa.Array) -> pa.Array:
        found = []
        for parts in segments.to_pylist():
            cost, pieces = cheapest_path(parts)
            seams = [(a["last"] + b["first"]).translate(INITIAL_OF) for a, b in zip(parts, parts[1:], strict=False)]
            found.append({"cost": cost, "pieces": pieces,
                          "illegal": sum(p["illegal"] for p in parts) + sum(s not in LEGAL for s in seams)})
        return pa.array(found, path_type)

    segments = coded_segments(ordered)
    whole = segments.select(
        "conversation", F.struct("segment", illegal("codes").alias("illegal"), F.substring("codes", 1, 1).alias("first"),
                                 F.substring("codes", -1, 1).alias("last"), moves("codes").alias("moves")).alias("part"))
    paths = whole.groupBy("conversation").agg(F.sort_array(F.collect_list("part")).alias("parts")).select(
        "conversation", path("parts").alias("path"))

    def faults(kind: str) -> Column:
        return F.count_if(F.col("fault") == kind).alias(kind)

    numbers = ordered.groupBy("conversation", "turn").agg(*map(faults, ("blank", "duplicate", "truncated"))).groupBy(
        "conversation").agg(*[F.sum(kind).alias(kind) for kind in ("blank", "duplicate", "truncated")],
                            F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps"))
    return numbers.join(paths, "conversation").select(
        "conversation", "gaps", "blank", "duplicate", "truncated", "path.illegal", "path.cost",
        F.array_join("path.pieces.edits", "").alias("audit"), "path.pieces")


def coded_segments(ordered: DataFrame) -> DataFrame:
    """``conversation, segment, first_at, codes``: one letter for each turn, in order."""
    return ordered.groupBy("conversation", "segment").agg(
        F.min("at").alias("first_at"), F.array_sort(F.collect_list(F.struct("at", _code().alias("code")))).alias("turns")).select(
        "conversation", "segment", "first_at", F.array_join("turns.code", "").alias("codes"))


def repaired_turns(ordered: DataFrame, audits: DataFrame) -> DataFrame:
    """``conv_id, at, place, edit, role, text``: the turns of all conversations after their repair.

    ``(at, place)`` is their order.  Inserted turns have an empty text.
    """
    turn_type = pa.list_(pa.struct([("edit", pa.string()), ("role", pa.string())]))

    @F.arrow_udf("array<struct<edit: string, role: string>>")
    def planned(codes: pa.Array, start: pa.Array, edits: pa.Array, place: pa.Array) -> pa.Array:
        rows = zip(codes.to_pylist(), start.to_pylist(), edits.to_pylist(), place.to_pylist(), strict=True)
        return pa.array([[{"edit": e, "role": r} for e, r in planned_turns(c, s, t)[k]] for c, s, t, k in rows], turn_type)

    pieces = audits.select("conversation", F.explode("pieces").alias("piece")).select("conversation", "piece.*")
    plans = written(coded_segments(ordered).join(pieces, ["conversation", "segment"]), "repair_plans")
    rows = ordered.join(plans, ["conversation", "segment"]).withColumn(
        "new", planned("codes", "start", "edits", F.col("at") - F.col("first_at")))
    return rows.select("conversation.conv_id", "at", F.posexplode("new").alias("place", "new"), "role", "text").select(
        "conv_id", "at", "place", "new.edit", F.coalesce("new.role", "role").alias("role"),
        F.when(F.col("new.edit") == "I", "").otherwise(F.col("text")).alias("text"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """``conv_id, sha256`` of every conversation's ``role:text`` lines, joined by newlines in the order ``(at, place)``.

    A digest can only be taken in order, so a conversation passes through one
    task, turn by turn; none is held in memory.
    """
    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done: list[tuple] = []
            for conv_id, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if digest is None or conv_id != current:
                    if digest is not None:
                        done.append((current, digest.hexdigest()))
                    current, digest = conv_id, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(line)
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], batch.column(0).type),
                                              pa.array([d[1] for d in done], pa.string())], ["conv_id", "sha256"])
        if digest is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], batch.column(0).type), pa.array([digest.hexdigest()])],
                                             ["conv_id", "sha256"])

    conv_type = turns.schema["conv_id"].dataType.simpleString()
    lines = turns.repartition("conv_id").sortWithinPartitions("conv_id", "at", "place").select(
        "conv_id", F.concat("role", F.lit(":"), "text").cast("binary").alias("line"))
    return lines.mapInArrow(digested, f"conv_id {conv_type}, sha256 string")

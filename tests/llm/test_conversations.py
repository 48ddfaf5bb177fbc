"""Repairs of conversations against a search of all edits; all turns are made up for the tests."""

import hashlib
import random
import re
from functools import cache

from runnel.llm import conversations

SCHEMA = "conv_id long, turn int, role string, text string, audit string, segment int"


def cheapest(codes: str) -> tuple[int, str]:
    """Least cost and first-sorting edits, by trying every edit from each turn on."""
    after = {"s": 1, "u": 2, "a": 3}

    @cache
    def best(at: int, state: int, inserted: int) -> tuple[int, str]:
        expected = "a" if state == 2 else "u"
        options = [(0, "")] if at == len(codes) and state in (0, 3) else []

        def add(price: int, edit: str, following: tuple[int, str]) -> None:
            options.append((price + following[0], edit + following[1]))

        if inserted < 3:
            add(2, "I", best(at, after[expected], inserted + 1))
        if at < len(codes):
            code = codes[at]
            add(3, "D", best(at + 1, state, 0))
            if not code.isdigit():
                extra = int(code.isupper())
                add(2 + extra, "R", best(at + 1, after[expected], 0))
                if code.lower() == expected or (code.lower() == "s" and state == 0):
                    add(extra, "K", best(at + 1, after[code.lower()], 0))
        return min(options, default=(10 ** 9, ""))

    return best(0, 0, 0)


def test_alignment_equals_a_search_however_the_turns_are_cut():
    draw = random.Random(5)
    for _ in range(1500):
        codes = "".join(draw.choices("suaoUA14", [2, 6, 6, 1, 1, 1, 1, 1], k=draw.randint(1, 14)))
        cuts = sorted({0, len(codes), *(draw.randint(0, len(codes)) for _ in range(draw.randint(0, 3)))})
        parts = [{"segment": a, "moves": conversations.segment_moves(codes[a:b])} for a, b in zip(cuts, cuts[1:], strict=False)]
        cost, pieces = conversations.cheapest_path(parts)
        assert (cost, "".join(piece["edits"] for piece in pieces)) == cheapest(codes), codes


def repaired(spark, rows):
    ordered = conversations.order_turns(spark.createDataFrame([(*row, "z", 1) for row in rows], SCHEMA))
    audits = conversations.audit_conversations(ordered)
    turns = conversations.repaired_turns(ordered, audits)
    return {row.conversation.conv_id: row for row in audits.collect()}, turns


def test_faults_and_repairs(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello. \n"), (1, 2, "assistant", "Hello. \n"),
            (1, 5, "user", "And then?"), (2, 0, "user", None), (2, None, None, "Who?"), (3, 0, "tool", "Done."),
            (None, 1, "assistant", "Yes."), (None, None, "user", "x" * 300_000 + "."), (4, 1, "user", " \t"),
            (5, 0, "user", "And so"), (5, 1, "assistant", "Yes.")]
    audits, turns = repaired(spark, rows)
    faults = {k: (a.gaps, a.blank, a.duplicate, a.truncated, a.illegal, a.cost, a.audit) for k, a in audits.items()}
    assert faults == {1: (2, 0, 1, 0, 1, 5, "KKKDKI"), 2: (0, 1, 0, 0, 1, 6, "DD"), 3: (0, 0, 0, 0, 0, 3, "D"),
                      None: (0, 0, 0, 0, 0, 0, "KK"), 4: (0, 1, 0, 0, 0, 3, "D"), 5: (0, 0, 0, 1, 0, 1, "KK")}
    texts = [(r.role, r.text) for r in turns.where("conv_id = 1").orderBy("at", "place").collect()]
    assert texts == [("system", "Be kind."), ("user", "Hi!"), ("assistant", "Hello. \n"), ("user", "And then?"), ("assistant", "")]
    digests = {row.conv_id: row.sha256 for row in conversations.conversation_digests(turns).collect()}
    assert digests[1] == hashlib.sha256("\n".join(f"{role}:{text}" for role, text in texts).encode()).hexdigest()


def test_long_conversation_spreads_over_segments(spark):
    rows = [(7, k, "user" if k % 2 == 0 else "assistant", f"Turn {k}.") for k in range(1500) if k % 97 or not k]
    audits, turns = repaired(spark, rows)
    missing = len(range(97, 1500, 97))
    assert len(audits[7].pieces) > 4 and audits[7].gaps == missing
    # Each missing turn is filled in, which is cheaper than dropping its neighbour.
    assert audits[7].cost == 2 * missing and audits[7].audit.count("I") == missing
    assert re.fullmatch("(ua)+", "".join(r.role[0] for r in turns.orderBy("at", "place").collect()))


def test_empty_table(spark):
    ordered = conversations.order_turns(spark.createDataFrame([], SCHEMA))
    audits = conversations.audit_conversations(ordered)
    assert audits.count() == 0
    assert conversations.conversation_digests(conversations.repaired_turns(ordered, audits)).count() == 0

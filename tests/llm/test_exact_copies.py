"""Exact duplicates against plain comparison; all texts are made up for the tests."""

import random
from collections import defaultdict

import pyarrow as pa
import pytest

from runnel.llm import exact_copies

SCHEMA = "doc_id long, text string, kept string, row int"
LONG = "long text " * 30_000


def polynomial(text: bytes, point: int) -> int:
    value = 0
    for byte in text:
        value = (value * point + byte) % exact_copies.PRIME
    return value


def test_hashes_are_polynomials_that_compose():
    draw = random.Random(7)
    texts = [b"", b"a", b"\0a", draw.randbytes(70_000), draw.randbytes(2 * exact_copies.CHUNK_BYTES), b"", draw.randbytes(9)]
    points = [exact_copies.evaluation_point(k) for k in range(2)]
    hashes = exact_copies.text_hashes(pa.array(texts, pa.binary()).slice(1), points).tolist()
    assert hashes == [[polynomial(text, point) for point in points] for text in texts[1:]]
    left, right = hashes[2][0], hashes[3][0]
    assert exact_copies.combine(points[0], left, right, len(texts[4])) == polynomial(texts[3] + texts[4], points[0])


@pytest.mark.parametrize("points", [3, 0])
def test_groups_hold_equal_texts_only(spark, points):
    # With no evaluation point all texts of one length share a fingerprint at first.
    texts = ["", None, "same", "same", "Same", "sane", LONG, LONG, LONG[:-1] + "x", " same", "é", "é", "same"]
    rows = [(k * 3 % 13, text, "z", 1) for k, text in enumerate(texts)] + [(None, "same", "z", 1), (None, None, "z", 1)]
    rows += [(50, "twice", "z", 1)] * 2
    found = exact_copies.mark_exact_copies(spark.createDataFrame(rows, SCHEMA), ["text", "row"], points).collect()
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[text or ""].append(-1 if doc_id is None else doc_id)
    assert len(found) == len(rows)
    for row in found:
        group = groups[row.text or ""]
        assert (row.keep_id, row.group_size) == (max(group), len(group))
    kept = [row for row in found if row.kept]
    assert len(kept) == len(groups) and all(row.doc_id == row.keep_id for row in kept)


def test_empty_table(spark):
    assert exact_copies.mark_exact_copies(spark.createDataFrame([], SCHEMA)).count() == 0

"""Near-duplicate embeddings by collision counting over sorted one-dimensional projections."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runnel.llm.common import connected_components, written

BLOCK_ROWS = 8_192  # places in a sorted block have to fit 16 bits
PROJECTIONS = 48
WINDOW = 1.2
QUERIES_AT_ONCE = 64


def collisions_needed(projections: int = PROJECTIONS, window: float = WINDOW, recall: float = 0.999) -> int:
    """The least collision count that a pair at the similarity bound passes with probability ``recall``.

    Such a pair's difference along a random direction is normal, so it lies in
    a window of ``window`` standard deviations with a known chance, and its
    collisions follow a binomial law.
    """
    hit = math.erf(window / math.sqrt(2))
    missed, count = 0.0, 0
    while count < projections:
        missed += math.comb(projections, count) * hit ** count * (1 - hit) ** (projections - count)
        if missed > 1 - recall:
            break
        count += 1
    return count


def _windows(queries: np.ndarray, rows: np.ndarray, width: float,
             directions: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each direction: every row's place in the sorted projections, and every query's first place and window size."""
    places = np.empty((len(directions), len(rows)), np.uint16)
    first, size = (np.empty((len(directions), len(queries)), np.uint16) for _ in range(2))
    for k, direction in enumerate(directions):
        along, centre = rows @ direction, queries @ direction
        order = np.argsort(along)
        places[k, order] = np.arange(len(rows), dtype=np.uint16)
        first[k] = np.searchsorted(along[order], centre - width)
        size[k] = np.searchsorted(along[order], centre + width, side="right") - first[k]
    return places, first, size


def _candidates(places: np.ndarray, first: np.ndarray, size: np.ndarray, needed: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a query and a row that lies in the query's window at least ``needed`` times."""
    counts = np.zeros((first.shape[1], places.shape[1]), np.uint8)
    for place, low, n in zip(places, first, size, strict=True):
        # Places before the window wrap around to large numbers.
        counts += (place - low[:, None]) < n[:, None]
    return np.nonzero(counts >= needed)


def _merged(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``group`` (an index of a member for each row) after joining the groups of each ``a`` and ``b``."""
    a, b = group[a], group[b]
    least, before = np.arange(len(group)), None
    while before is None or (least != before).any():
        before = least.copy()
        np.minimum.at(least, a, least[b])
        np.minimum.at(least, b, least[a])
        least = least[least]
    return least[group]


def near_embeddings(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every vector, linking equal labels at cosine ``threshold``.

    Equal vectors of a label are one entry with a weight.  Blocks of about
    8,000 entries meet each other within their label; in each meeting every
    query's window is looked up in many sorted projections, pairs with enough
    collisions are verified by their cosine in double precision, and the others
    are never looked at.  A meeting returns one row for each linked entry, with
    the number of its links and one member of its group, never all pairs.  Vectors that are null, empty, zero or hold null or non-finite
    components, and rows without a label, link with nothing.
    """
    reach = math.sqrt(2 - 2 * threshold)
    needed = collisions_needed()
    good = F.coalesce(F.col("label").isNotNull() & (F.size("embedding") > 0)
                      & F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
                      & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = vectors.select("vec_id", "label", "embedding", good.alias("good"))
    entries = written(rows.where("good").groupBy("label", "embedding").agg(
        F.min("vec_id").alias("entry"), F.count("*").alias("weight")), "vectors")
    blocks = entries.groupBy("label").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    block = F.pmod(F.xxhash64("entry"), F.col("blocks")).cast("int")
    dealt = entries.join(blocks, "label").withColumn("block", block).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks").cast("int") - 1)))
    meetings = dealt.select("*", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))

    def links(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        low, high = key[1:]
        found = [pd.DataFrame(columns=["entry", "n", "link"], dtype=np.int64)]
        for _, same in part.groupby(part["embedding"].map(len)):
            values = np.stack(same["embedding"].to_numpy()).astype(np.float64)
            values /= np.abs(values).max(axis=1, keepdims=True)
            values /= np.linalg.norm(values, axis=1, keepdims=True)
            directions = np.random.default_rng(7).standard_normal((PROJECTIONS, values.shape[1]))
            ids, weight, side = (same[c].to_numpy() for c in ("entry", "weight", "block"))
            group, n = np.arange(len(same)), np.zeros(len(same), np.int64)
            left, right = np.flatnonzero(side == low), np.flatnonzero(side == high)
            places, first, size = _windows(values[left], values[right], WINDOW * reach, directions)
            for at in range(0, len(left), QUERIES_AT_ONCE):
                query = left[at:at + QUERIES_AT_ONCE]
                a, b = _candidates(places, first[:, at:at + QUERIES_AT_ONCE], size[:, at:at + QUERIES_AT_ONCE], needed)
                a, b = query[a], right[b]
                once = a < b if low == high else slice(None)
                a, b = a[once], b[once]
                for start in range(0, len(a), 100_000):
                    x, y = a[start:start + 100_000], b[start:start + 100_000]
                    near = np.einsum("ij,ij->i", values[x], values[y]) >= threshold
                    x, y = x[near], y[near]
                    np.add.at(n, x, weight[y])
                    np.add.at(n, y, weight[x])
                    group = _merged(group, x, y)
            linked = n > 0
            found.append(pd.DataFrame({"entry": ids[linked], "n": n[linked], "link": ids[group[linked]]}))
        return pd.concat(found)

    linked = written(meetings.groupBy("label", "low", "high").applyInPandas(
        links, "entry long, n long, link long"), "vector-links")
    counted = linked.groupBy("entry").agg(F.sum("n").alias("n"))
    groups = connected_components(linked.select(F.col("entry").alias("a"), F.col("link").alias("b")))
    labels = entries.join(counted, "entry", "left").join(groups, F.col("entry") == F.col("node"), "left").select(
        F.col("label").alias("_label"), F.col("embedding").alias("_embedding"),
        (F.coalesce("n", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
        F.coalesce("component", "entry").alias("component_id"))
    joined = rows.join(labels, F.col("good") & (F.col("label") == F.col("_label"))
                       & (F.col("embedding") == F.col("_embedding")), "left")
    component = F.coalesce("component_id", "vec_id")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                         component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))

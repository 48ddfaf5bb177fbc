"""Corpus operators against brute force on small rows built here, odd rows included.

All texts, numbers and addresses are made up for the tests.
"""

import math
import os
import random
import re
import zlib
from collections import Counter
from functools import cache

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from runnel.llm import (decontamination, licenses, packing, personal_data, projections, repeats, scoring, simhash,
                        token_codes, toxicity)

WORDS = "river stone cloud lamp paper green seven market window tiger cotton velvet orbit canyon maple".split()


def text(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def rows():
    base = text(1, 400)
    return [(0, base), (1, base), (2, base + " extra"), (3, text(2, 30)), (4, ""), (5, None), (6, "   "), (7, "one two"),
            (8, "a  b \n c\t\td   e"), (9, text(3, 3000)), (9, text(3, 3000)), (10, "x" * 5000), (11, text(2, 30))]


@pytest.fixture(scope="module")
def docs(spark, rows):
    # Extra columns whose names clash with those the operators return.
    return spark.createDataFrame([(*r, 5, "z") for r in rows], "doc_id long, text string, length int, score string")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def ids(name: str, value: str | None) -> list[int]:
    from tokenizers import Tokenizer
    return Tokenizer.from_file(tokenizer(name)).encode(value or "", add_special_tokens=False).ids


def crc(values: list[int]) -> int:
    return zlib.crc32(np.array(values, "<u4").tobytes())


def test_packing_keeps_every_token_and_fills_sequences(docs, rows):
    found = packing.pack_documents(docs, tokenizer("byte_bpe_50k.json"), 64, end_id=2).collect()
    expected = Counter()
    for doc_id, value in rows:
        data = [*ids("byte_bpe_50k.json", value), 2]
        first = (len(data) - 1) % 64 + 1
        cuts = [0, *range(first, len(data) + 1, 64)]
        expected.update((doc_id, i, a, b - a, crc(data[a:b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:])))
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in found) == expected
    sequences = {}
    for r in found:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 64


def test_packed_sequences_hold_the_token_ids(docs, rows):
    found = packing.pack_documents(docs, tokenizer("byte_bpe_50k.json"), 64, end_id=2).collect()
    texts = {doc_id: [*ids("byte_bpe_50k.json", value), 2] for doc_id, value in rows}
    for r in found:
        assert np.frombuffer(r.token_ids, "<u4").tolist() == texts[r.doc_id][r.start:r.start + r.length]
    assert sum(r.length for r in found) == sum(len(texts[doc_id]) for doc_id, _ in rows)


def test_genetic_packing_is_near_the_bound():
    sizes = np.random.default_rng(0).integers(1, 600, 3000)
    bins = packing.pack_genetic(sizes, 1024)
    assert np.bincount(bins, sizes).max() <= 1024
    assert len(set(bins.tolist())) <= -(-sizes.sum() // 1024) * 1.01 + 1


def test_token_codes_round_trip_and_random_access(docs, rows):
    values = np.random.default_rng(1).integers(0, 1 << 18, 5000).astype(np.uint32)
    codes = token_codes.Codes(*token_codes.encode_levels(values))
    assert (codes.slice(0, 5000) == values).all() and (codes.slice(777, 2049) == values[777:2049]).all()
    assert [codes[i] for i in (0, 511, 512, 4999)] == values[[0, 511, 512, 4999]].tolist()
    found = token_codes.read_documents(token_codes.write_token_segments(docs, tokenizer("word_bpe_49k.json"), 1))
    at, expected = 0, []
    for doc_id, value in rows:
        data = [*ids("word_bpe_49k.json", value), 1]
        expected.append((doc_id, at, len(data), crc(data)))
        at += len(data)
    assert sorted(tuple(r) for r in found.select("doc_id", "start", "n_tokens", F.crc32("token_ids")).collect()) == expected


def test_simhash_groups_match_all_pairs(docs, rows):
    def brute(value):
        words = (value or "").encode().lower().split()
        shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [(d, brute(t)) for d, t in rows]
    group = {d: d for d, _ in prints}
    for _ in prints:
        for a, x in prints:
            for b, y in prints:
                if (x ^ y).bit_count() <= 4:
                    group[a] = group[b] = min(group[a], group[b])
    found = simhash.near_duplicates(docs).collect()
    assert sorted((r.doc_id, r.fingerprint, r.component_id) for r in found) == sorted(
        (d, f"{p:016x}", group[d]) for d, p in prints)


def test_bk_trees_find_every_near_value():
    rng = np.random.default_rng(2)
    start = rng.integers(0, 1 << 63, 200).astype(np.uint64)
    values = np.unique(np.concatenate([start, start ^ np.uint64(1), start ^ np.uint64(0b10110)]))
    trees = simhash.BKTrees(values, values % np.uint64(1))
    found = {(int(a), int(b)) for q, n in trees.within(np.arange(len(values)), 4) for a, b in zip(q, n)}
    assert found == {(i, j) for i in range(len(values)) for j in np.flatnonzero(
        np.bitwise_count(values ^ values[i]) <= 4).tolist() if i != j}


@pytest.mark.parametrize("hot", [0, 2_000])
def test_repeated_passages_match_a_window_set(spark, rows, hot):
    passage = text(70, 40)
    made = [*rows, *((20 + i, text(80 + i, i) + " " + passage[i:] + text(120 + i, 30)) for i in range(25)),
            (60, "ab" * 300), (61, passage[:99]), (62, passage[:100]), (63, "é" * 80 + passage), (None, passage)]
    seen, expected = set(), []
    for doc_id, value in sorted(dict.fromkeys(made), key=lambda r: (r[0] is not None, r[0])):
        data = (value or "").encode()
        gone = np.zeros(len(data) + 2, np.int8)
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                gone[i + 1:i + 101] = 1
            seen.add(data[i:i + 100])
        kept = bytes(b for b, g in zip(data, gone[1:]) if not g)
        expected += [(doc_id, len(data), int(gone.sum()), int((np.diff(gone) == 1).sum()), kept)] * made.count((doc_id, value))
    found = repeats.remove_repeats(spark.createDataFrame(
        [(*r, 1) for r in made], "doc_id long, text string, place int"), hot).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found) == Counter(expected)


def test_many_texts_without_an_id_are_told_apart(spark):
    passage = text(11, 30)
    made = [f"{i} {text(5_000 + i, 20)} {passage if i % 2 else ''} {i}" for i in range(3_000)]
    found = repeats.remove_repeats(spark.createDataFrame([(None, t) for t in made], "doc_id long, text string")).collect()
    assert Counter(r.n_bytes for r in found) == Counter(len(t.encode()) for t in made)
    assert all(r.n_bytes - r.n_removed == len(r.kept) for r in found)
    assert sum(r.n_removed >= len(passage.encode()) for r in found) == 1_499


def test_text_scores_match_counted_words(docs, rows):
    found = scoring.score_texts(docs, F.col("doc_id") != 3).collect()
    texts = [(d, [*(t or "").encode().lower().split(), b""]) for d, t in rows]
    counts = Counter(w for d, t in texts if d != 3 for w in t)
    total = sum(counts.values())
    expected = sorted((d, len(t), sum(counts[w] > 0 for w in t), total, round(sum(
        math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in t), 6)) for d, t in texts)
    assert sorted((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in found) == expected
    assert all(r.score < 0 for r in found)


def test_context_tree_matches_plain_recursion(spark):
    made = ["ab abc ab", "abc ab ab b", "cab", "ab abc zab", "zab abc ab", ""]
    texts = [b"\n" * 7 + b" ".join([*t.encode().split(), b"\n"]) for t in made]
    counts = Counter()
    for data in texts[:3]:
        for at in range(7, len(data)):
            for bit in range(8):
                node, value = (data[at] | 256) >> 8 - bit, data[at] >> 7 - bit & 1
                counts.update((data[at - d:at], node, value) for d in range(8))
    nodes = {key[:2] for key in counts}

    @cache
    def weighted(context, node):
        zeros, ones = counts[context, node, 0], counts[context, node, 1]
        own = math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)
        if len(context) == 7:
            return own, own
        below = sum(weighted(c, n)[1] for c, n in nodes if n == node and len(c) == len(context) + 1 and c.endswith(context))
        return own, np.logaddexp(own, below) - math.log(2)

    def probability(before, node, value, depth=0):
        context = before[7 - depth:]
        own = (counts[context, node, value] + 0.5) / (counts[context, node, 0] + counts[context, node, 1] + 1)
        if depth == 7 or (before[6 - depth:], node) not in nodes:
            return own
        share = math.exp(weighted(context, node)[0] - weighted(context, node)[1]) / 2
        return share * own + (1 - share) * probability(before, node, value, depth + 1)

    expected = [sum(math.log10(probability(data[at - 7:at], (data[at] | 256) >> 8 - bit, data[at] >> 7 - bit & 1))
                    for at in range(7, len(data)) for bit in range(8)) for data in texts]
    frame = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")
    found = {r.doc_id: r.score for r in scoring.score_texts(frame, F.col("doc_id") < 3).collect()}
    assert [found[i] for i in range(6)] == pytest.approx(expected, abs=1e-4)
    assert abs(found[3] - found[4]) > 0.01  # the same words in another order


def test_context_tree_probabilities_sum_to_one():
    every = np.arange(256, dtype=np.uint64)
    contexts = [int.from_bytes(c[::-1], "big") << 8 for c in (b"\n\n\n ab ab", b"cab ab ", b"unseen!")]
    contexts = [c & (1 << 64) - 1 for c in contexts]
    grams = np.sort(np.concatenate([np.uint64(c) | every for c in contexts]))
    times = np.random.default_rng(4).integers(0, 3, len(grams)) * np.isin(grams & np.uint64(255), [32, 97, 98])
    times[grams >> np.uint64(8) == np.uint64(contexts[2] >> 8)] = 0
    tree = scoring.ContextTree(grams, times, 7, 0)
    scores = sum(np.log10(tree.paths(bit)[2]) for bit in range(8))
    assert (10 ** scores).reshape(3, 256).sum(axis=1) == pytest.approx([1, 1, 1])


def test_every_context_has_its_own_counts():
    rng = np.random.default_rng(5)
    grams = np.unique(rng.integers(0, 1 << 63, 600_000).astype(np.uint64))
    tree = scoring.ContextTree(grams, np.ones(len(grams), np.int64), 7, 3)
    assert [len(level[0]) for level in tree.levels[:2]] == [len(grams), len(np.unique(scoring.shortened(grams)))]
    assert all(level[1].sum() == len(grams) for level in tree.levels)


def test_toxicity_on_held_out_texts(spark):
    made = [(i, text(i, 30) + (" zorkhead" * (1 + i % 3) if i % 4 == 0 else "")) for i in range(800)]
    frame = spark.createDataFrame([*made, (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(600)] + [(700, None)], "doc_id long, toxic int")
    scored = toxicity.score_toxicity(frame, toxicity.fit_on_sample(frame, labels)).collect()
    assert len(scored) == 802 and all(0 <= r.score <= 1 for r in scored)
    held_out = [r for r in scored if r.doc_id >= 600]
    assert sum(r.predicted == (r.doc_id < 900 and r.doc_id % 4 == 0) for r in held_out) >= 0.97 * len(held_out)
    assert toxicity.fit([], np.array([])).scorer()(["any"]).tolist() == [0.0]


def test_embeddings_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((150, 24))
    near = base[:60] + 0.06 * rng.standard_normal((60, 24))
    vectors = [v.tolist() for v in np.concatenate([base, near, base[:5]])]
    made = [(i, v, i % 150 % 3) for i, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [0.0] * 24, 1), (902, [float("nan")] * 24, 1), (903, vectors[0], None), (904, [], 1)]
    found = {r.vec_id: r for r in projections.near_embeddings(
        spark.createDataFrame(made + odd, "vec_id long, embedding array<float>, label int")).collect()}
    x = np.array(vectors, np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([m[2] for m in made])
    linked = (x @ x.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    assert linked.sum() > 100
    right = sum(found[i].n_links == linked[i].sum() for i in range(len(made)))
    assert right >= 0.98 * len(made)
    assert all(found[i].n_links == 0 and found[i].component_id == i for i, *_ in odd)


def test_personal_data_patterns_and_redaction(spark):
    lines = ["write to ann.lee@mail.example.com now", "call +1 (555) 010-9999 please", "host 10.0.0.300 or 10.0.0.3",
             "card 4111 1111 1111 1111 ok", "number 4111111111111112", None, "", "nothing here"] * 30
    frame = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    field = personal_data.fit_on_sample(frame)
    found = personal_data.find_personal_data(frame, field).orderBy("doc_id").limit(8).collect()
    assert [(r.n_email, r.n_ip, r.n_card, r.n_phone) for r in found] == [
        (1, 0, 0, 0), (0, 0, 0, 1), (0, 1, 0, 0), (0, 0, 1, 0), *[(0, 0, 0, 0)] * 4]
    assert found[0].base_spans == "email:9:33" and set(found[3].base_spans.split(",")) <= set(found[3].spans.split(","))
    clean = [r.text for r in personal_data.redact_personal_data(frame, field).orderBy("doc_id").limit(8).collect()]
    assert clean[0] == "write to <email> now" and clean[5] is None and clean[7] == "nothing here"


def test_license_phrases_match_a_plain_search(spark):
    made = ["Under the MIT License. under the mit\nlicense", "Apache License, Version 2.0", "CC BY-NC 4.0 cc by nc",
            "under the mit licenses", "", None, "---", "the license", "GNU General Public License, version 3 licensed"]
    frame = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")
    phrases = {"mit": "under the mit license", "apache-2": "apache license version 2", "cc-by-nc": "cc by nc"}
    for row in licenses.find_licenses(frame).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (made[row.doc_id] or "").lower())
        places = {k: [i for i in range(len(words)) if words[i:i + len(p.split())] == p.split()] for k, p in phrases.items()}
        every = sum(places.values(), [])
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == (
            len(words), len(every), min(every, default=None), max(every, default=None),
            ",".join(sorted(k for k, v in places.items() if v)))
        assert 0 <= row.score <= 1


@pytest.mark.parametrize("notice, labels", [
    ("redistribute it under the terms of the GNU General Public License as published by the Free Software Foundation, "
     "either version 3 of the License, or (at your option) any later version.", "gpl-3"),
    ("under the terms of the GNU General Public License as published by the Free Software Foundation; "
     "either version 2 of the License", "gpl-2"),
    ("under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; "
     "either version 3 of the License", "lgpl"),
    ("the general public may read what the Free Software Foundation published", "")])
def test_published_notices_are_labelled(spark, notice, labels):
    found = licenses.find_licenses(spark.createDataFrame([(1, notice)], "doc_id long, text string")).first()
    assert (found.labels, found.n_base, found.score > 0) == (labels, 0, bool(labels))


def test_embeddings_of_a_large_label_meet_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(projections, "BLOCK_ROWS", 40)
    rng = np.random.default_rng(4)
    base = rng.standard_normal((120, 16))
    vectors = np.concatenate([base, base + 0.02 * rng.standard_normal(base.shape)]).tolist()
    found = projections.near_embeddings(spark.createDataFrame(
        [(i, v, int(i % 120 < 8)) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, label int"))
    x = np.array(vectors, np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    label = np.arange(240) % 120 < 8
    linked = (x @ x.T >= 0.93) & (label[:, None] == label)
    assert {r.vec_id: r.n_links for r in found.collect()} == dict(enumerate((linked.sum(axis=1) - 1).tolist()))


def test_benchmark_items_are_found_in_long_documents(spark):
    items = [(i, text(1000 + i, 25) + ". " + text(2000 + i, 8)) for i in range(60)]
    benchmark = spark.createDataFrame([*items, (90, None), (91, ""), (92, "...")], "item_id long, text string")
    made = [(i, text(i, 700) + " " + items[i][1].upper() + " " + text(i + 1, 700)) for i in range(40)]
    clean = [(100 + i, text(5000 + i, 500)) for i in range(40)] + [(200, None), (201, "")]
    found = decontamination.contaminated(spark.createDataFrame(made + clean, "doc_id long, text string"), benchmark)
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(i, i) for i in range(40)]


def test_benchmark_copies_right_at_the_bound_are_found():
    item = [f"w{i}" for i in range(14)]
    index = decontamination.ItemIndex([(1, item, [])])
    assert [m[0] for m in index.matches(item[:12])] == [1]  # 8 of 10 shingles
    assert not list(index.matches(item[:11]))


def test_benchmark_copies_with_any_one_word_changed_are_found():
    question, answer = [f"q{i}" for i in range(30)], [f"a{i}" for i in range(7)]
    index = decontamination.ItemIndex([(1, question, answer)])
    for at in range(len(answer)):
        assert [m[0] for m in index.matches(question + answer[:at] + ["other"] + answer[at + 1:])] == [1]
    assert not list(index.matches(question + ["other"] * 7))


@pytest.mark.parametrize("operator", [
    lambda d: packing.pack_documents(d, tokenizer("byte_bpe_50k.json"), 64, 2), simhash.near_duplicates,
    lambda d: token_codes.read_documents(token_codes.write_token_segments(d, tokenizer("word_bpe_49k.json"), 1)),
    lambda d: scoring.score_texts(d, F.lit(True)), repeats.remove_repeats, licenses.find_licenses,
    lambda d: personal_data.find_personal_data(d, personal_data.fit_on_sample(d))])
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(spark.createDataFrame([], "doc_id long, text string")).count() == 0

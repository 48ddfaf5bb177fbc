"""Jobs that decode message bytes, checked against a plain-Python reading of the same rows."""

from collections import Counter

import pyarrow.parquet as pq

from runnel.plans import topics


def _records(folder):
    table = pq.read_table(f"{folder}/topic_records.parquet").to_pylist()
    seen = {}
    for r in table:
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return seen


def _decode(b):
    return None if b is None else bytes(b).decode("utf-8", errors="replace")


def _tokens(text):
    ws = " \t\n\x0b\x0c\r"
    if text == "":
        return [""]
    stripped = text.rstrip(ws)
    if stripped == "":
        return []
    out, cur, prev_ws = [], [], False
    for ch in stripped:
        if ch in ws:
            if not prev_ws:
                out.append("".join(cur))
                cur = []
            prev_ws = True
        else:
            cur.append(ch)
            prev_ws = False
    out.append("".join(cur))
    return out


def test_python_replacement_matches_spark_rule(spark):
    # Made-up byte strings: a cut multi-byte character and stray bytes.
    samples = [b"a\xff", b"\xe2\x82", b"ok", b"\xff\xfeab", b"x\xe2\x82y"]
    df = spark.createDataFrame([(s,) for s in samples], "v binary")
    from runnel.functions.binary import utf8_text
    got = [r[0] for r in df.select(utf8_text("v")).collect()]
    assert got == [_decode(s) for s in samples]


def test_topic_values_read(spark, odd_dir):
    want = Counter((p, o, _decode(r["value"])) for (t, p, o), r in _records(odd_dir).items() if t == "wordstream-in")
    got = Counter(tuple(r) for r in topics.topic_values_read(spark, odd_dir).collect())
    assert got == want


def test_topic_records_read(spark, odd_dir):
    want = Counter((_decode(r["key"]), _decode(r["value"]), o, p)
                   for (t, p, o), r in _records(odd_dir).items() if t == "wordstream-in")
    got = Counter(tuple(r) for r in topics.topic_records_read(spark, odd_dir).collect())
    assert got == want


def test_topic_word_totals_and_published_values(spark, odd_dir):
    counts = Counter()
    for (t, p, o), r in _records(odd_dir).items():
        if t == "wordstream-in" and r["value"] is not None:
            counts.update(_tokens(_decode(r["value"])))
    got = {r["word"]: r["cnt"] for r in topics.topic_word_totals(spark, odd_dir).collect()}
    assert got == dict(counts)
    published = Counter(r["value"] for r in topics.restartable_topic_word_count(spark, odd_dir).collect())
    assert published == Counter(f"{w}->{k}" for w, n in counts.items() for k in range(1, n + 1))


def test_topic_windowed_word_count(spark, odd_dir):
    counts = Counter()
    for (t, p, o), r in _records(odd_dir).items():
        if t == "wordstream-in" and r["value"] is not None:
            us = int(r["timestamp"].timestamp() * 1_000_000)
            start = us // 10_000_000 * 10_000_000
            for w in _tokens(_decode(r["value"])):
                counts[(w, start)] += 1
    got = Counter()
    for r in topics.topic_windowed_word_count(spark, odd_dir).collect():
        start = round(r["window_start"].timestamp() * 1_000_000)
        assert round(r["window_end"].timestamp() * 1_000_000) == start + 10_000_000
        got[(r["word"], start)] += r["cnt"]
    assert got == counts


def test_resume_from_group_offsets(spark, odd_dir):
    commits = pq.read_table(f"{odd_dir}/offset_commits.parquet").to_pylist()
    latest = {}
    for c in commits:
        if c["group_id"] != "wc-counter":
            continue
        k = (c["topic"], c["partition"])
        cand = (c["commit_time"], c["committed_offset"])
        if k not in latest or cand > latest[k]:
            latest[k] = cand
    want = Counter((t, p, o, _decode(r["value"])) for (t, p, o), r in _records(odd_dir).items()
                   if (t, p) in latest and o >= latest[(t, p)][1])
    got = Counter(tuple(r) for r in topics.resume_from_group_offsets(spark, odd_dir).collect())
    assert got == want


def test_approx_word_totals_error_bound(spark, mid_dir):
    from runnel.plans import words
    rows = pq.read_table(f"{mid_dir}/word_events.parquet", columns=["event_id", "word"]).to_pylist()
    distinct = {r["event_id"]: r["word"] for r in rows}
    exact = Counter(distinct.values())
    n = len(distinct)
    est = {r["word"]: r["est"] for r in words.approx_word_totals(spark, mid_dir).collect()}
    assert set(est) == set(exact)
    assert all(est[w] >= c for w, c in exact.items())
    assert sum(est[w] <= c + 0.001 * n for w, c in exact.items()) >= 0.99 * len(exact)

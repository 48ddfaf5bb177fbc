"""Personal data in texts: exact patterns, and a semi-Markov conditional random field for what they miss."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "secret")
BASE_KINDS = KINDS[:4]
PATTERNS = {
    # An address can only begin where a run of digits does; all later starts fail alike.
    "ip": re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+)(?:\.[0-9]+)(?:\.[0-9]+)"),
    "card": re.compile(r"[0-9](?:[\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
LOCAL_PART = frozenset(string.ascii_letters + string.digits + "._%+-")
HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
SMALL_NUMBER = re.compile(r"0*[0-9]{1,3}")
SECRET = re.compile(r"(?i)\b(?:token|secret|password|passwd|api_?key)\s*[=:]\s*[\"']?([A-Za-z0-9+/_-]{16,})")
DIGITS_OR_AT = re.compile(r"[0-9]+|@")
TOKEN = re.compile(r"\S+")
CUES = {"token": "secret", "secret": "secret", "password": "secret", "key": "secret", "phone": "phone", "tel": "phone",
        "call": "phone", "mail": "email", "email": "email", "card": "card", "ip": "ip", "host": "ip"}
EDGES = "\"'`.,;:!?*%$&#|<>[]{}"
MAX_TOKENS = 5
AROUND = 40
SAMPLE_DOCUMENTS = 3_000
SAMPLE_REGIONS = 800
CERTAIN = 0.9


def luhn(digits: str) -> bool:
    values = [int(d) for d in digits[::-1]]
    return (sum(values[::2]) + sum(sum(divmod(2 * d, 10)) for d in values[1::2])) % 10 == 0


def _to_255(part: str) -> bool:
    return bool(SMALL_NUMBER.fullmatch(part)) and int(part[-3:]) <= 255


def _holds(kind: str, found: str) -> bool:
    if kind == "ip":
        return all(_to_255(p) for p in found.split("."))
    digits = re.sub(r"[^0-9]", "", found)
    if kind == "card":
        return 14 <= len(digits) <= 19 and luhn(digits)
    return kind != "phone" or 10 <= len(digits) <= 15


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, end, kind number)`` of every pattern match that passes its check, in order of start and kind."""
    spans, free, sign = [], 0, text.find("@")
    while sign >= 0:
        host, begin = HOST.match(text, sign), sign
        while host and begin > free and text[begin - 1] in LOCAL_PART:
            begin -= 1
        if begin < sign:
            free = host.end()
            spans.append((begin, free, 0))
        sign = text.find("@", max(free, sign + 1))
    for number, kind in enumerate(BASE_KINDS[1:], 1):
        if kind != "phone" or "+" in text:
            spans += [(m.start(), m.end(), number) for m in PATTERNS[kind].finditer(text) if _holds(kind, m.group())]
    return sorted(spans, key=lambda s: (s[0], s[2]))


def regions(text: str) -> list[list[tuple[int, int]]]:
    """Runs of tokens around digits and @ signs, each token as ``(start, end)``; all else is left aside."""
    joined: list[list[int]] = []
    for m in DIGITS_OR_AT.finditer(text):
        if joined and m.start() - joined[-1][1] <= AROUND:
            joined[-1][1] = m.end()
        else:
            joined.append([m.start(), m.end()])
    out = []
    for start, end in joined:
        tokens = [m.span() for m in TOKEN.finditer(text, max(0, start - AROUND), end + AROUND)]
        while tokens and tokens[0][0] > 0 and not text[tokens[0][0] - 1].isspace() and tokens[0][1] < start:
            tokens.pop(0)
        if tokens:
            out.append(tokens)
    return out


FEATURES = ("bias", "at", "at and dot", "plus", "three dots", "parts to 255", "digits 7-9", "digits 10-13",
            "digits 14-19", "checksum", "more digits", "mostly letters", "hex or mixed 16+", "edge has no digit",
            "one token", "inner space", "brackets", "quoted", *(f"cue {k}" for k in KINDS), "no digits")


def _features(text: str, tokens: list[tuple[int, int]], first: int, last: int) -> np.ndarray:
    raw = text[tokens[first][0]:tokens[last][1]]
    span = raw.strip(EDGES)
    digits = re.sub(r"[^0-9]", "", span)
    n, letters = len(digits), sum(c.isalpha() for c in span)
    before = " ".join(text[a:b] for a, b in tokens[max(0, first - 2):first]).lower()
    cues = {kind for word, kind in CUES.items() if word in before}
    parts = span.split(".")
    ends = text[slice(*tokens[first])], text[slice(*tokens[last])]
    return np.array([
        1, "@" in span, bool(re.search(r"\w@[\w-]+\.\w", span)), span[:1] == "+", len(parts) == 4,
        len(parts) == 4 and all(len(p) < 4 and _to_255(p) for p in parts), 7 <= n <= 9,
        10 <= n <= 13, 14 <= n <= 19, 14 <= n <= 19 and luhn(digits), n > 19, letters > n,
        n >= 4 and letters >= 2 and len(span) >= 16 and span.isalnum(),
        not all(any(c.isdigit() for c in e) for e in ends), first == last, " " in span, "(" in span,
        raw[:1] in "\"'", *(k in cues for k in KINDS), n == 0], float)


class SpanField:
    """Semi-Markov conditional random field: whole segments of up to five tokens are scored, one kind or none each."""

    def __init__(self):
        self.weights = np.zeros((len(FEATURES), len(KINDS)))

    def _segments(self, text: str, tokens: list[tuple[int, int]]) -> tuple[list[tuple[int, int]], np.ndarray]:
        places = [(a, b) for a in range(len(tokens)) for b in range(a, min(a + MAX_TOKENS, len(tokens)))]
        return places, np.array([_features(text, tokens, a, b) for a, b in places])

    def _sums(self, n: int, places: list, scores: np.ndarray) -> tuple[np.ndarray, float]:
        """Each segment's probability of each kind, by sums over all segmentations; and the log of the total."""
        whole = np.logaddexp.reduce(scores, axis=1)
        ahead, behind = np.full(n + 1, -np.inf), np.full(n + 1, -np.inf)
        ahead[0] = behind[n] = 0
        for k, (a, b) in sorted(enumerate(places), key=lambda p: p[1][1]):
            ahead[b + 1] = np.logaddexp(ahead[b + 1], ahead[a] + (np.logaddexp(whole[k], 0) if a == b else whole[k]))
        for k, (a, b) in sorted(enumerate(places), key=lambda p: -p[1][0]):
            behind[a] = np.logaddexp(behind[a], behind[b + 1] + (np.logaddexp(whole[k], 0) if a == b else whole[k]))
        start, end = (np.array(x) for x in zip(*places, strict=True))
        return np.exp((ahead[start] + behind[end + 1])[:, None] + scores - ahead[n]), ahead[n]

    def fit(self, examples: list[tuple[str, list, dict]], passes: int = 8, rate: float = 0.5) -> SpanField:
        """``examples``: a text, a region's tokens, and the kind of each true segment."""
        prepared = [(len(tokens), *self._segments(text, tokens), true) for text, tokens, true in examples]
        squares = np.full_like(self.weights, 1e-2)
        for _ in range(passes):
            for n, places, features, true in prepared:
                expected, _ = self._sums(n, places, features @ self.weights)
                wanted = np.zeros_like(expected)
                for k, place in enumerate(places):
                    if place in true:
                        wanted[k, true[place]] = 1
                step = features.T @ (wanted - expected) - 1e-4 * self.weights
                squares += step ** 2
                self.weights += rate * step / np.sqrt(squares)
        return self

    def spans(self, text: str, tokens: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
        """Segments of the best segmentation that are certain enough, without punctuation at their ends."""
        out = []
        for at in range(0, len(tokens), 200):
            part = tokens[at:at + 200 + MAX_TOKENS]
            places, features = self._segments(text, part)
            scores = features @ self.weights
            best, back = np.full(len(part) + 1, -np.inf), [(-1, 0, -1)] * (len(part) + 1)
            best[0] = 0
            top = scores.argmax(axis=1)
            for k, (a, b) in sorted(enumerate(places), key=lambda p: p[1][1]):
                for score, kind in ((scores[k, top[k]], int(top[k])), *(((0.0, -1),) if a == b else ())):
                    if best[a] + score > best[b + 1]:
                        best[b + 1], back[b + 1] = best[a] + score, (a, k, kind)
            sure, end = None, len(part)
            while end > 0:
                start, k, kind = back[end]
                if kind >= 0:
                    sure = self._sums(len(part), places, scores)[0] if sure is None else sure
                    begin, stop = part[start][0], part[end - 1][1]
                    raw = text[begin:stop]
                    begin += len(raw) - len(raw.lstrip(EDGES))
                    stop -= len(raw) - len(raw.rstrip(EDGES))
                    if sure[k, kind] >= CERTAIN and stop > begin:
                        out.append((begin, stop, kind))
                end = start
        return out


def _examples(text: str) -> Iterator[tuple[str, list, dict]]:
    true = pattern_spans(text) + [(*m.span(1), KINDS.index("secret")) for m in SECRET.finditer(text)]
    for tokens in regions(text):
        kinds = {}
        for start, end, kind in true:
            inside = [i for i, (a, b) in enumerate(tokens) if b > start and a < end]
            if inside and len(inside) <= MAX_TOKENS:
                kinds[inside[0], inside[-1]] = kind
        yield text, tokens[:60], {p: k for p, k in kinds.items() if p[1] < 60}


def fit_on_sample(docs: DataFrame) -> SpanField:
    """Fit on the regions of about 3,000 documents picked by a hash, labelled by the exact patterns.

    At most 800 regions are used.  The field sees whole-span features, not the
    patterns, so it also knows their variants.
    """
    share = int(1_000_000 * SAMPLE_DOCUMENTS / max(1, docs.count())) + 1
    rows = docs.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000)) < share).where(
        F.rlike("text", F.lit("[0-9@]"))).select("doc_id", "text").orderBy("doc_id", "text").toPandas()
    examples = [e for text in rows["text"] for e in _examples(text)]
    rng = np.random.default_rng(0)
    return SpanField().fit([examples[i] for i in rng.permutation(len(examples))[:SAMPLE_REGIONS]])


def find_spans(text: str, field: SpanField) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """Pattern spans, and all spans: those of the field join where they touch no pattern span."""
    base = pattern_spans(text)
    added = [s for tokens in regions(text) for s in field.spans(text, tokens)]
    free = []
    for span in sorted(set(added)):
        if all(span[1] <= b[0] or span[0] >= b[1] for b in base) and (not free or free[-1][1] <= span[0]):
            free.append(span)
    return base, sorted(base + free, key=lambda s: (s[0], s[2]))


def find_personal_data(docs: DataFrame, field: SpanField) -> DataFrame:
    """``doc_id``, counts of the pattern spans by kind, and the spans found in every whole text.

    ``base_spans`` and ``spans`` list ``kind:start:end`` by start, in code points with
    the end exclusive.  Null texts have no spans; repeated rows stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)

    def named(spans: list[tuple[int, int, int]]) -> str:
        return ",".join(f"{KINDS[k]}:{a}:{b}" for a, b, k in spans)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                base, spans = find_spans(text, shared.value) if text and DIGITS_OR_AT.search(text) else ([], [])
                counts = np.bincount([k for _, _, k in base], minlength=len(BASE_KINDS)).tolist()
                rows.append((doc_id, *counts, named(base), named(spans)))
            yield pd.DataFrame(rows, columns=["doc_id", *(f"n_{k}" for k in BASE_KINDS), "base_spans", "spans"])

    return docs.select("doc_id", "text").mapInPandas(
        search, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_spans string, spans string")


def redacted(text: str, spans: list[tuple[int, int, int]]) -> str:
    """``text`` with each span replaced by its kind in angle brackets; overlapping spans become one."""
    clean, at = [], 0
    for start, end, kind in spans:
        if start >= at:
            clean += [text[at:start], f"<{KINDS[kind]}>"]
        at = max(at, end)
    return "".join(clean) + text[at:]


def redact_personal_data(docs: DataFrame, field: SpanField) -> DataFrame:
    """``docs`` with all personal data in ``text`` replaced by its kind; all other columns stay as they are."""
    shared = docs.sparkSession.sparkContext.broadcast(field)

    def clean(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["text"] = [redacted(t, find_spans(t, shared.value)[1]) if t and DIGITS_OR_AT.search(t) else t
                             for t in batch["text"]]
            yield batch

    return docs.mapInPandas(clean, docs.schema)

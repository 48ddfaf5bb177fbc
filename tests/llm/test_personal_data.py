"""Patterns of personal data against a plain search of whole texts; all data is made up for the tests."""

import random
import re
import time

from runnel.llm import personal_data

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    spans = []
    for number, (kind, pattern) in enumerate(PLAIN.items()):
        for match in re.finditer(pattern, text):
            digits = [int(d) for d in match.group() if d in "0123456789"]
            doubled = [sum(divmod(2 * d, 10)) if k % 2 else d for k, d in enumerate(reversed(digits))]
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in match.group().split("."))
                    or kind == "card" and 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0
                    or kind == "phone" and 10 <= len(digits) <= 15):
                spans.append((*match.span(), number))
    return sorted(spans, key=lambda s: (s[0], s[2]))


def test_spans_equal_a_plain_search():
    draw = random.Random(11)
    pieces = ["a", "@", ".", "b-c", "_", "+", " ", "-", "(", "12", "4111 1111 1111 1111", "10.0.0.3", "255", "256", "0",
              "@x.org", "+1 555 010 99", "²", "é"]
    for _ in range(20_000):
        text = "".join(draw.choices(pieces, k=draw.randint(1, 12)))
        assert personal_data.pattern_spans(text) == plain_spans(text), text


def test_hostile_texts_take_time_in_proportion(spark):
    texts = ["10.1.2.3²", "0" * 5000 + ".1.2.3", "7" * 1_000_000, "a@" + "b" * 1_000_000, "b" * 1_000_000 + "@c", "1.1" * 300_000]
    docs = spark.createDataFrame([(None, text) for text in texts] * 2, "doc_id long, text string")
    begin = time.monotonic()
    found = personal_data.find_personal_data(docs, personal_data.fit_on_sample(docs)).collect()
    assert [r.n_ip > 0 for r in found[:5]] == [True, True, False, False, False]
    assert time.monotonic() - begin < 120

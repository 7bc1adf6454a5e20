"""Personal-data spans on made-up texts with invented addresses and numbers."""

import hashlib
import random
import re

from encore.llm import queries
from encore.llm.personal_data import KINDS, SkipChainField, find_spans, pattern_spans, redact, tag_personal_data

PATTERNS = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


def _luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def _plain(text):
    out = []
    for kind, pattern in enumerate(PATTERNS):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            good = [True, all(int(p) <= 255 for p in m[0].split(".")) if kind == 1 else True,
                    14 <= len(digits) <= 19 and _luhn(digits), 10 <= len(digits) <= 15][kind]
            if good:
                out.append((*m.span(), kind))
    return sorted(out, key=lambda s: (s[0], s[2]))


def test_patterns_equal_plain_regular_expressions():
    rng = random.Random(6)
    parts = ["a@b.c", "@", "x.y", "1.2.3.4", "256.1.1.1", "4111 1111-1111 1111", "+1 (269) 555-3296", " ", ".", "-", "+",
             "0", "12", "é", "(", "001.02.3.255", "4111111111111111", "a%b+c@d-e.f.", "  ", "99999999999999999999"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 9)))
        assert pattern_spans(text) == _plain(text), text
    assert pattern_spans("a" * 200_000 + "@b.c") == [(0, 200_004, 0)]


def _field():
    rng = random.Random(1)
    texts = []
    for _ in range(300):
        phone = f"+1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}"
        texts.append(f"call {phone} or {rng.randint(1, 99)} items at x{rng.randint(1, 9)}.y@mail.example.com, version 4.0")
    return SkipChainField.fit(texts)


def test_repetitions_take_the_label_of_a_match():
    text = "Call +1 2695553296 now. " + "word " * 500 + "Again: 2695553296, in 2024."
    (base, added), = find_spans([text], _field())
    assert [text[a:b] for a, b, _ in base] == ["+1 2695553296"]
    assert [(text[a:b], KINDS[k]) for a, b, k in added] == [("2695553296", "phone")]
    (base, added), = find_spans(["Licensed under version 3 of 2007, 4.0 and 12 others"], _field())
    assert base == added == []


def test_texts_without_a_match_are_judged():
    texts = ["Call (269) 555-3296 now. " + "word " * 50 + "Again: (269) 555-3296, in 2024.",
             "Order 4111111111111112 was sent, order 4111111111111112 came back"]  # fails the card checksum
    (base, added), (no_base, no_added) = find_spans(texts, _field())
    assert base == no_base == no_added == []
    assert [(texts[0][a:b].lstrip("("), KINDS[k]) for a, b, k in added] == [("269) 555-3296", "phone")] * 2


def test_tables(spark):
    rows = [(1, "mail a.b@c.org é 10.0.0.1", "p"), (1, None, None), (2, "", ""), (3, "7 " * 20000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id string")
    got = tag_personal_data(docs, _field()).collect()
    assert [[(s.kind, s.start, s.end) for s in r.base] for r in got] == [[("email", 5, 14), ("ip", 17, 25)], [], [], []]
    assert all(set(r.base) <= set(r.spans) for r in got)
    clean = redact(docs, _field()).collect()
    assert [r.text for r in clean][:3] == ["mail [email] é [ip]", None, ""] and clean[0].id == "p"
    assert redact(docs.limit(0), _field()).count() == 0


def test_report_counts_and_lists_the_spans_of_each_document(spark, tmp_path):
    texts = ["mail a.b@c.org é 10.0.0.1", "4111 1111 1111 1111 and +1 (269) 555-3296, +1 (269) 555-3296", "", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for row in queries.personal_data_spans(spark, str(tmp_path)).collect():
        base = _plain(texts[row.doc_id] or "")
        assert [row[f"n_{k}"] for k in KINDS] == [sum(s[2] == i for s in base) for i in range(4)]
        listed = ",".join(f"{KINDS[k]}:{a}:{b}" for a, b, k in base)
        assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert set(filter(None, listed.split(","))) <= set(row.spans.split(","))

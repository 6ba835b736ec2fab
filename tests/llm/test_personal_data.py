"""All addresses and numbers in here are made up for the tests."""

import hashlib
import random
import re
import time

from feedlake.llm import personal_data as pd_
from feedlake.llm.personal_data import base_spans, luhn, redacted

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    found = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")) or \
                    kind == "card" and 14 <= len(digits) <= 19 and luhn(digits) or kind == "phone" and 10 <= len(digits) <= 15:
                found.append((m.start(), kind, m.end()))
    return sorted(found, key=lambda s: (s[0], pd_.KINDS.index(s[1])))


def test_rules_match_the_plain_patterns():
    rng = random.Random(6)
    parts = ["a", "B_", "@", "@", ".", "-", "c.d", " ", "1", "12", "255", "0004.", "+", "(", ")", "%", "é", "4111 1111 1111 1111"]
    for _ in range(20000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 14)))
        assert base_spans(text) == plain_spans(text), text


def test_long_runs_take_linear_time():
    for text in ("1" * 300_000, "a" * 300_000 + "@", "1." * 100_000, "+1" * 100_000, "a@" * 100_000):
        base_spans(text)


def made_up_documents():
    rng = random.Random(9)
    rows = []
    for i in range(600):
        number = "".join(rng.choices("0123456789", k=15))
        card = next(number + d for d in "0123456789" if luhn(number + d))
        kind = [f"card {card} paid", f"call +1 (555) {rng.randint(100, 999)}-{rng.randint(1000, 9999)} now",
                f"write to u{i}@mail.example.com today", f"host 10.{i % 256}.3.7 down", f"version {i % 9}.{i % 7} of {1000 + i}", "no data"]
        rows.append((i, f"some words {kind[i % 6]} and more", 1))
    return rows


def test_trees_add_near_misses_and_leave_clean_texts(spark):
    typo = "the card 4111111111111112 was refused"
    clean = "License, Version 2.0 of 2004, pages 12-19, 3.14159"
    rows = made_up_documents() + [(1000, typo, 1), (1001, clean, 1), (1002, None, 1), (1003, "", 1), (1003, "", 1), (None, "a@b.cd", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans int")
    out = pd_.personal_data(docs).collect()
    assert len(out) == len(rows)
    found = {r.doc_id: r for r in out}
    for i, text, _ in rows:
        want = ",".join(f"{k}:{s}:{e}" for s, k, e in plain_spans(text or ""))
        assert found[i].base_sha256 == hashlib.sha256(want.encode()).hexdigest()
        assert set(filter(None, want.split(","))) <= set(found[i].spans.split(","))
    assert found[1000].spans == "card:9:25" and found[1000].n_card == 0
    assert found[1001].spans == "" and found[5].spans == "" and found[4].spans == ""
    stage = pd_.redact_texts(spark, docs, "")
    texts = {r.doc_id: r.text for r in stage.collect()}
    assert stage.columns == docs.columns and texts[1001] == clean and texts[1002] is None
    assert texts[None] == "[EMAIL]" and texts[2] == "some words write to [EMAIL] today and more"
    assert pd_.personal_data(docs.limit(0)).count() == 0


def test_numbers_side_by_side_are_found(spark):
    # All numbers are made up.
    texts = ["paid 7536784127813050 4845168114407329 today", "see +1 (826) 555-4081 190.137.223.204 there",
             "call +1 (826) 555-4081 4845168114407329", "rows 12 15 18 21 24 27 30 33 36 39 42 45"]
    for others in (made_up_documents(), []):
        docs = spark.createDataFrame(others + [(1000 + i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, spans int")
        found = {r.doc_id: r.spans for r in pd_.personal_data(docs).collect()}
        assert found[1000] == "card:5:21,card:22:38"
        assert found[1001] == "phone:4:21,ip:22:37"
        assert found[1002] == "phone:5:22,card:23:39"
    # Long tables of numbers take linear time.
    pd_.inner_spans("12 " * 100_000)


def test_overlapping_spans_become_one_mark():
    assert redacted("x 123456 y", [(2, "phone", 6), (4, "card", 8)]) == "x [PHONE] y"


def test_covered_stretches_match_a_comparison_with_every_span():
    rng = random.Random(3)
    span = lambda: (start := rng.randint(0, 60), "card", start + rng.randint(1, 9))
    for _ in range(2_000):
        spans, asked = [span() for _ in range(rng.randint(0, 6))], [span() for _ in range(6)]
        covered = pd_.Covered(spans)
        for s in asked:
            free = all(s[2] <= start or end <= s[0] for start, _, end in spans)
            assert covered.touches(s) != free
            if free:
                covered.add(s)
                spans.append(s)


def test_a_contact_list_of_megabytes_takes_seconds():
    rng = random.Random(4)
    line = lambda i: f"Name {i}, u{i}@mail.example.com, +1 (555) {rng.randint(100, 999)}-{rng.randint(1000, 9999)}, {rng.randint(10**6, 10**9)}"
    text = "\n".join(line(i) for i in range(70_000))
    judge = pd_.Judge(pd_.BoostedTrees(), [0.0] * 4, [0.0] * 4)
    began = time.monotonic()
    base = base_spans(text)
    more = judge.admitted([text], [base])[0]
    assert len(text) > 4_000_000 and len(base) == 140_000 and len(more) >= 70_000
    assert time.monotonic() - began < 60


def test_repeated_rows_and_clashing_columns(spark):
    docs = spark.createDataFrame([(7, f"call +1 (555) 010-{1000 + i}", "kept") for i in range(300)], "doc_id long, text string, _clean string")
    seen = []
    fit, pd_.Judge.fit = pd_.Judge.fit, lambda x, y: seen.append(len(x)) or fit(x, y)
    try:
        out = pd_.redact_texts(spark, docs, "")
    finally:
        pd_.Judge.fit = fit
    assert seen[0] <= 3 and out.columns == docs.columns
    assert {(r.text, r._clean) for r in out.collect()} == {("call [PHONE]", "kept")}


def test_trees_learn_from_every_text(spark, monkeypatch):
    # All numbers are made up.
    docs = spark.range(4_500).selectExpr("id doc_id", "concat('call +1 (555) 010-', 1000 + id) text")
    learned, fit = [], pd_.Judge.fit
    monkeypatch.setattr(pd_.Judge, "fit", lambda x, y: learned.append(y.sum()) or fit(x, y))
    pd_.train(docs)
    assert learned == [4_500]

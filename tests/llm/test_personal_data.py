"""Personal data against a plain search with the same forms, and data that need a cue.

All names, addresses and numbers in this file are made up for the test.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import time

from kiltie.llm import personal_data as P

FORMS = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")


def luhn(digits):
    total = 0
    for k, d in enumerate(reversed(digits)):
        d = int(d) * (1 + k % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def plain(text):
    spans = []
    for kind, form in enumerate(FORMS):
        for m in re.finditer(form, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == 0 or kind == 1 and all(int(p) < 256 for p in m[0].split("."))
                    or kind == 2 and 16 <= len(digits) <= 19 and luhn(digits) or kind == 3 and 8 <= len(digits) <= 15):
                spans.append((kind, m.start(), m.end()))
    return spans


def check(row, text):
    spans = plain(text)
    listed = ",".join(f"{P.KINDS[k]}:{a}:{b}" for k, a, b in spans)
    assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(k == n for k, _, _ in spans) for n in range(4)], text
    assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest(), text
    assert row.spans.startswith(listed)


def test_forms(spark):
    rng = random.Random(5)
    parts = ["a@b", "@", ".c", "x.y@z-1.de", "@d.e", " ", "  ", "-", ".", "1", "12", "255", "256", "007", "1.2.3.4", "+", "+1", "+49 (30)",
             "(", ")", "4111111111111111", "4111 1111 1111 1111", "555-0101", "\n", "é", "😀", "²", "٣", "..", "%", "0000000000000000"]
    rows = [(0, None), (1, ""), (2, "a@b.c@d.e a@b..c a@b@c.d"), (3, "1.2.3.4.5.6.7.8"), (None, "x@y.z")]
    rows += [(10 + i, "".join(rng.choice(parts) for _ in range(rng.randrange(1, 14)))) for i in range(4000)]
    got = P.personal_data_report(spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as spans", "2 as kind"))
    found = {r.doc_id: r for r in got.collect()}
    assert len(found) == len(rows)
    for number, text in rows:
        check(found[number], text)


def test_data_that_need_a_cue(spark):
    texts = {
        "see https://jane:pw1@host.example/x": [("login", "https://jane:pw1@host.example")],
        "see https://host.example/x@y": [], "IBAN: GB82 WEST 1234 5698 7654 32 AND MORE": [("account", "GB82 WEST 1234 5698 7654 32")],
        "iban GB82WEST12345698765433": [], "account no. 1234-5678": [("account", "1234-5678")], "accounts 12345678": [],
        "discount 12345678": [], "12 4111111111111111": [("account", "4111111111111111")],
        "7 4111 1111 1111 1111 4111111111111112": [("account", "4111 1111 1111 1111")]}
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for row in P.personal_data_spans(df).collect():
        got = [(P.KINDS[s.kind], row.text[s.start:s.end]) for s in row.spans if s.kind >= P.BASE]
        assert got == texts[row.text], row.text


def test_hiding(spark):
    rows = [(1, "é jane@mail.example, +1 (555) 555-0101.", 7), (2, None, 7), (3, "plain", 7), (4, "http://a:b@c.example 1.2.3.4", 7)]
    got = P.hide_personal_data(spark.createDataFrame(rows, "doc_id long, text string, spans int"))
    assert [tuple(r) for r in got.orderBy("doc_id").collect()] == [
        (1, "é [EMAIL], [PHONE].", 7), (2, None, 7), (3, "plain", 7), (4, "[LOGIN] [IP]", 7)]


def test_stored_documents(spark):
    df = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    texts = {r.doc_id: r.text for r in df.collect()}
    for row in P.personal_data_report(df).collect():
        check(row, texts[row.doc_id])


def test_long_runs_take_linear_time():
    automaton = P._automaton()
    for part in ("1", "1 ", "1.", "a@", "@a.", "+1", "+", "a", "1-", "://a", "iban ", "account 1", "4111 "):
        start = time.process_time()
        P.find_personal_data(part * (400_000 // len(part)), automaton)
        assert time.process_time() - start < 5, part

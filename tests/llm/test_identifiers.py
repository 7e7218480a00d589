"""Personal data by its form, against plain regular expressions, and by its context. All of it is made up for the tests."""

from __future__ import annotations

import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from linetally.llm.identifiers import KINDS, _loose_spans, find_identifiers, strict_spans


def luhn(digits):
    total = 0
    for n, d in enumerate(reversed(digits)):
        d = int(d) * (1 + n % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def plain(text):
    count = lambda found: len(re.sub("[^0-9]", "", found))
    tests = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= count(m) <= 19 and luhn(re.sub("[^0-9]", "", m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= count(m) <= 15),
    ]
    return [(k, *m.span()) for k, (rule, fits) in enumerate(tests) for m in re.finditer(rule, text) if fits(m[0])]


@settings(max_examples=3000, deadline=None)
@given(st.lists(st.sampled_from(["a", "b.c", "@", "_", ".", "-", " ", "0", "12", "255", "300", "4111111111111111", "+1", "(", ")", "é", "a@b.c", "1.2.3.4", "\n"]), max_size=14))
def test_strict_forms_equal_plain_expressions(parts):
    text = "".join(parts)
    assert strict_spans(text) == plain(text)


def test_long_texts_without_blanks_take_linear_time():
    for part in ("a", "1", "1.", "a@", "+1(", "1-", "@a", "a@b.", "a:", "1 ", "1a"):
        _loose_spans(part * 500_000, strict_spans(part * 500_000))


UNSEEN = [("phone", "555 123 456"), ("email", "ann at mail dot example"), ("email", "bob [at] mail.example")]


def made_up_documents():
    rng = random.Random(3)
    number = lambda n: "".join(rng.choice("123456789") for _ in range(n))
    texts = [f"please call +{number(11)} soon" for _ in range(30)]
    texts += [f"the {x} is" for _ in range(20) for x in (f"+{number(11)}", f"{number(2)}.1.2.3", number(8), number(4))]
    texts += [f"write to {number(5)}@mail.example or" for _ in range(20)]
    return texts + ["write to ann at mail dot example or", "write to bob [at] mail.example or", "we met at noon.Then", "please call 555 123 456 soon", "he said 555 123 456 again", "the 87654321 is", "year 2024", "nothing", "", None]


def test_context_finds_what_form_does_not(spark):
    texts = made_up_documents()
    docs = spark.createDataFrame([(n, t, 1) for n, t in enumerate(texts)], "doc_id long, text string, number int")
    found = {r.doc_id: r.identifiers for r in find_identifiers(docs.unionAll(docs.where("doc_id = 0"))).collect()}
    assert len(found) == len(texts)
    for n, text in enumerate(texts):
        strict = [(KINDS.index(s.kind), s.start, s.end) for s in found[n] if s.strict]
        assert strict == plain(text or "")
        more = [(s.kind, text[s.start : s.end]) for s in found[n] if not s.strict]
        assert more == [(kind, value) for kind, value in UNSEEN if value in (text or "")]


def test_rows_without_id_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a@b.c"), (None, "a@b.c"), (None, None)], "doc_id long, text string")
    assert sorted(len(r.identifiers) for r in find_identifiers(docs).collect()) == [0, 1, 1]
    assert find_identifiers(docs.limit(0)).collect() == []

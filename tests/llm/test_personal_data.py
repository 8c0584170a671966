"""Test PII detection against Python regexes. All addresses and numbers are synthetic."""

import random
import re

from tests.llm.support import rows_by_doc_id, documents
from tests.support import get_physical_plan
from tickerloom.llm.personal_data import find_personal_data
from tickerloom.session import create_local_df

CARD = "4111 1111 1111 1111"
IBAN = "GB82 WEST 1234 5698 7654 32"


def extract_digits(text):
    return [int(character) for character in text if character.isdigit()]


def is_luhn_valid(digits):
    return (
        sum(sum(divmod(n * (1 + i % 2), 10)) for i, n in enumerate(reversed(digits)))
        % 10
        == 0
    )


REFERENCE_RECOGNIZERS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda _: True),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda m: 14 <= len(extract_digits(m)) <= 19
        and is_luhn_valid(extract_digits(m)),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 10 <= len(extract_digits(m)) <= 15),
}


def reference_spans(text):
    spans = [
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, is_valid)) in enumerate(
            REFERENCE_RECOGNIZERS.items()
        )
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def reference_redaction(text, spans):
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def test_spans_and_redaction_match_regex_reference_on_random_texts(spark):
    parts = ["a@b.c", *"@.-_ +(10", "25", "256", "10.0.", *"xé😀\n"]
    parts += [CARD, "+1 (202) 555-0143", "192.0.2.1", "0000255.1.1.1"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(1500)]
    texts += [None, "", "a@b.c_d@e.f", "a@b.c, 1.2.3.4; " * 1300]
    results = rows_by_doc_id(find_personal_data(documents(spark, enumerate(texts))))
    for doc_id, text in enumerate(texts):
        spans = [
            span[:3]
            for span in results[doc_id].spans
            if span.kind in REFERENCE_RECOGNIZERS
        ]
        assert spans == reference_spans(text), text
        assert results[doc_id].redacted == reference_redaction(
            text or "", results[doc_id].spans
        ), text


def test_long_text_with_many_spans_is_fully_redacted(spark):
    gaps = ["é😀\n" * (n % 200) + " " for n in range(10_000)]
    texts = ["a@b.c".join(gaps), "é" * 251 + "a@b.c", "é" * 256 + "a@b.c!"]
    results = rows_by_doc_id(find_personal_data(documents(spark, enumerate(texts))))
    assert [results[n].redacted for n in range(3)] == [
        t.replace("a@b.c", "[EMAIL]") for t in texts
    ]


def test_checksums_and_context_determine_entity_type_and_score(spark):
    cases = {
        f"Pay to {IBAN} now": [("iban", 0.8)],
        f"bank: {IBAN.replace(' ', '')}": [("iban", 1.0)],
        f"Pay to {IBAN.replace('82', '83')} now": [],
        "call (202) 555-0143": [("local_phone", 0.6)],
        "just (202) 555-0143": [],
        "call +1 (202) 555-0143": [("phone", 0.9)],
        "SSN 123-45-6789": [("ssn", 0.8)],
        "order 123-45-6789": [],
        "SSN 666-45-6789": [],
        f"Visa {CARD}": [("card", 1.0)],
        "version 1.2.3.4": [("ip", 0.3)],
    }
    results = rows_by_doc_id(find_personal_data(documents(spark, enumerate(cases))))
    actual = [
        [(span.kind, span.score) for span in results[n].spans]
        for n in range(len(cases))
    ]
    assert actual == list(cases.values())


def test_overlapping_spans_are_redacted_once(spark):
    rows = [(1, "é a@1.2.3.4, +1 202 555 0143!")] * 2 + [(None, None)]
    redacted = [
        row.redacted for row in find_personal_data(documents(spark, rows)).collect()
    ]
    assert sorted(redacted) == ["", "é [EMAIL], [PHONE]!", "é [EMAIL], [PHONE]!"]


def test_long_repetitive_input_does_not_hang_or_overflow_stack(spark):
    texts = [
        "a" * 500_000 + " @",
        "7" * 500_000,
        "1 " * 250_000,
        "x@" + "a." * 250_000 + "b",
    ]
    results = rows_by_doc_id(find_personal_data(documents(spark, enumerate(texts))))
    assert [len(results[n].spans) for n in range(4)] == [0, 0, 0, 1]


def test_handles_empty_input_and_plan_has_no_python_udf_or_shuffle(spark):
    assert (
        find_personal_data(
            create_local_df(spark, [], "doc_id long, text string")
        ).collect()
        == []
    )
    result_df = find_personal_data(
        spark.range(3).selectExpr("id AS doc_id", "string(id) AS text")
    )
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result_df))

"""Test PII detection against reference regexes and handcrafted cases. All identifiers and keys are synthetic."""

import random
import re

from tests.llm.corpora import (
    collect_sorted_by_id,
    make_documents_df,
    with_conflicting_columns,
)
from wearline.llm.personal_data import find_personal_data, redact


def reference_luhn_check(digits: str) -> bool:
    return (
        sum(
            int("0246813579"[int(digit)] if i % 2 else digit)
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


REFERENCE_RECOGNISERS = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda text, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda text, digits: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text, digits: 14 <= len(digits) <= 19 and reference_luhn_check(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda text, digits: 10 <= len(digits) <= 15),
}


def base_by_brute_force(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RECOGNISERS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])


def test_base_findings_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = [
        *"@@..+-_ (é😀٣\n",
        "a",
        "b.c",
        "a@b.c",
        "1",
        "0",
        "256",
        "00000255",
        "1.2.3",
        "4111111111111111",
        "+1 555",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(6000)]
    rows = collect_sorted_by_id(find_personal_data(make_documents_df(spark, texts)))
    actual = [
        [tuple(span)[:3] for span in row.findings if span.is_base] for row in rows
    ]
    assert actual == list(map(base_by_brute_force, texts))
    assert {span[0] for spans in actual for span in spans} == set(REFERENCE_RECOGNISERS)


def test_extended_pii_types_are_validated_by_checksum_and_context(spark):
    expected_redactions = {
        "Pay GB82 WEST 1234 5698 7654 32 NOW": "Pay <IBAN> NOW",
        "😀 DE89370400440532013000.": "😀 <IBAN>.",
        "routing 011000015": "routing <ROUTING>",
        "SSN 219-09-9999": "SSN <SSN>",
        "Call 0305550123 or (555) 555-0100": "Call <PHONE> or <PHONE>",
        "+1 (504) 555-0152": "<PHONE>",
        "4111 1111 1111 1111 2025": "<CARD> 2025",
        "at 2001:db8::8a2e:370:7334": "at <IP>",
        'api_key = "0b96a8c8d79c4a5085c919698889f59b"': 'api_key = "<SECRET>"',
        "write to 10.0.0.1@example.com.": "write to <EMAIL>.",
    }
    unchanged_texts = [
        "Pay GB83 WEST 1234 5698 7654 32",
        "011000015 and routing 011000016".replace(" and ", " " * 50),
        "SSN 666-09-9999",
        "order 219-09-9999",
        "It was 0305550123 at 12:30:45",
        "commit 0b96a8c8d79c4a5085c919698889f59b",
        "",
        None,
    ]
    redacted_df = redact(
        find_personal_data(
            make_documents_df(spark, [*expected_redactions, *unchanged_texts])
        )
    )
    assert [row.text for row in collect_sorted_by_id(redacted_df)] == [
        *expected_redactions.values(),
        *unchanged_texts,
    ]


def test_context_adjusts_score_without_dropping_base_findings(spark):
    docs = with_conflicting_columns(
        make_documents_df(spark, ["server 1.2.3.4", "1.2.3.4", "version 1.2.3.4"]),
        "findings",
    )
    assert [
        row.findings[0].score for row in collect_sorted_by_id(find_personal_data(docs))
    ] == [0.95, 0.6, 0.35]
    assert find_personal_data(docs.union(docs)).count() == 6
    assert find_personal_data(make_documents_df(spark, [])).isEmpty()


def test_long_repetitive_input_avoids_excessive_regex_backtracking(spark):
    texts = [
        fragment * 150_000 + " x@example.com 9.9.9.9"
        for fragment in ("a", "7", "a@", "+1 ", "a.", ":")
    ]
    for row in (
        find_personal_data(make_documents_df(spark, texts)).select("findings").collect()
    ):
        assert [span.kind for span in row.findings] == ["email", "ip"]

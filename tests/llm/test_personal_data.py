"""Test anchor-based PII detection against regexes. All addresses, numbers and secrets are fake."""

import hashlib
import random
import re

import pytest

from peerlake.llm.personal_data import find_personal_data, find_spans, mask_documents
from peerlake.llm.queries import personal_data_spans
from tests.llm.corpus import make_documents_df, make_document_rows
from tests.support import assert_same_rows, to_tuples


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(text):
    weighted_digits = [
        digit * (1 + index % 2)
        for index, digit in enumerate(reversed(extract_digits(text)))
    ]
    return sum(digit // 10 + digit % 10 for digit in weighted_digits) % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: 13 <= len(extract_digits(text)) <= 19 and passes_luhn(text),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def compute_expected_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        if kind != "email" or "@" in text
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def generate_pii_like_texts(count):
    rng = random.Random(1)
    parts = [
        *"@@.... --+()aZ_é🦉İ٣",
        "1",
        "25",
        "256",
        "007",
        "4111",
        "+49",
        "1.2",
        ".3",
        "b.c",
        "+1 2",
    ]
    return [
        "".join(rng.choices(parts + parts[-10:], k=rng.randrange(60)))
        for _ in range(count)
    ]


def test_parsers_match_regexes_on_near_misses():
    seen_kinds = set()
    for text in generate_pii_like_texts(8000):
        expected = compute_expected_spans(text)
        assert [
            span for span in find_spans(text) if span.kind in PATTERNS
        ] == expected, text
        seen_kinds.update(kind for kind, _, _ in expected)
    assert seen_kinds == PATTERNS.keys()


@pytest.mark.parametrize(
    ("text", "found"),
    [
        (
            "IBAN: GB82 WEST 1234 5698 7654 32 BIC X",
            [("iban", "GB82 WEST 1234 5698 7654 32")],
        ),
        ("IBAN: GB83 WEST 1234 5698 7654 32", []),
        ("İ account no. 12-345-678.", [("account", "12-345-678")]),
        ("on account of 1234567 votes", []),
        ("SSN 123-45-6789, ssn 666-45-6789", [("ssn", "123-45-6789")]),
        (
            "Phone: (020) 555-0100. A saxophone 5550100",
            [("local_phone", "(020) 555-0100")],
        ),
        ("ftp://ann:pw@host/ http://host:80/", [("login", "ann:pw")]),
        (
            'API_KEY = "abc123def456"; the secret: patience.',
            [("secret", "abc123def456")],
        ),
        ("at 12 Old Mill Road, 3 days on the road", [("address", "12 Old Mill Road")]),
    ],
)
def test_context_keywords_yield_only_validated_spans(text, found):
    assert [(kind, text[start:end]) for kind, start, end in find_spans(text)] == found


@pytest.mark.parametrize(
    "unit", ["9", "1.", "a@", "+1 ", "token=", "://a", "IBAN", " A road"]
)
def test_repeated_anchors_take_linear_time(unit):
    assert {span.kind for span in find_spans(unit * 50_000)} <= {"ip"}


def test_span_counts_and_digests(spark, tmp_path):
    rows = make_document_rows(generate_pii_like_texts(300))
    expected = []
    for doc_id, text in rows:
        spans = compute_expected_spans(text or "")
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in PATTERNS]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_rows(personal_data_spans(spark, str(tmp_path)), expected)
    assert find_personal_data(make_documents_df(spark, [])).count() == 0


def test_masking_merges_overlapping_spans_and_preserves_other_text(spark):
    docs_df = make_documents_df(
        spark, enumerate(["é a@10.0.0.1, 10.0.0.2!", "Version 2.0", "", None])
    )
    masked_df = mask_documents(docs_df)
    assert masked_df.columns == docs_df.columns
    assert to_tuples(masked_df.select("text")) == [
        ("é [EMAIL], [IP]!",),
        ("Version 2.0",),
        ("",),
        (None,),
    ]


@pytest.mark.parametrize(
    ("text", "items"),
    [
        ("call +1 (555) 010-0199 192.0.2.17 now", {"+1 (555) 010-0199", "192.0.2.17"}),
        ("4111 1111 1111 1111 12/29", {"4111 1111 1111 1111"}),
        ("192.0.2.17 4111-1111-1111-1111", {"192.0.2.17", "4111-1111-1111-1111"}),
        (
            "4111111111111111 3782 822463 10005",
            {"4111111111111111", "3782 822463 10005"},
        ),
        ("4111 1111 1111 1112 11/29", set()),
        ("+1234567890123456789 +1 2 1234567890123456", set()),
        (" ".join(map(str, range(1900, 2030))), set()),
    ],
)
def test_detects_pii_adjacent_to_other_numbers(text, items):
    assert {text[start:end] for _, start, end in find_spans(text)} == items

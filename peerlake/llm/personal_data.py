"""Detect and mask personal data (PII) by anchor expansion.

A single Aho-Corasick pass finds the anchors: at-signs, digits, URL schemes and keywords. From each
anchor, a parser scans outwards to the boundaries of one kind of PII and validates the match. Each
parser reads a character at most a few times, so the running time is linear for any input.
"""

import string
from collections.abc import Callable
from functools import cache
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlake.llm.documents import select_id_and_text, map_text_batches
from peerlake.llm.shipping import ship_package

_DIGITS = frozenset(string.digits)
_ALPHANUMERIC = frozenset(string.ascii_letters + string.digits)
_LOCAL_PART_CHARS = _ALPHANUMERIC | frozenset("._%+-")
_DOMAIN_LABEL_CHARS = _ALPHANUMERIC | frozenset("-")
_PHONE_CHARS = _DIGITS | frozenset(" ().-")
_USER_INFO_CHARS = _ALPHANUMERIC | frozenset("-._~%!$&'()*+,;=:")
_SECRET_CHARS = _ALPHANUMERIC | frozenset("-._~+/=!@#$%^&*")
_IBAN_CHARS = frozenset(string.ascii_uppercase + string.digits)
_KEYWORD_SEPARATORS = frozenset(" \t:=#.\"'")
_NAME_CHARS = frozenset(string.ascii_letters + string.digits + "'-.")
# Digit group sizes of printed card numbers, and the leading digits of the major issuers.
_CARD_LAYOUTS = {(4, 4, 4, 4), (4, 6, 5), *((size,) for size in range(13, 20))}
_CARD_ISSUERS = frozenset("3456")


class Span(NamedTuple):
    """The kind and code point offsets of a PII match; `end` is exclusive."""

    kind: str
    start: int
    end: int


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and the PII `spans` in each `text`, ordered by `DETECTORS`, then position.

    Spans of the same kind never overlap, but spans of different kinds may. Null or empty text has
    no spans, and invalid UTF-8 is replaced first. Every input row produces one output row,
    including duplicates and rows with a null id.
    """
    spans_type = pa.list_(
        pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
    )

    def scan_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        spans = [find_spans(text or "") for text in batch["text"].to_pylist()]
        return pa.record_batch(
            {"doc_id": batch["doc_id"], "spans": pa.array(spans, spans_type)}
        )

    text_df = select_id_and_text(docs).withColumn("text", F.make_valid_utf8("text"))
    return map_text_batches(
        text_df,
        scan_batch,
        "doc_id long, spans array<struct<kind string, start long, end long>>",
    )


def mask_documents(docs: DataFrame) -> DataFrame:
    """Replace PII in `text` with placeholders such as `[EMAIL]`, keeping all rows and columns.

    Overlapping spans merge into one placeholder, named after the earliest. Nulls are preserved.
    """

    @F.arrow_udf("string")
    def mask(texts: pa.Array) -> pa.Array:
        return pa.array(
            (_mask_text(text.as_py()) for text in texts), pa.string(), size=len(texts)
        )

    ship_package(docs.sparkSession)
    return docs.withColumn("text", mask(F.make_valid_utf8("text")))


def _mask_text(text: str | None) -> str | None:
    if not text:
        return text
    parts, cursor = [], 0
    for kind, start, end in sorted(
        find_spans(text), key=lambda span: (span.start, -span.end)
    ):
        if start >= cursor:
            parts += text[cursor:start], f"[{kind.upper()}]"
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def find_spans(text: str) -> list[Span]:
    spans, cursors = [], dict.fromkeys(DETECTORS, 0)
    for last_pos, (length, kinds) in _build_automaton().iter(
        text.encode().lower().decode()
    ):
        anchor = last_pos + 1 - length
        for kind in kinds:
            if anchor >= cursors[kind]:
                start, end, valid = DETECTORS[kind].parse(
                    text, anchor, last_pos + 1, cursors[kind]
                )
                cursors[kind] = end
                if valid:
                    spans.append(Span(kind, start, end))
    return sorted(spans, key=lambda span: _KIND_ORDER[span.kind])


# A parser takes the text, the anchor's start (`anchor`) and end (`after`), and the offset its
# detector has consumed up to (`passed`). It returns (match start, new consumed offset, is valid).
_ParseResult = tuple[int, int, bool]


def _parse_email(text: str, anchor: int, after: int, passed: int) -> _ParseResult:
    start = _find_run_start(text, anchor, _LOCAL_PART_CHARS, passed)
    end = _find_joined_runs_end(text, after, _DOMAIN_LABEL_CHARS, ".")
    valid = start < anchor and "." in text[after:end]
    return start, end if valid else after, valid


def _parse_ip_address(text: str, anchor: int, after: int, passed: int) -> _ParseResult:
    end = _find_joined_runs_end(text, anchor, _DIGITS, ".", most=4)
    octets = [octet.lstrip("0") for octet in text[anchor:end].split(".")]
    return (
        anchor,
        end,
        len(octets) == 4 and all(int(octet[:4] or 0) <= 255 for octet in octets),
    )


def _parse_card(text: str, anchor: int, after: int, passed: int) -> _ParseResult:
    end = _find_joined_runs_end(text, anchor, _DIGITS, " -")
    return anchor, end, _is_card_number(text[anchor:end])


def _parse_embedded_card(
    text: str, anchor: int, after: int, passed: int
) -> _ParseResult:
    """Parse a card number in a standard layout next to another number, such as its expiry date."""
    for max_groups in (4, 3, 1):
        end = _find_joined_runs_end(text, anchor, _DIGITS, " -", max_groups)
        number = text[anchor:end]
        layout = tuple(map(len, number.replace("-", " ").split()))
        if (
            layout in _CARD_LAYOUTS
            and number[0] in _CARD_ISSUERS
            and _is_card_number(number)
        ):
            sides = text[max(anchor - 2, 0) : anchor][::-1], text[end : end + 2]
            return (
                anchor,
                end,
                any(side[1:] in _DIGITS and side[0] in " -" for side in sides),
            )
    return anchor, end, False


def _is_card_number(number: str) -> bool:
    digits = [int(digit) for digit in _extract_digits(number)]
    luhn_sum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _parse_phone(text: str, anchor: int, after: int, passed: int) -> _ParseResult:
    end = _find_phone_end(text, after)
    valid = (
        text[after : after + 1] in _DIGITS
        and 9 <= len(_extract_digits(text[after:end])) <= 15
    )
    return anchor, end, valid


def _parse_embedded_phone(
    text: str, anchor: int, after: int, passed: int
) -> _ParseResult:
    """Parse a phone number from the leading groups of a run that exceeds the 15-digit limit."""
    run_end = _find_phone_end(text, after)
    end, n_digits = anchor, 0
    for group in text[after:run_end].split(" "):
        if n_digits + len(_extract_digits(group)) > 15:
            end = after + len(text[after:end].rstrip(" ().-"))
            return anchor, end, text[after] in _DIGITS and n_digits >= 9
        end = end + 1 + len(group)
        n_digits = n_digits + len(_extract_digits(group))
    return anchor, run_end, False


def _parse_local_phone(text: str, anchor: int, after: int, passed: int) -> _ParseResult:
    start = _find_value_start(text, after)
    end = _find_phone_end(text, start)
    return (
        start,
        end,
        _is_word_start(text, anchor)
        and 7 <= len(_extract_digits(text[start:end])) <= 15,
    )


def _parse_iban(text: str, anchor: int, after: int, passed: int) -> _ParseResult:
    """Parse the longest run of groups that passes the mod-97 check, as a bank code may follow."""
    start = _find_value_start(text, after)
    groups = text[
        start : _find_joined_runs_end(text, start, _IBAN_CHARS, " ", most=9)
    ].split(" ")
    while groups:
        iban = "".join(groups)
        if 15 <= len(iban) <= 34 and iban[:2].isalpha() and iban[2:4].isdigit():
            if (
                int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97
                == 1
            ):
                return start, start + len(" ".join(groups)), True
        groups.pop()
    return start, _find_run_end(text, start, _IBAN_CHARS), False


def _parse_account_number(
    text: str, anchor: int, after: int, passed: int
) -> _ParseResult:
    start = _find_value_start(text, after)
    end = _find_joined_runs_end(text, start, _DIGITS, " -")
    return (
        start,
        end,
        _is_word_start(text, anchor)
        and 6 <= len(_extract_digits(text[start:end])) <= 20,
    )


def _parse_ssn(text: str, anchor: int, after: int, passed: int) -> _ParseResult:
    start = _find_value_start(text, after)
    end = _find_joined_runs_end(text, start, _DIGITS, " -", most=3)
    digits = _extract_digits(text[start:end])
    area = digits[:3]
    group = digits[3:5]
    serial = digits[5:]
    issuable = (
        "000" < area < "900" and area != "666" and group != "00" and serial != "0000"
    )
    return start, end, _is_word_start(text, anchor) and len(digits) == 9 and issuable


def _parse_url_credentials(
    text: str, anchor: int, after: int, passed: int
) -> _ParseResult:
    end = _find_run_end(text, after, _USER_INFO_CHARS)
    return after, end, text.startswith("@", end) and ":" in text[after + 1 : end - 1]


def _parse_secret(text: str, anchor: int, after: int, passed: int) -> _ParseResult:
    """Parse an assigned value. It must mix digits and non-digits to exclude prose after a colon."""
    start = _find_run_end(text, after, _KEYWORD_SEPARATORS)
    value = text[start : _find_run_end(text, start, _SECRET_CHARS)].rstrip(".")
    is_assignment = "=" in text[after:start] or ":" in text[after:start]
    valid = (
        is_assignment
        and len(value) >= 8
        and 0 < len(_extract_digits(value)) < len(value)
    )
    return start, start + len(value), valid


def _parse_street_address(
    text: str, anchor: int, after: int, passed: int
) -> _ParseResult:
    """Parse a house number and up to three capitalised words before a street suffix."""
    end = anchor
    for n_name_words in range(4):
        start = _find_run_start(text, end, _NAME_CHARS, passed)
        word = text[start:end]
        if word.isdigit():
            return (
                start,
                after,
                n_name_words > 0 and not text[after : after + 1].isalnum(),
            )
        if start == passed or not word[:1].isupper() or text[start - 1] != " ":
            break
        end = start - 1
    return anchor, after, False


class _Detector(NamedTuple):
    anchors: tuple[str, ...]
    parse: Callable[[str, int, int, int], _ParseResult]


DETECTORS = {
    "email": _Detector(("@",), _parse_email),
    "ip": _Detector(tuple(string.digits), _parse_ip_address),
    "card": _Detector(tuple(string.digits), _parse_card),
    "phone": _Detector(("+",), _parse_phone),
    "run_on_card": _Detector(tuple(string.digits), _parse_embedded_card),
    "run_on_phone": _Detector(("+",), _parse_embedded_phone),
    "local_phone": _Detector(
        ("tel:", "telephone", "phone", "mobile", "fax"), _parse_local_phone
    ),
    "iban": _Detector(("iban",), _parse_iban),
    "account": _Detector(("account", "acct"), _parse_account_number),
    "ssn": _Detector(("ssn", "social security"), _parse_ssn),
    "login": _Detector(("://",), _parse_url_credentials),
    "secret": _Detector(
        ("token", "password", "passwd", "secret", "apikey", "_key"), _parse_secret
    ),
    "address": _Detector(
        (" street", " avenue", " road", " lane", " boulevard"), _parse_street_address
    ),
}
_KIND_ORDER = {kind: index for index, kind in enumerate(DETECTORS)}


@cache
def _build_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for anchor in {
        anchor for detector in DETECTORS.values() for anchor in detector.anchors
    }:
        kinds = [
            kind for kind, detector in DETECTORS.items() if anchor in detector.anchors
        ]
        automaton.add_word(anchor, (len(anchor), kinds))
    automaton.make_automaton()
    return automaton


def _find_run_start(text: str, pos: int, allowed: frozenset, min_pos: int) -> int:
    while pos > min_pos and text[pos - 1] in allowed:
        pos -= 1
    return pos


def _find_run_end(text: str, pos: int, allowed: frozenset) -> int:
    while pos < len(text) and text[pos] in allowed:
        pos += 1
    return pos


def _find_joined_runs_end(
    text: str, start: int, allowed: frozenset, separators: str, most: int | None = None
) -> int:
    """Return the end of up to `most` runs of allowed characters joined by single separators."""
    end = _find_run_end(text, start, allowed)
    n_runs = 1
    while start < end and n_runs != most and text[end + 1 : end + 2] in allowed:
        if text[end] not in separators:
            break
        end = _find_run_end(text, end + 1, allowed)
        n_runs = n_runs + 1
    return end


def _find_phone_end(text: str, start: int) -> int:
    return start + len(
        text[start : _find_run_end(text, start, _PHONE_CHARS)].rstrip(" ().-")
    )


def _find_value_start(text: str, keyword_end: int) -> int:
    """Return the start of the value after a keyword, skipping separators and "number" or "no"."""
    pos = _find_run_end(text, keyword_end, _KEYWORD_SEPARATORS)
    for filler in ("number", "no.", "no ", "no:"):
        if text[pos : pos + len(filler)].lower() == filler:
            return _find_run_end(text, pos + len(filler), _KEYWORD_SEPARATORS)
    return pos


def _is_word_start(text: str, pos: int) -> bool:
    return pos == 0 or not text[pos - 1].isalnum()


def _extract_digits(text: str) -> str:
    return "".join(filter(_DIGITS.__contains__, text))

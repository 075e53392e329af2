"""Detect and redact emails, IP addresses, card numbers and phone numbers, even when obfuscated.

The detectors run on the raw text, and again after it is normalized by a cascade of transducers.
Spans from the second pass are mapped back, so all offsets refer to the original text.
"""

import re
import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidloom.llm.columns import sanitize_text, with_arrow_columns
from bidloom.llm.transducers import Transducer, normalize, standard_cascade

PII_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_TLD_PATTERN = re.compile(r"\.[A-Za-z]{2,}$")
# Every numeric match lies within one of these runs, and searching only them is several times faster.
_NUMERIC_RUN_PATTERN = re.compile(r"[+0-9][ ().0-9-]{6,}")
_IP_PATTERN = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD_PATTERN = re.compile(r"[0-9]+(?:[ -][0-9]+)*")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NON_DIGIT_PATTERN = re.compile(r"[^0-9]+")


class Span(NamedTuple):
    """A PII match. Offsets are in code points, and `end` is exclusive."""

    kind: str
    start: int
    end: int
    disguised: bool = False


def find_pii(
    docs: DataFrame, text: str = "text", cascade: Sequence[Transducer] | None = None
) -> DataFrame:
    """Add a `pii` column of spans (kind, start, end, disguised), sorted by `PII_KINDS`, then start.

    Spans may overlap, for example when only part of an address is obfuscated. Null or empty text
    has no spans. Rows are processed independently with no shuffle, so duplicates get the same spans.
    """
    cascade = standard_cascade() if cascade is None else cascade

    def detect_batch(texts: pa.Array) -> list:
        return [[find_pii_spans(doc, cascade) for doc in texts.to_pylist()]]

    schema = "pii array<struct<kind string, start long, end long, disguised boolean>>"
    return with_arrow_columns(docs, detect_batch, schema, sanitize_text(text))


def redact_pii(
    docs: DataFrame, text: str = "text", cascade: Sequence[Transducer] | None = None
) -> DataFrame:
    """Replace each PII match in the text column with a tag such as [EMAIL].

    Overlapping spans are merged into one tag, using the kind of the earliest span. Texts without
    PII, including nulls, are left unchanged.
    """
    cascade = standard_cascade() if cascade is None else cascade

    def redact_batch(texts: pa.Array) -> list:
        return [
            [
                doc and _redact_spans(doc, find_pii_spans(doc, cascade))
                for doc in texts.to_pylist()
            ]
        ]

    return with_arrow_columns(
        docs, redact_batch, f"`{text}` string", F.make_valid_utf8(text)
    )


def find_pii_spans(text: str, cascade: Sequence[Transducer]) -> list[Span]:
    """Return the PII spans in the raw text, plus those found after deobfuscation by `cascade`."""
    spans = set(_detect_spans(text))
    normalized = normalize(text, cascade)
    if normalized.text != text:
        for kind, start, end, _ in _detect_spans(normalized.text):
            # Require a TLD: "3 @ 4.50" is a price, although "3@4.50" matches the email pattern.
            if kind == "email" and not _TLD_PATTERN.search(normalized.text[start:end]):
                continue
            source_span = Span(kind, *normalized.source_span(start, end))
            if source_span not in spans:
                spans.add(source_span._replace(disguised=True))
    return sorted(
        spans, key=lambda span: (PII_KINDS.index(span.kind), span.start, span.end)
    )


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: span.start):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]


def _detect_spans(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches of each kind, skipping invalid ones."""
    yield from _find_emails(text)
    detectors = (
        ("ip", _IP_PATTERN, _is_ip),
        ("card", _CARD_PATTERN, _is_card),
        ("phone", _PHONE_PATTERN, _is_phone),
    )
    for numeric_run in _NUMERIC_RUN_PATTERN.finditer(text):
        for kind, pattern, is_valid in detectors:
            for match in pattern.finditer(text, *numeric_run.span()):
                if is_valid(match[0]):
                    yield Span(kind, *match.span())


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by scanning back from each domain; a forward scan is quadratic in word length."""
    cursor = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(_LOCAL_PART_CHARS))
        if start < domain.start():
            yield Span("email", start, domain.end())
            cursor = domain.end()
        else:
            cursor = domain.start()


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = _NON_DIGIT_PATTERN.sub("", match)
    if not 13 <= len(digits) <= 19:
        return False
    luhn_terms = (
        int(digit) << index % 2 for index, digit in enumerate(reversed(digits))
    )
    return sum(term // 10 + term % 10 for term in luhn_terms) % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= len(_NON_DIGIT_PATTERN.sub("", match)) <= 15

"""Normalization of obfuscated text, with offset mapping back to the source."""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

ENGLISH_DIGITS = (
    "zero",
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
)
_REPEAT_COUNTS = {"double": 2, "triple": 3}

# Cyrillic letters, Greek letters and punctuation, paired with the ASCII characters they resemble.
_HOMOGLYPHS = (
    ("асԁеһіјорԛѕԝху", "acdehijopqswxy"),
    ("АВСЕНІЈКМОРЅТХУ", "ABCEHIJKMOPSTXY"),
    ("αικορυν", "aikopuv"),
    ("ΑΒΕΗΙΚΜΝΟΡΤΧΥΖ", "ABEHIKMNOPTXYZ"),
    ("‐‑‒–−。｡", "-----.."),
)
# The first two Unicode planes contain every styled, full-width or non-Latin variant of ASCII.
_SEARCHED_CODE_POINTS = range(0x80, 0x20000)
_INVISIBLE_PATTERN = (
    "[\xad\u034f\u200b-\u200f\u202a-\u202e\u2060-\u2064\u20e3\ufe00-\ufe0f\ufeff]+"
)
_HOMOGLYPH_CANDIDATE_PATTERN = "[^\x00-\x7f\xc0-\u017e]+"


class Edit(NamedTuple):
    """A length-changing replacement: an output span and the source span it replaced."""

    start: int
    end: int
    source_start: int
    source_end: int


@dataclass(frozen=True)
class Transducer:
    """Replaces each match of a pattern and leaves the remaining text unchanged."""

    pattern: re.Pattern
    replace: Callable[[re.Match], str]

    def __call__(self, text: str) -> tuple[str, list[Edit]]:
        """Return the rewritten text and the edits that shifted its offsets."""
        edits: list[Edit] = []

        def replace_and_record(match: re.Match) -> str:
            replacement = self.replace(match)
            if len(replacement) != len(match[0]):
                start = match.start() + (
                    edits[-1].end - edits[-1].source_end if edits else 0
                )
                edits.append(Edit(start, start + len(replacement), *match.span()))
            return replacement

        return self.pattern.sub(replace_and_record, text), edits


@dataclass(frozen=True)
class NormalizedText:
    """The output of a transducer cascade, with the edits made by each stage."""

    text: str
    layers: list[list[Edit]]

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty span of the normalized text back to its source span."""
        for edits in reversed(self.layers):
            start = _map_to_source_span(edits, start)[0]
            end = _map_to_source_span(edits, end - 1)[1]
        return start, end


def _map_to_source_span(edits: list[Edit], position: int) -> tuple[int, int]:
    next_edit_index = bisect_right(edits, position, key=lambda edit: edit.start)
    if next_edit_index:
        edit = edits[next_edit_index - 1]
        if position < edit.end:
            return edit.source_start, edit.source_end
        position += edit.source_end - edit.end
    return position, position + 1


def normalize(text: str, cascade: Sequence[Transducer]) -> NormalizedText:
    """Apply the transducers to the text in order."""
    layers = []
    for transducer in cascade:
        text, edits = transducer(text)
        layers.append(edits)
    return NormalizedText(text, layers)


@cache
def standard_cascade() -> tuple[Transducer, ...]:
    """Return all transducers, ordered to undo nested obfuscation like a Cyrillic letter in "dot"."""
    return invisible_characters(), homoglyphs(), spelled_digits(), disguised_symbols()


def invisible_characters() -> Transducer:
    """Build a transducer that removes invisible characters.

    This covers zero-width characters, soft hyphens, direction marks and variation selectors.
    """
    return Transducer(re.compile(_INVISIBLE_PATTERN), lambda match: "")


def homoglyphs() -> Transducer:
    """Build a transducer that maps homoglyphs to ASCII.

    It also converts full-width and styled characters, and digits from any script.
    """
    translation_table = {}
    for character in map(chr, _SEARCHED_CODE_POINTS):
        normalized = str(
            unicodedata.decimal(character, unicodedata.normalize("NFKC", character))
        )
        if len(normalized) == 1 and normalized.isascii():
            translation_table[ord(character)] = ord(normalized)
    for confusables, normalized in _HOMOGLYPHS:
        translation_table |= str.maketrans(confusables, normalized)
    pattern = re.compile(_HOMOGLYPH_CANDIDATE_PATTERN)
    return Transducer(pattern, lambda match: match[0].translate(translation_table))


def spelled_digits(names: Sequence[str] = ENGLISH_DIGITS) -> Transducer:
    """Build a transducer that converts spelled-out digits, e.g. "plus four double two" to "+422".

    `names` lists the words for 0 to 9.
    """
    escaped_names = [re.escape(name) for name in names]
    repeats = "|".join(_REPEAT_COUNTS)
    initials = "".join(sorted({name[0] for name in (*names, *_REPEAT_COUNTS, "plus")}))
    letter = r"[^\W\d_]"
    any_digit = f"(?:(?:{repeats}) )?(?:{'|'.join(escaped_names)})(?!{letter})"
    digit_groups = "|".join(
        f"(?P<d{value}>{word})" for value, word in enumerate(escaped_names)
    )
    pattern = (
        f"(?=[{initials}])(?<!{letter})(?:plus ?(?=[0-9]|{any_digit})"
        f"|(?:(?P<repeat>(?a:{repeats})) )?(?:{digit_groups})(?!{letter})"
        f"(?:[ ,-]{{1,2}}(?={any_digit}))?)"
    )

    def replace_with_digits(match: re.Match) -> str:
        if match.lastgroup is None:
            return "+"
        return match.lastgroup.removeprefix("d") * _REPEAT_COUNTS.get(
            (match["repeat"] or "").lower(), 1
        )

    return Transducer(re.compile(pattern, re.IGNORECASE), replace_with_digits)


def disguised_symbols() -> Transducer:
    """Build a transducer that converts "[at]", "(dot)", " dot ", "%40" and similar to "@" and ".".

    A bare " at " is left unchanged unless it is followed by a domain name and an obfuscated dot.
    """

    def build_delimited_pattern(forms: str) -> str:
        return rf" ?[\[({{<] ?(?:{forms}) ?[\])}}>] ?| ?_(?:{forms})_ ?| -(?:{forms})- "

    dot_pattern = build_delimited_pattern(r"dot|\.") + "| dot |&#46;"
    at_pattern = (
        build_delimited_pattern("at|@")
        + rf"| @ |%40|&#64;| at (?=[a-z0-9.-]+(?:{dot_pattern}))"
    )
    pattern = re.compile(
        rf"(?=[ \[({{<_%&])(?:(?P<at>{at_pattern})|{dot_pattern})", re.IGNORECASE
    )
    return Transducer(pattern, lambda match: "@" if match["at"] else ".")

"""PII detection and redaction, including obfuscated PII.

A pipeline of transducers strips invisible characters and normalises homoglyphs, spelled-out digits
and at/dot obfuscation. Each records an alignment with its input, so PII detected in the
normalised text can be mapped back to its exact offsets in the source text.
"""

import re
import string
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator, Sequence
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taplake.llm.corpus import sanitize_text

PII_TYPES = ("email", "ip", "card", "phone")

# Cyrillic and Greek homoglyphs, followed by their Latin equivalents.
HOMOGLYPHS = (
    "асеһіјорԛѕԝхуАВСЕНІЈКМОРЅТХУαιορυνΑΒΕΗΙΚΜΝΟΡΤΧΥΖ",
    "acehijopqswxyABCEHIJKMOPSTXYaiopuvABEHIKMNOPTXYZ",
)
# The digits from 0 to 9 in English, German, French and Spanish.
DIGIT_WORDS = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
# On their own, these words are far more often articles than digits.
ARTICLES = ("un", "uno")

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGIT_PATTERN = re.compile(r"[0-9]")
_IP_PATTERN = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """The type and code point offsets of a PII match, end exclusive."""

    kind: str
    start: int
    end: int


def _passes_luhn(digits: list[str]) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_octet(digits: str) -> bool:
    return len(digits.lstrip("0")) <= 3 and int(digits[-3:]) <= 255


def find_plain_spans(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches of each PII type, without deobfuscation."""
    # Scan the local part backwards from the @, since a regex search is quadratic on long words.
    scan_start = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = scan_start + len(
            text[scan_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        scan_start = domain.end() if start < domain.start() else start
        if start < scan_start:
            yield Span("email", start, scan_start)
    if not _DIGIT_PATTERN.search(text):
        return
    for match in _IP_PATTERN.finditer(text):
        if all(map(_is_octet, match[0].split("."))):
            yield Span("ip", *match.span())
    for match in _CARD_PATTERN.finditer(text):
        if 14 <= len(digits := _DIGIT_PATTERN.findall(match[0])) <= 19 and _passes_luhn(
            digits
        ):
            yield Span("card", *match.span())
    for match in _PHONE_PATTERN.finditer(text):
        if 10 <= len(_DIGIT_PATTERN.findall(match[0])) <= 15:
            yield Span("phone", *match.span())


class Alignment:
    """Maps output offsets to source offsets by tracking length-changing edits."""

    def __init__(self):
        self.edits = [(0, 0, 0, 0)]

    def source_of(self, position: int) -> tuple[int, int]:
        """Return the source range that produced the output character at ``position``."""
        edit_index = bisect_right(self.edits, position, key=lambda edit: edit[0]) - 1
        _, end, source_start, source_end = self.edits[edit_index]
        if position < end:
            return source_start, source_end
        return source_end + position - end, source_end + position - end + 1

    def back(self, span: Span) -> Span:
        """Map an output span back to source offsets."""
        return Span(
            span.kind, self.source_of(span.start)[0], self.source_of(span.end - 1)[1]
        )


class Transducer(NamedTuple):
    """Rewrites every match of a pattern."""

    pattern: re.Pattern
    rewrite: Callable[[str], str]

    def apply(self, text: str) -> tuple[str, Alignment]:
        """Return the rewritten text and its alignment with the input."""
        alignment = Alignment()

        def replace(match: re.Match) -> str:
            output = self.rewrite(match[0])
            if len(output) != len(match[0]):
                _, end, _, source_end = alignment.edits[-1]
                start = match.start() + end - source_end
                alignment.edits.append((start, start + len(output), *match.span()))
            return output

        return self.pattern.sub(replace, text), alignment


def _get_ascii_equivalent(character: str) -> str | None:
    if unicodedata.category(character) == "Cf":
        return ""
    if character.isdecimal():
        return str(unicodedata.decimal(character))
    if unicodedata.category(character) == "Pd" or character == "\N{MINUS SIGN}":
        return "-"
    normalised = unicodedata.normalize("NFKC", character).replace(
        "\N{IDEOGRAPHIC FULL STOP}", "."
    )
    return normalised if len(normalised) == 1 and normalised.isascii() else None


def _build_character_transducer() -> Transducer:
    characters = map(chr, chain(range(0x80, 0x20000), range(0xE0000, 0xE0080)))
    table = {
        ord(c): mapped
        for c in characters
        if (mapped := _get_ascii_equivalent(c)) is not None
    }
    table |= str.maketrans(*HOMOGLYPHS)
    # Regex character sets are only fast within the BMP, so match the other planes as one range.
    bmp = "".join(chr(code_point) for code_point in table if code_point <= 0xFFFF)
    return Transducer(
        re.compile(f"[{bmp}\U00010000-\U0010ffff]"), lambda c: c.translate(table)
    )


def _build_digit_transducer() -> Transducer:
    word_to_digit = {
        word: str(n) for words in DIGIT_WORDS for n, word in enumerate(words.split())
    }
    spellings = (
        form for word in word_to_digit for form in (word, word.title(), word.upper())
    )
    by_initial = {}
    for spelling in spellings:
        by_initial.setdefault(spelling[0], []).append(spelling[1:])
    word_pattern = "|".join(
        f"{initial}(?:{'|'.join(suffixes)})" for initial, suffixes in by_initial.items()
    )

    def convert_to_digits(phrase: str) -> str:
        words = re.split("[ -]", phrase.lower())
        return (
            phrase
            if phrase.lower() in ARTICLES
            else "".join(map(word_to_digit.get, words))
        )

    return Transducer(
        re.compile(rf"\b(?:{word_pattern})(?:[ -](?:{word_pattern}))*\b"),
        convert_to_digits,
    )


def _build_symbol_transducers() -> list[Transducer]:
    def build_pattern(in_brackets: str, bare: str) -> str:
        # A leading character set keeps the scan fast; lookbehinds check which character matched.
        bracketed = rf"(?:(?<! )|(?<= )[\[({{<]) ?(?i:{in_brackets}) ?[\])}}>] ?"
        return rf"[ \[({{<](?:{bracketed}|(?<= )(?i:{bare}))"

    dot = build_pattern(r"dot|punkt|point|punto|\.", "(?:dot|punkt|punto) ")
    # Treat a bare "at" as an ordinary word unless the domain after it is also obfuscated.
    at = build_pattern(
        "at|arobase|arroba|@", rf"@ |(?:at|arroba) (?=[a-z0-9.-]{{1,253}}{dot})"
    )
    symbol_patterns = {"@": at, ".": dot, "+": r"[pP](?<!\w.)(?i:lus) ?(?=[0-9])"}
    return [
        Transducer(re.compile(pattern), lambda _, symbol=symbol: symbol)
        for symbol, pattern in symbol_patterns.items()
    ]


def build_deobfuscators() -> list[Transducer]:
    """Build the deobfuscation transducers in the order they are applied."""
    return [
        _build_character_transducer(),
        _build_digit_transducer(),
        *_build_symbol_transducers(),
    ]


def find_spans(
    text: str, deobfuscators: Sequence[Transducer]
) -> list[tuple[Span, bool]]:
    """Return ``(span, is_obfuscated)`` pairs, sorted by start offset and then ``PII_TYPES`` order.

    Plain matches are always included. A match found after normalisation is added unless a plain
    match of the same type covers it.
    """
    plain_spans = list(find_plain_spans(text))
    normalised = text
    alignments = []
    for transducer in deobfuscators:
        normalised, alignment = transducer.apply(normalised)
        alignments.append(alignment)
    matches = dict.fromkeys(plain_spans, False)
    sorted_spans = sorted(plain_spans)
    for span in find_plain_spans(normalised) if normalised != text else ():
        for alignment in reversed(alignments):
            span = alignment.back(span)
        index = bisect_right(sorted_spans, span._replace(end=len(text)))
        preceding = sorted_spans[index - 1 : index]
        if not any(
            other.kind == span.kind and other.end >= span.end for other in preceding
        ):
            matches[span] = True
    return sorted(
        matches.items(), key=lambda pair: (pair[0].start, PII_TYPES.index(pair[0].kind))
    )


def redact_text(text: str, deobfuscators: Sequence[Transducer]) -> str:
    """Replace PII with ``<EMAIL>``, ``<IP>``, ``<CARD>`` or ``<PHONE>`` until no matches remain.

    Multiple passes may be needed, since a number can prevent an adjacent one from matching.
    """
    while spans := find_spans(text, deobfuscators):
        parts, cursor = [], 0
        for span, _ in spans:
            if span.start >= cursor:
                parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
            cursor = max(cursor, span.end)
        text = "".join([*parts, text[cursor:]])
    return text


def detect_pii(text: Column | str) -> Column:
    """Return the ``kind``, ``start``, ``end`` and ``disguised`` of each PII match in the full text.

    Null or empty text yields an empty array. Rows are processed independently, so IDs, ties,
    duplicate rows and other columns do not affect the result.
    """
    deobfuscators = build_deobfuscators()
    fields = {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "disguised": pa.bool_(),
    }

    def detect_batch(texts: pa.Array) -> pa.Array:
        matches = (find_spans(text.as_py(), deobfuscators) for text in texts)
        rows = [
            [(*span, is_obfuscated) for span, is_obfuscated in pairs]
            for pairs in matches
        ]
        return pa.array(rows, pa.list_(pa.struct(fields)))

    schema = (
        "array<struct<kind: string, start: bigint, end: bigint, disguised: boolean>>"
    )
    return F.arrow_udf(detect_batch, schema)(sanitize_text(text))


def redact(docs: DataFrame) -> DataFrame:
    """Redact PII in ``text`` and recompute ``n_chars`` for the rows that changed.

    All rows and columns are preserved, including duplicate rows. Null text stays null, and text
    without PII is unchanged.
    """
    deobfuscators = build_deobfuscators()

    def redact_batch(texts: pa.Array) -> pa.Array:
        pairs = (
            (text, redact_text(text, deobfuscators))
            for text in map(pa.StringScalar.as_py, texts)
        )
        return pa.array(
            (None if new == old else new for old, new in pairs), pa.string()
        )

    redacted = F.arrow_udf(redact_batch, "string")(sanitize_text())
    updates = {"text": F.coalesce(redacted, "text")}
    if "n_chars" in docs.columns:
        updates["n_chars"] = F.coalesce(F.length(redacted), "n_chars")
    return docs.withColumns(updates)

"""Test plain PII against reference regexes and obfuscated PII against handwritten cases.

All addresses and numbers are synthetic.
"""

import re
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from taplake.llm import corpus, pii, queries
from tests.llm.samples import (
    make_edge_case_rows,
    documents,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)

DEOBFUSCATORS = pii.build_deobfuscators()
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
TEXT_FRAGMENTS = [
    "a",
    "@",
    "@b.c",
    ".",
    "-",
    "_",
    " ",
    "+",
    "(",
    "1",
    "00",
    "256",
    "4111111111111111",
    "1.2",
]


def find_expected_spans(text):
    spans = []
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])][::-1]
            luhn_sum = sum(
                sum(divmod(digit << i % 2, 10)) for i, digit in enumerate(digits)
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 14 <= len(digits) <= 19 and luhn_sum % 10 == 0)
                or (kind == "phone" and 10 <= len(digits) <= 15)
            ):
                spans.append((kind, *match.span()))
    return sorted(spans, key=lambda span: span[1])


@settings(max_examples=1500, deadline=None)
@given(
    st.lists(
        st.sampled_from([*TEXT_FRAGMENTS, "１", " dot ", "[at]", " two", "\u200b"]),
        max_size=16,
    )
)
def test_plain_spans_match_regexes_and_redaction_leaves_no_pii(fragments):
    text = "".join(fragments)
    detections = pii.find_spans(text, DEOBFUSCATORS)
    assert [
        span for span, is_obfuscated in detections if not is_obfuscated
    ] == find_expected_spans(text)
    assert all(0 <= span.start < span.end <= len(text) for span, _ in detections)
    assert pii.find_spans(pii.redact_text(text, DEOBFUSCATORS), DEOBFUSCATORS) == []


@pytest.mark.parametrize(
    "kind, disguise",
    [
        ("email", "jane.doe [at] example (DOT) org"),
        ("email", "jane at mail dot example dot org"),
        ("email", "jаnе＠ехample．org"),
        ("email", "ja\u200bne\u200d@exam\u00adple.org"),
        ("ip", "192[.]0[.]2[.]17"),
        ("ip", "one nine two dot zero dot 2 dot Seven"),
        ("card", "４１１１ １１１１ １１１１ 𝟏𝟏𝟏𝟏"),
        ("card", "four-one-one-one 1111 eins eins eins eins ١١١١"),
        ("phone", "plus one (five five five) 555–01 deux un"),
    ],
)
def test_obfuscated_pii_maps_to_original_offsets(kind, disguise):
    text = f"🍺 nine\u200b lives (dot) then: {disguise}, or one [at] a time"
    ((span, is_obfuscated),) = pii.find_spans(text, DEOBFUSCATORS)
    assert (span.kind, text[span.start : span.end], is_obfuscated) == (
        kind,
        disguise,
        True,
    )


def test_ordinary_text_has_no_false_positives():
    text = "Look at example.org at one or two. Un 4111 1111 1111 111 plus trois, a dot at 3.5"
    assert (
        pii.find_spans(
            f"{text} {generate_text(1, 500)} {generate_text(1, 500, 'ru')}",
            DEOBFUSCATORS,
        )
        == []
    )


def test_redacts_adjacent_numeric_identifiers():
    assert (
        pii.redact_text("4111111111111111 192.0.2.1 a@b.org", DEOBFUSCATORS)
        == "<CARD> <IP> <EMAIL>"
    )


def test_redaction_handles_edge_cases_and_extra_columns(spark):
    long_prefix = "a" * 300_000 + " 0" * 50_000 + f" x {'0' * 9000}.1.2.300 "
    docs = with_conflicting_columns(
        documents(spark, [*make_edge_case_rows(), (20, long_prefix + "a@b.org", "en")])
    )
    redacted_df = pii.redact(docs)
    assert redacted_df.dtypes == docs.dtypes
    expected_df = documents(
        spark, [*make_edge_case_rows(), (20, long_prefix + "<EMAIL>", "en")]
    )
    assert sort_rows(redacted_df.select(expected_df.columns).collect()) == sort_rows(
        expected_df.collect()
    )
    detections = docs.select(pii.detect_pii("text")).collect()
    assert sorted(len(spans) for (spans,) in detections) == [0] * len(
        make_edge_case_rows()
    ) + [1]


def test_empty_input(spark):
    assert pii.redact(documents(spark, [])).collect() == []


def test_query_counts_and_hashes_plain_spans(spark, medium_tables):
    rows_by_id = {
        row.doc_id: row for row in queries.personal_data(spark, medium_tables).collect()
    }
    for doc in corpus.documents(spark, medium_tables).collect():
        spans, row = find_expected_spans(doc.text or ""), rows_by_id[doc.doc_id]
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in PATTERNS
        ]
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))

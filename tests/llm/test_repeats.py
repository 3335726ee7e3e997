"""Compare substring deduplication and the run-length index with brute-force results."""

import os
import random
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from taplake.llm import blocks, corpus, queries
from taplake.llm.repeats import remove_duplicate_spans
from taplake.llm.run_index import RunIndex
from tests.llm.samples import (
    make_edge_case_rows,
    documents,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)


def find_repeats_brute_force(rows, min_length):
    ranked_docs = [
        (row[0], float("inf") if row[0] is None else row[0], (row[1] or "").encode())
        for row in rows
    ]
    min_rank_by_window = {}
    for _, rank, data in sorted(ranked_docs, key=lambda doc: doc[1]):
        for start in range(len(data) - min_length + 1):
            min_rank_by_window.setdefault(data[start : start + min_length], rank)
    for doc_id, rank, data in ranked_docs:
        spans = []
        for start in range(len(data) - min_length + 1):
            if min_rank_by_window[data[start : start + min_length]] < rank:
                should_merge = spans and spans[-1][1] >= start
                spans.append(
                    (spans.pop()[0] if should_merge else start, start + min_length)
                )
        boundaries = [0, *(offset for span in spans for offset in span), len(data)]
        yield doc_id, len(data), spans, b"".join(
            data[a:b] for a, b in zip(boundaries[::2], boundaries[1::2])
        )


def removed(docs, *dedup_args):
    rows = remove_duplicate_spans(docs, *dedup_args).collect()
    return sort_rows(
        (r.doc_id, r.n_bytes, list(map(tuple, r.spans)), bytes(r.kept)) for r in rows
    )


@settings(deadline=None)
@given(st.lists(st.text("abé", min_size=1, max_size=30), min_size=1, max_size=8))
def test_matching_statistics_return_longest_common_prefix_with_smaller_suffixes(
    passages,
):
    text = b"".join(passage.encode() + b"\0" for passage in passages)
    suffixes = {
        pos: text[pos:].split(b"\0")[0] for pos in range(len(text)) if text[pos]
    }
    match_lengths = {}
    for batch in RunIndex(pa.array(passages)).matching_statistics():
        for pos, source_pos, length in zip(*batch):
            assert text[pos : pos + length] == text[source_pos : source_pos + length]
            match_lengths[pos] = length
    for pos, suffix in suffixes.items():
        smaller_suffixes = [
            other
            for other_pos, other in suffixes.items()
            if (other, other_pos) < (suffix, pos)
        ]
        prefix_lengths = (
            len(os.path.commonprefix([suffix, other])) for other in smaller_suffixes
        )
        assert match_lengths[pos] == max(prefix_lengths, default=0)


def test_duplicates_add_few_index_runs():
    baseline_runs, duplicated_runs = (
        len(RunIndex(pa.array([generate_text(1, 50)] * n)).run_starts) for n in (1, 40)
    )
    assert duplicated_runs < baseline_runs + 40


@pytest.mark.parametrize("length, crowd", [(50, 32_768), (50, 3), (7, 20), (1, 5)])
def test_removes_exactly_the_spans_found_in_earlier_documents(spark, length, crowd):
    rng = random.Random(1)
    source_text = generate_text(1, 300, "de") + "xy" * 80

    def make_spliced_text(seed):
        slices = [
            (rng.randrange(len(source_text)), rng.randint(30, 140)) for _ in range(4)
        ]
        return generate_text(seed, rng.randint(0, 3)).join(
            source_text[start : start + size] for start, size in slices
        )

    rows = [
        (doc_id, make_spliced_text(doc_id)) for doc_id in rng.sample(range(1000), 60)
    ]
    actual = removed(documents(spark, rows), length, 2000, crowd)
    assert actual == sort_rows(find_repeats_brute_force(rows, length))


def test_matches_require_min_length_and_respect_document_boundaries(spark):
    text = generate_text(2, 40)
    rows = [(1, text[:50]), (2, text[50:100]), (3, text[1:99]), (4, f"<{text[:100]}>")]
    spans = [row[2] for row in removed(documents(spark, rows))]
    assert spans == [[], [], [], [(1, 101)]]


def test_heavily_duplicated_text_is_deduplicated_without_block_skew(spark):
    rows = [(n, generate_text(n if n % 3 else 0, 30)) for n in range(5, 605)]
    docs = documents(spark, rows)
    assigned_df, layout = blocks.assign_blocks(docs, 8000)
    block_sizes = dict(assigned_df.groupBy("block").count().collect())
    assert max(block_sizes.values()) < 2 * len(rows) / layout.count
    assert removed(docs, 50, 8000) == sort_rows(find_repeats_brute_force(rows, 50))


def test_deduplication_handles_edge_cases_and_extra_columns(spark):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    assert removed(docs) == sort_rows(
        find_repeats_brute_force(make_edge_case_rows(), 50)
    )


def test_empty_input(spark):
    assert removed(documents(spark, [])) == []


def test_query_matches_brute_force(spark, small_tables):
    expected = find_repeats_brute_force(
        corpus.documents(spark, small_tables).collect(), 50
    )
    actual = queries.repeated_spans(spark, small_tables).collect()
    assert sort_rows(actual) == sort_rows(
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in expected
    )

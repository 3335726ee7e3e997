"""Test q-gram filtering against brute-force alignment of every item window with every document."""

import random
import re

import numpy as np
import pytest

from taplake.llm import corpus, queries
from taplake.llm.decontamination import (
    MatchTolerance,
    drop_leaks,
    find_leaks,
    flag_leaks,
)
from tests.llm.samples import (
    make_edge_case_rows,
    documents,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)


def benchmark(spark, texts):
    return spark.createDataFrame(
        list(enumerate(texts)), corpus.BENCHMARK_SCHEMA
    ).coalesce(1)


def min_edit_distance(window, text):
    text_chars = np.array(list(text), str)
    offsets = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, int)
    for char in window:
        costs = np.append(
            costs[0] + 1, np.minimum(costs[1:] + 1, costs[:-1] + (text_chars != char))
        )
        costs = np.minimum.accumulate(costs - offsets) + offsets
    return int(costs.min())


def find_contamination_brute_force(texts, items, tolerance):
    for item_id, item in enumerate(
        " ".join(re.findall(r"\w+", item.lower())) for item in items
    ):
        width = min(len(item), tolerance.window)
        max_edits = min(
            width * tolerance.edits // tolerance.window, width // tolerance.gram - 1
        )
        for doc_id, text in enumerate(
            " ".join(re.findall(r"\w+", text.lower())) for text in texts
        ):
            windows = (
                item[start : start + width] for start in range(len(item) - width + 1)
            )
            if (
                edits := min(min_edit_distance(window, text) for window in windows)
            ) <= max_edits:
                yield doc_id, item_id, edits


def apply_random_edits(text, num_edits, rng):
    for _ in range(num_edits):
        pos = rng.randrange(len(text) + 1)
        text = text[:pos] + rng.choice(["", "q"]) + text[pos + rng.randint(0, 1) :]
    return text


@pytest.mark.parametrize(
    "tolerance, block", [(MatchTolerance(), 10_000), (MatchTolerance(24, 5, 4), 90)]
)
def test_qgram_filter_matches_brute_force(spark, tolerance, block):
    rng = random.Random(7)
    items = [
        generate_text(n, 40)[:size] for n, size in enumerate([3, 12, 30, 66, 72])
    ] + ["ab" * 20]
    texts = [
        generate_text(100 + n, n % 3)
        + apply_random_edits(rng.choice(items), n % 11, rng)
        + generate_text(200 + n, n % 2)
        for n in range(45)
    ]
    actual = find_leaks(
        documents(spark, enumerate(texts)), benchmark(spark, items), tolerance, block
    )
    expected = sort_rows(find_contamination_brute_force(texts, items, tolerance))
    assert 10 < len(expected) < len(texts)
    assert sort_rows(actual.select("doc_id", "item_id", "edits").collect()) == expected


def test_ignores_case_and_punctuation_and_reports_original_offsets(spark):
    item = generate_text(1, 30, "ru").rstrip(".,")
    obfuscated = "!! ".join(item.upper().split())
    docs = documents(spark, [(1, f"🍺  intro -- {obfuscated} -- outro")])
    (leak,) = find_leaks(docs, benchmark(spark, [item])).collect()
    assert (leak.start, leak.end, leak.edits) == (12, 12 + len(obfuscated), 0)


def test_matches_do_not_cross_document_boundaries(spark):
    item = "".join(re.findall(r"\w", generate_text(1, 30)))[:64]
    docs = documents(spark, [(n, item[:32] if n % 2 else item[32:]) for n in range(64)])
    assert find_leaks(docs, benchmark(spark, [item])).collect() == []


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    leaked = [
        generate_text(6, 120)[:200],
        generate_text(9, 100)[-200:],
        generate_text(10, 70_000)[-200:],
    ]
    items = benchmark(
        spark, [None, "", "One", *leaked, leaked[0], generate_text(80, 90, "ru")[:200]]
    )
    contaminated_indices = {5, 6, 7, 9, 10, 13}
    flags = flag_leaks(docs, items).select("doc_id", "contaminated").collect()
    assert sort_rows(flags) == sort_rows(
        (row[0], n in contaminated_indices)
        for n, row in enumerate(make_edge_case_rows())
    )
    decontaminated = drop_leaks(docs, items)
    assert decontaminated.columns == docs.columns
    expected = [
        row
        for n, row in enumerate(make_edge_case_rows())
        if n not in contaminated_indices
    ]
    assert sort_rows(
        decontaminated.select("doc_id", "text", "lang").collect()
    ) == sort_rows(expected)


def test_empty_tables(spark):
    assert (
        drop_leaks(
            documents(spark, []), benchmark(spark, [generate_text(1, 30)])
        ).count()
        == 0
    )
    assert (
        drop_leaks(
            documents(spark, [(1, generate_text(1, 30))]), benchmark(spark, [])
        ).count()
        == 1
    )


def test_query_flags_only_documents_containing_benchmark_items(spark, medium_tables):
    items = [row.text for row in corpus.benchmark(spark, medium_tables).collect()]
    texts = dict(
        corpus.documents(spark, medium_tables).select("doc_id", "text").collect()
    )
    rows = queries.benchmark_leaks(spark, medium_tables).collect()
    expected_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    assert len(rows) == len(texts)
    assert (
        expected_ids
        and {row.doc_id for row in rows if row.contaminated} == expected_ids
    )

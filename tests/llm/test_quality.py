"""Test quality filtering with brute-force counts, hand-computed distances and synthetic text."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from taplake.llm import quality, queries
from tests.llm.samples import (
    COMMON_WORDS,
    make_edge_case_rows,
    documents,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)

CLEAN_DOCS = [
    (n, generate_text(n, 20 + 3 * n, lang), lang)
    for n in range(80)
    for lang in COMMON_WORDS
]


@pytest.fixture(scope="module")
def references(spark):
    return quality.fit_language_profiles(
        with_conflicting_columns(documents(spark, CLEAN_DOCS)), common_words=8
    )


def get_quality_verdicts(spark, texts, profiles):
    docs = documents(spark, enumerate(texts))
    rows = docs.select("doc_id", quality.assess_quality("text", profiles)).collect()
    return [verdict for _, verdict in sorted(rows)]


def by_brute_force(text):
    words = re.findall(r"\S+", text or "", re.ASCII)
    lines = [
        line for line in (text or "").split("\n") if re.search(r"\S", line, re.ASCII)
    ]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    n_duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_duplicate_lines,
        len(repeated_positions),
        failed,
    )


def test_counts_match_brute_force(spark, references):
    rng, fragments = random.Random(2), [
        "a ",
        "a ",
        "a ",
        "b\n",
        "a\r\n",
        " \n",
        "🍺#|\u00a0 ",
    ]
    texts = ["".join(rng.choices(fragments, k=size)) for size in range(200)]
    texts += [row[1] for row in make_edge_case_rows()] + ["a " * 8, "a " * 9]
    actual = [row[:6] for row in get_quality_verdicts(spark, texts, references)]
    assert actual == list(map(by_brute_force, texts))


def test_ngram_hash_collisions_are_not_counted_as_repeats(spark):
    # With this many n-grams, about ten pairs collide on the 32 hash bits that are compared.
    words = [f"w{n}" for n in range(300_000)]
    (verdict,) = get_quality_verdicts(spark, [" ".join(words + words[50:62])], [])
    assert verdict.n_repeat_words == 24


def test_distances_match_hand_computed_values(spark):
    profile = quality.LanguageProfile(
        "xx", [2 / 3, 0, 1 / 3, 0, 0, 0], ["a"], [1.0, 0.0]
    )
    identical, overlapping, disjoint = get_quality_verdicts(
        spark, ["a a", "a b", "É7?#"], [profile]
    )
    assert (
        identical.class_distance,
        identical.word_distance,
        identical.nearest_lang,
    ) == (0, 0, "xx")
    assert overlapping.word_distance == pytest.approx(
        math.sqrt(1.5 - 0.75 * math.log2(3))
    )
    assert (disjoint.class_distance, disjoint.word_distance) == (1, 1)


def test_profiles_contain_common_words_per_language(references):
    assert {profile.lang: set(profile.words) for profile in references} == {
        k: set(v) for k, v in COMMON_WORDS.items()
    }
    word_counts = Counter(
        word for _, text, lang in CLEAN_DOCS if lang == "de" for word in text.split()
    )
    expected = [word_counts[word] / word_counts.total() for word in references[0].words]
    assert references[0].word_shares == pytest.approx([*expected, 1 - sum(expected)])


def test_rejects_low_quality_text_and_keeps_prose_of_any_length_or_language_mix(
    spark, references
):
    words = generate_text(1, 300).split()
    low_quality_texts = [
        " ".join(words).upper(),
        " ".join(f"{word}$$$" for word in words),
        " ".join(word for word in words if word not in COMMON_WORDS["en"]),
        " ".join(f"{word} {n}" for n, word in enumerate(words)),
    ]
    assert not any(
        row.base_failed or row.kept
        for row in get_quality_verdicts(spark, low_quality_texts, references)
    )
    clean_texts = [
        generate_text(1000 + n, 20 + n, lang)
        for n in range(150)
        for lang in COMMON_WORDS
    ]
    clean_texts += [
        f"{generate_text(1, 900)} {generate_text(1, size, 'de')}"
        for size in (100, 400, 900)
    ]
    assert all(row.kept for row in get_quality_verdicts(spark, clean_texts, references))


def test_keeps_rare_language_without_profile(spark, references):
    docs = documents(
        spark,
        [
            (1, generate_text(1, 900, "ru"), "ru"),
            (2, generate_text(1, 900, "ru"), "en"),
        ],
    )
    other_profiles = [profile for profile in references if profile.lang != "ru"]
    assert [
        row.doc_id for row in quality.filter_by_quality(docs, other_profiles).collect()
    ] == [1]


def test_duplicates_do_not_skew_language_profiles(spark):
    docs = documents(
        spark,
        CLEAN_DOCS + [(n, generate_text(1, 300).upper(), "en") for n in range(200)],
    )
    assert quality.filter_by_quality(docs).count() == len(CLEAN_DOCS)


def test_filter_handles_edge_cases_and_extra_columns(spark, references):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    assert [profile.lang for profile in quality.fit_language_profiles(docs)] == ["en"]
    expected = [make_edge_case_rows()[n] for n in (*range(5, 12), 13)]
    for profiles in (references, [], None):
        filtered_df = quality.filter_by_quality(docs, profiles)
        assert filtered_df.columns == docs.columns
        assert sort_rows(
            filtered_df.select("doc_id", "text", "lang").collect()
        ) == sort_rows(expected)


def test_empty_input(spark):
    empty_df = documents(spark, [])
    assert quality.filter_by_quality(empty_df).collect() == []


def test_query_verdicts_match_labels(spark, medium_tables):
    labels_df = spark.read.parquet(f"{medium_tables}/labels.parquet")
    verdicts_df = queries.quality_verdicts(spark, medium_tables).filter(
        ~F.col("base_failed")
    )
    pass_rates_df = (
        verdicts_df.join(labels_df, "doc_id")
        .groupBy("quality")
        .agg(F.avg(F.col("kept").cast("int")))
    )
    pass_rates = dict(pass_rates_df.collect())
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.1

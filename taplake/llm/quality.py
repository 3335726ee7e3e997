"""Quality filters based on repetition and divergence from the corpus's language profiles.

Prose in a given language has a typical distribution of character classes and common words. Symbol
spam, all-caps text, menus and keyword lists deviate from it. A document's two histograms are
compared with those of the nearest language by Jensen-Shannon distance. Everything is implemented
as column expressions, and no document text is shuffled.
"""

import string
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taplake.functions.binding import array_literal, let
from taplake.llm.corpus import document_key_columns
from taplake.operators.skew import top_k
from taplake.workspace import materialize

LOWER_CASE = r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]"
CAPITALS = r"[\p{Lu}\p{Lt}]"
PUNCTUATION = r"""[.,;:?!'"()\p{Pd}\p{Pi}\p{Pf}\p{Z}。、，]"""
COMMON_WORDS = 16
MIN_REFERENCE_WORDS = 1000
MAX_LANGUAGES = 1000
WINDOW_WORDS = 8
_START_BITS = 32
_HEAVY_HITTER_FRACTION = 0.001
# For a sample of n words, sampling noise yields a squared distance of up to about this value / n.
_WORD_BIN_NOISE, _CLASS_NOISE = 0.5, 1.5
_COUNT_FIELDS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_DISTANCE_FIELDS = ("nearest_lang", "class_distance", "word_distance")
_DUPLICATE_COUNTS_SCHEMA = "array<struct<text_hash: long, count: long>>"
_PROFILES_SCHEMA = """array<struct<
    lang: string, class_shares: array<double>, words: array<string>, word_shares: array<double>
>>"""


@dataclass(frozen=True)
class LanguageProfile:
    """A language's distributions of character classes and common ``words`` (plus an other bin)."""

    lang: str
    class_shares: Sequence[float]
    words: Sequence[str]
    word_shares: Sequence[float]


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for rejecting a document. Distances range from 0 to 1.

    Each distance check requires a minimum word count, and its threshold is relaxed to allow for
    the sampling noise expected at the document's word count.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_class_distance: float = 0.15
    min_words_for_classes: int = 20
    max_word_distance: float = 0.2
    min_words_for_words: int = 50


def _replace_newlines(text: Column | str) -> Column:
    return F.replace(text, F.lit("\n"), F.lit(" "))


def _normalize_whitespace(line: Column) -> Column:
    """Trim a line and collapse whitespace to single spaces, running the regex only when needed."""
    needs_regex = F.greatest(*map(line.contains, ("  ", "\t", "\r", "\v", "\f")))
    return F.trim(
        F.when(needs_regex, F.regexp_replace(line, r"[\x20\x09-\x0D]+", " ")).otherwise(
            line
        )
    )


def _split_words(normalized: Column) -> Column:
    return F.when(normalized != "", F.split(normalized, " ")).otherwise(F.array())


def _size(values: Column) -> Column:
    return F.size(values).cast("bigint")


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)


def _count_chars_by_pattern(text: Column, patterns: Sequence[str]) -> Column:
    """Count the characters removed by each pattern in turn, followed by the unmatched count."""
    if not patterns:
        return F.array(F.length(text))

    def build_counts(remaining: Column) -> Column:
        return F.concat(
            F.array(F.length(text) - F.length(remaining)),
            _count_chars_by_pattern(remaining, patterns[1:]),
        )

    return let(F.regexp_replace(text, f"{patterns[0]}+", ""), build_counts)


def _count_char_classes(normalized: Column, n_spaces: Column) -> Column:
    """Count lowercase or caseless letters, numbers, spaces, uppercase, punctuation and the rest.

    The digits in a word count once, so a long number does not dominate a short text. ASCII
    lowercase letters and spaces are removed first, so the slower Unicode patterns scan less text.
    """
    patterns = (
        f"[{string.ascii_lowercase} ]",
        CAPITALS,
        LOWER_CASE,
        PUNCTUATION,
        r"\p{N}",
    )

    def regroup(counts: Column) -> Column:
        plain, upper, lower, punctuation, digits, other = map(
            counts.getItem, range(len(patterns) + 1)
        )
        numbers = F.when(
            digits > 0, F.regexp_count(normalized, F.lit(r"\p{N}[^ ]*"))
        ).otherwise(0)
        return F.array(
            plain - n_spaces + lower, numbers, n_spaces, upper, punctuation, other
        )

    return let(_count_chars_by_pattern(normalized, patterns), regroup)


def _normalize_counts(counts: Column) -> Column:
    return let(
        _array_sum(counts),
        lambda total: F.transform(counts, lambda count: count / total),
    )


def _char_class_distribution(normalized: Column, n_spaces: Column) -> Column:
    return F.when(
        normalized != "",
        let(_count_char_classes(normalized, n_spaces), _normalize_counts),
    ).alias("class_shares")


def _count_duplicates(values: Column) -> Column:
    return _size(values) - _size(F.array_distinct(values))


def _build_ngrams(
    words: Column, n: int, combine: Callable[[Column, Column], Column]
) -> Column:
    """Build word n-grams by repeatedly combining pairs. ``n`` must be a power of two."""

    def combine_pairs(values: Column, level: int) -> Column:
        padding = F.array_repeat(F.lit(None), 1 << level)
        return let(
            values,
            lambda ngrams: F.zip_with(F.concat(padding, ngrams), ngrams, combine),
        )

    padded_ngrams = reduce(combine_pairs, range(n.bit_length() - 1), words)
    return F.slice(padded_ngrams, n, F.size(words) - n + 1)


def _find_duplicates(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return the values with a duplicate key. The values must sort primarily by that key."""

    def filter_duplicates(ordered: Column) -> Column:
        def is_duplicate(value: Column, index: Column) -> Column:
            return key(value).isin(
                [key(F.get(ordered, index + step)) for step in (-1, 1)]
            )

        return F.filter(ordered, is_duplicate)

    return let(F.sort_array(values), filter_duplicates)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by sliding windows that occur more than once.

    Hashing rules out most texts and most remaining windows; candidates are then compared as text.
    """
    half = WINDOW_WORDS // 2

    def unpack_window(key: Column) -> Column:
        start = key.bitwiseAND((1 << _START_BITS) - 1).cast("int")
        text = let(
            start, lambda i: F.concat_ws(" ", *(words[i + n] for n in range(2 * half)))
        )
        return F.struct(text.alias("text"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, index: Column) -> Column:
            return F.least(start - F.get(starts, index - 1), F.lit(WINDOW_WORDS))

        return _array_sum(F.transform(starts, count_new_words)).cast("bigint")

    def count_from_hashes(half_hashes: Column) -> Column:
        def pack_window(second_half: Column, start: Column) -> Column:
            """Pack a window's hash (high bits) and start index (low bits) into one long."""
            return (
                F.shiftleft(F.xxhash64(half_hashes[start], second_half), _START_BITS)
                + start
            )

        keys = F.transform(
            F.slice(half_hashes, half + 1, F.size(half_hashes)), pack_window
        )
        candidates = _find_duplicates(keys, lambda key: F.shiftright(key, _START_BITS))
        duplicates = _find_duplicates(
            F.transform(candidates, unpack_window), lambda w: w["text"]
        )
        exact_count = let(F.sort_array(duplicates["start"]), count_covered_words)
        # A repeated 8-word window also repeats each of its five 4-grams.
        return F.when(_count_duplicates(half_hashes) <= half, 0).otherwise(exact_count)

    hashes = _build_ngrams(words, half, lambda left, right: F.xxhash64(left, right))
    return F.when(F.size(words) <= WINDOW_WORDS, 0).otherwise(
        let(hashes, count_from_hashes)
    )


def jensen_shannon(left: Column, right: Column) -> Column:
    """Return the Jensen-Shannon distance (0 to 1) between two arrays that each sum to 1."""

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    divergence = _array_sum(
        F.zip_with(left, right, lambda p, q: (kl_term(p, q) + kl_term(q, p)) / 2)
    )
    return F.sqrt(F.greatest(divergence, F.lit(0.0)))


def _histogram(ordered: Column) -> Column:
    """Return a map from each value in a sorted array to its count."""

    def build_count_map(ends: Column) -> Column:
        counts = F.transform(
            ends, lambda end, i: end - F.coalesce(F.get(ends, i - 1), F.lit(-1))
        )
        return F.map_from_arrays(F.transform(ends, lambda end: ordered[end]), counts)

    def mark_run_end(value: Column, index: Column) -> Column:
        return F.when(~value.eqNullSafe(F.get(ordered, index + 1)), index)

    return let(F.array_compact(F.transform(ordered, mark_run_end)), build_count_map)


def _compute_text_metrics(text: Column | str, vocabulary: Collection[str]) -> Column:
    """Return a struct of the ``_COUNT_FIELDS``, ``class_shares`` and ``common`` word counts."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def build_metrics(normalized: Column, words: Column) -> Column:
        n_spaces = F.greatest(F.size(words) - 1, F.lit(0))
        common_words = F.sort_array(
            F.filter(words, lambda word: word.isin(sorted(vocabulary)))
        )
        return F.struct(
            _size(words).alias("n_words"),
            (F.length(normalized) - n_spaces).cast("bigint").alias("word_chars"),
            F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
            let(lines, _count_duplicates).alias("n_dup_lines"),
            _count_repeated_words(words).alias("n_repeat_words"),
            _char_class_distribution(normalized, n_spaces),
            let(common_words, _histogram).alias("common"),
        )

    clean_text = let(_replace_newlines(text), _normalize_whitespace)
    return let(
        clean_text,
        lambda normalized: let(
            _split_words(normalized), lambda words: build_metrics(normalized, words)
        ),
    )


def _find_nearest_language(
    metrics: Column, profiles: Sequence[LanguageProfile]
) -> Column:
    """Return the language with the lowest total distance and both distances; null if no words."""
    n_words = metrics["n_words"]
    word_counts = metrics["common"]

    def compute_distances(profile: Column) -> Column:
        word_freqs = F.transform(
            profile["words"], lambda word: F.nvl(word_counts[word], F.lit(0)) / n_words
        )
        distribution = let(
            word_freqs,
            lambda freqs: F.array_append(freqs, F.abs(1 - _array_sum(freqs))),
        )
        class_distance = jensen_shannon(
            metrics["class_shares"], profile["class_shares"]
        )
        return F.struct(
            class_distance.alias("class_distance"),
            jensen_shannon(distribution, profile["word_shares"]).alias("word_distance"),
            profile["lang"].alias("nearest_lang"),
        )

    def add_sort_key(entry: Column) -> Column:
        return F.struct(
            entry["class_distance"] + entry["word_distance"], entry.alias("found")
        )

    profile_array = array_literal(
        [asdict(profile) for profile in profiles], _PROFILES_SCHEMA
    )
    nearest = F.array_min(
        F.transform(F.transform(profile_array, compute_distances), add_sort_key)
    )
    return F.when(n_words > 0, nearest["found"])


def _exceeds_distance_threshold(
    distance: Column, n_words: Column, threshold: float, min_words: int, noise: float
) -> Column:
    max_squared = threshold**2 + noise / F.greatest(n_words, F.lit(1))
    return (n_words >= min_words) & F.coalesce(
        distance * distance > max_squared, F.lit(False)
    )


def _apply_quality_rules(
    metrics: Column,
    lang: Column,
    profiles: Sequence[LanguageProfile],
    thresholds: QualityThresholds,
) -> Column:
    word_bins = 1 + max((len(profile.words) for profile in profiles), default=0)
    word_params = (
        thresholds.max_word_distance,
        thresholds.min_words_for_words,
        _WORD_BIN_NOISE * word_bins,
    )
    class_params = (
        thresholds.max_class_distance,
        thresholds.min_words_for_classes,
        _CLASS_NOISE,
    )
    is_comparable = lang.isNull() | lang.isin([profile.lang for profile in profiles])
    n_words = metrics["n_words"]
    is_repetitive = (
        100 * metrics["n_repeat_words"] > thresholds.max_repeat_percent * n_words
    )
    base_failed = (n_words < thresholds.min_words) | is_repetitive

    def build_assessment(nearest: Column) -> Column:
        is_class_outlier = _exceeds_distance_threshold(
            nearest["class_distance"], n_words, *class_params
        )
        is_word_outlier = _exceeds_distance_threshold(
            nearest["word_distance"], n_words, *word_params
        )
        return F.struct(
            *(metrics[name].alias(name) for name in _COUNT_FIELDS),
            base_failed.alias("base_failed"),
            (
                ~base_failed & ~(is_comparable & (is_class_outlier | is_word_outlier))
            ).alias("kept"),
            *(nearest[name].alias(name) for name in _DISTANCE_FIELDS),
        )

    return let(_find_nearest_language(metrics, profiles), build_assessment)


def assess_quality(
    text: Column | str,
    profiles: Sequence[LanguageProfile],
    thresholds: QualityThresholds = QualityThresholds(),
    lang: Column | None = None,
) -> Column:
    """Return a struct of counts, distances and pass/fail flags for the full text.

    ``n_words`` counts words split on ASCII whitespace, and ``word_chars`` their code points.
    ``n_symbols`` counts ``#*$%&|<>``, ``n_dup_lines`` the non-blank lines that duplicate an earlier
    line, and ``n_repeat_words`` the words in repeated 8-word windows. ``base_failed`` is true for
    short or repetitive text, and ``kept`` is true if both the base and distance rules pass.

    Null text is treated as empty and fails with null distances. Only the base rules apply when
    ``profiles`` is empty or a non-null ``lang`` has no profile. Rows are evaluated independently,
    so IDs, duplicate rows and other columns do not affect the result.
    """
    lang = F.lit(None).cast("string") if lang is None else lang
    metrics_col = _compute_text_metrics(
        text, {word for profile in profiles for word in profile.words}
    )
    return let(
        metrics_col,
        lambda metrics: _apply_quality_rules(metrics, lang, profiles, thresholds),
    )


def _downweight_duplicates(docs: DataFrame) -> DataFrame:
    """Add a ``weight`` so that all copies of a heavily duplicated text count as one document."""
    keyed_df = docs.select(*document_key_columns(), "lang", "text")
    # Safe to collect: fewer than 1,000 texts can each account for more than 0.1% of the rows.
    threshold = max(1, _HEAVY_HITTER_FRACTION * docs.count())
    heavy_hitters = (
        keyed_df.groupBy("text_hash").count().filter(F.col("count") > threshold)
    )
    counts = array_literal(
        [row.asDict() for row in heavy_hitters.collect()], _DUPLICATE_COUNTS_SCHEMA
    )
    counts_df = docs.sparkSession.range(1, numPartitions=1).select(F.inline(counts))
    joined_df = keyed_df.join(F.broadcast(counts_df), "text_hash", "left")
    return joined_df.withColumn("weight", 1 / F.coalesce("count", F.lit(1)))


def _count_common_words(weighted_df: DataFrame, k: int) -> dict[str, dict[str, float]]:
    """Return the weighted counts of the top ``k`` words per language."""
    counts_df = (
        weighted_df.filter(F.col("lang").isNotNull())
        .withColumn("line", _replace_newlines("text"))
        .withColumn("spaced", _normalize_whitespace(F.col("line")))
        .select(
            "lang", "weight", F.explode(_split_words(F.col("spaced"))).alias("word")
        )
        .groupBy("lang", "word")
        .agg(F.rint(F.sum("weight")).alias("uses"))
    )
    is_alpha = F.col("word").rlike(r"\A[\p{L}\p{M}]+\z")
    top_df = top_k(counts_df, ["lang"], [is_alpha.desc(), F.desc("uses"), "word"], k)
    ranked_words = F.sort_array(
        F.collect_list(F.when(is_alpha, F.struct("rank", "word", "uses")))
    )
    languages = (
        top_df.groupBy("lang").agg(ranked_words).orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"the documents name more than {MAX_LANGUAGES} languages")
    return {
        lang: {entry.word: entry.uses for entry in entries}
        for lang, entries in languages
    }


def _aggregate_language_stats(metrics_df: DataFrame) -> DataFrame:
    """Return word totals and median class frequencies per language; outliers would skew a mean."""
    class_freqs = F.posexplode("measured.class_shares").alias("class", "share")
    histogram_df = (
        metrics_df.filter(F.col("lang").isNotNull())
        .select("lang", "weight", "measured.n_words", class_freqs)
        .groupBy("lang", "class", F.round(1000 * F.col("share")).alias("share"))
        .agg(
            F.sum("weight").alias("weight"),
            F.sum(F.expr("weight * n_words")).alias("words"),
        )
    )
    class_window = Window.partitionBy("lang", "class")
    cumulative_weight = F.sum("weight").over(class_window.orderBy("share"))
    upper_half = F.when(
        2 * cumulative_weight >= F.sum("weight").over(class_window), F.col("share")
    )
    medians_df = (
        histogram_df.withColumn("upper_half", upper_half)
        .groupBy("lang", "class")
        .agg(F.min("upper_half").alias("share"), F.sum("words").alias("words"))
    )
    sorted_medians = F.sort_array(F.collect_list(F.struct("class", "share")))
    return medians_df.groupBy("lang").agg(
        F.max("words").alias("words"), sorted_medians["share"]
    )


def _build_language_profiles(
    word_counts: dict[str, dict[str, float]], metrics_df: DataFrame
) -> list[LanguageProfile]:
    profiles = []
    for lang, n_words, medians in sorted(
        _aggregate_language_stats(metrics_df).collect()
    ):
        if n_words >= MIN_REFERENCE_WORDS:
            class_freqs = [median / sum(medians) if median else 0 for median in medians]
            word_freqs = [count / n_words for count in word_counts[lang].values()]
            word_freqs.append(abs(1 - sum(word_freqs)))
            profiles.append(
                LanguageProfile(lang, class_freqs, list(word_counts[lang]), word_freqs)
            )
    return profiles


def fit_language_profiles(
    docs: DataFrame, common_words: int = COMMON_WORDS
) -> list[LanguageProfile]:
    """Fit character class and word distributions for each ``lang`` over all documents.

    Common words are the most frequent alphabetic words, case-sensitive, with ties broken by sort
    order. Null languages and those with fewer than ``MIN_REFERENCE_WORDS`` words get no profile.
    Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` languages.
    """

    def build_metrics(normalized: Column) -> Column:
        n_spaces = F.octet_length(normalized) - F.octet_length(
            F.replace(normalized, F.lit(" "))
        )
        return let(
            n_spaces,
            lambda n: F.struct(
                (n + 1).alias("n_words"), _char_class_distribution(normalized, n)
            ),
        )

    weighted_df = _downweight_duplicates(docs)
    clean_text = let(_replace_newlines("text"), _normalize_whitespace)
    metrics_df = weighted_df.select(
        "lang",
        "weight",
        F.explode(F.array(let(clean_text, build_metrics))).alias("measured"),
    )
    return _build_language_profiles(
        _count_common_words(weighted_df, common_words), metrics_df
    )


def assess_corpus(
    docs: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``assess_quality`` fields, using profiles fit on ``docs``.

    Text metrics are computed once and reused for both fitting and assessment.
    """
    weighted_df = _downweight_duplicates(docs)
    word_counts = _count_common_words(weighted_df, COMMON_WORDS)
    metrics_col = _compute_text_metrics(
        "text", set().union(*word_counts.values())
    ).alias("measured")
    metrics_df = materialize(
        weighted_df.select("doc_id", "lang", "weight", metrics_col)
    )
    assessment = _apply_quality_rules(
        F.col("measured"),
        F.col("lang"),
        _build_language_profiles(word_counts, metrics_df),
        thresholds,
    )
    return metrics_df.select("doc_id", F.inline(F.array(assessment)))


def filter_by_quality(
    docs: DataFrame,
    profiles: Sequence[LanguageProfile] | None = None,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, preserving all columns.

    If ``profiles`` is omitted, they are fit on ``docs``. Empty input yields empty output.
    """
    profiles = fit_language_profiles(docs) if profiles is None else profiles
    return docs.filter(
        assess_quality("text", profiles, thresholds, F.col("lang"))["kept"]
    )

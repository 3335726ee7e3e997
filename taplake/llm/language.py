"""Word-level language identification with a linear-chain conditional random field (CRF).

A word's features are its affixes, character n-grams and lexicon membership. Learned transition
weights add context from adjacent words, and forward-backward computes each word's posterior
(Lafferty, McCallum and Pereira, "Conditional random fields", 2001). Only document-level labels are
available, so the CRF is trained on synthetic code-switched text spliced from the documents.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taplake.llm.arrays import (
    byte_lengths,
    run_start_mask,
    code_points,
    hash_ngrams,
    lists_from_offsets,
    lengths_to_offsets,
    iter_batch_slices,
    concat_ranges,
)
from taplake.llm.corpus import sample_per_label, sanitize_text
from taplake.workspace import materialize

UNDETERMINED = "und"
EXAMPLES_PER_LANGUAGE = 300
EXAMPLE_CHARS = 600
MAX_LANGUAGES = 256
NGRAM_LENGTHS = (1, 2, 3)
AFFIX_LENGTHS = (1, 2, 3, 4)
_HASH_BITS = 17
_MIN_LEXICON_COUNT = 3
_WORDS_PER_SWITCH, _WORDS_PER_SEQUENCE = 15, 64
_POSTERIOR_BUDGET = 12 << 20  # Limit on text bytes times languages per inference batch.
_RESULT_SCHEMA = """struct<
    lang: string, score: double, spans: array<struct<lang: string, start: bigint, end: bigint>>
>"""


class _TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts: a lowercase, letters-only vocabulary and its word occurrences."""

    spellings: pa.Array
    spelling_at: np.ndarray
    token_at: np.ndarray
    counts: np.ndarray


def _tokenize(texts: pa.Array) -> _TokenizedTexts:
    token_lists = pc.utf8_split_whitespace(pc.utf8_ltrim_whitespace(texts))
    tokens = token_lists.flatten().dictionary_encode()
    token_counts = token_lists.value_lengths().to_numpy()
    vocab = pc.replace_substring_regex(pc.utf8_lower(tokens.dictionary), r"\PL+", "")
    word_ids = tokens.indices.to_numpy()
    word_positions = np.flatnonzero((byte_lengths(vocab) > 0)[word_ids])
    word_counts = np.diff(
        np.searchsorted(word_positions, lengths_to_offsets(token_counts))
    )
    token_indices = word_positions - np.repeat(
        lengths_to_offsets(token_counts)[:-1], word_counts
    )
    return _TokenizedTexts(vocab, word_ids[word_positions], token_indices, word_counts)


def _extract_features(
    vocab: pa.Array, lexicons: list[pa.Array]
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield parallel arrays of word ids and feature ids for each feature type."""
    letters = code_points("".join(vocab.to_numpy(zero_copy_only=False)))
    lengths = pc.utf8_length(vocab).to_numpy()
    offsets = lengths_to_offsets(lengths)
    word_ids = np.arange(len(lengths))
    for length in sorted({*NGRAM_LENGTHS, *AFFIX_LENGTHS}):
        buckets = (hash_ngrams(letters, length) >> (64 - _HASH_BITS)).view(np.int64)
        if length in NGRAM_LENGTHS:
            counts = np.maximum(lengths - length + 1, 0)
            yield np.repeat(word_ids, counts), buckets[
                concat_ranges(offsets[:-1], counts)
            ]
        if length in AFFIX_LENGTHS:
            matching_ids = word_ids[lengths >= length]
            yield matching_ids, buckets[offsets[matching_ids]] ^ 1
            yield matching_ids, buckets[offsets[matching_ids + 1] - length] ^ 2
    for language_id, lexicon in enumerate(lexicons):
        matching_ids = word_ids[pc.is_in(vocab, lexicon).to_numpy(zero_copy_only=False)]
        yield matching_ids, np.full(len(matching_ids), (1 << _HASH_BITS) + language_id)


def _sum_rows(group_ids: np.ndarray, rows: np.ndarray, num_groups: int) -> np.ndarray:
    return np.stack(
        [np.bincount(group_ids, column, num_groups) for column in rows.T], axis=1
    )


def _scores_to_potentials(scores: np.ndarray) -> np.ndarray:
    """Exponentiate scores into potentials; the floor avoids denormal numbers in their products."""
    return np.exp(
        np.maximum(scores - scores.max(axis=1, keepdims=True), -50), dtype=np.float32
    )


def forward_backward(
    potentials: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's filtered (forward) and smoothed (posterior) label probabilities.

    ``potentials`` has one row per word, and ``lengths`` gives the length of each sequence.
    Sequences are packed longest first, so each time step needs one matrix product for the batch.
    """
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    step_offsets = lengths_to_offsets(batch_sizes)
    ranks = np.argsort(np.argsort(-lengths))
    packed_indices = step_offsets[concat_ranges(0, lengths)] + np.repeat(ranks, lengths)
    factors = np.empty_like(potentials)
    ones = np.ones_like(transitions)
    factors[packed_indices] = potentials
    forward = factors / (factors @ ones)
    backward = np.ones_like(factors)

    time_steps = list(
        zip(step_offsets.tolist(), step_offsets[1:].tolist(), batch_sizes[1:].tolist())
    )
    for prev, curr, count in time_steps:
        belief = forward[curr : curr + count]
        belief *= forward[prev : prev + count].dot(transitions)
        belief /= belief.dot(ones)
    for prev, curr, count in reversed(time_steps):
        message = (factors[curr : curr + count] * backward[curr : curr + count]).dot(
            transitions.T
        )
        backward[prev : prev + count] = message / message.dot(ones)
    backward *= forward
    backward /= backward @ ones
    return forward.take(packed_indices, axis=0), backward.take(packed_indices, axis=0)


@dataclass(frozen=True)
class LanguageModel:
    """A trained CRF with per-language feature weights and language transition weights."""

    languages: list[str]
    lexicons: list[pa.Array]
    weights: np.ndarray
    transitions: np.ndarray

    def label(self, texts: pa.Array) -> pa.Array:
        """Predict each text's dominant language, its share of the words, and the language spans."""
        words = _tokenize(texts)
        scores = sum(
            _sum_rows(
                word_ids, self.weights.take(feature_ids, axis=0), len(words.spellings)
            )
            for word_ids, feature_ids in _extract_features(
                words.spellings, self.lexicons
            )
        )
        potentials = _scores_to_potentials(scores).take(words.spelling_at, axis=0)
        _, posteriors = forward_backward(
            potentials, words.counts, np.exp(self.transitions)
        )

        lang_codes = pa.array([*self.languages, UNDETERMINED])
        text_indices = np.repeat(np.arange(len(texts)), words.counts)
        shares = (
            _sum_rows(text_indices, posteriors, len(texts))
            / np.maximum(words.counts, 1)[:, None]
        )
        dominant_labels = np.where(
            words.counts > 0, shares.argmax(axis=1), len(self.languages)
        )

        labels = posteriors.argmax(axis=1)
        is_span_start = run_start_mask(labels) | run_start_mask(text_indices)
        bounds = (
            words.token_at[is_span_start],
            words.token_at[np.roll(is_span_start, -1)] + 1,
        )
        flat_spans = pa.StructArray.from_arrays(
            [lang_codes.take(labels[is_span_start]), *bounds], ["lang", "start", "end"]
        )
        spans = lists_from_offsets(
            flat_spans,
            lengths_to_offsets(
                np.bincount(text_indices[is_span_start], minlength=len(texts))
            ),
        )
        fields = [
            lang_codes.take(dominant_labels),
            shares.max(axis=1).clip(0, 1),
            spans,
        ]
        return pa.StructArray.from_arrays(fields, ["lang", "score", "spans"])


def _simulate_code_switching(labels: np.ndarray) -> np.ndarray:
    """Return a word permutation that shuffles short monolingual segments of the examples."""
    rng = np.random.default_rng(0)
    starts = np.flatnonzero(
        run_start_mask(labels) | (rng.random(len(labels)) < 1 / _WORDS_PER_SWITCH)
    )
    order = rng.permutation(len(starts))
    return concat_ranges(starts[order], np.diff(starts, append=len(labels))[order])


def _fit(
    texts: pa.Array,
    langs: list[str],
    steps: int,
    learning_rate: float,
    l2_penalty: float,
) -> LanguageModel:
    """Maximize the L2-regularized conditional log-likelihood with AdaGrad."""
    words, (languages, labels) = _tokenize(texts), np.unique(langs, return_inverse=True)
    labels = np.repeat(labels, words.counts)
    vocab_size = len(words.spellings)
    num_langs = len(languages)
    order = _simulate_code_switching(labels)
    word_ids = words.spelling_at[order]
    targets = np.eye(num_langs, dtype=np.float32)[labels[order]]
    lengths = np.bincount(np.arange(len(order)) // _WORDS_PER_SEQUENCE)
    pair_ends = np.flatnonzero(concat_ranges(0, lengths))

    word_freqs = _sum_rows(word_ids, targets, vocab_size)
    lexicons = [
        words.spellings.filter(column >= _MIN_LEXICON_COUNT).unique()
        for column in word_freqs.T
    ]
    feature_word_ids, feature_ids = map(
        np.concatenate, zip(*_extract_features(words.spellings, lexicons))
    )
    weights = np.zeros(((1 << _HASH_BITS) + num_langs, num_langs), np.float32)
    transitions = np.zeros((num_langs, num_langs), np.float32)
    accumulators = [np.ones_like(weights), np.ones_like(transitions)]

    for _ in range(steps):
        scores = _sum_rows(
            feature_word_ids, weights.take(feature_ids, axis=0), vocab_size
        )
        factors = np.exp(transitions)
        forward, posteriors = forward_backward(
            _scores_to_potentials(scores)[word_ids], lengths, factors
        )
        errors = _sum_rows(word_ids, posteriors - targets, vocab_size)
        prev_forward = forward[pair_ends - 1]
        expected_pairs = factors * (
            prev_forward.T @ (posteriors[pair_ends] / (prev_forward @ factors))
        )
        gradients = [
            _sum_rows(feature_ids, errors.take(feature_word_ids, axis=0), len(weights)),
            expected_pairs - targets[pair_ends - 1].T @ targets[pair_ends],
        ]
        for params, gradient, accumulator in zip(
            [weights, transitions], gradients, accumulators
        ):
            gradient = gradient + l2_penalty * params
            accumulator += gradient**2
            params -= learning_rate * gradient / np.sqrt(accumulator)
    return LanguageModel(languages.tolist(), lexicons, weights, transitions)


def train(
    docs: DataFrame,
    examples_per_language: int = EXAMPLES_PER_LANGUAGE,
    example_chars: int = EXAMPLE_CHARS,
    steps: int = 15,
    learning_rate: float = 0.5,
    l2_penalty: float = 1.0,
) -> LanguageModel | None:
    """Train on the ``text`` and ``lang`` of a bounded sample; return None if no row is usable.

    Up to ``examples_per_language`` documents per language are sampled by hash, each contributing
    an excerpt of ``example_chars`` characters from a pseudorandom offset. Rows with a null
    ``lang`` or no letters in the excerpt are skipped. Raises ``ValueError`` if there are more
    than ``MAX_LANGUAGES`` distinct labels.
    """
    labeled_df = docs.select(
        "lang",
        sanitize_text().alias("text"),
        F.xxhash64("doc_id", "text").alias("draw"),
    )
    start = (
        F.pmod("draw", F.greatest(F.length("text") - example_chars + 1, F.lit(1))) + 1
    )
    excerpts_df = labeled_df.filter(F.col("lang").isNotNull()).withColumn(
        "text", F.substring("text", start.cast("int"), example_chars)
    )
    valid_df = excerpts_df.filter(F.col("text").rlike(r"\p{L}"))
    sample_df = materialize(sample_per_label(valid_df, "lang", examples_per_language))
    if sample_df.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"the documents name more than {MAX_LANGUAGES} languages")
    examples = sorted(sample_df.select("draw", "lang", "text").collect())
    if not examples:
        return None
    _, langs, texts = zip(*examples)
    return _fit(pa.array(texts), list(langs), steps, learning_rate, l2_penalty)


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Return each row's ``doc_id``, dominant language (``lang_pred``), ``score`` and ``spans``.

    The score is the expected fraction of words in the dominant language. A span is a run of one
    language, indexed by whitespace-separated token with an exclusive end. Predictions use only the
    text, without truncation. Null texts and texts without letters are labeled ``und`` with score
    0, as is every text if ``model`` is None. Ties go to the language that sorts first. Null ids
    and duplicate rows are preserved, other columns are ignored, and empty input gives empty output.
    """
    if model is None:
        result = F.struct(F.lit(UNDETERMINED), F.lit(0.0), F.array()).cast(
            _RESULT_SCHEMA
        )
    else:
        broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
        max_batch_bytes = _POSTERIOR_BUDGET // max(4, len(model.languages))

        def predict(texts: pa.Array) -> pa.Array:
            batch_slices = iter_batch_slices(byte_lengths(texts), max_batch_bytes)
            return pa.concat_arrays(
                [
                    broadcast_model.value.label(texts[batch_slice])
                    for batch_slice in batch_slices
                ]
            )

        result = F.arrow_udf(predict, _RESULT_SCHEMA)(sanitize_text())
    predictions_df = docs.select("doc_id", result.alias("result"))
    return predictions_df.select("doc_id", "result.*").withColumnRenamed(
        "lang", "lang_pred"
    )

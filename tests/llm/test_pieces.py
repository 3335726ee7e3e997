"""Compare encoding via deduplicated chunks with SentencePiece encoding of full texts."""

import random
from hashlib import sha256

import pytest

from taplake.llm import corpus, pieces, queries
from tests.llm.samples import (
    make_edge_case_rows,
    documents,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model(spark):
    return pieces.load_model(spark)


def encode_whole_texts(model, rows, **encode_options):
    processor = model.processor()
    return sort_rows(
        (row[0], processor.encode(row[1] or "", **encode_options)) for row in rows
    )


def test_encode_handles_whitespace_markers_and_unknown_characters(spark, model):
    rng = random.Random(3)
    fragments = [
        " ",
        " ",
        "  ",
        " " * 19,
        "▁",
        "\n",
        "\t",
        "the",
        "é",
        "🍺",
        "\U000e0041",
        "<s>",
        "12",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randint(0, 12)))) for n in range(1500)
    ]
    encoded_df = pieces.encode(
        documents(spark, rows), model, True, False, block_bytes=4000
    )
    assert sort_rows(encoded_df.collect()) == encode_whole_texts(
        model, rows, add_bos=True
    )


def test_encode_handles_edge_cases_and_extra_columns(spark, model):
    encoded_df = pieces.encode(
        with_conflicting_columns(documents(spark, make_edge_case_rows())), model
    )
    assert sort_rows(encoded_df.collect()) == encode_whole_texts(
        model, make_edge_case_rows(), add_eos=True
    )


def test_empty_input(spark, model):
    assert pieces.encode(documents(spark, []), model).collect() == []


def test_encode_decode_round_trip(spark, model):
    rows = [(0, ""), (1, generate_text(1, 50, "ru")), (2, "  two  spaces 🍺\n")]
    encoded_df = pieces.encode(documents(spark, rows), model)
    assert (
        sort_rows(encoded_df.select("doc_id", pieces.decode("ids", model)).collect())
        == rows
    )


def test_null_or_empty_ids_decode_to_empty_string(spark, model):
    ids_df = spark.createDataFrame([(None,), ([],)], "ids array<int>")
    assert sort_rows(ids_df.select(pieces.decode("ids", model)).collect()) == [
        ("",),
        ("",),
    ]


def test_load_model_rejects_pieces_crossing_word_boundaries(spark, model, tmp_path):
    # Deliberately modify the model file so that one piece crosses a word boundary.
    content = model.content.value.replace("▁because".encode(), "be▁cause".encode(), 1)
    (tmp_path / "crossing.model").write_bytes(content)
    with pytest.raises(ValueError, match="crosses"):
        pieces.load_model(spark, str(tmp_path / "crossing.model"))


def test_query_digests_match_sentencepiece_output(spark, model, small_tables):
    processor = model.processor()
    rows = corpus.documents(spark, small_tables).collect()

    def digest(text):
        return sha256(text.encode()).hexdigest()

    assert sort_rows(
        queries.piece_round_trip(spark, small_tables).collect()
    ) == sort_rows(
        (
            doc_id,
            len(ids),
            digest(" ".join(map(str, ids))),
            digest(processor.decode(ids)),
        )
        for doc_id, ids in encode_whole_texts(model, rows, add_eos=True)
    )

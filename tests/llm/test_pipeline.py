"""Test pipeline stages individually and end to end on synthetic documents with known defects."""

import pytest

import corpus_pipeline
from taplake.llm import corpus
from tests.llm.samples import (
    make_edge_case_rows,
    documents,
    generate_text,
    with_conflicting_columns,
)

BENCHMARK_ITEM = generate_text(999, 40)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    dirty_rows = [
        (100, generate_text(100, 200).upper()),
        (101, generate_text(1, 800)),
        (102, generate_text(2, 800) + " more"),
        (103, f"{generate_text(103, 200)} {BENCHMARK_ITEM}"),
        (104, f"{generate_text(104, 200)} jane [at] example [dot] org"),
    ]
    rows = [(n, generate_text(n, 800)) for n in range(30)] + dirty_rows
    documents(spark, rows).write.parquet(str(corpus_dir / "documents.parquet"))
    benchmark_df = spark.createDataFrame([(1, BENCHMARK_ITEM)], corpus.BENCHMARK_SCHEMA)
    benchmark_df.coalesce(1).write.parquet(str(corpus_dir / "benchmark.parquet"))
    return str(corpus_dir)


def test_pipeline_catches_all_defects_and_preserves_clean_documents(spark, tables):
    decoded_by_id = {
        row.doc_id: row.decoded for row in corpus_pipeline.run(spark, tables).collect()
    }
    assert decoded_by_id == {n: generate_text(n, 800) for n in range(30)} | {
        104: f"{generate_text(104, 200)} <EMAIL>"
    }


@pytest.mark.parametrize(
    "name, kept",
    [
        ("quality_rules", 8),
        ("simhash_near_dedup", 10),
        ("benchmark_decontamination", 16),
        ("pii_redaction", 16),
        ("sentencepiece_encoding", 16),
    ],
)
def test_each_stage_handles_edge_cases_and_empty_input(spark, tables, name, kept):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    result_df = stage(spark, docs, tables)
    assert len(result_df.collect()) == kept
    assert result_df.dtypes == docs.dtypes or name == corpus_pipeline.STAGES[-1][0]
    assert stage(spark, docs.filter("false"), tables).collect() == []

"""Test the physical plan properties that the operators rely on to scale."""

import re

import pytest

from taplake.llm import (
    corpus,
    decontamination,
    pieces,
    pii,
    quality,
    repeats,
    sharding,
    urls,
)
from tests.test_query_plans import plan_of


@pytest.fixture
def docs(spark, small_tables):
    return corpus.documents(spark, small_tables)


def test_quality_and_url_filters_avoid_python_udfs_and_shuffles(
    spark, small_tables, docs
):
    classified_df = urls.classify_urls(
        corpus.pages(spark, small_tables), [], urls.UrlModel([0.0] * 9)
    )
    for plan in map(plan_of, (quality.filter_by_quality(docs, []), classified_df)):
        assert not re.search("Exchange|Python|Arrow|Pandas|from_json", plan)


def test_sharding_shuffles_once_without_python_udfs(docs):
    plan = plan_of(sharding.shuffle_into_shards(docs, 40))
    assert len(re.findall(r"\bExchange", plan)) == 1 and not re.search(
        "Python|Arrow|Pandas", plan
    )


def test_redaction_and_decontamination_do_not_shuffle_text(spark, small_tables, docs):
    decontaminated_df = decontamination.drop_leaks(
        docs, corpus.benchmark(spark, small_tables)
    )
    plan = plan_of(pii.redact(decontaminated_df))
    assert not re.search(r"\bExchange", plan) and plan.count("replacements(") == 1


def test_block_shuffle_is_reused_across_reads(spark, docs):
    encoded_df = pieces.encode(docs, pieces.load_model(spark))
    for result_df, expected_shuffles in (
        (encoded_df, 3),
        (repeats.remove_duplicate_spans(docs), 5),
    ):
        result_df.collect()
        final_plan = plan_of(result_df).partition("== Initial Plan ==")[0]
        assert final_plan.count("+- Exchange") == expected_shuffles

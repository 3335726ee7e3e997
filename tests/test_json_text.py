"""Fuzz tests comparing the strict JSON functions with Python's parser on valid and corrupt JSON."""

import json
import random

import pytest
from pyspark.sql import functions as F

from taplake.functions import json_text

KEYS = ["a", "A", "b", "", 'q"', "value", "corrupt"]
SCALARS = [None, True, 0, -7, 2**63, 1.5, "", "1", "{}", ":", "true", 'é"\\\n🍺', "'"]
INVALID = object()


def random_json(rng: random.Random, depth: int = 0) -> str:
    whitespace = rng.choice(["", "", " ", "\r\n\t"])
    node_type = rng.choice(["scalar"] * (1 + 3 * depth) + ["array", "object", "object"])
    if node_type == "scalar":
        return whitespace + json.dumps(
            rng.choice(SCALARS), ensure_ascii=rng.random() < 0.5
        )
    values = [random_json(rng, depth + 1) for _ in range(rng.randrange(4))]
    if node_type == "array":
        return f"{whitespace}[{','.join(values)}]{whitespace}"
    members = (
        f"{json.dumps(rng.choice(KEYS))}{whitespace}:{value}" for value in values
    )
    return f"{whitespace}{{{','.join(members)}}}{whitespace}"


def damage(rng: random.Random, text: str) -> str:
    pos = rng.randrange(len(text) + 1)
    fragment = rng.choice([",", "]", "}", '"', "\\", "\t", "x", "{}", ',"b":1'])
    return rng.choice(
        [text[:pos], text[pos:], text + fragment, text[:pos] + fragment + text[pos:]]
    )


def strict_loads(text: str) -> object:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return INVALID


def get_json_type(value: object) -> str:
    if type(value) is int:
        return "long" if -(2**63) <= value < 2**63 else "double"
    type_names = {
        str: "string",
        dict: "object",
        list: "array",
        bool: "boolean",
        float: "double",
    }
    return type_names.get(type(value), "null")


@pytest.fixture(scope="module")
def results(spark):
    rng = random.Random(1)
    texts = [random_json(rng) for _ in range(1500)]
    texts += [damage(rng, text) for text in texts * 2]
    texts += [
        "{'a':1}",
        '{"a":NaN}',
        '{"a":01}',
        '{"a":1,}',
        "[1,]",
        '{"a":"x\\q, "b":1}',
        "[\f]",
    ]
    texts += ['["\\u007b}"]', "{a:1}", '{"a":1}//', "\ufeff{}"]
    text_col = F.col("text")
    field_types = F.transform(
        json_text.parse_typed_entries(text_col),
        lambda e: F.array(
            json_text.get_entry_name(e["key"]), json_text.infer_entry_type(e["value"])
        ),
    )
    parsed_df = spark.createDataFrame([(t,) for t in texts], "text string").select(
        text_col,
        json_text.is_object(text_col).alias("is_object"),
        json_text.is_document(text_col).alias("is_document"),
        json_text.is_empty_value(text_col).alias("is_empty"),
        json_text.extract_object_field(text_col, "a").alias("a"),
        json_text.extract_array_field(text_col, "a").alias("each_a"),
        json_text.array_length(text_col).alias("length"),
        json_text.parse_document_elements(text_col).alias("elements"),
        json_text.parse_document_records(text_col, ["a"]).alias("records"),
        field_types.alias("kinds"),
    )
    return [(row, strict_loads(row.text)) for row in parsed_df.collect()]


def test_validation_requires_entire_input_to_be_valid_json(results):
    for row, value in results:
        assert row.is_object == isinstance(value, dict), row.text
        assert row.is_document == isinstance(value, (dict, list)), row.text
        assert row.is_empty == (value in ([], {}, None)), row.text
        assert row.length == (len(value) if isinstance(value, list) else None), row.text


def field_matches_value(text: str | None, value: object) -> bool:
    expected = value.get("a") if isinstance(value, dict) else None
    is_null_or_string = expected is None or isinstance(expected, str)
    return (text if is_null_or_string else json.loads(text)) == expected


def test_field_extraction_returns_last_value_for_key_as_string(results):
    for row, value in results:
        assert field_matches_value(row.a, value), row.text
        if isinstance(value, list):
            assert all(
                field_matches_value(*pair)
                for pair in zip(row.each_a, value, strict=True)
            ), row.text
        else:
            assert row.each_a is None, row.text


def test_type_inference_distinguishes_quoted_and_unquoted_values(results):
    for row, value in results:
        if isinstance(value, dict):
            assert sorted(row.kinds) == sorted(
                [k, get_json_type(v)] for k, v in value.items()
            ), row.text
        else:
            assert row.kinds is None, row.text


def test_elements_round_trip_as_single_line_json(results):
    for row, value in results:
        if isinstance(value, (dict, list)):
            expected = value if isinstance(value, list) else [value]
            assert [
                json.loads(element) for element in row.elements
            ] == expected, row.text
            assert not any(
                "\n" in element or "\r" in element for element in row.elements
            )
        else:
            assert row.elements is None, row.text


def test_malformed_document_yields_single_null_record(results):
    for row, value in results:
        values = value if isinstance(value, list) else [value]
        if not row.text.strip(" \t\r\n"):
            assert row.records == []
        elif all(isinstance(element, dict) for element in values):
            assert len(row.records) == len(values) and None not in row.records, row.text
        else:
            assert row.records == [None], row.text

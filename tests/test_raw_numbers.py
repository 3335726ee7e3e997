"""Check that bronze and silver preserve JSON number literals. All test data is synthetic."""

import json
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from taplake.feed import LISTINGS
from taplake.functions import json_text
from taplake.operators.conform import curate_payloads
from taplake.queries import bronze
from tests.made_up import (
    make_attempt_pages,
    day,
    make_dataframe,
    make_timestamp,
    records,
    write_tables,
)

NUMBER_LITERALS = (
    "0.12345678901234567890123 1e400 1.50 5551234567.0 -0 0.0001 1E+2 -0.0 7".split()
)


def random_number(rng):
    def random_digits(max_length):
        return "".join(rng.choices("00123456789", k=rng.randint(1, max_length)))

    fraction = rng.choice(["", "." + random_digits(18)])
    exponent = rng.choice(["", "", "", "e-2"])
    sign = rng.choice(["", "-"])
    integer_part = int(random_digits(rng.choice([1, 9, 22])))
    return f"{sign}{integer_part}{fraction}{exponent}"


def test_number_literals_are_preserved_at_any_nesting_depth(spark):
    rng = random.Random(4)
    numbers = NUMBER_LITERALS + [random_number(rng) for _ in range(5000)]
    nested = F.format_string('{"s":"x\\":1.50,","n":[%s]}', "number")
    record = F.format_string('{"a":%s,"b":%s}', "number", nested)
    page = F.format_string("[ %s ,\n%s]", "number", record)
    is_preserved = (
        (json_text.parse_array_elements(page) == F.array("number", record))
        & (
            json_text.parse_object_fields(record, ["a", "b"])
            == F.struct("number", nested)
        )
        & (
            json_text.parse_document_records(F.format_string("[%s]", record), ["a"])[0][
                "a"
            ]
            == F.col("number")
        )
    )
    df = spark.createDataFrame([(number,) for number in numbers], "number string")
    assert df.filter(~is_preserved.eqNullSafe(True)).collect() == []


def test_number_preserving_parser_rejects_malformed_json(spark):
    malformed_json = [
        "[1.50,{1.50:2}]",
        "[1.50,01.5]",
        "[1.50,1.]",
        "[1.50 1.50]",
        "[1.50,-]",
        '[1.50,"]',
    ]
    df = spark.createDataFrame([(text,) for text in malformed_json], "text string")
    assert (
        df.filter(json_text.parse_array_elements(F.col("text")).isNotNull()).collect()
        == []
    )


@pytest.mark.parametrize("query", [bronze.bronze_ingest, bronze.bronze_to_json_lines])
def test_bronze_preserves_source_decimal_precision(spark, tmp_path, query):
    body = "[" + ", ".join(f'{{"id": {number}}}' for number in NUMBER_LITERALS) + "]"
    file_metadata = {
        "file_path": "a.json",
        "storage_root": "bucket",
        "snapshot_date": day(1),
    }
    files = [{**file_metadata, "written_at": make_timestamp(day(1)), "file_text": body}]
    data_dir = write_tables(
        tmp_path, api_pages=make_attempt_pages(body, 0), bronze_files=files
    )
    bronze_rows = query(spark, data_dir).orderBy("record_pos").collect()
    values = [json.loads(row.payload, parse_float=Decimal)["id"] for row in bronze_rows]
    assert (
        values == list(map(Decimal, NUMBER_LITERALS))
        and [row.id for row in bronze_rows] == NUMBER_LITERALS
    )


def test_silver_string_columns_preserve_number_literals(spark):
    payload = '{"phone": 5551234567.0, "postal_code": 1.50, "latitude": 1.50e1}'
    row = curate_payloads(
        make_dataframe(spark, "bronze_records", records(day(1), payload)), LISTINGS
    ).first()
    assert (row.phone, row.postal_code, row.latitude) == ("5551234567.0", "1.50", 15.0)

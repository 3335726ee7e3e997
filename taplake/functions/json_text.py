"""Strict parsing of JSON in string columns.

The entire string must be a single valid JSON value. Key lookups are top-level and case-sensitive,
and duplicate keys resolve to the last value. Numbers keep their original formatting.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from taplake.functions.binding import let

_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_SENTINEL_KEY = "taplake:end-of-text"
_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_STRING_TOKEN_PATTERN = r'"((?:[^"\\]++|\\.)*+"?)'
_STRING_MARKER = "'"
_NUMBER_MARKER = "taplake:number:"
# Matches numbers whose formatting may not round-trip through a double: those with an exponent, a
# trailing zero or over 15 digits, very large or small decimals, and negative zero.
_LOSSY_NUMBER_PATTERN = (
    rf"[:,\[]{_WHITESPACE_PATTERN}(?:-0[^.]|-?+(?=\d)"
    r"(?:[\d.]++[eE]|\d++\.\d\d++(?<=0)|[\d.]{17}|\d{8,}+\.|0\.000))"
)
# Captures the text from the previous match to the next number outside a string, and that number.
_NEXT_NUMBER_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)'
    rf"(-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+)(?={_WHITESPACE_PATTERN}[,\]}}])"
)
_TEXT_ARRAY = ArrayType(StringType())
_TEXT_MAP = MapType(StringType(), StringType())


def _parse_strict(text: Column, value_type: DataType) -> Column:
    """Parse ``text`` as ``value_type``; null if it is invalid or of another type.

    ``from_json`` stops after the first value and ignores what follows. Appending a sentinel
    key forces the parser to consume the entire input, so trailing content is detected.
    """
    wrapped = F.concat(
        F.lit('{"document":{"value":'), text, F.lit(f',"{_SENTINEL_KEY}":null}}}}')
    )
    document_type = MapType(StringType(), value_type)
    schema = StructType().add("document", document_type).add("corrupt", StringType())

    def unwrap(parsed: Column) -> Column:
        is_fully_parsed = F.map_keys(parsed["document"]) == F.lit(
            ["value", _SENTINEL_KEY]
        )
        return F.when(
            parsed["corrupt"].isNull() & is_fully_parsed, parsed["document"]["value"]
        )

    return let(F.from_json(wrapped, schema, _PARSER_OPTIONS), unwrap)


def _unmark_numbers(value: Column, value_type: DataType) -> Column:
    if isinstance(value_type, ArrayType):
        return F.transform(
            value, lambda element: _unmark_numbers(element, value_type.elementType)
        )
    if isinstance(value_type, StructType):
        fields = (
            _unmark_numbers(text, StringType())
            for text in get_fields_by_position(value, len(value_type))
        )
        return F.when(value.isNotNull(), F.struct(*fields).cast(value_type))
    return F.regexp_replace(
        value, rf'"{_NUMBER_MARKER}([^"]*+)"|\A{_NUMBER_MARKER}', "$1"
    )


def _parse_preserving_numbers(text: Column, value_type: DataType) -> Column:
    """Parse arrays and structs of strings with ``_parse_strict``, preserving number formatting.

    The parser converts decimals to doubles. In the rare inputs where that could be lossy, numbers
    are encoded as marked strings before parsing and restored afterwards.
    """

    def parse(has_lossy_numbers: Column) -> Column:
        marked = F.regexp_replace(text, _NEXT_NUMBER_PATTERN, f'$1"{_NUMBER_MARKER}$2"')
        return let(
            _parse_strict(
                F.when(has_lossy_numbers, marked).otherwise(text), value_type
            ),
            lambda value: F.when(
                has_lossy_numbers, _unmark_numbers(value, value_type)
            ).otherwise(value),
        )

    return let(text.rlike(_LOSSY_NUMBER_PATTERN), parse)


def _mark_strings(text: Column) -> Column:
    """Prefix every JSON string with a marker so that ``"1"`` and ``1`` differ once decoded."""
    return F.regexp_replace(text, _STRING_TOKEN_PATTERN, f'"{_STRING_MARKER}$1')


def _quote(value: Column) -> Column:
    return F.regexp_extract(F.to_json(F.array(value)), r"(?s)\A\[(.*)\]\z", 1)


def _record_type(names: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])


def get_fields_by_position(record: Column, field_count: int) -> list[Column]:
    """Return a struct's string fields by position, as Spark cannot tell ``id`` from ``ID``."""
    positional = record.cast(
        _record_type([f"_{index}" for index in range(field_count)])
    )
    return [positional[f"_{index}"] for index in range(field_count)]


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or contains only JSON whitespace."""
    return text.rlike(rf"\A{_WHITESPACE_PATTERN}\z")


def is_empty_value(text: Column) -> Column:
    """Check whether the text is JSON ``[]``, ``{}`` or ``null``."""
    return text.rlike(
        rf"\A{_WHITESPACE_PATTERN}(\[{_WHITESPACE_PATTERN}\]|\{{{_WHITESPACE_PATTERN}\}}|null){_WHITESPACE_PATTERN}\z"
    )


def _starts_with_array(text: Column) -> Column:
    return text.rlike(rf"\A{_WHITESPACE_PATTERN}\[")


def parse_object_fields(text: Column, names: Sequence[str]) -> Column:
    """Parse the named keys into a struct of strings; null unless the text is a JSON object.

    Strings are decoded, other values are returned as JSON text, and missing keys are null.
    """
    return _parse_preserving_numbers(text, _record_type(names))


def extract_object_field(text: Column, name: str) -> Column:
    """Extract one field as a string; null if it is missing or the text is not a JSON object."""
    return parse_object_fields(text, [name])[name]


def is_object(text: Column) -> Column:
    """Check whether the text is a JSON object."""
    return _parse_strict(text, _record_type([])).isNotNull()


def parse_object_as_map(text: Column) -> Column:
    """Parse a JSON object into a string map, keeping duplicate keys; null for any other input."""
    return _parse_strict(text, _TEXT_MAP)


def has_value(object_map: Column, key: str) -> Column:
    """Check whether a ``parse_object_as_map`` result has the key and its last value is non-null."""
    position_from_end = F.array_position(F.reverse(F.map_keys(object_map)), key).cast(
        "int"
    )
    return F.get(
        F.map_values(object_map), F.size(object_map) - position_from_end
    ).isNotNull()


def parse_typed_entries(text: Column) -> Column:
    """Return one ``(key, value)`` per object key, for ``get_entry_name`` and ``infer_entry_type``."""

    def deduplicate_keys(entries: Column) -> Column:
        keys = entries["key"]
        deduplicated = F.filter(
            entries,
            lambda entry, i: ~F.array_contains(
                F.slice(keys, i + 2, F.size(keys)), entry["key"]
            ),
        )
        has_duplicates = F.size(F.array_distinct(keys)) < F.size(entries)
        return F.when(has_duplicates, deduplicated).otherwise(entries)

    return let(
        F.map_entries(parse_object_as_map(_mark_strings(text))), deduplicate_keys
    )


def get_entry_name(key: Column) -> Column:
    """Return the field name for a key from ``parse_typed_entries``."""
    return F.substr(key, F.lit(len(_STRING_MARKER) + 1))


def infer_entry_type(value: Column) -> Column:
    """Infer the type of a value from ``parse_typed_entries``.

    The type is one of null, string, object, array, boolean, long (an integer literal that fits
    in 64 bits) or double (any other number).
    """
    return (
        F.when(value.isNull(), "null")
        .when(value.startswith(_STRING_MARKER), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .when(~value.contains(".") & value.try_cast("long").isNotNull(), "long")
        .otherwise("double")
    )


def array_length(text: Column) -> Column:
    """Return the number of elements in a JSON array; null for any other input."""
    return F.array_size(_parse_strict(text, _TEXT_ARRAY))


def parse_array_elements(text: Column) -> Column:
    """Return each element of a JSON array as single-line JSON; null for any other input."""

    def as_json(decoded: Column, marked: Column) -> Column:
        is_string = marked.startswith(_STRING_MARKER)
        return F.when(is_string, _quote(decoded)).otherwise(
            F.coalesce(decoded, F.lit("null"))
        )

    def restore_scalars(elements: Column) -> Column:
        # The parser strips the quotes from string elements. A second pass identifies them, and is
        # skipped when every element starts with a brace and no string in the input does.
        only_objects = (
            F.forall(elements, lambda element: element.startswith("{"))
            & ~text.contains('"{')
            & ~text.contains('"\\u007')
        )
        marked = F.from_json(_mark_strings(text), _TEXT_ARRAY)
        return F.when(only_objects, elements).otherwise(
            F.zip_with(elements, marked, as_json)
        )

    return let(_parse_preserving_numbers(text, _TEXT_ARRAY), restore_scalars)


def extract_array_field(text: Column, name: str) -> Column:
    """Apply ``extract_object_field`` to each element of a JSON array; null for any other input."""
    single_pass = _parse_preserving_numbers(text, ArrayType(_record_type([name])))[name]
    # Fallback: the single-pass parse fails for the whole array if any element is not an object.
    per_element = F.transform(
        parse_array_elements(text), lambda element: extract_object_field(element, name)
    )
    return F.coalesce(single_pass, per_element)


def is_document(text: Column) -> Column:
    """Check whether the text is a JSON array or object."""
    return F.when(_starts_with_array(text), array_length(text).isNotNull()).otherwise(
        is_object(text)
    )


def remove_line_breaks(text: Column) -> Column:
    """Remove unescaped line breaks, which in valid JSON only occur between tokens."""
    return F.replace(F.replace(text, F.lit("\r")), F.lit("\n"))


def parse_document_elements(text: Column) -> Column:
    """Return an array's elements, or a single object, as JSON lines; null for any other input."""
    single_object = F.array(remove_line_breaks(text))
    return F.when(_starts_with_array(text), parse_array_elements(text)).when(
        is_object(text), single_object
    )


def parse_document_records(text: Column, names: Sequence[str]) -> Column:
    """Parse an array of objects, or a single object, into an array of structs of the named keys.

    Blank text yields no records. Any other input yields one null element to flag it as malformed.
    """
    record_type = _record_type(names)
    malformed_marker = F.array(F.lit(None).cast(record_type))
    array_records = let(
        _parse_preserving_numbers(text, ArrayType(record_type)),
        lambda records: F.when(F.forall(records, F.isnotnull), records).otherwise(
            malformed_marker
        ),
    )
    return (
        F.when(is_blank(text), F.array().cast(ArrayType(record_type)))
        .when(_starts_with_array(text), array_records)
        .otherwise(F.array(parse_object_fields(text, names)))
    )

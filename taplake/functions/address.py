"""Parse postal addresses into normalized components: uppercase, with abbreviations expanded."""

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from taplake.functions.text import empty_to_null, collapse_whitespace

# Street type abbreviations that follow the street name.
_STREET_SUFFIXES = {
    "ALY": "ALLEY",
    "AV": "AVENUE",
    "AVE": "AVENUE",
    "BLVD": "BOULEVARD",
    "CIR": "CIRCLE",
    "CRES": "CRESCENT",
    "CT": "COURT",
    "DR": "DRIVE",
    "EXPY": "EXPRESSWAY",
    "HWY": "HIGHWAY",
    "LN": "LANE",
    "PKWY": "PARKWAY",
    "PL": "PLACE",
    "PLZ": "PLAZA",
    "RD": "ROAD",
    "RTE": "ROUTE",
    "SQ": "SQUARE",
    "ST": "STREET",
    "TER": "TERRACE",
    "TPKE": "TURNPIKE",
    "TRL": "TRAIL",
    "WY": "WAY",
}
# Abbreviations that start a street name. Here ST means Saint, and DR (Doctor) is not expanded.
_STREET_PREFIXES = {
    "AVDA": "AVENIDA",
    "AVE": "AVENUE",
    "BD": "BOULEVARD",
    "BLVD": "BOULEVARD",
    "FT": "FORT",
    "HWY": "HIGHWAY",
    "MT": "MOUNT",
    "RTE": "ROUTE",
    "ST": "SAINT",
    "UL": "ULICA",
    "УЛ": "УЛИЦА",
}
_DIRECTIONS = {
    "N": "NORTH",
    "NE": "NORTHEAST",
    "E": "EAST",
    "SE": "SOUTHEAST",
    "S": "SOUTH",
    "SW": "SOUTHWEST",
    "W": "WEST",
    "NW": "NORTHWEST",
}
# Secondary unit designators, mapped to their canonical form.
_UNIT_DESIGNATORS = {
    "#": "UNIT",
    "APARTMENT": "APARTMENT",
    "APT": "APARTMENT",
    "BLDG": "BUILDING",
    "BUILDING": "BUILDING",
    "FL": "FLOOR",
    "FLOOR": "FLOOR",
    "HALL": "HALL",
    "RM": "ROOM",
    "ROOM": "ROOM",
    "SHOP": "SHOP",
    "STE": "SUITE",
    "SUITE": "SUITE",
    "UNIT": "UNIT",
}

_UNIT_PATTERN = rf"(?<![^ ])({'|'.join(_UNIT_DESIGNATORS)}) (?:# )?([A-Z]?-?[0-9][-0-9A-Z]*+|[A-Z])(?![^ ])"
_HOUSE_NUMBER_PATTERN = r"[0-9]++[A-Z]?(?:[-/][0-9]++[A-Z]?| 1/2)?"
_LEADING_HOUSE_NUMBER_PATTERN = rf"\A({_HOUSE_NUMBER_PATTERN})(?: |\z)"
_TRAILING_HOUSE_NUMBER_PATTERN = rf"(?<!\b(?:BOX|HIGHWAY|HWY|ROUTE|RTE)) (?:(?:N[ORº°]|Д) )?({_HOUSE_NUMBER_PATTERN})\z"
_UK_CA_POSTAL_CODE_PATTERN = r"\A([A-Z]{1,2}[0-9][A-Z0-9]?)([0-9][A-Z][A-Z0-9])\z"
_NL_POSTAL_CODE_PATTERN = r"\A([0-9]{4})([A-Z]{2})\z"


def _expand_abbreviation(word: Column, abbreviations: dict[str, str]) -> Column:
    lookup = F.create_map(*map(F.lit, chain.from_iterable(abbreviations.items())))
    return F.coalesce(lookup[word], word)


def normalize_line(line: Column) -> Column:
    """Uppercase an address line, remove punctuation and collapse whitespace."""
    cleaned = F.replace(
        F.translate(F.upper(line), ".,;", "   "), F.lit("#"), F.lit(" # ")
    )
    normalized = F.regexp_replace(
        collapse_whitespace(cleaned), r"\b(P ?O|POST OFFICE) BOX\b", "PO BOX"
    )
    return F.regexp_replace(normalized, r"STR(?![^ ])", "STRASSE")


def extract_units(line: Column) -> Column:
    """Extract units (suite, floor, etc.) from a normalized line; null if there are none."""

    def format_unit(designator: Column, number: Column) -> Column:
        return F.concat_ws(
            " ", _expand_abbreviation(designator, _UNIT_DESIGNATORS), number
        )

    designators, numbers = (
        F.regexp_extract_all(line, F.lit(_UNIT_PATTERN), group) for group in (1, 2)
    )
    return empty_to_null(
        F.array_join(
            F.array_distinct(F.zip_with(designators, numbers, format_unit)), ", "
        )
    )


def remove_units(line: Column) -> Column:
    """Remove the units matched by ``extract_units`` from a normalized line."""
    return collapse_whitespace(F.regexp_replace(line, _UNIT_PATTERN, ""))


def house_number(line: Column) -> Column:
    """Extract the leading house number, or else the trailing one, from a line without units."""
    matches = (
        empty_to_null(F.regexp_extract(line, pattern, 1))
        for pattern in (_LEADING_HOUSE_NUMBER_PATTERN, _TRAILING_HOUSE_NUMBER_PATTERN)
    )
    return F.coalesce(*matches)


def street_words(line: Column) -> Column:
    """Remove the house number from a line without units and split the rest into words."""
    street = F.when(
        line.rlike(_LEADING_HOUSE_NUMBER_PATTERN),
        F.regexp_replace(line, _LEADING_HOUSE_NUMBER_PATTERN, ""),
    )
    return F.split(
        street.otherwise(F.regexp_replace(line, _TRAILING_HOUSE_NUMBER_PATTERN, "")),
        " ",
    )


def street_name(words: Column) -> Column:
    """Join words into a street name, expanding each abbreviation based on its position."""
    last_index = F.size(words) - 1
    # In a name as short as "E ST", the letter is the name and not a direction.
    can_have_direction = last_index >= 2
    ends_in_direction = can_have_direction & F.get(words, last_index).isin(
        *_DIRECTIONS, *_DIRECTIONS.values()
    )
    suffix_index = F.when(ends_in_direction, last_index - 1).otherwise(last_index)

    def expand_word(word: Column, index: Column) -> Column:
        is_direction = (
            can_have_direction
            & ((index == 0) | (index == last_index))
            & word.isin(*_DIRECTIONS)
        )
        return (
            F.when(is_direction, _expand_abbreviation(word, _DIRECTIONS))
            .when(index == suffix_index, _expand_abbreviation(word, _STREET_SUFFIXES))
            .otherwise(_expand_abbreviation(word, _STREET_PREFIXES))
        )

    return empty_to_null(F.array_join(F.transform(words, expand_word), " "))


def parse_postal_code(code: Column) -> tuple[Column, Column]:
    """Return the normalized postal code and its four-digit ZIP+4 extension, if any.

    Placeholder values with no digits return null.
    """
    compact_code = F.regexp_replace(F.upper(code), r"[\s\p{Z}-]+", "")
    is_zip_plus_four = compact_code.rlike(r"\A[0-9]{9}\z")
    formatted = F.regexp_replace(compact_code, _UK_CA_POSTAL_CODE_PATTERN, "$1 $2")
    formatted = F.regexp_replace(formatted, _NL_POSTAL_CODE_PATTERN, "$1 $2")
    base_code = F.when(is_zip_plus_four, F.substring(compact_code, 1, 5)).when(
        compact_code.rlike("[0-9]"), formatted
    )
    return base_code, F.when(is_zip_plus_four, F.substring(compact_code, 6, 4))

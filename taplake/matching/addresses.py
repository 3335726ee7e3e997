"""Parse free-text addresses into normalized components for matching."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taplake.functions import address
from taplake.functions.text import empty_to_null

ADDRESS_PART_COLUMNS = (
    "house_number",
    "street_name",
    "unit",
    "standard_postal_code",
    "postal_extension",
    "standard_address",
)


def with_address_parts(listings: DataFrame) -> DataFrame:
    """Add the ``ADDRESS_PART_COLUMNS`` parsed from each row's address; missing parts are null.

    The house number may appear before or after the street name, and a unit on any address line.
    Falls back to ``street`` when ``address_1`` is empty.
    """
    first_line = F.coalesce(empty_to_null(F.trim("address_1")), "street")
    secondary_lines = address.normalize_line(
        F.concat_ws(" | ", "address_2", "address_3")
    )
    postal_code, extension = address.parse_postal_code(F.col("postal_code"))
    line = F.col("address_line")
    street_line = empty_to_null(F.concat_ws(" ", "house_number", "street_name"))
    full_address = empty_to_null(
        F.concat_ws(", ", street_line, "unit", "standard_postal_code")
    )
    return (
        listings.withColumn("address_line", address.normalize_line(first_line))
        .withColumn("all_lines", F.concat_ws(" | ", line, secondary_lines))
        .withColumn("address_line", address.remove_units(line))
        .withColumn("street_words", address.street_words(line))
        .withColumns(
            {
                "house_number": address.house_number(line),
                "street_name": address.street_name(F.col("street_words")),
                "unit": address.extract_units(F.col("all_lines")),
                "standard_postal_code": postal_code,
                "postal_extension": extension,
            }
        )
        .withColumn("standard_address", full_address)
        .select(*listings.columns, *ADDRESS_PART_COLUMNS)
    )

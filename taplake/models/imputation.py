"""Impute missing brewery types, states and coordinates.

Every id gets a prediction, so accuracy can be measured on the test split.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taplake.functions.geo import (
    AXES,
    is_valid_point,
    unit_vector,
    vector_latitude,
    vector_longitude,
)
from taplake.functions.text import (
    trim_and_lower,
    is_non_empty,
    collapse_whitespace,
    words,
)
from taplake.models.decision_list import clue, predict
from taplake.models.examples import is_train, split, deduplicate_and_drop_conflicts
from taplake.operators.skew import skew_safe_left_join
from taplake.workspace import materialize

_LEGAL_FORMS = ("llc", "inc", "ltd", "gmbh")
_MEDIAN_ACCURACY = 1000
_DECIMALS = 9
# Areas with fewer known points fall back to a larger area, whose median is more stable.
_MIN_TRUSTED_POINTS = 5


def _has_valid_coordinates() -> Column:
    return is_valid_point(F.col("latitude"), F.col("longitude"))


def _normalize_text_column(name: str) -> Column:
    return F.lower(collapse_whitespace(F.col(name)))


def _postal_area(prefix_length: int) -> Column:
    return F.substring(F.trim("postal_code"), 1, prefix_length)


def predict_types(listings: DataFrame) -> DataFrame:
    """Predict each listing's type, mainly from the last words of its name."""
    label = trim_and_lower(F.col("brewery_type"))
    name_words = F.filter(words(F.col("name")), lambda word: ~word.isin(*_LEGAL_FORMS))
    examples = deduplicate_and_drop_conflicts(listings).withColumns(
        {"label": label, "split": split(label != ""), "words": name_words}
    )
    last_word, second_last_word = (
        F.try_element_at("words", F.lit(index)) for index in (-1, -2)
    )
    presence_flags = [
        _has_valid_coordinates(),
        *(is_non_empty(F.col(c)) for c in ("address_1", "phone", "website_url")),
    ]
    features = {
        "last word as written": clue(F.substring_index(F.lower("name"), " ", -1)),
        "last word": clue(last_word, when=last_word.isNotNull()),
        "last two words": clue(
            second_last_word, last_word, when=second_last_word.isNotNull()
        ),
        "last word and missing address": clue(
            last_word, is_non_empty(F.col("address_1"))
        ),
        "last word and missing fields": clue(last_word, *presence_flags),
        "missing fields": clue(*presence_flags),
    }
    return predict(examples, features).toDF(
        "id", "split", "actual_type", "predicted_type"
    )


def predict_states(listings: DataFrame) -> DataFrame:
    """Predict each listing's ``state_province`` from country, city, postal code and coordinates."""
    label = F.col("state_province")
    examples = deduplicate_and_drop_conflicts(listings).withColumns(
        {"label": label, "split": split(label != "")}
    )
    has_city = is_non_empty(F.trim("city"))
    has_postal_code = is_non_empty(F.trim("postal_code"))

    def build_grid_feature(cells_per_degree: int) -> Column:
        indices = (
            F.floor(F.col(axis) * cells_per_degree)
            for axis in ("latitude", "longitude")
        )
        return clue(*indices, when=_has_valid_coordinates())

    features = {
        "city as written": clue("country", "city", when=has_city),
        "city": clue(_normalize_text_column("city"), when=has_city),
        "postal code": clue(
            _normalize_text_column("country"), _postal_area(5), when=has_postal_code
        ),
        "postal district": clue(
            _normalize_text_column("country"), _postal_area(3), when=has_postal_code
        ),
        "neighbourhood": build_grid_feature(8),
        "region": build_grid_feature(1),
        "country": clue(_normalize_text_column("country")),
    }
    return predict(examples, features).toDF(
        "id", "split", "actual_state", "predicted_state"
    )


def predict_points(listings: DataFrame) -> DataFrame:
    """Predict each listing's coordinates as the median of the known points in its smallest area.

    Medians are computed on 3D unit vectors, not degrees, to handle cities on the antimeridian.
    """
    country = _normalize_text_column("country")
    state = _normalize_text_column("state")
    city = _normalize_text_column("city")
    has_city = city != ""
    has_postal_code = is_non_empty(F.trim("postal_code"))
    postal_key = clue(
        country, state, city, _postal_area(5), when=has_city & has_postal_code
    )
    # (area key, minimum known points), ordered from most to least specific.
    areas = [
        (postal_key, _MIN_TRUSTED_POINTS),
        (clue(country, state, city, when=has_city), 1),
        (clue(country, city, when=has_city), 1),
        (clue(country, _postal_area(5), when=has_postal_code), 1),
        (clue(state, city, when=has_city), 1),
        (clue(country, _postal_area(3), when=has_postal_code), _MIN_TRUSTED_POINTS),
        (clue(country, state), 1),
        (clue(country), 1),
        (clue(F.lit("world")), 1),
    ]
    area_members = materialize(
        deduplicate_and_drop_conflicts(listings)
        .withColumn("areas", F.array(*(area for area, _ in areas)))
        .select(
            "id",
            split(_has_valid_coordinates()),
            "latitude",
            "longitude",
            F.posexplode_outer("areas").alias("width", "area"),
        )
        .filter(F.col("area").isNotNull())
    )
    vector = unit_vector(F.col("latitude"), F.col("longitude"))

    def approx_median(axis: str) -> Column:
        # Average the two middle values when the number of points is even.
        middle = F.percentile_approx(vector[axis], [0.5, 0.5 + 1e-9], _MEDIAN_ACCURACY)
        return ((middle[0] + middle[1]) / 2).alias(axis)

    area_medians = (
        area_members.filter(is_train())
        .groupBy("area", "width")
        .agg(F.count("*").alias("points"), *map(approx_median, AXES))
        .filter(
            F.col("points")
            >= F.lit([min_points for _, min_points in areas])[F.col("width")]
        )
    )
    smallest_area = F.min(F.when(F.col("points").isNotNull(), F.struct("width", *AXES)))
    grouped = skew_safe_left_join(
        area_members, area_medians, ["area", "width"]
    ).groupBy("id", "split")
    x, y, z = (F.col("centre")[axis] for axis in AXES)
    latitude = F.round(vector_latitude(x, y, z), _DECIMALS)
    longitude = F.round(vector_longitude(x, y), _DECIMALS)
    # Offset (0, 0) slightly, since it would otherwise be treated as missing.
    latitude = F.when((latitude == 0) & (longitude == 0), 10.0**-_DECIMALS).otherwise(
        latitude
    )
    return grouped.agg(smallest_area.alias("centre")).select(
        "id",
        "split",
        latitude.alias("predicted_latitude"),
        longitude.alias("predicted_longitude"),
    )

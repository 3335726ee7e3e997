"""Evaluate the models against simple baselines on held-out ids."""

import numpy as np
import pandas as pd
import pytest

from taplake.models.delisting import predict_delisting_risk
from taplake.models.imputation import predict_points, predict_states, predict_types
from taplake.models.territories import assign_territories
from taplake.queries import models
from taplake.queries.sql_parts import POINTS, DEDUPLICATED_SNAPSHOTS
from tests.comparison import connect, collect_sorted_rows
from tests.made_up import day, make_dataframe, listing


@pytest.fixture(scope="module")
def listings(medium_tables):
    pdf = pd.read_parquet(f"{medium_tables}/silver_listings.parquet").drop_duplicates()
    pdf = pdf[pdf["id"] != ""].drop_duplicates("id", keep=False)
    return pdf.fillna({"country": "(null)", "state": "(null)"})


def join_inputs_and_split(predictions, inputs):
    joined = predictions.toPandas().merge(
        inputs, on="id", how="outer", validate="one_to_one"
    )
    assert len(joined) == len(inputs) and joined["split"].notna().all()
    is_held_out = joined["id"].str[-1].isin(["0", "1", "2"])
    assert (joined["split"] == "test").equals(
        is_held_out & (joined["split"] != "unlabelled")
    )
    return joined, joined[joined["split"] == "train"], joined[joined["split"] == "test"]


def aggregate_with_fallback(train, test, grouping_levels, column, agg_func):
    """Predict ``column`` for each test row by aggregating the matching training rows.

    Use the first grouping level with a match, falling back to the global aggregate.
    """
    predictions = pd.Series(agg_func(train[column]), test.index)
    for keys in reversed(grouping_levels):
        group_aggregates = train.groupby(keys)[column].agg(agg_func).rename("guess")
        matched = test.join(group_aggregates, on=keys)["guess"]
        predictions = matched.where(matched.notna(), predictions)
    return predictions


def commonest(labels):
    return labels.mode().min()


def to_unit_vectors(latitude, longitude):
    lat_rad = np.radians(np.asarray(latitude))
    lon_rad = np.radians(np.asarray(longitude))
    return np.stack(
        [
            np.cos(lat_rad) * np.cos(lon_rad),
            np.cos(lat_rad) * np.sin(lon_rad),
            np.sin(lat_rad),
        ],
        1,
    )


def test_type_classifier_accuracy_matches_last_word_baseline(
    spark, medium_tables, listings
):
    listings = listings.assign(word=listings["name"].str.lower().str.split(" ").str[-1])
    predictions, train, test = join_inputs_and_split(
        models.brewery_type_classifier(spark, medium_tables), listings
    )
    baseline = (
        aggregate_with_fallback(train, test, [["word"]], "actual_type", commonest)
        == test["actual_type"]
    )
    assert (
        test["predicted_type"] == test["actual_type"]
    ).mean() >= baseline.mean() - 0.03
    assert predictions["predicted_type"].isin(train["actual_type"]).all()


def test_state_imputation_accuracy_matches_city_lookup_baseline(
    spark, medium_tables, listings
):
    predictions, train, test = join_inputs_and_split(
        models.state_imputation(spark, medium_tables), listings
    )
    grouping_levels = [["country", "city"], ["country"]]
    baseline = (
        aggregate_with_fallback(train, test, grouping_levels, "actual_state", commonest)
        == test["actual_state"]
    )
    assert (
        test["predicted_state"] == test["actual_state"]
    ).mean() >= baseline.mean() - 0.02
    assert predictions["predicted_state"].isin(train["actual_state"]).all()


def test_coordinate_imputation_error_matches_city_median_baseline(
    spark, medium_tables, listings
):
    predictions, train, test = join_inputs_and_split(
        models.coordinate_imputation(spark, medium_tables), listings
    )

    def median_error(latitude, longitude):
        residuals = to_unit_vectors(latitude, longitude) - to_unit_vectors(
            test["latitude"], test["longitude"]
        )
        return np.median(np.linalg.norm(residuals, axis=1))

    grouping_levels = [["country", "state", "city"]]
    baseline = (
        aggregate_with_fallback(train, test, grouping_levels, c, pd.Series.median)
        for c in ("latitude", "longitude")
    )
    error = median_error(test["predicted_latitude"], test["predicted_longitude"])
    assert error <= 1.25 * median_error(*baseline)
    assert predictions["predicted_latitude"].between(-90, 90).all()
    assert predictions["predicted_longitude"].between(-180, 180).all()


def test_delisting_risk_auc_matches_per_type_rate_baseline(spark, medium_tables):
    first_snapshot = connect(medium_tables).sql(f"""
        SELECT id, coalesce(brewery_type, '(null)') AS type, id NOT IN (
            SELECT id FROM {DEDUPLICATED_SNAPSHOTS} QUALIFY snapshot_date = max(snapshot_date) OVER ()) AS gone
        FROM {DEDUPLICATED_SNAPSHOTS} QUALIFY snapshot_date = min(snapshot_date) OVER ()
    """)
    predictions, train, test = join_inputs_and_split(
        models.delisting_risk(spark, medium_tables), first_snapshot.df()
    )

    def roc_auc(scores):
        num_delisted = test["gone"].sum()
        return (scores.rank()[test["gone"]].mean() - (num_delisted + 1) / 2) / (
            len(test) - num_delisted
        )

    baseline = aggregate_with_fallback(train, test, [["type"]], "gone", pd.Series.mean)
    assert roc_auc(test["risk"]) >= roc_auc(baseline) - 0.03
    assert (
        predictions["delisted"].equals(predictions["gone"])
        and predictions["risk"].between(0, 1).all()
    )


def test_held_out_labels_do_not_leak_into_training(spark):
    held_out_labels = {
        "brewery_type": "bar",
        "state_province": "West",
        "latitude": 5.0,
        "longitude": 5.0,
    }
    train_labels = {"brewery_type": "Nano ", "state_province": "East", "latitude": -9.0}
    rows = [listing(f"x{n}", city="Here", **held_out_labels) for n in range(3)]
    held_out_df = make_dataframe(spark, "silver_listings", rows)
    rows += [
        listing("a", longitude=179.0, **train_labels),
        listing("b", longitude=-179.0, **train_labels),
    ]
    rows += [listing("torn", name="one"), listing("torn", name="two"), listing("")]
    listings = make_dataframe(spark, "silver_listings", rows)

    assert [row.predicted_type for row in predict_types(listings).collect()] == [
        "nano"
    ] * 5
    assert [row.predicted_state for row in predict_states(listings).collect()] == [
        "East"
    ] * 5
    for row in predict_points(listings).collect():
        assert (row[2], abs(row[3])) == pytest.approx((-9, 180), abs=0.01)
    assert {row.predicted_type for row in predict_types(held_out_df).collect()} == {
        None
    }
    assert {row[2:] for row in predict_points(held_out_df).collect()} == {(None, None)}


def test_delisting_risk_equals_base_rate_without_delistings(spark):
    rows = [
        {"row_no": n, "snapshot_date": day(1), "id": id}
        for n, id in enumerate(["a", "0", ""])
    ]
    risks = predict_delisting_risk(make_dataframe(spark, "listing_snapshots", rows))
    assert collect_sorted_rows(risks) == [
        ("0", "test", False, 0.0),
        ("a", "train", False, 0.0),
    ]


def test_delisting_risk_handles_high_cardinality_brewery_type(spark):
    initial_listings = [
        {"id": f"{n}a", "brewery_type": f"type {n}"} for n in range(5000)
    ]
    observations = [(day(1), row) for row in initial_listings] + [
        (day(2), row) for row in initial_listings[::2]
    ]
    rows = [
        {"row_no": n, "snapshot_date": date, **row}
        for n, (date, row) in enumerate(observations)
    ]
    risks = predict_delisting_risk(
        make_dataframe(spark, "listing_snapshots", rows)
    ).toPandas()
    assert (risks["split"] == "train").all()
    # Predictions are uncertain only when types with opposite labels have a hash collision.
    assert (abs(risks["risk"] - risks["delisted"]) < 0.3).mean() > 0.98


def assert_good_territories(assignments, points):
    joined = assignments.toPandas().merge(points, on="id", validate="one_to_one")
    num_distinct_points = len(points.drop_duplicates(["latitude", "longitude"]))
    assert len(joined) == len(points)
    assert sorted(joined["territory"].unique()) == list(
        range(min(20, num_distinct_points))
    )

    vectors = to_unit_vectors(joined["latitude"], joined["longitude"])
    assigned_centroids = to_unit_vectors(
        joined["centre_latitude"], joined["centre_longitude"]
    )

    def min_squared_distances(centroids):
        return ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2).min(axis=1)

    squared_distances = ((vectors - assigned_centroids) ** 2).sum(axis=1)
    assert (
        squared_distances
        <= min_squared_distances(np.unique(assigned_centroids, axis=0))
    ).all()
    inertia = squared_distances.sum()
    means = (
        pd.DataFrame(vectors).groupby(joined["territory"]).transform("mean").to_numpy()
    )
    optimal_centroids = means / np.linalg.norm(means, axis=1, keepdims=True)
    assert ((vectors - optimal_centroids) ** 2).sum() >= 0.99 * inertia - 1e-20
    cell_counts = (
        (joined[["latitude", "longitude"]] // 10)
        .groupby(["latitude", "longitude"])
        .size()
    )
    cell_centres = (
        np.array(
            list(cell_counts.sort_values(ascending=False, kind="stable").index[:20])
        )
        * 10
        + 5
    )
    assert inertia <= min_squared_distances(to_unit_vectors(*cell_centres.T)).sum()


def test_territories_converge_and_outperform_grid_baseline(spark, medium_tables):
    points = connect(medium_tables).sql(f"FROM {POINTS}").df()
    assert_good_territories(models.map_territories(spark, medium_tables), points)


@pytest.mark.parametrize(
    ("sites", "degrees"), [(3, 0.01), (60, 0.01), (20, 2.0), (400, 2.0)]
)
def test_territory_clustering_at_city_and_country_scale(spark, sites, degrees):
    coordinates = np.random.default_rng(1).normal(40.5, degrees, (sites, 2))
    points = pd.DataFrame(
        np.vstack([coordinates, coordinates[:2]]), columns=["latitude", "longitude"]
    )
    points["id"] = points.index.astype(str)
    assert_good_territories(assign_territories(spark.createDataFrame(points)), points)

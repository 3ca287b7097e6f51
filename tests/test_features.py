"""Tests for correlation pruning and feature vector encoding."""

import pytest
from pyspark.ml.functions import vector_to_array

from lapsewatch.models import encoding, learners, selection
from lapsewatch.models.encoding import FeatureLayout
from lapsewatch.models.formula import ALL_FEATURES_FORMULA, FormulaModel
from lapsewatch.plans import features
from lapsewatch.sources.tables import create_local_dataframe
from tests.support import rows


@pytest.fixture
def correlated(spark):
    """Return features where b correlates with a, c only with b, d is -a, and e is constant."""
    values = [
        (1, 2, 1, -1, 0.1),
        (1, 0, -1, -1, 0.1),
        (-1, 0, 1, 1, 0.1),
        (-1, -2, -1, 1, 0.1),
    ]
    return create_local_dataframe(spark, values, "a int, b int, c int, d int, e double")


def make_customers(spark, *regions):
    values = [(key, key % 2, key * 1.5, region) for key, region in enumerate(regions)]
    return create_local_dataframe(
        spark, values, "customer_id int, churned int, spent double, region string"
    )


def vectors(encoded_df):
    return [
        row[1]
        for row in rows(encoded_df.select("customer_id", vector_to_array("features")))
    ]


def test_prunes_features_correlated_with_already_dropped_features(correlated):
    screenings = selection.screen_features(correlated, correlated.columns)
    assert [screening.dropped_by for screening in screenings] == [
        None,
        "a",
        "b",
        None,
        None,
    ]
    assert screenings[2].r == pytest.approx(0.5**0.5)


def test_absolute_mode_prunes_negatively_correlated_features(correlated):
    screenings = selection.screen_features(
        correlated, correlated.columns, absolute=True
    )
    assert selection.prune_features(correlated, screenings).columns == ["a", "e"]


def test_pruning_ignores_non_feature_columns(correlated):
    screenings = selection.screen_features(correlated, ["b", "c"])
    assert selection.prune_features(correlated, screenings).columns == [
        "a",
        "b",
        "d",
        "e",
    ]


def test_correlations_are_null_for_single_row(correlated):
    assert {
        r for *_, r in rows(selection.correlation_pairs(correlated.limit(1), "abc"))
    } == {None}


def test_last_null_and_unseen_categories_encode_as_zeros(spark):
    layout = FeatureLayout.learn(
        make_customers(spark, "", "", "9", "10", None), ["spent"], ["region"]
    )
    assert [slot.name for slot in layout.slots] == ["spent", "region=", "region=10"]
    assert FeatureLayout.from_json(layout.to_json()) == layout
    assert vectors(
        layout.encode(make_customers(spark, "", "10", "9", None, "new"))
    ) == [
        [0.0, 1, 0],
        [1.5, 0, 1],
        [3.0, 0, 0],
        [4.5, 0, 0],
        [6.0, 0, 0],
    ]


def test_constant_categorical_column_has_no_slot(spark):
    train_df = make_customers(spark, "north", "north")
    assert vectors(
        FeatureLayout.learn(train_df, ["spent"], ["region"]).encode(train_df)
    ) == [[0], [1.5]]


def test_fit_raises_when_max_categories_is_exceeded(spark):
    train_df = make_customers(spark, "a", "b", "c")
    with pytest.raises(ValueError, match="group them"):
        FeatureLayout.learn(train_df, ["spent"], ["region"], max_categories=2)
    with pytest.raises(ValueError, match="group them"):
        FormulaModel.fit(
            train_df, ALL_FEATURES_FORMULA, learners.forest(1), max_categories=2
        )


def test_dummy_slots_have_no_cardinality_limit(spark):
    streets_df = spark.range(encoding.MAX_CATEGORIES + 2).selectExpr(
        "lpad(id, 6, '0') AS street"
    )
    encoded_df = encoding.with_dummy_slots(streets_df, streets_df, ["street"])
    last_index = encoding.MAX_CATEGORIES + 1
    mismatched_df = encoded_df.where("street_slot IS DISTINCT FROM int(street)")
    assert rows(mismatched_df) == [(str(last_index), None, last_index)]


def test_formula_model_encodes_named_slots(spark):
    train_df = make_customers(spark, "north", "north", "north", "south", "south", "")
    model = FormulaModel.fit(train_df, ALL_FEATURES_FORMULA, learners.forest(1))
    encoded_df = model.encode(make_customers(spark, "south", "west", "", " ", None))
    assert encoding.slot_names(encoded_df) == [
        "spent",
        "region_north",
        "region_south",
        "region_ ",
    ]
    assert vectors(encoded_df) == [
        [0.0, 0, 1, 0],
        [1.5, 0, 0, 0],
        [3.0, 0, 0, 1],
        [4.5, 0, 0, 0],
        [6.0, 0, 0, 0],
    ]

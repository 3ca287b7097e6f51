"""Test model components on synthetic customers with a known churn signal."""

import random

import numpy as np
import pytest

from lapsewatch.models import explanations, learners, metrics
from lapsewatch.models.baseline import fit_logistic_coefficients
from lapsewatch.models.churn_model import ChurnModel
from lapsewatch.models.elimination import eliminate_features
from lapsewatch.models.encoding import FeatureLayout
from lapsewatch.models.segments import segment_customers
from lapsewatch.sources.storage import materialize
from lapsewatch.sources.tables import create_local_dataframe
from tests.support import pairwise_auc, rows

LAYOUT = FeatureLayout(["idle", "noise", "constant"], {"region": ["north", "south"]})


@pytest.fixture(scope="module")
def planted(spark):
    rng = random.Random(1)
    customers = []
    for customer_id in range(800):
        idle = rng.randrange(10)
        region = rng.choice(["north", "south", "west", None])
        churned = idle + 3 * (region == "north") + rng.gauss(0, 1.5) > 5
        customers.append((customer_id, int(churned), idle, rng.random(), 4, region))
    schema = "customer_id bigint, churned int, idle int, noise double, constant int, region string"
    return materialize(
        create_local_dataframe(spark, customers, schema).repartition(2, "customer_id")
    )


@pytest.fixture(scope="module")
def model(planted):
    return ChurnModel.fit(planted, LAYOUT, learners.forest(num_trees=12))


def test_evaluate_model_distinguishes_roc_auc_hard_label_auc_and_accuracy(spark):
    values = [(0.9, 1, 1), (0.6, 1, 0), (0.4, 0, 1), (0.4, 0, 0), (0.1, 0, 0)]
    scored_df = create_local_dataframe(
        spark, values, "probability double, prediction int, churned int"
    )
    evaluation = metrics.evaluate_model(scored_df).first()
    assert (evaluation.churners, evaluation.stayers, evaluation.false_positives) == (
        2,
        3,
        1,
    )
    assert (
        evaluation.roc_auc,
        evaluation.hard_label_auc,
        evaluation.accuracy,
    ) == pytest.approx((0.75, 7 / 12, 0.6))


def test_forest_ranks_informative_features_highest(spark, model):
    importances = rows(model.importances(spark))
    assert [name for _, _, name, _ in importances[:2]] == ["idle", "region=north"]
    assert sum(importance for *_, importance in importances) == pytest.approx(1)
    assert importances[-1][2:] == ("constant", 0)


@pytest.mark.parametrize(
    "learner", [learners.boosted_trees, learners.logistic, learners.forest]
)
def test_save_load_round_trip_preserves_scores(spark, planted, tmp_path, learner):
    fitted_model = ChurnModel.fit(planted, LAYOUT, learner())
    assert not ChurnModel.is_saved(spark, str(tmp_path))
    fitted_model.save(spark, str(tmp_path))
    assert rows(ChurnModel.load(spark, str(tmp_path)).score(planted)) == rows(
        fitted_model.score(planted)
    )


def test_forest_is_independent_of_partitioning_and_row_order(planted, model):
    shuffled_df = planted.repartition(7).sortWithinPartitions("noise")
    refitted_model = ChurnModel.fit(shuffled_df, LAYOUT, learners.forest(num_trees=12))
    assert rows(refitted_model.score(planted)) == rows(model.score(planted))


def test_base_rate_and_contributions_sum_to_probability(planted, model):
    result_pdf = explanations.contributions(model, planted).toPandas()
    by_feature = dict(
        zip(LAYOUT.features, np.stack(result_pdf.contributions).T, strict=True)
    )
    np.testing.assert_allclose(
        result_pdf.base_rate + sum(by_feature.values()), result_pdf.probability
    )
    assert not by_feature["constant"].any()
    assert (
        by_feature["idle"][result_pdf.idle == 9].min()
        > 0
        > by_feature["idle"][result_pdf.idle == 0].max()
    )
    assert by_feature["region"][result_pdf.region == "north"].mean() > 0


def test_permutation_importance_identifies_informative_features(
    scattered, planted, model
):
    importance_df = explanations.permutation_importance(model, planted)
    auc_drops = dict(rows(importance_df.select("feature", "auc_drop")))
    scored_pdf = model.score(planted).toPandas()
    base_auc = pairwise_auc(scored_pdf.probability, scored_pdf.churned)
    assert importance_df.first().base_auc == pytest.approx(base_auc)
    assert auc_drops["idle"] > 0.2 > auc_drops["region"] > abs(auc_drops["noise"])
    assert auc_drops["constant"] == 0


def test_elimination_retains_informative_features(planted):
    trials = eliminate_features(planted, LAYOUT, learners.forest(20))
    assert [(len(trial.importances), trial.quality_held) for trial in trials] == [
        (4, True),
        (2, True),
        (1, False),
    ]
    assert list(trials[1].importances) == ["idle", "region"]


def test_logistic_coefficients_are_empty_for_single_class(planted):
    assert fit_logistic_coefficients(planted.where("churned = 1"), ["idle"]).isEmpty()


@pytest.mark.parametrize("customers", [0, 1, 6])
def test_fewer_distinct_customers_than_segments(spark, customers):
    features_df = spark.range(customers).selectExpr("id % 2 AS orders", "3 AS constant")
    segmented_df = segment_customers(features_df, features_df.columns)
    assert segmented_df.count() == customers
    assert segmented_df.select("segment").distinct().count() == min(customers, 2)

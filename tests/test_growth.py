"""The data held by a task, the cache or a broadcast must stay bounded as the tables grow."""

import re
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F
from lapsewatch.defaults import TRAIN_DATE, VALIDATION_DATE
from lapsewatch.models import explanations, learners, selection, tree_paths
from lapsewatch.models.churn_model import ChurnModel
from lapsewatch.models.encoding import FeatureLayout
from lapsewatch.operators import backfill, profiles, revisions, snapshots
from lapsewatch.operators.cleaning import (
    CustomerTables,
    clean_customer_tables,
    clean_subscriptions,
)
from lapsewatch.session import temporary_settings
from tests.support import physical_plan, make_raw_table, rows

LAYOUT = FeatureLayout(["idle", "spent"], {"region": [str(code) for code in range(8)]})


@pytest.fixture
def customers(spark):
    """600 synthetic customers whose churn label depends on idle time and region."""
    return spark.range(600).selectExpr(
        "id AS customer_id",
        "id % 11 AS idle",
        "sin(id) AS spent",
        "nullif(string(id % 10), '9') AS region",
        "int(id % 11 + 5 * int(id % 10 = 2) + 3 * cos(id) > 6) AS churned",
    )


@pytest.mark.parametrize(
    "layout", [LAYOUT, FeatureLayout(["idle", "spent"], {"region": ["2"]})]
)
def test_batched_variant_scoring_matches_individual_scoring(customers, layout):
    model = ChurnModel.fit(customers, layout, learners.forest(num_trees=20))
    donors_df = customers.selectExpr(
        "(customer_id + 17) % 600 AS customer_id", *layout.features
    )
    pairs_df = customers.alias("own").join(donors_df.alias("donor"), "customer_id")
    scored_df = explanations._score_variants(model, pairs_df).select(
        "variant", "churned", "probability"
    )
    expected = []
    for variant, permuted_feature in enumerate([*layout.features, None]):
        columns = [
            f"{'donor' if name == permuted_feature else 'own'}.{name}"
            for name in layout.features
        ]
        variant_df = model.score(pairs_df.select("churned", *columns)).select(
            "churned", "probability"
        )
        expected += [(variant, *row) for row in rows(variant_df)]
    assert "UDF" not in physical_plan(scored_df).split("Generate")[0]
    assert rows(scored_df) == expected


def test_snapshot_history_scales_partitions_and_avoids_per_day_aggregation(
    spark, monkeypatch
):
    base_record = {
        "start_date": date(2018, 1, 1),
        "end_date": date(2018, 9, 1),
        "total_price": "2",
    }
    records = [
        base_record | {"subscription_id": key, "customer_id": key % 2}
        for key in range(300)
    ]
    subscriptions_df = clean_subscriptions(
        make_raw_table(spark, "subscriptions", *records)
    )
    monkeypatch.setattr(backfill, "HISTORY_ROWS_PER_TASK", 4)
    as_of_dates = [TRAIN_DATE, VALIDATION_DATE]
    history_df = backfill.snapshot_history(
        subscriptions_df, make_raw_table(spark, "complaints"), as_of_dates
    )
    assert "Aggregate" not in physical_plan(history_df).split("Generate")[0]
    assert history_df.rdd.getNumPartitions() >= 150
    assert rows(history_df) == [
        (as_of, key, 150, 0, 300, date(2018, 9, 1), 0, 0, churned)
        for churned, as_of in enumerate(as_of_dates)
        for key in range(2)
    ]


def test_versions_are_exploded_by_date_after_shuffle(spark):
    current_records = [{"subscription_id": 1, "payment_status": "now"}] * 2
    revision_rows = [
        (5, 1, datetime(2018, 1, 2), "first"),
        (6, 1, datetime(2018, 1, 2), "tied"),
    ]
    revision_rows += [
        (7, 1, datetime(2018, 1, 3, 23), "second"),
        (8, 2, datetime(2018, 1, 2), "gone"),
    ]
    columns = ("revision_id", "subscription_id", "replaced_at", "payment_status")
    revision_records = [
        dict(zip(columns, values, strict=True)) for values in revision_rows * 2
    ]
    versions_df = revisions.get_versions_as_of(
        make_raw_table(spark, "subscriptions", *current_records),
        make_raw_table(spark, "subscription_revisions", *revision_records),
        [date(2018, 1, day) for day in (1, 2, 3)],
    )
    assert "Generate" not in physical_plan(versions_df).split("Exchange", 1)[1]
    assert rows(versions_df.selectExpr("day(as_of)", "payment_status")) == [
        (1, "first"),
        (1, "gone"),
        (2, "second"),
        (3, "now"),
    ]


def test_training_partition_size_is_bounded(spark):
    repartitioned_df = learners.repartition_deterministically(
        spark.range(600_000).toDF("customer_id")
    )
    sizes_df = (
        repartitioned_df.selectExpr("spark_partition_id() AS part")
        .groupBy("part")
        .count()
    )
    assert max(size for _, size in rows(sizes_df)) < 105_000


def test_repartition_by_customer_splits_skewed_key(spark):
    facts_df = spark.range(0, 400_000, 1, 8).selectExpr(
        "id", "id % 2 * id AS customer_id"
    )
    repartitioned_df = snapshots.repartition_by_customer(
        CustomerTables(facts_df, facts_df, facts_df)
    ).subscriptions
    partition_ids_df = repartitioned_df.selectExpr("*", "spark_partition_id() AS task")
    with temporary_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k"}
    ):
        result_pdf = partition_ids_df.toPandas()
    assert len(result_pdf) == 400_000
    assert result_pdf[result_pdf.customer_id == 0].task.value_counts().max() <= 50_000


def test_amount_sums_are_exact_without_wide_decimals(spark):
    max_amount = "9999999999999999.99"
    amounts = [
        [max_amount] * 20,
        [f"-{max_amount}", "0.01"],
        ["999999.99", "1e6", "-1000000.01", None],
    ]
    amounts += [["-999999.99", "-1e6", "999999", "-0.05"], ["0.1", "0.2"], [None, "NA"]]
    records = [
        {"customer_id": customer_id, "total_price": amount, "meal_price": amount}
        for customer_id, customer_amounts in enumerate(amounts)
        for amount in customer_amounts
    ]
    cleaned_df = clean_subscriptions(make_raw_table(spark, "subscriptions", *records))
    profile_df = profiles.build_subscription_profile(
        cleaned_df, "price_total", "meal_price_mean"
    )
    expected_df = cleaned_df.groupBy("customer_id").agg(
        F.expr("sum(total_price) AS price_total"),
        F.expr(
            "try_divide(double(sum(meal_price)), count(meal_price)) AS meal_price_mean"
        ),
    )
    assert "sum(total_price" not in physical_plan(profile_df)
    assert (profile_df.dtypes, rows(profile_df)) == (
        expected_df.dtypes,
        rows(expected_df),
    )


@pytest.mark.parametrize(("trees", "depth"), [(40, 3), (3, 0), (2, 15)])
def test_forest_batch_scoring_matches_row_scoring(spark, customers, trees, depth):
    noisy_df = customers.withColumn("churned", F.expr("pmod(hash(customer_id), 2)"))
    noisy_df = noisy_df.withColumn("spent", F.expr("if(idle = 0, 0, customer_id / 7)"))
    model = ChurnModel.fit(noisy_df, LAYOUT, learners.forest(trees, depth))
    expected_df = learners.with_prediction(
        learners.with_probability(model.classifier, LAYOUT.encode(noisy_df))
    )
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "32"}
    ):
        scored_df = model.score(noisy_df)
        assert physical_plan(scored_df).count("ArrowEvalPython") == 1
        assert scored_df.dtypes == expected_df.drop("features").dtypes
        assert rows(scored_df) == rows(expected_df.drop("features"))


def test_categorical_and_large_forests_fall_back_to_row_scoring(customers, monkeypatch):
    indexed_df = customers.withColumn("idle", F.expr("double(idle % 7)"))
    nominal_df = indexed_df.withMetadata(
        "idle", {"ml_attr": {"type": "nominal", "num_vals": 7}}
    )
    categorical_scores_df = ChurnModel.fit(
        nominal_df, LAYOUT, learners.forest(10)
    ).score(nominal_df)
    monkeypatch.setattr(tree_paths, "_BATCH_NODES", 10)
    large_forest_scores_df = ChurnModel.fit(
        customers, LAYOUT, learners.forest(10)
    ).score(customers)
    for scored_df in (categorical_scores_df, large_forest_scores_df):
        assert "Python" not in physical_plan(scored_df)
        assert scored_df.where("probability BETWEEN 0 AND 1").count() == 600


def test_correlation_matrix_is_single_pass_and_numerically_stable(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    # The first row is the outlier, and the last partitions are empty.
    ids_df = spark.range(0, 4_000, 1, 8).where("id < 3000")
    df = ids_df.selectExpr(
        "id", "if(id = 0, 1e9, id % 7) AS odd", "1e12 + id % 900 AS far"
    )
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "64"}
    ):
        correlations = selection.correlation_matrix(
            df.mapInArrow(count_rows, df.schema), df.columns
        )
    assert 3_000 <= rows_read.value < 6_000
    assert correlations == pytest.approx(np.corrcoef(df.toPandas().T), abs=1e-12)

"""Test skew-handling operators and the physical plans of the main queries."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lapsewatch.defaults import SPLITS, TRAIN_DATE
from lapsewatch.models.churn_model import Experiment
from lapsewatch.operators import events, joins, ordering, profiles, snapshots
from lapsewatch.operators.cleaning import CustomerTables, clean_customer_tables
from lapsewatch.sources.tables import read_tables, create_local_dataframe
from tests.support import assert_same_rows, physical_plan

pytestmark = pytest.mark.usefixtures("scattered")


@pytest.fixture
def skewed(spark):
    """3,000 fact rows, about half with key 0 and a quarter with a null key."""
    rng = random.Random(1)
    facts = [
        (n, rng.choice([0, 0, None, rng.randrange(500)]), n % 7) for n in range(3_000)
    ]
    return create_local_dataframe(
        spark, facts, "id int, key int, value int"
    ).repartition(8, "id")


@pytest.fixture
def tables(spark, sample_dir):
    return clean_customer_tables(read_tables(spark, sample_dir, CustomerTables._fields))


def max_partition_rows(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_size_aware_join_matches_standard_join_above_broadcast_threshold(
    spark, skewed, how
):
    lookup_df = spark.range(0, 500, 2).selectExpr("int(id) AS key", "id * 3 AS found")
    joined_df = joins.size_aware_join(skewed, lookup_df, "key", how, broadcast_rows=10)
    assert "Broadcast" not in physical_plan(joined_df)
    assert_same_rows(joined_df, skewed.join(lookup_df, "key", how))


def test_salting_spreads_hot_and_null_keys(spark, skewed):
    lookup_df = spark.range(500).selectExpr("int(id) AS key", "id * 3 AS found")
    assert max_partition_rows(skewed.join(lookup_df, "key", "left")) > 1_400
    assert (
        max_partition_rows(joins.salted_join(skewed, lookup_df, "key", "left")) < 1_000
    )


def test_slicing_splits_hot_key_across_partitions(skewed):
    assert max_partition_rows(ordering.with_slice_ids(skewed, ["key"], ["id"])) < 600


@pytest.mark.parametrize("by", [["key"], []])
def test_sliced_windows_match_standard_windows(skewed, by):
    value_col, id_col = F.col("value"), F.col("id")
    window = Window.partitionBy(*by).orderBy(id_col)
    expr_pairs = {
        "so_far": (ordering.running_sum(value_col), F.sum(value_col).over(window)),
        "total": (
            ordering.group_sum(value_col),
            F.sum(value_col).over(Window.partitionBy(*by)),
        ),
        "next_id": (ordering.next_value(id_col), F.lead(id_col).over(window)),
    }
    assert_same_rows(
        ordering.apply_sliced_window(
            skewed, by, ["id"], {name: pair[0] for name, pair in expr_pairs.items()}
        ),
        skewed.withColumns({name: pair[1] for name, pair in expr_pairs.items()}),
    )


@pytest.mark.parametrize("k", [3, 1_200])
def test_top_k_for_small_and_large_k(skewed, k):
    order_by = [F.desc("value"), "id"]
    row_number = F.row_number().over(Window.partitionBy("key").orderBy(*order_by))
    expected_df = skewed.withColumn("place", row_number).where(F.col("place") <= k)
    assert_same_rows(ordering.top_k(skewed, "place", order_by, k, ["key"]), expected_df)


def test_complaint_profile_uses_pruned_scan_and_single_shuffle(tables):
    plan = physical_plan(
        profiles.build_complaint_profile(tables.complaints, TRAIN_DATE)
    )
    assert plan.count("Exchange") == 1
    assert "LessThan(complaint_date,2018-02-03T00:00)" in plan
    assert "feedback_desc" not in plan


@pytest.mark.parametrize("splits", [{"train": TRAIN_DATE}, SPLITS])
def test_snapshots_scan_and_shuffle_each_fact_table_once(tables, splits):
    plan = physical_plan(snapshots.out_of_time_split(tables, splits))
    assert (plan.count("subscriptions.parquet"), plan.count("complaints.parquet")) == (
        1,
        1,
    )
    assert plan.count("Exchange") == plan.count("FileScan")
    assert "Python" not in plan


def test_reading_split_prunes_partitions_and_columns(tables):
    plan = physical_plan(Experiment(tables).train.select("tenure_days"))
    assert "= train)]" in plan.split("PartitionFilters")[1]
    assert "ReadSchema: struct<tenure_days:int>" in plan


def test_rolling_counts_aggregate_by_timestamp_before_window(tables):
    plan = physical_plan(events.compute_rolling_counts(tables.complaints))
    assert (
        "complaint_id"
        not in plan[plan.index("Window") : plan.index("functions=[count(1)]")]
    )

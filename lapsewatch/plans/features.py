"""Jobs for feature analysis, selection and encoding."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.defaults import CUSTOMER_ID_COL, LABEL_COL, TRAIN_DATE, VALIDATION_DATE
from lapsewatch.models import drift, encoding, learners, selection
from lapsewatch.models.elimination import eliminate_features
from lapsewatch.models.encoding import FEATURES_COL, FeatureLayout
from lapsewatch.operators import profiles, sketches
from lapsewatch.operators.cleaning import CustomerTables
from lapsewatch.operators.snapshots import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    SPLIT_COLUMN,
    get_split_members,
)
from lapsewatch.plans import _inputs
from lapsewatch.sources.storage import materialize, new_scratch_path, write_table
from lapsewatch.sources.tables import read_tables, create_local_dataframe


def feature_correlations(
    spark: SparkSession, data_dir: str, train_day: date = TRAIN_DATE
) -> DataFrame:
    """Compute pairwise Pearson correlations of the numeric training features and the label."""
    train = _inputs.build_experiment(spark, data_dir, train=train_day).train
    return selection.correlation_pairs(train, [*NUMERIC_FEATURES, LABEL_COL])


def prune_correlated_features(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    train_day: date = TRAIN_DATE,
    threshold: float = selection.CORRELATION_THRESHOLD,
    absolute: bool = False,
) -> DataFrame:
    """Report features correlated with an earlier one and write the training table without them."""
    train = _inputs.build_experiment(spark, data_dir, train=train_day).train
    screening_results = selection.screen_features(
        train, NUMERIC_FEATURES, threshold, absolute
    )
    pruned = selection.prune_features(
        train.drop(*profiles.DATE_FEATURES), screening_results
    )
    write_table(pruned, output or new_scratch_path(spark, "pruned-snapshot"))
    return create_local_dataframe(spark, screening_results, selection.SCREENING_SCHEMA)


def eliminate_features_stepwise(
    spark: SparkSession,
    data_dir: str,
    train_day: date = TRAIN_DATE,
    tolerance: float = 0.005,
    num_trees: int = 50,
) -> DataFrame:
    """Repeatedly halve the feature set by random forest importance while AUC stays within tolerance.

    Returns one row per step and feature. ``selected`` marks the smallest feature set whose
    held-out AUC is within ``tolerance``.
    """
    train = _inputs.build_experiment(spark, data_dir, train=train_day).train
    layout = FeatureLayout(
        NUMERIC_FEATURES, encoding.fit_dummy_categories(train, CATEGORICAL_FEATURES)
    )
    trials = eliminate_features(
        train, layout, learners.forest(num_trees), tolerance=tolerance
    )
    selected = [trial for trial in trials if trial.quality_held][-1]
    rows = [
        (
            step,
            len(trial.importances),
            trial.mean_auc,
            trial.quality_held,
            trial is selected,
            *entry,
        )
        for step, trial in enumerate(trials, start=1)
        for entry in trial.importances.items()
    ]
    schema = """step_no int, feature_count int, mean_auc double, quality_held boolean,
                selected boolean, feature string, importance double"""
    return create_local_dataframe(spark, rows, schema)


def category_indexes(
    spark: SparkSession, data_dir: str, train_day: date = TRAIN_DATE
) -> DataFrame:
    """Index regions and streets by their frequency among training customers."""
    members = _load_split_members(spark, data_dir, train=train_day)
    return encoding.index_categories(members, CATEGORICAL_FEATURES)


def one_hot_categories(
    spark: SparkSession,
    data_dir: str,
    train_day: date = TRAIN_DATE,
    validation_day: date = VALIDATION_DATE,
) -> DataFrame:
    """Fit region and street one-hot encodings on the training split and apply them to both splits."""
    members = materialize(
        _load_split_members(spark, data_dir, train=train_day, validation=validation_day)
    )
    train = members.where(f"{SPLIT_COLUMN} = 'train'")
    return encoding.with_dummy_slots(members, train, CATEGORICAL_FEATURES).selectExpr(
        SPLIT_COLUMN,
        CUSTOMER_ID_COL,
        "region_slot",
        "region_width",
        "street_id_slot AS street_slot",
        "street_id_width AS street_width",
    )


def feature_slots(
    spark: SparkSession, data_dir: str, train_day: date = TRAIN_DATE
) -> DataFrame:
    """Return the index, name and kind of each slot in the feature vector."""
    return _build_slot_table(
        spark, _inputs.build_experiment(spark, data_dir, train=train_day).layout
    )


def feature_vectors(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    train_day: date = TRAIN_DATE,
    validation_day: date = VALIDATION_DATE,
) -> DataFrame:
    """Write both snapshots as labelled vectors with a shared layout and return the non-zero slots."""
    experiment = _inputs.build_experiment(
        spark, data_dir, train=train_day, validation=validation_day
    )
    layout = experiment.layout
    vectors = layout.encode(experiment.splits).select(
        SPLIT_COLUMN, CUSTOMER_ID_COL, FEATURES_COL, LABEL_COL
    )
    stored_vectors = write_table(vectors, output or new_scratch_path(spark, "vectors"))
    return (
        encoding.nonzero_slots(stored_vectors)
        .join(F.broadcast(_build_slot_table(spark, layout)), "slot")
        .select(
            SPLIT_COLUMN, CUSTOMER_ID_COL, "slot", "slot_name", "slot_value", LABEL_COL
        )
    )


def feature_drift(
    spark: SparkSession,
    data_dir: str,
    train_day: date = TRAIN_DATE,
    validation_day: date = VALIDATION_DATE,
) -> DataFrame:
    """Measure drift in each numeric column between the training and validation snapshots."""
    experiment = _inputs.build_experiment(
        spark, data_dir, train=train_day, validation=validation_day
    )
    return drift.feature_drift(experiment.splits, [*NUMERIC_FEATURES, LABEL_COL])


def approx_feature_bins(
    spark: SparkSession, data_dir: str, train_day: date = TRAIN_DATE, bins: int = 32
) -> DataFrame:
    """Compute approximate equal-frequency bin boundaries for the main training features."""
    features = ("meals_regular_total", "price_total", "meal_price_mean", "tenure_days")
    subscriptions = _inputs.subscriptions(spark, data_dir)
    profile = profiles.build_subscription_profile(
        subscriptions, *features, as_of=train_day
    )
    cut_points = sketches.compute_quantile_cuts(profile.fillna(0), features, bins)
    return cut_points.withColumnRenamed("row_count", "customer_count")


def _load_split_members(
    spark: SparkSession, data_dir: str, **split_dates: date
) -> DataFrame:
    tables = CustomerTables(**read_tables(spark, data_dir, CustomerTables._fields))
    return get_split_members(tables, split_dates)


def _build_slot_table(spark: SparkSession, layout: FeatureLayout) -> DataFrame:
    """Return one row per slot. Fitting the layout ensures this is small enough to broadcast."""
    rows = [(index, slot.name, slot.kind) for index, slot in enumerate(layout.slots)]
    return create_local_dataframe(
        spark, rows, "slot int, slot_name string, kind string"
    )

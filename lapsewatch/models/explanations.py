"""Global feature importance and per-customer explanations for churn models."""

import random

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.concurrency import spread
from lapsewatch.defaults import CUSTOMER_ID_COL, LABEL_COL, PROBABILITY_COL, SEED
from lapsewatch.models import learners, tree_paths
from lapsewatch.models.churn_model import ChurnModel
from lapsewatch.models.encoding import FEATURES_COL
from lapsewatch.models.metrics import roc_auc
from lapsewatch.operators.ordering import with_row_numbers
from lapsewatch.sources.storage import materialize
from lapsewatch.sources.tables import create_local_dataframe


def permutation_importance(
    model: ChurnModel, labelled_df: DataFrame, seed: int = SEED
) -> DataFrame:
    """Return the model's ROC AUC before and after permuting each feature across customers.

    Customers are ordered randomly, and each takes its values from a donor row at a random cyclic
    offset. This permutes the whole table with one join, and all permuted variants are scored in a
    single pass.
    """
    features = model.layout.features
    input_df = labelled_df.select(CUSTOMER_ID_COL, LABEL_COL, *features)
    random_order = [F.xxhash64(F.lit(seed), CUSTOMER_ID_COL), CUSTOMER_ID_COL]
    shuffled = materialize(with_row_numbers(input_df, "place", random_order))
    num_customers = max(shuffled.count(), 1)
    offset = random.Random(seed).randint(1, max(num_customers - 1, 1))
    # The donor side contains every customer, so never broadcast it, whatever its size estimate.
    shifted_position = (F.col("place") - 1 + offset) % num_customers + 1
    donors = shuffled.withColumn("place", shifted_position).hint("merge")
    pairs = spread(shuffled, "place").alias("own").join(donors.alias("donor"), "place")
    baseline_variant = len(features)
    auc_rows = roc_auc(_score_variants(model, pairs), by=["variant"]).collect()
    aucs = {row.variant: row.roc_auc for row in auc_rows}
    results = [
        (name, aucs.get(baseline_variant), aucs.get(i))
        for i, name in enumerate(features)
    ]
    schema = "feature string, base_auc double, shuffled_auc double"
    importance_df = create_local_dataframe(labelled_df.sparkSession, results, schema)
    return importance_df.withColumn("auc_drop", F.expr("base_auc - shuffled_auc"))


def contributions(model: ChurnModel, df: DataFrame) -> DataFrame:
    """Add a forest's ``probability``, decomposed into ``base_rate`` and ``contributions``.

    The array follows the layout's feature order, with each categorical feature's dummies summed. A
    feature's contribution is the change in churn rate at its splits along the row's decision paths,
    averaged over the trees. The base rate and contributions sum to the probability.
    """
    features = model.layout.features
    slots = model.layout.slots
    num_trees = model.classifier.getNumTrees
    steps = [
        step._replace(change=step.change / num_trees)
        for step in tree_paths.read_path_steps(df.sparkSession, model.classifier)
    ]

    def get_output_index(step: tree_paths.PathStep) -> int:
        return features.index(slots[step.slot].feature) if step.depth else len(features)

    scored_df = learners.with_probability(model.classifier, model.layout.encode(df))
    return tree_paths.add_path_contributions(
        scored_df, "parts", steps, get_output_index, len(features) + 1
    ).selectExpr(
        *df.columns,
        PROBABILITY_COL,
        f"parts[{len(features)}] AS base_rate",
        f"slice(parts, 1, {len(features)}) AS contributions",
    )


def top_reasons(model: ChurnModel, df: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each customer's largest positive forest contributions, with the feature values.

    A customer with no positive contributions gets a single row with a null feature.
    """
    candidates = ", ".join(
        f"""struct(contributions[{i}] AS contribution, '{name}' AS feature,
                   string(`{name}`) AS feature_value)"""
        for i, name in enumerate(model.layout.features)
    )
    positive_expr = (
        f"filter(array({candidates}), candidate -> candidate.contribution > 0)"
    )
    top_n_expr = f"slice(sort_array({positive_expr}, false), 1, {top_n})"
    return (
        contributions(model, df.select(CUSTOMER_ID_COL, *model.layout.features))
        .selectExpr("*", f"posexplode_outer({top_n_expr}) AS (place, reason)")
        .selectExpr(
            CUSTOMER_ID_COL,
            PROBABILITY_COL,
            "base_rate",
            "coalesce(place, 0) + 1 AS reason_rank",
            "reason.feature",
            "reason.feature_value",
            "reason.contribution",
        )
    )


def _score_variants(model: ChurnModel, pairs: DataFrame) -> DataFrame:
    """Score each ``own`` row with one feature at a time taken from its ``donor``, then unchanged.

    For forests, variants reuse the encoding and the results of trees that do not split on the
    permuted feature.
    """
    layout = model.layout
    features = model.layout.features
    if not isinstance(model.classifier, RandomForestClassificationModel):
        feature_exprs = [
            f"IF(variant = {i}, donor.`{name}`, own.`{name}`) AS `{name}`"
            for i, name in enumerate(features)
        ]
        variants = pairs.withColumn(
            "variant", F.expr(f"explode(sequence(0, {len(features)}))")
        )
        return model.score(
            variants.selectExpr("variant", f"own.{LABEL_COL}", *feature_exprs)
        )

    own_cols, donor_cols = (
        [f"{side}.`{name}`" for name in features] for side in ("own", "donor")
    )
    own_encoded = layout.encode(
        pairs.select(
            f"own.{LABEL_COL}", *own_cols, F.struct(*donor_cols).alias("_donor")
        )
    )
    encoded_pairs = layout.encode(
        own_encoded.select(LABEL_COL, F.col(FEATURES_COL).alias("_own"), "_donor.*")
    )
    slots = list(enumerate(layout.slots))
    swap_indexes = [
        {i for i, slot in slots if slot.feature == name} for name in features
    ]
    scores = tree_paths.swapped_scores(
        pairs.sparkSession,
        model.classifier,
        F.col("_own"),
        F.col(FEATURES_COL),
        [*swap_indexes, ()],
    )
    return encoded_pairs.select(
        LABEL_COL, F.posexplode(scores).alias("variant", PROBABILITY_COL)
    )

"""Customer segmentation with k-means clustering."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.defaults import SEED
from lapsewatch.models.encoding import FEATURES_COL
from lapsewatch.sources.storage import materialize

SEGMENT_COL = "segment"


def segment_customers(
    customers: DataFrame,
    feature_cols: Sequence[str],
    num_segments: int = 5,
    seed: int = SEED,
) -> DataFrame:
    """Add a ``segment`` using k-means on log-transformed, standardised features.

    Features must be non-negative. The log transform prevents a few very large accounts from each
    forming their own cluster.
    """
    customers = materialize(customers)
    log_cols = [F.log1p(name) for name in feature_cols]
    stddevs = customers.agg(*map(F.stddev_pop, log_cols)).first()
    # Skip mean centering and constant features, since neither affects distances.
    scaled_cols = [
        col / stddev for col, stddev in zip(log_cols, stddevs, strict=True) if stddev
    ]
    if not scaled_cols:
        return customers.withColumn(SEGMENT_COL, F.lit(0))
    features_df = customers.withColumn(
        FEATURES_COL, array_to_vector(F.array(*scaled_cols))
    )
    kmeans = KMeans(
        predictionCol=SEGMENT_COL, k=num_segments, maxIter=100, tol=0.005, seed=seed
    )
    return (
        kmeans.fit(features_df)
        .transform(features_df)
        .select(*customers.columns, SEGMENT_COL)
    )

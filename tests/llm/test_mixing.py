import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lapsewatch.llm.mixing import mix_sources, repetition_rates, temperature_weights
from tests.llm.support import ordered, uses_python_workers


@pytest.fixture
def docs(spark):
    """Create sources of 20,000, 3,000, 997 and 3 documents. The second source and some texts are null."""
    source_expr = """CASE WHEN id < 20000 THEN 'web' WHEN id < 23000 THEN NULL
                     WHEN id < 23997 THEN 'spam' ELSE 'rare' END"""
    return spark.range(24_000).selectExpr(
        "id AS doc_id",
        "IF(id % 7 = 0, NULL, repeat('x', id % 5)) AS text",
        f"{source_expr} AS source",
    )


def test_poisson_sampling_matches_source_weights(docs):
    weights = {"web": 5, None: 3, "rare": 2, "spam": 0, "absent": 9}
    mixed = mix_sources(docs, weights, epochs=2)
    assert not uses_python_workers(mixed)
    mixed_pdf = mixed.toPandas()
    proportions = mixed_pdf.source.fillna("null").value_counts() / 48_000
    assert dict(proportions) == pytest.approx(
        {"web": 0.5, "null": 0.3, "rare": 0.2}, abs=0.01
    )
    copy_stats = mixed_pdf.groupby("doc_id")["copy"].agg(["size", "nunique", "max"])
    assert (copy_stats["size"] == copy_stats["nunique"]).all()
    assert (copy_stats["max"] == copy_stats["size"] - 1).all()
    histogram = Counter(copy_stats["size"].reindex(range(20_000), fill_value=0))
    for count in range(6):
        expected_probability = math.exp(-1.2) * 1.2**count / math.factorial(count)
        assert histogram[count] / 20_000 == pytest.approx(
            expected_probability, abs=0.012
        )
    assert mixed_pdf.shuffle_key.is_monotonic_increasing
    assert abs(np.corrcoef(mixed_pdf.doc_id, mixed_pdf.index)[0, 1]) < 0.03


def test_mix_depends_on_seed_not_partitioning(docs):
    def collect_mix(df, seed):
        return (
            mix_sources(df, {"spam": 1}, 0.05, seed=seed)
            .select("doc_id", "copy")
            .collect()
        )

    assert (
        collect_mix(docs, 1)
        == collect_mix(docs.repartition(5), 1)
        != collect_mix(docs, 2)
    )


def test_weights_are_proportions_of_total_size(docs):
    size = F.when(F.col("source") == "web", 2).when(F.col("source") == "rare", 300)
    rates = repetition_rates(docs, temperature_weights(docs, 0.5, size), size=size)
    scale = 40_900 / (200 + 30)
    assert dict(rates.collect()) == pytest.approx(
        {"web": scale / 200, "rare": scale / 30}
    )


def test_handles_duplicate_rows_column_name_conflicts_and_empty_input(docs):
    subset = docs.where("doc_id < 50").selectExpr(
        "*", "'x' AS copy", "1 AS `a.b`", "2 AS key"
    )
    mixed, mixed_with_duplicates = (
        mix_sources(df, {"web": 1}) for df in (subset, subset.union(subset))
    )
    assert mixed_with_duplicates.columns == [*subset.columns, "shuffle_key"]
    assert ordered(mixed_with_duplicates.collect()) == ordered(mixed.collect() * 2)
    assert (
        mix_sources(docs.limit(0), {"web": 1}).count()
        == mix_sources(docs, {}).count()
        == 0
    )

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from lapsewatch.llm.binary_codes import HammingIndex, learn_rotation, l2_normalize_rows
from lapsewatch.llm.embedding_dedup import cluster_embeddings
from lapsewatch.sources.tables import create_local_dataframe
from tests.llm.support import find_connected_components, ordered

SCHEMA = "vec_id long, embedding array<double>, label int"


def rotate_vectors(unit_vectors, cosines, rng):
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal = l2_normalize_rows(
        orthogonal - unit_vectors * np.vecdot(unit_vectors, orthogonal)[:, None]
    )
    return (
        unit_vectors * cosines[:, None] + orthogonal * np.sqrt(1 - cosines**2)[:, None]
    )


@pytest.mark.parametrize("length, shift", [(64, 0), (200, 1.2), (3, 0)])
def test_high_recall_and_no_false_positives_near_threshold(spark, length, shift):
    rng = np.random.default_rng(1)
    originals = l2_normalize_rows(rng.normal(size=(400, length)) + shift)
    vectors = np.vstack(
        [originals, rotate_vectors(originals, rng.uniform(0.92, 0.95, 400), rng)]
    )
    labels = np.arange(800) % 2
    adjacency = (vectors @ vectors.T >= 0.93) & (labels[:, None] == labels)
    expected_degrees = adjacency.sum(axis=1) - 1
    rows = zip(range(800), (vectors * 7).tolist(), labels.tolist(), strict=True)
    result = (
        cluster_embeddings(create_local_dataframe(spark, rows, SCHEMA))
        .orderBy("vec_id")
        .toPandas()
    )
    assert (result.n_links <= expected_degrees).all()
    assert result.n_links.sum() >= 0.97 * expected_degrees.sum() > 400


def test_multi_block_dense_cluster_and_chain_match_brute_force(spark):
    rng = np.random.default_rng(2)
    dense_cluster = rng.normal(size=32) + rng.normal(scale=0.05, size=(150, 32))
    chain = [[math.cos(step / 5), math.sin(step / 5), *[0] * 30] for step in range(20)]
    vectors = l2_normalize_rows(
        np.vstack([dense_cluster, dense_cluster[:9], chain, rng.normal(size=(200, 32))])
    )
    ids = rng.permutation(len(vectors)).tolist()
    components = find_connected_components(
        ids, lambda a, b: vectors[a] @ vectors[b] >= 0.93
    )
    df = create_local_dataframe(
        spark, [(i, v, 0) for i, v in zip(ids, vectors.tolist())], SCHEMA
    )
    assert ordered(cluster_embeddings(df, block_nodes=40).collect()) == ordered(
        (i, degree, component_id, i == component_id)
        for i, (component_id, degree) in zip(ids, components)
    )


def test_invalid_and_incomparable_vectors_are_singletons(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    singletons = [(n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    singletons += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (22, [1.0, 2.0], 2)]
    singletons += [(23, [1.0, 2.0, 0.0], 1)]
    duplicates = [
        (31, [1e300, 2e300], 1),
        (30, [1e-300, 2.01e-300], 1),
        *[(32, [1.0, 2.0], 1)] * 2,
    ]
    df = create_local_dataframe(
        spark, [*singletons, *duplicates, (None, [2.0, 4.0], 1)], SCHEMA
    )
    result = cluster_embeddings(df.withColumns({"code": F.lit(1), "kept": F.lit("x")}))
    assert ordered(result.collect()) == [
        (None, 4, 30, False),
        *[(n, 0, n, True) for n, _, _ in singletons],
        *[(n, 4, 30, n == 30) for n in (30, 31, 32, 32)],
    ]


def test_empty_input_returns_no_clusters(spark):
    assert cluster_embeddings(create_local_dataframe(spark, [], SCHEMA)).count() == 0


def test_learned_rotation_quantizes_better_than_random_and_balances_bits():
    rng = np.random.default_rng(3)
    sample = l2_normalize_rows(
        rng.normal(size=(3000, 64)) * np.geomspace(1, 0.05, 64) + 0.1
    )
    centered = sample - sample.mean(axis=0)
    random_rotation = np.linalg.qr(rng.normal(size=(64, 64))).Q
    learned_rotation = learn_rotation(centered, rng)
    assert (
        np.abs(centered @ learned_rotation).mean()
        > 1.02 * np.abs(centered @ random_rotation).mean()
    )
    codes = HammingIndex.fit(sample, 0.93, 0.99, 8, seed=0).encode(sample)
    assert (
        np.abs(np.unpackbits(codes.view(np.uint8), axis=1).mean(axis=0) - 0.5).max()
        < 0.05
    )

import random
import string
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from lapsewatch.llm import jaccard, queries
from lapsewatch.sources.tables import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    find_connected_components,
    ordered,
    generate_random_words,
    split_words,
)

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_jaccard_clusters(rows, threshold_percent=80, shingle_size=5):
    shingle_sets = []
    for _, text in rows:
        words = split_words(text and text.translate(ASCII_LOWER))
        starts = range(max(len(words) - shingle_size + 1, 1)) if words else ()
        shingle_sets.append(
            {hash(tuple(words[start : start + shingle_size])) for start in starts}
        )

    def is_similar(a, b):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        return overlap and 100 * overlap >= threshold_percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        )

    ids = [doc_id for doc_id, _ in rows]
    return ordered(
        (i, len(s), *c)
        for i, s, c in zip(
            ids, shingle_sets, find_connected_components(ids, is_similar)
        )
    )


def make_near_duplicate_corpus():
    """Generate groups of texts by mutating earlier variants, so many pairs fall near any threshold."""
    rng = random.Random(1)
    footer = generate_random_words(rng, 25)
    texts = []
    for _ in range(14):
        variants = [generate_random_words(rng, rng.choice([3, 6, 12, 40, 90, 250]), 60)]
        for _ in range(rng.choice([1, 6, 45])):
            words = list(rng.choice(variants))
            position = rng.randrange(len(words) + 1)
            words[position : position + rng.randrange(3)] = generate_random_words(
                rng, rng.randrange(3), 60
            )
            variants.append(words)
        texts += [" ".join(words + footer * rng.randrange(2)) for words in variants]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("percent", "width", "block_nodes", "count_links"),
    [(80, 5, 4, True), (80, 5, 2, False), (55, 2, 512, True)],
)
def test_clusters_match_brute_force(spark, percent, width, block_nodes, count_links):
    long_doc_words = generate_random_words(random.Random(2), 120_000)
    texts = [
        *make_near_duplicate_corpus(),
        *EDGE_CASE_TEXTS * 2,
        *["a b c d e f g h", "A  b\tC d e f g h i", "É b", "é b"],
        *[" ".join(long_doc_words), " ".join(long_doc_words[9000:])],
    ]
    rows = [
        *enumerate(texts, start=-5),
        *[(3, "x y z")] * 2,
        (None, "X y z"),
        (None, "lone"),
    ]
    docs = documents(spark, rows)
    config = jaccard.SimilarityConfig(percent / 100, width)
    result = jaccard.cluster_by_jaccard(
        docs, config, count_links, block_nodes=block_nodes
    )
    num_columns = 4 if count_links else 3
    assert (
        result.columns
        == ["doc_id", "n_shingles", "component_id", "n_links"][:num_columns]
    )
    assert ordered(result.collect()) == [
        row[:num_columns] for row in brute_force_jaccard_clusters(rows, percent, width)
    ]


def test_sample_corpus_clusters_match_brute_force(spark, sample_dir):
    docs = queries.read_corpus_table(spark, sample_dir, "documents").select(
        "doc_id", "text"
    )
    result = queries.near_duplicate_documents(spark, sample_dir)
    assert ordered(result.collect()) == brute_force_jaccard_clusters(docs.collect())


def test_adaptive_prefix_extends_only_over_low_frequency_shingles(spark):
    low_frequencies = [2] * 100
    skewed_frequencies = [2] * 22 + [5000] * 78
    shingle_sets = create_local_dataframe(
        spark,
        [
            (1, 100, low_frequencies),
            (2, 100, skewed_frequencies),
            (3, 100, low_frequencies[:79]),
            (4, 1, [2]),
        ],
        "node long, n_shingles long, frequencies array<long>",
    )
    with_prefixes = jaccard.with_adaptive_prefixes(shingle_sets, Fraction(4, 5))
    result = with_prefixes.select("node", "matches", "prefix").collect()
    assert ordered(result) == [(1, 8, 28), (2, 2, 22), (4, 1, 1)]


def test_keeps_one_document_per_cluster_and_preserves_columns(spark):
    words = generate_random_words(random.Random(3), 60)
    rows = [(7, " ".join(words)), (4, " ".join(words[1:])), (8, None), (9, None)]
    docs = documents(spark, rows * 2).withColumns(
        {"row": F.lit(1), "component_id": F.lit("x")}
    )
    deduplicated = jaccard.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert ordered(deduplicated.collect()) == [(*row, 1, "x") for row in rows[1:]]


def test_empty_input_returns_no_clusters(spark):
    assert jaccard.cluster_by_jaccard(documents(spark, [])).count() == 0

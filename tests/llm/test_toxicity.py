import os
import random
import zlib
from dataclasses import replace
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lapsewatch.llm import queries
from lapsewatch.llm.arrays import Ragged
from lapsewatch.llm.factorization import FactorizationMachine, TrainingConfig
from lapsewatch.llm.toxicity import fit_toxicity, hash_terms, score_toxicity
from lapsewatch.sources.tables import create_local_dataframe
from tests.llm.support import EDGE_CASE_TEXTS, documents, ordered, generate_random_words
from tests.support import pairwise_auc

LABEL_SCHEMA = "doc_id long, toxic int"


def generate_comments(count):
    """Yield synthetic comments where a word pair predicts toxicity but no single word does."""
    rng = random.Random(1)
    for doc_id in range(count):
        word_index = rng.randrange(2)
        topic_index = rng.randrange(2)
        words = generate_random_words(rng, rng.randrange(10, 40), 300)
        words += [
            ("filthy", "exterminate")[word_index],
            ("martians", "kitchens")[topic_index],
        ]
        yield doc_id, " ".join(rng.sample(words, len(words))), int(
            word_index == topic_index
        )


def test_model_learns_term_interactions_that_linear_weights_miss(spark):
    docs_df = create_local_dataframe(
        spark, generate_comments(1500), "doc_id long, text string, toxic int"
    )
    model = fit_toxicity(docs_df, docs_df.where("doc_id < 1200"))

    def compute_accuracy(classifier):
        scored_pdf = score_toxicity(
            docs_df.where("doc_id >= 1200"), classifier
        ).toPandas()
        return (scored_pdf.predicted == scored_pdf.toxic).mean()

    assert compute_accuracy(model) > 0.97
    assert compute_accuracy(replace(model, factors=0 * model.factors)) < 0.65


def test_scores_match_brute_force_pairwise_sum():
    rng = np.random.default_rng(2)
    weights = rng.normal(size=6)
    factors = rng.normal(size=(6, 3))
    model = FactorizationMachine(np.arange(6), 0.3, weights, factors)
    terms = [0, 2, 3, 5]
    interaction_sum = sum(
        model.factors[a] @ model.factors[b] for a, b in combinations(terms, 2)
    )
    logits = np.array([0.3, 0.3 + model.weights[terms].sum() + interaction_sum / 4])
    actual = model.probabilities(Ragged(np.array([-1, *terms, 9]), np.array([0, 6])))
    assert actual == pytest.approx(1 / (1 + np.exp(-logits)))


def test_terms_ignore_case_and_punctuation_and_share_stems():
    plain, punctuated, same_stem = map(
        set, hash_terms(pa.array(["élans", "„ÉLANS“!", "élancé"]))
    )
    assert plain == punctuated and len(plain) == 2 and len(plain & same_stem) == 1


def test_scores_full_texts_and_edge_cases_without_label_leakage(spark):
    rng = random.Random(3)
    rows = [
        (n, " ".join(generate_random_words(rng, 30, 200) + ["vile"] * (n % 4 == 0)))
        for n in range(300)
    ]
    rows += [
        (300, "fine " * 500_000 + "vile"),
        *enumerate(EDGE_CASE_TEXTS, 301),
        rows[0],
        (None, "x"),
    ]
    docs_df = documents(spark, rows).withColumn("score", F.lit("clash"))
    true_labels = [(n, int(n % 4 == 0)) for n in range(300)] + [
        (301, None),
        (None, 1),
        (999, 1),
        (1, 0),
    ]
    altered_labels = [
        (n, 1 if zlib.crc32(str(n).encode()) % 5 == 0 else toxic)
        for n, toxic in true_labels
    ]
    scored_rows, rescored_rows = (
        queries.fit_and_score_toxicity(
            df, create_local_dataframe(spark, labels, LABEL_SCHEMA)
        )
        .drop("text")
        .collect()
        for df, labels in (
            (docs_df, true_labels),
            (docs_df.repartition(5), altered_labels),
        )
    )
    assert ordered(scored_rows) == ordered(rescored_rows) and len(scored_rows) == len(
        rows
    )
    assert all(0 <= row.score <= 1 for row in scored_rows)
    assert {row.doc_id for row in scored_rows if row.predicted} == set(range(0, 301, 4))


def test_training_sample_respects_row_and_term_limits(spark):
    docs_df = create_local_dataframe(
        spark, generate_comments(400), "doc_id long, text string, toxic int"
    )
    vocab_sizes = [
        len(fit_toxicity(docs_df, docs_df, TrainingConfig(steps=1), **limits).terms)
        for limits in ({"sample_rows": 6}, {"sample_terms": 400}, {})
    ]
    assert max(vocab_sizes[:2]) < vocab_sizes[2] / 3


def test_empty_labels_or_documents_yield_no_toxic_predictions(spark):
    docs_df = documents(spark, [(1, "text")])
    labels_df = create_local_dataframe(spark, [], LABEL_SCHEMA)
    assert queries.fit_and_score_toxicity(docs_df, labels_df).first().predicted == 0
    assert queries.fit_and_score_toxicity(documents(spark, []), labels_df).count() == 0


def test_model_classifies_held_out_sample_documents(spark):
    corpus_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels_df = queries.read_corpus_table(spark, corpus_dir, "labels")
    scores_df = queries.toxicity_scores(spark, corpus_dir)
    holdout_pdf = scores_df.where("held_out").join(labels_df, "doc_id").toPandas()
    assert pairwise_auc(holdout_pdf.score, holdout_pdf.toxic) > 0.95
    positive_rates = holdout_pdf.groupby("toxic").predicted.mean()
    assert positive_rates[0] < 0.01 and positive_rates[1] > 0.85

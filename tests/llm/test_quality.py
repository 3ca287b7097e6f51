import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lapsewatch.llm import queries, statements
from lapsewatch.llm.quality import evaluate_quality, build_language_references
from lapsewatch.sources.tables import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_words,
    run_sql,
    uses_python_workers,
)
from tests.support import assert_same_rows

REFERENCE_SCHEMA = """
    language string, class_shares array<double>, common array<string>, word_shares array<double>
"""


def jensen_shannon(counts, reference_probs):
    distributions = np.array(counts) / sum(counts), np.array(reference_probs)
    mixture = sum(distributions) / 2
    divergences = [p[p > 0] @ np.log2(p[p > 0] / mixture[p > 0]) for p in distributions]
    return np.sqrt(np.mean(divergences))


def test_text_counts_match_reference_sql_on_edge_cases(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "a ", "a ", "é\t", "#<", "\n", "\r\n"]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(150))) for _ in range(200)
    ]
    words = generate_random_words(rng, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "a " * 8,
        "a " * 9,
        " ".join(words + words[100:9000]),
    ]
    docs_df = documents(spark, enumerate(texts)).selectExpr(
        "*", "IF(doc_id > 9, 'x', NULL) AS lang"
    )
    quality_df = evaluate_quality(
        docs_df.withColumn("words", F.lit(0)), build_language_references(docs_df)
    )
    assert not uses_python_workers(quality_df)
    expected = run_sql(statements.TEXT_COUNTS_SQL, documents=docs_df)
    assert_same_rows(quality_df.select(*expected.schema.names), expected)


def test_distance_checks_reject_outliers_and_skip_short_texts_and_unknown_languages(
    spark,
):
    class_probs = [0.7, 0.2, 0.02, 0.02, 0.06, 0.0, 0.0]
    word_probs = [0.3, 0.1, 0.6]
    references_df = create_local_dataframe(
        spark, [("en", class_probs, ["the", "of"], word_probs)], REFERENCE_SCHEMA
    )
    fluent_text = " ".join(f"The item{n:02} of them." for n in range(30))
    rows = [
        *[("fluent", "en", fluent_text)] * 2,
        ("shouted", "en", fluent_text.upper()),
        ("keywords", "en", " ".join(f"cheap item{n:02}" for n in range(60))),
        ("short", "en", " ".join("ABCDEFGHIJKLMNOPQRSTUV")),
        ("unknown", "xx", fluent_text.upper()),
    ]
    docs_df = create_local_dataframe(
        spark, rows, "name string, lang string, text string"
    )
    results = {
        row.name: row for row in evaluate_quality(docs_df, references_df).collect()
    }
    assert {name for name, row in results.items() if row.kept} == {
        "fluent",
        "short",
        "unknown",
    }
    class_counts = [360, 119, 30, 30, 60, 0, 0]
    assert results["fluent"].char_distance == pytest.approx(
        jensen_shannon(class_counts, class_probs)
    )
    assert results["shouted"].word_distance == pytest.approx(
        jensen_shannon([30, 30, 60], word_probs)
    )
    assert results["short"].char_distance is results["unknown"].word_distance is None


def test_duplicate_and_oversized_spam_does_not_skew_language_reference(spark):
    rows = [("en", f"the cat The {letter * 3}.") for letter in "abcdefgh"]
    rows += [
        *[("en", "| | | 1")] * 100,
        ("en", "SPAM " * 100_000 + " " * 500_000),
        ("de", "wenig"),
    ]
    docs_df = create_local_dataframe(spark, rows, "lang string, text string")
    references_df = build_language_references(docs_df, common_words=2)
    (reference,) = references_df.collect()
    assert reference.class_shares == pytest.approx(
        np.array([11, 3, 1, 1, 0, 0, 0]) / 16, abs=0.002
    )
    assert reference.common == ["the", "cat"]
    # Eight texts have two distinct short words each, and the oversized text has one.
    assert reference.word_shares == pytest.approx([8 / 17, 4 / 17, 5 / 17])
    assert evaluate_quality(docs_df, references_df).where("kept").isEmpty()


def test_keeps_high_quality_and_drops_low_quality_sample_documents(spark, sample_dir):
    labels_df = queries.read_corpus_table(spark, sample_dir, "labels")
    docs_df = queries.read_corpus_table(spark, sample_dir, "documents")
    quality_df = queries.document_quality(spark, sample_dir)
    expected = run_sql(statements.TEXT_COUNTS_SQL, documents=docs_df)
    assert_same_rows(quality_df.select(*expected.schema.names), expected)
    labeled_pdf = quality_df.join(labels_df, "doc_id").toPandas()
    pass_rates = labeled_pdf[~labeled_pdf.base_failed].groupby("quality").kept.mean()
    assert (
        pass_rates[1] > 0.98
        and pass_rates[0] < 0.2
        and not labeled_pdf[labeled_pdf.base_failed].kept.any()
    )


def test_quality_evaluation_handles_empty_input(spark):
    docs_df = create_local_dataframe(spark, [], "lang string, text string")
    assert evaluate_quality(docs_df, build_language_references(docs_df)).count() == 0


def test_language_reference_deduplicates_texts_at_high_cardinality(spark):
    # Synthetic data: 21,000 texts appear five times each, and another 7,000 four times each.
    frequent_df = spark.range(105_000).selectExpr(
        "'en' AS lang", "'the ' || id % 21000 AS text"
    )
    less_frequent_df = spark.range(28_000).selectExpr(
        "'en' AS lang", "'buy ' || id % 7000 AS text"
    )
    (reference,) = build_language_references(
        frequent_df.union(less_frequent_df), common_words=2
    ).collect()
    assert reference.common == ["the", "buy"]
    assert reference.word_shares == pytest.approx([3 / 8, 1 / 8, 1 / 2])

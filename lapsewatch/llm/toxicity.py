"""Score documents for toxicity with a factorization machine over their hashed terms.

Unlike a linear model, it can learn feature interactions: two terms that are harmless individually
but toxic together, such as an insult and the name of a group.
"""

import math
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.arrays import Ragged, Tokens, iter_text_chunks
from lapsewatch.llm.factorization import FactorizationMachine, TrainingConfig
from lapsewatch.llm.frames import evaluate_once, checkpoint_frame

SAMPLE_ROWS = 20_000
SAMPLE_TERMS = 12_000_000
TOXICITY_THRESHOLD = 0.5

_STEM_BYTES = 4
_WORD_BYTE_MASK = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7F\pL\pM\pN]"


def hash_terms(texts: pa.Array) -> Ragged:
    """Return each full text's distinct terms (lowercased words and their stems) as 32-bit hashes.

    A stem is a word's first few bytes, which lets unseen forms of a known word affect the score.
    """
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_SEPARATOR_PATTERN, " "
    )
    tokens = Tokens(normalized, _WORD_BYTE_MASK)
    term_hashes = np.stack(
        [tokens.hashes().values, ~tokens.hashes(_STEM_BYTES).values], axis=1
    )
    return Ragged(term_hashes.astype(np.int32).ravel(), 2 * tokens.counts).distinct()


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    sample_rows: int = SAMPLE_ROWS,
    sample_terms: int = SAMPLE_TERMS,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> FactorizationMachine:
    """Fit a factorization machine on a bounded, reproducible random sample of labelled documents.

    The sample has at most ``sample_rows`` full texts and ``sample_terms`` terms in total. To handle
    class imbalance, each class gets up to half of the rows, and the bias is corrected for the
    sampling rates. Labels other than 0 and 1, including null, are ignored. Rows are deduplicated by
    id: an id is toxic if any of its labels is, and its last text in sort order is used.
    """
    texts = docs.select(id_column, text_column).toDF("id", "text")
    raw_labels = labels.select(id_column, F.col(label_column).try_cast("int")).toDF(
        "id", "y"
    )
    deduped_labels = (
        raw_labels.where(F.col("y").isin(0, 1)).groupBy("id").agg(F.max("y").alias("y"))
    )
    labelled_df = checkpoint_frame(
        deduped_labels.join(texts.select("id").distinct(), "id")
    )
    class_samples = [
        labelled_df.where(F.col("y") == y)
        .orderBy(F.xxhash64("id", "y"))
        .limit(sample_rows // 2)
        for y in (0, 1)
    ]
    examples = texts.join(
        F.broadcast(checkpoint_frame(class_samples[0].union(class_samples[1]))), "id"
    )
    sample = _collect_training_terms(examples, sample_terms)
    y_train = sample["y"].to_numpy()
    model = FactorizationMachine.fit(
        Ragged.from_arrow(sample["terms"]), y_train, config
    )
    class_counts = dict(labelled_df.groupBy("y").count().collect())
    neg_sample_rate, pos_sample_rate = (
        ((y_train == y).sum() + 1) / (class_counts.get(y, 0) + 1) for y in (0, 1)
    )
    return replace(model, bias=model.bias + math.log(neg_sample_rate / pos_sample_rate))


def score_toxicity(
    docs: DataFrame,
    model: FactorizationMachine,
    threshold: float = TOXICITY_THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Add each full text's ``score`` from 0 to 1, and ``predicted`` (1 if ``score >= threshold``).

    Both overwrite input columns of the same name. Only the text is read, so identical texts get
    identical scores. Null or empty text gets the model's base rate.
    """
    broadcast_params = docs.sparkSession.sparkContext.broadcast(vars(model))

    @F.arrow_udf("double")
    def predict_proba(batch: pa.Array) -> pa.Array:
        worker_model = FactorizationMachine(**broadcast_params.value)
        scores = [
            worker_model.probabilities(hash_terms(chunk))
            for chunk in _chunk_texts(batch)
        ]
        return pa.array(np.concatenate(scores))

    scored_df = docs.withColumn(
        "score", evaluate_once(predict_proba(F.make_valid_utf8(text_column)))
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _collect_training_terms(examples: DataFrame, max_terms: int) -> pa.Table:
    """Collect labels and terms in a reproducible random order, up to ``max_terms`` total terms."""

    @F.arrow_udf("array<int>")
    def extract_terms(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [hash_terms(chunk).to_arrow() for chunk in _chunk_texts(batch)]
        )

    deduped_df = examples.groupBy(F.xxhash64("id").alias("draw"), "y").agg(
        F.max("text").alias("text")
    )
    terms_df = checkpoint_frame(
        deduped_df.select(
            "draw", "y", extract_terms(F.make_valid_utf8("text")).alias("terms")
        )
    )
    term_counts = (
        terms_df.select("draw", F.size("terms").alias("size")).toArrow().sort_by("draw")
    )
    overflow_keys = term_counts["draw"].filter(
        np.cumsum(term_counts["size"].to_numpy()) > max_terms
    )
    if len(overflow_keys):
        terms_df = terms_df.where(F.col("draw") < overflow_keys[0].as_py())
    return terms_df.toArrow().sort_by("draw")


def _chunk_texts(texts: pa.Array) -> Iterator[pa.Array]:
    return (
        chunk["text"] for chunk in iter_text_chunks([pa.record_batch({"text": texts})])
    )

"""Queries that apply each corpus operator to a full stored table with production settings."""

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.llm import (
    embedding_dedup,
    jaccard,
    line_dedup,
    mixing,
    packing,
    quality,
    sharding,
    tokenizing,
    toxicity,
    url_filter,
)
from lapsewatch.llm.url_filter import Rule
from lapsewatch.llm.warc.archive import read_captures, write_archives
from lapsewatch.llm.warc.capture_index import CaptureIndex
from lapsewatch.sources.storage import new_scratch_path
from lapsewatch.sources.tables import table_path

SOURCE_EXPONENT = 0.5
SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
SEQUENCE_CAPACITY = packing.SequenceCapacity(tokens=4096)
HOLDOUT_MODULUS = 5
URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def fit_and_score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train a toxicity model on the labels outside the 20% holdout, then score all documents."""
    model = toxicity.fit_toxicity(docs, labels.where(~_is_held_out()))
    return toxicity.score_toxicity(docs, model)


def mix_corpus(docs: DataFrame) -> DataFrame:
    """Sample one epoch, weighting each source's share of text by the square root of its size."""
    weights = mixing.temperature_weights(docs, SOURCE_EXPONENT, _text_bytes())
    return mixing.mix_sources(docs, weights, size=_text_bytes())


def tokenize(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize into pieces with checksums. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenizing.tokenize_pieces(
        docs,
        tokenizer_file,
        END_OF_DOCUMENT_ID,
        SEQUENCE_CAPACITY.tokens,
        word_by_word=True,
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shuffled documents, upsampled or downsampled to rebalance their sources."""
    return mix_corpus(read_corpus_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, distances from its language reference, and ``kept`` flag."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "lang", "text"
    )
    return quality.evaluate_quality(docs, quality.build_language_references(docs)).drop(
        "lang", "text"
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive and index the pages, then look up every URL and return its record metadata."""
    output_dir = output or new_scratch_path(spark, "web-archive")
    now = datetime.now(UTC)
    pages = read_corpus_table(spark, data_dir, "pages")
    captures = write_archives(pages, f"{output_dir}/records", now)
    index = CaptureIndex.build(captures, f"{output_dir}/index", now)
    return read_captures(index.find_urls(pages), f"{output_dir}/records").select(
        "page_id",
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _is_held_out().alias("held_out")
    return fit_and_score_toxicity(docs, labels).select(
        "doc_id", held_out, "score", "predicted"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, checksum, shard and slot, plus its shard after one is added."""
    manifest = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (_text_bytes() + RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    sharded_df = sharding.assign_shards(manifest, SHARDS)
    return sharded_df.withColumn(
        "grown_shard", sharding.rendezvous_shard("doc_id", SHARDS + 1)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, matching rule, and verdict from a rule or an alias."""
    pages = read_corpus_table(spark, data_dir, "pages")
    aliases = url_filter.build_alias_edges(pages)
    return url_filter.filter_urls(
        pages.select("page_id", "url"), URL_RULES, aliases
    ).drop("url")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard threshold of 0.8."""
    return jaccard.cluster_by_jaccard(read_corpus_table(spark, data_dir, "documents"))


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document pieces into 4096-token sequences and return each one's sequence and offset."""
    pieces = tokenize(read_corpus_table(spark, data_dir, "documents"), tokenizer_dir)
    return packing.pack_pieces(pieces.drop("ids"), SEQUENCE_CAPACITY)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links and cluster within its label, at a cosine threshold of 0.93."""
    return embedding_dedup.cluster_embeddings(
        read_corpus_table(spark, data_dir, "embeddings")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove document lines that differ from an earlier line by at most one word."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return line_dedup.dedup_lines(docs.select("doc_id", "text"))


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % HOLDOUT_MODULUS == 0


def _text_bytes() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")

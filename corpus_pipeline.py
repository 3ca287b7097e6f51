"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the directory of the corpus
tables. All stages except the last preserve their input columns.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch import cli
from lapsewatch.llm import jaccard, line_dedup, packing, queries
from lapsewatch.llm.frames import WORD_PATTERN, carried, restore_columns
from lapsewatch.sources import storage


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on ``labels``. Without labels, keep all."""
    labels = queries.read_corpus_table(spark, sf_dir, "labels")
    scored_df = queries.fit_and_score_toxicity(_pack_passthrough_columns(docs), labels)
    return restore_columns(scored_df.where(F.col("predicted") == 0), text=F.col("text"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, recompute ``n_chars`` and drop documents that lose all their words."""
    deduped_df = line_dedup.dedup_lines(_pack_passthrough_columns(docs))
    filtered_df = deduped_df.where(
        (F.col("n_removed") == 0) | F.col("text").rlike(WORD_PATTERN)
    )
    return restore_columns(
        filtered_df, text=F.col("text"), n_chars=F.length("text").cast("long")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster and all documents with no words."""
    return jaccard.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rebalance sources and randomize row order. Upsampled documents repeat with the same id."""
    return restore_columns(
        queries.mix_corpus(_pack_passthrough_columns(docs, "source")),
        text=F.col("text"),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk of each input row, with its token ids and sequence position."""
    return packing.pack_pieces(queries.tokenize(docs), queries.SEQUENCE_CAPACITY)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the pipeline on ``documents``, writing each stage's output as Parquet for the next.

    If ``output`` already contains completed stages, the run resumes after the last one.
    """
    output_dir = output or storage.new_scratch_path(spark, "corpus")
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = storage.write_table_if_absent(
            spark, f"{output_dir}/{name}", partial(stage, spark, docs, sf_dir)
        )
    return docs


def _pack_passthrough_columns(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Select an operator's inputs and pack the other columns in a struct to avoid name clashes."""
    passthrough_col = carried(docs).withField("text", F.lit("")).alias("carried")
    return docs.select("doc_id", "text", *required_cols, passthrough_col)


if __name__ == "__main__":
    cli.main(available={"run": run})

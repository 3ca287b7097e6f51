"""Deduplicate lines across a corpus, by exact match or bounded edit distance.

This is a deletion-neighbourhood join (Bocek, Hunt and Stiller, "Fast similarity search in large
dictionaries", 2007): hash each line's deletion variants into join keys, self-join on them, verify
the edit distance, and keep the earliest line. Three optimisations reduce the cost without losing
matches. Exact duplicates are collapsed first. Lines that share no blocking key with another line
cannot match, and emit no variants. All lines with the same join key are within the edit limit of
each other, so each is compared only with that key's earliest line.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.arrays import (
    Ragged,
    Tokens,
    mix_hash64,
    concat_ranges,
    iter_text_chunks,
)
from lapsewatch.llm.edits import (
    blocking_keys,
    iter_deletion_hashes,
    within_edit_distance,
)
from lapsewatch.llm.frames import (
    carried,
    index_array,
    prepare_join_side,
    evaluate_once,
    restore_columns,
    row_key,
    checkpoint_frame,
)

_KEYS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class LineMatchConfig:
    """Matching criteria: lines are duplicates if their edit distance is at most ``max_edits``.

    An edit inserts, deletes or replaces one ``unit``. In word mode, a changed date, name or counter
    is one edit, and whitespace is ignored. Lines shorter than ``min_length`` units must match
    exactly, as they would otherwise match by chance.
    """

    max_edits: int = 1
    unit: Literal["word", "character"] = "word"
    min_length: int = 8

    def __post_init__(self):
        if not 0 <= self.max_edits < self.min_length or self.unit not in (
            "word",
            "character",
        ):
            raise ValueError("want 0 <= max_edits < min_length, in words or characters")

    def symbols(self, lines: pa.Array) -> Ragged:
        """Hash each line's words or characters. Blank lines produce an empty sequence."""
        words = Tokens(lines)
        if self.unit == "word":
            return words.hashes()
        normalised = pc.if_else(words.counts > 0, lines, "")
        code_points = np.frombuffer(
            "".join(normalised.to_pylist()).encode("utf-32-le"), "<u4"
        )
        return Ragged(
            mix_hash64(~code_points.astype(np.uint64)),
            pc.utf8_length(normalised).to_numpy(),
        )


def dedup_lines(
    docs: DataFrame,
    config: LineMatchConfig = LineMatchConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every line that matches an earlier line, even if that line is itself removed.

    Lines are split on line feeds and ordered by document id, then line number. Returns every input
    row with its deduplicated text, plus ``n_lines`` and ``n_removed``, which replace input columns
    of the same name.

    Blank lines are always kept. A null text stays null and has no lines; a text with all its lines
    removed becomes empty. Null ids sort first, different texts with the same id are ordered by
    hash, and rows with the same id and text count as one document and get the same result.
    """
    doc_key = row_key(id_column, text_column).alias("row")
    texts = docs.select(doc_key, F.make_valid_utf8(text_column).alias("text"))
    lines = checkpoint_frame(_fingerprint_lines(texts, config))
    first_occurrence = F.min(F.struct("row", "number", "anchors")).alias("first")
    distinct_lines = checkpoint_frame(
        lines.groupBy("digest").agg(first_occurrence, F.count("*").alias("copies"))
    )

    repeated_lines = distinct_lines.where(F.col("copies") > 1).select(
        "digest", F.struct("first.row", "first.number").alias("kept")
    )
    exact_duplicates = lines.join(repeated_lines, "digest").where(
        F.struct("row", "number") != F.col("kept")
    )
    duplicates = exact_duplicates.select("row", "number")
    if config.max_edits:
        duplicates = duplicates.union(
            _find_near_duplicate_lines(
                _find_candidate_lines(texts, distinct_lines.select("first.*")), config
            )
        )
    duplicates_by_doc = prepare_join_side(
        duplicates.groupBy("row").agg(F.collect_set("number").alias("removed"))
    )

    original_text = F.col("carried")[text_column]
    has_duplicates = F.isnotnull("removed")
    joined = docs.select(carried(docs), doc_key).join(duplicates_by_doc, "row", "left")
    split_docs = joined.withColumn("lines", evaluate_once(F.split(original_text, "\n")))
    retained_indices = F.array_except(index_array(F.array_size("lines")), "removed")
    deduped_text = F.array_join(
        F.transform(retained_indices, lambda i: F.col("lines")[i]), "\n"
    )
    return restore_columns(
        split_docs,
        **{text_column: F.when(has_duplicates, deduped_text).otherwise(original_text)},
        n_lines=F.coalesce(F.array_size("lines"), F.lit(0)),
        n_removed=F.coalesce(F.array_size("removed"), F.lit(0)),
    )


def _fingerprint_lines(texts: DataFrame, config: LineMatchConfig) -> DataFrame:
    """Return ``row``, ``number``, ``digest`` and blocking keys (``anchors``) per non-blank line."""

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            lines = pc.split_pattern(chunk["text"].fill_null(""), "\n")
            line_counts = lines.value_lengths().to_numpy()
            symbols = config.symbols(lines.flatten())
            has_min_length = symbols.lengths >= config.min_length
            anchors = blocking_keys(
                symbols.take(np.flatnonzero(has_min_length)), config.max_edits
            )
            fingerprints = {
                "row": chunk["row"].take(lines.value_parent_indices()),
                "number": concat_ranges(np.zeros_like(line_counts), line_counts).astype(
                    np.int32
                ),
                "digest": symbols.digests(),
                "anchors": Ragged(
                    anchors.ravel(), has_min_length * anchors.shape[1]
                ).to_arrow(),
            }
            yield pa.record_batch(fingerprints).filter(symbols.lengths > 0)

    row_type = texts.schema["row"].dataType.simpleString()
    return texts.mapInArrow(
        fingerprint_batches,
        f"row {row_type}, number int, digest binary, anchors array<long>",
    )


def _find_candidate_lines(texts: DataFrame, distinct_lines: DataFrame) -> DataFrame:
    """Return distinct lines that share a blocking key, with their ``text`` and sort ``rank``."""
    anchors = distinct_lines.select(
        "row", "number", F.explode("anchors").alias("anchor")
    )
    shared_anchors = prepare_join_side(
        anchors.groupBy("anchor").count().where(F.col("count") > 1).drop("count")
    )
    positions = checkpoint_frame(
        anchors.join(shared_anchors, "anchor", "left_semi")
        .select("row", "number")
        .distinct()
    )
    ranked = positions.orderBy("row", "number").withColumn(
        "rank", F.monotonically_increasing_id()
    )
    candidate_list = F.collect_list(F.struct("number", "rank")).alias("wanted")
    candidates_by_doc = prepare_join_side(
        checkpoint_frame(ranked).groupBy("row").agg(candidate_list)
    )
    split_docs = texts.join(candidates_by_doc, "row").withColumn(
        "lines", evaluate_once(F.split("text", "\n"))
    )
    candidate_lines = F.transform(
        "wanted", lambda line: line.withField("text", F.col("lines")[line.number])
    )
    return checkpoint_frame(
        split_docs.select("row", F.inline(candidate_lines)).distinct()
    )


def _find_near_duplicate_lines(
    candidates: DataFrame, config: LineMatchConfig
) -> DataFrame:
    """Return ``row`` and ``number`` of each candidate within ``max_edits`` of an earlier one."""

    def emit_deletion_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        ranks, keys, n_buffered = [], [], 0
        for chunk in iter_text_chunks(batches):
            for rank, symbols in zip(
                chunk["rank"].to_pylist(), config.symbols(chunk["text"])
            ):
                for hashes in iter_deletion_hashes(symbols, config.max_edits):
                    ranks.append(rank)
                    keys.append(hashes.view(np.int64))
                    n_buffered += len(hashes)
                    if n_buffered >= _KEYS_PER_BATCH:
                        yield pa.record_batch({"rank": ranks, "keys": keys})
                        ranks, keys, n_buffered = [], [], 0
        if n_buffered:
            yield pa.record_batch({"rank": ranks, "keys": keys})

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            pairs = zip(
                config.symbols(chunk["text"]), config.symbols(chunk["earlier_text"])
            )
            is_match = [
                bool(within_edit_distance(a, b, config.max_edits)) for a, b in pairs
            ]
            yield chunk.select(["row", "number"]).filter(pa.array(is_match))

    neighbourhoods = candidates.select("rank", "text").mapInArrow(
        emit_deletion_keys, "rank long, keys array<long>"
    )
    variants = checkpoint_frame(neighbourhoods).select(
        "rank", F.explode("keys").alias("key")
    )
    rank_ranges = variants.groupBy("key").agg(
        F.min("rank").alias("earlier"), F.max("rank").alias("last")
    )
    earliest_by_key = prepare_join_side(
        rank_ranges.where(F.col("earlier") < F.col("last")).drop("last")
    )
    joined = variants.join(earliest_by_key, "key").where(
        F.col("earlier") < F.col("rank")
    )
    earlier_lines = candidates.select("rank", "text").toDF("earlier", "earlier_text")
    candidate_pairs = (
        joined.select("rank", "earlier").distinct().join(candidates, "rank")
    )
    text_pairs = candidate_pairs.join(earlier_lines, "earlier")
    return text_pairs.mapInArrow(
        verify_pairs, candidates.select("row", "number").schema
    )

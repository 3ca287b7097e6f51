import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lapsewatch.llm import queries
from lapsewatch.llm.packing import (
    SequenceCapacity,
    assemble_sequences,
    pack_best_fit,
    pack_pieces,
)
from lapsewatch.llm.tokenizing import tokenize_pieces
from lapsewatch.sources.tables import create_local_dataframe
from tests.llm.support import EDGE_CASE_TEXTS, documents, ordered


def tokenizer_file(name=queries.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_chunks(rows, tokenizer_path, max_tokens):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(ids), max_tokens)):
            chunk = ids[start : start + max_tokens]
            yield doc_id, chunk_index, start, len(chunk), chunk.tobytes()


def assert_gapless(packed_pdf, max_tokens):
    sorted_pdf = packed_pdf.fillna({"length": 0}).sort_values(
        ["sequence_id", "offset", "length"]
    )
    ends = sorted_pdf.groupby("sequence_id").length.cumsum()
    assert (
        sorted_pdf.offset == ends - sorted_pdf.length
    ).all() and ends.max() <= max_tokens


@pytest.mark.parametrize(
    "name, by_word", [(queries.TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_token_ids_match_reference_tokenizer(spark, name, by_word):
    # Fuzz with fragments that could make per-word and full-text encoding differ.
    fragments = [*"aaJ9^.,\u030c' \t\n\r\x0b\x1c\x85\xa0́ Σİß字𝒳\x00"]
    fragments += ["'s", " ^ ", " J", "<|endoftext|>"]
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(600)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "a " * 15,
        "a " * 16,
        "many words " * 20_000,
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, "one")]
    pieces_df = tokenize_pieces(
        documents(spark, rows), tokenizer_file(name), 1, 16, by_word
    )
    assert ordered(pieces_df.collect()) == ordered(
        reference_token_chunks(rows, tokenizer_file(name), 16)
    )


def test_best_fit_minimizes_weighted_residual():
    lengths = np.array([8, 3, 3, 1])
    assert pack_best_fit(lengths, SequenceCapacity(10, 3, weights=(1, 0, 0)))[
        0
    ].tolist() == [0, 1, 1, 0]
    assert pack_best_fit(lengths, SequenceCapacity(10, 3, weights=(0, 1, 0)))[
        0
    ].tolist() == [0, 1, 1, 1]
    assert pack_best_fit(lengths, SequenceCapacity(10, 2, attention=64))[
        0
    ].tolist() == [0, 1, 1, 2]
    assert pack_best_fit(np.array([11, 0, 0]), SequenceCapacity(10))[0].tolist() == [
        0,
        1,
        1,
    ]


def test_packing_respects_capacity_across_pools_regardless_of_partitioning(spark):
    rng = random.Random(2)
    rows = [
        *[(n, rng.randrange(1, 60)) for n in range(2000)],
        *[(7, 3)] * 1000,
        (None, None),
    ]
    pieces_df = create_local_dataframe(
        spark, rows, "pool long, length long"
    ).withColumn("offset", F.lit("x"))
    capacity = SequenceCapacity(100, documents=5, attention=4000)
    packed_df, repacked_df = (
        pack_pieces(df, capacity, 400) for df in (pieces_df, pieces_df.repartition(3))
    )
    assert ordered(packed_df.collect()) == ordered(repacked_df.collect())
    assert ordered(packed_df.select("pool", "length").collect()) == ordered(rows)
    assert_gapless(packed_df.toPandas(), 100)
    loads = (
        packed_df.groupBy("sequence_id")
        .agg(F.count("*"), F.sum(F.pow("length", 2)))
        .collect()
    )
    assert (
        max(load[1] for load in loads) == 5
        and max(load[2] or 0 for load in loads) <= 4000
    )


def test_assembled_sequences_split_into_original_chunks(spark):
    rows = [(n, f"word {n} " * n) for n in range(40)]
    pieces_df = tokenize_pieces(documents(spark, rows), tokenizer_file(), 1, 50)
    actual = [
        chunk.tobytes()
        for row in assemble_sequences(
            pack_pieces(pieces_df, SequenceCapacity(50))
        ).collect()
        for chunk in np.split(np.frombuffer(row.ids, "<u4"), row.boundaries[1:])
    ]
    assert sorted(actual) == sorted(
        chunk[-1] for chunk in reference_token_chunks(rows, tokenizer_file(), 50)
    )


def test_sample_corpus_packs_within_one_percent_of_lower_bound(spark, sample_dir):
    docs_df = queries.read_corpus_table(spark, sample_dir, "documents").select(
        "doc_id", "text"
    )
    packed_pdf = queries.packed_sequences(spark, sample_dir).toPandas()
    expected = reference_token_chunks(docs_df.collect(), tokenizer_file(), 4096)
    assert ordered(packed_pdf.values[:, :5]) == [
        (*row[:4], zlib.crc32(row[4])) for row in expected
    ]
    assert_gapless(packed_pdf, 4096)
    assert packed_pdf.sequence_id.nunique() <= 1.01 * packed_pdf.length.sum() / 4096 + 1


def test_packing_handles_empty_input(spark):
    assert pack_pieces(queries.tokenize(documents(spark, []))).count() == 0

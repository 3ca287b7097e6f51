import zlib

import pytest
from pyspark.sql import functions as F

from lapsewatch.llm import queries
from lapsewatch.llm.sharding import (
    assign_shards,
    moved_records,
    rendezvous_shard,
    write_shards,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, ordered, uses_python_workers


@pytest.fixture
def records(spark):
    return spark.range(30_000).toDF("doc_id")


def test_shard_sizes_are_proportional_to_weights(records):
    sizes = (
        records.groupBy(rendezvous_shard("doc_id", {0: 1, 5: 2, 9: 3}))
        .count()
        .collect()
    )
    assert dict(sizes) == pytest.approx({0: 5_000, 5: 10_000, 9: 15_000}, rel=0.04)


def test_resharding_minimizes_data_movement(records):
    scale_out_pdf = moved_records(records, 9, 10).toPandas()
    assert set(scale_out_pdf.new_shard) == {9} and len(scale_out_pdf) == pytest.approx(
        3_000, rel=0.06
    )
    reweighted_pdf = moved_records(records, 3, {0: 1, 1: 0.5, 2: 1}).toPandas()
    assert set(reweighted_pdf.old_shard) == {1} and len(
        reweighted_pdf
    ) == pytest.approx(4_000, rel=0.06)


def test_slots_are_contiguous_with_skewed_and_null_keys(spark, tmp_path, scattered):
    rows = [
        *[(n, "a") for n in range(600)],
        *[(7, "hot")] * 400,
        (None, "b"),
        (None, None),
    ]
    docs_df = documents(spark, rows).withColumns(
        {"slot": F.lit("x"), "number": F.lit(0)}
    )
    sharded_df = assign_shards(docs_df, 4)
    assert sharded_df.columns == [
        *docs_df.columns,
        "shard",
    ] and not uses_python_workers(sharded_df)
    assert ordered(sharded_df.collect()) == ordered(
        assign_shards(docs_df.repartition(7), 4).collect()
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    stored_pdf = spark.read.parquet(str(tmp_path / "shards")).toPandas()
    assert (
        len(stored_pdf) == len(rows)
        and stored_pdf[stored_pdf.doc_id == 7].shard.nunique() == 1
    )
    for _, slots in stored_pdf.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))


def test_manifest_reports_sizes_and_checksums_for_edge_case_texts(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, "é" * 2_000_000]
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    for row in queries.document_shards(spark, str(tmp_path)).collect():
        content = (texts[row.doc_id] or "").encode()
        assert (row.size, row.text_crc32) == (len(content) + 16, zlib.crc32(content))
        assert row.law == "key" and row.grown_shard in (row.shard, 40)


def test_sharding_handles_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(documents(spark, []), 3).count() == 0
    with pytest.raises(ValueError, match="at least one shard"):
        rendezvous_shard("doc_id", 0)

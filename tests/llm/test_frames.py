import pytest
from pyspark.sql import functions as F

from lapsewatch.llm import frames, queries
from tests.llm.support import ordered
from tests.support import physical_plan


def test_restores_passthrough_columns_with_special_or_conflicting_names(spark):
    df = spark.range(1).selectExpr(
        "1 AS `0`", "2 AS carried", "3 AS `a.b`", "4 AS Score"
    )
    packed = df.select(frames.carried(df), F.lit(5).alias("score"))
    restored = frames.restore_columns(
        packed, score=F.col("score"), more=F.col("score") + 1
    )
    assert restored.first().asDict() == {
        "0": 1,
        "carried": 2,
        "a.b": 3,
        "score": 5,
        "more": 6,
    }


def test_broadcast_depends_on_byte_size_not_row_count(spark, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 1000)

    def get_join_plan(text_length):
        join_side = frames.prepare_join_side(
            spark.range(3).withColumn("text", F.lit("x" * text_length))
        )
        return physical_plan(spark.range(100).join(join_side, "id"))

    assert "Broadcast" in get_join_plan(10) and "Broadcast" not in get_join_plan(1000)


@pytest.mark.parametrize(
    "job",
    [
        queries.deduplicated_lines,
        queries.near_duplicate_documents,
        queries.mixed_documents,
    ],
)
def test_results_are_unchanged_with_broadcast_disabled(
    spark, sample_dir, monkeypatch, job
):
    expected = ordered(job(spark, sample_dir).collect())
    monkeypatch.setattr(frames, "BROADCAST_BYTES", -1)
    assert ordered(job(spark, sample_dir).collect()) == expected

"""Tests that sketch estimates stay within their error bounds of the exact results."""

import pytest
from pytest import approx

from lapsewatch.models import metrics
from lapsewatch.operators import sketches
from lapsewatch.plans import features
from tests.support import rows


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_auc_handles_large_input_with_ties_and_missing_class(spark, scattered):
    scored_df = spark.range(300_000).selectExpr(
        "id % 3 AS region",
        "IF(id % 3 = 2, 1, id % 2) AS churned",
        "IF(id % 5 < 2, 0, hash(id) / 2e9 + id % 2 * (id % 3 + 1) / 4) AS score",
    )
    exact_rows = rows(metrics.roc_auc(scored_df, "score", ["region"]))
    assert exact_rows[2] == (2, 100_000, 0, None)
    assert rows(metrics.approx_roc_auc(scored_df, "score", ["region"])) == [
        (*counts, approx(auc, abs=0.003)) for *counts, auc in exact_rows
    ]


@pytest.mark.parametrize("order", ["id", "-id", "hash(id)"])
def test_finds_heavy_hitters_regardless_of_row_order(spark, order):
    key_expr = "CASE WHEN id < 1001 THEN -1 WHEN id < 2001 THEN -2 WHEN id < 35000 THEN -3 ELSE id END"
    skewed_df = (
        spark.range(100_000)
        .selectExpr(f"{key_expr} AS key", f"{order} AS place")
        .orderBy("place")
    )
    assert rows(sketches.find_heavy_hitters(skewed_df, "key")) == [
        (-3, 32_999, 100_000),
        (-1, 1_001, 100_000),
    ]

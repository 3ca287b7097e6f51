"""Test model jobs on realistic tables: scoring coverage and holdout performance."""

import json

import numpy as np
import pyarrow.csv
import pyarrow.parquet as pq
import pytest
from lapsewatch.models.learners import forest
from lapsewatch.plans import features
from lapsewatch.sources.schemas import EXTRACT_TABLES
from tests.support import pairwise_auc, rows, run_named_statement

LABEL_COLUMNS = ["customer_id", "churned"]
IS_TRAIN = "split_name = 'train'"


def auc(scores_pdf):
    assert scores_pdf.probability.between(0, 1).all()
    return pairwise_auc(scores_pdf.probability, scores_pdf.churned)


def assert_scored_rows_match(scores_pdf, expected_df, columns=LABEL_COLUMNS):
    assert sorted(map(tuple, scores_pdf[columns].to_numpy())) == rows(
        expected_df.select(columns)
    )


@pytest.fixture(scope="module")
def train(sample_dir):
    return run_named_statement(sample_dir, "train_snapshot")


@pytest.fixture(scope="module")
def validation(sample_dir):
    return run_named_statement(sample_dir, "validation_snapshot")


@pytest.fixture
def foreign_files(spark, sample_dir, tmp_path_factory):
    """Write the extract as five CSV files with nonstandard names and headers, plus a mapping file."""
    export_dir = tmp_path_factory.mktemp("exports")
    mapping = {}
    for name in EXTRACT_TABLES:
        table = pq.read_table(f"{sample_dir}/{name}.parquet")
        headers = {
            column: column.title().replace("_", " ") for column in table.column_names
        }
        pyarrow.csv.write_csv(
            table.rename_columns(headers), export_dir / f"{name.upper()}.txt"
        )
        mapping[name] = {"file": f"{name.upper()}.txt", "columns": headers}
    (export_dir / "mapping.json").write_text(json.dumps(mapping))
    return str(export_dir)


def test_elimination_preserves_auc_with_fewer_features(spark, sample_dir):
    steps_pdf = features.eliminate_features_stepwise(spark, sample_dir).toPandas()
    selected_pdf = steps_pdf[steps_pdf.selected]
    assert (
        len(selected_pdf)
        == selected_pdf.feature_count.max()
        < steps_pdf.feature_count.max()
        == 51
    )
    assert selected_pdf.mean_auc.min() >= steps_pdf.mean_auc.max() - 0.005

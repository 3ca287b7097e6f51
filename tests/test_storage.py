"""Test the contents of stored tables and their behavior across reruns and interruptions."""

import json
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from lapsewatch.plans import ingestion
from lapsewatch.sources import storage
from lapsewatch.sources.archive import FactArchive
from lapsewatch.sources.tables import read_table
from tests.support import make_raw_table, rows

SMALL_SPLITS_CONF = {"spark.sql.files.maxPartitionBytes": "100"}


def list_data_files(directory: Path) -> set[Path]:
    return set(directory.rglob("*.parquet"))


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "/shared"}, sparkContext=context
    )
    assert storage.new_scratch_path(configured_session, "scores").startswith("/shared/")


def test_write_table_fails_if_path_exists(spark, tmp_path):
    storage.write_table(spark.range(3), f"{tmp_path}/table")
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        storage.write_table(spark.range(1), f"{tmp_path}/table")


def test_malformed_export_values_become_null_and_are_counted(spark, tmp_path):
    # Synthetic rows with deliberately malformed values.
    csv_lines = [
        "1, 2.005 ,1970-01-03",
        "na,NA,1970-1-3",
        '3.0,"12,50",1970-02-30',
        ",,",
    ]
    (tmp_path / "Terms.csv").write_text("\n".join(["No,Price,Start", *csv_lines]))
    headers = {"subscription_id": "No", "total_price": "Price", "start_date": "Start"}
    export_config = {
        "file": "Terms.csv",
        "columns": headers,
        "types": {"total_price": "decimal(18,2)"},
    }
    (tmp_path / "mapping.json").write_text(json.dumps({"subscriptions": export_config}))
    column_stats_df = ingestion.land_exports(spark, str(tmp_path), f"{tmp_path}/out")
    assert rows(
        column_stats_df.where(F.col("column_name").isin(*headers)).drop("table_name")
    ) == [
        ("start_date", 4, 3, 2, 2),
        ("subscription_id", 4, 3, 2, 1),
        ("total_price", 4, 3, 1, Decimal("2.01")),
    ]
    landed_df = spark.read.parquet(f"{tmp_path}/out/subscriptions.parquet").select(
        *headers
    )
    assert rows(landed_df) == [
        *[(None, None, None)] * 3,
        (1, Decimal("2.01"), date(1970, 1, 3)),
    ]


def test_archive_overwrites_only_affected_month_partitions(spark, tmp_path):
    def make_complaints_df(timestamps_by_id):
        records = [
            {"complaint_id": key, "complaint_date": ts}
            for key, ts in timestamps_by_id.items()
        ]
        return make_raw_table(spark, "complaints", *records)

    archive = FactArchive(spark, str(tmp_path))
    july_ts = datetime(2018, 7, 1)
    august_ts = datetime(2018, 8, 2, 23, 59, 59)
    archive.write("complaints", make_complaints_df({1: july_ts, 2: august_ts, 3: None}))
    archive.write(
        "complaints",
        make_complaints_df({3: None, 4: august_ts, 5: datetime(2018, 8, 3)}),
    )
    archived_df = spark.read.parquet(f"{tmp_path}/complaints")
    assert rows(archived_df.select("complaint_id")) == [(1,), (3,), (4,), (5,)]
    assert rows(
        archive.read("complaints", date(2018, 8, 2)).select("complaint_id")
    ) == [(1,), (4,)]

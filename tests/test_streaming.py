"""Test streaming results across restarts, failed batches and out-of-order arrival."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from lapsewatch.plans import streams
from lapsewatch.streaming import complaints, disputes
from lapsewatch.streaming.feeds import read_file_stream, replay_table
from tests.support import (
    make_arrow_table,
    pairwise_auc,
    make_raw_table,
    rows,
    run_named_statement,
    write_tables,
)

NOON = datetime(2019, 1, 10, 12)


def write_stream_file(directory: Path, table_name: str, *records: dict) -> None:
    directory.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, records),
        directory / f"{len(list(directory.iterdir()))}.parquet",
    )


def complaint(complaint_id: int, customer_id: int = 1, **later: int) -> dict:
    event_time = NOON + timedelta(**later)
    return {
        "complaint_id": complaint_id,
        "customer_id": customer_id,
        "complaint_date": event_time,
    }


def test_streaming_scores_match_batch_and_rank_churners_higher(spark, sample_dir):
    scores_pdf = streams.stream_churn_scores(spark, sample_dir).toPandas()
    assert (scores_pdf.probability == scores_pdf.batch_probability).all()
    assert pairwise_auc(scores_pdf.probability, scores_pdf.churned) > 0.8


def test_complaints_are_deduplicated_across_restarts(spark, tmp_path):
    def run_job():
        stream_df = read_file_stream(spark, "complaints", f"{tmp_path}/inbox")
        stored_df = complaints.build_clean_complaints_job(
            stream_df, f"{tmp_path}/job"
        ).catch_up()
        return [
            complaint_id for (complaint_id,) in rows(stored_df.select("complaint_id"))
        ]

    write_stream_file(
        tmp_path / "inbox",
        "complaints",
        complaint(1),
        complaint(1),
        {"complaint_id": 2},
    )
    assert run_job() == [1, 2]
    write_stream_file(
        tmp_path / "inbox", "complaints", complaint(3, days=-900), complaint(1)
    )
    assert run_job() == [1, 2, 3]


def test_late_complaint_merges_two_bursts(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    write_stream_file(
        input_dir,
        "complaints",
        *[complaint(hour, hours=hour) for hour in (0, 1, 2, 146, 147, 148)],
    )
    job = complaints.complaint_bursts(
        read_file_stream(spark, "complaints", str(input_dir)), f"{tmp_path}/job"
    )
    query = job.start(every="1 second")
    try:
        query.processAllAvailable()
        assert [count for *_, count in rows(job.read())] == [3, 3]
        write_stream_file(
            input_dir,
            "complaints",
            complaint(74, hours=74),
            complaint(221, hours=220, seconds=1),
        )
        query.processAllAvailable()
        assert rows(job.read()) == [(1, NOON, NOON + timedelta(hours=148), 7)]
    finally:
        query.stop()


@pytest.mark.parametrize("first", ["deliveries", "complaints"])
def test_dispute_join_is_independent_of_arrival_order(spark, tmp_path, first):
    delay_seconds = {1: 0, 2: 48 * 3600, 3: 48 * 3600 + 1, 4: -1}
    records_by_table = {
        "deliveries": [
            {"delivery_id": key, "subscription_id": key, "delivery_date": NOON}
            for key in delay_seconds
        ],
        "complaints": [
            complaint(key, key, seconds=delay) for key, delay in delay_seconds.items()
        ],
    }
    subscription_records = [
        {"subscription_id": key, "customer_id": key} for key in delay_seconds
    ]
    for name in records_by_table:
        write_stream_file(tmp_path / name, name)
    stream_dfs = [
        read_file_stream(spark, name, f"{tmp_path}/{name}", files_per_batch=1)
        for name in records_by_table
    ]
    subscriptions_df = make_raw_table(spark, "subscriptions", *subscription_records)
    results = []
    for name in sorted(records_by_table, key=lambda name: name != first):
        for record in records_by_table[name]:
            write_stream_file(tmp_path / name, name, record)
        job = disputes.disputed_deliveries(
            *stream_dfs, subscriptions_df, f"{tmp_path}/job"
        )
        results.append(rows(job.catch_up().select("delivery_id")))
    assert results == [[], [(1,), (2,)]]


@pytest.mark.parametrize("files", [1, 7])
def test_replay_table_produces_multiple_micro_batches(spark, tmp_path, files):
    for _ in range(files):
        write_stream_file(
            tmp_path / "complaints.parquet", "complaints", *map(complaint, range(10))
        )
    batch_sizes = []
    stream_df = replay_table(spark, str(tmp_path), "complaints", f"{tmp_path}/work")
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, _: batch_sizes.append(batch_df.count())
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=f"{tmp_path}/log"
    ).awaitTermination()
    assert len(batch_sizes) >= 3
    assert sum(batch_sizes) == 10 * files


def test_replay_table_rejects_files_modified_after_streaming(spark, tmp_path):
    data_dir = write_tables(tmp_path / "a b", complaints=[complaint(1)])
    replay_table(spark, data_dir, "complaints", f"{tmp_path}/work")
    write_tables(tmp_path / "a b", complaints=map(complaint, range(9)))
    with pytest.raises(ValueError, match="changed after they were streamed"):
        replay_table(spark, data_dir, "complaints", f"{tmp_path}/work")

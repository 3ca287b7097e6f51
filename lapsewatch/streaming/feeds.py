"""Streaming sources that read raw rows from directories of Parquet files."""

import json
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.sources import storage
from lapsewatch.sources.schemas import SCHEMAS
from lapsewatch.sources.tables import read_table

# At typical file sizes, this caps a micro-batch at a few hundred gigabytes.
MAX_FILES_PER_BATCH = 2_000
REPLAY_BATCHES = 3

_REPLAY_PREFIX = "delivery-"
_MANIFEST_FILE = "_sources.json"


def read_file_stream(
    spark: SparkSession,
    name: str,
    input_dir: str,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files arriving in a directory, using a raw table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(input_dir)


def replay_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    work_dir: str,
    min_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay a table's new rows as a stream of at least ``min_batches`` batches, given enough rows.

    A file source cannot split a file across batches, so each call rewrites the files added since
    the last call as smaller parts in a landing directory under ``work_dir``, which the stream reads.
    Each increment is published atomically with a manifest of its source files, so no file is lost
    or replayed twice. Files may be added to the table, but replayed files must not change.
    """
    landing_dir = f"{work_dir}/feeds/{name}"
    num_increments = sum(
        entry.startswith(_REPLAY_PREFIX)
        for entry in storage.list_dir(spark, landing_dir)
    )
    replayed_files = {}
    for index in range(num_increments):
        replayed_files |= json.loads(
            storage.read_text(
                spark, f"{landing_dir}/{_REPLAY_PREFIX}{index}/{_MANIFEST_FILE}"
            )
        )
    new_files = dict(
        storage.get_file_sizes(read_table(spark, data_dir, name)).items()
        - replayed_files.items()
    )
    if changed_files := sorted(new_files.keys() & replayed_files.keys()):
        raise ValueError(
            f"{changed_files} changed after they were streamed; start with a new output"
        )

    def write_increment(output_dir: str) -> None:
        df = spark.read.schema(SCHEMAS[name]).parquet(*new_files)
        df.write.option("maxRecordsPerFile", ceil(df.count() / min_batches)).parquet(
            output_dir
        )
        storage.write_text(
            spark, f"{output_dir}/{_MANIFEST_FILE}", json.dumps(new_files)
        )

    latest_dir = f"{landing_dir}/{_REPLAY_PREFIX}{num_increments if new_files else max(num_increments - 1, 0)}"
    storage.create_dir_if_absent(spark, latest_dir, write_increment)
    num_parts = sum(
        entry.endswith(".parquet") for entry in storage.list_dir(spark, latest_dir)
    )
    files_per_batch = min(max(num_parts // min_batches, 1), MAX_FILES_PER_BATCH)
    return read_file_stream(
        spark, name, f"{landing_dir}/{_REPLAY_PREFIX}*", files_per_batch
    )

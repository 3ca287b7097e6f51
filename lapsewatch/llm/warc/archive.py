"""Write pages to WARC files with payload deduplication, and read records back by offset."""

from collections.abc import Iterator
from contextlib import closing
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lapsewatch.llm.frames import prepare_join_side, checkpoint_frame
from lapsewatch.llm.warc.files import MemberLocation, MemberReader, MemberWriter
from lapsewatch.llm.warc.records import REVISIT, Page, build_record, parse_record
from lapsewatch.sources.storage import qualify_path

MIN_REVISIT_BYTES = 1000
FILE_BYTES = 1 << 30
MEMBER_SCHEMA = "struct<file: string, offset: long, length: long>"
CAPTURE_SCHEMA = (
    f"page_id long, url string, record {MEMBER_SCHEMA}, response {MEMBER_SCHEMA}"
)

_ARROW_MEMBER_TYPE = pa.struct(
    {"file": pa.string(), "offset": pa.int64(), "length": pa.int64()}
)
_BYTES_PER_RANGE = 256 << 10
_BYTES_PER_BATCH = 8 << 20


def write_archives(
    pages: DataFrame,
    archive_dir: str,
    captured_at: datetime,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Write one compressed WARC record per (``page_id``, ``url``, ``html``) row.

    The payload is the UTF-8 encoded HTML, or empty if that is null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the row with the highest page id is written as a
    response and the rest as revisits of it. Null ids sort lowest, and duplicate rows with the
    response's id and URL are also written as responses.

    Returns the captures in ``CAPTURE_SCHEMA``, with the location of each ``record`` and, for
    revisits, of the original ``response``. Other input columns are not read.
    """
    archive_dir = qualify_path(pages.sparkSession, archive_dir)
    warc_date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    page = F.struct(
        F.col("page_id").cast("long").alias("page_id"),
        F.make_valid_utf8("url").alias("url"),
    )
    payload = F.coalesce("html", F.lit("")).cast("binary")
    is_dedup_eligible = F.length(payload) >= min_revisit_bytes
    digest = F.when(is_dedup_eligible, F.unhex(F.sha2(payload, 256)))
    payloads = pages.select(
        page.alias("page"), digest.alias("digest"), payload.alias("payload")
    )
    by_digest = payloads.groupBy("digest").agg(
        F.max("page").alias("last"), F.count("*").alias("n")
    )
    duplicates = checkpoint_frame(by_digest.where(F.col("n") > 1))
    original = F.when(F.col("page") != F.col("last"), F.col("last")).alias("original")
    to_write = payloads.join(prepare_join_side(duplicates), "digest", "left")
    to_write = to_write.select("page", "digest", original, "payload")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(MemberWriter(archive_dir, ".warc.gz", file_bytes)) as writer:
            for batch in batches:
                page_pairs = zip(
                    batch["page"].to_pylist(), batch["original"].to_pylist()
                )
                records = (
                    build_record(
                        Page(**current),
                        content.as_py(),
                        warc_date,
                        refers_to and Page(**refers_to),
                    )
                    for (current, refers_to), content in zip(
                        page_pairs, batch["payload"]
                    )
                )
                locations = pa.array(
                    [writer.append(record) for record in records], _ARROW_MEMBER_TYPE
                )
                yield batch.drop_columns("payload").append_column("record", locations)

    schema = (
        to_write.drop("payload")
        .withColumn("record", F.lit(None).cast(MEMBER_SCHEMA))
        .schema
    )
    written = checkpoint_frame(to_write.mapInArrow(write_partition, schema))
    originals = written.where(F.isnull("original")).join(
        duplicates, "digest", "left_semi"
    )
    responses = prepare_join_side(
        originals.groupBy("digest").agg(F.min("record").alias("response"))
    )
    response = F.when(F.isnotnull("original"), F.col("response")).alias("response")
    return written.join(responses, "digest", "left").select(
        "page.*", "record", response
    )


def read_captures(captures: DataFrame, archive_dir: str) -> DataFrame:
    """Fetch each capture with one range read, plus a second for a revisit's payload.

    Returns ``url`` and the parsed ``page_id``, ``record_type``, ``refers_to`` (the page id of a
    revisit's response) and full ``payload``. Each task reads its file ranges in offset order.
    """
    archive_dir = qualify_path(captures.sparkSession, archive_dir)
    schema = StructType.fromDDL(
        "url string, page_id long, record_type string, refers_to long, payload binary"
    )
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        with closing(MemberReader(archive_dir)) as record_reader, closing(
            MemberReader(archive_dir)
        ) as response_reader:
            for capture in (row for batch in batches for row in batch.to_pylist()):
                record = parse_record(
                    record_reader.read(MemberLocation(**capture["record"]))
                )
                if record.record_type == REVISIT:
                    response = parse_record(
                        response_reader.read(MemberLocation(**capture["response"]))
                    )
                    record = record._replace(payload=response.payload)
                rows.append({"url": capture["url"], **record._asdict()})
                batch_bytes += len(record.payload) + capture["record"]["length"]
                if batch_bytes >= _BYTES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    offset_bucket = F.floor(F.col("record.offset") / _BYTES_PER_RANGE)
    # Without an explicit count, Spark would size partitions by these small rows, not the records.
    num_partitions = int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    locations = captures.select("url", "record", "response").repartition(
        num_partitions, "record.file", offset_bucket
    )
    return locations.sortWithinPartitions("record").mapInArrow(read_partition, schema)

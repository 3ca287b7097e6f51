"""A two-level capture index sorted by SURT (reversed-host) URL key.

The lower level stores captures as CDXJ lines (key, timestamp and JSON) in compressed blocks. The
upper level is a sparse directory holding each block's first key and byte range. A lookup
binary-searches the directory and reads only the blocks that may contain its keys. The index is
sharded by key range, with one directory per shard, so neither level has to fit on one machine.
"""

import json
import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.llm.frames import checkpoint_frame
from lapsewatch.llm.urls import surt_key
from lapsewatch.llm.warc.archive import CAPTURE_SCHEMA
from lapsewatch.llm.warc.files import MemberLocation, MemberReader, MemberWriter
from lapsewatch.sources import storage

BLOCK_LINES = 1000

_MANIFEST_FILE = "shards.json"


class Shard(NamedTuple):
    """A shard's key range and the location of its block directory."""

    first_key: str
    last_key: str
    directory: MemberLocation


@dataclass(frozen=True)
class CaptureIndex:
    """A persisted capture index, with one shard per partition of the sorted captures."""

    folder: str
    shards: Sequence[Shard]

    @classmethod
    def build(
        cls,
        captures: DataFrame,
        index_dir: str,
        captured_at: datetime,
        block_lines: int = BLOCK_LINES,
    ) -> "CaptureIndex":
        """Write a new index. The manifest is written last, so a partial index cannot be opened.

        Any number of captures may share a key, and they may span multiple blocks or shards.
        """
        spark = captures.sparkSession
        index_dir = storage.qualify_path(spark, index_dir)
        timestamp = captured_at.astimezone(UTC).strftime("%Y%m%d%H%M%S")
        line = F.concat_ws(
            " ", surt_key(F.col("url")), F.lit(timestamp), F.to_json(F.struct("*"))
        )

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            lines = (line for batch in batches for line in batch["line"].to_pylist())
            if shard := _write_shard(lines, index_dir, block_lines):
                yield pa.record_batch({"shard": [json.dumps(shard)]})

        # Every key character sorts after the space delimiter, so sorting lines also sorts by key.
        sorted_lines = checkpoint_frame(captures.select(line.alias("line"))).orderBy(
            "line"
        )
        shard_rows = sorted_lines.mapInArrow(write_partition, "shard string").collect()
        storage.write_text(
            spark,
            f"{index_dir}/{_MANIFEST_FILE}",
            "\n".join(row.shard for row in shard_rows),
        )
        return cls.open(spark, index_dir)

    @classmethod
    def open(cls, spark: SparkSession, index_dir: str) -> "CaptureIndex":
        """Open an existing index by reading its shard manifest."""
        entries = map(
            json.loads,
            storage.read_text(spark, f"{index_dir}/{_MANIFEST_FILE}").splitlines(),
        )
        shards = [
            Shard(first, last, MemberLocation(*location))
            for first, last, location in entries
        ]
        return cls(storage.qualify_path(spark, index_dir), sorted(shards))

    def find_urls(self, urls: DataFrame, url_column: str = "url") -> DataFrame:
        """Look up captures by the URLs' SURT keys, returning each capture once.

        A null URL matches pages that have no URL.
        """
        keys = urls.select(surt_key(F.make_valid_utf8(url_column)).alias("low"))
        # A line's key ends with a space, so "!" (the next character) is the exclusive upper bound.
        return self._find(keys.withColumn("high", F.concat("low", F.lit("!"))))

    def find_domains(
        self, domains: DataFrame, domain_column: str = "domain"
    ) -> DataFrame:
        """Return the distinct captures for the given domains and their subdomains, on any port."""
        url = F.concat(F.lit("://"), domain_column)
        valid_domains = domains.where(F.col(domain_column) != "")
        hosts = valid_domains.select(
            F.substring_index(surt_key(url), ")", 1).alias("host")
        )
        # In a SURT key, the host is followed by a path, subdomain or port delimiter.
        prefixes = hosts.withColumn("mark", F.explode(F.lit([")", ",", ":"])))
        ranges = prefixes.selectExpr(
            "host || mark AS low", "host || chr(ascii(mark) + 1) AS high"
        )
        return self._find(ranges).distinct()

    def _find(self, ranges: DataFrame) -> DataFrame:
        """Return the captures in each half-open key range [``low``, ``high``)."""
        index_dir, shards = self.folder, self.shards
        first_keys = [shard.first_key for shard in shards]
        last_keys = [shard.last_key for shard in shards]

        @F.arrow_udf("array<int>")
        def find_shard_ids(lows: pa.Array, highs: pa.Array) -> pa.Array:
            bounds = zip(lows.to_pylist(), highs.to_pylist())
            return pa.array(
                [
                    range(bisect_left(last_keys, low), bisect_left(first_keys, high))
                    for low, high in bounds
                ],
                pa.list_(pa.int32()),
            )

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            key_ranges = (
                row for batch in batches for row in zip(*batch.to_pydict().values())
            )
            lines = _scan_key_ranges(index_dir, shards, key_ranges)
            while chunk := list(islice(lines, BLOCK_LINES)):
                yield pa.record_batch(
                    {"capture": [line.split(" ", 2)[2] for line in chunk]}
                )

        shard_ranges = ranges.distinct().withColumn(
            "shard", F.explode(find_shard_ids("low", "high"))
        )
        sorted_ranges = checkpoint_frame(
            shard_ranges.select("shard", "low", "high")
        ).orderBy("shard", "low")
        matches = sorted_ranges.mapInArrow(scan_partition, "capture string")
        return matches.select(F.inline(F.array(F.from_json("capture", CAPTURE_SCHEMA))))


def _scan_key_ranges(
    index_dir: str, shards: Sequence[Shard], key_ranges: Iterator[tuple[int, str, str]]
) -> Iterator[str]:
    """Yield the lines in each range. With sorted ranges, each directory and block is read once."""
    current_shard_id = current_block = None
    with closing(MemberReader(index_dir)) as reader:
        for shard_id, low, high in key_ranges:
            if shard_id != current_shard_id:
                first_keys, blocks = zip(
                    *json.loads(reader.read(shards[shard_id].directory))
                )
                current_shard_id = shard_id
            # Start one block early, since the preceding block may overlap the range.
            start = max(bisect_left(first_keys, low) - 1, 0)
            for block in blocks[start : bisect_left(first_keys, high)]:
                if block != current_block:
                    lines = (
                        reader.read(MemberLocation(*block)).decode().split("\n")[:-1]
                    )
                    current_block = block
                yield from lines[bisect_left(lines, low) : bisect_left(lines, high)]


def _write_shard(
    lines: Iterator[str], index_dir: str, block_lines: int
) -> Shard | None:
    directory = []
    with closing(MemberWriter(index_dir, ".cdxj.gz", math.inf)) as writer:
        while block := list(islice(lines, block_lines)):
            first_key, last_key = (
                line.partition(" ")[0] for line in (block[0], block[-1])
            )
            directory.append(
                (first_key, writer.append("\n".join([*block, ""]).encode()))
            )
    if not directory:
        return None
    with closing(MemberWriter(index_dir, ".directory.json.gz", math.inf)) as writer:
        return Shard(
            directory[0][0], last_key, writer.append(json.dumps(directory).encode())
        )

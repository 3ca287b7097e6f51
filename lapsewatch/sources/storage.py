"""Shared storage for results and for intermediate data that must survive executor loss.

Paths are resolved through the Hadoop FileSystem API, so any store Spark can write to is supported.
"""

import atexit
import hashlib
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing, contextmanager
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.session import is_local

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_FINISHED = "_FINISHED"
_COPY_BUFFER_BYTES = 1 << 20


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory.

    Only a local session may leave it unset, which creates a temporary directory deleted on exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise ValueError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="lapsewatch-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/lapsewatch/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a scratch directory under the checkpoint directory and delete it on context exit."""
    scratch_dir = new_scratch_path(spark, purpose)
    fs, hadoop_path = _get_fs_and_path(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    try:
        yield scratch_dir
    finally:
        fs.delete(hadoop_path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_checkpoint_dir(spark))
    return df.checkpoint()


def write_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a new Parquet table and read it back. Fail if the path already exists."""
    df.write.partitionBy(*partition_by).parquet(path)
    return _read_back(df, path)


def create_dir_if_absent(
    spark: SparkSession, path: str, write_fn: Callable[[str], object]
) -> None:
    """If ``path`` is absent, have ``write_fn`` write a staging directory, then rename it to ``path``.

    An interrupted run leaves no partial output at ``path``, so the next run retries this step.
    """
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        return
    staging_dir = f"{hadoop_path.getParent().toString()}/_draft-{uuid.uuid4().hex}"
    write_fn(staging_dir)
    if not fs.rename(_get_fs_and_path(spark, staging_dir)[1], hadoop_path):
        raise OSError(f"could not move {staging_dir} to {path}")


def write_table_if_absent(
    spark: SparkSession, path: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Return the Parquet table at ``path``, computing and writing it first if it does not exist."""
    create_dir_if_absent(
        spark, path, lambda staging_dir: compute().write.parquet(staging_dir)
    )
    return spark.read.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite only the partitions present in ``df`` and return the full table."""
    if not partition_by:
        raise ValueError("name at least one partition column")
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_by).parquet(path)
    return _read_back(df, path)


def overwrite_partition(
    df: DataFrame, path: str, column: str, value: object
) -> DataFrame:
    """Overwrite only the partition ``column=value`` with ``df`` and return that partition's rows."""
    table = overwrite_partitions(df.withColumn(column, F.lit(value)), path, column)
    return table.where(F.col(column) == value).drop(column)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so that it resolves the same way on every node."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_dir(spark: SparkSession, directory: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def mark_finished(spark: SparkSession, directory: str) -> None:
    """Add a completion marker to a fully written directory."""
    touch(spark, f"{directory}/{_FINISHED}")


def is_finished(spark: SparkSession, directory: str) -> bool:
    """Return whether the directory contains the completion marker from :func:`mark_finished`."""
    return exists(spark, f"{directory}/{_FINISHED}")


def get_file_sizes(df: DataFrame) -> dict[str, int]:
    """Return the size in bytes of each input file, keyed by path."""
    files = [unquote(uri) for uri in df.inputFiles()]
    listing = df.sparkSession.read.format("binaryFile").load(files)
    return dict(listing.select("path", "length").collect())


def fingerprint_input_files(df: DataFrame) -> str:
    """Return a fingerprint that changes when an input file is added, removed or resized.

    A DataFrame with no input files gets a random fingerprint on every call.
    """
    files = sorted(get_file_sizes(df).items())
    return (
        hashlib.sha256(repr(files).encode()).hexdigest()[:32]
        if files
        else uuid.uuid4().hex
    )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file. Fail if the path already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def concatenate_files(
    spark: SparkSession, part_paths: Sequence[str], path: str
) -> None:
    """Concatenate part files, in order, into a new file.

    On a mounted file system, one task per part copies it to its offset in parallel. Other stores
    allow only one writer per file, so the parts are streamed sequentially.
    """
    fs, hadoop_path = _get_fs_and_path(spark, path)
    sources = [_get_fs_and_path(spark, part_path) for part_path in part_paths]
    if any(
        path_fs.getUri().getScheme() != "file" for path_fs, _ in [(fs, path), *sources]
    ):
        copy_bytes = spark._jvm.org.apache.hadoop.io.IOUtils.copyBytes
        with closing(fs.create(hadoop_path, False)) as output_file:
            for source_fs, source_path in sources:
                with closing(source_fs.open(source_path)) as part_file:
                    copy_bytes(part_file, output_file, _COPY_BUFFER_BYTES)
        return

    output_path = fs.makeQualified(hadoop_path).toUri().getPath()

    def copy_to_offset(copy_task: tuple[str, int]) -> None:
        local_path, offset = copy_task
        with open(local_path, "rb") as part_file, open(
            output_path, "r+b"
        ) as output_file:
            output_file.seek(offset)
            shutil.copyfileobj(part_file, output_file)

    statuses = [
        source_fs.getFileStatus(source_path) for source_fs, source_path in sources
    ]
    *offsets, total_size = accumulate(
        (status.getLen() for status in statuses), initial=0
    )
    fs.mkdirs(hadoop_path.getParent())
    with open(output_path, "xb") as output_file:
        output_file.truncate(total_size)
    local_paths = [status.getPath().toUri().getPath() for status in statuses]
    copy_tasks = list(zip(local_paths, offsets, strict=True))
    spark.sparkContext.parallelize(copy_tasks, max(len(copy_tasks), 1)).foreach(
        copy_to_offset
    )


def _read_back(df: DataFrame, path: str) -> DataFrame:
    stored = df.sparkSession.read.schema(df.schema).parquet(path)
    return stored if stored.columns == df.columns else stored.select(*df.columns)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )

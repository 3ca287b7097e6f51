"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from lapsewatch.session import temporary_settings
from lapsewatch.sources.storage import materialize

BROADCAST_BYTES = 32 << 20
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_ROW_OVERHEAD_BYTES = 32
_CHECKPOINT_CONF = {
    # Upstream shuffle files are no longer needed once the checkpoint is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Arrow batches are held off-heap twice: in the executor and in its Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def checkpoint_frame(df: DataFrame) -> DataFrame:
    """Checkpoint to shared storage, limiting memory use and cleaning up shuffle files."""
    with temporary_settings(df.sparkSession, _CHECKPOINT_CONF):
        return materialize(df.select("*"))


def prepare_join_side(df: DataFrame) -> DataFrame:
    """Checkpoint the smaller side of a join and add a join hint based on its estimated size.

    Up to ``BROADCAST_BYTES`` it is broadcast, which avoids shuffling the other side. Larger inputs
    use a sort-merge join, where adaptive query execution splits skewed partitions.
    """
    checkpointed = checkpoint_frame(df)
    row_bytes = F.octet_length(F.struct("*").cast("string")) + _ROW_OVERHEAD_BYTES
    total_bytes = checkpointed.select(F.sum(row_bytes)).first()[0] or 0
    return checkpointed.hint("broadcast" if total_bytes <= BROADCAST_BYTES else "merge")


def carried(df: DataFrame) -> Column:
    """Pack all columns into a ``carried`` struct to avoid name collisions with working columns."""
    return F.struct(*map(_quote_identifier, df.columns)).alias("carried")


def restore_columns(df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Unpack ``carried`` and append ``extra_columns``, replacing any columns of the same name.

    The struct is unpacked with a generator because Spark 4.1 can lose individually extracted
    fields when it pushes the extraction below other generators.
    """
    fields = df.schema["carried"].dataType
    positional_schema = StructType(
        [StructField(str(i), field.dataType) for i, field in enumerate(fields)]
    )
    positional_extras = {
        str(i): column
        for i, column in enumerate(extra_columns.values(), start=len(fields))
    }
    unpacked = F.inline(F.array(F.col("carried").cast(positional_schema)))
    positional_df = df.withColumns(positional_extras).select(
        unpacked, *positional_extras
    )
    names = [*fields.names, *extra_columns]
    last_indices = {name.lower(): i for i, name in enumerate(names)}
    return positional_df.select(
        [positional_df[i].alias(names[i]) for i in last_indices.values()]
    )


def row_key(id_column: str, content: Column | str) -> Column:
    """Build a compact join key from the id and a content hash, as ids may be null or duplicated."""
    return F.struct(F.col(id_column).alias("id"), F.xxhash64(content).alias("content"))


def evaluate_once(expr: Column) -> Column:
    """Evaluate an expensive expression only once per row.

    The optimizer inlines a projected expression into the filters and lambda bodies that use it,
    where it would be re-evaluated for each use or element. Generator output is never inlined.
    """
    return F.explode(F.array(expr))


def uniform(*keys: Column | str) -> Column:
    """Hash the keys to a deterministic pseudo-random number in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*keys), 12) + 0.5) / float(1 << 52)


def index_array(length: Column) -> Column:
    """Return the array ``[0, ..., length - 1]``, which is empty if ``length`` is 0."""
    return F.when(length > 0, F.sequence(F.lit(0), length - 1)).otherwise(F.array())


def array_sum(values: Column) -> Column:
    """Sum a numeric array as a double."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"

"""Ingest external CSV exports as typed tables and audit values that fail to parse."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.concurrency import map_concurrently
from lapsewatch.defaults import MISSING_TOKEN
from lapsewatch.functions.temporal import epoch_seconds
from lapsewatch.sources.csv_files import Export
from lapsewatch.sources.storage import write_table
from lapsewatch.sources.tables import table_path, union_all

REJECTED = "rejected_columns"


def land_tables(
    spark: SparkSession, root: str, mapping: Mapping[str, Export], output: str
) -> DataFrame:
    """Write each mapped export to ``<output>/<table>.parquet``, parsing once and keeping all rows.

    A value is rejected if it parses to null but is neither empty nor the missing-value token.
    Each written row lists its ``rejected_columns``. Returns one audit row per non-string column,
    where ``value_sum`` is a control total with dates as epoch days and timestamps as epoch seconds.
    """

    def land_table(name: str) -> DataFrame:
        raw = mapping[name].read_text(spark, root, name)
        with_raw_values = raw.withColumn("_texts", F.struct("*"))
        typed = with_raw_values.withColumns(mapping[name].typed_columns(name))
        dtypes = {
            column: dtype
            for column, dtype in typed.drop("_texts").dtypes
            if dtype != "string"
        }
        rejected_columns = F.array_compact(
            F.array(*map(_column_name_if_rejected, dtypes))
        )
        audited = typed.withColumn(REJECTED, rejected_columns).drop("_texts")
        stored_table = write_table(audited, table_path(output, name))
        column_audits = F.array(
            *[_column_audit_struct(column, dtype) for column, dtype in dtypes.items()]
        )
        totals = stored_table.agg(column_audits.alias("accounts"))
        return totals.select(F.lit(name).alias("table_name"), F.inline("accounts"))

    return union_all(map_concurrently(spark, land_table, mapping))


def _column_name_if_rejected(column: str) -> Column:
    has_raw_value = ~F.col("_texts")[column].isin("", MISSING_TOKEN)
    return F.when(F.isnull(column) & has_raw_value, column)


def _column_audit_struct(column: str, dtype: str) -> Column:
    to_numeric = {"date": F.unix_date, "timestamp_ntz": epoch_seconds}.get(
        dtype, lambda x: x
    )
    return F.struct(
        F.lit(column).alias("column_name"),
        F.count("*").alias("row_count"),
        F.count_if(F.isnull(column)).alias("null_count"),
        F.count_if(F.array_contains(REJECTED, column)).alias("rejected_count"),
        F.sum(to_numeric(F.col(column)).cast("decimal(38,2)")).alias("value_sum"),
    )

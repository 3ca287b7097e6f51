"""Jobs that load, validate and archive the raw exports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.concurrency import map_concurrently
from lapsewatch.defaults import CUSTOMER_ID_COL, VALIDATION_DATE
from lapsewatch.functions.aggregates import alias_expressions
from lapsewatch.operators import column_audit, quality, sketches
from lapsewatch.sources import complaint_files, csv_files, exports
from lapsewatch.sources.archive import FACT_TIME_COLUMNS, MONTH_COLUMN, FactArchive
from lapsewatch.sources.schemas import EXTRACT_TABLES
from lapsewatch.sources.storage import new_scratch_path
from lapsewatch.sources.tables import read_table, read_tables, union_all


def load_source_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the five tables as CSV, load them by name and return per-column statistics."""
    csv_dir = output or new_scratch_path(spark, "csv")
    csv_files.export_extract(spark, data_dir, csv_dir)
    return column_audit.compute_column_stats(csv_files.load_tables(spark, csv_dir))


def infer_source_schemas(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the five tables as CSV and infer each column's type from the files alone.

    If ``kind_without_na`` differs from ``kind``, the column is inferred as text only because it
    contains the missing-value token.
    """
    csv_dir = output or new_scratch_path(spark, "csv")
    csv_files.export_extract(spark, data_dir, csv_dir)
    return column_audit.infer_column_types(csv_files.load_as_text(spark, csv_dir))


def land_exports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the CSV files in a folder's ``mapping.json`` as typed tables, and account for them.

    An unreadable cell becomes null and is counted; it never stops the load.
    """
    mapping = csv_files.read_mapping(spark, data_dir)
    if not mapping:
        raise FileNotFoundError(f"{data_dir}/mapping.json is missing or lists no table")
    return exports.land_tables(
        spark, data_dir, mapping, output or new_scratch_path(spark, "tables")
    )


def ingest_complaint_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write valid complaint lines, quarantine invalid ones and return each line's parse result."""
    lines = read_table(spark, data_dir, "complaint_file_lines")
    loaded = complaint_files.load_lines(
        lines, output or new_scratch_path(spark, "complaint-lines")
    )
    return union_all(loaded).select(
        "line_id",
        "status",
        "complaint_id",
        CUSTOMER_ID_COL,
        "complaint_date",
        "product_id",
        "complaint_type_id",
        "feedback_desc",
    )


def validate_source_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count the raw rows that violate each key, date and amount rule, and write their IDs."""
    tables = read_tables(spark, data_dir, EXTRACT_TABLES)
    path = output or new_scratch_path(spark, "offenders")
    return quality.validate(tables, quality.extract_rules(), path)


def customer_key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile customer IDs across the three main tables to show which each join type drops."""
    tables = read_tables(spark, data_dir, ("customers", "subscriptions", "complaints"))
    return quality.key_coverage(**tables)


def approx_heavy_customers(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find heavy hitters: customers with more than ``share`` of all subscriptions or complaints."""

    def find_table_heavy_hitters(name: str) -> DataFrame:
        heavy_hitters = sketches.find_heavy_hitters(
            read_table(spark, data_dir, name), CUSTOMER_ID_COL, share
        )
        return heavy_hitters.selectExpr(
            f"'{name}' AS table_name",
            CUSTOMER_ID_COL,
            "row_count",
            "key_rows AS row_estimate",
        )

    return union_all(
        map_concurrently(
            spark, find_table_heavy_hitters, ("subscriptions", "complaints")
        )
    )


def archive_facts_as_of(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: date = VALIDATION_DATE,
) -> DataFrame:
    """Archive subscriptions and complaints by month and summarise each month up to ``as_of``."""
    archive = FactArchive(spark, output or new_scratch_path(spark, "archive"))

    def archive_and_summarise(name: str) -> DataFrame:
        archive.write(name, read_table(spark, data_dir, name))
        aggregations = {
            "row_count": "count(*)",
            "customer_count": f"count(DISTINCT {CUSTOMER_ID_COL})",
            "last_day": f"date(max({FACT_TIME_COLUMNS[name]}))",
        }
        by_month = archive.read(name, as_of).groupBy(
            F.lit(name).alias("table_name"), MONTH_COLUMN
        )
        return by_month.agg(*alias_expressions(aggregations))

    return union_all(map_concurrently(spark, archive_and_summarise, FACT_TIME_COLUMNS))

"""Fact tables partitioned by month, so point-in-time reads can prune later partitions."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.operators.point_in_time import filter_as_of
from lapsewatch.sources import storage
from lapsewatch.sources.schemas import SCHEMAS

MONTH_COLUMN = "month_start"

# Event-time column of each fact table.
FACT_TIME_COLUMNS = {"subscriptions": "start_date", "complaints": "complaint_date"}


@dataclass(frozen=True)
class FactArchive:
    """Archive of fact tables partitioned by month. Undated rows go to the null partition."""

    spark: SparkSession
    root: str

    def write(self, name: str, facts: DataFrame) -> None:
        """Write complete months of a raw table, overwriting existing partitions for those months.

        Rebalancing writes a small partition as one file and splits a large one across tasks.
        """
        facts_with_month = facts.withColumn(
            MONTH_COLUMN, F.trunc(F.col(FACT_TIME_COLUMNS[name]).cast("date"), "month")
        )
        storage.overwrite_partitions(
            facts_with_month.hint("rebalance", MONTH_COLUMN),
            f"{self.root}/{name}",
            MONTH_COLUMN,
        )

    def read(self, name: str, as_of: date) -> DataFrame:
        """Read facts up to and including ``as_of``, with the ``month_start`` partition column."""
        reader = self.spark.read.schema(f"{SCHEMAS[name]}, {MONTH_COLUMN} date")
        facts = reader.parquet(f"{self.root}/{name}").where(
            F.col(MONTH_COLUMN) <= as_of
        )
        return filter_as_of(facts, FACT_TIME_COLUMNS[name], as_of)

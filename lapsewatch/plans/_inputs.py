"""Input loaders shared across jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.models.churn_model import Experiment
from lapsewatch.operators import cleaning
from lapsewatch.sources.tables import read_table, read_tables


def subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load cleaned subscriptions. IDs, dates and statuses need no cleaning and can be read raw."""
    return cleaning.clean_subscriptions(read_table(spark, data_dir, "subscriptions"))


def complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load cleaned complaints."""
    return cleaning.clean_complaints(read_table(spark, data_dir, "complaints"))


def load_customer_tables(spark: SparkSession, data_dir: str) -> cleaning.CustomerTables:
    """Load customers with their cleaned subscriptions and complaints."""
    raw_tables = read_tables(spark, data_dir, cleaning.CustomerTables._fields)
    return cleaning.clean_customer_tables(raw_tables)


def build_experiment(
    spark: SparkSession, data_dir: str, **split_dates: date
) -> Experiment:
    """Build an experiment from a ``train`` snapshot date and an optional ``validation`` date."""
    return Experiment(load_customer_tables(spark, data_dir), split_dates)

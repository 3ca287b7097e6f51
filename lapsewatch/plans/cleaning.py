"""Jobs that clean the source tables and query them with SQL."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.defaults import CUSTOMER_ID_COL, UNKNOWN_CODE
from lapsewatch.functions.temporal import from_epoch_days, to_epoch_days
from lapsewatch.operators import cleaning, missing
from lapsewatch.plans import _inputs
from lapsewatch.sources.tables import read_table
from lapsewatch.sources.views import sql_over_views

YEARLY_PRODUCT_REPORT = f"""
    WITH sold AS (
        SELECT product_name, year(start_date) AS report_year, count(*) AS subscription_count,
               sum(renewed) AS renewed_count, sum(total_price) AS price_total
        FROM clean_subscriptions WHERE start_date IS NOT NULL GROUP BY ALL
    ), criticised AS (
        SELECT product_name, year(complaint_date) AS report_year, count(*) AS complaint_count,
               count_if(solution_type_id = {UNKNOWN_CODE}) AS unsolved_count
        FROM clean_complaints WHERE complaint_date IS NOT NULL GROUP BY ALL
    )
    SELECT coalesce(s.product_name, c.product_name) AS product_name,
           coalesce(s.report_year, c.report_year) AS report_year,
           coalesce(subscription_count, 0) AS subscription_count,
           coalesce(renewed_count, 0) AS renewed_count,
           price_total,
           coalesce(complaint_count, 0) AS complaint_count,
           coalesce(unsolved_count, 0) AS unsolved_count
    FROM sold s FULL JOIN criticised c
        ON s.product_name <=> c.product_name AND s.report_year = c.report_year
"""


def clean_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed subscriptions with imputed extra meals, renewal flag, duration and meals per day."""
    return _inputs.subscriptions(spark, data_dir).select(
        "subscription_id",
        CUSTOMER_ID_COL,
        "start_date",
        "end_date",
        "meals_regular",
        "meals_exceptional",
        "renewed",
        "payment_status",
        "product_name",
        *cleaning.AMOUNT_COLS,
        "duration_days",
        "meals_per_day",
    )


def clean_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complaints with typed codes and missing-value tokens replaced by defaults."""
    return _inputs.complaints(spark, data_dir).drop("loaded_on")


def clean_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deliveries with a missing delivery class treated as a separate category."""
    return cleaning.clean_deliveries(read_table(spark, data_dir, "deliveries"))


def impute_exceptional_meals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing ``meals_exceptional`` values with the mean per ``meals_regular`` group."""
    subscriptions = read_table(spark, data_dir, "subscriptions")
    meals = subscriptions.select(
        "subscription_id", "meals_regular", "meals_exceptional"
    )
    return missing.impute_group_mean(meals, "meals_exceptional", by="meals_regular")


def epoch_day_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert complaint and load dates to epoch days, then restore the complaint timestamp."""
    epoch_days = read_table(spark, data_dir, "complaints").select(
        "complaint_id",
        to_epoch_days(F.col("complaint_date")).alias("complaint_day"),
        to_epoch_days(F.col("loaded_on")).alias("loaded_day"),
    )
    return epoch_days.withColumn(
        "restored_date", from_epoch_days(F.col("complaint_day"))
    )


def sql_over_clean_views(
    spark: SparkSession, data_dir: str, query: str = YEARLY_PRODUCT_REPORT
) -> DataFrame:
    """Run SQL over the cleaned tables; by default, a yearly report of sales and complaints.

    The views are ``clean_subscriptions``, ``clean_complaints`` and ``clean_deliveries``.
    """
    return sql_over_views(
        spark,
        query,
        clean_subscriptions=_inputs.subscriptions(spark, data_dir),
        clean_complaints=_inputs.complaints(spark, data_dir),
        clean_deliveries=clean_deliveries(spark, data_dir),
    )

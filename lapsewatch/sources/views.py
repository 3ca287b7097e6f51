"""SQL access to DataFrames."""

from pyspark.sql import DataFrame, SparkSession


def sql_over_views(spark: SparkSession, query: str, **tables: DataFrame) -> DataFrame:
    """Register each DataFrame as a temporary view named after its keyword, then run the query.

    The views remain registered for later statements. They are not materialized, so predicate
    pushdown and column pruning still apply.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)

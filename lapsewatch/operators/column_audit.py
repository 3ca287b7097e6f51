"""Profile every column of multiple tables, scanning each table once."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.defaults import MISSING_TOKEN
from lapsewatch.functions import parsing
from lapsewatch.functions.aggregates import alias_expressions, sum_if
from lapsewatch.sources.tables import create_local_dataframe, union_all

# Bit flag for each type that can be inferred from a string, narrowest type first.
TYPE_BITMASKS = {"integer": 1, "number": 2, "date": 4, "timestamp": 8}


def compute_column_stats(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows, empty values, NA tokens, exact distinct values and text characters per column."""
    stat_aggs = {
        "row_count": "sum(copies)",
        "empty_count": sum_if("value IS NULL OR value = ''", "copies"),
        "na_count": sum_if(f"value = '{MISSING_TOKEN}'", "copies"),
        "distinct_count": "count_if(value != '')",
        "char_count": "sum(length(value) * copies)",
    }
    value_counts = (
        _unpivot_tables(tables)
        .groupBy("column_id", "value")
        .agg(F.count("*").alias("copies"))
    )
    return (
        _build_column_index(tables)
        .join(
            value_counts.groupBy("column_id").agg(*alias_expressions(stat_aggs)),
            "column_id",
            "left",
        )
        .withColumn("char_count", F.when(F.col("is_text"), F.col("char_count")))
        .select("table_name", "column_name", *stat_aggs)
        .fillna(0)
    )


def infer_column_types(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Infer each string column's narrowest type, with and without the missing-value token.

    Empty values are ignored. Columns with no compatible type or no values fall back to ``string``.
    """
    mask_aggs = {
        "kind": F.bit_and("kinds"),
        "kind_without_na": F.bit_and(
            F.when(~parsing.is_missing(F.col("value")), F.col("kinds"))
        ),
    }
    type_masks = (
        _unpivot_tables(tables)
        .where("value != ''")
        .withColumn("kinds", _compatible_type_mask(F.col("value")))
        .groupBy("column_id")
        .agg(*alias_expressions(mask_aggs))
    )
    type_exprs = {name: _narrowest_type(F.col(name)) for name in mask_aggs}
    joined_df = _build_column_index(tables).join(type_masks, "column_id", "left")
    return joined_df.select(
        "table_name", "column_name", "column_no", *alias_expressions(type_exprs)
    )


def _compatible_type_mask(text: Column) -> Column:
    is_integer = (
        parsing.matches(text, parsing.INTEGER_PATTERN)
        & text.try_cast("bigint").isNotNull()
    )
    matches_timestamp = parsing.matches(
        text, rf"{parsing.DATE_PATTERN} {parsing.TIME_PATTERN}(?:\.[0-9]{{1,6}})?"
    )
    return (
        F.when(is_integer, TYPE_BITMASKS["integer"] | TYPE_BITMASKS["number"])
        .when(
            parsing.matches(text, parsing.DECIMAL_PATTERN, padded=True),
            TYPE_BITMASKS["number"],
        )
        .when(parsing.parse_date(text).isNotNull(), TYPE_BITMASKS["date"])
        .when(
            matches_timestamp & text.try_cast("timestamp_ntz").isNotNull(),
            TYPE_BITMASKS["timestamp"],
        )
        .otherwise(0)
    )


def _narrowest_type(type_mask: Column) -> Column:
    candidates = [
        F.when(type_mask.bitwiseAND(bit) != 0, type_name)
        for type_name, bit in TYPE_BITMASKS.items()
    ]
    return F.coalesce(*candidates, F.lit("string"))


def _build_column_index(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per column, with a ``column_id`` that is sequential across all tables."""
    columns = [
        (table_name, column_name, column_no, data_type == "string")
        for table_name, table in tables.items()
        for column_no, (column_name, data_type) in enumerate(table.dtypes, start=1)
    ]
    return create_local_dataframe(
        next(iter(tables.values())).sparkSession,
        [(column_id, *column) for column_id, column in enumerate(columns)],
        "column_id int, table_name string, column_name string, column_no int, is_text boolean",
    )


def _unpivot_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot all tables into ``(column_id, value)`` rows, casting values to strings."""
    unpivoted_dfs, first_id = [], 0
    for table in tables.values():
        column_ids = range(first_id, first_id + len(table.columns))
        first_id = column_ids.stop
        if column_ids:
            stack_args = ", ".join(
                f"{column_id}, string(c{column_id})" for column_id in column_ids
            )
            renamed_df = table.toDF(*[f"c{column_id}" for column_id in column_ids])
            unpivoted_dfs.append(
                renamed_df.selectExpr(
                    f"stack({len(column_ids)}, {stack_args}) AS (column_id, value)"
                )
            )
    return union_all(unpivoted_dfs)

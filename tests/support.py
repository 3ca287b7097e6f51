"""Helpers to build input tables and to compare results."""

import math
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lapsewatch.plans.sql import load_statement
from lapsewatch.sources.schemas import SCHEMAS

# Disable broadcast joins and partition coalescing so small tables are planned like large ones.
FORCE_SHUFFLE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def make_arrow_table(name: str, records: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named raw schema, filling omitted columns with null."""
    return pa.Table.from_pylist(
        list(records), to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def make_raw_table(spark: SparkSession, name: str, *records: Mapping) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(name, records), StructType.fromDDL(SCHEMAS[name])
    )


def write_tables(output_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all raw tables as Parquet files; omitted tables are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def query_duckdb(data_dir: str, sql: str, tables: Iterable[str] = SCHEMAS) -> pa.Table:
    with duckdb.connect() as connection:
        for name in tables:
            connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return pa.table(connection.sql(sql))


def run_named_statement(data_dir: str, name: str) -> pa.Table:
    """Run one of the library's SQL statements in DuckDB and return the result."""
    return query_duckdb(data_dir, load_statement(name))


def rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return rows as sorted tuples, comparing float columns last to tolerate rounding errors."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    is_float = [pa.types.is_floating(field.type) for field in table.schema]
    sort_indices = sorted(range(table.num_columns), key=is_float.__getitem__)
    tuples = zip(*[column.to_pylist() for column in table.columns], strict=True)
    return sorted(
        tuples, key=lambda row: [(row[i] is not None, row[i]) for i in sort_indices]
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, with a 1e-9 tolerance for floats."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(rows(actual), rows(expected), strict=True):
        assert got == wanted or all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"


def pairwise_auc(scores: Iterable[float], labels: Iterable[int]) -> float | None:
    """Compute ROC AUC by comparing every positive example with every negative example."""
    scores = np.array(list(scores), dtype=float)
    labels = np.array(list(labels))
    margins = np.subtract.outer(scores[labels == 1], scores[labels == 0])
    return float((np.sign(margins).mean() + 1) / 2) if margins.size else None


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted

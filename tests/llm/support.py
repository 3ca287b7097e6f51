"""Synthetic corpora and reference implementations for testing the operators."""

import random
import re
from collections.abc import Callable, Sequence
from itertools import combinations

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lapsewatch.sources.tables import create_local_dataframe
from tests.support import physical_plan

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "two\u00a0joined words",
    "ÄÖ \x00 𝒳 字\n\nlast",
]


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a DataFrame with at most three partitions from ``(doc_id, text)`` pairs."""
    return create_local_dataframe(spark, rows, "doc_id long, text string").coalesce(3)


def generate_random_words(
    rng: random.Random, length: int, vocab_size: int = 5000
) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}x" for _ in range(length)]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_connected_components(
    ids: Sequence, has_edge: Callable[[int, int], bool]
) -> list[tuple]:
    """Return each row's component id (minimum non-null id) and degree by comparing all pairs."""
    components = [{row} for row in range(len(ids))]
    degrees = [0] * len(ids)
    for a, b in combinations(range(len(ids)), 2):
        if has_edge(a, b):
            degrees[a] += 1
            degrees[b] += 1
            if components[a] is not components[b]:
                components[a] |= components[b]
                for row in components[b]:
                    components[row] = components[a]
    member_ids_by_row = [
        [ids[row] for row in members if ids[row] is not None] for members in components
    ]
    return [
        (min(member_ids, default=None), degree)
        for member_ids, degree in zip(member_ids_by_row, degrees, strict=True)
    ]


def ordered(rows) -> list[tuple]:
    """Return the rows as sorted tuples, with nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def run_sql(sql: str, **tables: DataFrame) -> pa.Table:
    with duckdb.connect() as connection:
        for name, table in tables.items():
            connection.register(name, table.toArrow())
        return pa.table(connection.sql(sql))


def uses_python_workers(df: DataFrame) -> bool:
    return bool(re.search("Python|Pandas|Arrow", physical_plan(df)))

"""Encode snapshot rows as feature vectors, using a single layout fitted on the training data."""

import json
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.concurrency import run_concurrently
from lapsewatch.models.selection import screen_features
from lapsewatch.operators.joins import size_aware_join
from lapsewatch.operators.ordering import with_row_numbers
from lapsewatch.operators.snapshots import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from lapsewatch.sources.storage import materialize

FEATURES_COL = "features"

# Limits memory use: every task holds the category list, and tree learners store one bin per slot
# per row.
MAX_CATEGORIES = 100_000


class Slot(NamedTuple):
    """A position in the feature vector and its source feature."""

    name: str
    kind: str
    feature: str


def index_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Index each column's non-null values from 0, by descending frequency, then string value."""
    counts = _category_counts(df, columns)
    ranked = with_row_numbers(counts, "place", _frequency_desc_order(), ["column_name"])
    return ranked.selectExpr(*counts.columns, "int(place - 1) AS category_index")


def with_dummy_slots(
    df: DataFrame, train_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add each column's one-hot index (``_slot``) and number of dummy variables (``_width``).

    The slot is null for the last category from :func:`index_categories`, and for null and unseen
    values. Categories are joined rather than collected, so there is no cardinality limit.
    """
    indexes = materialize(index_categories(train_df, columns))
    widths = dict(indexes.groupBy("column_name").agg(F.max("category_index")).collect())
    encoded = df
    for name in columns:
        width = widths.get(name, 0)
        categories = indexes.where(
            (F.col("column_name") == name) & (F.col("category_index") < width)
        )
        slots = categories.selectExpr(
            "category AS _category", f"category_index AS `{name}_slot`"
        )
        keyed = encoded.withColumn("_category", F.col(name).cast("string"))
        joined = size_aware_join(keyed, slots, "_category", "left").drop("_category")
        encoded = joined.withColumn(f"{name}_width", F.lit(width))
    return encoded


def validate_cardinality(
    df: DataFrame, columns: Sequence[str], max_categories: int
) -> None:
    """Raise ``ValueError`` if the columns' total cardinality exceeds ``max_categories``."""
    if columns:
        _check_category_limit(
            _category_counts(df, columns).count(), columns, max_categories
        )


def fit_dummy_categories(
    df: DataFrame, columns: Sequence[str], max_categories: int = MAX_CATEGORIES
) -> dict[str, list[str]]:
    """Return each column's categories in :func:`index_categories` order, dropping the last one.

    Categories are stored in the model, so a total above ``max_categories`` raises ``ValueError``
    instead of being truncated.
    """
    if not columns:
        return {}
    counts = (
        _category_counts(df, columns)
        .orderBy(*_frequency_desc_order())
        .head(max_categories + 1)
    )
    _check_category_limit(len(counts), columns, max_categories)
    return {
        name: [row.category for row in counts if row.column_name == name][:-1]
        for name in columns
    }


@dataclass(frozen=True)
class FeatureLayout:
    """Feature vector layout: unscaled numeric features, then one 0/1 slot per listed category.

    Null, unseen and unlisted values encode as all zeros, so new data can always be encoded.
    """

    numeric: Sequence[str]
    dummies: Mapping[str, Sequence[str]]

    @classmethod
    def learn(
        cls,
        train_df: DataFrame,
        numeric: Sequence[str] = NUMERIC_FEATURES,
        categorical: Sequence[str] = CATEGORICAL_FEATURES,
        max_categories: int = MAX_CATEGORIES,
    ) -> "FeatureLayout":
        """Drop correlated numeric features and fit categories. Scans ``train_df`` repeatedly."""
        results, dummies = run_concurrently(
            train_df.sparkSession,
            lambda: screen_features(train_df, numeric),
            lambda: fit_dummy_categories(train_df, categorical, max_categories),
        )
        return cls([result.feature for result in results if result.kept], dummies)

    @classmethod
    def from_json(cls, text: str) -> "FeatureLayout":
        """Deserialize a layout produced by :meth:`to_json`."""
        return cls(**json.loads(text))

    def to_json(self) -> str:
        """Serialize the layout to JSON for storage with a model."""
        return json.dumps(asdict(self), indent=1)

    @property
    def features(self) -> list[str]:
        """The input column names."""
        return [*self.numeric, *self.dummies]

    @property
    def slots(self) -> list[Slot]:
        """The slots of the feature vector, in order."""
        slots = [Slot(name, "numeric", name) for name in self.numeric]
        for name, values in self.dummies.items():
            slots += [Slot(f"{name}={value}", "dummy", name) for value in values]
        return slots

    def keep(self, features: Collection[str]) -> "FeatureLayout":
        """Return a layout restricted to the given features."""
        return FeatureLayout(
            [name for name in self.numeric if name in features],
            {name: values for name, values in self.dummies.items() if name in features},
        )

    def encode(self, df: DataFrame) -> DataFrame:
        """Add the vector column ``features``."""
        index_cols = list(self._indexes.values())
        dummy_cols = [f"{index_col}_dummies" for index_col in index_cols]
        encoded = self._index(df)
        if index_cols:
            encoded = (
                OneHotEncoder(inputCols=index_cols, outputCols=dummy_cols)
                .fit(encoded)
                .transform(encoded)
            )
        assembler = VectorAssembler(
            inputCols=[*self.numeric, *dummy_cols], outputCol=FEATURES_COL
        )
        return assembler.transform(encoded).drop(*index_cols, *dummy_cols)

    @property
    def _indexes(self) -> dict[str, str]:
        return {
            name: f"_{name}_index" for name, values in self.dummies.items() if values
        }

    @cached_property
    def _indexers(self) -> dict[str, StringIndexerModel]:
        """Indexers by column. Labels are slot names because Spark ML rejects empty labels."""
        return {
            name: StringIndexerModel.from_labels(
                [slot.name for slot in self.slots if slot.feature == name],
                "_label",
                index_col,
                "keep",
            )
            for name, index_col in self._indexes.items()
        }

    def _index(self, df: DataFrame) -> DataFrame:
        """Index the listed categories. All other values share one extra index with no dummy."""
        for name, indexer in self._indexers.items():
            labelled = df.selectExpr("*", f"'{name}=' || string(`{name}`) AS _label")
            df = indexer.transform(labelled).drop("_label")
        return df


def nonzero_slots(features_df: DataFrame) -> DataFrame:
    """Explode vectors to ``slot`` and non-zero ``slot_value`` rows, keeping the other columns."""
    unwrapped = features_df.withColumn(FEATURES_COL, F.unwrap_udt(FEATURES_COL))
    exploded = unwrapped.select(
        "*", F.posexplode(f"{FEATURES_COL}.values").alias("slot", "slot_value")
    )
    # Sparse vectors store explicit indices; for dense vectors, the array position is the slot.
    slot = F.coalesce(F.col(f"{FEATURES_COL}.indices")[F.col("slot")], "slot")
    return exploded.withColumn("slot", slot).where("slot_value != 0").drop(FEATURES_COL)


def slot_names(df: DataFrame, column: str = FEATURES_COL) -> list[str]:
    """Return a vector column's slot names from its Spark ML metadata, in index order."""
    groups = df.schema[column].metadata["ml_attr"]["attrs"].values()
    names = {
        attribute["idx"]: attribute["name"] for group in groups for attribute in group
    }
    return [names[slot] for slot in sorted(names)]


def _category_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return (
        df.selectExpr(*[f"string(`{name}`) AS `{name}`" for name in columns])
        .unpivot([], None, "column_name", "category")
        .where("category IS NOT NULL")
        .groupBy("column_name", "category")
        .agg(F.count("*").alias("customer_count"))
    )


def _check_category_limit(
    cardinality: int, columns: Sequence[str], max_categories: int
) -> None:
    if cardinality > max_categories:
        raise ValueError(
            f"{columns} have over {max_categories} values; group them before encoding"
        )


def _frequency_desc_order() -> list[Column]:
    return [F.desc("customer_count"), F.asc("category")]

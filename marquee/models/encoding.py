"""Encode feature and target columns for MLlib, and aggregate tree votes into predictions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import Any

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_repeat,
    avg,
    col,
    concat_ws,
    count,
    element_at,
    explode,
    expr,
    greatest,
    least,
    lit,
    struct,
    zip_with,
)

from marquee.functions.categories import category_code
from marquee.functions.values import quoted
from marquee.operators.columns import require_columns
from marquee.operators.skew import HotKeys, salted_join
from marquee.sources.folders import stage

FEATURES_COL = "_features"
TARGET_COL = "_target"
VOTES_COL = "_votes"
MAX_CLASSES = 100


def _category_key(name: str) -> Column:
    """Build a `column=value` key. Nulls map to the column name alone, so they form their own category."""
    return concat_ws("=", lit(name), col(quoted(name)))


def features_to_vector(df: DataFrame) -> DataFrame:
    """Convert the features column from an array to an MLlib vector."""
    return df.withColumn(FEATURES_COL, array_to_vector(col(FEATURES_COL)))


def features_to_array(df: DataFrame) -> DataFrame:
    """Convert the features column from an MLlib vector to an array."""
    return df.withColumn(FEATURES_COL, vector_to_array(col(FEATURES_COL)))


@dataclass(frozen=True)
class Inputs:
    """Assembles a model's feature columns in order, applying target encoding to string columns.

    The `encodings` table maps every category seen in training, however rare, to its mean target. Other categories
    fall back to `unseen`, the global mean.
    """

    columns: list[str]
    text_columns: list[str] = field(default_factory=list)
    unseen: float = 0.0
    encodings: DataFrame | None = None

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str], target: Column) -> Inputs:
        """Fit target encodings for the string columns against a numeric target."""
        dtypes = dict(require_columns(df, columns).dtypes)
        string_cols = [name for name in columns if dtypes[name] == "string"]
        if not string_cols:
            return cls(list(columns))
        long_df = df.select(
            explode(array(*map(_category_key, string_cols))).alias("text_key"),
            target.alias("target"),
        )
        means_df = long_df.groupBy("text_key").agg(
            avg("target").alias("encoding"), count("*").alias("row_count")
        )
        encodings_df = stage(means_df, "encodings")
        (global_mean,) = encodings_df.selectExpr(
            "sum(encoding * row_count) / sum(row_count)"
        ).first()
        return cls(list(columns), string_cols, global_mean, encodings_df)

    @cached_property
    def _common_texts(self) -> HotKeys:
        return HotKeys.from_counts(self.encodings, ["text_key"], "row_count")

    def with_encodings(self, df: DataFrame) -> DataFrame:
        """Add a target-encoded column for each string feature, as required by `vector`."""
        salt = struct(*(quoted(name) for name in self.columns if name in df.columns))
        for name in self.text_columns:
            lookup_df = self.encodings.select("text_key", "encoding").toDF(
                "_text_key", f"_encoded_{name}"
            )
            keyed_df = df.withColumn("_text_key", _category_key(name))
            df = salted_join(
                keyed_df, lookup_df, ["_text_key"], self._common_texts, salt, "left"
            ).drop("_text_key")
        return df

    def numbers(self) -> Column:
        """Return the feature array expression for the output of `with_encodings`."""
        encoded = {
            name: f"nvl({quoted(f'_encoded_{name}')}, double('{self.unseen}'))"
            for name in self.text_columns
        }
        feature_exprs = (
            encoded.get(name, f"double({quoted(name)})") for name in self.columns
        )
        return expr(f"array({', '.join(feature_exprs)})")

    def vector(self) -> Column:
        """Return the feature vector expression for the output of `with_encodings`."""
        return array_to_vector(self.numbers())

    def with_numbers(self, df: DataFrame) -> DataFrame:
        """Add the feature array column. Raises if an input column is missing."""
        features_df = self.with_encodings(require_columns(df, self.columns)).withColumn(
            FEATURES_COL, self.numbers()
        )
        return features_df.drop(*(f"_encoded_{name}" for name in self.text_columns))

    def with_vector(self, df: DataFrame) -> DataFrame:
        """Add the feature vector column. Raises if an input column is missing."""
        return features_to_vector(self.with_numbers(df))


@dataclass(frozen=True)
class Classes:
    """A string target: trees split by Gini impurity, and the class with the highest mean probability is predicted."""

    labels: list[str]

    estimator = RandomForestClassifier
    model = RandomForestClassificationModel

    @classmethod
    def fit(cls, df: DataFrame, column: str) -> tuple[Classes, int]:
        """Collect the class labels in `column` and return the fitted target and the row count."""
        class_counts = dict(df.groupBy(column).count().take(MAX_CLASSES + 1))
        if None in class_counts or len(class_counts) > MAX_CLASSES:
            raise ValueError(
                f"{column} must hold at most {MAX_CLASSES} classes and no null"
            )
        return cls(sorted(class_counts)), sum(class_counts.values())

    def encode(self, column: str) -> Column:
        """Return the class index, with metadata that saves MLlib a scan to count the classes."""
        metadata = {
            "ml_attr": {"type": "nominal", "num_vals": max(2, len(self.labels))}
        }
        return (
            category_code(column, self.labels)
            .cast("double")
            .alias(TARGET_COL, metadata=metadata)
        )

    def no_votes(self) -> Column:
        """Return the initial vote total: zero for each class."""
        return array_repeat(lit(0.0), len(self.labels))

    def vote(self, df: DataFrame, model: Any) -> DataFrame:
        """Add the class probabilities of the model's trees to the running vote total."""
        output_params = {
            model.rawPredictionCol: "_new",
            model.probabilityCol: "",
            model.predictionCol: "",
        }
        total = zip_with(
            VOTES_COL, vector_to_array(col("_new")), lambda acc, x: acc + x
        )
        return (
            model.transform(df, output_params).withColumn(VOTES_COL, total).drop("_new")
        )

    def decide(self, tree_count: int) -> Column:
        """Return the label with the highest vote total. Ties resolve to the first label in sort order."""
        return element_at(
            lit(self.labels),
            array_position(VOTES_COL, array_max(VOTES_COL)).cast("int"),
        )


@dataclass(frozen=True)
class Amounts:
    """A numeric target: trees split by variance, and their predictions are averaged."""

    lowest: float
    highest: float

    estimator = RandomForestRegressor
    model = RandomForestRegressionModel

    @classmethod
    def fit(cls, df: DataFrame, column: str) -> tuple[Amounts, int]:
        """Compute the range of `column` and return the fitted target and the row count."""
        target = col(column).cast("double")
        min_value, max_value, row_count = df.agg(
            F.min(target), F.max(target), count("*")
        ).first()
        return cls(min_value, max_value), row_count

    def encode(self, column: str) -> Column:
        """Cast the target column to double."""
        return col(column).cast("double").alias(TARGET_COL)

    def no_votes(self) -> Column:
        """Return the initial vote total of zero."""
        return lit(0.0)

    def vote(self, df: DataFrame, model: Any) -> DataFrame:
        """Add the predictions of the model's trees to the running vote total."""
        scored_df = model.transform(df, {model.predictionCol: "_new"})
        return scored_df.withColumn(
            VOTES_COL, col(VOTES_COL) + col("_new") * model.getNumTrees
        ).drop("_new")

    def decide(self, tree_count: int) -> Column:
        """Return the mean prediction, clamped to the training range to guard against floating-point error."""
        return greatest(
            lit(self.lowest), least(lit(self.highest), col(VOTES_COL) / tree_count)
        )

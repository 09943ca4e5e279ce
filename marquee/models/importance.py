"""Permutation feature importance: the drop in a classifier's accuracy when one feature is permuted."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    sequence,
    transform,
    when,
    xxhash64,
)

from marquee.models.encoding import FEATURES_COL
from marquee.models.forest import Forest
from marquee.operators.ordering import number_rows
from marquee.operators.splits import SEED
from marquee.sources.folders import scratch_tables
from marquee.sources.literals import literal_table

IMPORTANCE_SCHEMA = """
    feature_name string, test_rows bigint, base_accuracy double, shuffled_accuracy double, accuracy_drop double,
    importance_rank int
"""
_BASELINE_INDEX = -1


def permutation_importance(
    forest: Forest, df: DataFrame, label_column: str, id_column: str, seed: int = SEED
) -> DataFrame:
    """Return one row per feature, with the accuracy on labelled `df` before and after permuting it. Ties share a rank.

    Rows are ordered randomly, and each takes the permuted feature from the previous row (a circular shift). This
    permutes every feature across the whole table with one sort and one join. All variants are then scored in one pass.
    """
    feature_names = forest.inputs.columns
    features_df = forest.inputs.with_vector(df).select(
        xxhash64(lit(f"importance:{seed}"), id_column).alias("lot"),
        col(label_column).alias("truth"),
        vector_to_array(col(FEATURES_COL)).alias("own"),
    )
    with scratch_tables() as materialize:
        numbered_df = materialize(
            number_rows(features_df, [], ["lot"], overall="place"), "ring"
        )
        if not (row_count := numbered_df.count()):
            raise ValueError("There are no rows to measure on")
        paired_df = numbered_df.join(
            numbered_df.selectExpr(f"place % {row_count} + 1 AS place", "own AS lent"),
            "place",
        )
        permuted = transform(
            "own",
            lambda value, i: when(i == col("shuffled"), col("lent")[i]).otherwise(
                value
            ),
        )
        variants_df = paired_df.withColumn(
            "shuffled",
            explode(sequence(lit(_BASELINE_INDEX), lit(len(feature_names) - 1))),
        )
        variants_df = variants_df.select(
            "shuffled", "truth", array_to_vector(permuted).alias(FEATURES_COL)
        )
        scored_df = forest.predict_vectors(variants_df, "predicted", materialize)
        correct_counts = dict(
            scored_df.groupBy("shuffled")
            .agg(expr("count_if(predicted = truth)"))
            .collect()
        )
    base_accuracy = correct_counts.pop(_BASELINE_INDEX) / row_count
    records = (
        {
            "feature_name": name,
            "test_rows": row_count,
            "base_accuracy": base_accuracy,
            "shuffled_accuracy": correct_counts[feature_idx] / row_count,
            "accuracy_drop": base_accuracy - correct_counts[feature_idx] / row_count,
            "importance_rank": 1
            + sum(
                count < correct_counts[feature_idx] for count in correct_counts.values()
            ),
        }
        for feature_idx, name in enumerate(feature_names)
    )
    return literal_table(df.sparkSession, records, IMPORTANCE_SCHEMA)

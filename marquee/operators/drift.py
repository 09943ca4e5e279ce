"""Feature drift between new data and a model's training data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, expr, when

from marquee.functions.values import quoted
from marquee.operators.ordering import running_totals
from marquee.sources.folders import stage
from marquee.sources.literals import literal_table


def _value_counts(
    training_df: DataFrame, new_df: DataFrame, columns: Sequence[str], decimals: int
) -> DataFrame:
    """Count each column's rounded values in the training data and in the new data."""
    unpivot_expr = f"posexplode(array({', '.join(f'double({quoted(name)})' for name in columns)})) AS (position, value)"
    combined_df = training_df.selectExpr(unpivot_expr, "true AS trained").union(
        new_df.selectExpr(unpivot_expr, "false")
    )
    return combined_df.groupBy(
        "position", F.round("value", decimals).alias("value")
    ).agg(count_if("trained").alias("training"), count_if(~col("trained")).alias("new"))


def measure_drift(
    training_df: DataFrame, new_df: DataFrame, columns: Sequence[str], decimals: int = 6
) -> DataFrame:
    """Return one row per column with both row counts, the training range, out-of-range counts and the drift distance.

    The columns must not contain nulls. `drift_distance` is the exact Kolmogorov-Smirnov statistic: the maximum
    difference between the two empirical CDFs. If either dataset is empty, only the row counts are populated. Values
    are aggregated before sorting, and each column's values are distributed across many tasks.
    """
    counts_df = stage(
        _value_counts(training_df, new_df, columns, decimals), "value-counts"
    )
    training_value = when(col("training") > 0, col("value"))
    # Small enough to broadcast: one row per column.
    totals_df = broadcast(
        counts_df.groupBy("position").agg(
            F.sum("training").alias("training_count"),
            F.sum("new").alias("new_count"),
            F.min(training_value).alias("lowest"),
            F.max(training_value).alias("highest"),
        )
    )
    sum_exprs = {"training_so_far": col("training"), "new_so_far": col("new")}
    cumulative_df = running_totals(
        counts_df, ["position"], ["value"], sum_exprs, {}
    ).join(totals_df, "position")
    metrics_df = (
        cumulative_df.where("training_count > 0 AND new_count > 0")
        .groupBy("position")
        .agg(
            expr("min(lowest) AS training_min"),
            expr("max(highest) AS training_max"),
            expr("sum(if(value < lowest, new, 0)) AS below_count"),
            expr("sum(if(value > highest, new, 0)) AS above_count"),
            expr(
                "max(abs(training_so_far / training_count - new_so_far / new_count)) AS drift_distance"
            ),
        )
    )
    records = (
        {"position": position, "feature_name": name}
        for position, name in enumerate(columns)
    )
    features_df = literal_table(
        training_df.sparkSession, records, "position int, feature_name string"
    )
    feature_counts_df = features_df.join(
        totals_df.drop("lowest", "highest"), "position", "left"
    ).fillna(0)
    return feature_counts_df.join(metrics_df, "position", "left").drop("position")

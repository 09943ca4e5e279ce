"""Standard scaling using the population standard deviation. MLlib's scaler uses the sample standard deviation."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from marquee.functions.values import quoted
from marquee.sources.literals import literal_table

MOMENTS_SCHEMA = (
    "feature_name string, row_count bigint, mean_value double, std_value double"
)


@dataclass(frozen=True)
class Moments:
    """A column's count, mean and population standard deviation. The last two are None if there are no rows."""

    row_count: int = 0
    mean_value: float | None = None
    std_value: float | None = None


@dataclass(frozen=True)
class Scaler:
    """Standard scaler that stores fitted moments by column name."""

    moments: dict[str, Moments]

    @classmethod
    def fit(
        cls, df: DataFrame, columns: list[str], weight_column: str | None = None
    ) -> Scaler:
        """Fit on non-null values, with optional frequency weights from `weight_column`.

        A second pass sums squared deviations, which is numerically stable when they are small relative to the mean.
        """
        values_sql = ", ".join(f"double({quoted(name)})" for name in columns)
        unpivoted = df.select(
            (col(weight_column) if weight_column else lit(1)).alias("weight"),
            expr(f"posexplode(array({values_sql})) AS (position, value)"),
        ).where("weight > 0 AND value IS NOT NULL")
        stats_df = unpivoted.groupBy("position").agg(
            expr("sum(weight) AS size"),
            expr(
                "if(min(value) = max(value), min(value), sum(weight * value) / sum(weight)) AS mean"
            ),
        )
        stats = {row.position: row for row in stats_df.collect()}
        means_sql = ", ".join(
            f"double('{stats[i].mean if i in stats else 0}')"
            for i in range(len(columns))
        )
        stddev_expr = expr(
            f"sqrt(sum(weight * pow(value - get(array({means_sql}), position), 2)) / sum(weight))"
        )
        moments = {
            columns[position]: Moments(
                stats[position].size, stats[position].mean, stddev
            )
            for position, stddev in unpivoted.groupBy("position")
            .agg(stddev_expr)
            .collect()
        }
        return cls({name: moments.get(name, Moments()) for name in columns})

    @classmethod
    def from_table(cls, table: DataFrame) -> Scaler:
        """Load a scaler from the output of `to_table`."""
        return cls(
            {
                row.feature_name: Moments(row.row_count, row.mean_value, row.std_value)
                for row in table.collect()
            }
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the moments as a DataFrame with one row per fitted column."""
        records = (
            {"feature_name": name, **vars(moments)}
            for name, moments in self.moments.items()
        )
        return literal_table(spark, records, MOMENTS_SCHEMA)

    def transform(self, df: DataFrame) -> DataFrame:
        """Scale the fitted columns present in `df`. Columns constant or empty at fit time become 0; nulls stay null."""

        def build_scaling_sql(name: str, moments: Moments) -> str:
            if not moments.std_value:
                return f"if({quoted(name)} IS NULL, NULL, 0D)"
            return f"({quoted(name)} - double('{moments.mean_value}')) / double('{moments.std_value}')"

        fitted_columns = [name for name in df.columns if name in self.moments]
        return df.withColumns(
            {
                name: expr(build_scaling_sql(name, self.moments[name]))
                for name in fitted_columns
            }
        )

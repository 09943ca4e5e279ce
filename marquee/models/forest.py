"""Random forest training and prediction on named DataFrame columns.

MLlib trains all trees of a model together, with a short job per level, and holds them all in one process. Since trees
are independent, this module splits a forest into tree groups (`groves`), each an MLlib model with a subset of the
trees. Groups are trained concurrently to use the idle time between jobs. For large forests they are spilled to disk
and loaded on demand.

MLlib's per-node and per-row overhead is too high for large trees and large tables. Such classifiers are trained by
`marquee.models.growing` instead, with the same settings.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from functools import partial, reduce
from threading import Lock
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from marquee.models.encoding import (
    FEATURES_COL,
    TARGET_COL,
    VOTES_COL,
    Amounts,
    Classes,
    Inputs,
    features_to_array,
    features_to_vector,
)
from marquee.models.growing import (
    ArrayTreeEnsemble,
    BinnedRows,
    add_votes,
    fit_tree_ensemble,
)
from marquee.models.pruning import prune_small_nodes
from marquee.models.trees import SplitRule
from marquee.operators.columns import require_columns, select_columns
from marquee.operators.splits import SEED
from marquee.session import concurrent_fits, max_tree_group_leaves, run_concurrently
from marquee.sources.folders import (
    Materializer,
    checkpoint_root,
    apply_in_stages,
    scratch_folder,
    stage,
)

MAX_DEPTH = 30
# Below this many leaves, a forest is faster to fit, save and load as a single model.
MIN_GROVE_LEAVES = 10_000
MAX_MLLIB_TREE_LEAVES = 10_000
MAX_MLLIB_ROWS = 100_000
# MLlib runs one job per level, so deep trees become too slow at far lower row counts, regardless of leaf size.
MAX_MLLIB_DEEP_ROWS = 10_000
_SHALLOW_DEPTH = 8
# One MLlib leaf uses at least as much memory as this many array-backed leaves.
_ARRAY_LEAVES_PER_LEAF = 10

_MIN_ROWS_PER_TASK = 2_000
_MAX_ROWS_PER_TASK = 250_000


def choose_task_count(spark: SparkSession, row_count: int, jobs_at_once: int) -> int:
    """Return the number of tasks to use for each of several concurrent training jobs.

    Every task builds histograms for an entire tree group, regardless of its row count. Tasks are therefore kept large,
    and split further only if the job's share of the cluster's cores would otherwise be idle.
    """
    parallelism = min(
        math.ceil(spark.sparkContext.defaultParallelism / jobs_at_once),
        row_count // _MIN_ROWS_PER_TASK,
    )
    return max(1, math.ceil(row_count / _MAX_ROWS_PER_TASK), parallelism)


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters, with the standard defaults: 100 fully grown trees on bootstrap samples."""

    tree_count: int = 100
    max_depth: int | None = None
    max_features: str = "sqrt"
    min_samples_leaf: int = 1
    min_samples_split: int = 2
    bootstrap: bool = True
    max_bins: int = 32

    @property
    def depth(self) -> int:
        """The effective maximum depth, capped at MLlib's limit of 30."""
        return MAX_DEPTH if self.max_depth is None else min(self.max_depth, MAX_DEPTH)

    def leaves_per_tree(self, row_count: int) -> int:
        """Return the maximum number of leaves in a tree fitted on `row_count` rows."""
        return max(1, min(2**self.depth, row_count // self.min_samples_leaf))

    def features_per_split(self, feature_count: int) -> int:
        """Return the number of candidate features considered at each split."""
        sqrt_count = math.isqrt(feature_count)
        counts = {
            "auto": sqrt_count,
            "sqrt": sqrt_count,
            "log2": int(math.log2(feature_count)),
            "all": feature_count,
        }
        if self.max_features not in counts:
            raise ValueError(
                f"max_features must be one of {list(counts)}, not {self.max_features!r}"
            )
        return max(1, counts[self.max_features])


def _max_leaves_per_batch(spark: SparkSession, in_arrays: bool) -> int:
    return max_tree_group_leaves(spark) * (_ARRAY_LEAVES_PER_LEAF if in_arrays else 1)


def load_grove(spark: SparkSession, target: Classes | Amounts, path: str) -> Any:
    """Load the tree group at `path`, either an `ArrayTreeEnsemble` or an MLlib model."""
    return (
        ArrayTreeEnsemble.load(spark, path)
        if ArrayTreeEnsemble.is_at(spark, path)
        else target.model.load(path)
    )


@dataclass(frozen=True)
class Forest:
    """A random forest fitted on `fitted_rows` rows.

    `groves` holds each tree group as a model or a path to a saved model, and `leaves` holds their leaf counts.
    """

    inputs: Inputs
    target: Classes | Amounts
    settings: ForestSettings
    groves: Sequence[Any]
    leaves: Sequence[int]
    fitted_rows: int

    def grove(self, number: int) -> Any:
        """Return the tree group at index `number`, loading it from disk if needed."""
        group = self.groves[number]
        return (
            load_grove(SparkSession.active(), self.target, group)
            if isinstance(group, str)
            else group
        )

    def predict(
        self, rows: DataFrame, output: str, keep: Materializer = stage
    ) -> DataFrame:
        """Add the prediction as the column `output`.

        Votes are accumulated per row across tree groups, which requires no shuffle. A forest too large for one process
        is applied in batches, materializing the rows between them. `keep` performs the last materialization.
        """
        return self.predict_numbers(self.inputs.with_numbers(rows), output, keep)

    def predict_numbers(
        self, rows: DataFrame, output: str, keep: Materializer = stage
    ) -> DataFrame:
        """Like `predict`, but use an existing feature array column and drop it afterwards."""
        return self._decide(
            rows if self._in_arrays(rows.sparkSession) else features_to_vector(rows),
            output,
            keep,
        )

    def predict_vectors(
        self, vectors: DataFrame, output: str, keep: Materializer = stage
    ) -> DataFrame:
        """Like `predict`, but use an existing feature vector column and drop it afterwards."""
        return self._decide(
            (
                features_to_array(vectors)
                if self._in_arrays(vectors.sparkSession)
                else vectors
            ),
            output,
            keep,
        )

    def _decide(self, rows: DataFrame, output: str, keep: Materializer) -> DataFrame:
        spark = rows.sparkSession
        batch_size = max(
            1, _max_leaves_per_batch(spark, self._in_arrays(spark)) // max(self.leaves)
        )
        group_ids = range(len(self.groves))
        steps = [
            partial(self._vote, lap=group_ids[start : start + batch_size])
            for start in group_ids[::batch_size]
        ]
        votes_df = apply_in_stages(
            rows.withColumn(VOTES_COL, self.target.no_votes()), steps, "votes", keep
        )
        return votes_df.withColumn(
            output, self.target.decide(self.settings.tree_count)
        ).drop(FEATURES_COL, VOTES_COL)

    def _in_arrays(self, spark: SparkSession) -> bool:
        group = self.groves[0]
        return (
            ArrayTreeEnsemble.is_at(spark, group)
            if isinstance(group, str)
            else isinstance(group, ArrayTreeEnsemble)
        )

    def _vote(self, rows: DataFrame, lap: range) -> DataFrame:
        models = run_concurrently(
            rows.sparkSession, [partial(self.grove, number) for number in lap]
        )
        return (
            add_votes(rows, models)
            if isinstance(models[0], ArrayTreeEnsemble)
            else reduce(self.target.vote, models, rows)
        )


@dataclass(frozen=True)
class TrainingSet:
    """Training data with features encoded as a numeric array and the target as a single number.

    Before fitting, rows are partitioned and sorted by id alone. The same data, seed and core count therefore produce
    the same forest, and a partition recomputed after a failure draws the same bootstrap sample.
    """

    rows: DataFrame
    inputs: Inputs
    target: Classes | Amounts
    target_column: str
    id_column: str
    size: int
    laid_out: bool = False
    _binned: dict[int, BinnedRows] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )
    _subsets: dict[str, TrainingSet] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )
    _binning: Lock = field(default_factory=Lock, init=False, repr=False, compare=False)

    @classmethod
    def of(
        cls, rows: DataFrame, features: Sequence[str], target: str, id_column: str
    ) -> TrainingSet:
        """Encode the features and target, passing other columns through.

        A string target selects classification, and a numeric target selects regression.
        """
        dtypes = dict(require_columns(rows, [id_column, *features, target]).dtypes)
        label_encoder, size = (Classes if dtypes[target] == "string" else Amounts).fit(
            rows, target
        )
        if not size:
            raise ValueError("There are no rows to train on")
        feature_encoder = Inputs.fit(rows, features, label_encoder.encode(target))
        encoded_df = (
            feature_encoder.with_numbers(rows)
            .drop(*features)
            .select("*", label_encoder.encode(target))
        )
        return cls(encoded_df, feature_encoder, label_encoder, target, id_column, size)

    @contextmanager
    def shared_by(self, fit_concurrency: int) -> Iterator[TrainingSet]:
        """Repartition and cache the data once, for concurrent fits to share until the context exits."""
        if self.laid_out:
            yield self
            return
        task_count = choose_task_count(
            self.rows.sparkSession, self.size, fit_concurrency
        )
        cached_df = (
            self.rows.repartition(task_count, self.id_column)
            .sortWithinPartitions(self.id_column)
            .persist()
        )
        try:
            cached_df.count()
            yield replace(self, rows=cached_df, laid_out=True)
        finally:
            cached_df.unpersist()

    def where(self, condition: str) -> TrainingSet:
        """Return a filtered subset with the same partitioning and encodings, keeping `size` as an upper bound.

        Subsets are memoized by condition, so all fits on a subset share its binned rows.
        """
        return self._subsets.setdefault(
            condition, replace(self, rows=self.rows.where(condition))
        )

    def fit(
        self, settings: ForestSettings, seed: int = SEED, fit_concurrency: int = 1
    ) -> Forest:
        """Fit a forest with exactly these settings. `fit_concurrency` is the number of fits the caller runs at once.

        Every tree samples from all rows. A fully grown tree scales with the row count and must fit in the memory of a
        single process.
        """
        spark = self.rows.sparkSession
        tree_count = settings.tree_count
        max_leaves = settings.leaves_per_tree(self.size)
        workers = max(
            1,
            min(
                concurrent_fits(spark) // fit_concurrency,
                tree_count,
                tree_count * max_leaves // MIN_GROVE_LEAVES,
            ),
        )
        too_many_rows = self.size > MAX_MLLIB_ROWS or (
            settings.depth > _SHALLOW_DEPTH and self.size > MAX_MLLIB_DEEP_ROWS
        )
        in_arrays = isinstance(self.target, Classes) and (
            max_leaves > MAX_MLLIB_TREE_LEAVES or too_many_rows
        )
        group_count = max(
            workers,
            math.ceil(
                tree_count
                / max(1, _max_leaves_per_batch(spark, in_arrays) // max_leaves)
            ),
        )
        spill_dir = scratch_folder(spark, "groves") if group_count > workers else None
        # MLlib truncates the lineage of deep trees by checkpointing, but only if a checkpoint directory is set.
        checkpoint_root(spark)

        def fit_array_group(number: int) -> tuple[Any, int]:
            binned = self._bin(settings.max_bins)
            task_count = choose_task_count(spark, self.size, workers * fit_concurrency)
            model = fit_tree_ensemble(
                binned,
                self._rule(settings),
                range(number, tree_count, group_count),
                seed,
                task_count,
            )
            return spill_if_needed(model, model.leaves, number)

        def fit_mllib_group(dataset: TrainingSet, number: int) -> tuple[Any, int]:
            group_settings = replace(
                settings, tree_count=len(range(number, tree_count, group_count))
            )
            train_df = features_to_vector(dataset.rows).select(FEATURES_COL, TARGET_COL)
            # MLlib adds the partition index to the seed, so space the group seeds far apart.
            model = self._estimator(group_settings, seed + (number << 32)).fit(train_df)
            if settings.min_samples_split > 2 * settings.min_samples_leaf:
                model = prune_small_nodes(spark, model, settings.min_samples_split)
            return spill_if_needed(
                model, (model.totalNumNodes + group_settings.tree_count) // 2, number
            )

        def spill_if_needed(
            model: Any, leaf_count: int, number: int
        ) -> tuple[Any, int]:
            if spill_dir is None:
                return model, leaf_count
            model.save(f"{spill_dir}/{number}")
            return f"{spill_dir}/{number}", leaf_count

        if in_arrays:
            results = run_concurrently(
                spark,
                [partial(fit_array_group, i) for i in range(group_count)],
                workers,
            )
        else:
            with self.shared_by(workers * fit_concurrency) as dataset:
                results = run_concurrently(
                    spark,
                    [partial(fit_mllib_group, dataset, i) for i in range(group_count)],
                    workers,
                )
        return Forest(self.inputs, self.target, settings, *zip(*results), self.size)

    def _bin(self, max_bins: int) -> BinnedRows:
        """Return the binned rows, computed once per `max_bins` and shared by all tree groups and fits."""
        with self._binning:
            if max_bins not in self._binned:
                self._binned[max_bins] = BinnedRows.of(
                    self.rows, self.id_column, self.size, max_bins
                )
            return self._binned[max_bins]

    def _rule(self, settings: ForestSettings) -> SplitRule:
        return SplitRule(
            features=len(self.inputs.columns),
            features_per_split=settings.features_per_split(len(self.inputs.columns)),
            bins=settings.max_bins,
            classes=len(self.target.labels),
            max_depth=settings.depth,
            min_samples_leaf=settings.min_samples_leaf,
            min_samples_split=settings.min_samples_split,
            bootstrap=settings.bootstrap,
        )

    def _estimator(self, settings: ForestSettings, seed: int) -> Any:
        return self.target.estimator(
            featuresCol=FEATURES_COL,
            labelCol=TARGET_COL,
            numTrees=settings.tree_count,
            maxDepth=settings.depth,
            maxBins=settings.max_bins,
            minInstancesPerNode=settings.min_samples_leaf,
            featureSubsetStrategy=str(
                settings.features_per_split(len(self.inputs.columns))
            ),
            bootstrap=settings.bootstrap,
            seed=seed,
            # Avoids sending the partial trees to every task and traversing them from the root at every level.
            cacheNodeIds=True,
        )


def fit_forest(
    rows: DataFrame,
    features: Sequence[str],
    target: str,
    id_column: str,
    settings: ForestSettings,
    seed: int = SEED,
) -> Forest:
    """Fit a single forest."""
    train_df = select_columns(rows, [id_column, *features, target])
    return TrainingSet.of(train_df, features, target, id_column).fit(settings, seed)

"""Mix sources to target weights by balanced sampling of whole documents.

If a source's target is r times its size, each document gets floor(r) copies, plus one with probability r - floor(r).
The cube method samples the extra copies so that the source's word and document counts both match their expected totals.
The flight phase runs in bounded-size blocks regardless of source size. Undecided units are merged into fewer blocks and
processed again, until one block per source remains for the landing phase. Sampling shuffles only ids and sizes.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from marquee.llm import cube
from marquee.llm.batches import apply_in_arrow, make_text_udf
from marquee.llm.expressions import column, text_or_empty
from marquee.llm.scratch import materialize_to_scratch, workspace
from marquee.llm.words import Words
from marquee.operators.ordering import number_rows
from marquee.operators.skew import HotKeys, salted_join
from marquee.sources.folders import Materializer

BLOCK_UNITS = 2_000

_UNITS_SCHEMA = (
    "doc_id long, source string, checksum long, size long, repeats long, source_size long, target double,"
    " sure_copies long, chance double, draw long, blocks long"
)


def _solve_target_per_weight(
    source_stats: DataFrame, budget: float, max_epochs: float
) -> float:
    """Return the target per unit of weight after capping sources at `max_epochs` and redistributing the excess."""
    target_per_weight = 0.0
    while True:
        is_capped = target_per_weight * col("weight") >= max_epochs * col("source_size")
        total_size, capped_size, uncapped_weight = source_stats.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, col("source_size"))),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        next_estimate = (
            (budget * total_size - max_epochs * (capped_size or 0)) / uncapped_weight
            if uncapped_weight
            else target_per_weight
        )
        if next_estimate <= target_per_weight:
            return target_per_weight
        target_per_weight = next_estimate


def _decide(block: pa.Table) -> pa.Table:
    """Run the flight phase, then the landing phase if this is the source's only block. Deterministic for its units."""
    block = block.drop_columns("block").sort_by("draw")
    rng = np.random.default_rng(
        [block["draw"][0].as_py() % 2**64, block["blocks"][0].as_py()]
    )
    row_counts = block["repeats"].to_numpy()
    balancing_vars = np.column_stack(
        [block["size"].to_numpy() * row_counts, row_counts]
    )
    probabilities = cube.run_flight_phase(
        block["chance"].to_numpy(), balancing_vars, rng
    )
    if block["blocks"][0].as_py() == 1:
        probabilities = cube.run_landing_phase(probabilities, balancing_vars, rng)
    return block.set_column(
        block.column_names.index("chance"), "chance", pa.array(probabilities)
    )


def _draw_balanced_sample(
    units: DataFrame, max_blocks: int, block_units: int, materialize: Materializer
) -> DataFrame:
    """Return the sampling units with every inclusion probability (`chance`) resolved to 0 or 1."""
    merge_factor = block_units // cube.MAX_LANDING_UNITS
    is_undecided = (col("chance") > 0) & (col("chance") < 1)
    decided_dfs = []
    while True:
        blocked_units = units.withColumn("block", pmod("draw", "blocks"))
        updated_units = materialize(
            apply_in_arrow(blocked_units, ["source", "block"], _decide, _UNITS_SCHEMA),
            "flight",
        )
        decided_dfs.append(updated_units.where(~is_undecided))
        if max_blocks <= 1:
            return reduce(DataFrame.unionAll, decided_dfs)
        units = updated_units.where(is_undecided).withColumn(
            "blocks", ceil(col("blocks") / merge_factor)
        )
        max_blocks = math.ceil(max_blocks / merge_factor)


def _join_source_stats(units: DataFrame, source_stats: DataFrame) -> DataFrame:
    """Join units to their source statistics, salting large sources. The struct join key makes the join null-safe."""
    units, source_stats = (
        df.withColumn("source_key", struct("source")) for df in (units, source_stats)
    )
    hot_keys = HotKeys.from_counts(source_stats, ["source_key"], "unit_count")
    return salted_join(
        units,
        source_stats.drop("source"),
        ["source_key"],
        hot_keys,
        struct("doc_id", "checksum"),
    )


def _document_key_columns(id_col: str, source_col: str, text_col: str) -> list[Column]:
    return [
        column(id_col).cast("long").alias("doc_id"),
        column(source_col).cast("string").alias("source"),
        xxhash64(text_or_empty(text_col)).alias("checksum"),
    ]


def assign_cyclic_weights(
    docs: DataFrame, weight_cycle: Sequence[float], *, source_col: str = "source"
) -> DataFrame:
    """Return `source` and `weight`, assigning `weight_cycle` round-robin to sources in code-point order, nulls last."""
    sources = materialize_to_scratch(
        docs.select(column(source_col).cast("string").alias("source")).distinct(),
        "sources",
    )
    weight_index = ((col("position") - 1) % len(weight_cycle)).cast("int")
    numbered = number_rows(sources, [], ["source"], overall="position")
    return numbered.select(
        "source", lit(list(map(float, weight_cycle)))[weight_index].alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budget: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 0,
    block_units: int = BLOCK_UNITS,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Return `doc_id`, `size`, `source_size`, `target`, `taken`, `copies`, `source` and `checksum` for each input row.

    Sizes are word counts. `budget` times the total word count is allocated by each `source`'s `weight` in `weights`;
    unlisted sources get nothing. Targets are capped at `max_epochs` times the source size, and the excess is
    redistributed by weight. `taken` is `size` times `copies`. The plan depends on the rows and seed, not on row order.

    Null is treated as a regular source, and a null text has size 0. Texts are never split, so a source with few or very
    long documents may miss its target by a fraction of a document. Rows with the same id, source and text get the same
    number of copies; the id may be null.
    """
    if block_units < 2 * cube.MAX_LANDING_UNITS:
        raise ValueError(
            f"A block must hold at least {2 * cube.MAX_LANDING_UNITS} units"
        )
    count_words = make_text_udf(
        docs.sparkSession, lambda texts: pa.array(Words(texts).counts), "long"
    )
    doc_sizes = docs.select(
        *_document_key_columns(id_col, source_col, text_col),
        count_words(text_or_empty(text_col)).alias("size"),
    )
    weights = weights.groupBy(col("source").alias("name")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    with workspace() as materialize:
        units = materialize(
            doc_sizes.groupBy(*doc_sizes.columns).agg(count("*").alias("repeats")),
            "sizes",
        )
        source_stats = units.groupBy("source").agg(
            F.sum(col("size") * col("repeats")).alias("source_size"),
            count("*").alias("unit_count"),
            ceil(count("*") / block_units).alias("blocks"),
        )
        source_stats = source_stats.join(
            weights, col("source").eqNullSafe(col("name")), "left"
        )
        source_stats = materialize(
            source_stats.drop("name").fillna({"weight": 0.0}), "source-sizes"
        )
        target = least(
            _solve_target_per_weight(source_stats, budget, max_epochs) * col("weight"),
            max_epochs * col("source_size"),
        )
        epochs = coalesce(try_divide(target, "source_size"), lit(0.0))
        sampling_frame = _join_source_stats(units, source_stats).select(
            *units.columns,
            "source_size",
            target.alias("target"),
            floor(epochs).alias("sure_copies"),
            (epochs - floor(epochs)).alias("chance"),
            xxhash64(lit(seed), "doc_id", "checksum").alias("draw"),
            "blocks",
        )
        sampled = _draw_balanced_sample(
            sampling_frame,
            source_stats.agg(F.max("blocks")).first()[0] or 1,
            block_units,
            materialize,
        )
        copies = col("sure_copies") + col("chance").cast("long")
        plan = sampled.withColumn(
            "row", explode(sequence(lit(1), "repeats"))
        ).withColumn("copies", copies)
        sampled_words = (col("size") * col("copies")).alias("taken")
        plan = plan.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_words,
            "copies",
            "source",
            "checksum",
        )
        return materialize_to_scratch(plan, "mix")


def apply_mix(
    docs: DataFrame,
    plan: DataFrame,
    *,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Return each row of `docs`, unchanged, as many times as `plan` specifies."""
    doc_keys = _document_key_columns(id_col, source_col, text_col)
    copy_counts = (
        plan.where("copies > 0")
        .select("doc_id", "source", "checksum", "copies")
        .distinct()
    )
    *plan_keys, copies_col = (f"_{uuid4().hex}" for _ in copy_counts.columns)
    selected_docs = docs.join(
        copy_counts.toDF(*plan_keys, copies_col),
        [
            doc_key.eqNullSafe(col(plan_key))
            for doc_key, plan_key in zip(doc_keys, plan_keys)
        ],
    )
    return selected_docs.withColumn(
        copies_col, explode(sequence(lit(1), copies_col))
    ).drop(*plan_keys, copies_col)

"""Tests for source targets against exact fractions, and for balanced, unbiased sampling with the cube method."""

import math
import random
from collections import defaultdict
from fractions import Fraction
from itertools import cycle

import numpy as np
import pytest

from marquee.llm import cube
from marquee.llm.mixing import apply_mix, plan_mix, assign_cyclic_weights
from marquee.llm.queries import SOURCE_WEIGHTS, source_mix
from tests.llm.corpus import tokenize
from tests.support import assert_rows_equal, connect_duckdb, make_dataframe

SOURCE_DOCUMENTS_SCHEMA = "doc_id bigint, source string, text string"


def exact_targets(rows):
    """Return (doc_id, size, source size, source target) for each row, with sizes measured in words."""
    source_sizes = defaultdict(int)
    for _, source, text in rows:
        source_sizes[source] += len(tokenize(text))
    weights = dict(
        zip(
            sorted(source_sizes, key=lambda source: (source is None, source)),
            cycle(SOURCE_WEIGHTS),
        )
    )
    capped_targets = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        remaining_budget = Fraction(3, 2) * sum(source_sizes.values()) - sum(
            capped_targets.values()
        )
        targets = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        if not (
            newly_capped := {
                source: 2 * source_sizes[source]
                for source in uncapped_weights
                if targets[source] > 2 * source_sizes[source]
            }
        ):
            return [
                (
                    doc_id,
                    len(tokenize(text)),
                    source_sizes[s],
                    float((targets | capped_targets)[s]),
                )
                for doc_id, s, text in rows
            ]
        capped_targets |= newly_capped


def group_by_source(plan):
    groups = defaultdict(list)
    for row in plan:
        groups[row.source].append(row)
    return groups


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(14)
    balancing_vars = np.column_stack(
        [rng.choice([0, 1, 5, 5, 5, 40, 900], 90), np.ones(90)]
    )
    inclusion_probs = rng.uniform(0.05, 0.95, 90)
    flight_results = np.array(
        [
            cube.run_flight_phase(inclusion_probs, balancing_vars, rng)
            for _ in range(1500)
        ]
    )
    assert np.allclose(
        flight_results @ balancing_vars, inclusion_probs @ balancing_vars
    )
    assert ((flight_results > 0) & (flight_results < 1)).sum(
        axis=1
    ).max() <= cube.MAX_LANDING_UNITS
    assert np.abs(flight_results.mean(axis=0) - inclusion_probs).max() < 0.05


def test_landing_phase_balances_outlier_with_other_units():
    balancing_vars = np.column_stack([[1000, 300, 200, 100, 100, 60, 40], np.ones(7)])
    assert (
        cube.run_landing_phase(
            np.full(7, 0.6), balancing_vars, np.random.default_rng(0)
        )
        @ balancing_vars[:, 0]
        == 1100
    )


def test_skewed_source_is_balanced_across_blocks_regardless_of_partitioning(
    spark, large_plans
):
    rng = random.Random(15)
    sources = ["hot"] * 12 + [
        "a",
        "a",
        "B",
        "é",
        "\U0001f3ac",
        "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
        "",
        None,
        None,
    ]
    rows = [
        (n, rng.choice(sources), rng.choice([None, *["w " * rng.randint(0, 200)] * 20]))
        for n in range(2000)
    ]
    rows += [(2000, "wordless", " "), (2001, "hot", "w " * 1000)]
    docs = make_dataframe(spark, rows, SOURCE_DOCUMENTS_SCHEMA)
    weights_df = assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    plan = plan_mix(docs, weights_df, block_units=100).collect()
    assert_rows_equal([row[:4] for row in plan], exact_targets(rows))
    for group in group_by_source(plan).values():
        epochs = group[0].target / max(group[0].source_size, 1)
        assert sum(row.taken for row in group) == pytest.approx(
            group[0].target, abs=100
        )
        assert sum(row.copies for row in group) == pytest.approx(
            epochs * len(group), abs=6
        )
        assert all(
            math.floor(epochs) <= row.copies <= math.ceil(epochs) <= 2 for row in group
        )
    assert_rows_equal(plan_mix(docs.repartition(3), weights_df, block_units=100), plan)


def test_apply_mix_emits_planned_number_of_copies(spark):
    upsampled_rows = [
        (1, "up", "a b"),
        (1, "up", "a b"),
        (1, "up", "c d"),
        (None, "up", "e f"),
        (2, None, "g h"),
    ]
    docs = make_dataframe(
        spark, [*upsampled_rows, (1, "unweighted", "i " * 10)], SOURCE_DOCUMENTS_SCHEMA
    )
    plan_df = plan_mix(
        docs,
        make_dataframe(
            spark, [("up", 4), (None, 1), ("absent", 9)], "source string, weight int"
        ),
        budget=1,
    )
    assert plan_df.count() == 6
    assert_rows_equal(apply_mix(docs, plan_df), upsampled_rows * 2)


def test_source_mix_meets_targets_on_sample_data(spark, medium_data):
    plan = source_mix(spark, medium_data).collect()
    rows = (
        connect_duckdb(medium_data)
        .sql("SELECT doc_id, source, text FROM documents")
        .fetchall()
    )
    assert_rows_equal([row[:4] for row in plan], exact_targets(rows))
    assert all(row.taken == row.copies * row.size <= 2 * row.size for row in plan)
    for group in group_by_source(plan).values():
        assert sum(row.taken for row in group) == pytest.approx(
            group[0].target, rel=0.01
        )

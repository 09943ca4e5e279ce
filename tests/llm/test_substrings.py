"""Tests for substring deduplication against a brute-force index of all word n-grams."""

import random
from itertools import product

import numpy as np
import pytest

from marquee.llm import repeats
from marquee.llm.substrings import DifferenceCover, remove_repeated_passages
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_words, tokenize
from tests.support import assert_rows_equal, make_dataframe


def deduplicate_substrings_brute_force(rows, window=13):
    """Return (doc_id, word count, removed word count, remaining text) for each row."""
    first_seen, results = {}, []
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        words, removed_indices = tokenize(text), set()
        for start in range(len(words) - window + 1):
            if (
                first_seen.setdefault(tuple(words[start : start + window]), doc_id)
                < doc_id
            ):
                removed_indices.update(range(start, start + window))
        kept_text = " ".join(
            word for index, word in enumerate(words) if index not in removed_indices
        )
        results.append((doc_id, len(words), len(removed_indices), kept_text))
    return results


@pytest.mark.parametrize("period", [1, 2, 7, 25])
def test_difference_cover_has_common_offset_for_any_two_positions(period):
    cover = DifferenceCover.modulo(period)
    offsets = np.arange(period)
    assert len(cover.residues) <= 2 * period**0.5
    assert all(
        (cover.holds(a + offsets) & cover.holds(b + offsets)).any()
        for a, b in product(offsets, offsets)
    )


@pytest.mark.parametrize(("window", "region"), [(4, 10**6), (13, 10**6), (13, 3)])
def test_matches_brute_force_at_every_alignment_and_near_minimum_length(
    spark, large_plans, monkeypatch, window, region
):
    monkeypatch.setattr(repeats, "BUCKETS_PER_REGION", region)
    rng = random.Random(7)
    texts = list(EDGE_CASE_TEXTS * 2)
    shared_suffix = generate_words(rng, 60)
    for first_offset, second_offset, length in product(
        range(7), range(7), (window - 1, window, window + 5)
    ):
        passage = generate_words(rng, length)
        for prefix_length in (first_offset, second_offset):
            suffix = (
                generate_words(rng, rng.randint(0, 1))
                + shared_suffix[rng.randint(0, 120) :]
            )
            texts.append(
                rng.choice([" ", "\n", " \t"]).join(
                    generate_words(rng, prefix_length) + passage + suffix
                )
            )
    texts += [" ".join(rng.choices("ab", k=80)) for _ in range(20)] + [
        " ".join(generate_words(rng, 300_000) + shared_suffix)
    ]
    rows = list(zip(rng.sample(range(-(10**17), 10**17), len(texts)), texts))
    deduplicated_df = remove_repeated_passages(
        make_dataframe(spark, rows, "doc_id bigint, text string").repartition(3),
        window=window,
    )
    actual = [
        (row.doc_id, row.n_words, row.n_removed, " ".join(tokenize(row.kept_text)))
        for row in deduplicated_df.collect()
    ]
    assert_rows_equal(actual, deduplicate_substrings_brute_force(rows, window))


def test_reports_spans_preserves_whitespace_and_handles_null_and_duplicate_ids(spark):
    cases = [
        (None, "x y z", [], "x y z"),
        (1, "a b c a b c", [], "a b c a b c"),
        (2, " x\ty a b\nc  z\n", [(2, 5)], " x\ty z\n"),
        (2, " x\ty a b\nc  z\n", [(2, 5)], " x\ty z\n"),
        (2, "x y a", [], "x y a"),
        (3, "x y z A B C", [], "x y z A B C"),
        (4, "a b c", [(0, 3)], ""),
        (None, "a b c", [], "a b c"),
        (5, None, [], ""),
    ]
    deduplicated_df = remove_repeated_passages(
        make_dataframe(
            spark, [case[:2] for case in cases], "doc_id bigint, text string"
        ),
        window=3,
    )
    assert_rows_equal(
        [
            (r.doc_id, r.text, list(map(tuple, r.removed_spans)), r.kept_text)
            for r in deduplicated_df.collect()
        ],
        cases,
    )

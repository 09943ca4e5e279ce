"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations, pairwise

import pytest

from marquee.llm import jaccard, repeats
from marquee.llm.components import connected_components
from marquee.llm.jaccard import drop_near_duplicates, jaccard_components, similar_pairs
from marquee.llm.scratch import workspace
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    lowest_ids,
    generate_words,
    tokenize,
)
from tests.support import assert_rows_equal, make_dataframe


def shingles(text, width):
    words = [word.encode().lower() for word in tokenize(text)]
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_dedup(rows, width=5, threshold=Fraction(3, 4)):
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    overlaps = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(shingle_sets, 2)
    )
    edges = [
        (a, b)
        for a, b, overlap in overlaps
        if overlap
        and overlap
        >= threshold * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]
    return [
        (doc_id, len(shingle_sets[doc_id]), component_id)
        for doc_id, component_id in lowest_ids(shingle_sets, edges).items()
    ]


@pytest.fixture(scope="module")
def rows():
    """Generate near-duplicate clusters with similarities around the threshold, many sharing a common prefix."""
    rng = random.Random(4)
    shared_prefix = generate_words(rng, 30)
    texts = list(EDGE_CASE_TEXTS * 2)
    for num_variants in [2, 3, 5] * 15 + [20, 40, 90]:
        cluster = [
            rng.choice([[], shared_prefix]) + generate_words(rng, rng.randint(3, 70))
        ]
        for _ in range(num_variants):
            words = list(rng.choice(cluster))
            for _ in range(rng.choice([0, 1, 1, 2, 2, 3])):
                position = rng.randint(0, len(words))
                words[position : position + rng.randint(0, 4)] = generate_words(
                    rng, rng.randint(0, 4)
                )
            cluster.append(words)
        texts += [
            rng.choice([str, str.upper])(rng.choice([" ", "\n "]).join(words))
            for words in cluster
        ]
    return list(zip(rng.sample(range(-(10**17), 10**17), len(texts)), texts))


@pytest.mark.parametrize(
    ("width", "threshold", "crowded"),
    [(5, "0.75", 8), (5, "0.75", 10**6), (2, "0.9", 1)],
)
def test_components_match_brute_force(
    spark, rows, large_plans, monkeypatch, width, threshold, crowded
):
    monkeypatch.setattr(jaccard, "CROWDED_COLUMN_ROWS", crowded)
    monkeypatch.setattr(jaccard, "COMMON_SHINGLE_ROWS", 4 * crowded)
    docs = make_dataframe(spark, rows, "doc_id bigint, text string").repartition(3)
    components_df = jaccard_components(
        docs, width=width, threshold=float(threshold), block_rows=4
    )
    assert_rows_equal(
        components_df, brute_force_dedup(rows, width, Fraction(threshold))
    )


def test_similar_pairs_returns_all_distinct_set_matches_and_one_pair_per_duplicate(
    spark, rows, monkeypatch
):
    monkeypatch.setattr(repeats, "BUCKETS_PER_REGION", 3)
    canonical_ids, expected = {}, []
    for doc_id, text in sorted(rows):
        if (
            tokenize(text)
            and (
                canonical_id := canonical_ids.setdefault(
                    frozenset(shingles(text, 5)), doc_id
                )
            )
            != doc_id
        ):
            expected.append((doc_id, canonical_id, 1.0))
    similarities = (
        (canonical_ids[b], canonical_ids[a], len(a & b) / len(a | b))
        for a, b in combinations(canonical_ids, 2)
    )
    expected += [pair for pair in similarities if pair[2] >= 0.75]
    assert_rows_equal(
        similar_pairs(
            make_dataframe(spark, rows, "doc_id bigint, text string").repartition(5),
            block_rows=4,
        ),
        expected,
    )


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    rng = random.Random(5)
    short_words, other_words, long_words = (
        generate_words(rng, count) for count in (104, 104, 400_000)
    )
    texts = [
        short_words,
        short_words[:79],
        other_words,
        other_words[:78],
        long_words,
        long_words[:330_000] + long_words[:330_000:-1],
        long_words[50_000:],
    ]
    deduplicated_df = drop_near_duplicates(make_documents(spark, map(" ".join, texts)))
    assert_rows_equal(deduplicated_df.select("doc_id"), [(0,), (2,), (3,), (4,), (5,)])


def test_handles_null_and_duplicate_ids(spark):
    rows = [
        (None, "a b"),
        (1, "a b"),
        (2, "c"),
        (3, "a b"),
        (3, "a b"),
        (3, "c"),
        (4, "d"),
        (None, "d"),
    ]
    components_df = jaccard_components(
        make_dataframe(spark, rows, "doc_id bigint, text string")
    ).drop("n_shingles")
    assert_rows_equal(
        components_df,
        [(None, None), (1, 1), (2, 1), (3, 1), (3, 1), (3, 1), (4, 4), (None, None)],
    )


def test_connected_components_handles_chains_and_stars_across_groups(
    spark, large_plans
):
    nodes = random.Random(6).sample(range(10**6), 700)
    edges = [
        *pairwise(nodes[:300]),
        *pairwise(sorted(nodes[300:500])),
        *((nodes[500], leaf) for leaf in nodes[500:]),
    ]
    expected = [
        (node, root) for node, root in lowest_ids(nodes, edges).items() if node != root
    ]
    with workspace() as materialize:
        assert_rows_equal(
            connected_components(
                make_dataframe(spark, edges, "a bigint, b bigint"), materialize, 200
            ),
            expected,
        )

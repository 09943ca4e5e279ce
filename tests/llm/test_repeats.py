"""Tests for corpus-wide key counts, with and without bucket regions, against a pure-Python reference."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql.functions import expr

from marquee.llm import repeats
from marquee.llm.repeats import Occurrences, find_repeats
from marquee.llm.scratch import workspace
from tests.llm.corpus import make_documents
from tests.support import assert_rows_equal, settings

NUM_BUCKETS = 12


@pytest.fixture(scope="module")
def numbers():
    """Generate integer keys per document: one hot key in every document, some common keys and many rare ones."""
    rng = random.Random(2)
    return [
        [7, *rng.choices(range(30), k=4), *rng.choices(range(3000), k=8)]
        for _ in range(150)
    ]


def find_duplicate_numbers(docs, materialize):
    def extract_keys(batch):
        key_lists = pc.split_pattern(batch["text"], " ")
        doc_ids = batch["doc_id"].to_numpy()[
            pc.list_parent_indices(key_lists).to_numpy()
        ]
        return Occurrences(
            key_lists.flatten().cast(pa.uint64()).to_numpy(),
            doc_ids,
            np.zeros(1),
            doc_ids,
        )

    def build_result_table(duplicates):
        columns = (
            duplicates.keys.view(np.int64),
            duplicates.places,
            duplicates.counts,
            duplicates.lowest_owners,
        )
        return pa.table(list(columns), ["key", "doc_id", "count", "lowest"])

    return find_repeats(
        docs,
        extract_keys,
        build_result_table,
        "key long, doc_id long, count long, lowest long",
        NUM_BUCKETS,
        materialize,
    )


@pytest.mark.parametrize("per_region", [NUM_BUCKETS, 5, 1])
def test_counts_are_exact_with_nondeterministic_partitioning(
    spark, numbers, monkeypatch, per_region
):
    monkeypatch.setattr(repeats, "BUCKETS_PER_REGION", per_region)
    doc_ids_by_key = defaultdict(list)
    for doc_id, keys in enumerate(numbers):
        for key in keys:
            doc_ids_by_key[key].append(doc_id)
    expected = [
        (key, doc_id, len(doc_ids), doc_ids[0])
        for key, doc_ids in doc_ids_by_key.items()
        if len(doc_ids) > 1
        for doc_id in doc_ids
    ]

    docs = make_documents(spark, (" ".join(map(str, keys)) for keys in numbers))
    randomly_partitioned_df = docs.repartition(
        6, expr("java_method('java.lang.Math', 'random')")
    )
    with settings(
        spark, {"spark.sql.exchange.reuse": "false"}
    ), workspace() as materialize:
        assert_rows_equal(
            find_duplicate_numbers(randomly_partitioned_df, materialize), expected
        )


def test_blocks_per_batch_do_not_exceed_buckets_per_region(spark, numbers, monkeypatch):
    monkeypatch.setattr(repeats, "BUCKETS_PER_REGION", 3)
    intermediate_dfs = {}
    docs = make_documents(
        spark, (" ".join(map(str, keys)) for keys in numbers)
    ).coalesce(1)
    find_duplicate_numbers(
        docs, lambda df, purpose: intermediate_dfs.setdefault(purpose, df)
    )
    assert_rows_equal(
        intermediate_dfs["blocks"].where("length(keys) > 0").select("bucket"),
        [(0,), (1,), (2,)],
    )

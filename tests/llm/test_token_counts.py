"""Token counts from the transducers match the tokenizers library."""

import random
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from marquee.llm.queries import COUNTING_TOKENIZER, PACKING_TOKENIZER, token_counts
from marquee.llm.token_counts import TokenCounter, count_tokens
from marquee.llm.transducers import BpeMerger, compose_prefixes
from marquee.llm.vocabulary import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_words,
    get_physical_plan,
    prose,
)
from tests.support import assert_rows_equal, connect_duckdb

FRAGMENTS = st.sampled_from(
    [*"'''stremvldaS.!1 \n\x1cİΣé", "ing", "the", "<|endoftext|>", "</w>", "a" * 127]
)


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(COUNTING_TOKENIZER)


@pytest.fixture(scope="module")
def tokenizer(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def expected(tokenizer):
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def counter(path):
    return TokenCounter(Path(path).read_text())


@settings(deadline=None, max_examples=500, database=None, derandomize=True)
@given(
    texts=st.lists(
        st.lists(FRAGMENTS | st.text(max_size=3), max_size=40).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_counts_match_for_arbitrary_text(counter, expected, texts):
    assert counter.count(pa.array(texts)).tolist() == list(map(expected, texts))


def test_counts_match_for_unicode_next_to_letters_and_punctuation(counter, expected):
    texts = [
        f"a{chr(code_point)}b .{chr(code_point) * 2}'s"
        for code_point in (*range(0x3100), *range(0xE000, 0x20000, 23))
    ]
    assert counter.count(pa.array(texts)).tolist() == list(map(expected, texts))


def test_counts_match_for_concatenated_vocabulary_tokens(counter, tokenizer, expected):
    rng = random.Random(16)
    subwords = sorted(
        token.removesuffix("</w>") for token in tokenizer.get_vocab() if token.isascii()
    )
    texts = ["".join(rng.choices(subwords, k=rng.randint(1, 4))) for _ in range(3000)]
    assert counter.count(pa.array(texts)).tolist() == list(map(expected, texts))


def test_prefix_scan_composes_maps_in_order():
    maps = np.array([np.random.default_rng(seed).permutation(5) for seed in range(37)])
    assert np.array_equal(
        compose_prefixes(maps),
        list(accumulate(maps, lambda acc, mapping: mapping[acc])),
    )


def test_bpe_merger_counts_tokens_only_when_final():
    merger = BpeMerger([("b", "c"), ("a", "b")], max_transitions=1)
    for _ in range(2):
        assert merger.count([*b"abc", *b"abx", ord("a") + 256]).tolist() == [
            0,
            0,
            2,
            0,
            0,
            2,
            1,
        ]


def test_count_tokens_handles_edge_cases_and_long_texts(spark, path, expected):
    rng = random.Random(17)
    texts = [
        *EDGE_CASE_TEXTS,
        prose(rng, 3000) * 120,
        "".join(generate_words(rng, 2000)),
    ]
    counts_df = count_tokens(make_documents(spark, texts), path).drop("text")
    assert_rows_equal(
        counts_df,
        [
            (doc_id, len((text or "").encode()), expected(text))
            for doc_id, text in enumerate(texts)
        ],
    )


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="word ends"):
        count_tokens(
            make_documents(spark, ["a"]), resolve_tokenizer_path(PACKING_TOKENIZER)
        )


def test_query_matches_tokenizer_without_shuffle(spark, small_data, expected):
    rows = (
        connect_duckdb(small_data).sql("SELECT doc_id, text FROM documents").fetchall()
    )
    result_df = token_counts(spark, small_data)
    assert (
        get_physical_plan(result_df).count("ArrowEvalPython"),
        get_physical_plan(result_df).count("Exchange"),
    ) == (1, 0)
    assert_rows_equal(
        result_df,
        [
            (doc_id, len(text.encode()), expected(text), expected(text) > 2048)
            for doc_id, text in rows
        ],
    )

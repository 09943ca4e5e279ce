"""Tests that sequence packing round-trips token IDs exactly and places related documents together."""

import random
import zlib
from collections import Counter
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from marquee.llm.packing import assemble_sequences, hilbert_keys, pack_documents
from marquee.llm.queries import COUNTING_TOKENIZER, PACKING_TOKENIZER, packed_sequences
from marquee.llm.vocabulary import WordEncoder, resolve_tokenizer_path
from tests import support
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, generate_words, prose

FRAGMENTS = st.sampled_from(
    [
        *"ab.,' \n\t\xa0\x85é1\x00",
        "'s",
        "<|endoftext|>",
        " fourteen_bytes",
        "\N{EM SPACE}",
    ]
)


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(PACKING_TOKENIZER)


@pytest.fixture(scope="module")
def ids_of(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def forgetful_encoder(path):
    return WordEncoder(Path(path).read_text(), slots=32)


@settings(deadline=None, max_examples=400, database=None, derandomize=True)
@given(
    texts=st.lists(
        st.lists(FRAGMENTS | st.text(max_size=2), max_size=30).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_cached_word_encoding_matches_tokenizer(forgetful_encoder, ids_of, texts):
    token_ids, offsets = forgetful_encoder.encode(pa.array(texts))
    assert [token_ids[start:end].tolist() for start, end in pairwise(offsets)] == list(
        map(ids_of, texts)
    )


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (4, 3)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_packing_fills_sequences_losslessly_regardless_of_partitioning(
    spark, path, ids_of
):
    rng = random.Random(2)
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(prose(rng, rng.randint(1, 90)) for _ in range(60)),
                *["same text"] * 40,
            ]
        )
    ]
    rows += [rows[30], rows[30], (30, "another text"), (None, "no id")]
    docs = support.make_dataframe(spark, rows, "doc_id bigint, text string")
    segments_df = pack_documents(docs, path, length=64)
    sequences = sorted(assemble_sequences(segments_df).collect())
    assert [sequence.sequence_id for sequence in sequences] == list(
        range(len(sequences))
    )
    assert {len(sequence.token_ids) for sequence in sequences[:-1]} == {4 * 64}
    token_stream = np.frombuffer(
        b"".join(sequence.token_ids for sequence in sequences), "<u4"
    ).tolist()
    doc_spans = [
        (row.doc_id, row.sequence_id * 64 + row.offset, row.doc_tokens)
        for row in segments_df.where("start = 0").collect()
    ]
    packed_counts = Counter(
        (doc_id, *token_stream[offset : offset + count])
        for doc_id, offset, count in doc_spans
    )
    assert packed_counts == Counter((doc_id, *ids_of(text), 1) for doc_id, text in rows)
    assert sum(count for _, _, count in doc_spans) == len(token_stream)
    assert (
        len(token_stream)
        - max(offset for doc_id, offset, _ in doc_spans if doc_id == 30)
        == len(ids_of(rows[30][1])) + 1
    )
    with support.settings(spark, {"spark.sql.shuffle.partitions": 3}):
        support.assert_rows_equal(
            pack_documents(docs.repartition(2), path, length=64), segments_df
        )


def test_adjacent_documents_mostly_share_a_topic(spark, path):
    rng = random.Random(3)
    topics = [generate_words(rng, 6) for _ in range(5)]
    docs = make_documents(
        spark,
        (" ".join(rng.choices(topics[doc_id % 5], k=300)) for doc_id in range(200)),
    )
    first_segments = (
        pack_documents(docs, path)
        .where("start = 0")
        .orderBy("sequence_id", "offset")
        .collect()
    )
    assert [segment.curve_key for segment in first_segments] == sorted(
        segment.curve_key for segment in first_segments
    )
    assert sum(a.doc_id % 5 == b.doc_id % 5 for a, b in pairwise(first_segments)) > 160


def test_rejects_normalising_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        pack_documents(
            make_documents(spark, ["a"]), resolve_tokenizer_path(COUNTING_TOKENIZER)
        )


def test_packed_sequences_checksums_every_segment(spark, small_data, ids_of):
    rows = (
        support.connect_duckdb(small_data)
        .sql("SELECT doc_id, text FROM documents")
        .fetchall()
    )
    tokens_by_doc = {
        doc_id: np.array([*ids_of(text), 1], "<u4") for doc_id, text in rows
    }
    packed_lengths = Counter()
    for segment in sorted(packed_sequences(spark, small_data).collect()):
        assert (segment.start, segment.doc_tokens) == (
            packed_lengths[segment.doc_id],
            len(tokens_by_doc[segment.doc_id]),
        )
        assert segment.ids_crc32 == zlib.crc32(
            tokens_by_doc[segment.doc_id][
                segment.start : segment.start + segment.length
            ]
        )
        assert segment.offset + segment.length <= 2048
        packed_lengths[segment.doc_id] += segment.length
    assert packed_lengths == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }

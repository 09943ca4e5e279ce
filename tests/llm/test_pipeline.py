"""Tests that each stage's output propagates to the packed sequences. The email and card number are synthetic."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from marquee.llm.queries import PACKING_TOKENIZER
from marquee.llm.vocabulary import resolve_tokenizer_path
from marquee.sources.folders import stage
from tests.llm.corpus import DOCUMENTS, junk, prose
from tests.support import (
    make_arrow_table,
    assert_rows_equal,
    make_dataframe,
    write_parquet,
)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(18)
    clean_texts = [prose(rng, rng.randint(150, 300)) for _ in range(60)]
    clean_texts[7] += "Write to ana@mail.example or pay with 4111 1111 1111 1111."
    texts = [
        *clean_texts,
        clean_texts[3],
        f"{clean_texts[4]} And more.",
        *(junk(rng, 90) for _ in range(16)),
        None,
        "",
    ]
    return [
        (n, text, ["en", None][n % 2], ["a", "b", None][n % 3], len(text or ""))
        for n, text in enumerate(texts)
    ]


def test_sequences_decode_to_filtered_deduplicated_masked_and_mixed_documents(
    spark, rows, tmp_path
):
    docs = make_dataframe(spark, rows, DOCUMENTS).withColumn("kept", lit("extra"))
    stage_outputs = {}
    for name, transform in corpus_pipeline.STAGES[:-1]:
        stage_outputs[name] = stage(transform(spark, docs, str(tmp_path)), name)
        assert stage_outputs[name].dtypes == docs.dtypes
        docs = stage_outputs[name]
    assert_rows_equal(stage_outputs["quality_classifier"].drop("kept"), rows[:62])
    assert_rows_equal(stage_outputs["near_duplicates"].drop("kept"), rows[:60])
    (masked_row,) = (
        stage_outputs["personal_data"]
        .exceptAll(stage_outputs["near_duplicates"])
        .collect()
    )
    assert masked_row.text.endswith(
        "Write to [EMAIL] or pay with [CARD]."
    ) and masked_row.n_chars == len(masked_row.text)
    mixed_rows = docs.collect()
    word_counts = [
        sum(len(row[1].split()) for row in table) for table in (mixed_rows, rows[:60])
    ]
    assert word_counts[0] == pytest.approx(1.5 * word_counts[1], rel=0.02)

    write_parquet(tmp_path / "documents.parquet", make_arrow_table(rows, DOCUMENTS))
    tokens_by_copy = defaultdict(bytes)
    for segment in (
        corpus_pipeline.run(spark, str(tmp_path))
        .orderBy("sequence_id", "offset")
        .collect()
    ):
        tokens_by_copy[
            segment.doc_id, segment.sequence_id * 2048 + segment.offset - segment.start
        ] += segment.token_ids
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(PACKING_TOKENIZER))
    decoded_rows = [
        (doc_id, tokenizer.decode(np.frombuffer(token_ids, "<u4")[:-1].tolist()))
        for (doc_id, _), token_ids in tokens_by_copy.items()
    ]
    assert Counter(decoded_rows) == Counter(row[:2] for row in mixed_rows)
    assert all(row[0] != next_row[0] for row, next_row in pairwise(decoded_rows))


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    write_parquet(tmp_path / "documents.parquet", make_arrow_table([], DOCUMENTS))
    corpus_pipeline.main(["--data", str(tmp_path), "--output", f"{tmp_path}/pieces"])
    assert spark.read.parquet(f"{tmp_path}/pieces").collect() == []

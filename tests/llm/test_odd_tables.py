"""Tests for every operator on empty input, nulls, duplicate rows and column name collisions."""

import re
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

import marquee.llm
from marquee.llm import pii, quality_rules
from marquee.llm.embeddings import near_duplicate_vectors
from marquee.llm.html_text import extract_main_text
from marquee.llm.jaccard import drop_near_duplicates
from marquee.llm.mixing import apply_mix, plan_mix, assign_cyclic_weights
from marquee.llm.packing import pack_documents
from marquee.llm.quality_classifier import QualityClassifier
from marquee.llm.queries import COUNTING_TOKENIZER, PACKING_TOKENIZER
from marquee.llm.substrings import remove_repeated_passages
from marquee.llm.token_counts import count_tokens
from marquee.llm.vocabulary import resolve_tokenizer_path
from marquee.sources.folders import stage
from tests.support import assert_rows_equal, make_dataframe

INPUT_SCHEMA = "doc_id long, text string, lang string, source string, quality int, embedding array<float>"
EDGE_CASE_ROWS = [(1, "<p>a@b.c", "en", "web", 1, [1.0, 0.0])] * 2 + [
    (2, "", "en", "web", 0, []),
    (None,) * 6,
]


def judged(docs):
    metrics_df = quality_rules.measure_quality(docs)
    return quality_rules.apply_cutoffs(
        metrics_df, quality_rules.calibrate_cutoffs(metrics_df)
    )


def scored(docs):
    return QualityClassifier.fit(docs).score(docs)


def mixed(docs):
    return apply_mix(docs, plan_mix(docs, assign_cyclic_weights(docs, [1]), budget=2))


# Each case is (operator, SQL expression over its result, expected values for `EDGE_CASE_ROWS`).
OPERATOR_CASES = {
    "spans": (pii.find_personal_data, "size(personal_spans)", [1, 1, 0, 0]),
    "masks": (pii.mask_personal_data, "text", ["<p>[EMAIL]", "<p>[EMAIL]", "", None]),
    "packing": (
        lambda docs: pack_documents(docs, resolve_tokenizer_path(PACKING_TOKENIZER)),
        "length",
        [9, 9, 1, 1],
    ),
    "jaccard": (drop_near_duplicates, "doc_id", [1, 1, 2, None]),
    "passages": (
        remove_repeated_passages,
        "kept_text",
        ["<p>a@b.c", "<p>a@b.c", "", ""],
    ),
    "rules": (judged, "kept", [False] * 4),
    "html": (
        lambda docs: extract_main_text(docs, html_col="text"),
        "text",
        ["a@b.c", "a@b.c", "", ""],
    ),
    "classifier": (scored, "quality_score > 0", [True, True, False, False]),
    "vectors": (
        lambda docs: near_duplicate_vectors(docs, id_col="doc_id"),
        "n_links",
        [1, 1, 0, 0],
    ),
    "mixing": (mixed, "doc_id", [1, 1, 1, 1, 2, 2]),
    "tokens": (
        lambda docs: count_tokens(docs, resolve_tokenizer_path(COUNTING_TOKENIZER)),
        "n_tokens",
        [8, 8, 0, 0],
    ),
}


@pytest.fixture(scope="module")
def crowded(spark):
    """Build a DataFrame from `EDGE_CASE_ROWS` with an extra column for every quoted name in the package source."""
    source_code = "".join(
        path.read_text() for path in Path(marquee.llm.__file__).parent.glob("*.py")
    )
    docs = make_dataframe(spark, EDGE_CASE_ROWS, INPUT_SCHEMA)
    extra_columns = {*re.findall(r'"([a-z_]+)"', source_code), "odd.name"} - set(
        docs.columns
    )
    return stage(
        docs.select(
            "*", *(lit("extra").alias(name) for name in sorted(extra_columns))
        ).coalesce(1),
        "crowded",
    )


@pytest.mark.parametrize("name", OPERATOR_CASES)
def test_operator_handles_edge_case_rows_column_collisions_and_empty_input(
    crowded, name
):
    operator, expression, expected_values = OPERATOR_CASES[name]
    result_df = operator(crowded)
    assert_rows_equal(
        result_df.selectExpr(expression), [(value,) for value in expected_values]
    )
    assert len(set(result_df.columns)) == len(result_df.columns)
    assert ("odd.name" in result_df.columns) == (name not in ("packing", "vectors"))
    empty_df = operator(crowded.where("doc_id < 0"))
    assert (empty_df.dtypes, empty_df.collect()) == (result_df.dtypes, [])

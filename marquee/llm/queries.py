"""Queries that run each corpus operator on a full table in a data directory, using production settings.

Queries that can be expressed in SQL have a DuckDB reference query alongside them, and the tests compare the results.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from marquee.llm import pii, quality_rules
from marquee.llm.embeddings import near_duplicate_vectors
from marquee.llm.expressions import WORD_PATTERN
from marquee.llm.html_text import extract_main_text
from marquee.llm.jaccard import jaccard_components
from marquee.llm.mixing import plan_mix, assign_cyclic_weights
from marquee.llm.packing import pack_documents
from marquee.llm.quality_classifier import QualityClassifier
from marquee.llm.scratch import materialize_to_scratch
from marquee.llm.substrings import remove_repeated_passages
from marquee.llm.token_counts import count_tokens
from marquee.llm.vocabulary import resolve_tokenizer_path
from marquee.sources.inputs import read_table

SEQUENCE_LENGTH = 2048
PACKING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "word_bpe_49k.json"
SOURCE_WEIGHTS = (5, 2, 1)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII span count per core kind, a hash of those spans, and all spans as kind:start:end."""
    core_kinds = [recognizer.kind for recognizer in pii.CORE_RECOGNIZERS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("personal_spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return pii.find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in core_kinds
        ),
        sha2(format_spans(filter_spans(*core_kinds)), 256).alias("base_sha256"),
        format_spans(col("personal_spans")).alias("spans"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chunk's position in its document and packed sequence, with a checksum of its token ids."""
    docs = read_table(spark, data_dir, "documents")
    chunks_df = pack_documents(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), length=SEQUENCE_LENGTH
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return chunks_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
    )


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 5-word shingle count and connected component at a Jaccard threshold of 0.75."""
    return jaccard_components(read_table(spark, data_dir, "documents"))


NEAR_DUPLICATE_TEXTS_SQL = f"""
WITH RECURSIVE
texts AS (
    SELECT doc_id, regexp_extract_all(translate(text, '{ascii_uppercase}', '{ascii_lowercase}'), '{WORD_PATTERN}') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM texts WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1),
entries AS (SELECT * FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT a.doc_id, b.doc_id AS other FROM entries a JOIN entries b USING (shingle)
    GROUP BY 1, 2, a.n_shingles, b.n_shingles HAVING 100 * count(*) >= 75 * (a.n_shingles + b.n_shingles - count(*))),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other)
SELECT doc_id, n_shingles, min(other) AS component_id FROM reached JOIN sizes USING (doc_id) GROUP BY 1, 2
"""


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words removed as 13-grams seen in an earlier document, and a hash of the rest."""
    deduplicated_df = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    normalized_text = trim(
        regexp_replace("kept_text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


REPEATED_PASSAGES_SQL = f"""
WITH words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(text, '{WORD_PATTERN}') AS words FROM documents)),
passages AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS passage
    FROM words),
repeats AS (SELECT *, len(passage) = 13 AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS seen FROM passages),
judged AS (SELECT *, bool_or(seen) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed FROM repeats)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY 1
"""


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and pass/fail result under per-language cutoffs calibrated on `labels`."""
    metric_cols = [*quality_rules.COUNTS, "base_failed"]
    metrics_df = quality_rules.measure_quality(read_table(spark, data_dir, "documents"))
    metrics_df = materialize_to_scratch(
        metrics_df.select("doc_id", "lang", "shares", *metric_cols), "measures"
    )
    cutoffs_df = quality_rules.calibrate_cutoffs(
        metrics_df.join(
            read_table(spark, data_dir, "labels").select("doc_id", "quality"), "doc_id"
        )
    )
    failed_rules = array_join("failed_rules", ",").alias("failed_rules")
    return quality_rules.apply_cutoffs(metrics_df, cutoffs_df).select(
        "doc_id", *metric_cols, "kept", failed_rules
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each web page's main content as plain text, with its character count."""
    extracted_df = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted_df.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's score and `kept` flag from a classifier trained on weak labels of the same corpus."""
    docs = read_table(spark, data_dir, "documents")
    return (
        QualityClassifier.fit(docs)
        .score(docs)
        .select("doc_id", "quality_score", "kept")
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches and cluster at a cosine threshold of 0.95, and whether deduplication keeps it."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, its source's total and target, and its word count in the data mix."""
    docs = read_table(spark, data_dir, "documents")
    return plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).drop("checksum")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the training sequence length."""
    counts_df = count_tokens(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(COUNTING_TOKENIZER),
    )
    return counts_df.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > SEQUENCE_LENGTH).alias("over_limit"),
    )

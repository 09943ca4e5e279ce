"""Tests for quality metrics against a pure-Python reference, and for the calibrated cutoffs' statistical guarantee."""

import math
import random
import re
from collections import Counter
from fractions import Fraction
from statistics import fmean

from pyspark.sql.functions import avg, col, lit

from marquee.llm import quality_rules
from marquee.llm.quality_rules import (
    COUNTS,
    RULES,
    apply_cutoffs,
    calibrate_cutoffs,
    log_binomial_tail,
    measure_quality,
)
from marquee.llm.queries import quality_rule_verdicts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    junk,
    generate_words,
    get_physical_plan,
    prose,
    tokenize,
)
from tests.support import assert_rows_equal, connect_duckdb, make_dataframe

METRICS_SCHEMA = f"doc_id long, lang string, quality int, shares struct<{', '.join(f'{rule}: double' for rule in RULES)}>"


def compute_reference_metrics(text):
    words = tokenize(text)
    lines = [line for line in (text or "").split("\n") if tokenize(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    num_repeated_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    counts = (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
    )
    return (
        *counts,
        num_repeated_words,
        len(words) < 20 or 100 * num_repeated_words > 30 * len(words),
    )


def test_metrics_match_reference(spark):
    rng = random.Random(8)
    words = generate_words(rng, 85)
    boundary_texts = [
        " ".join(part)
        for part in (
            words[:19],
            words[:20],
            words + words[:15],
            words[1:] + words[1:16],
        )
    ]
    random_texts = [
        "".join(
            rng.choices(
                ["a ", "a ", "b\n", "\n", " \r\n", "<#> "], k=rng.randint(0, 90)
            )
        )
        for _ in range(200)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        *random_texts,
        "x " * 8,
        "x " * 9,
        junk(rng, 60),
        prose(rng, 60_000) * 2,
    ]
    metrics_df = measure_quality(make_documents(spark, texts)).select(
        "doc_id", *COUNTS, "base_failed"
    )
    assert_rows_equal(
        metrics_df,
        [
            (doc_id, *compute_reference_metrics(text))
            for doc_id, text in enumerate(texts)
        ],
    )


def test_log_binomial_tail_is_exact_when_terms_underflow(spark):
    def compute_exact_log_tail(errors, trials):
        tail = Fraction(
            sum(math.comb(trials, k) * 19 ** (trials - k) for k in range(errors + 1)),
            20**trials,
        )
        return math.log(tail.numerator) - math.log(tail.denominator)

    cases = [(0, 1), (0, 59), (3, 100), (10, 10), (950, 20_000)]
    tails_df = make_dataframe(spark, cases, "k long, n long").select(
        "*", log_binomial_tail(col("k"), col("n"), 0.05)
    )
    assert_rows_equal(
        tails_df, [(*case, compute_exact_log_tail(*case)) for case in cases]
    )


def test_per_stratum_cutoffs_retain_good_documents(spark):
    rng = random.Random(9)

    def generate_metrics(first_id):
        """Generate metrics where symbol ratios overlap for good code and bad prose, and one stratum has too few labels to calibrate."""
        row_specs = (
            [("prose", 1, 0, 0.1)] * 900
            + [(None, 1, 0, 0.1)] * 300
            + [("code", 1, 0, 0.6)] * 300
        )
        row_specs += [("prose", 0, 0.2, 0.9)] * 2500 + [
            (None, 0, 0.2, 0.9),
            ("code", 0, 0.8, 1),
        ] * 50
        row_specs += [
            ("rare", 1, 0, 0.1),
            ("rare", 0, 0.8, 1),
            ("prose", None, 0, 1),
        ] * 10
        rows = [
            (
                doc_id,
                lang,
                label,
                dict.fromkeys(RULES, 0.0) | {"symbols": rng.uniform(low, high)},
            )
            for doc_id, (lang, label, low, high) in enumerate(row_specs, first_id)
        ]
        return make_dataframe(spark, rows, METRICS_SCHEMA).withColumn(
            "base_failed", lit(False)
        )

    labelled_df = generate_metrics(0)
    cutoffs_df = calibrate_cutoffs(labelled_df)
    assert {row.stratum: row.p_value <= 0.05 / 4 for row in cutoffs_df.collect()} == {
        "prose": 1,
        "code": 1,
        None: 1,
    }
    assert_rows_equal(calibrate_cutoffs(labelled_df.union(labelled_df)), cutoffs_df)
    retention_df = (
        apply_cutoffs(generate_metrics(10**6), cutoffs_df)
        .groupBy("lang", "quality")
        .agg(avg(col("kept").cast("int")))
    )
    retention_rates = {
        (lang, label): rate for lang, label, rate in retention_df.collect()
    }
    assert all(
        retention_rates[lang, 1] >= 0.95 and retention_rates[lang, 0] <= 0.05
        for lang in ("prose", "code", None)
    )
    assert retention_rates["rare", 0] == retention_rates["rare", 1] == 1


def test_uses_salted_join_when_strata_exceed_broadcast_limit(
    spark, large_plans, monkeypatch
):
    languages = [None, "en"] * 30 + ["rare"] * 3
    rows = [
        (doc_id, lang, None, dict.fromkeys(RULES, doc_id % 3 / 2))
        for doc_id, lang in enumerate(languages)
    ]
    metrics_df = make_dataframe(spark, rows, METRICS_SCHEMA).withColumns(
        {"base_failed": lit(False), "_salt": lit("own")}
    )
    cutoffs_df = metrics_df.where("doc_id IN (1, 4)").selectExpr(
        "lang AS stratum", "shares AS cutoffs"
    )
    expected = [
        (doc_id, "own", lang == "rare" or doc_id % 3 < 2)
        for doc_id, lang in enumerate(languages)
    ]
    for limit in (2, 1):
        monkeypatch.setattr(quality_rules, "MAX_BROADCAST_STRATA", limit)
        result_df = apply_cutoffs(metrics_df, cutoffs_df).select(
            "doc_id", "_salt", "kept"
        )
        assert bool(
            re.search(r"hashpartitioning\(.*_salt", get_physical_plan(result_df))
        ) == (limit == 1)
        assert_rows_equal(result_df, expected)


def test_quality_rule_verdicts_separate_good_and_bad_sample_documents(
    spark, medium_data
):
    verdicts = {
        row.doc_id: row for row in quality_rule_verdicts(spark, medium_data).collect()
    }
    sql = "SELECT doc_id, text, lang, quality FROM documents LEFT JOIN labels USING (doc_id)"
    rows = [
        (verdicts[doc_id], *rest)
        for doc_id, *rest in connect_duckdb(medium_data).sql(sql).fetchall()
    ]
    assert all(
        verdict[1:7] == compute_reference_metrics(text) for verdict, text, *_ in rows
    )
    assert not any(
        verdict.kept and verdict.base_failed for verdict in verdicts.values()
    )
    assert (
        fmean(
            verdict.kept
            for verdict, _, _, label in rows
            if label == 1 and not verdict.base_failed
        )
        >= 0.98
    )
    assert (
        fmean(
            verdict.kept
            for verdict, _, lang, label in rows
            if (lang, label) == ("en", 0)
        )
        <= 0.1
    )


def test_measure_quality_has_no_python_udf_or_shuffle(spark, small_data):
    metrics_df = measure_quality(
        spark.read.parquet(f"{small_data}/documents.parquet")
    ).where("NOT base_failed")
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(metrics_df))
    assert get_physical_plan(metrics_df).count("regexp_extract_all") == 1

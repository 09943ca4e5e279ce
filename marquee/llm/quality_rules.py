"""Quality rules with cutoffs calibrated to bound the false-rejection rate, using only built-in SQL functions.

Labelled documents are split into training and holdout sets by id hash. The training set gives each rule the cutoff
that best separates good from bad. These proposed cutoffs are relaxed in steps (`rung`) until they reject nothing. On
the holdout set, each stratum counts the good documents rejected at every step and selects the strictest step whose
exact binomial tail shows a false-rejection rate within the limit (Learn then Test; Angelopoulos et al., 2021). The
steps are nested, so they form one fixed-sequence test; the error level is Bonferroni-corrected across strata.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce
from operator import or_
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    broadcast,
    ceil,
    col,
    count,
    count_if,
    exp,
    explode,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    log,
    log1p,
    pmod,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from marquee.llm.expressions import (
    WORD_PATTERN,
    column,
    let,
    text_or_empty,
    with_struct_fields,
)
from marquee.operators.skew import HotKeys, salted_join
from marquee.sources.folders import stage, staged

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
GRID_STEPS = 200
RUNGS = 20
# Cost of rejecting a good document relative to accepting a bad one, used when proposing cutoffs.
FALSE_REJECTION_COST = 5
MAX_BROADCAST_STRATA = 50_000

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
RULES = (
    "symbols",
    "non_letters",
    "capitals",
    "repeated_lines",
    "repeated_windows",
    "stutter",
)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams of length `REPEAT_WINDOW` that occur more than once in the text."""

    def find_repeated_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                get(sorted_ngrams, i - 1)["window"], get(sorted_ngrams, i + 1)["window"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    def count_from_ngrams(ngrams: Column) -> Column:
        sorted_ngrams = sort_array(
            transform(
                ngrams, lambda text, i: struct(text.alias("window"), i.alias("start"))
            )
        )
        all_distinct = size(array_distinct(ngrams)) == size(ngrams)
        return when(all_distinct, 0).otherwise(
            let(let(sorted_ngrams, find_repeated_starts), count_covered_words)
        )

    starts = sequence(lit(1), size(words) - REPEAT_WINDOW + 1)
    ngrams = transform(
        starts, lambda start: array_join(F.slice(words, start, REPEAT_WINDOW), " ")
    )
    return when(size(words) <= REPEAT_WINDOW, 0).otherwise(
        let(ngrams, count_from_ngrams)
    )


def _compute_text_counts(text: Column, words: Column, lines: Column) -> Column:
    def count_chars(char_class: str) -> Column:
        return length(text) - length(regexp_replace(text, f"[{char_class}]+", ""))

    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": count_chars("#*$%&|<>"),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": size(lines),
        "n_non_letters": count_chars(r"^a-z\x20\p{L}\p{M}\x09-\x0D"),
        "n_capitals": count_chars(r"\p{Lu}"),
        "n_stutters": size(F.filter(words, lambda word, i: word == get(words, i - 1))),
    }
    return struct(*(value.cast("long").alias(name) for name, value in counts.items()))


def _compute_quality_metrics(counts: Column) -> Column:
    ratio_fields = {
        "symbols": ("n_symbols", "word_chars"),
        "non_letters": ("n_non_letters", "word_chars"),
        "capitals": ("n_capitals", "word_chars"),
        "repeated_lines": ("n_dup_lines", "n_lines"),
        "repeated_windows": ("n_repeat_words", "n_words"),
        "stutter": ("n_stutters", "n_words"),
    }
    ratios = [
        (counts[num] / greatest(counts[denom], lit(1))).alias(r)
        for r, (num, denom) in ratio_fields.items()
    ]
    n_words = counts["n_words"]
    base_failed = (n_words < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    )
    count_cols = (counts[name].alias(name) for name in COUNTS)
    return struct(
        *count_cols, base_failed.alias("base_failed"), struct(*ratios).alias("shares")
    )


def measure_quality(docs: DataFrame, *, text_col: str = "text") -> DataFrame:
    """Add full-text quality metrics to every row, including duplicates. Null text is empty and fails the base rules.

    - `n_words`, `word_chars`, `n_symbols`: counts of words, code points in words, and characters in #*$%&|<>.
    - `n_dup_lines`: the number of non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: the number of words covered by any occurrence of an 8-gram repeated within the text.
    - `base_failed`: fewer than 20 words, or over 30% of them in repeated 8-grams. Calibration never overrides it.
    - `shares`: a ratio from 0 to 1 for each of `RULES`, where higher is worse.
    """
    text = text_or_empty(text_col)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = let(
        regexp_extract_all(text, lit(WORD_PATTERN), 0),
        lambda w: let(lines, lambda ls: _compute_text_counts(text, w, ls)),
    )
    return with_struct_fields(
        docs, let(counts, _compute_quality_metrics), [*COUNTS, "base_failed", "shares"]
    )


def log_binomial_tail(errors: Column, trials: Column, rate: float) -> Column:
    """Return the exact log probability of at most `errors` in `trials`, summed in log space to avoid underflow."""

    def add_term(acc: Column, k: Column) -> Column:
        term = acc["term"] + log((trials - k + 1) / k * (rate / (1 - rate)))
        total = greatest(term, acc["total"]) + log1p(exp(-F.abs(term - acc["total"])))
        return struct(term.alias("term"), total.alias("total"))

    log_p0 = trials * math.log1p(-rate)
    summed = aggregate(
        sequence(lit(1), errors),
        struct(log_p0.alias("term"), log_p0.alias("total")),
        add_term,
    )
    return when(errors == 0, log_p0).otherwise(summed["total"])


def _struct_per_rule(value: Callable[[str], Column]) -> Column:
    return struct(*(value(rule).alias(rule) for rule in RULES))


def _propose_cutoffs(labelled_df: DataFrame) -> dict[str, float]:
    """Grid-search each rule's best cutoff, taking the median on ties, or 1 if none beats disabling the rule."""
    steps = (
        struct(lit(r).alias("rule"), ceil(col("shares")[r] * GRID_STEPS).alias("step"))
        for r in RULES
    )
    weight = when(col("good"), -FALSE_REJECTION_COST).otherwise(1).alias("worth")
    histogram = (
        labelled_df.select(inline(array(*steps)), weight)
        .groupBy("rule", "step")
        .sum("worth")
        .collect()
    )
    proposal = {}
    for rule in RULES:
        gains = [
            sum(w for r, step, w in histogram if r == rule and step > cutoff)
            for cutoff in range(GRID_STEPS + 1)
        ]
        best = [cutoff for cutoff, gain in enumerate(gains) if gain == max(gains)]
        proposal[rule] = best[len(best) // 2] / GRID_STEPS if max(gains) > 0 else 1.0
    return proposal


def calibrate_cutoffs(
    labelled_df: DataFrame,
    *,
    max_false_rejection: float = 0.05,
    error_level: float = 0.05,
    holdout_share: float = 0.7,
    stratum_col: str = "lang",
    label_col: str = "quality",
    id_col: str = "doc_id",
) -> DataFrame:
    """Return calibrated `cutoffs` per `stratum`, with `n_good`, `n_rejected` and `p_value` from the holdout set.

    `labelled_df` has the columns of `measure_quality` and a label that is 1 for good and 0 for bad. With probability
    1 - `error_level`, jointly over all returned strata, the cutoffs reject at most `max_false_rejection` of the good
    documents that pass the base rules. Strata with too few labels to establish this bound are omitted.

    Null is treated as its own stratum. Unlabelled rows are ignored, and duplicate rows count once.
    """
    if not all(
        0 < rate < 1 for rate in (max_false_rejection, error_level, holdout_share)
    ):
        raise ValueError("Rates and shares must lie between 0 and 1")
    eligible_df = labelled_df.where(
        column(label_col).isNotNull() & ~col("base_failed")
    ).select(
        xxhash64(column(id_col)).alias("draw"),
        column(stratum_col).alias("stratum"),
        column(label_col).cast("boolean").alias("good"),
        "shares",
    )
    is_holdout = pmod("draw", lit(10_000)) < holdout_share * 10_000
    with staged(eligible_df.distinct(), "labelled") as examples_df:
        proposal = _propose_cutoffs(examples_df.where(~is_holdout))
        cutoffs = _struct_per_rule(
            lambda rule: 1 - (1 - proposal[rule]) * (RUNGS - col("rung")) / RUNGS
        )
        is_rejected = reduce(
            or_, (col("shares")[rule] > cutoffs[rule] for rule in RULES)
        )
        holdout_df = examples_df.where(is_holdout & col("good"))
        alpha = error_level / max(1, holdout_df.select("stratum").distinct().count())
        candidates_df = (
            holdout_df.withColumn("rung", explode(sequence(lit(0), lit(RUNGS))))
            .groupBy("stratum", "rung")
            .agg(count("*").alias("n_good"), count_if(is_rejected).alias("n_rejected"))
            .where(col("n_rejected") <= max_false_rejection * col("n_good"))
        )
        p_value = exp(
            log_binomial_tail(col("n_rejected"), col("n_good"), max_false_rejection)
        )
        significant_df = candidates_df.withColumn("p_value", p_value).where(
            col("p_value") <= alpha
        )
        strictest_df = significant_df.withColumn(
            "best", F.min("rung").over(Window.partitionBy("stratum"))
        ).where("rung = best")
        cutoffs_df = strictest_df.select(
            "stratum", cutoffs.alias("cutoffs"), "n_good", "n_rejected", "p_value"
        )
        return stage(cutoffs_df, "cutoffs")


def apply_cutoffs(
    metrics_df: DataFrame,
    cutoffs_df: DataFrame,
    *,
    stratum_col: str = "lang",
    id_col: str = "doc_id",
) -> DataFrame:
    """Add `failed_rules` and `kept` to every row of `metrics_df`, including duplicates.

    A ratio equal to its cutoff passes. Strata without calibrated cutoffs use only the base rules. Rows are shuffled
    only if more than `MAX_BROADCAST_STRATA` strata have cutoffs, in which case skewed strata are salted by `id_col`.
    """
    join_key = f"_{uuid4().hex}"
    cutoffs_col = f"_{uuid4().hex}"
    # Wrap the join key in a struct to make the join null-safe.
    lookup_df = cutoffs_df.select(
        struct("stratum").alias(join_key), col("cutoffs").alias(cutoffs_col)
    )
    keyed_df = metrics_df.withColumn(
        join_key, struct(column(stratum_col).alias("stratum"))
    )
    if lookup_df.count() <= MAX_BROADCAST_STRATA:
        joined_df = keyed_df.join(broadcast(lookup_df), join_key, "left")
    else:
        joined_df = salted_join(
            keyed_df,
            lookup_df,
            [join_key],
            HotKeys.from_rows(keyed_df, [join_key]),
            column(id_col),
            "left",
        )
    failed_rules = array_compact(
        array(
            *(
                when(col("shares")[rule] > col(cutoffs_col)[rule], rule)
                for rule in RULES
            )
        )
    )
    return (
        joined_df.withColumn("failed_rules", failed_rules)
        .withColumn("kept", ~col("base_failed") & (size("failed_rules") == 0))
        .drop(join_key, cutoffs_col)
    )

"""Synthetic text for testing the corpus operators. The edge cases are intentionally malformed."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tests.support import make_dataframe

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"

EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "\n\t\r\x0b\x0c ",
    "one",
    "One",
    "one\x00",
    "two words",
    " two\nwords ",
    "a\xa0b\x85c\x1cd e f g h",
    "ÉCOLE école Straße İstanbul ΟΔΟΣ",
    "e\N{COMBINING ACUTE ACCENT} \N{ANGSTROM SIGN} ½ ²3 ٤٥",
    "日本語の文章です。\N{IDEOGRAPHIC SPACE}次の文 \U0001f3ac\U0001f3ac",
    "\N{ZERO WIDTH NO-BREAK SPACE}mark",
    "it's we'll they're I've 'tis 'r 'l 'lo ''s .'s 1's '",
    "before<|endoftext|>after <|startoftext|> <|ENDOFTEXT|>",
    "gaps   and\n\n\nbreaks \n \t. , end.,  ",
    "a" * 5000,
    "ha " * 3000,
)

_FUNCTION_WORDS = (
    "the of and to a in is that it for was on with as be by are this at from".split()
)
_SYLLABLES = "ba ce di fo gu ha ki lo mu ne or pa qui re so tu ven wis".split()


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 5))) for _ in range(count)]


def prose(rng: random.Random, count: int) -> str:
    """Generate sentences that mix synthetic words with English function words."""
    words = [
        rng.choice(_FUNCTION_WORDS) if rng.random() < 0.4 else word
        for word in generate_words(rng, count)
    ]
    sentences = (
        " ".join(words[start : start + 11]).capitalize()
        for start in range(0, count, 11)
    )
    return "".join(sentence + rng.choice([". ", ". ", ".\n"]) for sentence in sentences)


def junk(rng: random.Random, count: int) -> str:
    """Generate low-quality text: a navigation menu, all-caps text, symbol-heavy text or repeated words."""
    words = generate_words(rng, count)
    repeated_words = sorted(words[:3] * (count // 3))
    return rng.choice(
        [
            " | ".join(words),
            "!! ".join(words).upper(),
            "$$$ ".join(words),
            " ".join(repeated_words),
        ]
    )


def make_documents(
    spark: SparkSession, texts: Iterable[str | None], first_id: int = 0
) -> DataFrame:
    return make_dataframe(
        spark, enumerate(texts, first_id), "doc_id bigint, text string"
    )


def lowest_ids(ids: Iterable[int], edges: Sequence[tuple[int, int]]) -> dict[int, int]:
    """Map each ID to the minimum ID in its connected component, using label propagation until convergence."""
    labels = {node: node for node in ids}
    while unconverged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unconverged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()

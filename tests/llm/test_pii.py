"""Tests for PII detection against a pure-Python reference. All addresses, numbers and keys are synthetic."""

import hashlib
import random
import re

import pytest

from marquee.llm import pii
from marquee.llm.queries import personal_data
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, get_physical_plan
from tests.support import assert_rows_equal, connect_duckdb


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


CORE_PII_TYPES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 12 <= len(extract_digits(value)) <= 19
        and passes_luhn(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}
FRAGMENTS = (
    "ana@mail.example",
    "x@y",
    "@",
    "a.b_c%d+e@f-g.h.i",
    "_",
    "10.0.0.255",
    "1.2.3.256",
    "00000000000001.2.3.4",
    ".",
    "4111111111111111",
    "4111 1111-1111 1111",
    "4111111111111112",
    "000000000000",
    "+1 (555) 010-0199",
    "+12 34",
    "+",
    " ",
    " ",
    " ",
    "-",
    "\n",
    "é",
    "\U0001f3ac",
    "7",
    " order ",
    " version ",
    " card ",
)


def core_spans(text):
    matches = sorted(
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, is_valid)) in enumerate(CORE_PII_TYPES.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )
    return [(kind, start, end) for start, _, kind, end in matches]


def collect_pii_spans(spark, texts):
    return [
        row.personal_spans
        for row in pii.find_personal_data(make_documents(spark, texts))
        .orderBy("doc_id")
        .collect()
    ]


def test_core_spans_match_reference_regardless_of_context(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(FRAGMENTS, k=rng.randint(1, 25))) for _ in range(500)),
    ]
    actual = [
        [span[:3] for span in spans if span.kind in CORE_PII_TYPES]
        for spans in collect_pii_spans(spark, texts)
    ]
    assert actual == list(map(core_spans, texts))


def test_extended_pii_types_depend_on_validators_and_context(spark):
    cases = {
        "pay to GB82 WEST 1234 5698 7654 32 today": [("iban", 0.8)],
        "IBAN: DE89370400440532013000": [("iban", 1.0)],
        "IBAN: DE88370400440532013000": [],
        "my SSN is 219-09-9999": [("ssn", 0.75)],
        "my SSN is 000-09-9999": [],
        "part 219-09-9999": [],
        "Tel. (555) 010-0199": [("local_phone", 0.65)],
        "hotel (555) 010-0199": [],
        "call about order 555-010-0199": [],
        "call +1 (555) 010-0199": [("phone", 1.0)],
        'api_key = "0b96a8c8d79c4a5085c9f59b72ab7bb6"': [("secret", 0.65)],
        "commit 0b96a8c8d79c4a5085c9f59b72ab7bb6": [],
        "the key is internationalisation_helper": [],
        "+1 (555) 010-0199 4111111111111111 4111111111111112": [
            ("listed_phone", 0.6),
            ("listed_card", 0.6),
        ],
        "order 4111111111111111 12345678": [],
        "version 1.2.3.4": [("ip", 0.55)],
    }
    assert [
        [(span.kind, span.score) for span in spans]
        for spans in collect_pii_spans(spark, cases)
    ] == list(cases.values())


def test_handles_long_character_runs_and_many_spans(spark):
    runs = [
        "a" * 500_000,
        "1" * 500_000,
        "1 " * 250_000,
        "+1" + " " * 500_000,
        "a@b" + ".c" * 250_000,
    ]
    *spans_per_run, dense_spans = collect_pii_spans(
        spark, [*(f"{run} x a@b.c" for run in runs), "é a@b.c " * 20_000]
    )
    assert [spans[-1][:3] for spans in spans_per_run] == [
        ("email", len(run) + 3, len(run) + 8) for run in runs
    ]
    assert [span.start for span in dense_spans] == list(range(2, 160_000, 8))


def test_masking_merges_overlapping_spans_and_preserves_other_text(spark):
    bom = "\N{ZERO WIDTH NO-BREAK SPACE}"
    cases = {
        **{text: text for text in EDGE_CASE_TEXTS},
        "a@b.c": "[EMAIL]",
        f"{bom}\U0001f3ac a@b.c{bom}, é 10.0.0.1\n": f"{bom}\U0001f3ac [EMAIL]{bom}, é [IP]\n",
        "to 4111111111111111@10.0.0.1.example or +1 555 010 0199.": "to [EMAIL] or [PHONE].",
        "at 1.2.3.4 111111111111111 now": "at [IP] now",
    }
    assert_rows_equal(
        pii.mask_personal_data(make_documents(spark, cases)), enumerate(cases.values())
    )


def test_personal_data_counts_and_hashes_core_spans_per_document(spark, small_data):
    def build_expected_row(doc_id, text):
        spans = core_spans(text)
        digest = hashlib.sha256(
            ",".join(":".join(map(str, span)) for span in spans).encode()
        ).hexdigest()
        return (
            doc_id,
            *(sum(span[0] == kind for span in spans) for kind in CORE_PII_TYPES),
            digest,
        )

    expected = [
        build_expected_row(*row)
        for row in connect_duckdb(small_data)
        .sql("SELECT doc_id, text FROM documents")
        .fetchall()
    ]
    assert_rows_equal(personal_data(spark, small_data).drop("spans"), expected)


@pytest.mark.parametrize("operator", [pii.find_personal_data, pii.mask_personal_data])
def test_physical_plan_has_no_python_udf_or_shuffle(spark, small_data, operator):
    docs = spark.read.parquet(f"{small_data}/documents.parquet")
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(operator(docs)))

"""Detect and mask PII using only built-in SQL functions, in a single scan with no shuffle.

A regular expression finds candidate spans, a validator such as a checksum confirms them, and nearby keywords raise or
lower their score. The cost per text is close to linear in its length, regardless of the number of spans.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_prepend,
    coalesce,
    concat,
    concat_ws,
    conv,
    decode,
    element_at,
    encode,
    forall,
    greatest,
    least,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    upper,
    when,
)

from marquee.llm.expressions import (
    column,
    let,
    prefix_scan,
    text_or_empty,
    with_struct_fields,
)

MIN_SCORE = 0.5
CONTEXT_BEFORE, CONTEXT_AFTER = 40, 20
SUPPORT, DOUBT = 0.35, 0.2
# Keywords indicating that a nearby number or code is not PII.
NON_PII_CONTEXT_WORDS = (
    "build",
    "checksum",
    "commit",
    "invoice",
    "isbn",
    "order",
    "serial",
    "sku",
    "tracking",
    "version",
)

_SPANS_TYPE = (
    "array<struct<start: int, rank: int, end: int, kind: string, score: double>>"
)
_BYTE_ORDER_MARK = bytes.fromhex("0000feff")


def _extract_digits(candidate: Column) -> Column:
    return regexp_replace(candidate, "[^0-9]+", "")


def is_card_number(candidate: Column) -> Column:
    """Check whether the candidate has 12 to 19 digits that pass the Luhn check."""

    def to_luhn_value(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, digit)
            .otherwise(translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    def is_valid(digits: Column) -> Column:
        checksum = aggregate(
            transform(split(reverse(digits), ""), to_luhn_value),
            lit(0),
            lambda acc, x: acc + x,
        )
        return length(digits).between(12, 19) & (checksum % 10 == 0)

    return let(_extract_digits(candidate), is_valid)


def is_iban(candidate: Column) -> Column:
    """Check the IBAN length and mod-97 checksum of a candidate made of uppercase letters, digits and spaces."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value < 10, 10).otherwise(100) + value) % 97

    def is_valid(iban: Column) -> Column:
        rotated = concat(substring(iban, 5, 30), substring(iban, 1, 4))
        return length(iban).between(15, 34) & (
            aggregate(split(rotated, ""), lit(0), update_remainder) == 1
        )

    return let(F.replace(candidate, lit(" ")), is_valid)


def is_ip_address(candidate: Column) -> Column:
    """Check whether every dot-separated octet is at most 255."""
    return forall(
        split(candidate, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def is_phone_number(candidate: Column) -> Column:
    """Check whether the candidate has 9 to 15 digits."""
    return length(_extract_digits(candidate)).between(9, 15)


def is_social_security_number(candidate: Column) -> Column:
    """Check that none of the area, group and serial numbers is a value that is never issued."""
    return ~candidate.rlike("^(000|666|9)|-00-|-0000$")


def is_random_looking(candidate: Column) -> Column:
    """Check for letters, digits and at least ten distinct characters, which distinguishes secret keys from words."""
    num_distinct_chars = size(array_distinct(split(candidate, "")))
    return (
        candidate.rlike("[0-9]")
        & candidate.rlike("[A-Za-z]")
        & (num_distinct_chars >= 10)
    )


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII. If `score` is below the minimum, a match needs a `context` keyword nearby.

    `trigger` is a prefilter pattern: texts that do not match it cannot contain this kind and are skipped.
    """

    kind: str
    pattern: str
    score: float
    context: tuple[str, ...] = ()
    validator: Callable[[Column], Column] | None = None
    trigger: str = ""


_digit_recognizer = partial(Recognizer, trigger="[0-9]")

# The lookbehinds and possessive quantifiers do not change what matches. They stop the regex engine from backtracking
# within a long run of characters and from recursing once per repetition.
EMAIL = Recognizer(
    "email",
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    0.9,
    ("contact", "correo", "courriel", "email", "mail"),
    trigger="@",
)
IP = _digit_recognizer(
    "ip",
    r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    0.75,
    ("address", "client", "host", "ip"),
    is_ip_address,
)
CARD = _digit_recognizer(
    "card",
    r"[0-9](?:[ -]?[0-9])++",
    0.75,
    ("amex", "card", "carte", "credit", "karte", "mastercard", "tarjeta", "visa"),
    is_card_number,
)
_PHONE_CONTEXT_WORDS = (
    "call",
    "cell",
    "fax",
    "mobile",
    "phone",
    "tel",
    "telefon",
    "telephone",
    "teléfono",
    "téléphone",
)
PHONE = _digit_recognizer(
    "phone", r"\+[0-9][ ().0-9-]+[0-9]", 0.75, _PHONE_CONTEXT_WORDS, is_phone_number
)
# A card or phone number next to another number becomes part of a longer match above, which then fails validation.
LISTED_CARD = replace(
    CARD,
    kind="listed_card",
    pattern=r"[0-9](?<![0-9].)(?:(?<=[0-9][ -].)[0-9]{12,18}+(?![0-9])|[0-9]{12,18}+(?=[ -][0-9]))",
    score=0.6,
)
LISTED_PHONE = replace(
    PHONE,
    kind="listed_phone",
    pattern=r"\+[0-9]{1,3}[ .-]?\(?[0-9]{2,4}\)?[ .-][0-9]{3,4}[ .-][0-9]{4}(?=[ ().-]++[0-9])",
    score=0.6,
)
IBAN = _digit_recognizer(
    "iban",
    r"[A-Z](?<![A-Za-z0-9].)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    0.8,
    ("account", "bank", "compte", "cuenta", "iban", "konto"),
    is_iban,
)
SOCIAL_SECURITY = _digit_recognizer(
    "ssn",
    r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
    0.4,
    ("social security", "ssn", "taxpayer"),
    is_social_security_number,
)
LOCAL_PHONE = _digit_recognizer(
    "local_phone",
    r"[(0-9](?<![\w+().-].)(?<![0-9)] .)[0-9]{1,5}\)?[ ./-][0-9]{3,4}[ .-]?[0-9]{3,5}(?![ .-]?[0-9])",
    0.3,
    _PHONE_CONTEXT_WORDS,
    is_phone_number,
)
SECRET = _digit_recognizer(
    "secret",
    r"(?<![\w-])[\w-]{20,}+",
    0.3,
    ("apikey", "bearer", "key", "passwd", "password", "secret", "token"),
    is_random_looking,
)

# Validated spans of these kinds never fall below the default minimum score, regardless of context.
CORE_RECOGNIZERS = (EMAIL, IP, CARD, PHONE)
RECOGNIZERS = (
    *CORE_RECOGNIZERS,
    LISTED_CARD,
    LISTED_PHONE,
    IBAN,
    SOCIAL_SECURITY,
    LOCAL_PHONE,
    SECRET,
)


def _contains_keyword(context: Column, keywords: Sequence[str]) -> Column:
    alternation = "|".join(rf"\Q{keyword}\E" for keyword in keywords) or "(?!)"
    return context.rlike(rf"(?iu)(?<!\p{{L}})(?:{alternation})(?!\p{{L}})").cast("int")


def _find_validated_spans(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Return one recognizer's scored spans. Offsets are derived from the lengths of the matches and gaps."""

    def compute_score(context: Column) -> Column:
        adjustment = SUPPORT * _contains_keyword(
            context, recognizer.context
        ) - DOUBT * _contains_keyword(context, NON_PII_CONTEXT_WORDS)
        return F.round(least(recognizer.score + adjustment, lit(1.0)), 6)

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            before = right(gaps[i], lit(CONTEXT_BEFORE))
            after = left(gaps[i + 1], lit(CONTEXT_AFTER))
            span = struct(
                (end - length(matches[i])).alias("start"),
                lit(rank).alias("rank"),
                end.alias("end"),
                lit(recognizer.kind).alias("kind"),
                let(concat_ws("\n", before, after), compute_score).alias("score"),
            )
            return (
                when(recognizer.validator(matches[i]), span)
                if recognizer.validator
                else span
            )

        end_offsets = prefix_scan(
            transform(matches, lambda match, i: length(gaps[i]) + length(match)), add
        )
        return array_compact(transform(end_offsets, build_span))

    def build_spans_if_matched(matches: Column) -> Column:
        spans = let(
            split(text, recognizer.pattern), lambda gaps: build_spans(matches, gaps)
        )
        return when(size(matches) > 0, spans).otherwise(array().cast(_SPANS_TYPE))

    return let(
        regexp_extract_all(text, lit(recognizer.pattern), 0), build_spans_if_matched
    )


def personal_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return PII spans as structs of `kind`, `start`, `end` and `score`, sorted by start and then by recognizer.

    Offsets are zero-based code point positions, and the end is exclusive. Each recognizer takes the leftmost
    non-overlapping matches; substrings of an invalid match are not retried. Spans of different kinds may overlap.
    """
    spans_by_trigger = defaultdict(list)
    for rank, recognizer in enumerate(recognizers):
        spans_by_trigger[recognizer.trigger].append(
            _find_validated_spans(text, recognizer, rank)
        )
    empty_spans = array().cast(_SPANS_TYPE)
    all_spans = concat(
        *(
            when(text.rlike(trigger), concat(*spans)).otherwise(empty_spans)
            for trigger, spans in spans_by_trigger.items()
        )
    )
    accepted_spans = sort_array(
        F.filter(all_spans, lambda span: span["score"] >= min_score)
    )
    return transform(
        accepted_spans,
        lambda span: struct(
            *(span[f].alias(f) for f in ("kind", "start", "end", "score"))
        ),
    )


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span with a placeholder for its kind, such as `[EMAIL]`. Overlapping spans share the first one's."""

    def build_masked_text(
        bound_spans: Column, utf32_text: Column, max_ends: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # UTF-32 is fixed-width, so slicing does not need to scan the preceding characters.
            slice_bytes = substring(utf32_text, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(_BYTE_ORDER_MARK), slice_bytes), "UTF-32")

        def render_segment(span: Column, i: Column) -> Column:
            placeholder = concat(lit("["), upper(span["kind"]), lit("]"))
            return when(
                span["start"] >= max_ends[i],
                concat(slice_text(max_ends[i], span["start"]), placeholder),
            )

        trailing_text = slice_text(element_at(max_ends, -1), length(text))
        return concat(
            array_join(transform(bound_spans, render_segment), ""), trailing_text
        )

    def mask_if_matched(bound_spans: Column) -> Column:
        max_ends = array_prepend(prefix_scan(bound_spans["end"], greatest), 0)
        masked_text = let(
            encode(text, "UTF-32"),
            lambda utf32_text: let(
                max_ends, lambda ends: build_masked_text(bound_spans, utf32_text, ends)
            ),
        )
        return when(size(bound_spans) > 0, masked_text).otherwise(text)

    return let(spans, mask_if_matched)


def find_personal_data(
    docs: DataFrame,
    *,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
    text_col: str = "text",
) -> DataFrame:
    """Add `personal_spans` to every row, duplicates included. Texts are scanned in full; null or empty ones have none."""
    spans = personal_spans(text_or_empty(text_col), recognizers, min_score)
    return with_struct_fields(
        docs, struct(spans.alias("personal_spans")), ["personal_spans"]
    )


def mask_personal_data(
    docs: DataFrame,
    *,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
    text_col: str = "text",
) -> DataFrame:
    """Mask the PII in `text_col` of every row. Null texts and texts without PII are left unchanged."""
    spans = personal_spans(text_or_empty(text_col), recognizers, min_score)
    return docs.withColumn(text_col, mask_spans(column(text_col), spans))

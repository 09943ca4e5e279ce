"""Heuristic labelling functions for text quality, and a label model that learns their accuracy without ground truth."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa

from marquee.llm.batches import segment_sums
from marquee.llm.words import Words

BAD, ABSTAIN, GOOD = -1, 0, 1
# Character classes. A UTF-8 continuation byte gets its character's class plus CONTINUATION_BYTE.
SPACE, LOWER, UPPER, CASELESS, DIGIT, STOP, PAUSE, EXCLAMATION, SYMBOL = range(9)
CONTINUATION_BYTE = 16

# The most common function words in English, German, French and Spanish.
FUNCTION_WORDS = """
    a and are as at be by for from in is it of on that the this to was with
    auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au avec dans de du en est et la le les par pas pour que qui sur un une
    al con del el es las lo los no para por se su una y
"""


def _classify_character(character: str) -> int:
    rules = (
        (character.isspace(), SPACE),
        (character.islower(), LOWER),
        (character.isupper(), UPPER),
        (character.isnumeric(), DIGIT),
        (character != "_" and f"a{character}".isidentifier(), CASELESS),
        (character in ".?。？।؟…", STOP),
        (character in ",;:'\"()-–—‘’“”«»¿¡，、；：（）「」،", PAUSE),
        (character in "!！", EXCLAMATION),
    )
    return next((char_class for matches, char_class in rules if matches), SYMBOL)


@cache
def _build_lookup_tables() -> tuple[np.ndarray, np.ndarray]:
    """Return the character class table for the Basic Multilingual Plane and the function word hashes."""
    return (
        np.array(
            [_classify_character(chr(code_point)) for code_point in range(2**16)],
            np.uint8,
        ),
        Words(pa.array([FUNCTION_WORDS])).hashes,
    )


class TextProfile:
    """Features of a batch of texts, used by the labelling functions and the scorer."""

    def __init__(self, texts: pa.Array) -> None:
        self.words = Words(texts)

    @cached_property
    def kinds(self) -> np.ndarray:
        """The character class of each byte. Characters outside the Basic Multilingual Plane count as symbols."""
        table = _build_lookup_tables()[0]
        data = np.concatenate([self.words.data, np.zeros(3, np.uint8)])
        classes = np.frombuffer(
            bytearray(data).translate(table[:256].tobytes()), np.uint8
        )
        lead_indices = np.flatnonzero(data >= 0xC0)
        first, second, third = (
            data[lead_indices + i].astype(np.int64) for i in range(3)
        )
        payload = (first & 0x1F) << 6 | second & 0x3F
        lead_classes = table[
            np.select(
                [first < 0xE0, first < 0xF0],
                [payload, payload << 6 | third & 0x3F],
                0xFFFF,
            )
        ]
        for i, min_lead in enumerate((0xC0, 0xC0, 0xE0, 0xF0)):
            classes[lead_indices[first >= min_lead] + i] = lead_classes[
                first >= min_lead
            ] + (CONTINUATION_BYTE if i else 0)
        return classes[:-3]

    @cached_property
    def echoes(self) -> np.ndarray:
        """A boolean mask of the words that start a trigram occurring more than once in the same text."""
        starts = self.words.window_starts(3)
        keys = self.words.window_hashes(starts, 3) + self.words.rows[starts].view(
            np.uint64
        )
        order = np.argsort(keys)
        duplicates = np.flatnonzero(np.diff(keys[order]) == 0)
        is_repeated = np.zeros(len(self.words.starts), bool)
        is_repeated[starts[order[np.concatenate([duplicates, duplicates + 1])]]] = True
        return is_repeated

    @cached_property
    def stutters(self) -> np.ndarray:
        """A boolean mask of the words that equal the previous word in the same text."""
        hashes, rows = self.words.hashes, self.words.rows
        return (hashes == np.roll(hashes, 1)) & (np.diff(rows, prepend=-1) == 0)

    @cached_property
    def last_kinds(self) -> np.ndarray:
        """The class of each word's last character."""
        return self.kinds[self.words.ends - 1] % CONTINUATION_BYTE

    def share_of_words(self, mask: np.ndarray) -> np.ndarray:
        """Return the fraction of each text's words selected by `mask`."""
        return segment_sums(mask, self.words.offsets) / np.maximum(self.words.counts, 1)

    def characters(self, *classes: int) -> np.ndarray:
        """Count the characters of the given classes in each text."""
        return segment_sums(
            np.logical_or.reduce([self.kinds == c for c in classes]),
            self.words.text_offsets,
        )


@dataclass(frozen=True)
class LabellingFunction:
    """Votes GOOD if a metric is in the inclusive range `good`, BAD if it is in `bad`, and abstains otherwise.

    It also abstains on texts with fewer than `min_words` words, where the metric is unreliable.
    """

    name: str
    measure: Callable[[TextProfile], np.ndarray]
    good: tuple[float, float]
    bad: tuple[float, float]
    min_words: int = 1

    def vote(self, profile: TextProfile) -> np.ndarray:
        """Return the vote for each text."""
        values = self.measure(profile)
        in_range = [
            (low <= values) & (values <= high) for low, high in (self.bad, self.good)
        ]
        return np.select(
            [profile.words.counts < self.min_words, *in_range],
            [ABSTAIN, BAD, GOOD],
            ABSTAIN,
        )


def _symbols_per_word(profile: TextProfile) -> np.ndarray:
    return profile.characters(SYMBOL, EXCLAMATION) / np.maximum(profile.words.counts, 1)


def _uppercase_ratio(profile: TextProfile) -> np.ndarray:
    return profile.characters(UPPER) / np.maximum(
        profile.characters(UPPER, LOWER, CASELESS), 1
    )


def _plain_word_ratio(profile: TextProfile) -> np.ndarray:
    starts_with_letter = np.isin(
        profile.kinds[profile.words.starts], (LOWER, UPPER, CASELESS)
    )
    return profile.share_of_words(
        starts_with_letter & np.isin(profile.last_kinds, (LOWER, CASELESS, STOP, PAUSE))
    )


def _function_word_diversity(profile: TextProfile) -> np.ndarray:
    """Return distinct function words divided by sqrt(word count). The count is capped as the word list is finite."""
    function_hashes = np.unique(_build_lookup_tables()[1])
    words = profile.words
    indices = np.searchsorted(function_hashes, words.hashes) % len(function_hashes)
    is_match = function_hashes[indices] == words.hashes
    seen = np.zeros((len(words.counts), len(function_hashes)), bool)
    seen[words.rows[is_match], indices[is_match]] = True
    return seen.sum(axis=1) / np.sqrt(np.clip(words.counts, 1, 400))


LABELLING_FUNCTIONS = (
    LabellingFunction(
        "length", lambda p: p.words.counts, good=(50, np.inf), bad=(0, 9), min_words=0
    ),
    LabellingFunction("symbols", _symbols_per_word, good=(0, 0.1), bad=(0.3, np.inf)),
    LabellingFunction("capitals", _uppercase_ratio, good=(0, 0.2), bad=(0.5, 1)),
    LabellingFunction("plain_words", _plain_word_ratio, good=(0.8, 1), bad=(0, 0.65)),
    LabellingFunction(
        "function_words",
        _function_word_diversity,
        good=(0.6, np.inf),
        bad=(0, 0.35),
        min_words=30,
    ),
    LabellingFunction(
        "sentences",
        lambda p: p.share_of_words(p.last_kinds == STOP),
        (0.03, 0.3),
        (0, 0.015),
        min_words=50,
    ),
    LabellingFunction(
        "stutter",
        lambda p: p.share_of_words(p.stutters),
        good=(0, 0.1),
        bad=(0.3, 1),
        min_words=5,
    ),
    LabellingFunction(
        "echoes",
        lambda p: p.share_of_words(p.echoes),
        good=(0, 0.3),
        bad=(0.6, 1),
        min_words=10,
    ),
)


def apply_labelling_functions(
    profile: TextProfile, labelling_functions: Sequence[LabellingFunction]
) -> np.ndarray:
    """Return the vote matrix, with one row per text and one column per labelling function."""
    return np.column_stack([lf.vote(profile) for lf in labelling_functions]).astype(
        np.int8
    )


@dataclass(frozen=True)
class LabelModel:
    """Models votes as conditionally independent given the true class (Dawid and Skene, 1979), ignoring abstentions.

    `accuracies` holds each labelling function's accuracy on bad texts in row 0 and on good texts in row 1.
    """

    good_share: float
    accuracies: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that each text is good, given its votes."""
        bad_acc, good_acc = self.accuracies
        log_odds = np.log(self.good_share / (1 - self.good_share))
        log_odds += (votes == GOOD) @ np.log(good_acc / (1 - bad_acc)) + (
            votes == BAD
        ) @ np.log((1 - good_acc) / bad_acc)
        return (1 + np.tanh(log_odds / 2)) / 2

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, max_iterations: int = 500
    ) -> LabelModel:
        """Fit the model by expectation-maximization on the distinct vote patterns and their text counts.

        Texts with at least two BAD votes are initialized as bad. Pseudo-counts of four correct votes and one incorrect
        vote per labelling function and class prevent a single-class corpus from being split in two.
        """
        p_good = ((votes == BAD).sum(axis=1) < 2).astype(float)
        for _ in range(max_iterations):
            weights = np.stack([1 - p_good, p_good]) * counts
            correct = np.stack(
                [weights[0] @ (votes == BAD), weights[1] @ (votes == GOOD)]
            )
            model = cls(
                (weights[1].sum() + 1) / (counts.sum() + 2),
                (correct + 4) / (weights @ (votes != ABSTAIN) + 5),
            )
            p_good, prev_p_good = model.posterior(votes), p_good
            if np.allclose(p_good, prev_p_good, rtol=0, atol=1e-9):
                break
        return model

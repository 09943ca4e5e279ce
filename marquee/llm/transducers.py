"""Two deterministic transducers that count BPE tokens (with end-of-word suffixes) without materializing them.

`PreTokenizer` reads character classes and marks where each piece (pre-token) starts. `BpeMerger` reads the bytes of a
piece, and each transition emits the number of tokens it finalizes.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import lru_cache
from itertools import pairwise

import numpy as np

CHUNK_SIZE = 128
MAX_TRANSITIONS = 500_000

# The regex that PreTokenizer implements, and the contractions it matches.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
# One representative per character class: the contraction characters, then any other letter, number, mark or space.
CHARACTER_CLASSES = "'delmrstva0. "
LETTER, NUMBER, MARK, SPACE = map(CHARACTER_CLASSES.index, "a0. ")
# Per-character PreTokenizer outputs. REJOINS also starts a piece one character back when a contraction fails to match.
CONTINUES, STARTS, REJOINS = range(3)


def _split_transition(state: str, character: str) -> tuple[str, int]:
    """Return the next state and output for one character.

    The state is "" between pieces, "a" within letters, "." within marks, or the contraction prefix matched so far.
    """
    if state.startswith("'") and any(
        suffix.startswith(state + character) for suffix in CONTRACTIONS
    ):
        return "" if state + character in CONTRACTIONS else state + character, CONTINUES
    if len(state) > 1:
        next_state, output = _split_transition("a", character)
        return next_state, output | REJOINS
    if character.isalpha():
        return "a", CONTINUES if state == "a" else STARTS
    if character in "0 ":
        return "", STARTS
    return (".", CONTINUES) if state in ("'", ".") else (character, STARTS)


def compose_prefixes(state_maps: np.ndarray) -> np.ndarray:
    """Compose each chunk's state map with those of all preceding chunks, using a parallel prefix scan."""
    state_maps, stride = state_maps.copy(), 1
    while stride < len(state_maps):
        state_maps[stride:] = np.take_along_axis(
            state_maps[stride:], state_maps[:-stride], axis=1
        )
        stride *= 2
    return state_maps


class PreTokenizer:
    """Applies the split pattern to a text, vectorized across chunks.

    A chunk's start state is not known in advance, so its end state is first computed for every possible start state.
    Only a few dozen such state maps are reachable; they are precomputed, so tracking one costs a lookup per character.
    """

    def __init__(self) -> None:
        states = [
            "",
            "a",
            ".",
            *sorted(
                {suffix[:n] for suffix in CONTRACTIONS for n in range(1, len(suffix))}
            ),
        ]
        transitions = [
            [_split_transition(state, character) for character in CHARACTER_CLASSES]
            for state in states
        ]
        self._next_state = np.array(
            [[states.index(state) for state, _ in row] for row in transitions]
        )
        self._output = np.array(
            [[output for _, output in row] for row in transitions], np.uint8
        )
        state_maps, next_map = [tuple(range(len(states)))], []
        while len(next_map) < len(state_maps):
            successors = [
                tuple(successor)
                for successor in self._next_state[list(state_maps[len(next_map)])].T
            ]
            state_maps += [
                successor
                for successor in dict.fromkeys(successors)
                if successor not in state_maps
            ]
            next_map.append([state_maps.index(successor) for successor in successors])
        self._maps = np.array(state_maps)
        self._next_map = np.array(next_map)

    def piece_starts(self, classes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the characters that start a piece. Each space counts as a separate piece."""
        padded = np.pad(
            classes, (0, CHUNK_SIZE - len(classes) % CHUNK_SIZE), constant_values=SPACE
        )
        columns = np.ascontiguousarray(padded.reshape(-1, CHUNK_SIZE).T)
        map_ids = np.zeros(columns.shape[1], np.int64)
        for column in columns:
            map_ids = self._next_map.take(map_ids * len(CHARACTER_CLASSES) + column)
        states = np.append(0, compose_prefixes(self._maps[map_ids])[:-1, 0])
        outputs = np.empty_like(columns)
        for column, output in zip(columns, outputs):
            transitions = states * len(CHARACTER_CLASSES) + column
            states, output[:] = self._next_state.take(transitions), self._output.take(
                transitions
            )
        outputs = outputs.T.ravel()
        return (outputs[:-1] & STARTS | outputs[1:] & REJOINS)[: len(classes)] > 0


class BpeMerger:
    """Counts the BPE tokens in pre-tokenized pieces.

    A symbol is a byte value, plus 256 if it ends its piece. A state is the sequence of pending symbols whose
    tokenization may still change. For any future input, the token covering the next symbol starts at a position where
    the remaining symbols form a token prefix, and the symbols before that position tokenize independently. Boundaries
    shared by all such positions are therefore final. Transitions are compiled lazily, and the transition cache is
    reset once it exceeds `max_transitions`.
    """

    def __init__(
        self, merges: Sequence[tuple[str, str]], max_transitions: int = MAX_TRANSITIONS
    ) -> None:
        self._ranks = {pair: rank for rank, pair in enumerate(merges)}
        self._no_merge = len(merges)
        self._token_starts = {
            "",
            *((a + b)[:n] for a, b in merges for n in range(len(a + b))),
        }
        self._boundaries = lru_cache(maxsize=2**17)(self._merge)
        self._max_transitions = max_transitions
        self._forget()

    def _forget(self) -> None:
        self._runs, self._states = [""], {"": 0}
        self._transitions: dict[int, tuple[int, int]] = {}

    def _merge(self, symbols: str) -> int:
        """Apply the BPE merges to a symbol sequence and return its token boundaries as a bitmask."""
        tokens = list(symbols)
        while ranks := [
            self._ranks.get(pair, self._no_merge) for pair in pairwise(tokens)
        ]:
            if (min_rank := min(ranks)) == self._no_merge:
                break
            index = ranks.index(min_rank)
            tokens[index : index + 2] = [tokens[index] + tokens[index + 1]]
        boundaries = 1
        for token in reversed(tokens):
            boundaries = boundaries << len(token) | 1
        return boundaries

    def _compile(self, key: int) -> tuple[int, int]:
        """Cache and return (next state, finalized token count). `key` is a state (a multiple of 512) plus a symbol."""
        symbols = self._runs[key >> 9] + chr(key & 511)
        common_boundaries = -1
        for position in range(len(symbols) + 1):
            if symbols[position:] in self._token_starts:
                common_boundaries &= self._boundaries(symbols[:position])
        pending = symbols[common_boundaries.bit_length() - 1 :]
        if pending not in self._states:
            self._states[pending] = len(self._runs) << 9
            self._runs.append(pending)
        self._transitions[key] = transition = (
            self._states[pending],
            common_boundaries.bit_count() - 1,
        )
        return transition

    def count(self, symbols: Iterable[int]) -> np.ndarray:
        """Return the number of tokens finalized at each symbol. The input must consist of complete pieces."""
        if len(self._transitions) > self._max_transitions:
            self._forget()
        get_transition = self._transitions.get
        state = 0
        counts = []
        for symbol in symbols:
            state, emitted = get_transition(state + symbol) or self._compile(
                state + symbol
            )
            counts.append(emitted)
        return np.array(counts, np.int64)

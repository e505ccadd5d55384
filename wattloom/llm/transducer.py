"""A word-level BPE tokenizer compiled into a deterministic transducer whose transitions emit token counts.

A state consists of the current pre-token's kind and its pending bytes: the last few, whose tokenization may still
change. Earlier tokens have already been counted. This works because BPE never looks across a token boundary: for any
continuation, some token covers the latest byte, and the bytes before that token are tokenized as they would be in
isolation. A boundary is final once it appears for every possible start position of that token.

The full state space is too large to enumerate, so each transition is compiled lazily on first use.
"""

from __future__ import annotations

import json
import re
import unicodedata
from dataclasses import dataclass
from enum import IntEnum
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
from tokenizers import normalizers

from wattloom.llm.merges import merge_word
from wattloom.llm.words import unicode_class

# Cap the file size because the tokenizer is broadcast.
MAX_FILE_BYTES = 64 * 2**20

# Pre-tokens modelled by the states: a contraction, a run of letters, one digit, or a run of other non-space characters.
_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_CONTRACTIONS = {b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d"}
_UNFINISHED_CONTRACTIONS = {b"'r", b"'v", b"'l"}

# Surrogates never occur in valid text, so one is a safe sentinel for special tokens.
_SPECIAL_MARK = "\ud800"

# States are multiples of 2**21. The low bits hold the code point in a transition key and the token count in its value.
_LOW_BITS = 2**21 - 1
START_STATE = 0

# Per-process cache limits, about 200 MB in total. Beyond these, entries are evicted and recompiled on demand.
_TABLE_BITS = 22
_MAX_STATES = 500_000
_MAX_CACHED_WORDS = 100_000


class _CharClass(IntEnum):
    SPACE = 0
    LETTER = 1
    DIGIT = 2
    SIGN = 3
    CONTRACTION = 4
    SPECIAL = 5


_CHAR_CLASS_PATTERNS = {
    _CharClass.SPACE: r"\s",
    _CharClass.LETTER: r"\p{L}",
    _CharClass.DIGIT: r"\p{N}",
}


@lru_cache(2**16)
def _lowercase_code_point(code_point: int) -> list[tuple[bytes, _CharClass]]:
    """Lowercase a code point and return the UTF-8 bytes and class of each resulting character."""
    if chr(code_point) == _SPECIAL_MARK:
        return [(b" ", _CharClass.SPECIAL)]

    def classify(character: str) -> _CharClass:
        kinds = (
            kind
            for kind, pattern in _CHAR_CLASS_PATTERNS.items()
            if unicode_class(pattern)[ord(character)]
        )
        return next(kinds, _CharClass.SIGN)

    return [
        (lower.encode(), classify(lower))
        for lower in normalizers.Lowercase().normalize_str(chr(code_point))
    ]


def _build_byte_decoder() -> dict[int, int]:
    """Map byte-level vocabulary characters back to bytes. Space and non-printable bytes use code points from 256 up."""
    remapped_bytes = [
        value
        for value in range(256)
        if not chr(value).isprintable() or value == ord(" ")
    ]
    return {256 + index: value for index, value in enumerate(remapped_bytes)}


def _is_supported(description: dict) -> bool:
    model = description["model"]
    normalizer_steps = (description["normalizer"] or {}).get("normalizers", [])
    pre_tokenizers = (description["pre_tokenizer"] or {}).get("pretokenizers", [])
    token_options = ("normalized", "single_word", "lstrip", "rstrip")
    component_types = [
        component["type"] for component in (*normalizer_steps, *pre_tokenizers, model)
    ]
    return (
        component_types == ["NFC", "Replace", "Lowercase", "Split", "ByteLevel", "BPE"]
        and (normalizer_steps[1]["pattern"], normalizer_steps[1]["content"])
        == ({"Regex": r"\s+"}, " ")
        and (pre_tokenizers[0]["pattern"], pre_tokenizers[0]["behavior"])
        == ({"Regex": _SPLIT_PATTERN}, "Removed")
        and pre_tokenizers[0]["invert"]
        and not (
            pre_tokenizers[1]["add_prefix_space"] or pre_tokenizers[1]["use_regex"]
        )
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        and not any(
            token[option]
            for token in description["added_tokens"]
            for option in token_options
        )
        and not any(
            re.search(r"\s", token["content"]) for token in description["added_tokens"]
        )
    )


@dataclass(frozen=True)
class WordTokenizer:
    """What decides the token counts of a lower-casing, byte-level BPE tokenizer that marks the ends of words."""

    merge_ranks: dict[tuple[bytes, bytes], int]
    end_mark: bytes
    special_tokens: tuple[str, ...]

    @classmethod
    def load(cls, path: str) -> WordTokenizer:
        """Load a ``tokenizers`` JSON file. Raise ``ValueError`` if the tokenizer type is unsupported."""
        if Path(path).stat().st_size > MAX_FILE_BYTES:
            raise ValueError(f"{path} is too large to broadcast")
        description = json.loads(Path(path).read_bytes())
        if not _is_supported(description):
            raise ValueError(
                f"{path} is not a lower-casing byte-level BPE tokenizer that splits words"
            )
        model = description["model"]
        byte_decoder = _build_byte_decoder()
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        byte_pairs = (
            tuple(part.translate(byte_decoder).encode("latin-1") for part in pair)
            for pair in pairs
        )
        return cls(
            merge_ranks={pair: rank for rank, pair in enumerate(byte_pairs)},
            end_mark=(model["end_of_word_suffix"] or "").encode(),
            special_tokens=tuple(
                token["content"] for token in description["added_tokens"]
            ),
        )

    def __reduce__(self) -> tuple:
        """Exclude the cached transducer when pickling."""
        return WordTokenizer, (self.merge_ranks, self.end_mark, self.special_tokens)

    @cached_property
    def _specials(self) -> re.Pattern:
        return re.compile(
            "|".join(map(re.escape, sorted(self.special_tokens, key=len, reverse=True)))
            or "(?!)"
        )

    def symbols(self, text: str) -> str:
        """Prepare text for the transducer: normalize to NFC and replace each special token with a sentinel."""
        return _SPECIAL_MARK.join(
            (
                part
                if unicodedata.is_normalized("NFC", part)
                else normalizers.NFC().normalize_str(part)
            )
            for part in self._specials.split(text)
        )

    @cached_property
    def transducer(self) -> Transducer:
        """The lazily compiled transducer for this process."""
        return Transducer(self)


class Transducer:
    """Vectorized transducer over code point sequences. Whitespace ends a word and always resets to ``START_STATE``."""

    def __init__(self, tokenizer: WordTokenizer, table_bits: int = _TABLE_BITS) -> None:
        self._rank_of = tokenizer.merge_ranks.get
        self._end_mark = tokenizer.end_mark
        tokens = {
            b"".join(pair).removesuffix(self._end_mark)
            for pair in tokenizer.merge_ranks
        }
        self._token_starts = {
            token[:length] for token in tokens for length in range(2, len(token) + 1)
        }
        self._boundaries = lru_cache(_MAX_CACHED_WORDS)(self._boundaries)
        self._closing_count = lru_cache(_MAX_CACHED_WORDS)(self._closing_count)
        self._table_bits = table_bits
        self._table = np.empty((2**table_bits, 2), np.int64)
        self._forget_states()

    def _forget_transitions(self) -> None:
        self._table.fill(-1)
        self._transitions = 0

    def _forget_states(self) -> None:
        self._states = [bytes([_CharClass.SPACE])]
        self._numbers = {self._states[START_STATE]: START_STATE}
        self._forget_transitions()

    def trim(self) -> None:
        """Clear the state cache if it exceeds its limit. This invalidates every state except ``START_STATE``."""
        if len(self._states) > _MAX_STATES:
            self._forget_states()

    def run(
        self, states: np.ndarray, sequences: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the final state and emitted token count for each row of ``sequences``, starting from ``states``."""
        counts = np.zeros(len(states), np.int64)
        for symbols in np.ascontiguousarray(sequences.T):
            transitions = self._moves(states | symbols)
            counts += transitions & _LOW_BITS
            states = transitions & ~_LOW_BITS
        return states, counts

    def _moves(self, keys: np.ndarray) -> np.ndarray:
        """Look up transitions in a hash table with linear probing, compiling them on a cache miss."""
        max_batch_size = len(self._table) // 4
        if len(keys) > max_batch_size:
            return np.concatenate(
                [self._moves(batch) for batch in np.array_split(keys, 2)]
            )
        if self._transitions > 2 * max_batch_size:
            self._forget_transitions()
        slots = (
            keys.view(np.uint64) * 0x9E3779B97F4A7C15 >> 64 - self._table_bits
        ).view(np.int64)
        stored_keys = self._table[:, 0]
        unresolved = np.flatnonzero(stored_keys[slots] != keys)
        while len(unresolved):
            misses = unresolved[stored_keys[slots[unresolved]] < 0]
            if len(misses):
                new_keys = dict(zip(slots[misses].tolist(), keys[misses].tolist()))
                self._table[list(new_keys)] = [
                    (key, self._compile(key)) for key in new_keys.values()
                ]
                self._transitions += len(new_keys)
            unresolved = unresolved[stored_keys[slots[unresolved]] != keys[unresolved]]
            slots[unresolved] = (slots[unresolved] + 1) % len(stored_keys)
        return self._table[slots, 1]

    def _compile(self, key: int) -> int:
        """Compute a transition's packed value. A state is encoded as a pre-token kind byte plus the pending bytes."""
        state = self._states[key // (_LOW_BITS + 1)]
        count = 0
        for character, kind in _lowercase_code_point(key & _LOW_BITS):
            pre_token_kind, pending, emitted = self._read(
                state[0], state[1:], character, kind
            )
            state = bytes([pre_token_kind]) + pending
            count = count + emitted
        state_id = self._numbers.setdefault(state, len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
        return state_id * (_LOW_BITS + 1) + count

    def _read(
        self, pre_token_kind: int, pending: bytes, character: bytes, kind: _CharClass
    ) -> tuple[int, bytes, int]:
        """Consume one character and return the new pre-token kind, pending bytes and number of finalized tokens."""
        count = 0
        if pre_token_kind == _CharClass.CONTRACTION:
            if pending + character in _CONTRACTIONS:
                return _CharClass.SPACE, b"", self._closing_count(pending + character)
            if pending + character in _UNFINISHED_CONTRACTIONS:
                return pre_token_kind, pending + character, 0
            pre_token_kind = _CharClass.SIGN
            if len(pending) > 1:
                pre_token_kind, pending, count = (
                    _CharClass.LETTER,
                    pending[1:],
                    self._closing_count(pending[:1]),
                )
        if pending and kind == pre_token_kind:
            word = pending + character
            final_boundaries = self._boundaries(word[:-1])
            for start in range(len(word) - 1):
                if word[start:] in self._token_starts:
                    final_boundaries &= self._boundaries(word[:start])
            return (
                pre_token_kind,
                word[final_boundaries.bit_length() :],
                count + final_boundaries.bit_count(),
            )
        count += self._closing_count(pending)
        if kind == _CharClass.DIGIT:
            return _CharClass.SPACE, b"", count + self._closing_count(character)
        if kind in (_CharClass.SPACE, _CharClass.SPECIAL):
            return _CharClass.SPACE, b"", count + (kind == _CharClass.SPECIAL)
        return _CharClass.CONTRACTION if character == b"'" else kind, character, count

    def _boundaries(self, prefix: bytes) -> int:
        """Return a bitmask of the bytes that end a token, assuming a token boundary immediately after ``prefix``."""
        mask = 0
        for token in reversed(merge_word(prefix, self._rank_of)):
            mask = (mask << 1 | 1) << len(token) - 1
        return mask

    def _closing_count(self, suffix: bytes) -> int:
        return len(merge_word(suffix, self._rank_of, self._end_mark))

r"""Matching many glob patterns at once with a bit-parallel automaton.

Each pattern gets a start bit and one bit for every byte that it consumes, and all patterns are
packed into an array of 64-bit words. Each input byte advances them all with one shift and two
masks. A star is a self-loop on the preceding state. There is no backtracking, so matching is linear
in the text length. See Navarro and Raffinot, "Flexible Pattern Matching in Strings" (2002), on
Shift-And.

A pattern must match the whole text. ``*`` matches any sequence without ``/``, ``**`` any sequence
and ``?`` any byte but ``/``. ``[a-z]`` and ``[!a-z]`` are ASCII character classes, and ``\``
escapes the next character.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit

from reviewrec.llm import ragged

_ELEMENT = re.compile(rb"\*+|\\.|\[[^\]]+\]|.", re.DOTALL)
_CLASS_MEMBER = re.compile(rb"(.)(?:-(.))?", re.DOTALL)
_BYTES = np.arange(256)
_STATE_WORDS = 1 << 17


def escape(literal: str) -> str:
    """Escape glob metacharacters so that the resulting pattern matches only ``literal``."""
    return re.sub(r"[*?\[\\]", r"\\\g<0>", literal)


def _accepted_bytes(token: bytes) -> np.ndarray:
    if token in (b"*", b"?"):
        return _BYTES != ord("/")
    if token.startswith(b"**"):
        return _BYTES >= 0
    if token in (b"[", b"\\") or token.startswith(b"[") and not token.isascii():
        raise ValueError(f"unfinished escape or bad class in a pattern: {token!r}")
    if not token.startswith(b"["):
        return _BYTES == token[-1]
    negated = token.startswith(b"[!")
    in_class = np.zeros(256, bool)
    for low, high in _CLASS_MEMBER.findall(token[1 + negated : -1]):
        in_class[ord(low) : ord(high or low) + 1] = True
    return in_class ^ negated


class GlobAutomaton:
    """Shift-And automaton for ``patterns``. Its masks take 64 bytes per pattern character."""

    def __init__(self, patterns: Sequence[str]):
        tokenized = [_ELEMENT.findall(pattern.encode()) for pattern in patterns]
        sizes = [
            1 + sum(not token.startswith(b"*") for token in tokens)
            for tokens in tokenized
        ]
        self._bounds = ragged.lengths_to_offsets(np.array(sizes, np.int64))
        num_words = int(self._bounds[-1]) // 64 + 1
        self._advance, self._stay = np.zeros((2, 256, num_words), np.uint64)
        self._first, self._last = np.zeros((2, num_words), np.uint64)
        for state, tokens in zip(self._bounds.tolist(), tokenized):
            self._first[state // 64] |= 1 << state % 64
            for token in tokens:
                is_star = token.startswith(b"*")
                state += not is_star
                masks = self._stay if is_star else self._advance
                masks[_accepted_bytes(token), state // 64] |= 1 << state % 64
            self._last[state // 64] |= 1 << state % 64

    def _run(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the accepting states reached by a batch of texts sorted by ascending length."""
        states = np.tile(self._first, (len(starts), 1))
        for pos, num_done in enumerate(
            np.searchsorted(lengths, np.arange(lengths[-1]), "right")
        ):
            active = states[num_done:]
            symbols = data[starts[num_done:] + pos]
            shifted = active << 1
            shifted[:, 1:] |= active[:, :-1] >> 63
            active &= self._stay[symbols]
            active |= shifted & self._advance[symbols]
        return states & self._last

    def first_matches(self, texts: pa.Array) -> np.ndarray:
        """Return the index of the first matching pattern for each text, or -1 if none matches."""
        data, offsets = ragged.from_binary(texts)
        lengths = np.diff(offsets)
        order = np.argsort(lengths)
        batch_size = max(1, _STATE_WORDS // len(self._first))
        matches = np.empty(len(texts), np.int32)
        for start in range(0, len(order), batch_size):
            rows = order[start : start + batch_size]
            states = self._run(data, offsets[rows], lengths[rows])
            word_idx = (states != 0).argmax(axis=1)
            bits = states[np.arange(len(rows)), word_idx]
            low_bit = 64 * word_idx + np.bitwise_count(~bits & (bits - 1))
            matches[rows] = np.where(
                bits != 0, ragged.parent_indices_at(low_bit, self._bounds), -1
            )
        return matches


def first_match(text: Column, patterns: Sequence[str]) -> Column:
    """Return the index of the first matching pattern, or null. Null text is treated as empty."""
    automaton = GlobAutomaton(patterns)

    @arrow_udf("int")
    def match_globs(texts: pa.Array) -> pa.Array:
        matches = automaton.first_matches(texts)
        return pa.array(matches, mask=matches < 0)

    return match_globs(coalesce(text, lit("")))

"""Hashing the words of an Arrow batch of texts with numpy.

A word is a run of bytes other than blank, tab, newline, vertical tab, form feed and carriage
return; A-Z count as a-z. The hash of a word is a random-table polynomial over its UTF-8
bytes, modulo 2**64, so that equal words have equal hashes in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = b" \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"  # the same words as a regular expression

_STEP = np.uint64(0x9E3779B97F4A7C15)
_IS_WORD = np.ones(256, bool)
_IS_WORD[list(SPACES)] = False


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the finaliser of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)
_BYTE = mix((_LOWER + np.uint64(1)) * _STEP)
_BYTE[~_IS_WORD] = 0


@dataclass
class Words:
    """Word hashes of some consecutive texts; text ``k`` has ``hashes[bounds[k]:bounds[k + 1]]``."""

    first: int  # row of the first text in the batch
    hashes: np.ndarray
    bounds: np.ndarray

    def texts(self) -> Iterator[tuple[int, np.ndarray]]:
        for k in range(len(self.bounds) - 1):
            yield self.first + k, self.hashes[self.bounds[k]:self.bounds[k + 1]]

    def owners(self) -> np.ndarray:
        """For each word, the position of its text among these texts."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def text_runs(texts: pa.Array, most_bytes: int = 1 << 19) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The UTF-8 bytes of a string column, in runs of about ``most_bytes`` (a longer text is a run of its own).

    Yields the row of the first text, the bytes, and where each text starts in them (with the
    end of the last). NULL counts as an empty text.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most_bytes, "right")) - 1)
        yield at, data[offsets[at]:offsets[end]], offsets[at:end + 1] - offsets[at]
        at = end


def hash_words(texts: pa.Array) -> Iterator[Words]:
    """Word hashes of a string column, run by run."""
    for run in text_runs(texts):
        yield hash_run(*run)


def hash_run(first: int, data: np.ndarray, offsets: np.ndarray) -> Words:
    """Word hashes of one of ``text_runs``."""
    is_word = _IS_WORD[data]
    begins = is_word.copy()
    begins[1:] &= ~is_word[:-1]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    begins[heads] = is_word[heads]  # a word never runs on into the next text
    starts = np.flatnonzero(begins)
    if not len(starts):
        return Words(first, np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64))
    spans = np.diff(np.append(starts, len(data)))
    powers = np.full(int(spans.max()), _STEP | np.uint64(1))
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    place = np.arange(starts[0], len(data)) - np.repeat(starts, spans)
    parts = _BYTE[data[starts[0]:]] * powers[place]
    sums = np.add.reduceat(parts, starts - starts[0])
    return Words(first, mix(sums), np.searchsorted(starts, offsets))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every window of ``size`` consecutive words; empty when there are fewer words."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = out * _STEP + hashes[k:k + n]
    return mix(out)


def sequence_hash(hashes: np.ndarray) -> np.uint64:
    """One hash for a whole sequence of words, whatever its length."""
    out = np.uint64(len(hashes))
    for h in hashes:
        out = np.uint64((int(out) * int(_STEP) + int(h)) & 0xFFFFFFFFFFFFFFFF)
    return mix(np.array([out]))[0]

"""Helpers that turn batches of texts into flat NumPy arrays inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Characters handled at a time, so that a task's memory does not follow the
#: size of the Arrow batch it is given.  A longer text is one slice of its own.
SLICE_CHARS = 500_000

#: An odd number and its inverse modulo 2 ** 64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


@lru_cache(maxsize=1)
def held(make: Callable, *arguments):
    """``make(*arguments)``, which a worker keeps for its next tasks.

    Workers outlive jobs, so each holds one such large object at most: asking
    for another, or ``held.cache_clear()``, frees it.
    """
    return make(*arguments)


def text_slices(column: pa.Array, limit: int = SLICE_CHARS) -> Iterator[list[str]]:
    """The column's texts in order, in lists of about ``limit`` characters; null becomes ''.

    After the last one Arrow gives back the memory that it holds for later: a
    worker stays for other tasks, and shares the machine with Spark.
    """
    if not len(column):
        return
    sizes = np.asarray(pc.fill_null(pc.utf8_length(column), 0), dtype=np.int64)
    slices = np.cumsum(sizes) // limit
    starts = np.flatnonzero(np.r_[True, slices[1:] != slices[:-1]])
    for start, end in zip(starts, [*starts[1:], len(column)]):
        yield [text or "" for text in column.slice(start, end - start).to_pylist()]
    pa.default_memory_pool().release_unused()


_SPACE = np.isin(np.arange(256), np.frombuffer(b" \t\n\v\f\r", np.uint8))


@lru_cache(maxsize=1)
def _byte_codes() -> np.ndarray:
    return mix64(np.arange(1, 257, dtype=np.uint64))


#: Powers that a worker keeps; only a very long text needs more.
_KEPT_POWERS = 1 << 20


def _new_powers(base: int, size: int) -> np.ndarray:
    factors = np.full(size, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


_kept_powers = lru_cache(maxsize=2)(_new_powers)


def _powers(base: int, size: int) -> np.ndarray:
    """base ** 0, 1, ... modulo 2 ** 64, at least ``size`` of them."""
    return _kept_powers(base, _KEPT_POWERS) if size <= _KEPT_POWERS else _new_powers(base, size)


def hashed_words(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all texts' words, as ASCII white space separates them, and each text's word count.

    A word's hash is that of the polynomial of its bytes, which comes from
    running sums over the whole slice, so no word is handled in Python.
    """
    encoded = [text.encode("utf-8", "surrogatepass") for text in texts]
    data = np.frombuffer(b" ".join([b"", *encoded, b""]), np.uint8)
    space = _SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    size = 1 << int(len(data)).bit_length()
    with np.errstate(over="ignore"):
        sums = np.cumsum(_byte_codes()[data] * _powers(_BASE, size)[: len(data)], dtype=np.uint64)
        hashes = mix64((sums[ends - 1] - sums[starts - 1]) * _powers(_INVERSE, size)[starts])
    firsts = np.cumsum([1, *(len(text) + 1 for text in encoded)])
    return hashes, np.diff(np.searchsorted(starts, firsts))


def mix64(values: np.ndarray) -> np.ndarray:
    """SplitMix64 finaliser: spreads each unsigned 64-bit value over all bits."""
    with np.errstate(over="ignore"):
        values = values + np.uint64(0x9E3779B97F4A7C15)
        values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return values ^ (values >> np.uint64(31))


def uniform(values: np.ndarray) -> np.ndarray:
    """Numbers in (0, 1), one for each 64-bit hash."""
    return ((values >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53


def shingles(words: np.ndarray, counts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``length`` words within a text, and the text each belongs to.

    A text of fewer words has one shingle of all its words; one without words has none.
    """
    owner = np.repeat(np.arange(len(counts)), counts)
    whole = counts >= length
    short = ~whole & (counts > 0)
    starts = np.cumsum(counts) - counts
    usable = len(words) - length + 1
    parts, owners = [], []
    if usable > 0 and whole.any():
        with np.errstate(over="ignore"):
            value = words[:usable].copy()
            for step in range(1, length):
                value = value * np.uint64(_BASE) + words[step : usable + step]
        inside = owner[:usable] == owner[length - 1 :]
        parts.append(value[inside])
        owners.append(owner[:usable][inside])
    for text in np.flatnonzero(short):
        joined = words[starts[text] : starts[text] + counts[text]].tobytes()
        parts.append(np.array([xxhash.xxh3_64_intdigest(joined)], np.uint64))
        owners.append(np.array([text]))
    if not parts:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return mix64(np.concatenate(parts)), np.concatenate(owners)


def weighted_terms(terms: np.ndarray, owner: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (owner, term) pairs in order, with how often each occurs.

    Terms are unsigned numbers of ``bits`` bits; an owner's number fills the rest.
    """
    keys = np.sort((owner.astype(np.uint64) << np.uint64(bits)) | terms.astype(np.uint64))
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
    keys, counts = keys[first], np.diff(np.r_[first, len(keys)])
    return keys & np.uint64((1 << bits) - 1), (keys >> np.uint64(bits)).astype(np.int64), counts

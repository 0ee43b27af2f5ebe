"""Document fingerprints by consistent weighted sampling.

A text is a bag of weighted terms: its runs of ``SHINGLE_WORDS`` words, each
weighing as often as it occurs.  For each of ``SAMPLES`` slots, improved
consistent weighted sampling draws one (term, level) pair with gamma-distributed
variables that depend on the term and slot alone.  Two texts draw the same
pair in a slot with a probability equal to the generalised Jaccard similarity
of their bags, so the share of equal slots estimates it.

The variables come from a term's full 64-bit hash, so unrelated texts share no
terms however long they are.  They are drawn for a bounded number of terms at a time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from salarium.llm.texts import hashed_words, mix64, shingles, text_slices

SAMPLES = 64
SHINGLE_WORDS = 2

#: Terms whose variables are drawn at a time; they fit a core's cache.
SLICE_TERMS = 1024

_STREAMS = 5
_SLOT_KEYS = (mix64(np.arange(_STREAMS * SAMPLES, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32).reshape(_STREAMS, SAMPLES, 1)


def _draw(terms: np.ndarray, stream: int) -> np.ndarray:
    """Numbers in (0, 1) for each slot and term."""
    seeds = (mix64(terms + np.uint64(stream)) >> np.uint64(32)).astype(np.uint32)
    bits = seeds ^ _SLOT_KEYS[stream]
    bits *= np.uint32(0x7FEB352D)
    bits ^= bits >> np.uint32(15)
    bits *= np.uint32(0x846CA68B)
    bits >>= np.uint32(9)
    # 23 bits and a half are exact in single precision, so neither 0 nor 1 can come out.
    numbers = bits.view(np.int32).astype(np.float32)
    numbers += np.float32(0.5)
    numbers *= np.float32(2.0**-23)
    return numbers


def _samples(terms: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The key and the level of each slot and term; the term with the smallest key is drawn."""
    # r and c ~ Gamma(2, 1), beta ~ U(0, 1)
    r = -np.log(_draw(terms, 0) * _draw(terms, 1))
    keys = np.log(-np.log(_draw(terms, 2) * _draw(terms, 3)))
    beta = _draw(terms, 4)
    levels = np.zeros_like(r)
    heavy = np.flatnonzero(weights > 1)
    if len(heavy):
        log_w = np.log(weights[heavy]).astype(np.float32)
        levels[:, heavy] = np.floor(log_w / r[:, heavy] + beta[:, heavy])
    keys -= r * (levels - beta + 1)
    return keys, levels


def signatures(texts: list[str]) -> np.ndarray:
    """One row of ``SAMPLES`` 16-bit codes per text; a text without words has all zeros."""
    values, owner = shingles(*hashed_words(texts), SHINGLE_WORDS)
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    first = np.flatnonzero(np.r_[True, (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])][: len(values)])
    terms, owner, weights = values[first], owner[first], np.diff(np.r_[first, len(values)])
    lowest = np.full((len(texts), SAMPLES), np.inf, np.float32)
    codes = np.zeros((len(texts), SAMPLES), np.uint64)
    slots = np.arange(SAMPLES)
    for at in range(0, len(terms), SLICE_TERMS):
        own, owners = terms[at : at + SLICE_TERMS], owner[at : at + SLICE_TERMS]
        keys, levels = _samples(own, weights[at : at + SLICE_TERMS])
        starts = np.flatnonzero(np.r_[True, owners[1:] != owners[:-1]])
        for start, end in zip(starts, [*starts[1:], len(own)]):
            text = owners[start]
            best = start + keys[:, start:end].argmin(axis=1)
            key = keys[slots, best]
            won = key < lowest[text]
            lowest[text][won] = key[won]
            codes[text][won] = (own[best] ^ mix64(levels[slots, best].astype(np.uint64)))[won]
    return np.where(np.isfinite(lowest), mix64(codes) & np.uint64(0xFFFF), 0).astype(">u2")


@F.arrow_udf(StringType())
def _fingerprint(column: pa.Array) -> pa.Array:
    return pa.array([row.tobytes().hex() for part in text_slices(column) for row in signatures(part)], pa.string())


@F.arrow_udf(DoubleType())
def _likeness(left: pa.Array, right: pa.Array) -> pa.Array:
    out = []
    for a, b in zip(left.to_pylist(), right.to_pylist()):
        if a is None or b is None:
            out.append(None)
            continue
        a, b = (np.frombuffer(bytes.fromhex(x), ">u2") for x in (a, b))
        out.append(float((a == b).mean()))
    return pa.array(out, pa.float64())


def fingerprint(text: Column | str) -> Column:
    """Fingerprint of a text as hexadecimal digits, four for each sample.

    Equal texts have equal fingerprints.  Null counts as empty; all texts
    without words share one fingerprint, of zeros.
    """
    return _fingerprint(text)


def likeness(left: Column | str, right: Column | str) -> Column:
    """Estimated similarity of two fingerprinted texts, 0 to 1; null if either is null."""
    return _likeness(left, right)

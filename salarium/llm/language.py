"""Language identification with error-correcting output codes.

Each language has a codeword of +1 and -1.  One binary classifier per bit
learns, from how often byte n-grams occur, which half of the languages a text
belongs to.  A text gets the language whose codeword costs the classifiers'
answers the least; bits that were hard to learn weigh less.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from salarium.llm.linear import fit_logistic
from salarium.llm.texts import held, mix64, text_slices

#: Most labelled texts that training looks at, shared evenly among the languages.
TRAINING_TEXTS = 2000
GRAM_BITS = 11
GRAM_SIZES = (1, 2, 3)

#: A text is ambiguous if the best language's share falls below this.
CERTAIN = 0.6

UNDETERMINED = "und"
#: Letters, and also number signs such as one half.
_LETTERS = re.compile(r"[^\W\d_]+")


def has_letter(text: str) -> bool:
    return any(any(map(str.isalpha, run[0])) for run in _LETTERS.finditer(text))


def gram_shares(texts: list[str]) -> np.ndarray:
    """Square roots of the shares of hashed byte n-grams in each text's lower-cased words."""
    out = np.zeros((len(texts), len(GRAM_SIZES) << GRAM_BITS), np.float32)
    for row, text in enumerate(texts):
        data = np.frombuffer(f" {text.lower()} ".encode("utf-8", "surrogatepass"), np.uint8)
        data = data[_IN_WORDS[data]].astype(np.uint32)
        for part, size in enumerate(GRAM_SIZES):
            grams = data[: len(data) - size + 1]
            for step in range(1, size):
                grams = (grams << np.uint32(8)) | data[step : len(data) - size + 1 + step]
            hashed = (grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - GRAM_BITS)
            counts = np.bincount(hashed, minlength=1 << GRAM_BITS)
            out[row, part << GRAM_BITS : (part + 1) << GRAM_BITS] = np.sqrt(counts / max(len(hashed), 1))
    return out


#: Digits and signs say nothing of a language; spaces, letters and non-ASCII bytes do.
_IN_WORDS = np.array([byte == 32 or byte > 127 or chr(byte).isalpha() for byte in range(256)])


def codewords(classes: int) -> np.ndarray:
    """One row of +1 and -1 per class, no two alike.

    Up to seven classes get every way of halving them.  More classes get bits
    from a hash, 16 for each doubling of their number, which keeps codewords far apart.
    """
    if classes <= 7:
        halves = [(1, *rest) for rest in product((1, -1), repeat=classes - 1)]
        return np.array(halves[1:] or halves, np.float32).T
    bits = 16 * int(classes - 1).bit_length()
    cells = mix64(np.arange(classes * bits, dtype=np.uint64)).reshape(classes, bits)
    return np.where(cells >> np.uint64(63), 1, -1).astype(np.float32)


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def decide(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Number of the best language of each text, and its share against the others, 0 to 1."""
        answers = gram_shares(texts) @ self.weights
        cost = np.logaddexp(0, -answers[:, None, :] * self.codes[None]) @ self.trust
        share = np.exp(cost.min(axis=1, keepdims=True) - cost)
        share /= share.sum(axis=1, keepdims=True)
        best = share.argmax(axis=1)
        return best, share[np.arange(len(texts)), best]


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learn from a bounded sample of rows with a language and a text.

    At most ``TRAINING_TEXTS`` whole texts are used, as many of each language as
    there are, chosen by a hash of the text.  Raises ValueError without any.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    sizes = {row["lang"]: row["count"] for row in rows.groupBy("lang").count().collect()}
    if not sizes:
        raise ValueError("no text has a language to learn from")
    each = max(1, TRAINING_TEXTS // len(sizes))
    key = F.pmod(F.xxhash64("text"), F.lit(1 << 30))
    # A little more than needed passes by its hash; then the lowest hashes count.
    bound = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, int(min(1, 1.3 * each / n + 20 / n) * (1 << 30)))))
    chosen = (
        rows.withColumn("key", key)
        .where(F.col("key") <= bound[F.col("lang")])
        .withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("key")))
        .where(F.col("place") <= each)
    )

    def features(batches):
        held.cache_clear()
        for batch in batches:
            done = 0
            for part in text_slices(batch.column("text")):
                values = [row.astype(np.float16).tobytes() for row in gram_shares(part)]
                langs = batch.column("lang").slice(done, len(part))
                done += len(part)
                yield pa.RecordBatch.from_arrays([langs, pa.array(values, pa.binary())], ["lang", "grams"])

    sample = chosen.select("text", "lang").mapInArrow(features, "lang string, grams binary").toArrow()
    languages = sorted(sizes)
    wanted = np.array([languages.index(name) for name in sample.column("lang").to_pylist()])
    grams = np.stack([np.frombuffer(x, np.float16) for x in sample.column("grams").to_pylist()]).astype(np.float32)
    codes = codewords(len(languages))
    signs = codes[wanted]
    weights = fit_logistic(grams, signs, penalty=1e-5)
    right = (np.sign(grams @ weights) == signs).mean(axis=0)
    return LanguageModel(languages, codes, weights, np.maximum(right - 0.5, 0.01) * 2)


_PREDICTION = StructType(
    [StructField("lang_pred", StringType()), StructField("score", DoubleType()), StructField("ambiguous", BooleanType())]
)


def language_of(model: LanguageModel, text: Column | str) -> Column:
    """(lang_pred, score, ambiguous) of a text.

    A text that is null or has no letter is ``und`` with score 0.
    """

    @F.arrow_udf(_PREDICTION)
    def predict(column: pa.Array) -> pa.Array:
        held.cache_clear()
        names, scores = [], []
        for part in text_slices(column):
            best, share = model.decide(part)
            lettered = list(map(has_letter, part))
            names += [model.languages[b] if ok else UNDETERMINED for b, ok in zip(best, lettered)]
            scores += [float(s) if ok else 0.0 for s, ok in zip(share, lettered)]
        unsure = [score < CERTAIN for score in scores]
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(unsure, pa.bool_())],
            names=["lang_pred", "score", "ambiguous"],
        )

    return predict(text)

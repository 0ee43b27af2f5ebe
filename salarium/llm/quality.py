"""Document quality by Bradley-Terry ranking.

A document's strength is a weighted sum of its features.  The weights are
learned from pairs of a good and a bad document: the logistic loss of the
difference of their features makes the good one stronger.  The threshold is a
quantile of all labelled documents' strengths: as many fall below it as were marked bad.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from salarium.llm.linear import fit_logistic
from salarium.llm.storage import stored
from salarium.llm.texts import text_slices

#: Most labelled documents that training looks at, half good and half bad.
TRAINING_DOCUMENTS = 6000
PAIRS = 20_000

#: Parts of a range of strengths that are counted at once to find the threshold.
RANGE_PARTS = 1000

#: Score of a document that is just as strong as the threshold.
ACCEPT = 0.7

_SIGNS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def _class(byte: int) -> int:
    """Class of a byte: letters by case, digits, line end, space, non-ASCII, control; each sign has its own."""
    char = chr(byte)
    if byte > 127:
        return 5
    if char in _SIGNS:
        return 7 + _SIGNS.index(char)
    tests = (char.islower(), char.isupper(), char.isdigit(), char == "\n", char == " ", False, True)
    return tests.index(True)


_CLASSES = np.array([_class(byte) for byte in range(256)])
_KINDS = int(_CLASSES.max()) + 1


def document_features(texts: list[str]) -> np.ndarray:
    """Square roots of the shares of each pair of neighbouring character classes, then word statistics."""
    out = np.zeros((len(texts), _KINDS * _KINDS + 6), np.float32)
    for row, text in enumerate(texts):
        classes = _CLASSES[np.frombuffer(f"\n{text}\n".encode("utf-8", "surrogatepass"), np.uint8)]
        pairs = np.bincount(classes[:-1] * _KINDS + classes[1:], minlength=_KINDS * _KINDS)
        out[row, :-6] = np.sqrt(pairs / (len(classes) - 1))
        words, lines = text.split(), text.split("\n")
        n = max(len(words), 1)
        distinct = set(words)
        out[row, -6:] = (
            np.log1p(len(words)) / 10,
            len(distinct) / n,
            len(set(zip(words, words[1:]))) / n,
            len(set(lines)) / len(lines),
            min(sum(map(len, words)) / n, 30) / 30,
            1.0 if words else 0.0,
        )
    return out


@dataclass
class QualityModel:
    weights: np.ndarray
    threshold: float
    scale: float

    def strengths(self, texts: list[str]) -> np.ndarray:
        return document_features(texts) @ self.weights

    def scores(self, texts: list[str]) -> np.ndarray:
        """0 to 1; the threshold's own strength scores ``ACCEPT``."""
        odds = (self.strengths(texts) - self.threshold) / self.scale + np.log(ACCEPT / (1 - ACCEPT))
        return 1 / (1 + np.exp(-np.clip(odds, -60, 60)))


def _per_text(function: Callable[[list[str]], np.ndarray], text: Column | str) -> Column:
    @F.arrow_udf(DoubleType())
    def values(column: pa.Array) -> pa.Array:
        parts = [function(part) for part in text_slices(column)]
        return pa.array(np.concatenate([np.zeros(0), *parts]), pa.float64())

    return values(text)


def value_above(values: DataFrame, below: int) -> float:
    """A number that exactly ``below`` of the rows' ``value`` are less than, as far as equal values allow.

    ``below`` is more than 0 and less than the number of rows.  Each round counts
    the parts of a range and goes on in the one that holds the number.
    """
    low, high = values.agg(F.min("value"), F.max("value")).first()
    while low < high:
        part = F.floor((F.col("value") - low) / (high - low) * RANGE_PARTS)
        inside = values.where(F.col("value").between(low, high)).groupBy(part.alias("part"))
        parts = inside.agg(F.count("*").alias("n"), F.min("value").alias("low"), F.max("value").alias("high")).collect()
        parts.sort(key=lambda row: row["part"])
        for row, following in zip(parts, [*parts[1:], None]):
            if below == row["n"]:
                return (row["high"] + following["low"]) / 2
            if below < row["n"]:
                low, high = row["low"], row["high"]
                break
            below -= row["n"]
    return low


def fit_quality(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> QualityModel:
    """Learn from ``labels`` (key, quality 1 or 0) of at most ``TRAINING_DOCUMENTS`` whole documents.

    The sample takes the lowest hashes of the key.  All labelled documents
    count for the threshold.  Raises ValueError unless
    both good and bad documents are labelled.
    """
    labels = labels.select(F.col(key).alias("key"), "quality").where("key is not null and quality in (0, 1)").distinct()
    order = F.xxhash64("key")
    chosen = labels.where("quality = 1").orderBy(order, "key").limit(TRAINING_DOCUMENTS // 2).unionAll(
        labels.where("quality = 0").orderBy(order, "key").limit(TRAINING_DOCUMENTS // 2)
    )
    texts = documents.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))

    def features(batches):
        for batch in batches:
            done = 0
            for part in text_slices(batch.column("text")):
                marks = batch.column("quality").slice(done, len(part))
                done += len(part)
                values = [row.astype(np.float16).tobytes() for row in document_features(part)]
                yield pa.RecordBatch.from_arrays([marks, pa.array(values, pa.binary())], ["quality", "features"])

    # The chosen keys are at most TRAINING_DOCUMENTS rows of 12 bytes.
    sample = (
        texts.join(F.broadcast(chosen), "key")
        .select("text", F.col("quality").cast("int").alias("quality"))
        .mapInArrow(features, "quality int, features binary")
        .toArrow()
    )
    good = np.array(sample.column("quality").to_pylist(), dtype=int) == 1
    if good.all() or not good.any():
        raise ValueError("learning a ranking needs both good and bad documents")
    rows = np.stack([np.frombuffer(x, np.float16) for x in sample.column("features").to_pylist()]).astype(np.float32)
    draw = np.random.default_rng(7)
    winners = draw.choice(np.flatnonzero(good), PAIRS)
    losers = draw.choice(np.flatnonzero(~good), PAIRS)
    weights = fit_logistic(rows[winners] - rows[losers], np.ones(PAIRS, np.float32), penalty=1e-5)[:, 0]
    model = QualityModel(weights, 0.0, float(max((rows @ weights).std() / 4, 1e-6)))
    # Strengths are joined to the labels rather than texts, which are much larger.
    strengths = texts.select("key", _per_text(model.strengths, "text").alias("value"))
    marked = stored(strengths.join(labels, "key").select("value", "quality"), "quality")
    return replace(model, threshold=value_above(marked, marked.where("quality = 0").count()))


def quality_score(model: QualityModel, text: Column | str) -> Column:
    """Quality of a text, 0 to 1; a document is accepted from ``ACCEPT`` on.  Null counts as empty."""
    return _per_text(model.scores, text)

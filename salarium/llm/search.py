"""Exact top-k search by BM25 with block-max pruning.

Documents are indexed in shards, each a row of a stored table.  A shard's
postings are cut into blocks of neighbouring documents, and the highest weight
of each term in each block is known.  Every shard answers every query: rare
terms are scored first, and the k-th best score so far, also in the shards that
the task searched before, is a threshold.  A
document is scored in full only if the terms still to come could lift it over
the threshold, by their highest weights in its block.  Document counts and
frequencies are those of the whole corpus, so the shards' best documents can be
merged exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salarium.llm.hard_negatives import Best
from salarium.llm.storage import stored
from salarium.llm.texts import hashed_words, text_slices, weighted_terms

K1, B = 1.2, 0.75
TOP = 10

#: Words from which on a shard is closed; the last document is kept whole.
SHARD_WORDS = 2_000_000
#: Neighbouring documents that share a block.
BLOCK_DOCUMENTS = 64
#: Distinct query terms that are sent to all shards at once.
QUERY_TERMS = 1_000_000

#: Share of a query's postings, of its rarest terms, that is always scored.
RARE_SHARE = 0.2

#: Terms are the leading bits of their words' hashes.
TERM_BITS = 44

_SHARD = pa.schema(
    [(name, pa.binary()) for name in ("documents", "lengths", "terms", "counts", "owners", "weights")]
)
_SHARD_DDL = "documents binary, lengths binary, terms binary, counts binary, owners binary, weights binary"


def _terms(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (text, term) pairs with their counts, and every text's length in words."""
    words, sizes = hashed_words(texts)
    values, owner, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    texts_at_once = 1 << (64 - TERM_BITS)
    bounds = np.r_[0, np.cumsum(sizes)]
    for first in range(0, len(sizes), texts_at_once):
        own = sizes[first : first + texts_at_once]
        part = words[bounds[first] : bounds[first + len(own)]] >> np.uint64(64 - TERM_BITS)
        found = weighted_terms(part, np.repeat(np.arange(len(own)), own), TERM_BITS)
        for kept, new in zip((values, owner, counts), (found[0], found[1] + first, found[2])):
            kept.append(new)
    return np.concatenate(values), np.concatenate(owner), np.concatenate(counts), sizes


def build_index(documents: DataFrame) -> DataFrame:
    """A stored table with the postings of ``documents`` (doc_id, text), one row per shard."""

    def shards(batches):
        held: list[tuple] = []
        words = 0

        def shard():
            ids = np.concatenate([part[0] for part in held])
            firsts = np.cumsum([0, *(len(part[0]) for part in held)])
            terms = np.concatenate([part[1] for part in held])
            owners = np.concatenate([part[2] + first for part, first in zip(held, firsts)])
            weights = np.concatenate([part[3] for part in held])
            lengths = np.concatenate([part[4] for part in held])
            order = np.argsort(terms, kind="stable")
            distinct, counts = np.unique(terms, return_counts=True)
            columns = (ids, lengths, distinct, counts.astype(np.uint32), owners[order].astype(np.uint32), weights[order].astype(np.uint32))
            held.clear()
            return pa.RecordBatch.from_pylist([{f.name: c.tobytes() for f, c in zip(_SHARD, columns)}], schema=_SHARD)

        for batch in batches:
            done = 0
            for part in text_slices(batch.column("text")):
                ids = batch.column("doc_id").slice(done, len(part)).to_numpy(zero_copy_only=False).astype(np.int64)
                done += len(part)
                held.append((ids, *_terms(part)))
                words += int(held[-1][4].sum())
                if words >= SHARD_WORDS:
                    words = 0
                    yield shard()
        if held:
            yield shard()

    rows = documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    return stored(rows.mapInArrow(shards, _SHARD_DDL), "search", large_rows=True)


def _array(batch: pa.RecordBatch, row: int, name: str, kind) -> np.ndarray:
    return np.frombuffer(batch.column(name)[row].as_buffer(), kind)


def _document_frequencies(index: DataFrame, wanted: DataFrame) -> DataFrame:
    """(term, df) over the whole corpus of the terms in ``wanted``."""

    def counted(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                terms, counts = _array(batch, row, "terms", np.int64), _array(batch, row, "counts", np.uint32)
                for at in range(0, len(terms), 100_000):
                    columns = [pa.array(terms[at : at + 100_000]), pa.array(counts[at : at + 100_000].astype(np.int64))]
                    yield pa.RecordBatch.from_arrays(columns, ["term", "df"])

    counts = index.select("terms", "counts").mapInArrow(counted, "term long, df long")
    # Added up first, so that the join meets each term once and not once for every shard.
    return counts.groupBy("term").agg(F.sum("df").alias("df")).join(wanted, "term", "left_semi")


def _corpus_size(index: DataFrame) -> tuple[int, float]:
    """Number of documents and their mean length."""

    def sizes(batches):
        for batch in batches:
            lengths = [_array(batch, row, "lengths", np.int64) for row in range(batch.num_rows)]
            yield pa.RecordBatch.from_arrays([pa.array([len(x) for x in lengths]), pa.array([int(x.sum()) for x in lengths])], ["n", "words"])

    total = index.select("lengths").mapInArrow(sizes, "n long, words long").agg(F.sum("n"), F.sum("words")).first()
    return total[0] or 0, (total[1] or 0) / max(total[0] or 0, 1)


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All whole numbers from each start up to its end, in a row."""
    sizes = ends - starts
    bounds = np.cumsum(sizes)
    return np.arange(int(bounds[-1]) if len(bounds) else 0) + np.repeat(starts - bounds + sizes, sizes)


class _Shard:
    """One shard's postings with their BM25 weights, in runs of one term and one block."""

    def __init__(self, batch: pa.RecordBatch, row: int, mean_length: float):
        self.documents = _array(batch, row, "documents", np.int64)
        lengths = _array(batch, row, "lengths", np.int64)
        self.terms = _array(batch, row, "terms", np.int64)
        sizes = _array(batch, row, "counts", np.uint32).astype(np.int64)
        self.owners = _array(batch, row, "owners", np.uint32).astype(np.int64)
        counts = _array(batch, row, "weights", np.uint32)
        norm = K1 * (1 - B + B * lengths / max(mean_length, 1e-9))
        self.weights = counts * (K1 + 1) / (counts + norm[self.owners])
        blocks = self.owners // BLOCK_DOCUMENTS
        bounds = np.r_[0, np.cumsum(sizes)]
        new = np.r_[True, blocks[1:] != blocks[:-1]][: len(blocks)]
        new[bounds[:-1]] = True
        firsts = np.flatnonzero(new)
        self.run_bounds = np.r_[firsts, len(blocks)]
        self.blocks = blocks[firsts]
        self.highest = np.maximum.reduceat(self.weights, firsts) if len(firsts) else np.zeros(0)
        self.term_runs = np.searchsorted(firsts, bounds)
        self.sizes = sizes
        self.block_starts = np.arange(0, len(self.documents), BLOCK_DOCUMENTS)

    def _scores(self, runs: np.ndarray, importance: np.ndarray) -> np.ndarray:
        """What the postings of some runs add to each document."""
        starts, ends = self.run_bounds[runs], self.run_bounds[runs + 1]
        at = _ranges(starts, ends)
        weights = self.weights[at] * np.repeat(importance, ends - starts)
        return np.bincount(self.owners[at], weights, len(self.documents)).astype(np.float64)

    def best(self, terms: np.ndarray, importance: np.ndarray, top: int, least: float) -> tuple[np.ndarray, np.ndarray]:
        """(doc_ids, scores) of the ``top`` documents for a query that score ``least`` or more; ties go to the lower doc_id.

        ``terms`` come with the most important, and so the rarest, first.
        """
        at = np.minimum(np.searchsorted(self.terms, terms), max(len(self.terms) - 1, 0))
        known = self.terms[at] == terms if len(self.terms) else np.zeros(len(terms), bool)
        at, importance = at[known], importance[known]
        sizes = self.sizes[at]
        rare = int(np.searchsorted(np.cumsum(sizes), sizes.sum() * RARE_SHARE, "right"))

        def runs(part: slice) -> tuple[np.ndarray, np.ndarray]:
            starts, ends = self.term_runs[at[part]], self.term_runs[at[part] + 1]
            return _ranges(starts, ends), np.repeat(importance[part], ends - starts)

        scores = self._scores(*runs(slice(rare)))
        waiting, weight = runs(slice(rare, None))
        block_of = self.blocks[waiting]
        ahead = np.bincount(block_of, self.highest[waiting] * weight, len(self.block_starts)).astype(np.float64)
        complete = np.zeros(len(self.block_starts), bool)

        def finish(chosen: np.ndarray) -> None:
            own = chosen[block_of]
            scores[:] += self._scores(waiting[own], weight[own])
            complete[chosen] = True

        # The blocks of the best documents so far give a threshold close to the final one.
        leaders = np.argpartition(scores, -top)[-top:] if len(scores) > top else np.arange(len(scores))
        first = np.zeros(len(complete), bool)
        first[leaders // BLOCK_DOCUMENTS] = True
        finish(first)
        threshold = max(least, scores[leaders].min() if len(leaders) >= top else 0.0)
        reach = np.maximum.reduceat(scores, self.block_starts) + ahead
        # A hair's breadth lower, since sums in another order may differ in their last digits.
        finish(~complete & (reach >= threshold * (1 - 1e-9)))

        able = np.flatnonzero(np.repeat(complete, BLOCK_DOCUMENTS)[: len(scores)] & (scores > 0) & (scores >= least * (1 - 1e-9)))
        if len(able) > top:
            able = able[scores[able] >= np.partition(scores[able], -top)[-top]]
        able = able[np.lexsort((self.documents[able], -scores[able]))[:top]]
        return self.documents[able], scores[able]


def search(index: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """(query_id, place, doc_id, score): the ``top`` documents of ``index`` for each query.

    ``queries`` has query_id and text; each distinct word of the text counts once.
    Documents that share no word with a query are not listed, so a query may
    have fewer rows, or none.  Equal scores are placed by doc_id.  Documents
    without a doc_id are left out, and repeated rows count once.
    """

    def terms_of(batches):
        for batch in batches:
            done = 0
            for part in text_slices(batch.column("text")):
                ids = batch.column("query_id").slice(done, len(part)).to_numpy(zero_copy_only=False)
                done += len(part)
                values, owner, _, _ = _terms(part)
                yield pa.RecordBatch.from_arrays([pa.array(ids[owner]), pa.array(values.astype(np.int64))], ["query_id", "term"])

    documents, mean_length = _corpus_size(index)
    asked = queries.where("query_id is not null").select(F.col("query_id").cast("long"), "text")
    asked = stored(asked.mapInArrow(terms_of, "query_id long, term long").distinct(), "search")
    frequencies = _document_frequencies(index, asked.select("term").distinct())
    importance = F.log1p((F.lit(documents) - F.col("df") + 0.5) / (F.col("df") + 0.5))
    blocks = max(1, -(-asked.count() // QUERY_TERMS))
    asked = stored(
        asked.join(frequencies, "term").select(
            "query_id", "term", importance.alias("importance"), F.pmod(F.xxhash64("query_id"), F.lit(blocks)).alias("part")
        ),
        "search",
    )

    # As many tasks as run at once, however many shards there are.
    searched = index.coalesce(index.sparkSession.sparkContext.defaultParallelism)

    def answers(part: int) -> DataFrame:
        # About QUERY_TERMS rows of 24 bytes.
        table = asked.where(F.col("part") == part).select("query_id", "term", "importance").toArrow()
        ids, terms, weights = (table.column(name).to_numpy() for name in ("query_id", "term", "importance"))
        order = np.lexsort((terms, -weights, ids))
        ids, terms, weights = ids[order], terms[order], weights[order]
        names, starts = np.unique(ids, return_index=True)
        ends = np.r_[starts[1:], len(ids)]

        def answered(batches):
            # A task keeps the best documents of all its shards, so its answers do not grow with their number.
            kept = Best(len(names), top)

            def search_shard(shard: _Shard) -> None:
                found = [shard.best(terms[a:b], weights[a:b], top, least) for a, b, least in zip(starts, ends, kept.worst())]
                if found:
                    slots = np.repeat(np.arange(len(names)), [len(documents) for documents, _ in found])
                    kept.offer(slots, *(np.concatenate([answer[at] for answer in found]) for at in (0, 1)))

            for batch in batches:
                for row in range(batch.num_rows):
                    # Only one shard is unpacked at a time.
                    search_shard(_Shard(batch, row, mean_length))
            slot, place = np.nonzero(kept.scores > -np.inf)
            columns = [names[slot], kept.items[slot, place], kept.scores[slot, place]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "doc_id", "score"])

        return searched.mapInArrow(answered, "query_id long, doc_id long, score double")

    found = answers(0)
    for part in range(1, blocks):
        found = found.unionAll(answers(part))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id"))
    return found.distinct().withColumn("place", place).where(F.col("place") <= top).select("query_id", "place", "doc_id", "score")

"""Ranks documents for the terms of each item, from bit-sliced signatures of the documents.

The signature of a document is a Bloom filter of its terms, and of those that it repeats two, four
and eight times. The signatures of a block of documents lie across: one bitmap of documents for each
bit. The bitmaps of a term's bits, taken together, hold all documents with the term and a few more.
Adding up the weights of the terms found so gives the score that a document can reach at most. Only
documents that reach the best ones so far by that measure are scored, from their real terms.

Scores are whole numbers throughout. They follow BM25 with k1 = 2 and b = 0.5.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Turns what is no part of a term into spaces, and A-Z into small letters; other bytes are kept.
_TERM_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
#: Terms of items, with repeats, that are searched for in one pass over the documents.
MAX_ITEM_TERMS = 500_000
#: The first look for the score to beat takes about one document of so many.
FIRST_LOOK = 32
#: Distinct terms of the documents in a block, and cells of the tables made from it, at most.
_BLOCK_TERMS, _CELLS = 400_000, 4_000_000
#: How often a document has a term at least, for each level of its signature.
_REPEATS = np.array([1, 2, 4, 8])
_LEVEL_KEYS = np.array([0, 0x9E3779B97F4A7C15, 0x3C6EF372FE94F82A, 0xDAA66D2C7DDF743F], np.uint64)
_SCALE, _MOST = 1_000_000_000, 1_000_000


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a text in UTF-8: runs of letters, digits and characters beyond ASCII."""
    return text.translate(_TERM_BYTES).split() if text else []


@dataclass
class Items:
    """The distinct terms of each item, one item after the other."""

    ids: pa.Array
    places: dict[bytes, int]
    terms: np.ndarray
    starts: np.ndarray

    @classmethod
    def read(cls, table: pa.Table) -> Items:
        """From rows of ``item_id`` and the list ``texts``; items without a term are left out."""
        found = [sorted({t for text in texts for t in terms(text)}) for texts in table["texts"].to_pylist()]
        places = {t: k for k, t in enumerate(dict.fromkeys(t for one in found for t in one))}
        kept = [k for k, one in enumerate(found) if one]
        sizes = [len(found[k]) for k in kept]
        return cls(
            table["item_id"].combine_chunks().take(pa.array(kept, pa.int64())),
            places,
            np.array([places[t] for one in found for t in one], np.int64),
            np.cumsum([0, *sizes])[: len(kept)],
        )


@dataclass
class Statistics:
    """Documents with a term, all their terms, and the weight of each term of the items."""

    n_docs: int
    n_terms: int
    weights: np.ndarray

    def length_factor(self, n: np.ndarray) -> np.ndarray:
        return 50 + 50 * n * self.n_docs // max(self.n_terms, 1)


def saturated(times: np.ndarray, length_factor: np.ndarray) -> np.ndarray:
    """What a term counts in a document that has it so many times, up to a million."""
    return _SCALE * times // (1000 * times + 20 * length_factor)


def _bits(hashes: np.ndarray, level: int, width: int) -> list[np.ndarray]:
    """The three bits of each term in a signature."""
    mixed = (hashes ^ _LEVEL_KEYS[level]) * np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    return [((mixed >> np.uint64(20 * k)) & np.uint64(width - 1)).astype(np.int64) for k in range(3)]


def _hashes(found: dict[bytes, int]) -> np.ndarray:
    """Python's own hashes: they differ between processes, but signatures never leave theirs."""
    return np.fromiter(map(hash, found), np.int64, len(found)).view(np.uint64)


class Signatures:
    """Bitmaps of documents for each bit of their signatures, all of one width.

    There is one hash and one number of occurrences for each term of a document, and its owner.
    """

    def __init__(self, width: int, n: int, hashes: np.ndarray, times: np.ndarray, owner: np.ndarray):
        self.width, self.n = width, n
        bits = np.zeros((width, n), bool)
        for level, least in enumerate(_REPEATS):
            enough = times >= least
            for bit in _bits(hashes[enough], level, width):
                bits[bit, owner[enough]] = True
        self.slices = np.packbits(bits, axis=1)

    def holding(self, hashes: np.ndarray, level: int) -> np.ndarray:
        """For each term, a bitmap of the documents that may have it as often as the level says."""
        first, second, third = _bits(hashes, level, self.width)
        return self.slices[first] & self.slices[second] & self.slices[third]


class Search:
    """The best documents for each item among those added so far."""

    def __init__(self, items: Items, statistics: Statistics, floor: np.ndarray, k: int):
        self.items, self.statistics, self.k = items, statistics, k
        self.floor = floor.copy()
        self.hashes = _hashes(items.places)
        self.item_of = np.repeat(
            np.arange(len(items.starts)), np.diff(np.append(items.starts, len(items.terms)))
        )
        self.best = np.empty((3, 0), np.int64)

    def add(self, docs: list[tuple[int, dict[bytes, int]]]) -> None:
        """Searches a block of documents, each an id and how often it has each of its terms."""
        owner = np.repeat(np.arange(len(docs)), [len(d) for _, d in docs])
        hashes = np.concatenate([_hashes(d) for _, d in docs])
        times = np.concatenate([np.fromiter(d.values(), np.int64, len(d)) for _, d in docs])
        n_terms = np.bincount(owner, times).astype(np.int64)
        size = sum(np.bincount(owner[times >= least], minlength=len(docs)) for least in _REPEATS)
        widths = np.clip(2 ** np.ceil(np.log2(16 * size)).astype(np.int64), 64, 2**20)
        at_once = max(8, _CELLS // len(self.items.terms))
        for width in np.unique(widths):
            alike = np.flatnonzero(widths == width)
            for start in range(0, len(alike), at_once):
                some = alike[start : start + at_once]
                place = np.full(len(docs), -1)
                place[some] = np.arange(len(some))
                mine = place[owner] >= 0
                signatures = Signatures(int(width), len(some), hashes[mine], times[mine], place[owner[mine]])
                self._score(signatures, n_terms[some], [docs[k] for k in some])

    def _score(self, signatures: Signatures, n_terms: np.ndarray, docs: list[tuple[int, dict[bytes, int]]]) -> None:
        factor = self.statistics.length_factor(n_terms)
        bound = self.bounds(signatures, factor)
        possible = ((bound > 0) & (bound >= self.floor[:, None])).any(axis=0)
        new = [self.best]
        for place in np.flatnonzero(possible):
            doc_id, found = docs[place]
            scores = self.scores(found, factor[place])
            item = np.flatnonzero((scores > 0) & (scores >= self.floor))
            new.append(np.stack((item, np.full(len(item), doc_id), scores[item])))
        if len(new) > 1:
            self._keep(np.concatenate(new, axis=1))

    def bounds(self, signatures: Signatures, factor: np.ndarray) -> np.ndarray:
        """The highest score that each document may have for each item."""
        bound = np.zeros((len(self.items.starts), signatures.n), np.int64)
        before = np.zeros(signatures.n, np.int64)
        for level in range(len(_REPEATS)):
            last = level + 1 == len(_REPEATS)
            most = np.full(signatures.n, _MOST) if last else saturated(_REPEATS[level + 1] - 1, factor)
            holding = signatures.holding(self.hashes, level)
            chosen = np.flatnonzero(holding.any(axis=1)[self.items.terms])
            if len(chosen):
                term, item = self.items.terms[chosen], self.item_of[chosen]
                here = np.unpackbits(holding[term], axis=1, count=signatures.n)
                starts = np.flatnonzero(np.diff(item, prepend=-1))
                weight = np.add.reduceat(here * self.statistics.weights[term][:, None], starts, axis=0)
                bound[item[starts]] += weight * (most - before)
            before = most
        return bound

    def scores(self, found: dict[bytes, int], factor: int) -> np.ndarray:
        """The score of one document for every item."""
        held = [(self.items.places[t], found[t]) for t in self.items.places.keys() & found.keys()]
        worth = np.zeros(len(self.items.places), np.int64)
        if held:
            term, times = np.array(held).T
            worth[term] = self.statistics.weights[term] * saturated(times, factor)
        return np.add.reduceat(worth[self.items.terms], self.items.starts)

    def _keep(self, rows: np.ndarray) -> None:
        item, doc_id, score = rows
        order = np.lexsort((doc_id, -score, item))
        item = item[order]
        rank = np.arange(len(item)) - np.searchsorted(item, item)
        self.best = rows[:, order[rank < self.k]]
        full = order[rank == self.k - 1]
        self.floor[rows[0, full]] = np.maximum(self.floor[rows[0, full]], rows[2, full])


def _statistics(docs: DataFrame, items: Items) -> Statistics:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_docs, n_terms, holding = 0, 0, np.zeros(len(items.places), np.int64)
        for batch in batches:
            for text in batch["text"]:
                if found := terms(text.as_py()):
                    n_docs, n_terms = n_docs + 1, n_terms + len(found)
                    holding[[items.places[t] for t in items.places.keys() & set(found)]] += 1
        at = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays(
            [pa.array([-2, -1, *at]), pa.array([n_docs, n_terms, *holding[at]])], ["place", "n"]
        )

    rows = docs.select("text").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n"))
    n = Counter({r["place"]: r["n"] for r in rows.collect()})
    weights = [math.floor(1000 * math.log((2 * n[-2] + 2) / (2 * n[k] + 1))) for k in range(len(items.places))]
    return Statistics(n[-2], n[-1], np.array(weights, np.int64))


def _best(docs: DataFrame, items: Items, statistics: Statistics, floor: np.ndarray, k: int) -> DataFrame:
    """Documents for each item by its place: at least all that are among the ``k`` best."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Search(items, statistics, floor, k)
        block, size = [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                if found := Counter(terms(text.as_py())):
                    block.append((doc_id.as_py(), found))
                    size += len(found)
                if size >= _BLOCK_TERMS:
                    search.add(block)
                    block, size = [], 0
        if block:
            search.add(block)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in search.best], ["item", "doc_id", "score"])

    return docs.mapInArrow(run, "item long, doc_id long, score long")


def _search(docs: DataFrame, items: Items, item_type: str, k: int) -> DataFrame:
    statistics = _statistics(docs, items)
    floor = np.zeros(len(items.starts), np.int64)
    by_item = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")

    def ranked(found: DataFrame) -> DataFrame:
        return found.withColumn("rank", F.row_number().over(by_item)).filter(F.col("rank") <= k)

    # Whichever documents these are, the best k of all are no worse than the k best of them.
    first = ranked(_best(docs.sample(1 / FIRST_LOOK, seed=0), items, statistics, floor, k))
    for row in first.filter(F.col("rank") == k).collect():
        floor[row["item"]] = row["score"]

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [items.ids.take(batch["item"]), batch["rank"], batch["doc_id"], batch["score"]]
            yield pa.RecordBatch.from_arrays(columns, ["item_id", "rank", "doc_id", "score"])

    return ranked(_best(docs, items, statistics, floor, k)).mapInArrow(
        named, f"item_id {item_type}, rank int, doc_id long, score long"
    )


def search(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` best documents for each item: item_id, rank, doc_id, score.

    ``docs`` has a ``doc_id`` and a ``text``, ``items`` an ``item_id`` and a ``text``. Every term of
    an item counts once, and rows with the same item_id are one item. Rank 1 has the highest score,
    ties go to the smaller doc_id, and documents with score 0 are left out. So are documents
    without an id. Null and empty texts have no terms. Rows that repeat a doc_id are documents of
    their own. Items are searched for in groups of MAX_ITEM_TERMS, each with its own pass.
    """
    docs = docs.filter("doc_id is not null").select("doc_id", F.col("text").cast("binary").alias("text"))
    grouped = items.groupBy("item_id").agg(F.collect_set(F.col("text").cast("binary")).alias("texts"))
    n_bytes = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    n_groups = max(1, math.ceil(n_bytes / 2 / MAX_ITEM_TERMS))
    item_type = items.schema["item_id"].dataType.simpleString()
    found = []
    for group in range(n_groups):
        some = Items.read(grouped.filter(F.pmod(F.xxhash64("item_id"), F.lit(n_groups)) == group).toArrow())
        if some.places:
            found.append(_search(docs, some, item_type, k))
    empty = f"item_id {item_type}, rank int, doc_id long, score long"
    return reduce(DataFrame.unionByName, found) if found else docs.sparkSession.createDataFrame([], empty)

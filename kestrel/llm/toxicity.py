"""Scores texts for toxicity by their nearest labelled examples.

Texts are compared by the cosine of their TF-IDF vectors over all words that an example has. How
rare a word is comes from all documents. Words that toxic texts have more often than others weigh
more, by how far their number is from chance among labelled texts. An inverted index keeps, for each
word and block of examples, the largest weight. Blocks that may hold the nearest examples are scored
first, then all others that could still hold a nearer one, so the neighbours are exact. Nearer
neighbours have more say in the vote. Votes on the examples themselves, each without its own label,
turn a vote into the share of toxic texts behind it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.batches import few_rows
from kestrel.llm.words import WORD

#: Labelled documents that serve as examples, and those whose labels weigh the words, about at most.
MAX_EXAMPLES, MAX_LABELS = 4096, 65_536
NEIGHBOURS = 15
_BLOCK = 512
_FIRST_BLOCKS = 2
_FULL_ROWS = 512
_AT_ONCE = 64
_STEPS = 10

Vector = tuple[np.ndarray, np.ndarray]


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All places from each start up to its end, one range after the other."""
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


class BlockMaxIndex:
    """Unit vectors over few terms each, searched for the largest cosine.

    The most common terms are in almost every block, so blocks cannot be passed over for them. Their
    postings are kept as full rows, which are added up for many searches at once.
    """

    def __init__(self, vectors: list[Vector]):
        self.size = len(vectors)
        self.n_blocks = -(-self.size // _BLOCK)
        owner = np.repeat(np.arange(self.size), [len(terms) for terms, _ in vectors])
        terms = np.concatenate([np.empty(0, np.int64), *(t for t, _ in vectors)])
        weights = np.concatenate([np.empty(0), *(w for _, w in vectors)])
        found = np.bincount(terms)
        common = np.argsort(-found, kind="stable")[:_FULL_ROWS]
        self.row = np.full(len(found), -1)
        self.row[common] = np.arange(len(common))
        self.rows = np.zeros((len(common), self.size))
        full = self.row[terms] >= 0
        self.rows[self.row[terms[full]], owner[full]] = weights[full]

        order = np.flatnonzero(~full)
        order = order[np.lexsort((owner[order], terms[order]))]
        terms, self.owner, self.weights = terms[order], owner[order], weights[order]
        # An entry is a term within a block: its postings lie together.
        new = (np.diff(terms, prepend=-1) != 0) | (np.diff(self.owner // _BLOCK, prepend=-1) != 0)
        starts = np.flatnonzero(new)
        self.postings = np.append(starts, len(terms))
        self.block = self.owner[starts] // _BLOCK
        self.most = np.maximum.reduceat(self.weights, starts) if len(starts) else np.empty(0)
        self.entries = np.searchsorted(terms[starts], np.arange(len(found) + 1))

    def common_scores(self, vectors: list[Vector]) -> np.ndarray:
        """What the common terms add to the cosine of each vector with each one in the index."""
        wanted = np.zeros((len(vectors), len(self.rows)))
        for row, (terms, weights) in zip(wanted, vectors):
            at = self.row[terms]
            row[at[at >= 0]] = weights[at >= 0]
        return wanted @ self.rows

    def nearest(
        self, vector: Vector, k: int, without: int = -1, common: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """The k vectors of largest cosine above 0, by falling cosine, then position."""
        scores = self.common_scores([vector])[0] if common is None else common
        first, last = self.entries[vector[0]], self.entries[vector[0] + 1]
        entry, weight = _ranges(first, last), np.repeat(vector[1], last - first)
        block = self.block[entry]
        bounds = np.maximum.reduceat(scores, np.arange(self.n_blocks) * _BLOCK) if self.size else scores
        bounds = bounds + np.bincount(block, self.most[entry] * weight, self.n_blocks)
        order = np.argsort(-bounds, kind="stable")
        places, cosines = np.empty(0, np.int64), np.empty(0)
        for blocks in (order[:_FIRST_BLOCKS], order[_FIRST_BLOCKS:]):
            if len(places) == k:
                blocks = blocks[bounds[blocks] >= cosines[-1] - 1e-12]
            chosen = np.zeros(self.n_blocks, bool)
            chosen[blocks] = True
            use = np.flatnonzero(chosen[block])
            start, end = self.postings[entry[use]], self.postings[entry[use] + 1]
            posting = _ranges(start, end)
            added = np.bincount(
                self.owner[posting], self.weights[posting] * np.repeat(weight[use], end - start), self.size
            )
            here = np.where(np.repeat(chosen, _BLOCK)[: self.size], scores + added, 0)
            if without >= 0:
                here[without] = 0
            hits = np.flatnonzero(here > 0)
            if len(hits) > k:
                hits = hits[here[hits] >= np.partition(here[hits], -k)[-k] - 1e-11]
            places, cosines = np.append(places, hits), np.append(cosines, here[hits])
            best = np.lexsort((places, -cosines.round(12)))[:k]
            places, cosines = places[best], cosines[best]
        return places, cosines


@dataclass
class ToxicityModel:
    """What scoring needs; its size is bounded by the words of about MAX_EXAMPLES texts."""

    words: dict[str, int]
    weights: np.ndarray
    ids: np.ndarray
    toxic: np.ndarray
    index: BlockMaxIndex
    plain_score: float
    steps: np.ndarray

    def vector(self, text: str) -> Vector:
        found = Counter(WORD.findall(text.lower()))
        terms = _places(self.words, found)
        times = np.fromiter(found.values(), float, len(found))
        return _unit(terms[terms >= 0], times[terms >= 0], self.weights)

    def votes(self, vectors: list[Vector], without: int = -1) -> Iterator[tuple[float | None, np.ndarray]]:
        """For each vector, its neighbours' share of toxic votes, and the neighbours.

        There are none without a known word. ``without`` is the place of the first vector in the
        index, if they are taken from it; none is then its own neighbour.
        """
        for start in range(0, len(vectors), _AT_ONCE):
            some = vectors[start : start + _AT_ONCE]
            for k, (vector, common) in enumerate(zip(some, self.index.common_scores(some)), start):
                own = without + k if without >= 0 else -1
                places, cosines = self.index.nearest(vector, NEIGHBOURS, own, common)
                say = 1 / (1.05 - np.minimum(cosines, 1))
                yield (float((say * self.toxic[places]).sum() / say.sum()) if len(places) else None), places

    def scores(self, texts: list[str]) -> Iterator[tuple[float, np.ndarray]]:
        """The score of each text, and the doc_ids of the examples behind it."""
        for vote, places in self.votes([self.vector(text) for text in texts]):
            step = self.plain_score if vote is None else self.steps[min(int(vote * _STEPS), _STEPS - 1)]
            yield float(step), self.ids[places]


def _places(words: dict[str, int], found: Collection[str]) -> np.ndarray:
    """The place of each word, -1 for an unknown one."""
    return np.fromiter(map(words.get, found, repeat(-1)), np.int64, len(found))


def _unit(terms: np.ndarray, times: np.ndarray, weights: np.ndarray) -> Vector:
    """The TF-IDF vector of a text, of length 1."""
    order = np.argsort(terms)
    terms = terms[order]
    values = (1 + np.log(times[order])) * weights[terms]
    return terms, values / np.sqrt((values**2).sum()) if len(terms) else values


def _chosen(n_labels: int, at_most: int) -> Column:
    """About ``at_most`` of the labels, the same for the same doc_ids, without sorting them."""
    return F.pmod(F.xxhash64("doc_id"), F.lit(max(n_labels, 1))) < at_most


def _word_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [Counter(WORD.findall((t.as_py() or "").lower())) for t in batch["text"]]
        yield pa.RecordBatch.from_arrays(
            [
                batch["doc_id"],
                batch["toxic"],
                pa.array([list(f) for f in found], pa.list_(pa.string())),
                pa.array([list(f.values()) for f in found], pa.list_(pa.int64())),
            ],
            ["doc_id", "toxic", "words", "times"],
        )


def _word_weights(docs: DataFrame, words: dict[str, int]) -> np.ndarray:
    """IDF over all ``docs``, times how much more often than by chance toxic texts have a word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Texts, labelled ones and toxic ones; the last column is for all texts.
        n = np.zeros((3, len(words) + 1), np.int64)
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"].to_pylist()):
                at = _places(words, set(WORD.findall((text.as_py() or "").lower())))
                at = np.append(at[at >= 0], len(words))
                n[0, at] += 1
                if toxic is not None:
                    n[1, at] += 1
                    n[2, at] += toxic
        at = np.flatnonzero(n[0])
        yield pa.RecordBatch.from_arrays([pa.array(at), *map(pa.array, n[:, at])], ["place", "n", "known", "toxic"])

    counted = (
        docs.select("text", "toxic")
        .mapInArrow(count, "place long, n long, known long, toxic long")
        .groupBy("place")
        .agg(*(F.sum(c).alias(c) for c in ("n", "known", "toxic")))
        .toArrow()
    )
    n, known, toxic = np.zeros((3, len(words) + 1))
    for column, name in ((n, "n"), (known, "known"), (toxic, "toxic")):
        column[counted["place"].to_numpy()] = counted[name].to_numpy()
    share, all_known = toxic[-1] / max(known[-1], 1), max(known[-1], 1)
    spread = np.sqrt(known * share * (1 - share) * (1 - known / all_known))
    beyond = np.divide(toxic - known * share, spread, out=np.zeros_like(spread), where=spread > 0)
    return (np.log(1 + n[-1] / np.maximum(n, 1)) * (1 + np.maximum(beyond, 0)))[:-1]


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model from documents (doc_id, text) and labels (doc_id, toxic: 0 or 1).

    About MAX_LABELS of the labels weigh the words, and MAX_EXAMPLES of these are the examples,
    chosen by a hash of their doc_ids; only the chosen ids are sent to the documents, and no text
    is shuffled. Rows without an id or a label are left out. Without any toxic example every score
    is 0 or close to it.
    """
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).filter(
        "doc_id is not null and toxic is not null"
    )
    n_labels = known.count()
    marked = docs.select("doc_id", "text").join(
        F.broadcast(known.filter(_chosen(n_labels, MAX_LABELS))), "doc_id", "left"
    )
    schema = "doc_id long, toxic int, words array<string>, times array<long>"
    examples = (
        marked.filter(F.col("toxic").isNotNull() & _chosen(n_labels, MAX_EXAMPLES))
        .mapInArrow(_word_lists, schema).toArrow().combine_chunks().sort_by("doc_id")
    )
    ids, toxic = examples["doc_id"].to_numpy(), examples["toxic"].to_numpy().astype(float)
    sizes = pa.compute.list_value_length(examples["words"]).to_numpy()
    coded = pa.compute.list_flatten(examples["words"]).combine_chunks().dictionary_encode()
    words = {w: k for k, w in enumerate(coded.dictionary.to_pylist())}
    weights = _word_weights(marked, words)
    cuts = np.cumsum(sizes)[:-1]
    terms = np.split(coded.indices.to_numpy().astype(np.int64), cuts)
    times = np.split(pa.compute.list_flatten(examples["times"]).to_numpy().astype(float), cuts)
    vectors = [_unit(t, n, weights) for t, n, size in zip(terms, times, sizes) if size]
    worded = sizes > 0
    model = ToxicityModel(
        words, weights, ids[worded], toxic[worded], BlockMaxIndex(vectors),
        float(toxic[~worded].sum() / ((~worded).sum() + 2)),
        np.zeros(_STEPS),
    )
    votes = zip(model.votes(vectors, without=0), model.toxic)
    model.steps = _calibrated([(vote, label) for (vote, _), label in votes if vote is not None])
    return model


def _calibrated(votes: list[tuple[float, int]]) -> np.ndarray:
    """The share of toxic texts for each tenth of the vote, never falling as the vote rises."""
    n, toxic = np.ones(_STEPS), (np.arange(_STEPS) + 0.5) / _STEPS  # one vote that tells the truth
    for vote, label in votes:
        step = min(int(vote * _STEPS), _STEPS - 1)
        n[step] += 1
        toxic[step] += label
    pools: list[list[float]] = []
    for t, c in zip(toxic, n):
        pools.append([t, c, 1])
        while len(pools) > 1 and pools[-2][0] / pools[-2][1] > pools[-1][0] / pools[-1][1]:
            last = pools.pop()
            pools[-1] = [x + y for x, y in zip(pools[-1], last)]
    return np.concatenate([np.full(int(size), t / c) for t, c, size in pools])


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score`` and ``neighbours``.

    ``score`` is the probability from 0 to 1 that the text is toxic, ``neighbours`` the doc_ids
    of the examples behind it, the nearest first. Texts without a word of any example, also empty
    and null ones, get the share of toxic examples without words. Existing columns with these
    names are replaced.
    """
    columns = [c for c in docs.columns if c not in ("score", "neighbours")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            made = list(model.scores([text.as_py() or "" for text in batch["text"]]))
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch[c] for c in columns),
                    pa.array([s for s, _ in made], pa.float64()),
                    pa.array([ids for _, ids in made], pa.list_(pa.int64())),
                ],
                [*columns, "score", "neighbours"],
            )

    schema = docs.select(
        *columns, F.lit(0.0).alias("score"), F.lit(None).cast("array<long>").alias("neighbours")
    ).schema
    return docs.select(*columns).mapInArrow(run, schema)

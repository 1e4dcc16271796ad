"""Joins documents whose sets of word runs are similar, and groups them into classes.

Documents with equal sets are one text with copies. The texts meet in buckets of equal MinHash
bands. Within a bucket, the MinHash values of two texts are compared a few at a time, and a
pair is dropped as soon as the probability that its Jaccard similarity reaches the threshold,
given the matches so far, falls below a tolerance. The exact similarity decides about the rest.
A bucket of many texts is cut into blocks, each pair of blocks being a group of its own. Pairs
never leave their task: it returns, for each text, a count of links and the text it hangs
together with, so the output grows with the texts and not with the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.components import components
from kestrel.llm.groups import whole_groups
from kestrel.llm.words import shingles
from kestrel.session import stored

#: Bands of MinHash values: at a similarity of 0.8, 7 pairs in 100,000 share no band.
BANDS, BAND_VALUES = 24, 5
#: MinHash values that are compared before each decision about a pair.
STEP = 20
#: A pair is dropped once the probability that it reaches the threshold is below this.
TOLERANCE = 1e-4
#: Texts, and word runs of texts, in a block.
BLOCK_TEXTS, BLOCK_SHINGLES = 512, 1 << 19

_random = np.random.default_rng(20240229)
_FACTORS = _random.integers(0, 1 << 32, BANDS * BAND_VALUES, np.uint32) | np.uint32(1)
_SHIFTS = _random.integers(0, 1 << 32, BANDS * BAND_VALUES, np.uint32)


def min_hashes(items: np.ndarray) -> np.ndarray:
    """The MinHash values of a non-empty set of 64-bit hashes."""
    low = (items >> np.uint64(32)).astype(np.uint32)
    best = np.full(len(_FACTORS), 0xFFFFFFFF, np.uint32)
    for start in range(0, len(low), 4096):
        part = low[None, start : start + 4096] * _FACTORS[:, None] + _SHIFTS[:, None]
        np.minimum(best, part.min(axis=1), out=best)
    return best


def band_hashes(values: np.ndarray) -> np.ndarray:
    """One hash for each band of MinHash values."""
    bands = values.reshape(BANDS, BAND_VALUES)
    hashes = [xxhash.xxh3_64_intdigest(b.tobytes(), seed=k) for k, b in enumerate(bands)]
    return np.array(hashes, np.uint64).view(np.int64)


@lru_cache(maxsize=8)
def fewest_matches(threshold: float, tolerance: float = TOLERANCE) -> list[tuple[int, int]]:
    """(values compared, fewest equal ones) with which a pair stays a candidate.

    Every similarity counts as equally likely before the first value is compared.
    """
    grid = (np.arange(4000) + 0.5) / 4000
    out = []
    for n in range(STEP, len(_FACTORS) + 1, STEP):
        for matches in range(n + 1):
            log = matches * np.log(grid) + (n - matches) * np.log1p(-grid)
            posterior = np.exp(log - log.max())
            if posterior[grid >= threshold].sum() >= tolerance * posterior.sum():
                break
        out.append((n, matches))
    return out


def _sets(docs: DataFrame, words: int) -> DataFrame:
    """Every document with a digest of its set of word runs, the set's size and its bands."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, sizes, bands = [], [], []
            for text in batch["text"]:
                items = shingles(text.as_py() or "", words)
                digests.append(xxhash.xxh3_128_digest(items.tobytes()))
                sizes.append(len(items))
                bands.append(band_hashes(min_hashes(items)) if len(items) else [])
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    batch["version"],
                    pa.array(digests, pa.binary()),
                    pa.array(sizes, pa.int64()),
                    pa.array(bands, pa.list_(pa.int64())),
                ],
                ["doc_id", "version", "digest", "size", "bands"],
            )

    schema = "doc_id long, version long, digest binary, size long, bands array<long>"
    return docs.withColumn("version", F.xxhash64("text")).mapInArrow(run, schema)


def _blocks(texts: DataFrame) -> DataFrame:
    """For each text, the blocks of buckets in which it meets others.

    Buckets of different bands that hold the same texts count once, by the first such band.
    """
    in_buckets = texts.select(
        "doc_id", "version", "copies", "size", F.posexplode("bands").alias("band", "bucket")
    )
    shared = (
        in_buckets.groupBy("bucket")
        .agg(
            F.count("*").alias("n"),
            F.min("doc_id").alias("least"),
            F.max("doc_id").alias("greatest"),
            F.bit_xor(F.xxhash64("doc_id")).alias("members"),
            F.sum("size").alias("total"),
            F.min("band").alias("band"),
        )
        .filter("n > 1")
        .groupBy("n", "least", "greatest", "members")
        .agg(F.min(F.struct("band", "bucket", "total")).alias("first"))
        .select(
            "first.band",
            "first.bucket",
            F.greatest(
                F.ceil(F.col("n") / BLOCK_TEXTS), F.ceil(F.col("first.total") / BLOCK_SHINGLES)
            )
            .cast("int")
            .alias("n_blocks"),
        )
    )
    block = F.pmod(F.xxhash64("doc_id"), F.col("n_blocks")).cast("int")
    return (
        in_buckets.drop("band", "size")
        .join(shared, "bucket")
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
        .select(
            "doc_id",
            "version",
            "copies",
            "band",
            "bucket",
            "block",
            F.least("block", "other").alias("low"),
            F.greatest("block", "other").alias("high"),
        )
    )


def _verify(words: int, threshold: float):
    """Compares the texts of each pair of blocks; see ``linked_texts``."""

    def links_of(group: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        # Repeated rows of the table are one text.
        rows = np.stack([group["doc_id"].to_numpy(), group["version"].to_numpy()])
        group = group.take(np.sort(np.unique(rows, axis=1, return_index=True)[1]))
        ids = group["doc_id"].to_numpy()
        copies = group["copies"].to_numpy()
        block = group["block"].to_numpy()
        band = group["band"][0].as_py()
        within = group["low"][0] == group["high"][0]
        sets = [shingles(text.as_py() or "", words) for text in group["text"]]
        values = np.stack([min_hashes(s) for s in sets])
        bands = np.stack([band_hashes(v) for v in values])[:, :band]
        sizes = np.array([len(s) for s in sets])
        starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
        places = np.unique(np.concatenate(sets), return_inverse=True)[1]
        marked = np.zeros(places.max() + 1, bool)
        n_links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for k in range(len(ids)):
            others = np.arange(k + 1, len(ids))
            if not within:
                others = others[block[others] != block[k]]
            # A pair counts in the first band that it shares.
            others = others[~(bands[others] == bands[k]).any(axis=1)]
            matches = np.zeros(len(others), np.int64)
            for n, fewest in fewest_matches(threshold):
                step = slice(n - STEP, n)
                matches += (values[others, step] == values[k, step]).sum(axis=1)
                others, matches = others[matches >= fewest], matches[matches >= fewest]
            if not len(others):
                continue
            own = places[starts[k] : starts[k] + sizes[k]]
            marked[own] = True
            common = np.add.reduceat(marked[places], starts, dtype=np.int64)[others]
            marked[own] = False
            near = others[common >= threshold * (sizes[others] + sizes[k] - common) - 1e-9]
            n_links[k] += copies[near].sum()
            n_links[near] += copies[k]
            joined = np.unique(root[np.append(near, k)])
            if len(joined) > 1:
                root[np.isin(root, joined)] = joined[0]
        linked = n_links > 0
        return ids[linked], ids[root][linked], n_links[linked]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, ["bucket", "low", "high"]):
            if group.num_rows > 1:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in links_of(group)], ["a", "b", "n_links"]
                )

    return run


def similar_documents(docs: DataFrame, words: int = 5, threshold: float = 0.8) -> DataFrame:
    """For every document its class and its number of links: doc_id, class_id, n_links.

    Two documents are linked if the sets of runs of ``words`` words in their whole texts have a
    Jaccard similarity of at least ``threshold``. A class is a connected component of links,
    named by its smallest doc_id. A text with fewer words is one run of all its words. Texts
    without words, null ones included, are copies of each other. Each row counts as a document,
    also where it repeats a doc_id; rows without a doc_id take no part and give no row.
    """
    docs = docs.select("doc_id", "text").filter("doc_id is not null")
    sets = stored(_sets(docs, words), "jaccard_join")
    texts = stored(
        sets.groupBy("digest")
        .agg(
            F.min(F.struct("doc_id", "version")).alias("of"),
            F.count("*").alias("copies"),
            F.max("size").alias("size"),
            F.first("bands").alias("bands"),
        )
        .select("digest", "of.*", "copies", "size", "bands"),
        "jaccard_join",
    )
    keys = ["bucket", "low", "high"]
    links = stored(
        _blocks(texts)
        .join(docs.withColumn("version", F.xxhash64("text")), ["doc_id", "version"])
        .repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(_verify(words, threshold), "a long, b long, n_links long"),
        "jaccard_join",
    )
    classes = components(links)
    counts = links.groupBy("a").agg(F.sum("n_links").alias("others"))
    found = (
        texts.join(counts, F.col("doc_id") == F.col("a"), "left")
        .join(classes, F.col("doc_id") == F.col("node"), "left")
        .select(
            "digest",
            F.coalesce("component", "doc_id").alias("class_id"),
            (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
        )
    )
    return sets.select("doc_id", "digest").join(found, "digest").select("doc_id", "class_id", "n_links")

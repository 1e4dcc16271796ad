"""Removes lines that many documents share.

Every long line becomes a hash with the document and position it stands at. The hashes are
dealt out by range and sorted by document and position, so one pass over each partition sees
the documents of a line one after another: the first one keeps its lines and all others lose
theirs. A line so frequent that its rows fill several partitions is settled afterwards from one
total per partition. Only positions travel, never text: the outcome is one compressed bitmap
for each document that loses lines.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.batches import few_rows
from kestrel.session import stored

#: The white space that does not count at either end of a line.
BLANKS = " \t\n\v\f\r"

_LINE_ROWS = "hi long, lo long, doc_id long, version long, line int"
_DROPS = "doc_id long, version long, line int, hi long, lo long, opens boolean"


def _line_rows(docs: DataFrame, min_chars: int) -> DataFrame:
    """One row for each line of at least ``min_chars``: its hash, its document, its position."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            digests, rows, lines = [], [], []
            for row, text in enumerate(batch["text"]):
                for k, line in enumerate((text.as_py() or "").split("\n")):
                    line = line.strip(BLANKS)
                    if len(line) >= min_chars:
                        digests.append(xxhash.xxh3_128_digest(line.encode("utf-8").lower()))
                        rows.append(row)
                        lines.append(k)
            hashes = np.frombuffer(b"".join(digests), ">i8").astype(np.int64).reshape(-1, 2)
            at = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(hashes[:, 0]),
                    pa.array(hashes[:, 1]),
                    batch["doc_id"].take(at),
                    batch["version"].take(at),
                    pa.array(lines, pa.int32()),
                ],
                ["hi", "lo", "doc_id", "version", "line"],
            )

    return docs.mapInArrow(run, _LINE_ROWS)


def _changes(*columns: np.ndarray) -> np.ndarray:
    """True where a row differs from the one before it in any column, and at the first row."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return new


def _decide(min_docs: int):
    """Reads sorted rows and gives the lines to drop.

    Rows of a partition's first and last line text may go on in its neighbours. They are all
    given, with their hash and a mark at the first row of each document.
    """

    def settled(rows: np.ndarray) -> np.ndarray:
        """Of rows sorted by line text, those to drop."""
        new_line = _changes(rows[0], rows[1])
        new_doc = _changes(rows[0], rows[1], rows[2])
        line_of = np.cumsum(new_line) - 1
        n_docs = np.bincount(line_of, weights=new_doc)
        first_doc = rows[2][new_line]
        return (n_docs[line_of] >= min_docs) & (rows[2] != first_doc[line_of])

    def batch_of(rows: np.ndarray, is_open: bool) -> pa.RecordBatch:
        n = rows.shape[1]
        hashes = [pa.array(h) if is_open else pa.nulls(n, pa.int64()) for h in rows[:2]]
        opens = pa.array(_changes(rows[2])) if is_open else pa.nulls(n, pa.bool_())
        return pa.RecordBatch.from_arrays(
            [pa.array(rows[2]), pa.array(rows[3]), pa.array(rows[4].astype(np.int32)), *hashes, opens],
            ["doc_id", "version", "line", "hi", "lo", "opens"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, is_first = np.empty((5, 0), np.int64), True
        for batch in batches:
            read = np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns])
            rows = np.concatenate([held, read], axis=1)
            starts = np.flatnonzero(_changes(rows[0], rows[1])) if rows.shape[1] else [0]
            whole, held = rows[:, : starts[-1]], rows[:, starts[-1] :]
            if is_first and len(starts) > 1:
                yield batch_of(whole[:, : starts[1]], True)
                whole, is_first = whole[:, starts[1] :], False
            if whole.shape[1]:
                yield batch_of(whole[:, settled(whole)], False)
        if held.shape[1]:
            yield batch_of(held, True)

    return run


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        maps = []
        for lines in batch["lines"]:
            dropped = np.array(lines.as_py())
            keep = np.ones((dropped.max() // 8 + 1) * 8, bool)
            keep[dropped] = False
            maps.append(zlib.compress(np.packbits(keep).tobytes()))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["version"], pa.array(maps, pa.binary())],
            ["doc_id", "version", "keep"],
        )


def _with_version(docs: DataFrame) -> DataFrame:
    """Rows of one doc_id can differ in text; ``version`` tells them apart."""
    return docs.withColumn("version", F.xxhash64("text"))


def keep_bitmaps(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """Which lines stay, for each document that loses some: doc_id, version, keep.

    Lines are equal if they are so without white space at their ends and without the case of
    A to Z. A line of at least ``min_chars`` code points in at least ``min_docs`` documents stays
    only in the largest doc_id that holds it. ``keep`` is a zlib-compressed bitmap with a 1 for
    each line that stays; lines beyond its end stay too. ``version`` is the hash of the text.
    Documents without a doc_id neither count nor lose lines.
    """
    rows = _line_rows(
        _with_version(docs.select("doc_id", "text").filter("doc_id is not null")), min_chars
    )
    in_order = rows.repartitionByRange("hi", "lo", F.desc("doc_id")).sortWithinPartitions(
        "hi", "lo", F.desc("doc_id"), "line"
    )
    drops = stored(in_order.mapInArrow(_decide(min_docs), _DROPS), "line_dedup")
    undecided = drops.filter("hi is not null")
    totals = (
        undecided.groupBy("hi", "lo")
        .agg(F.sum(F.col("opens").cast("int")).alias("n_docs"), F.max("doc_id").alias("keeper"))
        .filter(F.col("n_docs") >= min_docs)
    )
    # At most two line texts for each partition are undecided, so the totals are few.
    late = undecided.join(F.broadcast(totals), ["hi", "lo"]).filter("doc_id < keeper")
    place = ["doc_id", "version", "line"]
    return (
        drops.filter("hi is null")
        .select(place)
        .union(late.select(place))
        .groupBy("doc_id", "version")
        .agg(F.collect_set("line").alias("lines"))
        .mapInArrow(_bitmaps, "doc_id long, version long, keep binary")
    )


def drop_repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """``docs`` without the lines that ``keep_bitmaps`` drops, with ``n_lines`` and ``n_dropped``.

    The other lines stay in order, joined by line feeds. A null text counts as one empty line
    and becomes an empty text. ``n_lines`` counts the lines before any were dropped. Existing
    columns with the two new names are replaced; all others are kept.
    """
    docs = docs.drop("n_lines", "n_dropped")
    names = [*docs.columns, "n_lines", "n_dropped"]
    schema = docs.withColumns({"n_lines": F.lit(0).cast("long"), "n_dropped": F.lit(0).cast("long")}).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            texts, n_lines, n_dropped = [], [], []
            for text, keep in zip(batch["text"], batch["_keep"]):
                lines = (text.as_py() or "").split("\n")
                kept = lines
                if keep.is_valid:
                    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep.as_py()), np.uint8))
                    kept = [x for x, stays in zip(lines, bits) if stays] + lines[len(bits) :]
                texts.append("\n".join(kept))
                n_lines.append(len(lines))
                n_dropped.append(len(lines) - len(kept))
            made = {
                "text": pa.array(texts, pa.string()),
                "n_lines": pa.array(n_lines, pa.int64()),
                "n_dropped": pa.array(n_dropped, pa.int64()),
            }
            yield pa.RecordBatch.from_arrays([made[c] if c in made else batch[c] for c in names], names)

    keep = keep_bitmaps(docs, min_chars, min_docs).select(
        F.col("doc_id").alias("_doc_id"), F.col("version").alias("_version"), F.col("keep").alias("_keep")
    )
    matched = docs.join(
        keep,
        (docs["doc_id"] == keep["_doc_id"]) & (F.xxhash64(docs["text"]) == keep["_version"]),
        "left",
    )
    return matched.drop("_doc_id", "_version").mapInArrow(run, schema)

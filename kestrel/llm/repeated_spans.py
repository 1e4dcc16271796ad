"""Removes passages that stand earlier already, in another document or in the same one.

The shortest run of consecutive sentences with enough words is hashed from every sentence on, and
also back from every sentence, so that the runs within a copied passage cover it to its end. A run
that stands in several places stays in the first, that of the smallest doc_id and start, and all
sentences that it covers elsewhere go. Where a later place overlaps the first one, the sentences
of the first place stay.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.words import WORD
from kestrel.session import stored

#: The white space behind a sentence: behind its closing mark, or a line feed.
SENTENCE_GAP = re.compile(r"(?<=[.!?])\s+|\n\s*")

#: Words that a run has at least, be it of one sentence or several.
LEAST_WORDS = 25


def sentence_starts(text: str) -> list[int]:
    """Where the sentences of a text start, and its end."""
    starts = [0, *(m.end() for m in SENTENCE_GAP.finditer(text))]
    return starts if starts[-1] == len(text) else [*starts, len(text)]


def runs(text: str) -> Iterator[tuple[bytes, int, int]]:
    """(hash, start, end) of the shortest runs that start or end at each sentence; words alone count."""
    starts = sentence_starts(text)
    lowered = [WORD.findall(text[a:b].lower()) for a, b in zip(starts, starts[1:])]
    sentences = [(a, b, w) for a, b, w in zip(starts, starts[1:], lowered) if w]
    hashes = b"".join(xxhash.xxh3_64_digest(" ".join(w).encode("utf-8")) for _, _, w in sentences)
    upto = np.cumsum([0, *(len(w) for _, _, w in sentences)])
    n = len(sentences)
    ends = np.searchsorted(upto, upto[:-1] + LEAST_WORDS)
    firsts = np.searchsorted(upto, upto[1:] - LEAST_WORDS, side="right") - 1
    found = {(k, end) for k, end in enumerate(ends.tolist()) if end <= n}
    found |= {(k, end) for end, k in enumerate(firsts.tolist(), 1) if k >= 0}
    for k, end in sorted(found):
        yield xxhash.xxh3_128_digest(hashes[8 * k : 8 * end]), sentences[k][0], sentences[end - 1][1]


def _run_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests, rows, starts, ends = [], [], [], []
        for row, text in enumerate(batch["text"]):
            for digest, start, end in runs(text.as_py() or ""):
                digests.append(digest)
                rows.append(row)
                starts.append(start)
                ends.append(end)
        hashes = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(hashes[:, 0]),
                pa.array(hashes[:, 1]),
                batch["doc_id"].take(pa.array(rows, pa.int64())),
                pa.array(starts, pa.int32()),
                pa.array(ends, pa.int32()),
            ],
            ["hi", "lo", "doc_id", "start", "end"],
        )


def repeated_spans(docs: DataFrame) -> DataFrame:
    """What goes from each document: doc_id, spans (start, end) and first_ids.

    Spans count code points, are sorted and don't overlap. ``first_ids`` lists the documents in
    which the passages stay, maybe the document itself. Documents that lose nothing have no row.
    Null and empty texts have no runs; rows without a doc_id take no part, and rows that repeat
    one count as copies.
    """
    found = stored(
        docs.select("doc_id", "text")
        .filter("doc_id is not null")
        .mapInArrow(_run_rows, "hi long, lo long, doc_id long, start int, end int"),
        "repeated_spans",
    )
    place = F.struct("doc_id", "start", "end")
    repeated = stored(
        found.groupBy("hi", "lo")
        .agg(F.min(place).alias("first"), F.max(place).alias("last"))
        .filter("first < last")
        .select("hi", "lo", "first"),
        "repeated_spans",
    )

    def merge(merged, span):
        last = F.element_at(merged, -1)
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        return F.when(
            (F.size(merged) > 0) & (F.get(merged, F.size(merged) - 1)["end"] >= span["start"]),
            F.concat(F.slice(merged, 1, F.size(merged) - 1), F.array(joined)),
        ).otherwise(F.concat(merged, F.array(span)))

    # Copies of a run have equally many sentences, so a later place ends behind the first one.
    start = F.when(
        F.col("doc_id") == F.col("first.doc_id"), F.greatest("start", "first.end")
    ).otherwise(F.col("start"))
    nothing = F.array().cast("array<struct<start:int,end:int>>")
    return (
        found.join(repeated, ["hi", "lo"])
        .filter(place > F.col("first"))
        .select("doc_id", start.alias("start"), "end", F.col("first.doc_id").alias("first_id"))
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"),
            F.sort_array(F.collect_set("first_id")).alias("first_ids"),
        )
        .withColumn("spans", F.aggregate("spans", nothing, merge))
    )


def drop_repeated_spans(docs: DataFrame) -> DataFrame:
    """``docs`` without the passages that ``repeated_spans`` finds; a null text stays null."""
    spans = repeated_spans(docs).select("doc_id", F.col("spans").alias("_spans"))
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, cuts in zip(batch["text"], batch["_spans"]):
                text, at, kept = text.as_py(), 0, []
                for cut in cuts.as_py() or [] if text else []:
                    kept.append(text[at : cut["start"]])
                    at = cut["end"]
                texts.append("".join([*kept, text[at:]]) if kept else text)
            made = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays([made if c == "text" else batch[c] for c in names], names)

    return docs.join(spans, "doc_id", "left").select(*names, "_spans").mapInArrow(run, docs.schema)

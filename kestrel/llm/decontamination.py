"""Finds documents that contain benchmark items, also with other names and numbers in them.

Numbers, the units after them and names become typed placeholders, so a question keeps its
template when its parameters change. Runs of five tokens of every document are matched by hash
with those of the items. Where a document repeats a stretch of an item, each value of the item
must stand for one value of the document and the other way round; stretches that fail this only
look alike and don't count. A document is contaminated by an item if the stretches that remain
cover enough of it.

Items of few tokens give shorter runs, which documents then give as well. A run of few words says
too little about a text once its names and numbers are replaced, so items that have no better runs
are found by their own names and numbers.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.batches import few_rows
from kestrel.llm.words import CACHE_WORDS, window_hashes

TOKEN = re.compile(r"\d+(?:[.,]\d+)*|\w+|[.!?\n]")

#: Measures, currencies and spans of time that count as units after a number.
UNITS = frozenset(
    """mm cm m km in ft yd mi inch inches foot feet yard yards mile miles metre metres meter
    meters kilometre kilometres kilometer kilometers mg g kg t lb lbs oz gram grams kilogram
    kilograms pound pounds ounce ounces ton tons tonne tonnes ml l litre litres liter liters
    gallon gallons s ms min h hr hrs second seconds minute minutes hour hours day days week weeks
    month months year years kmh mph c f k degree degrees w kw v a j kj cal kcal hz khz mhz ghz b
    kb mb gb tb percent cent cents dollar dollars euro euros usd eur gbp""".split()
)

#: Tokens in a run, and how many of them must be words of the template.
RUN, LEAST_WORDS = 5, 3
#: Entries of the table that rules out most runs of a document before the join.
FILTER_SIZE = 1 << 22

_WORD, _CAPITAL, _NUMBER, _UNIT, _STOP = range(5)
_PLACEHOLDERS = np.array([0, 11, 22, 33, 0], np.uint64)
#: Parts the hashes of tokens as they stand from those of templates.
_AS_IT_STANDS = np.uint64(0x5851F42D4C957F2D)


class _Codes(dict):
    """The hash of a token without case, with its kind in the last three bits."""

    def __missing__(self, token: str) -> int:
        if token in ".!?\n":
            kind = _STOP
        elif token[0].isdigit():
            kind = _NUMBER
        elif token.lower() in UNITS:
            kind = _UNIT
        else:
            kind = _CAPITAL if token[0].isupper() and token[1:].islower() else _WORD
        if len(self) >= CACHE_WORDS:
            self.clear()
        value = xxhash.xxh3_64_intdigest(token.lower().encode("utf-8")) & ~7 | kind
        self[token] = value
        return value


_codes = _Codes()


def runs(
    text: str, wanted: np.ndarray | None = None, forms: list[int] | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The runs of template tokens of a text: hashes, positions, slot values and forms.

    A form is the number of tokens in a run, negative if they are hashed as they stand, without
    placeholders. Without ``forms``, runs have ``RUN`` tokens, or all tokens of a shorter text. Those
    with fewer than ``LEAST_WORDS`` words are left out, unless the text is a single run. A text that
    is a single run, or has no run of enough words, also gives all its runs as they stand.

    With ``wanted``, only runs whose place in that table is set. A slot value is the hash of what
    stood at a placeholder, and 0 elsewhere. A capitalised word is a name unless a sentence
    starts with it or all its letters are capitals; of neighbouring names the last one counts.
    """
    tokens = TOKEN.findall(text)
    codes = np.fromiter(map(_codes.__getitem__, tokens), np.uint64, len(tokens))
    kinds = (codes & np.uint64(7)).astype(np.int8)
    before = np.concatenate(([_STOP], kinds[:-1])).astype(np.int8)
    is_word = (kinds == _WORD) | (kinds == _CAPITAL) & (before == _STOP)
    is_word |= (kinds == _UNIT) & (before != _NUMBER)
    is_name = (kinds == _CAPITAL) & ~is_word
    kept = kinds != _STOP
    kept[:-1] &= ~(is_name[1:] & is_name[:-1])
    kinds, is_word, values = kinds[kept], is_word[kept], codes[kept] & ~np.uint64(7)
    template = np.where(is_word, values, _PLACEHOLDERS[kinds])
    slot_values = np.where(is_word, 0, values.view(np.int64))
    words_before = np.concatenate(([0], np.cumsum(is_word)))
    size = min(RUN, len(kinds))
    found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty((0, RUN), np.int64), np.empty(0, np.int32))]
    for form in ((size, -size) if size else ()) if forms is None else forms:
        size = abs(form)
        if size > len(kinds):
            continue
        hashes = window_hashes(template if form > 0 else values ^ _AS_IT_STANDS, size).view(np.int64)
        enough = words_before[size:] - words_before[:-size] >= LEAST_WORDS
        if form > 0:
            chosen = enough | (len(hashes) == 1)
        else:
            chosen = np.full(len(hashes), forms is not None or len(hashes) == 1 or not enough.any())
        if wanted is not None:
            chosen &= wanted[hashes & (FILTER_SIZE - 1)]
        at = np.flatnonzero(chosen)
        slots = np.zeros((len(at), RUN), np.int64)
        if form > 0:
            slots[:, :size] = slot_values[at[:, None] + np.arange(size)]
        found.append((hashes[at], at, slots, np.full(len(at), form, np.int32)))
    return tuple(np.concatenate(c) for c in zip(*found))


def _runs(
    texts: DataFrame, key: str, wanted: np.ndarray | None = None, forms: list[int] | None = None
) -> DataFrame:
    """One row for each run, or each run of ``forms`` whose place in the table ``wanted`` is set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            keys, found = [], []
            for i, text in zip(batch[key].to_pylist(), batch["text"]):
                found.append(runs(text.as_py() or "", wanted, forms))
                keys.append(np.full(len(found[-1][0]), i))
            if sum(map(len, keys)):
                hashes, at, slots, form = (np.concatenate(c) for c in zip(*found))
                lists = pa.ListArray.from_arrays(
                    pa.array(np.arange(len(at) + 1) * RUN, pa.int32()), pa.array(slots.ravel())
                )
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(keys), pa.int64()), *map(pa.array, (hashes, at)), lists, pa.array(form)],
                    [key, "run", "at", "slots", "form"],
                )

    return texts.select(key, "text").filter(F.col(key).isNotNull()).mapInArrow(
        run, f"{key} long, run long, at long, slots array<long>, form int"
    )


def contaminated(docs: DataFrame, items: DataFrame, coverage: float = 0.5) -> DataFrame:
    """Each document that contains an item, with the item: doc_id, item_id, share, is_verbatim.

    ``share`` is the part of the item's runs that the document repeats, at least ``coverage``.
    ``is_verbatim`` tells whether all names, numbers and units there are the item's own. Rows
    without an id take no part, nor do null and empty texts. Rows that repeat an id count as
    parts of one text.
    """
    of_items = _runs(items, "item_id").select(
        "item_id", "run", F.col("at").alias("item_at"), F.col("slots").alias("item_slots"), "form"
    )
    # The places of all runs in the table: FILTER_SIZE for each form at most, however many items.
    places = of_items.select(F.expr(f"int(run & {FILTER_SIZE - 1})").alias("place"), "form").distinct().toArrow()
    wanted = np.zeros(FILTER_SIZE, bool)
    wanted[places["place"].to_numpy()] = True
    forms = places["form"].unique().to_pylist()
    sizes = of_items.groupBy("item_id").agg(F.countDistinct("item_at").alias("n_runs"))
    pairs = F.filter(F.arrays_zip("item_slots", "slots"), lambda p: p["item_slots"] != 0)
    stretches = (
        _runs(docs, "doc_id", wanted, forms)
        .drop("form")
        .join(of_items.drop("form"), "run")
        .groupBy("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("offset"))
        .agg(
            F.collect_set("item_at").alias("covered"),
            F.array_distinct(F.flatten(F.collect_set(pairs))).alias("pairs"),
        )
    )
    n_pairs = F.size("pairs")
    consistent = (n_pairs == F.size(F.array_distinct("pairs.item_slots"))) & (
        n_pairs == F.size(F.array_distinct("pairs.slots"))
    )
    return (
        stretches.filter(consistent)
        .groupBy("doc_id", "item_id")
        .agg(
            F.size(F.array_distinct(F.flatten(F.collect_set("covered")))).alias("n"),
            F.every(F.forall("pairs", lambda p: p["item_slots"] == p["slots"])).alias("is_verbatim"),
        )
        .join(sizes, "item_id")
        .select("doc_id", "item_id", (F.col("n") / F.col("n_runs")).alias("share"), "is_verbatim")
        .filter(F.col("share") >= coverage)
    )

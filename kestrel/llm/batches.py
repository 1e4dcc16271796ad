"""Passes a table's rows to Python a few at a time."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

#: Texts for which a Python worker holds intermediate results and output at a time.
ROWS_AT_ONCE = 256


def few_rows(batches: Iterator[pa.RecordBatch], rows: int = ROWS_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, which share the memory of the given ones.

    Spark hands over thousands of texts in a batch. What is made of them is often larger than the
    texts, and every task of an executor makes it at the same time.
    """
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)

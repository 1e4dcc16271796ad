"""Reads the groups of a sorted partition one by one."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The rows of each combination of ``keys``, from batches that are sorted by them.

    Only the rows of one batch and of one unfinished group are held at a time.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch[k].to_numpy(zero_copy_only=False) for k in keys]
        new = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
        cuts = [0, *(np.flatnonzero(new) + 1), batch.num_rows]
        if held and any(held[-1][k][-1] != batch[k][0] for k in keys):
            yield pa.Table.from_batches(held)
            held = []
        for start, end in zip(cuts, cuts[1:]):
            held.append(batch.slice(start, end - start))
            if end < batch.num_rows:
                yield pa.Table.from_batches(held)
                held = []
    if held:
        yield pa.Table.from_batches(held)

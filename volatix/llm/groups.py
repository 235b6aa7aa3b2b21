"""Reading sorted rows in Arrow batches without splitting the groups among them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterable[pa.RecordBatch], column: str, rows: int = 1 << 16) -> Iterator[pa.Table]:
    """Tables of about ``rows`` rows that each hold whole groups.

    Rows with the same number in ``column`` must be next to each other. A task
    holds no more than ``rows`` rows, one batch and the largest group.
    """
    held, n = [], 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(pa.Table.from_batches([batch]))
        n += batch.num_rows
        if n < rows:
            continue
        table = pa.concat_tables(held).combine_chunks()
        keys = table[column].to_numpy()
        changes = np.flatnonzero(keys[1:] != keys[:-1])
        cut = int(changes[-1]) + 1 if len(changes) else 0
        if cut:
            yield table[:cut]
        held, n = [table[cut:]], n - cut
    if n:
        yield pa.concat_tables(held).combine_chunks()

"""Groups of rows within sorted Arrow batches.

For many small groups this takes far less time than one Python call a group.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def group_bounds(rows: pa.Table | pa.RecordBatch, n_keys: int) -> list[tuple[int, int]]:
    """(start, end) of each run of rows that agree in the first ``n_keys`` columns."""
    if not len(rows):
        return []
    new = np.zeros(len(rows), bool)
    new[0] = True
    for k in range(n_keys):
        values = rows.column(k).to_numpy(zero_copy_only=False) if isinstance(rows, pa.RecordBatch) else rows.column(k).to_numpy()
        new[1:] |= values[1:] != values[:-1]
    starts = np.flatnonzero(new)
    return list(zip(starts.tolist(), np.r_[starts[1:], len(rows)].tolist(), strict=True))


def whole_groups(batches: Iterator[pa.RecordBatch], n_keys: int) -> Iterator[pa.Table]:
    """Tables that hold only whole groups; a group cut by a batch's end waits for its rest.

    Rows must come sorted by the first ``n_keys`` columns, without nulls there.
    """
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        last_start = group_bounds(batch, n_keys)[-1][0]
        same = waiting and all(waiting[-1].column(k)[-1] == batch.column(k)[0] for k in range(n_keys))
        if last_start == 0 and (same or not waiting):
            waiting.append(batch)
            continue
        head = [*waiting, batch.slice(0, last_start)] if last_start else waiting
        yield pa.Table.from_batches(head)
        waiting = [batch.slice(last_start)]
    if waiting:
        yield pa.Table.from_batches(waiting)

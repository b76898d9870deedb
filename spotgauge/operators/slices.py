"""Task-side view of a `Series`: Arrow columns holding complete, sorted slices stored contiguously."""

from collections.abc import Iterator, Sequence
from typing import Self

import numpy as np
import pyarrow as pa


def _find_group_starts(rows: pa.Table, keys: Sequence[str]) -> np.ndarray:
    """Return the indices of rows whose keys differ from the previous row's."""
    codes = (
        rows[key].combine_chunks().dictionary_encode("encode").indices.to_numpy()
        for key in keys
    )
    return np.flatnonzero(np.any(list(map(np.diff, codes)), axis=0)) + 1


class Slices:
    """Sorted `rows`, with the number of rows `before` and `after` each row within its slice."""

    def __init__(self, rows: pa.Table, keys: Sequence[str]):
        bounds = np.concatenate([[0], _find_group_starts(rows, keys), [len(rows)]])
        self.rows = rows
        self.places = np.arange(len(rows))
        self.before = self.places - bounds[:-1].repeat(np.diff(bounds))
        self.after = bounds[1:].repeat(np.diff(bounds)) - self.places - 1

    @classmethod
    def gather(
        cls, batches: Iterator[pa.RecordBatch], keys: Sequence[str]
    ) -> Iterator[Self]:
        """Regroup sorted batches on slice boundaries. At most one slice and one batch are buffered at a time."""
        buffer = []
        for batch in filter(len, batches):
            previous_row = buffer[-1][-1:] if buffer else batch[:1]
            starts = (
                _find_group_starts(pa.Table.from_batches([previous_row, batch]), keys)
                - 1
            )
            if len(starts):
                yield cls(pa.Table.from_batches([*buffer, batch[: starts[-1]]]), keys)
                buffer, batch = [], batch[starts[-1] :]
            buffer.append(batch)
        if buffer:
            yield cls(pa.Table.from_batches(buffer), keys)

    def __getitem__(self, column: str) -> pa.Array:
        return self.rows[column].combine_chunks()

    def lag(self, values: pa.Array, offset: int | np.ndarray = 1) -> pa.Array:
        """Return the value `offset` rows earlier (later if negative), or null if that row is outside the slice."""
        return values.take(
            pa.array(
                self.places - offset,
                mask=(self.before < offset) | (self.after < -offset),
            )
        )

    def next_known(self, values: pa.Array) -> pa.Array:
        """Backward-fill nulls with the next non-null value in the same slice."""
        valid_indices = np.where(
            values.is_valid().to_numpy(zero_copy_only=False), self.places, len(values)
        )
        return self.lag(
            values, self.places - np.minimum.accumulate(valid_indices[::-1])[::-1]
        )

"""Tests that vectorized features produce the same values regardless of batch size."""

import re

import pyarrow as pa
import pytest

from spotgauge.operators.slices import Slices


@pytest.mark.parametrize("batch_rows", [1, 2, 3, 20])
def test_slice_boundaries_are_preserved_for_any_batch_size(batch_rows):
    table = pa.table(
        {
            "key": [None, None, "", "a", "a", "a", "b"],
            "value": [None, 1.0, None, None, 2.0, None, 3.0],
        }
    )
    slice_batches = list(Slices.gather(iter(table.to_batches(batch_rows)), ["key"]))
    lags = [
        value
        for slices in slice_batches
        for value in slices.lag(slices["value"]).to_pylist()
    ]
    backfilled = [
        value
        for slices in slice_batches
        for value in slices.next_known(slices["value"]).to_pylist()
    ]
    assert lags == [None, None, None, None, None, 2.0, None]
    assert backfilled == [1.0, 1.0, None, 2.0, 2.0, None, 3.0]
    assert max(len(slices.rows) for slices in slice_batches) <= 3 + batch_rows

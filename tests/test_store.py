"""Tests for store commits, upserts and date handling."""

import pytest
from spotgauge.sources.store import Store, Table

NUMBERS = Table("numbers", "date date, key string, value int", keys=("date", "key"))


def test_store_loads_latest_version_after_each_commit(spark, tmp_path):
    for batch_id in range(20):
        store = Store(spark, str(tmp_path))
        assert (store.version, store.last_batch) == (batch_id, batch_id - 1)
        store.commit(batch_id)

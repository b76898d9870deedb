"""Tests for context propagation and error handling in concurrent steps."""

import time
from pathlib import Path

import pytest

from spotgauge.concurrency import run_concurrently
from spotgauge.sources.scratch import create_scratch_folder, scratch_scope


def test_steps_inherit_local_properties_and_scratch_scope(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("team", "pricing")
    with scratch_scope():
        team, folder = run_concurrently(
            spark,
            lambda: sc.getLocalProperty("team"),
            lambda: create_scratch_folder(spark, "x"),
        )
        local_folder = Path(folder.removeprefix("file:"))
        assert team == "pricing" and local_folder.exists()
    assert not local_folder.exists()


def test_error_is_raised_only_after_other_steps_complete(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: completed.append(time.sleep(0.2))
        )
    assert completed

"""Tests for the isolated sessions and on-disk checkpoints used by iterative jobs."""

from pathlib import Path
from urllib.parse import urlparse

from spotgauge.session import build_iteration_session, session_options
from spotgauge.settings import SLICE_ROWS
from spotgauge.sources.scratch import IterationCheckpoint, scratch_scope


def get_input_files(df):
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def test_iteration_session_inherits_config_without_modifying_parent(spark):
    with session_options(spark, {SLICE_ROWS.key: 123}):
        original_conf = spark.conf.getAll
        session = build_iteration_session(spark, 3)
        assert spark.conf.getAll == original_conf
    assert (
        SLICE_ROWS.of(session) == 123
        and session.conf.get("spark.sql.shuffle.partitions") == "3"
    )


def test_checkpoint_keeps_only_latest_state_and_is_deleted_on_scope_exit(spark):
    with scratch_scope():
        checkpoint = IterationCheckpoint(spark, spark.range(5))
        previous_files = get_input_files(checkpoint.rows)
        checkpoint.advance(checkpoint.rows.selectExpr("2 * id AS id"))
        latest_files = get_input_files(checkpoint.rows)
        assert sorted(row.id for row in checkpoint.rows.collect()) == [0, 2, 4, 6, 8]
        assert previous_files and not any(file.exists() for file in previous_files)
    assert latest_files and not any(file.exists() for file in latest_files)


def test_reused_plan_reads_latest_checkpoint_state(spark):
    checkpoint = IterationCheckpoint(spark, spark.range(5))
    totals = []
    doubled_df = checkpoint.rows.selectExpr("2 * id AS id")
    total_df = checkpoint.rows.selectExpr("sum(id) AS total")
    for _ in range(3):
        totals.append(total_df.select("*").first().total)
        checkpoint.advance(doubled_df)
    assert totals == [10, 20, 40]

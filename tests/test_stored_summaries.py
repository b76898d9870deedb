"""Tests for data persisted to avoid recomputation: percentile sketches, ordered history and the manifest."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from spotgauge.jobs import delivery, ordered, sketches
from spotgauge.keys import POOL as POOL_KEYS
from spotgauge.operators.baselines import CONTEXT_PERCENTILES
from spotgauge.operators.skew import LookupTable
from spotgauge.plans.ingestion_sql import ORDERED_HISTORY_FEATURES, ORDERED_HISTORY_JOB
from spotgauge.plans.inputs_sql import POOL as POOL_SQL
from spotgauge.plans.inputs_sql import VALID_MESSAGES, VALID_POLLS
from spotgauge.plans.profiles import refresh_pool_percentiles
from spotgauge.session import session_options
from spotgauge.settings import BROADCAST_BYTES
from spotgauge.sources.sinks import OutputFolder, get_current_output
from spotgauge.sources.tables import CALENDAR_LINES, EXPORT_LINES
from tests.compare import run_sql


class SimulatedFailure(Exception):
    pass


def raise_simulated_failure(*_):
    raise SimulatedFailure


def assert_within_rank_error(estimates, values):
    for measure, percentiles in CONTEXT_PERCENTILES.items():
        sorted_values = np.sort(values[measure])
        count = len(values[measure])
        measure_estimates = [estimates[name] for name in percentiles]
        assert measure_estimates == sorted(measure_estimates)
        for estimate, quantile in zip(measure_estimates, percentiles.values()):
            min_rank = math.floor(count * (quantile - 0.005))
            max_rank = math.ceil(count * (quantile + 0.005)) + 1
            assert (
                sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]
            )


def test_refreshed_percentiles_are_within_their_rank_error(spark, data_dir):
    columns = f"{POOL_SQL}, {', '.join(CONTEXT_PERCENTILES)}"
    union_sql = f"SELECT {columns}, 0 AS fed FROM ({VALID_POLLS}) UNION ALL SELECT {columns}, 1 FROM ({VALID_MESSAGES})"
    pools = {
        pool: rows
        for pool, rows in run_sql(union_sql, data_dir)
        .to_pandas()
        .groupby(list(POOL_KEYS))
    }
    estimates_by_pool = {
        row[:3]: row for row in refresh_pool_percentiles(spark, data_dir).collect()
    }
    assert estimates_by_pool.keys() == {
        pool for pool, rows in pools.items() if len(rows) >= 100
    }
    for pool, row in estimates_by_pool.items():
        assert (row.history_rows + row.feed_rows, row.feed_rows) == (
            len(pools[pool]),
            pools[pool].fed.sum(),
        )
        assert_within_rank_error(row, pools[pool])


def test_manifest_matches_table_stats_without_rereading_tables(
    spark, small_dir, tmp_path, monkeypatch
):
    write_table = OutputFolder.table
    monkeypatch.setattr(
        OutputFolder, "table", lambda *args: write_table(*args) and None
    )
    line_dfs = (
        table.load(spark, small_dir) for table in (EXPORT_LINES, CALENDAR_LINES)
    )
    manifest = {
        row.table_name: row
        for row in delivery.load_lines(*line_dfs, str(tmp_path)).collect()
    }
    for name, time_col in (
        ("prices", "ts"),
        ("quarantine", lit(None)),
        ("calendar", "event_date"),
    ):
        stored_df = spark.read.parquet(
            get_current_output(spark, str(tmp_path)).path(name)
        )
        assert (
            manifest[name][2:5]
            == stored_df.agg(F.count("*"), F.min(time_col), F.max(time_col)).first()
        )


@pytest.mark.parametrize(
    "value",
    [
        "array(sequence(1, 200000))",
        "struct(array(repeat('x', 2000000)))",
        "map(1, sequence(1, 200000))",
    ],
)
def test_lookup_with_large_nested_value_is_not_broadcast(spark, value):
    with session_options(spark, {BROADCAST_BYTES.key: 1_000_000}):
        assert not LookupTable.of(
            spark.sql(f"SELECT 1 AS key, {value} AS value"), ["key"]
        ).fits_broadcast

"""Tests for offers, switching plans and costs on synthetic markets, and plan constraints on the sample tables."""

import random

import pandas as pd
import pyarrow as pa
import pytest

from spotgauge.keys import MARKET
from spotgauge.plans.capacity_events import pool_switching_plan, switching_plan_costs
from spotgauge.plans.capacity_events_sql import HOURLY_ZONE_OFFERS
from tests.compare import assert_same_rows, run_sql

# Hourly spot prices per market and zone, with an on-demand price of 1. A price of 0.7 or higher is a capacity event.
MARKETS = {
    "small_saving": {"a": [0.30] * 60, "b": [0.31] * 10 + [0.28] * 50},
    "large_saving": {"a": [0.30] * 60, "b": [0.31] * 10 + [0.27] * 50},
    "seesaw": {"a": ([0.2] * 24 + [0.4] * 24) * 5, "b": [0.3] * 240},
    "escape": {"a": [0.30] * 30 + [0.8] * 5, "b": [0.45] * 35},
    "shortage": {
        "a": [0.3] * 30 + [0.8] * 12 + [0.3] * 59,
        "b": [0.4] * 30 + [0.9] * 20 + [0.1] * 51,
    },
    "hopping": {"a": [0.3, 0.8, 0.8, 0.8] * 4, "b": [0.8, 0.8, 0.3, 0.8] * 4},
    "silence": {"a": [0.30] * 5, "b": [0.31] * 50},
    "stormy_start": {"a": [0.8, 0.8, 0.3]},
    "one_offer": {"a": [0.3]},
}


@pytest.fixture(scope="module")
def sample_moves(spark, data_dir):
    return pool_switching_plan(spark, data_dir).toArrow()


def test_sample_plans_cover_every_market_and_satisfy_constraints(
    sample_moves, data_dir
):
    moves = sample_moves.to_pandas().sort_values("move_no").fillna("on-demand")
    markets = run_sql(
        f"SELECT DISTINCT region, instance_type FROM ({HOURLY_ZONE_OFFERS})", data_dir
    )
    assert moves.groupby(list(MARKET)).ngroups == markets.num_rows
    assert {"start", "cheaper_zone", "capacity_event", "return_to_spot"} <= set(
        moves.reason
    )
    assert (
        moves.savings_pct[(moves.to_az != "on-demand") & (moves.reason != "start")]
        >= 10 - 1e-9
    ).all()
    for _, plan in moves.groupby(list(MARKET)):
        spot_moves = plan[plan.to_az != "on-demand"]
        is_direct = plan.reason.isin(["cheaper_zone", "escape_to_zone"])
        switches = spot_moves[spot_moves.to_az != spot_moves.to_az.shift()][1:]
        assert list(plan.from_az) == ["on-demand", *plan.to_az[:-1]]
        assert list(plan.move_no[plan.is_switch]) == list(switches.move_no)
        assert (plan.ts.diff()[is_direct] >= pd.Timedelta(hours=24)).all()
        assert (switches.ts.diff(3).dropna() >= pd.Timedelta(days=7)).all()


def test_sample_costs_match_sql_computed_from_offers_and_moves(
    spark, sample_moves, data_dir
):
    reference_sql = f"""
        WITH offers AS MATERIALIZED ({HOURLY_ZONE_OFFERS}),
        periods AS (
            SELECT region, instance_type, decision_ts AS ts, min(ondemand_price) AS list_price, date_diff(
                'hour', decision_ts, lead(decision_ts) OVER (PARTITION BY region, instance_type ORDER BY decision_ts)
            ) AS hours FROM offers GROUP BY region, instance_type, decision_ts)
        SELECT region, instance_type, sum(hours)::BIGINT AS total_hours,
               sum(if(to_az IS NULL, 0, hours))::BIGINT AS spot_hours,
               sum(hours * if(to_az IS NULL, list_price, spot_price)) AS plan_cost,
               sum(hours * list_price) AS ondemand_cost
        FROM periods ASOF JOIN moves USING (region, instance_type, ts)
        LEFT JOIN (SELECT *, decision_ts AS ts, az AS to_az FROM offers) USING (region, instance_type, ts, to_az)
        WHERE hours IS NOT NULL GROUP BY ALL"""
    expected = run_sql(reference_sql, data_dir, moves=sample_moves)
    assert_same_rows(
        switching_plan_costs(spark, data_dir).select(*expected.column_names).toArrow(),
        expected,
    )

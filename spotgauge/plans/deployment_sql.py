"""DuckDB SQL for the queries in `deployment` that do not require model training."""

from spotgauge.plans.cross_zone_sql import REGIONAL_RISK_JOB, band_sql
from spotgauge.plans.inputs_sql import (
    DAILY_FORECASTS,
    DAILY_EXTERNAL_RISK,
    MARKET,
    POOL,
    TEST_POLLS,
    VALID_POLLS,
)


def _iso_timestamp_sql(ts_expr: str) -> str:
    return f"replace(strftime({ts_expr}, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '')"


TRAINING_RUN_CONFIG = f"""
WITH watched AS (
    SELECT *, count(*) OVER (PARTITION BY {POOL}) AS pool_rows
    FROM ({VALID_POLLS}) SEMI JOIN watchlist USING ({MARKET})),
types AS (
    SELECT region, list(DISTINCT instance_type ORDER BY instance_type) AS instance_types
    FROM watchlist WHERE instance_type IS NOT NULL GROUP BY region)
SELECT region, instance_types, count(*) AS training_records,
       count(DISTINCT (instance_type, az)) FILTER (pool_rows >= 100) AS pools_trained,
       {_iso_timestamp_sql("min(ts)")} AS range_start, {_iso_timestamp_sql("max(ts)")} AS range_end,
       (epoch_us(max(ts)) - epoch_us(min(ts))) // 86400000000 AS range_days
FROM watched JOIN types USING (region) GROUP BY region, instance_types"""

ENSEMBLE_DECISION_JOB = f"""
WITH actuals AS (SELECT {POOL}, ts::DATE AS date, avg(price_ratio) AS actual FROM ({TEST_POLLS}) GROUP BY ALL),
anomalies AS ({DAILY_EXTERNAL_RISK})
SELECT {POOL}, date, anomaly_risk, regional_risk, abs(predicted_ratio - actual) / actual AS forecast_error,
       0.35 * anomaly_risk + 0.35 * regional_risk + 30 * forecast_error AS combined_risk,
       {band_sql("combined_risk", (30, 50), ("USE_SPOT", "USE_SPOT_WITH_MONITORING", "MIGRATE_TO_ON_DEMAND"))} AS action
FROM actuals JOIN ({DAILY_FORECASTS}) USING ({POOL}, date) JOIN anomalies USING ({POOL}, date)
JOIN ({REGIONAL_RISK_JOB}) USING ({MARKET}, date)
WHERE actual > 0"""

"""DuckDB SQL for the queries in `pricing` that do not train a model."""

from spotgauge.plans.cross_zone_sql import histogram_sql
from spotgauge.plans.inputs_sql import (
    DAILY_FORECASTS,
    FILLED_POLLS,
    LOGGED_SCORES,
    POOL,
    TEST_POLLS,
)

WALK_FORWARD_BACKTEST = f"""
WITH polls AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY {POOL} ORDER BY ts, obs_id) AS place,
           CASE WHEN isfinite(ratio_trees) AND isfinite(ratio_linear)
                THEN 0.7 * ratio_trees + 0.3 * ratio_linear END AS prediction
    FROM ({FILLED_POLLS}) LEFT JOIN ({LOGGED_SCORES}) USING (obs_id) WHERE split = 'test'),
days AS (
    SELECT {POOL}, ts::DATE AS date, max(place) AS closing, avg(price_ratio) AS actual_ratio,
           avg(spot_price) AS actual_spot, avg(ondemand_price) AS on_demand
    FROM polls GROUP BY ALL)
SELECT {POOL}, date, avg(prediction) AS predicted_ratio, actual_ratio, avg(prediction) * on_demand AS predicted_spot,
       actual_spot, on_demand
FROM days JOIN polls USING ({POOL})
WHERE closing >= 168 AND place BETWEEN closing - 23 AND closing AND prediction IS NOT NULL
GROUP BY {POOL}, date, actual_ratio, actual_spot, on_demand"""

FORECAST_ERRORS = f"""
SELECT {POOL}, date, predicted_ratio, predicted_ratio * on_demand AS predicted_spot, actual_spot, on_demand,
       abs(predicted_spot - actual_spot) AS abs_error, 100 * abs_error / nullif(abs(actual_spot), 0) AS pct_error
FROM (SELECT {POOL}, ts::DATE AS date, avg(spot_price) AS actual_spot, avg(ondemand_price) AS on_demand
      FROM ({TEST_POLLS}) GROUP BY ALL)
JOIN ({DAILY_FORECASTS}) USING ({POOL}, date)
WHERE on_demand IS NOT NULL"""

FORECAST_ACCURACY_REPORT = f"""
SELECT {POOL}, count(*) AS day_count, avg(abs_error) AS mae, sqrt(avg(abs_error ** 2)) AS rmse, avg(pct_error) AS mape,
       min(abs_error) AS best_day_error, max(abs_error) AS worst_day_error,
       avg(predicted_spot) AS mean_predicted_spot, avg(actual_spot) AS mean_actual_spot
FROM ({FORECAST_ERRORS}) GROUP BY {POOL}"""

FORECAST_ERROR_HISTOGRAM = histogram_sql(FORECAST_ERRORS, POOL, "abs_error")

"""DuckDB SQL for the queries in `anomalies` that do not require model training."""

from spotgauge.plans.cross_zone_sql import histogram_sql
from spotgauge.plans.feature_sets_sql import PRICE_MODEL_FEATURES
from spotgauge.plans.inputs_sql import FILLED_POLLS, LOGGED_SCORES, POOL
from spotgauge.plans.profiles_sql import POOL_RATIO_BASELINE

CONTROL_CHART = f"""
SELECT obs_id, {POOL}, ts, price_ratio, (price_ratio - ratio_mean) / nullif(ratio_std, 0) AS z_score,
       ratio_mean + 3 * ratio_std AS ucl, ratio_mean - 3 * ratio_std AS lcl,
       (price_ratio > ucl OR price_ratio < lcl)::INT AS beyond_limits,
       (50 * beyond_limits + if(abs(z_score) >= 2, 25, 0))::DOUBLE AS stat_anomaly_score
FROM ({FILLED_POLLS}) JOIN ({POOL_RATIO_BASELINE}) USING ({POOL})
WHERE split = 'test' AND ratio_count >= 2"""

CONTROL_CHART_PREVIEW = f"""
SELECT obs_id, {POOL}, (row_number() OVER (PARTITION BY {POOL} ORDER BY ts, obs_id))::INT AS row_no, ts, z_score,
       CASE WHEN abs(z_score) > 3 THEN 'high' WHEN abs(z_score) > 2 THEN 'moderate' ELSE 'normal' END AS severity
FROM ({CONTROL_CHART}) QUALIFY row_no <= 5000"""

_LAGS = ("ratio_lag_1h", "ratio_lag_6h", "ratio_lag_24h")
_FEATURES = ("price_ratio", "z_score", *_LAGS)


def _robust_scale_sql(name: str) -> str:
    iqr = f"{name}_quartiles[3] - {name}_quartiles[1]"
    return f"({name} - {name}_quartiles[2]) / if({iqr} < 1e-12, 1, {iqr}) AS {name}"


ROBUST_ANOMALY_FEATURES = f"""
WITH raw AS MATERIALIZED (
    SELECT obs_id, {POOL}, price_ratio, coalesce(z_score, 0) AS z_score, {", ".join(_LAGS)}
    FROM ({CONTROL_CHART}) JOIN (SELECT obs_id, {", ".join(_LAGS)} FROM ({PRICE_MODEL_FEATURES})) USING (obs_id)),
quartiles AS (
    SELECT {POOL}, {", ".join(f"quantile_cont({name}, [0.25, 0.5, 0.75]) AS {name}_quartiles" for name in _FEATURES)}
    FROM raw GROUP BY {POOL})
SELECT obs_id, {POOL}, {", ".join(map(_robust_scale_sql, _FEATURES))} FROM raw JOIN quartiles USING ({POOL})"""

DAILY_ANOMALY_RISK = f"""
WITH scored AS MATERIALIZED (
    SELECT * FROM ({CONTROL_CHART}) JOIN ({LOGGED_SCORES}) USING (obs_id) WHERE isfinite(normality)),
scales AS (
    SELECT {POOL}, ordered[1] AS lowest, ordered[-1] AS highest, (len(ordered) - 1) / 10 AS place,
           ordered[floor(place)::INT + 1] AS lower_value, ordered[ceil(place)::INT + 1] AS upper_value,
           lower_value + (upper_value - lower_value) * (place - floor(place)) AS cutoff
    FROM (SELECT {POOL}, list(normality ORDER BY normality) AS ordered FROM scored GROUP BY {POOL}))
SELECT {POOL}, ts::DATE AS date,
       avg(0.5 * stat_anomaly_score + 30 * (1 - (normality - lowest) / (highest - lowest + 1e-6))
           + 20 * least(abs(coalesce(z_score, 0)) / 3, 1)) AS avg_risk,
       max(abs(z_score)) AS max_z_score, count(*) FILTER (stat_anomaly_score > 0) AS anomaly_hours,
       count(*) FILTER (normality < cutoff) AS ml_anomaly_hours
FROM scored JOIN scales USING ({POOL}) GROUP BY ALL"""

DAILY_ANOMALY_SEVERITY = f"""
SELECT {POOL}, date, avg_risk,
       CASE WHEN avg_risk > 70 + 1e-9 THEN 'high' WHEN avg_risk > 40 + 1e-9 THEN 'moderate'
            ELSE 'normal' END AS severity
FROM ({DAILY_ANOMALY_RISK})"""

ANOMALY_RISK_HISTOGRAM = histogram_sql(DAILY_ANOMALY_RISK, POOL, "avg_risk")

SPOT_SAVINGS_ESTIMATE = f"""
SELECT {POOL}, count(*) AS day_count, avg(avg_risk) AS mean_risk, max(avg_risk) AS max_risk,
       max(max_z_score) AS max_z_score, count(*) FILTER (avg_risk < 40 - 1e-9) AS low_days,
       count(*) FILTER (avg_risk >= 40 - 1e-9 AND avg_risk < 70 - 1e-9) AS moderate_days,
       count(*) FILTER (avg_risk > 70 + 1e-9) AS high_days, day_count - low_days AS on_demand_days,
       100 * low_days / day_count AS spot_days_pct, 70 * low_days / day_count AS expected_savings_pct
FROM ({DAILY_ANOMALY_RISK}) GROUP BY {POOL}"""

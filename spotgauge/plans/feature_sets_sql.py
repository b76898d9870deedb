"""DuckDB SQL for the queries in `feature_sets`."""

from spotgauge.plans.inputs_sql import (
    FILLED_POLLS,
    POOL,
    STANDARD_POLLS,
    VALID_POLLS,
    non_negative_sql,
    exact_mean_sql,
    exact_std_sql,
)

_POLL_COLUMNS = f"obs_id, {POOL}, split, ts"
_SERIES_WINDOW = f"series AS (PARTITION BY {POOL}, split ORDER BY ts, obs_id)"
_CALENDAR_FEATURES = "hour(ts)::INT AS hour, (isodow(ts) - 1)::INT AS day_of_week"
_BUSINESS_TIME_FEATURES = "(isodow(ts) >= 6)::INT AS is_weekend, (hour(ts) BETWEEN 9 AND 17)::INT AS is_business_hours"


def _trailing_window_sql(num_rows: int) -> str:
    return f"OVER (series ROWS {num_rows - 1} PRECEDING)"


def _long_window_stat_sql(statistic: str, column: str) -> str:
    return f"CASE WHEN count({column}) {_trailing_window_sql(168)} >= 24 THEN {statistic} END"


def _backfill_sql(features: dict[str, str], calendar_columns: str, source: str) -> str:
    raw_columns = ", ".join(f"{expr} AS {name}" for name, expr in features.items())
    filled_columns = ", ".join(
        f"coalesce(last_value({name} IGNORE NULLS) OVER later, 0) AS {name}"
        for name in features
    )
    return f"""
SELECT {_POLL_COLUMNS}, {filled_columns}, {calendar_columns} FROM (SELECT {_POLL_COLUMNS}, {raw_columns} FROM ({source}) WINDOW {_SERIES_WINDOW})
WINDOW later AS (PARTITION BY {POOL}, split ORDER BY ts DESC, obs_id DESC)"""


def production_features_sql(source: str, row_id: str, order: str | None = None) -> str:
    measures = (("spot", "spot_price"), ("discount", "discount"))
    lags = [
        f"lag({column}, {k}) OVER series AS {name}_lag_{k}"
        for name, column in measures
        for k in (1, 6, 12, 24)
    ]
    means = [
        f"avg({column}) {_trailing_window_sql(n)} AS {name}_roll_mean_{n}"
        for name, column in measures
        for n in (6, 12, 24)
    ]
    return f"""
SELECT {row_id}, {POOL}, ts, spot_price, {_CALENDAR_FEATURES}, {", ".join(lags + means)}
FROM ({source}) WINDOW series AS (PARTITION BY {POOL} ORDER BY ts, {order or row_id})
QUALIFY row_number() OVER series > 24"""


PRODUCTION_FEATURES = production_features_sql(VALID_POLLS, "obs_id")

LATEST_POOL_HISTORY = f"""
SELECT obs_id, {POOL}, (row_number() OVER (PARTITION BY {POOL} ORDER BY ts DESC, obs_id DESC))::INT AS recency,
       ts, spot_price, discount
FROM ({VALID_POLLS}) QUALIFY recency <= 24"""

PRICE_MODEL_FEATURES = _backfill_sql(
    {
        "price_ratio": "price_ratio",
        **{
            f"spot_lag_{k}h": f"lag(spot_price, {k}) OVER series"
            for k in (1, 6, 12, 24, 48, 168)
        },
        **{
            f"ratio_lag_{k}h": f"lag(price_ratio, {k}) OVER series"
            for k in (1, 6, 12, 24, 48, 168)
        },
        **{
            f"spot_mean_{n}h": f"avg(spot_price) {_trailing_window_sql(n)}"
            for n in (6, 12, 24, 168)
        },
        **{
            f"spot_std_{n}h": exact_std_sql("spot_price", _trailing_window_sql(n))
            for n in (6, 12, 24, 168)
        },
        **{
            f"price_change_{k}h": f"(spot_price / nullif(lag(spot_price, {k}) OVER series, 0) - 1) * 100"
            for k in (1, 6, 24)
        },
    },
    f"{_CALENDAR_FEATURES}, month(ts)::INT AS month, {_BUSINESS_TIME_FEATURES}",
    STANDARD_POLLS,
)

NEXT_RATIO_TARGETS = f"""
SELECT *, row_number() OVER (pool ORDER BY ts DESC, obs_id DESC) <= count(*) OVER pool // 10 AS is_validation
FROM (SELECT obs_id, {POOL}, ts, lead(price_ratio) OVER series AS target
      FROM ({FILLED_POLLS}) WHERE split = 'train' WINDOW {_SERIES_WINDOW})
WHERE target IS NOT NULL WINDOW pool AS (PARTITION BY {POOL})"""

DISCOUNT_TIGHTENING = f"""
SELECT *, {non_negative_sql("discount_baseline - discount")} AS tighten_now
FROM (SELECT {_POLL_COLUMNS}, discount, {_long_window_stat_sql(f"median(discount) {_trailing_window_sql(168)}", "discount")} AS discount_baseline
      FROM ({STANDARD_POLLS}) WINDOW {_SERIES_WINDOW})"""

ROLLING_RATIO_ZSCORE = f"""
SELECT {_POLL_COLUMNS}, rolling_mean, rolling_std,
       coalesce((price_ratio - rolling_mean) / nullif(rolling_std, 0), 0) AS z_score, abs(z_score) AS z_anomaly
FROM (SELECT *, {_long_window_stat_sql(f"avg(price_ratio) {_trailing_window_sql(168)}", "price_ratio")} AS rolling_mean,
             {_long_window_stat_sql(exact_std_sql("price_ratio", _trailing_window_sql(168)), "price_ratio")} AS rolling_std
      FROM ({STANDARD_POLLS}) WINDOW {_SERIES_WINDOW})"""

_CLASSIFIER_HISTORY = {
    "tighten_now": "tighten_now",
    "velocity_24h": f"avg(price_step) {_trailing_window_sql(24)}",
    "velocity_168h": _long_window_stat_sql(
        f"avg(price_step) {_trailing_window_sql(168)}", "price_step"
    ),
    "z_anomaly": "z_anomaly",
    "price_std_24h": exact_std_sql("spot_price", _trailing_window_sql(24)),
    "price_range_24h": f"max(spot_price) {_trailing_window_sql(24)} - min(spot_price) {_trailing_window_sql(24)}",
    "discount_velocity": f"avg(discount_step) {_trailing_window_sql(24)}",
}

CLASSIFIER_FEATURES = _backfill_sql(
    _CLASSIFIER_HISTORY,
    f"{_CALENDAR_FEATURES}, {_BUSINESS_TIME_FEATURES}",
    f"""
SELECT *, abs(spot_price / nullif(lag(spot_price) OVER series, 0) - 1) * 100 AS price_step,
       discount - lag(discount) OVER series AS discount_step
FROM ({STANDARD_POLLS})
JOIN (SELECT obs_id, tighten_now FROM ({DISCOUNT_TIGHTENING})) USING (obs_id)
JOIN (SELECT obs_id, z_anomaly FROM ({ROLLING_RATIO_ZSCORE})) USING (obs_id)
WINDOW {_SERIES_WINDOW}""",
)

_SCALED_FEATURES = (
    *_CLASSIFIER_HISTORY,
    "hour",
    "day_of_week",
    "is_weekend",
    "is_business_hours",
)

SCALED_CLASSIFIER_FEATURES = f"""
WITH features AS MATERIALIZED ({CLASSIFIER_FEATURES}),
fitted AS (
    SELECT * FROM features WHERE split = 'train'
    QUALIFY row_number() OVER (PARTITION BY {POOL} ORDER BY ts DESC, obs_id DESC) > 24),
scalers AS (
    SELECT {POOL}, {", ".join(f"{exact_mean_sql(name)} AS {name}_mean" for name in _SCALED_FEATURES)},
           {", ".join(f"{exact_std_sql(name, kind='pop')} AS {name}_std" for name in _SCALED_FEATURES)}
    FROM fitted GROUP BY {POOL})
SELECT obs_id, {POOL}, split,
       {", ".join(f"({name} - {name}_mean) / if({name}_std < 1e-12, 1, {name}_std) AS {name}" for name in _SCALED_FEATURES)}
FROM features JOIN scalers USING ({POOL})"""


def _clock_window_sql(hours: int) -> str:
    over_clause = f"OVER (PARTITION BY {POOL} ORDER BY epoch_us(ts) RANGE {hours * 3_600_000_000 - 1} PRECEDING)"
    return f"""count(*) {over_clause} AS rows_{hours}h, avg(spot_price) {over_clause} AS spot_mean_{hours}h,
               {exact_std_sql("spot_price", over_clause)} AS spot_std_{hours}h"""


CLOCK_WINDOW_STATS = f"SELECT obs_id, {POOL}, ts, {_clock_window_sql(24)}, {_clock_window_sql(168)} FROM ({VALID_POLLS})"

RISK_LABELS = f"""
WITH shifted AS (
    SELECT *, lead(spot_price, 24) OVER series AS later_price, lead(discount, 24) OVER series AS later_discount
    FROM ({STANDARD_POLLS}) WINDOW {_SERIES_WINDOW}),
measured AS (
    SELECT {_POLL_COLUMNS}, (max(later_price) {_trailing_window_sql(24)} / nullif(spot_price, 0) - 1) * 100 AS future_price_change,
           {exact_std_sql("later_price", _trailing_window_sql(24))} / nullif(spot_price, 0) AS future_volatility,
           {non_negative_sql("discount - later_discount")} AS discount_compression
    FROM shifted WHERE later_price IS NOT NULL WINDOW {_SERIES_WINDOW})
SELECT *, CASE WHEN future_price_change > 1 + 1e-9 OR future_volatility > 0.015 + 1e-9
                 OR discount_compression > 0.02 + 1e-9 THEN 1 ELSE 0 END AS risk_label
FROM measured"""

CLASS_BALANCE_WEIGHTS = f"""
SELECT *, row_count / sum(row_count) OVER classes AS share,
       sum(row_count) OVER classes / (count(*) OVER classes * row_count) AS class_weight
FROM (SELECT {POOL}, split, risk_label, count(*) AS row_count FROM ({RISK_LABELS}) GROUP BY ALL)
WINDOW classes AS (PARTITION BY {POOL}, split)"""

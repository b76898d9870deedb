"""DuckDB SQL for the cleaned views, plus SQL fragments shared by other queries."""

MARKET = "region, instance_type"
POOL = f"{MARKET}, az"

_HAS_TIME_AND_POOL = "ts IS NOT NULL AND region IS NOT NULL AND instance_type IS NOT NULL AND az IS NOT NULL"


def clip(expr: str, low: float, high: float | str) -> str:
    return f"CASE WHEN ({expr}) < {low} THEN {low} WHEN ({expr}) > {high} THEN {high} ELSE ({expr}) END"


def non_negative_sql(expr: str) -> str:
    return f"CASE WHEN ({expr}) < 0 THEN 0 ELSE ({expr}) END"


def exact_mean_sql(expr: str, over_clause: str = "") -> str:
    """Build a mean expression with no floating-point error when all values are equal."""
    return f"CASE WHEN min({expr}) {over_clause} = max({expr}) {over_clause} THEN min({expr}) {over_clause} ELSE avg({expr}) {over_clause} END"


def exact_std_sql(expr: str, over_clause: str = "", kind: str = "samp") -> str:
    """Build a standard deviation expression that is exactly 0 when all values are equal."""
    return f"(stddev_{kind}({expr}) {over_clause} * (min({expr}) {over_clause} < max({expr}) {over_clause})::INT)"


def _valid_prices_sql(source: str) -> str:
    return f"""
SELECT *, instance_type || '_' || az AS pool_id, least(spot_price / ondemand_price, 10) AS price_ratio,
       greatest(1 - price_ratio, 0) AS discount
FROM {source}
WHERE {_HAS_TIME_AND_POOL} AND isfinite(spot_price) AND spot_price > 0 AND spot_price < 10
  AND isfinite(ondemand_price) AND ondemand_price > 0"""


STANDARD_POLLS = f"""
SELECT *,
       CASE WHEN ondemand_price <> 0 THEN {clip("spot_price / ondemand_price", 0, 10)}
            WHEN ondemand_price = 0 AND spot_price > 0 THEN 10
            WHEN ondemand_price = 0 AND spot_price < 0 THEN 0 END AS price_ratio,
       {clip("1 - price_ratio", 0, 1)} AS discount
FROM (SELECT obs_id, ts, {POOL}, split, spot_price,
             CASE WHEN isfinite(ondemand_price) THEN ondemand_price END AS ondemand_price
      FROM spot_prices WHERE {_HAS_TIME_AND_POOL} AND isfinite(spot_price))"""

TRAINING_POLLS = f"SELECT * FROM ({STANDARD_POLLS}) WHERE split = 'train'"
TEST_POLLS = f"SELECT * FROM ({STANDARD_POLLS}) WHERE split = 'test'"

# Backfill null ratios with the next non-null value in the series, defaulting to 0.
FILLED_POLLS = f"""
SELECT * REPLACE (coalesce(last_value(price_ratio IGNORE NULLS) OVER later, 0) AS price_ratio)
FROM ({STANDARD_POLLS}) WINDOW later AS (PARTITION BY {POOL}, split ORDER BY ts DESC, obs_id DESC)"""

VALID_POLLS = _valid_prices_sql("spot_prices")
VALID_MESSAGES = _valid_prices_sql("(SELECT DISTINCT * EXCLUDE (note) FROM price_feed)")

DAILY_FORECASTS = f"""
SELECT {POOL}, forecast_date AS date, arg_max(predicted_ratio, forecast_id) AS predicted_ratio
FROM price_forecasts WHERE isfinite(price_forecasts.predicted_ratio) GROUP BY ALL"""

DAILY_EXTERNAL_RISK = f"""
SELECT {POOL}, risk_date AS date, arg_max(anomaly_risk, report_id) AS anomaly_risk
FROM outside_risk WHERE isfinite(outside_risk.anomaly_risk) AND COLUMNS(*) IS NOT NULL GROUP BY ALL"""

LOGGED_SCORES = "SELECT DISTINCT * FROM member_scores"

"""DuckDB SQL for the output of the streaming queries in `live` after the entire feed is processed."""

from spotgauge.plans.capacity_events_sql import episodes_sql
from spotgauge.plans.cross_zone_sql import band_sql, regional_scores_sql
from spotgauge.plans.feature_sets_sql import production_features_sql
from spotgauge.plans.inputs_sql import MARKET, POOL, VALID_MESSAGES
from spotgauge.plans.profiles_sql import POOL_RATIO_BASELINE

STREAM_FEED_INGEST = f"""
SELECT msg_id, received_at, ts, {POOL}, pool_id, spot_price, ondemand_price, price_ratio, discount
FROM ({VALID_MESSAGES})"""

STREAM_DAILY_POOL_PRICES = f"""
SELECT {POOL}, ts::DATE AS date, count(*) AS message_count, avg(price_ratio) AS actual_ratio,
       avg(spot_price) AS actual_spot, avg(ondemand_price) AS on_demand,
       min(spot_price) AS min_spot, max(spot_price) AS max_spot
FROM ({VALID_MESSAGES}) GROUP BY ALL"""

STREAM_LATEST_POOL_PRICE = f"""
SELECT {POOL}, msg_id, ts, spot_price, ondemand_price, price_ratio, discount FROM ({VALID_MESSAGES})
QUALIFY row_number() OVER (PARTITION BY {POOL} ORDER BY ts DESC, received_at DESC, msg_id DESC) = 1"""

STREAM_PRODUCTION_FEATURES = f"""
SELECT {POOL}, * EXCLUDE ({POOL}) FROM ({production_features_sql(VALID_MESSAGES, "msg_id")})
QUALIFY row_number() OVER (PARTITION BY {POOL} ORDER BY ts DESC, msg_id DESC) = 1"""

STREAM_CONTROL_BREACHES = f"""
SELECT msg_id, {POOL}, ts, price_ratio, (price_ratio - ratio_mean) / ratio_std AS z_score,
       (abs(z_score) > 3)::INT AS beyond_limits, (25 + 50 * beyond_limits)::DOUBLE AS stat_anomaly_score
FROM ({VALID_MESSAGES}) JOIN ({POOL_RATIO_BASELINE}) USING ({POOL})
WHERE ratio_std > 0 AND abs(z_score) >= 2"""

STREAM_CAPACITY_EPISODES = episodes_sql(
    f"SELECT * FROM ({VALID_MESSAGES}) WHERE price_ratio >= 0.70 - 1e-9"
)

STREAM_DAILY_REGIONAL_RISK = f"""
SELECT {MARKET}, ts::DATE AS date, count(*) AS time_count, avg(regional_risk_score) AS regional_risk,
       max(regional_risk_score) AS max_risk
FROM ({regional_scores_sql(VALID_MESSAGES)}) GROUP BY ALL"""

STREAM_RISK_ALERTS = f"""
SELECT {MARKET}, date, regional_risk,
       {band_sql("regional_risk", (60,), ("CONSIDER_ON_DEMAND", "MIGRATE_TO_ON_DEMAND"))} AS action
FROM ({STREAM_DAILY_REGIONAL_RISK}) WHERE regional_risk > 40 + 1e-9"""

ON_TIME_MESSAGES = f"""
SELECT *, ts::DATE AS date, date + INTERVAL 30 HOUR AS deadline FROM ({VALID_MESSAGES})
WHERE received_at >= ts AND received_at < deadline"""

_CLOSED_DAY_MESSAGES = (
    f"SELECT * FROM ({ON_TIME_MESSAGES}) QUALIFY deadline <= max(ts) OVER ()"
)

STREAM_CLOSED_DAY_RISK = f"""
SELECT {MARKET}, ts::DATE AS date, count(*) AS time_count, avg(regional_risk_score) AS risk_score,
       risk_score > 40 + 1e-9 AS alert
FROM ({regional_scores_sql(_CLOSED_DAY_MESSAGES, f"{MARKET}, date")}) GROUP BY {MARKET}, ts::DATE"""

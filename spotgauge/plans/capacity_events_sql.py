"""DuckDB SQL for `capacity_events`, except the switching plan and its costs: each switch depends on the previous one."""

from spotgauge.plans.inputs_sql import MARKET, POOL, VALID_POLLS
from spotgauge.plans.profiles_sql import POOL_CONTEXT

_POLLS_WITH_CONTEXT = (
    f"SELECT * FROM ({VALID_POLLS}) JOIN ({POOL_CONTEXT}) USING ({POOL})"
)


def _hours_between_sql(start: str, end: str) -> str:
    return f"(epoch_us({end}) - epoch_us({start})) / 3600e6"


def episodes_sql(events_query: str) -> str:
    return f"""
WITH gaps AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY {POOL} ORDER BY ts) + INTERVAL 6 HOUR AS opens FROM ({events_query})),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY {POOL} ORDER BY ts) AS episode FROM gaps)
SELECT {POOL}, min(ts) AS start_ts, max(ts) AS last_ts, count(*) AS event_rows, max(price_ratio) AS peak_ratio
FROM numbered GROUP BY {POOL}, episode"""


def _event_flags_sql(polls_query: str) -> str:
    return f"""
SELECT obs_id, {POOL}, ts, price_ratio, price_ratio - min(price_ratio) OVER recent >= 0.15 - 1e-9 AS is_spike,
       price_ratio >= 0.70 - 1e-9 AS is_absolute_high, price_ratio > ratio_p92 + 1e-9 AS is_ratio_high,
       spot_price > price_p93 + 1e-9 AS is_price_high, discount < discount_p08 - 1e-9 AS is_discount_low,
       is_spike OR is_absolute_high OR is_ratio_high AS is_event
FROM ({polls_query}) WINDOW recent AS (PARTITION BY {POOL} ORDER BY ts RANGE INTERVAL 6 HOUR PRECEDING)"""


def _hold_periods_sql(polls_query: str) -> str:
    return f"""
SELECT *, least(greatest(last_ts, start_ts + INTERVAL 12 HOUR), start_ts + INTERVAL 72 HOUR) AS hold_until
FROM ({episodes_sql(f"SELECT * FROM ({_event_flags_sql(polls_query)}) WHERE is_event")})"""


def _safe_returns_sql(polls_query: str) -> str:
    return f"""
WITH safe AS (
    SELECT {POOL}, ts AS return_ts FROM ({polls_query})
    WHERE price_ratio <= least(0.50, ratio_p70) + 1e-9 AND spot_price <= coalesce(price_p75, spot_price) + 1e-9)
SELECT episode.region, episode.instance_type, episode.az, start_ts, episode.hold_until, return_ts,
       {_hours_between_sql("start_ts", "return_ts")} AS hours_off_spot
FROM ({_hold_periods_sql(polls_query)}) AS episode
ASOF LEFT JOIN safe ON episode.region = safe.region AND episode.instance_type = safe.instance_type
                   AND episode.az = safe.az AND episode.hold_until <= safe.return_ts"""


CAPACITY_EVENT_FLAGS = _event_flags_sql(_POLLS_WITH_CONTEXT)
CAPACITY_EVENT_EPISODES = _hold_periods_sql(_POLLS_WITH_CONTEXT)
SAFE_RETURN_TIMES = _safe_returns_sql(_POLLS_WITH_CONTEXT)

HOURLY_ZONE_OFFERS = f"""
WITH watched AS MATERIALIZED (
    SELECT * FROM ({VALID_POLLS}) SEMI JOIN watchlist USING ({MARKET}) LEFT JOIN ({POOL_CONTEXT}) USING ({POOL})),
times AS (
    SELECT DISTINCT {MARKET}, date_trunc('hour', ts - INTERVAL 1 MICROSECOND) + INTERVAL 1 HOUR AS decision_ts
    FROM watched),
offers AS (
    SELECT {MARKET}, decision_ts, az, spot_price, ondemand_price FROM times JOIN watched USING ({MARKET})
    WHERE ts BETWEEN decision_ts - INTERVAL 6 HOUR AND decision_ts
    QUALIFY row_number() OVER (PARTITION BY {POOL}, decision_ts ORDER BY ts DESC, obs_id DESC) = 1)
SELECT offers.*,
       count(*) FILTER (start_ts <= decision_ts AND (return_ts IS NULL OR decision_ts < return_ts)) > 0 AS in_event
FROM offers LEFT JOIN ({_safe_returns_sql("SELECT * FROM watched")}) USING ({POOL}) GROUP BY ALL"""

SPOT_USAGE_VS_TARGET = f"""
WITH spans AS MATERIALIZED (
    SELECT {POOL}, min(ts) AS first_ts, max(ts) AS last_ts FROM ({VALID_POLLS})
    GROUP BY {POOL} HAVING count(*) >= 100 AND min(ts) < max(ts)),
edges AS (
    SELECT {POOL}, unnest([start_ts, coalesce(return_ts, last_ts)]) AS ts, unnest([1, -1]) AS change
    FROM ({SAFE_RETURN_TIMES}) JOIN spans USING ({POOL})),
stretches AS (
    SELECT *, sum(change) OVER along > 0 AS is_off, {_hours_between_sql("ts", "lead(ts) OVER along")} AS length
    FROM edges WINDOW along AS (PARTITION BY {POOL} ORDER BY ts))
SELECT {POOL}, count(*) FILTER (change = 1) AS episodes, {_hours_between_sql("min(first_ts)", "max(last_ts)")} AS observed_hours,
       coalesce(sum(length) FILTER (is_off), 0) AS off_spot_hours,
       100 * (1 - off_spot_hours / observed_hours) AS spot_usage_pct,
       CASE WHEN spot_usage_pct < 85 - 1e-9 THEN 'below' WHEN spot_usage_pct > 92 + 1e-9 THEN 'above'
            ELSE 'within' END AS verdict
FROM spans LEFT JOIN stretches USING ({POOL}) GROUP BY {POOL}"""

POOL_SWITCH_CANDIDATES = f"""
WITH days AS MATERIALIZED (
    SELECT {POOL}, ts::DATE AS date, avg(spot_price) AS daily_spot FROM ({VALID_POLLS}) GROUP BY ALL),
rivals AS (
    SELECT *, min(rival_spot) OVER (PARTITION BY {POOL}, date) AS best_spot
    FROM days JOIN (SELECT {MARKET}, date, az AS rival, daily_spot AS rival_spot FROM days) USING ({MARKET}, date)
    WHERE rival <> az)
SELECT {POOL}, date, daily_spot, min(rival) AS best_az, best_spot, 100 * (1 - best_spot / daily_spot) AS savings_pct,
       savings_pct >= 10 - 1e-9 AS clears_normal, savings_pct >= 15 - 1e-9 AS clears_post_event,
       savings_pct >= 25 - 1e-9 AS clears_high_risk
FROM rivals WHERE rival_spot <= best_spot + 1e-12 GROUP BY {POOL}, date, daily_spot, best_spot"""

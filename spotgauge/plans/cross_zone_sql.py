"""DuckDB SQL for the queries in `cross_zone`."""

from spotgauge.plans.inputs_sql import (
    DAILY_EXTERNAL_RISK,
    MARKET,
    POOL,
    TEST_POLLS,
    VALID_POLLS,
    clip,
    exact_mean_sql,
)
from spotgauge.plans.profiles_sql import ZONE_DISCOUNT_BASELINE

_CATEGORIES = "['Low', 'Moderate', 'High', 'Critical', 'Extreme']"
_ABSOLUTE_COMPRESSION = f"10 * {clip('avg_compression', 0, 10)}"


def band_sql(value_expr: str, edges: tuple[float, ...], labels: tuple[str, ...]) -> str:
    """Build a CASE expression that buckets a value into labelled bands with inclusive lower bounds."""
    when_clauses = " ".join(
        f"WHEN {value_expr} < {edge} - 1e-9 THEN '{label}'"
        for edge, label in zip(edges, labels)
    )
    return f"CASE {when_clauses} ELSE '{labels[-1]}' END"


def histogram_sql(source_query: str, group_keys: str, value_expr: str) -> str:
    return f"""
WITH days AS MATERIALIZED (SELECT {group_keys}, {value_expr} AS value FROM ({source_query})),
ranges AS (
    SELECT {group_keys}, max(value) - min(value) < 1e-6 AS is_flat, min(value) - if(is_flat, 0.5, 0) AS low,
           if(is_flat, 1, max(value) - min(value)) / 30 AS width
    FROM days GROUP BY {group_keys}),
bins AS (
    SELECT {group_keys}, bin, low + (bin - 1) * width AS bin_low, low + bin * width AS bin_high
    FROM (SELECT *, unnest(range(1, 31))::INT AS bin FROM ranges))
SELECT bins.*, count(*) FILTER (value >= bin_low - 1e-9 AND (bin = 30 OR value < bin_high - 1e-9)) AS day_count
FROM bins JOIN days USING ({group_keys}) GROUP BY ALL"""


def _category_sql(score_col: str, edges: tuple[int, ...]) -> str:
    return f"{_CATEGORIES}[{' + '.join(f'({score_col} > {edge} + 1e-9)::INT' for edge in (0, *edges))}]"


def _align_zones_sql(polls_query: str, group_keys: str) -> str:
    return f"""
WITH zones AS MATERIALIZED ({ZONE_DISCOUNT_BASELINE}),
readings AS MATERIALIZED (
    SELECT {group_keys}, az, ts, {exact_mean_sql("discount")} AS seen_discount, avg(spot_price) AS seen_price
    FROM ({polls_query}) SEMI JOIN zones USING ({POOL}) GROUP BY {group_keys}, az, ts),
grid AS (SELECT * FROM (SELECT DISTINCT {group_keys}, ts FROM readings) JOIN zones USING ({MARKET})),
filled AS (
    SELECT grid.*, last_value(seen_discount IGNORE NULLS) OVER recent AS discount,
           last_value(seen_price IGNORE NULLS) OVER recent AS spot_price
    FROM grid LEFT JOIN readings USING ({group_keys}, az, ts)
    WINDOW recent AS (PARTITION BY {group_keys}, az ORDER BY ts ROWS 6 PRECEDING))
SELECT * FROM filled QUALIFY bool_and(discount IS NOT NULL AND spot_price IS NOT NULL) OVER (PARTITION BY {group_keys}, ts)"""


def _signals_sql(polls_query: str, group_keys: str) -> str:
    return f"""
WITH moves AS (
    SELECT {MARKET}, ts, discount, discount < discount_mean - 1.5 * discount_std AS is_stressed,
           (discount - discount_mean) / nullif(discount_std, 0) AS deviation,
           abs(discount / nullif(lag(discount) OVER zone, 0) - 1) * 100 AS volatility,
           (lag(discount, 24) OVER zone - discount) * 100 AS compression
    FROM ({_align_zones_sql(polls_query, group_keys)}) WINDOW zone AS (PARTITION BY {group_keys}, az ORDER BY ts))
SELECT {MARKET}, ts, count(*)::INT AS zone_count, (count(*) FILTER (is_stressed))::INT AS stressed_az_count,
       100 * stressed_az_count / zone_count AS sync_stress,
       coalesce(avg(deviation), 0) AS avg_deviation, coalesce(abs(max(deviation)), 0) AS max_deviation,
       100 * count(*) FILTER (abs(deviation) > 1) / zone_count AS deviation_cohere,
       coalesce(avg(volatility), 0) AS avg_volatility, coalesce(max(volatility), 0) AS max_volatility,
       coalesce(stddev_samp(volatility), 0) AS volatility_std,
       coalesce({clip("100 * (1 - volatility_std / (avg(volatility) + 1e-6))", 0, 100)}, 0) AS volatility_cohere,
       coalesce(avg(compression), 0) AS avg_compression, coalesce(max(compression), 0) AS max_compression,
       100 * count(*) FILTER (compression > 2 + 1e-9) / zone_count AS compression_agree,
       coalesce(stddev_samp(discount), 0) AS discount_std, max(discount) - min(discount) AS discount_range,
       coalesce({clip("100 * (1 - stddev_samp(discount) / 0.1)", 0, 100)}, 0) AS price_sync
FROM moves GROUP BY {MARKET}, ts"""


def regional_scores_sql(polls_query: str, group_keys: str = MARKET) -> str:
    """Build SQL for the regional risk score per aligned timestamp, aligning each `group_keys` group independently."""
    return f"""
WITH signals AS MATERIALIZED (
    SELECT {MARKET}, ts, stressed_az_count, sync_stress, compression_agree, avg_compression, volatility_cohere,
           price_sync, deviation_cohere,
           (EXISTS (SELECT 1 FROM stress_events
                    WHERE event_date BETWEEN ts - INTERVAL 72 HOUR AND ts + INTERVAL 72 HOUR))::INT AS event_flag
    FROM ({_signals_sql(polls_query, group_keys)}))
SELECT *, least(0.35 * sync_stress + 0.25 * compression_agree + 0.15 * {_ABSOLUTE_COMPRESSION}
                + 0.10 * (100 - volatility_cohere) + 0.10 * (100 - price_sync) + 0.05 * deviation_cohere
                + 10 * event_flag, 100) AS regional_risk_score,
       {_category_sql("regional_risk_score", (20, 40, 60, 80))} AS risk_category
FROM signals"""


def _distribution_sql(risk_col: str, edges: tuple[int, int, int]) -> str:
    bands = ("low", "moderate", "high", "critical")
    count_exprs = ", ".join(
        f"count(*) FILTER ({band_sql(risk_col, edges, bands)} = '{band}') AS {band}_days"
        for band in bands
    )
    return f"""count(*) AS day_count, avg({risk_col}) AS mean_risk, median({risk_col}) AS median_risk, max({risk_col}) AS max_risk,
               quantile_cont({risk_col}, 0.95) AS p95_risk, {count_exprs}"""


_SIGNALS = _signals_sql(TEST_POLLS, MARKET)
_ACTIONS = (
    "USE_SPOT",
    "USE_SPOT_WITH_MONITORING",
    "CONSIDER_ON_DEMAND",
    "MIGRATE_TO_ON_DEMAND",
)
_RECOMMENDATION = band_sql("regional_risk", (20, 40), _ACTIONS[:3])

ALIGN_ZONES = f"SELECT {MARKET}, ts, az, discount, spot_price FROM ({_align_zones_sql(TEST_POLLS, MARKET)})"

CROSS_ZONE_STRESS = f"""
SELECT {MARKET}, ts, zone_count, stressed_az_count, sync_stress, avg_deviation, max_deviation, deviation_cohere
FROM ({_SIGNALS})"""

CROSS_ZONE_DIVERGENCE = (
    f"SELECT {MARKET}, ts, discount_std, discount_range, price_sync FROM ({_SIGNALS})"
)

CROSS_ZONE_VOLATILITY = f"""
SELECT {MARKET}, ts, avg_volatility, max_volatility, volatility_std, volatility_cohere FROM ({_SIGNALS})"""

CROSS_ZONE_COMPRESSION = f"SELECT {MARKET}, ts, avg_compression, max_compression, compression_agree FROM ({_SIGNALS})"

EVENT_PROXIMITY = """
SELECT obs_id, ts,
       least((SELECT min(abs(epoch_us(ts) - epoch_us(event_date))) FROM stress_events) / 86400e6, 999) AS days_to_event,
       (EXISTS (SELECT 1 FROM stress_events WHERE abs(epoch_us(ts) - epoch_us(event_date)) <= 3 * 86400000000))::INT
           AS event_flag
FROM spot_prices WHERE ts IS NOT NULL"""

REGIONAL_RISK_SCORES = regional_scores_sql(TEST_POLLS)

REGIONAL_RISK_JOB = f"""
WITH scores AS MATERIALIZED (SELECT *, ts::DATE AS date FROM ({REGIONAL_RISK_SCORES})),
commonest AS (
    SELECT {MARKET}, date, risk_category AS category FROM scores WHERE risk_category IS NOT NULL
    GROUP BY {MARKET}, date, risk_category
    QUALIFY row_number() OVER (PARTITION BY {MARKET}, date
                               ORDER BY count(*) DESC, list_position({_CATEGORIES}, risk_category)) = 1)
SELECT {MARKET}, date, avg(regional_risk_score) AS regional_risk, coalesce(min(category), 'Low') AS risk_category,
       avg(sync_stress) AS sync_stress, avg(compression_agree) AS compression_agree,
       avg(volatility_cohere) AS volatility_cohere, avg(price_sync) AS price_sync,
       avg(avg_compression) AS avg_compression, avg(stressed_az_count) AS stressed_azs, max(event_flag) AS event_flag
FROM scores LEFT JOIN commonest USING ({MARKET}, date) GROUP BY {MARKET}, date"""

DAILY_RISK_MONITOR = f"""
SELECT {MARKET}, ts::DATE AS date, count(*) AS time_count, avg(regional_risk_score) AS risk_score,
       risk_score > 40 + 1e-9 AS alert
FROM ({regional_scores_sql(f"SELECT *, ts::DATE AS date FROM ({TEST_POLLS})", f"{MARKET}, date")}) GROUP BY {MARKET}, ts::DATE"""

RISK_LOOKUP_BY_DATE = f"""
SELECT {MARKET}, date, regional_risk, risk_category, sync_stress, compression_agree AS compression,
       {_RECOMMENDATION} AS recommendation
FROM ({REGIONAL_RISK_JOB}) WHERE date = DATE '2025-01-15'"""

REGIONAL_RISK_LEGACY = f"""
SELECT {MARKET}, ts,
       least(0.25 * sync_stress + 0.20 * compression_agree + 0.15 * price_sync + 0.15 * volatility_cohere
             + 0.15 * deviation_cohere + 0.10 * {_ABSOLUTE_COMPRESSION} + 10 * event_flag, 100) AS legacy_score,
       {_category_sql("legacy_score", (30, 50, 70, 85))} AS legacy_category
FROM ({REGIONAL_RISK_SCORES})"""

REGIONAL_SCORE_SUMMARY = f"""
SELECT {MARKET}, count(*) AS time_count, avg(regional_risk_score) AS mean_risk, max(regional_risk_score) AS max_risk,
       median(regional_risk_score) AS median_risk, quantile_cont(regional_risk_score, 0.95) AS p95_risk
FROM ({REGIONAL_RISK_SCORES}) GROUP BY {MARKET}"""

REGIONAL_RISK_REPORT = f"""
SELECT {MARKET}, {_distribution_sql("regional_risk", (20, 40, 60))}, 100 * low_days / day_count AS low_pct,
       avg(sync_stress) AS avg_sync_stress, avg(compression_agree) AS avg_compression_agree,
       avg(volatility_cohere) AS avg_volatility_cohere, avg(price_sync) AS avg_price_sync,
       avg(stressed_azs) AS avg_stressed_azs,
       mean_risk BETWEEN 10 - 1e-9 AND 20 + 1e-9 AND low_pct > 80 + 1e-9 AND max_risk < 40 - 1e-9 AS ready
FROM ({REGIONAL_RISK_JOB}) GROUP BY {MARKET}"""

RISK_CATEGORY_COUNTS = f"""
SELECT {MARKET}, {_CATEGORIES}[category_rank] AS risk_category, category_rank,
       count(*) FILTER (own_category = {_CATEGORIES}[category_rank]) AS time_count
FROM (SELECT {MARKET}, risk_category AS own_category, unnest([1, 2, 3, 4, 5]) AS category_rank
      FROM ({REGIONAL_RISK_SCORES}))
GROUP BY {MARKET}, category_rank"""

RISK_VERSION_COMPARISON = " UNION ALL ".join(
    f"""
SELECT {MARKET}, '{version}' AS version, {_distribution_sql("risk", edges)}
FROM (SELECT {MARKET}, avg({score_col}) AS risk FROM ({source_query}) GROUP BY {MARKET}, ts::DATE) GROUP BY {MARKET}"""
    for version, score_col, source_query, edges in (
        ("v2.1", "regional_risk_score", REGIONAL_RISK_SCORES, (20, 40, 60)),
        ("v2.0", "legacy_score", REGIONAL_RISK_LEGACY, (30, 50, 70)),
    )
)

RISK_COMPONENT_CONTRIBUTION = f"""
WITH parts AS (
    SELECT {MARKET}, ts::DATE AS date,
           unnest(['sync_stress', 'compression_agree', 'deviation_cohere', 'absolute_compression',
                   'volatility_instability', 'price_divergence']) AS component,
           unnest([0.35, 0.25, 0.05, 0.15, 0.10, 0.10])::DOUBLE AS weight,
           unnest([sync_stress, compression_agree, deviation_cohere, {_ABSOLUTE_COMPRESSION},
                   100 - volatility_cohere, 100 - price_sync]) AS value
    FROM ({REGIONAL_RISK_SCORES}))
SELECT {MARKET}, component, weight, avg(daily) AS mean_value, weight * avg(daily) AS contribution
FROM (SELECT * EXCLUDE (value), avg(value) AS daily FROM parts GROUP BY ALL) GROUP BY {MARKET}, component, weight"""

RISK_COMPONENT_CORRELATION = f"""
SELECT {MARKET}, component, count(*) AS day_count,
       CASE WHEN max(value) - min(value) >= 1e-9 AND max(regional_risk) - min(regional_risk) >= 1e-9
            THEN corr(value, regional_risk) END AS correlation
FROM (SELECT {MARKET}, regional_risk, unnest(['sync_stress', 'compression_agree', 'volatility_cohere']) AS component,
             unnest([sync_stress, compression_agree, volatility_cohere]) AS value
      FROM ({REGIONAL_RISK_JOB}))
GROUP BY {MARKET}, component"""

DAILY_RISK_HISTOGRAM = histogram_sql(REGIONAL_RISK_JOB, MARKET, "regional_risk")

DAILY_RISK_DECISIONS = f"""
SELECT {MARKET}, date, regional_risk, {band_sql("regional_risk", (20, 40, 60), _ACTIONS)} AS action,
       {band_sql("regional_risk", (20, 40, 60), ("HIGH", "MODERATE", "LOW", "CRITICAL"))} AS confidence
FROM ({REGIONAL_RISK_JOB})"""

LATEST_RISK_DECISION = f"""
SELECT {MARKET}, date, regional_risk, (max(date) OVER () - date)::INT AS days_behind, {_RECOMMENDATION} AS action
FROM ({REGIONAL_RISK_JOB}) QUALIFY date = max(date) OVER (PARTITION BY {MARKET})"""

REGIONAL_ALERT_VALIDATION = f"""
SELECT {POOL}, date, anomaly_risk, regional_risk, sync_stress,
       CASE WHEN regional_risk IS NULL THEN 'unscored' WHEN regional_risk < 20 - 1e-9 THEN 'unconfirmed'
            ELSE 'confirmed' END AS verdict
FROM ({DAILY_EXTERNAL_RISK}) LEFT JOIN ({REGIONAL_RISK_JOB}) USING ({MARKET}, date) WHERE anomaly_risk > 40 + 1e-9"""

REGIONAL_POLICY_BACKTEST = f"""
WITH days AS (
    SELECT {POOL}, ts::DATE AS date, 24 * avg(spot_price) AS spot_cost, 24 * avg(ondemand_price) AS list_cost,
           bool_or(price_ratio >= 0.70 - 1e-9) AS is_stressed
    FROM ({VALID_POLLS}) WHERE split = 'test' GROUP BY ALL),
choices AS (
    SELECT *, regional_risk < threshold - 1e-9 AS is_on_spot
    FROM (SELECT {MARKET}, date + 1 AS date, regional_risk, unnest([20, 40, 60]) AS threshold
          FROM ({REGIONAL_RISK_JOB})))
SELECT {POOL}, threshold, count(*) AS day_count, count(*) FILTER (is_on_spot) AS spot_days,
       sum(if(is_on_spot, spot_cost, list_cost)) AS policy_cost, sum(list_cost) AS ondemand_cost,
       100 * (1 - policy_cost / ondemand_cost) AS savings_pct, count(*) FILTER (is_stressed) AS stressed_days,
       count(*) FILTER (is_stressed AND is_on_spot) AS exposed_days
FROM days JOIN choices USING ({MARKET}, date) GROUP BY {POOL}, threshold"""

"""DuckDB SQL for the exact queries in `profiles`."""

from spotgauge.plans.inputs_sql import (
    MARKET,
    POOL,
    STANDARD_POLLS,
    TRAINING_POLLS,
    VALID_MESSAGES,
    VALID_POLLS,
    exact_mean_sql,
    exact_std_sql,
)


def _percentiles_sql(column: str, prefix: str, *percentiles: int) -> str:
    return ", ".join(
        f"quantile_cont({column}, {p / 100}) AS {prefix}_p{p:02d}" for p in percentiles
    )


def _moments_sql(column: str, prefix: str) -> str:
    return f"{exact_mean_sql(column)} AS {prefix}_mean, {exact_std_sql(column)} AS {prefix}_std"


_SPLIT_ROW_COUNTS = "count(*) FILTER (split = 'train') AS train_rows, count(*) FILTER (split = 'test') AS test_rows"

DATASET_PROFILE = f"""
SELECT region, split, count(*) AS row_count, count(DISTINCT (instance_type, az)) AS pool_count,
       count(DISTINCT az) AS zone_count, count(DISTINCT instance_type) AS type_count,
       min(ts) AS first_ts, max(ts) AS last_ts,
       (epoch_us(max(ts)) - epoch_us(min(ts))) // 86400000000 AS span_days, count(DISTINCT ts::DATE) AS day_count
FROM ({STANDARD_POLLS}) GROUP BY region, split"""

LEAKAGE_CHECK = f"""
SELECT {POOL}, {_SPLIT_ROW_COUNTS},
       count(DISTINCT date) FILTER (split = 'train') AS train_days,
       count(DISTINCT date) FILTER (split = 'test') AS test_days,
       count(DISTINCT date) FILTER (splits = 2) AS overlap_days,
       min(date) FILTER (splits = 2) AS first_overlap, max(date) FILTER (splits = 2) AS last_overlap
FROM (SELECT *, ts::DATE AS date, count(DISTINCT split) OVER (PARTITION BY {POOL}, ts::DATE) AS splits
      FROM ({STANDARD_POLLS}) WHERE split IN ('train', 'test'))
GROUP BY {POOL}"""

MOST_OBSERVED_POOL = f"""
SELECT * FROM (SELECT {POOL}, {_SPLIT_ROW_COUNTS} FROM ({STANDARD_POLLS}) GROUP BY {POOL})
WHERE train_rows > 0 QUALIFY row_number() OVER (PARTITION BY region ORDER BY train_rows DESC, instance_type, az) = 1"""

DAILY_POOL_PRICES = f"""
SELECT {POOL}, split, ts::DATE AS date, count(*) AS row_count, count(DISTINCT ts) AS time_count,
       avg(price_ratio) AS actual_ratio, avg(spot_price) AS actual_spot, avg(ondemand_price) AS on_demand
FROM ({STANDARD_POLLS}) GROUP BY ALL"""

MARKET_ZONE_INVENTORY = f"""
SELECT {MARKET}, (count(*) FILTER (train_rows > 0))::INT AS zone_count,
       coalesce(list(az ORDER BY az) FILTER (train_rows > 0), []) AS zones,
       coalesce(list(az ORDER BY az) FILTER (train_rows = 0), []) AS new_zones,
       coalesce(list(az ORDER BY az) FILTER (test_rows = 0), []) AS silent_zones
FROM (SELECT {POOL}, {_SPLIT_ROW_COUNTS} FROM ({STANDARD_POLLS}) GROUP BY {POOL})
WHERE train_rows + test_rows > 0 GROUP BY {MARKET}"""

POOL_CONTEXT = f"""
SELECT {POOL}, count(*) AS row_count,
       {_percentiles_sql("price_ratio", "ratio", 50, 70, 75, 80, 85, 90, 92, 95)}, {_moments_sql("price_ratio", "ratio")},
       {_percentiles_sql("spot_price", "price", 50, 75, 85, 90, 93, 95)}, {_moments_sql("spot_price", "price")},
       {_percentiles_sql("discount", "discount", 5, 8, 10, 25, 50)}, avg(discount) AS discount_mean
FROM ({VALID_POLLS}) GROUP BY {POOL} HAVING count(*) >= 100"""

ZONE_DISCOUNT_BASELINE = f"""
SELECT {POOL}, count(*) AS row_count, {_moments_sql("discount", "discount")}, median(discount) AS discount_median,
       {_percentiles_sql("discount", "discount", 5, 95)}
FROM ({TRAINING_POLLS}) GROUP BY {POOL}"""

POOL_RATIO_BASELINE = f"""
SELECT {POOL}, count(price_ratio) AS ratio_count, {_moments_sql("price_ratio", "ratio")},
       median(price_ratio) AS ratio_median
FROM ({TRAINING_POLLS}) GROUP BY {POOL}"""

REFRESH_POOL_MOMENTS = f"""
SELECT {POOL}, count(obs_id) AS history_rows, count(msg_id) AS feed_rows,
       {_moments_sql("price_ratio", "ratio")}, {_moments_sql("spot_price", "price")}
FROM (({VALID_POLLS}) UNION ALL BY NAME ({VALID_MESSAGES})) GROUP BY {POOL}"""

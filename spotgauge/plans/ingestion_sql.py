"""DuckDB SQL for the queries in `ingestion`."""

from spotgauge.plans.feature_sets_sql import production_features_sql
from spotgauge.plans.inputs_sql import (
    POOL,
    STANDARD_POLLS,
    TEST_POLLS,
    TRAINING_POLLS,
    VALID_MESSAGES,
    VALID_POLLS,
)


def _split_lines_sql(table: str) -> str:
    return f"""
SELECT *, (length(line_text) - length(replace(line_text, '"', ''))) % 2 = 0 AS quotes_closed,
       list_transform(
           regexp_extract_all(if(line_no = 1, ltrim(line_text, chr(65279)), line_text) || ',',
                              '("(?:[^"]|"")*"|[^,]*),', 1),
           lambda field: nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')) AS fields
FROM {table}"""


def _header_cells_sql(table: str) -> str:
    return f"""
SELECT file_id, len(fields) AS width, generate_subscripts(fields, 1)::INT AS place, lower(trim(unnest(fields))) AS cell
FROM ({_split_lines_sql(table)}) WHERE line_no = 1 AND quotes_closed"""


def _parse_decimal_sql(expr: str) -> str:
    return f"""CASE WHEN regexp_full_match(trim({expr}), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                     AND isfinite(try_cast({expr} AS DOUBLE)) THEN try_cast({expr} AS DOUBLE) END"""


_DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_TARGET_COLUMNS = ("ts", "spot", "ondemand", "type", "az", "region")

_PRICE_LAYOUTS = f"""
WITH cells AS (
    SELECT *, CASE WHEN contains(cell, 'time') OR contains(cell, 'date') THEN 'ts'
                   WHEN contains(cell, 'spot') AND contains(cell, 'price') THEN 'spot'
                   WHEN regexp_matches(cell, 'on[_-]?demand') THEN 'ondemand'
                   WHEN contains(cell, 'instance') AND contains(cell, 'type') THEN 'type'
                   WHEN cell IN ('az', 'availability_zone', 'availabilityzone') THEN 'az'
                   WHEN cell = 'region' THEN 'region' END AS target
    FROM ({_header_cells_sql("export_lines")})),
headers AS (
    SELECT file_id, width, count(target) > count(DISTINCT target) AS is_ambiguous,
           count(DISTINCT target) FILTER (target <> 'region') AS needed,
           {", ".join(f"min(place) FILTER (target = '{target}') AS {target}_position" for target in _TARGET_COLUMNS)}
    FROM cells GROUP BY file_id, width),
files AS (
    SELECT file_id, count(*) FILTER (line_no > 1 AND line_text <> '') AS data_lines FROM export_lines GROUP BY ALL)
SELECT file_id, CASE WHEN is_ambiguous THEN 'ambiguous' WHEN needed = 5 THEN 'ok' ELSE 'missing_column' END AS status,
       {", ".join(f"{target}_position" for target in _TARGET_COLUMNS)}, data_lines, width
FROM files LEFT JOIN headers USING (file_id)"""

_VALIDATED_LINES = f"""
WITH typed AS (
    SELECT file_id, line_no, line_text, status, quotes_closed AND len(fields) <= width AS well_formed,
           CASE WHEN regexp_full_match(trim(fields[ts_position]), '{_DATE}[ T]{_TIME}(Z|[+]00:00)?')
                THEN try_cast(trim(fields[ts_position])[:19] AS TIMESTAMP) END AS ts,
           fields[region_position] AS stated_region, fields[type_position] AS instance_type, fields[az_position] AS az,
           {_parse_decimal_sql("fields[spot_position]")} AS spot_price, {_parse_decimal_sql("fields[ondemand_position]")} AS ondemand_price
    FROM ({_split_lines_sql("export_lines")}) JOIN ({_PRICE_LAYOUTS}) USING (file_id)
    WHERE line_no > 1 AND line_text <> ''),
placed AS (
    SELECT *, CASE WHEN count(stated_region) FILTER (well_formed) OVER (PARTITION BY file_id) > 0 THEN stated_region
                   ELSE nullif(regexp_extract(az, '^[a-z]+-[a-z]+-[0-9]+'), '') END AS region
    FROM typed)
SELECT *, CASE WHEN status <> 'ok' THEN 'bad_file'
               WHEN NOT well_formed THEN 'malformed'
               WHEN ts IS NULL THEN 'bad_time'
               WHEN spot_price IS NULL OR ondemand_price IS NULL THEN 'bad_price'
               WHEN spot_price <= 0 OR spot_price >= 10 OR ondemand_price <= 0 THEN 'price_range'
               WHEN region IS NULL OR instance_type IS NULL OR az IS NULL THEN 'no_pool' END AS reason
FROM placed"""

ARCHIVE_IMPORT_JOB = f"""
WITH files AS (
    SELECT file_id, sum(max(line_no)) OVER (ORDER BY min(file_name), file_id) - max(line_no) AS lines_before
    FROM export_lines GROUP BY file_id)
SELECT obs_id AS source_id, 0::BIGINT AS line_no, obs_id, ts, {POOL},
       if(isfinite(spot_price), spot_price, NULL) AS spot_price,
       if(isfinite(ondemand_price), ondemand_price, NULL) AS ondemand_price, split
FROM spot_prices
UNION ALL
SELECT file_id, line_no, ((SELECT coalesce(max(obs_id), 0) FROM spot_prices) + 2 * (lines_before + line_no))::BIGINT,
       ts, {POOL}, spot_price, ondemand_price, 'train'
FROM ({_VALIDATED_LINES}) JOIN files USING (file_id)
WHERE status = 'ok' AND well_formed AND ts IS NOT NULL AND spot_price IS NOT NULL"""

INGEST_PRICE_EXPORTS = f"""
SELECT file_id, line_no, ts, {POOL}, instance_type || '_' || az AS pool_id, spot_price, ondemand_price,
       least(spot_price / ondemand_price, 10) AS price_ratio, greatest(1 - price_ratio, 0) AS discount
FROM ({_VALIDATED_LINES}) WHERE reason IS NULL"""

INGEST_EVENT_CALENDARS = f"""
WITH cells AS (
    SELECT *, min(place) FILTER (contains(cell, 'date')) OVER (PARTITION BY file_id) AS date_place
    FROM ({_header_cells_sql("calendar_lines")})),
headers AS (
    SELECT file_id, width, date_place,
           min(place) FILTER (place <> date_place AND regexp_matches(cell, 'event|name')) AS name_place
    FROM cells GROUP BY ALL)
SELECT file_id, line_no, try_cast(trim(fields[date_place]) AS TIMESTAMP) AS event_date, fields[name_place] AS event_name
FROM ({_split_lines_sql("calendar_lines")}) JOIN headers USING (file_id)
WHERE line_no > 1 AND quotes_closed AND len(fields) <= width AND event_date IS NOT NULL
  AND regexp_full_match(trim(fields[date_place]), '{_DATE}( {_TIME})?')"""

EXPORT_HEADER_AUDIT = f"SELECT * EXCLUDE (width) FROM ({_PRICE_LAYOUTS})"

EXPORT_REJECTED_LINES = f"SELECT file_id, line_no, reason, line_text FROM ({_VALIDATED_LINES}) WHERE reason IS NOT NULL"

STANDARDIZE_PRICES = STANDARD_POLLS

VALID_PRICES = f"""
SELECT obs_id, ts, {POOL}, pool_id, split, spot_price, ondemand_price, price_ratio, discount FROM ({VALID_POLLS})"""

PRICE_QUALITY_AUDIT = """
SELECT region, split,
       CASE WHEN ts IS NULL THEN 'no_time'
            WHEN isfinite(spot_price) IS NOT TRUE THEN 'no_spot'
            WHEN isfinite(ondemand_price) IS NOT TRUE THEN 'no_ondemand'
            WHEN spot_price <= 0 OR spot_price >= 10 THEN 'spot_range'
            WHEN ondemand_price <= 0 THEN 'ondemand_range'
            WHEN region IS NULL OR instance_type IS NULL OR az IS NULL THEN 'no_pool'
            ELSE 'valid' END AS verdict,
       count(*) AS row_count, count(*) / sum(count(*)) OVER (PARTITION BY region, split) AS share
FROM spot_prices GROUP BY region, split, verdict"""

DROP_OVERLAPPING_TEST_ROWS = f"""
SELECT obs_id, ts, {POOL}, spot_price, ondemand_price
FROM (SELECT *, ts::DATE AS date FROM ({TEST_POLLS}))
ANTI JOIN (SELECT {POOL}, ts::DATE AS date FROM ({TRAINING_POLLS})) USING ({POOL}, date)"""

MERGE_FEED_INTO_HISTORY = f"""
WITH history AS (
    SELECT * FROM ({VALID_POLLS}) QUALIFY row_number() OVER (PARTITION BY {POOL}, ts ORDER BY obs_id DESC) = 1),
feed AS (
    SELECT * FROM ({VALID_MESSAGES})
    QUALIFY row_number() OVER (PARTITION BY {POOL}, ts ORDER BY received_at DESC, msg_id DESC) = 1)
SELECT {POOL}, ts, coalesce(feed.spot_price, history.spot_price) AS spot_price,
       coalesce(feed.ondemand_price, history.ondemand_price) AS ondemand_price,
       CASE WHEN msg_id IS NULL THEN 'kept' WHEN obs_id IS NULL THEN 'inserted' ELSE 'updated' END AS origin
FROM history FULL JOIN feed USING ({POOL}, ts)"""

ORDERED_HISTORY_JOB = f"""
SELECT *, row_number() OVER pool AS row_no, lag(spot_price, 24) OVER pool AS spot_lag_24,
       if(row_no >= 24, avg(spot_price) OVER (pool ROWS 23 PRECEDING), NULL) AS spot_roll_mean_24
FROM (SELECT obs_id AS source_id, 0::BIGINT AS line_no, {POOL}, ts, spot_price FROM ({VALID_POLLS})
      UNION ALL SELECT file_id, line_no, {POOL}, ts, spot_price FROM ({INGEST_PRICE_EXPORTS}))
WINDOW pool AS (PARTITION BY {POOL} ORDER BY ts, line_no, source_id)"""

ORDERED_HISTORY_FEATURES = production_features_sql(
    f"""
SELECT *, greatest(1 - spot_price / ondemand_price, 0) AS discount
FROM (SELECT obs_id AS source_id, 0::BIGINT AS line_no, {POOL}, ts, spot_price, ondemand_price FROM ({VALID_POLLS})
      UNION ALL SELECT file_id, line_no, {POOL}, ts, spot_price, ondemand_price FROM ({INGEST_PRICE_EXPORTS}))""",
    "source_id, line_no",
    order="line_no, source_id",
)


def _manifest_entry_sql(
    table_name: str, source_table: str, output_sql: str, timestamp_expr: str
) -> str:
    return f"""
SELECT '{table_name}' AS table_name, (SELECT count(*) FROM {source_table}) AS lines_read, count(*) AS rows_written,
       min({timestamp_expr}) AS first_ts, max({timestamp_expr}) AS last_ts,
       (epoch_us(last_ts) - epoch_us(first_ts)) // 86400000000 AS span_days
FROM ({output_sql})"""


DELIVERY_LOAD_MANIFEST = f"""
{_manifest_entry_sql("prices", "export_lines", INGEST_PRICE_EXPORTS, "ts")}
UNION ALL {_manifest_entry_sql("quarantine", "export_lines", EXPORT_REJECTED_LINES, "NULL::TIMESTAMP")}
UNION ALL {_manifest_entry_sql("calendar", "calendar_lines", INGEST_EVENT_CALENDARS, "event_date")}"""

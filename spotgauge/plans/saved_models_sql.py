"""DuckDB SQL for the model-independent parts of the queries in `saved_models`: new polls and their features."""

from spotgauge.plans.anomalies_sql import CONTROL_CHART
from spotgauge.plans.feature_sets_sql import (
    CLASSIFIER_FEATURES,
    PRICE_MODEL_FEATURES,
    RISK_LABELS,
)
from spotgauge.plans.inputs_sql import POOL, TEST_POLLS, VALID_MESSAGES

# ID offset for new polls, so their IDs are greater than every ID in the archive.
_FIRST_NEW_ID = 1 << 60

NEW_POLLS = f"""
SELECT * FROM ({VALID_MESSAGES})
LEFT JOIN (SELECT {POOL}, max(ts) AS archive_end FROM ({TEST_POLLS}) GROUP BY ALL) USING ({POOL})
WHERE archive_end IS NULL OR ts > archive_end"""


def _new_polls_sql(query: str) -> str:
    """Rewrite `query` to append the new polls to the archive's test split and return only the rows for those polls."""
    rewritten_query = query.replace("FROM spot_prices", "FROM continued")
    return f"""
WITH continued AS MATERIALIZED (
    SELECT * FROM spot_prices UNION ALL
    SELECT msg_id + {_FIRST_NEW_ID}, ts, {POOL}, spot_price, ondemand_price, 'test' FROM ({NEW_POLLS}))
SELECT obs_id - {_FIRST_NEW_ID} AS msg_id, * EXCLUDE (obs_id) FROM ({rewritten_query}) WHERE obs_id >= {_FIRST_NEW_ID}"""


NEW_POLL_PRICE_FEATURES = f"""
SELECT *, lead(price_ratio) OVER (PARTITION BY {POOL} ORDER BY ts, msg_id) AS next_ratio
FROM ({_new_polls_sql(PRICE_MODEL_FEATURES)})"""

NEW_POLL_RISK_FEATURES = _new_polls_sql(
    f"SELECT * FROM ({CLASSIFIER_FEATURES}) LEFT JOIN (SELECT obs_id, risk_label FROM ({RISK_LABELS})) USING (obs_id)"
)

NEW_POLL_CONTROL_CHART = _new_polls_sql(CONTROL_CHART)

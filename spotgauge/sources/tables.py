"""The input tables and their schemas."""

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from spotgauge.keys import MARKET_SCHEMA, POOL_SCHEMA

# A single path, or several with the same schema, such as one per delivery period.
Paths = str | list[str]


def to_path_list(paths: Paths) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def fingerprint(*tables: DataFrame) -> str:
    """Return a hash that changes whenever a non-empty file in any of the tables is added, removed or rewritten."""
    file_hash = xxhash64(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    ).alias("file")
    digests = [
        table.select(file_hash).distinct().agg(bit_xor("file")).first()[0]
        for table in tables
    ]
    return hashlib.sha256(repr(digests).encode()).hexdigest()[:16]


@dataclass(frozen=True)
class InputTable:
    """A Parquet input. It is always read with its declared schema, never an inferred one."""

    name: str
    schema: str

    def read(self, spark: SparkSession, paths: Paths) -> DataFrame:
        return spark.read.schema(self.schema).parquet(*to_path_list(paths))

    @property
    def file_name(self) -> str:
        return f"{self.name}.parquet"

    def path_in(self, data_dir: str) -> str:
        return f"{data_dir}/{self.file_name}"

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from `data_dir` using its default file name."""
        return self.read(spark, self.path_in(data_dir))


_POLL_SCHEMA = (
    f"ts timestamp_ntz, {POOL_SCHEMA}, spot_price double, ondemand_price double"
)
_LINES_SCHEMA = "file_id bigint, file_name string, line_no bigint, line_text string"

SPOT_PRICES = InputTable("spot_prices", f"obs_id bigint, {_POLL_SCHEMA}, split string")
PRICE_FEED = InputTable(
    "price_feed",
    f"msg_id bigint, received_at timestamp_ntz, {_POLL_SCHEMA}, note string",
)
EXPORT_LINES = InputTable("export_lines", _LINES_SCHEMA)
CALENDAR_LINES = InputTable("calendar_lines", _LINES_SCHEMA)
STRESS_EVENTS = InputTable(
    "stress_events", "event_date timestamp_ntz, event_name string"
)
WATCHLIST = InputTable("watchlist", f"fleet_id bigint, {MARKET_SCHEMA}")
PRICE_FORECASTS = InputTable(
    "price_forecasts",
    f"forecast_id bigint, forecast_date date, {POOL_SCHEMA}, predicted_ratio double",
)
OUTSIDE_RISK = InputTable(
    "outside_risk",
    f"report_id bigint, risk_date date, {POOL_SCHEMA}, anomaly_risk double",
)
MEMBER_SCORES = InputTable(
    "member_scores",
    "obs_id bigint, ratio_trees double, ratio_linear double, "
    "prob_forest double, prob_boosted double, prob_logistic double, normality double",
)

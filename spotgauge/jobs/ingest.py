"""Idempotent ingestion of price and calendar files. Each file is loaded once, even if it is redelivered."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spotgauge.keys import POOL_SCHEMA
from spotgauge.operators import exports
from spotgauge.operators.skew import LookupTable
from spotgauge.sources.csv_folder import read_lines
from spotgauge.sources.scratch import scratch_scope
from spotgauge.sources.store import Store, Table
from spotgauge.sources.tables import Paths

logger = logging.getLogger(__name__)

_LINEAGE_SCHEMA = "file_id bigint, line_no bigint"
_FILE_LEDGER_SCHEMA = (
    "file_id bigint, file_name string, status string, data_lines bigint"
)

PRICE_FILES = Table("price_files", _FILE_LEDGER_SCHEMA)
PRICES = Table(
    "prices",
    f"{_LINEAGE_SCHEMA}, ts timestamp_ntz, {POOL_SCHEMA}, pool_id string, "
    "spot_price double, ondemand_price double, price_ratio double, discount double",
)
QUARANTINE = Table("quarantine", f"{_LINEAGE_SCHEMA}, reason string, line_text string")

CALENDAR_FILES = Table("calendar_files", _FILE_LEDGER_SCHEMA)
CALENDAR = Table(
    "calendar", f"{_LINEAGE_SCHEMA}, event_date timestamp_ntz, event_name string"
)


@scratch_scope()
def load_price_folder(spark: SparkSession, folder: Paths, output: str) -> DataFrame:
    """Load price CSV files from a folder and return the price table."""
    return load_price_lines(read_lines(spark, folder), output)


@scratch_scope()
def load_calendar_folder(spark: SparkSession, folder: Paths, output: str) -> DataFrame:
    """Load calendar CSV files from a folder and return the calendar table."""
    return load_calendar_lines(read_lines(spark, folder), output)


@scratch_scope()
def load_price_lines(lines: DataFrame, output: str) -> DataFrame:
    """Register new files in `PRICE_FILES`, appending their valid lines to `PRICES` and the rest to `QUARANTINE`."""
    store = Store(lines.sparkSession, output)
    layouts = register_new_files(store, PRICE_FILES, exports.price_layouts(lines))
    parsed = exports.parse_price_lines(lines, layouts)
    store.append(PRICES, exports.accepted_prices(parsed))
    store.append(QUARANTINE, exports.rejected_lines(parsed))
    store.commit()
    return store.read(PRICES)


@scratch_scope()
def load_calendar_lines(lines: DataFrame, output: str) -> DataFrame:
    """Register new files in `CALENDAR_FILES`, even those with no date column, and append their events to `CALENDAR`."""
    store = Store(lines.sparkSession, output)
    layouts = register_new_files(store, CALENDAR_FILES, exports.calendar_layouts(lines))
    store.append(CALENDAR, exports.calendar_events(lines, layouts))
    store.commit()
    return store.read(CALENDAR)


def register_new_files(store: Store, ledger: Table, layouts: DataFrame) -> LookupTable:
    """Register files that are not yet in `ledger` and return their layouts."""
    new_files = LookupTable.of(
        layouts.join(store.read(ledger), "file_id", "left_anti"), ["file_id"]
    )
    store.append(ledger, new_files.facts)
    rejected_count = new_files.facts.where(col("status") != exports.OK).count()
    if rejected_count:
        logger.warning(
            "%d delivered files have an unusable header; see the table %s",
            rejected_count,
            ledger.name,
        )
    return new_files

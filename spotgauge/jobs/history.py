"""Price history tables: the cleaned archive, and one price per pool and timestamp, upserted from the feed."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, max_by, struct, trunc, when
from pyspark.sql.types import StructType

from spotgauge.keys import POOL, POOL_SCHEMA
from spotgauge.operators.cleaning import filter_valid, with_date
from spotgauge.sources.sinks import get_current_output, replacing_output
from spotgauge.sources.store import Store, Table, get_distinct_dates
from spotgauge.sources.tables import PRICE_FEED, SPOT_PRICES, Paths

# `received_at` and `msg_id` identify the message that set the prices, so a stale message cannot overwrite them.
HISTORY = Table(
    "history",
    f"{POOL_SCHEMA}, ts timestamp_ntz, spot_price double, ondemand_price double, origin string, "
    "received_at timestamp_ntz, msg_id bigint, date date",
)
KEPT = "kept"
INSERTED = "inserted"
UPDATED = "updated"

_VALID_SCHEMA = (
    f"obs_id bigint, ts timestamp_ntz, {POOL_SCHEMA}, pool_id string, split string, "
    "spot_price double, ondemand_price double, price_ratio double, discount double"
)
_KEY_COLUMNS = (*POOL, "ts")
_PRICE_COLUMNS = ("spot_price", "ondemand_price")


def write_valid_prices(spark: SparkSession, prices: Paths, output: str) -> DataFrame:
    """Overwrite `valid_prices` with the strictly validated archive, partitioned by region and month, and return it."""
    columns = StructType.fromDDL(_VALID_SCHEMA).names
    # Partition paths cannot represent every string (e.g. an empty one), so the region is also kept in the data files.
    partition_columns = {
        "in_region": col("region"),
        "month": trunc(col("ts").cast("date"), "month"),
    }
    valid_prices = (
        filter_valid(SPOT_PRICES.read(spark, prices))
        .select(*columns)
        .withColumns(partition_columns)
    )
    with replacing_output(spark, output) as out:
        return out.table("valid_prices", valid_prices, *partition_columns).select(
            *columns
        )


def read_valid_month(
    spark: SparkSession, output: str, region: str, month: dt.date
) -> DataFrame:
    """Read one region and month from the latest `write_valid_prices` output, pruning all other partitions."""
    reader = spark.read.schema(f"{_VALID_SCHEMA}, in_region string, month date")
    # Spark stores an empty partition value as null.
    partition_filter = col("in_region").eqNullSafe(region or None) & (
        col("month") == month.replace(day=1)
    )
    valid_prices = reader.parquet(
        get_current_output(spark, output).path("valid_prices")
    )
    return valid_prices.where(partition_filter).drop("in_region", "month")


def start_history(spark: SparkSession, prices: Paths, output: str) -> DataFrame:
    """Initialize the history, if absent, with the archive's last loaded price per pool and timestamp, and return it."""
    store = Store(spark, output)
    if not store.version:
        latest_price_aggs = [
            max_by(name, "obs_id").alias(name) for name in _PRICE_COLUMNS
        ]
        deduplicated = (
            filter_valid(SPOT_PRICES.read(spark, prices))
            .groupBy(*_KEY_COLUMNS)
            .agg(*latest_price_aggs)
        )
        initial_rows = with_date(deduplicated).withColumn("origin", lit(KEPT))
        store.replace(
            HISTORY,
            store.read(HISTORY).unionByName(initial_rows, allowMissingColumns=True),
        )
        store.commit()
    return store.read(HISTORY)


def merge_feed(spark: SparkSession, feed: Paths, output: str) -> DataFrame:
    """Upsert feed messages into the history, rewriting only the affected dates, and return the history.

    The last received message per pool and timestamp takes precedence, so the merge is idempotent and batches can be
    applied in any order.
    """
    store = Store(spark, output)
    messages = with_date(filter_valid(PRICE_FEED.read(spark, feed))).withColumn(
        "origin", lit(INSERTED)
    )
    dates = get_distinct_dates(messages)
    candidates = store.read(HISTORY, dates).unionByName(
        messages.select(*HISTORY.columns)
    )
    merged = candidates.groupBy(*_KEY_COLUMNS, "date").agg(
        F.max(struct("received_at", "msg_id", *_PRICE_COLUMNS)).alias("winner"),
        bool_or(col("origin") != INSERTED).alias("in_archive"),
    )
    origin = (
        when(col("winner.msg_id").isNull(), KEPT)
        .when(col("in_archive"), UPDATED)
        .otherwise(INSERTED)
    )
    store.replace(
        HISTORY,
        merged.select(*_KEY_COLUMNS, "date", "winner.*", origin.alias("origin")),
        dates,
    )
    store.commit()
    return store.read(HISTORY)

"""Per-pool mean and standard deviation of ratio and price, updated from the feed without rescanning history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, sqrt, try_divide

from spotgauge.functions.numeric import coalesce_zero, steady_mean, stable_std
from spotgauge.keys import POOL, POOL_SCHEMA
from spotgauge.operators.cleaning import filter_valid, clean_messages, with_date
from spotgauge.sources.scratch import materialize, scratch_scope
from spotgauge.sources.store import Store, Table, get_distinct_dates
from spotgauge.sources.tables import PRICE_FEED, SPOT_PRICES, Paths

_MEASURES = {"ratio": "price_ratio", "price": "spot_price"}

# Scatter is the sum of squared deviations from the mean (M2). Unlike a raw sum of squares, it merges without losing
# precision.
MOMENTS = Table(
    "moments",
    f"{POOL_SCHEMA}, history_rows bigint, feed_rows bigint, "
    "ratio_mean double, ratio_scatter double, price_mean double, price_scatter double",
)
PROCESSED_MESSAGES = Table("counted_messages", "msg_id bigint, date date")


def start_moments(spark: SparkSession, prices: Paths, output: str) -> DataFrame:
    """Initialize the statistics from the archive if none are stored, and return them."""
    store = Store(spark, output)
    if not store.version:
        _merge_moments(
            store, filter_valid(SPOT_PRICES.read(spark, prices)), "history_rows"
        )
        store.commit()
    return _read_statistics(store)


@scratch_scope()
def add_feed(spark: SparkSession, feed: Paths, output: str) -> DataFrame:
    """Merge unprocessed feed messages into the stored statistics and return the result."""
    store = Store(spark, output)
    _merge_moments(
        store, register_new_messages(store, PRICE_FEED.read(spark, feed)), "feed_rows"
    )
    store.commit()
    return _read_statistics(store)


def register_new_messages(store: Store, feed: DataFrame) -> DataFrame:
    """Return valid, unprocessed messages and mark them as processed on the store's next commit."""
    processed = store.read(
        PROCESSED_MESSAGES, get_distinct_dates(with_date(filter_valid(feed)))
    )
    new_messages = with_date(clean_messages(feed)).join(
        processed, "msg_id", "left_anti"
    )
    new_messages = materialize(
        new_messages.select(
            "msg_id", "date", *POOL, "spot_price", "price_ratio", "discount"
        )
    )
    store.append(PROCESSED_MESSAGES, new_messages)
    return new_messages


def _merge_moments(store: Store, observations: DataFrame, count_column: str) -> None:
    """Merge `observations` into the stored moments using the pairwise update of Chan, Golub and LeVeque (1979)."""
    old_count = coalesce_zero(col("history_rows") + col("feed_rows"))
    new_count = coalesce_zero("new_rows")
    new_weight = new_count / (old_count + new_count)
    aggregates = [count("*").alias("new_rows")]
    merged = {}
    for name, column in _MEASURES.items():
        mean, scatter = f"{name}_mean", f"{name}_scatter"
        aggregates.append(steady_mean(column).alias(f"new_{mean}"))
        aggregates.append(
            (count("*") * F.pow(stable_std(column, population=True), 2)).alias(
                f"new_{scatter}"
            )
        )
        delta = col(f"new_{mean}") - col(mean)
        merged[mean] = coalesce(col(mean) + delta * new_weight, mean, f"new_{mean}")
        merged[scatter] = (
            coalesce_zero(scatter)
            + coalesce_zero(f"new_{scatter}")
            + coalesce_zero(delta * delta * old_count * new_weight)
        )
    counts = {
        name: coalesce_zero(name) + (new_count if name == count_column else 0)
        for name in ("history_rows", "feed_rows")
    }
    joined = store.read(MOMENTS).join(
        observations.groupBy(*POOL).agg(*aggregates), list(POOL), "full"
    )
    store.replace(MOMENTS, joined.withColumns(merged | counts))


def _read_statistics(store: Store) -> DataFrame:
    degrees_of_freedom = col("history_rows") + col("feed_rows") - 1
    columns = []
    for name in _MEASURES:
        columns += [
            f"{name}_mean",
            sqrt(try_divide(f"{name}_scatter", degrees_of_freedom)).alias(
                f"{name}_std"
            ),
        ]
    return store.read(MOMENTS).select(*POOL, "history_rows", "feed_rows", *columns)

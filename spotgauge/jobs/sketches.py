"""Context percentiles per pool, updated incrementally from the feed without rescanning history.

Each pool has one KLL sketch (Karnin, Lang and Liberty, 2016) per measure. A sketch retains a few thousand values
regardless of input size, and merging does not compound the error. Partial aggregation before the shuffle avoids skew
from hot pools. Sketches are randomised, so estimates for large pools differ slightly between runs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
)

from spotgauge.jobs.moments import register_new_messages
from spotgauge.keys import POOL, POOL_SCHEMA
from spotgauge.operators.baselines import CONTEXT_PERCENTILES, MIN_CONTEXT_ROWS
from spotgauge.operators.cleaning import filter_valid
from spotgauge.sources.scratch import scratch_scope
from spotgauge.sources.store import Store, Table
from spotgauge.sources.tables import PRICE_FEED, SPOT_PRICES, Paths

# At this size, rank error is within 0.15% with 99% confidence; 0.5% is nine standard deviations.
# A sketch is exact up to this many values, and retains at most about three times as many.
SKETCH_SIZE = 2000

_SOURCE_COUNT_COLUMNS = ("history_rows", "feed_rows")
SKETCHES = Table(
    "sketches",
    f"{POOL_SCHEMA}, history_rows bigint, feed_rows bigint, price_ratio binary, spot_price binary, discount binary",
    keys=POOL,
)


def start_percentiles(spark: SparkSession, prices: Paths, output: str) -> DataFrame:
    """Initialise the sketches from valid archived prices if the store is empty, and return the percentiles."""
    store = Store(spark, output)
    if not store.version:
        store.replace(
            SKETCHES,
            _build_sketches(
                filter_valid(SPOT_PRICES.read(spark, prices)), "history_rows"
            ),
        )
        store.commit()
    return current_percentiles(spark, output)


@scratch_scope()
def add_feed(spark: SparkSession, feed: Paths, output: str) -> DataFrame:
    """Merge unprocessed feed messages into their pools' sketches and return the percentiles."""
    store = Store(spark, output)
    new_messages = register_new_messages(store, PRICE_FEED.read(spark, feed))
    affected_sketches = store.read(SKETCHES).join(
        new_messages.select(*POOL).distinct(), list(POOL), "left_semi"
    )
    count_aggs = (F.sum(name).alias(name) for name in _SOURCE_COUNT_COLUMNS)
    sketch_aggs = (
        kll_merge_agg_double(measure, SKETCH_SIZE).alias(measure)
        for measure in CONTEXT_PERCENTILES
    )
    store.upsert(
        SKETCHES,
        affected_sketches.unionByName(_build_sketches(new_messages, "feed_rows"))
        .groupBy(*POOL)
        .agg(*count_aggs, *sketch_aggs),
    )
    store.commit()
    return current_percentiles(spark, output)


def current_percentiles(spark: SparkSession, output: str) -> DataFrame:
    """Return exact row counts and approximate percentiles for pools with enough rows, reading only stored sketches."""
    pools = (
        Store(spark, output)
        .read(SKETCHES)
        .where(col("history_rows") + col("feed_rows") >= MIN_CONTEXT_ROWS)
    )
    estimates, columns = {}, []
    for measure, percentiles in CONTEXT_PERCENTILES.items():
        estimates[measure] = kll_sketch_get_quantile_double(
            measure, lit(list(percentiles.values()))
        )
        columns += [
            col(measure)[index].alias(name) for index, name in enumerate(percentiles)
        ]
    return pools.withColumns(estimates).select(*POOL, *_SOURCE_COUNT_COLUMNS, *columns)


def _build_sketches(valid_df: DataFrame, count_column: str) -> DataFrame:
    count_aggs = (
        count_if(lit(name == count_column)).alias(name)
        for name in _SOURCE_COUNT_COLUMNS
    )
    sketch_aggs = (
        kll_sketch_agg_double(measure, SKETCH_SIZE).alias(measure)
        for measure in CONTEXT_PERCENTILES
    )
    return valid_df.groupBy(*POOL).agg(*count_aggs, *sketch_aggs)

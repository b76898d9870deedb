"""Data profiles of the archive and baseline statistics for each pool."""

from pyspark.sql import DataFrame, SparkSession

from spotgauge.jobs import capacity_watch, moments, sketches
from spotgauge.operators import baselines, profiling
from spotgauge.plans.inputs import load_standard_polls, load_valid_polls
from spotgauge.sources.scratch import create_scratch_folder
from spotgauge.sources.tables import PRICE_FEED, SPOT_PRICES
from spotgauge.streaming.feed import Feed


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, pool and zone counts and the time range per region and split."""
    return profiling.profile_splits(load_standard_polls(spark, data_dir))


def leakage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the overlap between training and test dates for each pool."""
    return profiling.split_overlap(load_standard_polls(spark, data_dir))


def most_observed_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pool with the most training rows in each region, a good first candidate for modeling."""
    return profiling.most_observed_pools(load_standard_polls(spark, data_dir))


def daily_pool_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute coverage and mean prices per pool, split and date."""
    return profiling.daily_prices(load_standard_polls(spark, data_dir))


def market_zone_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each market's zones and identify those with no training rows or no test rows."""
    return profiling.zone_inventory(load_standard_polls(spark, data_dir))


def daily_region_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a low-cost daily profile per region: approximate pool count and price ratio percentiles."""
    return profiling.sketch_region_days(load_valid_polls(spark, data_dir))


def pool_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return each pool's exact ratio, price and discount statistics for the event detector."""
    return capacity_watch.save_context(
        spark, SPOT_PRICES.path_in(data_dir), create_scratch_folder(spark, "context")
    )


def pool_context_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the event detector's per-pool percentiles in a single pass."""
    return baselines.sketch_pool_context(load_valid_polls(spark, data_dir))


def zone_discount_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's baseline discount over the training period, used to measure regional stress."""
    return baselines.discount_baseline(load_standard_polls(spark, data_dir))


def pool_ratio_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pool's baseline price ratio over the training period, used as its control chart's center line."""
    return baselines.ratio_baseline(load_standard_polls(spark, data_dir))


def refresh_pool_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the archive's per-pool mean and standard deviation of ratio and price, then update them from the feed."""
    output_dir = create_scratch_folder(spark, "moments")
    moments.start_moments(spark, SPOT_PRICES.path_in(data_dir), output_dir)
    return moments.add_feed(spark, PRICE_FEED.path_in(data_dir), output_dir)


def refresh_pool_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pool's context percentiles from sketches built on the archive and updated with each feed batch."""
    output_dir = create_scratch_folder(spark, "sketches")
    sketches.start_percentiles(spark, SPOT_PRICES.path_in(data_dir), output_dir)
    for batch_files in Feed.replay(spark, PRICE_FEED.path_in(data_dir)).batches(spark):
        sketches.add_feed(spark, batch_files, output_dir)
    return sketches.current_percentiles(spark, output_dir)

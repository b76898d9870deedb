"""Loaders for the cleaned views of a data directory that most queries use as input."""

from pyspark.sql import DataFrame, SparkSession

from spotgauge.operators.cleaning import filter_valid, standardize
from spotgauge.operators.deliveries import get_latest_forecasts
from spotgauge.sources.tables import PRICE_FORECASTS, SPOT_PRICES


def load_standard_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    return standardize(SPOT_PRICES.load(spark, data_dir))


def load_valid_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid(SPOT_PRICES.load(spark, data_dir))


def load_daily_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_latest_forecasts(PRICE_FORECASTS.load(spark, data_dir))

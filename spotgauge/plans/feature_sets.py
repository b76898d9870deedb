"""Queries that build features, targets and labels for model training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spotgauge.keys import POOL, POOL_SPLIT
from spotgauge.operators import clock_windows, features, labels, scaling
from spotgauge.operators.cleaning import is_train
from spotgauge.plans.inputs import load_standard_polls, load_valid_polls
from spotgauge.sources.scratch import materialize

_POLL = ("obs_id", *POOL_SPLIT, "ts")


def production_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the production price model's 16 features and its target, the spot price."""
    features_df = features.production_features(load_valid_polls(spark, data_dir))
    return features_df.select(
        "obs_id", *POOL, "ts", "spot_price", *features.PRODUCTION_FEATURES
    )


def latest_pool_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pool's latest 24 valid polls, which a deployed model needs to score the next poll."""
    history_df = features.get_latest_polls(load_valid_polls(spark, data_dir))
    return history_df.select("obs_id", *POOL, "recency", "ts", "spot_price", "discount")


def price_model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the next-step price model's 29 features separately for each split."""
    prices_df = load_standard_polls(spark, data_dir).select(
        *_POLL, "spot_price", "price_ratio"
    )
    return features.price_features(prices_df).select(*_POLL, *features.PRICE_FEATURES)


def next_ratio_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training poll's next price ratio as its target, marking the last 10% per pool for validation."""
    targets_df = features.next_ratio_targets(
        load_standard_polls(spark, data_dir).where(is_train())
    )
    return targets_df.where(col("target").isNotNull()).select(
        "obs_id", *POOL, "ts", "target", "is_validation"
    )


def classifier_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 11 risk classifier features separately for each split."""
    prices_df = load_standard_polls(spark, data_dir).drop("ondemand_price")
    return features.classifier_features(prices_df).select(
        *_POLL, *features.CLASSIFIER_FEATURES
    )


def scaled_classifier_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the classifier features using statistics from each pool's labelled training rows."""
    output_cols = ["obs_id", *POOL_SPLIT, *features.CLASSIFIER_FEATURES]
    features_df = features.classifier_features(
        load_standard_polls(spark, data_dir).drop("ondemand_price"), with_label=True
    )
    materialized_df = materialize(
        features_df.select(
            *output_cols,
            (is_train() & col("risk_label").isNotNull()).alias("is_fitted")
        )
    )
    return scaling.standard_scale(
        materialized_df, features.CLASSIFIER_FEATURES, col("is_fitted")
    ).select(*output_cols)


def discount_tightening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how far each poll's discount falls below its pool's rolling median."""
    tightening_df = features.discount_tightening(
        load_standard_polls(spark, data_dir).select(*_POLL, "discount")
    )
    return tightening_df.select(*_POLL, "discount", "discount_baseline", "tighten_now")


def rolling_ratio_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling z-score of each poll's price ratio over its pool's last 168 polls."""
    zscore_df = features.rolling_zscore(
        load_standard_polls(spark, data_dir).select(*_POLL, "price_ratio")
    )
    return zscore_df.select(
        *_POLL, "rolling_mean", "rolling_std", "z_score", "z_anomaly"
    )


def clock_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price statistics over trailing 24- and 168-hour windows, comparable across polling rates."""
    return clock_windows.rolling_price_stats(load_valid_polls(spark, data_dir))


def risk_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each poll by whether a price increase, volatility or discount tightening occurs in the next 24 polls."""
    labelled_df = labels.filter_labelled(
        labels.with_labels(load_standard_polls(spark, data_dir))
    )
    return labelled_df.select(*_POLL, *labels.STRESS_THRESHOLDS, "risk_label")


def class_balance_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the risk label distribution and balanced class weights per pool and split."""
    return labels.class_balance(
        labels.with_labels(load_standard_polls(spark, data_dir))
    )

"""Lag, rolling and calendar features of each pool's price series.

Lags and windows count polls, not hours, even when a column name ends in `h`; see `clock_windows` for the time-based
variants. Every function returns its input rows with the features added.

With `backfill`, nulls are filled with the column's next non-null value, or 0 if there is none. This gives the models
complete rows at the cost of some look-ahead leakage in warm-up rows; without it, the values stay null.
"""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, lead, lit, row_number, when

from spotgauge.functions.clock import calendar_features
from spotgauge.keys import POLL_ORDER, POOL, POOL_SPLIT
from spotgauge.operators.labels import HORIZON, add_labels
from spotgauge.operators.rolling import (
    LONG_WINDOW,
    SHORT_WINDOW,
    RollingFrames,
    long_mean,
    moments,
)
from spotgauge.operators.series import ScanRange, Series, running_total
from spotgauge.operators.slices import Slices

LONG_WINDOW_MIN_VALUES = 24

_POSITION_COLUMNS = ("place_from_end", "length")

# The production price model: lags and rolling means of these measures, keyed by feature name prefix.
PRODUCTION_MEASURES = {"spot": "spot_price", "discount": "discount"}
PRODUCTION_LAGS = (1, 6, 12, 24)
PRODUCTION_WINDOWS = (6, 12, 24)
PRODUCTION_HISTORY = max(PRODUCTION_LAGS)
PRODUCTION_HISTORY_FEATURES = (
    *(
        f"{prefix}_lag_{lag}"
        for prefix in PRODUCTION_MEASURES
        for lag in PRODUCTION_LAGS
    ),
    *(
        f"{prefix}_roll_mean_{size}"
        for prefix in PRODUCTION_MEASURES
        for size in PRODUCTION_WINDOWS
    ),
)
PRODUCTION_FEATURES = ("hour", "day_of_week", *PRODUCTION_HISTORY_FEATURES)

# The next-step price model.
PRICE_LAGS = (1, 6, 12, 24, 48, 168)
PRICE_WINDOWS = (6, 12, 24, 168)
PRICE_CHANGES = (1, 6, 24)
_PRICE_HISTORY_FEATURES = (
    "price_ratio",
    *(f"{prefix}_lag_{lag}h" for prefix in ("spot", "ratio") for lag in PRICE_LAGS),
    *(
        f"spot_{statistic}_{size}h"
        for statistic in ("mean", "std")
        for size in PRICE_WINDOWS
    ),
    *(f"price_change_{lag}h" for lag in PRICE_CHANGES),
)
PRICE_FEATURES = (
    *_PRICE_HISTORY_FEATURES,
    "hour",
    "day_of_week",
    "month",
    "is_weekend",
    "is_business_hours",
)
# The last 1 / VALIDATION_PARTS of each series' targets is held out for validation.
VALIDATION_PARTS = 10

# The risk classifier.
_CLASSIFIER_HISTORY_FEATURES = (
    "tighten_now",
    "velocity_24h",
    "velocity_168h",
    "z_anomaly",
    "price_std_24h",
    "price_range_24h",
    "discount_velocity",
)
CLASSIFIER_FEATURES = (
    *_CLASSIFIER_HISTORY_FEATURES,
    "hour",
    "day_of_week",
    "is_weekend",
    "is_business_hours",
)


def production_features(valid_polls: DataFrame, row_id: str = "obs_id") -> DataFrame:
    """Compute `PRODUCTION_FEATURES` for every poll with a complete lookback history."""
    series = Series.plan(valid_polls, POOL, ("ts", row_id), before=PRODUCTION_HISTORY)
    return filter_complete_history(
        series.own(
            series.spread(valid_polls).withColumns(production_windows(series.window()))
        )
    )


def production_windows(in_order: WindowSpec) -> dict[str, Column]:
    """Build the `PRODUCTION_HISTORY_FEATURES` expressions over an ordered window of a pool's polls."""
    features = {}
    for prefix, measure in PRODUCTION_MEASURES.items():
        features |= {
            f"{prefix}_lag_{lag}": F.lag(measure, lag).over(in_order)
            for lag in PRODUCTION_LAGS
        }
        for size in PRODUCTION_WINDOWS:
            features[f"{prefix}_roll_mean_{size}"] = avg(measure).over(
                in_order.rowsBetween(1 - size, 0)
            )
    return features


def get_latest_polls(
    valid_polls: DataFrame, count: int = PRODUCTION_HISTORY, row_id: str = "obs_id"
) -> DataFrame:
    """Return each pool's latest polls, ranked by `recency`. Spark limits each input partition before the shuffle."""
    newest_first = Window.partitionBy(*POOL).orderBy(desc("ts"), desc(row_id))
    return valid_polls.withColumn("recency", row_number().over(newest_first)).where(
        col("recency") <= count
    )


def latest_production_features(
    latest_polls: DataFrame, row_id: str = "obs_id"
) -> DataFrame:
    """Compute `PRODUCTION_FEATURES` for each pool's latest poll, given its full history from `get_latest_polls`."""
    row_offset = col("recency") - 1

    def get_lagged_value(column: str, lag: int) -> Column:
        return F.max(when(row_offset == lag, col(column)))

    columns = {name: get_lagged_value(name, 0) for name in (row_id, "ts", "spot_price")}
    for prefix, measure in PRODUCTION_MEASURES.items():
        columns |= {
            f"{prefix}_lag_{lag}": get_lagged_value(measure, lag)
            for lag in PRODUCTION_LAGS
        }
        for size in PRODUCTION_WINDOWS:
            columns[f"{prefix}_roll_mean_{size}"] = avg(
                when(row_offset < size, col(measure))
            )
    return filter_complete_history(
        latest_polls.groupBy(*POOL).agg(
            *(value.alias(name) for name, value in columns.items())
        )
    )


def filter_complete_history(df: DataFrame) -> DataFrame:
    """Keep the rows with complete history features and add the production model's calendar features."""
    has_history = col(f"spot_lag_{PRODUCTION_HISTORY}").isNotNull()
    return df.where(has_history).withColumns(calendar_features(PRODUCTION_FEATURES))


def next_ratio_targets(prices: DataFrame) -> DataFrame:
    """Add `target` (the next poll's price ratio) and `is_validation`. The last poll of a series has a null target."""
    series = Series.plan(prices, POOL_SPLIT, POLL_ORDER, after=1)
    df = series.own(
        series.spread(prices).withColumn(
            "target", lead("price_ratio").over(series.window())
        )
    )
    position_scans = {
        "place_from_end": running_total(lit(1), ScanRange.LATER),
        "length": running_total(lit(1), ScanRange.ALL),
    }
    return _add_target_columns(series.backfill(df, ["target"], **position_scans))


def price_features(prices: DataFrame, backfill: bool = True) -> DataFrame:
    """Add `PRICE_FEATURES` and the columns of `next_ratio_targets`."""
    series = Series.plan(
        prices, POOL_SPLIT, POLL_ORDER, before=max(PRICE_LAGS), after=1
    )
    output_columns = (*_PRICE_HISTORY_FEATURES, "target")
    df = series.compute(
        series.spread(prices),
        _compute_price_history,
        output_columns,
        output_columns if backfill else ["target"],
    )
    return _add_target_columns(df).withColumns(calendar_features(PRICE_FEATURES))


def _compute_price_history(slices: Slices) -> dict[str, pa.Array]:
    spot = slices["spot_price"]
    ratio = slices["price_ratio"]
    features = {"price_ratio": ratio, "target": slices.lag(ratio, -1)}
    for prefix, measure in (("spot", spot), ("ratio", ratio)):
        features |= {
            f"{prefix}_lag_{lag}h": slices.lag(measure, lag) for lag in PRICE_LAGS
        }
    short_frames = {
        size: RollingFrames(slices, spot, size)
        for size in PRICE_WINDOWS
        if size < SHORT_WINDOW
    }
    statistics = {
        size: (frames.mean(), frames.std()) for size, frames in short_frames.items()
    }
    for size, (mean, std) in (
        statistics | moments(RollingFrames(slices, spot))
    ).items():
        features |= {f"spot_mean_{size}h": mean, f"spot_std_{size}h": std}
    return features | {
        f"price_change_{n}h": _percent_change(spot, features[f"spot_lag_{n}h"])
        for n in PRICE_CHANGES
    }


def _add_target_columns(df: DataFrame) -> DataFrame:
    remaining_polls = col("place_from_end") - 1
    target_count = col("length") - 1
    target_columns = {
        "target": when(remaining_polls > 0, col("target")),
        "is_validation": (remaining_polls > 0)
        & (remaining_polls * VALIDATION_PARTS <= target_count),
    }
    return df.withColumns(target_columns).drop(*_POSITION_COLUMNS)


def discount_tightening(prices: DataFrame) -> DataFrame:
    """Add `discount_baseline` (the rolling median) and `tighten_now` (how far the discount is below it)."""
    series = Series.plan(prices, POOL_SPLIT, POLL_ORDER, before=LONG_WINDOW)
    return series.compute(
        series.spread(prices), _compute_tightening, ("discount_baseline", "tighten_now")
    ).drop(*_POSITION_COLUMNS)


def rolling_zscore(prices: DataFrame) -> DataFrame:
    """Add the price ratio's `rolling_mean`, `rolling_std`, `z_score` and `z_anomaly` (the absolute z-score)."""
    series = Series.plan(prices, POOL_SPLIT, POLL_ORDER, before=LONG_WINDOW)
    output_columns = ("rolling_mean", "rolling_std", "z_score", "z_anomaly")
    return series.compute(series.spread(prices), _compute_zscore, output_columns).drop(
        *_POSITION_COLUMNS
    )


def classifier_features(
    prices: DataFrame, with_label: bool = False, backfill: bool = True
) -> DataFrame:
    """Add `CLASSIFIER_FEATURES` and optionally `risk_label`, which reuses the same shuffle."""
    series = Series.plan(
        prices,
        POOL_SPLIT,
        POLL_ORDER,
        before=LONG_WINDOW,
        after=HORIZON if with_label else 0,
    )
    sliced_prices = series.spread(prices)
    output_columns = _CLASSIFIER_HISTORY_FEATURES
    if with_label:
        sliced_prices = add_labels(series, sliced_prices).select(
            *sliced_prices.columns, "risk_label"
        )
    df = series.compute(
        sliced_prices,
        _compute_classifier_history,
        output_columns,
        output_columns if backfill else (),
    )
    return df.drop(*_POSITION_COLUMNS).withColumns(
        calendar_features(CLASSIFIER_FEATURES)
    )


def _compute_classifier_history(slices: Slices) -> dict[str, pa.Array]:
    spot = slices["spot_price"]
    discount = slices["discount"]
    price_frames = RollingFrames(slices, spot)
    change_frames = RollingFrames(
        slices, pc.abs(_percent_change(spot, slices.lag(spot)))
    )
    return {
        "tighten_now": _compute_tightening(slices)["tighten_now"],
        "velocity_24h": change_frames.mean(),
        "velocity_168h": long_mean(change_frames, LONG_WINDOW_MIN_VALUES),
        "z_anomaly": _compute_zscore(slices)["z_anomaly"],
        "price_std_24h": price_frames.std(),
        "price_range_24h": price_frames.range(),
        "discount_velocity": RollingFrames(
            slices, pc.subtract(discount, slices.lag(discount))
        ).mean(),
    }


def _compute_tightening(slices: Slices) -> dict[str, pa.Array]:
    baseline = RollingFrames(
        slices, slices["discount"], LONG_WINDOW, LONG_WINDOW_MIN_VALUES
    ).median()
    shortfall = pc.max_element_wise(
        pc.subtract(baseline, slices["discount"]), 0.0, skip_nulls=False
    )
    return {"discount_baseline": baseline, "tighten_now": shortfall}


def _compute_zscore(slices: Slices) -> dict[str, pa.Array]:
    mean, std = moments(
        RollingFrames(slices, slices["price_ratio"]), LONG_WINDOW_MIN_VALUES
    )[LONG_WINDOW]
    z_score = _safe_divide(pc.subtract(slices["price_ratio"], mean), std).fill_null(0.0)
    return {
        "rolling_mean": mean,
        "rolling_std": std,
        "z_score": z_score,
        "z_anomaly": pc.abs(z_score),
    }


def _safe_divide(numerator: pa.Array, denominator: pa.Array) -> pa.Array:
    """Divide element-wise, returning null where `denominator` is zero."""
    return pc.divide(
        numerator, pc.if_else(pc.equal(denominator, 0.0), None, denominator)
    )


def _percent_change(current: pa.Array, previous: pa.Array) -> pa.Array:
    return pc.multiply(pc.subtract(_safe_divide(current, previous), 1.0), 100.0)

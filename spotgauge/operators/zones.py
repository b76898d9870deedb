"""Align the zones of a market on a common time axis and compute cross-zone signals.

Data stays in long format, one row per timestamp and zone, so markets with different zones can run in the same job.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    dense_rank,
    explode,
    first,
    lag,
    last,
    lead,
    least,
    lit,
    sequence,
    stddev_samp,
    try_divide,
    when,
)

from spotgauge.functions.bands import above
from spotgauge.functions.numeric import clip, coalesce_zero, percent_change, steady_mean
from spotgauge.keys import MARKET, POOL
from spotgauge.operators.baselines import mean_and_std
from spotgauge.operators.cleaning import is_test, is_train
from spotgauge.operators.cuts import IS_PRIMARY_ROW, samples_per_slice
from spotgauge.operators.series import Series
from spotgauge.operators.skew import SkewProfile, LookupTable, Sample
from spotgauge.sources.scratch import materialize

# Maximum number of time steps to forward-fill a zone's last reading.
MAX_FILL_STEPS = 6
# Standard deviations from a zone's baseline discount: below it for stress, in either direction for deviation.
STRESS_Z_THRESHOLD = 1.5
DEVIATION_Z_THRESHOLD = 1.0
# A zone is compressing if its discount fell by more than this many percentage points over this many aligned steps.
COMPRESSION_POINTS = 2.0
COMPRESSION_STEPS = 24
# Standard deviation of discounts at which zones are considered fully out of sync.
OUT_OF_SYNC_SPREAD = 0.1
_VOLATILITY_FLOOR = 1e-6

_BASELINE_COLUMNS = ("zone_count", "usual_mean", "usual_std")


def zone_baselines(prices: DataFrame) -> LookupTable:
    """Compute each zone's baseline discount. Only zones with training rows count as part of a market."""
    return as_baselines(
        prices.where(is_train())
        .groupBy(*POOL)
        .agg(*mean_and_std("discount", "discount"))
    )


def as_baselines(zone_stats: DataFrame) -> LookupTable:
    """Build the `zone_baselines` lookup from each zone's precomputed `discount_mean` and `discount_std`."""
    baseline_cols = [
        col(f"discount_{stat}").alias(f"usual_{stat}") for stat in ("mean", "std")
    ]
    zone_count = count("*").over(Window.partitionBy(*MARKET)).alias("zone_count")
    return LookupTable.of(zone_stats.select(*POOL, *baseline_cols, zone_count), POOL)


@dataclass(frozen=True)
class AlignedZones:
    """One row per aligned timestamp and zone, with `discount`, `spot_price` and the zone's baseline."""

    rows: DataFrame
    axis: Series

    def levels(self) -> DataFrame:
        """Compute the signals that need no history, stress and divergence, per aligned timestamp."""
        return self.rows.groupBy(*self.axis.partition, "ts").agg(
            *_stress_aggregates(), *_divergence_aggregates()
        )

    def signals(self) -> DataFrame:
        """Compute all signals per aligned timestamp: stress, divergence, volatility and compression."""
        df = self.rows.select(
            *self.axis.keys, "ts", "az", "discount", *_BASELINE_COLUMNS
        )
        series = self.axis
        if series.is_cut:
            # Replan the slices: lags count only retained timestamps, with any number of dropped ones in between.
            df = materialize(df)
            series = Series.plan(df, series.keys, ["ts"], before=COMPRESSION_STEPS)
            df = series.spread(df)
        else:
            df = df.withColumn(IS_PRIMARY_ROW, lit(True))
        zone_window = series.window("az")
        lag_features = {
            "volatility": F.abs(
                percent_change("discount", lag("discount").over(zone_window))
            ),
            "compression": (
                lag("discount", COMPRESSION_STEPS).over(zone_window) - col("discount")
            )
            * 100,
        }
        grouped = series.own(df.withColumns(lag_features)).groupBy(
            *series.partition, "ts"
        )
        return grouped.agg(
            *_stress_aggregates(),
            *_divergence_aggregates(),
            *_volatility_aggregates(),
            *_compression_aggregates(),
        )


def align(
    polls: DataFrame,
    baselines: LookupTable,
    keys: Sequence[str] = MARKET,
    row_id: str = "obs_id",
    sample: Sample | None = None,
) -> AlignedZones:
    """Align polls to the timestamps at which any zone in their market was polled, with one axis per `keys` group.

    Duplicate polls are averaged, short gaps are forward-filled, and timestamps still missing a zone are dropped.
    No timestamp-by-zone cross join is needed: each reading is exploded to the few time steps it covers.
    """
    projected_df = polls.select(row_id, *keys, "az", "ts", "discount", "spot_price")
    enriched_df = baselines.attach(projected_df, spread_by=row_id, reused=True)
    ts_keys = [*keys, "ts"]
    if sample:
        sample = sample.through(
            lambda df: baselines.attach(df, "left_semi", spread_by="ts")
        )
    else:
        sample = Sample.draw(
            enriched_df.select(*ts_keys), samples_per_slice(MAX_FILL_STEPS, 0)
        ).stored()
    axis = Series.plan(enriched_df, keys, ["ts"], before=MAX_FILL_STEPS, sample=sample)
    skewed_timestamps = (
        SkewProfile.of(enriched_df, ts_keys, sample).heavy
        if axis.has_heavy_groups
        else None
    )
    if skewed_timestamps is not None:
        # Polls sharing a timestamp cannot be split across slices, so pre-aggregate those too numerous for one task.
        deduped_df = _average_duplicates(
            enriched_df.join(skewed_timestamps, ts_keys, "left_semi"), keys
        )
        enriched_df = (
            enriched_df.join(skewed_timestamps, ts_keys, "left_anti")
            .select(*deduped_df.columns)
            .union(deduped_df)
        )
    readings = _average_duplicates(
        axis.spread(enriched_df), (*axis.partition, IS_PRIMARY_ROW)
    )

    zone_window = axis.window("az")
    step = col("step")
    last_discount_step = F.max(when(col("discount").isNotNull(), step)).over(
        zone_window
    )
    fill_cols = {
        "discount": last("discount", ignorenulls=True).over(zone_window),
        "last_step": least(
            last_discount_step + MAX_FILL_STEPS, lead(step).over(zone_window) - 1
        ),
    }
    exploded_df = (
        readings.withColumn("step", dense_rank().over(axis.window()))
        .withColumns(fill_cols)
        .where(col("discount").isNotNull() & (step <= col("last_step")))
        .withColumn("covered_step", explode(sequence(step, "last_step")))
    )

    # Only readings observed at a step carry its timestamp; steps past the end of the axis have none.
    step_window = Window.partitionBy(*axis.partition, "covered_step")
    is_observed = step == col("covered_step")
    step_cols = {
        name: F.max(when(is_observed, col(name))).over(step_window)
        for name in ("ts", IS_PRIMARY_ROW)
    }
    aligned_df = exploded_df.withColumns(
        {**step_cols, "zones_present": count("*").over(step_window)}
    )
    complete_df = axis.own(aligned_df).where(col("zones_present") == col("zone_count"))
    return AlignedZones(
        complete_df.select(
            *axis.partition, "ts", "az", "discount", "spot_price", *_BASELINE_COLUMNS
        ),
        axis,
    )


def align_test_period(prices: DataFrame) -> AlignedZones:
    """Align the archive's test rows against the baselines of its training rows."""
    return align(prices.where(is_test()), zone_baselines(prices))


def _average_duplicates(polls: DataFrame, keys: Sequence[str]) -> DataFrame:
    means = [steady_mean(name).alias(name) for name in ("discount", "spot_price")]
    return polls.groupBy(*keys, "az", "ts").agg(
        *means, *(first(name).alias(name) for name in _BASELINE_COLUMNS)
    )


def _percent_of_zones(condition: Column) -> Column:
    return 100 * count_if(condition) / count("*")


def _stress_aggregates() -> list[Column]:
    discount = col("discount")
    mean = col("usual_mean")
    std = col("usual_std")
    is_stressed = discount < mean - STRESS_Z_THRESHOLD * std
    z_score = try_divide(discount - mean, std)
    return [
        count("*").cast("int").alias("zone_count"),
        count_if(is_stressed).cast("int").alias("stressed_az_count"),
        _percent_of_zones(is_stressed).alias("sync_stress"),
        coalesce_zero(avg(z_score)).alias("avg_deviation"),
        coalesce_zero(F.abs(F.max(z_score))).alias("max_deviation"),
        _percent_of_zones(F.abs(z_score) > DEVIATION_Z_THRESHOLD).alias(
            "deviation_cohere"
        ),
    ]


def _divergence_aggregates() -> list[Column]:
    std = stddev_samp("discount")
    return [
        coalesce_zero(std).alias("discount_std"),
        (F.max("discount") - F.min("discount")).alias("discount_range"),
        coalesce_zero(clip(100 * (1 - std / OUT_OF_SYNC_SPREAD), 0, 100)).alias(
            "price_sync"
        ),
    ]


def _volatility_aggregates() -> list[Column]:
    mean = avg("volatility")
    std = coalesce_zero(stddev_samp("volatility"))
    return [
        coalesce_zero(mean).alias("avg_volatility"),
        coalesce_zero(F.max("volatility")).alias("max_volatility"),
        std.alias("volatility_std"),
        coalesce_zero(clip(100 * (1 - std / (mean + _VOLATILITY_FLOOR)), 0, 100)).alias(
            "volatility_cohere"
        ),
    ]


def _compression_aggregates() -> list[Column]:
    return [
        coalesce_zero(avg("compression")).alias("avg_compression"),
        coalesce_zero(F.max("compression")).alias("max_compression"),
        _percent_of_zones(above("compression", COMPRESSION_POINTS)).alias(
            "compression_agree"
        ),
    ]

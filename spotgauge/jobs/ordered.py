"""Maintain the archive and delivered exports as one bucketed, sorted history so that feature jobs avoid a shuffle."""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, when

from spotgauge.jobs.ingest import PRICE_FILES, QUARANTINE, register_new_files
from spotgauge.operators import exports
from spotgauge.operators.cleaning import filter_valid
from spotgauge.operators.features import (
    PRODUCTION_LAGS,
    PRODUCTION_WINDOWS,
    production_windows,
    filter_complete_history,
)
from spotgauge.operators.skew import shuffle_partitions
from spotgauge.sources.csv_folder import read_lines
from spotgauge.sources.ordered_history import OrderedHistory
from spotgauge.sources.scratch import scratch_scope
from spotgauge.sources.tables import SPOT_PRICES, Paths


@scratch_scope()
def start(
    spark: SparkSession, prices: Paths, output: str, buckets: int = 0
) -> DataFrame:
    """Initialize the ordered history, if absent, from the archive's valid prices and return its rows.

    Rows are bucketed by pool and sorted by time, with `source_id` set to `obs_id` and `line_no` set to 0. `buckets`
    defaults to the session's shuffle partition count.
    """
    history = OrderedHistory(spark, output)
    if not history.store.version:
        lineage_columns = {"source_id": col("obs_id"), "line_no": lit(0).cast("long")}
        archive = filter_valid(SPOT_PRICES.read(spark, prices)).withColumns(
            lineage_columns
        )
        history.rewrite(archive, buckets or shuffle_partitions(spark))
        history.store.commit()
    return history.rows()


@scratch_scope()
def add_folder(spark: SparkSession, folder: Paths, output: str) -> DataFrame:
    """Append price CSV files from a folder to the ordered history and return its rows."""
    return add_lines(read_lines(spark, folder), output)


@scratch_scope()
def add_lines(lines: DataFrame, output: str) -> DataFrame:
    """Append valid lines from new files, using `file_id` as `source_id`, and quarantine their invalid lines."""
    history = OrderedHistory(lines.sparkSession, output)
    parsed = exports.parse_price_lines(
        lines,
        register_new_files(history.store, PRICE_FILES, exports.price_layouts(lines)),
    )
    history.add(
        exports.accepted_prices(parsed).withColumnRenamed("file_id", "source_id")
    )
    history.store.append(QUARANTINE, exports.rejected_lines(parsed))
    history.store.commit()
    return history.rows()


@scratch_scope()
def reorganize(spark: SparkSession, output: str, buckets: int = 0) -> DataFrame:
    """Compact the history to one file per bucket, splitting currently skewed pools, and return its rows."""
    history = OrderedHistory(spark, output)
    history.rewrite(history.rows(), buckets or shuffle_partitions(spark))
    history.store.commit()
    return history.rows()


def spot_features(spark: SparkSession, history: str) -> DataFrame:
    """Return the ordered history with per-pool row numbers, spot price lags and rolling means.

    Lags and rolling means are null until the pool has enough rows.
    """

    def build_features(window: WindowSpec) -> dict[str, Column]:
        def rolling_mean(size: int) -> Column:
            has_full_window = F.lag("ts", size - 1).over(window).isNotNull()
            return when(
                has_full_window, avg("spot_price").over(window.rowsBetween(1 - size, 0))
            )

        lags = {
            f"spot_lag_{lag}": F.lag("spot_price", lag).over(window)
            for lag in PRODUCTION_LAGS
        }
        return lags | {
            f"spot_roll_mean_{size}": rolling_mean(size) for size in PRODUCTION_WINDOWS
        }

    return OrderedHistory(spark, history).with_windows(build_features)


def production_features(spark: SparkSession, history: str) -> DataFrame:
    """Compute the production model's 16 features for each ordered history row with a full lookback window."""
    return filter_complete_history(
        OrderedHistory(spark, history).with_windows(production_windows)
    )

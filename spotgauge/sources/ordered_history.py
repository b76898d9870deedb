"""Price history bucketed by pool and sorted by time, so that window functions avoid a shuffle.

Rows are bucketed by pool and segment. A normal pool has one segment; a hot pool is split into equal time periods.
Each later segment also stores context rows: copies of the preceding rows, with their row numbers in the pool, which
let windows look back across the segment boundary. Appends add sorted files to the buckets, writing only the new rows
and the context rows.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    ceil,
    col,
    desc,
    explode,
    first,
    lit,
    percentile_approx,
    row_number,
    sequence,
    when,
)

from spotgauge.concurrency import run_concurrently
from spotgauge.functions.clock import epoch_micros
from spotgauge.functions.numeric import coalesce_zero
from spotgauge.keys import POOL, POOL_SCHEMA
from spotgauge.operators.cleaning import with_ratio_and_discount
from spotgauge.operators.skew import PARTS, SkewProfile, Sample
from spotgauge.sources.buckets import BucketSpec
from spotgauge.sources.store import Store, Table

# Maximum window lookback, in rows.
CONTEXT_ROWS = 24

ORDER = ("ts", "line_no", "source_id")
COLUMNS = ("source_id", "line_no", *POOL, "ts", "spot_price", "ondemand_price")

_SEGMENT_KEYS = (*POOL, "segment")
_ROW_SCHEMA = (
    f"source_id bigint, line_no bigint, {POOL_SCHEMA}, ts timestamp_ntz, spot_price double, ondemand_price double, "
    "segment bigint"
)
# A hot pool's row rate is estimated between these timestamp quantiles, so that outliers cannot distort it.
_TIME_RANGE_QUANTILES = (0.05, 0.95)

_FOLDERS = Table("folders", "name string, buckets int, is_context boolean")
# `SkewProfile` bounds the number of hot pools.
_PERIODS = Table("periods", f"{POOL_SCHEMA}, period_micros bigint")
# The last rows of each hot pool segment. The first one's `stands_for` also counts all earlier rows in the segment.
_TAILS = Table("tails", f"{_ROW_SCHEMA}, stands_for bigint")


class OrderedHistory:
    """The price history stored under a path. Changes take effect when its `store` commits them."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._files = spark, f"{path}/rows"
        self.store = Store(spark, path)
        self._folders = [
            tuple(folder) for folder in self.store.read(_FOLDERS).collect()
        ]

    def rewrite(self, df: DataFrame, num_buckets: int) -> None:
        """Replace the entire history with `df`, which must contain `COLUMNS`, and recompute which pools are split."""
        self.store.replace(_PERIODS, _compute_segment_periods(df))
        self.store.replace(_TAILS, self.store.read(_TAILS).limit(0))
        self._folders = []
        self._write(df, num_buckets)

    def add(self, df: DataFrame) -> None:
        """Append `df` without scanning the existing history. It must contain `COLUMNS` and may have any timestamps."""
        self._write(df, self._layout().count)

    def rows(self) -> DataFrame:
        return self._stored().where("context_row_no IS NULL").select(*COLUMNS)

    def with_windows(
        self, build_columns: Callable[[WindowSpec], dict[str, Column]]
    ) -> DataFrame:
        """Return all rows with a 1-based `row_no` and the window columns from `build_columns`, ordered per pool.

        Window expressions may look back up to `CONTEXT_ROWS` rows and may reference `price_ratio` and `discount`.
        """
        window = Window.partitionBy(*_SEGMENT_KEYS).orderBy(*ORDER)
        first_row_no = first("context_row_no").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        row_no = row_number().over(window) + coalesce_zero(first_row_no - 1)
        window_cols = {"row_no": row_no} | build_columns(window)
        windowed_df = with_ratio_and_discount(self._stored()).withColumns(window_cols)
        return windowed_df.where("context_row_no IS NULL").select(
            *COLUMNS, *window_cols
        )

    def _layout(self) -> BucketSpec:
        if not self._folders:
            raise FileNotFoundError(f"No history has been started under {self._files}")
        return BucketSpec(self._folders[0][1], _SEGMENT_KEYS, ORDER)

    def _stored(self) -> DataFrame:
        folder_names = [name for name, *_ in self._folders]
        return self._layout().read(
            self._spark,
            f"{_ROW_SCHEMA}, context_row_no bigint",
            self._files,
            folder_names,
        )

    def _write(self, df: DataFrame, num_buckets: int) -> None:
        period = col("period_micros")
        joined_df = df.join(broadcast(self.store.read(_PERIODS)), list(POOL), "left")
        segmented_df = joined_df.withColumn(
            "segment", coalesce_zero(call_function("div", epoch_micros("ts"), period))
        )

        def write_folder(output_df: DataFrame, is_context: bool) -> tuple:
            spec = BucketSpec(num_buckets, _SEGMENT_KEYS, ORDER)
            name = uuid.uuid4().hex
            spec.write(
                spec.arrange(output_df.select(*COLUMNS, "segment", "context_row_no")),
                self._files,
                name,
            )
            return name, num_buckets, is_context

        def write_context() -> tuple:
            hot_pools_df = segmented_df.where(period.isNotNull()).select(
                *COLUMNS, "segment", lit(1)
            )
            self.store.replace(
                _TAILS, _get_tail_rows(self.store.read(_TAILS).union(hot_pools_df))
            )
            return write_folder(_get_context_rows(self.store.read(_TAILS)), True)

        new_rows_df = segmented_df.withColumn("context_row_no", lit(None).cast("long"))
        new_folders = run_concurrently(
            self._spark, lambda: write_folder(new_rows_df, False), write_context
        )
        self._folders = [
            (*folder, is_context)
            for *folder, is_context in self._folders
            if not is_context
        ] + new_folders
        self.store.replace(
            _FOLDERS,
            self._spark.createDataFrame(self._folders, _FOLDERS.schema).coalesce(1),
        )


def _compute_segment_periods(df: DataFrame) -> DataFrame:
    """Estimate, for each hot pool, the segment duration that yields one task's worth of rows."""
    sample = Sample.draw(df.select(*POOL, "ts")).stored()
    hot_keys_df = SkewProfile.of(df, POOL, sample).heavy
    if hot_keys_df is None:
        return df.select(*POOL, lit(None).cast("long").alias("period_micros")).limit(0)
    start_ts, end_ts = (
        percentile_approx(epoch_micros("ts"), quantile)
        for quantile in _TIME_RANGE_QUANTILES
    )
    period = ceil(
        (end_ts - start_ts + 1)
        / ((_TIME_RANGE_QUANTILES[1] - _TIME_RANGE_QUANTILES[0]) * F.max(PARTS))
    )
    return (
        sample.rows.join(hot_keys_df, list(POOL))
        .groupBy(*POOL)
        .agg(period.alias("period_micros"))
    )


def _get_tail_rows(df: DataFrame) -> DataFrame:
    segment_window = Window.partitionBy(*_SEGMENT_KEYS)
    recency = col("recency")
    window_cols = {
        "recency": row_number().over(segment_window.orderBy(*map(desc, ORDER))),
        "total": F.sum("stands_for").over(segment_window),
    }
    row_weight = when(recency == CONTEXT_ROWS, col("total") - recency + 1).otherwise(1)
    return (
        df.withColumns(window_cols)
        .where(recency <= CONTEXT_ROWS)
        .withColumn("stands_for", row_weight)
    )


def _get_context_rows(tails_df: DataFrame) -> DataFrame:
    """Return each segment's context rows: the tail rows that precede its own tail, however short that tail is."""
    window = Window.partitionBy(*POOL).orderBy(*ORDER)
    start = col("first")
    window_cols = {
        "place": row_number().over(window),
        "context_row_no": F.sum("stands_for").over(window),
    }
    numbered_df = tails_df.withColumns(window_cols)
    segments_df = numbered_df.groupBy(*_SEGMENT_KEYS).agg(F.min("place").alias("first"))
    lookback_df = segments_df.select(
        *_SEGMENT_KEYS,
        explode(sequence(start - CONTEXT_ROWS, start - 1)).alias("place"),
    )
    return numbered_df.drop("segment").join(lookback_df, [*POOL, "place"])

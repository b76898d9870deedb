"""Price and event ingestion: loading delivered files, cleaning, and merging the feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from spotgauge.functions.numeric import finite_or_null
from spotgauge.jobs import archive, delivery, history, ingest, ordered
from spotgauge.keys import POOL
from spotgauge.operators import cleaning, exports
from spotgauge.operators.features import PRODUCTION_FEATURES
from spotgauge.plans.inputs import load_standard_polls
from spotgauge.sources.scratch import create_scratch_folder
from spotgauge.sources.store import Store
from spotgauge.sources.tables import (
    CALENDAR_LINES,
    EXPORT_LINES,
    PRICE_FEED,
    SPOT_PRICES,
)

_HISTORY_ROW = ("source_id", "line_no", *POOL, "ts", "spot_price")


def ingest_price_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the price exports into one typed, validated table, mapping columns from each file's header."""
    return ingest.load_price_lines(
        EXPORT_LINES.load(spark, data_dir), create_scratch_folder(spark, "prices")
    )


def archive_import_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive with the price exports appended as training rows. Non-finite prices are returned as null."""
    output_dir = create_scratch_folder(spark, "archive")
    archive.start_archive(spark, SPOT_PRICES.path_in(data_dir), output_dir)
    archive_df = archive.add_lines(
        EXPORT_LINES.load(spark, data_dir).withColumn("split", lit("train")), output_dir
    )
    return archive_df.withColumns(
        {column: finite_or_null(column) for column in ("spot_price", "ondemand_price")}
    )


def ingest_event_calendars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the calendar files into one typed table, mapping columns from each file's header."""
    return ingest.load_calendar_lines(
        CALENDAR_LINES.load(spark, data_dir), create_scratch_folder(spark, "calendar")
    )


def export_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the positions of the standard columns in each price export and whether the file can be loaded."""
    layouts_df = exports.price_layouts(EXPORT_LINES.load(spark, data_dir))
    return layouts_df.select("file_id", "status", *exports.POSITIONS, "data_lines")


def export_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the price exports and return the quarantined lines with their rejection reasons."""
    output_dir = create_scratch_folder(spark, "prices")
    ingest.load_price_lines(EXPORT_LINES.load(spark, data_dir), output_dir)
    return Store(spark, output_dir).read(ingest.QUARANTINE)


def standardize_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive after lenient cleaning, with price ratio and discount."""
    price_columns = ("spot_price", "ondemand_price", "price_ratio", "discount")
    return load_standard_polls(spark, data_dir).select(
        "obs_id", "ts", *POOL, "split", *price_columns
    )


def valid_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the strictly cleaned archive, partitioned by region and month, and return the stored rows."""
    return history.write_valid_prices(
        spark, SPOT_PRICES.path_in(data_dir), create_scratch_folder(spark, "valid")
    )


def price_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the archive rows rejected by each strict cleaning rule, per region and split."""
    return cleaning.quality_audit(SPOT_PRICES.load(spark, data_dir))


def drop_overlapping_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test rows, excluding dates that also occur in the same pool's training data."""
    test_df = cleaning.drop_leaked_test_rows(
        load_standard_polls(spark, data_dir)
    ).where(cleaning.is_test())
    return test_df.select("obs_id", "ts", *POOL, "spot_price", "ondemand_price")


def merge_feed_into_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the archive, upsert the feed into it and return one price per pool and timestamp."""
    output_dir = create_scratch_folder(spark, "history")
    history.start_history(spark, SPOT_PRICES.path_in(data_dir), output_dir)
    merged_df = history.merge_feed(spark, PRICE_FEED.path_in(data_dir), output_dir)
    return merged_df.select(*POOL, "ts", "spot_price", "ondemand_price", "origin")


def _write_ordered_history(spark: SparkSession, data_dir: str) -> str:
    output_dir = create_scratch_folder(spark, "ordered")
    ordered.start(spark, SPOT_PRICES.path_in(data_dir), output_dir)
    ordered.add_lines(EXPORT_LINES.load(spark, data_dir), output_dir)
    return output_dir


def ordered_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the archive and backdated exports into a time-ordered history and read its features without a shuffle."""
    features_df = ordered.spot_features(spark, _write_ordered_history(spark, data_dir))
    return features_df.select(
        *_HISTORY_ROW, "row_no", "spot_lag_24", "spot_roll_mean_24"
    )


def ordered_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the production model's training features for the archive and backdated exports, read without a shuffle."""
    features_df = ordered.production_features(
        spark, _write_ordered_history(spark, data_dir)
    )
    return features_df.select(*_HISTORY_ROW, *PRODUCTION_FEATURES)


def delivery_load_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all delivered files and return the manifest: lines read, rows written and time range per table."""
    line_dfs = (table.load(spark, data_dir) for table in (EXPORT_LINES, CALENDAR_LINES))
    return delivery.load_lines(*line_dfs, create_scratch_folder(spark, "delivery"))

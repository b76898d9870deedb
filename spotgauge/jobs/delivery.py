"""Load a delivery of price and calendar files and record read and write metrics in a manifest.

Metrics are collected with `DataFrame.observe` during the load, so they need no extra scan and match the stored data
exactly. The manifest is written last and serves as the delivery's completion marker.
"""

from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline, lit, when

from spotgauge.concurrency import run_concurrently
from spotgauge.functions.clock import format_iso_timestamp, whole_days_between
from spotgauge.functions.numeric import coalesce_zero
from spotgauge.operators import exports
from spotgauge.operators.skew import LookupTable
from spotgauge.sources.csv_folder import read_lines
from spotgauge.sources.scratch import scratch_scope
from spotgauge.sources.sinks import OutputFolder, get_current_output, replacing_output
from spotgauge.sources.tables import Paths

_MANIFEST_FILE = "manifest.json"
_MANIFEST_SCHEMA = "table_name string, lines_read long, rows_written long, first_ts string, last_ts string, span_days long"


@scratch_scope()
def load_folders(
    spark: SparkSession, prices: Paths, calendars: Paths, output: str
) -> DataFrame:
    """Load a delivery's price and calendar CSV folders and return the manifest."""
    return load_lines(read_lines(spark, prices), read_lines(spark, calendars), output)


@scratch_scope()
def load_lines(
    price_lines: DataFrame, calendar_lines: DataFrame, output: str
) -> DataFrame:
    """Write the `prices`, `quarantine` and `calendar` tables, then the manifest, and return the stored manifest."""
    spark = price_lines.sparkSession
    (price_layouts, price_line_count), (calendar_layouts, calendar_line_count) = (
        run_concurrently(
            spark,
            partial(_with_line_count, exports.price_layouts(price_lines)),
            partial(_with_line_count, exports.calendar_layouts(calendar_lines)),
        )
    )
    parsed = exports.parse_price_lines(price_lines, price_layouts)
    events = exports.calendar_events(calendar_lines, calendar_layouts)
    with replacing_output(spark, output) as out:
        entries = run_concurrently(
            spark,
            partial(
                _write,
                out,
                "prices",
                exports.accepted_prices(parsed),
                price_line_count,
                "ts",
            ),
            partial(
                _write,
                out,
                "quarantine",
                exports.rejected_lines(parsed),
                price_line_count,
            ),
            partial(_write, out, "calendar", events, calendar_line_count, "event_date"),
        )
        (out.folder / _MANIFEST_FILE).create_json({"tables": entries})
    return read_manifest(spark, output)


def read_manifest(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest complete delivery's manifest: one row per table with lines read, rows written and time range."""
    reader = spark.read.schema(f"tables array<struct<{_MANIFEST_SCHEMA}>>")
    entries = reader.json(
        get_current_output(spark, output).path(_MANIFEST_FILE), multiLine=True
    ).select(inline("tables"))
    return entries.withColumns(
        {name: col(name).cast("timestamp_ntz") for name in ("first_ts", "last_ts")}
    )


def _with_line_count(layouts: DataFrame) -> tuple[LookupTable, int]:
    """Return the layout lookup and total line count, reusing the per-file counts from the header detection scan."""
    layout_lookup = LookupTable.of(
        layouts.observe(
            metrics := Observation(), coalesce_zero(F.sum("all_lines")).alias("lines")
        ),
        ["file_id"],
    )
    return layout_lookup, metrics.get["lines"]


def _write(
    out: OutputFolder,
    name: str,
    rows: DataFrame,
    lines_read: int,
    time_column: str | None = None,
) -> dict:
    """Write a table and return its manifest entry."""
    ts = col(time_column) if time_column else lit(None).cast("timestamp_ntz")
    first_ts, last_ts = F.min(ts), F.max(ts)
    observed = rows.observe(
        metrics := Observation(),
        count("*").alias("rows_written"),
        when(first_ts.isNotNull(), format_iso_timestamp(first_ts)).alias("first_ts"),
        when(last_ts.isNotNull(), format_iso_timestamp(last_ts)).alias("last_ts"),
        whole_days_between(first_ts, last_ts).alias("span_days"),
    )
    out.table(name, observed)
    return {"table_name": name, "lines_read": lines_read, **metrics.get}

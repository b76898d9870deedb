"""Import raw CSV files into the append-only tables that the analysis jobs read."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, xxhash64

from spotgauge.functions.csv_text import ANY_ISO_TIME
from spotgauge.functions.numeric import flag, coalesce_zero
from spotgauge.keys import POOL
from spotgauge.operators import exports
from spotgauge.operators.cleaning import is_test, with_date
from spotgauge.operators.series import Series, running_total
from spotgauge.operators.skew import LookupTable
from spotgauge.sources.csv_folder import read_lines
from spotgauge.sources.files import Location
from spotgauge.sources.scratch import materialize, scratch_scope
from spotgauge.sources.sinks import OutputFolder, replacing_output
from spotgauge.sources.tables import SPOT_PRICES, STRESS_EVENTS, Paths

# An appendable archive tracks row lineage: the file ID and line number, or the original `obs_id` and 0.
_LINEAGE_COLUMNS = ["source_id", "line_no"]
_LINEAGE_SCHEMA = f"source_id bigint, line_no bigint, {SPOT_PRICES.schema}"
_MAX_ID = 2**63 - 1

_ERROR_HINTS = {
    "ambiguous": "Two columns name the same thing; any name that contains 'time' or 'date' is taken for the time.",
    "missing_column": "It needs columns named like: time, az, instance type, spot price, on-demand price.",
    "no_date_column": "It needs a column whose name contains 'date'.",
}


@scratch_scope()
def import_prices(
    spark: SparkSession,
    train: Paths,
    test: Paths,
    output: str,
    strict_times: bool = False,
) -> DataFrame:
    """Combine training and test CSV files into `spot_prices.parquet`, parsing each with its own header.

    Rows are typed but not cleaned: unparseable values become null, and each job applies its own cleaning rules.
    Raises `ValueError` for an invalid header, or for an unparseable timestamp if `strict_times` is set.
    """
    lines = _read_split(spark, train, "train").unionByName(
        _read_split(spark, test, "test")
    )
    parsed = exports.parse_price_lines(
        lines, _validate_layouts(exports.price_layouts(lines)), ANY_ISO_TIME
    )
    well_formed = parsed.where(~col("reason").eqNullSafe(exports.MALFORMED))
    observations = _file_offsets(lines).attach(well_formed, spread_by="line_no")
    if strict_times and (invalid_row := observations.where(col("ts").isNull()).first()):
        raise ValueError(
            f"Unreadable time in line {invalid_row.line_no} of {invalid_row.file_name}"
        )
    archive = observations.select(
        _observation_id().alias("obs_id"),
        "ts",
        *POOL,
        "spot_price",
        "ondemand_price",
        "split",
    )
    return OutputFolder(Location(spark, output)).table(SPOT_PRICES.file_name, archive)


def start_archive(spark: SparkSession, prices: Paths, output: str) -> DataFrame:
    """Initialize an appendable archive by copying the prices to `spot_prices.parquet` under `output`."""
    df = SPOT_PRICES.read(spark, prices)
    with_lineage = df.select(
        col("obs_id").alias("source_id"), lit(0).cast("long").alias("line_no"), "*"
    )
    return OutputFolder(Location(spark, output)).table(
        SPOT_PRICES.file_name, with_lineage
    )


@scratch_scope()
def extend_archive(
    spark: SparkSession,
    output: str,
    train: Paths | None = None,
    test: Paths | None = None,
) -> DataFrame:
    """Append training and test CSV files to the existing archive under `output` and return the full archive."""
    splits = [
        _read_split(spark, paths, split)
        for split, paths in (("train", train), ("test", test))
        if paths
    ]
    if not splits:
        raise ValueError("Name training files, test files or both")
    return add_lines(
        reduce(lambda left, right: left.unionByName(right), splits), output
    )


@scratch_scope()
def add_lines(lines: DataFrame, output: str) -> DataFrame:
    """Append CSV lines, each tagged with its file's `split`, to the archive and return the full archive.

    Well-formed lines with a timestamp and a spot price, from files with a valid header, are typed but not cleaned and
    get a new `obs_id`. Previously imported lines are skipped, so the import is idempotent and safe to retry after an
    interruption. The `added` report under `imports` lists the count and date range of new rows per split.
    """
    spark = lines.sparkSession
    path = SPOT_PRICES.path_in(output)
    archive = spark.read.schema(_LINEAGE_SCHEMA).parquet(path)
    layouts = LookupTable.of(
        exports.price_layouts(lines).where(col("status") == exports.OK), ["file_id"]
    )
    parsed = exports.parse_price_lines(lines, layouts).where(
        ~col("reason").eqNullSafe(exports.MALFORMED)
    )
    observations = _file_offsets(lines).attach(
        parsed.dropna(subset=["ts", "spot_price"]), spread_by="line_no"
    )
    with_ids = observations.withColumns(
        {"source_id": col("file_id"), "obs_id": _observation_id()}
    ).select(*archive.columns)
    new_rows = materialize(
        with_ids.join(archive.where("line_no > 0"), _LINEAGE_COLUMNS, "left_anti")
    )

    min_id, max_id = archive.agg(
        coalesce_zero(F.min("obs_id")), coalesce_zero(F.max("obs_id"))
    ).first()
    fits_in_bigint = (
        max_id + new_rows.agg(coalesce_zero(F.max("obs_id"))).first()[0] <= _MAX_ID
    )
    obs_id = max_id + col("obs_id") if fits_in_bigint else min_id - col("obs_id")
    new_rows.withColumn("obs_id", obs_id).write.mode("append").parquet(path)
    with replacing_output(spark, f"{output}/imports") as out:
        date_bounds = [
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        ]
        out.report(
            "added",
            with_date(new_rows)
            .groupBy("split")
            .agg(count("*").alias("rows_added"), *date_bounds),
        )
    return spark.read.schema(_LINEAGE_SCHEMA).parquet(path)


@scratch_scope()
def import_events(spark: SparkSession, calendars: Paths, output: str) -> DataFrame:
    """Combine calendar CSV files into `stress_events.parquet`, parsing each with its own header."""
    lines = read_lines(spark, calendars)
    events = exports.calendar_events(
        lines, _validate_layouts(exports.calendar_layouts(lines))
    )
    return OutputFolder(Location(spark, output)).table(
        STRESS_EVENTS.file_name, events.select("event_date", "event_name")
    )


def _validate_layouts(layouts: DataFrame) -> LookupTable:
    layout_lookup = LookupTable.of(layouts, ["file_id"])
    if rejected := layout_lookup.facts.where(col("status") != exports.OK).first():
        raise ValueError(
            f"Cannot use the header of {rejected.file_name}: {rejected.status}. {_ERROR_HINTS[rejected.status]}"
        )
    return layout_lookup


def _read_split(spark: SparkSession, paths: Paths, split: str) -> DataFrame:
    return read_lines(spark, paths).withColumns(
        {"split": lit(split), "file_id": xxhash64("file_id", lit(split))}
    )


def _observation_id() -> Column:
    """Number each split independently, assigning even IDs to training rows and odd IDs to test rows."""
    return 2 * (col("offset") + col("line_no")) + flag(is_test())


def _file_offsets(lines: DataFrame) -> LookupTable:
    """Return each file's `split` and `offset`: the total line count of preceding files in the split, by file name."""
    line_counts = lines.groupBy("split", "file_id", "file_name").agg(
        F.max("line_no").alias("count")
    )
    files = line_counts.groupBy("split", "file_id").agg(
        F.min("file_name").alias("file_name"), F.max("count").alias("count")
    )
    series = Series.plan(files, ["split"], ["file_name", "file_id"])
    cumulative_counts = series.scan(
        series.place(files), lines_so_far=running_total("count")
    )
    offset = (col("lines_so_far") - col("count")).alias("offset")
    return LookupTable.of(
        cumulative_counts.select("file_id", "file_name", "split", offset), ["file_id"]
    )

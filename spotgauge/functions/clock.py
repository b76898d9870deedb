"""Date and time arithmetic on TIMESTAMP_NTZ columns, independent of the session time zone."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    expr,
    format_string,
    hour,
    lit,
    month,
    pmod,
    replace,
    substring_index,
    weekday,
    when,
)

from spotgauge.functions.numeric import ColumnOrName, as_column, flag

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

SATURDAY = 5
BUSINESS_HOURS = (9, 17)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    seconds = (as_column(end) - as_column(start)).cast("decimal(18, 6)")
    return (seconds * MICROS_PER_SECOND).cast("long")


def epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def epoch_micros(ts: ColumnOrName) -> Column:
    return micros_between(epoch(), ts)


def period_index(micros: ColumnOrName, period_micros: int) -> Column:
    """Floor-divide `micros` by `period_micros`, using integer arithmetic to preserve microsecond precision."""
    micros = as_column(micros)
    return call_function(
        "div", micros - pmod(micros, lit(period_micros)), lit(period_micros)
    )


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return micros_between(start, end) / MICROS_PER_HOUR


def whole_days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of full 24-hour periods, which can be one less than the calendar date difference."""
    return period_index(micros_between(start, end), MICROS_PER_DAY)


def add_hours(ts: ColumnOrName, hours: int) -> Column:
    return as_column(ts) + expr(f"INTERVAL {hours} HOURS")


def format_iso_timestamp(ts: ColumnOrName) -> Column:
    """Format a timestamp as ISO 8601, omitting the microseconds when they are zero."""
    seconds = replace(
        substring_index(as_column(ts).cast("string"), ".", 1), lit(" "), lit("T")
    )
    micros = pmod(epoch_micros(ts), lit(MICROS_PER_SECOND))
    return when(micros == 0, seconds).otherwise(
        format_string("%s.%06d", seconds, micros)
    )


def calendar_features(
    names: Iterable[str], ts: ColumnOrName = "ts"
) -> dict[str, Column]:
    """Return expressions for the calendar features in `names`, ignoring other names. Monday is day 0."""
    features = {
        "hour": hour(ts),
        "day_of_week": weekday(ts),
        "month": month(ts),
        "is_weekend": flag(weekday(ts) >= SATURDAY),
        "is_business_hours": flag(hour(ts).between(*BUSINESS_HOURS)),
    }
    return {name: features[name] for name in names if name in features}

"""Capacity monitoring: save baseline statistics per pool, then use them to detect shortages."""

from pyspark.sql import DataFrame, SparkSession

from spotgauge.keys import POOL_SCHEMA
from spotgauge.operators.baselines import CONTEXT_STATISTICS, pool_context
from spotgauge.operators.capacity import EventDetector, safe_returns, stored_flags
from spotgauge.operators.cleaning import filter_valid
from spotgauge.sources.scratch import scratch_scope
from spotgauge.sources.sinks import get_current_output, replacing_output
from spotgauge.sources.tables import SPOT_PRICES, Paths

_CONTEXT_TABLE_NAME = "pool_context"
_CONTEXT_SCHEMA = ", ".join(
    [
        POOL_SCHEMA,
        "row_count bigint",
        *(f"{name} double" for name in CONTEXT_STATISTICS),
    ]
)


@scratch_scope()
def save_context(spark: SparkSession, prices: Paths, output: str) -> DataFrame:
    """Write per-pool ratio, price and discount statistics to the `pool_context` table and return it."""
    with replacing_output(spark, output) as out:
        out.table(
            _CONTEXT_TABLE_NAME,
            pool_context(filter_valid(SPOT_PRICES.read(spark, prices))),
        )
    return load_context(spark, output)


def load_context(spark: SparkSession, context: str) -> DataFrame:
    """Read the latest statistics that `save_context` wrote to the `context` path."""
    return spark.read.schema(_CONTEXT_SCHEMA).parquet(
        get_current_output(spark, context).path(_CONTEXT_TABLE_NAME)
    )


@scratch_scope()
def find_episodes(
    spark: SparkSession, prices: Paths, context: str, output: str
) -> DataFrame:
    """Detect capacity shortages against saved pool statistics, write them to the `episodes` table and return it."""
    flagged = EventDetector(load_context(spark, context)).flags(
        filter_valid(SPOT_PRICES.read(spark, prices))
    )
    with replacing_output(spark, output) as out:
        return out.table("episodes", safe_returns(stored_flags(flagged)))

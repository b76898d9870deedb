"""Size thresholds that control how work is distributed across the cluster. Each can be set as a Spark option."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class IntOption:
    """An integer session option with a default value."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Groups with more rows than this are split across multiple tasks.
SLICE_ROWS = IntOption("spark.spotgauge.sliceRows", 100_000)

# Lookup tables larger than this use a shuffle join instead of a broadcast join.
BROADCAST_BYTES = IntOption("spark.spotgauge.broadcastBytes", 32 * 1024 * 1024)

"""MLlib pipeline stages for per-pool models, so that a whole model can be saved as one `PipelineModel`.

A stage's fitted state grows with the number of pools, so it is held in a DataFrame. It is joined to the input, saved as
Parquet alongside the stage's params, and never collected to the driver.
"""

from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param.shared import HasInputCols, HasOutputCol
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat, get, lit, transform

from spotgauge.functions.numeric import (
    sum_columns,
    replace_non_finite_elements,
    divisor,
    coalesce_zero,
    with_feature_vector,
)
from spotgauge.keys import POOL
from spotgauge.learning.linear import with_margin
from spotgauge.operators.skew import LookupTable


class _Stage(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    def __init__(self, **params: object):
        super().__init__()
        self._set(**params)


class TableStage(_Stage):
    """A stage that stores its fitted state in a table. If keyed by pool, rows of unmatched pools are dropped."""

    def __init__(self, table: DataFrame | None = None, **params: object):
        super().__init__(**params)
        self.table = table

    def write(self) -> DefaultParamsWriter:
        return _TableWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _TableReader(cls)


class _TableWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.table.write.parquet(f"{path}/data")


class _TableReader(DefaultParamsReader):
    def load(self, path: str) -> TableStage:
        stage = super().load(path)
        stage.table = self.sparkSession.read.parquet(f"{path}/data")
        return stage


class PoolScaler(TableStage, HasInputCols):
    """Assembles the input columns into `unscaled` and standardises them into `x` using `centers` and `spreads`.

    Scaling is per pool. The pool's other statistics are also added as columns.
    """

    def _transform(self, df: DataFrame) -> DataFrame:
        def scale_feature(index: int) -> Column:
            return coalesce_zero(
                (get("unscaled", index) - get("centers", index)) / get("spreads", index)
            )

        pools = LookupTable.of(
            self.table.withColumn("spreads", transform("spreads", divisor)), POOL
        )
        assembled_df = with_feature_vector(
            pools.attach(df, reused=True), "unscaled", self.getInputCols()
        )
        # One expression per feature allows codegen; a higher-order function would be interpreted for every element.
        x = array(*map(scale_feature, range(len(self.getInputCols()))))
        return assembled_df.withColumn("x", replace_non_finite_elements(x)).drop(
            "centers", "spreads"
        )


class PoolMargin(TableStage, HasOutputCol):
    """Applies each pool's linear model to `x`."""

    def _transform(self, df: DataFrame) -> DataFrame:
        return with_margin(df, self.table, self.getOutputCol())


class ArrayAssembler(_Stage, HasInputCols, HasOutputCol):
    """Concatenates arrays into an MLlib vector. Casting to float masks summation-order differences in pool means."""

    def _transform(self, df: DataFrame) -> DataFrame:
        concatenated = concat(*self.getInputCols()).cast("array<float>")
        return df.withColumn(self.getOutputCol(), array_to_vector(concatenated))


class MemberMean(_Stage, HasInputCols, HasOutputCol):
    """Replaces the ensemble members' outputs with their mean prediction or mean positive-class probability."""

    def _transform(self, df: DataFrame) -> DataFrame:
        def get_member_score(name: str) -> Column:
            is_vector = df.schema[name].dataType == VectorUDT()
            return (
                coalesce_zero(get(vector_to_array(col(name)), 1))
                if is_vector
                else col(name)
            )

        members = self.getInputCols()
        mean = (
            sum_columns(map(get_member_score, members)) / len(members)
            if members
            else lit(None).cast("double")
        )
        return df.withColumn(self.getOutputCol(), mean).drop(*members)

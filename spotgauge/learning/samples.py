"""Training and inference samples, with features standardised per pool."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    count,
    count_if,
    get,
    lit,
    when,
)

from spotgauge.functions.numeric import (
    NEGLIGIBLE_SPREAD,
    finite,
    steady_mean,
    stable_std,
    with_feature_vector,
)
from spotgauge.keys import POOL
from spotgauge.learning.pools import failures
from spotgauge.learning.stages import PoolMargin, PoolScaler
from spotgauge.sources.scratch import materialize
from spotgauge.sources.sinks import OutputFolder

MIN_SAMPLES = 200
TRAINED = "trained"
TOO_FEW_SAMPLES = "insufficient_samples"
ONE_CLASS = "only_one_class"


@dataclass(frozen=True)
class TrainingSamples:
    """All rows of the pools that have enough training data.

    `rows` has the input columns, the raw (`unscaled`) and standardised (`x`) features, `label` and `is_fitted`. Both
    `rows` and `pools` have each pool's fitted `samples` count, `label_mean` and `label_scale`. `scaler` applies the
    same scaling to other data, and `statuses` records the eligibility of every pool with training rows.
    """

    rows: DataFrame
    pools: DataFrame
    scaler: PoolScaler
    statuses: DataFrame

    @classmethod
    def of(
        cls,
        materialized_df: DataFrame,
        features: Sequence[str],
        label: str,
        is_training: Column,
        held_out: Column | None = None,
        both_classes: bool = False,
    ) -> Self:
        """Build samples for pools with at least `MIN_SAMPLES` labelled training rows.

        `held_out` rows count towards the minimum but are excluded from fitting.
        """
        is_labelled = is_training & col(label).isNotNull()
        is_fitted = is_labelled if held_out is None else is_labelled & ~held_out
        df = materialized_df.withColumns(
            {"label": col(label).cast("double"), "is_fitted": is_fitted}
        )
        vectors_df = with_feature_vector(df.where(is_training), "unscaled", features)
        values = {"unscaled": col("unscaled"), "label": finite(col("label"))}
        masked_df = vectors_df.withColumns(
            {name: when(col("is_fitted"), value) for name, value in values.items()}
        )
        feature_columns = [get("unscaled", index) for index in range(len(features))]
        label_std = stable_std("label", population=True)
        has_too_few_samples = count_if(is_labelled) < MIN_SAMPLES
        status = when(has_too_few_samples, TOO_FEW_SAMPLES).when(
            lit(both_classes) & (label_std == 0), ONE_CLASS
        )
        moments = masked_df.groupBy(*POOL).agg(
            status.otherwise(TRAINED).alias("status"),
            count("label").alias("samples"),
            steady_mean("label").alias("label_mean"),
            when(label_std < NEGLIGIBLE_SPREAD, 0.0)
            .otherwise(label_std)
            .alias("label_scale"),
            array(*map(steady_mean, feature_columns)).alias("centers"),
            array(
                *(stable_std(column, population=True) for column in feature_columns)
            ).alias("spreads"),
        )
        moments = materialize(moments)
        scaler = PoolScaler(
            moments.where(col("status") == TRAINED).drop("status"), inputCols=features
        )
        pools = scaler.table.drop("centers", "spreads")
        return cls(
            scaler.transform(df),
            pools,
            scaler,
            moments.select(*POOL, "samples", "status"),
        )

    @property
    def fitted(self) -> DataFrame:
        return self.rows.where("is_fitted")

    def linear_stage(
        self, models: DataFrame, output_col: str, fallback_margin: Column
    ) -> PoolMargin:
        """Build the stage that applies the per-pool linear `models`. Pools whose fit failed get `fallback_margin`."""
        zero_weights = array_repeat(lit(0.0), len(self.scaler.getInputCols()))
        coefficients_df = self.pools.join(models, list(POOL)).select(
            *POOL,
            coalesce("intercept", fallback_margin).alias("intercept"),
            coalesce("weights", zero_weights).alias("weights"),
            lit(None).cast("string").alias("failure"),
        )
        return PoolMargin(coefficients_df, outputCol=output_col)


def load_model(output: OutputFolder) -> PipelineModel:
    return PipelineModel.read().session(output.folder.spark).load(output.path("model"))


@dataclass(frozen=True)
class TrainingResult:
    """A fitted `model` and the `rows` scaled by its first stage.

    `statuses` records which pools were included in training, and `failures` lists those whose linear fit failed.
    """

    model: PipelineModel
    rows: DataFrame
    statuses: DataFrame
    failures: DataFrame

    @classmethod
    def load(cls, output: OutputFolder, features: DataFrame) -> Self:
        """Load a saved result and scale `features` for prediction, without refitting."""
        model = load_model(output)
        pools = output.folder.spark.read.parquet(output.path("pools"))
        return cls(
            model,
            model.stages[0].transform(features),
            pools.drop("failure"),
            failures(pools),
        )

    def save(self, output: OutputFolder) -> DataFrame:
        """Write the `model`, the `failures` report and the `pools` table, and return that table."""
        self.model.save(output.path("model"))
        output.report("failures", self.failures)
        return output.table(
            "pools", self.statuses.join(self.failures, list(POOL), "left")
        )

    def predict(self, condition: Column) -> DataFrame:
        """Apply the stages after the scaler to the rows matching `condition`."""
        return PipelineModel(self.model.stages[1:]).transform(
            self.rows.where(condition)
        )

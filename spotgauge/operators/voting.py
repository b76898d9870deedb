"""Majority voting across the three risk classifiers, with a score boost on days with a forecast drop in discount."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, when

from spotgauge.functions.bands import Bands
from spotgauge.functions.numeric import (
    ColumnOrName,
    sum_columns,
    as_column,
    clip,
    flag,
    share,
    steady_mean,
)
from spotgauge.keys import POOL, POOL_DAY
from spotgauge.operators.cleaning import with_date
from spotgauge.operators.skew import LookupTable
from spotgauge.sources.scratch import materialize

# Maps each ensemble member to the column holding its predicted probability of upcoming stress.
MEMBER_PROBABILITY_COLUMNS = {
    "forest": "prob_forest",
    "boosted": "prob_boosted",
    "logistic": "prob_logistic",
}
MAJORITY = 2
MAX_BOOST = 20
SEVERITY = Bands((30, 50, 70), ("low", "moderate", "high", "critical"))


def predicts_risk(probability: ColumnOrName) -> Column:
    return flag(as_column(probability) > 0.5)


def with_vote(df: DataFrame) -> DataFrame:
    """Add `votes`, the majority prediction `risk_pred`, the mean probability `risk_prob`, and a 0-100 `risk_score`."""
    votes = sum_columns(
        predicts_risk(name) for name in MEMBER_PROBABILITY_COLUMNS.values()
    )
    probability = sum_columns(
        col(name) for name in MEMBER_PROBABILITY_COLUMNS.values()
    ) / len(MEMBER_PROBABILITY_COLUMNS)
    return df.withColumns(
        {
            "votes": votes,
            "risk_pred": flag(votes >= MAJORITY),
            "risk_prob": probability,
            "risk_score": clip(100 * probability, 0, 100),
        }
    )


def _boost_daily_scores(
    predictions: DataFrame, forecasts: DataFrame, *aggregates: Column
) -> DataFrame:
    """Compute daily risk scores, boosted in proportion to the pool's forecast drop in discount."""
    means = [
        avg("risk_score").alias("risk_score"),
        steady_mean("discount").alias("discount"),
    ]
    daily_scores = with_date(predictions).groupBy(*POOL_DAY).agg(*means, *aggregates)
    tightening = col("forward_tightening")
    return (
        daily_scores.join(
            forecasts.select(*POOL_DAY, "predicted_ratio"), list(POOL_DAY), "left"
        )
        .withColumn(
            "forward_tightening",
            clip(col("discount") - (1 - col("predicted_ratio")), 0),
        )
        .withColumn(
            "risk_boost",
            MAX_BOOST
            * share(tightening, F.max(tightening).over(Window.partitionBy(*POOL))),
        )
        .withColumn("risk_score", clip(col("risk_score") + col("risk_boost"), 0, 100))
    )


def boost_polls(predictions: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Replace each poll's risk score with the boosted daily score, leaving its prediction and probability unchanged."""
    boost_cols = ("forward_tightening", "risk_boost", "risk_score")
    predictions = materialize(
        predictions.select(
            "obs_id", *POOL, "ts", "discount", "risk_pred", "risk_prob", "risk_score"
        )
    )
    daily_lookup = LookupTable.of(
        _boost_daily_scores(predictions, forecasts).select(*POOL_DAY, *boost_cols),
        POOL_DAY,
    )
    polls = daily_lookup.attach(with_date(predictions).drop("risk_score"))
    return polls.select("obs_id", *POOL, "ts", "risk_pred", "risk_prob", *boost_cols)


def daily_results(predictions: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Return predicted and actual risk per pool and date. Polls without a `risk_label` contribute only to the score."""

    def when_labelled(name: str) -> Column:
        return when(col("risk_label").isNotNull(), col(name))

    aggregates = {
        "risk_probability": avg(when_labelled("risk_prob")),
        "predicted_risk": F.max(when_labelled("risk_pred")),
        "actual_risk": F.max("risk_label"),
        "spot_price": avg(when_labelled("spot_price")),
        "ondemand_price": avg(when_labelled("ondemand_price")),
    }
    daily_scores = _boost_daily_scores(
        predictions, forecasts, *(expr.alias(name) for name, expr in aggregates.items())
    )
    return daily_scores.where(col("actual_risk").isNotNull()).select(
        *POOL_DAY, "risk_score", *aggregates
    )

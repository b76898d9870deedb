"""DuckDB SQL for the queries in `classifiers` that do not require model training."""

from spotgauge.plans.cross_zone_sql import band_sql, histogram_sql
from spotgauge.plans.feature_sets_sql import RISK_LABELS
from spotgauge.plans.inputs_sql import (
    DAILY_FORECASTS,
    LOGGED_SCORES,
    POOL,
    TEST_POLLS,
    non_negative_sql,
    clip,
    exact_mean_sql,
)

_VOTES = f"""
SELECT *, (prob_forest > 0.5)::INT + (prob_boosted > 0.5)::INT + (prob_logistic > 0.5)::INT AS votes,
       (votes >= 2)::INT AS risk_pred, (prob_forest + prob_boosted + prob_logistic) / 3 AS risk_prob,
       {clip("100 * risk_prob", 0, 100)} AS risk_score
FROM ({LOGGED_SCORES}) WHERE isfinite(prob_forest) AND isfinite(prob_boosted) AND isfinite(prob_logistic)"""

_LABELLED_VOTES = (
    f"SELECT * FROM ({RISK_LABELS}) JOIN ({_VOTES}) USING (obs_id) WHERE split = 'test'"
)


def _rank_sum_auc_sql(source_query: str, group_keys: str) -> str:
    """Build SQL for the ROC AUC of `score` using the Mann-Whitney statistic, with average ranks for ties."""
    return f"""
SELECT {group_keys}, count(*) FILTER (risk_label = 1) AS positives, count(*) FILTER (risk_label = 0) AS negatives,
       coalesce((sum(mean_rank * risk_label) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0), 0)
           AS roc_auc
FROM (SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mean_rank
      FROM ({source_query}) WINDOW rising AS (PARTITION BY {group_keys} ORDER BY score))
GROUP BY {group_keys}"""


CLASSIFIER_VOTE = (
    f"SELECT obs_id, votes, risk_pred, risk_prob, risk_score FROM ({_VOTES})"
)

FORECAST_BOOSTED_RISK = f"""
WITH voted AS MATERIALIZED (SELECT *, ts::DATE AS date FROM ({TEST_POLLS}) JOIN ({_VOTES}) USING (obs_id)),
days AS (
    SELECT {POOL}, date, mean_score, {non_negative_sql("mean_discount - (1 - predicted_ratio)")} AS forward_tightening
    FROM (SELECT {POOL}, date, avg(risk_score) AS mean_score, {exact_mean_sql("discount")} AS mean_discount
          FROM voted GROUP BY {POOL}, date)
    LEFT JOIN ({DAILY_FORECASTS}) USING ({POOL}, date)),
boosts AS (
    SELECT *, coalesce(20 * forward_tightening / nullif(max(forward_tightening) OVER (PARTITION BY {POOL}), 0), 0)
                  AS risk_boost
    FROM days)
SELECT obs_id, {POOL}, ts, risk_pred, risk_prob, forward_tightening, risk_boost,
       least(mean_score + risk_boost, 100) AS risk_score
FROM voted JOIN boosts USING ({POOL}, date)"""

DAILY_CLASSIFIER_RESULTS = f"""
SELECT *, {band_sql("risk_score", (30, 50, 70), ("low", "moderate", "high", "critical"))} AS severity
FROM (SELECT {POOL}, ts::DATE AS date, min(risk_score) AS risk_score, avg(risk_prob) AS risk_probability,
             max(risk_pred) AS predicted_risk, max(risk_label) AS actual_risk, avg(spot_price) AS spot_price,
             avg(ondemand_price) AS ondemand_price
      FROM ({FORECAST_BOOSTED_RISK})
      JOIN (SELECT obs_id, risk_label FROM ({RISK_LABELS})) USING (obs_id)
      JOIN (SELECT obs_id, spot_price, ondemand_price FROM ({TEST_POLLS})) USING (obs_id)
      GROUP BY ALL)"""

CLASSIFIER_RISK_HISTOGRAM = histogram_sql(DAILY_CLASSIFIER_RESULTS, POOL, "risk_score")

CLASSIFICATION_METRICS = f"""
SELECT {POOL}, count(*) FILTER (risk_pred = 1 AND risk_label = 1) AS tp,
       count(*) FILTER (risk_pred = 1 AND risk_label = 0) AS fp,
       count(*) FILTER (risk_pred = 0 AND risk_label = 1) AS fn,
       count(*) FILTER (risk_pred = 0 AND risk_label = 0) AS tn, (tp + tn) / count(*) AS accuracy,
       coalesce(tp / nullif(tp + fp, 0), 0) AS "precision", coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_score,
       coalesce(fp / nullif(fp + tn, 0), 0) AS false_alarm_rate, avg(risk_prob) AS mean_probability,
       accuracy > 0.7 AND f1_score > 0.5 AS ready,
       ready AND "precision" > 0.6 AND recall > 0.5 AND false_alarm_rate < 0.15 AS checklist_passed
FROM ({_LABELLED_VOTES}) GROUP BY {POOL}"""

ROC_AUC_BY_POOL = _rank_sum_auc_sql(
    f"""SELECT {POOL}, risk_label, unnest(['forest', 'boosted', 'logistic', 'ensemble']) AS model,
               unnest([prob_forest, prob_boosted, prob_logistic, round(risk_prob, 9)]) AS score
        FROM ({_LABELLED_VOTES})""",
    f"{POOL}, model",
)

# The exact values that `roc_auc_approx` estimates.
EXACT_DAILY_ROC_AUC = _rank_sum_auc_sql(
    f"SELECT region, ts::DATE AS date, risk_label, round(risk_prob, 9) AS score FROM ({_LABELLED_VOTES})",
    "region, date",
)

ROC_PR_CURVE = f"""
SELECT DISTINCT threshold, count(*) OVER falling AS flagged, count(*) FILTER (risk_label = 1) OVER falling AS tp,
       flagged - tp AS fp, tp / nullif(sum(risk_label) OVER (), 0) AS recall,
       fp / nullif(sum(1 - risk_label) OVER (), 0) AS false_alarm_rate, tp / flagged AS "precision"
FROM (SELECT round(risk_prob, 9) AS threshold, risk_label FROM ({_LABELLED_VOTES}))
WINDOW falling AS (ORDER BY threshold DESC)"""

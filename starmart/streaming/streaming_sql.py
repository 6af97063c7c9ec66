"""Expected-result SQL (DuckDB dialect) for the streaming datasets: the batch answer they must end at."""

MONTHLY_RATING_COUNTS = """
SELECT CAST(year(CAST(tstamp AT TIME ZONE 'UTC' AS DATE)) AS BIGINT) AS year,
       CAST(month(CAST(tstamp AT TIME ZONE 'UTC' AS DATE)) AS BIGINT) AS month,
       COUNT(*) AS total_ratings
FROM (SELECT tstamp FROM rating_history UNION ALL SELECT tstamp FROM additional_ratings) AS r
WHERE tstamp IS NOT NULL
GROUP BY 1, 2
ORDER BY 1, 2
"""

_E = "(systemPredictRating - userPredictRating)"

GLOBAL_PREDICTION_ERROR_OF_BELIEFS = f"""
SELECT round(fsum(abs({_E})) / COUNT(*) * 10000) / 10000 + 0.0 AS mae_global,
       round(sqrt(fsum({_E} * {_E}) / COUNT(*)) * 10000) / 10000 + 0.0 AS rmse_global,
       round(fsum({_E}) / COUNT(*) * 10000) / 10000 + 0.0 AS bias_global,
       round(CAST(COUNT(*) FILTER (WHERE abs({_E}) <= 0.5) AS DOUBLE) / NULLIF(COUNT(*), 0) * 10000) / 10000 + 0.0
         AS accuracy_rate,
       COUNT(*) AS total_observations
FROM beliefs
WHERE systemPredictRating IS NOT NULL AND userPredictRating IS NOT NULL AND userPredictRating >= 0
"""

"""Plain statements of the rows expected from ``engagement`` and ``charts``, for DuckDB over the sources."""

USER_RETENTION = """
WITH active AS (
    SELECT DISTINCT userId, date_trunc('month', tstamp AT TIME ZONE 'UTC')::DATE AS m
    FROM (SELECT userId, tstamp FROM rating_history UNION ALL SELECT userId, tstamp FROM additional_ratings)
    WHERE userId IS NOT NULL AND tstamp IS NOT NULL),
joined AS (SELECT userId, min(m) AS cohort_month FROM active GROUP BY userId),
sizes AS (SELECT cohort_month, count(*) AS cohort_users FROM joined GROUP BY cohort_month),
grid AS (
    SELECT cohort_month, cohort_users, unnest(generate_series(cohort_month, (SELECT max(m) FROM active), INTERVAL 1 MONTH))::DATE AS m FROM sizes),
seen AS (SELECT cohort_month, m, count(*) AS n FROM active JOIN joined USING (userId) GROUP BY cohort_month, m)
SELECT cohort_month, date_diff('month', cohort_month, m) AS months_since, cohort_users, coalesce(n, 0) AS active_users,
       CASE WHEN v - floor(v) >= 0.5 THEN floor(v) + 1 ELSE floor(v) END / 1e4 AS retention
FROM (SELECT *, coalesce(n, 0)::DOUBLE / cohort_users * 1e4 AS v FROM grid LEFT JOIN seen USING (cohort_month, m))
"""

EXPECTATION_OUTCOME = """
WITH given AS (
    SELECT userId, movieId, tstamp, avg(rating) AS mean
    FROM (SELECT userId, movieId, rating, tstamp FROM rating_history UNION ALL SELECT userId, movieId, rating, tstamp FROM additional_ratings)
    WHERE rating BETWEEN 0.5 AND 5 GROUP BY ALL),
scored AS (
    SELECT userPredictRating AS u, systemPredictRating AS s,
           (SELECT arg_min(mean, g.tstamp) FROM given g WHERE g.userId = b.userId AND g.movieId = b.movieId AND g.tstamp > b.tstamp) AS outcome
    FROM beliefs b WHERE userPredictRating >= 0 AND systemPredictRating IS NOT NULL),
errors AS (
    SELECT 'user' AS predictor, u - outcome AS e FROM scored WHERE outcome IS NOT NULL
    UNION ALL SELECT 'system', s - outcome FROM scored WHERE outcome IS NOT NULL)
SELECT predictor, count(e) AS observations, round(avg(abs(e)), 4) AS mae, round(sqrt(avg(e * e)), 4) AS rmse, round(avg(e), 4) AS bias,
       round(avg(CASE WHEN abs(e) <= 0.5 THEN 1.0 WHEN e IS NOT NULL THEN 0.0 END), 4) AS accuracy_rate
FROM (VALUES ('user'), ('system')) p(predictor) LEFT JOIN errors USING (predictor) GROUP BY predictor
"""

GENRE_CHARTS = r"""
WITH listed AS (
    SELECT DISTINCT movieId, title, genres, row_id, regexp_replace(g, '^\s+|\s+$', '', 'g') AS genre
    FROM (SELECT *, row_number() OVER () AS row_id, unnest(string_split(genres, '|')) AS g FROM movies)),
rated AS (
    SELECT genre, title, count(*) AS total_ratings, avg(rating) AS avg_rating
    FROM listed JOIN (SELECT movieId, rating FROM rating_history UNION ALL SELECT movieId, rating FROM additional_ratings) USING (movieId)
    GROUP BY genre, title HAVING count(*) > 50 AND avg(rating) IS NOT NULL)
SELECT genre, rank, title, avg_rating, total_ratings
FROM (SELECT *, rank() OVER (PARTITION BY genre ORDER BY avg_rating DESC) AS rank FROM rated) WHERE rank <= 10
"""

SIMILAR_MOVIES = """
WITH scores AS (
    SELECT userId, movieId, avg(rating) AS s
    FROM (SELECT userId, movieId, rating FROM rating_history UNION ALL SELECT userId, movieId, rating FROM additional_ratings)
    WHERE userId IS NOT NULL AND rating BETWEEN 0.5 AND 5 AND movieId IN (SELECT movieId FROM movies WHERE movieId IS NOT NULL)
    GROUP BY userId, movieId),
lengths AS (SELECT movieId, sum(s * s) AS l FROM scores GROUP BY movieId),
pairs AS (
    SELECT a.movieId, b.movieId AS similar_movieId, count(*) AS shared_users, sum(a.s * b.s) AS p
    FROM scores a JOIN scores b ON a.userId = b.userId AND a.movieId != b.movieId GROUP BY ALL HAVING count(*) >= 5),
alike AS (
    SELECT p.movieId, similar_movieId, round(p / sqrt(x.l * y.l), 6) AS similarity, shared_users
    FROM pairs p JOIN lengths x ON p.movieId = x.movieId JOIN lengths y ON similar_movieId = y.movieId)
SELECT movieId, similar_movieId, rank, similarity, shared_users
FROM (SELECT *, rank() OVER (PARTITION BY movieId ORDER BY similarity DESC) AS rank FROM alike) WHERE rank <= 10
"""

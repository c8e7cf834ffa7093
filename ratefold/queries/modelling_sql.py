"""DuckDB SQL reference implementations of the queries in `modelling`."""

from ratefold.queries.shared_sql import (
    EVENTS,
    N_UNSEEN,
    PRODUCTION,
    RMSE,
    effects,
    fit,
    score,
    build_query,
)


def scored_requests_cte(requests_table: str, model: str = "model") -> str:
    """Build the `answers` CTE, which adds the effect columns and `pred` to each request."""
    query = f"""
SELECT q.*, 0 AS variant, genres, release_year,
       as_of_year::BIGINT - release_year AS years_difference
FROM {requests_table} q LEFT JOIN catalog USING (movie_id)"""
    return score("answers", model, query)


MODEL_SUMMARY = build_query(
    PRODUCTION,
    f"{effects('model')} UNION ALL SELECT 'mu', NULL, count(rating), avg(rating) FROM ratings",
)

RATINGS_BY_EFFECT = build_query(
    PRODUCTION,
    score("scored", "model", "SELECT *, 0 AS variant FROM rated"),
    """
SELECT rating_id, user_id, movie_id, rating, b_i, b_u, b_g, b_yd, b_rl, rating - pred AS residual
FROM scored""",
)

_MOVIE_USER_FACTORS = {"movie_id": "b_i", "user_id": "b_u"}
REFRESHED_EFFECTS = build_query(
    fit("later", "SELECT *, 0 AS variant, 5 AS lam FROM ratings", _MOVIE_USER_FACTORS),
    score(
        "scored", "later", "SELECT *, 0 AS variant FROM ratings", _MOVIE_USER_FACTORS
    ),
    """
SELECT rating_id, avg(rating) OVER (PARTITION BY movie_id) AS earlier_pred, b_i, b_u, pred
FROM scored WHERE rating IS NOT NULL""",
)

PREDICTED_REQUESTS = build_query(
    PRODUCTION,
    scored_requests_cte("score_requests"),
    f"SELECT request_id, user_id, movie_id, as_of_year, pred, {N_UNSEEN} AS n_unseen FROM answers",
)

REQUEST_EFFECTS = build_query(
    PRODUCTION,
    scored_requests_cte("score_requests"),
    "SELECT request_id, b_i, b_u, b_g, b_yd, b_rl FROM answers",
)

YEARLY_PREDICTIONS = build_query(
    PRODUCTION,
    """
wanted AS (
    SELECT *, unnest([2024, 2025, 2026]) AS as_of_year
    FROM (SELECT user_id, movie_id FROM score_requests EXCEPT SELECT user_id, movie_id FROM rated)
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL)""",
    scored_requests_cte("wanted"),
    "SELECT user_id, movie_id, as_of_year, pred FROM answers",
)

FEED_ERROR = build_query(
    PRODUCTION,
    EVENTS,
    score(
        "scored", "model", "SELECT *, 0 AS variant FROM events WHERE rating IS NOT NULL"
    ),
    f"""
SELECT b_i IS NULL OR b_u IS NULL AS is_cold, count(*) AS n,
       count(*) - count(pred) AS n_unscored, {RMSE} AS rmse
FROM scored GROUP BY is_cold""",
)

SHRUNKEN_MOVIE_EFFECTS = """
SELECT movie_id, count(*) AS n, avg(rating) AS average_rating,
       sum(rating - (SELECT avg(rating) FROM ratings)) / (5 + count(*)) AS effect
FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id"""

SHRINKAGE_PATHS = """
SELECT movie_id, range::DOUBLE AS lam,
       sum(rating - (SELECT avg(rating) FROM ratings)) / (range + count(*)) AS effect
FROM ratings, range(11) WHERE rating IS NOT NULL GROUP BY movie_id, range"""

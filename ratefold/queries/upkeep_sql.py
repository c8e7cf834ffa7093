"""DuckDB SQL equivalents of the `upkeep` queries, computed over the full inputs."""

from ratefold.queries.modelling_sql import scored_requests_cte
from ratefold.queries.shared_sql import (
    EVENTS,
    FACTS,
    PRODUCTION,
    RMSE,
    TEXT_INPUT,
    score,
    build_query,
)


def _latest(table: str, tiebreak_column: str, columns: str) -> str:
    return f"""
SELECT user_id, movie_id, {columns} FROM {table}
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY user_id, movie_id ORDER BY ts DESC NULLS LAST, {tiebreak_column} DESC) = 1"""


RATING_MATRIX = _latest(
    "ratings",
    "rating_id",
    "rating, ts, count(*) OVER (PARTITION BY user_id, movie_id) AS n_versions",
)

FEED_MATRIX = _latest("rating_feed", "event_id", "event_id, rating, ts")

MERGED_MATRIX = build_query(
    f"""
offers AS (
    SELECT *, 'log' AS source, 0 AS priority FROM ({RATING_MATRIX})
    UNION ALL BY NAME SELECT *, 'feed' AS source, 1 AS priority FROM ({FEED_MATRIX}))""",
    _latest("offers", "priority", "rating, ts, source"),
)

UPSERTED_CATALOG = """
SELECT movie_id, title, genres, edit_id
FROM (FROM movies UNION ALL BY NAME FROM movie_edits) WHERE movie_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY movie_id ORDER BY edited_at DESC NULLS LAST, edit_id DESC) = 1"""

INGESTED_LINES = build_query(
    TEXT_INPUT,
    """
SELECT user_id, movie_id, rating, ts, title, genres FROM log LEFT JOIN listing USING (movie_id)""",
)

FEED_MOVIE_STATS = """
SELECT movie_id, count(*) AS number_of_ratings, avg(rating) AS average_rating
FROM (SELECT DISTINCT * FROM rating_feed) WHERE rating IS NOT NULL GROUP BY movie_id"""

FEED_BY_MONTH = build_query(
    FACTS,
    EVENTS,
    """
SELECT rating_year, rating_month, count(*) AS n_rating, avg(rating) AS mean_rating,
       count(*) FILTER (epoch_us(received_at) - ts * 1000000 > 86400000000) AS n_late
FROM events WHERE rating IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2""",
)

REQUEST_PREDICTIONS = build_query(
    PRODUCTION,
    scored_requests_cte("score_requests"),
    "SELECT request_id, pred FROM answers",
)

DAILY_ERRORS = build_query(
    PRODUCTION,
    EVENTS,
    score(
        "scored", "model", "SELECT *, 0 AS variant FROM events WHERE rating IS NOT NULL"
    ),
    f"""
SELECT make_timestamp(epoch_us(received_at))::DATE AS received_day, count(*) AS n,
       count(*) - count(b_i + b_u) AS n_cold, {RMSE} AS rmse, avg(rating - pred) AS mean_error
FROM scored GROUP BY received_day""",
)

UPDATED_USER_EFFECTS = build_query(
    PRODUCTION,
    EVENTS,
    "\neverything AS (FROM facts UNION ALL BY NAME FROM events)",
    score("scored", "model", "SELECT *, 0 AS variant FROM everything"),
    """
SELECT user_id, count(rating_id) AS n_log, count(event_id) AS n_feed,
       sum(rating - mu - coalesce(b_i, 0)) / (5 + count(*)) AS effect
FROM scored WHERE rating IS NOT NULL GROUP BY user_id""",
)

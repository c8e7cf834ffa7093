"""DuckDB SQL reference implementations of the queries in `jobs`."""

from ratefold.queries.experiments_sql import ALL_RESULTS, NESTED_MODELS
from ratefold.queries.modelling_sql import MODEL_SUMMARY, scored_requests_cte
from ratefold.queries.profiling_sql import genre_means
from ratefold.queries.shared_sql import (
    FACTS,
    FEATURES,
    FINAL,
    HOLDOUT,
    N_UNSEEN,
    TEXT_INPUT,
    effects,
    fit,
    build_query,
)
from ratefold.queries.upkeep_sql import UPSERTED_CATALOG


def _section_sql(name: str, level: str, condition: str = "true") -> str:
    return f"""
SELECT '{name}' AS section, {level}::VARCHAR AS level, count(*) AS n, avg(rating) AS mean_rating
FROM explored WHERE {condition} GROUP BY 1, 2"""


PREPARED_RATINGS = build_query(
    TEXT_INPUT,
    FEATURES,
    HOLDOUT,
    "SELECT rating_id, user_id, movie_id, rating, ts, title, genres, split FROM halves",
)

_PLAIN_SECTIONS = ["movie_id", "user_id", "rating_year", "rating_month", "release_year"]
DEV_STATISTICS = build_query(
    FACTS,
    HOLDOUT,
    "\nexplored AS (FROM dev WHERE rating IS NOT NULL)",
    genre_means("explored"),
    " UNION ALL ".join(
        [
            _section_sql("all", "'all'"),
            *(_section_sql(name, name) for name in _PLAIN_SECTIONS),
            _section_sql(
                "years_difference", "years_difference", "years_difference >= 0"
            ),
            """
SELECT 'genre', genre, n_rating, mean_rating
FROM genre_means WHERE genre != '(no genres listed)'""",
        ]
    ),
)

LEADERBOARD_FROM_EXPORTS = build_query(
    TEXT_INPUT, FEATURES, FINAL, NESTED_MODELS, ALL_RESULTS
)

TUNED_MODEL_PREDICTIONS = build_query(
    FACTS,
    FINAL,
    scored_requests_cte("score_requests", "final"),
    f"""
SELECT request_id, (SELECT lam FROM best) AS lam, mu, pred, {N_UNSEEN} AS n_unseen FROM answers""",
)

_REFRESHED_SUMMARY = build_query(
    f"""
log AS (FROM ratings UNION ALL BY NAME SELECT DISTINCT * FROM rating_feed),
listing AS ({UPSERTED_CATALOG})""",
    FEATURES,
    fit("model", "SELECT *, 0 AS variant, 5 AS lam FROM facts"),
    f"{effects('model')} UNION ALL SELECT 'mu', NULL, count(rating), avg(rating) FROM log",
)
EFFECT_CHANGES = f"""
SELECT coalesce(a.factor, b.factor) AS factor, coalesce(a.level, b.level) AS level,
       coalesce(a.n, 0) AS n_old, a.effect AS effect_old,
       coalesce(b.n, 0) AS n_new, b.effect AS effect_new
FROM ({MODEL_SUMMARY}) a FULL JOIN ({_REFRESHED_SUMMARY}) b
  ON a.factor = b.factor AND a.level IS NOT DISTINCT FROM b.level"""

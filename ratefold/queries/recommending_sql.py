"""Brute-force (all-pairs) DuckDB SQL reference implementations of the `recommending` queries."""

from ratefold.queries.modelling_sql import SHRUNKEN_MOVIE_EFFECTS
from ratefold.queries.shared_sql import (
    FACTOR_COLUMNS,
    FACTS,
    FINAL,
    PRODUCTION,
    rank_subquery,
    score,
    build_query,
)
from ratefold.queries.upkeep_sql import RATING_MATRIX


def _recommendations_cte(model: str, users_table: str, history_table: str) -> str:
    movies_sql = (
        "SELECT *, 0 AS variant, 2024 - release_year AS years_difference FROM catalog"
    )
    factors = {
        factor: effect
        for factor, effect in FACTOR_COLUMNS.items()
        if factor != "user_id"
    }
    return f"""{score("offers", model, movies_sql, factors)},
unrated AS (
    SELECT u.user_id, o.movie_id, o.pred + coalesce(e.effect, 0) AS pred
    FROM (SELECT DISTINCT user_id FROM {users_table} WHERE user_id IS NOT NULL) u
    LEFT JOIN {model}_user_id e ON e.level = u.user_id
    CROSS JOIN offers o
    ANTI JOIN (FROM {history_table} WHERE rating IS NOT NULL) s
      ON s.user_id = u.user_id AND s.movie_id = o.movie_id),
lists AS (
    SELECT user_id, rank, movie_id, pred
    FROM {rank_subquery("FROM unrated", "-pred", "movie_id", "user_id")} WHERE rank <= 10)"""


_MOVIE_EFFECTS_WITH_TITLES = f"""
FROM ({SHRUNKEN_MOVIE_EFFECTS}) LEFT JOIN movies USING (movie_id) WHERE movie_id IS NOT NULL"""

BEST_MOVIES = f"""
SELECT rank, movie_id, title, n, average_rating, effect
FROM {rank_subquery(_MOVIE_EFFECTS_WITH_TITLES, "-effect", "movie_id")} WHERE rank <= 10"""

_MOVIE_EFFECTS_BY_GENRE = (
    f"FROM ({_MOVIE_EFFECTS_WITH_TITLES}) JOIN movie_genres USING (movie_id)"
)

BEST_MOVIES_BY_GENRE = build_query(
    FACTS,
    f"""
SELECT genre, rank, movie_id, title, n, effect
FROM {rank_subquery(_MOVIE_EFFECTS_BY_GENRE, "-effect", "movie_id", "genre")} WHERE rank <= 10""",
)

TOP_UNRATED = build_query(
    PRODUCTION, _recommendations_cte("model", "rated", "rated"), "FROM lists"
)

HIT_RATES = build_query(
    FACTS,
    FINAL,
    """
liked AS (
    SELECT DISTINCT user_id, movie_id FROM holdout
    WHERE rating >= 4 AND user_id IS NOT NULL AND movie_id IS NOT NULL),
cutoffs AS (SELECT unnest([1, 5, 10]) AS k)""",
    _recommendations_cte("final", "liked", "dev"),
    """
per_user AS (
    SELECT k, user_id, count(*) AS n_liked, count(*) FILTER (rank <= k) AS hits
    FROM liked LEFT JOIN lists USING (user_id, movie_id), cutoffs GROUP BY k, user_id)""",
    """
SELECT k, count(user_id) AS n_users, coalesce(sum(hits), 0)::BIGINT AS n_hits,
       n_hits / nullif(k * n_users, 0) AS precision_at_k, avg(hits / n_liked) AS recall_at_k,
       avg((hits > 0)::INT) AS hit_rate
FROM cutoffs LEFT JOIN per_user USING (k) GROUP BY k""",
)

CORRELATED_MOVIES = build_query(
    f"""
cells AS MATERIALIZED (FROM ({RATING_MATRIX}) QUALIFY count(*) OVER (PARTITION BY movie_id) >= 100),
pairs AS (
    SELECT a.movie_id, b.movie_id AS neighbor_id, count(*) AS n_common,
           corr(a.rating, b.rating) AS correlation
    FROM cells a JOIN cells b ON a.user_id = b.user_id AND a.movie_id != b.movie_id
    GROUP BY 1, 2
    HAVING n_common >= 20 AND min(a.rating) < max(a.rating) AND min(b.rating) < max(b.rating))""",
    f"""
SELECT movie_id, rank, neighbor_id, n_common, correlation
FROM {rank_subquery("FROM pairs", "-correlation", "neighbor_id", "movie_id")} WHERE rank <= 10""",
)

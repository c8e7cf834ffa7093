"""DuckDB SQL reference implementations of the queries in `splitting`."""

from ratefold.queries.shared_sql import FACTS, HOLDOUT, SPLITS, build_query

_COLD_START_FLAGS = """
novelty AS (
    SELECT DISTINCT *,
        NOT EXISTS (FROM ratings r WHERE r.user_id IS NOT DISTINCT FROM f.user_id) AS new_user,
        NOT EXISTS (FROM ratings r WHERE r.movie_id IS NOT DISTINCT FROM f.movie_id) AS new_movie
    FROM rating_feed f)"""

RATING_STRATA = build_query(
    FACTS,
    HOLDOUT,
    """
bounds AS (
    SELECT row_number() OVER (ORDER BY edge)::INT AS stratum, edge AS lower,
           coalesce(lead(edge) OVER (ORDER BY edge), edge) AS upper
    FROM first_draw_breaks)""",
    """
SELECT *, (SELECT count(*) FROM first_draw d WHERE d.stratum = bounds.stratum) AS n
FROM bounds WHERE lower < upper OR stratum = 1""",
)

STRATIFIED_SAMPLE = build_query(
    FACTS, HOLDOUT, "SELECT rating_id, stratum, drawn FROM first_draw"
)

UNSAMPLED_RATINGS = build_query(
    FACTS,
    HOLDOUT,
    "SELECT rating_id, user_id, movie_id, rating, ts FROM first_draw WHERE NOT drawn",
)

DEV_AND_HOLDOUT = build_query(FACTS, HOLDOUT, "SELECT rating_id, split FROM halves")

DEV_WITH_RETURNED_ROWS = build_query(
    FACTS,
    HOLDOUT,
    "SELECT rating_id, drawn AS returned FROM first_draw WHERE NOT (drawn AND covered)",
)

TRAIN_AND_VALIDATION = build_query(
    FACTS, SPLITS, "SELECT rating_id, split FROM parts WHERE split != 'dropped'"
)

SPLIT_SUMMARY = build_query(
    FACTS,
    SPLITS,
    """
SELECT split, count(*) AS n_rows, count(DISTINCT [user_id]) AS n_users,
       count(DISTINCT [movie_id]) AS n_movies, count(title) AS n_titled, avg(rating) AS mean_rating
FROM (FROM parts UNION ALL BY NAME FROM halves WHERE split = 'holdout') GROUP BY split""",
)

KNOWN_EVENTS = build_query(
    _COLD_START_FLAGS,
    "SELECT event_id, user_id, movie_id, rating, ts FROM novelty WHERE NOT (new_user OR new_movie)",
)

COLD_EVENTS = build_query(
    _COLD_START_FLAGS,
    "SELECT * EXCLUDE (ts, received_at) FROM novelty WHERE new_user OR new_movie",
)

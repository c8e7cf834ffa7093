"""DuckDB SQL equivalents of the queries in `ingestion`."""

from ratefold.queries.shared_sql import TEXT_INPUT, build_query

TYPED_RATINGS = build_query(TEXT_INPUT, "FROM log")

TYPED_MOVIES = build_query(TEXT_INPUT, "FROM listing")

LINES_BY_STATUS = build_query(
    TEXT_INPUT,
    """
SELECT 'ratings' AS source,
       CASE WHEN len(f) != 4 THEN 'field_count'
            WHEN user_id IS NULL THEN 'bad_user_id'
            WHEN movie_id IS NULL THEN 'bad_movie_id'
            WHEN rating IS NULL THEN 'bad_rating'
            WHEN ts IS NULL THEN 'bad_ts'
            WHEN movie_id NOT IN (SELECT movie_id FROM listing) THEN 'unknown_movie'
            ELSE 'ok' END AS status,
       count(*) AS n
FROM rating_fields GROUP BY 1, 2
UNION ALL
SELECT 'movies',
       CASE WHEN len(f) != 3 THEN 'field_count'
            WHEN movie_id IS NULL THEN 'bad_movie_id'
            WHEN n_listed > 1 THEN 'repeated_movie_id'
            ELSE 'ok' END,
       count(*)
FROM (SELECT *, count(*) OVER (PARTITION BY movie_id) AS n_listed FROM movie_fields)
GROUP BY 1, 2""",
)

RAW_MOVIE_FIELDS = build_query(
    TEXT_INPUT, "SELECT nullif(f[1], '') AS movie_id, title, genres FROM movie_fields"
)

RAW_RATING_FIELDS = build_query(
    TEXT_INPUT,
    """
SELECT line, len(f)::INT AS n_fields, nullif(f[1], '') AS user_id, nullif(f[2], '') AS movie_id,
       nullif(f[3], '') AS rating, nullif(f[4], '') AS ts
FROM rating_fields""",
)

CONVERSION_COUNTS = build_query(
    TEXT_INPUT,
    " UNION ALL ".join(
        f"""
SELECT '{field}' AS field, count({field}) AS n_converted,
       count(*) FILTER ({field} IS NULL AND f[{position}] != '') AS n_unreadable,
       count(*) FILTER (coalesce(f[{position}], '') = '') AS n_missing
FROM rating_fields"""
        for position, field in enumerate(
            ["user_id", "movie_id", "rating", "ts"], start=1
        )
    ),
)

"""DuckDB SQL equivalents of the queries in `features`."""

from ratefold.queries.shared_sql import FACTS, build_query

GENRE_LABELS = """
CASE contains(genres, 'Film-Noir') WHEN true THEN 'Film-Noir' WHEN false THEN 'No Film-Noir' END
    AS genre_1,
CASE contains(genres, 'Horror') WHEN true THEN 'Horror' WHEN false THEN 'No Horror' END AS genre_2
"""

ENRICHED_RATINGS = build_query(
    FACTS, "SELECT rating_id, user_id, movie_id, rating, ts, title, genres FROM facts"
)

TIME_FEATURES = build_query(
    FACTS,
    """
SELECT rating_id, user_id, movie_id, rating, genres,
       rating_year, rating_month, release_year, years_difference
FROM facts""",
)

MOVIE_FEATURES = build_query(
    FACTS,
    "SELECT movie_id, release_year, string_split(genres, '|') AS genre_list FROM catalog",
)

HORROR_RATINGS = """
SELECT rating_id, user_id, movie_id, rating, genres
FROM ratings JOIN movies USING (movie_id) WHERE regexp_matches(genres, 'Horror')"""

RATING_GENRE_LABELS = build_query(FACTS, f"SELECT rating_id, {GENRE_LABELS} FROM facts")

RATINGS_WITH_MOVIE_STATS = """
SELECT rating_id, movie_id, rating,
       count(rating) OVER movie AS number_of_ratings, avg(rating) OVER movie AS average_rating
FROM ratings WINDOW movie AS (PARTITION BY movie_id)"""

RATING_TRIPLES = """
SELECT user_id, movie_id, rating FROM ratings
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL"""

CENTRED_RATINGS = """
SELECT rating_id, rating, avg(rating) OVER () AS mu, rating - mu AS deviation FROM ratings"""

RATING_INSTANTS = (
    "SELECT rating_id, make_timestamp(ts * 1000000) AS rated_at FROM ratings"
)

RATING_CALENDAR = build_query(
    FACTS, "SELECT rating_id, rating_year, rating_month FROM facts"
)

AGE_WHEN_RATED = build_query(FACTS, "SELECT rating_id, years_difference FROM facts")

RATINGS_SINCE_RELEASE = build_query(
    FACTS,
    "SELECT rating_id, movie_id, rating, years_difference FROM facts WHERE years_difference >= 0",
)

RELEASE_YEARS = build_query(FACTS, "SELECT movie_id, title, release_year FROM catalog")

GENRE_POSITIONS = """
SELECT movie_id, generate_subscripts(pieces, 1)::INT AS position, unnest(pieces) AS piece
FROM (SELECT movie_id, string_split(genres, '|') AS pieces FROM movies)"""

MOVIE_GENRES = build_query(FACTS, "FROM movie_genres")

GENRE_MATCHES = """
SELECT movie_id, regexp_matches(genres, 'Horror') AS as_pattern,
       list_contains(string_split(genres, '|'), 'Horror') AS as_piece
FROM movies"""

MOVIE_GENRE_LABELS = f"SELECT movie_id, {GENRE_LABELS} FROM movies"

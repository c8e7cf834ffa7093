"""DuckDB SQL reference implementations of the queries in `profiling`."""

from ratefold.queries.features_sql import GENRE_LABELS
from ratefold.queries.shared_sql import FACTS, histogram_cte, rank_subquery, build_query


def _rating_stats_sql(key: str) -> str:
    return f"""
SELECT {key}, count(*) AS number_of_ratings, avg(rating) AS average_rating
FROM ratings WHERE rating IS NOT NULL GROUP BY {key}"""


def _mean_rating_sql(key: str, condition: str = "true") -> str:
    return f"""
SELECT {key}, count(*) AS n_rating, avg(rating) AS mean_rating
FROM rated WHERE {condition} GROUP BY {key}"""


def _marginal_histograms_sql(key: str) -> str:
    points_sql = f"""
SELECT unnest(['log10_count', 'mean_rating']) AS axis,
       unnest([log10(number_of_ratings), average_rating]) AS x
FROM ({_rating_stats_sql(key)})"""
    return build_query(histogram_cte(points_sql, "axis", 50), "FROM binned")


def _rating_trend_sql(key: str, condition: str) -> str:
    """Build a LOESS query that solves each local fit from its moments using Cramer's rule."""
    moments = ", ".join(
        f"sum(w * u ^ {power}) OVER target AS s{power}" for power in range(5)
    )
    return build_query(
        FACTS,
        f"""
points AS MATERIALIZED (
    SELECT {key}::DOUBLE AS x, mean_rating AS y FROM ({_mean_rating_sql(key, condition)})
    WHERE mean_rating BETWEEN 3 AND 4.5 QUALIFY count(*) OVER () >= 7),
targets AS (
    SELECT range::INT AS grid_index, min(x) + (max(x) - min(x)) * range / 79 AS x, NULL AS y
    FROM points, range(80) GROUP BY range
    UNION ALL SELECT NULL, x, y FROM points),
near AS (
    SELECT t.*, p.x AS px, p.y AS py,
           (p.x - t.x) / list_sort(list(abs(p.x - t.x)) OVER around)[
               floor(0.75 * count(*) OVER around)::INT] AS u
    FROM targets t, points p WINDOW around AS (PARTITION BY grid_index, t.x)),
moments AS (
    SELECT *, {moments} FROM (SELECT *, (1 - least(abs(u), 1) ^ 3) ^ 3 AS w FROM near)
    WINDOW target AS (PARTITION BY grid_index, x)),
coefficients AS (
    SELECT *, s2 * s4 - s3 * s3 AS a, s2 * s3 - s1 * s4 AS b, s1 * s3 - s2 * s2 AS c,
           w * (a + b * u + c * u * u) / (a * s0 + b * s1 + c * s2) AS l
    FROM moments),
fits AS MATERIALIZED (
    SELECT grid_index, x, y, sum(l * py) AS fit, sqrt(sum(l * l)) AS length,
           sum(((px = x)::INT - l) ^ 2) AS freedom
    FROM coefficients GROUP BY ALL),
noise AS (SELECT sqrt(sum((y - fit) ^ 2) / sum(freedom)) AS s FROM fits WHERE y IS NOT NULL)""",
        """
SELECT grid_index, x, fit, s * length AS se, fit - 1.96 * se AS lower, fit + 1.96 * se AS upper
FROM fits, noise WHERE grid_index IS NOT NULL""",
    )


def genre_means(source: str) -> str:
    """Build the `genre_means` CTE: count and mean per genre, by substring and by token match."""
    return f"""
genre_means AS (
    SELECT genre, count(*) AS n_rating, avg(rating) AS mean_rating,
           count(*) FILTER (list_contains(string_split(genres, '|'), genre)) AS n_token,
           avg(rating) FILTER (list_contains(string_split(genres, '|'), genre)) AS mean_token
    FROM (SELECT DISTINCT genre FROM movie_pieces SEMI JOIN {source} USING (movie_id))
    JOIN {source} ON contains(genres, genre) GROUP BY genre)"""


FIRST_RATINGS = """
SELECT rating_id, user_id, movie_id, rating, ts, title, genres
FROM ratings LEFT JOIN movies USING (movie_id) ORDER BY rating_id LIMIT 6"""

DATASET_PROFILE = """
SELECT count(*) AS n_rows, count(DISTINCT [user_id]) AS n_users,
       count(DISTINCT [movie_id]) AS n_movies, count(DISTINCT [genres]) AS n_genre_combinations,
       min(rating) AS min_rating, max(rating) AS max_rating,
       n_users * n_movies - n_rows AS missing_cells,
       1 - n_rows / nullif(n_users * n_movies, 0) AS sparsity
FROM ratings LEFT JOIN movies USING (movie_id)"""

MATRIX_SPARSITY = f"SELECT missing_cells, sparsity FROM ({DATASET_PROFILE})"

GENRE_COMBINATION_COUNT = f"SELECT n_genre_combinations FROM ({DATASET_PROFILE})"

GLOBAL_MEAN = "SELECT count(rating) AS n, avg(rating) AS mu FROM ratings"

RATING_SHARES = """
SELECT rating, count(*) AS n, round_even(1000 * count(*) / sum(count(*)) OVER (), 0) / 10 AS pct
FROM ratings WHERE rating IS NOT NULL GROUP BY rating"""

FEATURE_RANGES = build_query(
    FACTS,
    """
SELECT min(rating_year) AS min_rating_year, max(rating_year) AS max_rating_year,
       min(rating_month) AS min_rating_month, max(rating_month) AS max_rating_month,
       min(release_year) AS min_release_year, max(release_year) AS max_release_year,
       max(years_difference) AS max_years_difference
FROM facts""",
)

MOVIE_STATS = _rating_stats_sql("movie_id")

USER_STATS = _rating_stats_sql("user_id")

MOVIE_POPULARITY = f"""
SELECT movie_id, log10(number_of_ratings) AS log10_count, average_rating FROM ({MOVIE_STATS})"""

LONG_TAIL = f"""
SELECT count(*) AS n_movies, count(*) FILTER (number_of_ratings < 100) AS n_long_tail,
       round_even(1000 * n_long_tail / nullif(n_movies, 0), 0) / 10 AS long_tail_pct,
       avg(average_rating) AS mean_of_movie_means, (SELECT avg(rating) FROM ratings) AS global_mean
FROM ({MOVIE_STATS})"""

MEAN_OF_MOVIE_MEANS = f"SELECT n_movies, mean_of_movie_means FROM ({LONG_TAIL})"

COUNT_MEAN_CORRELATION = " UNION ALL ".join(
    f"""
SELECT '{population}' AS population, count(*) AS n,
       CASE WHEN count(DISTINCT number_of_ratings) > 1
             AND count(DISTINCT round(average_rating, 9)) > 1
            THEN corr(log10(number_of_ratings), average_rating) END AS correlation
FROM ({stats_sql}) WHERE number_of_ratings > {count_threshold}"""
    for population, stats_sql, count_threshold in [
        ("movies", MOVIE_STATS, 0),
        ("popular_movies", MOVIE_STATS, 100),
        ("users", USER_STATS, 0),
    ]
)

ENGAGEMENT_TIERS = f"""
SELECT CASE WHEN number_of_ratings < 100 THEN 'under_100'
            WHEN number_of_ratings < 1000 THEN '100_to_999' ELSE '1000_or_more' END AS tier,
       count(*) AS n_users, sum(number_of_ratings)::BIGINT AS n_ratings,
       avg(average_rating) AS mean_of_means, median(average_rating) AS median_of_means,
       stddev_samp(average_rating) AS sd_of_means
FROM ({USER_STATS}) GROUP BY tier"""

RATING_BY_YEAR = build_query(FACTS, _mean_rating_sql("rating_year"))

RATING_BY_MONTH = build_query(FACTS, _mean_rating_sql("rating_month"))

RATING_BY_RELEASE_YEAR = build_query(FACTS, _mean_rating_sql("release_year"))

RATING_BY_AGE = build_query(
    FACTS, _mean_rating_sql("years_difference", "years_difference >= 0")
)

RATED_BEFORE_RELEASE = build_query(
    FACTS,
    """
SELECT rating_id, title, release_year, rating_year, years_difference
FROM facts WHERE years_difference < 0""",
)

MOVIES_RATED_BEFORE_RELEASE = build_query(
    FACTS,
    """
SELECT movie_id, title, release_year, count(*) AS n_dated,
       count(*) FILTER (years_difference < 0) AS n_negative, n_negative / n_dated AS negative_share,
       min(rating_year) AS first_rating_year
FROM facts WHERE years_difference IS NOT NULL GROUP BY 1, 2, 3 HAVING n_negative > 0""",
)

GENRE_VOCABULARY = build_query(
    FACTS,
    """
SELECT genre, count(DISTINCT movie_id) AS n_movies, count(DISTINCT genres) AS n_combinations
FROM movie_pieces JOIN rated USING (movie_id) GROUP BY genre""",
)

GENRE_MEANS = build_query(FACTS, genre_means("rated"), "FROM genre_means")

GENRE_RANKING = build_query(
    FACTS,
    genre_means("rated"),
    "SELECT genre, mean_rating, rank FROM "
    + rank_subquery(
        "FROM genre_means WHERE genre != '(no genres listed)'", "mean_rating", "genre"
    ),
)

GENRE_YEAR_STATS = build_query(
    FACTS,
    """
SELECT genre, rating_year, count(*) AS n_rating, avg(rating) AS mean_rating,
       count(*) / any_value(n_of_year) AS share_of_year
FROM (SELECT *, count(*) OVER (PARTITION BY rating_year) AS n_of_year FROM rated)
JOIN movie_genres USING (movie_id) WHERE rating_year IS NOT NULL GROUP BY 1, 2""",
)

FACET_MEANS = f"""
SELECT genre_1, genre_2, min(average_rating) AS average_rating
FROM (SELECT average_rating, {GENRE_LABELS} FROM ({MOVIE_STATS}) LEFT JOIN movies USING (movie_id))
GROUP BY genre_1, genre_2, round(average_rating, 9)"""

FACET_DENSITY = build_query(
    f"""
points AS (SELECT * RENAME (average_rating AS p) FROM ({FACET_MEANS}) WHERE genre_1 IS NOT NULL),
facets AS (
    SELECT genre_1, genre_2, 0.9 * count(*) ^ (-0.2) * least(
        stddev_samp(p), (quantile_cont(p, 0.75) - quantile_cont(p, 0.25)) / 1.34) AS bandwidth
    FROM points GROUP BY 1, 2 HAVING count(*) >= 2),
grid AS (
    SELECT range::INT AS grid_index, lowest + (highest - lowest) * range / 511 AS x
    FROM range(512), (SELECT min(p) AS lowest, max(p) AS highest FROM points))""",
    """
SELECT genre_1, genre_2, grid_index, x, bandwidth,
       avg(exp(-0.5 * ((x - p) / bandwidth) ^ 2)) / (bandwidth * sqrt(2 * pi())) AS density
FROM points JOIN facets USING (genre_1, genre_2), grid GROUP BY 1, 2, 3, 4, 5""",
)

MOVIE_HISTOGRAMS = _marginal_histograms_sql("movie_id")

USER_HISTOGRAMS = _marginal_histograms_sql("user_id")

RELEASE_YEAR_TREND = _rating_trend_sql("release_year", "release_year IS NOT NULL")

AGE_TREND = _rating_trend_sql("years_difference", "years_difference >= 0")
